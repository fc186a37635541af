"""Column statistics against pandas on small hand-made tables with odd rows."""

from __future__ import annotations

import math
from decimal import Decimal

import numpy as np
import pandas as pd
import pytest

from tabscope.operators import columns as cols
from tabscope.operators.quantiles import exact_quantiles, value_counts

SCHEMA = "a double, b long, c string, d boolean"
ROWS = [
    (1.0, 5, "x", True), (2.0, 5, "x", False), (float("nan"), None, None, None), (4.0, -3, "y", True),
    (4.0, 0, "x", True), (None, 7, "", False), (-0.0, 5, "b", True), (10.5, 5, "a", None),
    (2.0, 100, "a", True), (2.0, 5, "x", True),
]


@pytest.fixture(scope="module")
def small(spark):
    return spark.createDataFrame(ROWS, SCHEMA)


def _pandas(col):
    return pd.Series([r[col] for r in ROWS], dtype="float64")


def test_numeric_stats_match_pandas(small):
    got = {r["column_name"]: r for r in cols.numeric_column_stats(small).collect()}
    for name, idx in (("a", 0), ("b", 1)):
        s = _pandas(idx).dropna()
        r = got[name]
        assert r["missing_count"] == len(ROWS) - len(s)
        assert r["unique_count"] == s.nunique()
        assert r["mean"] == pytest.approx(s.mean())
        assert r["std"] == pytest.approx(round(s.std(), 4))
        for q, p in (("p5", 0.05), ("p25", 0.25), ("p50", 0.5), ("p75", 0.75), ("p95", 0.95)):
            assert r[q] == pytest.approx(round(s.quantile(p), 4))
        assert r["skewness"] == pytest.approx(round(s.skew(), 4))
        assert r["kurtosis"] == pytest.approx(round(s.kurtosis(), 4))
        assert r["zeros_count"] == int((s == 0).sum())
        assert r["negative_count"] == int((s < 0).sum())


def test_constant_column_has_zero_shape(spark):
    df = spark.createDataFrame([(3.0,)] * 5, "x double")
    r = cols.numeric_column_stats(df).first()
    assert r["skewness"] == 0.0 and r["kurtosis"] == 0.0 and r["std"] == 0.0 and r["cv"] == 0.0


def test_short_columns_give_null_shape(spark):
    df = spark.createDataFrame([(1.0,), (2.0,)], "x double")
    r = cols.numeric_column_stats(df).first()
    assert r["skewness"] is None and r["kurtosis"] is None


def test_all_null_column(spark):
    df = spark.createDataFrame([(None,), (float("nan"),)], "x double")
    r = cols.numeric_column_stats(df).first()
    assert r["missing_count"] == 2 and r["unique_count"] == 0 and r["mean"] is None and r["p50"] is None


def test_exact_quantiles_many_partitions(spark):
    rng = np.random.default_rng(3)
    values = np.round(rng.normal(size=2000), 2)
    df = spark.createDataFrame([("k", float(v)) for v in values], "column_name string, value double").repartition(7)
    vc = value_counts(df, ["column_name"], "value")
    probs = [0.0, 0.01, 0.33, 0.5, 0.99, 1.0]
    got = {round(r["prob"], 6): r["quantile"] for r in exact_quantiles(vc, ["column_name"], "value", probs).collect()}
    for p in probs:
        assert got[round(p, 6)] == pytest.approx(float(np.quantile(values, p)))


def test_top_values_tie_break_and_entropy(small):
    vc = cols.text_value_counts(small, ["c"])
    top = cols.top_values(vc, 5).orderBy("rank").collect()
    assert [r["value"] for r in top] == ["x", "a", "", "b", "y"]
    ent = cols.string_entropy(small).where("column_name = 'c'").first()
    counts = np.array([4, 2, 1, 1, 1], dtype=float)
    p = counts / counts.sum()
    assert ent["entropy"] == pytest.approx(round(float(-(p * np.log(p)).sum()), 4))
    assert ent["mode"] == "x" and ent["mode_count"] == 4
    assert 0 <= ent["entropy"] <= math.log(ent["distinct_count"])


def test_duplicates_treat_nan_and_signed_zero_as_equal(spark):
    df = spark.createDataFrame([(float("nan"), 0.0), (float("nan"), -0.0), (None, 1.0), (None, 1.0), (2.0, 1.0)],
                               "x double, y double")
    r = cols.duplicate_summary(df).first()
    assert (r["rows"], r["distinct_rows"], r["duplicate_rows"]) == (5, 3, 2)


def test_missing_counts_nan_in_float_only(small):
    m = {r["column_name"]: r["missing_count"] for r in cols.missing_counts(small).collect()}
    assert m == {"a": 2, "b": 1, "c": 1, "d": 2}


def test_logical_types_promote_date_text(spark):
    df = spark.createDataFrame([("2025-01-02", "a"), ("03/04/2025", "b"), ("2025-05-06 10:00", "c"),
                                ("n/a", "d"), ("2025-07-08", "e"), ("2025-01-09", "f")], "d string, s string")
    types = {m.name: m.logical_type for m in cols.column_types(df)}
    assert types == {"d": "datetime", "s": "string"}


def test_memory_size_rule(spark):
    df = spark.createDataFrame([("ab", 1, [1, None, 2]), (None, None, None)], "s string, i int, a array<int>")
    got = {r["column_name"]: r["bytes"] for r in cols.memory_size(df).collect()}
    assert got == {"s": 2, "i": 4, "a": 8, None: 14}


def test_large_numbers_are_counted_in_their_own_type(spark):
    big = 1 << 53
    rows = [(big, Decimal("0.1")), (big + 1, Decimal("0.10000000000000000001")), (big + 1, Decimal("0.1")), (3, None)]
    df = spark.createDataFrame(rows, "a long, b decimal(30, 20)")
    assert {r["column_name"]: r["unique_count"] for r in cols.distinct_counts(df).collect()} == {"a": 3, "b": 2}
    stats = {r["column_name"]: r for r in cols.numeric_column_stats(df).collect()}
    assert stats["a"]["unique_count"] == 3 and stats["a"]["p50"] == float(big)
