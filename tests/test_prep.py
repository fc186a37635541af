"""Preparation operations on small hand-made tables with odd rows."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from tabscope.operators import prep

ROWS = [(1.0, "b", 3), (None, "a", None), (float("nan"), "b", 12), (4.0, None, 3), (10.0, "a", 7),
        (1.0, "b", 3), (-2.0, " a", 1)]
SCHEMA = "x double, s string, k int"


@pytest.fixture(scope="module")
def small(spark):
    return spark.createDataFrame(ROWS, SCHEMA)


def test_impute_median_interpolates(small):
    out = prep.apply_step(small, {"op": "impute_median", "columns": ["x"]}).collect()
    present = [1.0, 4.0, 10.0, 1.0, -2.0]
    med = float(np.median(present))
    assert [r["x"] for r in out] == [1.0, med, med, 4.0, 10.0, 1.0, -2.0]


def test_impute_mode_ties_to_smallest(spark):
    # Two values tie on count; the smaller in code-point order wins.
    df = spark.createDataFrame([("b",), ("a",), ("b",), ("a",), (None,)], "s string")
    out = prep.apply_step(df, {"op": "impute_mode", "columns": ["s"]}).collect()
    assert [r["s"] for r in out][-1] == "a"


def test_one_hot_indicators_sum_to_one(small):
    out = prep.apply_step(small, {"op": "one_hot_encode", "columns": ["k"]})
    names = [c for c in out.columns if c.startswith("k_")]
    assert names == ["k_1", "k_3", "k_7", "k_12"]
    pdf = out.toPandas()
    sums = pdf[names].sum(axis=1).tolist()
    assert sums == [1, 0, 1, 1, 1, 1, 1]


def test_label_codes_follow_code_point_order(small):
    out = prep.apply_step(small, {"op": "label_encode", "columns": ["s"]}).toPandas()
    texts = [r[1] if r[1] is not None else "nan" for r in ROWS]
    order = sorted(set(texts))
    assert out["s"].tolist() == [order.index(t) for t in texts]


def test_standard_scale_population(small):
    out = prep.apply_step(small, {"op": "standard_scale", "columns": ["x"]}).toPandas()["x"].dropna()
    assert out.mean() == pytest.approx(0.0, abs=1e-12)
    assert out.std(ddof=0) == pytest.approx(1.0)


def test_minmax_and_constant_column(spark):
    df = spark.createDataFrame([(5.0, 1.0), (5.0, 3.0), (None, 2.0)], "c double, v double")
    out = prep.apply_step(df, {"op": "minmax_scale", "columns": ["c", "v"]}).collect()
    assert [r["c"] for r in out] == [0.0, 0.0, None]
    assert [r["v"] for r in out] == [0.0, 1.0, 0.5]


def test_clip_is_idempotent(small):
    step = prep.as_step({"op": "clip_outliers", "columns": ["x"], "lower_pct": 10, "upper_pct": 90})
    fitted = prep.fit_step(small, step)
    once = prep.transform_step(small, step, fitted)
    twice = prep.transform_step(once, step, fitted)
    assert once.toPandas()["x"].tolist() == pytest.approx(twice.toPandas()["x"].tolist(), nan_ok=True)
    present = pd.Series([1.0, 4.0, 10.0, 1.0, -2.0])
    lo, hi = present.quantile(0.1), present.quantile(0.9)
    vals = once.toPandas()["x"].dropna()
    assert vals.min() == pytest.approx(lo) and vals.max() == pytest.approx(hi)


def test_log_transform_negative_to_zero(small):
    out = prep.apply_step(small, {"op": "log_transform", "columns": ["x"]}).toPandas()["x"].tolist()
    assert out[-1] == 0.0 and out[1] is None or np.isnan(out[1])


def test_drop_missing_rows_unknown_column_fails(small):
    with pytest.raises(ValueError):
        prep.apply_step(small, {"op": "drop_missing_rows", "columns": ["nope"]})


def test_recipe_runs_in_order_and_dedupes(small):
    out, lines = prep.run_recipe(small, [{"op": "impute_median", "columns": ["x"]}, {"op": "no_such_op"},
                                         {"op": "drop_columns", "columns": ["k"]}])
    assert out.columns == ["x", "s"]
    assert out.count() == len(set((r[0] if r[0] == r[0] else None, r[1]) for r in ROWS)) - 1
    assert lines[1].startswith("skipped")
