"""Correlations against pandas on small tables with ties and gaps."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pytest

from tabscope.functions import stats
from tabscope.functions.stats import correlation_p_value
from tabscope.operators import correlation as corr


@pytest.fixture(scope="module")
def frame():
    rng = np.random.default_rng(11)
    n = 300
    x = rng.integers(0, 20, n).astype(float)
    y = x * 0.5 + rng.normal(size=n)
    z = np.where(rng.random(n) < 0.1, np.nan, rng.exponential(size=n))
    b = (rng.random(n) < 0.3).astype(float)
    x[::17] = np.nan
    return pd.DataFrame({"x": x, "y": y, "z": z, "b": b})


def test_pearson_and_spearman_match_pandas(spark, frame):
    df = spark.createDataFrame(frame).repartition(5)
    pear = {(r["column1"], r["column2"]): r for r in corr.labelled_pearson(df).collect()}
    spear = {(r["column1"], r["column2"]): r for r in corr.reportable_spearman(df).collect()}
    for (a, b), r in pear.items():
        s = frame[[a, b]].dropna()
        assert r["n"] == len(s)
        assert r["r"] == pytest.approx(s[a].corr(s[b]), abs=1e-9)
        assert r["method"] == ("point_biserial" if (a == "b") != (b == "b") else "pearson")
    assert ("x", "b") not in spear and ("y", "b") not in spear
    for (a, b), r in spear.items():
        s = frame[[a, b]].dropna()
        assert r["r"] == pytest.approx(s[a].rank().corr(s[b].rank()), abs=1e-9)


def test_spearman_over_several_blocks(spark, frame, monkeypatch):
    monkeypatch.setattr(corr, "BLOCK_CELL_BITS", 0)
    wide = pd.concat([frame] * 9, ignore_index=True)
    wide["empty"] = np.nan
    found = corr.reportable_spearman(spark.createDataFrame(wide).coalesce(1)).collect()
    assert {(r["column1"], r["column2"]) for r in found} == {("x", "y"), ("x", "z"), ("y", "z")}
    for r in found:
        s = wide[[r["column1"], r["column2"]]].dropna()
        assert r["n"] == len(s)
        assert r["r"] == pytest.approx(s.iloc[:, 0].rank().corr(s.iloc[:, 1].rank()), abs=1e-9)


def test_spearman_moves_ranks_by_column_not_by_pair(spark):
    rows = spark.range(200).selectExpr(*[f"double((id * {k}) % 211) as v{k}" for k in range(1, 13)])
    cleaned = corr._cleaned(rows, corr.numeric_columns(rows)).selectExpr("*", "0L as block")
    assert corr._block_ranks(cleaned, range(12), []).count() == 12 * 200


def test_spearman_unchanged_by_increasing_transform(spark, frame):
    base = spark.createDataFrame(frame[["x", "y"]])
    moved = spark.createDataFrame(frame[["x", "y"]].assign(y=np.exp(frame["y"])))
    r1 = corr.reportable_spearman(base).first()["r"]
    r2 = corr.reportable_spearman(moved).first()["r"]
    assert r1 == pytest.approx(r2, abs=1e-12)


def test_p_value_known_values():
    # Two-sided p of r = 0.5 over 10 rows is about 0.1411.
    assert correlation_p_value(0.5, 10) == pytest.approx(0.1411, abs=1e-4)
    assert correlation_p_value(1.0, 10) == 0.0
    assert math.isnan(correlation_p_value(0.3, 2))


def test_constant_pair_is_not_reported(spark):
    df = spark.createDataFrame([(1.0, float(i)) for i in range(10)], "c double, v double")
    assert corr.labelled_pearson(df).count() == 0


def test_p_values_keep_their_digits_for_very_many_rows(monkeypatch):
    for t in (0.3, 1.0, 1.96, 4.0):
        near = stats.t_two_sided_p(t, 2_000_000)
        monkeypatch.setattr(stats, "NEARLY_NORMAL", 10 ** 9)
        assert abs(near - stats.t_two_sided_p(t, 2_000_000)) < 1e-8
        monkeypatch.undo()
    # 0.0455003 is the normal probability beyond two standard deviations.
    for n in (10 ** 10, 10 ** 12, 10 ** 14):
        assert abs(stats.correlation_p_value(2 / n ** 0.5, n) - 0.0455003) < 1e-7
