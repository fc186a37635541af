"""Evaluation operators against brute force, and reproducible row selection."""

from __future__ import annotations

import itertools

import numpy as np
import pytest
from pyspark.sql import functions as F

from tabscope.operators import evaluate as ev
from tabscope.operators.features import exact_sample, stratified_split


@pytest.fixture(scope="module")
def scored(spark):
    rng = np.random.default_rng(5)
    rows = [(int(y), float(s)) for y, s in zip(rng.integers(0, 2, 400), np.round(rng.normal(size=400), 1))]
    rows += [(1, float("nan")), (None, 0.3), (0, None)]
    return spark.createDataFrame(rows, "y int, s double")


def _brute_auc(rows):
    pos = [s for y, s in rows if y == 1]
    neg = [s for y, s in rows if y == 0]
    wins = sum(1.0 if p > n else 0.5 if p == n else 0.0 for p, n in itertools.product(pos, neg))
    return wins / (len(pos) * len(neg))


def test_auc_matches_brute_force_and_negation(scored):
    rows = [(r["y"], r["s"]) for r in scored.collect()
            if r["y"] is not None and r["s"] is not None and r["s"] == r["s"]]
    g = ev.score_groups(scored, F.col("y"), F.col("s"), F.col("y") == 1)
    auc = ev.roc_auc(g).first()
    assert auc["auc"] == pytest.approx(round(_brute_auc(rows), 4))
    g2 = ev.score_groups(scored, F.col("y"), -F.col("s"), F.col("y") == 1)
    assert auc["auc"] + ev.roc_auc(g2).first()["auc"] == pytest.approx(1.0, abs=2e-4)


def test_roc_points_monotone(scored):
    g = ev.score_groups(scored, F.col("y"), F.col("s"), F.col("y") == 1)
    pts = ev.roc_points(g).orderBy(F.desc("threshold")).collect()
    tpr = [p["tpr"] for p in pts]
    fpr = [p["fpr"] for p in pts]
    assert tpr == sorted(tpr) and fpr == sorted(fpr) and (tpr[-1], fpr[-1]) == (1.0, 1.0)


def test_confusion_grid_and_zero_division(spark):
    df = spark.createDataFrame([("a", "a"), ("a", "a"), ("b", "a")], "t string, p string")
    grid = ev.confusion_counts(df, F.col("t"), F.col("p")).collect()
    assert sorted((r["actual"], r["predicted"], r["count"]) for r in grid) == [
        ("a", "a", 2), ("a", "b", 0), ("b", "a", 1), ("b", "b", 0)]
    s = ev.classification_summary(grid)
    assert s["precision"] == 0.0 and s["recall"] == 0.0 and s["accuracy"] == pytest.approx(2 / 3)


def test_split_counts_and_reproducible(spark):
    rows = [(i % 7, i % 3) for i in range(500)] + [(1, 1)] * 40
    df = spark.createDataFrame(rows, "a int, label int")
    one = stratified_split(df, "label", 0.2, 42)
    two = stratified_split(df.repartition(13), "label", 0.2, 42)
    for lab in range(3):
        n = sum(1 for r in rows if r[1] == lab)
        assert one.where((F.col("label") == lab) & (F.col("split") == "test")).count() == int(np.floor(0.2 * n + 0.5))
    key = ["a", "label", "split"]
    assert sorted(map(tuple, one.select(key).collect())) == sorted(map(tuple, two.select(key).collect()))


def test_sample_exact_and_reproducible(spark):
    df = spark.createDataFrame([(i, i % 5) for i in range(300)] + [(7, 2)] * 10, "a int, b int")
    s1 = exact_sample(df, 50, 42).collect()
    s2 = exact_sample(df.repartition(9), 50, 42).collect()
    assert len(s1) == 50 and sorted(s1) == sorted(s2)
    assert exact_sample(df, 1000, 42).count() == 310


def test_regression_and_fits(spark):
    rng = np.random.default_rng(2)
    x = rng.normal(size=200)
    y = 3 * x + 1 + rng.normal(scale=0.1, size=200)
    df = spark.createDataFrame([(float(a), float(b)) for a, b in zip(x, y)] + [(None, 1.0), (float("nan"), 2.0)],
                               "x double, y double")
    lf = ev.linear_fit(df, F.col("y"), F.col("x")).first()
    slope, intercept = np.polyfit(x, y, 1)
    assert lf["slope"] == pytest.approx(slope) and lf["intercept"] == pytest.approx(intercept) and lf["n"] == 200
    rf = ev.ridge_fit(df, F.col("y"), F.col("x"), 1.0).first()
    sxx = ((x - x.mean()) ** 2).sum()
    sxy = ((x - x.mean()) * (y - y.mean())).sum()
    assert rf["slope"] == pytest.approx(sxy / (sxx + 1.0))


def test_feature_whitelist_and_scaled_flag(spark):
    from tabscope.operators import models as mdl

    assert mdl.already_scaled([{"op": "drop_duplicates"}, {"op": "minmax_scale", "columns": ["a"]}])
    assert not mdl.already_scaled([{"op": "log_transform"}])
    rows = [(float(i), float(i % 7), "x" if i % 2 else "y", i % 2) for i in range(60)]
    df = spark.createDataFrame(rows, "a double, b double, s string, y int")
    ts = mdl.prepare(df, "y", [], "binary_classification", stratify=True, features=["a", "s"])
    assert ts.spec.numeric == ["a"] and ts.spec.categorical == ["s"]


def test_target_charts_choose_bars_or_bins(spark):
    rows = [(i % 3, float(i), None if i % 5 == 0 else "bB"[i % 2], None) for i in range(400)]
    df = spark.createDataFrame(rows, "few int, many double, text string, none double")
    few = {r.position: r for r in ev.target_chart(df, "few").collect()}
    assert [(few[i].chart, few[i].label, few[i]["count"]) for i in (1, 2, 3)] == [("bars", "0", 134), ("bars", "1", 133), ("bars", "2", 133)]
    text = sorted(ev.target_chart(df, "text").collect(), key=lambda r: r.position)
    assert [(r.label, r["count"], r.pct) for r in text] == [("B", 160, 50.0), ("b", 160, 50.0)]
    bins = sorted(ev.target_chart(df, "many").collect(), key=lambda r: r.position)
    assert len(bins) == 20 and {r.chart for r in bins} == {"histogram"} and sum(r["count"] for r in bins) == 400
    assert (bins[0].lower, bins[-1].upper) == (0.0, 399.0) and ev.target_chart(df, "none").count() == 0
