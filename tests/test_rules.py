"""Rules on small profiles made up for the tests."""

from __future__ import annotations

from types import SimpleNamespace

import pytest

from tabscope.operators import rules


def column(name, kind="float", unique=30, missing=0.0, **stats):
    return {"name": name, "type": kind, "unique_count": unique, "missing_pct": missing,
            "missing_count": int(missing * 10), **stats}


def profile(*columns, rows=1000, missing=0.0, repeats=0, target=None, analysis=None, top=()):
    return SimpleNamespace(
        columns=list(columns), num_rows=rows, num_columns=len(columns), target=target, target_analysis=analysis,
        shape={"missing_cells_pct": missing}, top_correlations=list(top),
        duplicates={"duplicate_rows": repeats, "duplicate_pct": 100.0 * repeats / rows if rows else 0.0})


def analysis(**changes):
    return {"target_column": "y", "task_type": "binary_classification", "imbalance_severity": "severe",
            "imbalance_ratio": 12.0, "recommended_strategy": "class_weight", "leakage_candidates": ["twin"],
            "log_transform_recommended": False, "target_skewness": None, **changes}


def test_each_warning():
    p = profile(column("a", missing=50.0), column("b", missing=50.1), column("c", unique=1),
                column("d", "string", 950), column("e", skewness=-2.345), column("f", std=0.0, unique=2),
                column("g", "string", 900))
    assert [(w["seq"], w["column_name"], w["rule"]) for w in rules.warnings(p)] == [
        (1, "a", "missing_over_20"), (2, "b", "missing_over_50"), (3, "c", "constant"), (4, "d", "high_cardinality"),
        (5, "e", "skewed"), (6, "f", "zero_variance")]
    assert rules.warnings(p)[4]["message"] == "Column 'e' is highly skewed (skewness=-2.35)" or \
        rules.warnings(p)[4]["message"] == "Column 'e' is highly skewed (skewness=-2.34)"


def test_score_parts_and_empty_table():
    q = rules.quality_score(profile(column("a"), column("b", unique=1), missing=10.0, repeats=100))
    # One constant column of two: consistency 50; one warning: validity 85.
    assert q == {"overall": 78.8, "grade": "B", "completeness": 90.0, "uniqueness": 90.0, "consistency": 50.0,
                 "validity": 85.0}
    assert rules.quality_score(profile(rows=0)) == {
        "overall": 0.0, "grade": "D", "completeness": 0.0, "uniqueness": 0.0, "consistency": 0.0, "validity": 0.0}


def test_recommendations_by_priority():
    p = profile(column("a", missing=6.0), column("b", missing=60.0), column("c", unique=1), column("s", "string", 5),
                column("t", "string", 21), repeats=20, analysis=analysis())
    assert [(r["priority"], r["category"], r["column_name"]) for r in rules.recommendations(p)] == [
        ("high", "missing_data", "b"), ("high", "imbalance", "y"), ("high", "leakage", "twin"),
        ("medium", "missing_data", "a"), ("medium", "constant", "c"), ("medium", "duplicates", None),
        ("medium", "encoding", "t"), ("low", "encoding", "s")]


def test_preparation_advice():
    p = profile(column("y", unique=2, missing=80.0), column("a", missing=1.0, mean=1.0, p75=1.0, max=4.1, skewness=1.5),
                column("b", mean=-20.0), column("s", "string", 20, missing=1.0), column("t", "string", 1000),
                column("u", missing=51.0), missing=31.0, repeats=60, target="y")
    assert [(a["op"], a["priority"]) for a in rules.prep_advice(p)] == [
        ("drop_duplicates", "high"), ("drop_missing_rows", "medium"), ("impute_median", "high"),
        ("impute_mode", "high"), ("one_hot_encode", "medium"), ("label_encode", "medium"),
        ("log_transform", "medium"), ("clip_outliers", "medium"), ("standard_scale", "high"),
        ("drop_columns", "high")]
    assert rules.prep_advice(p)[-1]["columns"] == ["t", "u"]
    assert "standard_scale" not in [a["op"] for a in rules.prep_advice(p, task_type="regression")]
    assert len(rules.preparation_steps(p, None)) == 10
    assert rules.prep_advice(profile()) == []


def test_assessment_and_concerns():
    p = profile(column("k", unique=1), column("s", "string", 21), column("n", missing=11.0, skewness=2.1), rows=999,
                missing=10.1, analysis=analysis(), top=[{"correlation": -0.98765}, {"correlation": 0.5}])
    assert rules.data_assessment(p) == {
        "num_rows": 999, "num_columns": 3, "is_small": True, "is_high_dimensional": False,
        "high_cardinality_cols": 1, "skewed_features": 1, "missing_cols": 1, "max_abs_correlation": 0.9877}
    assert [(c["concern"], c["column_name"]) for c in rules.concerns(p)] == [
        ("small_dataset", None), ("class_imbalance", None), ("missing_values", None), ("leakage", None),
        ("high_cardinality", None), ("constant_column", "k")]


@pytest.mark.parametrize(("task", "rows", "last", "trees"), [
    ("regression", 999, "SVR", 200), ("regression", 1000, "SVR", 500),
    ("binary_classification", 5000, "Decision Tree", 200)])
def test_ranking(task, rows, last, trees):
    ranked = rules.model_ranking(task, rows)
    assert len(ranked) == 5 and ranked[-1]["algorithm"] == last and ranked[0]["n_estimators"] == trees
    assert rules.model_ranking("invalid_single_class", rows) == []
