"""Queries compared with their DuckDB twins on the mid-size tables."""

from __future__ import annotations

import math

import pandas as pd
import pytest

from conftest import duck
from tabscope.plans import advice, columns, evaluation, prep, store
from tabscope.plans.sql import load_oracle_sql

QUERIES = {
    "time_range": columns.time_range,
    "duplicate_rows": columns.duplicate_rows,
    "class_balance": advice.class_balance,
    "confusion_matrix": evaluation.confusion_matrix,
    "roc_auc": evaluation.roc_auc,
    "multiclass_roc": evaluation.multiclass_roc,
    "regression_metrics": evaluation.regression_metrics,
    "linear_fit_exact": evaluation.linear_fit_exact,
    "ridge_fit_exact": evaluation.ridge_fit_exact,
    "store_profile_upsert": store.store_profile_upsert,
    "suggestion_upsert": store.suggestion_upsert,
    "history_search": store.history_search,
    "prep_impute_constant": prep.prep_impute_constant,
    "prep_log_transform": prep.prep_log_transform,
    "prep_minmax_scale": prep.prep_minmax_scale,
    "column_stats_numeric": columns.column_stats_numeric,
    "history_page": store.history_page,
    "prep_impute_median": prep.prep_impute_median,
    "prep_label_encode": prep.prep_label_encode,
    "residuals": evaluation.residuals,
    "encode_target": evaluation.encode_target,
    "missing_by_column": columns.missing_by_column,
    "top_values_string": columns.top_values_string,
    "category_bars": evaluation.category_bars,
    "string_entropy": columns.string_entropy,
    "value_counts_small_int": columns.value_counts_small_int,
    "classification_metrics": evaluation.classification_metrics,
    "nested_column_summary": columns.nested_column_summary,
}


def _normalise(df: pd.DataFrame) -> pd.DataFrame:
    out = df.copy()
    for c in out.columns:
        if pd.api.types.is_datetime64_any_dtype(out[c]):
            out[c] = pd.to_datetime(out[c], utc=True).dt.tz_localize(None).astype("datetime64[us]")
        elif out[c].dtype == object:
            out[c] = out[c].map(lambda v: None if v is None or (isinstance(v, float) and math.isnan(v)) else v)
    out = out.sort_values(list(out.columns), kind="mergesort", na_position="last").reset_index(drop=True)
    return out


def _same(a: pd.DataFrame, b: pd.DataFrame) -> None:
    assert list(a.columns) == list(b.columns)
    assert len(a) == len(b)
    a, b = _normalise(a), _normalise(b)
    for c in a.columns:
        for x, y in zip(a[c], b[c]):
            if isinstance(x, float) or isinstance(y, float):
                if pd.isna(x) and pd.isna(y):
                    continue
                assert x == pytest.approx(y, rel=1e-6, abs=1e-6), c
            else:
                assert (pd.isna(x) and pd.isna(y)) or x == y, c


def test_every_sql_twin_has_a_query():
    assert set(load_oracle_sql()) <= set(QUERIES)


ODD_CHECKED = ["column_stats_numeric", "missing_by_column", "duplicate_rows", "time_range", "class_balance",
               "top_values_string", "prep_impute_median", "store_profile_upsert",
               "multiclass_roc"]


@pytest.mark.parametrize("name", ODD_CHECKED)
def test_query_matches_sql_on_odd_tables(spark, odd_dir, name):
    sql = load_oracle_sql()[name]
    expected = duck(odd_dir).execute(sql).df()
    got = QUERIES[name](spark, odd_dir).toPandas()
    _same(got[list(expected.columns)], expected)
