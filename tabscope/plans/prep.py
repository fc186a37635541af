"""Preparation jobs: single operations, the payments cleaning recipe, the
advised recipe for listings, and the cleaned-data CSV export."""

from __future__ import annotations

import json
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabscope.functions.text import csv_field
from tabscope.operators import columns as cols
from tabscope.operators import prep, rules
from tabscope.operators.profile import TableProfile
from tabscope.plans import job
from tabscope.session import dataset_key, workspace
from tabscope.sources.tables import LISTINGS, PAYMENTS, read_table

log = logging.getLogger("tabscope.jobs")

PAY_KEY = ["txn_ref", "ingest_ts"]
LIST_KEY = ["listing_id", "listed_at"]


def _payments(spark, base_dir, *names):
    df = read_table(spark, base_dir, PAYMENTS)
    return df.select(*names) if names else df


def _listings(spark, base_dir, *names):
    df = read_table(spark, base_dir, LISTINGS)
    return df.select(*names) if names else df


@job
def prep_drop_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """card_payments with exact repeated rows removed."""
    return prep.apply_step(_payments(spark, base_dir), {"op": "drop_duplicates"})


@job
def prep_drop_missing_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """card_payments rows complete in txn_value, channel and customer_age."""
    names = ["txn_value", "channel", "customer_age"]
    df = _payments(spark, base_dir, *PAY_KEY, *names)
    return prep.apply_step(df, {"op": "drop_missing_rows", "columns": names})


@job
def prep_impute_median(spark: SparkSession, base_dir: str) -> DataFrame:
    """home_listings numeric gaps filled with exact column medians."""
    names = ["area_m2", "rooms", "year_built", "price"]
    df = _listings(spark, base_dir, *LIST_KEY, *names)
    out = prep.apply_step(df, {"op": "impute_median", "columns": names})
    return out.select(*LIST_KEY, *[F.col(n).cast("double").alias(n) for n in names])


@job
def prep_impute_mode(spark: SparkSession, base_dir: str) -> DataFrame:
    """home_listings null text filled with each column's most frequent value."""
    df = _listings(spark, base_dir)
    names = prep.default_categorical(df)
    return prep.apply_step(df.select(*LIST_KEY, *names), {"op": "impute_mode", "columns": names})


@job
def prep_impute_constant(spark: SparkSession, base_dir: str) -> DataFrame:
    """card_payments integer gaps filled with 0."""
    names = ["installments", "customer_age", "tenure_days"]
    df = _payments(spark, base_dir, *PAY_KEY, *names)
    return prep.apply_step(df, {"op": "impute_constant", "columns": names, "value": 0})


@job
def prep_one_hot(spark: SparkSession, base_dir: str) -> DataFrame:
    """installments replaced by one indicator column per value."""
    df = _payments(spark, base_dir, *PAY_KEY, "installments")
    return prep.apply_step(df, {"op": "one_hot_encode", "columns": ["installments"]})


@job
def prep_label_encode(spark: SparkSession, base_dir: str) -> DataFrame:
    """currency replaced by integer codes in code-point order of its texts."""
    df = _payments(spark, base_dir, *PAY_KEY, "currency")
    return prep.apply_step(df, {"op": "label_encode", "columns": ["currency"]})


@job
def prep_standard_scale(spark: SparkSession, base_dir: str) -> DataFrame:
    """area_m2 and price standardised with the population deviation."""
    df = _listings(spark, base_dir, *LIST_KEY, "area_m2", "price")
    return prep.apply_step(df, {"op": "standard_scale", "columns": ["area_m2", "price"]})


@job
def prep_minmax_scale(spark: SparkSession, base_dir: str) -> DataFrame:
    """area_m2 and price scaled to [0, 1]."""
    df = _listings(spark, base_dir, *LIST_KEY, "area_m2", "price")
    return prep.apply_step(df, {"op": "minmax_scale", "columns": ["area_m2", "price"]})


@job
def prep_log_transform(spark: SparkSession, base_dir: str) -> DataFrame:
    """txn_value and tenure_days as ln(1 + max(x, 0))."""
    df = _payments(spark, base_dir, *PAY_KEY, "txn_value", "tenure_days")
    return prep.apply_step(df, {"op": "log_transform", "columns": ["txn_value", "tenure_days"]})


@job
def prep_clip_outliers(spark: SparkSession, base_dir: str) -> DataFrame:
    """txn_value and customer_age clipped to their 1st and 99th percentiles."""
    df = _payments(spark, base_dir, *PAY_KEY, "txn_value", "customer_age")
    out = prep.apply_step(df, {"op": "clip_outliers", "columns": ["txn_value", "customer_age"],
                               "lower_pct": 1, "upper_pct": 99})
    return out.select(*PAY_KEY, *[F.col(n).cast("double").alias(n) for n in ("txn_value", "customer_age")])


@job
def prep_drop_columns(spark: SparkSession, base_dir: str) -> DataFrame:
    """home_listings without description and assessed_value (absent names ignored)."""
    return prep.apply_step(_listings(spark, base_dir),
                           {"op": "drop_columns", "columns": ["description", "assessed_value", "no_such_column"]})


# --- the payments cleaning recipe ---------------------------------------------------------

PAYMENTS_RECIPE = [
    {"op": "drop_duplicates"},
    {"op": "drop_columns", "columns": ["device", "risk_flags", "note", "batch_code", "legacy_score", "posted_on"]},
    {"op": "impute_median", "columns": ["txn_value", "customer_age"]},
    {"op": "impute_mode", "columns": ["currency"]},
    {"op": "label_encode", "columns": ["channel"]},
    {"op": "log_transform", "columns": ["txn_value"]},
    {"op": "clip_outliers", "columns": ["customer_age"], "lower_pct": 1, "upper_pct": 99},
]


def clean_and_store(spark: SparkSession, df: DataFrame, ops: list[dict], target: str,
                    out_path: str) -> tuple[DataFrame, list[str]]:
    """Run a recipe, write the cleaned table and return it read back."""
    cleaned, lines = prep.run_recipe(df, ops, target=target, dedupe_after=True, logger=log)
    cleaned.write.mode("overwrite").parquet(out_path)
    return spark.read.parquet(out_path), lines


def reprofile_summary(df: DataFrame, target: str) -> dict:
    """Re-profile statistics of a cleaned table (shape, missing, duplicates, columns)."""
    p = TableProfile(df, target=target, depth="standard")
    return {"num_rows": p.num_rows, "num_columns": p.num_columns, "missing_cells": p.shape["missing_cells"],
            "duplicate_rows": p.duplicates["duplicate_rows"], "missing_cells_pct": p.shape["missing_cells_pct"],
            "duplicate_rows_pct": p.duplicates["duplicate_pct"],
            "columns": p.columns, "correlations": p.top_correlations,
            "target_analysis": p.target_analysis}


def before_after(before: DataFrame, after: DataFrame) -> DataFrame:
    b = cols.missing_share(before).select(F.lit("before").alias("stage"), "*")
    a = cols.missing_share(after).select(F.lit("after").alias("stage"), "*")
    return b.unionByName(a).select("stage", "num_rows", "num_columns",
                                   F.col("missing_cells_pct").alias("missing_pct"))


def _cleaned_payments(spark: SparkSession, base_dir: str) -> tuple[DataFrame, DataFrame, list[str]]:
    raw = _payments(spark, base_dir)
    out_path = workspace(spark, "cleaned", dataset_key(base_dir), PAYMENTS)
    cleaned, lines = clean_and_store(spark, raw, PAYMENTS_RECIPE, "fraud", out_path)
    return raw, cleaned, lines


@job
def preprocess_payments(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clean card_payments with the fixed recipe, write it, re-profile it and
    merge the new statistics into the stored profile."""
    from tabscope.operators import store

    raw, cleaned, lines = _cleaned_payments(spark, base_dir)
    summary = reprofile_summary(cleaned, "fraud")
    store.record_preprocessing(spark, raw, PAYMENTS, PAYMENTS_RECIPE, summary, lines)
    before_after(raw, cleaned).write.mode("overwrite").parquet(
        workspace(spark, "cleaned", dataset_key(base_dir), PAYMENTS + "_before_after"))
    return cleaned


@job
def prep_before_after(spark: SparkSession, base_dir: str) -> DataFrame:
    """Shape and missing share of card_payments before and after the cleaning recipe."""
    raw, cleaned, _ = _cleaned_payments(spark, base_dir)
    return before_after(raw, cleaned)


def prepare_listings(spark: SparkSession, base_dir: str) -> tuple[DataFrame, list[dict], list[str]]:
    """Run the advised operations for home_listings in catalogue order and write the
    cleaned table; returns it with the operations and their log lines."""
    df = _listings(spark, base_dir)
    p = TableProfile(df, target="price", depth="quick")
    task = (p.target_analysis or {}).get("task_type")
    advice = rules.prep_advice(p, "price", task)
    chosen = sorted(advice, key=lambda a: prep.CATALOGUE.index(a["op"]))
    # Encoders get the columns their rule chose: few values one-hot, many values label codes.
    text_cols = [c for c in p.columns if c["type"] in rules.CATEGORICAL and c["name"] != "price"]
    encode_cols = {"one_hot_encode": [c["name"] for c in text_cols if c["unique_count"] <= rules.LOW_CARDINALITY],
                   "label_encode": [c["name"] for c in text_cols if c["unique_count"] > rules.LOW_CARDINALITY]}
    dropped = set(next((a["columns"] for a in chosen if a["op"] == "drop_columns"), None) or [])
    ops = []
    for a in chosen:
        spec = {"op": a["op"]}
        if a["columns"]:
            spec["columns"] = a["columns"]
        if a["op"] in encode_cols:
            spec["columns"] = [c for c in encode_cols[a["op"]] if c not in dropped]
        if a["op"] == "clip_outliers":
            spec.update(lower_pct=1, upper_pct=99)
        ops.append(spec)
    out_path = workspace(spark, "cleaned", dataset_key(base_dir), LISTINGS)
    cleaned, lines = clean_and_store(spark, df, ops, "price", out_path)
    return cleaned, ops, lines


@job
def auto_prepare_listings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Prepare home_listings as advised and re-profile the cleaned table; returns
    one row per applied step plus the re-profiled shape."""
    cleaned, _, lines = prepare_listings(spark, base_dir)
    summary = reprofile_summary(cleaned, "price")
    rows = [(i, line, None, None, None) for i, line in enumerate(lines, 1)]
    rows.append((len(lines) + 1, "reprofile", summary["num_rows"], summary["num_columns"],
                 summary["missing_cells_pct"]))
    return spark.createDataFrame(rows, "step int, operation string, num_rows long, num_columns int, "
                                       "missing_cells_pct double")


EXPORT_COLUMNS = ["listing_id", "city", "area_m2", "price"]


@job
def export_listings_csv(spark: SparkSession, base_dir: str) -> DataFrame:
    """Chosen home_listings columns as CSV lines with compact float text; the
    same lines are written as CSV files to the output folder."""
    df = _listings(spark, base_dir, *EXPORT_COLUMNS)
    types = {f.name: f.dataType for f in df.schema.fields}
    fields = [csv_field(F.col(n), types[n]) for n in EXPORT_COLUMNS]
    lines = df.select(F.lit(False).alias("is_header"), F.concat_ws(",", *fields).alias("line"))
    header = spark.createDataFrame([(True, ",".join(EXPORT_COLUMNS))], "is_header boolean, line string")
    out = header.unionByName(lines)
    folder = workspace(spark, "exports", dataset_key(base_dir), "home_listings_csv")
    (df.select(*[csv_field(F.col(n), types[n], quoted=False).alias(n) for n in EXPORT_COLUMNS])
     .write.mode("overwrite")
     .options(header=True, quote='"', escape='"', nullValue="", emptyValue="",
              ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False, lineSep="\n")
     .csv(folder))
    return out


def recipe_json(ops: list[dict]) -> str:
    return json.dumps(ops)
