"""Evaluation, chart and row-level jobs that need no trained model."""

from __future__ import annotations

import functools

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabscope.functions.stats import nan_to_null
from tabscope.operators import evaluate as ev
from tabscope.operators import features as feat
from tabscope.operators.columns import text_value_counts
from tabscope.plans import job
from tabscope.sources.tables import LISTINGS, PAYMENTS, read_table


def _payments(spark, base_dir):
    return read_table(spark, base_dir, PAYMENTS)


def _listings(spark, base_dir):
    return read_table(spark, base_dir, LISTINGS)


@job
def multiclass_roc(spark: SparkSession, base_dir: str) -> DataFrame:
    """ROC curve of every energy label, scored by its share among the listings of the same building year."""
    counts = (_listings(spark, base_dir).where("energy_label is not null")
              .groupBy("year_built", "energy_label").agg(F.count("*").alias("weight")))
    # A building year has as many entries as there are labels.
    years = counts.groupBy("year_built").agg(F.sum("weight").alias("n"), F.collect_list(F.struct("energy_label", "weight")).alias("labels"))
    shares = F.map_from_entries(F.transform("labels", lambda x: F.struct(x["energy_label"], x["weight"] / F.col("n"))))
    rows = years.select(shares.alias("scores"), F.explode("labels").alias("row")).select("scores", "row.*")
    return ev.class_roc(ev.class_score_groups(rows, "energy_label", "scores"))


# --- classification against a given prediction column ---------------------------------------

@job
def confusion_matrix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Confusion counts of disputed (as prediction) against the fraud label."""
    return ev.confusion_counts(_payments(spark, base_dir), F.col("fraud"), F.col("disputed"))


@job
def classification_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    """Accuracy, precision, recall and F1 of disputed against fraud."""
    grid = confusion_matrix(spark, base_dir).collect()
    s = ev.classification_summary(grid)
    return spark.createDataFrame([(round(s["accuracy"], 4), round(s["precision"], 4), round(s["recall"], 4),
                                   round(s["f1"], 4))],
                                 "accuracy double, precision double, recall double, f1 double")


@job
def classification_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-class precision, recall, F1 and support plus accuracy and averages."""
    grid = confusion_matrix(spark, base_dir).collect()
    classes, rep = ev.class_report_rows(grid)
    per, total = rep["per_class"], rep["total"]
    rows = [(c, round(per[c]["precision"], 4), round(per[c]["recall"], 4), round(per[c]["f1"], 4),
             per[c]["support"]) for c in classes]
    rows.append(("accuracy", None, None, round(rep["accuracy"], 4), total))
    k = len(classes) or 1
    macro = [sum(per[c][m] for c in classes) / k for m in ("precision", "recall", "f1")]
    rows.append(("macro avg", *[round(v, 4) for v in macro], total))
    wsum = total or 1
    weighted = [sum(per[c][m] * per[c]["support"] for c in classes) / wsum for m in ("precision", "recall", "f1")]
    rows.append(("weighted avg", *[round(v, 4) for v in weighted], total))
    return spark.createDataFrame(rows, "row_label string, precision double, recall double, f1 double, support long")


def _fraud_score_groups(spark, base_dir):
    df = _payments(spark, base_dir)
    return ev.score_groups(df, F.col("fraud"), F.col("txn_value"), F.col("fraud") == 1)


@job
def roc_auc(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact area under the ROC curve of txn_value as a score for fraud."""
    return ev.roc_auc(_fraud_score_groups(spark, base_dir))


@job
def roc_points(spark: SparkSession, base_dir: str) -> DataFrame:
    """ROC points of txn_value for fraud, one per distinct threshold."""
    return ev.roc_points(_fraud_score_groups(spark, base_dir))


# --- regression against a given estimate ----------------------------------------------------

@job
def regression_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    """Errors of assessed_value as an estimate of price."""
    return ev.regression_errors(_listings(spark, base_dir), F.col("price"), F.col("assessed_value"))


@job
def residuals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-listing actual, predicted and residual for charts."""
    df = _listings(spark, base_dir)
    a, p = nan_to_null(F.col("price")), nan_to_null(F.col("assessed_value"))
    return (df.select("listing_id", "listed_at", a.alias("actual"), p.alias("predicted"))
            .where(F.col("actual").isNotNull() & F.col("predicted").isNotNull())
            .withColumn("residual", F.col("predicted") - F.col("actual")))


@job
def linear_fit_exact(spark: SparkSession, base_dir: str) -> DataFrame:
    """Least squares fit of price on area_m2 with intercept."""
    return ev.linear_fit(_listings(spark, base_dir), F.col("price"), F.col("area_m2"))


@job
def ridge_fit_exact(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ridge fit of price on area_m2, penalty 1, unpenalised intercept."""
    return ev.ridge_fit(_listings(spark, base_dir), F.col("price"), F.col("area_m2"), alpha=1.0)


# --- chart aggregates -------------------------------------------------------------------------

def _numeric_long(df: DataFrame, names):
    types = {f.name: f.dataType for f in df.schema.fields}
    from tabscope.functions.types import clean_numeric
    structs = [F.struct(F.lit(n).alias("column_name"), clean_numeric(n, types[n]).alias("value")) for n in names]
    return df.select(F.inline(F.array(*structs))).where(F.col("value").isNotNull())


def _bins_10_to_30(n):
    """Bins of a numeric column chart: n // 20, between 10 and 30."""
    return F.least(F.lit(30), F.greatest(F.lit(10), F.floor(n / 20)))


def _bins_10_to_40(n):
    """Bins of the target chart: n // 20, between 10 and 40."""
    return F.least(F.lit(40), F.greatest(F.lit(10), F.floor(n / 20)))


def _bins_up_to_20(n):
    """Bins of a time chart: one per value, at most 20."""
    return F.least(F.lit(20), n)


@job
def numeric_histogram(spark: SparkSession, base_dir: str) -> DataFrame:
    """Equal-width histograms of txn_value and tenure_days."""
    long = _numeric_long(_payments(spark, base_dir), ["txn_value", "tenure_days"])
    return ev.equal_width_histogram(long, _bins_10_to_30).drop("n")


@job
def target_distribution(spark: SparkSession, base_dir: str) -> DataFrame:
    """Histogram of the regression target price with shares."""
    long = _numeric_long(_listings(spark, base_dir), ["price"])
    h = ev.equal_width_histogram(long, _bins_10_to_40)
    return h.select("bin", "lower", "upper", "count", F.round(F.col("count") * 100.0 / F.col("n"), 2).alias("pct"))


@job
def datetime_histogram(spark: SparkSession, base_dir: str) -> DataFrame:
    """Equal-width time histogram of txn_time (at most 20 bins)."""
    df = _payments(spark, base_dir)
    us = F.unix_micros("txn_time")
    long = df.select(F.lit("txn_time").alias("column_name"), us.cast("double").alias("value")) \
        .where(F.col("value").isNotNull())
    h = ev.equal_width_histogram(long, _bins_up_to_20)
    w = F.col("upper") - F.col("lower")
    lower_us = F.floor(F.col("lower")).cast("long")
    return h.select("bin", F.timestamp_micros(lower_us).alias("lower"),
                    F.timestamp_micros(F.floor(lower_us + w).cast("long")).alias("upper"), "count")


@job
def category_bars(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fifteen most frequent values of merchant_category, country and currency."""
    vc = text_value_counts(_payments(spark, base_dir), ["merchant_category", "country", "currency"])
    return ev.top_k_values(vc, 15)


TARGETS = {PAYMENTS: ["fraud", "channel", "installments"], LISTINGS: ["rooms", "energy_label"]}


@job
def target_charts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bars or histograms of the columns that users may want to predict."""
    charts = [ev.target_chart(read_table(spark, base_dir, table), target)
              .select(F.lit(table).alias("table_name"), F.lit(target).alias("target_column"), "*")
              for table, targets in TARGETS.items() for target in targets]
    return functools.reduce(DataFrame.unionByName, charts)


# --- row-level jobs ---------------------------------------------------------------------------

@job
def date_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Calendar parts of txn_time and of the posted_on booking-date text."""
    df = _payments(spark, base_dir).select("txn_ref", "ingest_ts", "txn_time", "posted_on")
    return feat.expand_dates(df, {"txn_time": None, "posted_on": ("yyyy-MM-dd", "dd/MM/yyyy")})


@job
def encode_target(spark: SparkSession, base_dir: str) -> DataFrame:
    """channel as integer class codes in code-point order (null channels dropped)."""
    df = _payments(spark, base_dir).select("txn_ref", "ingest_ts", "channel").where(F.col("channel").isNotNull())
    codes = feat.class_codes(df, "channel")
    return feat.attach_codes(df, "channel", codes).select(
        "txn_ref", "ingest_ts", F.col("channel").alias("class_text"), F.col("label"))


@job
def train_test_split(spark: SparkSession, base_dir: str) -> DataFrame:
    """Labelled card_payments rows split 80/20, stratified by fraud, seed 42."""
    df = _payments(spark, base_dir).where(F.col("fraud").isNotNull())
    out = feat.stratified_split(df, "fraud", test_fraction=0.2, seed=42)
    return out.select("txn_ref", "ingest_ts", "fraud", "split")


@job
def sample_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Reproducible sample of 10,000 card_payments rows (all rows when fewer)."""
    df = _payments(spark, base_dir).select("txn_ref", "ingest_ts", "txn_value", "fraud")
    return feat.exact_sample(df, 10_000, seed=42)


@job
def preview_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """First five card_payments rows by delivery time, nested values as JSON text."""
    df = _payments(spark, base_dir)
    top = df.orderBy("ingest_ts", "txn_ref").limit(5)
    from pyspark.sql import Window
    w = Window.orderBy("ingest_ts", "txn_ref")
    return top.select(F.row_number().over(w).cast("int").alias("rn"), "txn_ref", "ingest_ts", "txn_value",
                      "currency", F.to_json("device").alias("device"), F.to_json("risk_flags").alias("risk_flags"))
