"""Target, quality and advice jobs built on a table profile."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabscope.operators import columns as cols
from tabscope.operators import rules
from tabscope.operators.groups import group_quality
from tabscope.operators.profile import TableProfile, imbalance, task_type_for
from tabscope.plans import job
from tabscope.sources.tables import LISTINGS, PAYMENTS, raw_tables, read_table

PAYMENTS_TARGET = "fraud"
LISTINGS_TARGET = "price"


def payments_profile(spark: SparkSession, base_dir: str, depth: str = "standard",
                     quantiles: bool = False) -> TableProfile:
    return TableProfile(read_table(spark, base_dir, PAYMENTS), target=PAYMENTS_TARGET, depth=depth,
                        quantiles=quantiles)


def listings_profile(spark: SparkSession, base_dir: str, depth: str = "standard") -> TableProfile:
    return TableProfile(read_table(spark, base_dir, LISTINGS), target=LISTINGS_TARGET, depth=depth)


@job
def target_autodetect(spark: SparkSession, base_dir: str) -> DataFrame:
    """Likely prediction target of each raw data set and the rule that chose it."""
    rows = []
    for name, df in raw_tables(spark, base_dir).items():
        target, rule = TableProfile(df).target_detection
        rows.append((name, target, rule))
    return spark.createDataFrame(rows, "table_name string, target_column string, rule int")


def _target_task_rows(df: DataFrame, table: str, targets: list[str]) -> list[tuple]:
    metas = {m.name: m for m in cols.column_types(df)}
    sub = df.select(*[F.col(f"`{t}`") for t in targets])
    distinct = {r["column_name"]: r["unique_count"] for r in cols.distinct_counts(sub).collect()}
    nn_row = sub.agg(*[F.count(F.col(f"`{t}`")).alias(t) for t in targets]).first()
    out = []
    for t in targets:
        d = int(distinct.get(t, 0))
        all_null = nn_row[t] == 0
        lt = metas[t].logical_type
        out.append((table, t, d, task_type_for(lt, d, all_null, 20), task_type_for(lt, d, all_null, 10)))
    return out


@job
def task_type(spark: SparkSession, base_dir: str) -> DataFrame:
    """Learning task of candidate targets by the server (20) and client (10) thresholds."""
    tables = raw_tables(spark, base_dir)
    rows = (_target_task_rows(tables[PAYMENTS], PAYMENTS, ["fraud", "channel"])
            + _target_task_rows(tables[LISTINGS], LISTINGS, ["price", "energy_label"]))
    return spark.createDataFrame(rows, "table_name string, target_column string, distinct_count long, "
                                       "task_type string, client_task_type string")


@job
def class_balance(spark: SparkSession, base_dir: str) -> DataFrame:
    """Class counts of fraud with imbalance ratio, severity and strategy."""
    df = read_table(spark, base_dir, PAYMENTS)
    counts = (df.where(F.col(PAYMENTS_TARGET).isNotNull())
              .groupBy(F.col(PAYMENTS_TARGET).cast("string").alias("class_value")).count())
    # The class table is one row per class: small enough to rank on the driver.
    rows = counts.orderBy(F.desc("count"), "class_value").collect()
    ratio, severity, strategy = imbalance([r["count"] for r in rows])
    out = [(r["class_value"], int(r["count"]), i, ratio, severity, strategy) for i, r in enumerate(rows, 1)]
    return spark.createDataFrame(out, "class_value string, count long, rank int, imbalance_ratio double, "
                                      "severity string, strategy string")


@job
def leakage_candidates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Features whose top-10 correlation with fraud exceeds 0.95 in absolute value."""
    p = payments_profile(spark, base_dir)
    top = p.top_correlations
    leak, _ = _leak_and_top(p)
    rows = []
    for feat in leak:
        best = max(abs(r["correlation"]) for r in top
                   if {r["column1"], r["column2"]} == {feat, PAYMENTS_TARGET})
        rows.append((feat, round(best, 4)))
    return spark.createDataFrame(rows, "feature string, max_abs_correlation double")


def _leak_and_top(p: TableProfile):
    from tabscope.operators.profile import target_features
    return target_features(p.top_correlations, p.target)


@job
def target_top_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Non-leaking features most correlated with fraud."""
    p = payments_profile(spark, base_dir)
    _, top = _leak_and_top(p)
    rows = [(i, t["feature"], t["correlation"], t["method"]) for i, t in enumerate(top, 1)]
    return spark.createDataFrame(rows, "rank int, feature string, correlation double, method string")


@job
def quality_score(spark: SparkSession, base_dir: str) -> DataFrame:
    """Data quality score of card_payments with its four parts and a grade."""
    q = rules.quality_score(payments_profile(spark, base_dir, depth="quick"))
    return spark.createDataFrame(
        [(q["overall"], q["grade"], q["completeness"], q["uniqueness"], q["consistency"], q["validity"])],
        "overall double, grade string, completeness double, uniqueness double, consistency double, "
        "validity double")


@job
def profile_warnings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Data quality warnings of card_payments with their message texts."""
    w = rules.warnings(payments_profile(spark, base_dir, depth="quick"))
    return spark.createDataFrame([(x["seq"], x["column_name"], x["rule"], x["message"]) for x in w],
                                 "seq int, column_name string, rule string, message string")


@job
def merchant_quality_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Data quality of every merchant's payments, as if each merchant had uploaded a file of its own."""
    payments = read_table(spark, base_dir, PAYMENTS)
    return group_quality(payments, "merchant_id", cols.column_types(payments))


@job
def profile_recommendations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Prioritised preparation recommendations for card_payments with target fraud."""
    recs = rules.recommendations(payments_profile(spark, base_dir))
    return spark.createDataFrame(
        [(r["seq"], r["priority"], r["category"], r["column_name"], r["message"], r["action"]) for r in recs],
        "seq int, priority string, category string, column_name string, message string, action string")


@job
def prep_advice(spark: SparkSession, base_dir: str) -> DataFrame:
    """Preparation operations suggested for card_payments (target fraud excluded)."""
    p = payments_profile(spark, base_dir, depth="quick", quantiles=True)
    task = (p.target_analysis or {}).get("task_type")
    adv = rules.prep_advice(p, PAYMENTS_TARGET, task)
    return spark.createDataFrame([(a["seq"], a["op"], a["priority"], a["columns"]) for a in adv],
                                 "seq int, op string, priority string, columns array<string>")


@job
def data_assessment(spark: SparkSession, base_dir: str) -> DataFrame:
    """Traits of card_payments that steer model choice."""
    a = rules.data_assessment(payments_profile(spark, base_dir))
    return spark.createDataFrame(
        [(a["num_rows"], a["num_columns"], a["is_small"], a["is_high_dimensional"], a["high_cardinality_cols"],
          a["skewed_features"], a["missing_cols"], a["max_abs_correlation"])],
        "num_rows long, num_columns int, is_small boolean, is_high_dimensional boolean, "
        "high_cardinality_cols int, skewed_features int, missing_cols int, max_abs_correlation double")


@job
def model_ranking(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rule-based model ranking for the regression target price of home_listings."""
    df = read_table(spark, base_dir, LISTINGS)
    (_, _, d, task, _), = _target_task_rows(df, LISTINGS, [LISTINGS_TARGET])
    ranked = rules.model_ranking(task, df.count())
    return spark.createDataFrame(
        [(r["rank"], r["algorithm"], r["complexity"], r["speed"], r["n_estimators"]) for r in ranked],
        "rank int, algorithm string, complexity string, speed string, n_estimators int")


@job
def model_concerns(spark: SparkSession, base_dir: str) -> DataFrame:
    """Modelling concerns raised for card_payments with target fraud."""
    c = rules.concerns(payments_profile(spark, base_dir))
    return spark.createDataFrame([(x["concern"], x["column_name"]) for x in c],
                                 "concern string, column_name string")


@job
def problem_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """One-line problem statement per raw data set."""
    rows = []
    for name, df in raw_tables(spark, base_dir).items():
        p = TableProfile(df)
        target, _ = p.target_detection
        task = None
        if target is not None:
            (_, _, _, task, _), = _target_task_rows(df, name, [target])
        n_rows, n_cols = p.num_rows, p.num_columns
        rows.append((name, target, task, n_rows, n_cols, rules.problem_summary(target, task, n_rows, n_cols)))
    return spark.createDataFrame(rows, "table_name string, target_column string, task_type string, "
                                       "num_rows long, num_columns int, summary string")
