"""Profile store jobs: current rows, history, search, similarity, text
summaries and vectors, deletes, result reuse and model listings."""

from __future__ import annotations

from pyspark.ml.feature import HashingTF, Normalizer, RegexTokenizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabscope.functions.text import format_fixed1_udf
from tabscope.operators import store
from tabscope.plans import job
from tabscope.session import dataset_key
from tabscope.sources.tables import read_table

HISTORY_USER = 1000000
VECTOR_SIZE = 1536


def _profiles(spark, base_dir):
    return read_table(spark, base_dir, "profiles")


@job
def store_profile_upsert(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current profile store from the write log: newest write per (user, hash)."""
    cur = store.current_profiles(_profiles(spark, base_dir), with_count=True)
    out = cur.select("user_id", "file_hash", "profile_id", "file_name", "file_format", "num_rows", "num_columns",
                     "result", "preprocessing_ops", "created_at", "saved_at",
                     F.col("write_count").cast("long").alias("write_count"))
    path = store.store_path(spark, dataset_key(base_dir), "profiles_current")
    out.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


@job
def suggestion_upsert(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current suggestion per profile: the newest replaces older ones."""
    sug = read_table(spark, base_dir, "suggestions")
    cur = store.latest_per_key(sug, ["profile_id"], ["created_at", "suggestion_id"], "suggestion_count",
                               distinct_rows=False)
    out = cur.select("profile_id", "suggestion_id", "user_id", "task_type", "result", "created_at",
                     F.col("suggestion_count").cast("long").alias("suggestion_count"))
    path = store.store_path(spark, dataset_key(base_dir), "suggestions_current")
    out.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


@job
def history_page(spark: SparkSession, base_dir: str, user_id: int = HISTORY_USER, limit: int = 20,
                 offset: int = 20) -> DataFrame:
    """One page of a user's current profiles, newest first."""
    cur = store.current_profiles(_profiles(spark, base_dir))
    return store.history_page(cur, user_id, limit, offset).select(
        "rn", "profile_id", "file_name", "file_format", "num_rows", "num_columns", "created_at")


@job
def history_search(spark: SparkSession, base_dir: str, user_id: int = HISTORY_USER,
                   text: str = "KA") -> DataFrame:
    """A user's current profiles whose file name contains ``text``, ignoring case."""
    cur = store.current_profiles(_profiles(spark, base_dir))
    return (cur.where((F.col("user_id") == user_id) & F.lower("file_name").contains(text.lower()))
            .select("profile_id", "file_name", "created_at"))


@job
def similar_profiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Five most similar same-owner profiles of every embedded profile (exact)."""
    return store.similar_profiles(_profiles(spark, base_dir), read_table(spark, base_dir, "profile_vectors"))


@job
def similar_profiles_approx(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate five nearest same-owner profiles through an index of cells."""
    return store.similar_profiles_indexed(_profiles(spark, base_dir), read_table(spark, base_dir, "profile_vectors"))


def _num_text(path: str):
    """A JSON number as it is written in the document."""
    return F.get_json_object(F.col("result"), path)


def _fixed1(path: str):
    v = F.get_json_object(F.col("result"), path).try_cast("double")
    return format_fixed1_udf(v)


def profile_summaries(current: DataFrame) -> DataFrame:
    """``profile_id, summary`` composed from each current profile's result JSON."""
    r = F.col("result")
    # concat is null when any part is null, so a sentence without its inputs drops out.
    dataset = F.concat(F.lit("Dataset: "), _num_text("$.num_rows"), F.lit(" rows, "),
                       _num_text("$.num_columns"), F.lit(" columns, format="),
                       F.get_json_object(r, "$.file_format"), F.lit("."))
    quality = F.concat(F.lit("Quality: "), _num_text("$.quality_score.overall"), F.lit("/100 grade "),
                       F.get_json_object(r, "$.quality_score.grade"), F.lit("."))
    missing = F.when(_fixed1("$.missing_cells_pct").isNotNull(),
                     F.concat(F.lit("Missing cells: "), _fixed1("$.missing_cells_pct"), F.lit("%.")))
    dups = F.when(_fixed1("$.duplicate_rows_pct").isNotNull(),
                  F.concat(F.lit("Duplicate rows: "), _fixed1("$.duplicate_rows_pct"), F.lit("%.")))
    types = F.from_json(F.get_json_object(r, "$.columns"), "array<struct<type:string>>")
    n_num = F.size(F.filter(types, lambda c: c["type"].isin("integer", "float")))
    n_cat = F.size(F.filter(types, lambda c: c["type"].isin("string", "categorical")))
    n_dt = F.size(F.filter(types, lambda c: c["type"] == "datetime"))
    type_mix = F.when(types.isNotNull(), F.concat(
        F.lit("Column types: "), n_num.cast("string"), F.lit(" numeric, "), n_cat.cast("string"),
        F.lit(" categorical, "), n_dt.cast("string"), F.lit(" datetime.")))
    task = F.get_json_object(r, "$.target_analysis.task_type")
    ratio = F.get_json_object(r, "$.target_analysis.imbalance_ratio").try_cast("double")
    ratio_txt = F.when(ratio.isNotNull() & (ratio != 0),
                       F.concat(F.lit(" Imbalance ratio: "), format_fixed1_udf(ratio), F.lit(":1.")))
    task_s = F.when(task.isNotNull(), F.concat(F.lit("Task type: "), task, F.lit("."),
                                               F.coalesce(ratio_txt, F.lit(""))))
    msgs = F.from_json(F.get_json_object(r, "$.recommendations"), "array<struct<message:string>>")
    texts = F.slice(F.filter(F.transform(msgs, lambda m: m["message"]),
                             lambda m: m.isNotNull() & (m != "")), 1, 3)
    recs = F.when(F.size(texts) > 0, F.concat(F.lit("Top recommendations: "), F.array_join(texts, "; "),
                                              F.lit(".")))
    summary = F.concat_ws(" ", dataset, quality, missing, dups, type_mix, task_s, recs)
    return current.select("profile_id", summary.alias("summary"))


@job
def profile_text(spark: SparkSession, base_dir: str) -> DataFrame:
    """One-paragraph summary text of each current stored profile."""
    return profile_summaries(store.current_profiles(_profiles(spark, base_dir)))


def text_vectors(summaries: DataFrame, size: int = VECTOR_SIZE) -> DataFrame:
    """``profile_id, embedding``: hashed bag of words, L2-normalised (offline,
    deterministic, independent of word order)."""
    tok = RegexTokenizer(inputCol="summary", outputCol="_words", pattern=r"\s+", toLowercase=True)
    tf = HashingTF(inputCol="_words", outputCol="_tf", numFeatures=size)
    norm = Normalizer(inputCol="_tf", outputCol="_unit", p=2.0)
    out = norm.transform(tf.transform(tok.transform(summaries.fillna({"summary": ""}))))
    return out.select("profile_id", vector_to_array("_unit", "float32").alias("embedding"))


@job
def profile_text_vector(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fixed-length unit vector of each profile summary; written to the store."""
    vec = text_vectors(profile_summaries(store.current_profiles(_profiles(spark, base_dir))))
    vec = vec.select("profile_id", F.transform("embedding", lambda x: F.coalesce(x, F.lit(0.0)).cast("float"))
                     .alias("embedding"))
    path = store.store_path(spark, dataset_key(base_dir), "profile_text_vectors")
    vec.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


STORE_TABLES = ("suggestions", "profile_vectors", "trained_models", "profiles")


@job
def delete_cascade(spark: SparkSession, base_dir: str, file_format: str = "xlsx") -> DataFrame:
    """Delete profiles whose latest write has ``file_format`` and every row that
    hangs off them; children are written before the profiles."""
    profiles = _profiles(spark, base_dir)
    doomed = (store.latest_profile_writes(profiles.select("profile_id", "saved_at", "file_format"))
              .where(F.col("file_format") == file_format).select("profile_id"))
    rows = []
    for name in STORE_TABLES:
        table = read_table(spark, base_dir, name)
        kept = table.join(doomed, "profile_id", "left_anti")
        path = store.store_path(spark, dataset_key(base_dir), "after_delete", name)
        kept.write.mode("overwrite").parquet(path)
        before = table.count()
        after = spark.read.parquet(path).count()
        rows.append((name, before, before - after, after))
    return spark.createDataFrame(rows, "table_name string, rows_before long, rows_deleted long, rows_after long")


@job
def upload_content_hash(spark: SparkSession, base_dir: str) -> DataFrame:
    """SHA-256 of each upload and the first upload of the same bytes by the same user."""
    return store.first_uploads(store.content_hashes(read_table(spark, base_dir, "upload_files")))


@job
def profile_reuse_lookup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whether each upload can reuse a result of the same bytes by the same user from the last 24 hours."""
    return store.reuse_lookup(store.content_hashes(read_table(spark, base_dir, "upload_files")))


@job
def trained_model_listing(spark: SparkSession, base_dir: str, user_id: int = HISTORY_USER) -> DataFrame:
    """A user's trained models with their headline metric, newest first."""
    tm = read_table(spark, base_dir, "trained_models").where(F.col("user_id") == user_id)
    m = F.col("metrics")
    failed = F.get_json_object(m, "$.error").isNotNull() | F.coalesce(
        F.array_contains(F.json_object_keys(m), "error"), F.lit(False))
    metric = F.when(F.col("task_type") == "regression", F.get_json_object(m, "$.r2")) \
        .when(F.col("task_type").contains("classification"), F.get_json_object(m, "$.accuracy"))
    out = tm.select("model_id", "profile_id", "model_name", "task_type",
                    F.when(~failed, metric.try_cast("double")).alias("primary_metric"), failed.alias("failed"),
                    "training_time_s", "created_at")
    ranked = store.global_positions(out, [-F.unix_micros("created_at"), -F.col("model_id")])
    return ranked.select(F.col("pos").alias("rn"), "model_id", "profile_id", "model_name", "task_type",
                         "primary_metric", "failed", "training_time_s", "created_at")


@job
def reprofile_merge(spark: SparkSession, base_dir: str) -> DataFrame:
    """Merge re-profiled statistics of cleaned data into each stored profile,
    keeping score, grade and target from the original profile; the whole store is
    written anew, merged profiles under their own profile_id."""
    cleaned = F.col("preprocessed_result")
    merged = store.latest_profile_writes(_profiles(spark, base_dir)).withColumn(
        "result", F.when(cleaned.isNotNull(), store.merged_results("result", cleaned)).otherwise(F.col("result")))
    path = store.store_path(spark, dataset_key(base_dir), "profiles_merged")
    merged.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path).where(cleaned.isNotNull()).select(
        "profile_id",
        F.get_json_object(cleaned, "$.num_rows").try_cast("long").alias("num_rows"),
        F.get_json_object(cleaned, "$.num_columns").try_cast("int").alias("num_columns"),
        F.get_json_object(cleaned, "$.missing_cells_pct").try_cast("double").alias("missing_cells_pct"),
        F.get_json_object("result", "$.quality_score.overall").try_cast("double").alias("quality_overall"),
        F.get_json_object("result", "$.quality_score.grade").alias("grade"),
        F.get_json_object("result", "$.target_analysis.target_column").alias("target_column"),
        F.json_array_length("preprocessing_ops").cast("int").alias("ops_count"))


@job
def target_override(spark: SparkSession, base_dir: str, target_column: str = "target",
                    task_type: str = "binary_classification", time_column: str | None = "created_at",
                    user_id: int = HISTORY_USER) -> DataFrame:
    """Apply a confirmed target, task type and time column to a user's current
    profiles; the time column is dropped from the feature list unless the task
    is time series."""
    cur = store.current_profiles(_profiles(spark, base_dir)).where(F.col("user_id") == user_id)
    names = F.transform(F.from_json(F.get_json_object("result", "$.columns"), "array<struct<name:string>>"),
                        lambda c: c["name"])
    keep_time = task_type == "time_series"
    features = F.filter(names, lambda n: (n != F.lit(target_column))
                        & (F.lit(keep_time) | (n != F.lit(time_column or ""))))
    out = cur.select("profile_id", F.lit(target_column).alias("target_column"), F.lit(task_type).alias("task_type"),
                     F.lit(time_column).alias("time_column"),
                     F.lit(not keep_time and time_column is not None).alias("time_column_dropped"),
                     features.alias("feature_columns"))
    path = store.store_path(spark, dataset_key(base_dir), "profile_overrides")
    out.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)
