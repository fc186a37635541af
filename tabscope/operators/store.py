"""The profile store: current rows from write logs, history pages, search,
similarity between stored profiles, cascading deletes and result reuse.

Latest-per-key selection is an aggregate (``max`` of a struct ordered by the
tie-break fields) so that a key written a huge number of times is combined
map-side instead of being sorted in one task.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabscope.operators.joins import lookup_join
from tabscope.operators.quantiles import ranked_values
from tabscope.session import checkpoint, path_exists, workspace

PROFILE_COLUMNS = ["profile_id", "user_id", "file_name", "file_hash", "file_format", "file_size", "num_rows",
                   "num_columns", "result", "preprocessing_ops", "preprocessed_result", "created_at", "saved_at"]


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str],
                   count_name: str | None = None, distinct_rows: bool = True) -> DataFrame:
    """One row per key: the row greatest in ``order`` (later fields break ties).

    With ``distinct_rows`` exact repeated rows count once.  ``count_name``
    adds the number of (distinct) rows per key.
    """
    base = df.dropDuplicates() if distinct_rows else df
    others = [c for c in base.columns if c not in keys and c not in order]
    packed = F.struct(*[F.col(c) for c in order], *[F.col(c) for c in others])
    aggs = [F.max(packed).alias("_latest")]
    if count_name:
        aggs.append(F.count(F.lit(1)).alias(count_name))
    out = base.groupBy(*keys).agg(*aggs)
    cols = [F.col(k) for k in keys] + [F.col(f"_latest.{c}").alias(c) for c in list(order) + others]
    if count_name:
        cols.append(F.col(count_name))
    return out.select(*cols)


def current_profiles(profiles: DataFrame, with_count: bool = False) -> DataFrame:
    """Current store: per (user_id, file_hash) the newest write (saved_at, then profile_id)."""
    out = latest_per_key(profiles, ["user_id", "file_hash"], ["saved_at", "profile_id"],
                         "write_count" if with_count else None)
    return out


def latest_profile_writes(profiles: DataFrame) -> DataFrame:
    """Per profile_id its latest write (greatest saved_at)."""
    return latest_per_key(profiles, ["profile_id"], ["saved_at"])


def global_positions(df: DataFrame, order: Sequence) -> DataFrame:
    """Add ``pos``: 1-based position of each row in ``order`` (columns, use
    ``F.desc``-free numeric keys), computed with distributed rank intervals
    rather than a single-partition window."""
    keyed = df.withColumn("_order", F.struct(*order)).withColumn("_k", F.lit(0))
    ranked = ranked_values(keyed.withColumn("cnt", F.lit(1)), ["_k"], "_order")
    return ranked.withColumn("pos", (F.col("rank_begin") + 1).cast("int")).drop(
        "_order", "_k", "cnt", "rank_begin", "rank_end")


def history_page(current: DataFrame, user_id: int, limit: int, offset: int) -> DataFrame:
    """Rows offset+1 .. offset+limit of a user's profiles, newest first."""
    if not 1 <= limit <= 100:
        raise ValueError("limit must be between 1 and 100")
    if offset < 0:
        raise ValueError("offset must be >= 0")
    mine = current.where(F.col("user_id") == F.lit(user_id))
    # Top (offset + limit) rows only: a bounded take-ordered, then positions.
    ordered = mine.orderBy(F.desc("created_at"), F.desc("profile_id")).limit(offset + limit)
    w = Window.orderBy(F.desc("created_at"), F.desc("profile_id"))
    return (ordered.withColumn("rn", F.row_number().over(w).cast("int"))
            .where(F.col("rn") > offset))


# --- similarity -----------------------------------------------------------------------

BLOCK_SIZE = 512


def _block_topk(k: int):
    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        q = pdf[pdf["side"] == 0]
        c = pdf[pdf["side"] == 1]
        if q.empty or c.empty:
            return pd.DataFrame({"profile_id": [], "neighbor_id": [], "score": []})
        qa = np.stack(q["vec"].to_numpy()).astype(np.float64)
        ca = np.stack(c["vec"].to_numpy()).astype(np.float64)
        qn = np.linalg.norm(qa, axis=1)
        cn = np.linalg.norm(ca, axis=1)
        with np.errstate(divide="ignore", invalid="ignore"):
            sim = (qa @ ca.T) / np.outer(qn, cn)
        qid = q["pid"].to_numpy()
        cid = c["pid"].to_numpy()
        rows_a, rows_b, rows_s = [], [], []
        rounded = np.round(sim, 4)
        for i in range(len(qid)):
            mask = (cid != qid[i]) & np.isfinite(rounded[i])
            if not mask.any():
                continue
            s = rounded[i][mask]
            ids = cid[mask]
            order = np.lexsort((ids, -s))[:k]
            rows_a.extend([qid[i]] * len(order))
            rows_b.extend(ids[order].tolist())
            rows_s.extend(s[order].tolist())
        return pd.DataFrame({"profile_id": np.array(rows_a, dtype=np.int64),
                             "neighbor_id": np.array(rows_b, dtype=np.int64),
                             "score": np.array(rows_s, dtype=np.float64)})
    return run


def _topk_in_blocks(queries: DataFrame, candidates: DataFrame, group_cols: Sequence[str], k: int,
                    block_size: int) -> DataFrame:
    """Best ``k`` candidates of each query by block pair of its group, unranked.

    Each pair of blocks is one pandas task that multiplies them and keeps only the
    ``k`` best per query, so no task holds more than two blocks and never all pairs.
    """
    keys = list(group_cols)
    sides = []
    for frame, blocks in ((queries, "_nq"), (candidates, "_nc")):
        count = F.greatest(F.lit(1), F.ceil(F.count(F.lit(1)) / F.lit(block_size))).cast("int")
        sides.append(frame.groupBy(*keys).agg(count.alias(blocks)))
    sizes = checkpoint(sides[0].join(sides[1], keys))

    def dealt(frame: DataFrame, own: str, other: str, names: tuple[str, str], side: int) -> DataFrame:
        return lookup_join(frame.select(*keys, "pid", "vec"), sizes, keys, salt_from="pid").select(
            *keys, F.pmod(F.xxhash64("pid"), F.col(own)).cast("int").alias(names[0]),
            F.explode(F.sequence(F.lit(0), F.col(other) - 1)).alias(names[1]), F.lit(side).alias("side"), "pid", "vec")

    pairs = dealt(queries, "_nq", "_nc", ("bi", "bj"), 0).unionByName(dealt(candidates, "_nc", "_nq", ("bj", "bi"), 1))
    return pairs.groupBy(*keys, "bi", "bj").applyInPandas(_block_topk(k), "profile_id long, neighbor_id long, score double")


def _ranked_neighbours(found: DataFrame, k: int) -> DataFrame:
    w = Window.partitionBy("profile_id").orderBy(F.desc("score"), F.asc("neighbor_id"))
    return (found.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= k)
            .select("profile_id", "rank", "neighbor_id", "score"))


def group_topk_cosine(vectors: DataFrame, group_cols: Sequence[str], k: int = 5, block_size: int = BLOCK_SIZE) -> DataFrame:
    """Exact top-``k`` cosine neighbours of each vector (``pid``, ``vec``) within its group."""
    return _ranked_neighbours(_topk_in_blocks(vectors, vectors, group_cols, k, block_size), k)


def embedded_profiles(profiles: DataFrame, vectors: DataFrame) -> DataFrame:
    """``pid, owner, vec``: latest vector of each profile that exists, with the
    owner of the profile's latest write."""
    owners = latest_profile_writes(profiles.select("profile_id", "user_id", "saved_at")) \
        .select("profile_id", F.col("user_id").alias("owner"))
    latest_vec = latest_per_key(vectors.select("profile_id", "embedded_at", "embedding"), ["profile_id"],
                                ["embedded_at"], distinct_rows=False)
    return (latest_vec.join(owners, "profile_id")
            .select(F.col("profile_id").alias("pid"), "owner",
                    F.col("embedding").cast("array<double>").alias("vec")))


def similar_profiles(profiles: DataFrame, vectors: DataFrame, k: int = 5) -> DataFrame:
    return group_topk_cosine(embedded_profiles(profiles, vectors), ["owner"], k)


def _likeness(vecs: pd.Series, centres: np.ndarray, cells: pd.Series) -> np.ndarray:
    """Cosine of each vector with the centres that its owner uses, -inf for the others."""
    rows = np.stack(vecs.to_numpy()).astype(np.float32)
    return np.where(np.arange(len(centres)) < cells.to_numpy()[:, None], rows @ centres.T, -np.inf)


def indexed_neighbours(emb: DataFrame, k: int = 5, cell_size: int = 64, probes: int = 8, most_cells: int = 1024) -> DataFrame:
    """Approximate top-``k`` cosine neighbours with the same ``owner``, by an index of cells.

    The index is a list of centres, at most ``most_cells`` vectors drawn by the hash
    of their ids.  An owner with n vectors uses the first n / ``cell_size`` of them,
    and each of its vectors lies in the cell of its nearest centre.  A query visits
    the ``probes`` nearest cells, and further ones while these hold fewer than 4 x
    ``k`` other vectors, so it finds something wherever there is something.  Scores
    of the neighbours are exact.
    """
    owners = emb.groupBy("owner").agg(F.count(F.lit(1)).alias("n"))
    cells = F.least(F.ceil(F.col("n") / cell_size), F.lit(most_cells)).cast("int")
    owners = checkpoint(owners.select("owner", cells.alias("cells")))
    needed = owners.agg(F.max("cells")).first()[0] or 0
    drawn = emb.orderBy(F.xxhash64("pid"), "pid").limit(needed).select("vec").collect()
    centres = np.array([r["vec"] for r in drawn], dtype=np.float32)
    centres /= np.maximum(np.linalg.norm(centres, axis=-1, keepdims=True), 1e-12)
    shared = emb.sparkSession.sparkContext.broadcast(centres)

    @F.pandas_udf("int")
    def nearest(vecs: pd.Series, cells: pd.Series) -> pd.Series:
        return pd.Series(_likeness(vecs, shared.value, cells).argmax(axis=1) if len(vecs) else [], dtype="int32")

    @F.pandas_udf("array<int>")
    def visited(vecs: pd.Series, cells: pd.Series, counts: pd.Series) -> pd.Series:
        out = []
        for row, number, held in zip(_likeness(vecs, shared.value, cells) if len(vecs) else [], cells, counts):
            size = np.zeros(number, dtype=np.int64)
            size[[c["cell"] for c in held]] = [c["n"] for c in held]
            order = np.argsort(-row[:number], kind="stable")
            order = order[size[order] > 0]
            # The query itself is one of those held.
            enough = np.searchsorted(np.cumsum(size[order]), 4 * k + 1) + 1
            out.append(order[:max(probes, enough)].astype(np.int32))
        return pd.Series(out, dtype=object)

    placed = checkpoint(lookup_join(emb, owners, ["owner"], salt_from="pid").withColumn("cell", nearest("vec", "cells")))
    counts = placed.groupBy("owner", "cell").agg(F.count(F.lit(1)).alias("n"))
    # At most ``most_cells`` entries for an owner.
    counts = counts.groupBy("owner").agg(F.collect_list(F.struct("cell", "n")).alias("held"))
    queries = (lookup_join(placed.drop("cell"), counts, ["owner"], salt_from="pid")
               .select("owner", "pid", "vec", F.explode(visited("vec", "cells", "held")).alias("cell")))
    return _ranked_neighbours(_topk_in_blocks(queries, placed, ["owner", "cell"], k, BLOCK_SIZE), k)


def similar_profiles_indexed(profiles: DataFrame, vectors: DataFrame, k: int = 5) -> DataFrame:
    """Approximate neighbours for large stores."""
    return indexed_neighbours(embedded_profiles(profiles, vectors), k)


# --- uploads --------------------------------------------------------------------------

def content_hashes(uploads: DataFrame) -> DataFrame:
    """``file_id, user_id, uploaded_at, file_hash`` for uploads with content."""
    return (uploads.where(F.col("content").isNotNull())
            .select("file_id", "user_id", "uploaded_at", F.sha2(F.col("content"), 256).alias("file_hash")))


def first_uploads(hashed: DataFrame) -> DataFrame:
    """Link each upload to the first upload of the same bytes by the same user."""
    first = hashed.groupBy("user_id", "file_hash").agg(
        F.min(F.struct("uploaded_at", "file_id")).getField("file_id").alias("first_file_id"))
    copies = hashed.groupBy("file_hash").agg(F.count(F.lit(1)).alias("copies"))
    return (hashed.join(first, ["user_id", "file_hash"]).join(copies, "file_hash")
            .select("file_id", "user_id", "file_hash", "first_file_id", "copies"))


REUSE_WINDOW_SECONDS = 24 * 3600


def reuse_lookup(hashed: DataFrame) -> DataFrame:
    """Whether an earlier upload of the same bytes by the same user lies within
    24 hours; the previous upload in (uploaded_at, file_id) order is the latest
    candidate, so one look back is enough."""
    w = Window.partitionBy("user_id", "file_hash").orderBy("uploaded_at", "file_id")
    prev = hashed.withColumn("_prev", F.lag(F.struct("uploaded_at", "file_id")).over(w))
    within = (F.col("_prev").isNotNull()
              & (F.col("_prev.uploaded_at") >= F.col("uploaded_at") - F.expr("INTERVAL 24 HOURS")))
    reused_from = F.when(within, F.col("_prev.file_id"))
    return prev.select("file_id", reused_from.isNotNull().alias("reused"), reused_from.alias("reused_from"))


# --- writes to the store ------------------------------------------------------------------

def store_path(spark: SparkSession, *parts: str) -> str:
    return workspace(spark, "store", *parts)


def content_key(df: DataFrame) -> str:
    """SHA-256 that depends on the columns and rows of a table, not on its place or row order.

    It covers the number of rows and two sums over 64-bit row hashes, so tables
    of any size are read once and nothing is sorted.
    """
    row = [F.col(f"`{c}`") for c in df.columns]
    sums = [F.sum(F.xxhash64(F.lit(seed), *row).cast("decimal(38,0)")) for seed in (1, 2)]
    found = df.agg(F.count(F.lit(1)), *sums).first()
    return hashlib.sha256(json.dumps([df.schema.jsonValue(), *map(str, found)]).encode()).hexdigest()


# What a re-profile of cleaned data leaves as it is in the stored profile.
KEPT_IN_MERGE = ("quality_score", "warnings", "recommendations")
# What users confirm about a target; the rest of its analysis is taken from the cleaned table.
CONFIRMED = ("target_column", "task_type", "time_column")


def _document(text: str | None) -> dict:
    try:
        found = json.loads(text or "{}")
    except json.JSONDecodeError:
        return {}
    return found if isinstance(found, dict) else {}


def merge_results(result: str | None, cleaned: str | None) -> str:
    """A stored profile document with the statistics of the cleaned table in place of its own.

    Text that is no JSON object counts as an empty document.
    """
    old, fresh = _document(result), {k: v for k, v in _document(cleaned).items() if k not in KEPT_IN_MERGE}
    known, found = (t if isinstance(t := d.get("target_analysis"), dict) else {} for d in (old, fresh))
    target = {k: v for k, v in found.items() if k not in CONFIRMED} | {k: v for k, v in known.items() if k in CONFIRMED}
    return json.dumps({**old, **fresh, **({"target_analysis": target} if fresh and target else {})})


@F.pandas_udf(T.StringType())
def merged_results(result: pd.Series, cleaned: pd.Series) -> pd.Series:
    return pd.Series([merge_results(a, b) for a, b in zip(result, cleaned)], dtype=object)


WRITE_SCHEMA = ("user_id long, file_name string, file_hash string, file_format string, num_rows long, num_columns int, "
                "result string, preprocessing_ops string, preprocessed_result string")


def append_profiles(writes: DataFrame) -> None:
    """Add profile writes (``WRITE_SCHEMA``) to the store.

    The store only grows by whole commits, so a reader or a crash never meets
    half a write; ``stored_profiles`` picks the newest write of each profile.
    """
    now = F.current_timestamp()
    (writes.select(F.xxhash64("user_id", "file_hash").alias("profile_id"), "*", now.alias("created_at"), now.alias("saved_at"))
     .write.mode("append").parquet(store_path(writes.sparkSession, "profile_writes")))


def stored_profiles(spark: SparkSession) -> DataFrame:
    """Current profile per user and content, with the time of its first write as ``created_at``."""
    writes = spark.read.parquet(store_path(spark, "profile_writes"))
    others = [c for c in writes.columns if c not in ("user_id", "file_hash", "created_at", "saved_at")]
    return (writes.groupBy("user_id", "file_hash")
            .agg(F.min("created_at").alias("created_at"), F.max(F.struct("saved_at", *others)).alias("newest"))
            .select("user_id", "file_hash", "created_at", "newest.*"))


def _write_profile(spark: SparkSession, row: dict) -> None:
    append_profiles(spark.createDataFrame([row], WRITE_SCHEMA))


def save_profile(spark: SparkSession, df: DataFrame, table: str, summary: dict, user_id: int = 0) -> None:
    """Store the profile of ``df``, one per user and content."""
    _write_profile(spark, {"user_id": user_id, "file_name": table, "file_hash": content_key(df), "file_format": "parquet",
                           "num_rows": summary.get("num_rows"), "num_columns": summary.get("num_columns"),
                           "result": json.dumps(summary, default=str), "preprocessing_ops": None,
                           "preprocessed_result": None})


def stored_result(spark: SparkSession, file_hash: str, user_id: int = 0) -> str | None:
    """The stored profile document of one user's table, named by its ``content_key``; None without one."""
    if not path_exists(spark, store_path(spark, "profile_writes")):
        return None
    found = stored_profiles(spark).where((F.col("user_id") == user_id) & (F.col("file_hash") == file_hash)).select("result").first()
    return found and found["result"]


def record_preprocessing(spark: SparkSession, raw: DataFrame, table: str, ops: list[dict], summary: dict,
                         lines: list[str], user_id: int = 0) -> None:
    """Merge the statistics of a cleaned table into the stored profile of the raw
    one, which is made when there is none, and keep the log lines of the run."""
    key, cleaned = content_key(raw), json.dumps(summary, default=str)
    old = stored_result(spark, key, user_id)
    _write_profile(spark, {"user_id": user_id, "file_name": table, "file_hash": key, "file_format": "parquet",
                           "num_rows": summary.get("num_rows"), "num_columns": summary.get("num_columns"),
                           "result": merge_results(old, cleaned),
                           "preprocessing_ops": json.dumps(ops), "preprocessed_result": cleaned})
    (spark.createDataFrame([(user_id, key, lines)], "user_id long, file_hash string, log_lines array<string>")
     .withColumn("saved_at", F.current_timestamp()).write.mode("append").parquet(store_path(spark, "preprocessing_runs")))
