"""Exact quantiles with linear interpolation, distributed.

Spark's ``percentile`` aggregate merges one value->count map per group into a
single task, so its memory grows with the number of distinct values.  Here the
work is spread instead:

1. the input is reduced to distinct ``(key, value, count)`` rows (map-side
   combined, so a value held by a third of all rows is a single row);
2. those rows are range-partitioned on ``(key, value)`` and checkpointed, so
   partition ids are fixed even if a task is re-run;
3. per-partition totals (partitions x keys rows, small) give each partition's
   starting rank; a running sum inside each partition gives every distinct
   value its rank interval ``[begin, end)``;
4. the two order statistics around ``p * (n - 1)`` are found by a join with the
   small target table and interpolated.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tabscope.session import checkpoint


def value_counts(long_df: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """Distinct ``(keys, value)`` with their row counts; null values dropped."""
    return (long_df.where(F.col(value).isNotNull())
            .groupBy(*keys, value).agg(F.count(F.lit(1)).alias("cnt")))


def ranked_values(vc: DataFrame, keys: Sequence[str], value: str, count: str = "cnt",
                  num_partitions: int | None = None) -> DataFrame:
    """Add 0-based rank interval ``[rank_begin, rank_end)`` to each distinct value.

    Ranks count rows (a value with count c covers c ranks) in ascending value
    order within each key.
    """
    spark = vc.sparkSession
    parts = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = checkpoint(vc.repartitionByRange(parts, *keys, value)
                        .withColumn("_pid", F.spark_partition_id()))
    part_tot = ranged.groupBy("_pid", *keys).agg(F.sum(count).alias("_ptot"))
    starts = part_tot.withColumn(
        "_start",
        F.sum("_ptot").over(Window.partitionBy(*keys).orderBy("_pid")) - F.col("_ptot"))
    # One row per (partition, key): bounded by shuffle partitions x keys.
    starts = F.broadcast(starts.select("_pid", *keys, "_start"))
    running = Window.partitionBy("_pid", *keys).orderBy(value).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    return (ranged.join(starts, ["_pid", *keys])
            .withColumn("rank_end", F.col("_start") + F.sum(count).over(running))
            .withColumn("rank_begin", F.col("rank_end") - F.col(count))
            .drop("_pid", "_start"))


def running_totals(df: DataFrame, keys: Sequence[str], order: str, counts: Sequence[str]) -> DataFrame:
    """Add ``<count>_upto``: the sum of each count over the rows of the same keys up to this one in ``order``.

    Works as :func:`ranked_values` does, so a key with very many rows is spread over tasks.
    """
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = checkpoint(df.repartitionByRange(parts, *keys, order).withColumn("_pid", F.spark_partition_id()))
    earlier = Window.partitionBy(*keys).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    starts = ranged.groupBy("_pid", *keys).agg(*[F.sum(c).alias(f"_{c}") for c in counts])
    # One row per (partition, key): bounded by shuffle partitions x keys.
    starts = F.broadcast(starts.select("_pid", *keys, *[F.coalesce(F.sum(f"_{c}").over(earlier), F.lit(0)).alias(f"_{c}")
                                                        for c in counts]))
    inside = Window.partitionBy("_pid", *keys).orderBy(order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    joined = ranged.join(starts, ["_pid", *keys])
    return joined.select(*df.columns, *[(F.col(f"_{c}") + F.sum(c).over(inside)).alias(f"{c}_upto") for c in counts])


def exact_quantiles(vc: DataFrame, keys: Sequence[str], value: str, probs: Sequence[float],
                    count: str = "cnt") -> DataFrame:
    """Linear-interpolation quantiles per key.

    ``vc`` holds distinct values with counts.  Returns ``keys, prob, quantile``
    for every key with at least one value (pandas / numpy 'linear' method).
    """
    totals = vc.groupBy(*keys).agg(F.sum(count).alias("_n"))
    pos = F.col("prob") * (F.col("_n") - 1)
    targets = (totals.withColumn("prob", F.explode(F.array(*[F.lit(float(p)) for p in probs])))
               .withColumn("_lo", F.floor(pos).cast("long"))
               .withColumn("_hi", F.least(F.col("_lo") + 1, F.col("_n") - 1))
               .withColumn("_frac", pos - F.col("_lo")))
    wanted = (targets.select(*keys, F.col("_lo").alias("_r"))
              .union(targets.select(*keys, F.col("_hi").alias("_r"))).distinct())
    ranked = ranked_values(vc, keys, value, count)
    cond = [ranked[k] == wanted[k] for k in keys] + [
        ranked["rank_begin"] <= wanted["_r"], wanted["_r"] < ranked["rank_end"]]
    # The target table has at most 2 x len(probs) rows per key.
    at_rank = (ranked.join(F.broadcast(wanted), cond)
               .select(*[ranked[k] for k in keys], wanted["_r"], ranked[value].alias("_v")))
    lo = at_rank.select(*keys, F.col("_r").alias("_lo"), F.col("_v").alias("_vlo"))
    hi = at_rank.select(*keys, F.col("_r").alias("_hi"), F.col("_v").alias("_vhi"))
    return (targets.join(lo, [*keys, "_lo"]).join(hi, [*keys, "_hi"])
            .select(*keys, "prob",
                    (F.col("_vlo") + (F.col("_vhi") - F.col("_vlo")) * F.col("_frac")).alias("quantile")))


def quantiles_wide(q: DataFrame, keys: Sequence[str], probs: Sequence[float],
                   names: Sequence[str]) -> DataFrame:
    """Pivot ``exact_quantiles`` output to one column per probability."""
    aggs = [F.max(F.when(F.col("prob") == float(p), F.col("quantile"))).alias(n)
            for p, n in zip(probs, names)]
    return q.groupBy(*keys).agg(*aggs)
