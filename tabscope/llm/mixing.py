"""Mixing documents so that sources reach target weights.

Sources are weighted, share a total number of words, and are repeated at most
``MOST`` times.  A document of a source with repetition rate r is taken
floor(r) times, and once more when a uniform number drawn from its hash lies
below a bound.  That bound is the fraction of r, moved to where the words drawn
come nearest to the target: with the plain fraction, chance alone would take a
source of fifty documents a third off its target.  All of it runs as DataFrame
expressions: one aggregate to source sizes, windows over the source table, one
pass to place the copies.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabscope.operators.joins import lookup_join

WEIGHTS = (5.0, 2.0, 1.0)
SHARE = 1.5
MOST = 2.0
# Hash ranges that the bound of a source can lie between; two documents of a small source rarely share one.
DRAW_BITS = 10


def word_count(text: Column) -> Column:
    """Words, cut at space, tab, line feed, vertical tab, form feed and carriage return."""
    return F.coalesce(F.regexp_count(text, F.lit("[^\\x20\\x09-\\x0D]++")).cast("long"), F.lit(0).cast("long"))


def source_targets(sizes: DataFrame, weights: Sequence[float] = WEIGHTS, share: float = SHARE,
                   most: float = MOST) -> DataFrame:
    """Target words of each source.

    ``sizes`` has one row per ``source`` with its ``source_size``.  Sources in
    code-point order, a missing name last, take the ``weights`` in turn.  Together
    they get ``share`` of all words; none gets more than ``most`` times its own,
    and what that cuts off goes to the others by weight.  Raising one common level
    until the total is reached gives that division; the level is the largest one
    found when sources are filled up in order of their limit per weight.
    """
    every = Window.partitionBy()
    turn = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    before = (Window.orderBy("full_at", F.asc_nulls_last("source"))
              .rowsBetween(Window.unboundedPreceding, -1))
    return (sizes.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (turn % len(weights) + 1).cast("int")))
            .withColumn("most", most * F.col("source_size"))
            .withColumn("full_at", F.col("most") / F.col("weight"))
            .withColumn("level", (share * F.sum("source_size").over(every) - F.coalesce(F.sum("most").over(before), F.lit(0.0)))
                        / (F.sum("weight").over(every) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))))
            .withColumn("target", F.least("most", F.col("weight") * F.max("level").over(every)))
            .select("source", "source_size", "target"))


def nearest_bound(parts: Column, wanted: Column) -> Column:
    """Number of hash ranges, counted from the lowest, whose words together come nearest to ``wanted``.

    ``parts`` lists ``(range, words)`` of the ranges that hold documents, in order.
    """
    start = F.struct(F.lit(0).cast("long").alias("words"), wanted.alias("gap"), F.lit(0).alias("bound"))

    def add(state: Column, part: Column) -> Column:
        words = state["words"] + part["words"]
        gap = F.abs(words - wanted)
        return F.struct(words.alias("words"), F.least(state["gap"], gap).alias("gap"),
                        F.when(gap < state["gap"], part["range"] + 1).otherwise(state["bound"]).alias("bound"))
    return F.aggregate(parts, start, add)["bound"]


def plan_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
                seed: int = 17, **division) -> DataFrame:
    """How often the mix takes each document.

    Returns one row per input row: ``doc`` (the whole row as a struct), ``size``
    (its words), ``source_size``, ``target`` and ``copies``.  Rows without a source
    form a source of their own; a null text has no words.  The same table, in any
    order, gives the same copies; fully equal rows are taken equally often.
    """
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"),
                       F.col(source_col).alias("source"), word_count(F.col(text_col)).alias("size"),
                       F.xxhash64(F.lit(seed), F.col(id_col), F.col(text_col)).alias("draw"))
    rows = (rows.withColumn("range", F.shiftrightunsigned("draw", 64 - DRAW_BITS).cast("int"))
            .withColumn("unnamed", F.col("source").isNull()).withColumn("source", F.coalesce("source", F.lit(""))))
    key = ["unnamed", "source"]
    sources = (rows.groupBy(*key, "range").agg(F.sum("size").alias("words"))
               .groupBy(*key).agg(F.sum("words").alias("source_size"),
                                  F.sort_array(F.collect_list(F.struct("range", "words"))).alias("parts")))
    sizes = sources.select(F.when(~F.col("unnamed"), F.col("source")).alias("source"), "source_size")
    targets = source_targets(sizes, **division).select(
        F.col("source").isNull().alias("unnamed"), F.coalesce("source", F.lit("")).alias("source"), "target")
    rate = F.coalesce(F.try_divide(F.col("target"), F.col("source_size")), F.lit(0.0))
    bounds = (sources.join(targets, key).withColumn("whole", F.floor(rate).cast("int"))
              .withColumn("bound", nearest_bound(F.col("parts"), F.col("target") - F.col("whole") * F.col("source_size")))
              .select(*key, "source_size", "target", "whole", "bound"))
    return (lookup_join(rows, bounds, key, salt_from="draw")
            .withColumn("copies", F.col("whole") + (F.col("range") < F.col("bound")).cast("int"))
            .select("doc", "size", "source_size", "target", "copies"))


def mix_documents(docs: DataFrame, **options) -> DataFrame:
    """The mix itself: every document as often as ``plan_copies`` takes it, with its own columns."""
    plan = plan_copies(docs, **options).where("copies > 0")
    return plan.withColumn("copy", F.explode(F.sequence(F.lit(1), "copies"))).select("doc.*")
