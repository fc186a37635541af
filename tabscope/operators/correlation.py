"""Pairwise correlations of numeric columns.

* Pearson / point-biserial for every pair: a single aggregate with one
  ``corr`` and one pair count per pair (Spark's ``corr`` already drops rows
  where either side is null - pairwise deletion).
* Spearman: each distinct value of a column gets its average rank once, through
  the distributed running totals of :mod:`tabscope.operators.quantiles`.  The
  ranks go back to blocks of whole rows, where the products of all pairs are
  summed.  So the data moved grows with the number of columns, not of pairs;
  only columns with missing values add ranks of their own to the others.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tabscope.functions.stats import correlation_p_value_udf
from tabscope.functions.types import clean_numeric, is_numeric_type
from tabscope.operators.quantiles import running_totals
from tabscope.session import checkpoint

PAIRS_PER_AGGREGATE = 200
# Cells of a block of rows, as a power of two: 32 MB of numbers.
BLOCK_CELL_BITS = 22

PAIR_SCHEMA = "column1 string, column2 string, pos1 int, pos2 int"


def numeric_columns(df: DataFrame, limit: int | None = None) -> list[tuple[str, int]]:
    out = [(f.name, i) for i, f in enumerate(df.schema.fields) if is_numeric_type(f.dataType)]
    return out[:limit] if limit else out


def pairwise_corr(a, b):
    """Pearson r over rows where both sides are present; null when either side
    is constant there (no division by zero, also under ANSI mode)."""
    both = a.isNotNull() & b.isNotNull()
    a2, b2 = F.when(both, a), F.when(both, b)
    return F.try_divide(F.covar_pop(a2, b2), F.stddev_pop(a2) * F.stddev_pop(b2))


def _pair_sums(x: DataFrame, cols: Sequence[tuple[str, int]], pairs) -> DataFrame:
    """Plain sums per pair over pairwise-complete rows, as one wide row.

    Values are shifted by their column mean first (a separate small aggregate),
    which keeps the sum-of-products formula numerically stable.  Rows are
    expanded to one ``(pair, a, b)`` row per complete pair and grouped by
    pair, so the generated code holds six sums whatever the number of pairs,
    and each task pre-aggregates before the (pairs-sized) shuffle."""
    means = x.agg(*[F.avg(f"c{p}").alias(f"m{p}") for _, p in cols]).first()
    shifted = x.select(*[(F.col(f"c{p}") - F.lit(means[f"m{p}"] or 0.0)).alias(f"c{p}") for _, p in cols])
    long = shifted.select(F.inline(F.array(*[
        F.struct(F.lit(k).alias("pair"), F.col(f"c{p1}").alias("a"), F.col(f"c{p2}").alias("b"))
        for k, ((_, p1), (_, p2)) in enumerate(pairs)])))
    long = long.where(F.col("a").isNotNull() & F.col("b").isNotNull())
    sums = long.groupBy("pair").agg(
        F.count(F.lit(1)).alias("n"), F.sum("a").alias("sa"), F.sum("b").alias("sb"),
        F.sum(F.col("a") * F.col("a")).alias("saa"), F.sum(F.col("b") * F.col("b")).alias("sbb"),
        F.sum(F.col("a") * F.col("b")).alias("sab"))
    # One row per pair: pivot to the wide row the caller reads (pairs x 6 values).
    wide = sums.agg(*[F.max(F.when(F.col("pair") == k, F.col(c))).alias(f"{c}{k}")
                      for k in range(len(pairs)) for c in ("n", "sa", "sb", "saa", "sbb", "sab")])
    return wide.select(*[F.coalesce(F.col(f"n{k}"), F.lit(0)).alias(f"n{k}") for k in range(len(pairs))],
                       *[F.col(f"{c}{k}") for k in range(len(pairs)) for c in ("sa", "sb", "saa", "sbb", "sab")])


def _r_from_sums(k: int):
    n = F.col(f"n{k}").cast("double")
    sa, sb = F.col(f"sa{k}"), F.col(f"sb{k}")
    cov = n * F.col(f"sab{k}") - sa * sb
    va = n * F.col(f"saa{k}") - sa * sa
    vb = n * F.col(f"sbb{k}") - sb * sb
    # Relative tolerance: a constant side leaves only rounding noise in its variance.
    ok = (va > F.lit(1e-12) * n * F.col(f"saa{k}")) & (vb > F.lit(1e-12) * n * F.col(f"sbb{k}"))
    r = F.when(ok & (n >= 2), F.try_divide(cov, F.sqrt(va * vb)))
    return F.when(r > 1.0, F.lit(1.0)).when(r < -1.0, F.lit(-1.0)).otherwise(r)


def _cleaned(df: DataFrame, cols: Sequence[tuple[str, int]]) -> DataFrame:
    types = {f.name: f.dataType for f in df.schema.fields}
    return df.select(*[clean_numeric(c, types[c]).alias(f"c{p}") for c, p in cols])


def binary_flags(df: DataFrame, cols: Sequence[tuple[str, int]]) -> dict[str, bool]:
    """Column -> whether its distinct non-null values lie in {0, 1} (all-null counts)."""
    x = _cleaned(df, cols)
    row = x.agg(*[F.coalesce(F.bool_and(F.col(f"c{p}").isin(0.0, 1.0)), F.lit(True)).alias(f"b{p}")
                  for _, p in cols]).first()
    return {c: bool(row[f"b{p}"]) for c, p in cols}


def pearson_pairs(df: DataFrame, cols: Sequence[tuple[str, int]] | None = None) -> DataFrame:
    """``column1, column2, pos1, pos2, n, r`` for each pair (unrounded r, may be null)."""
    cols = list(cols if cols is not None else numeric_columns(df))
    x = _cleaned(df, cols)
    pairs = list(combinations(cols, 2))
    spark = df.sparkSession
    if not pairs:
        return spark.createDataFrame([], PAIR_SCHEMA + ", n long, r double")
    frames = []
    for start in range(0, len(pairs), PAIRS_PER_AGGREGATE):
        chunk = pairs[start:start + PAIRS_PER_AGGREGATE]
        wide = _pair_sums(x, cols, chunk)
        rows = [F.struct(F.lit(c1).alias("column1"), F.lit(c2).alias("column2"), F.lit(p1).alias("pos1"),
                         F.lit(p2).alias("pos2"), F.col(f"n{k}").cast("long").alias("n"),
                         _r_from_sums(k).alias("r"))
                for k, ((c1, p1), (c2, p2)) in enumerate(chunk)]
        frames.append(wide.select(F.inline(F.array(*rows))))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def labelled_pearson(df: DataFrame, cols=None, flags: dict | None = None) -> DataFrame:
    """Reportable Pearson rows: n >= 3, defined r; method point_biserial when
    exactly one side is binary."""
    cols = list(cols if cols is not None else numeric_columns(df))
    flags = flags if flags is not None else binary_flags(df, cols)
    spark = df.sparkSession
    flag_df = spark.createDataFrame([(c, flags[c]) for c, _ in cols], "column_name string, is_binary boolean")
    p = pearson_pairs(df, cols).where((F.col("n") >= 3) & F.col("r").isNotNull())
    f1 = flag_df.select(F.col("column_name").alias("column1"), F.col("is_binary").alias("b1"))
    f2 = flag_df.select(F.col("column_name").alias("column2"), F.col("is_binary").alias("b2"))
    p = p.join(F.broadcast(f1), "column1").join(F.broadcast(f2), "column2")
    method = F.when(F.col("b1") != F.col("b2"), "point_biserial").otherwise("pearson")
    return p.select("column1", "column2", "pos1", "pos2", method.alias("method"), "r", "n")


def spearman_pairs(df: DataFrame, cols=None, exclude_point_biserial: bool = True,
                   flags: dict | None = None) -> DataFrame:
    """``column1, column2, pos1, pos2, r, n`` of rank correlations (unrounded)."""
    cols = list(cols if cols is not None else numeric_columns(df))
    spark = df.sparkSession
    pairs = list(combinations(cols, 2))
    if exclude_point_biserial and pairs:
        flags = flags if flags is not None else binary_flags(df, cols)
        pairs = [(a, b) for a, b in pairs if flags[a[0]] == flags[b[0]]]
    if not pairs:
        return spark.createDataFrame([], PAIR_SCHEMA + ", r double, n long")
    pair_meta = spark.createDataFrame(
        [(k, c1, c2, p1, p2) for k, ((c1, p1), (c2, p2)) in enumerate(pairs)],
        "pair int, column1 string, column2 string, pos1 int, pos2 int")
    places = [p for _, p in cols]
    # The more columns, the fewer rows in a block, so that a block's size does not depend on the table.
    block = F.shiftright(F.monotonically_increasing_id(), max(BLOCK_CELL_BITS - len(cols).bit_length(), 10))
    rows = checkpoint(_cleaned(df, cols).withColumn("block", block))
    held = rows.agg(F.count(F.lit(1)).alias("n"), *[F.count(f"c{p}").alias(f"c{p}") for p in places]).first()
    gaps = [p for p in places if held[f"c{p}"] < held["n"]]
    sums = _rank_products([(p1, p2) for (_, p1), (_, p2) in pairs], {p: i for i, p in enumerate(gaps, 1)})
    agg = (rows.groupBy("block").cogroup(_block_ranks(rows, places, gaps).groupBy("of_block"))
           .applyInArrow(sums, "pair int, n long, sxy double, sxx double, syy double")
           .groupBy("pair").agg(*[F.sum(c).alias(c) for c in ("n", "sxy", "sxx", "syy")]))
    r = F.when((F.col("sxx") > 0) & (F.col("syy") > 0), F.col("sxy") / F.sqrt(F.col("sxx") * F.col("syy")))
    return (F.broadcast(pair_meta).join(agg, "pair")
            .select("column1", "column2", "pos1", "pos2", r.alias("r"), F.col("n").cast("long").alias("n")))


def _block_ranks(rows: DataFrame, places: Sequence[int], gaps: Sequence[int]) -> DataFrame:
    """``of_block, place, value, ranks`` for the distinct values of each column in each block.

    ``ranks`` are average ranks less their mean: first among all rows that have the
    value's column, then among those that also have each column of ``gaps``.
    """
    counts = [f"n{i}" for i in range(len(gaps) + 1)]
    present = [F.lit(1), *[F.col(f"c{g}").isNotNull().cast("int") for g in gaps]]
    cells = rows.select("block", F.inline(F.array(*[
        F.struct(F.lit(p).alias("place"), F.col(f"c{p}").alias("value"), *[x.alias(c) for x, c in zip(present, counts)])
        for p in places]))).where(F.col("value").isNotNull())
    # A value held by most rows is one row per block from here on.
    found = checkpoint(cells.groupBy("block", "place", "value").agg(*[F.sum(c).alias(c) for c in counts]))
    ranked = running_totals(found.groupBy("place", "value").agg(*[F.sum(c).alias(c) for c in counts]),
                            ["place"], "value", counts)
    totals = found.groupBy("place").agg(*[F.sum(c).alias(f"{c}_all") for c in counts])
    ranks = F.array(*[F.col(f"{c}_upto") - F.col(c) / 2.0 - F.col(f"{c}_all") / 2.0 for c in counts])
    # One row per column.
    ranked = ranked.join(F.broadcast(totals), "place").select("place", "value", ranks.alias("ranks"))
    return found.join(ranked, ["place", "value"]).select(F.col("block").alias("of_block"), "place", "value", "ranks")


def _rank_products(pairs: Sequence[tuple[int, int]], gap_index: dict[int, int]):
    """Function that sums, over one block's rows, the products of both ranks of each pair."""
    def run(rows: pa.Table, ranks: pa.Table) -> pa.Table:
        place, value = ranks["place"].to_numpy(), ranks["value"].to_numpy()
        table = ranks["ranks"].combine_chunks().flatten().to_numpy().reshape(len(place), len(gap_index) + 1)
        order = np.lexsort((value, place))
        place, value, table = place[order], value[order], table[order]
        cells, present = {}, {}
        for p in {p for pair in pairs for p in pair}:
            begin, end = np.searchsorted(place, [p, p + 1])
            x = rows[f"c{p}"].to_numpy()
            present[p] = ~np.isnan(x)
            cells[p] = begin + np.searchsorted(value[begin:end], x)
        out = []
        for k, (a, b) in enumerate(pairs):
            both = present[a] & present[b]
            if both.any():
                x = table[cells[a][both], gap_index.get(b, 0)]
                y = table[cells[b][both], gap_index.get(a, 0)]
                out.append((k, len(x), x @ y, x @ x, y @ y))
        names = {"pair": pa.int32(), "n": pa.int64(), "sxy": pa.float64(), "sxx": pa.float64(), "syy": pa.float64()}
        return pa.table({name: pa.array([row[i] for row in out], kind) for i, (name, kind) in enumerate(names.items())})
    return run


def reportable_spearman(df: DataFrame, cols=None, flags: dict | None = None) -> DataFrame:
    return spearman_pairs(df, cols, flags=flags).where((F.col("n") >= 3) & F.col("r").isNotNull())


def with_p_values(pairs: DataFrame) -> DataFrame:
    """Add ``p_value`` (6 dp) and ``significant`` to a table with ``r`` and ``n``."""
    p = F.round(correlation_p_value_udf(F.col("r"), F.col("n")), 6)
    return pairs.withColumn("p_value", p).withColumn("significant", F.col("p_value") < 0.05)


def all_correlations(df: DataFrame, cols=None) -> DataFrame:
    """Pearson / point-biserial rows and Spearman rows together, ``method_order``
    0 for the linear row and 1 for the rank row of the same pair."""
    cols = list(cols if cols is not None else numeric_columns(df))
    flags = binary_flags(df, cols)
    pear = labelled_pearson(df, cols, flags).withColumn("method_order", F.lit(0))
    spear = reportable_spearman(df, cols, flags).withColumn("method", F.lit("spearman")) \
        .withColumn("method_order", F.lit(1))
    return pear.unionByName(spear)


def top_correlations(all_corr: DataFrame, k: int = 10) -> DataFrame:
    """Strongest ``k`` rows by |rounded r|, stable on pair and method order."""
    rounded = all_corr.withColumn("correlation", F.round("r", 4))
    w = Window.orderBy(F.desc(F.abs(F.col("correlation"))), "pos1", "pos2", "method_order")
    return (rounded.withColumn("rank", F.row_number().over(w).cast("int"))
            .where(F.col("rank") <= k))


def correlation_matrix(df: DataFrame, limit: int = 20) -> DataFrame:
    """Square Pearson matrix over the first ``limit`` numeric columns."""
    cols = numeric_columns(df, limit)
    spark = df.sparkSession
    if not cols:
        return spark.createDataFrame([], "row_column string, col_column string, correlation double")
    x = _cleaned(df, cols)
    stats = x.agg(*[F.count(f"c{p}").alias(f"n{p}") for _, p in cols],
                  *[F.stddev_pop(f"c{p}").alias(f"s{p}") for _, p in cols]).first()
    pairs = list(combinations(cols, 2))
    cells = []
    for c, p in cols:
        defined = (stats[f"n{p}"] or 0) >= 2 and (stats[f"s{p}"] or 0.0) > 0
        cells.append(F.struct(F.lit(c).alias("row_column"), F.lit(c).alias("col_column"),
                              F.lit(1.0 if defined else None).cast("double").alias("correlation")))
    wide = _pair_sums(x, cols, pairs) if pairs else x.agg(F.count(F.lit(1)).alias("_n"))
    for k, ((c1, _), (c2, _)) in enumerate(pairs):
        r = _r_from_sums(k)
        cells.append(F.struct(F.lit(c1).alias("row_column"), F.lit(c2).alias("col_column"), r.alias("correlation")))
        cells.append(F.struct(F.lit(c2).alias("row_column"), F.lit(c1).alias("col_column"), r.alias("correlation")))
    return wide.select(F.inline(F.array(*cells)))

