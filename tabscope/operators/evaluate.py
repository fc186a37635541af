"""Model evaluation as aggregates: confusion counts, class metrics, exact ROC
and AUC, regression errors, and equal-width histograms for charts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabscope.functions.stats import nan_to_null
from tabscope.functions.types import clean_numeric, col, is_numeric_type
from tabscope.operators.quantiles import ranked_values, running_totals


# --- classification -------------------------------------------------------------------

def confusion_counts(df: DataFrame, actual: Column, predicted: Column) -> DataFrame:
    """``actual, predicted, count`` over the full grid of classes (sorted union
    of actual and predicted values), zero counts included."""
    pairs = (df.select(actual.cast("string").alias("actual"), predicted.cast("string").alias("predicted"))
             .where(F.col("actual").isNotNull() & F.col("predicted").isNotNull()))
    counts = pairs.groupBy("actual", "predicted").agg(F.count(F.lit(1)).alias("count"))
    classes = counts.select(F.explode(F.array("actual", "predicted")).alias("c")).agg(F.collect_set("c").alias("classes"))
    grid = (classes.select(F.explode("classes").alias("actual"), "classes")
            .select("actual", F.explode("classes").alias("predicted")))
    return (grid.join(counts, ["actual", "predicted"], "left")
            .select("actual", "predicted", F.coalesce("count", F.lit(0)).cast("long").alias("count")))


def _div(a: float, b: float) -> float:
    return a / b if b else 0.0


def class_report_rows(grid_rows: Sequence) -> tuple[list[str], dict]:
    """Per-class precision, recall, F1 and support from confusion rows."""
    classes = sorted({r["actual"] for r in grid_rows} | {r["predicted"] for r in grid_rows})
    cell = {(r["actual"], r["predicted"]): r["count"] for r in grid_rows}
    total = sum(cell.values())
    per = {}
    for c in classes:
        tp = cell.get((c, c), 0)
        pred = sum(cell.get((a, c), 0) for a in classes)
        act = sum(cell.get((c, p), 0) for p in classes)
        prec, rec = _div(tp, pred), _div(tp, act)
        per[c] = {"precision": prec, "recall": rec, "f1": _div(2 * prec * rec, prec + rec), "support": act}
    acc = _div(sum(cell.get((c, c), 0) for c in classes), total)
    return classes, {"per_class": per, "accuracy": acc, "total": total}


def classification_summary(grid_rows: Sequence) -> dict:
    """Accuracy and precision / recall / F1: of the second class when there are
    two classes, else macro averages; 0 on zero division."""
    classes, rep = class_report_rows(grid_rows)
    per = rep["per_class"]
    if len(classes) == 2:
        pos = per[classes[1]]
        p, r, f = pos["precision"], pos["recall"], pos["f1"]
    elif classes:
        p = sum(v["precision"] for v in per.values()) / len(classes)
        r = sum(v["recall"] for v in per.values()) / len(classes)
        f = sum(v["f1"] for v in per.values()) / len(classes)
    else:
        p = r = f = 0.0
    return {"accuracy": rep["accuracy"], "precision": p, "recall": r, "f1": f}


def score_groups(df: DataFrame, label: Column, score: Column, positive: Column) -> DataFrame:
    """``score, pos, neg``: positive and negative counts per distinct score
    (rows with null label or missing score dropped)."""
    s = nan_to_null(score.cast("double"))
    base = df.select(label.alias("_y"), s.alias("score"), positive.alias("_pos")) \
        .where(F.col("_y").isNotNull() & F.col("score").isNotNull())
    return base.groupBy("score").agg(F.count_if(F.col("_pos")).alias("pos"),
                                     F.count_if(~F.col("_pos")).alias("neg"))


def _below(groups: DataFrame, count: str) -> DataFrame:
    """``score, <count>_below``: rows of that kind with a smaller score."""
    vc = groups.select(F.lit(0).alias("_k"), "score", F.col(count).alias("cnt"))
    r = ranked_values(vc, ["_k"], "score")
    return r.select("score", F.col("rank_begin").alias(f"{count}_below"))


def roc_auc(groups: DataFrame) -> DataFrame:
    """Exact AUC (Mann-Whitney, ties count one half) from score groups."""
    neg_below = _below(groups, "neg")
    j = groups.join(neg_below, "score")
    agg = j.agg(F.sum("pos").alias("positives"), F.sum("neg").alias("negatives"),
                F.sum(F.col("pos") * (F.col("neg_below") + 0.5 * F.col("neg"))).alias("_u"))
    auc = F.when((F.col("positives") > 0) & (F.col("negatives") > 0),
                 F.round(F.col("_u") / (F.col("positives") * F.col("negatives")), 4))
    return agg.select(auc.alias("auc"), F.coalesce("positives", F.lit(0)).cast("long").alias("positives"),
                      F.coalesce("negatives", F.lit(0)).cast("long").alias("negatives"))


def roc_points(groups: DataFrame) -> DataFrame:
    """``threshold, tpr, fpr`` for every distinct score: share of each class
    scoring at or above the threshold."""
    tot = groups.agg(F.sum("pos").alias("P"), F.sum("neg").alias("N")).first()
    j = groups.join(_below(groups, "pos"), "score").join(_below(groups, "neg"), "score")
    p, n = tot["P"] or 0, tot["N"] or 0
    return j.select(F.col("score").alias("threshold"),
                    ((F.lit(p) - F.col("pos_below")) / F.lit(p) if p else F.lit(None).cast("double")).alias("tpr"),
                    ((F.lit(n) - F.col("neg_below")) / F.lit(n) if n else F.lit(None).cast("double")).alias("fpr"))


def class_score_groups(rows: DataFrame, label: str, scores: str) -> DataFrame:
    """``class_text, score, pos, neg`` for every class and distinct score of it.

    ``rows`` holds weighted rows: a ``label``, a map ``scores`` from classes to
    scores above 0, and ``weight``, how many rows it stands for.  A class that a map
    lacks has score 0 there; those rows are counted from the totals, never listed,
    so the table grows with the scores that models give, not with classes x rows.
    """
    given = (rows.select(label, "weight", F.explode(scores).alias("class_text", "score")).where("score > 0")
             .groupBy("class_text", "score")
             .agg(F.sum(F.when(F.col(label) == F.col("class_text"), F.col("weight")).otherwise(0)).alias("pos"),
                  F.sum("weight").alias("all")))
    # One row per class from here to the join: totals, and what the given scores leave for score 0.
    classes = rows.groupBy(F.col(label).alias("class_text")).agg(F.sum("weight").alias("labelled"))
    every = rows.agg(F.sum("weight").alias("rows"))
    seen = given.groupBy("class_text").agg(F.sum("pos").alias("pos"), F.sum("all").alias("all"))
    rest = (classes.join(seen, "class_text", "left").crossJoin(F.broadcast(every)).na.fill(0, ["pos", "all"])
            .select("class_text", F.lit(0.0).alias("score"), (F.col("labelled") - F.col("pos")).alias("pos"),
                    (F.col("rows") - F.col("all")).alias("all")).where("all > 0"))
    return given.unionByName(rest).select("class_text", "score", "pos", (F.col("all") - F.col("pos")).alias("neg"))


def class_roc(groups: DataFrame) -> DataFrame:
    """ROC curve and exact AUC of each class against all others, from :func:`class_score_groups`.

    Rates and areas are null where a class has no positives or no negatives;
    ``macro_auc`` is the plain mean of the areas.
    """
    ranked = running_totals(groups.withColumns({"_down": -F.col("score"), "one": F.lit(1)}), ["class_text"], "_down",
                            ["pos", "neg", "one"])
    above = F.col("neg_upto") - F.col("neg")
    # The table of areas has one row per class.
    areas = (ranked.groupBy("class_text").agg(F.sum("pos").alias("P"), F.sum("neg").alias("N"),
                                              F.sum(F.col("pos") * (above + F.col("neg") / 2)).alias("lost"))
             .withColumn("area", 1 - F.try_divide("lost", F.col("P") * F.col("N"))))
    mean = areas.agg(F.avg("area").alias("mean"))
    return (ranked.join(F.broadcast(areas), "class_text").crossJoin(F.broadcast(mean))
            .select("class_text", F.col("one_upto").cast("int").alias("point"), F.col("score").alias("threshold"),
                    F.try_divide("pos_upto", "P").alias("tpr"), F.try_divide("neg_upto", "N").alias("fpr"),
                    F.round("area", 4).alias("auc"), F.round("mean", 4).alias("macro_auc")))


# --- regression -----------------------------------------------------------------------

def regression_errors(df: DataFrame, actual: Column, predicted: Column) -> DataFrame:
    a, p = nan_to_null(actual.cast("double")), nan_to_null(predicted.cast("double"))
    base = df.select(a.alias("a"), p.alias("p")).where(F.col("a").isNotNull() & F.col("p").isNotNull())
    e = F.col("p") - F.col("a")
    agg = base.agg(F.count(F.lit(1)).alias("n"), F.avg(e * e).alias("mse"), F.avg(F.abs(e)).alias("mae"),
                   F.sum(e * e).alias("sse"), F.var_pop("a").alias("_var"))
    sst = F.col("_var") * F.col("n")
    return agg.select(F.round(F.sqrt("mse"), 4).alias("rmse"), F.round("mse", 4).alias("mse"),
                      F.round("mae", 4).alias("mae"),
                      F.when(sst > 0, F.round(1 - F.col("sse") / sst, 4)).alias("r2"),
                      F.col("n").cast("long").alias("n"))


def linear_fit(df: DataFrame, y: Column, x: Column) -> DataFrame:
    yy, xx = nan_to_null(y.cast("double")), nan_to_null(x.cast("double"))
    base = df.select(yy.alias("y"), xx.alias("x"))
    return base.agg(F.regr_slope("y", "x").alias("slope"), F.regr_intercept("y", "x").alias("intercept"),
                    F.regr_r2("y", "x").alias("r2"), F.regr_count("y", "x").cast("long").alias("n"))


def ridge_fit(df: DataFrame, y: Column, x: Column, alpha: float = 1.0) -> DataFrame:
    yy, xx = nan_to_null(y.cast("double")), nan_to_null(x.cast("double"))
    base = df.select(yy.alias("y"), xx.alias("x"))
    agg = base.agg(F.regr_sxy("y", "x").alias("sxy"), F.regr_sxx("y", "x").alias("sxx"),
                   F.regr_avgx("y", "x").alias("mx"), F.regr_avgy("y", "x").alias("my"),
                   F.regr_count("y", "x").cast("long").alias("n"))
    slope = F.col("sxy") / (F.col("sxx") + F.lit(alpha))
    return agg.select(slope.alias("slope"), (F.col("my") - slope * F.col("mx")).alias("intercept"), "n")


# --- histograms -------------------------------------------------------------------------

def equal_width_histogram(long: DataFrame, bins_rule) -> DataFrame:
    """``column_name, bin, lower, upper, count`` for ``long(column_name, value)``.

    ``bins_rule(n)`` gives the bin count from the number of values.  Bins are
    equal-width over [min, max], the maximum falls in the last bin, and empty
    bins are included.
    """
    stats = long.groupBy("column_name").agg(F.count("value").alias("n"), F.min("value").alias("lo"),
                                            F.max("value").alias("hi")).where(F.col("n") > 0)
    stats = stats.withColumn("b", bins_rule(F.col("n")).cast("int")) \
        .withColumn("w", (F.col("hi") - F.col("lo")) / F.col("b"))
    # One row per column: broadcast is bounded by the number of columns.
    j = long.join(F.broadcast(stats), "column_name")
    raw = F.when(F.col("w") > 0, F.floor((F.col("value") - F.col("lo")) / F.col("w"))).otherwise(F.lit(0))
    binned = j.select("column_name", F.least(raw.cast("int"), F.col("b") - 1).alias("bin"))
    counts = binned.groupBy("column_name", "bin").agg(F.count(F.lit(1)).alias("count"))
    all_bins = stats.select("column_name", "lo", "w", "n",
                            F.explode(F.sequence(F.lit(0), F.col("b") - 1)).alias("bin"))
    return (all_bins.join(counts, ["column_name", "bin"], "left")
            .select("column_name", F.col("bin").cast("int").alias("bin"),
                    (F.col("lo") + F.col("bin") * F.col("w")).alias("lower"),
                    (F.col("lo") + F.col("bin") * F.col("w") + F.col("w")).alias("upper"),
                    F.coalesce("count", F.lit(0)).cast("long").alias("count"), "n"))


MOST_BARS = 10


def target_chart(df: DataFrame, target: str) -> DataFrame:
    """Chart data of a candidate target: a histogram of a number with more than
    ``MOST_BARS`` distinct values, else a bar for every value, most frequent first."""
    field = df.schema[target]
    number = is_numeric_type(field.dataType)
    value = clean_numeric(target, field.dataType) if number else col(target)
    values = df.select(value.alias("value"), col(target).cast("string").alias("label")).where("value is not null")
    if number and values.select("value").distinct().limit(MOST_BARS + 1).count() > MOST_BARS:
        bins = equal_width_histogram(values.select(F.lit(target).alias("column_name"), "value"),
                                     lambda n: F.least(F.lit(40), F.greatest(F.lit(10), F.floor(n / 20))))
        return bins.select(F.lit("histogram").alias("chart"), (F.col("bin") + 1).alias("position"), F.lit(None).cast("string").alias("label"),
                           "lower", "upper", "count", (F.col("count") * 100.0 / F.col("n")).alias("pct"))
    bars = values.groupBy("label").agg(F.count("*").alias("count"))
    total = bars.agg(F.sum("count").alias("n"))
    # A text may have any number of values, so positions are counted across tasks.
    placed = running_totals(bars.select("label", "count", F.lit(1).alias("one"), F.lit(target).alias("target"),
                                        F.struct(-F.col("count"), F.col("label")).alias("place")), ["target"], "place", ["one"])
    edge = F.lit(None).cast("double")
    return placed.crossJoin(F.broadcast(total)).select(
        F.lit("bars").alias("chart"), F.col("one_upto").cast("int").alias("position"), "label", edge.alias("lower"),
        edge.alias("upper"), "count", (F.col("count") * 100.0 / F.col("n")).alias("pct"))


def top_k_values(vc: DataFrame, k: int) -> DataFrame:
    return top_k_per_group(vc, ["column_name"], [F.desc("cnt"), F.asc("value")], k).select(
        "column_name", "rank", "value", F.col("cnt").cast("long").alias("count"))


def top_k_per_group(df: DataFrame, keys: Sequence[str], order: Sequence[Column], k: int,
                    buckets: int = 64) -> DataFrame:
    """Top ``k`` rows per key in ``order`` with a ``rank`` column, in two stages:
    first within (key, hash bucket) so a key with very many rows is ranked by
    many tasks, then over the at most ``k * buckets`` survivors per key."""
    salted = df.withColumn("_b", F.pmod(F.xxhash64(*[F.col(c) for c in df.columns]), F.lit(buckets)))
    w1 = Window.partitionBy(*keys, "_b").orderBy(*order)
    first = salted.withColumn("_r", F.row_number().over(w1)).where(F.col("_r") <= k).drop("_r", "_b")
    w2 = Window.partitionBy(*keys).orderBy(*order)
    return first.withColumn("rank", F.row_number().over(w2).cast("int")).where(F.col("rank") <= k)
