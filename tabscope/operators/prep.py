"""Preparation operations as fit / transform pairs, and a recipe runner.

``fit`` runs the aggregates an operation needs and returns small literal
parameters (medians, modes, bounds, category lists); ``transform`` applies
them lazily as column expressions.  Fitted parameters are bounded by the
number of columns, except label codes, which stay a distributed table joined
back to the data.  A recipe is an ordered list of ``{"op": name, ...}``
dicts; each step sees the previous step's output.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabscope.functions.types import clean_numeric, col, is_missing, is_numeric_type
from tabscope.operators.joins import lookup_join
from tabscope.operators.quantiles import exact_quantiles, ranked_values, value_counts
from tabscope.session import checkpoint

log = logging.getLogger("tabscope.prep")

# Order in which chosen operations are run by the preparation advisor.
CATALOGUE = ("drop_duplicates", "drop_missing_rows", "impute_median", "impute_mode", "one_hot_encode",
             "label_encode", "standard_scale", "minmax_scale", "log_transform", "clip_outliers",
             "drop_columns")

LINEAGE_CUT_EVERY = 10


def _types(df: DataFrame) -> dict[str, T.DataType]:
    return {f.name: f.dataType for f in df.schema.fields}


def default_numeric(df: DataFrame, exclude: str | None = None) -> list[str]:
    return [f.name for f in df.schema.fields if is_numeric_type(f.dataType) and f.name != exclude]


def default_categorical(df: DataFrame, exclude: str | None = None) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType) and f.name != exclude]


def _existing(df: DataFrame, columns: Sequence[str] | None) -> list[str] | None:
    if columns is None:
        return None
    return [c for c in columns if c in df.columns]


def _replace(df: DataFrame, exprs: dict) -> DataFrame:
    """Replace columns in place, keeping their positions."""
    return df.select(*[exprs[c].alias(c) if c in exprs else col(c) for c in df.columns])


# --- statistics used by several operations ---------------------------------------------

def column_quantiles(df: DataFrame, names: Sequence[str], probs: Sequence[float]) -> dict[str, dict[float, float]]:
    """Exact linear-interpolation quantiles of the non-missing values per column."""
    if not names:
        return {}
    t = _types(df)
    structs = [F.struct(F.lit(n).alias("column_name"), clean_numeric(n, t[n]).alias("value")) for n in names]
    long = df.select(F.inline(F.array(*structs)))
    vc = value_counts(long, ["column_name"], "value")
    out: dict[str, dict[float, float]] = {n: {} for n in names}
    for r in exact_quantiles(vc, ["column_name"], "value", probs).collect():
        out[r["column_name"]][round(r["prob"], 12)] = r["quantile"]
    return out


def column_modes(df: DataFrame, names: Sequence[str]) -> dict[str, str | None]:
    """Most frequent non-null text per column, ties to the smallest (code-point order)."""
    if not names:
        return {}
    structs = [F.struct(F.lit(n).alias("column_name"), col(n).cast("string").alias("value")) for n in names]
    vc = value_counts(df.select(F.inline(F.array(*structs))), ["column_name"], "value")
    # Smallest (-count, value) per column: count descending, then code-point order.
    ranked = vc.groupBy("column_name").agg(
        F.min(F.struct((-F.col("cnt")).alias("neg"), F.col("value").alias("value"))).alias("m"))
    out = {n: None for n in names}
    for r in ranked.collect():
        out[r["column_name"]] = r["m"]["value"]
    return out


# --- operations -------------------------------------------------------------------------

@dataclass
class Step:
    op: str
    columns: list[str] | None = None
    params: dict = field(default_factory=dict)


def fit_step(df: DataFrame, step: Step, target: str | None = None) -> dict:
    """Compute the literals a step needs on ``df``."""
    op, cols = step.op, step.columns
    t = _types(df)
    if op == "impute_median":
        names = _existing(df, cols) if cols is not None else default_numeric(df)
        names = [n for n in names if is_numeric_type(t[n])]
        q = column_quantiles(df, names, [0.5])
        return {"values": {n: q[n].get(0.5) for n in names}}
    if op == "impute_mode":
        names = _existing(df, cols) if cols is not None else default_categorical(df)
        return {"values": column_modes(df, names)}
    if op == "one_hot_encode":
        names = _existing(df, cols) if cols is not None else default_categorical(df, target)
        names = [n for n in names if n != target]
        cats = {}
        for n in names:
            # Every category becomes a column, so the driver's plan holds them all in any case.
            vals = df.where(col(n).isNotNull()).select(col(n).alias("v")).distinct().collect()
            cats[n] = sorted(v["v"] for v in vals)
        return {"categories": cats}
    if op in ("standard_scale", "minmax_scale", "log_transform", "clip_outliers"):
        names = _existing(df, cols) if cols is not None else default_numeric(df, target)
        names = [n for n in names if n != target and is_numeric_type(t[n])]
        if op == "log_transform":
            return {"columns": names}
        if op == "clip_outliers":
            lo = float(step.params.get("lower_pct", 1)) / 100.0
            hi = float(step.params.get("upper_pct", 99)) / 100.0
            q = column_quantiles(df, names, [lo, hi])
            return {"bounds": {n: (q[n].get(round(lo, 12)), q[n].get(round(hi, 12))) for n in names}}
        aggs = []
        for i, n in enumerate(names):
            x = clean_numeric(n, t[n])
            if op == "standard_scale":
                aggs += [F.avg(x).alias(f"a{i}"), F.stddev_pop(x).alias(f"b{i}")]
            else:
                aggs += [F.min(x).alias(f"a{i}"), F.max(x).alias(f"b{i}")]
        row = df.agg(*aggs).first() if aggs else None
        return {"stats": {n: (row[f"a{i}"], row[f"b{i}"]) for i, n in enumerate(names)}}
    if op == "label_encode":
        names = _existing(df, cols) if cols is not None else default_categorical(df, target)
        return {"columns": [n for n in names if n != target]}
    return {}


def label_code_table(df: DataFrame, name: str) -> DataFrame:
    """``value, code``: codes 0..k-1 by code-point order of the distinct texts
    (null read as the text 'nan'), assigned with distributed rank intervals."""
    text = F.coalesce(col(name).cast("string"), F.lit("nan"))
    distinct = df.select(F.lit(0).alias("_k"), text.alias("value")).distinct().withColumn("cnt", F.lit(1))
    ranked = ranked_values(distinct, ["_k"], "value")
    return ranked.select("value", F.col("rank_begin").cast("int").alias("code"))


def transform_step(df: DataFrame, step: Step, fitted: dict, target: str | None = None) -> DataFrame:
    op, cols = step.op, step.columns
    t = _types(df)
    if op == "drop_duplicates":
        return df.dropDuplicates()
    if op == "drop_missing_rows":
        names = cols if cols is not None else df.columns
        missing = [n for n in names if n not in df.columns]
        if missing:
            raise ValueError(f"unknown columns for drop_missing_rows: {missing}")
        cond = F.lit(False)
        for n in names:
            cond = cond | is_missing(n, t[n])
        return df.where(~cond)
    if op == "impute_median":
        exprs = {}
        for n, v in fitted["values"].items():
            x = clean_numeric(n, t[n])
            exprs[n] = F.coalesce(x, F.lit(v).cast("double")) if v is not None else x
        return _replace(df, exprs)
    if op == "impute_mode":
        exprs = {n: F.coalesce(col(n), F.lit(v).cast(t[n])) for n, v in fitted["values"].items() if v is not None}
        return _replace(df, exprs)
    if op == "impute_constant":
        value = step.params.get("value", 0)
        names = _existing(df, cols) or []
        return _replace(df, {n: F.coalesce(col(n), F.lit(value).cast(t[n])) for n in names})
    if op == "drop_columns":
        return df.drop(*[n for n in (cols or []) if n in df.columns])
    if op == "one_hot_encode":
        out = df
        for n, cats in fitted["categories"].items():
            kept = [c for c in out.columns if c != n]
            names = _unique_names([f"{n}_{v}" for v in cats], kept)
            dummies = [F.when(col(n) == F.lit(v), 1).otherwise(0).cast("int").alias(name)
                       for v, name in zip(cats, names)]
            out = out.select(*[col(c) for c in kept], *dummies)
        return out
    if op == "label_encode":
        out = df
        for n in fitted["columns"]:
            codes = label_code_table(out, n).withColumnRenamed("value", "_lbl_value")
            keyed = out.withColumn("_lbl_value", F.coalesce(col(n).cast("string"), F.lit("nan")))
            joined = lookup_join(keyed, codes, ["_lbl_value"], how="left")
            out = joined.select(*[F.col("code").alias(n) if c == n else col(c) for c in out.columns])
        return out
    if op == "standard_scale":
        exprs = {}
        for n, (mean, std) in fitted["stats"].items():
            x = clean_numeric(n, t[n])
            if mean is None:
                exprs[n] = x
            elif not std:
                exprs[n] = F.when(x.isNotNull(), F.lit(0.0))
            else:
                exprs[n] = (x - F.lit(mean)) / F.lit(std)
        return _replace(df, exprs)
    if op == "minmax_scale":
        exprs = {}
        for n, (lo, hi) in fitted["stats"].items():
            x = clean_numeric(n, t[n])
            if lo is None:
                exprs[n] = x
            elif hi == lo:
                exprs[n] = F.when(x.isNotNull(), F.lit(0.0))
            else:
                exprs[n] = (x - F.lit(lo)) / F.lit(hi - lo)
        return _replace(df, exprs)
    if op == "log_transform":
        exprs = {}
        for n in fitted["columns"]:
            x = clean_numeric(n, t[n])
            exprs[n] = F.when(x.isNotNull(), F.log1p(F.greatest(x, F.lit(0.0))))
        return _replace(df, exprs)
    if op == "clip_outliers":
        exprs = {}
        for n, (lo, hi) in fitted["bounds"].items():
            x = clean_numeric(n, t[n])
            if lo is None:
                exprs[n] = x
            else:
                exprs[n] = F.when(x.isNotNull(), F.least(F.greatest(x, F.lit(lo)), F.lit(hi)))
        return _replace(df, exprs)
    log.info("ignoring unknown operation %s", op)
    return df


def _unique_names(wanted: list[str], taken: list[str]) -> list[str]:
    """Column names that stay distinct when compared without case (Spark's
    default resolution): a clash gets a numeric suffix."""
    seen = {t.lower() for t in taken}
    out = []
    for name in wanted:
        candidate, k = name, 2
        while candidate.lower() in seen:
            candidate, k = f"{name}__{k}", k + 1
        seen.add(candidate.lower())
        out.append(candidate)
    return out


def as_step(spec: dict) -> Step:
    params = {k: v for k, v in spec.items() if k not in ("op", "columns")}
    return Step(spec["op"], spec.get("columns"), params)


def apply_step(df: DataFrame, spec: dict, target: str | None = None) -> DataFrame:
    step = as_step(spec)
    return transform_step(df, step, fit_step(df, step, target), target)


def run_recipe(df: DataFrame, ops: Sequence[dict], target: str | None = None,
               dedupe_after: bool = True, logger=None) -> tuple[DataFrame, list[str]]:
    """Apply ``ops`` in order (each fitted on the previous output), then drop
    exact repeated rows.  Returns the result and one log line per step."""
    lines: list[str] = []
    out = df
    for i, spec in enumerate(ops, 1):
        step = as_step(spec)
        if step.op not in CATALOGUE + ("impute_constant",):
            lines.append(f"skipped unknown operation {step.op}")
            continue
        out = transform_step(out, step, fit_step(out, step, target), target)
        lines.append(f"{step.op}" + (f" on {step.columns}" if step.columns else ""))
        if i % LINEAGE_CUT_EVERY == 0:
            out = checkpoint(out)
    if dedupe_after:
        out = out.dropDuplicates()
        lines.append("drop_duplicates (automatic)")
    for line in lines:
        (logger or log).info(line)
    return out, lines

