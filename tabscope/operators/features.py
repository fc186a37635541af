"""Model features: calendar parts, class codes, reproducible splits and
samples, and the fitted feature pipeline (fill, scale, one-hot, assemble).

The feature pipeline is a Spark ML ``PipelineModel`` so it can be saved with
the estimator and applied to whole tables or streams:

* a ``SQLTransformer`` holding the fitted literals (exact medians, modes,
  means and population deviations) as SQL expressions,
* ``StringIndexer`` (a code for every value of the training rows, in code-point
  order, unseen values kept as an extra index) and ``OneHotEncoder``
  (``dropLast`` removes that extra index, so unseen categories encode as all
  zeros),
* ``VectorAssembler`` with numeric slots first, then one-hot slots.

The steps never read the target, so rows without one can be scored; class codes
come from :func:`add_label`.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.ml.feature import OneHotEncoder, SQLTransformer, StringIndexer, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabscope.functions.dates import ALL_DATE_FORMATS, parse_date_text
from tabscope.functions.types import DATETIME_TYPES, col, is_numeric_type, quote
from tabscope.operators.joins import lookup_join
from tabscope.operators.prep import column_modes, column_quantiles, label_code_table
from tabscope.operators.quantiles import ranked_values

DATE_PARTS = ("year", "month", "day", "dow", "doy")


def _part_exprs(ts: F.Column, name: str) -> list:
    parts = {"year": F.year(ts), "month": F.month(ts), "day": F.dayofmonth(ts), "dow": F.weekday(ts),
             "doy": F.dayofyear(ts)}
    return [F.coalesce(parts[p], F.lit(0)).cast("int").alias(f"__dt_{p}_{name}") for p in DATE_PARTS]


def expand_dates(df: DataFrame, columns: dict) -> DataFrame:
    """Replace each column by five integer calendar parts (Monday = 0); a null
    or unparsed value gives 0.  ``columns`` maps a name to the text formats to
    try, or None for timestamp / date columns."""
    keep = [col(c) for c in df.columns if c not in columns]
    parts = []
    for name, formats in columns.items():
        c = col(name)
        ts = c if formats is None else parse_date_text(c, tuple(formats))
        parts += _part_exprs(ts, name)
    return df.select(*keep, *parts)


def date_text_columns(df: DataFrame, threshold: float = 0.8) -> list[str]:
    """Text columns of which more than ``threshold`` of all rows parse as dates."""
    names = [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]
    if not names:
        return []
    row = df.agg(F.count(F.lit(1)).alias("_n"),
                 *[F.count_if(parse_date_text(col(n)).isNotNull()).alias(f"d{i}") for i, n in enumerate(names)]
                 ).first()
    n = row["_n"] or 0
    return [c for i, c in enumerate(names) if n and row[f"d{i}"] / n > threshold]


def class_codes(df: DataFrame, name: str) -> DataFrame:
    """``value, code`` for the distinct non-null texts of a column (code-point order)."""
    return label_code_table(df.where(col(name).isNotNull()), name)


def attach_codes(df: DataFrame, name: str, codes: DataFrame) -> DataFrame:
    keyed = df.withColumn("_cls", col(name).cast("string"))
    j = lookup_join(keyed, codes.withColumnRenamed("value", "_cls"), ["_cls"], how="left")
    return j.withColumnRenamed("code", "label").drop("_cls")


# --- reproducible row selection -----------------------------------------------------------

def _row_keys(df: DataFrame, seed: int) -> DataFrame:
    """One row per input row with ``_key``: a 128-bit pseudo-random key that
    depends only on the row's content, its copy number among identical rows
    and the seed - so it is the same whatever the partitioning."""
    cols = [col(c) for c in df.columns]
    grouped = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("_copies"))
    rows = grouped.withColumn("_j", F.explode(F.sequence(F.lit(1), F.col("_copies")))).drop("_copies")
    everything = [col(c) for c in df.columns] + [F.col("_j")]
    key = F.struct(F.xxhash64(F.lit(seed), *everything).alias("k1"),
                   F.xxhash64(F.lit(seed * 7919 + 1), *everything).alias("k2"))
    return rows.withColumn("_key", key).drop("_j")


def stratified_split(df: DataFrame, label: str | None, test_fraction: float = 0.2, seed: int = 42) -> DataFrame:
    """Add ``split`` ('train' / 'test'): per class of ``label`` (or overall when
    None) exactly floor(fraction * n + 0.5) rows are 'test'."""
    keyed = _row_keys(df, seed)
    keys = [label] if label else []
    if not keys:
        keyed = keyed.withColumn("_all", F.lit(0))
        keys = ["_all"]
    totals = keyed.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
    ranked = ranked_values(keyed.withColumn("cnt", F.lit(1)), keys, "_key")
    n_test = F.floor(F.col("_n") * F.lit(test_fraction) + F.lit(0.5))
    # One row per class: bounded by the number of classes.
    out = ranked.join(F.broadcast(totals), keys).withColumn(
        "split", F.when(F.col("rank_begin") < n_test, F.lit("test")).otherwise(F.lit("train")))
    drop = ["_key", "cnt", "rank_begin", "rank_end", "_n"] + (["_all"] if "_all" in keys else [])
    return out.drop(*drop)


def exact_sample(df: DataFrame, n: int, seed: int = 42) -> DataFrame:
    """Exactly ``n`` rows (all when fewer) drawn without replacement, every row
    with equal chance, reproducible for a seed whatever the partitioning."""
    keyed = _row_keys(df, seed)
    return keyed.orderBy("_key").limit(n).drop("_key")


# --- feature pipeline ------------------------------------------------------------------------

@dataclass
class FeatureSpec:
    """What the feature steps were fitted on; ``schema`` holds the types of the input columns."""

    numeric: list[str]
    categorical: list[str]
    schema: T.StructType
    slot_names: list[str]
    labels: list[str] | None = None


def add_label(df: DataFrame, target: str, task: str) -> tuple[DataFrame, list[str] | None]:
    """Add ``label``: the number to predict, or the class index in code-point order
    of the class texts, which are returned too.  Rows must have a target."""
    if task == "regression":
        return df.withColumn("label", col(target).cast("double")), None
    text = df.withColumn("__label_text", col(target).cast("string"))
    indexer = StringIndexer(inputCol="__label_text", outputCol="label", stringOrderType="alphabetAsc").fit(text)
    return indexer.transform(text).drop("__label_text"), list(indexer.labels)


def feature_columns(df: DataFrame, target: str, exclude: Sequence[str]) -> list[tuple[str, str, str]]:
    """``(display name, SQL expression, kind)`` of every model feature.

    Timestamps and text columns of which more than 80 % of all rows are dates
    become five calendar parts; numbers (NaN read as missing) and booleans (as
    0/1) are numeric; text is categorical; struct fields are taken one by one
    and lists as their JSON text, as a loaded nested file would be flattened.
    """
    skip = set(exclude) | {target}
    fields = [f for f in df.schema.fields if f.name not in skip]
    date_texts = set(date_text_columns(df.select(*[col(f.name) for f in fields
                                                    if isinstance(f.dataType, T.StringType)])))
    out: list[tuple[str, str, str]] = []

    def scalar(name: str, sql: str, dt: T.DataType):
        if isinstance(dt, DATETIME_TYPES):
            out.extend((f"__dt_{p}_{name}", e, "numeric") for p, e in zip(DATE_PARTS, _date_sql(sql, None)))
        elif isinstance(dt, T.BooleanType):
            out.append((name, f"CAST({sql} AS INT)", "numeric"))
        elif is_numeric_type(dt):
            out.append((name, f"nanvl(CAST({sql} AS DOUBLE), CAST(NULL AS DOUBLE))", "numeric"))
        elif isinstance(dt, T.StringType):
            if name in date_texts:
                out.extend((f"__dt_{p}_{name}", e, "numeric")
                           for p, e in zip(DATE_PARTS, _date_sql(sql, ALL_DATE_FORMATS)))
            else:
                out.append((name, sql, "text"))
        elif isinstance(dt, T.ArrayType):
            out.append((name, f"to_json({sql})", "text"))

    for f in fields:
        if isinstance(f.dataType, T.StructType):
            for sub in f.dataType.fields:
                scalar(f"{f.name}.{sub.name}", f"{quote(f.name)}.{quote(sub.name)}", sub.dataType)
        else:
            scalar(f.name, quote(f.name), f.dataType)
    return out


def _date_sql(c: str, formats) -> list[str]:
    """SQL for the five calendar parts of a timestamp expression or of date text."""
    if formats is None:
        ts = c
    else:
        shaped = "^\\\\s*(\\\\d{4}-\\\\d{1,2}-\\\\d{1,2}|\\\\d{1,2}/\\\\d{1,2}/\\\\d{4})"
        part = f"regexp_extract({c}, '{shaped}', 1)"
        tries = ", ".join(f"try_to_date({part}, '{fmt}')" for fmt in formats)
        ts = f"coalesce({tries})"
    exprs = {"year": f"year({ts})", "month": f"month({ts})", "day": f"dayofmonth({ts})",
             "dow": f"weekday({ts})", "doy": f"dayofyear({ts})"}
    return [f"CAST(coalesce({exprs[p]}, 0) AS INT)" for p in DATE_PARTS]


def _sql_literal(v) -> str:
    if v is None:
        return "NULL"
    if isinstance(v, str):
        return "'" + v.replace("\\", "\\\\").replace("'", "\\'") + "'"
    return repr(float(v))


def sparse_slots(vector: str) -> F.Column:
    """A vector column as ``size``, ``indices`` and ``values`` of its non-zero slots, in order."""
    raw = F.unwrap_udt(vector)
    every = F.arrays_zip(F.coalesce(raw["indices"], F.sequence(F.lit(0), F.size(raw["values"]) - 1)).alias("i"),
                         raw["values"].alias("v"))
    used = F.filter(every, lambda slot: slot["v"] != 0)
    return F.struct(F.coalesce(raw["size"], F.size(raw["values"])).alias("size"),
                    F.transform(used, lambda slot: slot["i"]).alias("indices"),
                    F.transform(used, lambda slot: slot["v"]).alias("values"))


def fit_feature_pipeline(train: DataFrame, target: str, exclude: Sequence[str], scale: bool = True
                         ) -> tuple[PipelineModel, FeatureSpec]:
    """Fit the feature steps on the training rows; they add ``features``.

    Every text value of the training rows gets a slot, so the fitted steps hold as
    many values as a linear model on them holds weights; exclude columns of ids.
    """
    feats = feature_columns(train, target, exclude)
    derive = SQLTransformer(statement="SELECT *" + "".join(
        f", {e} AS `__f{i}`" for i, (_, e, _) in enumerate(feats)) + " FROM __THIS__")
    derived = derive.transform(train)
    num_idx = [i for i, (_, _, k) in enumerate(feats) if k == "numeric"]
    cat_idx = [i for i, (_, _, k) in enumerate(feats) if k == "text"]
    medians = column_quantiles(derived, [f"__f{i}" for i in num_idx], [0.5])
    med = {i: medians[f"__f{i}"].get(0.5) for i in num_idx}
    filled = {i: f"coalesce(CAST(`__f{i}` AS DOUBLE), {_sql_literal(med[i] if med[i] is not None else 0.0)})"
              for i in num_idx}
    num_sql = [filled[i] for i in num_idx]
    if scale and num_idx:
        row = derived.select(*[F.expr(filled[i]).alias(f"v{i}") for i in num_idx]).agg(
            *[F.avg(f"v{i}").alias(f"m{i}") for i in num_idx],
            *[F.stddev_pop(f"v{i}").alias(f"s{i}") for i in num_idx]).first()
        num_sql = []
        for i in num_idx:
            m, s = row[f"m{i}"] or 0.0, row[f"s{i}"] or 0.0
            num_sql.append(f"({filled[i]} - {m!r}) / {s!r}" if s > 0 else "0.0")
    modes = column_modes(derived, [f"__f{i}" for i in cat_idx])
    cat_sql = [f"coalesce(CAST(`__f{i}` AS STRING), {_sql_literal(modes[f'__f{i}'])})" for i in cat_idx]
    selects = [f"{e} AS `__num_{k}`" for k, e in enumerate(num_sql)]
    selects += [f"{e} AS `__cat_{k}`" for k, e in enumerate(cat_sql)]
    fill_step = SQLTransformer(statement=f"SELECT *, {', '.join(selects)} FROM __THIS__")
    stages = [derive, fill_step]
    cat_in = [f"__cat_{k}" for k in range(len(cat_idx))]
    prepared = fill_step.transform(derived)
    numeric = [feats[i][0] for i in num_idx]
    categorical = [feats[i][0] for i in cat_idx]
    slot_names = list(numeric)
    if cat_in:
        indexer = StringIndexer(inputCols=cat_in, outputCols=[f"__idx_{k}" for k in range(len(cat_in))],
                                stringOrderType="alphabetAsc", handleInvalid="keep").fit(prepared)
        encoder = OneHotEncoder(inputCols=[f"__idx_{k}" for k in range(len(cat_in))],
                                outputCols=[f"__oh_{k}" for k in range(len(cat_in))], dropLast=True)
        enc_model = encoder.fit(indexer.transform(prepared))
        stages += [indexer, enc_model]
        for c, lab in zip(categorical, indexer.labelsArray):
            slot_names += [f"{c}_{v}" for v in lab]
    assembler = VectorAssembler(
        inputCols=[f"__num_{k}" for k in range(len(num_idx))] + [f"__oh_{k}" for k in range(len(cat_in))],
        outputCol="features", handleInvalid="keep")
    stages.append(assembler)
    inputs = T.StructType([f for f in train.schema.fields if f.name not in {target, *exclude}])
    return PipelineModel(stages=stages), FeatureSpec(numeric, categorical, inputs, slot_names)
