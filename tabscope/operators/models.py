"""Model registry, training, evaluation, saving and scoring.

Models are Spark ML estimators, trees those of :mod:`tabscope.operators.trees`, fitted on
the cached training features; several
models of one run are fitted concurrently from a driver thread pool, each
failure becoming a row with its error while the others continue.
"""

from __future__ import annotations

import json
import time
import traceback
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.ml.classification import GBTClassifier, LinearSVC, LogisticRegression, OneVsRest
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabscope.functions.types import INTEGER_TYPES
from tabscope.operators import evaluate as ev
from tabscope.operators.features import FeatureSpec, add_label, exact_sample, fit_feature_pipeline, stratified_split
from tabscope.operators.trees import Boosting, Forest
from tabscope.session import checkpoint, workspace

SEED = 42
TEST_ROWS_KEPT = 50

WEIGHT = "__class_weight"


def classifier(name: str, n_train: int, num_classes: int = 2):
    """Estimator for a classifier name (unknown names raise).

    The single decision tree trains with balanced class weights
    (``n / (classes * class count)``), the class weighting the profile
    recommends for imbalanced targets; without them a shallow tree on a rare
    class hardly splits.  The forest looks at a third of the slots in each node:
    most slots are rare texts, and a smaller share often holds no other feature.
    Logistic regression uses a fixed L2 penalty of 0.01 on standardised features."""
    if name in ("logistic_regression", "softmax_regression"):
        return LogisticRegression(maxIter=100, regParam=0.01, elasticNetParam=0.0, standardization=False)
    if name == "decision_tree":
        return Forest(1, 8, classes=num_classes, least_share=0.01, weight=WEIGHT, seed=SEED)
    if name in ("random_forest", "catboost"):
        return Forest(100, 10, classes=num_classes, subset="onethird", least_rows=5, seed=SEED)
    if name in ("gradient_boosting", "xgboost", "lightgbm"):
        if num_classes <= 2:
            return Boosting(100, 4, 0.1, classes=2, seed=SEED)
        return OneVsRest(classifier=GBTClassifier(maxIter=100, maxDepth=4, stepSize=0.1, seed=SEED), parallelism=8)
    if name == "svm":
        svc = LinearSVC(maxIter=100, regParam=1.0 / max(n_train, 1))
        return svc if num_classes <= 2 else OneVsRest(classifier=svc, parallelism=8)
    raise ValueError(f"unknown classifier {name!r}")


def regressor(name: str, n_train: int, label_std: float = 1.0):
    if name == "linear_regression":
        return LinearRegression(regParam=0.0, solver="normal")
    if name in ("ridge", "ridge_regression"):
        # sklearn alpha on the summed loss, in Spark's scaled objective.
        return LinearRegression(regParam=1.0 * label_std / max(n_train, 1), elasticNetParam=0.0,
                                standardization=False, solver="normal")
    if name == "decision_tree":
        return Forest(1, 6, least_rows=10, seed=SEED)
    if name in ("random_forest", "catboost"):
        return Forest(100, 12, subset="sqrt", seed=SEED)
    if name in ("gradient_boosting", "xgboost", "lightgbm"):
        return Boosting(150, 5, 0.05, draw=0.8, seed=SEED)
    if name in ("svm", "svr"):
        return LinearRegression(loss="huber", regParam=1.0 / max(n_train, 1))
    raise ValueError(f"unknown regressor {name!r}")


@dataclass
class TrainedSet:
    features: PipelineModel
    spec: FeatureSpec
    train: DataFrame
    test: DataFrame
    task: str
    columns: list[str]


SCALING_OPS = ("standard_scale", "minmax_scale")


def already_scaled(applied_ops) -> bool:
    """True when a preparation recipe already scaled the numeric columns."""
    return any((op.get("op") if isinstance(op, dict) else op) in SCALING_OPS for op in applied_ops or [])


def prepare(df: DataFrame, target: str, exclude, task: str, stratify: bool, seed: int = SEED,
            features: list[str] | None = None, applied_ops=None) -> TrainedSet:
    """Split 80/20 (stratified for classification), fit the feature steps on the
    training rows and return transformed, cached train and test tables.

    ``features`` keeps only the listed columns (plus the target); a table whose
    recipe in ``applied_ops`` already scaled it is not standardised again."""
    if features is not None:
        df = df.select(*[F.col(f"`{c}`") for c in df.columns if c in set(features) | {target}])
    labelled, labels = add_label(df.where(F.col(f"`{target}`").isNotNull()), target, task)
    # Every feature step reads the training rows again.
    split = checkpoint(stratified_split(labelled, target if stratify else None, 0.2, seed))
    train_raw = split.where(F.col("split") == "train").drop("split")
    test_raw = split.where(F.col("split") == "test").drop("split")
    fmodel, spec = fit_feature_pipeline(train_raw, target, [*exclude, "label"],
                                        scale=not already_scaled(applied_ops))
    spec.labels = labels
    train = fmodel.transform(train_raw)
    if task != "regression":
        counts = train.groupBy("label").agg(F.count(F.lit(1)).alias("_c"))
        total = F.sum("_c").over(Window.partitionBy())
        k = F.count(F.lit(1)).over(Window.partitionBy())
        weights = counts.select("label", (total / (k * F.col("_c"))).alias(WEIGHT))
        # One row per class: bounded by the number of classes.
        train = train.join(F.broadcast(weights), "label", "left").fillna({WEIGHT: 1.0})
    # Iterative learners run one Spark job per round or tree level; size the
    # partitions to the data so small tables do not pay for many empty tasks.
    train = _sized(train, train_raw.count(), len(spec.slot_names)).cache()
    test = fmodel.transform(test_raw)
    test = test.coalesce(max(1, min(train.rdd.getNumPartitions(), test.rdd.getNumPartitions()))).cache()
    return TrainedSet(fmodel, spec, train, test, task, df.columns)


ROWS_PER_PARTITION = 50_000
CELLS_PER_PARTITION = 1 << 24


def _partitions_for(rows: int, current: int) -> int:
    return max(1, min(current, -(-rows // ROWS_PER_PARTITION)))


def _sized(rows: DataFrame, count: int, slots: int) -> DataFrame:
    """Rows in as many partitions as their work needs.

    Trees visit every slot of every row, so wide tables of few rows are spread too,
    over all cores at most."""
    current, cores = rows.rdd.getNumPartitions(), rows.sparkSession.sparkContext.defaultParallelism
    parts = max(_partitions_for(count, current), min(cores, -(-count * slots // CELLS_PER_PARTITION)))
    return rows.repartition(parts) if parts > current else rows.coalesce(parts)


def positive_score(pred: DataFrame):
    """Probability of the second class; its margin for models without probabilities."""
    return vector_to_array("probability" if "probability" in pred.columns else "rawPrediction")[1]


def evaluate_classifier(pred: DataFrame, labels: list[str]) -> dict:
    """Accuracy, precision, recall, F1 (second class positive) and exact AUC."""
    grid = ev.confusion_counts(pred, F.col("label").cast("int"), F.col("prediction").cast("int")).collect()
    s = ev.classification_summary(grid)
    out = {k: round(v, 4) for k, v in s.items()}
    if len(labels) == 2:
        groups = ev.score_groups(pred, F.col("label"), positive_score(pred), F.col("label") == 1.0)
        out["roc_auc"] = ev.roc_auc(groups).first()["auc"]
    else:
        out["roc_auc"] = None
    out["test_rows"] = pred.count()
    return out


def evaluate_regressor(pred: DataFrame) -> dict:
    r = ev.regression_errors(pred, F.col("label"), F.col("prediction")).first()
    return {"rmse": r["rmse"], "mae": r["mae"], "r2": r["r2"], "test_rows": r["n"]}


def model_dir(spark: SparkSession, key: str, problem: str, name: str) -> str:
    return workspace(spark, "models", key, problem, name)


def test_rows_dir(spark: SparkSession, key: str, problem: str) -> str:
    return workspace(spark, "models", key, problem, "test_rows")


def importances(fitted, slot_names: list[str], k: int = 20) -> list[tuple[int, str, float]]:
    """Rank, name and importance of the ``k`` slots that weigh most in a fitted model.

    Trees have importances of their own; of linear models the absolute coefficients
    count, which compare because their inputs are standardised.  Ties go by name.
    """
    if hasattr(fitted, "featureImportances"):
        weights = fitted.featureImportances.toArray()
    else:
        weights = abs(fitted.coefficients.toArray())
    best = sorted(zip(slot_names, weights.tolist()), key=lambda pair: (-pair[1], pair[0]))[:k]
    return [(rank, name, float(weight)) for rank, (name, weight) in enumerate(best, 1)]


def train_many(spark: SparkSession, ts: TrainedSet, names: list[str], key: str, problem: str,
               record_table: str, target: str, max_workers: int = 4) -> list[dict]:
    """Fit, evaluate, save and record each model; failures give error rows."""
    n_train = ts.train.count()
    label_std = 1.0
    if ts.task == "regression":
        label_std = ts.train.agg(F.stddev_pop("label")).first()[0] or 1.0
    num_classes = len(ts.spec.labels or [])
    # Whole test rows with their true value, the same ones for every model and run.
    rows = ts.test.select(*[F.col(f"`{c}`") for c in ts.columns])
    sample = exact_sample(rows, TEST_ROWS_KEPT).withColumn("__target__", F.col(f"`{target}`").cast("string"))
    kept_rows = "[" + ",".join(sample.toJSON().collect()) + "]"
    rows.write.mode("overwrite").parquet(test_rows_dir(spark, key, problem))

    def one(name: str) -> dict:
        started = time.time()
        try:
            est = (regressor(name, n_train, label_std) if ts.task == "regression"
                   else classifier(name, n_train, num_classes))
            fitted = est.fit(ts.train)
            seconds = round(time.time() - started, 3)
            pred = fitted.transform(ts.test)
            metrics = (evaluate_regressor(pred) if ts.task == "regression"
                       else evaluate_classifier(pred, ts.spec.labels))
            full = PipelineModel(stages=[*ts.features.stages, fitted])
            full.write().overwrite().save(model_dir(spark, key, problem, name))
            return {"model_name": name, **metrics, "error": None, "training_time_s": seconds,
                    "test_sample": kept_rows}
        except Exception as exc:  # one failing model must not stop the others
            return {"model_name": name, "error": f"{type(exc).__name__}: {exc}",
                    "trace": traceback.format_exc(limit=3), "training_time_s": round(time.time() - started, 3)}

    with ThreadPoolExecutor(max_workers=max_workers) as pool:
        results = list(pool.map(one, names))
    record_models(spark, results, ts, problem, target, record_table)
    return results


def record_models(spark: SparkSession, results: list[dict], ts: TrainedSet, problem: str, target: str,
                  table: str) -> None:
    rows = []
    for r in results:
        metrics = {k: v for k, v in r.items() if k in ("accuracy", "precision", "recall", "f1", "roc_auc",
                                                        "rmse", "mae", "r2", "test_rows")}
        if r.get("error"):
            metrics = {"error": r["error"]}
        rows.append((r["model_name"], ts.task, json.dumps(metrics), ts.spec.slot_names, ts.spec.labels,
                     float(r.get("training_time_s") or 0.0), target, r.get("test_sample"), problem))
    df = spark.createDataFrame(rows, "model_name string, task_type string, metrics string, "
                                     "feature_names array<string>, target_classes array<string>, "
                                     "training_time_s double, target_column string, test_rows string, "
                                     "problem string")
    df.withColumn("created_at", F.current_timestamp()).write.mode("append").parquet(workspace(spark, table))


def load_model(path: str) -> PipelineModel:
    return PipelineModel.load(path)


def read_as(value: Column, given: T.DataType, wanted: T.DataType) -> Column:
    """A value as another type; null where it doesn't read as one.

    Text such as "5.0" or "1e3" is a whole number too; "5.5" is none.
    """
    read = value.try_cast(wanted)
    if isinstance(given, T.StringType) and isinstance(wanted, INTEGER_TYPES):
        number = value.try_cast("double")
        return F.coalesce(read, F.when(number == F.floor(number), number.try_cast(wanted)))
    return read


def coerce_to_schema(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Read columns as the types of the training rows, never by what their values look
    like.  What cannot be read, and columns that ``df`` lacks, count as missing."""
    casts = {}
    for f in schema.fields:
        if f.name not in df.columns:
            casts[f.name] = F.lit(None).cast(f.dataType)
        elif df.schema[f.name].dataType != f.dataType:
            casts[f.name] = read_as(F.col(f"`{f.name}`"), df.schema[f.name].dataType, f.dataType)
    return df.withColumns(casts) if casts else df
