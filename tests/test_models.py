"""Training and scoring on small tables made up for the tests."""

from __future__ import annotations

import json

from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import Vectors
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabscope.operators import models as mdl
from tabscope.operators.features import sparse_slots


def table(spark, classes: int):
    rows = [(i, float(i % 7 + 10 * (i % classes)), f"code{i % 150}", f"class{i % classes}") for i in range(600)]
    return spark.createDataFrame(rows, "id long, size double, code string, kind string")


def test_every_seen_text_has_a_slot_and_labels_are_the_classes(spark):
    ts = mdl.prepare(table(spark, 3), "kind", ["id"], "multiclass_classification", stratify=True)
    seen = {r["code"] for r in ts.train.select("code").distinct().collect()}
    assert ts.spec.slot_names == ["size", *sorted(f"code_{c}" for c in seen)]
    assert ts.spec.labels == ["class0", "class1", "class2"]
    fitted = mdl.classifier("logistic_regression", 480, 3).fit(ts.train)
    assert fitted.numClasses == 3


def test_svm_trains_and_keeps_whole_test_rows(spark):
    ts = mdl.prepare(table(spark, 2), "kind", ["id"], "binary_classification", stratify=True)
    done, = mdl.train_many(spark, ts, ["svm"], "made-up", "kind", "models-log", "kind")
    assert done["error"] is None and done["accuracy"] > 0.95 and done["roc_auc"] > 0.95
    kept = json.loads(done["test_sample"])
    assert len(kept) == 50 and all(r["__target__"] == r["kind"] == f"class{r['id'] % 2}" for r in kept)


def test_scores_rows_without_target_and_with_numbers_as_text(spark):
    df = table(spark, 2)
    ts = mdl.prepare(df, "kind", ["id"], "binary_classification", stratify=True)
    model = PipelineModel(stages=[*ts.features.stages, mdl.classifier("logistic_regression", 480).fit(ts.train)])
    bare = df.drop("kind").withColumn("size", F.col("size").cast("string"))

    def scores(rows):
        scored = model.transform(mdl.coerce_to_schema(rows, ts.spec.schema))
        return {r["id"]: r["p"] for r in scored.select("id", vector_to_array("probability")[1].alias("p")).collect()}

    assert scores(bare) == scores(df)
    odd = spark.createDataFrame([(1, "no number", "never seen"), (2, None, None)], "id long, size string, code string")
    assert all(0.0 <= p <= 1.0 for p in scores(odd).values())
    assert len(scores(odd.drop("code"))) == 2


def test_text_is_read_by_the_type_of_the_training_rows(spark):
    wanted = T.StructType([T.StructField("count", T.LongType()), T.StructField("small", T.IntegerType()),
                           T.StructField("size", T.DoubleType()), T.StructField("on", T.BooleanType())])
    rows = [("5.0", "7", "5.5", "true"), ("5.5", "3e9", "no", "maybe"), ("9007199254740993", "-1e2", "nan", None), ("", " 4 ", "", "")]
    got = [tuple(r) for r in mdl.coerce_to_schema(spark.createDataFrame(rows, "count string, small string, size string, on string"), wanted).collect()]
    assert got[0] == (5, 7, 5.5, True)
    assert got[1] == (None, None, None, None)
    assert got[2][:2] == (9007199254740993, -100) and got[2][2] != got[2][2] and got[2][3] is None
    assert got[3] == (None, 4, None, None)


def test_vectors_are_given_by_their_used_slots(spark):
    rows = [(1, Vectors.sparse(100_000, {3: 2.0, 7: 0.0, 99_999: -1.0})), (2, Vectors.dense([0.0, 4.0, 0.0])), (3, Vectors.sparse(5, {}))]
    got = {r.id: tuple(r.f) for r in spark.createDataFrame(rows, ["id", "v"]).select("id", sparse_slots("v").alias("f")).collect()}
    assert got == {1: (100_000, [3, 99_999], [2.0, -1.0]), 2: (3, [1], [4.0]), 3: (5, [], [])}


def test_training_rows_are_dealt_to_several_tasks():
    assert mdl._partitions_for(840_000, 64) == 17
    assert mdl._partitions_for(1_000, 64) == 1


def test_wide_training_rows_are_spread_over_the_cores(spark):
    rows = spark.range(100_000).coalesce(1)
    cores = spark.sparkContext.defaultParallelism
    assert mdl._sized(rows, 100_000, 3_000).rdd.getNumPartitions() == cores
    assert mdl._sized(rows, 100_000, 20).rdd.getNumPartitions() == 1
