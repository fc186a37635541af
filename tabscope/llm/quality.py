"""Quality and toxicity of documents by co-training two views.

The content view sees which words a text holds; the metadata view sees the
document's other columns and the shape of its page (length, lines, shares of
symbols, capitals and repeated words), never a word.  Both learn from labelled
documents.  Over several rounds each labels the unlabelled documents it is surest
about for the other to learn from.  Their scores are then calibrated together on
labelled documents that neither has seen.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabscope.llm.regression import balanced_sample, fit
from tabscope.llm.words import distinct, word_hashes

WORD_SLOTS = 1 << 18
META_SLOTS = 1 << 12
PER_LABEL = 2500
POOL = 4000
ROUNDS = 3
SHARE_PER_ROUND = 0.05
_SYMBOLS = np.array([not (chr(b).isalnum() or b in b" \t\r\n.,;:'-" or b > 127) for b in range(256)])
_CAPITALS = np.array([65 <= b <= 90 for b in range(256)])
_WORDS_ONLY = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256))


def content_slots(words: np.ndarray) -> np.ndarray:
    """Slots of the distinct words of a text; slot 0 is the constant."""
    return np.append(0, np.unique(1 + (words >> np.uint64(46)).astype(np.int64) % (WORD_SLOTS - 1)))


def metadata_slots(raw: bytes, words: np.ndarray, columns: Sequence[str | None]) -> np.ndarray:
    """Slots of the metadata columns and of the rounded measures of the page."""
    data = np.frombuffer(raw, dtype=np.uint8)
    size = max(len(data), 1)
    measures = [int(np.log2(size)), int(np.log2(1 + raw.count(b"\n"))), int(40 * _SYMBOLS[data].sum() / size),
                int(20 * _CAPITALS[data].sum() / size), int(10 * len(distinct(words)) / max(len(words), 1))]
    named = "\n".join(f"{i}={v}" for i, v in enumerate([*columns, *measures]))
    return np.append(0, np.unique(1 + (word_hashes(named) >> np.uint64(40)).astype(np.int64) % (META_SLOTS - 1)))


@dataclass
class TwoViewModel:
    """Weights of both views and the calibration ``offset + a * content + b * metadata``."""
    content: np.ndarray
    metadata: np.ndarray
    calibration: np.ndarray

    def score(self, content: np.ndarray, metadata: np.ndarray) -> float:
        sums = self.calibration @ (1.0, self.content[content].sum(), self.metadata[metadata].sum())
        return float(1 / (1 + np.exp(-np.clip(sums, -30, 30))))


def _learn(slots: list[np.ndarray], labels: np.ndarray, dims: int) -> np.ndarray:
    both = fit([(s, np.ones(len(s))) for s in slots], labels, dims, 2, l1=1.0, l2=1.0, rate=0.1, passes=2)
    return both[:, 1] - both[:, 0]


def _calibrate(scores: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Logistic regression of the labels on both views' scores, by Newton steps."""
    inputs, found = np.column_stack([np.ones(len(scores)), scores]), np.zeros(3)
    for _ in range(25):
        chance = 1 / (1 + np.exp(-np.clip(inputs @ found, -30, 30)))
        slope = inputs.T @ (labels - chance) - 0.1 * found
        curve = (inputs * (chance * (1 - chance))[:, None]).T @ inputs + 0.1 * np.eye(3)
        found = found + np.linalg.solve(curve, slope)
    return found


def co_train(content: list[np.ndarray], metadata: list[np.ndarray], labels: np.ndarray, rounds: int = ROUNDS) -> TwoViewModel:
    """Learn from examples in both views; ``labels`` are 0, 1, or -1 for unlabelled ones."""
    known = np.flatnonzero(labels >= 0)
    back = known[np.random.default_rng(2).random(len(known)) < 0.25]
    start = np.setdiff1d(known, back)
    if len(np.unique(labels[start])) < 2:
        always = 30.0 * (2 * (labels[known].mean() if len(known) else 0.5) - 1)
        return TwoViewModel(np.zeros(WORD_SLOTS), np.zeros(META_SLOTS), np.array([always, 0.0, 0.0]))
    views = [(content, WORD_SLOTS), (metadata, META_SLOTS)]
    taught = [dict(zip(start.tolist(), labels[start].tolist())) for _ in views]
    pool, share = np.flatnonzero(labels < 0), labels[start].mean()
    weights: list[np.ndarray] = []
    for step in range(rounds + 1):
        weights = [_learn([slots[i] for i in own], np.array(list(own.values())), dims)
                   for (slots, dims), own in zip(views, taught)]
        if step == rounds or not len(pool):
            break
        for view, other in ((0, 1), (1, 0)):
            scores = np.array([weights[view][views[view][0][i]].sum() for i in pool])
            order, count = pool[np.argsort(scores)], max(1, int(SHARE_PER_ROUND * len(pool)))
            sure = np.sort(scores)
            low, high = int(count * (1 - share)), int(count * share)
            for i in order[:low][sure[:low] < -2]:
                taught[other].setdefault(int(i), 0)
            for i in order[len(order) - high:][sure[len(sure) - high:] > 2]:
                taught[other].setdefault(int(i), 1)
    scores = np.array([[weights[v][views[v][0][i]].sum() for v in (0, 1)] for i in back]).reshape(-1, 2)
    return TwoViewModel(weights[0], weights[1], _calibrate(scores, labels[back]))


def _both_views(text: str | None, columns: Sequence[str | None]) -> tuple[np.ndarray, np.ndarray]:
    raw = (text or "").encode("utf-8", "surrogatepass")
    words = word_hashes(raw.translate(_WORDS_ONLY), lower=True)
    return content_slots(words), metadata_slots(raw, words, columns)


def train_quality_models(docs: DataFrame, labels: DataFrame, targets: Sequence[str] = ("quality", "toxic"),
                         id_col: str = "doc_id", text_col: str = "text", meta_cols: Sequence[str] = ("source", "lang"),
                         per_label: int = PER_LABEL, pool: int = POOL) -> dict[str, TwoViewModel]:
    """One two-view model for each 0/1 target column of ``labels``.

    Learns from about ``per_label`` documents of each combination of targets and
    about ``pool`` unlabelled ones, however large the tables are.  Labels without a
    document, or with a missing value, are left out.
    """
    group = F.concat_ws(",", *targets)
    marked = (labels.where(" and ".join(f"{t} is not null" for t in [id_col, *targets]))
              .groupBy(F.col(id_col).alias("key")).agg(*[F.max(t).cast("int").alias(t) for t in targets]))
    keys = docs.select(F.col(id_col).alias("key")).where("key is not null").distinct().join(marked, "key", "left")
    keys = keys.withColumn("group", F.when(F.col(targets[0]).isNull(), "").otherwise(group))
    labelled = balanced_sample(keys.where("group <> ''"), "group", "key", per_label)
    unlabelled = balanced_sample(keys.where("group = ''"), "group", "key", pool)
    sample = F.broadcast(labelled.union(unlabelled).drop("group"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = [c.to_pylist() for c in batch.columns[1:1 + len(meta_cols)]]
            views = [_both_views(t.as_py(), meta) for t, *meta in zip(batch.column(0), *columns)]
            yield pa.record_batch([pa.array([v[0].astype(np.int32).tobytes() for v in views], pa.binary()),
                                   pa.array([v[1].astype(np.int32).tobytes() for v in views], pa.binary()),
                                   *batch.columns[1 + len(meta_cols):]], names=["content", "metadata", *names])

    names = [f"target_{i}" for i in range(len(targets))]
    rows = (docs.select(F.col(id_col).alias("key"), F.col(text_col).alias("text"),
                        *[F.col(c).cast("string").alias(f"meta_{i}") for i, c in enumerate(meta_cols)])
            .join(sample, "key").select("text", *[f"meta_{i}" for i in range(len(meta_cols))], *[F.coalesce(t, F.lit(-1)).alias(n) for t, n in zip(targets, names)])
            .mapInArrow(run, "content binary, metadata binary, " + ", ".join(f"{n} int" for n in names)).collect())
    rows.sort(key=tuple)
    content, metadata = ([np.frombuffer(r[c], dtype=np.int32) for r in rows] for c in ("content", "metadata"))
    return {t: co_train(content, metadata, np.array([r[n] for r in rows], dtype=np.int64)) for t, n in zip(targets, names)}


def score_quality(docs: DataFrame, models: dict[str, TwoViewModel], id_col: str = "doc_id", text_col: str = "text",
                  meta_cols: Sequence[str] = ("source", "lang")) -> DataFrame:
    """Id and one probability column for each model, for every row; a null text counts as empty."""
    shared = docs.sparkSession.sparkContext.broadcast(models)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = [c.to_pylist() for c in batch.columns[2:]]
            views = [_both_views(t.as_py(), meta) for t, *meta in zip(batch.column(1), *columns)]
            yield pa.record_batch([batch.column(0), *[pa.array([m.score(*v) for v in views], pa.float64())
                                                      for m in shared.value.values()]], names=["id", *shared.value])
    meta = [F.col(c).cast("string").alias(f"meta_{i}") for i, c in enumerate(meta_cols)]
    return (docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"), *meta)
            .mapInArrow(run, "id long, " + ", ".join(f"{t} double" for t in models)).withColumnRenamed("id", id_col))
