"""Language of whole texts, from the frequencies of their character n-grams.

Features are hashed runs of one to three letters, weighted by TF-IDF and scaled
to unit length; everything but letters counts as a gap between words.  A
multinomial logistic regression with L1 and L2 penalties is learned by
follow-the-regularised-leader on a bounded, documented sample, and a temperature
fitted on held-back examples makes its probabilities honest.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabscope.llm.regression import balanced_sample, fit, softmax

SLOTS = 1 << 15
PER_LANGUAGE = 1200
UNKNOWN = "und"
_LETTERS: list[np.ndarray] = []


def _is_letter() -> np.ndarray:
    if not _LETTERS:
        _LETTERS.append(np.fromiter(map(str.isalpha, map(chr, range(0x110000))), dtype=bool))
    return _LETTERS[0]


def ngram_counts(text: str | None) -> np.ndarray | None:
    """Counts of hashed n-grams; None for a text without letters."""
    raw = (text or "").lower().encode("utf-32-le", "surrogatepass")
    codes = np.frombuffer(raw, dtype=np.uint32)
    letters = _is_letter()[codes]
    if not letters.any():
        return None
    codes = np.where(letters, codes, np.uint32(32))
    keep = letters.copy()
    keep[1:] |= letters[:-1]
    codes = np.concatenate(([np.uint32(32)], codes[keep], [np.uint32(32)]))
    counts = np.zeros(SLOTS, dtype=np.int64)
    runs = codes * np.uint32(0x9E3779B1)
    for size in (1, 2, 3):
        if size > 1:
            runs = (runs[:-1] ^ (runs[:-1] >> np.uint32(15))) * np.uint32(0x85EBCA77) + codes[size - 1:]
        mixed = (runs ^ (runs >> np.uint32(13))) * np.uint32(0xC2B2AE3D)
        counts += np.bincount(mixed >> np.uint32(17), minlength=SLOTS)
    return counts


@dataclass
class LanguageModel:
    languages: list[str]
    rarity: np.ndarray
    weights: np.ndarray
    temperature: float

    def features(self, counts: np.ndarray) -> np.ndarray:
        values = np.log1p(counts).astype(np.float32) * self.rarity
        return values / max(float(np.sqrt(values @ values)), 1e-9)

    def predict(self, text: str | None) -> tuple[str, float]:
        """Language and probability; ``und`` and 0 when there is nothing to go by."""
        counts = ngram_counts(text) if self.languages else None
        if counts is None:
            return UNKNOWN, 0.0
        chances = softmax((self.features(counts) @ self.weights) / self.temperature)
        best = int(chances.argmax())
        return self.languages[best], float(chances[best])


def _temperature(scores: np.ndarray, labels: np.ndarray) -> float:
    """The divisor of the scores that makes the held-back labels most likely."""
    options = np.geomspace(0.05, 20, 121)
    losses = [-np.log(softmax(scores / t)[np.arange(len(labels)), labels] + 1e-12).mean() for t in options]
    return float(options[int(np.argmin(losses))])


def train_language_model(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang", key_col: str = "doc_id",
                         per_language: int = PER_LANGUAGE) -> LanguageModel:
    """Learn from about ``per_language`` rows of each language; rows without a language or letters are left out."""
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [(lang, counts, np.flatnonzero(counts)) for text, lang in zip(batch.column(0), batch.column(1).to_pylist())
                     if (counts := ngram_counts(text.as_py())) is not None]
            yield pa.record_batch({"lang": pa.array([x[0] for x in found], pa.string()),
                                   "slot": pa.array([x[2].astype(np.int32).tobytes() for x in found], pa.binary()),
                                   "count": pa.array([x[1][x[2]].astype(np.int32).tobytes() for x in found], pa.binary())})

    rows = labelled.where(F.col(lang_col).isNotNull()).select(F.col(text_col).alias("text"), F.col(lang_col).alias("lang"), F.col(key_col).alias("key"))
    sample = balanced_sample(rows, "lang", "key", per_language)
    found = sorted(sample.select("text", "lang").mapInArrow(counted, "lang string, slot binary, count binary").collect())
    languages = sorted({r["lang"] for r in found})
    slots = [np.frombuffer(r["slot"], dtype=np.int32) for r in found]
    holders = np.bincount(np.concatenate(slots), minlength=SLOTS) if slots else np.zeros(SLOTS)
    rarity = np.log((1 + len(found)) / (1 + holders)).astype(np.float32) + np.float32(0.1)
    model = LanguageModel(languages, rarity, np.zeros((SLOTS, len(languages)), dtype=np.float32), 1.0)
    if not languages:
        return model
    labels = np.array([languages.index(r["lang"]) for r in found])
    examples = []
    for slot in slots:  # found shrinks as the examples grow, to spare the driver's memory
        values = np.log1p(np.frombuffer(found[len(examples)]["count"], dtype=np.int32), dtype=np.float32) * rarity[slot]
        found[len(examples)] = None
        examples.append((slot, values / np.sqrt(values @ values)))
    back = np.random.default_rng(1).random(len(labels)) < 0.2
    chosen = np.flatnonzero(~back)
    model.weights = fit([examples[i] for i in chosen], labels[chosen], SLOTS, len(languages), l1=0.05, l2=0.1, rate=1.0, passes=2)
    if back.any():
        scores = np.array([examples[i][1] @ model.weights[examples[i][0]] for i in np.flatnonzero(back)])
        model.temperature = _temperature(scores, labels[back])
    return model


def identify_language(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Id, ``lang_pred`` and ``score`` (its probability) of every row, from its whole text alone."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [shared.value.predict(text.as_py()) for text in batch.column(1)]
            yield pa.record_batch({"id": batch.column(0), "lang_pred": pa.array([x[0] for x in found], pa.string()),
                                   "score": pa.array([x[1] for x in found], pa.float64())})
    return (docs.select(F.col(id_col).cast("long"), text_col).mapInArrow(run, "id long, lang_pred string, score double")
            .withColumnRenamed("id", id_col))


def keep_known_languages(docs: DataFrame, model: LanguageModel, text_col: str = "text", least: float = 0.5) -> DataFrame:
    """Rows, with all their columns, whose language is told with a probability of ``least`` or more."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("boolean")
    def known(texts):
        return texts.map(lambda t: (found := shared.value.predict(t))[0] != UNKNOWN and found[1] >= least).astype(bool)
    return docs.where(known(F.col(text_col)))
