"""Phrases whose words stick together, counted over all texts by prefix-free parsing.

Texts are cut into chunks that begin wherever the hash of the next words says so,
and overlap by those words.  Equal passages give equal chunks wherever they stand,
so copies shrink to one entry of a dictionary with its frequency.  A phrase belongs
to the chunk that it starts in and lies whole within it, so it is counted once, by
the chunk's frequency.

A phrase is only as frequent as its parts.  Hashes of the frequent words and pairs,
and then those of longer phrases, are marked in a bitmap of fixed size; only phrases
that it may hold are spelt out and counted exactly.  A full bitmap costs time, never
a phrase.  The hashes travel packed, by ranges, and each range is counted by one task.

A missing text counts as empty and a missing language as ``und``.  Other columns are
left out, whatever their names.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabscope.llm.blocks import by_range, joined
from tabscope.llm.cross_entropy import pack, unpack
from tabscope.llm.words import mix, run_starts, window_hashes, word_bounds, word_hashes
from tabscope.operators.joins import lookup_join
from tabscope.session import checkpoint, scratch_folder

LONGEST = 4
OVERLAP = LONGEST - 1
# A chunk begins at one of so many words, and after so many at the latest.
CHUNK_WORDS, MOST_WORDS = 32, 1024
# A power of two.
FILTER_BITS = 1 << 27
# Phrases are told apart by so many leading bits until they are spelt out.
KEY_BITS = 44
# Words whose phrases are counted together before they are sent.
STEP_WORDS = 1 << 20
# Words for each range of hashes.
RANGE_WORDS = 2 << 20
# Bytes hashed at a time, at least.
HASHED_BYTES = 1 << 17
# Chunks sent at a time.
PARSED_BYTES = 8 << 20

# Small letters, a line feed for each end of a piece, and a blank for each tab.
_NORMAL = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ.,;:!?\x0b\x0c\r\t", b"abcdefghijklmnopqrstuvwxyz" + 9 * b"\n" + b" ")


def _hashes(text: bytes) -> np.ndarray:
    """Hashes of all words, taken from some lines at a time to keep the work arrays small."""
    out, at = [], 0
    while at < len(text):
        end = text.find(b"\n", at + HASHED_BYTES)
        end = len(text) if end < 0 else end
        out.append(word_hashes(text[at:end]))
        at = end
    return joined(out, np.uint64)


class Words:
    """The words of normalised bytes, where pieces end in line feeds and words in blanks."""

    def __init__(self, text: bytes):
        data = np.frombuffer(text, dtype=np.uint8)
        self.text, self.hashes = text, _hashes(text)
        self.starts, self.ends = word_bounds(data)
        self.piece = np.searchsorted(np.flatnonzero(data == 10), self.starts)

    def phrases(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Hash of the ``n`` words from each word on, and whether they lie in one piece."""
        count = max(0, len(self.hashes) - n + 1)
        hashes = self.hashes if n == 1 else window_hashes(self.hashes, n)
        return hashes, self.piece[n - 1:] == self.piece[:count]


def chunks(text: str | None, chunk_words: int = CHUNK_WORDS, most_words: int = MOST_WORDS) -> Iterator[tuple[bytes, int]]:
    """Chunks of a text, each with the number of words that start in it rather than in the next."""
    words = Words((text or "").encode("utf-8", "surrogatepass").translate(_NORMAL))
    count = len(words.starts)
    if not count:
        return
    cuts = np.flatnonzero(window_hashes(words.hashes, OVERLAP) % np.uint64(chunk_words) == 0) if count >= OVERLAP else []
    cuts = np.unique(np.concatenate([[0], cuts, [count]])).astype(np.int64)
    long = np.flatnonzero(np.diff(cuts) > most_words)
    if len(long):
        cuts = np.unique(np.concatenate([cuts, *(np.arange(cuts[i], cuts[i + 1], most_words) for i in long)]))
    last = np.minimum(cuts[1:] + OVERLAP, count) - 1
    yield from zip(map(words.text.__getitem__, map(slice, words.starts[cuts[:-1]].tolist(), words.ends[last].tolist())),
                   np.diff(cuts).tolist())


def _parser(chunk_words: int, most_words: int) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("lang", pa.string()), ("chunk", pa.binary()), ("core", pa.int32())])
        for batch in batches:
            rows, size = [], 0
            for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text")):
                for chunk, core in chunks(text.as_py(), chunk_words, most_words):
                    rows.append((lang, chunk, core))
                    size += len(chunk)
                    if size > PARSED_BYTES:
                        yield pa.record_batch(list(zip(*rows)), schema=schema)
                        rows, size = [], 0
            if rows:
                yield pa.record_batch(list(zip(*rows)), schema=schema)
    return run


def chunk_dictionary(docs: DataFrame, text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """Distinct chunks of each language, with the words that start in them and how often they occur."""
    rows = docs.select(F.coalesce(lang_col, F.lit("und")).alias("lang"), F.col(text_col).alias("text"))
    return (rows.mapInArrow(_parser(CHUNK_WORDS, MOST_WORDS), "lang string, chunk binary, core int")
            .groupBy("lang", "chunk", "core").agg(F.count("*").alias("times")))


def _block(parts: list[tuple[np.ndarray, ...]]) -> tuple[Words, np.ndarray]:
    """Chunks side by side, and the weight of each word as the start of phrases."""
    texts, cores, times = map(np.concatenate, zip(*parts))
    words = Words(b"\n".join(texts.tolist()))
    ends = np.cumsum([len(text) + 1 for text in texts.tolist()])
    firsts = np.searchsorted(words.starts, [0, *ends])
    chunk = np.repeat(np.arange(len(texts)), np.diff(firsts))
    place = np.arange(len(chunk)) - firsts[chunk]
    return words, np.where(place < cores[chunk], times[chunk], 0)


def _blocks(batches: Iterator[pa.RecordBatch], step_words: int) -> Iterator[tuple[str, Words, np.ndarray]]:
    """Blocks of about ``step_words`` words of one language."""
    held: dict[str, list] = {}
    sizes: dict[str, int] = {}
    for batch in batches:
        for lang, part in batch.to_pandas().groupby("lang", sort=False):
            held.setdefault(lang, []).append(tuple(part[c].to_numpy() for c in ("chunk", "core", "times")))
            sizes[lang] = sizes.get(lang, 0) + int(part["core"].sum())
            if sizes[lang] > step_words:
                yield lang, *_block(held.pop(lang))
                del sizes[lang]
    for lang, parts in held.items():
        yield lang, *_block(parts)


def _summed(keys: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct keys, a place of each, and the sum of its weights."""
    order = np.argsort(keys)
    first = np.flatnonzero(run_starts(keys[order]))
    return keys[order][first], order[first], np.add.reduceat(weights[order], first) if len(first) else weights[:0]


class PhraseFilter:
    """Tells phrases that may be frequent, by a bitmap of the hashes of frequent ones."""

    def __init__(self, bits: np.ndarray | None = None):
        self.bits = bits

    @staticmethod
    def keys(lang: str, n: int, hashes: np.ndarray) -> np.ndarray:
        """Hashes of ``n`` words told apart by language."""
        return mix(hashes + word_hashes(f"{n}:{lang}")[:1])

    @staticmethod
    def places(keys: np.ndarray, size: int) -> np.ndarray:
        """Bits of the keys in a bitmap of ``size`` bits, in the order of the keys."""
        return (keys >> np.uint64(65 - size.bit_length())).astype(np.int64)

    def holds(self, keys: np.ndarray) -> np.ndarray:
        at = self.places(keys, len(self.bits) * 8)
        return (self.bits[at >> 3] >> (at & 7).astype(np.uint8)) & 1 == 1

    def phrases(self, lang: str, words: Words, weights: np.ndarray, n: int, known: int):
        """Keys, starts and weights of the phrases of ``n`` words whose parts of up to ``known`` words may be frequent."""
        hashes, whole = words.phrases(n)
        whole = whole & (weights[:len(hashes)] > 0)
        size = min(n, known)
        if size:
            parts = self.holds(self.keys(lang, size, words.phrases(size)[0]))
            for k in range(n - size + 1):
                whole = whole & parts[k:k + len(hashes)]
        at = np.flatnonzero(whole)
        return self.keys(lang, n, hashes[at]), at, weights[at]


def _counter(marks, sizes: tuple[int, ...], step_words: int, ranges: int) -> Callable:
    """Partial counts of the hashes of all phrases of the given sizes, packed by key range."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        marked, unused = PhraseFilter(np.frombuffer(marks.value, dtype=np.uint8) if marks else None), np.uint64(64 - KEY_BITS)
        for lang, words, weights in _blocks(batches, step_words):
            found = [marked.phrases(lang, words, weights, n, sizes[0] - 1) for n in sizes]
            keys, _, times = _summed(np.concatenate([keys for keys, _, _ in found]) >> unused << unused,
                                     np.concatenate([times for _, _, times in found]))
            parts = list(by_range(keys, ranges))
            yield pa.record_batch([pa.array([i for i, _ in parts], pa.int32()),
                                   pa.array([p.stop - p.start for _, p in parts], pa.int64()),
                                   pa.array([pack(np.diff(keys[p] >> unused, prepend=np.uint64(0))) for _, p in parts], pa.binary()),
                                   pa.array([pack(times[p]) for _, p in parts], pa.binary())],
                                  ["range", "size", "keys", "times"])
    return run


def _marker(least: int, filter_bits: int) -> Callable:
    """The part of the bitmap that a key range covers, with the keys that occur ``least`` times or more."""
    def run(table: pa.Table) -> pa.Table:
        sizes = table["size"].to_pylist()
        keys = joined([np.cumsum(unpack(x, n), dtype=np.uint64) for x, n in zip(table["keys"].to_pylist(), sizes)], np.uint64)
        times = joined([unpack(x, n).view(np.int64) for x, n in zip(table["times"].to_pylist(), sizes)], np.int64)
        keys, _, times = _summed(keys, times)
        at = PhraseFilter.places(keys[times >= least] << np.uint64(64 - KEY_BITS), filter_bits)
        first = int(at[0]) >> 3 if len(at) else 0
        bits = np.zeros(((int(at[-1]) >> 3) - first + 1) * 8 if len(at) else 0, dtype=np.uint8)
        bits[at - 8 * first] = 1
        return pa.table({"first": pa.array([first], pa.int64()),
                         "bits": pa.array([np.packbits(bits, bitorder="little").tobytes()], pa.binary())})
    return run


def _speller(marks, step_words: int, ranges: int) -> Callable:
    """Partial counts of all phrases that may be frequent, with their words, one a line, packed by key range."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        marked = PhraseFilter(np.frombuffer(marks.value, dtype=np.uint8))
        for lang, words, weights in _blocks(batches, step_words):
            for n in range(1, LONGEST + 1):
                keys, at, times = marked.phrases(lang, words, weights, n, n)
                keys, some, times = _summed(keys, times)
                at = at[some]
                texts = [b" ".join(words.text[lo:hi].split()) for lo, hi in
                         zip(words.starts[at].tolist(), words.ends[at + n - 1].tolist())]
                parts = list(by_range(keys, ranges))
                yield pa.record_batch([pa.array([i for i, _ in parts], pa.int32()), pa.array([lang] * len(parts), pa.string()),
                                       pa.array([n] * len(parts), pa.int32()),
                                       pa.array([b"\n".join(texts[p]) for _, p in parts], pa.binary()),
                                       pa.array([pack(times[p]) for _, p in parts], pa.binary())],
                                      ["range", "lang", "words", "phrases", "times"])
    return run


def _adder(least: int) -> Callable:
    """The phrases of a key range that occur ``least`` times or more."""
    def run(table: pa.Table) -> pa.Table:
        out = []
        for lang, words in set(zip(table["lang"].to_pylist(), table["words"].to_pylist())):
            own = table.filter((pc.field("lang") == lang) & (pc.field("words") == words))
            texts = [x.split(b"\n") for x in own["phrases"].to_pylist()]
            times = joined([unpack(x, len(t)).view(np.int64) for x, t in zip(own["times"].to_pylist(), texts)], np.int64)
            counts = pa.table({"phrase": pa.array(chain.from_iterable(texts), pa.binary()), "times": times})
            sums = counts.group_by("phrase").aggregate([("times", "sum")]).filter(pc.field("times_sum") >= least)
            out.append(pa.table({"lang": pa.array([lang] * len(sums), pa.string()), "phrase": sums["phrase"].cast(pa.string()),
                                 "words": pa.array([words] * len(sums), pa.int32()), "times": sums["times_sum"]}))
        return pa.concat_tables(out)
    return run


def frequent_phrases(spark: SparkSession, dictionary: DataFrame, least: int) -> DataFrame:
    """All phrases of up to ``LONGEST`` words that occur ``least`` times or more: lang, phrase, words, times."""
    ranges = (dictionary.agg(F.sum("core")).first()[0] or 0) // RANGE_WORDS + 1
    bits, marks = np.zeros(FILTER_BITS // 8, dtype=np.uint8), None
    for sizes in ((1, 2), (3, 4)):
        counts = dictionary.mapInArrow(_counter(marks, sizes, STEP_WORDS, ranges), "range int, size long, keys binary, times binary")
        for row in counts.groupBy("range").applyInArrow(_marker(least, FILTER_BITS), "first long, bits binary").collect():
            bits[row["first"]:row["first"] + len(row["bits"])] |= np.frombuffer(row["bits"], dtype=np.uint8)
        marks = spark.sparkContext.broadcast(bits.tobytes())
    spelt = dictionary.mapInArrow(_speller(marks, STEP_WORDS, ranges), "range int, lang string, words int, phrases binary, times binary")
    return spelt.groupBy("range").applyInArrow(_adder(least), "lang string, phrase string, words int, times long")


def score_phrases(phrases: DataFrame) -> DataFrame:
    """Score phrases of two words or more by the cut that separates them most easily: a, l, r, k and score.

    A score is 2,000,000 times the phrase's count over the summed counts of the two
    parts, rounded down, so a phrase whose parts never stand alone has 1,000,000.
    """
    words = F.split("phrase", " ")
    cut = F.explode(F.sequence(F.lit(1), F.col("words") - 1))
    part = lambda start, length: F.array_join(F.slice(words, start, length), " ")
    cuts = (phrases.where("words > 1").select("lang", "phrase", "words", F.col("times").alias("a"), cut.alias("k"))
            .withColumns({"head": part(F.lit(1), F.col("k")), "tail": part(F.col("k") + 1, F.col("words") - F.col("k"))}))
    for side, count in (("head", "l"), ("tail", "r")):
        cuts = lookup_join(cuts, phrases.select("lang", F.col("phrase").alias(side), F.col("times").alias(count)), ["lang", side])
    score = F.expr("cast(2000000 as decimal(7, 0)) * cast(a as decimal(19, 0)) div (cast(l as decimal(19, 0)) + r)")
    best = F.min(F.struct(score.alias("score"), "k", "l", "r"))
    return (cuts.groupBy("lang", "phrase", "words", "a").agg(best.alias("best"))
            .select("lang", "phrase", "words", "a", "best.*"))


def without_parts(scored: DataFrame, percent: int = 80) -> DataFrame:
    """Leave out phrases that lie within a longer one with at least ``percent`` % of their count."""
    words = F.split("phrase", " ")
    longer = scored.where("words > 2").select("lang", "words", F.col("a").alias("most"), words.alias("all"))
    inner = longer.select("lang", "most", "all", "words", F.explode(F.expr("sequence(2, words - 1)")).alias("n"))
    inner = inner.select("lang", "most", F.explode(F.expr(
        "transform(sequence(1, words - n + 1), i -> array_join(slice(all, i, n), ' '))")).alias("phrase"))
    most = inner.groupBy("lang", "phrase").agg(F.max("most").alias("most"))
    return (lookup_join(scored, most, ["lang", "phrase"], "left")
            .where(F.expr(f"most is null or cast(100 as decimal(20, 0)) * most < cast({percent} as decimal(20, 0)) * a")).drop("most"))


def collocations(docs: DataFrame, least: int = 30, top: int = 2000, text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """The ``top`` phrases of each language by score, with their counts and those of their parts.

    ``n`` is the number of words of the language.  Equal scores are ordered by count,
    then by the phrase's bytes.
    """
    spark = docs.sparkSession
    with scratch_folder(spark, "phrases") as folder:
        chunk_dictionary(docs, text_col, lang_col).write.parquet(folder)
        dictionary = spark.read.parquet(folder)
        sizes = checkpoint(dictionary.groupBy("lang").agg(F.sum(F.col("core") * F.col("times")).alias("n")))
        phrases = checkpoint(frequent_phrases(spark, dictionary, least))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    best = (without_parts(checkpoint(score_phrases(phrases))).withColumn("rank", F.row_number().over(order).cast("long"))
            .where(F.col("rank") <= top))
    return lookup_join(best, sizes, ["lang"]).select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
