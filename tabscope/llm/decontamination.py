"""Finding passages of a benchmark in documents, small edits included.

If ``SPAN`` characters of a benchmark item occur in a text with at most
``EDITS`` edits, both share at least SPAN + 1 - Q - Q * EDITS runs of Q
characters (each edit spoils at most Q of them), all on nearly the same
diagonal: position in the text minus position in the item.  So:

1. The runs of a text that the benchmark holds are counted in overlapping bands
   of diagonals.
2. Bands in which some span of the item reaches the bound are kept.
3. An alignment inside the band counts the true edits and decides.

Texts are compared in lower case, with white space as single spaces, as UTF-8
bytes.  Items shorter than ``SPAN`` must occur whole, with their share of edits;
those too short for any bound must occur exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabscope.llm.words import run_starts

Q = 12
SPAN = 120
EDITS = 7
FILTER_BITS = 21
ITEM_BYTES = 8 << 20
# Shared runs of a text and the benchmark that are held at a time.
STEP_ENTRIES = 4 << 20


def normal(text: str | None) -> bytes:
    return " ".join((text or "").lower().split()).encode("utf-8", "surrogatepass")


def grams(data: bytes) -> np.ndarray:
    """One number for every run of ``Q`` bytes, mixed from its first and last eight."""
    out = np.empty(max(len(data) - 7, 0), dtype=np.uint64)
    for shift in range(min(8, len(out))):
        part = out[shift::8]
        part[:] = np.frombuffer(data, dtype="<u8", count=len(part), offset=shift)
    first, last = out[:max(len(data) - Q + 1, 0)], out[Q - 8:]
    return first * np.uint64(0xD6E8FEB86659FD93) + last


def _slot(values: np.ndarray) -> np.ndarray:
    return (values * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - FILTER_BITS)


def allowance(length: int) -> tuple[int, int, int]:
    """Span, edits and least shared runs for an item of ``length`` bytes."""
    span = min(SPAN, length)
    edits = min(EDITS * span // SPAN, (span - Q) // Q)
    return span, edits, span + 1 - Q - Q * edits


def _counted(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct values in order, and how often each occurs."""
    low, high = int(values.min()), int(values.max())
    if high - low < 4 * len(values):
        counts = np.bincount(values - low)
        found = np.flatnonzero(counts)
        return found + low, counts[found]
    values = np.sort(values)
    starts = np.flatnonzero(run_starts(values))
    return values[starts], np.diff(np.append(starts, len(values)))


@dataclass
class BenchmarkIndex:
    """Where every run of characters stands in the benchmark items."""
    ids: list[int | None]
    texts: list[bytes]
    keys: np.ndarray
    items: np.ndarray
    places: np.ndarray
    present: np.ndarray
    bounds: np.ndarray

    @classmethod
    def build(cls, items: list[tuple[int | None, str | None]]) -> BenchmarkIndex:
        found = sorted({(i, t) for i, text in items if len(t := normal(text)) >= Q}, key=lambda x: (x[0] is None, x[0] or 0, x[1]))
        runs = [grams(t) for _, t in found]
        keys = np.concatenate(runs) if runs else np.empty(0, dtype=np.uint64)
        owner = np.repeat(np.arange(len(runs)), [len(r) for r in runs])
        places = np.concatenate([np.arange(len(r)) for r in runs]) if runs else owner
        order = np.argsort(keys, kind="stable")
        present = np.zeros(1 << FILTER_BITS, dtype=bool)
        present[_slot(keys)] = True
        return cls([i for i, _ in found], [t for _, t in found],
                   keys[order], owner[order], places[order], present,
                   np.array([allowance(len(t))[2] for _, t in found], dtype=np.int64))

    def search(self, text: str | None) -> list[tuple[int | None, int, int, int]]:
        """Item id, first and last byte in the normal text, and edits of the best span, per item found."""
        data = normal(text)
        runs = grams(data)
        at = np.flatnonzero(self.present[_slot(runs)])
        if not len(at) or not len(self.keys):
            return []
        best: dict[int, tuple[int, int, int]] = {}
        known: dict[tuple[int, int, int, bytes], tuple[int, int, int] | None] = {}
        for which, diagonal in self._full_bands(runs, at, len(data)):
            if which in best and not best[which][2]:
                continue
            place, apart = self._shared(runs, which, diagonal)
            edits = allowance(len(self.texts[which]))[1]
            least, most = int(apart.min()) - edits, int(apart.max()) + edits
            # Repeated text meets an item again and again; equal surroundings give equal answers.
            low = max(0, least)
            around = (which, least - low, most - least, data[low:max(0, len(self.texts[which]) + most)], place.tobytes())
            if around not in known:
                found = self._verify(data, which, place, least, most)
                known[around] = found and (found[0] - low, found[1] - low, found[2])
            found = known[around]
            if found and (which not in best or found[2] < best[which][2]):
                best[which] = found[0] + low, found[1] + low, found[2]
        return [(self.ids[i], *found) for i, found in sorted(best.items())]

    def _full_bands(self, runs: np.ndarray, at: np.ndarray, length: int) -> Iterator[tuple[int, int]]:
        """Items and first diagonals of the bands that share enough runs with the text."""
        lo, hi = (np.searchsorted(self.keys, runs[at], side) for side in ("left", "right"))
        at, lo, counts = at[hi > lo], lo[hi > lo], (hi - lo)[hi > lo]
        if not len(at):
            return
        width, longest = EDITS + 1, max(map(len, self.texts))
        bands, ends = (length + longest) // (2 * width) + 2, np.cumsum(counts)
        parts: tuple[list, list] = [], []
        cuts = np.unique(np.searchsorted(ends, np.arange(STEP_ENTRIES, ends[-1], STEP_ENTRIES), side="left") + 1)
        for first, last in zip([0, *cuts], [*cuts, len(at)]):
            if last == first:
                continue
            own = counts[first:last]
            entry = np.arange(own.sum()) + np.repeat(lo[first:last] - np.cumsum(own) + own, own)
            item, diagonal = self.items[entry], np.repeat(at[first:last], own) - self.places[entry] + longest
            for part, half in zip(parts, (0, width)):
                part.append(_counted(item * bands + (diagonal + half) // (2 * width)))
        for part, half in zip(parts, (0, width)):
            names, counts = map(np.concatenate, zip(*part))
            if len(part) > 1:
                order = np.argsort(names, kind="stable")
                starts = np.flatnonzero(run_starts(names[order]))
                names, counts = names[order][starts], np.add.reduceat(counts[order], starts)
            for name in names[counts >= self.bounds[names // bands]].tolist():
                yield name // bands, name % bands * 2 * width - half - longest

    def _shared(self, runs: np.ndarray, item: int, diagonal: int) -> tuple[np.ndarray, np.ndarray]:
        """Places of an item whose runs the text holds in a band, and on which diagonals."""
        own = grams(self.texts[item])
        places = np.arange(len(own))[:, None] + np.arange(diagonal, diagonal + 2 * (EDITS + 1))
        inside = (places >= 0) & (places < len(runs))
        equal = inside & (runs[np.where(inside, places, 0)] == own[:, None])
        return np.flatnonzero(equal.any(axis=1)), np.flatnonzero(equal.any(axis=0)) + diagonal

    def _verify(self, data: bytes, item: int, place: np.ndarray, least: int, most: int) -> tuple[int, int, int] | None:
        """A span of the item that aligns within the edits allowed between two diagonals; all that reach the bound are tried."""
        text = self.texts[item]
        span, edits, bound = allowance(len(text))
        shared = np.cumsum(np.append(0, np.bincount(place, minlength=len(text))))
        starts = np.arange(len(text) - span + 1)
        shared = shared[starts + span - Q + 1] - shared[starts]
        reached = np.flatnonzero(shared >= bound)
        if not len(reached):
            return None

        def aligned(start: int) -> tuple[int, int, int] | None:
            low = max(0, start + least)
            found = align(text[start:start + span], data[low:max(0, start + span + most)], edits)
            return found and (low + found[0], low + found[1], found[2])
        # The span with most shared runs is nearly always the one; the others are compared in one go.
        found = aligned(int(shared.argmax()))
        if found:
            return found
        first = int(reached[0])
        costs = span_edits(text[first:int(reached[-1]) + span], data, first + least, most - least + 1, span, edits)
        return aligned(first + int(costs.argmin())) if costs.min() <= edits else None


def span_edits(pattern: bytes, text: bytes, offset: int, diagonals: int, span: int, most: int) -> np.ndarray:
    """Edits between each span of ``pattern`` and the text near it; beyond ``most`` a lower bound.

    The letter at place i of the pattern may meet those from ``offset`` + i on, over
    ``diagonals`` places.  Places outside the text equal no letter, which costs as
    much as leaving the letter out.
    """
    letters = np.full(len(pattern) + diagonals - 1, -1, dtype=np.int16)
    low = max(0, offset)
    high = max(low, min(len(text), offset + len(letters)))
    letters[low - offset:high - offset] = np.frombuffer(text[low:high], dtype=np.uint8)
    near = np.lib.stride_tricks.sliding_window_view(letters, diagonals)
    differs = (near != np.frombuffer(pattern, dtype=np.uint8)[:, None]).astype(np.int16)
    count, steps = len(pattern) - span + 1, np.arange(diagonals, dtype=np.int16)
    costs = np.zeros((count, diagonals), dtype=np.int16)
    for i in range(span):
        best = costs + differs[i:i + count]
        np.minimum(best[:, :-1], costs[:, 1:] + 1, out=best[:, :-1])
        # Skipped text letters cost one each: a running minimum of cost minus position.
        costs = np.minimum.accumulate(best - steps, axis=1) + steps
        if costs.min() > most:
            break
    return costs.min(axis=1)


def align(pattern: bytes, text: bytes, most: int) -> tuple[int, int, int] | None:
    """Start, end and edits of the part of ``text`` closest to ``pattern``, when within ``most`` edits."""
    where = text.find(pattern)
    if where >= 0:
        return where, where + len(pattern), 0
    letters, steps = np.frombuffer(text, dtype=np.uint8), np.arange(len(text) + 1)
    costs, starts = np.zeros(len(text) + 1, dtype=np.int64), steps.copy()
    for i, letter in enumerate(pattern, 1):
        swapped = costs[:-1] + (letters != letter)
        best = np.append(i, np.minimum(swapped, costs[1:] + 1))
        origin = np.append(0, np.where(swapped <= costs[1:] + 1, starts[:-1], starts[1:]))
        # Skipped text letters cost one each: a running minimum of cost minus position.
        level = (best - steps) * (len(steps) + 1) + steps
        chosen = np.minimum.accumulate(level) % (len(steps) + 1)
        costs, starts = best[chosen] + steps - chosen, origin[chosen]
        if costs.min() > most:
            return None
    end = int(costs.argmin())
    return int(starts[end]), end, int(costs[end])


def benchmark_matches(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """Documents that hold passages of the benchmark: one row per document row and item.

    Returns the document's id, ``item_id``, ``start`` and ``end`` (bytes of the
    normal text) and ``edits``.  Null and empty texts hold nothing; an item without an
    id is reported with a null one, and those with fewer than ``Q`` characters are not searched.  A benchmark over
    ``ITEM_BYTES`` is searched in several blocks, each with its own pass.
    """
    schema = "id long, item_id long, start long, end long, edits int"
    own = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    found = [own.mapInArrow(_search(index), schema) for index in _indexes(benchmark, item_col, item_text_col)]
    out = found[0]
    for more in found[1:]:
        out = out.unionAll(more)
    return out.withColumnRenamed("id", id_col)


def _indexes(benchmark: DataFrame, item_col: str, text_col: str) -> list:
    items = benchmark.select(F.col(item_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    blocks = int((items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // ITEM_BYTES) + 1
    context = benchmark.sparkSession.sparkContext
    return [context.broadcast(BenchmarkIndex.build([tuple(r) for r in items.where(
        F.pmod(F.xxhash64("id", "text"), F.lit(blocks)) == b).collect()])) for b in range(blocks)]


def _search(index):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [(doc_id, *match) for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1))
                    for match in index.value.search(text.as_py())]
            columns = list(zip(*rows)) or [[]] * 5
            yield pa.record_batch([pa.array(c, t) for c, t in zip(columns, [pa.int64()] * 4 + [pa.int32()])],
                                  names=["id", "item_id", "start", "end", "edits"])
    return run


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, text_col: str = "text", **item_columns) -> DataFrame:
    """Rows, with all their columns, in which no passage of the benchmark is found."""
    out = docs
    for index in _indexes(benchmark, item_columns.get("item_col", "item_id"), item_columns.get("item_text_col", "text")):
        @F.pandas_udf("boolean")
        def clean(texts, index=index):
            return texts.map(lambda t: not index.value.search(t)).astype(bool)
        out = out.where(clean(F.col(text_col)))
    return out
