"""Near-duplicate documents by the Jaccard similarity of their word shingles.

Two documents link when their sets of five-word shingles share at least 75 % of
their union.  Such a pair must share a token within the prefixes of both sets,
under any fixed order of tokens; here tokens that are rare in the whole corpus
come first.

1. Equal sets become one member, and members with the same prefix and size one
   group, so that copies enter the join once.
2. Groups that share a prefix token, and whose sizes allow the similarity, are
   paired.  A bitmap of one bit per token bounds the overlap of a pair from above
   and drops pairs that cannot link.  Tokens of many groups chain them instead, in
   order of size, which keeps every possible link inside one candidate cluster
   without listing all pairs.
3. Clusters are expanded to their members, whose sets are rebuilt from the texts
   and compared exactly.  A comparison is skipped only when both members are
   known to be connected already.  Clusters of more than ``PART_SHINGLES``
   shingles are compared in pairs of parts.
4. Components over the links give each document its class.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabscope.llm.blocks import by_range, joined, text_blocks, unpack
from tabscope.llm.components import connected_components, local_components
from tabscope.llm.words import distinct, mix, run_starts, shingle_set
from tabscope.session import checkpoint

SHARE = (3, 4)
# Slots of the table of token counts, as powers of two: it grows with the corpus up to 32 MB.
SLOT_BITS = (18, 25)
SLICE_BITS = 16
FLUSH_TOKENS = 1 << 20
PART_SHINGLES = 1 << 20
LISTED = 16


def _digest(values: np.ndarray) -> np.int64:
    """One 64-bit value for a sequence of hashes."""
    places = np.arange(1, len(values) + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    return np.bitwise_xor.reduce(mix(values ^ mix(places))).astype(np.int64)


def _slots(tokens: np.ndarray, slots: int) -> np.ndarray:
    """Place of each token in a table of ``slots`` places, a power of two."""
    return (tokens >> np.uint64(65 - slots.bit_length())).astype(np.int64)


def _count_slots(slots: int):
    """How many documents of a partition hold a token of each slot, up to 255."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(slots, dtype=np.uint8)
        for batch in batches:
            for text in batch.column(0):
                held = _slots(shingle_set(text.as_py()), slots)
                counts[held] += counts[held] < 255
        packed = counts.reshape(-1, 1 << SLICE_BITS)
        for i in np.flatnonzero(packed.any(axis=1)):
            yield pa.record_batch({"slice": pa.array([i], pa.int32()), "counts": pa.array([packed[i].tobytes()], pa.binary())})
    return run


def _levels(key: tuple, table: pa.Table) -> pa.Table:
    total = np.zeros(1 << SLICE_BITS, dtype=np.int64)
    for counts in unpack(table["counts"], np.uint8):
        total += counts
    levels = np.minimum(16 * np.log2(total + 1), 255).astype(np.uint8)
    return pa.table({"slice": pa.array([key[0].as_py()], pa.int32()), "levels": pa.array([levels.tobytes()])})


def token_levels(texts: DataFrame, blocks: int) -> np.ndarray:
    """Document count of each token slot in steps of a sixteenth of a power of two.

    In a large corpus every slot holds many rare tokens.  Frequent ones stand out only
    while the steps are finer than the spread of those sums.
    """
    bits = min(max(blocks.bit_length() + 15, SLOT_BITS[0]), SLOT_BITS[1])
    parts = (texts.mapInArrow(_count_slots(1 << bits), "slice int, counts binary")
             .groupBy("slice").applyInArrow(_levels, "slice int, levels binary").collect())
    out = np.zeros((1 << (bits - SLICE_BITS), 1 << SLICE_BITS), dtype=np.uint8)
    for part in parts:
        out[part["slice"]] = np.frombuffer(part["levels"], dtype=np.uint8)
    return out.ravel()


def _prefix(tokens: np.ndarray, levels: np.ndarray) -> np.ndarray:
    """The tokens of which two similar sets must share one, rare ones first."""
    order = np.argsort(levels[_slots(tokens, len(levels))], kind="stable")
    return tokens[order[:len(tokens) - -(-SHARE[0] * len(tokens) // SHARE[1]) + 1]]


def _bitmap(tokens: np.ndarray) -> bytes:
    """Parity of the tokens that fall on each bit, with at least one bit per token."""
    bits = max(6, int(len(tokens)).bit_length())
    places = np.bincount((mix(tokens) >> np.uint64(64 - bits)).astype(np.int64), minlength=1 << bits)
    return np.packbits(places & 1).tobytes()


def _may_link(a: bytes, b: bytes, total: int) -> bool:
    """False when sets of ``total`` tokens together surely differ in too many of them.

    Every odd bit of the combined maps stands for a token that one set lacks.
    """
    x, y = (np.frombuffer(m, dtype=np.uint8) for m in (a, b))
    while len(x) != len(y):
        x, y = (x, y) if len(x) > len(y) else (y, x)
        pairs = np.unpackbits(x).reshape(-1, 2)
        x = np.packbits(pairs[:, 0] ^ pairs[:, 1])
    apart = int(np.bitwise_count(x ^ y).sum())
    return (SHARE[1] + SHARE[0]) * apart <= (SHARE[1] - SHARE[0]) * total


def _possible(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = batch.to_pylist()
        keep = pa.array([r["several"] or _may_link(r["bits_a"], r["bits_b"], r["total"]) for r in rows], pa.bool_())
        yield batch.select(["a", "b"]).filter(keep)


def _describe(levels):
    """Per document: set size, digest and bitmap of the set, digest of prefix and size."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, sets, groups, bitmaps = [], [], [], []
            for text in batch.column(1):
                tokens = shingle_set(text.as_py())
                sizes.append(len(tokens))
                sets.append(_digest(tokens))
                bitmaps.append(_bitmap(tokens))
                groups.append(_digest(np.append(_prefix(tokens, levels.value), np.uint64(len(tokens))))
                              if len(tokens) else 0)
            yield pa.record_batch({"id": batch.column(0), "n_shingles": pa.array(sizes, pa.int64()),
                                   "member": pa.array(sets, pa.int64()), "group": pa.array(groups, pa.int64()),
                                   "bits": pa.array(bitmaps, pa.binary())})
    return run


def _send_prefixes(levels, buckets: int):
    """Prefix tokens of each group, packed by token range, once per group and flush."""
    def packed(tokens: list, groups: list, sizes: list) -> pa.RecordBatch:
        repeats = [len(t) for t in tokens]
        token, group = joined(tokens, np.uint64), np.repeat(np.array(groups, dtype=np.int64), repeats)
        size, order = np.repeat(np.array(sizes, dtype=np.uint32), repeats), np.argsort(token)
        token, group, size = token[order], group[order], size[order]
        parts = list(by_range(token, buckets))
        return pa.record_batch({"bucket": pa.array([i for i, _ in parts], pa.int32()),
                                **{name: pa.array([x[s].tobytes() for _, s in parts], pa.binary())
                                   for name, x in (("token", token), ("group", group), ("size", size))}})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens, groups, sizes, seen, held = [], [], [], set(), 0
        for batch in batches:
            for text in batch.column(0):
                found = shingle_set(text.as_py())
                if not len(found):
                    continue
                prefix = _prefix(found, levels.value)
                group = int(_digest(np.append(prefix, np.uint64(len(found)))))
                if group in seen:
                    continue
                seen.add(group)
                tokens.append(prefix)
                groups.append(group)
                sizes.append(len(found))
                held += len(prefix)
                if held >= FLUSH_TOKENS:
                    yield packed(tokens, groups, sizes)
                    tokens, groups, sizes, seen, held = [], [], [], set(), 0
        yield packed(tokens, groups, sizes)
    return run


def _chain_groups(table: pa.Table) -> pa.Table:
    """Pairs of groups within one token range that may hold a link; ``sure`` ones tie a chain."""
    token, group, size = (joined(unpack(table[c], t), t) for c, t in
                          (("token", np.uint64), ("group", np.int64), ("size", np.uint32)))
    order = np.argsort(token, kind="stable")
    token, group, size = token[order], group[order], size[order].astype(np.int64)
    first = run_starts(token)
    shared = ~(first & np.append(first[1:], True))
    token, group, size = token[shared], group[shared], size[shared]
    order = np.lexsort((group, size, token))
    token, group, size = token[order], group[order], size[order]
    fresh = run_starts(token, group)
    token, group, size = token[fresh], group[fresh], size[fresh]
    run = np.cumsum(run_starts(token)) - 1
    many = np.bincount(run)[run] > LISTED if len(run) else np.zeros(0, dtype=bool)
    nodes, index = np.unique(group, return_inverse=True)

    def near(step: int) -> np.ndarray:
        return (token[step:] == token[:-step]) & (SHARE[1] * size[:-step] >= SHARE[0] * size[step:])
    tied = near(1) & many[1:]
    label = local_components(len(nodes), index[:-1][tied], index[1:][tied])
    away = np.flatnonzero(label != np.arange(len(nodes)))
    listed = [np.empty(0, dtype=np.int64)]
    for step in range(1, LISTED):
        found = near(step) & ~many[step:]
        x, y = index[:-step][found], index[step:][found]
        listed.append(np.minimum(x, y) * len(nodes) + np.maximum(x, y))
    pairs = distinct(np.concatenate(listed))
    low, high = np.divmod(pairs, max(len(nodes), 1))
    return pa.table({"a": np.concatenate([nodes[away], nodes[low]]), "b": np.concatenate([nodes[label[away]], nodes[high]]),
                     "sure": np.arange(len(away) + len(pairs)) < len(away)})


def _similar(sets: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Links that join all members which a chain of similar sets connects.

    Each member reached is compared, over its tokens' holders, with all members
    not reached yet; nothing is left to compare once all are reached.
    """
    sizes = np.array([len(s) for s in sets])
    _, token = np.unique(joined(sets, np.uint64), return_inverse=True)
    ends = np.cumsum(sizes)
    holder = np.repeat(np.arange(len(sets)), sizes)[np.argsort(token, kind="stable")]
    counts = np.bincount(token)
    begins = np.cumsum(counts) - counts
    waiting, left = np.ones(len(sets), dtype=bool), len(sets)
    a, b = [], []
    for seed in range(len(sets)):
        reached = [seed] if waiting[seed] else []
        left -= len(reached)
        waiting[reached] = False
        while reached and left:
            here = reached.pop()
            own = token[ends[here] - sizes[here]:ends[here]]
            runs = counts[own]
            places = np.arange(runs.sum()) + np.repeat(begins[own] - np.cumsum(runs) + runs, runs)
            common = np.bincount(holder[places], minlength=len(sets))
            found = np.flatnonzero(waiting & (SHARE[1] * common >= SHARE[0] * (sizes + sizes[here] - common)))
            waiting[found] = False
            left -= len(found)
            reached += found.tolist()
            a += [here] * len(found)
            b += found.tolist()
    return np.array(a, dtype=np.int64), np.array(b, dtype=np.int64)


def _compare(table: pa.Table) -> pa.Table:
    """Links between the members of one cluster, or of two parts of a large one."""
    sets, members = [], []
    for text in (x for chunk in table["text"].chunks for x in chunk):
        tokens = shingle_set(text.as_py())
        sets.append(tokens)
        members.append(_digest(tokens))
    members = np.array(members, dtype=np.int64)
    a, b = _similar(sets)
    return pa.table({"a": members[a], "b": members[b]})


def near_duplicate_classes(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Class of every document under links of at least 75 % shingle similarity.

    Returns one row per input row: the id, ``n_shingles`` (size of its set) and
    ``component_id``, the smallest id that links reach from it, its own included.
    Texts with fewer than five words have their whole word sequence as the one
    shingle; texts without words, and null texts, link with nothing.  A row
    without an id takes part, but gives no class its name.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    texts = docs.select("text")
    buckets = text_blocks(docs, "text")
    levels = spark.sparkContext.broadcast(token_levels(texts, buckets))
    described = checkpoint(docs.mapInArrow(_describe(levels), "id long, n_shingles long, member long, group long, bits binary"))

    found = checkpoint(texts.mapInArrow(_send_prefixes(levels, buckets), "bucket int, token binary, group binary, size binary")
                       .groupBy("bucket").applyInArrow(_chain_groups, "a long, b long, sure boolean"))
    sides = [described.where("n_shingles > 0").groupBy(F.col("group").alias(side))
             .agg(F.min("bits").alias(f"bits_{side}"), F.min("n_shingles").alias(f"size_{side}"),
                  (F.min("member") < F.max("member")).alias(f"several_{side}")) for side in ("a", "b")]
    possible = (found.where("not sure").select("a", "b").distinct().join(sides[0], "a").join(sides[1], "b")
                .selectExpr("a", "b", "bits_a", "bits_b", "size_a + size_b as total", "several_a or several_b as several")
                .mapInArrow(_possible, "a long, b long"))
    clusters = connected_components(found.where("sure").select("a", "b").union(possible)).select(F.col("node").alias("group"), F.col("component").alias("cluster"))
    members = (described.where("n_shingles > 0").groupBy("member", "group", "n_shingles").agg(F.min("id").alias("id"))
               .join(clusters, "group", "left").withColumn("cluster", F.coalesce("cluster", "group")))
    parts = (members.groupBy("cluster").agg(F.count("*").alias("n"), F.sum("n_shingles").alias("total"))
             .where("n > 1").select("cluster", F.ceil(F.col("total") / PART_SHINGLES).cast("int").alias("parts")))
    own = F.pmod(F.xxhash64("member"), F.col("parts")).cast("int")
    dealt = (members.join(parts, "cluster").select("id", "cluster", own.alias("own"), "parts")
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
             .select(F.col("id").alias("holder"), "cluster", F.least("own", "other").alias("low"),
                     F.greatest("own", "other").alias("high")))
    links = (docs.join(dealt, F.col("id").eqNullSafe(F.col("holder"))).select("text", "cluster", "low", "high")
             .groupBy("cluster", "low", "high").applyInArrow(_compare, "a long, b long"))
    classes = connected_components(links).withColumnRenamed("node", "member")
    named = members.select("member", "id").join(classes, "member", "left").withColumn(
        "component", F.coalesce("component", "member"))
    names = named.groupBy("component").agg(F.min("id").alias("component_id"))
    named = named.join(names, "component").groupBy("member").agg(F.min("component_id").alias("component_id"))
    return (described.withColumn("member", F.when(F.col("n_shingles") > 0, F.col("member")))
            .join(named, "member", "left")
            .select(F.col("id").alias(id_col), "n_shingles", F.coalesce("component_id", "id").alias("component_id")))


def keep_one_per_class(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row, with all its columns, of every class of near duplicates.

    Rows are told apart by the hash of id and text, so repeated ids do no harm;
    of fully repeated rows one stays.  Texts without words each stay.
    """
    key = F.xxhash64(id_col, text_col)
    classes = near_duplicate_classes(docs.select(key.alias("key"), F.col(text_col).alias("text")), "key", "text")
    kept = classes.where("key = component_id").select(F.col("key").alias("_key")).distinct()
    return docs.withColumn("_key", key).join(kept, "_key", "left_semi").dropDuplicates(["_key"]).drop("_key")
