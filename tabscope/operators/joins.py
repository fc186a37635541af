"""Join helpers that keep one hot key from landing in a single task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabscope.session import checkpoint

# Largest lookup side, in bytes of its values as text, that is broadcast; beyond it the join is salted.
MAX_BROADCAST_BYTES = 64 << 20
SALT_BUCKETS = 32


def lookup_join(big: DataFrame, small: DataFrame, on: Sequence[str], how: str = "inner",
                salt_from: str | None = None, max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
                salt_buckets: int = SALT_BUCKETS) -> DataFrame:
    """Join a large table to a lookup table keyed by ``on``.

    The lookup side is computed once and measured: up to ``max_broadcast_bytes``
    it is broadcast (no shuffle of the large side at all).  Otherwise both sides
    are shuffled, with the large side salted by a hash of ``salt_from`` (or of the
    whole row) and the lookup side replicated once per salt, so a key held by a
    third of all rows is spread over ``salt_buckets`` tasks.  Both ways give the
    same rows.
    """
    small = checkpoint(small)
    width = sum((F.coalesce(F.octet_length(F.col(c).cast("string")), F.lit(0)) + 16 for c in small.columns), F.lit(0))
    if (small.agg(F.sum(width)).first()[0] or 0) <= max_broadcast_bytes:
        return big.join(F.broadcast(small), list(on), how)
    salt_src = F.col(salt_from) if salt_from else F.struct(*[F.col(c) for c in big.columns])
    salted_big = big.withColumn("_salt", F.pmod(F.xxhash64(salt_src), F.lit(salt_buckets)).cast("int"))
    salted_small = small.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(salt_buckets - 1))))
    return salted_big.join(salted_small, [*on, "_salt"], how).drop("_salt")
