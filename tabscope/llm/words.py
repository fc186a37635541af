"""Words and shingles of whole texts as 64-bit hashes, vectorised over bytes.

A word is a run of bytes other than space, tab, line feed, vertical tab, form
feed and carriage return.  In UTF-8 these six bytes never occur inside another
character, so the bytes give the same words as the characters do.

Word hashes are sums of random byte codes times powers of an odd base, taken
from one running sum over the text; a text of n bytes costs a few array passes
and no Python loop.
"""

from __future__ import annotations

import numpy as np

SPACE_BYTES = (32, 9, 10, 11, 12, 13)

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_CODES = np.random.default_rng(20240607).integers(1, 1 << 63, 256, dtype=np.uint64)
_IS_SPACE = np.isin(np.arange(256), SPACE_BYTES)
_LOWER_CODES = _CODES.copy()
_LOWER_CODES[65:91] = _CODES[97:123]


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_POWERS = {"up": _powers(_BASE, 1 << 16), "down": _powers(_INVERSE, 1 << 16)}


def _power_table(kind: str, n: int) -> np.ndarray:
    """Powers 0 to n - 1, kept for the next text when it is as long."""
    if len(_POWERS[kind]) < n:
        _POWERS[kind] = _powers(_BASE if kind == "up" else _INVERSE, 1 << int(n).bit_length())
    return _POWERS[kind]


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly over the whole range (a bijection)."""
    values = values ^ (values >> np.uint64(32))
    values = values * np.uint64(0xD6E8FEB86659FD93)
    values = values ^ (values >> np.uint64(32))
    values = values * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def word_bounds(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end offsets of every word in an array of bytes."""
    edge = np.empty(len(data) + 2, dtype=bool)
    edge[0] = edge[-1] = True
    np.take(_IS_SPACE, data, out=edge[1:-1])
    change = np.flatnonzero(edge[1:] != edge[:-1])
    return change[::2], change[1::2]


def word_hashes(text: str | bytes | None, lower: bool = False) -> np.ndarray:
    """One 64-bit hash per word, in order.  ``lower`` folds A-Z to a-z first."""
    raw = text.encode("utf-8", "surrogatepass") if isinstance(text, str) else (text or b"")
    data = np.frombuffer(raw, dtype=np.uint8)
    starts, ends = word_bounds(data)
    if not len(starts):
        return np.empty(0, dtype=np.uint64)
    running = np.zeros(len(data) + 1, dtype=np.uint64)
    codes = (_LOWER_CODES if lower else _CODES)[data]
    np.cumsum(codes * _power_table("up", len(data))[:len(data)], out=running[1:])
    return mix((running[ends] - running[starts]) * _power_table("down", len(data))[starts])


def window_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hash of every run of ``size`` consecutive words (none when there are fewer)."""
    count = len(words) - size + 1
    if count <= 0:
        return np.empty(0, dtype=np.uint64)
    running = np.zeros(len(words) + 1, dtype=np.uint64)
    np.cumsum(words * _power_table("up", len(words))[:len(words)], out=running[1:])
    return mix((running[size:] - running[:count]) * _power_table("down", count)[:count])


def distinct(values: np.ndarray) -> np.ndarray:
    """Sorted distinct values."""
    values = np.sort(values)
    return values[run_starts(values)]


def run_starts(*columns: np.ndarray) -> np.ndarray:
    """True where a row differs from the row before it in any of the columns."""
    out = np.zeros(len(columns[0]), dtype=bool)
    out[:1] = True
    for column in columns:
        out[1:] |= column[1:] != column[:-1]
    return out


def shingle_set(text: str | bytes | None, size: int = 5) -> np.ndarray:
    """Sorted distinct hashes of the lower-cased ``size``-word shingles.

    A text with fewer words has its whole word sequence as its one shingle; a
    text without words has none.
    """
    words = word_hashes(text, lower=True)
    return distinct(window_hashes(words, min(size, len(words)))) if len(words) else words
