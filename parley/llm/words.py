"""Words and word hashes of whole Arrow text columns, computed on the raw UTF-8 bytes.

A word is a run of bytes other than the six ASCII white-space characters
(space and 0x09-0x0D). Hashes ignore the case of A-Z and depend on nothing
but the bytes of a word, so they agree between tasks, runs and machines.
Texts are never decoded or split into Python strings.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BASE = 0x9E3779B97F4A7C15 | 1
MASK = (1 << 64) - 1
HASHED_AT_ONCE = 1 << 21
"""Bytes hashed in one vectorised step; bounds memory for very long texts."""

TEXT_AT_ONCE = 1 << 21
"""Bytes of text that a task works on at a time; a longer text is worked on alone."""

SPACE = np.zeros(256, bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True


def mix(h: np.ndarray) -> np.ndarray:
    """A 64-bit finaliser: every input bit affects every output bit."""
    h = h ^ (h >> np.uint64(32))
    h = h * np.uint64(0xD6E8FEB86659FD93)
    h ^= h >> np.uint64(32)
    h *= np.uint64(0xD6E8FEB86659FD93)
    h ^= h >> np.uint64(32)
    return h


BYTE_CODES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(BASE))
BYTE_CODES[ord("A") : ord("Z") + 1] = BYTE_CODES[ord("a") : ord("z") + 1]

class _Local(dict):
    """A cache that stays behind when code that uses it is sent to a task."""

    def __reduce__(self):
        return _Local, ()


_powers: dict[str, np.ndarray] = _Local()


def power_table(n: int) -> tuple[np.ndarray, np.ndarray]:
    """BASE ** i and BASE ** -i modulo 2 ** 64 for i < n."""
    if len(_powers.get("up", ())) < n:
        for name, b in (("up", BASE), ("down", pow(BASE, -1, 1 << 64))):
            x = np.full(n, b, np.uint64)
            x[0] = 1
            _powers[name] = np.cumprod(x, dtype=np.uint64)
    return _powers["up"], _powers["down"]


def text_bytes(col: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string column and the offsets of its rows; null counts as empty."""
    if isinstance(col, pa.ChunkedArray):
        col = col.combine_chunks()
    col = col.cast(pa.large_string()).fill_null("")
    _, offsets, data = col.buffers()
    at = np.frombuffer(offsets, np.int64)[col.offset : col.offset + len(col) + 1]
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return (raw[at[0] : at[-1]], at - at[0]) if len(col) else (raw[:0], np.zeros(1, np.int64))


def portions(rows: pa.RecordBatch | pa.Array, texts: pa.Array) -> Iterator[pa.RecordBatch | pa.Array]:
    """``rows`` in slices whose ``texts`` hold about ``TEXT_AT_ONCE`` bytes, so that work on them fits in memory."""
    upto = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False).astype(np.int64))
    a = 0
    while a < len(texts):
        b = max(a + 1, int(np.searchsorted(upto, (upto[a - 1] if a else 0) + TEXT_AT_ONCE, "right")))
        yield rows.slice(a, b - a)
        a = b


def word_bounds(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end (exclusive) of every word, and for each text the number of its first word (one more at the end)."""
    n = len(data)
    black = np.zeros(n + 2, bool)
    black[1:-1] = ~SPACE[data]
    here, before = black[1:], black[:-1]
    first, last = here & ~before, before & ~here
    edges = np.unique(offsets)
    first[edges] = here[edges]
    last[edges] = before[edges]
    starts, ends = np.flatnonzero(first), np.flatnonzero(last)
    return starts, ends, np.searchsorted(starts, offsets)


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of every word, alike for words that differ in the case of A-Z only."""
    out = np.empty(len(starts), np.uint64)
    a = 0
    while a < len(starts):
        b = max(a + 1, int(np.searchsorted(ends, starts[a] + HASHED_AT_ONCE, "right")))
        lo, hi = starts[a], ends[b - 1]
        up, down = power_table(max(int(hi - lo) + 1, 1 << 16))
        sums = np.zeros(hi - lo + 1, np.uint64)
        np.cumsum(BYTE_CODES[data[lo:hi]] * up[: hi - lo], out=sums[1:])
        s, e = starts[a:b] - lo, ends[a:b] - lo
        out[a:b] = (sums[e] - sums[s]) * down[s] + (e - s).astype(np.uint64)
        a = b
    return mix(out)


def run_hashes(hashes: np.ndarray, n: int) -> np.ndarray:
    """A hash of every ``n`` consecutive values: item i covers values i to i + n - 1."""
    if len(hashes) < n:
        return hashes[:0]
    k = len(hashes) - n + 1
    total = np.zeros(k, np.uint64)
    for i in range(n):
        total = total * np.uint64(BASE) + hashes[i : i + k]
    return mix(total)


def shingle_sets(col: pa.Array, n: int) -> Iterator[np.ndarray]:
    """For each text the sorted distinct hashes of its ``n``-word shingles.

    A text of fewer words has its whole sequence as one shingle; one without words has none.
    """
    for part in portions(col, col):
        data, offsets = text_bytes(part)
        starts, ends, first = word_bounds(data, offsets)
        hashes = word_hashes(data, starts, ends)
        runs = run_hashes(hashes, n)
        for a, b in zip(first[:-1], first[1:], strict=True):
            if b - a >= n:
                yield np.unique(runs[a : b - n + 1])
            elif b > a:
                yield run_hashes(hashes[a:b], int(b - a)) ^ np.uint64(b - a)
            else:
                yield hashes[:0]
