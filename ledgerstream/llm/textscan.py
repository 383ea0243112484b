"""Words, lines and their hashes for whole Arrow batches of text, without a Python object per word.

Texts are read straight from the Arrow buffer as UTF-8 bytes.  Word classes that hold every
character beyond ASCII can be decided byte by byte, so all texts of a batch are split at once.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

#: Bytes of text scanned at a time; a scan needs some 30 times as much memory.
CHUNK_BYTES = 1 << 20
_BLOCK = 1 << 20
_BASE = 0x9E3779B97F4A7C15 | 1
_WORD = (1 << 64) - 1

SPACE = np.isin(np.arange(256), [0x20, 9, 10, 11, 12, 13])
NOT_SPACE = ~SPACE
#: 0-9, a-z and everything beyond ASCII
LETTERS = np.isin(np.arange(256), [*range(0x30, 0x3A), *range(0x61, 0x7B), *range(0x80, 0x100)])
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def chunks(texts: pa.Array, limit: int = CHUNK_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Slices of about ``limit`` bytes: first row, bytes and the rows' offsets in them.  A null is empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    if not len(texts):
        return
    _, where, data = texts.buffers()
    offsets = np.frombuffer(where, np.int64)[texts.offset: texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.empty(0, np.uint8)
    row = 0
    while row < len(texts):
        stop = max(row + 1, int(np.searchsorted(offsets, offsets[row] + limit, "right")) - 1)
        yield row, data[offsets[row]: offsets[stop]], offsets[row: stop + 1] - offsets[row]
        row = stop


def runs(data: np.ndarray, offsets: np.ndarray, members: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Maximal runs of the ``members`` bytes: starts, ends, and each text's first run (one more at the end)."""
    inside = members[data]
    before = np.empty_like(inside)
    after = np.empty_like(inside)
    before[:1], before[1:] = False, inside[:-1]
    after[-1:], after[:-1] = False, inside[1:]
    edges = offsets[(offsets > 0) & (offsets < len(data))]
    before[edges] = False
    after[edges - 1] = False
    starts = np.flatnonzero(inside & ~before)
    ends = np.flatnonzero(inside & ~after) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the splitmix64 finalizer)."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def _powers(base: int, size: int) -> np.ndarray:
    out = np.full(size, base & _WORD, np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


@lru_cache(1)
def _block_powers() -> tuple[np.ndarray, np.ndarray]:
    return _powers(_BASE, _BLOCK + 1), _powers(pow(_BASE, -1, 1 << 64), _BLOCK + 1)


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each byte span; equal contents have equal hashes.  Spans are in order and may overlap."""
    out = np.empty(len(starts), np.uint64)
    powers, inverse = _block_powers()
    i = 0
    while i < len(starts):
        base = int(starts[i])
        j = max(i + 1, int(np.searchsorted(ends, base + _BLOCK, "right")))
        size = int(ends[j - 1]) - base
        sums = np.zeros(size + 1, np.uint64)
        scale = powers[:size] if size <= _BLOCK else _powers(_BASE, size)
        np.cumsum((data[base: base + size].astype(np.uint64) + np.uint64(1)) * scale, out=sums[1:])
        out[i:j] = (sums[ends[i:j] - base] - sums[starts[i:j] - base]) * inverse[starts[i:j] - base]
        i = j
    return mix(out)


def ngram_hashes(words: np.ndarray, n: int) -> np.ndarray:
    """Hashes of ``n`` consecutive word hashes, one for each start; neighbours of different texts included."""
    count = max(0, len(words) - n + 1)
    out = np.zeros(count, np.uint64)
    for k, scale in enumerate(_powers(0xD6E8FEB86659FD93, n)):
        out += words[k: k + count] * scale
    return mix(out)


def owners(first: np.ndarray) -> np.ndarray:
    """The text of each run, from the texts' first runs."""
    return np.repeat(np.arange(len(first) - 1), np.diff(first))
