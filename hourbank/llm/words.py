"""Words of whole texts as 64-bit hashes, computed for many texts at once.

A word is a run of bytes other than space and the control characters 9 to 13.
ASCII capitals count as small letters.  Texts are read straight from Arrow's
buffers, so no Python object is made for a word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

BLOCK_BYTES = 4 << 20

_STEP = np.uint64(0x9E3779B97F4A7C15)
_BYTE_VALUES = np.random.default_rng(20).integers(1, 1 << 64, 256, dtype=np.uint64)
_BYTE_VALUES[65:91] = _BYTE_VALUES[97:123]
_IS_WORD = np.ones(256, bool)
_IS_WORD[[9, 10, 11, 12, 13, 32]] = False


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every bit depends on all bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of the texts in UTF-8, and where each text begins (one more entry than texts); null is empty."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    starts = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    if len(texts) == 0 or texts.buffers()[2] is None:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    return np.frombuffer(texts.buffers()[2], np.uint8)[starts[0]:starts[-1]], starts - starts[0]


def blocks(texts: pa.Array, block_bytes: int = BLOCK_BYTES, block_rows: int = 10_000) -> Iterator[tuple[int, pa.Array]]:
    """Runs of whole texts, with the index of their first one.

    A run has at most ``block_bytes`` and ``block_rows``; a longer text is a run of its own.
    """
    ends = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False).astype(np.int64))
    first = 0
    while first < len(texts):
        past = ends[first - 1] if first else 0
        last = min(first + block_rows, max(first + 1, int(np.searchsorted(ends, past + block_bytes, "right"))))
        yield first, texts.slice(first, last - first)
        first = last


def word_bounds(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First byte of every word, and the byte after its last one, in texts laid end to end."""
    if not len(data):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    inside = _IS_WORD[data]
    opens = inside.copy()
    opens[1:] &= ~inside[:-1]
    cut = starts[:-1][starts[:-1] < len(data)]
    opens[cut] = inside[cut]
    closes = np.empty(len(data) + 1, bool)
    closes[0] = False
    closes[1:-1] = inside[:-1] & (~inside[1:] | opens[1:])
    closes[-1] = inside[-1]
    return np.flatnonzero(opens), np.flatnonzero(closes)


def word_count(text: Column) -> Column:
    """Number of words of a text; 0 for null."""
    return F.arrow_udf(count_words, "long")(text)


def count_words(texts: pa.Array) -> pa.Array:
    counts = [np.zeros(0, np.int64)]
    for _, block in blocks(texts):
        data, starts = text_bytes(block)
        counts.append(np.diff(np.searchsorted(word_bounds(data, starts)[0], starts)))
    return pa.array(np.concatenate(counts))


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every word of every text in order, and where each text's words begin (one more entry than texts)."""
    data, starts = text_bytes(texts)
    first, last = word_bounds(data, starts)
    if not len(first):
        return np.zeros(0, np.uint64), np.zeros(len(starts), np.int64)
    return span_hashes(_BYTE_VALUES[data], first, last), np.searchsorted(first, starts)


def span_hashes(values: np.ndarray, first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """A 64-bit hash of ``values[first:last]`` for every span; ``values`` are random numbers that stand for bytes."""
    powers = np.full(len(values), _STEP, np.uint64)
    powers[0] = 1
    np.multiply.accumulate(powers, out=powers)
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * powers, out=sums[1:])
    # the sum of a span's terms is its hash times the power at its first byte; undo that power
    hashes = (sums[last] - sums[first]) * _inverse_powers(len(values))[first]
    return mix(hashes + (last - first).astype(np.uint64))


def _inverse_powers(n: int) -> np.ndarray:
    out = np.full(n, np.uint64(pow(int(_STEP), -1, 1 << 64)), np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out, out=out)


def shingles(hashes: np.ndarray, n: int) -> np.ndarray:
    """The hash of every run of ``n`` words; empty if there are fewer words."""
    count = max(0, len(hashes) - n + 1)
    out = np.zeros(count, np.uint64)
    for k in range(n):
        out = out * _STEP + hashes[k:k + count]
    return mix(out)
