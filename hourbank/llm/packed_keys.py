"""Adding up counts of 64-bit keys across tasks, most of which occur once.

A row for each key would take several times the key's size.  So tasks send their
keys in packed rows, one for each segment of the key space.  Of a key, the bits
that name its segment and the next 32 are kept: two keys of a segment fall
together once in some thousand million cases, however many segments there are.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

PACKED = "segment long, keys binary, counts binary, marks binary"
KEPT_BITS = 32


def segment_bits(keys: int, segment_keys: int = 2_000_000) -> int:
    """How many upper bits of a key name its segment, if about ``keys`` keys are sent."""
    return min(KEPT_BITS, max(3, int(np.ceil(np.log2(max(keys, 1) / segment_keys)))))


def cut(keys: np.ndarray, bits: int) -> np.ndarray:
    """Keys with zeros for the bits that are not kept."""
    rest = np.uint64(KEPT_BITS - bits)
    return keys >> rest << rest


def segment(keys: np.ndarray, bits: int) -> np.ndarray:
    return keys >> np.uint64(64 - bits)


def pack(keys: np.ndarray, counts: np.ndarray, bits: int, marks: np.ndarray | None = None) -> pa.RecordBatch:
    """Rows of ``PACKED`` with keys in ascending order, their counts, and a byte for each if ``marks`` are given."""
    own, begins = np.unique(segment(keys, bits), return_index=True)
    spans = list(zip(begins.tolist(), [*begins[1:].tolist(), len(keys)][:len(own)], strict=True))
    low = (keys >> np.uint64(KEPT_BITS - bits)).astype(np.uint32).view(np.uint8).reshape(-1, 4)
    # first bytes, then second bytes and so on: the upper ones hardly change from key to key and take little room
    return pa.RecordBatch.from_arrays(
        [pa.array(own.astype(np.int64)), pa.array([low[a:b].T.tobytes() for a, b in spans], pa.binary()), pa.array([counts[a:b].astype(np.int64).tobytes() for a, b in spans], pa.binary()),
         pa.array([None if marks is None else marks[a:b].tobytes() for a, b in spans], pa.binary())], ["segment", "keys", "counts", "marks"])


def unpack(rows: pa.Table, bits: int) -> tuple[np.ndarray, np.ndarray, np.ndarray | None]:
    """The distinct keys of one segment in order, the sums of their counts, and a mark of each."""
    low = np.concatenate([np.ascontiguousarray(np.frombuffer(k, np.uint8).reshape(4, -1).T).view(np.uint32)[:, 0] for k in rows["keys"].to_pylist()])
    order = np.argsort(low, kind="stable")
    low = low[order]
    first = np.flatnonzero(np.append(True, low[1:] != low[:-1]))
    counts = np.add.reduceat(np.frombuffer(b"".join(rows["counts"].to_pylist()), np.int64)[order], first)
    marks = None if rows["marks"].null_count else np.frombuffer(b"".join(rows["marks"].to_pylist()), np.uint8)[order[first]]
    keys = np.uint64(rows["segment"][0].as_py()) << np.uint64(64 - bits) | low[first].astype(np.uint64) << np.uint64(KEPT_BITS - bits)
    return keys, counts, marks


def by_segment(packed: DataFrame, bits: int, of: Callable[[int, np.ndarray, np.ndarray, np.ndarray | None], pa.Table], schema: str) -> DataFrame:
    """The rows that ``of`` gives for each segment, from its number, distinct keys, counts and marks."""
    return packed.groupBy("segment").applyInArrow(lambda rows: of(rows["segment"][0].as_py(), *unpack(rows, bits)), schema)
