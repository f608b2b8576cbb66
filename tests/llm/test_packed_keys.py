"""Counts of keys that travel in packed rows, against plain sums."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest

from hourbank.llm import packed_keys


@pytest.mark.parametrize("bits", [3, 10, 32])
def test_packed_counts_equal_plain_sums(bits):
    rng = np.random.default_rng(5)
    pool = np.append(rng.integers(0, 1 << 64, 3000, np.uint64), [np.uint64(0), np.uint64((1 << 64) - 1)])
    expected, marks, sent = Counter(), {}, []
    for _ in range(4):
        keys = np.unique(rng.choice(pool, 2000))
        counts, mark = rng.integers(1, 1 << 40, len(keys)), rng.integers(0, 80, len(keys)).astype(np.uint8)
        for key, n, m in zip(packed_keys.cut(keys, bits).tolist(), counts.tolist(), mark.tolist(), strict=True):
            expected[key] += n
            marks.setdefault(key, m)
        sent.append(packed_keys.pack(keys, counts, bits, mark))
    rows, got = pa.Table.from_batches(sent), {}
    for number in set(rows["segment"].to_pylist()):
        keys, counts, mark = packed_keys.unpack(rows.filter(pc.equal(rows["segment"], number)), bits)
        assert set(packed_keys.segment(keys, bits).tolist()) == {number}
        got |= {key: (n, m) for key, n, m in zip(keys.tolist(), counts.tolist(), mark.tolist(), strict=True)}
    assert got == {key: (n, marks[key]) for key, n in expected.items()}


def test_no_keys():
    assert packed_keys.pack(np.zeros(0, np.uint64), np.zeros(0, np.int64), 3).num_rows == 0
