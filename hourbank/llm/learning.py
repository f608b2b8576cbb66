"""What the text classifiers share: character n-grams of whole texts, and bounded samples to learn from."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hourbank.llm.words import blocks, text_bytes

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
# Rows of a block times the width of a feature table must fit in memory, however short the texts are.
BLOCK_BYTES, BLOCK_ROWS = 2 << 20, 1000


def gram_cells(data: np.ndarray, starts: np.ndarray, n: int, width: int) -> np.ndarray:
    """For every run of ``n`` bytes within a text, its cell in a table of texts by hashed n-grams, laid end to end."""
    if len(data) < n:
        return np.zeros(0, np.int64)
    code = np.zeros(len(data) - n + 1, np.uint32)
    for k in range(n):
        code = code * np.uint32(257) + data[k:k + len(code)]
    cell = ((code * np.uint32(2654435761) + np.uint32(n * 40503)) >> np.uint32(12)) % np.uint32(width)
    row = np.repeat(np.arange(len(starts) - 1), np.diff(starts))
    whole = row[:len(code)] == row[n - 1:]
    return (row[:len(code)] * width + cell)[whole]


def by_blocks(texts: pa.Array, rows_of: Callable[[pa.Array, np.ndarray, np.ndarray], np.ndarray]) -> np.ndarray:
    """``rows_of(texts, bytes, starts)`` of every block of the texts, one below the other."""
    return np.concatenate([rows_of(block, *text_bytes(block)) for _, block in blocks(texts, BLOCK_BYTES, BLOCK_ROWS)])


def in_fold(doc_id: Column, folds: int, fold: int) -> Column:
    """Whether a document belongs to a fold, by the CRC-32 of its id as text; never for a null id."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % folds == fold, F.lit(False))


def bounded_sample(docs: DataFrame, rows: int) -> DataFrame:
    """About ``rows`` rows of ``docs``, or all if there are fewer, picked by a hash of doc_id."""
    share = rows / max(rows, docs.select("doc_id").count())
    return docs.filter(F.shiftrightunsigned(F.xxhash64(F.lit(3), "doc_id"), 11) * 2.0 ** -53 <= share)


def collected_features(sample: DataFrame, label: str, featured: Callable[[pa.Array], np.ndarray]) -> tuple[np.ndarray, list]:
    """Features of a bounded sample as rows of bytes, computed where its texts are, and their labels."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                yield pa.RecordBatch.from_arrays([pa.array([x.tobytes() for x in featured(batch["text"])]), batch[label]], ["features", "label"])

    kind = sample.schema[label].dataType.simpleString()
    found = sample.select("text", label).mapInArrow(rows, f"features binary, label {kind}").toArrow()
    features = [np.frombuffer(row.as_buffer(), np.uint8) for row in found["features"]]  # not copied before they are put together
    return np.stack(features) if features else np.zeros((0, 0), np.uint8), found["label"].to_pylist()
