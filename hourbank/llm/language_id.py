"""Language identification with string kernels.

Two texts are as alike as the n-grams that occur in both (a blended spectrum of
presences, scaled to 1 for equal texts).  A few texts serve as landmarks, by
which the Nystroem method approximates the kernel, and kernel ridge regression
learns one scorer per language against the rest.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hourbank.llm.learning import LOWER, bounded_sample, by_blocks, collected_features, gram_cells, in_fold

WIDTH, LONGEST = 4096, 3
UNKNOWN = "und"
# Longer texts are scored in pieces of at most so many bytes: the more n-grams a text has, the less it resembles any other.
PIECE_BYTES = 8192
UNPACKED_ROWS = 500


def presences(texts: pa.Array, data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Which hashed n-grams of up to ``LONGEST`` bytes occur between each two ``starts``, small and capital letters alike."""
    found = np.zeros((len(starts) - 1, WIDTH), bool)
    for n in range(1, LONGEST + 1):
        found.reshape(-1)[gram_cells(LOWER[data], starts, n, WIDTH)] = True
    return found


def scaled(found: np.ndarray) -> np.ndarray:
    """Rows of length 1, so that a product of two of them is the kernel."""
    return found.astype(np.float32) / np.sqrt(np.maximum(found.sum(1, keepdims=True), 1), dtype=np.float32)


def by_pieces(starts: np.ndarray, rows_of: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """The mean of ``rows_of(piece starts)`` over the pieces of each text, which are of equal length."""
    length = np.diff(starts)
    pieces = np.maximum(-(-length // PIECE_BYTES), 1)
    text, first = np.repeat(np.arange(len(length)), pieces), np.cumsum(pieces) - pieces
    begin = starts[text] + (np.arange(len(text)) - first[text]) * length[text] // pieces[text]
    return np.add.reduceat(rows_of(np.append(begin, starts[-1])), first, axis=0) / pieces[:, None]


def learn(packed: np.ndarray, labels: list[str], landmarks: int, ridge: float) -> tuple[np.ndarray, np.ndarray, list[str]]:
    """Landmarks, their weights for each language, and the languages.

    ``packed`` has the presences of each text as bits.  As numbers they take 32 times
    the memory, so only a few rows are unpacked at once.
    """
    unpacked = lambda rows: scaled(np.unpackbits(rows, axis=1))
    languages, own = np.unique(labels, return_inverse=True)
    in_turn = np.argsort(np.concatenate([np.arange(n) for n in np.bincount(own)])[np.argsort(np.argsort(own, kind="stable"))], kind="stable")
    marks = unpacked(packed[in_turn[:landmarks]])  # as many of each language as there are
    values, axes = np.linalg.eigh((marks @ marks.T).astype(np.float64))
    root = axes / np.sqrt(np.maximum(values, 1e-6)) @ axes.T
    mapped = np.concatenate([unpacked(packed[i:i + UNPACKED_ROWS]) @ marks.T for i in range(0, len(packed), UNPACKED_ROWS)]) @ root
    goal = np.where(own[:, None] == np.arange(len(languages)), 1.0, -1.0)
    weights = root @ np.linalg.solve(mapped.T @ mapped + ridge * np.eye(len(marks)), mapped.T @ goal)
    return marks, weights.astype(np.float32), languages.tolist()


def identify_languages(docs: DataFrame, learn_from: Column, sample_rows: int = 6000, landmarks: int = 200, ridge: float = 1.0) -> DataFrame:
    """Add ``lang_pred`` and ``score`` (0 to 1) to every row of ``docs`` (doc_id, text, lang).

    Learns from at most about ``sample_rows`` rows that meet ``learn_from`` and have
    a text and a lang.  Predictions see the text alone, all of it; a
    long text gets the mean score of its pieces, so its length doesn't matter.  A text that is
    null or has no letter, and every text if there is nothing to learn from, gets
    ``und`` and 0.  Columns of ``docs`` with these two names are replaced.
    """
    labelled = docs.filter(learn_from & F.col("text").isNotNull() & F.col("lang").isNotNull()).select("doc_id", "text", "lang")
    packed, labels = collected_features(bounded_sample(labelled, sample_rows), "lang", lambda t: np.packbits(by_blocks(t, presences), axis=1))
    model = learn(packed, labels, landmarks, ridge) if len(packed) else None
    kept = [c for c in docs.columns if c not in ("lang_pred", "score")]

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch["text"]
            names, scores = np.full(len(texts), UNKNOWN, object), np.zeros(len(texts))
            if model is not None and len(texts):
                marks, weights, languages = model
                found = by_blocks(texts, lambda block, data, starts: by_pieces(starts, lambda cuts: scaled(presences(block, data, cuts)) @ marks.T @ weights))
                written = by_blocks(texts, has_letter)
                names = np.where(written, np.array(languages, object)[found.argmax(1)], UNKNOWN)
                scores = np.where(written, np.clip((found.max(1) + 1) / 2, 0, 1), 0.0)
            yield pa.RecordBatch.from_arrays([*(batch[c] for c in kept), pa.array(names, pa.string()), pa.array(scores, pa.float64())],
                                             [*kept, "lang_pred", "score"])

    rows = docs.select(*kept)
    return rows.mapInArrow(predict, rows.select("*", F.lit("").alias("lang_pred"), F.lit(0.0).alias("score")).schema)


def has_letter(texts: pa.Array, data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    latin = np.concatenate([[0], np.cumsum((LOWER[data] >= 97) & (LOWER[data] <= 122))])
    found = latin[starts[1:]] > latin[starts[:-1]]
    for i in np.flatnonzero(~found):
        found[i] = any(map(str.isalpha, texts[i].as_py() or ""))
    return found


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The language of every document; a quarter of them is held out from learning."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text", "lang")
    held_out = in_fold(F.col("doc_id"), 4, 2)
    return identify_languages(docs, ~held_out).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
