"""Text quality, learned from trusted good texts and unlabelled ones (positive-unlabelled learning)."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hourbank.llm.learning import bounded_sample, by_blocks, collected_features, gram_cells, in_fold
from hourbank.llm.words import word_hashes

WIDTH = 1024
CAPITAL, SMALL, DIGIT, MARK = (np.array([own(chr(x)) and x < 128 for x in range(256)]) for own in (
    str.isupper, str.islower, str.isdigit, lambda c: c.isprintable() and not c.isalnum() and c != " "))


def style(texts: pa.Array, data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Features of each text: shares of hashed byte pairs and triples, of kinds of characters and of repeated words."""
    grams = np.zeros(len(texts) * WIDTH)
    for n in (2, 3):
        grams += np.bincount(gram_cells(data, starts, n, WIDTH), minlength=len(grams))
    grams = grams.reshape(len(texts), WIDTH)
    grams = np.sqrt(grams / np.maximum(grams.sum(1, keepdims=True), 1))
    size = np.maximum(np.diff(starts), 1)
    shares = [np.diff(np.concatenate([[0], np.cumsum(kind[data])])[starts]) / size for kind in (CAPITAL, SMALL, DIGIT, MARK, ~(CAPITAL | SMALL | DIGIT | MARK))]
    words, bounds = word_hashes(texts)
    counts = np.diff(bounds)
    owner = np.repeat(np.arange(len(texts)), counts)
    again = np.bincount(owner[1:][(words[1:] == words[:-1]) & (owner[1:] == owner[:-1])], minlength=len(texts))
    order = np.lexsort((words, owner))
    distinct = np.bincount(owner[order][np.append(True, (np.diff(owner[order]) != 0) | (words[order][1:] != words[order][:-1]))[:len(order)]], minlength=len(texts))
    some = np.maximum(counts, 1)
    shares += [again / some, distinct / some, 1 / (1 + size / some), 1 / (1 + np.log1p(counts))]
    return np.c_[grams * 3, np.stack(shares, 1) * 3, np.ones(len(texts))].astype(np.float32)


def learn_quality(good: np.ndarray, plain: np.ndarray, prior: float, steps: int = 1500, batch: int = 1024,
                  rate: float = 0.01, decay: float = 1e-4, seed: int = 9) -> np.ndarray:
    """Weights of a linear scorer that minimise the non-negative unbiased risk.

    With ``prior`` the share of good texts among the ``plain`` unlabelled ones, the risk is
    prior * loss(good as good) + max(0, loss(plain as bad) - prior * loss(good as bad)).
    A step on a batch whose second part is below 0 goes against that part only.
    """
    rng, weights = np.random.default_rng(seed), np.zeros(good.shape[1])
    first, second = np.zeros_like(weights), np.zeros_like(weights)
    for step in range(1, steps + 1):
        p, u = good[rng.integers(0, len(good), batch)], plain[rng.integers(0, len(plain), batch)]
        at_p, at_u = p @ weights, u @ weights
        sure_p, sure_u = 1 / (1 + np.exp(-at_p)), 1 / (1 + np.exp(-at_u))
        bad = np.logaddexp(0, at_u).mean() - prior * np.logaddexp(0, at_p).mean()
        slope_bad = sure_u @ u / batch - prior * (sure_p @ p) / batch
        slope = slope_bad - prior * ((1 - sure_p) @ p) / batch if bad >= 0 else -slope_bad
        slope = slope + decay * weights
        first, second = 0.9 * first + 0.1 * slope, 0.999 * second + 0.001 * slope ** 2
        weights -= rate * (first / (1 - 0.9 ** step)) / (np.sqrt(second / (1 - 0.999 ** step)) + 1e-8)
    return weights


def score_quality(docs: DataFrame, labels: DataFrame, learn_from: Column, sample_rows: int = 8000) -> DataFrame:
    """Add ``score``, the chance from 0 to 1 that a text is good, to every row of ``docs`` (doc_id, text).

    Trusted good texts are rows that meet ``learn_from`` and have quality 1 in
    ``labels`` (doc_id, quality); unlabelled ones are any rows that meet it, their
    labels unseen.  The share of good texts is estimated from the labels.  Both
    samples hold at most about ``sample_rows`` rows.  Scores see the text alone, all
    of it; null counts as empty.  Without good texts to learn from, every score
    is the estimated share, or 0.5 without labels.  A column ``score`` of ``docs`` is replaced.
    """
    allowed = docs.filter(learn_from).select("doc_id", "text")
    known = labels.filter(learn_from & F.col("quality").isNotNull()).groupBy("doc_id").agg(F.min("quality").alias("quality"))
    total, share = known.agg(F.count(F.lit(1)), F.avg((F.col("quality") == 1).cast("double"))).first()
    prior = min(max(share, 0.01), 0.99) if total else 0.5
    featured = lambda texts: by_blocks(texts, style)
    chosen = bounded_sample(known.filter("quality = 1"), sample_rows)
    good, _ = collected_features(allowed.join(F.broadcast(chosen), "doc_id"), "quality", featured)  # of a bounded size
    plain, _ = collected_features(bounded_sample(allowed, sample_rows), "doc_id", featured)
    weights = learn_quality(good.view(np.float32), plain.view(np.float32), prior) if len(good) else None
    kept = [c for c in docs.columns if c != "score"]

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = np.full(batch.num_rows, prior)
            if weights is not None and batch.num_rows:
                scores = 1 / (1 + np.exp(-by_blocks(batch["text"], lambda *block: style(*block) @ weights)))
            yield pa.RecordBatch.from_arrays([*(batch[c] for c in kept), pa.array(scores, pa.float64())], [*kept, "score"])

    rows = docs.select(*kept)
    return rows.mapInArrow(score, rows.select("*", F.lit(0.0).alias("score")).schema)


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality of every document; a fifth of them is held out from learning."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    held_out = in_fold(F.col("doc_id"), 5, 0)
    scored = score_quality(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"), ~held_out)
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))
