"""Exact top-k search over sparse integer vectors, one term at a time."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hourbank.llm.vectors import against_blocks, best, matrix, valid_vectors

FOUND = "query_id long, vec_id long, score long"


def integer_weights(rows: pa.Table, width: int, scale: int) -> np.ndarray:
    weights = np.floor(scale * matrix(rows["vector"], width))
    large = np.flatnonzero((np.abs(weights) >= 2.0 ** 63).any(1))
    if len(large):
        raise OverflowError(f"a weight of vector {rows['vec_id'][int(large[0])]} does not fit 64 bits")
    return weights.astype(np.int64)


def exact_top_k(vectors: DataFrame, is_query: Column, k: int, scale: int = 256) -> DataFrame:
    """The ``k`` highest integer inner products of each query with all other rows: (query_id, rank, vec_id, score).

    ``vectors`` has vec_id and embedding; ``is_query`` picks the queries among them.
    A component x weighs floor(scale * x).  A weight or score that does not fit 64 bits
    raises an error that names the vector.  Every candidate with a term in common
    is scored: for each term of a query, its weight times the term's postings is
    added into a dense array of scores.  Ties go to the smaller id; a query with
    fewer than ``k`` candidates gets all of them.  For odd vectors and repeated
    ids see ``valid_vectors``; missing components of shorter vectors are 0.
    """

    def score(queries: pa.Table, candidates: pa.Table) -> pa.Table:
        width = max((x.value_lengths().to_numpy().max(initial=0) for t in (queries, candidates) for x in t["vector"].chunks), default=0)
        candidates = candidates.sort_by("vec_id")
        ids = candidates["vec_id"].to_numpy()
        weights = integer_weights(candidates, width, scale)
        postings = [(at := np.flatnonzero(w), w[at]) for w in weights.T]
        asked, rows = queries["vec_id"].to_numpy(), integer_weights(queries, width, scale)
        longest = lambda w: np.linalg.norm(w.astype(float), axis=1).max(initial=0)
        safe = longest(weights) * longest(rows) < 2.0 ** 62
        out = [(np.zeros(0, np.int64),) * 3]
        for query, row in zip(asked, rows, strict=True):
            scores = np.zeros(len(ids), np.int64)
            for term in np.flatnonzero(row):
                at, weight = postings[term]
                if len(at) == len(ids):
                    scores += row[term] * weight
                else:
                    scores[at] += row[term] * weight
            own = np.searchsorted(ids, query)
            others = np.delete(np.arange(len(ids)), own) if own < len(ids) and ids[own] == query else np.arange(len(ids))
            values = scores[others]
            # sums that pass 64 bits on the way come back; only a result beyond them is wrong
            if not safe and (np.abs(weights[others].astype(float) @ row) >= 2.0 ** 63).any():
                raise OverflowError(f"a score of vector {query} does not fit 64 bits")
            if len(others) > k:
                least = np.partition(values, -k)[-k]
                above = np.flatnonzero(values > least)
                keep = np.r_[above, np.flatnonzero(values == least)[:k - len(above)]]
                others, values = others[keep], values[keep]
            out.append((np.full(len(others), query), ids[others], values))
        return pa.table(dict(zip(("query_id", "vec_id", "score"), map(np.concatenate, zip(*out, strict=True)), strict=True)))

    rows = valid_vectors(vectors).withColumn("part", F.pmod("vec_id", F.lit(1)))  # a single part
    return best(against_blocks(rows.filter(is_query), rows, score, FOUND), k)


def nearest_by_integer_score(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The five best matches of every fiftieth embedding among all others."""
    return exact_top_k(spark.read.parquet(f"{sf_dir}/embeddings.parquet"), F.col("vec_id") % 50 == 0, k=5)
