"""Vectors as rows: valid ones, blocks of queries against blocks of candidates, and the best of each query."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hourbank.plans.materialize import materialize
from hourbank.session import new_work_dir


def valid_vectors(rows: DataFrame) -> DataFrame:
    """One (vec_id, vector) per id of ``rows`` (vec_id, embedding).

    Vectors that are null, or that hold null or a component that is not finite,
    are left out, and so are null ids.  If an id comes more than once, its smallest
    vector counts.
    """
    bad = F.exists("embedding", lambda x: F.coalesce(F.isnan(x) | (F.abs(x) == float("inf")), F.lit(True)))
    return (rows.filter(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull()).filter(~bad)
            .groupBy(F.col("vec_id").cast("long").alias("vec_id")).agg(F.min("embedding").alias("vector")))


def matrix(vectors: pa.Array | pa.ChunkedArray, width: int = 0) -> np.ndarray:
    """List values as a matrix of doubles; rows shorter than the longest end in zeros."""
    vectors = vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    lengths = vectors.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
    flat = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    width = max([width, *lengths[:1], int(lengths.max(initial=0))])
    if len(flat) == len(lengths) * width:
        return flat.reshape(len(lengths), width)
    out = np.zeros((len(lengths), width))
    out[np.arange(width) < lengths[:, None]] = flat
    return out


def against_blocks(queries: DataFrame, candidates: DataFrame, score: Callable, schema: str,
                   query_rows: int = 2048, candidate_rows: int = 8192) -> DataFrame:
    """Apply ``score(queries, candidates)`` (Arrow tables) to every query and every candidate of the same ``part``.

    Both sides have the columns part, vec_id and vector.  A part of any size is
    dealt by id into blocks of about ``query_rows`` and ``candidate_rows`` rows, and
    each pair of blocks is a task's group of its own, so a part that holds most
    rows is shared out and no group outgrows memory.
    """
    count = lambda side, name: side.groupBy("part").agg(F.count(F.lit(1)).alias(name))
    blocks = materialize(
        count(queries, "q").join(count(candidates, "c"), "part").select(
            "part", F.ceil(F.col("q") / query_rows).cast("int").alias("q_blocks"), F.ceil(F.col("c") / candidate_rows).cast("int").alias("c_blocks")),
        new_work_dir(queries.sparkSession, "blocks"), "blocks")

    def dealt(side: DataFrame, own: str, other: str) -> DataFrame:
        side = side.select(*[F.col(c).alias(c) for c in ("part", "vec_id", "vector")])  # both sides may come from one table
        mine = F.pmod(F.xxhash64("vec_id"), F.col(f"{own}_blocks")).cast("int").alias(own)
        return (side.join(blocks, "part").select(side["part"].alias("part"), "vec_id", "vector", mine, f"{other}_blocks")
                .select("part", "vec_id", "vector", own, F.explode(F.sequence(F.lit(0), F.col(f"{other}_blocks") - 1)).alias(other)))

    keys = ["part", "q", "c"]
    return dealt(queries, "q", "c").groupBy(*keys).cogroup(dealt(candidates, "c", "q").groupBy(*keys)).applyInArrow(score, schema)


def best(found: DataFrame, k: int) -> DataFrame:
    """The ``k`` rows of highest score of each query (query_id, vec_id, score), ranked from 1; ties go to the smaller id."""
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
