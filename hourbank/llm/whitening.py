"""Whitening of embeddings: their leading principal components, each brought to variance 1.

The components come from a Golub-Kahan-Lanczos bidiagonalisation of the centred
rows.  The rows stay where they are: a step sends one direction to them and gets
one number for each dimension back.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourbank.llm.vectors import matrix
from hourbank.plans.materialize import materialize
from hourbank.session import new_work_dir

SCALE = 1024
# Larger components could not be added up exactly in 64 bits.
LARGEST = 2.0 ** 40
# Share of the largest singular value below which a number counts as 0, and to which components must have settled.
TINY, SETTLED = 1e-7, 1e-12


def integer_vectors(rows: DataFrame) -> DataFrame:
    """(vec_id, x): x = floor(1024 * c) for each component c of the valid rows of (vec_id, embedding).

    Rows whose vector is null, or holds null or a component that is not finite, are left out.
    All that follows looks at differences from the mean, so x may be counted from any origin.
    """
    bad = F.exists("embedding", lambda c: F.coalesce(F.isnan(c) | (F.abs(c) == float("inf")), F.lit(True)))

    def whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            x = np.floor(matrix(batch["embedding"]) * SCALE)
            if np.abs(x).max(initial=0) > LARGEST:
                raise ValueError(f"a component of vector {batch['vec_id'][int(np.abs(x).max(1).argmax())]} is too large for exact sums")
            ends = pa.array(np.arange(len(x) + 1) * x.shape[1], pa.int32())
            yield pa.RecordBatch.from_arrays([batch["vec_id"], pa.ListArray.from_arrays(ends, pa.array(x.astype(np.int64).reshape(-1)))], ["vec_id", "x"])

    return rows.filter("embedding is not null").filter(~bad).select(F.col("vec_id").cast("long"), "embedding").mapInArrow(whole, "vec_id long, x array<long>")


def summed(rows: DataFrame, of: Callable[[np.ndarray], np.ndarray], width: int, size: int) -> np.ndarray:
    """The sum over all rows of ``of(x)``, an array of ``size`` numbers; each task adds up its own rows first.

    ``of`` gets many vectors at once, as rows of ``width`` numbers.
    """

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size)
        for batch in batches:
            if batch.num_rows:
                total += of(matrix(batch["x"], width))
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(size), pa.int32()), pa.array(total)], ["at", "value"])

    out = np.zeros(size)
    for at, value in rows.select("x").mapInArrow(partial, "at int, value double").groupBy("at").agg(F.sum("value")).collect():
        out[at] = value
    return out


def fresh(rng: np.random.Generator, known: np.ndarray) -> np.ndarray:
    """A random direction of length 1, orthogonal to the columns of ``known``."""
    v = rng.normal(size=len(known))
    for _ in range(2):
        v -= known @ (known.T @ v)
    return v / np.linalg.norm(v)


def leading_directions(gram: Callable[[np.ndarray], np.ndarray], wanted: int, known: np.ndarray, scale: float, least: float,
                       rng: np.random.Generator) -> tuple[np.ndarray, np.ndarray]:
    """Largest singular values of a tall matrix X and their right vectors, among directions orthogonal to ``known``.

    ``gram(p)`` is X'(Xp).  Each left vector is X times a combination of right
    vectors, so only the combinations are kept, and one pass over the rows gives
    both products of a step.  Both kinds of vectors are held orthogonal to all
    earlier ones.  Ends when the ``wanted`` largest values have settled, when no
    direction is left, or when the largest value is sure to stay below ``least``.
    """
    width, largest, beta = len(known), scale, 0.0
    rights, combined, images = np.zeros((3, width, 0))
    bidiagonal = np.zeros((width + 1, width + 1))
    v = fresh(rng, known)
    for step in range(width - known.shape[1]):
        p = v - beta * combined[:, -1] if step else v
        rights, image = np.c_[rights, v], gram(p)
        for _ in range(2):  # Xp against the left vectors so far
            along = combined.T @ image
            p, image = p - combined @ along, image - images @ along
        alpha = np.sqrt(max(p @ image, 0.0))
        largest = max(largest, alpha)
        if alpha <= TINY * largest:
            alpha, p, image = 0.0, np.zeros(width), np.zeros(width)
        combined, images = np.c_[combined, p / (alpha or 1)], np.c_[images, image / (alpha or 1)]
        bidiagonal[step, step] = alpha
        basis = np.c_[known, rights]
        rest = images[:, -1] - alpha * v
        for _ in range(2):
            rest = rest - basis @ (basis.T @ rest)
        beta = np.linalg.norm(rest)
        beta = beta if beta > TINY * largest else 0.0
        left, values, right = np.linalg.svd(bidiagonal[:step + 1, :step + 1])
        open_ = beta * np.abs(left[-1, :wanted])
        if step + 1 >= wanted and (open_ <= SETTLED * largest).all() or open_[0] <= 0.01 * largest and values[0] + open_[0] < least:
            return values[:wanted], rights @ right[:wanted].T
        if basis.shape[1] < width:
            v = rest / beta if beta else fresh(rng, basis)  # without a rest, the directions so far are complete in themselves
            bidiagonal[step, step + 1] = beta
    return values, rights @ right.T


def principal_components(gram: Callable[[np.ndarray], np.ndarray], width: int, wanted: int, seed: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """The ``wanted`` largest singular values, falling, and their right vectors as columns.

    One sequence of directions finds only one vector of a value that occurs more
    than once.  So the search goes on among the directions orthogonal to those
    found, until it brings nothing that belongs to the largest.
    """
    rng = np.random.default_rng(seed)
    values, vectors = leading_directions(gram, wanted, np.zeros((width, 0)), 0.0, 0.0, rng)
    while vectors.shape[1] < width:
        least = values[wanted - 1]
        more, found = leading_directions(gram, 1, vectors, values[0], least, rng)
        order = np.argsort(-np.r_[values, more], kind="stable")
        values, vectors = np.r_[values, more][order], np.c_[vectors, found][:, order]
        if more[0] <= least:
            break
    return values[:wanted], vectors[:, :wanted]


def whiten(rows: DataFrame, components: int = 8) -> DataFrame:
    """Every valid row of (vec_id, embedding) on the leading ``components`` of all of them, with variance 1 each.

    Gives (vec_id, component, n, deviation, whitened, explained, identity_error),
    one row for each input row and component, numbered from 1 by falling variance:
    ``n`` is the number of valid rows, ``deviation`` the exact sum over dimensions of
    (n*x - S)^2 with S the sums of all x (see ``integer_vectors`` for x and for rows
    left out), ``explained`` the component's share of the whole variance, and
    ``identity_error`` the largest absolute entry of the covariance of ``whitened``
    minus the identity.  Shorter vectors count as ending in zeros.  Repeated rows
    count as often as they come.  Directions without variance are no components, so
    one row, or equal rows only, give no result; nor does an empty table.
    """
    spark = rows.sparkSession
    x = materialize(integer_vectors(rows), new_work_dir(spark, "whitening"), "vectors")
    sums = {r.at: int(r.total) for r in x.select(F.posexplode("x").alias("at", "value")).groupBy("at").agg(F.sum(F.col("value").cast("decimal(20)")).alias("total")).collect()}
    n, width = x.count(), len(sums)
    sums = [sums[i] for i in range(width)]
    near, rest = np.array([s // n for s in sums], float), np.array([s % n / n for s in sums])

    def total(of: Callable[[np.ndarray], np.ndarray], size: int) -> np.ndarray:
        return summed(x, lambda rows: of((rows - near) - rest), width, size)

    trace = total(lambda c: (c ** 2).sum(0), width).sum() if width else 0.0
    schema = "vec_id long, component int, n long, deviation decimal(38,0), whitened double, explained double, identity_error double"
    if trace == 0:
        return spark.createDataFrame([], schema)
    values, vectors = principal_components(lambda p: total(lambda c: c.T @ (c @ p), width), width, min(components, width))
    kept = values > TINY * values[0]
    values, vectors = values[kept], vectors[:, kept]
    turn, k = vectors / values * np.sqrt(n), len(values)
    second = total(lambda c: ((w := c @ turn).T @ w).reshape(-1), k * k) / n
    mean = total(lambda c: (c @ turn).sum(0), k) / n
    error = float(np.abs(second.reshape(k, k) - np.outer(mean, mean) - np.eye(k)).max())
    explained = values ** 2 / trace

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            whole = matrix(batch["x"], width)
            off = n * whole.astype(np.int64).astype(object) - np.array(sums, object)  # Python's integers don't overflow
            deviation = np.array([Decimal(int(d)) for d in (off * off).sum(1)], object)
            size = len(whole)
            yield pa.RecordBatch.from_arrays([
                batch["vec_id"].take(pa.array(np.repeat(np.arange(size), k))), pa.array(np.tile(np.arange(1, k + 1), size), pa.int32()),
                pa.array(np.full(size * k, n)), pa.array(np.repeat(deviation, k), pa.decimal128(38, 0)), pa.array(((whole - near - rest) @ turn).reshape(-1)),
                pa.array(np.tile(explained, size)), pa.array(np.full(size * k, error))], [f.split()[0] for f in schema.split(", ")])

    return x.mapInArrow(project, schema)


def whitened_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All embeddings on their eight leading components.

    ``deviation`` is null where it passes 64 bits, which takes some millions of vectors.
    """
    rows = whiten(spark.read.parquet(f"{sf_dir}/embeddings.parquet").select("vec_id", "embedding"))
    return rows.withColumn("deviation", F.col("deviation").try_cast("long"))
