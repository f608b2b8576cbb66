"""Approximate nearest neighbours by inner product, with a tree of k-means cells."""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hourbank.llm.vectors import against_blocks, best, matrix, valid_vectors
from hourbank.plans.materialize import materialize
from hourbank.session import new_work_dir

FOUND = "query_id long, vec_id long, score double"


@dataclass
class Tree:
    """Cells of a k-means hierarchy.  Node 0 is the root; a node without children is a leaf.

    Vectors get one more component that makes them all as long as the longest
    (``norm``).  The nearest one by distance is then the one of largest inner product.
    """
    centres: np.ndarray
    children: list[list[int]]
    norm: float

    def lifted(self, vectors: np.ndarray) -> np.ndarray:
        rest = np.maximum(self.norm ** 2 - np.einsum("ij,ij->i", vectors, vectors), 0)
        return np.c_[vectors, np.sqrt(rest)]

    def leaves_of(self, vectors: np.ndarray) -> np.ndarray:
        """The leaf of each vector: the nearest child's, from the root down."""
        vectors, at = self.lifted(vectors), np.zeros(len(vectors), np.int64)
        todo = [0]
        while todo:
            node = todo.pop()
            if self.children[node] and len(own := np.flatnonzero(at == node)):
                at[own] = np.array(self.children[node])[nearest(vectors[own], self.centres[self.children[node]])]
                todo += self.children[node]
        return at

    def best_bins(self, query: np.ndarray) -> Iterator[int]:
        """The leaves in the order in which a priority queue of open nodes yields them, nearest centre first."""
        query, queue = np.r_[query, 0.0], [(0.0, 0)]
        while queue:
            node = heapq.heappop(queue)[1]
            if not self.children[node]:
                yield node
                continue
            gap = self.centres[self.children[node]] - query
            for distance, child in zip(np.einsum("ij,ij->i", gap, gap), self.children[node], strict=True):
                heapq.heappush(queue, (distance, child))


def nearest(vectors: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return np.argmin(np.einsum("ij,ij->i", centres, centres) - 2 * vectors @ centres.T, axis=1)


def grow_tree(sample: np.ndarray, norm: float, branches: int = 8, leaf_rows: int = 100, steps: int = 8, seed: int = 5) -> Tree:
    """Split the sample by k-means into ``branches`` cells, and each cell again while it holds over ``leaf_rows`` rows."""
    tree, rng = Tree(np.zeros((1, sample.shape[1] + 1)), [[]], norm), np.random.default_rng(seed)
    points, centres, todo = tree.lifted(sample), [np.zeros(sample.shape[1] + 1)], [(0, np.arange(len(sample)))]
    while todo:
        node, own = todo.pop()
        if len(own) <= leaf_rows:
            continue
        distinct = np.unique(points[own], axis=0)
        if len(distinct) < 2:  # copies of one vector stay in one leaf; the search deals them out
            continue
        means = distinct[rng.choice(len(distinct), min(branches, len(distinct)), replace=False)]
        for _ in range(steps):
            cell = nearest(points[own], means)
            means = np.stack([points[own[cell == i]].mean(0) if (cell == i).any() else means[i] for i in range(len(means))])
        cell = nearest(points[own], means)
        if np.bincount(cell).max() == len(own):
            continue
        for i in range(len(means)):
            tree.children[node].append(len(centres))
            tree.children.append([])
            todo.append((len(centres), own[cell == i]))
            centres.append(means[i])
    tree.centres = np.stack(centres)
    return tree


def leaves_needed(tree: Tree, sample: np.ndarray, k: int, recall: float, queries: int = 200) -> int:
    """How many leaves to visit: widened until ``recall`` of the sample's true ``k`` nearest, by brute force, are in them."""
    leaf = tree.leaves_of(sample)
    asked = np.linspace(0, len(sample) - 1, min(queries, len(sample))).astype(int)
    scores = sample[asked] @ sample.T
    scores[np.arange(len(asked)), asked] = -np.inf
    places = []
    for query, row in zip(asked, scores, strict=True):
        order = {node: i for i, node in enumerate(tree.best_bins(sample[query]))}
        places += [order[x] for x in leaf[np.argsort(-row)[:min(k, len(sample) - 1)]]]
    visits = 1
    while places and np.mean(np.array(places) < visits) < recall:
        visits += 1
    return visits


def tree_search(vectors: DataFrame, is_query: Column, k: int, recall: float = 0.97, sample_rows: int = 20_000) -> DataFrame:
    """About the ``k`` largest inner products of each query with all other rows: (query_id, rank, vec_id, score).

    ``vectors`` has vec_id and embedding; ``is_query`` picks the queries.  The tree
    is grown on at most ``sample_rows`` rows, picked by a hash of their id, and the
    number of leaves to visit is the smallest that finds ``recall`` of the true
    neighbours of sampled rows.  Every row is indexed.  A query visits further
    leaves until they hold ``k`` other rows, or there are no more.  Scores are
    inner products in double precision; ties go to the smaller id.  Zero vectors
    take no part; for other odd vectors and repeated ids see ``valid_vectors``.
    """
    spark = vectors.sparkSession
    folder = new_work_dir(spark, "ann")
    rows = materialize(valid_vectors(vectors).filter(F.exists("vector", lambda x: x != 0)), folder, "vectors")
    norm = rows.agg(F.sqrt(F.max(F.aggregate("vector", F.lit(0.0), lambda s, x: s + x.cast("double") * x.cast("double"))))).first()[0]
    if norm is None:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    sample = matrix(rows.orderBy(F.xxhash64("vec_id"), "vec_id").limit(sample_rows).select("vector").toArrow()["vector"])
    width = sample.shape[1]
    tree = grow_tree(sample, norm)
    visits = leaves_needed(tree, sample, k, recall)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            leaf = tree.leaves_of(matrix(batch["vector"], width)[:, :width])
            yield pa.RecordBatch.from_arrays([pa.array(leaf), *batch.columns], ["part", "vec_id", "vector"])

    placed = materialize(rows.mapInArrow(place, "part long, vec_id long, vector array<float>"), folder, "leaves")
    filled = {r["part"]: r["n"] for r in placed.groupBy("part").agg(F.count(F.lit(1)).alias("n")).collect()}  # a row per leaf of the tree

    def visit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            leaves, owner = [], []
            for i, query in enumerate(matrix(batch["vector"], width)[:, :width]):
                held = 0
                for n, leaf in enumerate(tree.best_bins(query)):
                    if n >= visits and held > k:
                        break
                    held += filled.get(leaf, 0)
                    leaves.append(leaf)
                    owner.append(i)
            yield pa.RecordBatch.from_arrays([pa.array(leaves, pa.int64()), *(c.take(pa.array(owner, pa.int64())) for c in batch.columns)],
                                             ["part", "vec_id", "vector"])

    def score(queries: pa.Table, candidates: pa.Table) -> pa.Table:
        ids, points = candidates["vec_id"].to_numpy(), matrix(candidates["vector"], width)
        asked, vectors = queries["vec_id"].to_numpy(), matrix(queries["vector"], width)
        out = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
        for first in range(0, len(asked), 256):
            rough = vectors[first:first + 256] @ points.T
            for query, vector, row in zip(asked[first:first + 256], vectors[first:first + 256], rough, strict=True):
                # Matrix products may round equal vectors apart, so whatever comes close is added up again in a fixed order.
                least = np.partition(row, -k - 1)[-k - 1] if len(row) > k + 1 else -np.inf
                near = np.flatnonzero((row >= least - 1e-9 * norm * norm) & (ids != query))
                exact = (points[near] * vector).sum(axis=1)
                keep = np.lexsort((ids[near], -exact))[:k]
                out.append((np.full(len(keep), query), ids[near[keep]], exact[keep]))
        return pa.table(dict(zip(("query_id", "vec_id", "score"), map(np.concatenate, zip(*out, strict=True)), strict=True)))

    queries = rows.filter(is_query).mapInArrow(visit, "part long, vec_id long, vector array<float>")
    return best(against_blocks(materialize(queries, folder, "visits"), placed, score, FOUND), k)


def nearest_by_tree(spark: SparkSession, sf_dir: str) -> DataFrame:
    """About the twenty nearest neighbours of every twentieth embedding among all others."""
    return tree_search(spark.read.parquet(f"{sf_dir}/embeddings.parquet"), F.col("vec_id") % 20 == 0, k=20)
