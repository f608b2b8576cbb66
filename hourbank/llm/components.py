"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourbank.plans.materialize import materialize
from hourbank.session import new_work_dir


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, root) for every node of ``edges`` (a, b) but the roots; a root is the smallest node of its component.

    Alternates two steps until nothing changes: every node's larger neighbours, and
    then its smaller ones, are tied to the smallest node around it.  Each step is an
    aggregation and a join on nodes, so a node with very many neighbours is summed
    up where its edges are.  Every round is written, which cuts the lineage.
    """
    folder = new_work_dir(edges.sparkSession, "components")
    edges = edges.filter("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    edges, before, step = materialize(edges, folder, "edges"), None, 0
    while True:
        state = edges.agg(F.count(F.lit(1)), F.coalesce(F.sum(F.xxhash64("a", "b").cast("decimal(20)")), F.lit(0))).first()
        if state == before or not state[0]:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy(F.col("a").alias("at")).agg(F.least(F.min("b"), F.first("a")).alias("least"))
        large = both.filter("b > a").join(least, F.col("a") == F.col("at")).select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        large = materialize(large, folder, f"large{step}")
        least = large.groupBy(F.col("a").alias("at")).agg(F.min("b").alias("least"))
        moved = large.join(least, F.col("a") == F.col("at")).filter("b != least").select(F.col("b").alias("a"), F.col("least").alias("b"))
        edges = materialize(moved.union(least).distinct(), folder, f"small{step}")
        before, step = state, step + 1
