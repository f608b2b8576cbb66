"""Stored snapshots of a table with unique ids, and what changed between two of them.

A snapshot keeps a short digest of every range of ids beside its rows, which are
stored by range.  Ranges with equal digests are equal, so a comparison reads the
rows of the others only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def write_snapshot(rows: DataFrame, path: str, ids_per_range: int = 10_000_000) -> None:
    """Store ``rows``, each ``id`` once, and the digests of their ranges below ``path``.

    Snapshots to be compared need the same ``ids_per_range`` and columns.
    """
    columns = sorted(rows.columns)
    ranged = rows.withColumn("id_range", F.floor(F.col("id") / ids_per_range))
    # few files per range, large ranges in several
    ranged.hint("rebalance", "id_range").write.mode("errorifexists").partitionBy("id_range").parquet(f"{path}/rows")
    ranged.limit(0).write.parquet(f"{path}/columns")  # an empty snapshot has columns too
    stored = rows.sparkSession.read.schema(ranged.schema).parquet(f"{path}/rows")
    # a null must not hash like its neighbour: every column also says whether it is one
    content = [c for name in columns for c in (F.col(name), F.col(name).isNull())]
    digest = [F.count(F.lit(1)).alias("n"), F.bit_xor(F.xxhash64(*content)).alias("digest"), F.sum(F.xxhash64(F.lit(1), *content).cast("decimal(20)")).alias("total")]
    stored.groupBy("id_range").agg(*digest).write.parquet(f"{path}/ranges")


def snapshot_diff(spark: SparkSession, older: str, newer: str, value: str) -> DataFrame:
    """Rows (id, change, old_``value``, new_``value``) of all ids that differ between two stored snapshots.

    ``change`` is ``added``, ``removed`` or, if any column differs, ``changed``.
    """
    old, new = (spark.read.parquet(f"{path}/ranges").select("id_range", F.struct("n", "digest", "total").alias(side)) for path, side in ((older, "old"), (newer, "new")))
    differing = old.join(new, "id_range", "full").where(~F.col("old").eqNullSafe(F.col("new"))).select("id_range")

    def detail(path: str, side: str) -> DataFrame:
        rows = spark.read.schema(spark.read.parquet(f"{path}/columns").schema).parquet(f"{path}/rows")
        columns = sorted(c for c in rows.columns if c != "id_range")
        # the ranges are folders, so the join skips all others
        return rows.join(F.broadcast(differing), "id_range").select("id", F.struct(*columns).alias(side))

    both = detail(older, "old").join(detail(newer, "new"), "id", "full").where(~F.col("old").eqNullSafe(F.col("new")))
    change = F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed").otherwise("changed")
    return both.select("id", change.alias("change"), F.col(f"old.{value}").alias(f"old_{value}"), F.col(f"new.{value}").alias(f"new_{value}"))
