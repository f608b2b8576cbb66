"""The current-legs table: one row per ledger-leg id, the newest version.

It is a :class:`hourbank.sources.sinks.PartitionedTable` split into ranges of
leg ids.  Merging a batch of new or corrected legs rewrites only the id ranges
of the batch's legs: within them, the version with the greatest ``updated_at``
wins among the stored rows and the batch rows, whatever their order of arrival.
Since a leg's range follows from its id alone, the touched ranges come from the
batch without looking up the table, and new legs (with new ids) land in the
newest ranges.  Merging the same batch again yields the same rows, and every
merge is committed atomically.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourbank.functions.numeric import int_div
from hourbank.operators.ledger import current_movements
from hourbank.sources.schemas import LEGS_SCHEMA
from hourbank.sources.sinks import PartitionedTable

LEG_COLUMNS = [f.name for f in LEGS_SCHEMA.fields]
# Leg ids per part of the table: about a gigabyte of Parquet per part.
IDS_PER_PART = 1 << 24


def legs_table(root: str, ids_per_part: int = IDS_PER_PART) -> PartitionedTable:
    return PartitionedTable(root, LEGS_SCHEMA, int_div(F.col("id"), F.lit(ids_per_part)))


def merge_legs(current: DataFrame, batch: DataFrame) -> DataFrame:
    """Current legs after applying ``batch`` (raw leg rows: copies and corrections allowed)."""
    batch = batch.select(*LEG_COLUMNS)
    touched = batch.select("id").distinct()
    untouched = current.join(touched, "id", "left_anti").select(*LEG_COLUMNS)
    competing = current.join(touched, "id", "left_semi").select(*LEG_COLUMNS).unionByName(batch)
    return untouched.unionByName(current_movements(competing).select(*LEG_COLUMNS))


def read_legs(spark: SparkSession, root: str, version: int | None = None,
              parts: list[int] | None = None) -> DataFrame:
    """A version of the current-legs table (the newest by default; empty for a new table)."""
    if version == 0:
        return spark.createDataFrame([], LEGS_SCHEMA)
    return legs_table(root).read(spark, version, parts)


def create_legs_table(movements: DataFrame, root: str, ids_per_part: int = IDS_PER_PART) -> int:
    """Write the current legs of a raw extract as the first version of a table."""
    return legs_table(root, ids_per_part).commit(current_movements(movements).select(*LEG_COLUMNS),
                                                 note="create")


def upsert_legs(batch: DataFrame, root: str, version: int | None = None,
                ids_per_part: int = IDS_PER_PART, note: str = "merge") -> int:
    """Merge a batch of raw leg rows into the table at ``root``; return the new version.

    Only the id ranges of the batch are read and rewritten.  With ``version``
    the merge is applied to version ``version - 1`` and written as ``version``.
    """
    spark = batch.sparkSession
    table = legs_table(root, ids_per_part)
    batch = batch.select(*LEG_COLUMNS)
    touched = table.parts_of(batch)
    base = table.read(spark, None if version is None else version - 1, touched)
    merged = current_movements(base.unionByName(batch)).select(*LEG_COLUMNS)
    return table.commit(merged, touched, version, note=note)
