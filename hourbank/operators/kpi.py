"""The KPI time series: long rows (kpi_name, kpi_value, bank_id, timestamp, kpi_value_type).

Each indicator run adds one row per bank and non-null indicator at the run's
timestamp (the calculation date at 23:59:59).  The series is a versioned table
(:mod:`hourbank.sources.sinks`): appending a run writes a new version in which
the rows at the run's timestamp are replaced, so a rerun or a restart never adds
copies and a stopped write leaves the previous version readable.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hourbank.sources.schemas import KPI_SCHEMA
from hourbank.sources.sinks import commit_version, latest_version, read_version

KPI_COLUMNS = ["kpi_name", "kpi_value", "bank_id", "timestamp", "kpi_value_type"]
# Columns of the wide profile that are not KPIs.
NON_KPI_COLUMNS = ("bank_name", "timestamp")


def kpi_long(profile_rows: DataFrame) -> DataFrame:
    """Unpivot the wide profile: one row per bank and non-null indicator.

    Every column except ``bank_name`` and ``timestamp`` becomes a KPI, ``bank_id``
    included (its value is the bank id).  Values are doubles; ``kpi_value_type``
    is 'float'.
    """
    kpis = [c for c in profile_rows.columns if c not in NON_KPI_COLUMNS]
    wide = profile_rows.select(F.col("bank_id").alias("_bank_id"), "timestamp",
                               *[F.col(c).cast("double").alias(c) for c in kpis])
    long = wide.unpivot(["_bank_id", "timestamp"], kpis, "kpi_name", "kpi_value")
    return (long.where(F.col("kpi_value").isNotNull())
            .select("kpi_name", "kpi_value", F.col("_bank_id").alias("bank_id"), "timestamp",
                    F.lit("float").alias("kpi_value_type")))


def replace_run(series: DataFrame, run_rows: DataFrame, run_timestamp: dt.datetime) -> DataFrame:
    """The series with its rows at ``run_timestamp`` replaced by ``run_rows``.

    Rows at every other timestamp are kept as they are, copies included.
    """
    ts = F.lit(run_timestamp).cast("timestamp_ntz")
    kept = series.where(F.col("timestamp").isNull() | (F.col("timestamp") != ts))
    return kept.select(*KPI_COLUMNS).unionByName(run_rows.select(*KPI_COLUMNS))


def kpi_history_dedup(series: DataFrame) -> DataFrame:
    """One row per (bank_id, kpi_name, timestamp); among disagreeing copies the greatest value.

    The kept row's ``kpi_value_type`` goes with it.  Names are compared exactly.
    """
    best = F.max(F.struct("kpi_value", "kpi_value_type"))
    return (series.groupBy("bank_id", "kpi_name", "timestamp").agg(best.alias("_best"))
            .select("kpi_name", F.col("_best.kpi_value").alias("kpi_value"), "bank_id", "timestamp",
                    F.col("_best.kpi_value_type").alias("kpi_value_type")))


def kpi_latest(series: DataFrame) -> DataFrame:
    """Latest stored value of every (bank_id, kpi_name): greatest timestamp, then greatest value."""
    latest = F.max(F.struct("timestamp", "kpi_value"))
    return (series.groupBy("bank_id", "kpi_name").agg(latest.alias("_l"))
            .select("bank_id", "kpi_name", F.col("_l.timestamp").alias("timestamp"),
                    F.col("_l.kpi_value").alias("kpi_value")))


def kpi_run_delta(series: DataFrame) -> DataFrame:
    """Change of every KPI between a run and the previous run of the same bank and KPI.

    Copies of a (bank_id, kpi_name, timestamp) are first reduced to the greatest
    value.  A series has one row per run, so each window partition is small.
    """
    reduced = (series.groupBy("bank_id", "kpi_name", "timestamp")
               .agg(F.max("kpi_value").alias("kpi_value")))
    order = Window.partitionBy("bank_id", "kpi_name").orderBy("timestamp")
    return (reduced
            .withColumn("prev_timestamp", F.lag("timestamp").over(order))
            .withColumn("prev_value", F.lag("kpi_value").over(order))
            .where(F.col("prev_timestamp").isNotNull())
            .select("bank_id", "kpi_name", "timestamp", "kpi_value", "prev_timestamp", "prev_value",
                    (F.col("kpi_value") - F.col("prev_value")).alias("delta")))


class KpiSeries:
    """The KPI series stored as a versioned table at ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def exists(self) -> bool:
        return latest_version(self.spark, self.root) is not None

    def read(self) -> DataFrame:
        return read_version(self.spark, self.root, schema=KPI_SCHEMA)

    def initialise(self, rows: DataFrame) -> None:
        """Start the series from existing rows (for example an earlier store's export)."""
        commit_version(rows.select(*KPI_COLUMNS), self.root, note="initial")

    def append_run(self, run_rows: DataFrame, run_timestamp: dt.datetime) -> int:
        """Replace the rows at ``run_timestamp`` with ``run_rows``; return the new version."""
        current = self.read() if self.exists() else self.spark.createDataFrame([], KPI_SCHEMA)
        return commit_version(replace_run(current, run_rows, run_timestamp), self.root,
                              note=f"run {run_timestamp.isoformat()}")

    def overwrite(self, rows: DataFrame, note: str = "rewrite") -> int:
        return commit_version(rows.select(*KPI_COLUMNS), self.root, note=note)
