"""Writing intermediate results once per run.

A result read by several branches of a job (the current legs, the aggregated
exchanges) is written as a Parquet table below the run's folder and read back,
which cuts its lineage: a lost executor re-reads the table instead of recomputing
the deduplication and the leg pairing, and every branch scans only the columns
it needs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame


def materialize(df: DataFrame, work_dir: str | None, name: str) -> DataFrame:
    """Write ``df`` to ``<work_dir>/<name>`` and read it back; without a folder return ``df``."""
    if not work_dir:
        return df
    path = f"{work_dir}/{name}"
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
