"""The operational database: partitioned JDBC reads into a Parquet snapshot, and the KPI append.

The platform's tables live in a relational database.  The jobs never scan it
directly: :func:`snapshot_tables` copies the tables the jobs read into Parquet
files ``<out_dir>/<name>.parquet`` with the declared schemas, and every job runs
on that snapshot.  Large tables are read in parallel, in ranges of their id
column, so no single connection carries a whole table.  The range bounds come
from a one-row ``min``/``max`` query pushed into the database.

The KPI store is a table in a second database; :func:`append_kpi_rows` appends
one run's long KPI rows to it in JDBC batches.  A rerun of the same date should
first go through :class:`hourbank.operators.kpi.KpiSeries`, which replaces the
rows of a date instead of adding copies.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourbank.sources.schemas import SCHEMAS

# Tables copied by a snapshot, with the database table each one comes from.
SNAPSHOT_TABLES = {
    "organizations": "organizations",
    "users": "users",
    "members": "members",
    "accounts": "accounts",
    "posts": "posts",
    "transfers": "transfers",
    "movements": "movements",
}
# Tables read in id ranges by several connections; the rest are small.
PARTITIONED_TABLES = ("users", "members", "accounts", "posts", "transfers", "movements")
KPI_BATCH_SIZE = 1000


def range_read_options(table: str, column: str, lower: int, upper: int, partitions: int) -> dict[str, str]:
    """Options for a JDBC read of ``table`` split into ``partitions`` ranges of ``column``.

    Spark gives the first and last range open ends, so rows outside
    [``lower``, ``upper``] are still read; the bounds only set the stride.
    """
    if partitions < 1:
        raise ValueError("partitions must be at least 1")
    upper = max(upper, lower + 1)
    return {"dbtable": table, "partitionColumn": column, "lowerBound": str(lower),
            "upperBound": str(upper), "numPartitions": str(max(1, min(partitions, upper - lower)))}


def _reader(spark: SparkSession, url: str, properties: dict[str, str]):
    # the ledger's times have no zone, so the JVM's zone must not shift them
    return spark.read.format("jdbc").option("url", url).option("preferTimestampNTZ", "true").options(**properties)


def id_bounds(spark: SparkSession, url: str, table: str, column: str,
              properties: dict[str, str]) -> tuple[int, int] | None:
    """``(min, max)`` of ``column``, computed in the database; ``None`` for an empty table."""
    query = f"SELECT MIN({column}) AS lo, MAX({column}) AS hi FROM {table}"
    row = _reader(spark, url, properties).option("query", query).load().first()
    if row is None or row[0] is None:
        return None
    return int(row[0]), int(row[1])


def read_jdbc_table(spark: SparkSession, url: str, name: str, properties: dict[str, str],
                    partitions: int = 1, id_column: str = "id") -> DataFrame:
    """One platform table with its declared column order and types."""
    table = SNAPSHOT_TABLES[name]
    reader = _reader(spark, url, properties)
    bounds = id_bounds(spark, url, table, id_column, properties) if partitions > 1 else None
    if bounds is None:
        df = reader.option("dbtable", table).load()
    else:
        df = reader.options(**range_read_options(table, id_column, bounds[0], bounds[1], partitions)).load()
    declared = SCHEMAS[name]
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in declared.fields])


def snapshot_tables(spark: SparkSession, url: str, out_dir: str, properties: dict[str, str],
                    partitions: int = 64) -> list[str]:
    """Copy the platform tables into ``<out_dir>/<name>.parquet``; return the names written."""
    written = []
    for name in SNAPSHOT_TABLES:
        n = partitions if name in PARTITIONED_TABLES else 1
        read_jdbc_table(spark, url, name, properties, n).write.mode("overwrite").parquet(
            f"{out_dir.rstrip('/')}/{name}.parquet")
        written.append(name)
    return written


def append_kpi_rows(rows: DataFrame, url: str, table: str, properties: dict[str, str],
                    batch_size: int = KPI_BATCH_SIZE) -> None:
    """Append long KPI rows to the KPI table of a database, ``batch_size`` rows per insert batch."""
    (rows.select("kpi_name", "kpi_value", "bank_id", "timestamp", "kpi_value_type")
     .write.format("jdbc").mode("append").option("url", url).option("dbtable", table)
     .option("batchsize", str(batch_size)).options(**properties).save())
