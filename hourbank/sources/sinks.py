"""Sinks: tab-separated exports and versioned Parquet tables.

A *versioned table* is a folder with two parts::

    <root>/versions/version=<n>/part-*.parquet   the rows of version n
    <root>/commits/version=<n>/part-*.parquet    one row: version n is complete

A writer first writes the rows of a new version and only then its commit row.
Readers take the highest committed version, so a stopped or failed write leaves
the previous version in place: every reader sees either the old or the new
table, never a partial one.  Spark's output committer keeps unfinished task
files under ``_temporary``, which readers ignore.  Old versions are kept, as a
history of the table; nothing is deleted.

Large tables that change a little per write (the current legs, the stream
outputs) are a :class:`PartitionedTable`: a version holds only the parts it
rewrote, and readers assemble the newest copy of every part.
"""

from __future__ import annotations

import datetime as dt

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


# Text values are written as they are: surrounding spaces of names are data.
_TSV_OPTIONS = {"sep": "\t", "header": True, "encoding": "UTF-8",
                "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}


def write_tsv(df: DataFrame, path: str) -> None:
    """Export as tab-separated text with a header line (one file per task)."""
    df.write.mode("overwrite").options(**_TSV_OPTIONS).csv(path)


def read_tsv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    return spark.read.options(**_TSV_OPTIONS).schema(schema).csv(path)


# The columns of all commit rows; only those of a partitioned table name parts.
_COMMITS = "version long, committed_at timestamp_ntz, note string, touched array<long>, written array<long>"


def _committed_versions(spark: SparkSession, root: str) -> DataFrame | None:
    try:
        return spark.read.schema(_COMMITS).parquet(f"{root}/commits")
    except AnalysisException:
        return None


def latest_version(spark: SparkSession, root: str) -> int | None:
    """Number of the newest committed version, or ``None`` for a new table."""
    commits = _committed_versions(spark, root)
    if commits is None:
        return None
    row = commits.agg(F.max("version").alias("v")).first()
    return None if row is None or row["v"] is None else int(row["v"])


def read_version(spark: SparkSession, root: str, version: int | None = None,
                 schema: T.StructType | None = None) -> DataFrame:
    """Rows of one committed version (the newest by default)."""
    if version is None:
        version = latest_version(spark, root)
    if version is None:
        if schema is None:
            raise FileNotFoundError(f"no committed version in {root}")
        return spark.createDataFrame([], schema)
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(f"{root}/versions/version={version}")


def commit_version(df: DataFrame, root: str, version: int | None = None, note: str = "") -> int:
    """Write ``df`` as a new version and commit it; return its number.

    ``version`` may be given to make a retried write idempotent (a stream finds
    its batch by :func:`version_noted`); rewriting an uncommitted version replaces its rows.
    """
    spark = df.sparkSession
    if version is None:
        current = latest_version(spark, root)
        version = 1 if current is None else current + 1
    df.write.mode("overwrite").parquet(f"{root}/versions/version={version}")
    marker = spark.createDataFrame(
        [(version, dt.datetime.now(dt.timezone.utc).replace(tzinfo=None), note)],
        "version long, committed_at timestamp_ntz, note string").drop("version")
    marker.coalesce(1).write.mode("overwrite").parquet(f"{root}/commits/version={version}")
    return version


def is_committed(spark: SparkSession, root: str, version: int) -> bool:
    commits = _committed_versions(spark, root)
    if commits is None:
        return False
    return commits.where(F.col("version") == version).limit(1).count() > 0


def batch_note(batch: DataFrame, batch_id: int) -> str:
    """Names a micro-batch by its stream (the id kept in the stream's checkpoint) and its number."""
    stream = batch.sparkSession.sparkContext.getLocalProperty("sql.streaming.queryId")
    return f"stream {stream} batch {batch_id}"


def version_noted(spark: SparkSession, root: str, note: str) -> int | None:
    """The version committed with ``note``, or ``None``."""
    commits = _committed_versions(spark, root)
    row = None if commits is None else commits.where(F.col("note") == note).agg(F.max("version").alias("v")).first()
    return None if row is None or row["v"] is None else int(row["v"])


class PartitionedTable:
    """A versioned table split into parts, where a version rewrites only the parts it touches.

    Layout::

        <root>/versions/version=<n>/part=<p>/part-*.parquet   rows of part p written by version n
        <root>/commits/version=<n>/part-*.parquet             one row: parts touched and written by n

    The rows of part ``p`` as of version ``v`` are those written by the newest
    committed version ``<= v`` that touched ``p``, and none when that version
    wrote no rows for it.  A merge that changes a few parts therefore writes
    those parts only, and a commit is still all-or-nothing: the commit row is
    written after the rows, and readers resolve parts through commit rows only.

    ``part`` maps a row to its part number (a long); it is needed for writing,
    not for reading.
    """

    PART = "part"

    def __init__(self, root: str, schema: T.StructType, part: Column | None = None):
        self.root = root
        self.schema = schema
        self.part = part

    def parts_of(self, rows: DataFrame) -> list[int]:
        """Part numbers of ``rows`` (one value per part, so the list is bounded by the part count)."""
        return sorted(int(r[0]) for r in rows.select(self.part.alias("_p")).distinct().collect()
                      if r[0] is not None)

    def latest_version(self, spark: SparkSession) -> int | None:
        return latest_version(spark, self.root)

    def _part_versions(self, spark: SparkSession, version: int | None) -> dict[int, int]:
        """Part -> version holding its rows as of ``version`` (newest by default)."""
        commits = _committed_versions(spark, self.root)
        if commits is None:
            return {}
        if version is not None:
            commits = commits.where(F.col("version") <= version)
        touched = commits.select("version", F.explode("touched").alias("p"), "written")
        newest = (touched.groupBy("p")
                  .agg(F.max(F.struct(F.col("version"),
                                      F.array_contains(F.col("written"), F.col("p")).alias("has")))
                       .alias("n")))
        return {int(r["p"]): int(r["v"]) for r in
                newest.where(F.col("n.has")).select("p", F.col("n.version").alias("v")).collect()}

    def read(self, spark: SparkSession, version: int | None = None,
             parts: list[int] | None = None) -> DataFrame:
        """Rows as of ``version`` (newest by default), optionally of the given parts only."""
        located = self._part_versions(spark, version)
        wanted = located if parts is None else {p: located[p] for p in parts if p in located}
        paths = [f"{self.root}/versions/version={v}/{self.PART}={p}" for p, v in sorted(wanted.items())]
        if not paths:
            return spark.createDataFrame([], self.schema)
        return spark.read.schema(self.schema).parquet(*paths)

    def commit(self, rows: DataFrame, touched: list[int] | None = None, version: int | None = None,
               note: str = "") -> int:
        """Write ``rows`` (all rows of the ``touched`` parts) as a new version; return its number.

        ``touched=None`` means the parts the rows fall in.  A touched part without
        rows becomes empty.  As with :func:`commit_version`, ``version`` may be
        given to make a retried write idempotent.
        """
        spark = rows.sparkSession
        if version is None:
            current = latest_version(spark, self.root)
            version = 1 if current is None else current + 1
        target = f"{self.root}/versions/version={version}"
        # a part's rows meet before they are written, or every task would add a file to every part;
        # adaptive execution splits the large parts again
        (rows.select(*[f.name for f in self.schema.fields], self.part.cast("long").alias(self.PART))
         .hint("rebalance", self.PART).write.mode("overwrite").option("partitionOverwriteMode", "static")
         .partitionBy(self.PART).parquet(target))
        written = self._written_parts(spark, target)
        if touched is None:
            touched = written
        marker = spark.createDataFrame(
            [(version, dt.datetime.now(dt.timezone.utc).replace(tzinfo=None), note,
              sorted(set(touched) | set(written)), written)],
            "version long, committed_at timestamp_ntz, note string, touched array<long>, "
            "written array<long>").drop("version")
        marker.coalesce(1).write.mode("overwrite").parquet(f"{self.root}/commits/version={version}")
        return version

    def _written_parts(self, spark: SparkSession, target: str) -> list[int]:
        """Parts holding files under ``target``, from the file listing (no data is read)."""
        schema = T.StructType(self.schema.fields + [T.StructField(self.PART, T.LongType())])
        try:
            files = spark.read.schema(schema).parquet(target).inputFiles()
        except AnalysisException:
            return []
        prefix = f"/{self.PART}="
        return sorted({int(f.split(prefix, 1)[1].split("/", 1)[0]) for f in files if prefix in f})
