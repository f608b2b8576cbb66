"""How late ledger legs arrive in the feed.

A leg is late when the feed had already delivered a leg with a newer
``created_at``; its lateness is how far it lies behind the newest leg delivered
before it.  Arrival order is the order of the feed files (modification time,
then name) and of the rows within a file (``arrival_file``, ``arrival_row``,
see :func:`hourbank.streaming.legs.leg_feed`).  Within a micro-batch, the newest
earlier leg of a row is the greatest of: the running maximum before it in its
block of a file (a window over at most ``BLOCK_ROWS`` rows), the maximum of the
batch's earlier blocks (one row per block), and the newest leg of all earlier
batches (the report's running state).  One report row per micro-batch; the report is a versioned
table, and a replayed batch is not counted twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hourbank.functions.numeric import int_div
from hourbank.sources.sinks import batch_note, commit_version, latest_version, read_version, version_noted

REPORT_SCHEMA = ("batch_id long, n_legs long, n_late long, pc_late double, "
                 "mean_lateness_hours double, max_lateness_hours double, newest_seen_at timestamp_ntz")
ARRIVAL_FILE, ARRIVAL_ROW = "arrival_file", "arrival_row"
# Rows of a feed file per block of the running maximum.
BLOCK_ROWS = 1 << 20


def lateness_rows(batch: DataFrame, newest_before, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """The batch's legs with ``lateness_s``: seconds (to the microsecond) behind the newest leg delivered
    before it, 0 if none.

    Each file is cut into blocks of ``block_rows`` consecutive rows, so a window
    never holds more than a block, however large a file is.  A row's newest
    earlier leg is the greatest of the running maximum before it in its block,
    the maximum of all earlier blocks of the batch (in arrival order, one row per
    block) and ``newest_before``.
    """
    blocked = batch.withColumn("_block", int_div(F.col(ARRIVAL_ROW), F.lit(block_rows)))
    before_in_block = (Window.partitionBy(ARRIVAL_FILE, "_block").orderBy(ARRIVAL_ROW)
                       .rowsBetween(Window.unboundedPreceding, -1))
    earlier_blocks = Window.orderBy(ARRIVAL_FILE, "_block").rowsBetween(Window.unboundedPreceding, -1)
    carry = (blocked.groupBy(ARRIVAL_FILE, "_block").agg(F.max("created_at").alias("_block_newest"))
             .select(ARRIVAL_FILE, "_block", F.max("_block_newest").over(earlier_blocks).alias("_carry")))
    rows = (blocked.withColumn("_in_block", F.max("created_at").over(before_in_block))
            .join(carry, [ARRIVAL_FILE, "_block"]))
    newest = F.greatest(F.lit(newest_before).cast("timestamp_ntz"), F.col("_carry"), F.col("_in_block"))
    behind = F.timestamp_diff("MICROSECOND", F.col("created_at"), newest) / 1e6
    return (rows.withColumn("lateness_s", F.greatest(F.coalesce(behind, F.lit(0.0)), F.lit(0.0)))
            .drop("_carry", "_in_block", "_block"))


class LateLegReport:
    """``foreachBatch`` target writing one row per micro-batch to the report at ``root``."""

    def __init__(self, root: str, block_rows: int = BLOCK_ROWS):
        self.root = root
        self.block_rows = block_rows

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        note = batch_note(batch, batch_id)
        if version_noted(spark, self.root, note) is not None:
            return
        version = (latest_version(spark, self.root) or 0) + 1
        previous = self.read(spark, version - 1)
        newest_before = previous.agg(F.max("newest_seen_at")).first()[0]
        # reading these columns twice costs less than keeping the batch, with its file names, in memory
        rows = lateness_rows(batch.select("created_at", ARRIVAL_FILE, ARRIVAL_ROW), newest_before, self.block_rows)
        late = F.col("lateness_s") > 0
        summary = rows.agg(
            F.lit(batch_id).cast("long").alias("batch_id"), F.count(F.lit(1)).alias("n_legs"),
            F.count_if(late).alias("n_late"),
            (F.count_if(late) / F.count(F.lit(1)) * 100.0).alias("pc_late"),
            (F.avg(F.when(late, F.col("lateness_s"))) / 3600.0).alias("mean_lateness_hours"),
            (F.max("lateness_s") / 3600.0).alias("max_lateness_hours"),
            F.greatest(F.max("created_at"), F.lit(newest_before).cast("timestamp_ntz"))
             .alias("newest_seen_at"))
        commit_version(previous.unionByName(summary), self.root, version, note=note)

    def read(self, spark: SparkSession, version: int | None = None) -> DataFrame:
        if version == 0 or latest_version(spark, self.root) is None:
            return spark.createDataFrame([], REPORT_SCHEMA)
        return read_version(spark, self.root, version)
