"""Consuming the ledger-leg feed as a stream.

The feed delivers raw leg rows in arrival order: late rows, exact copies and
corrections mixed.  Every micro-batch is merged into the current-legs table
(:mod:`hourbank.plans.current_legs`), and tables derived from the current legs
are refreshed from what the merge changed: the new version of every changed leg and
the one it replaced, so a correction moves its contribution instead of adding to
it.  The changes are worked out once per batch, for all derived tables.

Restart safety.  The stream's checkpoint records which input files each batch
id covered; a batch id always writes table version ``batch_id + 1``, and a
version that is already committed is not written again.  A batch replayed after
a failure therefore neither loses nor repeats rows.  All tables are versioned,
so readers never see a half-written table, and every table is split into parts
of which a batch rewrites only those it touches: the legs table by ranges of leg
ids, the exchanges by ranges of transfer ids, daily totals by year and account
activity by hash buckets of the account.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, DoubleType, LongType, StructField, StructType, TimestampNTZType

from hourbank.functions.numeric import int_div
from hourbank.operators.ledger import leg_pairs
from hourbank.plans.current_legs import IDS_PER_PART, LEG_COLUMNS, legs_table, read_legs, upsert_legs
from hourbank.sources.schemas import LEGS_SCHEMA
from hourbank.sources.sinks import batch_note, is_committed, latest_version, PartitionedTable, version_noted


def leg_feed(spark: SparkSession, feed_dir: str, files_per_batch: int | None = None,
             numbered_files: bool = False) -> DataFrame:
    """The feed folder as a stream of raw leg rows with the declared schema.

    Each row also carries its place in the feed: ``arrival_file`` (the file's
    modification time and name) and ``arrival_row`` (its row number in the file).
    Where a writer finishes the files of a micro-batch side by side, their times
    tell nothing; with ``numbered_files`` their names alone give the order.
    """
    reader = spark.readStream.schema(LEGS_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    time = [] if numbered_files else [F.col("_metadata.file_modification_time").alias("time")]
    return reader.parquet(feed_dir).select(
        *LEG_COLUMNS,
        F.struct(*time, F.col("_metadata.file_name").alias("name")).alias("arrival_file"),
        F.col("_metadata.row_index").alias("arrival_row"))


class DerivedTable:
    """A table kept up to date from the current legs, one micro-batch at a time.

    ``update`` receives the legs that the batch changed, in their versions before
    (``replaced``) and after it (``fresh``), and writes the table's next version.
    Each table updates only the parts of its own storage that the batch affects.
    """

    def __init__(self, root: str, schema: StructType, part):
        self.root = root
        self.table = PartitionedTable(root, schema, part)

    def update(self, spark: SparkSession, replaced: DataFrame, fresh: DataFrame, all_current: DataFrame,
               version: int) -> None:
        raise NotImplementedError

    def read(self, spark: SparkSession) -> DataFrame:
        return self.table.read(spark)


class LegFeedSink:
    """``foreachBatch`` target: merge the batch into the legs table, refresh derived tables.

    Only the id ranges of the batch's legs are read and rewritten in the legs
    table (:mod:`hourbank.plans.current_legs`).
    """

    def __init__(self, legs_root: str, derived: list[DerivedTable] | None = None,
                 ids_per_part: int = IDS_PER_PART):
        self.legs_root = legs_root
        self.derived = derived or []
        self.ids_per_part = ids_per_part

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        note = batch_note(batch, batch_id)
        batch = batch.select(*LEG_COLUMNS)
        version = version_noted(spark, self.legs_root, note)
        if version is None:  # else the batch is delivered again after a restart
            version = upsert_legs(batch, self.legs_root, ids_per_part=self.ids_per_part, note=note)
        stored = [(table, latest_version(spark, table.root)) for table in self.derived]
        behind = [(table, newest) for table, newest in stored if newest is None or newest < version]
        if not behind:
            return
        all_current = read_legs(spark, self.legs_root, version)
        changes = self._changes(spark, batch, version).persist()
        try:
            replaced, fresh = (changes.where(F.col(side).isNotNull()).select(f"{side}.*") for side in ("old", "new"))
            for table, newest in behind:
                if newest is None and version > 1:  # filled from the legs that were there before the feed
                    before = read_legs(spark, self.legs_root, version - 1)
                    table.update(spark, before.limit(0), before, before, version - 1)
                table.update(spark, replaced, fresh, all_current, version)
        finally:
            changes.unpersist()

    def _changes(self, spark: SparkSession, batch: DataFrame, version: int) -> DataFrame:
        """The legs that ``version`` changed: (old, new), where ``old`` is null for a new leg."""
        parts = legs_table(self.legs_root, self.ids_per_part).parts_of(batch)
        old, new = (read_legs(spark, self.legs_root, v, parts).select("id", F.struct(*LEG_COLUMNS).alias(side))
                    for v, side in ((version - 1, "old"), (version, "new")))
        return new.join(old, "id", "left").where(~F.col("old").eqNullSafe(F.col("new"))).select("old", "new")


def run_feed(feed: DataFrame, sink: LegFeedSink, checkpoint: str, available_now: bool = True,
             processing_time: str | None = None):
    """Start the stream; with ``available_now`` process what is there and stop."""
    writer = feed.writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else \
        writer.trigger(processingTime=processing_time or "1 minute")
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query


# -- derived tables -----------------------------------------------------------

PAIR_STREAM_COLUMNS = ["id_mov1", "id_mov2", "transfer_id", "account_id_emis", "account_id_dest",
                       "amount", "created_at"]
PAIR_STREAM_SCHEMA = StructType([StructField(c, LongType()) for c in PAIR_STREAM_COLUMNS[:-1]]
                                + [StructField("created_at", TimestampNTZType())])
# Transfers per part of the exchange table; accounts are spread over a fixed number of buckets.
TRANSFERS_PER_PART = 1 << 23
ACCOUNT_BUCKETS = 64


class ExchangePairs(DerivedTable):
    """Exchanges: every giving x receiving leg pair of a transfer, among current legs.

    Next to the pairs the table keeps the current legs arranged by transfer (the
    state a stream-stream join would hold), both split into ranges of transfer
    ids.  A batch rewrites the ranges of the transfers its legs belong to, before
    and after the merge.  Both legs of a transfer are in one range, so the pairs of a
    range follow from its legs alone, and a leg that arrives long after its partner is
    still paired.
    """

    def __init__(self, root: str, transfers_per_part: int = TRANSFERS_PER_PART):
        part = int_div(F.col("transfer_id"), F.lit(transfers_per_part))
        super().__init__(root, PAIR_STREAM_SCHEMA, part)
        self.by_transfer = PartitionedTable(f"{root}/legs_by_transfer", LEGS_SCHEMA, part)

    def update(self, spark, replaced, fresh, all_current, version):
        parts = self.table.parts_of(replaced.select("transfer_id").unionByName(fresh.select("transfer_id")))
        if not is_committed(spark, self.by_transfer.root, version):
            kept = self.by_transfer.read(spark, version - 1, parts).join(replaced.select("id"), "id", "left_anti")
            self.by_transfer.commit(kept.unionByName(fresh.select(*LEG_COLUMNS)), parts, version, note="stream")
        pairs = leg_pairs(self.by_transfer.read(spark, version, parts))
        self.table.commit(pairs.select(*PAIR_STREAM_COLUMNS), parts, version, note="stream")


class BankDailyHours(DerivedTable):
    """Given time per (bank, day) of giving legs on accounts with a bank, split by year.

    Stored as exact seconds: a batch adds the contributions of the new versions
    of its legs and subtracts those of the versions they replace, so a
    correction moves its amount instead of adding it.
    """

    def __init__(self, root: str, accounts: DataFrame):
        schema = StructType([StructField("bank_id", LongType()), StructField("day", DateType()),
                             StructField("n_legs", LongType()), StructField("seconds", LongType())])
        super().__init__(root, schema, F.year("day").cast("long"))
        self.banks = (accounts.where(F.col("organization_id").isNotNull())
                      .select(F.col("id").alias("account_id"), F.col("organization_id").alias("bank_id")))

    @staticmethod
    def _signed(legs: DataFrame, sign: int) -> DataFrame:
        return (legs.where(F.col("amount") < 0)
                .select("account_id", F.to_date("created_at").alias("day"), F.lit(sign).alias("_n"),
                        (F.col("amount") * sign).alias("_s")))

    def update(self, spark, replaced, fresh, all_current, version):
        # per (account, day) first, so that a busy account is one row per day when it meets accounts
        per_account = (self._signed(replaced, -1).unionByName(self._signed(fresh, 1))
                       .groupBy("account_id", "day").agg(F.sum("_n").alias("_n"), F.sum("_s").alias("_s")))
        delta = (per_account.join(self.banks, "account_id")
                 .groupBy("bank_id", "day").agg(F.sum("_n").alias("_dn"), F.sum("_s").alias("_ds")).persist())
        try:
            parts = self.table.parts_of(delta)
            old = self.table.read(spark, version - 1, parts)
            rows = (old.join(delta, ["bank_id", "day"], "full")
                    .select("bank_id", "day",
                            (F.coalesce("n_legs", F.lit(0)) + F.coalesce("_dn", F.lit(0))).cast("long").alias("n_legs"),
                            (F.coalesce("seconds", F.lit(0)) + F.coalesce("_ds", F.lit(0))).cast("long").alias("seconds"))
                    .where(F.col("n_legs") > 0))
            self.table.commit(rows, parts, version, note="stream")
        finally:
            delta.unpersist()

    def read(self, spark: SparkSession) -> DataFrame:
        return self.table.read(spark).select("bank_id", "day", "n_legs",
                                             (-F.col("seconds") / 3600.0).alias("hours"))


class AccountActivity(DerivedTable):
    """First and last leg time and number of legs per account, in hash buckets of the account.

    Counts change by the legs a batch adds to or moves away from an account.
    The first and last time follow the new legs; only an account whose stored
    first or last time came from a leg version that the batch replaced is
    recomputed from the legs table.
    """

    def __init__(self, root: str, buckets: int = ACCOUNT_BUCKETS):
        schema = StructType([StructField("account_id", LongType()),
                             StructField("first_leg_at", TimestampNTZType()),
                             StructField("last_leg_at", TimestampNTZType()), StructField("n_legs", LongType())])
        super().__init__(root, schema, F.pmod(F.xxhash64("account_id"), F.lit(buckets)))

    @staticmethod
    def _summary(legs: DataFrame) -> DataFrame:
        return (legs.groupBy("account_id")
                .agg(F.min("created_at").alias("first_leg_at"), F.max("created_at").alias("last_leg_at"),
                     F.count(F.lit(1)).alias("n_legs")))

    def update(self, spark, replaced, fresh, all_current, version):
        same = ["id", "account_id", "created_at"]
        # a leg whose account and time stay as they were adds up to 0
        changed = (replaced.select(*same, F.lit(-1).alias("_n")).unionByName(fresh.select(*same, F.lit(1).alias("_n")))
                   .groupBy(*same).agg(F.sum("_n").alias("_n")).where("_n != 0"))
        added, removed = (F.when(F.col("_n") * sign > 0, F.col("created_at")) for sign in (1, -1))
        delta = (changed.groupBy("account_id")
                 .agg(F.sum("_n").alias("_dn"), F.min(added).alias("_lo"), F.max(added).alias("_hi"),
                      F.min(removed).alias("_removed_lo"), F.max(removed).alias("_removed_hi")).persist())
        try:
            parts = self.table.parts_of(delta)
            old = self.table.read(spark, version - 1, parts)
            # no leg lies outside the stored times, so only the outermost removed ones can have set them
            dirty = (delta.join(old, "account_id")
                     .where((F.col("_removed_lo") == F.col("first_leg_at")) | (F.col("_removed_hi") == F.col("last_leg_at")))
                     .select("account_id"))
            rows = (old.join(delta, "account_id", "full").join(dirty, "account_id", "left_anti")
                    .select("account_id",
                            F.least("first_leg_at", "_lo").alias("first_leg_at"),
                            F.greatest("last_leg_at", "_hi").alias("last_leg_at"),
                            (F.coalesce("n_legs", F.lit(0)) + F.coalesce("_dn", F.lit(0))).cast("long").alias("n_legs"))
                    .where(F.col("n_legs") > 0))
            if not dirty.isEmpty():
                rows = rows.unionByName(self._summary(all_current.join(dirty, "account_id", "left_semi")))
            self.table.commit(rows.select(*[f.name for f in self.table.schema.fields]), parts, version,
                              note="stream")
        finally:
            delta.unpersist()


def exchange_pairs_table(root: str, transfers_per_part: int = TRANSFERS_PER_PART) -> ExchangePairs:
    return ExchangePairs(root, transfers_per_part)


def bank_daily_hours_table(root: str, accounts: DataFrame) -> BankDailyHours:
    return BankDailyHours(root, accounts)


def account_activity_table(root: str) -> AccountActivity:
    return AccountActivity(root)
