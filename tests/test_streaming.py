import datetime as dt

import pytest
from pyspark.sql import types as T

from hourbank.operators import ledger
from hourbank.plans import current_legs
from hourbank.sources.schemas import LEGS_SCHEMA
from hourbank.streaming import legs as feed
from hourbank.streaming.lateness import LateLegReport


def _t(day, hour=0):
    return dt.datetime(2020, 1, day, hour)


# Made-up feed files in arrival order: a correction (leg 2) arrives before the
# version it supersedes, a copy (leg 1) arrives twice, leg 6 arrives late, and
# leg 4 moves to another account.
FILES = [
    [(1, 10, 1, -3600, _t(1), _t(1)), (2, 10, 2, 1800, _t(1), _t(3)), (3, 11, 2, -600, _t(2), _t(2))],
    [(2, 10, 2, 3600, _t(1), _t(1)), (1, 10, 1, -3600, _t(1), _t(1)), (4, 11, 3, 600, _t(2), _t(2)),
     (5, 12, 3, -60, _t(5), _t(5))],
    [(6, 12, 1, 60, _t(1), _t(1)), (4, 11, 1, 600, _t(2), _t(6))],
]


def _stage(spark, folder, files):
    for i, rows in enumerate(files):
        spark.createDataFrame(rows, LEGS_SCHEMA).coalesce(1).write.mode("append").parquet(folder)


def _all_rows(spark):
    return spark.createDataFrame([r for f in FILES for r in f], LEGS_SCHEMA)


def test_merge_is_idempotent_and_order_free(spark):
    batch = _all_rows(spark)
    empty = spark.createDataFrame([], LEGS_SCHEMA)
    once = current_legs.merge_legs(empty, batch)
    twice = current_legs.merge_legs(once, batch)
    expected = sorted(ledger.current_movements(batch).collect())
    assert sorted(once.collect()) == expected and sorted(twice.collect()) == expected


@pytest.mark.parametrize("ids_per_part", [current_legs.IDS_PER_PART, 2])
def test_upsert_equals_current_for_any_cut(spark, tmp_dir, ids_per_part):
    rows = _all_rows(spark)
    expected = sorted(ledger.current_movements(rows).collect())
    for i, cut in enumerate([_t(1, 12), _t(2, 12), _t(7)]):
        root = f"{tmp_dir}/legs{i}"
        current_legs.create_legs_table(rows.where(rows.updated_at < cut), root, ids_per_part)
        current_legs.upsert_legs(rows.where(rows.updated_at >= cut), root, ids_per_part=ids_per_part)
        assert sorted(current_legs.read_legs(spark, root).collect()) == expected
        current_legs.upsert_legs(rows.where(rows.updated_at >= cut), root, ids_per_part=ids_per_part)
        assert sorted(current_legs.read_legs(spark, root).collect()) == expected


def test_upsert_rewrites_only_the_touched_id_ranges(spark, tmp_dir):
    root = f"{tmp_dir}/legs"
    current_legs.create_legs_table(spark.createDataFrame(FILES[0], LEGS_SCHEMA), root, ids_per_part=2)
    # leg 2 (range 1) is corrected; legs 1 (range 0) and 3 (range 1) stay as they are
    batch = spark.createDataFrame([(2, 10, 2, 900, _t(1), _t(9))], LEGS_SCHEMA)
    version = current_legs.upsert_legs(batch, root, ids_per_part=2)
    commit = spark.read.parquet(f"{root}/commits").where(f"version = {version}").first()
    assert list(commit.touched) == [1] and list(commit.written) == [1]
    rows = {r.id: r.amount for r in current_legs.read_legs(spark, root).collect()}
    assert rows == {1: -3600, 2: 900, 3: -600}
    before = {r.id: r.amount for r in current_legs.read_legs(spark, root, version - 1).collect()}
    assert before == {1: -3600, 2: 1800, 3: -600}


def _run(spark, root, accounts):
    # small parts, so that batches touch some parts and leave others
    sink = feed.LegFeedSink(f"{root}/legs", [feed.exchange_pairs_table(f"{root}/pairs", 1),
                                             feed.bank_daily_hours_table(f"{root}/daily", accounts),
                                             feed.account_activity_table(f"{root}/accounts")],
                            ids_per_part=2)
    feed.run_feed(feed.leg_feed(spark, f"{root}/feed", files_per_batch=1), sink, f"{root}/checkpoint")
    return sink


def test_stream_restart_gives_the_batch_result(spark, tmp_dir):
    accounts = spark.createDataFrame([(1, "Member", 1, 7, 0, None), (2, "Member", 2, 7, 0, None),
                                      (3, "Member", 3, None, 0, None)],
                                     "id long, accountable_type string, accountable_id long, "
                                     "organization_id long, balance long, created_at timestamp_ntz")
    _stage(spark, f"{tmp_dir}/feed", FILES[:2])
    _run(spark, tmp_dir, accounts)
    _stage(spark, f"{tmp_dir}/feed", FILES[2:])
    sink = _run(spark, tmp_dir, accounts)

    legs = ledger.current_movements(_all_rows(spark))
    assert sorted(current_legs.read_legs(spark, f"{tmp_dir}/legs").collect()) == sorted(legs.collect())
    pairs = sorted(tuple(r) for r in sink.derived[0].read(spark).collect())
    expected = sorted(tuple(r) for r in ledger.leg_pairs(legs).select(*feed.PAIR_STREAM_COLUMNS).collect())
    assert pairs == expected
    daily = {(r.bank_id, r.day): (r.n_legs, r.hours) for r in sink.derived[1].read(spark).collect()}
    assert daily == {(7, dt.date(2020, 1, 1)): (1, 1.0), (7, dt.date(2020, 1, 2)): (1, 600 / 3600)}
    acct = {r.account_id: (r.first_leg_at, r.last_leg_at, r.n_legs) for r in sink.derived[2].read(spark).collect()}
    assert acct == {1: (_t(1), _t(2), 3), 2: (_t(1), _t(2), 2), 3: (_t(5), _t(5), 1)}


def test_replayed_batch_changes_nothing(spark, tmp_dir):
    sink = feed.LegFeedSink(f"{tmp_dir}/legs", [feed.account_activity_table(f"{tmp_dir}/acc")])
    first = spark.createDataFrame(FILES[0], LEGS_SCHEMA)
    sink(first, 0)
    sink(spark.createDataFrame(FILES[1], LEGS_SCHEMA), 1)
    before = sorted(current_legs.read_legs(spark, f"{tmp_dir}/legs").collect())
    sink(spark.createDataFrame(FILES[1], LEGS_SCHEMA), 1)
    assert sorted(current_legs.read_legs(spark, f"{tmp_dir}/legs").collect()) == before


def _arrived(spark, files, first_file=0):
    """Leg rows of consecutive feed files with their arrival columns."""
    rows = [r + ((dt.datetime(2020, 2, 1, 0, 0, first_file + f), f"file-{first_file + f:03d}"), i)
            for f, file_rows in enumerate(files) for i, r in enumerate(file_rows)]
    arrival = T.StructType([T.StructField("time", T.TimestampNTZType()), T.StructField("name", T.StringType())])
    schema = T.StructType(LEGS_SCHEMA.fields + [T.StructField("arrival_file", arrival),
                                                T.StructField("arrival_row", T.LongType())])
    return spark.createDataFrame(rows, schema)


@pytest.mark.parametrize("block_rows", [1 << 20, 2, 1])
def test_late_leg_report(spark, tmp_dir, block_rows):
    report = LateLegReport(f"{tmp_dir}/report", block_rows)
    for i, rows in enumerate(FILES):
        report(_arrived(spark, [rows], i), i)
    # batch 3 has two files; made-up legs 7..10 arrive out of order inside the batch
    later = [[(7, 13, 1, -60, _t(10), _t(10))],
             [(8, 13, 2, 60, _t(3), _t(3)), (9, 14, 1, -60, _t(11), _t(11)), (10, 14, 2, 60, _t(10), _t(10))]]
    report(_arrived(spark, later, 3), 3)
    rows = {r.batch_id: r for r in report.read(spark).collect()}
    assert rows[0].n_late == 0
    # batch 1: newest seen so far is 2 Jan; leg 2 and leg 1 (1 Jan) are a day late
    assert rows[1].n_late == 2 and rows[1].max_lateness_hours == 24.0
    # batch 2: newest seen is 5 Jan; leg 6 (1 Jan) is 96 h late, leg 4 (2 Jan) 72 h
    assert rows[2].n_late == 2 and rows[2].max_lateness_hours == 96.0
    # batch 3: leg 8 (3 Jan) follows leg 7 of the earlier file (10 Jan), 168 h;
    # leg 10 (10 Jan) follows leg 9 of its own file (11 Jan), 24 h
    assert rows[3].n_late == 2 and rows[3].max_lateness_hours == 168.0
    assert rows[3].mean_lateness_hours == 96.0 and rows[3].newest_seen_at == _t(11)


def test_late_leg_report_keeps_no_batch_in_memory(spark, tmp_dir, monkeypatch):
    batch, kept = _arrived(spark, FILES[:1], 0), []
    monkeypatch.setattr(type(batch), "persist", lambda rows, *level: kept.append(rows) or rows)
    LateLegReport(f"{tmp_dir}/report")(batch, 0)
    assert not kept


def test_feed_rows_carry_their_arrival(spark, tmp_dir):
    _stage(spark, f"{tmp_dir}/feed", FILES)
    seen = []
    query = (feed.leg_feed(spark, f"{tmp_dir}/feed", files_per_batch=1).writeStream
             .foreachBatch(lambda df, i: seen.extend((i, r.id, r.arrival_row) for r in df.collect()))
             .option("checkpointLocation", f"{tmp_dir}/ck").trigger(availableNow=True).start())
    query.awaitTermination()
    assert sorted(seen) == sorted((i, r[0], j) for i, f in enumerate(FILES) for j, r in enumerate(f))


def test_stream_into_a_loaded_table_keeps_every_batch(spark, tmp_dir):
    current_legs.create_legs_table(spark.createDataFrame(FILES[0], LEGS_SCHEMA), f"{tmp_dir}/legs", 2)
    _stage(spark, f"{tmp_dir}/feed", FILES[1:2])
    sink = feed.LegFeedSink(f"{tmp_dir}/legs", ids_per_part=2)
    feed.run_feed(feed.leg_feed(spark, f"{tmp_dir}/feed", files_per_batch=1), sink, f"{tmp_dir}/checkpoint")
    _stage(spark, f"{tmp_dir}/feed", FILES[2:])
    # a new checkpoint counts its batches from 0 again, and delivers the first file once more
    feed.run_feed(feed.leg_feed(spark, f"{tmp_dir}/feed", files_per_batch=1), sink, f"{tmp_dir}/checkpoint2")
    assert sorted(current_legs.read_legs(spark, f"{tmp_dir}/legs").collect()) == sorted(ledger.current_movements(_all_rows(spark)).collect())


def test_derived_tables_know_the_legs_loaded_before_the_feed(spark, tmp_dir):
    loaded = spark.createDataFrame([(1, 10, 1, -3600, _t(1), _t(1)), (3, 11, 1, -60, _t(1), _t(1))], LEGS_SCHEMA)
    current_legs.create_legs_table(loaded, f"{tmp_dir}/legs")
    _stage(spark, f"{tmp_dir}/feed", [[(2, 10, 2, 3600, _t(2), _t(2))], [(4, 11, 3, 60, _t(3), _t(3))]])
    tables = [feed.exchange_pairs_table(f"{tmp_dir}/pairs"), feed.account_activity_table(f"{tmp_dir}/accounts")]
    sink = feed.LegFeedSink(f"{tmp_dir}/legs", tables)
    feed.run_feed(feed.leg_feed(spark, f"{tmp_dir}/feed", files_per_batch=1), sink, f"{tmp_dir}/checkpoint")
    assert {(r.id_mov1, r.id_mov2) for r in tables[0].read(spark).collect()} == {(1, 2), (3, 4)}
    assert {(r.account_id, r.n_legs) for r in tables[1].read(spark).collect()} == {(1, 2), (2, 1), (3, 1)}


def test_derived_tables_see_only_changed_legs(spark, tmp_dir):
    class Seen(feed.DerivedTable):
        def update(self, spark, replaced, fresh, all_current, version):
            seen.append((sorted(r.id for r in replaced.collect()), sorted(r.id for r in fresh.collect())))

    seen = []
    sink = feed.LegFeedSink(f"{tmp_dir}/legs", [Seen(f"{tmp_dir}/seen", LEGS_SCHEMA, None)])
    for i, rows in enumerate(FILES[:2]):
        sink(spark.createDataFrame(rows, LEGS_SCHEMA), i)
    # the second file repeats leg 1 and an older version of leg 2
    assert seen[0] == ([], [1, 2, 3]) and seen[-1] == ([], [4, 5])


def test_exchanges_follow_from_the_legs_of_their_range(spark, tmp_dir, monkeypatch):
    """A batch pairs legs without reading the exchanges stored before."""
    pairs, reads = feed.exchange_pairs_table(f"{tmp_dir}/pairs", 1), []
    read = pairs.table.read
    monkeypatch.setattr(pairs.table, "read", lambda *args: reads.append(args) or read(*args))
    sink = feed.LegFeedSink(f"{tmp_dir}/legs", [pairs])
    for i, rows in enumerate(FILES):
        sink(spark.createDataFrame(rows, LEGS_SCHEMA), i)
    assert not reads
    expected = ledger.leg_pairs(ledger.current_movements(_all_rows(spark))).select(*feed.PAIR_STREAM_COLUMNS)
    assert sorted(pairs.read(spark).collect()) == sorted(expected.collect())
