import datetime as dt
import os
from types import SimpleNamespace

from pyspark.sql import functions as F

from hourbank.operators import kpi
from hourbank.plans import backfill
from hourbank.sources.schemas import KPI_SCHEMA
from hourbank.sources.sinks import commit_version, latest_version, read_version
from hourbank.sources.tables import Ledger
from tests.conftest import ts

T1, T2 = ts("2019-10-31 23:59:59"), ts("2019-11-30 23:59:59")


def _series(spark):
    rows = [("n_members", 10.0, 1, T1, "float"), ("n_members", 10.0, 1, T1, "float"),
            ("n_members", 12.0, 1, T2, "float"), ("n_members", 11.0, 1, T2, "float"),
            ("density", 0.5, 1, T1, "float"), ("density", 0.25, 1, T2, "float"),
            ("Density", 9.0, 1, T2, "float"), ("n_members", 3.0, 2, T2, "float")]
    return spark.createDataFrame(rows, KPI_SCHEMA)


def test_kpi_long_one_row_per_non_null_cell(spark):
    wide = spark.createDataFrame(
        [(1, "a", 3, None, 0.5, T1), (2, "b", None, None, 1.5, T1)],
        "bank_id long, bank_name string, n_members long, avg_age double, density double, timestamp timestamp_ntz")
    rows = kpi.kpi_long(wide).collect()
    assert kpi.kpi_long(wide).columns == kpi.KPI_COLUMNS
    assert sorted((r.bank_id, r.kpi_name, r.kpi_value) for r in rows) == [
        (1, "bank_id", 1.0), (1, "density", 0.5), (1, "n_members", 3.0), (2, "bank_id", 2.0), (2, "density", 1.5)]
    assert {r.kpi_value_type for r in rows} == {"float"}


def test_append_replaces_the_run_and_is_idempotent(spark, tmp_dir):
    series = kpi.KpiSeries(spark, f"{tmp_dir}/series")
    series.initialise(_series(spark))
    new = spark.createDataFrame([("n_members", 13.0, 1, T2, "float")], KPI_SCHEMA)
    series.append_run(new, T2)
    once = sorted(series.read().collect())
    series.append_run(new, T2)
    assert sorted(series.read().collect()) == once
    at_t1 = [r for r in once if r.timestamp == T1]
    assert len(at_t1) == 3
    assert [r for r in once if r.timestamp == T2] == [("n_members", 13.0, 1, T2, "float")]


def test_dedup_latest_and_delta(spark):
    dedup = {(r.bank_id, r.kpi_name, r.timestamp): r.kpi_value for r in kpi.kpi_history_dedup(_series(spark)).collect()}
    assert dedup[(1, "n_members", T1)] == 10.0 and dedup[(1, "n_members", T2)] == 12.0
    assert len(dedup) == 6
    latest = {(r.bank_id, r.kpi_name): (r.timestamp, r.kpi_value) for r in kpi.kpi_latest(_series(spark)).collect()}
    assert latest[(1, "n_members")] == (T2, 12.0) and latest[(1, "Density")] == (T2, 9.0)
    delta = {(r.bank_id, r.kpi_name): (r.prev_value, r.delta) for r in kpi.kpi_run_delta(_series(spark)).collect()}
    assert delta == {(1, "n_members"): (10.0, 2.0), (1, "density"): (0.5, -0.25)}


def test_uncommitted_version_is_invisible(spark, tmp_dir):
    root = f"{tmp_dir}/table"
    one = spark.createDataFrame([(1,)], "x int")
    assert commit_version(one, root) == 1
    # rows written without their commit row, as by a stopped writer
    spark.createDataFrame([(2,)], "x int").write.parquet(f"{root}/versions/version=2")
    assert latest_version(spark, root) == 1
    assert [r.x for r in read_version(spark, root).collect()] == [1]
    assert commit_version(spark.createDataFrame([(3,)], "x int"), root) == 2
    assert [r.x for r in read_version(spark, root).collect()] == [3]


def test_month_ends():
    assert backfill.month_ends(dt.date(2019, 11, 30), dt.date(2020, 2, 29)) == [
        dt.date(2019, 11, 30), dt.date(2019, 12, 31), dt.date(2020, 1, 31), dt.date(2020, 2, 29)]


def test_backfill_resumes_without_repeating(spark, data_root, tmp_dir):
    base = os.path.join(data_root, "sf0.001")
    data = Ledger(spark, base)
    first, last = dt.date(2019, 11, 30), dt.date(2019, 12, 31)

    resumed = kpi.KpiSeries(spark, f"{tmp_dir}/a/series")
    resumed.initialise(data.kpi_history)
    # a run that stopped after its first month
    backfill.monthly_backfill(data, resumed, f"{tmp_dir}/a/progress", first, first, work_dir=f"{tmp_dir}/a/w")
    versions_before = latest_version(spark, f"{tmp_dir}/a/series")
    out = backfill.monthly_backfill(data, resumed, f"{tmp_dir}/a/progress", first, last, work_dir=f"{tmp_dir}/a/w")
    # only the missing month was computed on restart
    assert latest_version(spark, f"{tmp_dir}/a/series") == versions_before + 1

    fresh = kpi.KpiSeries(spark, f"{tmp_dir}/b/series")
    fresh.initialise(data.kpi_history)
    full = backfill.monthly_backfill(data, fresh, f"{tmp_dir}/b/progress", first, last, work_dir=f"{tmp_dir}/b/w")
    assert sorted(out.collect()) == sorted(full.collect())
    runs = {ts("2019-11-30 23:59:59"), ts("2019-12-31 23:59:59")}
    per_key = (out.where(F.col("timestamp").isin(list(runs))).groupBy("bank_id", "kpi_name", "timestamp").count()
               .where("count > 1").count())
    assert per_key == 0
    untouched = data.kpi_history.where(~F.col("timestamp").isin(list(runs)))
    assert sorted(out.where(~F.col("timestamp").isin(list(runs))).collect()) == sorted(untouched.collect())


def test_backfill_broadcasts_only_small_tables(spark, tmp_dir, monkeypatch):
    """What passes through the driver doesn't grow with the accounts, however many months there are."""
    key, limits = "spark.sql.autoBroadcastJoinThreshold", []
    before = spark.conf.get(key)

    def profile(data, window, run_dir):
        limits.append(spark.conf.get(key))
        return spark.createDataFrame([(1, "Bank", window.run_timestamp, 2.0)], "bank_id long, bank_name string, timestamp timestamp_ntz, n_members double")

    monkeypatch.setattr(backfill, "bank_profiling_run", profile)
    series = kpi.KpiSeries(spark, f"{tmp_dir}/series")
    out = backfill.monthly_backfill(SimpleNamespace(spark=spark, legs_written=True), series, f"{tmp_dir}/progress", "2019-10-31", "2019-11-30")
    assert out.count() == 4 and limits == ["1m", "1m"] and spark.conf.get(key) == before
