"""The command line and the JDBC read options."""

import os

import pytest
from pyspark.sql import functions as F

from hourbank.cli import main, parser
from hourbank.operators.kpi import KpiSeries
from hourbank.plans import jobs
from hourbank.sources.jdbc import range_read_options
from tests.duckdb_compare import compare


def test_profile_command_writes_profile_and_appends_kpis_once(spark, data_root, tmp_dir):
    base = os.path.join(data_root, "sf0.001")
    series_root = f"{tmp_dir}/series"
    argv = ["--master", "local[8]", "profile", "--data", base, "--out", f"{tmp_dir}/out",
            "--end", "2020-07-01", "--kpi-series", series_root]
    main(argv)
    main(argv)  # a rerun of the same date replaces the date's rows

    written = spark.read.parquet(f"{tmp_dir}/out/organizations_profiles")
    expected = jobs.bank_profiling_run_job(spark, base)
    assert compare(written, expected.columns, [tuple(r) for r in expected.collect()]) == []

    series = KpiSeries(spark, series_root).read()
    assert series.count() == series.select("bank_id", "kpi_name", "timestamp").distinct().count()
    assert series.count() == jobs.kpi_long_job(spark, base).count()
    assert series.where(F.col("kpi_name") == "bank_id").count() == written.count()


def test_parser_rejects_unknown_command():
    with pytest.raises(SystemExit):
        parser().parse_args(["no-such-job"])


def test_range_read_options_split_the_id_range():
    opts = range_read_options("movements", "id", 1, 1_000_000, 64)
    assert opts == {"dbtable": "movements", "partitionColumn": "id", "lowerBound": "1",
                    "upperBound": "1000000", "numPartitions": "64"}


def test_range_read_options_small_range_caps_partitions():
    # a table with ids 5..7 cannot use more than two strides
    assert range_read_options("users", "id", 5, 7, 64)["numPartitions"] == "2"
    # one id: the upper bound is moved so that the range is not empty
    one = range_read_options("users", "id", 9, 9, 8)
    assert (one["lowerBound"], one["upperBound"], one["numPartitions"]) == ("9", "10", "1")
    with pytest.raises(ValueError):
        range_read_options("users", "id", 1, 2, 0)
