import pytest
from pyspark.sql import functions as F

from hourbank.functions import days_truncated, half_up_mean, half_up_share, whole_years
from tests.conftest import d, ts


def test_half_up_share_rounds_ties_up(spark):
    df = spark.createDataFrame([(1, 8), (49, 400), (1, 3), (0, 5), (2, 3), (1, 0)], "n long, d long")
    out = df.select(half_up_share(F.col("n"), F.col("d"), 1).alias("p1"),
                    half_up_share(F.col("n"), F.col("d"), 2).alias("p2")).collect()
    # 1/8 = 12.5 %, 49/400 = 12.25 %, 1/3 = 33.33.. %, 2/3 = 66.66.. %
    assert [r.p1 for r in out] == [12.5, 12.3, 33.3, 0.0, 66.7, None]
    assert [r.p2 for r in out] == [12.5, 12.25, 33.33, 0.0, 66.67, None]


def test_half_up_mean_rounds_away_from_zero(spark):
    df = spark.createDataFrame([(5, 2), (-5, 2), (7, 3), (-7, 3), (1, 0)], "s long, c long")
    out = [r.m for r in df.select(half_up_mean(F.col("s"), F.col("c"), 0).alias("m")).collect()]
    assert out == [3.0, -3.0, 2.0, -2.0, None]
    one = [r.m for r in df.select(half_up_mean(F.col("s"), F.col("c"), 1).alias("m")).collect()]
    assert one == [2.5, -2.5, 2.3, -2.3, None]


@pytest.mark.parametrize("start,end,years", [
    ("2020-02-29", "2021-02-28", 0), ("2020-02-29", "2021-03-01", 1), ("1950-07-02", "2020-07-01", 69),
    ("1950-07-01", "2020-07-01", 70), ("2021-06-15", "2020-01-01", -1), ("2021-01-01", "2020-01-02", 0),
    ("2020-01-01", "2020-01-01", 0)])
def test_whole_years(spark, start, end, years):
    df = spark.createDataFrame([(d(start), d(end))], "a date, b date")
    assert df.select(whole_years(F.col("a"), F.col("b")).alias("y")).first().y == years


def test_days_truncated_toward_zero(spark):
    df = spark.createDataFrame([(ts("2020-01-02 00:00:00"), ts("2020-01-01 13:00:00")),
                                (ts("2020-01-02 00:00:00"), ts("2020-01-04 23:00:00")),
                                (ts("2020-01-02 00:00:00"), ts("2019-12-31 11:00:00"))],
                               "a timestamp_ntz, b timestamp_ntz")
    assert [r.x for r in df.select(days_truncated(F.col("a"), F.col("b")).alias("x")).collect()] == [0, 2, -1]
