"""Recomputing the KPI series for a range of month ends, resumable after a stop.

For every month end from ``first`` to ``last`` the indicator job runs at that
calculation date and its KPI rows replace the series' rows at that run
timestamp.  Each finished month is recorded in a progress table; a restarted
backfill skips the recorded months.  Because a month's append replaces rather
than adds, a month that finished but was not yet recorded is simply computed
again, with the same result.
"""

from __future__ import annotations

import calendar
import datetime as dt

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourbank.operators.kpi import KpiSeries, kpi_long
from hourbank.params import DEFAULT_START, RunWindow, as_date
from hourbank.plans.materialize import materialize
from hourbank.plans.profiling import bank_profiling_run
from hourbank.session import small_broadcasts
from hourbank.sources.tables import Ledger


def month_ends(first: dt.date, last: dt.date) -> list[dt.date]:
    """Month ends from the month of ``first`` to the month of ``last``, in order."""
    out, year, month = [], first.year, first.month
    while (year, month) <= (last.year, last.month):
        out.append(dt.date(year, month, calendar.monthrange(year, month)[1]))
        year, month = (year + 1, 1) if month == 12 else (year, month + 1)
    return [d for d in out if first <= d <= last]


def finished_months(spark: SparkSession, progress_path: str) -> set[dt.date]:
    try:
        rows = spark.read.parquet(progress_path).select("month_end").distinct().collect()
    except AnalysisException:
        return set()
    return {r["month_end"] for r in rows}


def record_month(spark: SparkSession, progress_path: str, month_end: dt.date) -> None:
    row = spark.createDataFrame([(month_end,)], "month_end date")
    row.coalesce(1).write.mode("append").parquet(progress_path)


def monthly_backfill(data: Ledger, series: KpiSeries, progress_path: str, first: dt.date | str,
                     last: dt.date | str, start: dt.date = DEFAULT_START,
                     work_dir: str | None = None) -> DataFrame:
    """Run the indicator job at every month end in range and store its KPI rows.

    Returns the series afterwards.  ``progress_path`` records finished months.
    """
    spark = data.spark
    done = finished_months(spark, progress_path)
    if work_dir and not data.legs_written:
        data = Ledger(spark, data.base_dir, legs=materialize(data.legs, work_dir, "legs"))
    for month_end in month_ends(as_date(first), as_date(last)):
        if month_end in done:
            continue
        window = RunWindow(start=start, end=month_end)
        run_dir = f"{work_dir}/{month_end.isoformat()}" if work_dir else None
        with small_broadcasts(spark):
            rows = kpi_long(bank_profiling_run(data, window, run_dir))
            series.append_run(rows, window.run_timestamp)
        record_month(spark, progress_path, month_end)
    return series.read()


def progress_table(spark: SparkSession, progress_path: str) -> DataFrame:
    """Recorded month ends, for inspection."""
    try:
        return spark.read.parquet(progress_path).orderBy(F.col("month_end"))
    except AnalysisException:
        return spark.createDataFrame([], "month_end date")
