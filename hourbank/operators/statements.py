"""Monthly account statements, from the ledger alone."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hourbank.functions.calendar import month_start


def account_statements(legs: DataFrame, accounts: DataFrame) -> DataFrame:
    """Per account and month with legs: opening balance, seconds received and given, and closing balance.

    An account's first opening is 0 and every later one is the closing before it.
    ``organization_id`` is null for an unknown account.  The running sums go over
    monthly totals, so an account has one row per month however busy it is.
    """
    amount = F.col("amount")
    months = (legs.groupBy("account_id", month_start(F.col("created_at")).alias("month"))
              .agg(F.count(F.lit(1)).alias("n_legs"), F.sum(F.greatest(amount, F.lit(0))).alias("received"),
                   F.sum(F.greatest(-amount, F.lit(0))).alias("given")))
    so_far = Window.partitionBy("account_id").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    closing = F.sum(F.col("received") - F.col("given")).over(so_far)
    banks = accounts.select(F.col("id").alias("account_id"), "organization_id")
    return (months.withColumn("closing", closing).withColumn("opening", F.col("closing") - F.col("received") + F.col("given"))
            .join(banks, "account_id", "left")
            .select("account_id", "month", "organization_id", "n_legs", "opening", "received", "given", "closing"))
