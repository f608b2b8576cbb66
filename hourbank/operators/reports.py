"""Reports over exchanges and posts: totals with all subtotals, posts in use, posts before exchanges, rolling activity."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hourbank.functions.calendar import days_truncated, month_start
from hourbank.operators.ledger import attribute_to_banks, exchange_cube, pair_banks

DIMENSIONS = {"bank_id": "all_banks", "category_id": "all_categories", "month": "all_months"}


def exchange_totals(interchanges: DataFrame, accounts: DataFrame) -> DataFrame:
    """Exchanges and hours by bank, category and month, with every subtotal and the grand total.

    A column that a row sums over is null and its flag ``all_...`` is true, which tells
    a subtotal from the exchanges without a category.  Exchanges are added up per
    account pair, category and month first, so the subtotals start from few rows.
    """
    cube = exchange_cube(interchanges.withColumn("month", month_start(F.col("created_at"))), accounts, ["category_id", "month"])
    finest = cube.groupBy(*DIMENSIONS).agg(F.sum("n").alias("n"), F.sum("amount").alias("amount"))
    flags = [(F.grouping(c) == 1).alias(flag) for c, flag in DIMENSIONS.items()]
    return (finest.cube(*DIMENSIONS).agg(*flags, F.sum("n").alias("n_transf"), (-F.sum("amount") / 3600).alias("hours"))
            .select(*DIMENSIONS, *DIMENSIONS.values(), "n_transf", "hours"))


def posts_in_use(pairs: DataFrame, transfers: DataFrame, posts: DataFrame) -> DataFrame:
    """Per bank and day, the number of its posts in use; days without any are left out.

    A post is in use from the day it was created to the day of the last exchange that
    answers it.  Instead of joining posts with days, the first day of each adds one
    and the day after its last takes one off, and a running sum over these events
    gives the number on every day between them.
    """
    answered = transfers.where("post_id is not null").select(F.col("id").alias("transfer_id"), "post_id")
    last = pairs.join(answered, "transfer_id").groupBy(F.col("post_id").alias("id")).agg(F.to_date(F.max("created_at")).alias("last"))
    used = posts.select("id", F.col("organization_id").alias("bank_id"), F.to_date("created_at").alias("first")).join(last, "id").where("first <= last")
    events = used.select("bank_id", F.inline(F.array(F.struct(F.col("first").alias("day"), F.lit(1).alias("change")),
                                                    F.struct(F.date_add("last", 1).alias("day"), F.lit(-1).alias("change")))))
    days = Window.partitionBy("bank_id").orderBy("day")  # one row per day at most
    return (events.groupBy("bank_id", "day").agg(F.sum("change").alias("change"))
            .select("bank_id", F.col("day").alias("_from"), F.sum("change").over(days).alias("n_posts"), F.lead("day").over(days).alias("_next")).where("n_posts > 0")
            .select("bank_id", F.explode(F.sequence("_from", F.date_sub("_next", 1))).alias("day"), "n_posts"))


def newest_before(rows: DataFrame, values: DataFrame, block: str = "month") -> DataFrame:
    """Add ``newest`` to ``rows`` (key, at, ...): the value of the same key with the greatest time strictly before ``at``.

    ``values`` has (key, at, id); ``newest`` is a struct of ``at`` and ``id``, null if there
    is none, and ties go to the greatest id.  Both sides are laid in one order, and the
    last value seen is carried forward.  A key's time line is cut into blocks, which get
    the newest value of all earlier blocks, so a busy key is shared out.
    """
    value, part = F.struct("at", "id"), F.date_trunc(block, F.col("at")).alias("_block")
    held = F.struct(*[F.col(c) for c in rows.columns])
    known = rows.where("key is not null").select("key", "at", part, F.lit(0).alias("_side"), held.alias("_row"), F.lit(None).alias("_value"))
    line = known.union(values.select("key", "at", part, F.lit(1), F.lit(None), value))
    earlier = Window.partitionBy("key").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    carried = line.groupBy("key", "_block").agg(F.max("_value").alias("_own")).select("key", "_block", F.max("_own").over(earlier).alias("_carried"))
    # at equal times a row comes before the values, which are not before it
    so_far = Window.partitionBy("key", "_block").orderBy("at", "_side").rowsBetween(Window.unboundedPreceding, 0)
    found = line.withColumn("_value", F.max("_value").over(so_far)).where("_side = 0").join(carried, ["key", "_block"])
    found = found.select("_row.*", F.coalesce("_value", "_carried").alias("newest"))
    return found.union(rows.where("key is null").select("*", F.lit(None).alias("newest")))


def last_post_before_exchange(pairs: DataFrame, posts: DataFrame, accounts: DataFrame) -> DataFrame:
    """For every exchange of a bank, the newest post that its giver had published before, and its age in whole days.

    Both are null if there is none, or if the giver is not a member.
    """
    ends = ["account_id_emis", "account_id_dest"]
    givers = accounts.where(F.col("accountable_type") == "Member").select(F.col("id").alias("account_id_emis"), F.col("accountable_id").alias("key"))
    known = pair_banks(pairs.select(*ends).distinct(), accounts).join(givers, "account_id_emis", "left")
    rows = pairs.join(known, ends).select("key", F.col("created_at").alias("at"), "id_mov1", "id_mov2", "bank_id")
    found = newest_before(rows, posts.select(F.col("member_id").alias("key"), F.col("created_at").alias("at"), "id"))
    return found.select("id_mov1", "id_mov2", "bank_id", F.col("at").alias("created_at"), F.col("newest.id").alias("last_post_id"),
                        days_truncated(F.col("newest.at"), F.col("at")).alias("days_since_post"))


def monthly_summaries(pairs: DataFrame, accounts: DataFrame, precision: int = 14) -> DataFrame:
    """One small row per bank and month, to be stored: exchanges, and a sketch of the accounts that took part.

    Sketches of any months can be merged later, and an account counts once however
    many of them it is in.  ``precision`` 14 keeps the error below one percent in two
    of three cases, with 16 KB at most for a sketch.
    """
    sides = attribute_to_banks(pairs, accounts).select("bank_id", month_start(F.col("created_at")).alias("month"),
                                                       F.posexplode(F.array("account_id_emis", "account_id_dest")).alias("_side", "account_id"))
    return sides.groupBy("bank_id", "month").agg(F.count_if(F.col("_side") == 0).alias("n_transf"), F.hll_sketch_agg("account_id", precision).alias("accounts"))


def _merged() -> list[Column]:
    return [F.sum("n_transf").alias("n_transf"), F.hll_sketch_estimate(F.hll_union_agg("accounts")).alias("n_accounts_approx")]


def active_between(summaries: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """Per bank, exchanges and distinct accounts from the month of ``first`` to that of ``last``, from stored summaries."""
    return summaries.where(F.col("month").between(first.replace(day=1), last)).groupBy("bank_id").agg(*_merged())


def rolling_active(summaries: DataFrame, months: int = 12) -> DataFrame:
    """Per bank and month, exchanges and distinct accounts of that month and the ``months`` - 1 before it.

    Months run from the bank's first with exchanges to its last, quiet ones included.
    """
    last = summaries.groupBy("bank_id").agg(F.max("month").alias("_last"))
    reach = F.sequence("month", F.least(F.add_months("month", months - 1), F.col("_last")), F.expr("interval 1 month"))
    covered = summaries.join(F.broadcast(last), "bank_id").select("bank_id", F.explode(reach).alias("month"), "n_transf", "accounts")  # one row per bank
    spans = summaries.groupBy("bank_id").agg(F.explode(F.sequence(F.min("month"), F.max("month"), F.expr("interval 1 month"))).alias("month"))
    return (spans.join(covered.groupBy("bank_id", "month").agg(*_merged()), ["bank_id", "month"], "left")
            .select("bank_id", "month", F.coalesce("n_transf", F.lit(0)).alias("n_transf"), F.coalesce("n_accounts_approx", F.lit(0)).alias("n_accounts_approx")))
