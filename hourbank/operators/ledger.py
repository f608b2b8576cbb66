"""Ledger legs, exchanges and their attribution to banks.

An exchange (a *transfer*) is booked as two ledger legs in ``movements``: a
negative leg on the giver's account and a positive leg on the receiver's.  The
raw extract holds exact copies and later corrections of legs, so every job first
reduces it to the current version of each leg (:func:`current_movements`).

Scale notes.  The busiest account (the bank account of the largest bank) can
carry a large share of all legs, so nothing here shuffles raw legs on
``account_id``.  Pairs are attributed to banks through their *distinct*
(giver, receiver) account pairs, which collapses a hot account to one row per
partner before it meets ``accounts``; the pairs are then joined back on the
composite key, which spreads a hot account over its partners.  Aggregate-only
consumers go one step further and aggregate pairs before attribution
(:func:`exchange_cube`).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hourbank.functions.calendar import month_start
from hourbank.params import midnight

PAIR_COLUMNS = ["id_mov1", "id_mov2", "transfer_id", "account_id_emis", "account_id_dest",
                "amount", "created_at", "updated_at", "post_id", "category_id"]

# Post categories that get a share column.
SHARE_CATEGORIES = [1, 2, 3, 4, 5, 6, 7, 8, 9]


def current_movements(movements: DataFrame) -> DataFrame:
    """Current version of every ledger leg: per id, the row with the greatest updated_at.

    Exact copies collapse to one row; a correction wins over the version it
    supersedes whatever the order of arrival.  Nothing else is filtered.  The
    row_number filter is planned as a partial per-id limit before the shuffle and
    a final one after it, so copies are dropped map-side.
    """
    newest_first = Window.partitionBy("id").orderBy(F.col("updated_at").desc())
    return (movements
            .withColumn("_version_rank", F.row_number().over(newest_first))
            .where(F.col("_version_rank") == 1)
            .drop("_version_rank"))


def _in_window(ts: Column, start: dt.date | None, end: dt.date | None) -> Column:
    cond = F.lit(True)
    if start is not None:
        cond = cond & (ts >= F.lit(midnight(start)).cast("timestamp_ntz"))
    if end is not None:
        cond = cond & (ts <= F.lit(midnight(end)).cast("timestamp_ntz"))
    return cond


def leg_pairs(legs: DataFrame, start: dt.date | None = None, end: dt.date | None = None,
              min_abs: int = 0, drop_self: bool = False) -> DataFrame:
    """Pair every giving leg with every receiving leg of the same transfer.

    Legs qualify when ``|amount| >= min_abs`` and ``start <= created_at <= end``
    (dates at midnight; ``None`` leaves a side open).  A transfer with two
    receiving legs gives two pairs, one with a missing leg gives none.  The
    self-join shuffles both sides on ``transfer_id`` only.
    """
    q = legs.where(_in_window(F.col("created_at"), start, end))
    if min_abs:
        q = q.where(F.abs("amount") >= min_abs)
    giving = q.where(F.col("amount") < 0).select(
        F.col("id").alias("id_mov1"), "transfer_id", F.col("account_id").alias("account_id_emis"),
        "amount", "created_at", "updated_at")
    receiving = q.where(F.col("amount") > 0).select(
        F.col("id").alias("id_mov2"), "transfer_id", F.col("account_id").alias("account_id_dest"))
    pairs = giving.join(receiving, "transfer_id")
    if drop_self:
        pairs = pairs.where(F.col("account_id_emis") != F.col("account_id_dest"))
    return pairs.select("id_mov1", "id_mov2", "transfer_id", "account_id_emis", "account_id_dest",
                        "amount", "created_at", "updated_at")


def with_post_category(pairs: DataFrame, transfers: DataFrame, posts: DataFrame) -> DataFrame:
    """Add the transfer's ``post_id`` and that post's ``category_id`` (left joins).

    The transfer join reuses the pairs' partitioning on ``transfer_id``.  About a
    quarter of transfers answer no post: their join key is the negated transfer id,
    so they spread over all shuffle partitions and the pairs are read only once.
    """
    pairs = pairs.join(transfers.select(F.col("id").alias("transfer_id"), "post_id"),
                       "transfer_id", "left")
    categories = posts.where("id >= 0").select(F.col("id").alias("_key"), "category_id")
    return (pairs.withColumn("_key", F.coalesce("post_id", -F.col("transfer_id")))
            .join(categories, "_key", "left").select(*PAIR_COLUMNS))


def interchange_activity(legs: DataFrame, transfers: DataFrame, posts: DataFrame,
                         start: dt.date, end: dt.date, min_abs: int = 60) -> DataFrame:
    """Exchanges of the window: giving and receiving legs of each transfer, paired.

    Both legs need ``|amount| >= min_abs`` seconds and ``start <= created_at <= end``;
    self-transfers are dropped.  ``amount``, ``created_at`` and ``updated_at`` are
    the giving leg's; ``post_id`` and ``category_id`` come from the transfer's post.
    """
    pairs = leg_pairs(legs, start, end, min_abs=min_abs, drop_self=True)
    return with_post_category(pairs, transfers, posts)


def pair_banks(pair_keys: DataFrame, accounts: DataFrame, require_known: bool = True) -> DataFrame:
    """Bank of each (giver, receiver) account pair.

    ``bank_id`` is the giver account's organization, or the receiver's when the
    giver's is null.  With ``require_known`` a pair whose giver or receiver
    account is absent from ``accounts`` is dropped; otherwise an absent account
    simply has no bank.  Pairs without a bank are dropped.  ``pair_keys`` must be
    distinct on the two account columns.
    """
    how = "inner" if require_known else "left"
    giver = accounts.select(F.col("id").alias("account_id_emis"),
                            F.col("organization_id").alias("_org_emis"))
    receiver = accounts.select(F.col("id").alias("account_id_dest"),
                               F.col("organization_id").alias("_org_dest"))
    return (pair_keys.join(giver, "account_id_emis", how).join(receiver, "account_id_dest", how)
            .select("account_id_emis", "account_id_dest",
                    F.coalesce("_org_emis", "_org_dest").alias("bank_id"))
            .where(F.col("bank_id").isNotNull()))


def attribute_to_banks(rows: DataFrame, accounts: DataFrame, require_known: bool = True) -> DataFrame:
    """Add ``bank_id`` to rows keyed by (account_id_emis, account_id_dest); see :func:`pair_banks`."""
    keys = rows.select("account_id_emis", "account_id_dest").distinct()
    return rows.join(pair_banks(keys, accounts, require_known), ["account_id_emis", "account_id_dest"])


def transfers_with_bank(interchanges: DataFrame, accounts: DataFrame) -> DataFrame:
    """Exchanges attributed to a bank through the accounts of their two sides.

    Rows whose giving or receiving account is not in ``accounts`` are dropped;
    ``bank_id`` is the giver account's organization, else the receiver's; rows
    still without a bank are dropped.  The account type does not matter.
    """
    out = attribute_to_banks(interchanges, accounts, require_known=True)
    return out.select(*PAIR_COLUMNS, "bank_id")


def exchange_cube(interchanges: DataFrame, accounts: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Exchanges aggregated per (giver, receiver, ``by``...) and attributed to banks.

    Gives ``n`` (exchanges) and ``amount`` (sum of the giving legs, negative
    seconds) per group, with ``bank_id``.  It equals aggregating
    :func:`transfers_with_bank`, because a pair's bank depends only on its two
    accounts, but the aggregation runs map-side before the account join.
    """
    by = list(by or [])
    cube = (interchanges.groupBy("account_id_emis", "account_id_dest", *by)
            .agg(F.count(F.lit(1)).alias("n"), F.sum("amount").alias("amount")))
    if not by:
        # already one row per account pair: attach the banks directly
        return _with_pair_bank(cube, accounts)
    keys = cube.select("account_id_emis", "account_id_dest").distinct()
    return cube.join(pair_banks(keys, accounts, True), ["account_id_emis", "account_id_dest"])


def _with_pair_bank(rows: DataFrame, accounts: DataFrame) -> DataFrame:
    """Rows unique per account pair, with the pair's bank (unknown accounts dropped)."""
    giver = accounts.select(F.col("id").alias("account_id_emis"), F.col("organization_id").alias("_org_emis"))
    receiver = accounts.select(F.col("id").alias("account_id_dest"), F.col("organization_id").alias("_org_dest"))
    out = rows.join(giver, "account_id_emis").join(receiver, "account_id_dest")
    return (out.withColumn("bank_id", F.coalesce("_org_emis", "_org_dest"))
            .where(F.col("bank_id").isNotNull()).drop("_org_emis", "_org_dest"))


def bank_transfer_totals(cube: DataFrame) -> DataFrame:
    """Per bank: number of exchanges (pairs) and total exchanged seconds (negative)."""
    return (cube.groupBy("bank_id")
            .agg(F.sum("n").alias("n_transf_tot"), F.sum("amount").alias("amount_tot")))


def _category_share(cube: DataFrame, measure: str, prefix: str) -> DataFrame:
    classed = cube.withColumn("_class", F.coalesce(F.concat(F.lit("cat"), F.col("category_id")), F.lit("nocat")))
    per_class = classed.groupBy("bank_id", "_class").agg(F.sum(measure).alias("_v"))
    totals = per_class.groupBy("bank_id").agg(F.sum("_v").alias("_total"))
    labels = ["nocat", *(f"cat{c}" for c in SHARE_CATEGORIES)]
    wide = (per_class.where(F.col("_class").isin(labels))
            .groupBy("bank_id").pivot("_class", labels).agg(F.first("_v")))
    # One value (a scalar subquery): which listed classes occur in any bank.  A
    # class absent from a bank is 0 when another bank has it and null when no bank does.
    seen = per_class.agg(F.struct(*[F.max(F.when(F.col("_class") == c, True)).alias(f"_seen_{i}")
                                    for i, c in enumerate(labels)])).scalar()
    # attached once, so the subquery runs once
    out = totals.join(wide, "bank_id", "left").withColumn("_seen", seen)
    seen = F.col("_seen")
    cols = [F.col("bank_id")]
    for i, c in enumerate(labels):
        share = F.bround(F.try_divide(F.coalesce(F.col(c), F.lit(0)).cast("double"),
                                      F.col("_total").cast("double")) * 100.0, 2)
        cols.append(F.when(seen.getField(f"_seen_{i}"), share).alias(f"{prefix}{c}"))
    return out.select(*cols)


def category_share_count(cube: DataFrame) -> DataFrame:
    """Per bank, percent of exchanges per post category (half-even, 2 dp).

    Columns ``pc_transf_nocat`` and ``pc_transf_cat1..9``; other categories count
    only in the denominator.  ``cube`` is :func:`exchange_cube` by ``category_id``.
    """
    return _category_share(cube, "n", "pc_transf_")


def category_share_amount(cube: DataFrame) -> DataFrame:
    """Per bank, percent of exchanged time per post category (half-even, 2 dp)."""
    return _category_share(cube, "amount", "pc_amount_")


def bank_totals_with_shares(cube: DataFrame) -> DataFrame:
    """Totals per bank with both share tables, as one row per bank."""
    return (bank_transfer_totals(cube)
            .join(category_share_count(cube), "bank_id", "left")
            .join(category_share_amount(cube), "bank_id", "left"))


def monthly_hours_per_bank(cube_by_month: DataFrame) -> DataFrame:
    """Per bank and calendar month: exchanges and exchanged hours (positive).

    ``cube_by_month`` is :func:`exchange_cube` by ``month``.
    """
    return (cube_by_month.groupBy("bank_id", "month")
            .agg(F.sum("n").alias("n_transf"),
                 (-F.sum("amount") / 3600.0).alias("hours")))


def monthly_active_accounts_approx(rows: DataFrame, relative_sd: float = 0.01) -> DataFrame:
    """Per bank and month: exchanges (exact) and distinct accounts taking part (HyperLogLog).

    ``rows`` are :func:`transfers_with_bank` rows.  Each row contributes its two
    accounts; the sketch is merged map-side, so a hot account costs nothing.
    """
    both = F.posexplode(F.array("account_id_emis", "account_id_dest")).alias("_side", "account_id")
    sides = (rows.select("bank_id", month_start(F.col("created_at")).alias("month"), both)
             .withColumn("_giver", 1 - F.col("_side")))
    return (sides.groupBy("bank_id", "month")
            .agg(F.sum("_giver").cast("long").alias("n_transf"),
                 F.approx_count_distinct("account_id", relative_sd).cast("long")
                 .alias("n_accounts_approx")))


def bank_activity_ranking(totals: DataFrame, organizations: DataFrame) -> DataFrame:
    """Banks ranked by exchanged hours, with each bank's share of all exchanged time.

    ``totals`` has one row per bank (banks are a small, fixed dimension), so the
    global ranking window and the one-row grand total are cheap.
    """
    grand = totals.agg(F.sum("amount_tot")).scalar()
    names = organizations.select(F.col("id").alias("bank_id"), F.col("name").alias("bank_name"))
    ranked = (totals.join(names, "bank_id", "left")
              .withColumn("hours", -F.col("amount_tot") / 3600.0)
              .withColumn("share", F.try_divide(F.col("amount_tot").cast("double"),
                                                grand.cast("double")) * 100.0))
    order = Window.orderBy(F.col("hours").desc(), F.col("bank_id").asc())
    return ranked.select(F.row_number().over(order).alias("rank"), "bank_id", "bank_name",
                         "n_transf_tot", "hours", "share")
