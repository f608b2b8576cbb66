"""How widely, how recently and how regularly the members of each bank exchange.

Legs and pairs are reduced to one row per account, pair or month before they meet
the account and member tables, so a busy account costs no more than a quiet one.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hourbank.functions.calendar import days_truncated, month_start
from hourbank.operators.ledger import leg_pairs, pair_banks
from hourbank.operators.members import active_member_counts, active_members
from hourbank.operators.stats import medians_of_counts
from hourbank.params import midnight
from hourbank.plans.materialize import materialize
from hourbank.session import new_work_dir

# Quarters held by one whole number of an activity bitmap.
BITS = 62


def _member_accounts(accounts: DataFrame) -> DataFrame:
    return accounts.where(F.col("accountable_type") == "Member")


def exchange_partners_per_member(legs: DataFrame, accounts: DataFrame, members: DataFrame,
                                 start: dt.date, end: dt.date, min_abs: int = 60) -> DataFrame:
    """Per bank, the mean and median number of partners of the members that exchanged in the window.

    A partner is the holder, a member or a bank, of the account on the other side,
    whichever side gave.  Holders count once however often and through however many
    accounts they exchange; a member's own other account is no partner.
    """
    keys = leg_pairs(legs, start, end, min_abs=min_abs, drop_self=True).select("account_id_emis", "account_id_dest").distinct()
    holder = F.struct("accountable_type", "accountable_id")
    giver = accounts.select(F.col("id").alias("account_id_emis"), holder.alias("giver"))
    receiver = accounts.select(F.col("id").alias("account_id_dest"), holder.alias("receiver"))
    sides = F.array(F.struct(F.col("giver").alias("own"), F.col("receiver").alias("other")),
                    F.struct(F.col("receiver").alias("own"), F.col("giver").alias("other")))
    partners = (pair_banks(keys, accounts).join(giver, "account_id_emis").join(receiver, "account_id_dest")
                .where("giver != receiver").select(F.inline(sides)).where("own.accountable_type = 'Member'")
                .select(F.col("own.accountable_id").alias("member_id"), "other").distinct()
                .groupBy("member_id").agg(F.count(F.lit(1)).alias("partners")))
    banks = members.where("organization_id is not null").select(F.col("id").alias("member_id"), F.col("organization_id").alias("bank_id")).distinct()
    return (partners.join(banks, "member_id").groupBy("bank_id")
            .agg(F.count(F.lit(1)).alias("n_members"), F.avg("partners").alias("mean_partners"),
                 F.median("partners").alias("median_partners")))


def days_since_last_exchange(legs: DataFrame, accounts: DataFrame, end: dt.date) -> DataFrame:
    """Per bank, the mean number of whole days from each member account's last leg to the midnight of ``end``.

    Later legs are ignored, and so are accounts without a leg or a bank.
    """
    until = F.lit(midnight(end)).cast("timestamp_ntz")
    last = legs.where(F.col("created_at") <= until).groupBy("account_id").agg(F.max("created_at").alias("last_leg"))
    owners = (_member_accounts(accounts).where("organization_id is not null")
              .select(F.col("id").alias("account_id"), F.col("organization_id").alias("bank_id")).distinct())
    days = days_truncated(F.col("last_leg"), until)
    return last.join(owners, "account_id").groupBy("bank_id").agg(F.count(F.lit(1)).alias("n_accounts"), F.avg(days).alias("avg_days"))


def monthly_active_members(legs: DataFrame, accounts: DataFrame, members: DataFrame) -> DataFrame:
    """Per bank and calendar month, the number of members with at least one ledger leg on any of their accounts."""
    months = legs.select("account_id", month_start(F.col("created_at")).alias("month")).distinct()
    owners = _member_accounts(accounts).select(F.col("id").alias("account_id"), F.col("accountable_id").alias("member_id"))
    banks = members.where("organization_id is not null").select(F.col("id").alias("member_id"), F.col("organization_id").alias("bank_id"))
    return (months.join(owners, "account_id").join(banks, "member_id").select("bank_id", "month", "member_id").distinct()
            .groupBy("bank_id", "month").agg(F.count(F.lit(1)).alias("n_active_members")))


def _quarter(day: Column) -> Column:
    """Calendar quarters since year 0."""
    return F.year(day) * 4 + F.quarter(day) - 1


def member_retention(legs: DataFrame, accounts: DataFrame, members: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Per bank, joining quarter and quarter since then, how many of the members who joined are active.

    Quarters count up to the last one that is over before ``end``.  Members who
    joined before ``start``, or at an unknown date, are left out.  A member is active
    in a quarter with a leg on any of their accounts.  Quarters in which nobody is
    active have a row too.

    An account's activity is a bitmap with one bit per quarter, so legs are reduced
    to one row per account before any join, and a cohort's whole grid comes from one
    aggregation over its members' bitmaps.
    """
    first, last = start.year * 4 + (start.month - 1) // 3, end.year * 4 + (end.month - 1) // 3 - 1
    words = range(max(last - first, 0) // BITS + 1)
    quarter = _quarter(F.col("created_at")) - first

    def merged(of: Callable[[int], Column]) -> list[Column]:
        return [F.bit_or(of(w)).alias(f"active_{w}") for w in words]

    in_word = lambda w: F.when(F.floor(quarter / BITS) == w, F.call_function("shiftleft", F.lit(1).cast("long"), F.pmod(quarter, F.lit(BITS)))).otherwise(F.lit(0).cast("long"))
    used = legs.where(quarter.between(0, last - first)).groupBy("account_id").agg(*merged(in_word))
    owners = _member_accounts(accounts).select(F.col("id").alias("account_id"), F.col("accountable_id").alias("id"))
    active = used.join(owners, "account_id").groupBy("id").agg(*merged(lambda w: F.col(f"active_{w}")))
    joined = (members.where(F.col("organization_id").isNotNull() & (F.col("entry_date") >= F.lit(start)))
              .select("id", F.col("organization_id").alias("bank_id"), (_quarter(F.col("entry_date")) - first).alias("joined"))
              .where(F.col("joined") <= last - first))
    seen = [F.coalesce(F.sum(F.call_function("shiftright", F.col(f"active_{q // BITS}"), F.lit(q % BITS)).bitwiseAND(F.lit(1))), F.lit(0)) for q in range(last - first + 1)]
    grid = joined.join(active, "id", "left").groupBy("bank_id", "joined").agg(F.count(F.lit(1)).alias("n_members"), F.array(*seen).cast("array<long>").alias("_seen"))
    return (grid.select("bank_id", "joined", "n_members", F.posexplode("_seen").alias("_quarter", "n_active")).where("_quarter >= joined")
            .select("bank_id", F.make_date(F.floor((F.col("joined") + first) / 4).cast("int"), (F.pmod(F.col("joined") + first, F.lit(4)) * 3 + 1).cast("int"), F.lit(1)).alias("cohort"),
                    (F.col("_quarter") - F.col("joined")).cast("int").alias("quarters_since"), "n_members", "n_active", (F.col("n_active") / F.col("n_members")).alias("retention")))


def engagement_profile(exchanges: DataFrame, legs: DataFrame, organizations: DataFrame, members: DataFrame, accounts: DataFrame,
                       transfers: DataFrame, end: dt.date) -> DataFrame:
    """Per bank: recent activity, size of exchanges, balances, new members and how many participants stay active.

    ``exchanges`` are the paired legs of the window (see ``leg_pairs``).  A month
    before ``end`` counts as recent for exchanges, three months for new and active
    members.  Participants are members with a leg at any time.  Banks without rows
    have counts of 0 and null means, medians and shares.  Exchanges are counted by
    size before they meet their banks, so the median needs no list of them.
    """
    cut = lambda months: F.add_months(F.lit(end), -months)
    pair = ["account_id_emis", "account_id_dest"]
    sizes = exchanges.groupBy(*pair, "amount").agg(F.count(F.lit(1)).alias("n"), F.max("created_at").alias("last"))
    sizes = (sizes.join(pair_banks(sizes.select(*pair).distinct(), accounts), pair).groupBy("bank_id", (-F.col("amount")).alias("size"))
             .agg(F.sum("n").alias("n"), F.max("last").alias("last")))
    sizes = materialize(sizes, new_work_dir(legs.sparkSession, "engagement"), "sizes")
    totals = sizes.groupBy("bank_id").agg((F.max("last") > cut(1).cast("timestamp_ntz")).alias("recent"),
                                          (F.sum(F.col("size") * F.col("n")) / F.sum("n") / 3600).alias("avg_hours"))
    medians = medians_of_counts(sizes, "bank_id", "size", "n").select("bank_id", (F.col("median") / 3600).alias("median_hours"))
    own = _member_accounts(accounts).where("organization_id is not null")
    balances = own.groupBy(F.col("organization_id").alias("bank_id")).agg((F.avg(F.abs("balance")) / 3600).alias("avg_abs_balance"))
    used = legs.select(F.col("account_id").alias("id")).distinct().join(_member_accounts(accounts), "id").select(F.col("accountable_id").alias("id"), F.lit(1).alias("_used")).distinct()
    new = (F.col("entry_date") > cut(3)) & (F.col("entry_date") <= F.lit(end))
    people = (members.join(used, "id", "left").groupBy(F.col("organization_id").alias("bank_id"))
              .agg(F.count_if(new).alias("n_new_members"), F.count("_used").alias("n_participants")))
    active = active_member_counts(active_members(transfers, legs, accounts, members, end))
    out = organizations.select(F.col("id").alias("bank_id"))
    for side in (totals, medians, balances, people, active):
        out = out.join(side, "bank_id", "left")
    zero = lambda c: F.coalesce(c, F.lit(0)).cast("long").alias(c)
    return out.select("bank_id", F.coalesce("recent", F.lit(False)).alias("active_last_month"), "avg_hours", "median_hours", "avg_abs_balance", zero("n_new_members"), zero("n_participants"),
                      (F.try_divide(F.coalesce("n_active_members", F.lit(0)).cast("double"), F.col("n_participants").cast("double")) * 100).alias("pc_still_active"))
