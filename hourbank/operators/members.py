"""Members and accounts: network nodes, active and inert members, first-exchange delay.

Accounts are polymorphic: ``accountable_type`` says whether ``accountable_id`` is
a member id or a bank id, and the two id sequences overlap, so every join from
accounts to members checks the type ('Member', exact match).

Scale notes.  Leg-level inputs are reduced to distinct accounts (or to one
aggregate row per account) before they meet ``accounts``; the hot bank account
collapses map-side to a single row.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourbank.functions.calendar import days_truncated
from hourbank.functions.numeric import half_up_mean, half_up_share
from hourbank.params import midnight

NODE_COLUMNS = ["account_id", "organization_id", "accountable_type", "balance", "accountable_id",
                "manager", "member_id", "user_id", "entry_date", "active", "special_type"]


def _is_member(col: str = "accountable_type"):
    return F.col(col) == "Member"


def member_nodes(legs: DataFrame, accounts: DataFrame, members: DataFrame,
                 keep_unknown: bool = False) -> DataFrame:
    """Node table of the exchange network: one row per account with a ledger leg.

    Accounts come from ``accounts`` (inner join; with ``keep_unknown`` a leg on an
    account missing there still gives a row with null account columns, and the
    ``member_id`` column is left out, as in the whole-history graph job).  Member
    columns are filled only for accounts of type 'Member'.  ``manager`` is false
    when unknown and ``special_type`` is 'Manager' for managers, else the type.
    """
    active = legs.select("account_id").distinct()
    acc = accounts.select(F.col("id").alias("account_id"), "organization_id", "accountable_type",
                          "balance", "accountable_id")
    nodes = active.join(acc, "account_id", "left" if keep_unknown else "inner")
    mem = members.select(F.col("id").alias("_member_id"), F.col("manager").alias("_manager"),
                         F.col("user_id").alias("_user_id"), F.col("entry_date").alias("_entry_date"),
                         F.col("active").alias("_active"))
    nodes = nodes.join(mem, _is_member() & (nodes["accountable_id"] == mem["_member_id"]), "left")
    manager = F.coalesce(F.col("_manager"), F.lit(False))
    out = nodes.select(
        "account_id", "organization_id", "accountable_type", "balance", "accountable_id",
        manager.alias("manager"),
        F.col("_member_id").alias("member_id"), F.col("_user_id").alias("user_id"),
        F.col("_entry_date").alias("entry_date"), F.col("_active").alias("active"),
        F.when(manager, F.lit("Manager")).otherwise(F.col("accountable_type")).alias("special_type"))
    if keep_unknown:
        out = out.drop("member_id")
    return out


def nodes_export(nodes: DataFrame, organizations: DataFrame) -> DataFrame:
    """Node table with the bank's id and name; nodes without a known bank are dropped."""
    # the bank list is small and fixed; broadcasting it keeps a large bank's nodes spread
    banks = organizations.select(F.col("id").alias("bank_id"), F.col("name").alias("bank_name"))
    return nodes.join(F.broadcast(banks), nodes["organization_id"] == banks["bank_id"], "inner")


def _members_of_accounts(account_ids: DataFrame, accounts: DataFrame, members: DataFrame) -> DataFrame:
    """Distinct (member_id, organization_id) of the 'Member' accounts in ``account_ids``."""
    acc = accounts.where(_is_member()).select(F.col("id").alias("account_id"), "accountable_id")
    mem = members.select(F.col("id").alias("member_id"), "organization_id")
    return (account_ids.join(acc, "account_id")
            .join(mem, F.col("accountable_id") == F.col("member_id"))
            .select("member_id", "organization_id").distinct())


def active_members(transfers: DataFrame, legs: DataFrame, accounts: DataFrame, members: DataFrame,
                   end: dt.date, months: int = 3) -> DataFrame:
    """Members with a leg in a transfer created after ``end`` minus ``months`` months.

    The cutoff is a calendar-month shift (a missing day becomes the month's last
    day) at midnight, strict, with no upper bound and no rule on the leg.
    """
    cutoff = F.add_months(F.lit(end), -months).cast("timestamp_ntz")
    recent = transfers.where(F.col("created_at") > cutoff).select(F.col("id").alias("transfer_id"))
    accounts_used = legs.join(recent, "transfer_id", "left_semi").select("account_id").distinct()
    return _members_of_accounts(accounts_used, accounts, members)


def active_member_counts(active: DataFrame) -> DataFrame:
    """Active members per bank; a null bank is dropped."""
    return (active.where(F.col("organization_id").isNotNull())
            .groupBy(F.col("organization_id").alias("bank_id"))
            .agg(F.count(F.lit(1)).alias("n_active_members")))


def active_users(legs: DataFrame, accounts: DataFrame, members: DataFrame, start: dt.date,
                 end: dt.date, active_since: dt.date, organization_id: int | None = None) -> DataFrame:
    """Members with a leg strictly between min(start, active_since) and end (midnights).

    With ``organization_id`` only members of that bank are returned.
    """
    lo = midnight(min(start, active_since))
    hi = midnight(end)
    used = (legs.where((F.col("created_at") > F.lit(lo).cast("timestamp_ntz"))
                       & (F.col("created_at") < F.lit(hi).cast("timestamp_ntz")))
            .select("account_id").distinct())
    out = _members_of_accounts(used, accounts, members)
    if organization_id is not None:
        out = out.where(F.col("organization_id") == F.lit(organization_id))
    return out


def delay_first_transfer(legs: DataFrame, accounts: DataFrame, organizations: DataFrame,
                         members: DataFrame) -> DataFrame:
    """Per bank, mean whole days from a member's entry to the account's first leg (1 dp).

    Kept are 'Member' accounts of a known bank whose member joined after the bank
    was created, no earlier than the first leg of the whole ledger, and made the
    first leg on or after the entry day (a leg 11 h before midnight of the entry
    date counts as 0 days).  ``weight`` is the number of kept accounts.
    """
    first = legs.groupBy("account_id").agg(F.min("created_at").alias("first_leg"))
    ledger_start = legs.agg(F.min("created_at")).scalar()
    acc = accounts.where(_is_member()).select(F.col("id").alias("account_id"), "accountable_id",
                                              "organization_id")
    banks = organizations.select(F.col("id").alias("organization_id"),
                                 F.to_date("created_at").alias("bank_entry"))
    mem = (members.select(F.col("id").alias("accountable_id"), "entry_date")
           .where(F.col("entry_date").cast("timestamp_ntz") >= ledger_start))
    # the bank list is small and fixed: broadcast, so a large bank's accounts stay spread
    rows = (first.join(acc, "account_id").join(F.broadcast(banks), "organization_id")
            .join(mem, "accountable_id")
            .withColumn("delay", days_truncated(F.col("entry_date").cast("timestamp_ntz"),
                                                F.col("first_leg")))
            .where((F.col("entry_date") > F.col("bank_entry")) & (F.col("delay") >= 0)))
    return (rows.groupBy(F.col("organization_id").alias("bank_id"))
            .agg(half_up_mean(F.sum("delay"), F.count(F.lit(1)), 1).alias("avg_delay"),
                 F.count(F.lit(1)).alias("weight")))


def inert_members(members: DataFrame, accounts: DataFrame, legs: DataFrame) -> DataFrame:
    """Per bank, members without any ledger leg on a 'Member' account, as a share (2 dp).

    Every member row is matched with its used accounts; a member with two used
    accounts counts twice in ``n_members`` and ``n_memb_mov``.
    """
    used = (accounts.where(_is_member())
            .join(legs.select(F.col("account_id").alias("id")).distinct(), "id", "left_semi")
            .select(F.col("accountable_id").alias("_mid"), F.lit(1).alias("_used")))
    rows = members.select("id", "organization_id").join(used, F.col("id") == F.col("_mid"), "left")
    n_mov = F.count("_used")
    n_all = F.count(F.lit(1))
    return (rows.groupBy(F.col("organization_id").alias("bank_id"))
            .agg(n_mov.alias("n_memb_mov"), (n_all - n_mov).alias("n_memb_nomov"),
                 half_up_share(n_all - n_mov, n_all, 2).alias("pc_inert"),
                 n_all.alias("n_members")))
