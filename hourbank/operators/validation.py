"""Validation of the extracts: unbalanced transfers, balances, dangling references.

Every check pre-aggregates the referencing side per key before it meets the
referenced table, so a hot key (the busiest account) is one row per task.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def unbalanced_transfers(transfers: DataFrame, legs: DataFrame) -> DataFrame:
    """Transfers whose current legs are not one giving and one receiving leg of equal size.

    The ids are those of ``transfers`` plus every ``transfer_id`` among the legs;
    balanced self-transfers do not appear.
    """
    per_transfer = legs.groupBy("transfer_id").agg(
        F.count(F.lit(1)).alias("n_legs"), F.count_if(F.col("amount") < 0).alias("n_neg"),
        F.count_if(F.col("amount") > 0).alias("n_pos"), F.sum("amount").alias("net_amount"))
    known = transfers.select(F.col("id").alias("transfer_id"), F.lit(True).alias("_known"))
    rows = per_transfer.join(known, "transfer_id", "full")
    out = rows.select(
        "transfer_id",
        F.coalesce("n_legs", F.lit(0)).cast("long").alias("n_legs"),
        F.coalesce("n_neg", F.lit(0)).cast("long").alias("n_neg"),
        F.coalesce("n_pos", F.lit(0)).cast("long").alias("n_pos"),
        F.coalesce("net_amount", F.lit(0)).cast("long").alias("net_amount"),
        F.coalesce("_known", F.lit(False)).alias("in_transfers"))
    balanced = ((F.col("n_legs") == 2) & (F.col("n_neg") == 1) & (F.col("n_pos") == 1)
                & (F.col("net_amount") == 0) & F.col("in_transfers"))
    return out.where(~balanced)


def account_balance_check(accounts: DataFrame, legs: DataFrame) -> DataFrame:
    """Accounts whose stored balance differs from the sum of their current legs."""
    ledger_balance = legs.groupBy(F.col("account_id").alias("id")).agg(F.sum("amount").alias("_sum"))
    rows = accounts.join(ledger_balance, "id", "left")
    out = rows.select(F.col("id").alias("account_id"), "accountable_type", "organization_id", "balance",
                      F.coalesce("_sum", F.lit(0)).cast("long").alias("ledger_balance"))
    return (out.withColumn("difference", F.col("balance") - F.col("ledger_balance"))
            .where(F.col("difference") != 0))


def dangling_references(child: DataFrame, fk: str, parent: DataFrame, pk: str, name: str) -> DataFrame:
    """One row: referencing rows (``n_rows``) and distinct keys (``n_keys``) without a parent."""
    per_key = (child.where(F.col(fk).isNotNull())
               .groupBy(F.col(fk).alias("_key")).agg(F.count(F.lit(1)).alias("_n")))
    missing = per_key.join(parent.select(F.col(pk).alias("_key")), "_key", "left_anti")
    return missing.agg(F.lit(name).alias("check"),
                       F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("n_rows"),
                       F.count(F.lit(1)).alias("n_keys"))


def reference_integrity(d) -> DataFrame:
    """Dangling references of the extracts, one row per reference (``d`` is a Ledger)."""
    member_accounts = d.accounts.where(F.col("accountable_type") == "Member")
    bank_accounts = d.accounts.where(F.col("accountable_type") == "Organization")
    checks = [
        (d.legs, "account_id", d.accounts, "id", "movements.account_id -> accounts.id"),
        (d.legs, "transfer_id", d.transfers, "id", "movements.transfer_id -> transfers.id"),
        (d.transfers, "post_id", d.posts, "id", "transfers.post_id -> posts.id"),
        (d.accounts, "organization_id", d.organizations, "id", "accounts.organization_id -> organizations.id"),
        (member_accounts, "accountable_id", d.members, "id", "accounts.accountable_id -> members.id"),
        (bank_accounts, "accountable_id", d.organizations, "id",
         "accounts.accountable_id -> organizations.id"),
        (d.members, "user_id", d.users, "id", "members.user_id -> users.id"),
        (d.members, "organization_id", d.organizations, "id", "members.organization_id -> organizations.id"),
        (d.posts, "organization_id", d.organizations, "id", "posts.organization_id -> organizations.id"),
        (d.posts, "member_id", d.members, "id", "posts.member_id -> members.id"),
    ]
    return reduce(DataFrame.unionByName, [dangling_references(*c) for c in checks])
