"""The indicator job: one wide profile row per bank at a calculation date.

Steps: current legs -> exchanges of the window -> bank attribution -> per-bank
totals and category shares, network metrics, members (active, inert, delay),
demography, posts, last-year activity -> one left-join chain onto the bank
list.  Every per-bank table has one row per bank, so the join chain is cheap;
the heavy work is the leg deduplication and pairing, done once per run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourbank.functions.numeric import ratio
from hourbank.operators import ledger, members, network, posts, profile
from hourbank.params import RunWindow
from hourbank.plans.materialize import materialize
from hourbank.sources.tables import Ledger

PROFILE_RUN_COLUMNS = (
    profile.PROFILE_COLUMNS
    + ["n_active_members", "pc_inert", "avg_delay", "n_transf_tot", "amount_tot"]
    + ["pc_transf_nocat"] + [f"pc_transf_cat{c}" for c in ledger.SHARE_CATEGORIES]
    + ["pc_amount_nocat"] + [f"pc_amount_cat{c}" for c in ledger.SHARE_CATEGORIES]
    + ["ntransf_per_member", "amount_per_member", "pc_active",
       "n_posts", "n_offers", "n_inquiry", "n_group_post", "ratio_inquiry_offer", "frac_group_posts",
       "frac_posts", "npost_per_member",
       "density", "n_transf", "n_edges", "n_nodes", "avg_centrality", "median_centrality",
       "min_centrality", "max_centrality", "n_popular_members", "pc_popular_members",
       "n_transf_ly", "bank_age_months", "threshold", "flag_active_ly", "timestamp"])

# Named column groups of the wide profile, for reports.
INDICATOR_GROUPS = {
    "ids": ["bank_id", "bank_name", "timestamp"],
    "filters": ["flag_active_ly", "n_transf_ly", "threshold", "bank_age_months"],
    "members": ["n_members", "max_seniority", "min_seniority", "avg_seniority"],
    "activity": ["n_transf_tot", "amount_tot", "ntransf_per_member", "amount_per_member",
                 "n_active_members", "pc_active", "pc_inert", "avg_delay", "n_posts", "frac_posts",
                 "npost_per_member", "n_offers", "n_inquiry", "n_group_post", "ratio_inquiry_offer",
                 "frac_group_posts"],
    "demography": ["pc_known_age", "max_age", "min_age", "avg_age", "n_females", "n_males",
                   "n_prefnoansw", "n_gender_null", "pc_females", "pc_males", "pc_prefnoansw",
                   "pc_gender_null"],
    "interchange_types": (["pc_transf_nocat"] + [f"pc_transf_cat{c}" for c in ledger.SHARE_CATEGORIES]
                          + ["pc_amount_nocat"] + [f"pc_amount_cat{c}" for c in ledger.SHARE_CATEGORIES]),
    "network": ["density", "n_transf", "n_edges", "n_nodes", "avg_centrality", "median_centrality",
                "min_centrality", "max_centrality", "n_popular_members", "pc_popular_members"],
}


class ProfileRun:
    """Shared intermediate results of one indicator run.

    With a ``work_dir`` the current legs and the aggregated exchanges are written
    there once and read back by every consumer.
    """

    def __init__(self, data: Ledger, window: RunWindow, work_dir: str | None = None):
        self.data = data
        self.window = window
        self.work_dir = work_dir
        legs = data.legs
        self.legs = legs if data.legs_written else materialize(legs, work_dir, "legs")
        self.interchanges = ledger.interchange_activity(self.legs, data.transfers, data.posts,
                                                        window.start, window.end)
        self.cube = materialize(ledger.exchange_cube(self.interchanges, data.accounts, ["category_id"]),
                                work_dir, "exchange_cube")

    def directed_edges(self) -> DataFrame:
        return network.directed_edges(self.cube)

    def undirected_edges(self) -> DataFrame:
        return network.undirected_edges(self.directed_edges())

    def transfer_totals(self) -> DataFrame:
        return ledger.bank_totals_with_shares(self.cube)

    def network_profile(self, popular: float = 0.2) -> DataFrame:
        return network.network_profile(self.undirected_edges(), popular)

    def wide_profile(self) -> DataFrame:
        d, w = self.data, self.window
        banks = profile.organization_profile(d.organizations, d.users, d.members, w.end, "days")
        active = members.active_member_counts(
            members.active_members(d.transfers, self.legs, d.accounts, d.members, w.end))
        inert = members.inert_members(d.members, d.accounts, self.legs).select("bank_id", "pc_inert")
        delay = members.delay_first_transfer(self.legs, d.accounts, d.organizations, d.members) \
            .select("bank_id", "avg_delay")
        post = posts.post_counts(d.posts, w.start, w.end)
        last_year = profile.activity_last_year(self.legs, d.accounts, d.organizations, w.end, w.age_ref)
        out = (banks.join(active, "bank_id", "left")
               .withColumn("n_active_members", F.coalesce("n_active_members", F.lit(0)).cast("long"))
               .join(inert, "bank_id", "left")
               .join(delay, "bank_id", "left")
               .join(self.transfer_totals(), "bank_id", "left")
               .withColumn("n_transf_tot", F.coalesce("n_transf_tot", F.lit(0)).cast("long"))
               .withColumn("amount_tot", F.coalesce("amount_tot", F.lit(0)).cast("long"))
               .withColumn("ntransf_per_member", F.bround(ratio(F.col("n_transf_tot"), F.col("n_members")), 1))
               .withColumn("amount_per_member", F.bround(ratio(F.col("amount_tot"), F.col("n_members")), 1))
               .withColumn("pc_active",
                           F.bround(ratio(F.col("n_active_members"), F.col("n_members")) * 100.0, 2))
               .join(post, "bank_id", "left")
               .withColumn("n_posts", F.coalesce("n_posts", F.lit(0)).cast("long"))
               .withColumn("frac_posts", F.when(F.col("n_transf_tot") > 0,
                                                F.col("n_posts") / F.col("n_transf_tot"))
                           .otherwise(F.lit(0.0)))
               .withColumn("npost_per_member", F.bround(ratio(F.col("n_posts"), F.col("n_members")), 1))
               .join(self.network_profile(), "bank_id", "left")
               .join(last_year, "bank_id", "left")
               .withColumn("timestamp", F.lit(w.run_timestamp).cast("timestamp_ntz")))
        return out.select(*PROFILE_RUN_COLUMNS)


def bank_profiling_run(data: Ledger, window: RunWindow, work_dir: str | None = None) -> DataFrame:
    """The wide profile: 69 columns, one row per bank of ``organizations``.

    Zero-filled when a bank has none: n_active_members, n_transf_tot, amount_tot
    and n_posts; every other missing indicator stays null.  Per-member ratios are
    rounded half to even (1 dp; pc_active 2 dp).  ``timestamp`` is the
    calculation date at 23:59:59.
    """
    return ProfileRun(data, window, work_dir).wide_profile()


def indicator_group(profile_rows: DataFrame, group: str, n: int = 10) -> DataFrame:
    """The ids and one named indicator group of the ``n`` banks with the smallest ids."""
    cols = INDICATOR_GROUPS["ids"] + INDICATOR_GROUPS[group]
    return profile_rows.select(*cols).orderBy("bank_id").limit(n)
