"""The whole-history graph job: demography in years plus a network summary per bank.

No date window applies: every (giving, receiving) leg pair of the ledger counts,
self-exchanges included as self-loops.  Besides the profile it exports the node
table, the bank attribution of the edges and the node centralities as
tab-separated files.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourbank.operators import members, network, profile
from hourbank.plans.materialize import materialize
from hourbank.sources.sinks import write_tsv
from hourbank.sources.tables import Ledger

NETWORK_BASIC_COLUMNS = ["density", "n_transf", "n_edges", "n_nodes", "avg_centrality",
                         "min_centrality", "max_centrality", "n_popular_members", "pc_popular_members"]


def graph_profiling_run(data: Ledger, ref: dt.date | None = None, export_dir: str | None = None,
                        work_dir: str | None = None) -> DataFrame:
    """One row per bank: demography in years at ``ref`` and the whole-history network.

    ``ref`` is the day of the run (today when ``None``).  With ``export_dir`` the
    node table, the edges with their bank, the centralities and the profiles are
    written there as tab-separated files.  With ``work_dir`` every table is
    computed once and the exports are made from what was written.
    """
    legs = data.legs
    legs = legs if data.legs_written else materialize(legs, work_dir, "legs")
    nodes_all = materialize(members.member_nodes(legs, data.accounts, data.members, keep_unknown=True), work_dir, "nodes")
    edges = materialize(network.member_activity_edges(legs, nodes_all), work_dir, "activity_edges")
    undirected = materialize(network.undirected_edges(edges), work_dir, "undirected")
    summary = network.network_profile_basic(undirected)
    ref_col = F.current_date() if ref is None else F.lit(ref)
    demography = profile.organization_profile(data.organizations, data.users, data.members,
                                              ref_col, "years")
    out = (demography.join(summary, "bank_id", "left")
           .withColumn("run_date", ref_col)
           .select(*profile.PROFILE_COLUMNS, *NETWORK_BASIC_COLUMNS, "run_date"))
    out = materialize(out, work_dir, "profiles")
    if export_dir:
        write_tsv(nodes_all, f"{export_dir}/nodes")
        write_tsv(edges, f"{export_dir}/edges")
        write_tsv(network.degree_centrality(undirected, nodes_all), f"{export_dir}/members_centralities")
        write_tsv(out, f"{export_dir}/organizations_profiles")
    return out
