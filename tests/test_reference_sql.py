"""Each query against its reference SQL, run in DuckDB over the same extracts."""

import os

import pytest

from hourbank.operators import cohorts_sql as C
from hourbank.operators import kpi_sql as K
from hourbank.operators import ledger_sql as L
from hourbank.operators import members_sql as M
from hourbank.operators import network_sql as N
from hourbank.plans import jobs
from tests.duckdb_compare import compare, duckdb_rows

PAIRS = {
    "current_movements": (jobs.current_movements_job, L.CURRENT_MOVEMENTS_SQL),
    "interchange_activity": (jobs.interchange_activity_job, L.INTERCHANGE_ACTIVITY_SQL),
    "transfers_with_bank": (jobs.transfers_with_bank_job, L.TRANSFERS_WITH_BANK_SQL),
    "bank_transfer_totals": (jobs.bank_transfer_totals_job, L.BANK_TRANSFER_TOTALS_SQL),
    "category_share_count": (jobs.category_share_count_job, L.CATEGORY_SHARE_COUNT_SQL),
    "category_share_amount": (jobs.category_share_amount_job, L.CATEGORY_SHARE_AMOUNT_SQL),
    "monthly_hours_per_bank": (jobs.monthly_hours_per_bank_job, L.MONTHLY_HOURS_PER_BANK_SQL),
    "bank_activity_ranking": (jobs.bank_activity_ranking_job, L.BANK_ACTIVITY_RANKING_SQL),
    "unbalanced_transfers": (jobs.unbalanced_transfers_job, L.UNBALANCED_TRANSFERS_SQL),
    "account_balance_check": (jobs.account_balance_check_job, L.ACCOUNT_BALANCE_CHECK_SQL),
    "reference_integrity": (jobs.reference_integrity_job, L.REFERENCE_INTEGRITY_SQL),
    "post_counts": (jobs.post_counts_job, L.POST_COUNTS_SQL),
    "active_members": (jobs.active_members_job, M.ACTIVE_MEMBERS_SQL),
    "active_member_counts": (jobs.active_member_counts_job, M.ACTIVE_MEMBER_COUNTS_SQL),
    "active_users_task": (jobs.active_users_task_job, M.ACTIVE_USERS_TASK_SQL),
    "directed_edges": (jobs.directed_edges_job, N.DIRECTED_EDGES_SQL),
    "undirected_edges": (jobs.undirected_edges_job, N.UNDIRECTED_EDGES_SQL),
    "degree_centrality": (jobs.degree_centrality_job, N.DEGREE_CENTRALITY_SQL),
    "top_central_members": (jobs.top_central_members_job, N.TOP_CENTRAL_MEMBERS_SQL),
    "network_profile": (jobs.network_profile_job, N.NETWORK_PROFILE_SQL),
    "bank_count": (jobs.bank_count_job, N.BANK_COUNT_SQL),
    "reciprocal_pairs": (jobs.reciprocal_pairs_job, N.RECIPROCAL_PAIRS_SQL),
    "member_activity_edges": (jobs.member_activity_edges_job, N.MEMBER_ACTIVITY_EDGES_SQL),
    "network_profile_basic": (jobs.network_profile_basic_job, N.NETWORK_PROFILE_BASIC_SQL),
    "kpi_history_dedup": (jobs.kpi_history_dedup_job, K.KPI_HISTORY_DEDUP_SQL),
    "kpi_latest": (jobs.kpi_latest_job, K.KPI_LATEST_SQL),
    "kpi_run_delta": (jobs.kpi_run_delta_job, K.KPI_RUN_DELTA_SQL),
    "bank_profiling_run": (jobs.bank_profiling_run_job, C.BANK_PROFILE_SQL),
    "kpi_long": (jobs.kpi_long_job, C.KPI_LONG_SQL),
    "functional_banks": (jobs.functional_banks_job, C.FUNCTIONAL_BANKS_SQL),
    "active_banks": (jobs.active_banks_job, C.ACTIVE_BANKS_SQL),
    "profiles_in_hours": (jobs.profiles_in_hours_job, C.PROFILES_IN_HOURS_SQL),
    "impute_profiles": (jobs.impute_profiles_job, C.IMPUTE_PROFILES_SQL),
    "transform_features": (jobs.transform_features_job, C.TRANSFORM_FEATURES_SQL),
    "min_max_normalise": (jobs.min_max_normalise_job, C.MIN_MAX_NORMALISE_SQL),
    "indicator_group_activity": (jobs.indicator_group_activity_job, C.INDICATOR_GROUP_ACTIVITY_SQL),
    "kpi_append": (jobs.kpi_append_job, C.KPI_APPEND_SQL),
    "profile_histogram": (jobs.profile_histogram_job, C.PROFILE_HISTOGRAM_SQL),
    "graph_profiling_run": (jobs.graph_profiling_run_job, N.GRAPH_PROFILING_RUN_SQL),
}
# Queries whose results the reference SQL reads as views; tests of the operators check them row by row.
VIEWS = {"member_nodes": jobs.member_nodes_job, "inert_members": jobs.inert_members_job,
         "delay_first_transfer": jobs.delay_first_transfer_job, "activity_last_year": jobs.activity_last_year_job,
         "organization_profile": jobs.organization_profile_job, "organization_profile_years": jobs.organization_profile_years_job}
# Queries also checked on the small tables with nulls, repeated rows and repeated keys.
ODD = ["current_movements", "transfers_with_bank", "category_share_amount",
       "network_profile", "member_activity_edges", "kpi_history_dedup",
       "kpi_run_delta", "bank_profiling_run", "impute_profiles"]


@pytest.mark.parametrize("name", sorted(PAIRS))
def test_query_matches_reference_sql(spark, data_root, name):
    base = os.path.join(data_root, "sf0.001")
    job, sql = PAIRS[name]
    cols, rows = duckdb_rows(base, sql, {v: f(spark, base) for v, f in VIEWS.items() if v in sql})
    assert compare(job(spark, base), cols, rows) == []


@pytest.mark.parametrize("name", ODD)
def test_query_matches_reference_sql_on_odd_rows(spark, data_root, name):
    base = os.path.join(data_root, "odd")
    job, sql = PAIRS[name]
    cols, rows = duckdb_rows(base, sql, {v: f(spark, base) for v, f in VIEWS.items() if v in sql})
    assert compare(job(spark, base), cols, rows) == []
