"""One callable per query: ``job(spark, base_dir) -> DataFrame``.

``base_dir`` holds the extracts as ``<name>.parquet``.  Each job runs with the
default parameters of :mod:`hourbank.params` (window 2013-01-01 .. 2020-07-01,
calculation date 2020-07-01); the operators themselves take every parameter as
an argument.  Jobs that write tables (exports, the KPI series, quarantine
tables) write them below a fresh folder inside the session's checkpoint folder.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourbank.functions.calendar import month_start
from hourbank.operators import cohorts, communities, engagement, kpi, ledger, members, network, posts, profile, reports, statements, stats, validation
from hourbank.params import DEFAULT_ACTIVE_SINCE, RunWindow
from hourbank.plans import backfill, clustering, graph, profiling
from hourbank.plans.materialize import materialize
from hourbank.session import new_work_dir
from hourbank.sources.sinks import write_tsv
from hourbank.sources.tables import Ledger

WINDOW = RunWindow()
LAST_FULL_YEAR_END = dt.date(2020, 1, 1)


def _data(spark: SparkSession, base_dir: str, label: str | None = None) -> Ledger:
    """The extracts; with a ``label`` the current legs are written once to a run folder,
    for jobs that read them in several branches."""
    return Ledger(spark, base_dir, work_dir=new_work_dir(spark, label) if label else None)


def _interchanges(d: Ledger) -> DataFrame:
    return ledger.interchange_activity(d.legs, d.transfers, d.posts, WINDOW.start, WINDOW.end)


def _written(df: DataFrame, label: str) -> DataFrame:
    """``df`` written once to a folder of its own, for jobs that read it in several branches."""
    return materialize(df, new_work_dir(df.sparkSession, label), label)


def _exported(df: DataFrame, label: str) -> DataFrame:
    """``df`` written once as Parquet, and from there as a tab-separated file beside it."""
    work = new_work_dir(df.sparkSession, label)
    rows = materialize(df, work, label)
    write_tsv(rows, f"{work}/{label}_tsv")
    return rows


def _pairs(d: Ledger, end: dt.date = WINDOW.end) -> DataFrame:
    """Exchanges of the window without their posts, for jobs that need no category."""
    return ledger.leg_pairs(d.legs, WINDOW.start, end, min_abs=60, drop_self=True)


def _cube(d: Ledger, end: dt.date = WINDOW.end) -> DataFrame:
    return ledger.exchange_cube(_pairs(d, end), d.accounts)


def _category_cube(d: Ledger) -> DataFrame:
    return _written(ledger.exchange_cube(_written(_interchanges(d), "exchanges"), d.accounts, ["category_id"]), "cube")


def _directed(d: Ledger) -> DataFrame:
    return network.directed_edges(_cube(d))


# -- ledger -------------------------------------------------------------------

def current_movements_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current version of every ledger leg, written as the current-legs table."""
    d = _data(spark, base_dir)
    path = f"{new_work_dir(spark, 'current-legs')}/legs"
    d.legs.write.mode("overwrite").parquet(path)
    return spark.read.schema(d.movements.schema).parquet(path)


def interchange_activity_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return _interchanges(_data(spark, base_dir))


def transfers_with_bank_job(spark: SparkSession, base_dir: str) -> DataFrame:
    d = _data(spark, base_dir)
    return ledger.transfers_with_bank(_written(_interchanges(d), "exchanges"), d.accounts)


def bank_transfer_totals_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return ledger.bank_transfer_totals(_cube(_data(spark, base_dir)))


def category_share_count_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return ledger.category_share_count(_category_cube(_data(spark, base_dir)))


def category_share_amount_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return ledger.category_share_amount(_category_cube(_data(spark, base_dir)))


def monthly_hours_per_bank_job(spark: SparkSession, base_dir: str) -> DataFrame:
    d = _data(spark, base_dir)
    months = _written(_pairs(d).withColumn("month", month_start(F.col("created_at"))), "exchanges")
    return ledger.monthly_hours_per_bank(ledger.exchange_cube(months, d.accounts, ["month"]))


def monthly_active_accounts_approx_job(spark: SparkSession, base_dir: str) -> DataFrame:
    d = _data(spark, base_dir)
    return ledger.monthly_active_accounts_approx(ledger.attribute_to_banks(_written(_pairs(d), "exchanges"), d.accounts))


def bank_activity_ranking_job(spark: SparkSession, base_dir: str) -> DataFrame:
    d = _data(spark, base_dir)
    return ledger.bank_activity_ranking(_written(ledger.bank_transfer_totals(_cube(d)), "totals"), d.organizations)


def exchange_totals_report_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exchanges by bank, category and month up to the start of 2020, with all subtotals."""
    d = _data(spark, base_dir)
    exchanges = ledger.interchange_activity(d.legs, d.transfers, d.posts, WINDOW.start, LAST_FULL_YEAR_END)
    return reports.exchange_totals(_written(exchanges, "exchanges"), d.accounts)


def rolling_active_accounts_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Accounts active in the last twelve months, per bank and month; the monthly summaries are written first."""
    d = _data(spark, base_dir)
    return reports.rolling_active(_written(reports.monthly_summaries(_written(_pairs(d, LAST_FULL_YEAR_END), "exchanges"), d.accounts), "summaries"))


def posts_in_use_daily_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Posts in use per bank and day, by the exchanges up to the start of 2020."""
    d = _data(spark, base_dir)
    return reports.posts_in_use(_pairs(d, LAST_FULL_YEAR_END), d.transfers, d.posts)


def last_post_before_exchange_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The giver's newest earlier post for every exchange up to the start of 2020."""
    d = _data(spark, base_dir)
    return reports.last_post_before_exchange(_written(_pairs(d, LAST_FULL_YEAR_END), "exchanges"), d.posts, d.accounts)


def post_counts_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return posts.post_counts(_data(spark, base_dir).posts, WINDOW.start, WINDOW.end)


# -- members ------------------------------------------------------------------

def member_nodes_job(spark: SparkSession, base_dir: str) -> DataFrame:
    d = _data(spark, base_dir)
    return members.member_nodes(d.legs, d.accounts, d.members)


def member_nodes_all_job(spark: SparkSession, base_dir: str) -> DataFrame:
    d = _data(spark, base_dir)
    return members.member_nodes(d.legs, d.accounts, d.members, keep_unknown=True)


def nodes_export_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Node table with bank names, exported as a tab-separated file."""
    d = _data(spark, base_dir)
    return _exported(members.nodes_export(members.member_nodes(d.legs, d.accounts, d.members), d.organizations), "nodes")


def active_members_job(spark: SparkSession, base_dir: str) -> DataFrame:
    d = _data(spark, base_dir)
    return members.active_members(d.transfers, d.legs, d.accounts, d.members, WINDOW.end)


def active_member_counts_job(spark: SparkSession, base_dir: str) -> DataFrame:
    d = _data(spark, base_dir)
    return members.active_member_counts(
        members.active_members(d.transfers, d.legs, d.accounts, d.members, WINDOW.end))


def active_users_task_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The scheduled task's defaults: window 2013-01-01 .. 2020-01-01, active since 2019-09-01."""
    d = _data(spark, base_dir)
    return members.active_users(d.legs, d.accounts, d.members, dt.date(2013, 1, 1),
                                dt.date(2020, 1, 1), DEFAULT_ACTIVE_SINCE)


def delay_first_transfer_job(spark: SparkSession, base_dir: str) -> DataFrame:
    d = _data(spark, base_dir, "delay")
    return members.delay_first_transfer(d.legs, d.accounts, d.organizations, d.members)


def inert_members_job(spark: SparkSession, base_dir: str) -> DataFrame:
    d = _data(spark, base_dir)
    return members.inert_members(d.members, d.accounts, d.legs)


def exchange_partners_per_member_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean and median number of partners of each bank's exchanging members, up to the start of 2020."""
    d = _data(spark, base_dir)
    return engagement.exchange_partners_per_member(d.legs, d.accounts, d.members, WINDOW.start, LAST_FULL_YEAR_END)


def days_since_last_exchange_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean days since the last ledger leg of each bank's member accounts, as of the start of 2020."""
    d = _data(spark, base_dir)
    return engagement.days_since_last_exchange(d.legs, d.accounts, LAST_FULL_YEAR_END)


def monthly_active_members_job(spark: SparkSession, base_dir: str) -> DataFrame:
    d = _data(spark, base_dir)
    return engagement.monthly_active_members(d.legs, d.accounts, d.members)


def member_retention_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of each bank's joining quarters still active in later quarters, up to the start of 2020."""
    d = _data(spark, base_dir)
    return engagement.member_retention(d.legs, d.accounts, d.members, WINDOW.start, LAST_FULL_YEAR_END)


def engagement_profile_run_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Engagement indicators of every bank as of the start of 2020."""
    d = _data(spark, base_dir, "engagement")
    return engagement.engagement_profile(_pairs(d, LAST_FULL_YEAR_END), d.legs, d.organizations, d.members, d.accounts, d.transfers, LAST_FULL_YEAR_END)


def account_statements_job(spark: SparkSession, base_dir: str) -> DataFrame:
    d = _data(spark, base_dir)
    return statements.account_statements(d.legs, d.accounts)


# -- profile ------------------------------------------------------------------

def activity_last_year_job(spark: SparkSession, base_dir: str) -> DataFrame:
    d = _data(spark, base_dir)
    return profile.activity_last_year(d.legs, d.accounts, d.organizations, WINDOW.end, WINDOW.age_ref)


def organization_profile_job(spark: SparkSession, base_dir: str) -> DataFrame:
    d = _data(spark, base_dir)
    return profile.organization_profile(d.organizations, d.users, d.members, WINDOW.end, "days")


def organization_profile_years_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Demography in years as of a run on the default calculation date."""
    d = _data(spark, base_dir)
    return profile.organization_profile(d.organizations, d.users, d.members, WINDOW.end, "years")


def bank_profiling_run_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The wide profile, also exported as a tab-separated file and a Parquet table."""
    work = new_work_dir(spark, "profile")
    rows = profiling.bank_profiling_run(_data(spark, base_dir), WINDOW, work)
    rows.write.mode("overwrite").parquet(f"{work}/organizations_profiles")
    rows = spark.read.schema(rows.schema).parquet(f"{work}/organizations_profiles")
    write_tsv(rows, f"{work}/organizations_profiles_tsv")
    return rows


def indicator_group_activity_job(spark: SparkSession, base_dir: str) -> DataFrame:
    rows = profiling.bank_profiling_run(_data(spark, base_dir), WINDOW, new_work_dir(spark, "profile"))
    return profiling.indicator_group(rows, "activity", 10)


# -- network ------------------------------------------------------------------

def directed_edges_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Directed edges of the window, also exported as a tab-separated file."""
    return _exported(_directed(_data(spark, base_dir)), "edges")


def undirected_edges_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return network.undirected_edges(_directed(_data(spark, base_dir)))


def degree_centrality_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Centrality of every node, also exported as a tab-separated file."""
    d = _data(spark, base_dir, "centrality")
    nodes = members.member_nodes(d.legs, d.accounts, d.members)
    undirected = _written(network.undirected_edges(_directed(d)), "undirected")
    return _exported(network.degree_centrality(undirected, nodes), "centralities")


def network_profile_job(spark: SparkSession, base_dir: str) -> DataFrame:
    directed = _directed(_data(spark, base_dir))
    return network.network_profile(network.undirected_edges(directed))


def member_activity_edges_job(spark: SparkSession, base_dir: str) -> DataFrame:
    d = _data(spark, base_dir, "activity-edges")
    nodes_all = members.member_nodes(d.legs, d.accounts, d.members, keep_unknown=True)
    return network.member_activity_edges(d.legs, nodes_all)


def network_profile_basic_job(spark: SparkSession, base_dir: str) -> DataFrame:
    edges = member_activity_edges_job(spark, base_dir)
    return network.network_profile_basic(network.undirected_edges(edges))


def bank_count_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return network.bank_count(_directed(_data(spark, base_dir)))


def top_central_members_job(spark: SparkSession, base_dir: str) -> DataFrame:
    d = _data(spark, base_dir, "top-central")
    nodes = members.member_nodes(d.legs, d.accounts, d.members)
    return network.top_central_members(
        network.degree_centrality(_written(network.undirected_edges(_directed(d)), "undirected"), nodes), 10)


def reciprocal_pairs_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return network.reciprocal_pairs(_written(_directed(_data(spark, base_dir)), "edges"))


def median_centrality_approx_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return network.median_centrality_approx(_written(network.undirected_edges(_directed(_data(spark, base_dir))), "undirected"))


def community_detection_run_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Communities of the exchange graphs up to the start of 2020; the edges are exported with the community of their ends."""
    edges = _written(network.undirected_edges(network.directed_edges(_cube(_data(spark, base_dir), LAST_FULL_YEAR_END))), "undirected")
    found = _written(communities.detect_communities(edges), "communities")
    _exported(network.edge_communities(edges, found), "edge_communities")
    return found


# -- validation ---------------------------------------------------------------

def unbalanced_transfers_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Unbalanced transfers, written as a quarantine table."""
    d = _data(spark, base_dir)
    out = validation.unbalanced_transfers(d.transfers, d.legs)
    path = f"{new_work_dir(spark, 'quarantine')}/unbalanced_transfers"
    out.write.mode("overwrite").parquet(path)
    return spark.read.schema(out.schema).parquet(path)


def account_balance_check_job(spark: SparkSession, base_dir: str) -> DataFrame:
    d = _data(spark, base_dir)
    return validation.account_balance_check(d.accounts, d.legs)


def reference_integrity_job(spark: SparkSession, base_dir: str) -> DataFrame:
    d = _data(spark, base_dir, "integrity")
    return validation.reference_integrity(d)


# -- KPI series -----------------------------------------------------------------

def _profile(spark: SparkSession, base_dir: str, d: Ledger | None = None) -> DataFrame:
    d = d or _data(spark, base_dir)
    return profiling.bank_profiling_run(d, WINDOW, new_work_dir(spark, "profile"))


def kpi_long_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return kpi.kpi_long(_profile(spark, base_dir))


def kpi_append_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Start a series from ``kpi_history`` and append the run at the default calculation date."""
    d = _data(spark, base_dir)
    series = kpi.KpiSeries(spark, f"{new_work_dir(spark, 'kpi-series')}/series")
    series.initialise(d.kpi_history)
    series.append_run(kpi.kpi_long(_profile(spark, base_dir, d)), WINDOW.run_timestamp)
    return series.read()


def kpi_history_dedup_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Repair copies in the series and store the repaired rows as its new version."""
    d = _data(spark, base_dir)
    series = kpi.KpiSeries(spark, f"{new_work_dir(spark, 'kpi-series')}/series")
    series.initialise(d.kpi_history)
    series.overwrite(kpi.kpi_history_dedup(series.read()), note="dedup")
    return series.read()


def kpi_latest_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return kpi.kpi_latest(_data(spark, base_dir).kpi_history)


def kpi_run_delta_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return kpi.kpi_run_delta(_data(spark, base_dir).kpi_history)


# Month ends recomputed by the backfill query: three stored runs and one new month.
BACKFILL_FIRST = dt.date(2019, 10, 31)
BACKFILL_LAST = dt.date(2020, 1, 31)


def monthly_backfill_job(spark: SparkSession, base_dir: str) -> DataFrame:
    d = _data(spark, base_dir)
    root = new_work_dir(spark, "backfill")
    series = kpi.KpiSeries(spark, f"{root}/series")
    series.initialise(d.kpi_history)
    return backfill.monthly_backfill(d, series, f"{root}/progress", BACKFILL_FIRST, BACKFILL_LAST,
                                     work_dir=f"{root}/runs")


# -- cohorts ------------------------------------------------------------------

def functional_banks_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return cohorts.functional_banks(_profile(spark, base_dir)).select(*FUNCTIONAL_COLUMNS)


def active_banks_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return cohorts.active_banks(_profile(spark, base_dir)).select(*FUNCTIONAL_COLUMNS)


FUNCTIONAL_COLUMNS = ["bank_id", "bank_name", "n_members", "n_transf_tot", "pc_active"]


def profiles_in_hours_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return cohorts.profiles_in_hours(_profile(spark, base_dir))


def _imputed(spark: SparkSession, base_dir: str) -> tuple[DataFrame, DataFrame, str]:
    work = new_work_dir(spark, "cohorts")
    d = _data(spark, base_dir)
    rows = profiling.bank_profiling_run(d, WINDOW, work)
    raw, imputed = clustering.clustering_inputs(rows, work_dir=work)
    return raw, imputed, work


def impute_profiles_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return _imputed(spark, base_dir)[1]


def transform_features_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return cohorts.transform_features(_imputed(spark, base_dir)[1])


def min_max_normalise_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return cohorts.min_max_normalise(_imputed(spark, base_dir)[1])


def pca_scores_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return cohorts.pca_scores(cohorts.transform_features(_imputed(spark, base_dir)[1]), 3)


def _scores(spark: SparkSession, base_dir: str) -> tuple[DataFrame, DataFrame]:
    _, imputed, work = _imputed(spark, base_dir)
    scores = materialize(cohorts.pca_scores(cohorts.transform_features(imputed), 3), work, "scores")
    return imputed, scores


def kmeans_clusters_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return cohorts.kmeans_clusters(_scores(spark, base_dir)[1])


def scored_banks_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Labelled imputed profiles, written as a table."""
    imputed, scores = _scores(spark, base_dir)
    out = cohorts.scored_banks(imputed, cohorts.kmeans_clusters(scores))
    path = f"{new_work_dir(spark, 'scored-banks')}/scored_banks"
    out.write.mode("overwrite").parquet(path)
    return spark.read.schema(out.schema).parquet(path)


def bank_clustering_run_job(spark: SparkSession, base_dir: str) -> DataFrame:
    work = new_work_dir(spark, "clustering")
    rows = profiling.bank_profiling_run(_data(spark, base_dir), WINDOW, work)
    return clustering.bank_clustering_run(rows, work_dir=work, output_path=f"{work}/labelled_banks")


def cohort_analysis_run_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clusters of the banks and their profiles as of the start of 2020."""
    work = new_work_dir(spark, "cohort-analysis")
    rows = profiling.bank_profiling_run(_data(spark, base_dir), RunWindow(end=LAST_FULL_YEAR_END), work)
    return clustering.cohort_analysis_run(rows, f"{work}/out", work)


def profile_histogram_job(spark: SparkSession, base_dir: str) -> DataFrame:
    rows = cohorts.functional_banks(_profile(spark, base_dir), min_members=0)
    return stats.histogram(rows, stats.HISTOGRAM_VARIABLES, 20)


# -- graph job ----------------------------------------------------------------

def graph_profiling_run_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The whole-history graph job as run on the default calculation date, with its exports."""
    work = new_work_dir(spark, "graph")
    return graph.graph_profiling_run(_data(spark, base_dir), WINDOW.end, f"{work}/exports", work)
