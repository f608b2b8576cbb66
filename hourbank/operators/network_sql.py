"""Reference SQL of the network queries."""

from hourbank.operators.sql_common import EDGES, END_DATE, LEGS, with_ctes

DIRECTED_EDGES_SQL = with_ctes(EDGES, "SELECT * FROM de")

UNDIRECTED_EDGES_SQL = with_ctes(EDGES, "SELECT * FROM ue")

# Reads the result of the node query as a view, member_nodes.
_CENTRALITY = EDGES + """,
dc AS (
  SELECT cent.bank_id, nodes.organization_id, cent.account_id, nodes.special_type, cent.centrality
  FROM cent JOIN member_nodes nodes ON nodes.account_id = cent.account_id
  WHERE nodes.organization_id IS NOT NULL)"""

DEGREE_CENTRALITY_SQL = with_ctes(_CENTRALITY, "SELECT * FROM dc")

TOP_CENTRAL_MEMBERS_SQL = with_ctes(_CENTRALITY, """
SELECT bank_id, rank, account_id, organization_id, special_type, centrality FROM (
  SELECT dc.*, CAST(row_number() OVER (PARTITION BY bank_id ORDER BY centrality DESC, account_id) AS INT)
         AS rank
  FROM dc) WHERE rank <= 10""")


def _summary(with_median: bool) -> str:
    median = "median(centrality) AS median_centrality," if with_median else ""
    median_out = "median_centrality," if with_median else ""
    return f"""
nstat AS (SELECT bank_id, count(*)::BIGINT AS n_nodes, avg(centrality) AS avg_centrality, {median}
                 min(centrality) AS min_centrality, max(centrality) AS max_centrality,
                 count(*) FILTER (WHERE centrality > 0.2)::BIGINT AS n_popular_members
          FROM cent GROUP BY 1),
estat AS (SELECT bank_id, count(*)::BIGINT AS n_edges FROM ue GROUP BY 1),
fstat AS (SELECT bank_id, sum(n_transf)::BIGINT AS n_transf FROM de GROUP BY 1)
SELECT bank_id,
       CASE WHEN n_nodes < 2 THEN 0.0 ELSE 2.0 * n_edges / (n_nodes * (n_nodes - 1)) END AS density,
       n_transf, n_edges, n_nodes, avg_centrality, {median_out} min_centrality, max_centrality,
       n_popular_members, n_popular_members::DOUBLE / n_nodes * 100 AS pc_popular_members
FROM nstat JOIN estat USING (bank_id) JOIN fstat USING (bank_id)"""


NETWORK_PROFILE_SQL = f"WITH {EDGES},{_summary(True)}"

BANK_COUNT_SQL = with_ctes(EDGES, "SELECT count(DISTINCT bank_id)::BIGINT AS n_banks FROM de")

RECIPROCAL_PAIRS_SQL = with_ctes(EDGES, """
SELECT ab.bank_id, ab.account_id_emis AS node_a, ab.account_id_dest AS node_b,
       ab.n_transf AS n_ab, ba.n_transf AS n_ba, ab.amount AS amount_ab, ba.amount AS amount_ba
FROM de ab JOIN de ba
  ON ab.account_id_emis = ba.account_id_dest AND ab.account_id_dest = ba.account_id_emis
 AND ab.bank_id = ba.bank_id
WHERE ab.account_id_emis < ab.account_id_dest""")

# Whole-history graph: every leg pair, self-exchanges included.
_ACTIVITY = LEGS + """,
mae AS (
  SELECT e.account_id_emis, e.account_id_dest, e.n_transf, e.amount,
         coalesce(ae.organization_id, ad.organization_id) AS bank_id
  FROM (SELECT n.account_id AS account_id_emis, p.account_id AS account_id_dest,
               count(*)::BIGINT AS n_transf, sum(n.amount)::BIGINT AS amount
        FROM legs n JOIN legs p ON n.transfer_id = p.transfer_id AND n.amount < 0 AND p.amount > 0
        GROUP BY 1, 2) e
  LEFT JOIN accounts ae ON ae.id = e.account_id_emis
  LEFT JOIN accounts ad ON ad.id = e.account_id_dest
  WHERE coalesce(ae.organization_id, ad.organization_id) IS NOT NULL),
de AS (SELECT * FROM mae),
ue AS (
  SELECT bank_id, least(account_id_emis, account_id_dest) AS node_a,
         greatest(account_id_emis, account_id_dest) AS node_b, count(*) AS n_directions
  FROM de GROUP BY 1, 2, 3),
ends AS (SELECT bank_id, node_a AS account_id FROM ue UNION ALL SELECT bank_id, node_b FROM ue),
deg AS (SELECT bank_id, account_id, count(*) AS degree FROM ends GROUP BY 1, 2),
sizes AS (SELECT bank_id, count(*) AS n_nodes FROM deg GROUP BY 1),
cent AS (
  SELECT deg.bank_id, deg.account_id,
         CASE WHEN sizes.n_nodes = 1 THEN 1.0 ELSE deg.degree::DOUBLE / (sizes.n_nodes - 1) END AS centrality
  FROM deg JOIN sizes USING (bank_id))"""

MEMBER_ACTIVITY_EDGES_SQL = with_ctes(_ACTIVITY, "SELECT * FROM mae")

NETWORK_PROFILE_BASIC_SQL = f"WITH {_ACTIVITY},{_summary(False)}"

# The graph job run on the default calculation date: demography in years (read as the
# view organization_profile_years), the whole-history network, and the run date.
def _graph_profiling_run_sql() -> str:
    net = ("nb.density, nb.n_transf, nb.n_edges, nb.n_nodes, nb.avg_centrality, nb.min_centrality, "
           "nb.max_centrality, nb.n_popular_members, nb.pc_popular_members")
    return f"""
WITH op AS (SELECT * FROM organization_profile_years),
nb AS ({NETWORK_PROFILE_BASIC_SQL})
SELECT op.*, {net}, {END_DATE} AS run_date
FROM op LEFT JOIN nb ON nb.bank_id = op.bank_id"""


GRAPH_PROFILING_RUN_SQL = _graph_profiling_run_sql()
