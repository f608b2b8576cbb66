"""Common table expressions of the reference SQL (DuckDB dialect).

The reference SQL restates each query over the raw extracts, registered as
views under their table names, for the default parameters of
:mod:`hourbank.params`.  Tests run it in DuckDB and compare with the Spark
result; it is a second, independent statement of what a query returns.
"""

from hourbank.params import DEFAULT_END, DEFAULT_START

START = f"TIMESTAMP '{DEFAULT_START.isoformat()} 00:00:00'"
END = f"TIMESTAMP '{DEFAULT_END.isoformat()} 00:00:00'"
END_DATE = f"DATE '{DEFAULT_END.isoformat()}'"

# Current version of every leg: the rows carrying the newest updated_at of their id
# (exact copies removed by DISTINCT).
LEGS = """legs AS (
  SELECT DISTINCT m.id, m.transfer_id, m.account_id, m.amount, m.created_at, m.updated_at
  FROM movements m
  JOIN (SELECT id, max(updated_at) AS newest FROM movements GROUP BY id) v
    ON m.id = v.id AND m.updated_at = v.newest)"""

# Exchanges of the default window, with post and category.
INTERCHANGES = LEGS + f""",
window_legs AS (
  SELECT * FROM legs WHERE abs(amount) >= 60 AND created_at BETWEEN {START} AND {END}),
ia AS (
  SELECT n.id AS id_mov1, p.id AS id_mov2, n.transfer_id,
         n.account_id AS account_id_emis, p.account_id AS account_id_dest,
         n.amount, n.created_at, n.updated_at, t.post_id, po.category_id
  FROM window_legs n
  JOIN window_legs p ON n.transfer_id = p.transfer_id AND n.amount < 0 AND p.amount > 0
                     AND n.account_id <> p.account_id
  LEFT JOIN transfers t ON t.id = n.transfer_id
  LEFT JOIN posts po ON po.id = t.post_id)"""

# Exchanges attributed to a bank.
TWB = INTERCHANGES + """,
twb AS (
  SELECT ia.*, coalesce(ae.organization_id, ad.organization_id) AS bank_id
  FROM ia
  JOIN accounts ae ON ae.id = ia.account_id_emis
  JOIN accounts ad ON ad.id = ia.account_id_dest
  WHERE coalesce(ae.organization_id, ad.organization_id) IS NOT NULL)"""

# Directed and undirected edges of the window.
EDGES = TWB + """,
de AS (
  SELECT account_id_emis, account_id_dest, count(*)::BIGINT AS n_transf,
         sum(amount)::BIGINT AS amount, max(bank_id) AS bank_id
  FROM twb GROUP BY account_id_emis, account_id_dest),
ue AS (
  SELECT bank_id, least(account_id_emis, account_id_dest) AS node_a,
         greatest(account_id_emis, account_id_dest) AS node_b,
         sum(n_transf)::BIGINT AS n_transf, sum(amount)::BIGINT AS amount, count(*)::INT AS n_directions
  FROM de GROUP BY 1, 2, 3),
ends AS (SELECT bank_id, node_a AS account_id FROM ue UNION ALL SELECT bank_id, node_b FROM ue),
deg AS (SELECT bank_id, account_id, count(*) AS degree FROM ends GROUP BY 1, 2),
sizes AS (SELECT bank_id, count(*) AS n_nodes FROM deg GROUP BY 1),
cent AS (
  SELECT deg.bank_id, deg.account_id, sizes.n_nodes,
         CASE WHEN sizes.n_nodes = 1 THEN 1.0 ELSE deg.degree::DOUBLE / (sizes.n_nodes - 1) END AS centrality
  FROM deg JOIN sizes USING (bank_id))"""


def with_ctes(ctes: str, body: str) -> str:
    return f"WITH {ctes}\n{body}"


def half_up_pct(num: str, den: str, digits: int, scale: int = 100) -> str:
    """SQL for ``num / den * scale`` rounded half away from zero (decimal rounding)."""
    return f"round(CAST(({num})::DOUBLE * {scale} / ({den}) AS DECIMAL(38, 6)), {digits})::DOUBLE"


def half_up_avg(expr: str, digits: int) -> str:
    """SQL for ``avg(expr)`` rounded half away from zero."""
    return f"round(CAST(avg({expr}) AS DECIMAL(38, 6)), {digits})::DOUBLE"
