"""Reference SQL of the member queries (see :mod:`hourbank.operators.sql_common`)."""

from hourbank.operators.sql_common import END_DATE, LEGS, with_ctes

_ACTIVE_MEMBERS = f"""
SELECT DISTINCT mb.id AS member_id, mb.organization_id
FROM transfers t
JOIN legs l ON l.transfer_id = t.id
JOIN accounts a ON a.id = l.account_id
JOIN members mb ON mb.id = a.accountable_id
WHERE t.created_at > CAST(CAST({END_DATE} - INTERVAL 3 MONTH AS DATE) AS TIMESTAMP)
  AND a.accountable_type = 'Member'"""

ACTIVE_MEMBERS_SQL = with_ctes(LEGS, _ACTIVE_MEMBERS)

ACTIVE_MEMBER_COUNTS_SQL = with_ctes(LEGS + f",\nact AS ({_ACTIVE_MEMBERS})", """
SELECT organization_id AS bank_id, count(*)::BIGINT AS n_active_members
FROM act WHERE organization_id IS NOT NULL GROUP BY 1""")

ACTIVE_USERS_TASK_SQL = with_ctes(LEGS, """
SELECT DISTINCT mb.id AS member_id, mb.organization_id
FROM legs l
JOIN accounts a ON a.id = l.account_id
JOIN members mb ON mb.id = a.accountable_id
WHERE l.created_at > TIMESTAMP '2013-01-01 00:00:00' AND l.created_at < TIMESTAMP '2020-01-01 00:00:00'
  AND a.accountable_type = 'Member'""")
