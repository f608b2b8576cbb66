"""Reference SQL of the ledger queries (see :mod:`hourbank.operators.sql_common`)."""

from hourbank.operators.sql_common import END, INTERCHANGES, LEGS, START, TWB, with_ctes

CURRENT_MOVEMENTS_SQL = with_ctes(LEGS, "SELECT * FROM legs")

INTERCHANGE_ACTIVITY_SQL = with_ctes(INTERCHANGES, "SELECT * FROM ia")

TRANSFERS_WITH_BANK_SQL = with_ctes(TWB, "SELECT * FROM twb")

BANK_TRANSFER_TOTALS_SQL = with_ctes(TWB, """
SELECT bank_id, count(*)::BIGINT AS n_transf_tot, sum(amount)::BIGINT AS amount_tot
FROM twb GROUP BY bank_id""")


def _share_sql(measure: str, prefix: str) -> str:
    classes = [("nocat", "-999")] + [(f"cat{c}", str(c)) for c in range(1, 10)]
    value = "1" if measure == "count" else "amount"
    sums = ",\n  ".join(f"sum(CASE WHEN cls = {v} THEN {value} ELSE 0 END) AS v_{k}" for k, v in classes)
    seen = ",\n  ".join(f"bool_or(cls = {v}) AS s_{k}" for k, v in classes)
    cols = ",\n  ".join(f"CASE WHEN s_{k} THEN round_even(v_{k}::DOUBLE / total * 100, 2) END AS {prefix}{k}"
                        for k, _ in classes)
    return with_ctes(TWB + f""",
classed AS (SELECT bank_id, coalesce(category_id, -999) AS cls, amount FROM twb),
per_bank AS (SELECT bank_id, sum({value}) AS total,
  {sums}
  FROM classed GROUP BY bank_id),
seen AS (SELECT
  {seen}
  FROM classed)""", f"""
SELECT bank_id,
  {cols}
FROM per_bank, seen""")


CATEGORY_SHARE_COUNT_SQL = _share_sql("count", "pc_transf_")
CATEGORY_SHARE_AMOUNT_SQL = _share_sql("amount", "pc_amount_")

MONTHLY_HOURS_PER_BANK_SQL = with_ctes(TWB, """
SELECT bank_id, CAST(date_trunc('month', created_at) AS DATE) AS month, count(*)::BIGINT AS n_transf,
       -sum(amount)::DOUBLE / 3600 AS hours
FROM twb GROUP BY 1, 2""")

BANK_ACTIVITY_RANKING_SQL = with_ctes(TWB + """,
tot AS (SELECT bank_id, count(*)::BIGINT AS n_transf_tot, sum(amount)::BIGINT AS amount_tot
        FROM twb GROUP BY bank_id)""", """
SELECT CAST(row_number() OVER (ORDER BY -amount_tot::DOUBLE / 3600 DESC, bank_id) AS INT) AS rank,
       tot.bank_id, o.name AS bank_name, n_transf_tot, -amount_tot::DOUBLE / 3600 AS hours,
       amount_tot::DOUBLE / (SELECT sum(amount_tot) FROM tot) * 100 AS share
FROM tot LEFT JOIN organizations o ON o.id = tot.bank_id""")

UNBALANCED_TRANSFERS_SQL = with_ctes(LEGS + """,
ids AS (SELECT id AS transfer_id FROM transfers UNION SELECT transfer_id FROM legs),
per AS (
  SELECT ids.transfer_id, count(l.id)::BIGINT AS n_legs,
         count(*) FILTER (WHERE l.amount < 0)::BIGINT AS n_neg,
         count(*) FILTER (WHERE l.amount > 0)::BIGINT AS n_pos,
         coalesce(sum(l.amount), 0)::BIGINT AS net_amount,
         ids.transfer_id IN (SELECT id FROM transfers) AS in_transfers
  FROM ids LEFT JOIN legs l ON l.transfer_id = ids.transfer_id
  GROUP BY ids.transfer_id)""", """
SELECT * FROM per
WHERE NOT (n_legs = 2 AND n_neg = 1 AND n_pos = 1 AND net_amount = 0 AND in_transfers)""")

ACCOUNT_BALANCE_CHECK_SQL = with_ctes(LEGS, """
SELECT a.id AS account_id, a.accountable_type, a.organization_id, a.balance,
       coalesce((SELECT sum(amount) FROM legs WHERE legs.account_id = a.id), 0)::BIGINT AS ledger_balance,
       (a.balance - coalesce((SELECT sum(amount) FROM legs WHERE legs.account_id = a.id), 0))::BIGINT
         AS difference
FROM accounts a
WHERE a.balance <> coalesce((SELECT sum(amount) FROM legs WHERE legs.account_id = a.id), 0)""")


def _dangling(name: str, child: str, fk: str, parent: str, pk: str, where: str = "") -> str:
    cond = f" AND {where}" if where else ""
    return f"""SELECT '{name}' AS "check", count(*)::BIGINT AS n_rows, count(DISTINCT c.{fk})::BIGINT AS n_keys
FROM {child} c WHERE c.{fk} IS NOT NULL{cond} AND NOT EXISTS (SELECT 1 FROM {parent} p WHERE p.{pk} = c.{fk})"""


REFERENCE_INTEGRITY_SQL = with_ctes(LEGS, "\nUNION ALL\n".join([
    _dangling("movements.account_id -> accounts.id", "legs", "account_id", "accounts", "id"),
    _dangling("movements.transfer_id -> transfers.id", "legs", "transfer_id", "transfers", "id"),
    _dangling("transfers.post_id -> posts.id", "transfers", "post_id", "posts", "id"),
    _dangling("accounts.organization_id -> organizations.id", "accounts", "organization_id",
              "organizations", "id"),
    _dangling("accounts.accountable_id -> members.id", "accounts", "accountable_id", "members", "id",
              "c.accountable_type = 'Member'"),
    _dangling("accounts.accountable_id -> organizations.id", "accounts", "accountable_id",
              "organizations", "id", "c.accountable_type = 'Organization'"),
    _dangling("members.user_id -> users.id", "members", "user_id", "users", "id"),
    _dangling("members.organization_id -> organizations.id", "members", "organization_id",
              "organizations", "id"),
    _dangling("posts.organization_id -> organizations.id", "posts", "organization_id",
              "organizations", "id"),
    _dangling("posts.member_id -> members.id", "posts", "member_id", "members", "id"),
]))

POST_COUNTS_SQL = f"""
SELECT organization_id AS bank_id, count(*)::BIGINT AS n_posts,
       count(*) FILTER (WHERE type = 'Offer')::BIGINT AS n_offers,
       count(*) FILTER (WHERE type = 'Inquiry')::BIGINT AS n_inquiry,
       count(*) FILTER (WHERE is_group)::BIGINT AS n_group_post,
       CASE WHEN count(*) FILTER (WHERE type = 'Offer') > 0
            THEN (count(*) FILTER (WHERE type = 'Inquiry'))::DOUBLE / count(*) FILTER (WHERE type = 'Offer')
            ELSE 0 END AS ratio_inquiry_offer,
       (count(*) FILTER (WHERE is_group))::DOUBLE / count(*) AS frac_group_posts
FROM posts
WHERE created_at BETWEEN {START} AND {END}
GROUP BY organization_id"""
