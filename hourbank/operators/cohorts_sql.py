"""Reference SQL (DuckDB) of the wide bank profile and of the cohort steps built on it.

The wide profile is stated as a join of the component queries' own reference
SQL, each as a subquery, plus the derived per-member ratios.  The cohort steps
(functional banks, hours, imputation, features, normalisation) and the long
KPI rows are restated over it.
"""

from hourbank.operators.cohorts import (ANALYSIS_VARIABLES, IMPUTED_COLUMNS, LOG_FEATURES, LOG_NORMALISED,
                                        MEAN_IMPUTED, RAW_FEATURES, SQRT_FEATURES)
from hourbank.operators.ledger_sql import (BANK_TRANSFER_TOTALS_SQL, CATEGORY_SHARE_AMOUNT_SQL,
                                           CATEGORY_SHARE_COUNT_SQL, POST_COUNTS_SQL)
from hourbank.operators.members_sql import ACTIVE_MEMBER_COUNTS_SQL
from hourbank.operators.network_sql import NETWORK_PROFILE_SQL
from hourbank.params import DEFAULT_END
from hourbank.operators.stats import HISTOGRAM_VARIABLES
from hourbank.plans.profiling import PROFILE_RUN_COLUMNS

_CATS = [f"cat{c}" for c in range(1, 10)]
_SHARES = ", ".join([f"sc.pc_transf_{k}" for k in ["nocat"] + _CATS]
                    + [f"sa.pc_amount_{k}" for k in ["nocat"] + _CATS])
_NETWORK = ("nw.density, nw.n_transf, nw.n_edges, nw.n_nodes, nw.avg_centrality, nw.median_centrality, "
            "nw.min_centrality, nw.max_centrality, nw.n_popular_members, nw.pc_popular_members")

# The results of four queries are read as views: organization_profile, activity_last_year, inert_members and delay_first_transfer.
# One row per bank of organizations, 69 columns, at the default calculation date.
BANK_PROFILE_SQL = f"""
WITH op AS (SELECT * FROM organization_profile),
ac AS ({ACTIVE_MEMBER_COUNTS_SQL}),
im AS (SELECT * FROM inert_members),
dl AS (SELECT * FROM delay_first_transfer),
tt AS ({BANK_TRANSFER_TOTALS_SQL}),
sc AS ({CATEGORY_SHARE_COUNT_SQL}),
sa AS ({CATEGORY_SHARE_AMOUNT_SQL}),
pc AS ({POST_COUNTS_SQL}),
nw AS ({NETWORK_PROFILE_SQL}),
ly AS (SELECT * FROM activity_last_year),
base AS (
  SELECT op.*, coalesce(ac.n_active_members, 0)::BIGINT AS n_active_members, im.pc_inert, dl.avg_delay,
         coalesce(tt.n_transf_tot, 0)::BIGINT AS n_transf_tot, coalesce(tt.amount_tot, 0)::BIGINT AS amount_tot,
         {_SHARES},
         coalesce(pc.n_posts, 0)::BIGINT AS n_posts, pc.n_offers, pc.n_inquiry, pc.n_group_post,
         pc.ratio_inquiry_offer, pc.frac_group_posts,
         {_NETWORK},
         ly.n_transf_ly, ly.bank_age_months, ly.threshold, ly.flag_active_ly
  FROM op
  LEFT JOIN ac ON ac.bank_id = op.bank_id LEFT JOIN im ON im.bank_id = op.bank_id
  LEFT JOIN dl ON dl.bank_id = op.bank_id LEFT JOIN tt ON tt.bank_id = op.bank_id
  LEFT JOIN sc ON sc.bank_id = op.bank_id LEFT JOIN sa ON sa.bank_id = op.bank_id
  LEFT JOIN pc ON pc.bank_id = op.bank_id LEFT JOIN nw ON nw.bank_id = op.bank_id
  LEFT JOIN ly ON ly.bank_id = op.bank_id),
wide AS (
  SELECT *,
         round_even(n_transf_tot::DOUBLE / nullif(n_members, 0), 1) AS ntransf_per_member,
         round_even(amount_tot::DOUBLE / nullif(n_members, 0), 1) AS amount_per_member,
         round_even(n_active_members::DOUBLE / nullif(n_members, 0) * 100, 2) AS pc_active,
         CASE WHEN n_transf_tot > 0 THEN n_posts::DOUBLE / n_transf_tot ELSE 0.0 END AS frac_posts,
         round_even(n_posts::DOUBLE / nullif(n_members, 0), 1) AS npost_per_member,
         TIMESTAMP '{DEFAULT_END.isoformat()} 23:59:59' AS "timestamp"
  FROM base)
SELECT {", ".join(f'"{c}"' for c in PROFILE_RUN_COLUMNS)} FROM wide"""

_KPIS = [c for c in PROFILE_RUN_COLUMNS if c not in ("bank_name", "timestamp")]

# Every non-null cell of the wide profile except bank_name and timestamp, bank_id included.
KPI_LONG_SQL = f"""
WITH wide AS ({BANK_PROFILE_SQL}),
cast_wide AS (SELECT bank_id AS _bank_id, "timestamp", {", ".join(f'{c}::DOUBLE AS {c}' for c in _KPIS)}
              FROM wide)
SELECT kpi_name, kpi_value, _bank_id AS bank_id, "timestamp", 'float' AS kpi_value_type
FROM cast_wide UNPIVOT (kpi_value FOR kpi_name IN ({", ".join(_KPIS)}))"""

_FUNCTIONAL = f"""functional AS (
  SELECT * FROM ({BANK_PROFILE_SQL}) WHERE n_transf_tot > 0 AND n_members >= 2)"""

FUNCTIONAL_BANKS_SQL = f"""
WITH {_FUNCTIONAL}
SELECT bank_id, bank_name, n_members, n_transf_tot, pc_active FROM functional"""

ACTIVE_BANKS_SQL = f"""
WITH {_FUNCTIONAL}
SELECT bank_id, bank_name, n_members, n_transf_tot, pc_active FROM functional WHERE pc_active > 0"""

PROFILES_IN_HOURS_SQL = f"""
SELECT bank_id, -amount_tot::DOUBLE / 3600 AS amount_tot_hours,
       -amount_per_member::DOUBLE / 3600 AS amount_per_member_hours
FROM ({BANK_PROFILE_SQL})"""


def _finite(c: str) -> str:
    return f"CASE WHEN isfinite({c}::DOUBLE) THEN {c}::DOUBLE END"


def _hours(c: str) -> str:
    return f"-{c}::DOUBLE / 3600" if c in ("amount_tot", "amount_per_member") else c


IMPUTED_CTES = _IMPUTED = _FUNCTIONAL + f""",
clean AS (SELECT bank_id, {", ".join(f"{_finite(_hours(c))} AS {c}" for c in IMPUTED_COLUMNS)} FROM functional),
means AS (SELECT {", ".join(f"avg({c}) AS m_{c}" for c in MEAN_IMPUTED)} FROM clean),
imputed AS (
  SELECT bank_id, {", ".join(
      f"coalesce({c}, m_{c}, 0.0) AS {c}" if c in MEAN_IMPUTED else f"coalesce({c}, 0.0) AS {c}"
      for c in IMPUTED_COLUMNS)}
  FROM clean, means)"""

IMPUTE_PROFILES_SQL = f"WITH {_IMPUTED}\nSELECT * FROM imputed"


def _abslog(c: str) -> str:
    return f"CASE WHEN {c} > 1 THEN log10({c}) WHEN {c} < -1 THEN -log10(-{c}) ELSE 0.0 END"


TRANSFORM_FEATURES_SQL = f"""
WITH {_IMPUTED}
SELECT bank_id, {", ".join([f"sqrt(abs({c})) AS sqrt_{c}" for c in SQRT_FEATURES]
                           + [f"{_abslog(c)} AS abslog_{c}" for c in LOG_FEATURES]
                           + [f"{c}::DOUBLE AS {c}" for c in RAW_FEATURES])}
FROM imputed"""


def _log1p(c: str) -> str:
    return f"CASE WHEN {c} > -1 THEN log10(1 + {c}) END" if c in LOG_NORMALISED else f"{c}::DOUBLE"


NORMALISED_CTES = _IMPUTED + f""",
y AS (SELECT bank_id, {", ".join(f"{_log1p(c)} AS {c}" for c in ANALYSIS_VARIABLES)} FROM imputed),
b AS (SELECT {", ".join(f"min({c}) AS lo_{c}, max({c}) AS hi_{c}" for c in ANALYSIS_VARIABLES)} FROM y),
normalised AS (
  SELECT bank_id, {", ".join(
      f"CASE WHEN hi_{c} <> lo_{c} THEN ({c} - lo_{c}) / (hi_{c} - lo_{c}) END AS {c}" for c in ANALYSIS_VARIABLES)}
  FROM y, b)"""

MIN_MAX_NORMALISE_SQL = f"WITH {NORMALISED_CTES}\nSELECT * FROM normalised"

_ACTIVITY = ["bank_id", "bank_name", "timestamp", "n_transf_tot", "amount_tot", "ntransf_per_member",
             "amount_per_member", "n_active_members", "pc_active", "pc_inert", "avg_delay", "n_posts",
             "frac_posts", "npost_per_member", "n_offers", "n_inquiry", "n_group_post", "ratio_inquiry_offer",
             "frac_group_posts"]

# The activity indicators of the ten banks with the smallest ids.
INDICATOR_GROUP_ACTIVITY_SQL = f"""
SELECT {", ".join(f'"{c}"' for c in _ACTIVITY)} FROM ({BANK_PROFILE_SQL}) ORDER BY bank_id LIMIT 10"""

# The series after this run: other dates' rows untouched, this date's rows replaced.
KPI_APPEND_SQL = f"""
SELECT kpi_name, kpi_value, bank_id, "timestamp", kpi_value_type FROM kpi_history
WHERE "timestamp" <> TIMESTAMP '{DEFAULT_END.isoformat()} 23:59:59'
UNION ALL
({KPI_LONG_SQL})"""

# Twenty equal bins per indicator over banks with exchanges; a value falls in the
# bin whose edges hold it, the last bin closed.
PROFILE_HISTOGRAM_SQL = f"""
WITH wide AS ({BANK_PROFILE_SQL}),
vals AS (
  SELECT variable, value FROM (
    SELECT bank_id, {", ".join(f"{c}::DOUBLE AS {c}" for c in HISTOGRAM_VARIABLES)}
    FROM wide WHERE n_transf_tot > 0)
  UNPIVOT (value FOR variable IN ({", ".join(HISTOGRAM_VARIABLES)}))),
rng AS (
  SELECT variable, CASE WHEN min(value) = max(value) THEN min(value) - 0.5 ELSE min(value) END AS lo,
         CASE WHEN min(value) = max(value) THEN max(value) + 0.5 ELSE max(value) END AS hi
  FROM vals GROUP BY variable),
grid AS (
  SELECT variable, bin::INT AS bin, lo + bin * ((hi - lo) / 20) AS lower,
         CASE WHEN bin = 19 THEN hi ELSE lo + (bin + 1) * ((hi - lo) / 20) END AS upper
  FROM rng, range(20) t(bin))
SELECT g.variable, g.bin, g.lower, g.upper, count(v.value)::BIGINT AS n
FROM grid g LEFT JOIN vals v
  ON v.variable = g.variable AND v.value >= g.lower AND (v.value < g.upper OR (g.bin = 19 AND v.value <= g.upper))
GROUP BY 1, 2, 3, 4"""
