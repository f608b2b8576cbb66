"""Reference SQL of the KPI-series queries (DuckDB dialect), over ``kpi_history``."""

# One row per (bank, KPI, run timestamp): the greatest value of the copies, with its type.
KPI_HISTORY_DEDUP_SQL = """
SELECT kpi_name, kpi_value, bank_id, timestamp, kpi_value_type
FROM (SELECT *, row_number() OVER (PARTITION BY bank_id, kpi_name, timestamp
                                   ORDER BY kpi_value DESC, kpi_value_type DESC) AS rn
      FROM kpi_history)
WHERE rn = 1"""

# Latest run of every (bank, KPI), and the greatest value stored at that run.
KPI_LATEST_SQL = """
WITH newest AS (SELECT bank_id, kpi_name, max(timestamp) AS ts FROM kpi_history GROUP BY 1, 2)
SELECT h.bank_id, h.kpi_name, n.ts AS timestamp, max(h.kpi_value) AS kpi_value
FROM kpi_history h JOIN newest n
  ON h.bank_id = n.bank_id AND h.kpi_name = n.kpi_name AND h.timestamp = n.ts
GROUP BY 1, 2, 3"""

# Each reduced run row against the latest earlier run of the same bank and KPI.
KPI_RUN_DELTA_SQL = """
WITH reduced AS (SELECT bank_id, kpi_name, timestamp, max(kpi_value) AS kpi_value
                 FROM kpi_history GROUP BY 1, 2, 3),
pairs AS (SELECT c.bank_id, c.kpi_name, c.timestamp, c.kpi_value, max(p.timestamp) AS prev_timestamp
          FROM reduced c JOIN reduced p
            ON c.bank_id = p.bank_id AND c.kpi_name = p.kpi_name AND p.timestamp < c.timestamp
          GROUP BY 1, 2, 3, 4)
SELECT x.bank_id, x.kpi_name, x.timestamp, x.kpi_value, x.prev_timestamp, r.kpi_value AS prev_value,
       x.kpi_value - r.kpi_value AS delta
FROM pairs x JOIN reduced r
  ON r.bank_id = x.bank_id AND r.kpi_name = x.kpi_name AND r.timestamp = x.prev_timestamp"""
