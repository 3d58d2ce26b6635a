"""DuckDB statement for the outages of the load log."""

LOAD_OUTAGES_SQL = """
WITH loads AS (
  SELECT *, COUNT(*) FILTER (WHERE load_status = 'SUCCESS')
    OVER (PARTITION BY table_name ORDER BY load_timestamp, load_id) AS successes
  FROM load_metadata
  WHERE load_status IN ('SUCCESS', 'FAILED') AND load_timestamp IS NOT NULL
),
failures AS (SELECT * FROM loads WHERE load_status = 'FAILED')
SELECT f.table_name,
       arg_min(f.load_id, (f.load_timestamp, f.load_id)) AS first_load_id,
       MIN(f.load_timestamp) AS started_at,
       COUNT(*) AS failed_loads,
       list(f.error_message ORDER BY f.load_timestamp DESC, f.load_id DESC)[1] AS last_error,
       MIN(s.load_timestamp) AS recovered_at
FROM failures f LEFT JOIN loads s
  ON s.load_status = 'SUCCESS' AND s.table_name IS NOT DISTINCT FROM f.table_name AND s.successes = f.successes + 1
GROUP BY f.table_name, f.successes
"""
