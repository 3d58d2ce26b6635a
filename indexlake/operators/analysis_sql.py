"""DuckDB statements for the exploration and analysis queries."""

from indexlake.operators.staging_sql import READINGS_SQL

NATIONAL_SERIES_SQL = f"""
WITH readings AS ({READINGS_SQL})
SELECT date, "index" FROM readings
WHERE state = 'Nasional' AND division = 'overall'
ORDER BY date ASC NULLS LAST, "index" ASC NULLS FIRST
"""

LATEST_CPI_BY_STATE_SQL = f"""
WITH readings AS ({READINGS_SQL})
SELECT state, date, "index" AS cpi_index FROM readings
WHERE division = 'overall' AND date = (SELECT MAX(date) FROM readings)
ORDER BY cpi_index DESC NULLS FIRST, state ASC NULLS FIRST
"""

DATASET_PROFILE_SQL = f"""
WITH readings AS ({READINGS_SQL})
SELECT COUNT(*) AS total_records, MIN(date) AS earliest_date, MAX(date) AS latest_date,
       COUNT(DISTINCT state) AS num_states, COUNT(DISTINCT division) AS num_divisions
FROM readings
"""

DISTINCT_DIVISIONS_SQL = f"""
WITH readings AS ({READINGS_SQL})
SELECT DISTINCT division FROM readings WHERE division <> 'overall' ORDER BY division
"""

_LEVEL_ROWS = f"""
WITH readings AS ({READINGS_SQL}),
levels AS (
  SELECT state, "index" FROM readings
  WHERE division = 'overall' AND date = (SELECT MAX(date) FROM readings)
    AND state IS NOT NULL AND state <> 'Nasional'
)"""

STATE_LEVELS_VS_MEAN_SQL = f"""{_LEVEL_ROWS}
SELECT state, "index",
       (SELECT CASE WHEN COUNT("index") > 0 THEN
          CAST(SUM(CAST(ROUND("index" * 10000) AS BIGINT)) AS DOUBLE)
          / (CAST(COUNT("index") AS DOUBLE) * 10000) END FROM levels) AS mean_index,
       COALESCE("index" > 135, FALSE) AS above_threshold
FROM levels
ORDER BY "index" DESC NULLS FIRST, state ASC NULLS FIRST
"""

_GAP = """
gap AS (
  SELECT
    (SELECT state FROM levels WHERE "index" IS NOT NULL ORDER BY "index" DESC, state ASC LIMIT 1) AS highest_state,
    (SELECT MAX("index") FROM levels) AS highest_index,
    (SELECT state FROM levels WHERE "index" IS NOT NULL ORDER BY "index" ASC, state ASC LIMIT 1) AS lowest_state,
    (SELECT MIN("index") FROM levels) AS lowest_index
)"""

PRICE_GAP_SQL = f"""{_LEVEL_ROWS},{_GAP}
SELECT highest_state, highest_index, lowest_state, lowest_index,
       highest_index - lowest_index AS price_gap,
       ((highest_index / lowest_index) - 1) * 100 AS pct_gap
FROM gap
"""

_NATIONAL = """
national AS (
  SELECT date, "index" FROM readings
  WHERE state = 'Nasional' AND division = 'overall' AND date IS NOT NULL
)"""

LATEST_NATIONAL_CPI_SQL = f"""
WITH readings AS ({READINGS_SQL}),{_NATIONAL}
SELECT (SELECT MAX(date) FROM national) AS date,
       (SELECT MAX("index") FROM national WHERE date = (SELECT MAX(date) FROM national)) AS "index"
"""

QUICK_ANALYSIS_REPORT_SQL = f"""{_LEVEL_ROWS},{_GAP},{_NATIONAL}
SELECT (SELECT MAX("index") FROM national WHERE date = (SELECT MAX(date) FROM national)) AS national_cpi,
       highest_state, highest_index, lowest_state, lowest_index,
       highest_index - lowest_index AS price_gap,
       ((highest_index / lowest_index) - 1) * 100 AS pct_gap
FROM gap
"""
