"""What the cleaned readings are, in DuckDB SQL."""

CLEAN_READINGS_SQL = r"""
WITH spellings AS (
    SELECT lower(spelling) AS folded, arg_min(spelling, (-n, spelling)) AS spelling
    FROM (SELECT trim(state, ' ') AS spelling, count(*) AS n FROM cpi_data GROUP BY ALL)
    WHERE spelling <> '' GROUP BY ALL
), standard AS (
    SELECT s.spelling AS state, date::DATE AS date,
           regexp_replace(lower(trim(division, ' ')), '^([0-9])$', '0\1') AS division, "index" AS index_value
    FROM cpi_data LEFT JOIN spellings s ON lower(trim(state, ' ')) = s.folded
)
SELECT state, date, division, max(index_value) AS index_value
FROM standard
WHERE state <> '' AND date IS NOT NULL AND division <> '' AND index_value IS NOT NULL AND NOT isnan(index_value)
  AND length(state) <= 100 AND length(division) <= 10 AND abs(round(index_value, 4)) < 1000000
GROUP BY ALL
"""
