"""DuckDB statements for the marts, stated with plain windows."""

from indexlake.operators.staging_sql import STAGED_READINGS_SQL

# Mean of index values scaled to 10^-4 units: exact, whatever the order.
_MEAN = (
    "CASE WHEN COUNT(index_value) > 0 THEN "
    "CAST(SUM(CAST(ROUND(index_value * 10000) AS BIGINT)) AS DOUBLE) "
    "/ (CAST(COUNT(index_value) AS DOUBLE) * 10000) END"
)

INFLATION_BY_STATE_SQL = f"""
WITH staged AS ({STAGED_READINGS_SQL})
SELECT state, date, index_value,
       ((index_value / LAG(index_value, 1) OVER w) - 1) * 100 AS mom_change,
       ((index_value / LAG(index_value, 12) OVER w) - 1) * 100 AS yoy_change,
       ((index_value / LAG(index_value, 12) OVER w) - 1) * 100 AS inflation_rate
FROM staged
WHERE division = 'overall'
WINDOW w AS (PARTITION BY state ORDER BY date ASC NULLS LAST, index_value ASC NULLS FIRST)
"""

CATEGORY_AVERAGE_SQL = f"""
WITH staged AS ({STAGED_READINGS_SQL})
SELECT date, division, category_name, {_MEAN} AS avg_index
FROM staged
WHERE division <> 'overall'
GROUP BY date, division, category_name
"""

INFLATION_BY_CATEGORY_SQL = f"""
WITH avg AS ({CATEGORY_AVERAGE_SQL})
SELECT date, division, category_name, avg_index,
       ((avg_index / LAG(avg_index, 1) OVER w) - 1) * 100 AS mom_change,
       ((avg_index / LAG(avg_index, 12) OVER w) - 1) * 100 AS yoy_change
FROM avg
WINDOW w AS (PARTITION BY division ORDER BY date ASC NULLS LAST, category_name ASC NULLS FIRST)
"""

LATEST_PERIOD_ROWS_SQL = f"""
WITH staged AS ({STAGED_READINGS_SQL})
SELECT * FROM staged WHERE date = (SELECT MAX(date) FROM staged)
"""

# One row per state of the comparison mart: those that report at the latest
# month, repeated where the dimension lists a name more than once.
COMPARED_STATES_SQL = f"""
SELECT reporting.state
FROM (SELECT DISTINCT state FROM ({LATEST_PERIOD_ROWS_SQL})) AS reporting
LEFT JOIN state_regions ON state_regions.state_name = reporting.state
"""
