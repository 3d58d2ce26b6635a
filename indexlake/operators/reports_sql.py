"""DuckDB statements for the reports."""

from indexlake.operators.marts_sql import INFLATION_BY_CATEGORY_SQL, INFLATION_BY_STATE_SQL


def report_round(expr: str) -> str:
    """15 significant digits, then 2 places with halves away from zero."""
    return (
        f"CASE WHEN ({expr}) IS NULL THEN NULL ELSE "
        f"CAST(ROUND(CAST(printf('%.15g', {expr}) AS DECIMAL(38,18)), 2) AS DOUBLE) END"
    )


_STATE_LATEST = f"""
WITH mart AS ({INFLATION_BY_STATE_SQL}),
latest AS (SELECT * FROM mart WHERE date = (SELECT MAX(date) FROM mart))"""

_CATEGORY_LATEST = f"""
WITH mart AS ({INFLATION_BY_CATEGORY_SQL}),
latest AS (SELECT * FROM mart WHERE date = (SELECT MAX(date) FROM mart))"""

LATEST_STATE_INFLATION_SQL = f"""{_STATE_LATEST}
SELECT state, date, index_value AS cpi, {report_round('mom_change')} AS mom_pct,
       {report_round('yoy_change')} AS yoy_pct
FROM latest ORDER BY yoy_change DESC NULLS LAST, state ASC NULLS FIRST,
  index_value ASC NULLS FIRST, mom_change ASC NULLS FIRST
"""

LATEST_CATEGORY_INFLATION_SQL = f"""{_CATEGORY_LATEST}
SELECT category_name, {report_round('avg_index')} AS avg_cpi, {report_round('mom_change')} AS mom_pct,
       {report_round('yoy_change')} AS yoy_pct
FROM latest ORDER BY yoy_change DESC NULLS LAST, division ASC NULLS FIRST, category_name ASC NULLS FIRST
"""

TOP_INFLATION_STATES_SQL = f"""{_STATE_LATEST}
SELECT state, {report_round('yoy_change')} AS inflation_rate_pct
FROM latest WHERE yoy_change IS NOT NULL
ORDER BY yoy_change DESC, state ASC NULLS FIRST LIMIT 5
"""

CATEGORY_DEFINITIONS_SQL = """
SELECT division, desc_en FROM categories WHERE digits = 2
ORDER BY division ASC NULLS FIRST, desc_en ASC NULLS FIRST LIMIT 15
"""

LOAD_HISTORY_SQL = """
SELECT load_id, table_name, load_timestamp, records_loaded, load_status, error_message, source_file
FROM load_metadata ORDER BY load_timestamp DESC NULLS FIRST, load_id DESC LIMIT 10
"""

RECENT_LOAD_SUMMARY_SQL = """
SELECT table_name, load_timestamp, records_loaded, load_status
FROM load_metadata ORDER BY load_timestamp DESC NULLS FIRST, load_id DESC LIMIT 5
"""

LATEST_INFLATION_RATES_SQL = f"""{_STATE_LATEST}
SELECT state, {report_round('yoy_change')} AS inflation_rate
FROM latest ORDER BY yoy_change DESC NULLS FIRST, state ASC NULLS FIRST
"""

TOP_INFLATION_CATEGORIES_SQL = f"""{_CATEGORY_LATEST}
SELECT category_name, {report_round('yoy_change')} AS yoy_inflation
FROM latest ORDER BY yoy_change DESC NULLS FIRST, division ASC NULLS FIRST, category_name ASC NULLS FIRST
LIMIT 5
"""
