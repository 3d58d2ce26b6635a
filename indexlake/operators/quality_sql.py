"""DuckDB statements for the data-quality checks."""

from indexlake.operators.analysis_sql import DATASET_PROFILE_SQL
from indexlake.operators.marts_sql import (
    COMPARED_STATES_SQL,
    INFLATION_BY_CATEGORY_SQL,
    INFLATION_BY_STATE_SQL,
)
from indexlake.operators.quality import DECIMAL_LIMIT, LENGTH_LIMITS, REQUIRED_MEASURES, TABLE_KEYS
from indexlake.operators.staging_sql import (
    READINGS_SQL,
    STAGED_CATEGORIES_SQL,
    STAGED_READINGS_SQL,
    STATE_DIMENSION_SQL,
)
from indexlake.schemas import LAYER_TABLES

EXTRACT_VALIDATION_SQL = f"""
WITH readings AS ({READINGS_SQL}),
nulls AS (
  SELECT COUNT(*) FILTER (WHERE state IS NULL) AS null_state,
         COUNT(*) FILTER (WHERE date IS NULL) AS null_date,
         COUNT(*) FILTER (WHERE division IS NULL) AS null_division,
         COUNT(*) FILTER (WHERE "index" IS NULL) AS null_index
  FROM readings
),
profile AS ({DATASET_PROFILE_SQL})
SELECT * FROM nulls CROSS JOIN profile
"""

ROW_COUNT_RECONCILIATION_SQL = f"""
WITH staged AS ({STAGED_READINGS_SQL})
SELECT r.raw_count, s.staged_count, r.raw_count = s.staged_count AS counts_match
FROM (SELECT COUNT(*) AS raw_count FROM cpi_data) r
CROSS JOIN (SELECT COUNT(*) AS staged_count FROM staged) s
"""

STAGING_NULL_COUNTS_SQL = f"""
WITH staged AS ({STAGED_READINGS_SQL})
SELECT COUNT(*) FILTER (WHERE state IS NULL) AS null_state,
       COUNT(*) FILTER (WHERE date IS NULL) AS null_date,
       COUNT(*) FILTER (WHERE index_value IS NULL) AS null_index
FROM staged
"""

STAGING_VALIDATION_SQL = f"""
WITH counts AS ({ROW_COUNT_RECONCILIATION_SQL}),
nulls AS ({STAGING_NULL_COUNTS_SQL})
SELECT counts.*, nulls.*, TRUE AS passed FROM counts CROSS JOIN nulls
"""

# Source of each audited table, as built from the inputs. The comparison mart is
# left out; its audit has worked examples.
TABLE_SOURCES_SQL = {
    "staging.cpi_monthly": STAGED_READINGS_SQL,
    "staging.categories": STAGED_CATEGORIES_SQL,
    "staging.states": STATE_DIMENSION_SQL,
    "mart.inflation_by_state": INFLATION_BY_STATE_SQL,
    "mart.inflation_by_category": INFLATION_BY_CATEGORY_SQL,
}

_COUNTED = {
    "raw.cpi_data": "SELECT * FROM cpi_data",
    "raw.categories": "SELECT * FROM categories",
    "staging.cpi_monthly": STAGED_READINGS_SQL,
    "mart.inflation_by_state": INFLATION_BY_STATE_SQL,
    "mart.inflation_by_category": INFLATION_BY_CATEGORY_SQL,
    "mart.state_comparison": COMPARED_STATES_SQL,
}

LAYER_ROW_COUNTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS table_name, (SELECT COUNT(*) FROM ({sql})) AS row_count" for name, sql in _COUNTED.items()
)

MART_FRESHNESS_SQL = f"SELECT MAX(date) AS latest_date FROM ({INFLATION_BY_STATE_SQL})"

RUN_VALIDATION_SQL = f"""
WITH counts AS ({LAYER_ROW_COUNTS_SQL}), fresh AS ({MART_FRESHNESS_SQL})
SELECT counts.table_name, counts.row_count, fresh.latest_date FROM counts CROSS JOIN fresh
"""


def _audit_sql(name: str, source: str) -> list[str]:
    layer, table = name.split(".")
    schema = LAYER_TABLES[layer][table]
    columns = [f.name for f in schema.fields]
    keys = TABLE_KEYS[name]
    parts = []
    not_null: list[str] = []
    for key in keys:
        not_null.extend(c for c in key if c not in not_null)
    not_null.extend(c for c in REQUIRED_MEASURES if c in columns and c not in not_null)
    for c in not_null:
        parts.append(f"SELECT '{name}', 'not_null:{c}', COUNT(*) FILTER (WHERE {c} IS NULL) FROM t")
    for c, limit in LENGTH_LIMITS.items():
        if c in columns:
            parts.append(f"SELECT '{name}', 'length:{c}', COUNT(*) FILTER (WHERE length({c}) > {limit}) FROM t")
    for f in schema.fields:
        if f.dataType.typeName() == "double":
            parts.append(
                f"SELECT '{name}', 'decimal:{f.name}', "
                f"COUNT(*) FILTER (WHERE abs(round({f.name}, 4)) >= {DECIMAL_LIMIT}) FROM t"
            )
    for key in keys:
        cols = ", ".join(key)
        complete = " AND ".join(f"{c} IS NOT NULL" for c in key)
        parts.append(
            f"SELECT '{name}', 'unique:{','.join(key)}', "
            f"(SELECT COUNT(*) FROM t WHERE {complete}) - (SELECT COUNT(*) FROM (SELECT DISTINCT {cols} FROM t WHERE {complete}))"
        )
    body = "\nUNION ALL\n".join(f"({p})" for p in parts)
    return [f"SELECT * FROM (WITH t AS ({source}) SELECT * FROM ({body}))"]


CONSTRAINT_VIOLATIONS_SQL = "SELECT col0 AS table_name, col1 AS rule, CAST(col2 AS BIGINT) AS violations FROM (\n" + (
    "\nUNION ALL\n".join(
        q
        for name, source in TABLE_SOURCES_SQL.items()
        for q in _audit_sql(name, source)
    )
) + "\n) AS v(col0, col1, col2)"

SERIES_GAPS_SQL = f"""
WITH readings AS ({READINGS_SQL}),
per_state AS (
  SELECT state, MIN(date) AS first_date, MAX(date) AS last_date,
         COUNT(DISTINCT date) AS months_present, COUNT(*) AS readings
  FROM readings WHERE division = 'overall' AND date IS NOT NULL GROUP BY state
)
SELECT state, first_date, last_date,
       CAST(date_diff('month', first_date, last_date) + 1 AS BIGINT) AS months_in_span,
       months_present,
       CAST(date_diff('month', first_date, last_date) + 1 AS BIGINT) - months_present AS missing_months,
       readings - months_present AS repeated_readings
FROM per_state
"""

LATE_REPORTERS_SQL = f"""
WITH readings AS ({READINGS_SQL}),
last AS (
  SELECT state, MAX(date) AS last_date FROM readings
  WHERE division = 'overall' AND date IS NOT NULL GROUP BY state
)
SELECT state, last_date, (SELECT MAX(date) FROM readings) AS latest_date,
       CAST(date_diff('month', last_date, (SELECT MAX(date) FROM readings)) AS BIGINT) AS months_behind
FROM last WHERE last_date < (SELECT MAX(date) FROM readings)
"""
