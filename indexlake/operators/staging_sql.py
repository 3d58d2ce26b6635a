"""DuckDB statements for the staging queries.

Each constant states what a query returns, over views named after the
input tables (``cpi_data``, ``categories``, ``state_regions``,
``load_metadata``). The tests run them next to the Spark operators.
"""

# Readings as scanned: NaN index read as NULL, all rows kept.
READINGS_SQL = """
SELECT state, date, division,
       CASE WHEN isnan("index") THEN NULL ELSE "index" END AS "index"
FROM cpi_data
"""

# Every reading with its level-2 English name, 'Overall' when there is none.
STAGED_READINGS_SQL = f"""
WITH readings AS ({READINGS_SQL})
SELECT r.state, r.date, r.division,
       COALESCE(c.desc_en, 'Overall') AS category_name,
       r."index" AS index_value
FROM readings r
LEFT JOIN (SELECT division, desc_en FROM categories WHERE digits = 2) c
  ON r.division = c.division
"""

STAGED_CATEGORIES_SQL = """
SELECT division, desc_en AS category_name_en, desc_bm AS category_name_bm,
       CAST(digits AS BIGINT) AS category_level
FROM categories WHERE digits = 2
"""

CATEGORY_SCAN_SQL = "SELECT division, desc_en, desc_bm, CAST(digits AS BIGINT) AS digits FROM categories"

STATE_DIMENSION_SQL = "SELECT state_code, state_name, region FROM state_regions"


def with_staged(body: str) -> str:
    """Wrap ``body`` so that it can read the CTE ``staged``."""
    return f"WITH staged AS ({STAGED_READINGS_SQL})\n{body}"
