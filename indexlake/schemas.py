"""Declared schemas of every table the pipeline reads or writes.

Every column is nullable: the source files are, and the declared keys and
not-null rules are audited (see ``operators.quality``) rather than enforced.
"""

from __future__ import annotations

from pyspark.sql.types import (
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


S, D, F, L = StringType(), DateType(), DoubleType(), LongType()

# Raw layer: as the jobs receive the data.
RAW_CPI = _schema(("state", S), ("date", D), ("division", S), ("index", F))
RAW_CATEGORIES = _schema(("division", S), ("desc_en", S), ("desc_bm", S), ("digits", L))
LOAD_METADATA = _schema(
    ("load_id", L),
    ("table_name", S),
    ("load_timestamp", TimestampNTZType()),
    ("records_loaded", L),
    ("load_status", S),
    ("error_message", S),
    ("source_file", S),
)

# The readings' revision history; valid_to is NULL while a row is valid.
READING_HISTORY = _schema(*((f.name, f.dataType) for f in RAW_CPI), ("valid_from", D), ("valid_to", D))

# Staging layer.
STAGED_CATEGORIES = _schema(
    ("division", S), ("category_name_en", S), ("category_name_bm", S), ("category_level", L)
)
STAGED_CPI = _schema(
    ("state", S), ("date", D), ("division", S), ("category_name", S), ("index_value", F)
)
STATES = _schema(("state_code", S), ("state_name", S), ("region", S))

# Mart layer.
INFLATION_BY_STATE = _schema(
    ("state", S),
    ("date", D),
    ("index_value", F),
    ("mom_change", F),
    ("yoy_change", F),
    ("inflation_rate", F),
)
INFLATION_BY_CATEGORY = _schema(
    ("date", D),
    ("division", S),
    ("category_name", S),
    ("avg_index", F),
    ("mom_change", F),
    ("yoy_change", F),
)
STATE_COMPARISON = _schema(
    ("state", S),
    ("latest_date", D),
    ("overall_cpi", F),
    ("food_cpi", F),
    ("housing_cpi", F),
    ("transport_cpi", F),
    ("rank_overall", L),
    ("region", S),
    ("pct_vs_cheapest", F),
)

# Tables of each layer, by name without the layer prefix.
LAYER_TABLES: dict[str, dict[str, StructType]] = {
    "raw": {
        "cpi_data": RAW_CPI,
        "cpi_data_3d": RAW_CPI,
        "cpi_data_4d": RAW_CPI,
        "categories": RAW_CATEGORIES,
        "load_metadata": LOAD_METADATA,
        "reading_history": READING_HISTORY,
    },
    "staging": {"categories": STAGED_CATEGORIES, "cpi_monthly": STAGED_CPI, "states": STATES},
    "mart": {
        "inflation_by_state": INFLATION_BY_STATE,
        "inflation_by_category": INFLATION_BY_CATEGORY,
        "state_comparison": STATE_COMPARISON,
    },
}
