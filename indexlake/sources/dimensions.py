"""The area-to-region dimension used by the comparison mart."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from indexlake.schemas import STATES

# Default dimension: Malaysia's 16 states and federal territories with their
# three-letter codes, grouped by region (name, code) in alphabetical order.
DEFAULT_REGIONS: dict[str, list[tuple[str, str]]] = {
    "Central": [("Selangor", "SGR"), ("W.P. Kuala Lumpur", "KUL"), ("W.P. Putrajaya", "PJY")],
    "East Coast": [("Kelantan", "KTN"), ("Pahang", "PHG"), ("Terengganu", "TRG")],
    "East Malaysia": [("Sabah", "SBH"), ("Sarawak", "SWK"), ("W.P. Labuan", "LBN")],
    "Northern": [("Kedah", "KDH"), ("Perak", "PRK"), ("Perlis", "PLS"), ("Pulau Pinang", "PNG")],
    "Southern": [("Johor", "JHR"), ("Melaka", "MLK"), ("Negeri Sembilan", "NSN")],
}


def default_states(spark: SparkSession) -> DataFrame:
    rows = [(code, name, region) for region, states in DEFAULT_REGIONS.items() for name, code in states]
    return spark.createDataFrame(rows, STATES)


def state_dimension(spark: SparkSession, table: DataFrame | None = None) -> DataFrame:
    """The given state table unchanged, or the built-in default.

    Names are not trimmed or re-cased: the comparison mart matches them to
    the readings exactly.
    """
    if table is None:
        return default_states(spark)
    return table.select("state_code", "state_name", "region")
