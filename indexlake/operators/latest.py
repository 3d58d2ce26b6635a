"""The table-wide latest period."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def latest_value(df: DataFrame, column: str = "date") -> Column:
    """Greatest non-NULL ``column`` of the whole table, as a scalar subquery.

    It is computed over every row before any other filter, and evaluated
    once per query (a global aggregate with partial aggregation).
    """
    return df.agg(F.max(column)).scalar()


def at_latest(df: DataFrame, column: str = "date") -> DataFrame:
    """Rows of ``df`` at the table-wide latest ``column``; none when all are NULL."""
    return df.where(F.col(column) == latest_value(df, column))


def latest_period_rows(staged: DataFrame) -> DataFrame:
    """Staged readings at the latest month, all five columns, duplicates kept."""
    return at_latest(staged, "date")
