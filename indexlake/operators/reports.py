"""Reports over the marts and the audit log.

The latest-month reports take an optional ``latest`` month: a mart has one
row per staged reading with the same date, so the month can be read from
the staged rows instead of planning the whole mart a second time inside the
subquery. Each report sorts on unrounded values and rounds only what it shows, with
``round_report``. Every sort states its NULL placement and ends on a
natural key, so equal values come out in a fixed order. Top-k reports keep
only ``k`` rows per partition before the final merge.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from indexlake.functions.scalar import round_report
from indexlake.operators.latest import at_latest


def _at(mart: DataFrame, latest: Column | None) -> DataFrame:
    """Rows at the latest month: ``latest`` when the caller knows it from a
    cheaper source than the mart itself, else the mart's own latest date."""
    return at_latest(mart) if latest is None else mart.where(F.col("date") == latest)


def latest_state_inflation(state_mart: DataFrame, latest: Column | None = None) -> DataFrame:
    """Every state at the latest month, highest yearly change first (NULLs last)."""
    return (
        _at(state_mart, latest)
        .orderBy(
            F.col("yoy_change").desc_nulls_last(),
            F.col("state").asc_nulls_first(),
            F.col("index_value").asc_nulls_first(),
            F.col("mom_change").asc_nulls_first(),
        )
        .select(
            "state",
            "date",
            F.col("index_value").alias("cpi"),
            round_report("mom_change").alias("mom_pct"),
            round_report("yoy_change").alias("yoy_pct"),
        )
    )


def latest_category_inflation(category_mart: DataFrame, latest: Column | None = None) -> DataFrame:
    """Every category at the latest month, highest yearly change first (NULLs last)."""
    return (
        _at(category_mart, latest)
        .orderBy(
            F.col("yoy_change").desc_nulls_last(),
            F.col("division").asc_nulls_first(),
            F.col("category_name").asc_nulls_first(),
        )
        .select(
            "category_name",
            round_report("avg_index").alias("avg_cpi"),
            round_report("mom_change").alias("mom_pct"),
            round_report("yoy_change").alias("yoy_pct"),
        )
    )


def state_rankings(comparison: DataFrame) -> DataFrame:
    """League table in rank order; states without an all-items reading rank 1."""
    return comparison.orderBy(F.col("rank_overall").asc_nulls_first(), F.col("state").asc_nulls_first()).select(
        "rank_overall",
        "state",
        round_report("overall_cpi").alias("cpi"),
        round_report("pct_vs_cheapest").alias("pct_above_cheapest"),
        "region",
    )


def top_inflation_states(state_mart: DataFrame, k: int = 5, latest: Column | None = None) -> DataFrame:
    """The ``k`` states with the highest year-over-year change at the latest month."""
    return (
        _at(state_mart, latest)
        .where(F.col("yoy_change").isNotNull())
        .orderBy(F.col("yoy_change").desc(), F.col("state").asc_nulls_first())
        .limit(k)
        .select("state", round_report("yoy_change").alias("inflation_rate_pct"))
    )


def category_definitions(categories: DataFrame, k: int = 15, level: int = 2) -> DataFrame:
    """The first ``k`` codes of one level with their English names."""
    return (
        categories.where(F.col("digits") == level)
        .orderBy(F.col("division").asc_nulls_first(), F.col("desc_en").asc_nulls_first())
        .limit(k)
        .select("division", "desc_en")
    )


def _newest_first(log: DataFrame) -> DataFrame:
    return log.orderBy(F.col("load_timestamp").desc_nulls_first(), F.col("load_id").desc_nulls_last())


def load_history(log: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most recent load attempts, all columns, error text whole."""
    return _newest_first(log).limit(k).select(
        "load_id", "table_name", "load_timestamp", "records_loaded", "load_status", "error_message", "source_file"
    )


def recent_load_summary(log: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` most recent loads: table, time, row count and status."""
    return _newest_first(log).limit(k).select("table_name", "load_timestamp", "records_loaded", "load_status")


def latest_inflation_rates(state_mart: DataFrame, latest: Column | None = None) -> DataFrame:
    """Every state's rounded yearly change at the latest month, NULLs first."""
    return (
        _at(state_mart, latest)
        .orderBy(F.col("yoy_change").desc_nulls_first(), F.col("state").asc_nulls_first())
        .select("state", round_report("yoy_change").alias("inflation_rate"))
    )


def top_inflation_categories(category_mart: DataFrame, k: int = 5, latest: Column | None = None) -> DataFrame:
    """The ``k`` categories with the highest yearly change; NULL changes lead."""
    return (
        _at(category_mart, latest)
        .orderBy(
            F.col("yoy_change").desc_nulls_first(),
            F.col("division").asc_nulls_first(),
            F.col("category_name").asc_nulls_first(),
        )
        .limit(k)
        .select("category_name", round_report("yoy_change").alias("yoy_inflation"))
    )


def state_price_comparison(comparison: DataFrame) -> DataFrame:
    """States by latest all-items index, most expensive first, with premium and region."""
    return comparison.orderBy(F.col("overall_cpi").desc_nulls_first(), F.col("state").asc_nulls_first()).select(
        "state",
        round_report("overall_cpi").alias("cpi"),
        round_report("pct_vs_cheapest").alias("pct_above_cheapest"),
        "region",
    )
