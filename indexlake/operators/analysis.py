"""Exploration and quick-analysis queries over the scanned readings."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from indexlake.functions.scalar import exact_mean, percent_change, threshold_flag
from indexlake.operators.latest import latest_value
from indexlake.operators.marts import ALL_ITEMS

NATIONAL = "Nasional"
THRESHOLD = 135.0
# Relative standard deviation asked of the approximate distinct counts: 5% of the
# exact count are over three of them. A smaller one doubles the sketch's columns,
# which take longer than the rows.
APPROX_RSD = 0.0142


def national_series(readings: DataFrame, national: str = NATIONAL, all_items: str = ALL_ITEMS) -> DataFrame:
    """The national all-items series in date order (NULL dates last)."""
    return (
        readings.where((F.col("state") == national) & (F.col("division") == all_items))
        .select("date", "index")
        .orderBy(F.col("date").asc_nulls_last(), F.col("index").asc_nulls_first())
    )


def latest_cpi_by_state(readings: DataFrame, all_items: str = ALL_ITEMS) -> DataFrame:
    """All-items index of every state at the table-wide latest month, highest first."""
    month = latest_value(readings, "date")
    return (
        readings.where((F.col("division") == all_items) & (F.col("date") == month))
        .select("state", "date", F.col("index").alias("cpi_index"))
        .orderBy(F.col("cpi_index").desc_nulls_first(), F.col("state").asc_nulls_first())
    )


def profile_aggregates() -> list:
    """The aggregates of ``dataset_profile``, to combine with other checks."""
    return [
        F.count(F.lit(1)).alias("total_records"),
        F.min("date").alias("earliest_date"),
        F.max("date").alias("latest_date"),
        F.countDistinct("state").alias("num_states"),
        F.countDistinct("division").alias("num_divisions"),
    ]


def dataset_profile(readings: DataFrame) -> DataFrame:
    """Row count, date range and exact distinct counts of states and divisions."""
    return readings.agg(*profile_aggregates())


def approx_dataset_profile(readings: DataFrame, rsd: float = APPROX_RSD) -> DataFrame:
    """``dataset_profile`` with HyperLogLog++ distinct counts.

    The rows are first reduced to one per series, within each task before the
    shuffle, so the sketches see few rows. They merge in any order, so the
    estimate does not depend on partitioning.
    """
    series = readings.groupBy("state", "division").agg(
        F.count(F.lit(1)).alias("_n"), F.min("date").alias("_first"), F.max("date").alias("_last")
    )
    return series.agg(
        F.coalesce(F.sum("_n"), F.lit(0)).alias("total_records"),
        F.min("_first").alias("earliest_date"),
        F.max("_last").alias("latest_date"),
        F.approx_count_distinct("state", rsd).alias("num_states"),
        F.approx_count_distinct("division", rsd).alias("num_divisions"),
    )


def distinct_divisions(readings: DataFrame, all_items: str = ALL_ITEMS) -> DataFrame:
    """Distinct division codes other than all-items, in code-text order."""
    return (
        readings.where(F.col("division") != all_items)
        .select("division")
        .distinct()
        .orderBy("division")
    )


def latest_state_levels(readings: DataFrame, national: str = NATIONAL, all_items: str = ALL_ITEMS) -> DataFrame:
    """``state, index`` of the all-items readings of the latest month, without the national row, in no order."""
    return readings.where(
        (F.col("division") == all_items)
        & (F.col("date") == latest_value(readings, "date"))
        & F.col("state").isNotNull()
        & (F.col("state") != national)
    ).select("state", "index")


def state_levels_vs_mean(
    readings: DataFrame,
    national: str = NATIONAL,
    threshold: float = THRESHOLD,
    all_items: str = ALL_ITEMS,
) -> DataFrame:
    """Latest all-items index per state (national row left out), with the
    cross-state mean and a strict above-threshold flag. Highest first."""
    rows = latest_state_levels(readings, national, all_items)
    mean = rows.agg(exact_mean("index")).scalar()
    return rows.select(
        "state",
        "index",
        mean.alias("mean_index"),
        threshold_flag("index", threshold).alias("above_threshold"),
    ).orderBy(F.col("index").desc_nulls_first(), F.col("state").asc_nulls_first())


def price_gap(levels: DataFrame) -> DataFrame:
    """Highest and lowest state and the gap between them, in points and percent.

    Ties go to the smallest state name. NULL indices are skipped; with no
    rows left the single row is all NULL.
    """
    rows = levels.where(F.col("index").isNotNull())
    extremes = rows.agg(
        F.min_by("state", F.struct((-F.col("index")).alias("k"), F.col("state"))).alias("highest_state"),
        F.max("index").alias("highest_index"),
        F.min_by("state", F.struct(F.col("index").alias("k"), F.col("state"))).alias("lowest_state"),
        F.min("index").alias("lowest_index"),
    )
    return extremes.select(
        "highest_state",
        "highest_index",
        "lowest_state",
        "lowest_index",
        (F.col("highest_index") - F.col("lowest_index")).alias("price_gap"),
        percent_change("highest_index", "lowest_index").alias("pct_gap"),
    )


def latest_national_cpi(series: DataFrame) -> DataFrame:
    """Latest date of the national series and its greatest index there.

    Both NULL when the series is empty (reported as not available).
    """
    best = series.where(F.col("date").isNotNull()).agg(F.max(F.struct("date", "index")).alias("_b"))
    return best.select(F.col("_b.date").alias("date"), F.col("_b.index").alias("index"))


@dataclass(frozen=True)
class QuickAnalysis:
    """Quick statistics plus the data behind the two charts."""

    summary: DataFrame
    national_trend: DataFrame
    state_levels: DataFrame


def quick_analysis_report(
    readings: DataFrame,
    national: str = NATIONAL,
    threshold: float = THRESHOLD,
    all_items: str = ALL_ITEMS,
) -> QuickAnalysis:
    """Latest national index, highest and lowest state and the price gap.

    ``summary`` is one row of unrounded values; ``national_trend`` and
    ``state_levels`` are the side outputs that feed the trend and state
    charts.
    """
    trend = national_series(readings, national, all_items)
    levels = state_levels_vs_mean(readings, national, threshold, all_items)
    national_value = latest_national_cpi(trend).select("index").scalar()
    gap = price_gap(latest_state_levels(readings, national, all_items))
    summary = gap.select(national_value.alias("national_cpi"), *gap.columns)
    return QuickAnalysis(summary=summary, national_trend=trend, state_levels=levels)
