"""Run each query over a folder holding the input tables.

The folder holds ``cpi_data``, ``categories``, ``state_regions`` and
``load_metadata`` as Parquet (a file or a folder each, named
``<table>.parquet``), for the drill-down also ``cpi_data_3d`` and ``cpi_data_4d``. Every function takes ``(spark, data_dir)`` and returns
a lazy DataFrame; nothing runs until an action.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from indexlake.operators import analysis, comparisons, contributions, forecast, latest, marts, outages, quality, reports, staging
from indexlake.sources import dimensions, scans

TABLES = ("cpi_data", "cpi_data_3d", "cpi_data_4d", "categories", "state_regions", "load_metadata")


def table_path(data_dir: str, table: str) -> str:
    if table not in TABLES:
        raise ValueError(f"unknown input table {table!r}")
    return f"{data_dir.rstrip('/')}/{table}.parquet"


def read_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return scans.cpi_scan(spark, table_path(data_dir, "cpi_data"))


def read_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    return scans.category_scan(spark, table_path(data_dir, "categories"))


def read_states(spark: SparkSession, data_dir: str) -> DataFrame:
    return dimensions.state_dimension(spark, spark.read.parquet(table_path(data_dir, "state_regions")))


def read_load_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, "load_metadata"))


def read_staged(spark: SparkSession, data_dir: str) -> DataFrame:
    return staging.stage_cpi_monthly(read_readings(spark, data_dir), read_categories(spark, data_dir))


# Scans and staging.
def cpi_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_readings(spark, data_dir)


def category_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_categories(spark, data_dir)


def state_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_states(spark, data_dir)


def stage_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    return staging.stage_categories(read_categories(spark, data_dir))


def stage_cpi_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_staged(spark, data_dir)


# Marts and their parts.
def inflation_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    return marts.inflation_by_state(read_staged(spark, data_dir))


def calendar_yoy_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    inflation = marts.inflation_by_state(read_staged(spark, data_dir), zero_base_fails=False)
    return comparisons.calendar_yoy_by_state(inflation)


def inflation_contributions(spark: SparkSession, data_dir: str) -> DataFrame:
    return contributions.inflation_contributions(read_readings(spark, data_dir))


def inflation_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    return forecast.inflation_forecast(read_readings(spark, data_dir))


def regional_inflation_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return comparisons.regional_inflation_summary(inflation_by_state(spark, data_dir), read_states(spark, data_dir))


def inflation_drilldown(spark: SparkSession, data_dir: str) -> DataFrame:
    tables = {2: "cpi_data", 3: "cpi_data_3d", 4: "cpi_data_4d"}
    releases = {level: scans.cpi_scan(spark, table_path(data_dir, table)) for level, table in tables.items()}
    return comparisons.inflation_drilldown(releases, read_categories(spark, data_dir))


def category_average(spark: SparkSession, data_dir: str) -> DataFrame:
    return marts.category_average(read_staged(spark, data_dir))


def inflation_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    return marts.inflation_by_category(read_staged(spark, data_dir))


def latest_period_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return latest.latest_period_rows(read_staged(spark, data_dir))


def division_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    return marts.division_pivot(latest.latest_period_rows(read_staged(spark, data_dir)))


def region_enrichment(spark: SparkSession, data_dir: str) -> DataFrame:
    return marts.region_enrichment(division_pivot(spark, data_dir), read_states(spark, data_dir))


def state_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    return marts.state_rank(division_pivot(spark, data_dir))


def pct_vs_cheapest(spark: SparkSession, data_dir: str) -> DataFrame:
    return marts.pct_vs_cheapest(division_pivot(spark, data_dir))


def state_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    return marts.state_comparison(read_staged(spark, data_dir), read_states(spark, data_dir))


# Exploration and quick analysis.
def national_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return analysis.national_series(read_readings(spark, data_dir))


def latest_cpi_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    return analysis.latest_cpi_by_state(read_readings(spark, data_dir))


def dataset_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return analysis.dataset_profile(read_readings(spark, data_dir))


def approx_dataset_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return analysis.approx_dataset_profile(read_readings(spark, data_dir))


def distinct_divisions(spark: SparkSession, data_dir: str) -> DataFrame:
    return analysis.distinct_divisions(read_readings(spark, data_dir))


def state_levels_vs_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    return analysis.state_levels_vs_mean(read_readings(spark, data_dir))


def price_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    return analysis.price_gap(analysis.latest_state_levels(read_readings(spark, data_dir)))


def latest_national_cpi(spark: SparkSession, data_dir: str) -> DataFrame:
    return analysis.latest_national_cpi(national_series(spark, data_dir))


def quick_analysis_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return analysis.quick_analysis_report(read_readings(spark, data_dir)).summary


# Reports.
def state_mart_and_month(spark: SparkSession, data_dir: str):
    """The state mart and its latest month, read from the staged rows."""
    staged = read_staged(spark, data_dir)
    month = latest.latest_value(staged.where(F.col("division") == marts.ALL_ITEMS))
    return marts.inflation_by_state(staged), month


def category_mart_and_month(spark: SparkSession, data_dir: str):
    """The category mart and its latest month, read from the staged rows."""
    staged = read_staged(spark, data_dir)
    month = latest.latest_value(staged.where(F.col("division") != marts.ALL_ITEMS))
    return marts.inflation_by_category(staged), month


def latest_state_inflation(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.latest_state_inflation(*state_mart_and_month(spark, data_dir))


def latest_category_inflation(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.latest_category_inflation(*category_mart_and_month(spark, data_dir))


def state_rankings(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.state_rankings(state_comparison(spark, data_dir))


def top_inflation_states(spark: SparkSession, data_dir: str) -> DataFrame:
    mart, month = state_mart_and_month(spark, data_dir)
    return reports.top_inflation_states(mart, latest=month)


def category_definitions(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.category_definitions(read_categories(spark, data_dir))


def load_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.load_history(read_load_log(spark, data_dir))


def load_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    return outages.load_outages(read_load_log(spark, data_dir))


def recent_load_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.recent_load_summary(read_load_log(spark, data_dir))


def latest_inflation_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.latest_inflation_rates(*state_mart_and_month(spark, data_dir))


def top_inflation_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    mart, month = category_mart_and_month(spark, data_dir)
    return reports.top_inflation_categories(mart, latest=month)


def state_price_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.state_price_comparison(state_comparison(spark, data_dir))


# Data quality.
def extract_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.extract_validation(spark.read.parquet(table_path(data_dir, "cpi_data")))


def row_count_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.row_count_reconciliation(
        spark.read.parquet(table_path(data_dir, "cpi_data")), read_staged(spark, data_dir)
    )


def staging_null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.staging_null_counts(read_staged(spark, data_dir))


def staging_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.staging_validation(
        spark.read.parquet(table_path(data_dir, "cpi_data")), read_staged(spark, data_dir)
    )


def layer_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.refreshed_row_counts(
        spark.read.parquet(table_path(data_dir, "cpi_data")),
        read_categories(spark, data_dir),
        read_staged(spark, data_dir),
        region_enrichment(spark, data_dir),
    )


def mart_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    # The state mart holds one row per staged all-items reading, same date.
    staged = read_staged(spark, data_dir)
    return quality.mart_freshness(staged.where(F.col("division") == marts.ALL_ITEMS))


def audited_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """The six declared staging and mart tables as built from the folder."""
    staged = read_staged(spark, data_dir)
    states = read_states(spark, data_dir)
    return {
        "staging.cpi_monthly": staged,
        "staging.categories": staging.stage_categories(read_categories(spark, data_dir)),
        "staging.states": states,
        "mart.inflation_by_state": marts.inflation_by_state(staged),
        "mart.inflation_by_category": marts.inflation_by_category(staged),
        "mart.state_comparison": marts.state_comparison(staged, states),
    }


def constraint_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.constraint_violations(audited_tables(spark, data_dir))


def series_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.series_gaps(read_readings(spark, data_dir))


def late_reporters(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.late_reporters(read_readings(spark, data_dir))
