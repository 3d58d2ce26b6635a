"""Each query over a data folder equals the DuckDB statement of what it returns."""

from __future__ import annotations

import pytest

from indexlake.operators import analysis_sql, marts_sql, outages_sql, quality_sql, reports_sql, staging_sql
from indexlake.plans import folder
from tests.conftest import assert_same_rows

CASES = {
    "cpi_scan": staging_sql.READINGS_SQL,
    "category_scan": staging_sql.CATEGORY_SCAN_SQL,
    "state_dimension": staging_sql.STATE_DIMENSION_SQL,
    "stage_categories": staging_sql.STAGED_CATEGORIES_SQL,
    "stage_cpi_monthly": staging_sql.STAGED_READINGS_SQL,
    "inflation_by_state": marts_sql.INFLATION_BY_STATE_SQL,
    "category_average": marts_sql.CATEGORY_AVERAGE_SQL,
    "inflation_by_category": marts_sql.INFLATION_BY_CATEGORY_SQL,
    "latest_period_rows": marts_sql.LATEST_PERIOD_ROWS_SQL,
    "national_series": analysis_sql.NATIONAL_SERIES_SQL,
    "latest_cpi_by_state": analysis_sql.LATEST_CPI_BY_STATE_SQL,
    "dataset_profile": analysis_sql.DATASET_PROFILE_SQL,
    "distinct_divisions": analysis_sql.DISTINCT_DIVISIONS_SQL,
    "state_levels_vs_mean": analysis_sql.STATE_LEVELS_VS_MEAN_SQL,
    "price_gap": analysis_sql.PRICE_GAP_SQL,
    "latest_national_cpi": analysis_sql.LATEST_NATIONAL_CPI_SQL,
    "quick_analysis_report": analysis_sql.QUICK_ANALYSIS_REPORT_SQL,
    "latest_state_inflation": reports_sql.LATEST_STATE_INFLATION_SQL,
    "latest_category_inflation": reports_sql.LATEST_CATEGORY_INFLATION_SQL,
    "top_inflation_states": reports_sql.TOP_INFLATION_STATES_SQL,
    "category_definitions": reports_sql.CATEGORY_DEFINITIONS_SQL,
    "load_history": reports_sql.LOAD_HISTORY_SQL,
    "load_outages": outages_sql.LOAD_OUTAGES_SQL,
    "recent_load_summary": reports_sql.RECENT_LOAD_SUMMARY_SQL,
    "latest_inflation_rates": reports_sql.LATEST_INFLATION_RATES_SQL,
    "top_inflation_categories": reports_sql.TOP_INFLATION_CATEGORIES_SQL,
    "extract_validation": quality_sql.EXTRACT_VALIDATION_SQL,
    "row_count_reconciliation": quality_sql.ROW_COUNT_RECONCILIATION_SQL,
    "staging_null_counts": quality_sql.STAGING_NULL_COUNTS_SQL,
    "staging_validation": quality_sql.STAGING_VALIDATION_SQL,
    "layer_row_counts": quality_sql.LAYER_ROW_COUNTS_SQL,
    "mart_freshness": quality_sql.MART_FRESHNESS_SQL,
    "series_gaps": quality_sql.SERIES_GAPS_SQL,
    "late_reporters": quality_sql.LATE_REPORTERS_SQL,
}

# Reports whose row order is part of the result.
ORDERED = {
    "national_series", "latest_cpi_by_state", "distinct_divisions", "state_levels_vs_mean",
    "latest_state_inflation", "latest_category_inflation", "state_rankings", "top_inflation_states",
    "category_definitions", "load_history", "recent_load_summary", "latest_inflation_rates",
    "top_inflation_categories", "state_price_comparison",
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_small_folder(spark, small_dir, name):
    df = getattr(folder, name)(spark, small_dir)
    assert_same_rows(df, CASES[name], small_dir, ordered=name in ORDERED)


@pytest.mark.parametrize("name", sorted(CASES))
def test_odd_folder(spark, odd_dir, name):
    """Nulls, copies, repeated keys and case variants."""
    df = getattr(folder, name)(spark, odd_dir)
    assert_same_rows(df, CASES[name], odd_dir, ordered=name in ORDERED)


def test_approx_profile_within_five_percent(spark, odd_dir):
    exact = folder.dataset_profile(spark, odd_dir).first()
    approx = folder.approx_dataset_profile(spark, odd_dir).first()
    assert approx["total_records"] == exact["total_records"]
    assert approx["earliest_date"] == exact["earliest_date"]
    assert approx["latest_date"] == exact["latest_date"]
    for c in ("num_states", "num_divisions"):
        assert abs(approx[c] - exact[c]) <= 0.05 * exact[c]
