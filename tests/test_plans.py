"""Physical plans: broadcasts, pushdown, pruning, and no Python in the hot path."""

from __future__ import annotations

import contextlib
import io

import pytest

from indexlake.plans import folder

QUERIES = [
    "stage_cpi_monthly", "inflation_by_state", "inflation_by_category", "state_comparison",
    "latest_state_inflation", "top_inflation_states", "state_levels_vs_mean", "price_gap",
    "dataset_profile", "constraint_violations", "layer_row_counts",
]


def plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.mark.parametrize("name", QUERIES)
def test_no_python_udfs(spark, small_dir, name):
    text = plan(getattr(folder, name)(spark, small_dir))
    for marker in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert marker not in text


def test_category_join_is_broadcast(spark, small_dir):
    text = plan(folder.stage_cpi_monthly(spark, small_dir))
    assert "BroadcastHashJoin" in text
    assert "SortMergeJoin" not in text


def test_all_items_filter_reaches_the_scan(spark, small_dir):
    text = plan(folder.inflation_by_state(spark, small_dir))
    assert "EqualTo(division,overall)" in text


def test_projection_is_pruned_at_the_scan(spark, small_dir):
    text = plan(folder.distinct_divisions(spark, small_dir))
    assert "ReadSchema: struct<division:string>" in text


def test_the_league_rank_is_not_one_global_window(spark, small_dir):
    text = plan(folder.state_comparison(spark, small_dir))
    assert "rank(" not in text.lower()


def test_both_category_lags_share_one_window(spark, small_dir):
    text = plan(folder.inflation_by_category(spark, small_dir))
    assert text.count("Window (") == 1 or text.count("Window [") == 1 or text.count(": Window") == 1


def test_latest_month_prunes_month_partitions(spark, small_dir):
    import tempfile

    from indexlake.operators.latest import latest_period_rows
    from indexlake.sources.warehouse import Warehouse

    wh = Warehouse(tempfile.mkdtemp(prefix="indexlake-prune-"), register=False)
    wh.write(folder.read_staged(spark, small_dir), "staging.cpi_monthly")
    text = plan(latest_period_rows(wh.read(spark, "staging.cpi_monthly")))
    assert "PartitionFilters: [isnotnull(date" in text
    assert "= Subquery" in text or "= scalar-subquery" in text.lower()


def test_state_mart_reads_its_input_once(spark, small_dir):
    """The rows with lags and the further copies of a group share one grouping."""
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    # Adaptive execution finds shared exchanges only while it runs.
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        text = plan(folder.inflation_by_state(spark, small_dir))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)
    assert sum("cpi_data.parquet" in line for line in text.splitlines()) == 1
