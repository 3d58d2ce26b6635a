"""The three marts: inflation by state, inflation by category, state comparison."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from indexlake.functions.scalar import exact_mean, percent_change
from indexlake.operators.latest import latest_period_rows
from indexlake.operators.ranking import rank_descending_nulls_first
from indexlake.operators.series import row_offset_lags

ALL_ITEMS = "overall"
MONTH_OFFSET = 1
YEAR_OFFSET = 12

# Pivot of the comparison mart: output column -> division code.
PIVOT_CODES: dict[str, str] = {
    "overall_cpi": "overall",
    "food_cpi": "01",
    "housing_cpi": "04",
    "transport_cpi": "07",
}


def inflation_by_state(
    staged: DataFrame,
    all_items: str = ALL_ITEMS,
    offsets: Sequence[int] = (MONTH_OFFSET, YEAR_OFFSET),
    zero_base_fails: bool = True,
) -> DataFrame:
    """Month-over-month and year-over-year change of each state's all-items index.

    One row per staged all-items reading, duplicates kept. A state (NULL is
    one series) is ordered by date (NULLs last), then index (NULLs first);
    the changes compare with the row 1 and 12 places earlier, so they count
    rows, not months. ``inflation_rate`` repeats ``yoy_change``.
    """
    month, year = offsets
    rows = staged.where(F.col("division") == all_items).select("state", "date", "index_value")
    lagged = row_offset_lags(
        rows,
        partition="state",
        order=[F.col("date").asc_nulls_last(), F.col("index_value").asc_nulls_first()],
        order_columns=["date"],
        value="index_value",
        offsets=(month, year),
    )
    yoy = percent_change("index_value", f"prev_{year}", zero_base_fails)
    return lagged.select(
        "state",
        "date",
        "index_value",
        percent_change("index_value", f"prev_{month}", zero_base_fails).alias("mom_change"),
        yoy.alias("yoy_change"),
        yoy.alias("inflation_rate"),
    )


def category_average(staged: DataFrame, all_items: str = ALL_ITEMS) -> DataFrame:
    """Unweighted mean index across states per month, division and name.

    All-items rows and NULL divisions are left out; every other reading
    counts once (copies count twice, a national series is one more state).
    The groups are few and wide, so partial aggregation shrinks each map
    task's output to one row per group before the shuffle.
    """
    return (
        staged.where(F.col("division") != all_items)
        .groupBy("date", "division", "category_name")
        .agg(exact_mean("index_value").alias("avg_index"))
    )


def inflation_by_category(
    staged: DataFrame,
    all_items: str = ALL_ITEMS,
    offsets: Sequence[int] = (MONTH_OFFSET, YEAR_OFFSET),
    scale: int = 4,
) -> DataFrame:
    """Change of the cross-state mean index of each division.

    The mean is taken first (``category_average``), then each division is a
    series ordered by date (NULLs last) and name (NULLs first): this is the
    change of the mean, not the mean of changes. After the aggregate a
    division holds one row per month and name, so its window is small.
    """
    month, year = offsets
    avg = category_average(staged, all_items)
    w = Window.partitionBy("division").orderBy(
        F.col("date").asc_nulls_last(), F.col("category_name").asc_nulls_first()
    )
    return avg.select(
        "date",
        "division",
        "category_name",
        "avg_index",
        percent_change("avg_index", F.lag("avg_index", month).over(w)).alias("mom_change"),
        percent_change("avg_index", F.lag("avg_index", year).over(w)).alias("yoy_change"),
    )


def division_pivot(latest_rows: DataFrame, codes: Mapping[str, str] = PIVOT_CODES) -> DataFrame:
    """One row per state of the latest month with one column per chosen code.

    Each column is the greatest non-NULL index of that exact code. The rows
    are not pre-filtered to the codes, so a state reporting none of them
    still appears, with NULLs.
    """
    measures = [
        F.max(F.when(F.col("division") == code, F.col("index_value"))).alias(name)
        for name, code in codes.items()
    ]
    return latest_rows.groupBy("state", F.col("date").alias("latest_date")).agg(*measures)


def region_enrichment(pivot: DataFrame, states: DataFrame) -> DataFrame:
    """Add the region of each state by exact name; unknown states keep NULL.

    The dimension has one row per area and grows with the data; Spark
    broadcasts it while it is small and shuffles both sides beyond that.
    """
    dim = states.select(F.col("state_name").alias("_name"), F.col("region"))
    joined = pivot.join(dim, pivot["state"] == dim["_name"], "left")
    return joined.select(*[pivot[c] for c in pivot.columns], dim["region"])


def state_rank(pivot: DataFrame) -> DataFrame:
    """Rank by all-items index, most expensive first, NULLs first, ties shared."""
    ranked = rank_descending_nulls_first(pivot, "overall_cpi", "rank_overall")
    return ranked.select("state", "overall_cpi", "rank_overall")


def cheapest_premium(df: DataFrame, value: str = "overall_cpi"):
    """Percent above the smallest non-NULL ``value`` of the whole table."""
    return percent_change(value, df.agg(F.min(value)).scalar())


def pct_vs_cheapest(pivot: DataFrame) -> DataFrame:
    """How far each state's latest all-items index lies above the cheapest."""
    return pivot.select("state", "overall_cpi", cheapest_premium(pivot).alias("pct_vs_cheapest"))


def state_comparison(staged: DataFrame, states: DataFrame) -> DataFrame:
    """Latest-month league of states.

    Pivot of the latest month, region by exact name, global rank and the
    premium over the cheapest state. The table has no order of its own;
    reports sort it.
    """
    pivot = division_pivot(latest_period_rows(staged))
    enriched = region_enrichment(pivot, states)
    ranked = rank_descending_nulls_first(enriched, "overall_cpi", "rank_overall")
    return ranked.select(
        "state",
        "latest_date",
        "overall_cpi",
        "food_cpi",
        "housing_cpi",
        "transport_cpi",
        "rank_overall",
        "region",
        cheapest_premium(pivot).alias("pct_vs_cheapest"),
    )


__all__ = [
    "category_average",
    "division_pivot",
    "inflation_by_category",
    "inflation_by_state",
    "pct_vs_cheapest",
    "region_enrichment",
    "state_comparison",
    "state_rank",
]
