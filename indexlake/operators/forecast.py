"""Forecasts of each state's all-items index."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from indexlake.functions.scalar import nan_to_null

HORIZON_MONTHS = 12
MIN_MONTHS = 24
# The mean step into a calendar month leans on the mean of all steps as if that had been seen this often.
PRIOR_STEPS = 12
# Readings this many times over or under the series' median are typing errors and shape no forecast.
OUTLIER_FACTOR = 10.0
BASE_INDEX = 100.0


def month_number(date: Column) -> Column:
    return F.year(date) * 12 + F.month(date) - 1


def _expected_steps(points: Column, drift: Column, origin: Column) -> Column:
    """Expected monthly log steps after the origin: the mean past step into each calendar month, drawn to the drift."""
    steps = F.transform(
        F.slice(points, F.lit(2), F.size(points)),
        lambda p, i: F.struct(p["month"].alias("month"), (p["month"] - F.get(points, i)["month"]).alias("gap"), (p["log"] - F.get(points, i)["log"]).alias("step")),
    )

    def expected(ahead: Column) -> Column:
        same = F.filter(steps, lambda s: (s["gap"] == 1) & ((s["month"] - origin - ahead) % 12 == 0))
        total = F.aggregate(same, F.lit(0.0), lambda sum_, s: sum_ + s["step"])
        return (total + drift * PRIOR_STEPS) / (F.size(same) + PRIOR_STEPS)

    return F.transform(F.sequence(F.lit(1), F.lit(HORIZON_MONTHS)), expected)


def inflation_forecast(readings: DataFrame, origin: dt.date | None = None, all_items: str = "overall") -> DataFrame:
    """Forecast each state's all-items index for the twelve months after ``origin``.

    The index is a random walk on a log scale: from the last reading it grows by
    a drift of its own and by what usually happens in each calendar month. Both
    are fitted per state to readings up to the origin month, by default 12
    months before the latest month of ``readings``. States with an index in
    fewer than 24 of those months have no forecast. Of repeated readings in a
    month the greatest index counts. ``actual_index`` is what came in later.
    A series that was never positive is forecast at 100, the index's base.

    A series has one point per calendar month, so it fits one row; readings are
    reduced to that before they move.
    """
    if origin is None:
        latest = readings.agg(F.add_months(F.trunc(F.max("date"), "MM"), -HORIZON_MONTHS).alias("origin")).scalar()
    else:
        latest = F.lit(origin)
    chosen = readings.where((F.col("division") == all_items) & F.col("state").isNotNull() & F.col("date").isNotNull())
    monthly = chosen.groupBy("state", month_number(F.col("date")).alias("month")).agg(F.max(nan_to_null("index")).alias("value"))
    monthly = monthly.where("value IS NOT NULL").withColumn("origin", month_number(latest))
    known = F.col("month") <= F.col("origin")
    series = monthly.groupBy("state", "origin").agg(
        F.count_if(known).alias("months"),
        F.median(F.when(known & (F.col("value") > 0), F.col("value"))).alias("middle"),
        F.sort_array(F.collect_list(F.struct("month", "value"))).alias("all"),
    )
    series = series.where(F.col("months") >= MIN_MONTHS)

    usable = F.filter(
        "all",
        lambda p: (p["month"] <= F.col("origin"))
        & p["value"].between(F.col("middle") / OUTLIER_FACTOR, F.col("middle") * OUTLIER_FACTOR),
    )
    points = F.transform(usable, lambda p: F.struct(p["month"].alias("month"), F.log(p["value"]).alias("log")))
    series = series.withColumn("points", points)
    first, last = F.get("points", F.lit(0)), F.get("points", F.size("points") - 1)
    drift = F.coalesce(F.try_divide(last["log"] - first["log"], last["month"] - first["month"]), F.lit(0.0))
    series = series.withColumn("last", last).withColumn("drift", drift)
    series = series.withColumn("steps", _expected_steps(F.col("points"), F.col("drift"), F.col("origin")))

    ahead = series.select("*", F.explode(F.sequence(F.lit(1), F.lit(HORIZON_MONTHS))).alias("ahead"))
    grown = F.aggregate(F.slice("steps", F.lit(1), F.col("ahead")), F.lit(0.0), lambda total, step: total + step)
    forecast = F.exp(F.col("last.log") + F.col("drift") * (F.col("origin") - F.col("last.month")) + grown)
    month = F.col("origin") + F.col("ahead")
    actual = F.get(F.filter("all", lambda p: p["month"] == month), F.lit(0))["value"]
    return ahead.select(
        "state",
        F.make_date(F.floor(month / 12).cast("int"), month % 12 + 1, F.lit(1)).alias("date"),
        F.coalesce(forecast, F.lit(BASE_INDEX)).alias("forecast_index"),
        actual.alias("actual_index"),
    )
