"""Cleaned readings and forecasts. The rows of single cases are made up."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from indexlake.operators import forecast
from indexlake.plans import folder
from indexlake.sources.warehouse import Warehouse

DAY = dt.date(2024, 1, 1)
READING = "state string, date date, division string, index double"


def test_forecast_halves_the_error_of_the_last_index(spark, small_dir):
    readings = folder.read_readings(spark, small_dir)
    found = forecast.inflation_forecast(readings).toPandas()
    latest = readings.agg(F.max("date")).first()[0]
    origin = dt.date(latest.year - 1, latest.month, 1)
    past = readings.where((F.col("division") == "overall") & (F.col("date") <= F.lit(origin)) & F.col("index").isNotNull())
    series = past.where("state IS NOT NULL").groupBy("state").agg(F.countDistinct("date").alias("n"), F.max_by("index", "date").alias("last"))
    last = series.where("n >= 24").toPandas().set_index("state")["last"]
    assert sorted(found["state"].unique()) == sorted(last.index) and len(found) == 12 * len(last)
    assert (found["forecast_index"] > 0).all() and found["date"].min() > origin and found["date"].max() == latest
    known = found[found["actual_index"].notna()]
    error = lambda value: ((value - known["actual_index"]).abs() / known["actual_index"]).median()
    assert error(known["forecast_index"]) <= error(known["state"].map(last)) / 2

    changed = readings.withColumn("index", F.when(F.col("date") > F.lit(origin), F.lit(1.0)).otherwise(F.col("index")))
    again = forecast.inflation_forecast(changed).toPandas().set_index(["state", "date"])["forecast_index"]
    assert (again.sort_index() == found.set_index(["state", "date"])["forecast_index"].sort_index()).all()


def test_forecast_follows_seasons_and_odd_series(spark):
    month = lambda i: dt.date(2015 + i // 12, i % 12 + 1, 1)
    season = lambda i: 100 * 1.002**i * (1.05 if i % 12 == 11 else 1.0)
    rows = [("up", month(i), "overall", season(i)) for i in range(120)]
    rows += [("zero", month(i), "overall", 0.0) for i in range(30)] + [("few", month(i), "overall", 1.0) for i in range(23)]
    rows += [("flat", month(i), "overall", 50.0) for i in range(60)] + [("flat", month(60), "overall", 1234567.8), ("flat", month(61), "overall", None)]
    found = forecast.inflation_forecast(spark.createDataFrame(rows, READING), month(119)).toPandas()
    value = found.set_index(["state", "date"])["forecast_index"]
    assert set(found["state"]) == {"up", "zero", "flat"} and found["actual_index"].isna().all()
    assert value["flat"].tolist() == pytest.approx([50.0] * 12) and (value["zero"] == 100).all()
    assert value["up", month(131)] > 1.015 * value["up", month(130)]
