"""Calendar-year and regional comparisons, means that keep all digits, and replacements that fail."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from indexlake.functions.scalar import exact_mean
from indexlake.plans import folder
from indexlake.sources.warehouse import Warehouse

MART = "state string, date date, index_value double, yoy_change double"


def test_mean_keeps_every_digit(spark):
    rows = spark.createDataFrame([(100.12345,), (None,)], "v double")
    assert rows.agg(exact_mean("v")).first()[0] == 100.12345


def test_failed_replacement_leaves_the_old_rows(spark, tmp_path):
    warehouse = Warehouse(str(tmp_path), register=False)
    old = spark.createDataFrame([("a", dt.date(2020, 1, 1), 1.0, 1.0)], MART)
    warehouse.write(old, "mart.inflation_by_state")
    bad = old.withColumn("index_value", F.raise_error(F.lit("stopped within the write")).cast("double"))
    columns = warehouse.read(spark, "mart.inflation_by_state").columns
    with pytest.raises(Exception, match="stopped within the write"):
        warehouse.write(bad, "mart.inflation_by_state")
    assert warehouse.read(spark, "mart.inflation_by_state").count() == 1
    # A replacement that was complete when its run stopped counts, and a later append keeps it.
    new = old.unionByName(old).unionByName(old)
    new.write.mode("overwrite").parquet(warehouse.pending_path("mart.inflation_by_state"))
    assert warehouse.read(spark, "mart.inflation_by_state").count() == 3
    warehouse.write(old, "mart.inflation_by_state", mode="append")
    assert warehouse.read(spark, "mart.inflation_by_state").count() == 4
    assert warehouse.read(spark, "mart.inflation_by_state").columns == columns


READING = "state string, date date, division string, index double"


def test_calendar_change_is_null_after_an_index_of_zero(spark, tmp_path):
    """Through the folder's query, whose row changes start from the same readings."""
    rows = [("a", dt.date(2020 + i // 12, i % 12 + 1, 1), "overall", float(i > 0) * 50) for i in range(14)]
    spark.createDataFrame(rows, READING).write.parquet(f"{tmp_path}/cpi_data.parquet")
    spark.createDataFrame([], "division string, desc_en string, desc_bm string, digits long").write.parquet(f"{tmp_path}/categories.parquet")
    found = {r["date"]: r["calendar_yoy_change"] for r in folder.calendar_yoy_by_state(spark, str(tmp_path)).collect()}
    assert len(found) == 14 and found[dt.date(2021, 1, 1)] is None and found[dt.date(2021, 2, 1)] == 0
