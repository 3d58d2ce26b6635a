"""Table replacements, merges, backups and restores that stop half way. All readings are made up."""

from __future__ import annotations

import datetime as dt

import pytest
from indexlake.sources.warehouse import Warehouse

READING = "state string, date date, division string, index double"
CATEGORY = "division string, desc_en string, desc_bm string, digits long"
MARKS = "mapreduce.fileoutputcommitter.marksuccessfuljobs"


def _month(i: int) -> dt.date:
    return dt.date(2020 + i // 12, i % 12 + 1, 1)


def _readings(spark, months: int, value: float = 100.0):
    rows = [(state, _month(i), "overall", value + i) for state in "ab" for i in range(months)]
    return spark.createDataFrame(rows + [(None, None, "01", None)], READING)


def _rows(df) -> list:
    return sorted((tuple(row) for row in df.collect()), key=str)


def test_replace_keeps_its_rows_without_success_marks(spark, tmp_path):
    hadoop = spark.sparkContext._jsc.hadoopConfiguration()
    hadoop.set(MARKS, "false")
    try:
        warehouse = Warehouse(str(tmp_path), register=False)
        for months in (3, 5):
            readings = _readings(spark, months)
            assert warehouse.write(readings, "raw.cpi_data") == readings.count()
            assert _rows(warehouse.read(spark, "raw.cpi_data").select(*readings.columns)) == _rows(readings)
    finally:
        hadoop.unset(MARKS)


def test_new_table_is_written_once_without_a_shuffle(spark, tmp_path):
    readings, context = _readings(spark, 30), spark.sparkContext
    warehouse = Warehouse(str(tmp_path), register=False)
    context.setJobGroup("first-load", "first load")
    try:
        warehouse.write(readings, "raw.cpi_data")
    finally:
        context.setLocalProperty("spark.jobGroup.id", None)
    tracker = context.statusTracker()
    stages = [len(tracker.getJobInfo(job).stageIds) for job in tracker.getJobIdsForGroup("first-load")]
    assert stages == [1]
    for months in (30, 4):
        warehouse.write(_readings(spark, months), "raw.cpi_data")
        assert _rows(warehouse.read(spark, "raw.cpi_data").select(*readings.columns)) == _rows(_readings(spark, months))
