"""Revision history of the readings and releases of several granularities. Single readings are made up."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F
from tests.conftest import data_root
from indexlake.plans import folder, jobs
from indexlake.sources.audit import LoadAudit
from indexlake.sources.warehouse import Warehouse

READING = "state string, date date, division string, index double"
MONTH = dt.date(2024, 1, 1)


def _config(tmp_path) -> jobs.RefreshConfig:
    return jobs.RefreshConfig(Warehouse(f"{tmp_path}/warehouse", register=False), backup_root=f"{tmp_path}/backup")


def _rows(df) -> list:
    return sorted((tuple(row) for row in df.collect()), key=str)


def _day(i: int) -> dt.date:
    return dt.date(2025, i + 1, 15)


def _back_up(df, config, day) -> None:
    df.write.parquet(f"{config.backup_root}/cpi/snapshot_date={day}")


def test_detailed_ingest_loads_the_chosen_releases(spark, tmp_path):
    config = _config(tmp_path)
    audit = LoadAudit(config.warehouse)
    names = {"2d": "cpi_data", "3d": "cpi_data_3d", "4d": "cpi_data_4d"}
    releases = {g: folder.table_path(f"{data_root()}/sf0.001", name) for g, name in names.items()}
    with pytest.raises(ValueError, match="5d"):
        jobs.detailed_ingest(spark, releases, config, audit, ("3d", "5d"))
    assert config.warehouse.tables(spark, "raw") == []

    result = jobs.detailed_ingest(spark, releases, config, audit, ("3d", "4d"))
    for row in result.collect():
        raw = spark.read.parquet(releases[row["granularity"]])
        assert row["table_name"] == names[row["granularity"]]
        assert row["records_loaded"] == raw.count() == config.warehouse.read(spark, f"raw.{row['table_name']}").count()
        assert row["num_divisions"] == raw.select("division").dropna().distinct().count()
        assert row["num_states"] == raw.select("state").dropna().distinct().count()
        assert row["latest_date"] == raw.agg(F.max("date")).first()[0]
    assert config.warehouse.tables(spark, "raw") == ["cpi_data_3d", "cpi_data_4d", "load_metadata"]
    assert _rows(audit.read(spark).select("table_name", "load_status")) == [("cpi_data_3d", "SUCCESS"), ("cpi_data_4d", "SUCCESS")]


def test_detailed_ingest_audits_a_failing_load(spark, tmp_path, monkeypatch):
    config = _config(tmp_path)
    audit = LoadAudit(config.warehouse)
    path = f"{tmp_path}/release"
    spark.createDataFrame([("a", MONTH, "011", 1.0)], READING).write.parquet(path)
    write = Warehouse.write

    def failing(self, df, table, mode="replace"):
        if table == "raw.cpi_data_3d":
            raise OSError("the disk is full")
        return write(self, df, table, mode)

    monkeypatch.setattr(Warehouse, "write", failing)
    with pytest.raises(OSError):
        jobs.detailed_ingest(spark, {"3d": path, "4d": path}, config, audit, ("3d", "4d"))
    assert _rows(audit.read(spark).select("table_name", "records_loaded", "load_status", "error_message")) == [
        ("cpi_data_3d", 0, "FAILED", "the disk is full")
    ]
