"""The streaming state mart equals the batch mart after late and revised files."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from indexlake.operators import marts, staging
from indexlake.plans import folder
from indexlake.schemas import RAW_CPI
from indexlake.streaming import state_inflation
from tests.conftest import row_key, rows_of


def test_stream_with_restart_equals_batch(spark, small_dir):
    root = tempfile.mkdtemp(prefix="indexlake-stream-")
    source = f"{root}/releases"
    raw = spark.read.parquet(folder.table_path(small_dir, "cpi_data"))
    # Releases arrive newest first, so older months come late.
    years = [r[0] for r in raw.select(F.year("date")).distinct().collect() if r[0] is not None]
    slices = [raw.where(F.year("date") == y) for y in sorted(years, reverse=True)]
    slices.append(raw.where(F.col("date").isNull()))
    cats = folder.read_categories(spark, small_dir)
    sink, checkpoint = f"{root}/sink", f"{root}/checkpoint"

    for i, part in enumerate(slices[:5]):
        part.coalesce(1).write.mode("append").parquet(source)
    state_inflation.streaming_state_inflation(spark, source, cats, sink, checkpoint, max_files_per_trigger=2)

    # Restart after a stop: the rest of the files arrive, nothing is counted twice.
    for i, part in enumerate(slices[5:], start=5):
        part.coalesce(1).write.mode("append").parquet(source)
    state_inflation.streaming_state_inflation(spark, source, cats, sink, checkpoint, max_files_per_trigger=3)
    again = state_inflation.streaming_state_inflation(spark, source, cats, sink, checkpoint)

    want = sorted(rows_of(folder.inflation_by_state(spark, small_dir)), key=row_key)
    assert sorted(rows_of(again), key=row_key) == want


def test_revisions_and_a_batch_replayed_after_a_stop(spark, small_dir, tmp_path, monkeypatch):
    def release(*rows):
        return spark.createDataFrame([(s, dt.date(2020, m, 1), d, v) for s, m, d, v in rows], RAW_CPI)

    cats = folder.read_categories(spark, small_dir)
    first = release(("a", 1, "overall", 100.0), ("a", 3, "overall", 110.0), ("b", 1, "overall", 50.0), ("a", 1, "01", 7.0))
    # A late month of one state and a revised reading of the other.
    second = release(("a", 2, "overall", 105.0), ("b", 1, "overall", 60.0), ("b", 2, "01", 9.0))
    sink = state_inflation.StateInflationSink(str(tmp_path), cats)
    sink(first, 0)
    with monkeypatch.context() as stopped:
        stopped.setattr(marts, "inflation_by_state", lambda staged: staged.select(F.raise_error(F.lit("stopped"))))
        with pytest.raises(Exception):
            sink(second, 1)
    sink(second, 1)

    want = marts.inflation_by_state(staging.stage_cpi_monthly(first.unionByName(second), cats))
    found = state_inflation.read_state_inflation(spark, str(tmp_path))
    assert sorted(rows_of(found), key=row_key) == sorted(rows_of(want), key=row_key)
    assert found.count() == 5
    assert {r["division"] for r in spark.read.parquet(sink.readings_path).collect()} == {"overall"}
