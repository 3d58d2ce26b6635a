"""The command line runs jobs and reports and reports failure by exit status."""

from __future__ import annotations

import tempfile

from indexlake.__main__ import main


def test_full_refresh_then_validate(spark, small_dir):
    root = tempfile.mkdtemp(prefix="indexlake-cli-")
    assert main(["setup", "--data", small_dir, "--warehouse", f"{root}/wh"]) == 0
    assert main(["full-refresh", "--data", small_dir, "--warehouse", f"{root}/wh", "--landing", f"{root}/land"]) == 0
    assert main(["validate", "--warehouse", f"{root}/wh"]) == 0
    assert spark.read.parquet(f"{root}/wh/mart/state_comparison").count() > 0


def test_validation_of_an_empty_warehouse_fails(spark):
    root = tempfile.mkdtemp(prefix="indexlake-cli-")
    assert main(["validate", "--warehouse", f"{root}/nothing"]) == 1


def test_a_report(spark, small_dir, capsys):
    assert main(["report", "top_inflation_states", "--data", small_dir]) == 0
    assert "inflation_rate_pct" in capsys.readouterr().out
