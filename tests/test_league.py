"""Worked examples of the state league: pivot, regions, ranks, premium, its reports and its audit."""

from __future__ import annotations

import datetime as dt

import pytest

from indexlake.operators import marts, quality, reports
from indexlake.operators.quality_sql import CONSTRAINT_VIOLATIONS_SQL
from indexlake.plans import folder
from indexlake.schemas import STAGED_CPI, STATES
from tests.conftest import assert_same_rows

OLD, NOW = dt.date(2021, 4, 1), dt.date(2021, 5, 1)


@pytest.fixture(scope="module")
def league(spark):
    readings = [
        ("Arda", NOW, "overall", 120.0), ("Arda", NOW, "overall", 125.0), ("Arda", NOW, "01", 131.0),
        ("Bree", NOW, "overall", 100.0), ("Bree", NOW, "04", 90.0), ("Bree", NOW, "07", None),
        ("Cair", NOW, "overall", 125.0), ("Cair", NOW, "1", 999.0),
        ("Dale", NOW, "05", 80.0),
        (None, NOW, "overall", 110.0),
        ("Late", OLD, "overall", 10.0), ("Undated", None, "overall", 5.0),
    ]
    rows = [{"state": s, "date": d, "division": c, "category_name": "x", "index_value": v} for s, d, c, v in readings]
    staged = spark.createDataFrame([tuple(r[f] for f in STAGED_CPI.fieldNames()) for r in rows], STAGED_CPI)
    listed = [("A1", "Arda", "North"), ("A2", "Bree", None), ("A3", "Cair ", "South"), ("A4", "Dale", "South")]
    states = spark.createDataFrame(listed, "state_code string, state_name string, region string")
    assert states.columns == STATES.fieldNames()
    return marts.state_comparison(staged, states)


def test_league_of_the_latest_month(league):
    found = {r["state"]: tuple(r)[1:] for r in league.collect()}
    # Without an all-items reading a state ranks first; equal indices share a rank.
    assert found == {
        "Dale": (NOW, None, None, None, None, 1, "South", None),
        "Arda": (NOW, 125.0, 131.0, None, None, 2, "North", 25.0),
        "Cair": (NOW, 125.0, None, None, None, 2, None, 25.0),
        None: (NOW, 110.0, None, None, None, 4, None, pytest.approx(10.0)),
        "Bree": (NOW, 100.0, None, 90.0, None, 5, None, 0.0),
    }


def test_league_reports_are_in_order(league):
    ranked = [tuple(r) for r in reports.state_rankings(league).collect()]
    assert ranked == [
        (1, "Dale", None, None, "South"), (2, "Arda", 125.0, 25.0, "North"), (2, "Cair", 125.0, 25.0, None),
        (4, None, 110.0, 10.0, None), (5, "Bree", 100.0, 0.0, None),
    ]
    assert [tuple(r) for r in reports.state_price_comparison(league).collect()] == [r[1:] for r in ranked]


def test_audit_of_the_league(league):
    found = quality.constraint_violations({"mart.state_comparison": league.unionByName(league.where("state = 'Bree'"))})
    broken = {r["rule"]: r["violations"] for r in found.collect() if r["violations"]}
    assert broken == {"not_null:state": 1, "not_null:overall_cpi": 1, "unique:state": 1}


@pytest.mark.parametrize("name", ["small_dir", "odd_dir"])
def test_audit_of_the_other_tables(spark, request, name):
    data = request.getfixturevalue(name)
    audited = folder.constraint_violations(spark, data).where("table_name <> 'mart.state_comparison'")
    assert_same_rows(audited, CONSTRAINT_VIOLATIONS_SQL, data)
