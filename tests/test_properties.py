"""Results do not depend on how the input is partitioned or ordered."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from indexlake.operators import marts, staging
from indexlake.plans import folder
from indexlake.schemas import STAGED_CPI
from tests.conftest import row_key, rows_of


def canon(df):
    return sorted(rows_of(df), key=row_key)


def test_marts_ignore_partitioning_and_order(spark, odd_dir):
    readings = folder.read_readings(spark, odd_dir)
    categories = folder.read_categories(spark, odd_dir)
    states = folder.read_states(spark, odd_dir)
    shuffled = readings.repartition(13).orderBy(F.rand(7)).repartition(5)
    base = staging.stage_cpi_monthly(readings, categories)
    other = staging.stage_cpi_monthly(shuffled, categories)
    assert canon(marts.inflation_by_state(base)) == canon(marts.inflation_by_state(other))
    assert canon(marts.inflation_by_category(base)) == canon(marts.inflation_by_category(other))
    assert canon(marts.state_comparison(base, states)) == canon(marts.state_comparison(other, states))


def test_a_constant_series_has_zero_change(spark):
    rows = [("S", dt.date(2020 + i // 12, i % 12 + 1, 1), "overall", "Overall", 117.3) for i in range(30)]
    out = marts.inflation_by_state(spark.createDataFrame(rows, STAGED_CPI)).collect()
    assert all(r["mom_change"] in (None, 0.0) for r in out)
    assert all(r["yoy_change"] in (None, 0.0) for r in out)
    assert sum(r["yoy_change"] == 0.0 for r in out) == 18


reading = st.tuples(
    st.sampled_from(["A", "B", None]),
    st.one_of(st.none(), st.integers(0, 30)),
    st.one_of(st.none(), st.integers(900, 1300).map(lambda v: v / 10)),
)


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(reading, min_size=1, max_size=60))
def test_lags_equal_a_plain_window_on_any_rows(spark, drawn):
    rows = [
        (s, None if m is None else dt.date(2020 + m // 12, m % 12 + 1, 1), "overall", "Overall", v)
        for s, m, v in drawn
    ]
    df = spark.createDataFrame(rows, STAGED_CPI)
    df.createOrReplaceTempView("drawn_readings")
    want = spark.sql(
        """
        SELECT state, date, index_value,
               ((index_value / LAG(index_value, 1) OVER w) - 1) * 100 AS mom_change,
               ((index_value / LAG(index_value, 12) OVER w) - 1) * 100 AS yoy_change,
               ((index_value / LAG(index_value, 12) OVER w) - 1) * 100 AS inflation_rate
        FROM drawn_readings
        WINDOW w AS (PARTITION BY state ORDER BY date ASC NULLS LAST, index_value ASC NULLS FIRST)
        """
    )
    assert canon(marts.inflation_by_state(df)) == canon(want)
