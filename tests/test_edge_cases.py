"""Worked examples: lags that count rows, ties and NULLs in the league,
join fan-out, the mean of a category, and the scalar functions."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.errors import ArithmeticException
from pyspark.sql import functions as F

from indexlake.functions.scalar import percent_change, round_report
from indexlake.operators import analysis, marts, quality, reports, staging
from indexlake.schemas import RAW_CATEGORIES, RAW_CPI, STATES, STAGED_CPI
from indexlake.sources.dimensions import default_states
from indexlake.sources.scans import normalize_readings
from tests.conftest import row_key, rows_of


def months(start: dt.date, n: int) -> list[dt.date]:
    out, y, m = [], start.year, start.month
    for _ in range(n):
        out.append(dt.date(y, m, 1))
        m += 1
        if m == 13:
            y, m = y + 1, 1
    return out


def staged_rows(spark, rows):
    return spark.createDataFrame(rows, STAGED_CPI)


def by_month(df):
    return {r["date"]: r for r in df.collect()}


def test_lags_count_rows_on_a_complete_series(spark):
    # Made-up series: 14 months rising by one point from 100.
    rows = [("S", d, "overall", "Overall", 100.0 + i) for i, d in enumerate(months(dt.date(2024, 1, 1), 14))]
    out = by_month(marts.inflation_by_state(staged_rows(spark, rows)))
    assert out[dt.date(2024, 1, 1)]["mom_change"] is None
    assert out[dt.date(2024, 1, 1)]["yoy_change"] is None
    assert out[dt.date(2024, 2, 1)]["mom_change"] == pytest.approx(1.0)
    assert out[dt.date(2024, 2, 1)]["yoy_change"] is None
    assert out[dt.date(2025, 1, 1)]["mom_change"] == pytest.approx(0.9009, abs=1e-4)
    assert out[dt.date(2025, 1, 1)]["yoy_change"] == pytest.approx(12.0)
    assert out[dt.date(2025, 2, 1)]["mom_change"] == pytest.approx(0.8929, abs=1e-4)
    assert out[dt.date(2025, 2, 1)]["yoy_change"] == pytest.approx(11.8812, abs=1e-4)
    assert all(r["inflation_rate"] == r["yoy_change"] for r in out.values())


def test_lags_after_a_missing_month_span_thirteen_months(spark):
    rows = [
        ("S", d, "overall", "Overall", 100.0 + i)
        for i, d in enumerate(months(dt.date(2024, 1, 1), 14))
        if d != dt.date(2024, 6, 1)
    ]
    out = by_month(marts.inflation_by_state(staged_rows(spark, rows)))
    assert out[dt.date(2024, 7, 1)]["mom_change"] == pytest.approx(1.9231, abs=1e-4)
    assert out[dt.date(2025, 1, 1)]["mom_change"] == pytest.approx(0.9009, abs=1e-4)
    assert out[dt.date(2025, 1, 1)]["yoy_change"] is None
    assert out[dt.date(2025, 2, 1)]["yoy_change"] == pytest.approx(13.0)


def plain_window_lags(spark, df):
    """Brute-force statement of the state mart with SQL window lags."""
    df.createOrReplaceTempView("staged_brute")
    return spark.sql(
        """
        SELECT state, date, index_value,
               ((index_value / LAG(index_value, 1) OVER w) - 1) * 100 AS mom_change,
               ((index_value / LAG(index_value, 12) OVER w) - 1) * 100 AS yoy_change,
               ((index_value / LAG(index_value, 12) OVER w) - 1) * 100 AS inflation_rate
        FROM staged_brute WHERE division = 'overall'
        WINDOW w AS (PARTITION BY state ORDER BY date ASC NULLS LAST, index_value ASC NULLS FIRST)
        """
    )


def test_groups_of_copies_expand_to_every_row(spark, monkeypatch):
    """Runs of copies longer than the lag depth, with tails cut into chunks."""
    import indexlake.operators.series as series

    monkeypatch.setattr(series, "TAIL_CHUNK_ROWS", 3)
    ds = months(dt.date(2020, 1, 1), 20)
    rows = []
    for i, d in enumerate(ds):
        copies = 30 if i in (3, 15) else (2 if i % 4 == 0 else 1)
        rows += [("HOT", d, "overall", "Overall", 100.0 + i)] * copies
    rows += [("HOT", ds[5], "overall", "Overall", None)] * 2  # a month with missing values
    rows += [(None, d, "overall", "Overall", 90.0 + (i % 3)) for i, d in enumerate(ds)] * 2
    rows += [("HOT", None, "overall", "Overall", 101.0)] * 14  # undated copies sort last
    df = staged_rows(spark, rows)
    got = sorted(rows_of(marts.inflation_by_state(df)), key=row_key)
    want = sorted(rows_of(plain_window_lags(spark, df)), key=row_key)
    assert len(got) == len(rows)
    assert got == want


def comparison_input(spark):
    # Made-up latest-month readings: an area with no all-items row, a tie,
    # and an area that reported only the month before.
    latest, before = dt.date(2025, 12, 1), dt.date(2025, 11, 1)
    rows = [
        ("Atlantis", latest, "02", "x", 120.0),
        ("W.P. Putrajaya", latest, "overall", "Overall", 142.0),
        ("Johor", latest, "overall", "Overall", 135.0),
        ("Selangor", latest, "overall", "Overall", 135.0),
        ("Sabah", latest, "overall", "Overall", 124.3),
        ("Perlis", before, "overall", "Overall", 110.0),
    ]
    return staged_rows(spark, rows)


def test_comparison_ranks_nulls_first_with_gaps(spark):
    out = {r["state"]: r for r in marts.state_comparison(comparison_input(spark), default_states(spark)).collect()}
    assert set(out) == {"Atlantis", "W.P. Putrajaya", "Johor", "Selangor", "Sabah"}
    assert [out[s]["rank_overall"] for s in ("Atlantis", "W.P. Putrajaya", "Johor", "Selangor", "Sabah")] == [1, 2, 3, 3, 5]
    assert out["Atlantis"]["region"] is None and out["Atlantis"]["pct_vs_cheapest"] is None
    assert out["W.P. Putrajaya"]["region"] == "Central"
    assert out["Sabah"]["region"] == "East Malaysia"
    assert out["W.P. Putrajaya"]["pct_vs_cheapest"] == pytest.approx(14.2397, abs=1e-4)
    assert out["Johor"]["pct_vs_cheapest"] == pytest.approx(8.6082, abs=1e-4)
    assert out["Sabah"]["pct_vs_cheapest"] == 0.0


def test_rank_matches_sql_rank_on_ties_and_nulls(spark):
    values = [None, None, 5.0, 5.0, 4.0, 9.5, 9.5, 9.5, 1.0] + [float(i % 17) for i in range(300)]
    df = spark.createDataFrame([(f"s{i}", v) for i, v in enumerate(values)], "state string, overall_cpi double")
    got = {r["state"]: r["rank_overall"] for r in marts.state_rank(df).collect()}
    df.createOrReplaceTempView("rank_input")
    want = {
        r["state"]: r["r"]
        for r in spark.sql("SELECT state, RANK() OVER (ORDER BY overall_cpi DESC NULLS FIRST) AS r FROM rank_input").collect()
    }
    assert got == want


def test_levels_mean_and_gap_on_the_league_input(spark):
    readings = comparison_input(spark).select(
        "state", "date", "division", F.col("index_value").alias("index")
    )
    levels = analysis.state_levels_vs_mean(readings, national="Malaysia", threshold=135)
    rows = levels.collect()
    assert rows[0]["mean_index"] == pytest.approx(134.075)
    assert [r["state"] for r in rows if r["above_threshold"]] == ["W.P. Putrajaya"]
    gap = analysis.price_gap(levels).first()
    assert gap["highest_state"] == "W.P. Putrajaya" and gap["lowest_state"] == "Sabah"
    assert round(gap["price_gap"], 1) == 17.7
    assert round(gap["pct_gap"], 1) == 14.2


def test_price_gap_of_nothing_is_one_null_row(spark):
    empty = spark.createDataFrame([], "state string, index double, mean_index double, above_threshold boolean")
    rows = analysis.price_gap(empty).collect()
    assert len(rows) == 1 and all(v is None for v in rows[0])


def test_staging_join_names_and_fans_out(spark):
    facts = spark.createDataFrame(
        [("S", dt.date(2025, 1, 1), d, 100.0) for d in ("overall", "01", "04", "07", "99")], RAW_CPI
    )
    cats = spark.createDataFrame(
        [("01", "Food", "Makanan", 2), ("01", "Food group", None, 3), ("04", None, "Rumah", 2),
         ("07", "Transport", "A", 2), ("07", "Transport", "B", 2)],
        RAW_CATEGORIES,
    )
    staged = staging.stage_cpi_monthly(facts, cats)
    names = sorted((r["division"], r["category_name"]) for r in staged.collect())
    assert names == [("01", "Food"), ("04", "Overall"), ("07", "Transport"), ("07", "Transport"),
                     ("99", "Overall"), ("overall", "Overall")]
    check = quality.row_count_reconciliation(facts, staged).first()
    assert (check["raw_count"], check["staged_count"], check["counts_match"]) == (5, 6, False)
    assert staging.stage_categories(cats).count() == 4


def test_category_mean_then_change(spark):
    jan, feb = dt.date(2025, 1, 1), dt.date(2025, 2, 1)
    rows = [("A", jan, "01", "Food", 100.0), ("B", jan, "01", "Food", 110.0), ("C", jan, "01", "Food", None),
            ("A", feb, "01", "Food", 110.0), ("B", feb, "01", "Food", 110.0)]
    out = by_month(marts.inflation_by_category(staged_rows(spark, rows)))
    assert out[jan]["avg_index"] == 105.0 and out[feb]["avg_index"] == 110.0
    assert out[feb]["mom_change"] == pytest.approx(4.7619, abs=1e-4)


def test_round_report_halves_away_from_zero(spark):
    df = spark.createDataFrame([(1.005,), (-2.675,), (None,), (0.125,)], "x double")
    assert [r[0] for r in df.select(round_report("x")).collect()] == [1.01, -2.68, None, 0.13]


def test_zero_base_raises(spark):
    df = spark.createDataFrame([(1.0, 0.0)], "a double, b double")
    with pytest.raises(ArithmeticException):
        df.select(percent_change("a", "b")).collect()


def test_scan_turns_nan_into_null_and_parses_text_dates(spark):
    raw = spark.createDataFrame(
        [("S", "2025-12-01", "overall", float("nan")), ("S", "2025-11-01 00:00:00", "01", 1.5)],
        "state string, date string, division string, index double",
    )
    rows = normalize_readings(raw).orderBy("date").collect()
    assert rows[0]["date"] == dt.date(2025, 11, 1) and rows[0]["index"] == 1.5
    assert rows[1]["date"] == dt.date(2025, 12, 1) and rows[1]["index"] is None


def test_scan_rejects_a_malformed_date(spark):
    raw = spark.createDataFrame([("S", "not a month", "overall", 1.0)], "state string, date string, division string, index double")
    with pytest.raises(Exception, match="Malformed date"):
        normalize_readings(raw).collect()


def test_scan_keeps_unknown_columns_after_the_known_ones(spark):
    raw = spark.createDataFrame([("x", "S", dt.date(2025, 1, 1), "01", 1.0)],
                                "extra string, state string, date date, division string, index double")
    assert normalize_readings(raw).columns == ["state", "date", "division", "index", "extra"]


def test_reports_sort_on_unrounded_values(spark):
    d = dt.date(2025, 12, 1)
    mart = spark.createDataFrame(
        [("A", d, 1.0, 0.1, 2.004, 2.004), ("B", d, 1.0, 0.1, 2.006, 2.006), ("C", d, 1.0, None, None, None),
         ("D", dt.date(2025, 11, 1), 1.0, 0.1, 9.0, 9.0)],
        "state string, date date, index_value double, mom_change double, yoy_change double, inflation_rate double",
    )
    assert [r["state"] for r in reports.latest_state_inflation(mart).collect()] == ["B", "A", "C"]
    assert [r["state"] for r in reports.latest_inflation_rates(mart).collect()] == ["C", "B", "A"]
    top = reports.top_inflation_states(mart, k=5).collect()
    assert [(r["state"], r["inflation_rate_pct"]) for r in top] == [("B", 2.01), ("A", 2.0)]


def test_default_dimension_has_sixteen_states_in_five_regions(spark):
    states = default_states(spark)
    assert states.count() == 16
    assert states.select("region").distinct().count() == 5
    assert states.schema == STATES


def test_dimension_joins_without_broadcast_give_the_same_rows(spark, small_dir):
    from indexlake.plans import folder

    readings = folder.read_readings(spark, small_dir)
    categories = folder.read_categories(spark, small_dir)
    states = folder.read_states(spark, small_dir)

    def results():
        staged = staging.stage_cpi_monthly(readings, categories)
        return [sorted(rows_of(df), key=row_key) for df in (staged, marts.state_comparison(staged, states))]

    usual = results()
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        assert results() == usual
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_dates_from_timestamps_and_epoch_nanoseconds(spark):
    stamp = dt.datetime(2025, 12, 1, 0, 0, 0)
    nanos = int(dt.datetime(2025, 11, 1, tzinfo=dt.timezone.utc).timestamp()) * 1_000_000_000
    as_ts = spark.createDataFrame([("S", stamp, "overall", 1.0)], "state string, date timestamp_ntz, division string, index double")
    as_long = spark.createDataFrame([("S", nanos, "overall", 1.0)], "state string, date bigint, division string, index double")
    assert normalize_readings(as_ts).first()["date"] == dt.date(2025, 12, 1)
    assert normalize_readings(as_long).first()["date"] == dt.date(2025, 11, 1)


def test_rank_across_many_ranges(spark):
    from indexlake.operators.ranking import rank_descending_nulls_first

    values = [None] * 3 + [float(i // 3) for i in range(6000)] + [2500.5] * 40
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "id long, v double").repartition(7)
    got = {r["id"]: r["rank"] for r in rank_descending_nulls_first(df, "v", ranges=5).collect()}
    df.createOrReplaceTempView("many_ranges")
    want = {r["id"]: r["r"] for r in spark.sql("SELECT id, RANK() OVER (ORDER BY v DESC NULLS FIRST) AS r FROM many_ranges").collect()}
    assert got == want


def test_release_files_by_granularity(spark):
    import tempfile

    from indexlake.sources.scans import cpi_scan, release_path

    base = tempfile.mkdtemp(prefix="indexlake-release-")
    # Made-up three-digit readings for the test.
    rows = spark.createDataFrame([("S", dt.date(2025, 1, 1), "011", 101.5, "x")],
                                 "state string, date date, division string, index double, note string")
    rows.write.parquet(release_path(base, "3d"))
    assert release_path(base) == f"{base}/cpi/cpi_2d_state.parquet"
    read = cpi_scan(spark, release_path(base, "3d")).collect()
    assert [tuple(r) for r in read] == [("S", dt.date(2025, 1, 1), "011", 101.5, "x")]
    with pytest.raises(ValueError):
        release_path(base, "5d")


def test_run_stamps_follow_the_given_clock(spark):
    from indexlake.functions.scalar import run_date_label, run_timestamp

    clock = dt.datetime(2026, 3, 26, 9, 30, 0)
    assert spark.range(1).select(run_timestamp(clock)).first()[0] == clock
    assert run_date_label(clock) == "2026-03-26"
    assert spark.range(1).select(run_timestamp()).first()[0] is not None
