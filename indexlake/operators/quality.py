"""Data-quality checks. Findings are returned as DataFrames; callers decide
whether a finding is a warning or a failure (here they are warnings)."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from indexlake.operators.analysis import profile_aggregates
from indexlake.sources.scans import READING_COLUMNS, normalize_readings

log = logging.getLogger(__name__)


class MissingColumnsError(ValueError):
    """Raised when a dataset lacks required columns."""


def require_columns(df: DataFrame, required: Sequence[str] = READING_COLUMNS) -> None:
    missing = [c for c in required if c not in df.columns]
    if missing:
        raise MissingColumnsError(f"Missing columns: {', '.join(missing)}")


def _nulls(column: str):
    return F.count_if(F.col(column).isNull()).cast("long")


def extract_validation(readings: DataFrame) -> DataFrame:
    """Required columns, NULL counts per required column, and the profile.

    A missing column raises ``MissingColumnsError`` (a ``ValueError`` whose
    message starts ``Missing columns:``) before anything runs. NULLs are
    reported, never raised. All counts come from one pass.
    """
    require_columns(readings)
    rows = normalize_readings(readings)
    return rows.agg(
        *[_nulls(c).alias(f"null_{c}") for c in READING_COLUMNS],
        *profile_aggregates(),
    )


def row_count_reconciliation(raw: DataFrame, staged: DataFrame) -> DataFrame:
    """Raw against staged row counts; a mismatch reveals join fan-out."""
    staged_count = staged.agg(F.count(F.lit(1))).scalar()
    return raw.agg(F.count(F.lit(1)).alias("raw_count")).select(
        "raw_count",
        staged_count.alias("staged_count"),
        (F.col("raw_count") == staged_count).alias("counts_match"),
    )


def staging_null_metrics() -> dict:
    """NULL counts of the staged readings as aggregate expressions, also
    observed as metrics while the staged table is written."""
    return {
        "null_state": _nulls("state"),
        "null_date": _nulls("date"),
        "null_index": _nulls("index_value"),
    }


def staging_null_counts(staged: DataFrame) -> DataFrame:
    """NULL state, date and index values in the staged readings."""
    return staged.agg(*[expr.alias(name) for name, expr in staging_null_metrics().items()])


def staging_validation(raw: DataFrame, staged: DataFrame) -> DataFrame:
    """Both staging checks in one row; ``passed`` is always true."""
    counts = staged.agg(F.count(F.lit(1)).alias("staged_count"), *[
        expr.alias(name) for name, expr in staging_null_metrics().items()
    ])
    raw_count = raw.agg(F.count(F.lit(1))).scalar()
    return counts.select(
        raw_count.alias("raw_count"),
        "staged_count",
        (raw_count == F.col("staged_count")).alias("counts_match"),
        "null_state",
        "null_date",
        "null_index",
        F.lit(True).alias("passed"),
    )


def warn_staging_findings(row) -> list[str]:
    """Log the warnings of a collected ``staging_validation`` row."""
    warnings = []
    if not row["counts_match"]:
        warnings.append(f"row count mismatch: raw {row['raw_count']} vs staged {row['staged_count']}")
    for name in ("null_state", "null_date", "null_index"):
        if row[name]:
            warnings.append(f"{row[name]} staged rows with {name.removeprefix('null_')} NULL")
    for message in warnings:
        log.warning("staging check: %s", message)
    return warnings


def layer_row_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """One row per table with its row count; zero is a valid count."""
    counts = [df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count")
              for name, df in tables.items()]
    out = counts[0]
    for df in counts[1:]:
        out = out.unionByName(df)
    return out


def refreshed_row_counts(
    raw: DataFrame, categories: DataFrame, staged: DataFrame, compared: DataFrame, all_items: str = "overall"
) -> DataFrame:
    """Row counts of the layer tables as a refresh would leave them.

    The state mart has a row per staged all-items reading and the category
    mart one per month, division and name, so one pass over the staged rows
    counts both without building them. ``compared`` has the rows of the
    comparison mart, in any columns.
    """
    group = F.when(F.col("division") != all_items, F.struct("date", "division", "category_name"))
    counts = {
        "staging.cpi_monthly": F.count(F.lit(1)),
        "mart.inflation_by_state": F.count_if(F.col("division") == all_items),
        "mart.inflation_by_category": F.countDistinct(group),
    }
    rows = [F.struct(F.lit(name).alias("table_name"), n.alias("row_count")) for name, n in counts.items()]
    from_staged = staged.agg(F.array(*rows).alias("_r")).select(F.inline("_r"))
    others = {"raw.cpi_data": raw, "raw.categories": categories, "mart.state_comparison": compared}
    return layer_row_counts(others).unionByName(from_staged)


def mart_freshness(state_mart: DataFrame) -> DataFrame:
    """The latest month present in the state inflation mart."""
    return state_mart.agg(F.max("date").alias("latest_date"))


# Declared keys per audited table (columns of each unique key).
TABLE_KEYS: dict[str, list[tuple[str, ...]]] = {
    "staging.cpi_monthly": [("state", "date", "division")],
    "staging.categories": [("division",)],
    "staging.states": [("state_code",), ("state_name",)],
    "mart.inflation_by_state": [("state", "date")],
    "mart.inflation_by_category": [("date", "division")],
    "mart.state_comparison": [("state",)],
}
# Non-key columns declared NOT NULL wherever they appear.
REQUIRED_MEASURES = ("index_value", "avg_index", "overall_cpi", "latest_date")
# Declared text lengths (characters).
LENGTH_LIMITS = {
    "state": 100,
    "state_name": 100,
    "division": 10,
    "state_code": 10,
    "category_name": 200,
    "category_name_en": 200,
    "category_name_bm": 200,
    "region": 50,
}
# Measures are declared DECIMAL(10,4): magnitudes below 10^6 at 4 places.
DECIMAL_LIMIT = 1_000_000.0
DECIMAL_SCALE = 4


def row_rules(df: DataFrame, keys: Sequence[tuple[str, ...]]) -> list[tuple[str, object]]:
    """(rule, condition) pairs for the per-row rules of one table."""
    rules: list[tuple[str, object]] = []
    not_null = []
    for key in keys:
        not_null.extend(c for c in key if c not in not_null)
    not_null.extend(c for c in REQUIRED_MEASURES if c in df.columns and c not in not_null)
    for c in not_null:
        rules.append((f"not_null:{c}", F.col(c).isNull()))
    for c, limit in LENGTH_LIMITS.items():
        if c in df.columns:
            rules.append((f"length:{c}", F.char_length(c) > limit))
    for field in df.schema.fields:
        if isinstance(field.dataType, DoubleType):
            c = field.name
            rules.append((f"decimal:{c}", F.abs(F.round(F.col(c), DECIMAL_SCALE)) >= DECIMAL_LIMIT))
    return rules


def unique_rule(key: Sequence[str]) -> tuple[str, object]:
    """Rows with a complete key minus distinct complete keys.

    ``count(DISTINCT a, b)`` skips rows where any key column is NULL, so
    both terms cover the same rows.
    """
    complete = F.lit(True)
    for c in key:
        complete = complete & F.col(c).isNotNull()
    return "unique:" + ",".join(key), F.count_if(complete) - F.countDistinct(*key)


def constraint_violations(
    tables: Mapping[str, DataFrame], keys: Mapping[str, Sequence[tuple[str, ...]]] = TABLE_KEYS
) -> DataFrame:
    """Count violations of the declared rules, one row per (table, rule).

    All rules of a table are counted in one aggregate, so each table is
    read once; the distinct-key counts deduplicate keys map-side before
    their shuffle. Where the only key has a date, all rules are first counted per
    year of each series, whose months are bits of one number, so that
    distinct keys aren't shuffled one by one.
    """
    parts = []
    for name, df in tables.items():
        table_keys = keys.get(name, [])
        rules = row_rules(df, table_keys)
        if not rules and not table_keys:
            continue
        if len(table_keys) == 1 and "date" in table_keys[0]:
            df, counted_rules = _counted_by_year(df, table_keys[0], rules)
        else:
            counted_rules = [(rule, F.count_if(cond)) for rule, cond in rules] + [unique_rule(key) for key in table_keys]
        counted = df.agg(
            F.array(
                *[
                    F.struct(F.lit(rule).alias("rule"), F.coalesce(count, F.lit(0)).cast("long").alias("violations"))
                    for rule, count in counted_rules
                ]
            ).alias("_r")
        )
        parts.append(counted.select(F.lit(name).alias("table_name"), F.inline("_r")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _counted_by_year(df: DataFrame, key: Sequence[str], rules: Sequence[tuple[str, object]]) -> tuple[DataFrame, list]:
    """Violations of ``rules`` and months with a complete ``key`` per year of each series; and each rule's total over them."""
    complete = reduce(and_, (F.col(c).isNotNull() for c in key))
    series = [F.col(c) for c in key if c != "date"]
    years = df.groupBy(*series, F.year("date").alias("_year"), F.day("date").alias("_day")).agg(
        *(F.count_if(cond).alias(f"_r{i}") for i, (_, cond) in enumerate(rules)),
        F.count_if(complete).alias("_complete"),
        F.bit_or(F.when(complete, F.expr("shiftleft(1, month(date))"))).alias("_months"),
    )
    distinct = F.sum(F.coalesce(F.bit_count("_months"), F.lit(0)))
    totals = [(rule, F.sum(f"_r{i}")) for i, (rule, _) in enumerate(rules)]
    return years, [*totals, ("unique:" + ",".join(key), F.sum("_complete") - distinct)]


def series_gaps(readings: DataFrame, all_items: str = "overall") -> DataFrame:
    """Calendar coverage of each state's all-items series.

    One row per state (NULL is one series) with dated all-items rows:
    first and last month, months the calendar span holds, months present,
    months missing inside the span, and repeated readings of a month.
    Changes count rows, so a series with missing months compares across
    more than 12 months; this shows where.
    """
    rows = readings.where((F.col("division") == all_items) & F.col("date").isNotNull())
    per_state = rows.groupBy("state").agg(
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        F.countDistinct("date").alias("months_present"),
        F.count(F.lit(1)).alias("readings"),
    )
    span = (F.months_between("last_date", "first_date").cast("long") + F.lit(1)).alias("months_in_span")
    return per_state.select(
        "state",
        "first_date",
        "last_date",
        span,
        "months_present",
        (span - F.col("months_present")).alias("missing_months"),
        (F.col("readings") - F.col("months_present")).alias("repeated_readings"),
    )


def late_reporters(readings: DataFrame, all_items: str = "overall") -> DataFrame:
    """States whose last all-items month is before the table-wide latest month.

    Such states have no row in latest-month reports. ``months_behind`` is
    the calendar distance to the latest month of the whole table (any
    state or division).
    """
    latest = readings.agg(F.max("date")).scalar()
    last = (
        readings.where((F.col("division") == all_items) & F.col("date").isNotNull())
        .groupBy("state")
        .agg(F.max("date").alias("last_date"))
    )
    return last.where(F.col("last_date") < latest).select(
        "state",
        "last_date",
        latest.alias("latest_date"),
        F.months_between(latest, F.col("last_date")).cast("long").alias("months_behind"),
    )
