"""Scalar column expressions.

All of them are built from native Spark expressions, so they stay inside
whole-stage code generation; none is a Python UDF.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DateType, LongType, StringType, TimestampNTZType, TimestampType


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def percent_change(value: Column | str, base: Column | str, zero_base_fails: bool = True) -> Column:
    """``((value / base) - 1) * 100``, in that order of operations.

    NULL when either side is NULL. A zero base raises under ANSI mode rather
    than producing an infinite change, or gives NULL if it may not fail.
    """
    ratio = _col(value) / _col(base) if zero_base_fails else F.try_divide(_col(value), _col(base))
    return (ratio - F.lit(1.0)) * F.lit(100.0)


def round_report(value: Column | str, places: int = 2, digits: int = 15) -> Column:
    """Round a double for a report the way a ``numeric`` cast does.

    The value is first written with ``digits`` significant digits, then that
    decimal is rounded to ``places`` with halves away from zero, so 1.005
    gives 1.01 and -2.675 gives -2.68 although neither is exact in binary.
    NULL stays NULL (``format_string`` would otherwise print ``null``).
    """
    v = _col(value)
    text = F.format_string(f"%.{digits}g", v)
    rounded = F.round(text.cast("decimal(38,18)"), places).cast("double")
    return F.when(v.isNotNull(), rounded)


def default_label(name: Column | str, label: str = "Overall") -> Column:
    """Replace a missing category name by ``label``."""
    return F.coalesce(_col(name), F.lit(label))


def nan_to_null(value: Column | str) -> Column:
    """NaN is missing data in the source files; store it as NULL."""
    return F.nanvl(_col(value).cast("double"), F.lit(None).cast("double"))


def parse_date(value: Column | str, source_type: DataType | None = None) -> Column:
    """Parse an observation month to a DATE; malformed text is an error.

    Accepts DATE, TIMESTAMP (midnight stamps from other writers), text such
    as ``2025-12-01`` or ``2025-12-01 00:00:00``, and epoch nanoseconds read
    as BIGINT (``spark.sql.legacy.parquet.nanosAsLong``). A non-NULL value
    that cannot be parsed raises instead of silently turning into NULL.
    """
    v = _col(value)
    if isinstance(source_type, DateType):
        return v
    if isinstance(source_type, (TimestampType, TimestampNTZType)):
        return v.cast("date")
    if isinstance(source_type, LongType):
        return F.timestamp_micros(F.floor(v / F.lit(1000))).cast("date")
    text = v.cast("string") if not isinstance(source_type, StringType) else v
    parsed = F.coalesce(F.try_to_date(text), F.try_to_timestamp(text).cast("date"))
    bad = F.raise_error(F.concat(F.lit("Malformed date: "), text))
    return F.when(v.isNull(), F.lit(None).cast("date")).when(parsed.isNull(), bad.cast("date")).otherwise(parsed)


def run_timestamp(clock: dt.datetime | None = None) -> Column:
    """The run's load stamp (no zone). ``clock`` fixes it for repeatable runs."""
    if clock is None:
        return F.localtimestamp()
    return F.lit(clock.replace(tzinfo=None)).cast("timestamp_ntz")


def run_date_label(clock: dt.datetime | dt.date | None = None) -> str:
    """``yyyy-MM-dd`` label of the run day, used to name dated snapshots."""
    if clock is None:
        clock = dt.datetime.now()
    return clock.strftime("%Y-%m-%d")


def threshold_flag(value: Column | str, threshold: float) -> Column:
    """True when ``value > threshold`` strictly; a missing value is False."""
    return F.coalesce(_col(value) > F.lit(float(threshold)), F.lit(False))


def exact_mean(value: Column | str) -> Column:
    """Arithmetic mean that does not depend on partitioning or row order.

    The values are summed as decimals of 18 places, which hold every digit of
    an index value, and divided once. NULLs are skipped; an all-NULL group
    gives NULL.
    """
    v = _col(value)
    unit = 10_000
    total = F.sum(v.cast("decimal(38,18)")) * F.lit(unit)
    n = F.count(v)
    return F.when(n > 0, total.cast("double") / (n.cast("double") * F.lit(float(unit))))
