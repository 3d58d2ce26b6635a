"""Scalar column functions shared by the operators."""

from indexlake.functions.scalar import (
    default_label,
    exact_mean,
    nan_to_null,
    parse_date,
    percent_change,
    round_report,
    run_date_label,
    run_timestamp,
    threshold_flag,
)

__all__ = [
    "default_label",
    "exact_mean",
    "nan_to_null",
    "parse_date",
    "percent_change",
    "round_report",
    "run_date_label",
    "run_timestamp",
    "threshold_flag",
]
