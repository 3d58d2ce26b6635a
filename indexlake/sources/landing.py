"""Landing copies: validated Parquet snapshots that later steps read back."""

from __future__ import annotations

import logging
import uuid

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from indexlake.operators.quality import require_columns
from indexlake.sources.scans import READING_COLUMNS, normalize_readings
from indexlake.sources.warehouse import COMPACT

log = logging.getLogger(__name__)


def warn_extract_findings(findings: dict) -> None:
    """Log how many rows were extracted, and NULLs in required columns as warnings."""
    for column in READING_COLUMNS:
        if findings[f"null_{column}"]:
            log.warning("extract check: %s rows with %s NULL", findings[f"null_{column}"], column)
    log.info("extracted %s rows, %s to %s", findings["total_records"], findings["earliest_date"], findings["latest_date"])


def landing_snapshot(readings: DataFrame, path: str | None = None, validate: bool = True) -> DataFrame:
    """Validate the readings while overwriting the landing copy, and read it back.

    Missing required columns raise before anything is written; NULLs are
    warnings, counted by the write itself. Without ``path`` nothing is written
    and the rows are returned. Overwriting replaces the previous copy as a whole.
    """
    require_columns(readings)
    rows = normalize_readings(readings)
    checks = [
        F.count(F.lit(1)).alias("total_records"),
        F.min("date").alias("earliest_date"),
        F.max("date").alias("latest_date"),
        *(F.count_if(F.col(c).isNull()).alias(f"null_{c}") for c in READING_COLUMNS),
    ]
    if path is None:
        if validate:
            warn_extract_findings(rows.agg(*checks).first().asDict())
        return rows
    seen = Observation(f"landed_{uuid.uuid4().hex}")
    rows.observe(seen, *checks).write.options(**COMPACT).mode("overwrite").parquet(path)
    if validate:
        warn_extract_findings(seen.get)
    return normalize_readings(readings.sparkSession.read.parquet(path))


def category_landing(categories: DataFrame, path: str) -> DataFrame:
    """Overwrite the category landing copy without validation and read it back."""
    categories.write.mode("overwrite").parquet(path)
    return categories.sparkSession.read.parquet(path)
