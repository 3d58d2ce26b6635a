"""The daily scheduled refresh: its task order, retries and due times.

Any scheduler can run ``scheduled_refresh`` once a day; the schedule itself
is data here (``DAILY``), and each task is retried on failure before the
tasks that depend on it start.
"""

from __future__ import annotations

import datetime as dt
import logging
import time
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from indexlake.plans.jobs import (
    RefreshConfig,
    StepError,
    backup_job,
    landing_reload,
    mart_job,
    refresh_counts,
    staging_job,
)
from indexlake.sources.audit import LoadAudit
from indexlake.sources.landing import category_landing, landing_snapshot

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Schedule:
    """Due once a day at ``hour:minute``; missed days are not caught up."""

    hour: int = 9
    minute: int = 0
    catchup: bool = False
    retries: int = 2
    retry_delay: dt.timedelta = dt.timedelta(minutes=5)


DAILY = Schedule()


def run_with_retries(
    name: str,
    task: Callable[[], DataFrame | None],
    retries: int = DAILY.retries,
    delay: dt.timedelta = DAILY.retry_delay,
    sleep: Callable[[float], None] = time.sleep,
):
    """Run ``task``; on failure wait ``delay`` and try again, ``retries`` times."""
    attempt = 0
    while True:
        try:
            return task()
        except Exception as exc:
            if attempt >= retries:
                raise StepError(name, exc) from exc
            attempt += 1
            log.warning("task %s failed (attempt %s), retrying in %s: %s", name, attempt, delay, exc)
            sleep(delay.total_seconds())


def scheduled_refresh(
    readings: DataFrame,
    categories: DataFrame,
    config: RefreshConfig,
    audit: LoadAudit,
    states: DataFrame | None = None,
    schedule: Schedule = DAILY,
    sleep: Callable[[float], None] = time.sleep,
    clock=None,
) -> DataFrame:
    """Land both inputs, load the landing copies, stage, build marts, back up.

    The two landing tasks are independent: if one fails, the other still lands
    its input before the refresh stops. Each later task starts only when
    the one before succeeded, after at most ``schedule.retries`` retries.
    The final tables equal those of ``full_refresh``; every load attempt,
    retried or not, adds its own audit row.
    """
    if config.landing_dir is None:
        raise ValueError("a scheduled refresh needs a landing folder")
    spark = readings.sparkSession

    def retried(name, task):
        return run_with_retries(name, task, schedule.retries, schedule.retry_delay, sleep)

    extracts = {
        "extract_cpi": lambda: landing_snapshot(readings, config.landing_path("cpi_data")),
        "extract_categories": lambda: category_landing(categories, config.landing_path("categories")),
    }
    failures = []
    for name, extract in extracts.items():
        try:
            retried(name, extract)
        except StepError as exc:
            failures.append(exc)
    if failures:
        raise failures[0]
    loaded = retried("load_to_database", lambda: landing_reload(spark, config, audit))
    staged = retried("transform_staging", lambda: staging_job(spark, config))
    marted = retried("build_marts", lambda: mart_job(spark, config, states))
    retried("backup", lambda: backup_job(spark, config, clock))
    return refresh_counts(spark, loaded, staged, marted)
