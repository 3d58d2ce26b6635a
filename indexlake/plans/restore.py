"""Restore of the whole warehouse from dated backups."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from indexlake.plans import jobs, layers
from indexlake.schemas import LOAD_METADATA
from indexlake.sources.audit import AUDIT_TABLE, LoadAudit, load_with_audit
from indexlake.sources.backup import latest_snapshot


class MissingSnapshotError(RuntimeError):
    """A dataset has no complete snapshot on or before the asked day."""


def choose_snapshots(spark: SparkSession, backup_root: str, day: dt.date) -> dict[str, str]:
    """The folder of each dataset's latest complete snapshot on or before ``day``; all must exist."""
    found = {dataset: latest_snapshot(spark, backup_root, dataset, day) for dataset in jobs.BACKUP_DATASETS}
    if missing := [dataset for dataset, folder in found.items() if folder is None]:
        raise MissingSnapshotError(f"no snapshot of {', '.join(missing)} on or before {day}")
    return found


def warehouse_restore(
    spark: SparkSession, config: jobs.RefreshConfig, audit: LoadAudit, day: dt.date, states: DataFrame | None = None
) -> DataFrame:
    """Rebuild all layers as they stood on ``day``; returns the state mart.

    Every dataset comes whole from its latest snapshot dated on or before the
    day. If one has none, the job fails and changes nothing. Otherwise all
    tables lose their rows, the audit log included, the set-up is logged anew,
    and the raw tables, the staging tables and the marts are built as in a
    refresh. Tables that no job fills stay declared and empty. The backups are
    only read, so a restore can be repeated, also after one that stopped.
    """
    snapshots = choose_snapshots(spark, config.backup_root, day)
    stored = {dataset: spark.read.parquet(folder) for dataset, folder in snapshots.items()}
    config.warehouse.write(spark.createDataFrame([], LOAD_METADATA), AUDIT_TABLE)
    layers.layer_setup(spark, config.warehouse, audit, reset=True)
    for dataset, rows in stored.items():
        load_with_audit(rows, config.warehouse, jobs.BACKUP_DATASETS[dataset], audit)
    jobs.staging_job(spark, config)
    jobs.mart_job(spark, config, states)
    return config.warehouse.read(spark, "mart.inflation_by_state")
