"""The append-only load audit log (``raw.load_metadata``)."""

from __future__ import annotations

import datetime as dt
import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from indexlake.schemas import LOAD_METADATA
from indexlake.sources.warehouse import Warehouse, split_name

log = logging.getLogger(__name__)

AUDIT_TABLE = "raw.load_metadata"
SUCCESS = "SUCCESS"
FAILED = "FAILED"


class LoadAudit:
    """Appends one row per load attempt to the audit table of a warehouse.

    ``clock`` fixes the load stamp (naive, no zone); by default it is the
    current local time. A failure to write an audit row is logged as a
    warning and never hides the load's own outcome.
    """

    def __init__(self, warehouse: Warehouse, clock: Callable[[], dt.datetime] | None = None, table: str = AUDIT_TABLE):
        self.warehouse = warehouse
        self.table = table
        self.clock = clock or dt.datetime.now

    def read(self, spark: SparkSession) -> DataFrame:
        if not self.warehouse.exists(spark, self.table):
            return spark.createDataFrame([], LOAD_METADATA)
        return self.warehouse.read(spark, self.table)

    def next_id(self, spark: SparkSession) -> int:
        top = self.read(spark).agg(F.max("load_id")).first()[0]
        return int(top or 0) + 1

    def append(
        self,
        spark: SparkSession,
        table_name: str,
        records: int,
        status: str,
        error: str | None = None,
        source_file: str | None = None,
    ) -> DataFrame:
        """Append one audit row and return it as a one-row DataFrame."""
        stamp = self.clock().replace(tzinfo=None)
        try:
            load_id = self.next_id(spark)
        except Exception as exc:
            log.warning("could not read the audit log for a new id: %s", exc)
            load_id = int(stamp.timestamp() * 1_000_000)
        row = spark.createDataFrame(
            [(load_id, table_name, stamp, int(records), status, error, source_file)], LOAD_METADATA
        )
        try:
            self.warehouse.write(row, self.table, mode="append")
        except Exception as exc:
            log.warning("could not write the audit row for %s: %s", table_name, exc)
        return row


def load_with_audit(
    df: DataFrame,
    warehouse: Warehouse,
    table: str,
    audit: LoadAudit,
    mode: str = "replace",
) -> tuple[int, DataFrame]:
    """Load ``df`` into ``table`` and record the attempt.

    On success the audit row is ``SUCCESS`` with the written row count; on
    failure it is ``FAILED`` with 0 rows and the error text, and the error
    is raised again. The audit ``table_name`` is the table without layer.
    Returns the row count and the appended audit row.
    """
    spark = df.sparkSession
    _, name = split_name(table)
    try:
        rows = warehouse.write(df, table, mode)
    except Exception as exc:
        audit.append(spark, name, 0, FAILED, error=str(exc))
        raise
    return rows, audit.append(spark, name, rows, SUCCESS)
