"""Outages in the load audit log."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def load_outages(load_log: DataFrame) -> DataFrame:
    """One row per unbroken run of failed loads of a table.

    Loads are ordered by time, then id; those without a time or with another
    status than ``SUCCESS`` or ``FAILED`` are passed over. All failures before
    the same next success form one outage, which is open while there is none.

    The next success is looked up within the day first, then in the first
    successes of later days, so a task holds one day of a table's loads and not
    its whole log.
    """
    table = F.col("table_name")
    loads = load_log.where(F.col("load_status").isin("SUCCESS", "FAILED") & F.col("load_timestamp").isNotNull()).select(
        "table_name",
        F.to_date("load_timestamp").alias("day"),
        F.struct("load_timestamp", "load_id").alias("load"),
        (F.col("load_status") == "FAILED").alias("failed"),
        "error_message",
    )
    success = F.when(~F.col("failed"), F.col("load"))
    later_today = Window.partitionBy("table_name", "day").orderBy("load").rowsBetween(1, Window.unboundedFollowing)
    failures = loads.withColumn("next_today", F.min(success).over(later_today)).where("failed")

    later_days = Window.partitionBy("table_name").orderBy("day").rowsBetween(1, Window.unboundedFollowing)
    days = loads.groupBy("table_name", "day").agg(F.min(success).alias("first_success"))
    days = days.select(
        table.alias("day_table"), F.col("day").alias("day_date"), F.min("first_success").over(later_days).alias("next_later")
    )
    same_day = table.eqNullSafe(F.col("day_table")) & (F.col("day") == F.col("day_date"))
    outages = (
        failures.join(days, same_day)
        .groupBy("table_name", F.coalesce("next_today", "next_later").alias("recovery"))
        .agg(
            F.min("load").alias("first"),
            F.count(F.lit(1)).alias("failed_loads"),
            F.max_by("error_message", "load").alias("last_error"),
        )
    )
    return outages.select(
        "table_name",
        F.col("first.load_id").alias("first_load_id"),
        F.col("first.load_timestamp").alias("started_at"),
        "failed_loads",
        "last_error",
        F.col("recovery.load_timestamp").alias("recovered_at"),
    )
