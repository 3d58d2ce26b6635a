"""Spark session settings the library relies on."""

from __future__ import annotations

from pyspark.sql import SparkSession

# Settings every job assumes: ANSI arithmetic (division by zero and bad
# casts raise instead of turning into NULL), UTC clock, and adaptive
# execution so shuffle partitions, skewed joins and broadcast choices are
# re-planned from runtime statistics.
SESSION_DEFAULTS = {
    "spark.sql.ansi.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(
    app_name: str = "indexlake",
    master: str | None = None,
    conf: dict[str, str] | None = None,
) -> SparkSession:
    """Create (or reuse) a session with the library's defaults applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**SESSION_DEFAULTS, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str | None:
    """The shared folder the cluster names for checkpoints, if any.

    Reads ``spark.checkpoint.dir`` from the session first, then the
    directory already set on the context.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured
    return spark.sparkContext.getCheckpointDir()


def split_bytes(total_bytes: int, cores: int, floor: int = 1 << 20, ceiling: int = 128 << 20) -> int:
    """Scan split size giving every core about two splits of the input.

    Bounded so that small inputs still split across cores and large inputs
    keep splits (and so task memory) at the usual 128 MB.
    """
    target = total_bytes // max(1, 2 * cores)
    return int(min(ceiling, max(floor, target)))
