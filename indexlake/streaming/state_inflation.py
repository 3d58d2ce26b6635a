"""State inflation kept up to date over a stream of release files.

Release files (Parquet readings, in any order, with late months and
revisions) are read with Structured Streaming. Each micro-batch

1. appends its all-items readings to an accumulated readings table partitioned by
   ``batch_id``, tagged with ``bucket`` (a hash of the state) and sorted by
   it within each file, so Parquet statistics skip untouched buckets; the
   write overwrites only that batch's partition, so a batch replayed after
   a restart replaces its own rows instead of adding them twice;
2. recomputes ``inflation_by_state`` for the buckets the batch touched,
   from all readings accumulated in those buckets, and replaces exactly
   those bucket partitions of the mart.

A late or revised row therefore changes every later change of its state.
The stream's progress lives in its checkpoint folder, so a restart picks
up after the last committed batch. Once all input is consumed the mart
equals ``inflation_by_state`` computed on the whole input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from indexlake.operators import marts, staging
from indexlake.schemas import INFLATION_BY_STATE, RAW_CPI
from indexlake.sources.scans import normalize_readings
from indexlake.sources.warehouse import path_exists

BUCKETS = 64
MART_COLUMNS = INFLATION_BY_STATE.fieldNames()


def _bucket(column: str = "state", buckets: int = BUCKETS):
    return F.pmod(F.xxhash64(F.col(column)), F.lit(buckets)).cast("int")


class StateInflationSink:
    """The ``foreachBatch`` sink that maintains the mart under ``root``."""

    def __init__(self, root: str, categories: DataFrame, buckets: int = BUCKETS):
        self.root = root.rstrip("/")
        self.categories = categories
        self.buckets = buckets

    @property
    def readings_path(self) -> str:
        return f"{self.root}/readings"

    @property
    def mart_path(self) -> str:
        return f"{self.root}/mart"

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        rows = normalize_readings(batch).select(*RAW_CPI.fieldNames()).where(F.col("division") == marts.ALL_ITEMS)
        tagged = rows.withColumn("bucket", _bucket("state", self.buckets)).withColumn(
            "batch_id", F.lit(int(batch_id)).cast("long")
        )
        (
            tagged.sortWithinPartitions("bucket")
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("batch_id")
            .parquet(self.readings_path)
        )
        # The set of touched buckets is bounded by ``buckets``.
        touched = [r["bucket"] for r in tagged.select("bucket").distinct().collect()]
        if not touched:
            return
        accumulated = spark.read.parquet(self.readings_path).where(F.col("bucket").isin(touched))
        staged = staging.stage_cpi_monthly(accumulated.select(*RAW_CPI.fieldNames()), self.categories)
        mart = marts.inflation_by_state(staged).withColumn("bucket", _bucket("state", self.buckets))
        (
            mart.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("bucket")
            .parquet(self.mart_path)
        )


def start_state_inflation_stream(
    spark: SparkSession,
    source_dir: str,
    categories: DataFrame,
    sink_root: str,
    checkpoint_location: str,
    file_glob: str = "*.parquet",
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
    buckets: int = BUCKETS,
):
    """Start the streaming query; returns the ``StreamingQuery``.

    ``source_dir`` is watched for Parquet files matching ``file_glob``.
    With ``available_now`` the query consumes what is there and stops.
    """
    reader = spark.readStream.schema(RAW_CPI).option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    stream = reader.parquet(source_dir)
    sink = StateInflationSink(sink_root, categories, buckets)
    writer = stream.writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint_location)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_state_inflation(spark: SparkSession, sink_root: str) -> DataFrame:
    """The maintained mart, with the columns of ``inflation_by_state``."""
    path = f"{sink_root.rstrip('/')}/mart"
    if not path_exists(spark, path):
        return spark.createDataFrame([], INFLATION_BY_STATE)
    schema = StructType([*INFLATION_BY_STATE.fields, StructField("bucket", IntegerType(), True)])
    return spark.read.schema(schema).parquet(path).select(*MART_COLUMNS)


def streaming_state_inflation(
    spark: SparkSession,
    source_dir: str,
    categories: DataFrame,
    sink_root: str,
    checkpoint_location: str,
    file_glob: str = "*.parquet",
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Consume every available release file, then return the mart."""
    query = start_state_inflation_stream(
        spark, source_dir, categories, sink_root, checkpoint_location, file_glob, max_files_per_trigger
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return read_state_inflation(spark, sink_root)
