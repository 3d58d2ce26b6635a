"""Round trip of a table through a relational database over JDBC.

Needs a database that every executor can reach. Writes go in parallel, one
connection per task, in batches; reads can be split into ranges of a
numeric or date column so that each task fetches one range.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

DEFAULT_BATCH = 5_000


def write_table(
    df: DataFrame,
    url: str,
    table: str,
    properties: Mapping[str, str] | None = None,
    mode: str = "overwrite",
    batch_size: int = DEFAULT_BATCH,
    column_types: str | None = None,
) -> None:
    """Write ``df`` to ``table`` (replacing it by default) in batches."""
    writer = df.write.format("jdbc").mode(mode).option("url", url).option("dbtable", table)
    writer = writer.option("batchsize", str(batch_size))
    if column_types:
        writer = writer.option("createTableColumnTypes", column_types)
    for key, value in (properties or {}).items():
        writer = writer.option(key, value)
    writer.save()


def read_query(
    spark: SparkSession,
    url: str,
    query: str,
    properties: Mapping[str, str] | None = None,
    partition_column: str | None = None,
    lower_bound: str | None = None,
    upper_bound: str | None = None,
    num_partitions: int | None = None,
) -> DataFrame:
    """Read the result of ``query``, optionally split by ranges of a column.

    The split only decides which task fetches which rows; every row of the
    result is read exactly once.
    """
    reader = spark.read.format("jdbc").option("url", url)
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    if partition_column:
        reader = (
            reader.option("dbtable", f"({query}) q")
            .option("partitionColumn", partition_column)
            .option("lowerBound", lower_bound)
            .option("upperBound", upper_bound)
            .option("numPartitions", str(num_partitions or 1))
        )
    else:
        reader = reader.option("query", query)
    return reader.load()


def jdbc_roundtrip(
    staged: DataFrame,
    url: str,
    table: str = "cpi_monthly",
    properties: Mapping[str, str] | None = None,
    batch_size: int = DEFAULT_BATCH,
    partition_column: str | None = None,
    lower_bound: str | None = None,
    upper_bound: str | None = None,
    num_partitions: int | None = None,
) -> DataFrame:
    """Write the staged readings to ``table`` and read every row back."""
    write_table(
        staged,
        url,
        table,
        properties,
        batch_size=batch_size,
        column_types="state VARCHAR(400), division VARCHAR(40), category_name VARCHAR(800)",
    )
    return read_query(
        staged.sparkSession,
        url,
        f"SELECT state, date, division, category_name, index_value FROM {table}",
        properties,
        partition_column,
        lower_bound,
        upper_bound,
        num_partitions,
    )
