"""Layer tables stored as Parquet under one warehouse root.

A table ``layer.name`` lives at ``{root}/{layer}/{name}``. Reads and writes
go by path, so results never depend on what a session's catalog remembers;
each written table is also registered as an external table of the layer's
database, so users can query ``spark.table("mart.state_comparison")``.
"""

from __future__ import annotations

import logging
import uuid
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from indexlake.schemas import LAYER_TABLES

log = logging.getLogger(__name__)

# Database comment of each layer.
LAYER_COMMENTS = {
    "raw": "Raw data exactly as extracted from source",
    "staging": "Cleaned and standardized data",
    "mart": "Analytics-ready dimensional models",
}

# Save modes of a layer load, named as the pipeline names them.
# ``replace_partitions`` overwrites only the partitions present in the data.
SAVE_MODES = {
    "replace": "overwrite",
    "append": "append",
    "fail": "errorifexists",
    "replace_partitions": "overwrite",
}

# Readings are stored by month, so a release that revises a few months
# rewrites only those; their history by the day on which a row ended.
TABLE_PARTITIONS: dict[str, tuple[str, ...]] = {
    "raw.cpi_data": ("date",),
    "raw.cpi_data_3d": ("date",),
    "raw.cpi_data_4d": ("date",),
    "raw.reading_history": ("valid_to",),
    "staging.cpi_monthly": ("date",),
}

# A task keeps the files of this many partitions open at once. Only rows of further ones are sorted by partition.
OPEN_PARTITIONS = "256"

# A table counts as complete by the mark that Spark leaves after a write, whatever the cluster's own setting.
COMMIT_MARK = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}

# Smaller files than with Spark's own default, as tables are written again with every refresh.
COMPACT = {"compression": "zstd"}

LOAD_RESULT = StructType(
    [StructField("table_name", StringType(), True), StructField("records_loaded", LongType(), True)]
)


# Raw inputs may carry extra source columns beyond the declared ones.
OPEN_SCHEMA_TABLES = frozenset({"raw.cpi_data", "raw.cpi_data_3d", "raw.cpi_data_4d", "raw.categories"})


def declared_schema(table: str) -> StructType | None:
    layer, _, name = table.partition(".")
    return LAYER_TABLES.get(layer, {}).get(name)


class TableExistsError(RuntimeError):
    """A load in mode ``fail`` found its target table already present."""


def split_name(table: str) -> tuple[str, str]:
    layer, _, name = table.partition(".")
    if not layer or not name:
        raise ValueError(f"table names are layer.table, got {table!r}")
    return layer, name


def _filesystem(spark: SparkSession, path: str):
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def qualified_path(spark: SparkSession, path: str) -> str:
    """``path`` with its filesystem scheme, as the catalog reports locations."""
    fs, hpath = _filesystem(spark, path)
    return fs.makeQualified(hpath).toString()


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _filesystem(spark, path)
    return bool(fs.exists(hpath))


def finished_at(spark: SparkSession, path: str) -> int | None:
    """When the last write to the folder was committed, in milliseconds; None if none was."""
    fs, mark = _filesystem(spark, f"{path}/_SUCCESS")
    return fs.getFileStatus(mark).getModificationTime() if fs.exists(mark) else None


def mark_finished(spark: SparkSession, path: str) -> None:
    """Renew the mark of a committed write; Spark doesn't where only some partitions were written."""
    fs, mark = _filesystem(spark, f"{path}/_SUCCESS")
    fs.create(mark, True).close()


def child_folders(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders directly below ``path``; none if it doesn't exist."""
    fs, hpath = _filesystem(spark, path)
    found = fs.listStatus(hpath) if fs.exists(hpath) else []
    return sorted(str(status.getPath().getName()) for status in found if status.isDirectory())


def move_folder(spark: SparkSession, path: str, to: str) -> bool:
    """Give a finished folder its place, where there is nothing yet; False if the filesystem can't."""
    fs, source = _filesystem(spark, path)
    target = _filesystem(spark, to)[1]
    fs.mkdirs(target.getParent())
    return not fs.exists(target) and bool(fs.rename(source, target))


def remove_path(spark: SparkSession, path: str) -> None:
    """Remove a folder the caller made itself in this run (never table data)."""
    fs, hpath = _filesystem(spark, path)
    fs.delete(hpath, True)


def _quote_path(path: str) -> str:
    return path.replace("\\", "\\\\").replace("'", "\\'")


@dataclass(frozen=True)
class Warehouse:
    """Where the layer tables live. ``root`` is any Hadoop filesystem URI.

    Warehouses that share a catalog each need a ``database_prefix`` of their
    own to be registered there: an entry that belongs to another root stays.
    """

    root: str
    register: bool = True
    database_prefix: str = ""
    partitions: tuple[tuple[str, tuple[str, ...]], ...] = tuple(TABLE_PARTITIONS.items())

    def partition_columns(self, table: str) -> tuple[str, ...]:
        return dict(self.partitions).get(table, ())

    def path(self, table: str) -> str:
        layer, name = split_name(table)
        return f"{self.root.rstrip('/')}/{layer}/{name}"

    def pending_path(self, table: str) -> str:
        """Where a replacement is completed before it takes the table's place."""
        layer, name = split_name(table)
        return f"{self.root.rstrip('/')}/_pending/{layer}/{name}"

    def pending_partitions_path(self, table: str) -> str:
        """Where replacements of single partitions are completed before they take their places."""
        layer, name = split_name(table)
        return f"{self.root.rstrip('/')}/_pending_partitions/{layer}/{name}"

    def unplaced_partitions(self, spark: SparkSession, table: str, schema: StructType) -> DataFrame | None:
        """Complete replacements of partitions that a stopped run didn't get to put in place, if any."""
        if not self.partition_columns(table):
            return None
        pending = self.pending_partitions_path(table)
        ready, done = finished_at(spark, pending), finished_at(spark, self.current_path(spark, table))
        return spark.read.schema(schema).parquet(pending) if ready and ready > (done or 0) else None

    def current_path(self, spark: SparkSession, table: str) -> str:
        """The folder that holds the table's latest complete rows.

        That is the pending one from the moment a replacement is complete
        until it has been copied to the table's own folder.
        """
        ready, done = (finished_at(spark, p) for p in (self.pending_path(table), self.path(table)))
        return self.pending_path(table) if ready and ready > (done or 0) else self.path(table)

    def layer_path(self, layer: str) -> str:
        return f"{self.root.rstrip('/')}/{layer}"

    def database(self, layer: str) -> str:
        return f"{self.database_prefix}{layer}"

    def tables(self, spark: SparkSession, layer: str) -> list[str]:
        """Names of the layer's tables, from the folders under the root."""
        names = set()
        for folder in (self.layer_path(layer), f"{self.root.rstrip('/')}/_pending/{layer}"):
            names |= set(child_folders(spark, folder))
        return sorted(n for n in names if n[0] not in "._" and self.exists(spark, f"{layer}.{n}"))

    def exists(self, spark: SparkSession, table: str) -> bool:
        return path_exists(spark, self.current_path(spark, table))

    def read(self, spark: SparkSession, table: str) -> DataFrame:
        """Read a table by path, with its declared columns in declared order.

        Raw inputs keep any extra source columns; their declared schema is
        used only when the table holds no files to infer it from.
        """
        rows = self._read_folder(spark, table)
        fresh = self.unplaced_partitions(spark, table, rows.schema)
        if fresh is None:
            return rows
        columns = self.partition_columns(table)
        replaced = fresh.select(*columns).distinct()
        same = [rows[c].eqNullSafe(replaced[c]) for c in columns]
        return rows.join(replaced, same, "left_anti").unionByName(fresh)

    def _read_folder(self, spark: SparkSession, table: str) -> DataFrame:
        schema = declared_schema(table)
        reader, path = spark.read, self.current_path(spark, table)
        if schema is not None and table not in OPEN_SCHEMA_TABLES:
            return reader.schema(schema).parquet(path).select(*schema.fieldNames())
        try:
            return reader.parquet(path)
        except AnalysisException as exc:
            if schema is None or "UNABLE_TO_INFER_SCHEMA" not in str(exc):
                raise
            return reader.schema(schema).parquet(path).select(*schema.fieldNames())

    def ensure_layer(self, spark: SparkSession, layer: str) -> None:
        """Create the layer's database if absent; an existing one is kept."""
        comment = LAYER_COMMENTS.get(layer, "")
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS `{self.database(layer)}` COMMENT '{_quote_path(comment)}' "
            f"LOCATION '{_quote_path(self.layer_path(layer))}'"
        )

    def register_table(self, spark: SparkSession, table: str, schema: StructType | None = None) -> None:
        """Enter the table in the catalog, unless another warehouse has that entry.

        The entry is an external table with explicit columns and no
        declared partitioning: partitions are found by listing the folder
        when the table is read, so registering never walks every partition.
        """
        if not self.register:
            return
        layer, name = split_name(table)
        self.ensure_layer(spark, layer)
        database = self.database(layer)
        qualified = f"`{database}`.`{name}`"
        location = _quote_path(self.path(table))
        if schema is None:
            schema = self.read(spark, table).schema
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
        create = f"CREATE TABLE {qualified} ({columns}) USING parquet LOCATION '{location}'"
        if not spark.catalog.tableExists(f"{database}.{name}"):
            spark.sql(create)
            return
        details = {r["col_name"]: r["data_type"] for r in spark.sql(f"DESCRIBE TABLE EXTENDED {qualified}").collect()}
        external = details.get("Type", "").upper() == "EXTERNAL"
        moved = details.get("Location", "").rstrip("/") != qualified_path(spark, self.path(table)).rstrip("/")
        registered = [c.name for c in spark.catalog.listColumns(f"{database}.{name}")]
        changed = sorted(registered) != sorted(f.name for f in schema.fields)
        if moved or not external:
            log.warning("catalog table %s belongs to another warehouse; left unchanged", qualified)
            return
        if changed:
            # Only the catalog entry goes; an external table's files stay.
            spark.sql(f"DROP TABLE {qualified}")
            spark.sql(create)
            return
        spark.sql(f"REFRESH TABLE {qualified}")

    @staticmethod
    def _save(df: DataFrame, path: str, mode: str, partition_by: tuple[str, ...], overwrite: str = "static") -> None:
        spark, setting = df.sparkSession, "spark.sql.maxConcurrentOutputFileWriters"
        writer = df.write.options(**COMMIT_MARK, **COMPACT).mode(mode)
        if partition_by:
            writer = writer.partitionBy(*partition_by).option("partitionOverwriteMode", overwrite)
        before = spark.conf.get(setting)
        spark.conf.set(setting, OPEN_PARTITIONS)
        try:
            writer.parquet(path)
        finally:
            spark.conf.set(setting, before)
        if overwrite == "dynamic":
            mark_finished(df.sparkSession, path)
        if finished_at(df.sparkSession, path) is None:
            raise RuntimeError(f"the write to {path} left no mark of its completion")

    def _finish_replace(self, spark: SparkSession, table: str, schema: StructType) -> None:
        """Put a complete replacement, perhaps one that an earlier run left, in the table's folder.

        A new table's rows are moved there; over an old one they are copied, file by file.
        """
        pending, partition_by = self.pending_path(table), self.partition_columns(table)
        if self.current_path(spark, table) == pending and not move_folder(spark, pending, self.path(table)):
            self._save(spark.read.schema(schema).parquet(pending), self.path(table), "overwrite", partition_by)
        fresh = self.unplaced_partitions(spark, table, schema)
        if fresh is not None:
            self._save(fresh, self.path(table), "overwrite", partition_by, "dynamic")

    def finish_replacements(self, spark: SparkSession, table: str) -> None:
        """Put in place what a stopped run had complete. Call it before reading a table to change it."""
        if self.exists(spark, table):
            self._finish_replace(spark, table, self._read_folder(spark, table).schema)

    def write(self, df: DataFrame, table: str, mode: str = "replace") -> int:
        """Write ``df`` as ``table`` and return the number of rows written."""
        return self.write_observed(df, table, mode)["rows"]

    def write_observed(
        self, df: DataFrame, table: str, mode: str = "replace", metrics: Mapping[str, Column] | None = None
    ) -> dict:
        """Write ``df`` as ``table``; return the rows written and ``metrics``.

        The count and any extra aggregate ``metrics`` are observed during
        the write itself, so the data is read once. ``replace`` overwrites
        the whole table, ``append`` adds, ``fail`` raises
        ``TableExistsError`` when the table is already there, and
        ``replace_partitions`` overwrites only the partitions present in
        ``df``. Rows aren't shuffled or sorted for a partitioned table: each
        task writes a file of its own for every partition that it has rows of.

        ``replace`` and ``replace_partitions`` complete the new rows in a folder
        beside the table and put them in its place afterwards. Readers see the old rows until the new
        ones are complete, and the new ones from then on, wherever it stops.
        """
        if mode not in SAVE_MODES:
            raise ValueError(f"mode must be one of {sorted(SAVE_MODES)}, got {mode!r}")
        spark = df.sparkSession
        if mode == "fail" and self.exists(spark, table):
            raise TableExistsError(f"table {table} already exists at {self.path(table)}")
        partition_by = self.partition_columns(table)
        if mode == "replace_partitions" and not partition_by:
            raise ValueError(f"table {table} is not partitioned")
        observation = Observation(f"rows_{uuid.uuid4().hex}")
        extra = [column.alias(name) for name, column in (metrics or {}).items()]
        observed = df.observe(observation, F.count(F.lit(1)).alias("rows"), *extra)
        if mode == "replace":
            self._save(observed, self.pending_path(table), "overwrite", partition_by)
            self._finish_replace(spark, table, df.schema)
            remove_path(spark, self.pending_path(table))
        elif mode == "replace_partitions":
            self._finish_replace(spark, table, df.schema)
            self._save(observed, self.pending_partitions_path(table), "overwrite", partition_by)
            self._finish_replace(spark, table, df.schema)
            remove_path(spark, self.pending_partitions_path(table))
        else:
            self._finish_replace(spark, table, df.schema)
            self._save(observed, self.path(table), SAVE_MODES[mode], partition_by)
        values = dict(observation.get)
        values["rows"] = int(values.get("rows", 0))
        try:
            self.register_table(spark, table, df.schema)
        except AnalysisException as exc:
            # The files are committed; a catalog entry is a convenience.
            log.warning("could not register %s in the catalog: %s", table, exc)
        return values


def table_load(
    df: DataFrame,
    warehouse: Warehouse,
    table: str = "raw.cpi_data",
    mode: str = "replace",
) -> DataFrame:
    """Load ``df`` into a layer table; one row: table name and rows written."""
    rows = warehouse.write(df, table, mode)
    return df.sparkSession.createDataFrame([(table, rows)], LOAD_RESULT)
