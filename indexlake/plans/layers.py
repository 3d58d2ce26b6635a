"""Layer set-up, declared tables and the per-layer inventory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from indexlake.schemas import LAYER_TABLES
from indexlake.sources.audit import AUDIT_TABLE, SUCCESS, LoadAudit
from indexlake.sources.warehouse import Warehouse

LAYERS = ("raw", "staging", "mart")
# The set-up is audited as one load of the three layers.
SETUP_TABLE_NAME = "schema_initialization"

LAYER_LIST = StructType([StructField("layer", StringType(), True), StructField("comment", StringType(), True)])
COLUMN_LIST = StructType(
    [
        StructField("table_name", StringType(), True),
        StructField("column_name", StringType(), True),
        StructField("position", LongType(), True),
        StructField("data_type", StringType(), True),
    ]
)
INVENTORY = StructType(
    [
        StructField("layer", StringType(), True),
        StructField("table_name", StringType(), True),
        StructField("row_count", LongType(), True),
    ]
)

# Tables declared ahead of the first run, with the schema their job writes.
DECLARED_TABLES = [
    ("staging.categories", LAYER_TABLES["staging"]["categories"]),
    ("staging.cpi_monthly", LAYER_TABLES["staging"]["cpi_monthly"]),
    ("staging.states", LAYER_TABLES["staging"]["states"]),
    ("mart.inflation_by_state", LAYER_TABLES["mart"]["inflation_by_state"]),
    ("mart.inflation_by_category", LAYER_TABLES["mart"]["inflation_by_category"]),
    ("mart.state_comparison", LAYER_TABLES["mart"]["state_comparison"]),
]


def layer_setup(spark: SparkSession, warehouse: Warehouse, audit: LoadAudit, reset: bool = False) -> DataFrame:
    """Create the raw, staging and mart layers when absent and audit the set-up.

    Existing layers and their tables are kept. With ``reset`` their tables stay
    declared but lose all rows, except the audit log. Each run appends one
    ``schema_initialization`` audit row with 3 records.
    """
    for layer in LAYERS:
        warehouse.ensure_layer(spark, layer)
        for name in warehouse.tables(spark, layer) if reset else []:
            table = f"{layer}.{name}"
            if table != AUDIT_TABLE:
                warehouse.write(spark.createDataFrame([], warehouse.read(spark, table).schema), table)
    audit.append(spark, SETUP_TABLE_NAME, len(LAYERS), SUCCESS)
    comments = [(layer, spark.catalog.getDatabase(warehouse.database(layer)).description) for layer in LAYERS]
    return spark.createDataFrame(comments, LAYER_LIST)


def declared_columns(spark: SparkSession) -> DataFrame:
    """Names, positions and Spark types of the declared tables' columns."""
    rows = [
        (table, field.name, position, field.dataType.simpleString().upper())
        for table, schema in DECLARED_TABLES
        for position, field in enumerate(schema.fields, start=1)
    ]
    return spark.createDataFrame(rows, COLUMN_LIST)


def declare_layer_tables(spark: SparkSession, warehouse: Warehouse, states: DataFrame) -> DataFrame:
    """Create the staging and mart tables if absent; seed ``staging.states``.

    A new table is empty, except ``staging.states``, which receives the
    given state dimension. Existing tables and their rows are kept.
    Returns the declared columns.
    """
    for table, schema in DECLARED_TABLES:
        if warehouse.exists(spark, table):
            warehouse.register_table(spark, table)
            continue
        if table == "staging.states":
            warehouse.write(states.select(*schema.fieldNames()), table, mode="fail")
        else:
            warehouse.write(spark.createDataFrame([], schema), table, mode="fail")
    return declared_columns(spark)


def table_inventory(spark: SparkSession, warehouse: Warehouse, layers=LAYERS) -> DataFrame:
    """Every table under the warehouse root with its row count."""
    out = spark.createDataFrame([], INVENTORY)
    for layer in layers:
        for name in warehouse.tables(spark, layer):
            rows = warehouse.read(spark, f"{layer}.{name}").agg(F.count(F.lit(1)).alias("row_count"))
            out = out.unionByName(rows.select(F.lit(layer).alias("layer"), F.lit(name).alias("table_name"), "row_count"))
    return out
