"""Scans of the two source datasets: index readings and the category codes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StringType

from indexlake.functions.scalar import nan_to_null, parse_date

READING_COLUMNS = ("state", "date", "division", "index")
# Types that need no conversion.
PASSED_TYPES = {"state": StringType(), "date": DateType(), "division": StringType()}
CATEGORY_COLUMNS = ("division", "desc_en", "desc_bm", "digits")

# File layout of a release: one file per code granularity.
RELEASE_PATTERN = "cpi/cpi_{granularity}_state.parquet"
CATEGORY_PATTERN = "dictionaries/mcoicop.parquet"
GRANULARITIES = ("2d", "3d", "4d")


def release_path(base: str, granularity: str = "2d", pattern: str = RELEASE_PATTERN) -> str:
    """Location of the readings file of one granularity under ``base``."""
    if granularity not in GRANULARITIES:
        raise ValueError(f"granularity must be one of {GRANULARITIES}, got {granularity!r}")
    return f"{base.rstrip('/')}/{pattern.format(granularity=granularity)}"


def normalize_readings(df: DataFrame) -> DataFrame:
    """Give raw readings their declared types, keeping every row.

    ``date`` is parsed to a DATE (an unparsable value raises), ``index``
    becomes a DOUBLE with NaN stored as NULL, ``state`` and ``division``
    pass through untouched. Unknown extra columns follow the four known
    ones. Columns that are absent are left absent, so validation can name
    them. A column that already has its type is passed on as it is: an alias
    would keep Spark from reusing one scan for two branches of a query.
    """
    fields = {f.name: f.dataType for f in df.schema.fields}
    known = []
    for name in READING_COLUMNS:
        if name not in fields:
            continue
        if fields[name] == PASSED_TYPES.get(name):
            known.append(F.col(name))
        elif name == "date":
            known.append(parse_date(F.col("date"), fields["date"]).alias("date"))
        elif name == "index":
            known.append(nan_to_null(F.col("index")).alias("index"))
        else:
            known.append(F.col(name).cast("string").alias(name))
    extra = [F.col(f"`{n}`") for n in df.columns if n not in READING_COLUMNS]
    return df.select(*known, *extra)


def cpi_scan(spark: SparkSession, path: str) -> DataFrame:
    """Read a readings file or folder of Parquet files.

    Every row is kept: exact duplicates, repeated keys and NULLs included;
    nothing is trimmed or re-cased. Filters and projections applied later
    are pushed into the Parquet scan by the optimizer.
    """
    return normalize_readings(spark.read.parquet(path))


def category_scan(spark: SparkSession, path: str) -> DataFrame:
    """Read the category code dictionary unchanged, all levels.

    Codes keep their leading zeros; a missing optional column such as
    ``desc_bm`` is not an error.
    """
    return spark.read.parquet(path)
