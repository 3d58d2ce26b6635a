"""Staging: the level-2 category table and the named readings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from indexlake.functions.scalar import default_label

CATEGORY_LEVEL = 2
DEFAULT_NAME = "Overall"


def stage_categories(categories: DataFrame, level: int = CATEGORY_LEVEL) -> DataFrame:
    """Codes of one level with the staging column names.

    No de-duplication: a code listed twice at the level gives two rows.
    Names are kept as they are (NULLs and trailing blanks included).
    """
    desc_bm = F.col("desc_bm") if "desc_bm" in categories.columns else F.lit(None).cast("string")
    return categories.where(F.col("digits") == level).select(
        F.col("division").cast("string").alias("division"),
        F.col("desc_en").cast("string").alias("category_name_en"),
        desc_bm.cast("string").alias("category_name_bm"),
        F.col("digits").cast("long").alias("category_level"),
    )


def stage_cpi_monthly(
    readings: DataFrame,
    categories: DataFrame,
    level: int = CATEGORY_LEVEL,
    label: str = DEFAULT_NAME,
) -> DataFrame:
    """Every reading with the English name of its level-2 category.

    A left equi-join on the exact division text; a reading with no match
    (the all-items code, unknown or variant codes, NULL divisions) is named
    ``label``, and a code listed twice at the level yields one row per
    listing. The dictionary does not grow with the data, so Spark broadcasts
    it by its own size limit and the readings aren't shuffled for this join.
    """
    names = categories.where(F.col("digits") == level).select(
        F.col("division").cast("string").alias("_code"), F.col("desc_en").alias("_name")
    )
    joined = readings.join(names, readings["division"] == names["_code"], "left")
    return joined.select(
        readings["state"],
        readings["date"],
        readings["division"],
        default_label(F.col("_name"), label).alias("category_name"),
        readings["index"].alias("index_value"),
    )
