"""Global rank without a single-partition window.

``rank() OVER (ORDER BY v DESC NULLS FIRST)`` with no partition key runs in
one task over the whole table. Here the rank of a value is computed as
``1 + (rows before it)``: rows are first counted per distinct value (with
map-side partial aggregation, so a value shared by many rows is one row),
the distinct values are cut into ordered ranges at approximate quantiles,
running totals are taken inside each range in parallel, and the per-range
totals (one row per range) supply the offsets. The ranks are joined back
on the value, NULL matching NULL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

RANGES = 64
QUANTILE_ACCURACY = 10_000


def rank_descending_nulls_first(
    df: DataFrame,
    value: str,
    rank_column: str = "rank",
    ranges: int = RANGES,
    accuracy: int = QUANTILE_ACCURACY,
) -> DataFrame:
    """Add ``rank_column``: 1 plus the number of rows ordered strictly before.

    Order is ``value`` descending with NULLs first, so a NULL ranks 1 and a
    value ``x`` ranks ``1 + #NULL + #(values > x)``. Equal values share a
    rank and leave a gap, as SQL ``RANK`` does.
    """
    counts = df.groupBy(F.col(value).alias("_v")).agg(F.count(F.lit(1)).alias("_n"))
    probabilities = [i / ranges for i in range(1, ranges)]
    bounds = counts.where(F.col("_v").isNotNull()).agg(F.percentile_approx("_v", probabilities, accuracy)).scalar()
    # Range 0 holds the largest values; NULLs form range -1, ranked first.
    ranged = counts.withColumn("_bounds", bounds).withColumn(
        "_r",
        F.when(F.col("_v").isNull(), F.lit(-1)).otherwise(
            F.coalesce(F.size(F.filter("_bounds", lambda b: b > F.col("_v"))), F.lit(0))
        ),
    ).drop("_bounds")
    range_totals = ranged.groupBy("_r").agg(F.sum("_n").alias("_rn"))
    offsets = range_totals.select(
        "_r",
        F.coalesce(
            F.sum("_rn").over(Window.orderBy("_r").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias("_before"),
    )
    inside = ranged.select(
        "_r",
        "_v",
        F.coalesce(
            F.sum("_n").over(
                Window.partitionBy("_r").orderBy(F.col("_v").desc_nulls_first()).rowsBetween(
                    Window.unboundedPreceding, -1
                )
            ),
            F.lit(0),
        ).alias("_inside"),
    )
    ranks = inside.join(F.broadcast(offsets), "_r").select(
        "_v", (F.lit(1) + F.col("_before") + F.col("_inside")).cast("long").alias(rank_column)
    )
    joined = df.join(ranks, df[value].eqNullSafe(ranks["_v"]), "left")
    return joined.select(*[df[c] for c in df.columns], ranks[rank_column])
