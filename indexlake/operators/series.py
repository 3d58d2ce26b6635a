"""Row-offset lags over ordered series that stay parallel on repeated rows.

A lag of ``k`` rows reads the value ``k`` places earlier in a series. The
plain way, ``lag(v, k)`` over a window partitioned by the series key, sends
every row of a series to one task. A series can be huge without being long
in time: exact copies of readings (a re-sent file) or a NULL key shared by
scattered rows. Here identical rows are first collapsed into runs with a
count, using partial (map-side) aggregation, so a series holds at most one
row per distinct (order key, value) when it is shuffled.

Each run is then expanded to at most ``depth = max(offsets)`` copies and
the lags are plain window lags over that capped sequence. This is exact: a
lag looks back at most ``depth`` places, and a run with ``depth`` or more
copies fills every place it can be seen from, so capping it changes no lag
of a later row; within a run, copy ``j >= k`` sees the run's own value.
The copies beyond the first ``depth`` of a run therefore all have the
run's value as every lag; they are emitted in fixed-size chunks spread
over tasks, so a hot group of copies is never expanded by a single task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Copies beyond the first max(offsets) of a run are generated in chunks of
# this many rows, each chunk in its own task slot.
TAIL_CHUNK_ROWS = 1 << 20


def row_offset_lags(
    df: DataFrame,
    partition: str,
    order: Sequence[Column],
    order_columns: Sequence[str],
    value: str,
    offsets: Sequence[int] = (1, 12),
    prefix: str = "prev_",
) -> DataFrame:
    """Add ``{prefix}{k}``: ``value`` of the row ``k`` places earlier.

    ``order`` gives the sort of a series (with its NULL placement) and must
    be total over ``order_columns`` plus ``value``: rows equal on all of them
    are copies, and copies are interchangeable. The result has the columns
    ``partition``, ``order_columns``, ``value`` and one lag column per
    offset, one row per input row. A lag is NULL when the earlier row does
    not exist.
    """
    offsets = sorted(set(int(k) for k in offsets))
    depth = offsets[-1]
    keys = [partition, *[c for c in order_columns if c not in (partition, value)], value]
    runs = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))

    # The first min(n, depth) copies of each run, with plain window lags.
    capped = runs.select(*keys, F.explode(F.sequence(F.lit(1), F.least(F.col("_n"), F.lit(depth)).cast("int"))).alias("_j"))
    window = Window.partitionBy(partition).orderBy(*order)
    head = capped.select(*keys, *[F.lag(value, k).over(window).alias(f"{prefix}{k}") for k in offsets])

    # Remaining copies: every lag falls inside the run, so it is the value.
    tail = runs.where(F.col("_n") > depth).select(*keys, (F.col("_n") - depth).alias("_t"))
    chunks = tail.withColumn(
        "_c", F.explode(F.sequence(F.lit(0).cast("long"), F.ceil(F.col("_t") / TAIL_CHUNK_ROWS) - 1))
    ).withColumn("_len", F.least(F.lit(TAIL_CHUNK_ROWS).cast("long"), F.col("_t") - F.col("_c") * TAIL_CHUNK_ROWS))
    chunks = chunks.repartition(F.col(partition), F.col("_c"))
    tail_rows = chunks.withColumn("_r", F.explode(F.sequence(F.lit(1).cast("long"), F.col("_len")))).select(
        *keys, *[F.col(value).alias(f"{prefix}{k}") for k in offsets]
    )
    return head.unionByName(tail_rows)
