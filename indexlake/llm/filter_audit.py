"""What each text filter removes, and what it would remove in any other order of the filters."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import permutations
from math import factorial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from indexlake.llm.tables import WORD_GAP, written

MIN_WORDS = 200
MIN_DISTINCT_PERCENT = 50
MAX_CAPITAL_PERCENT = 3
CAPITALS, SYMBOLS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "#$%&*|"
# Short, monotonous, shouting, full of symbols, copied.
FILTERS = "ABCDE"
COPIED = 1 << FILTERS.index("E")
LAST_ID = (1 << 63) - 1


def removal_intervals(filters: int) -> Iterator[tuple[int, int, int, int]]:
    """``mask, step, first, end``: the ranks of the orders in which a document goes at that step.

    ``mask`` holds the filters that the document fails. It goes at the first of
    them, so all orders that begin alike up to there remove it at one step. In
    lexicographic order, numbered by Lehmer code, these stand side by side.
    """

    def walk(mask: int, rest: list[int], first: int) -> Iterator[tuple[int, int, int, int]]:
        size = factorial(len(rest) - 1) if rest else 0
        for i, chosen in enumerate(rest):
            start = first + i * size
            if mask >> chosen & 1:
                yield mask, filters - len(rest) + 1, start, start + size
            else:
                yield from walk(mask, rest[:i] + rest[i + 1 :], start)

    for mask in range(1, 1 << filters):
        yield from walk(mask, list(range(filters)), 0)


def _sum_if(condition: Column, value: str) -> Column:
    return F.coalesce(F.sum(F.when(condition, F.col(value))), F.lit(0))


def audit_orders(counts: DataFrame, names: str = FILTERS) -> DataFrame:
    """Effects of every filter at every place, from counts of documents by the filters they fail.

    ``counts`` has ``part, mask, documents, good, toxic``; bit i of ``mask``
    stands for filter ``names[i]``. Every part gets a row for each order of the
    filters and each step: the documents ``kept`` and ``removed`` there, those
    ``redundant`` (they fail, but are gone already), those that fail this filter
    only, the good and toxic ones lost, and the filter's removals over all
    orders (its Shapley value times their number).

    Each mask adds its count where an interval of orders begins and takes it off
    where it ends; sums over the ranks then give the totals of every order. The
    work depends on the number of parts and masks, not on that of documents.
    """
    spark, size = counts.sparkSession, len(names)
    orders = [("".join(names[i] for i in order), rank) for rank, order in enumerate(permutations(range(size)))]
    places = [(order, rank, step + 1, names.index(name)) for order, rank in orders for step, name in enumerate(order)]
    places = spark.createDataFrame(places, "filter_order string, rank int, step int, filter int")
    intervals = spark.createDataFrame(list(removal_intervals(size)), "mask int, step int, first int, end int")
    measures = ["documents", "good", "toxic"]

    fails = lambda i: F.col("mask").bitwiseAND(1 << i) != 0
    parts = counts.groupBy("part").agg(
        F.sum("documents").alias("total"),
        F.array(*(_sum_if(fails(i), "documents") for i in range(size))).alias("failing"),
        F.array(*(_sum_if(F.col("mask") == 1 << i, "documents") for i in range(size))).alias("alone"),
    )
    edges = F.explode(F.array(*(F.struct(F.col(at).alias("rank"), F.lit(sign).alias("sign")) for at, sign in (("first", 1), ("end", -1)))))
    changes = counts.join(F.broadcast(intervals), "mask").select("part", "step", *measures, edges.alias("edge"))
    changes = changes.groupBy("part", "step", F.col("edge.rank").alias("rank")).agg(
        *(F.sum(F.col(m) * F.col("edge.sign")).alias(m) for m in measures)
    )
    # Every part meets the same few places, so this is no join of data with data.
    grid = parts.crossJoin(F.broadcast(places)).join(changes, ["part", "step", "rank"], "left")
    by_rank = Window.partitionBy("part", "step").orderBy("rank").rowsBetween(Window.unboundedPreceding, 0)
    by_step = Window.partitionBy("part", "rank").orderBy("step").rowsBetween(Window.unboundedPreceding, 0)
    removed = grid.select(
        "part", "filter_order", "rank", "step", "filter", "total",
        F.get("failing", F.col("filter")).alias("failing"),
        F.get("alone", F.col("filter")).alias("unique_fails"),
        *(F.coalesce(F.sum(m).over(by_rank), F.lit(0)).alias(m) for m in measures),
    )
    return removed.select(
        "part",
        "filter_order",
        "step",
        (F.col("total") - F.sum("documents").over(by_step)).alias("kept"),
        F.col("documents").alias("removed"),
        (F.col("failing") - F.col("documents")).alias("redundant"),
        "unique_fails",
        F.col("good").alias("good_lost"),
        F.col("toxic").alias("toxic_lost"),
        F.sum("documents").over(Window.partitionBy("part", "filter")).alias("shapley"),
    )


def text_failures(text: Column, words: Column) -> Column:
    """Bits of the filters that a text fails by itself: short, monotonous, shouting, full of symbols."""
    capitals = F.length(text) - F.length(F.translate(text, CAPITALS, ""))
    failures = (
        F.size(words) < MIN_WORDS,
        100 * F.size(F.array_distinct(words)) < MIN_DISTINCT_PERCENT * F.size(words),
        100 * capitals > MAX_CAPITAL_PERCENT * F.length(text),
        text.rlike("[#$%&*|]"),
    )
    mask = F.lit(0)
    for i, failure in enumerate(failures):
        mask = mask + F.when(failure, 1 << i).otherwise(0)
    return mask


def count_failures(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``part, mask, documents, good, toxic``: documents by language and by the filters they fail.

    A copy is a text that also stands under a smaller id. Copies are counted by
    digest before they are brought together, so a text that a third of all
    documents share is a few rows by then. Rows with one id aren't copies of each
    other; those without an id come after all others. A NULL text is an empty
    one, a NULL language an empty name. Of a repeated label the highest counts.
    """
    text = F.coalesce("text", F.lit(""))
    inner = F.btrim(text, F.lit(" \t\n\x0b\f\r"))
    words = F.when(inner == "", F.array().cast("array<string>")).otherwise(F.split(inner, WORD_GAP))
    read = docs.select("doc_id", F.coalesce("lang", F.lit("")).alias("part"), text.alias("text"), words.alias("words"))
    judged = read.select(
        "doc_id", "part", F.unhex(F.sha2("text", 256)).alias("digest"), text_failures(F.col("text"), F.col("words")).alias("mask")
    )
    marks = labels.where("doc_id IS NOT NULL").groupBy("doc_id")
    marks = marks.agg(*((F.max(F.col(c) == 1)).cast("int").alias(m) for c, m in (("quality", "good"), ("toxic", "toxic"))))
    judged = judged.join(marks, "doc_id", "left").fillna(0, ["good", "toxic"])

    kind = ["digest", "part", "mask", "good", "toxic"]
    rows = judged.groupBy(F.coalesce("doc_id", F.lit(LAST_ID)).alias("id"), *kind).agg(F.count("*").alias("n"))
    groups = rows.groupBy(*kind).agg(F.sum("n").alias("n"), F.min(F.struct("id", "n")).alias("first"))
    original = F.col("first.id") == F.min("first.id").over(Window.partitionBy("digest"))
    groups = groups.withColumn("originals", F.when(original, F.col("first.n")).otherwise(0))
    split = F.explode(
        F.array(
            F.struct(F.col("mask").alias("mask"), F.col("originals").alias("n")),
            F.struct((F.col("mask") + COPIED).alias("mask"), (F.col("n") - F.col("originals")).alias("n")),
        )
    )
    split = groups.select("part", "good", "toxic", split.alias("s"))
    return split.groupBy("part", "s.mask").agg(
        F.sum("s.n").alias("documents"),
        F.sum(F.col("s.n") * F.col("good")).alias("good"),
        F.sum(F.col("s.n") * F.col("toxic")).alias("toxic"),
    )


def audited_filters(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five filters over all documents of the folder, in each of their 120 orders."""
    docs, labels = (spark.read.parquet(f"{data_dir}/{name}.parquet") for name in ("documents", "labels"))
    return audit_orders(written(count_failures(docs, labels), "filter-failures"))
