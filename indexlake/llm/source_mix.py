"""Mixing of text sources to target weights, in fixed-length blocks of words."""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from indexlake.llm.tables import free_name, written

WEIGHTS = (1, 2, 3)
# No source, and so no document, is taken more often than this.
MAX_REPEATS = 3
BLOCK_WORDS = 128
SHARD_BLOCKS = 1_024
# Documents whose places in their source are counted in one task, on average.
BUCKET_DOCS = 5_000
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def word_count(text: Column) -> Column:
    """Number of words in the whole text; 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: dict[str | None, int], weights: tuple[int, ...] = WEIGHTS) -> dict[str | None, float]:
    """Words to take from each source.

    The sources in order of their names, unnamed last, have the given weights in
    turn and share the total size by them. None gets more than ``MAX_REPEATS``
    times its own size; what it can't take is shared by the others.
    """
    names = sorted(sizes, key=lambda name: (name is None, name or ""))
    weight = {name: weights[i % len(weights)] for i, name in enumerate(names)}
    targets: dict[str | None, float] = {}
    while open_names := [name for name in names if name not in targets]:
        left = sum(sizes.values()) - sum(targets.values())
        share = left / sum(weight[name] for name in open_names)
        full = [name for name in open_names if share * weight[name] > MAX_REPEATS * sizes[name]]
        for name in full or open_names:
            targets[name] = float(MAX_REPEATS * sizes[name]) if full else share * weight[name]
    return targets


def shuffled_index(index: np.ndarray, size: np.ndarray, seed: np.ndarray) -> np.ndarray:
    """Pseudorandom permutation of 0..size-1 for each seed: a Feistel network, repeated until it lands inside."""
    half = np.array([max(1, (int(n - 1).bit_length() + 1) // 2) for n in np.unique(size)], np.uint64)
    half = half[np.searchsorted(np.unique(size), size)]
    mask = (np.uint64(1) << half) - np.uint64(1)
    value, seed = index.astype(np.uint64), seed.astype(np.uint64)
    todo = np.arange(len(value))
    while len(todo):
        high, low = value[todo] >> half[todo], value[todo] & mask[todo]
        for turn in range(4):
            key = (low + seed[todo] * np.uint64(1_000_003) + np.uint64(turn + 1)) * np.uint64(0x9E3779B97F4A7C15)
            high, low = low, high ^ ((key ^ (key >> np.uint64(29))) >> np.uint64(13) & mask[todo])
        value[todo] = high << half[todo] | low
        todo = todo[value[todo] >= size[todo]]
    return value.astype(np.int64)


def _placed(docs: DataFrame, group: DataFrame) -> DataFrame:
    """Add ``start``, the words of the source that stand before the document, in an order that reruns repeat."""
    buckets = max(1, -(-docs.count() // BUCKET_DOCS))
    docs = docs.withColumn("bucket", F.pmod(F.xxhash64("doc_id"), F.lit(buckets)))
    before = Window.partitionBy("number").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    within = Window.partitionBy("number", "bucket").orderBy("doc_id", "size", "digest").rowsBetween(Window.unboundedPreceding, -1)
    docs = docs.join(group, F.col("source").eqNullSafe(F.col("name"))).drop("name")
    totals = docs.groupBy("number", "bucket").agg(F.sum("size").alias("total"))
    totals = totals.select("number", "bucket", F.coalesce(F.sum("total").over(before), F.lit(0)).alias("first"))
    placed = docs.withColumn("inside", F.coalesce(F.sum("size").over(within), F.lit(0))).join(totals, ["number", "bucket"])
    return placed.withColumn("start", F.col("first") + F.col("inside")).drop("first", "inside", "bucket")


def drawn_blocks(spark: SparkSession, blocks: np.ndarray, wanted: np.ndarray, seed: int) -> DataFrame:
    """``number, block, shard``: the blocks of every source that fill the output shards.

    A shard gets the whole part of each source's share, and the blocks still
    missing are drawn from a multinomial distribution over the fractions. What
    chance gives a source beyond its ``wanted`` blocks is left out, and what it
    withholds comes in a last shard, so small sources meet their targets too. The
    n-th block that a source gives is looked up in a permutation of its blocks;
    when all are used, they come again in the same order.
    """
    limits = np.rint(wanted).astype(int)
    total = int(limits.sum())
    share = wanted / max(1e-9, wanted.sum())

    def draw(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for shard in batch["id"]:
                slots = min(SHARD_BLOCKS, total - int(shard) * SHARD_BLOCKS)
                counts = np.floor(slots * share)
                rest = slots * share - counts
                if missing := int(slots - counts.sum()):
                    counts += np.random.default_rng([seed, int(shard)]).multinomial(missing, rest / rest.sum())
                yield pd.DataFrame({"shard": shard, "number": np.arange(len(share)), "n": counts.astype(int)})

    shards = spark.range(-(-total // SHARD_BLOCKS)).mapInPandas(draw, "shard long, number int, n long").where("n > 0")
    limit = spark.createDataFrame(list(enumerate(limits.tolist())), "number int, wanted long")
    shards = written(shards, "shards")
    missing = limit.join(shards.groupBy("number").agg(F.sum("n").alias("drawn")), "number", "left")
    missing = missing.select(F.lit(-(-total // SHARD_BLOCKS)).cast("long").alias("shard"), "number", (F.col("wanted") - F.coalesce("drawn", F.lit(0))).alias("n"))
    shards = shards.unionByName(missing.where("n > 0"))
    before = Window.partitionBy("number").orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    shards = shards.withColumn("first", F.coalesce(F.sum("n").over(before), F.lit(0)))
    slots = shards.select("shard", "number", F.explode(F.expr("sequence(first, first + n - 1)")).alias("slot"))
    slots = slots.join(limit, "number").where("slot < wanted")

    @F.pandas_udf("long")
    def block(number: pd.Series, slot: pd.Series) -> pd.Series:
        size = np.maximum(1, blocks[number])
        found = shuffled_index(slot.to_numpy() % size, size, number.to_numpy() + seed)
        return pd.Series(np.where(slot < MAX_REPEATS * blocks[number], found, -1))

    return slots.select("number", "shard", block("number", "slot").alias("block")).where("block >= 0")


def draw_mix(docs: DataFrame, seed: int = 0) -> DataFrame:
    """How the mix takes the words of every document.

    Returns ``doc_id, source, size, digest, source_size, target, taken, parts``, one
    row per input row; ``digest`` tells the texts of one id apart. ``parts`` lists the stretches of words (``first``, ``last``,
    ``times``) that the mix takes, in document order. Texts without words, empty
    and NULL ones among them, give nothing. A NULL source is a source of its own.
    The driver holds one row per source.
    """
    spark = docs.sparkSession
    sized = written(docs.select("doc_id", "source", word_count(F.col("text")).alias("size"), F.xxhash64("text").alias("digest")), "sizes")
    sizes = {r["source"]: r["n"] for r in sized.groupBy("source").agg(F.sum("size").alias("n")).collect()}
    targets = source_targets(sizes)
    blocks = np.array([-(-sizes[name] // BLOCK_WORDS) for name in targets] or [0])
    # The last block of a source is shorter, in a small source by much.
    average = [sizes[name] / max(1, n) for name, n in zip(targets, blocks)]
    wanted = np.array([target / max(1, words) for target, words in zip(targets.values(), average)] or [0.0])
    group = spark.createDataFrame(
        [(name, i, sizes[name], target) for i, (name, target) in enumerate(targets.items())],
        "name string, number int, source_size long, target double",
    )
    placed = written(_placed(sized, group), "placed")
    drawn = drawn_blocks(spark, blocks, wanted, seed).groupBy("number", "block").agg(F.count("*").alias("times"))

    last = F.expr(f"(start + size - 1) div {BLOCK_WORDS}")
    spread = placed.where("size > 0").withColumn(
        "block", F.explode(F.sequence(F.expr(f"start div {BLOCK_WORDS}"), last))
    )
    first = F.greatest(F.col("block") * BLOCK_WORDS - F.col("start"), F.lit(0))
    end = F.least((F.col("block") + 1) * BLOCK_WORDS - F.col("start"), F.col("size"))
    part = F.struct(first.alias("first"), end.alias("last"), "times")
    used = spread.join(drawn, ["number", "block"]).groupBy("number", "start", "size")
    used = used.agg(F.sum((end - first) * F.col("times")).alias("taken"), F.sort_array(F.collect_list(part)).alias("parts"))
    # A document with words has a start of its own within its source.
    found = placed.join(used, ["number", "start", "size"], "left")
    return found.select(
        "doc_id", "source", "size", "digest", "source_size", "target", F.coalesce("taken", F.lit(0)).alias("taken"), "parts"
    )


def _cut(text: str, parts: list, times: int) -> str:
    """The stretches of the text that are taken ``times`` times or more, in one text."""
    starts = [m.start() for m in WORD.finditer(text)] + [len(text)]
    joined: list[list[int]] = []
    for part in parts:
        if part["times"] >= times:
            if joined and joined[-1][1] == part["first"]:
                joined[-1][1] = part["last"]
            else:
                joined.append([part["first"], part["last"]])
    return "".join(text[starts[a] if a else 0 : starts[b]] for a, b in joined)


def mix_documents(docs: DataFrame, seed: int = 0) -> DataFrame:
    """The mixed corpus, with the columns of ``docs``.

    A document appears once for every time that any of its words are taken, with
    the stretches taken that often; ``n_chars``, if there, is counted anew. Of
    rows with one id, or none, and one text the greatest ``parts`` hold for all.
    """
    name = free_name(docs, "parts")
    drawn = draw_mix(docs, seed).where("taken > 0").groupBy(F.col("doc_id").alias(f"{name}_id"), F.col("digest").alias(f"{name}_digest"))
    drawn = drawn.agg(F.max("parts").alias(name))

    @F.pandas_udf("array<string>")
    def cut(text: pd.Series, parts: pd.Series) -> pd.Series:
        most = [max(part["times"] for part in own) for own in parts]
        return pd.Series([[_cut(t, p, n) for n in range(1, m + 1)] for t, p, m in zip(text, parts, most)])

    same = docs["doc_id"].eqNullSafe(F.col(f"{name}_id")) & (F.xxhash64(docs["text"]) == F.col(f"{name}_digest"))
    mixed = docs.join(drawn, same).where("text IS NOT NULL")
    mixed = mixed.withColumn("text", F.explode(cut("text", name)))
    if "n_chars" in docs.columns:
        mixed = mixed.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return mixed.select(*(f"`{c}`" for c in docs.columns))


def mixed_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the mix takes from every document of the folder."""
    return draw_mix(spark.read.parquet(f"{data_dir}/documents.parquet")).drop("parts", "source", "digest")
