"""Similarity join on word shingles: documents whose shingle sets overlap enough are linked."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from indexlake.llm.components import connected_components
from indexlake.llm.tables import free_name, written

# A pair at 85 % agrees on one band of three with chance 0.85 ** 3, so all 24 bands miss it once in 8e9 times.
BANDS, ROWS = 24, 3
# A task compares documents with at most about this many shingles in all.
BLOCK_SHINGLES = 4_000_000
# Cells of the filter that keeps other documents' texts from being shuffled; it may be broadcast.
FILTER_CELLS = 1 << 20
# Long lists are merged rather than probed when more candidates than this are left.
PROBED_CANDIDATES = 32

SKETCH_SCHEMA = "doc_id long, n_shingles long, set_a long, set_b long, bands array<long>"
_random = np.random.default_rng(20240501)
_FACTORS = _random.integers(1, 2**63, BANDS * ROWS, np.uint64) * np.uint64(2) + np.uint64(1)
_SHIFTS = _random.integers(0, 2**63, BANDS * ROWS, np.uint64)
_STEP = np.uint64(0x9E3779B97F4A7C15)


def _mix(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def shingle_sets(texts: list[str | None], size: int) -> list[np.ndarray]:
    """Sorted 64-bit hashes of each text's distinct shingles of ``size`` words.

    A-Z is lower-cased and words end at ASCII white space. A shorter text is one
    shingle as a whole; one without words has none.
    """
    split = [text.encode("utf-8", "replace").lower().split() if isinstance(text, str) else [] for text in texts]
    hashes = pd.util.hash_array(np.array([w for words in split for w in words] or [b""], object), categorize=False)
    sets, start = [], 0
    for words in split:
        own = hashes[start : start + len(words)]
        start += len(words)
        width = min(size, len(own))
        count = len(own) - width + 1 if width else 0
        mixed = np.full(count, width, np.uint64)
        for k in range(width):
            mixed = _mix(mixed * _STEP + own[k : k + count])
        sets.append(np.unique(mixed))
    return sets


def bands(shingles: np.ndarray) -> np.ndarray:
    """Hashes of the least shingles under groups of ``ROWS`` random orders."""
    least = np.full(BANDS * ROWS, np.iinfo(np.uint64).max)
    for at in range(0, len(shingles), 4096):
        part = shingles[at : at + 4096, None] * _FACTORS + _SHIFTS
        least = np.minimum(least, part.min(0))
    key = np.arange(BANDS, dtype=np.uint64)
    for row in least.reshape(BANDS, ROWS).T:
        key = _mix(key * _STEP + row)
    return key.view(np.int64)


class OverlapSearch:
    """T-occurrence search among shingle sets, by the DivideSkip method.

    A set x can only be linked with a smaller one that lies in at least T of x's
    inverted lists. The longest lists are set aside; the short ones are merged,
    and only sets found in enough of them are looked up in the long ones.
    """

    def __init__(self, sets: list[np.ndarray], percent: int):
        self.order = sorted(range(len(sets)), key=lambda i: (len(sets[i]), i))
        self.sets = [sets[i] for i in self.order]
        self.sizes = np.array([len(s) for s in self.sets])
        self.percent = percent
        owner = np.repeat(np.arange(len(sets)), self.sizes)
        _, shingle, count = np.unique(np.concatenate(self.sets), return_inverse=True, return_counts=True)
        by_list = np.argsort(shingle, kind="stable")
        self.members = owner[by_list]
        place = np.empty(len(owner), np.int64)
        place[by_list] = np.arange(len(owner))
        # For each set in turn: where its shingles' lists begin, and where the set itself stands in them.
        self.begins = (np.cumsum(count) - count)[shingle]
        self.places = place
        self.ends = np.cumsum(self.sizes)
        self.parents = list(range(len(sets)))

    def _root(self, node: int) -> int:
        while self.parents[node] != node:
            self.parents[node] = node = self.parents[self.parents[node]]
        return node

    def _merge(self, begins: np.ndarray, lengths: np.ndarray, below: int) -> np.ndarray:
        at = np.repeat(begins - np.cumsum(lengths) + lengths, lengths) + np.arange(lengths.sum())
        return np.bincount(self.members[at], minlength=below)

    def _linked(self, x: int, y: int, overlap: int) -> bool:
        return 100 * overlap >= self.percent * (self.sizes[x] + self.sizes[y] - overlap)

    def links(self) -> Iterator[tuple[int, int]]:
        """Links that connect every group of linked sets; none within a group that others connect already."""
        for x in range(1, len(self.sets)):
            own = slice(self.ends[x] - self.sizes[x], self.ends[x])
            begins, lengths = self.begins[own], self.places[own] - self.begins[own]
            needed = -(-self.percent * int(self.sizes[x]) // 100)
            if np.count_nonzero(lengths) < needed:
                continue
            by_length = np.argsort(lengths, kind="stable")
            longest = int(lengths[by_length[-1]])
            aside = int(needed / (0.01 * np.log2(longest + 1) + 1))
            short, long = by_length[: len(by_length) - aside], by_length[len(by_length) - aside :]
            counts = self._merge(begins[short], lengths[short], x)
            found = np.flatnonzero(counts >= max(1, needed - aside))
            found = found[np.argsort(-counts[found], kind="stable")]
            probed = 0
            for y in found.tolist():
                if self._root(x) == self._root(y):
                    continue
                if probed == PROBED_CANDIDATES:
                    counts = counts + self._merge(begins[long], lengths[long], x)
                    yield from self._exact(x, found, counts)
                    break
                probed += 1
                wanted, there = self.sets[x][long], self.sets[y]
                at = np.minimum(np.searchsorted(there, wanted), len(there) - 1)
                if self._linked(x, y, int(counts[y]) + int(np.count_nonzero(there[at] == wanted))):
                    yield self._join(x, y)

    def _exact(self, x: int, found: np.ndarray, counts: np.ndarray) -> Iterator[tuple[int, int]]:
        for y in found.tolist():
            if self._linked(x, y, int(counts[y])) and self._root(x) != self._root(y):
                yield self._join(x, y)

    def _join(self, x: int, y: int) -> tuple[int, int]:
        self.parents[self._root(x)] = self._root(y)
        return self.order[x], self.order[y]


def _sketches(docs: DataFrame, size: int) -> DataFrame:
    def sketch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), 256):
                part = batch.iloc[at : at + 256]
                sets = shingle_sets(list(part["text"]), size)
                yield pd.DataFrame(
                    {
                        "doc_id": part["doc_id"].astype("Int64").to_numpy(object, na_value=None),
                        "n_shingles": [len(s) for s in sets],
                        "set_a": [int(s.sum(dtype=np.uint64).view(np.int64)) for s in sets],
                        "set_b": [int(_mix(s).sum(dtype=np.uint64).view(np.int64)) for s in sets],
                        "bands": [bands(s) if len(s) else None for s in sets],
                    }
                )

    return docs.select("doc_id", "text").mapInPandas(sketch, SKETCH_SCHEMA)


def _families(sketches: DataFrame) -> DataFrame:
    """``doc_id, family, n_shingles`` of documents that share a band with another one, directly or through others."""
    keys = sketches.select("doc_id", F.explode("bands").alias("band"))
    shared = keys.groupBy("band").agg(F.min("doc_id").alias("first"), F.count("*").alias("n")).where("n > 1")
    edges = keys.join(shared, "band").select(F.col("doc_id").alias("a"), F.col("first").alias("b"))
    trees = connected_components(edges)
    members = trees.select(F.col("node").alias("doc_id"), F.col("root").alias("family"))
    members = members.unionByName(trees.select(F.col("root").alias("doc_id"), F.col("root").alias("family")).distinct())
    return members.join(sketches.select("doc_id", "n_shingles"), "doc_id")


def _blocks(families: DataFrame) -> DataFrame:
    """Deal large families to blocks; every pair of blocks meets in one ``task``."""
    parts = families.groupBy("family").agg(F.ceil(F.sum("n_shingles") * 2 / BLOCK_SHINGLES).alias("parts"))
    parts = parts.withColumn("parts", F.when(F.col("parts") <= 2, 1).otherwise(F.col("parts")))
    dealt = families.join(parts, "family").withColumn("part", F.pmod(F.xxhash64("doc_id"), F.col("parts")))
    other = F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)).alias("other")
    # Blocks i and j meet in task (i, j); a block of a divided family meets itself in all of its tasks.
    meets = dealt.select("doc_id", "family", "parts", "part", other).where("parts = 1 OR part != other")
    task = F.xxhash64("family", F.least("part", "other"), F.greatest("part", "other"))
    return meets.select("doc_id", task.alias("task"))


def _links(docs: DataFrame, tasks: DataFrame, size: int, percent: int) -> DataFrame:
    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def linked(keys: list[int], sets: list[np.ndarray]) -> list[tuple[int, int]]:
            return [(keys[i], keys[j]) for i, j in OverlapSearch(sets, percent).links()] if len(keys) > 1 else []

        task, keys, sets = None, [], []
        for batch in batches:
            found = []
            for at in range(0, len(batch), 256):
                part = batch.iloc[at : at + 256]
                for own, key, shingles in zip(part["task"], part["doc_id"], shingle_sets(list(part["text"]), size)):
                    if own != task:
                        found += linked(keys, sets)
                        task, keys, sets = own, [], []
                    keys.append(key)
                    sets.append(shingles)
            yield pd.DataFrame(found, columns=["a", "b"])
        yield pd.DataFrame(linked(keys, sets), columns=["a", "b"])

    # Most documents are in no task. Their texts stay where they are, save those that share a cell with another one.
    cell = F.pmod(F.xxhash64("doc_id"), F.lit(FILTER_CELLS)).alias("cell")
    texts = docs.select("doc_id", "text", cell).join(F.broadcast(tasks.select(cell).distinct()), "cell", "left_semi")
    texts = texts.drop("cell").hint("merge").join(tasks, "doc_id")
    return texts.repartition("task").sortWithinPartitions("task").mapInPandas(search, "a long, b long")


def link_documents(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id, n_shingles, component_id``: the smallest id that links lead to, for every row of ``docs``.

    Two documents are linked if their sets of ``size``-word shingles have a
    Jaccard similarity of ``percent`` or more. Equal sets are joined first and
    one document stands for them. Documents that may be alike are brought
    together by min-hash bands into families, and within a family the inverted
    lists are searched exactly.

    Texts without words, empty and NULL ones among them, have no shingles and
    are linked with nothing. Rows with the same id count as one document, those
    without an id have no component, and an empty table gives no rows.
    """
    sketches = written(_sketches(docs, size), "sketches")
    full = sketches.where("n_shingles > 0 AND doc_id IS NOT NULL")
    same = ["n_shingles", "set_a", "set_b"]
    classes = written(full.groupBy(*same).agg(F.min("doc_id").alias("first")), "equal-sets")
    single = full.join(classes.select(F.col("first").alias("doc_id"), *same), ["doc_id", *same], "left_semi")
    families = _families(written(single.dropDuplicates(["doc_id"]), "distinct-sets"))
    links = connected_components(_links(docs, written(_blocks(families), "search-tasks"), size, percent))
    roots = classes.join(links.withColumnRenamed("node", "first"), "first", "left")
    roots = roots.select(*same, F.coalesce("root", "first").alias("root"))
    found = sketches.drop("bands").join(roots, same, "left")
    return found.select("doc_id", "n_shingles", F.coalesce("root", "doc_id").alias("component_id"))


def keep_one_of_each(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """The documents whose own id is their component's, with their own columns; rows without an id stay."""
    name = free_name(docs, "dropped")
    copies = link_documents(docs, size, percent).where("doc_id != component_id").select(F.col("doc_id").alias(name))
    return docs.hint("merge").join(copies.distinct(), docs["doc_id"] == F.col(name), "left_anti")


def linked_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near copies among all documents of the folder: four-word shingles, at least 85 % alike."""
    return link_documents(spark.read.parquet(f"{data_dir}/documents.parquet"), size=4, percent=85)
