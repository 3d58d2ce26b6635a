"""Helpers shared by the corpus operators: column names, written intermediates, label samples."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from indexlake.session import checkpoint_root

# Words are runs of characters other than ASCII white space.
WORD_GAP = r"[\x20\x09-\x0D]+"


def free_name(df: DataFrame, wanted: str) -> str:
    """``wanted``, with underscores added until no column of ``df`` has that name."""
    taken = {c.lower() for c in df.columns}
    while wanted.lower() in taken:
        wanted += "_"
    return wanted


def scratch_folder(spark: SparkSession, name: str) -> str:
    """A new path in the shared checkpoint folder.

    Without a configured folder (a local session) a temporary one is set.
    """
    root = checkpoint_root(spark)
    if not root:
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="indexlake-"))
        root = checkpoint_root(spark)
    return f"{root.rstrip('/')}/{name}-{uuid.uuid4().hex}"


def written(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and read it back.

    Cuts the lineage so that later steps neither recompute ``df`` nor lose it
    with an executor. Spark also knows the size of the result, and by its own
    limit decides whether a join may broadcast it.
    """
    spark = df.sparkSession
    path = scratch_folder(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def hash_bucket(key: Column, buckets: int) -> Column:
    """CRC-32 of the key's text, modulo ``buckets``: a split that other tools can repeat."""
    return F.crc32(key.cast("string").cast("binary")) % buckets


def label_sample(labels: DataFrame, label: str, rows: int, key: str = "doc_id") -> DataFrame:
    """At most ``rows`` labelled keys of each class (0 and 1), picked by hash order.

    Rows without a key or with another label are ignored; of a repeated key the
    highest label counts. The result has columns ``key`` and ``label`` and at
    most ``2 * rows`` rows, so it may be broadcast.
    """
    known = labels.where(F.col(key).isNotNull() & F.col(label).isin(0, 1))
    known = known.groupBy(F.col(key).alias("key")).agg(F.max(label).cast("int").alias("label"))
    order = (F.xxhash64("key"), F.col("key"))
    picked = [known.where(F.col("label") == value).orderBy(*order).limit(rows) for value in (0, 1)]
    return picked[0].unionByName(picked[1])


def labelled_texts(docs: DataFrame, labels: DataFrame, label: str, rows: int) -> DataFrame:
    """``key, label, text`` of at most ``rows`` labelled documents of each class.

    Only the sampled documents leave the scan. Of a repeated ``doc_id`` the
    greatest text counts, and of equal texts with one label the smallest id.
    """
    sample = F.broadcast(label_sample(labels, label, rows))
    chosen = docs.select(F.col("doc_id").alias("key"), "text").join(sample, "key")
    chosen = chosen.groupBy("key", "label").agg(F.max("text").alias("text"))
    return chosen.groupBy("label", "text").agg(F.min("key").alias("key")).select("key", "label", "text")
