"""Token totals of a corpus, maintained from signed changes."""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator
from urllib.parse import quote

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from indexlake.llm.tables import scratch_folder, written
from indexlake.llm.tokens import encoder, tokenizer_path

COUNTS_SCHEMA = "doc_id long, source string, lang string, tokenizer string, tokens long"
DELTAS_SCHEMA = "source string, lang string, tokenizer string, documents long, tokens long"
GROUP = ["source", "lang", "tokenizer"]


def count_tokens(docs: DataFrame, tokenizer: str) -> DataFrame:
    """Tokens of every text, with the tokenizer file's name as its version.

    Returns ``doc_id, source, lang, tokenizer, tokens``, one row per input row.
    NULL and empty texts have 0 tokens; other columns are ignored.
    """
    version = os.path.splitext(os.path.basename(tokenizer))[0]

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode = encoder(tokenizer).encode
        for batch in batches:
            texts = [t if isinstance(t, str) else None for t in batch.pop("text")]
            tokens = [len(ids) // 4 for at in range(0, len(texts), 256) for ids in encode(texts[at : at + 256])]
            yield batch.assign(tokenizer=version, tokens=tokens)

    return docs.select("doc_id", "source", "lang", "text").mapInPandas(count, COUNTS_SCHEMA)


def signed_changes(removed: DataFrame | None = None, added: DataFrame | None = None) -> DataFrame:
    """Deltas of a change: counted rows that leave the corpus and those that enter it.

    An insert has only ``added`` rows and a delete only ``removed`` ones. A
    revised count has both: the row as it was counted before and as it is now.
    Rows are summed per source, language and tokenizer before they are
    shuffled, so a source with most of the rows does no harm.
    """
    sides = [(removed, -1), (added, 1)]
    signed = [df.select(*GROUP, "tokens", F.lit(sign).alias("sign")) for df, sign in sides if df is not None]
    rows = signed[0] if len(signed) == 1 else signed[0].unionByName(signed[1])
    return rows.groupBy(*GROUP).agg(
        F.sum("sign").cast("long").alias("documents"), F.sum(F.col("sign") * F.col("tokens")).cast("long").alias("tokens")
    )


def committed_batches(spark: SparkSession, rollup: str) -> dict[str, str]:
    """Folder of each finished batch. Of several finished attempts the first by name counts."""
    pattern = spark._jvm.org.apache.hadoop.fs.Path(f"{rollup}/*/*/_SUCCESS")
    found = pattern.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(pattern) or []
    attempts = sorted((str(status.getPath().getParent().toString()) for status in found), reverse=True)
    return {path.rsplit("/", 2)[1]: path for path in attempts}


def commit_batch(deltas: DataFrame, rollup: str, batch_id: str) -> bool:
    """Add a batch of deltas to the rollup once; False if it was there already.

    Each attempt writes a folder of its own, which counts when Spark has marked
    it as finished. A batch may so be repeated after any failure, or run twice
    at once, and still counts once.
    """
    name = quote(batch_id, safe="")
    if name in committed_batches(deltas.sparkSession, rollup):
        return False
    deltas.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true").parquet(
        f"{rollup}/{name}/{uuid.uuid4().hex}"
    )
    return True


def token_totals(spark: SparkSession, rollup: str) -> DataFrame:
    """Documents and tokens per source, language and tokenizer over all finished batches.

    Groups whose documents have all gone are left out; NULL is a group of its own.
    """
    folders = list(committed_batches(spark, rollup).values())
    deltas = spark.read.schema(DELTAS_SCHEMA).parquet(*folders) if folders else spark.createDataFrame([], DELTAS_SCHEMA)
    totals = deltas.groupBy(*GROUP).agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens"))
    return totals.where("documents != 0 OR tokens != 0")


def corpus_token_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token totals over all documents of the folder.

    All documents arrive in one batch. Those labelled as low quality are
    withdrawn in a second one and restored in a third, by the counts they came
    with, so the totals cover them as well.
    """
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    counts = written(count_tokens(docs, tokenizer_path("word_bpe_49k.json")), "token-counts")
    rollup = scratch_folder(spark, "token-rollup")
    commit_batch(signed_changes(added=counts), rollup, "arrivals")
    poor = counts.join(labels.where("quality = 0").select("doc_id"), "doc_id", "left_semi")
    commit_batch(signed_changes(removed=poor), rollup, "withdrawals")
    commit_batch(signed_changes(added=poor), rollup, "restorals")
    return token_totals(spark, rollup)
