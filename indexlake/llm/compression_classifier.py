"""Text quality from how well dictionaries of good and of bad text compress it."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from indexlake.llm.calibration import Calibration, fit_calibration
from indexlake.llm.tables import hash_bucket, labelled_texts

# Labelled documents of each class that the classifier is fitted on, at most.
FIT_ROWS = 3_000
# Texts are compressed in pieces of this many bytes, each starting from the dictionary alone.
PIECE_BYTES = 1_024
# Pieces of each class that a dictionary is made from, at most, and of one document.
DICTIONARY_PIECES = 4_000
PIECES_PER_DOCUMENT = 32
DICTIONARY_BYTES = 32_768
LEVEL = 3


def pieces(text: str | None, size: int = PIECE_BYTES) -> list[bytes]:
    data = (text or "").encode("utf-8", "replace")
    return [data[at : at + size] for at in range(0, len(data), size)]


@dataclass(frozen=True)
class CompressionModel:
    """Dictionaries (good, bad) and the calibration of the size difference."""

    good: bytes
    bad: bytes
    calibration: Calibration | None = None

    def differences(self, texts: list[str | None]) -> np.ndarray:
        """(size with the bad dictionary - size with the good one) per byte of the whole text; 0 if empty."""
        good, bad = (
            zstandard.ZstdCompressor(
                level=LEVEL,
                dict_data=zstandard.ZstdCompressionDict(data),
                write_content_size=False,
                write_dict_id=False,
            ).compress
            for data in (self.good, self.bad)
        )
        found = np.zeros(len(texts))
        for row, text in enumerate(texts):
            parts = pieces(text)
            if parts:
                saved = sum(len(bad(part)) - len(good(part)) for part in parts)
                found[row] = saved / sum(map(len, parts))
        return found


def _dictionary(samples: list[bytes]) -> bytes:
    return zstandard.train_dictionary(DICTIONARY_BYTES, samples, level=LEVEL).as_bytes()


def fit_classifier(docs: DataFrame, labels: DataFrame, label: str = "quality") -> CompressionModel | None:
    """Fit on at most ``FIT_ROWS`` labelled documents of each class.

    Two thirds of them make the dictionaries and the rest calibrates the
    score at the classes' own rates in ``labels``. Without enough text of both
    classes for a dictionary there is no model (None).
    """
    rates = labels.groupBy(F.col(label).alias("label")).count().where("label IN (0, 1)").collect()
    chosen = labelled_texts(docs, labels, label, FIT_ROWS)

    # Long documents send some of their pieces for the dictionary, spread over the text.
    def extract(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            parts = [pieces(text) for text in batch["text"]]
            spread = [p[:: -(-len(p) // PIECES_PER_DOCUMENT) or 1] for p in parts]
            yield pd.DataFrame({"key": batch["key"], "label": batch["label"], "pieces": spread})

    fitting = chosen.where(hash_bucket(F.col("key"), 3) != 0).mapInPandas(
        extract, "key long, label int, pieces array<binary>"
    )
    samples: dict[int, list[bytes]] = {0: [], 1: []}
    for row in sorted(fitting.collect()):
        samples[row["label"]] += map(bytes, row["pieces"])
    for value, found in samples.items():
        samples[value] = found[:: -(-len(found) // DICTIONARY_PIECES) or 1]
    try:
        model = CompressionModel(_dictionary(samples[1]), _dictionary(samples[0]))
    except (zstandard.ZstdError, ValueError):
        return None
    scored = _differences(chosen.where(hash_bucket(F.col("key"), 3) == 0), model).toPandas().sort_values("key")
    counts = scored["label"].value_counts()
    weight = scored["label"].map({r["label"]: r["count"] / counts.get(r["label"], 1) for r in rates})
    calibration = fit_calibration(scored["score"], scored["label"], weight / weight.mean() if len(weight) else None)
    return CompressionModel(model.good, model.bad, calibration)


def _differences(rows: DataFrame, model: CompressionModel) -> DataFrame:
    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = [t if isinstance(t, str) else None for t in batch.pop("text")]
            yield batch.assign(score=model.differences(texts))

    return rows.select("key", "label", "text").mapInPandas(score, "key long, label int, score double")


def score_quality(docs: DataFrame, model: CompressionModel | None, threshold: float = 0.3) -> DataFrame:
    """``doc_id, score, predicted`` for every row of ``docs``, from its whole text alone.

    Empty and NULL texts get the score of a zero difference, and without a model
    every text gets 0.5. Repeated rows are scored alike; an empty table gives no rows.
    """

    @F.pandas_udf("double")
    def chance(text: pd.Series) -> pd.Series:
        if model is None:
            return pd.Series(np.full(len(text), 0.5))
        return pd.Series(model.calibration(model.differences([t if isinstance(t, str) else None for t in text])))

    scored = docs.select("doc_id", chance("text").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def scored_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of all documents of the folder; a fifth of the labels is held out."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    model = fit_classifier(docs, labels.where(hash_bucket(F.col("doc_id"), 5) != 0))
    held_out = (hash_bucket(F.col("doc_id"), 5) == 0).alias("held_out")
    return score_quality(docs, model).select("doc_id", held_out, "score", "predicted")
