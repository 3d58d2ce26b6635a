"""The whole pipeline over a small folder."""

from __future__ import annotations

import corpus_pipeline


def test_pipeline_packs_kept_documents_of_a_folder(spark, small_dir, odd_dir):
    for folder in (small_dir, odd_dir):
        pieces = corpus_pipeline.run(spark, folder).toPandas()
        ids = {row["doc_id"] for row in spark.read.parquet(f"{folder}/documents.parquet").select("doc_id").collect()}
        assert len(pieces) and set(pieces["doc_id"]) <= ids
        filled = pieces.groupby("sequence_id").agg(n=("length", "sum"), window=("window", "first"))
        assert (filled["n"] == filled["window"]).all()
