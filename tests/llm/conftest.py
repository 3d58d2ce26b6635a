"""Documents made up for the tests, odd ones among them."""

from __future__ import annotations

import random

import pytest

DOCS_SCHEMA = (
    "doc_id long, text string, lang string, source string, n_chars long, "
    "key string, label string, measures string, verdict string, toxicity string, parts string, size long"
)


def sentence(seed: int, words: int) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abdeiklmnorstu", k=rng.randint(2, 8))) for _ in range(words))


def doc_row(doc_id, text, lang="en", source="a"):
    return (doc_id, text, lang, source, len(text or ""), "k", "l", "m", "v", "t", "p", 7)


@pytest.fixture(scope="session")
def odd_docs(spark):
    """NULLs in every column, empty and very long texts, repeated rows, and columns with clashing names."""
    rows = [doc_row(i, sentence(i, 120), source="ab"[i % 2]) for i in range(1, 20)]
    rows += [
        doc_row(20, None),
        doc_row(21, ""),
        doc_row(22, " \n\t\x0b "),
        doc_row(23, "One"),
        doc_row(24, "one"),
        doc_row(25, sentence(25, 60_000), None, None),
        doc_row(26, "no break space É é ß \x00 \x1c end"),
        doc_row(1, sentence(1, 120), source="b"),
        doc_row(1, sentence(1, 120), source="b"),
        (None,) * 12,
    ]
    return spark.createDataFrame(rows, DOCS_SCHEMA)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], DOCS_SCHEMA)


@pytest.fixture(scope="session")
def odd_labels(spark):
    rows = [(i, i % 2, (i // 2) % 2) for i in range(1, 16)] + [(None, 1, 1), (3, None, None), (99, 1, 0), (4, 0, 0)]
    return spark.createDataFrame(rows, "doc_id long, quality int, toxic int")
