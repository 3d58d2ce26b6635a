"""Personal data against plain regular expressions, and terms that disclose it. All such data is made up."""

from __future__ import annotations

import hashlib
import re

from pyspark.sql import functions as F
from tests.llm.conftest import DOCS_SCHEMA, doc_row, sentence

from indexlake.llm import sanitising

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def _luhn(digits: str) -> bool:
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


def _spans(text: str | None) -> list[tuple]:
    valid = {
        "email": lambda v: True,
        "ip": lambda v: all(int(p) <= 255 for p in v.split(".")),
        "card": lambda v: 14 <= len(d := re.sub("[^0-9]", "", v)) <= 19 and _luhn(d),
        "phone": lambda v: 10 <= len(re.sub("[^0-9]", "", v)) <= 15,
    }
    found = [(m.start(), i, m.end()) for i, (k, p) in enumerate(PLAIN.items()) for m in re.finditer(p, text or "") if valid[k](m[0])]
    return sorted(found)


def test_personal_data_equals_plain_patterns(spark, odd_docs):
    texts = [
        "a@b.c_d@e.f a@b a@b. x.@y.z-@q.r.s. @a.b é𝒳 first.last+1@mail.example.com,b@c.d",
        "1.2.3.4.5.6.7.8 256.1.1.1 0001.2.3.0255 1.2.3 10.0.0.1. 999 192.168.000.1x",
        "4111 1111 1111 1111, 4111-1111-1111-1112 378282246310005 4111111111111111 2 0.0.0.0 12345678901234567890",
        "+49 (30) 123-456-78. +1 2 3 +441234567890+12345678901 + 1234567890 +1(((((((((( +1234567890123456",
        "@" + "a" * 50_000 + " " + "1" * 50_000 + "." * 9 + "+1" + " " * 5_000,
        " ".join(f"{i}@x.org 10.0.0.{i % 300}" for i in range(700)),
        "𝒳" * 3 + "a@b.cd",
    ]
    docs = odd_docs.unionByName(spark.createDataFrame([doc_row(100 + i, t) for i, t in enumerate(texts)], DOCS_SCHEMA))
    found = docs.select("text", sanitising.personal_data(F.coalesce("text", F.lit(""))).alias("base")).collect()
    for row in found:
        assert [(s["start"], s["kind"], s["end"]) for s in row["base"]] == _spans(row["text"])
        assert all(s["value"] == row["text"][s["start"] : s["end"]] for s in row["base"])


def test_terms_that_disclose_a_value_are_replaced(spark):
    rows = [doc_row(i, sentence(i, 40)) for i in range(400)]
    # Zorblatt stands beside one number only, with different words around; the other words are no clue.
    rows += [doc_row(500 + i, f"{sentence(i, 30)} Zorblatt, +49 30 1234567{8} {sentence(90 + i, 30)}") for i in range(4)]
    # Copies of one text prove nothing.
    rows += [doc_row(600 + i, "Quexley answers at q@example.org every day") for i in range(5)]
    docs = spark.createDataFrame(rows, DOCS_SCHEMA)
    clean = sanitising.sanitise_documents(docs)
    assert clean.columns == docs.columns
    texts = {row["doc_id"]: row["text"] for row in clean.collect()}
    for i in range(4):
        assert texts[500 + i] == f"{sentence(i, 30)} [...], [phone] {sentence(90 + i, 30)}"
        assert texts[600 + i] == "Quexley answers at [email] every day"
    assert all(texts[i] == sentence(i, 40) for i in range(400))


def test_terms_far_from_a_value_disclose_it_too(spark):
    # The number and the name are made up; there are some 400 characters between them.
    rows = [doc_row(i, sentence(i, 40)) for i in range(400)]
    rows += [doc_row(500 + i, f"Zorblatt {sentence(i, 60)} +49 30 12345678") for i in range(4)]
    clean = sanitising.sanitise_documents(spark.createDataFrame(rows, DOCS_SCHEMA))
    texts = {row["doc_id"]: row["text"] for row in clean.collect()}
    for i in range(4):
        assert texts[500 + i] == f"[...] {sentence(i, 60)} [phone]"


def test_sanitising_odd_rows(odd_docs, no_docs):
    clean = sanitising.sanitise_documents(odd_docs)
    assert sorted(map(str, clean.collect())) == sorted(map(str, odd_docs.collect()))
    assert sanitising.sanitise_documents(no_docs).count() == 0


def test_digests_of_a_folder(spark, tmp_path):
    docs = [(1, "mail a@b.cd or 10.1.1.1"), (2, None), (3, "")]
    spark.createDataFrame(docs, "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    found = {row["doc_id"]: row for row in sanitising.documents_with_spans(spark, str(tmp_path)).collect()}
    digest = lambda spans: hashlib.sha256(spans.encode()).hexdigest()
    assert tuple(found[1])[1:] == (1, 1, 0, 0, digest("email:5:11,ip:15:23"), "email:5:11,ip:15:23")
    assert tuple(found[2])[1:] == tuple(found[3])[1:] == (0, 0, 0, 0, digest(""), "")
