"""Token alignment against whole texts compared byte by byte."""

from __future__ import annotations

import hashlib
from collections import Counter

import pytest
from sentencepiece import SentencePieceProcessor
from tests.llm.conftest import DOCS_SCHEMA, doc_row, sentence
from tokenizers import Tokenizer

from indexlake.llm import token_alignment
from indexlake.llm.tokens import tokenizer_path

PATHS = tokenizer_path("byte_bpe_50k.json"), tokenizer_path("piece_bpe_32k.model")


def _links(text: str | None, a: Tokenizer, b: SentencePieceProcessor) -> tuple[list, list, list, list]:
    """Ids of both sides, groups and linked pairs, from the byte spans of all tokens."""
    if not text:
        return [], [], [], []
    decode = token_alignment.byte_level_alphabet()
    ids_a, ids_b = a.encode(f" {text}", add_special_tokens=False).ids, b.encode(text)
    raw_a = [bytes(decode[c] for c in a.id_to_token(i)) for i in ids_a]
    raw_b = [bytes([int(p[3:5], 16)]) if b.is_byte(i) else p.replace("▁", " ").encode() for i in ids_b for p in [b.id_to_piece(i)]]
    if not b"".join(raw_a) == b"".join(raw_b) == f" {text}".encode():
        return [], [], [], []

    def spans(parts):
        at, found = 0, []
        for part in parts:
            found.append((at, at + len(part)))
            at += len(part)
        return found

    spans_a, spans_b = spans(raw_a), spans(raw_b)
    pairs = [(ids_b[j], ids_a[i]) for i, (s, e) in enumerate(spans_a) for j, (s2, e2) in enumerate(spans_b) if s < e2 and s2 < e]
    groups, i, j = [], 0, 0
    for end in sorted({e for _, e in spans_a} & {e for _, e in spans_b}):
        own_a = [n for n, (_, e) in zip(ids_a[i:], spans_a[i:]) if e <= end]
        own_b = [n for n, (_, e) in zip(ids_b[j:], spans_b[j:]) if e <= end]
        groups.append(f"{','.join(map(str, own_a))}|{','.join(map(str, own_b))}")
        i, j = i + len(own_a), j + len(own_b)
    return ids_a, ids_b, groups, pairs


@pytest.mark.parametrize("run_links", [token_alignment.RUN_LINKS, 60])
def test_alignment_equals_comparing_all_tokens(spark, odd_docs, monkeypatch, run_links):
    monkeypatch.setattr(token_alignment, "RUN_LINKS", run_links)
    monkeypatch.setattr(token_alignment, "FAN_IN", 3)
    # Made up for the test: white space, special tokens' names, bytes without a piece, and the mark for a space.
    texts = ["a  b", " a b ", "x\n \ny", "One.\nTwo 'ré\n's\tfour\r\nfive", "\na b\n", "\n", " \nc", "a\n\nb c", "the   end ", "\t", "<|endoftext|> <s></s>", "It's 𝒳 ½ ﬁ\x00z", "a▁b c", "  x  ", "<0x0A>", "naïve café"]
    docs = odd_docs.where("doc_id IS NULL OR doc_id != 25").unionByName(
        spark.createDataFrame([doc_row(100 + i, t) for i, t in enumerate(texts + [sentence(i % 5, 30) for i in range(30)])], DOCS_SCHEMA)
    )
    a, b = Tokenizer.from_file(PATHS[0]), SentencePieceProcessor(model_file=PATHS[1])
    a.encode_special_tokens = True
    rows = [(row["doc_id"], *_links(row["text"], a, b)) for row in docs.repartition(3).collect()]
    counts = Counter(pair for row in rows for pair in row[4])
    highest: dict = {}
    for (side, _), n in counts.items():
        highest[side] = max(n, highest.get(side, 0))
    expected = []
    for doc_id, ids_a, ids_b, groups, pairs in rows:
        best = sum(counts[p] == highest[p[0]] for p in pairs)
        digest = hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else ""
        expected.append((doc_id, len(ids_a), len(ids_b), len(groups), len(pairs), best, sum(counts[p] for p in pairs), digest))
    found = [tuple(row) for row in token_alignment.align_documents(docs.repartition(3), *PATHS).collect()]
    assert sorted(found, key=str) == sorted(expected, key=str)


def test_alignment_takes_long_texts_and_no_rows(odd_docs, no_docs):
    assert token_alignment.align_documents(odd_docs, *PATHS).count() == odd_docs.count()
    assert token_alignment.align_documents(no_docs, *PATHS).count() == 0
