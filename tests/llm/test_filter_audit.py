"""Filters in every order, against applying them one after the other."""

from __future__ import annotations

import re
from itertools import permutations

from tests.llm.conftest import DOCS_SCHEMA, doc_row, sentence

from indexlake.llm import filter_audit

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def _failures(docs: list) -> list[set]:
    first: dict = {}
    key = lambda row: row["doc_id"] if row["doc_id"] is not None else float("inf")
    for row in docs:
        first[row["text"] or ""] = min(first.get(row["text"] or "", float("inf")), key(row))
    found = []
    for row in docs:
        text = row["text"] or ""
        words = WORD.findall(text)
        rules = {
            "A": len(words) < 200,
            "B": 100 * len(set(words)) < 50 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 3 * len(text),
            "D": bool(re.search("[#$%&*|]", text)),
            "E": first[text] < key(row),
        }
        found.append({name for name, fails in rules.items() if fails})
    return found


def _expected(docs: list, labels: dict) -> dict:
    fails = _failures(docs)
    rows = {}
    for part in {row["lang"] or "" for row in docs}:
        own = [i for i, row in enumerate(docs) if (row["lang"] or "") == part]
        for order in permutations("ABCDE"):
            left = own
            for step, name in enumerate(order, 1):
                gone = [i for i in left if name in fails[i]]
                left = [i for i in left if name not in fails[i]]
                good, toxic = (sum(labels.get(docs[i]["doc_id"], (0, 0))[k] for i in gone) for k in (0, 1))
                redundant = sum(name in fails[i] for i in own) - len(gone)
                alone = sum(fails[i] == {name} for i in own)
                rows[part, "".join(order), step] = [len(left), len(gone), redundant, alone, good, toxic]
        for name in "ABCDE":
            mine = [key for key in rows if key[0] == part and key[1][key[2] - 1] == name]
            total = sum(rows[key][1] for key in mine)
            for key in mine:
                rows[key].append(total)
    return rows


def test_audit_equals_filters_applied_in_turn(spark, odd_docs, odd_labels):
    extra = [doc_row(100 + i, ("Ab c# " if i % 3 else "x y ") * (40 * (i % 5)) + sentence(i % 6, 150), ["en", "de", None][i % 3]) for i in range(60)]
    docs = odd_docs.unionByName(spark.createDataFrame(extra, DOCS_SCHEMA))
    labels = {}
    for row in odd_labels.collect():
        old = labels.get(row["doc_id"], (0, 0))
        if row["doc_id"] is not None:
            labels[row["doc_id"]] = tuple(max(a, int(b == 1)) for a, b in zip(old, (row["quality"], row["toxic"])))
    audit = filter_audit.audit_orders(filter_audit.count_failures(docs, odd_labels)).collect()
    found = {tuple(row)[:3]: list(row)[3:] for row in audit}
    assert len(found) == len(audit)
    assert found == _expected(docs.collect(), labels)


def test_no_documents_give_no_rows(no_docs, odd_labels):
    assert filter_audit.audit_orders(filter_audit.count_failures(no_docs, odd_labels)).count() == 0


def test_intervals_cover_every_order_once():
    for mask in range(1, 32):
        covered = [rank for m, _, first, end in filter_audit.removal_intervals(5) if m == mask for rank in range(first, end)]
        assert sorted(covered) == list(range(120))
