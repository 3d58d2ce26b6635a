"""Similarity join, source mixing, top-k search, URL filter and archives."""

from __future__ import annotations

import base64
import gzip
import hashlib
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tests.llm.conftest import DOCS_SCHEMA, doc_row, sentence

from indexlake.llm import metric_tree, shingle_join, source_mix, url_filter, warc
from indexlake.llm.components import connected_components
from indexlake.llm.tables import scratch_folder


def _shingles(text: str | None, size: int) -> set:
    words = (text or "").encode().lower().split()
    return {tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()


def _components(texts: dict, size: int, percent: int) -> dict:
    sets = {i: _shingles(t, size) for i, t in texts.items()}
    root = {i: i for i in texts}
    for a in sorted(texts):
        for b in sorted(texts):
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                low, high = sorted((root[a], root[b]))
                root = {i: low if r == high else r for i, r in root.items()}
    return root


def _edited(text: str, share: float, seed: int) -> str:
    rng = random.Random(seed)
    return " ".join("edit" + str(seed) if rng.random() < share else w for w in text.split())


def test_linked_documents_match_all_pairs(spark, monkeypatch):
    texts = {i: sentence(i % 7, 40 + 30 * (i % 7)) for i in range(7)}
    for i in range(7, 150):
        texts[i] = _edited(texts[i % 7], random.Random(i).choice([0, 0.01, 0.02, 0.04, 0.08]), i)
    texts |= {200: "a b c", 201: "A  b\nc", 202: "a b", 203: "", 204: None}
    docs = spark.createDataFrame([doc_row(i, t) for i, t in texts.items()], DOCS_SCHEMA)
    for block in (shingle_join.BLOCK_SHINGLES, 4_000):
        monkeypatch.setattr(shingle_join, "BLOCK_SHINGLES", block)
        found = shingle_join.link_documents(docs, 4, 85).collect()
        assert {r["doc_id"]: r["component_id"] for r in found} == _components(texts, 4, 85)
        assert all(r["n_shingles"] == len(_shingles(texts[r["doc_id"]], 4)) for r in found)


def test_similarity_join_takes_odd_rows(odd_docs, no_docs):
    found = shingle_join.link_documents(odd_docs).collect()
    assert len(found) == odd_docs.count()
    assert {r["doc_id"]: r["component_id"] for r in found} == {i: 23 if i == 24 else i for i in [None, *range(1, 27)]}
    kept = shingle_join.keep_one_of_each(odd_docs)
    assert kept.columns == odd_docs.columns and kept.count() == odd_docs.count() - 1
    assert shingle_join.link_documents(no_docs).count() == 0 == shingle_join.keep_one_of_each(no_docs).count()


def test_components_of_long_chains(spark):
    edges = [(i, i + 1) for i in range(0, 60)] + [(100, 100), (105, 101), (101, 103), (103, 105)]
    found = {r["node"]: r["root"] for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {i: 0 for i in range(1, 61)} | {103: 101, 105: 101}


def test_targets_stop_at_three_times_a_source():
    assert source_mix.source_targets({"a": 100, "b": 100, "c": 100}) == {"a": 50, "b": 100, "c": 150}
    targets = source_mix.source_targets({"a": 1000, "b": 10, None: 90, "c": 0})
    assert targets == {"c": 0, "b": 30, "a": 800, None: 270}


def test_shuffled_index_is_a_permutation():
    for size in (1, 2, 3, 17, 1000):
        for seed in (0, 5):
            found = source_mix.shuffled_index(np.arange(size), np.full(size, size), np.full(size, seed))
            assert sorted(found) == list(range(size))


def test_mix_comes_near_its_targets_and_cuts_texts(spark):
    docs = spark.createDataFrame(
        [doc_row(i, sentence(i, 50 + 7 * i % 400), source="abc"[i % 3] if i % 11 else None) for i in range(400)], DOCS_SCHEMA
    )
    drawn = source_mix.draw_mix(docs).toPandas()
    per_source = drawn.groupby("source", dropna=False).agg(taken=("taken", "sum"), target=("target", "first"))
    assert (abs(per_source["taken"] - per_source["target"]) < 0.05 * per_source["target"] + 200).all()
    assert (drawn["taken"] <= 3 * drawn["size"]).all()
    mixed = source_mix.mix_documents(docs)
    again = source_mix.mix_documents(docs.repartition(7))
    assert mixed.columns == docs.columns
    assert sorted(mixed.collect()) == sorted(again.collect())
    words = mixed.toPandas().assign(n=lambda d: d["text"].str.split().str.len()).groupby("doc_id")["n"].sum()
    assert words.to_dict() == {r.doc_id: r.taken for r in drawn.itertuples() if r.taken}


def test_small_sources_meet_their_targets(spark):
    rows = [doc_row(i, sentence(i, 50), source=f"s{i}") for i in range(6)] + [doc_row(9, sentence(9, 200), source="t")]
    rows += [doc_row(100 + i, sentence(i, 9_000), source="z") for i in range(20)]
    drawn = source_mix.draw_mix(spark.createDataFrame(rows, DOCS_SCHEMA)).collect()
    small = {row["source"]: (row["taken"], row["target"]) for row in drawn if row["source"] != "z"}
    assert small == {f"s{i}": (150, 150.0) for i in range(6)} | {"t": (600, 600.0)}


def test_texts_without_an_id_of_their_own_are_mixed(spark):
    rows = [doc_row(None, "a b c"), doc_row(7, "d e f g h"), doc_row(7, "i"), doc_row(None, None)]
    mixed = source_mix.mix_documents(spark.createDataFrame(rows, DOCS_SCHEMA))
    assert {(row["doc_id"], row["text"].strip()) for row in mixed.collect()} == {(None, "a b c"), (7, "d e f g h"), (7, "i")}


def test_mix_takes_odd_rows(odd_docs, no_docs):
    drawn = source_mix.draw_mix(odd_docs).collect()
    assert len(drawn) == odd_docs.count()
    assert all(r["taken"] == 0 for r in drawn if r["doc_id"] in (None, 20, 21, 22))
    assert source_mix.mix_documents(odd_docs).columns == odd_docs.columns
    assert source_mix.mix_documents(odd_docs).count() > 0
    assert source_mix.draw_mix(no_docs).count() == 0 == source_mix.mix_documents(no_docs).count()


def test_top_products_match_all_products(spark, monkeypatch):
    monkeypatch.setattr(metric_tree, "TREE_VECTORS", 60)
    monkeypatch.setattr(metric_tree, "QUERY_BLOCK", 11)
    monkeypatch.setattr(metric_tree, "WAVE_GROWTH", 3)
    monkeypatch.setattr(metric_tree, "PAGE_VECTORS", 16)
    rng = np.random.default_rng(3)
    vectors = np.concatenate([rng.normal(0, 1, (500, 8)), np.tile(rng.normal(0, 1, 8), (300, 1)), np.zeros((20, 8))])
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(None, [1.0] * 8), (901, None), (902, [1.0] * 7 + [None]), (903, [float("nan")] * 8), (904, [float("inf")] * 8), (905, [1.0]), (906, [])]
    table = spark.createDataFrame(rows + odd, "key long, v array<float>")
    table = table.select("key", metric_tree.scaled_vector(F.col("v")).alias("vector"))
    found = metric_tree.top_inner_products(table, table.where("key % 20 = 0"), 7).toPandas()
    whole = np.floor(64 * vectors.astype(np.float32).astype(float)).astype(int)
    for key in range(0, len(vectors), 20):
        scores = whole @ whole[key]
        best = [i for i in np.lexsort((np.arange(len(scores)), -scores)) if i != key][:7]
        own = found[found["query_id"] == key].sort_values("rank")
        assert own["vec_id"].tolist() == best and own["score"].tolist() == scores[best].tolist()
    # Vectors of another length, here the only two, are compared among themselves.
    mixed = table.unionByName(spark.createDataFrame([(2000, [3, 4]), (2001, [1, 1])], "key long, vector array<long>"))
    found = metric_tree.top_inner_products(mixed, mixed.where("key = 2000"), 7)
    assert [tuple(row) for row in found.collect()] == [(2000, 1, 2001, 7)]
    assert metric_tree.top_inner_products(table.limit(0), table.limit(0)).count() == 0


def test_url_rules_and_parts(spark):
    urls = {
        "http://WWW.Example.NET/en/1?x=/de/": ("www.example.net", "/en/1", "example.net/en/", "allow"),
        "https://example.net/fr/": ("example.net", "/fr/", "net/", "block"),
        "ftp://a.notexample.com/de/#/": ("a.notexample.com", "/de/", None, None),
        "http://example.net": ("example.net", "", None, None),
        "http://a.org/fr/\nb": ("a.org", "/fr/\nb", "org/fr/", "allow"),
        "no url": ("", "", None, None),
        "": ("", "", None, None),
        None: ("", "", None, None),
    }
    pages = spark.createDataFrame([(i, u, 1) for i, u in enumerate(urls)], "page_id long, url string, host int")
    found = {r["page_id"]: r for r in url_filter.judge_urls(pages, url_filter.SITE_RULES).collect()}
    for i, (host, path, rule, verdict) in enumerate(urls.values()):
        assert (found[i]["host"], found[i]["path"], found[i]["rule"]) == (host, path, rule)
        assert found[i]["verdict"] == (verdict or found[i]["verdict"])
    assert found[6]["verdict"] == found[7]["verdict"] == "allow"
    assert url_filter.judge_urls(pages.limit(0), url_filter.SITE_RULES).count() == 0


def test_url_models_learn_from_the_rules(spark):
    rng = random.Random(4)
    rows = []
    for i in range(3000):
        word = "".join(rng.choices("aeiotnr", k=6)) if i % 2 else "".join(rng.choices("xqzw0189", k=6))
        site = ("good" if i % 2 else "bad") if i % 3 else "other"
        rows.append((i, f"http://{site}.org/{word}/{word[::-1]}"))
    judged = url_filter.judge_urls(spark.createDataFrame(rows, "page_id long, url string"), {"good.org/": "allow", "bad.org/": "block"})
    right = [(r["verdict"] == "allow") == bool(r["page_id"] % 2) for r in judged.where("rule IS NULL").collect()]
    assert len(right) == 1000 and np.mean(right) > 0.95


def test_url_scores_equal_plain_counts(spark):
    rng = random.Random(9)
    urls = ["".join(rng.choices("ab/?é", k=rng.randint(0, 30))) for _ in range(400)] + ["https://a", "https://a"]
    rows = [(i, u, (True, False, None)[i % 3]) for i, u in enumerate(urls)]
    found = {r["id"]: r["score"] for r in url_filter.score_urls(spark.createDataFrame(rows, "id long, url string, accepted boolean")).collect()}

    start = b"\0" * url_filter.MAX_CONTEXT
    seen = {side: Counter() for side in (True, False)}
    for _, url, side in rows:
        text = start + url.encode()
        for at in range(len(start), len(text)) if side is not None else ():
            seen[side].update((text[at - k : at], text[at]) for k in range(len(start) + 1))
    followers = {side: defaultdict(dict) for side in seen}
    for side, counts in seen.items():
        for (context, byte), n in counts.items():
            followers[side][context][byte] = n

    def log_chance(side, text, at):
        chance = 1 / 256
        for k in range(len(start) + 1):
            if after := followers[side].get(text[at - k : at]):
                chance = (after.get(text[at], 0) + len(after) * chance) / (sum(after.values()) + len(after))
        return np.log(chance)

    assert set(found) == {i for i, url, _ in rows if url}
    for i, url, _ in rows:
        if url:
            text = start + url.encode()
            ratios = [log_chance(True, text, at) - log_chance(False, text, at) for at in range(len(start), len(text))]
            assert found[i] == pytest.approx(np.mean(ratios), abs=1e-9)


def test_archives_round_trip(spark):
    # The second payload is longer than 16 MiB, where a record's gzip member doesn't end in a zero byte.
    html = ["<p>é\r\n\r\n</p>", "x" * (17 << 20), "", "<p>é\r\n\r\n</p>", "same", "same", "<p>é\r\n\r\n</p>"]
    rows = [(i, f"http://a/{i}\r\nX: y", h) for i, h in enumerate(html)] + [(None, None, "same"), (5, "u", "same"), (8, "", "\x00\x1f")]
    pages = spark.createDataFrame(rows, "page_id long, url string, payload string")
    for minimum, revisits in ((0, {(0, 6), (3, 6), (4, 5), (None, 5)}), (10**9, set())):
        folder = scratch_folder(spark, "warc")
        warc.write_archives(warc.resolve_revisits(pages, minimum), folder)
        found = warc.read_archives(spark, folder).collect()
        digest = lambda h: base64.b32encode(hashlib.sha1(h.encode()).digest()).decode()
        key = lambda row: tuple(map(str, row))
        assert sorted([tuple(r)[:3] for r in found], key=key) == sorted([(i, len(h.encode()), digest(h)) for i, _, h in rows], key=key)
        assert {(r["page_id"], r["refers_to"]) for r in found if r["record_type"] == "revisit"} == revisits
    folder = scratch_folder(spark, "warc")
    warc.write_archives(warc.resolve_revisits(pages.limit(0)), folder)
    assert warc.read_archives(spark, folder).count() == 0


def test_archive_files_are_bounded_by_bytes(spark, monkeypatch):
    monkeypatch.setattr(warc, "FILE_BYTES", 4000)
    rng = random.Random(3)
    html = [rng.randbytes(rng.choice([10, 300, 900])).hex() for _ in range(60)] + [rng.randbytes(9000).hex()]
    pages = spark.createDataFrame([(i, "u", h) for i, h in enumerate(html)], "page_id long, url string, payload string")
    folder = scratch_folder(spark, "warc")
    warc.write_archives(warc.resolve_revisits(pages.coalesce(1)), folder)
    sizes = [r["length"] for r in spark.read.format("binaryFile").load(folder).select("length").collect()]
    assert len(sizes) > 10 and sorted(sizes)[-2] <= 4000 < max(sizes)
    assert sorted(r["page_id"] for r in warc.read_archives(spark, folder).collect()) == list(range(61))


def test_archive_records_are_gzip_members_of_their_own():
    record = warc.warc_record(7, None, "hi", "D", "revisit", 9, "2024-01-01T00:00:00Z")
    text = gzip.decompress(record)
    assert text.startswith(b"WARC/1.1\r\nWARC-Type: revisit\r\n") and text.endswith(b"\r\n\r\n\r\n\r\n")
    assert warc.parse_record(text)[:5] == (7, 2, "D", "revisit", 9)
