"""Token totals, packing, quality rules and the two classifiers."""

from __future__ import annotations

import re
import weakref
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tests.llm.conftest import DOCS_SCHEMA, doc_row, sentence

from indexlake.llm import compression_classifier, packing, quality_rules, token_counts, toxicity
from indexlake.llm.calibration import fit_calibration
from indexlake.llm.tables import scratch_folder
from indexlake.llm.tokens import TextEncoder, encoder, tokenizer_path

WORD = re.compile(r"[^\x20\x09-\x0D]+")


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_remembered_words_give_the_tokenizers_own_ids(name):
    own = encoder(tokenizer_path(name))
    texts = ["It's a\x1c\x1cb c", "a \x01 b", "<|endoftext|> x</w>", "É É ΣΑΣ Σ", "x\u0085w  z", "12ab %%$ don't", "", None]
    expected = [own.tokenizer.encode(t or "", add_special_tokens=False).ids for t in texts]
    assert [np.frombuffer(b, "<u4").tolist() for b in own.encode(texts)] == expected


def test_common_words_stay_remembered_while_rare_ones_make_room(monkeypatch):
    path = tokenizer_path("word_bpe_49k.json")
    small, learnt, learn = TextEncoder(path, max_words=100), Counter(), TextEncoder._learn
    monkeypatch.setattr(TextEncoder, "_learn", lambda self, words: (learnt.update(words), learn(self, words)))
    for i in range(40):
        text = f"common words {sentence(i, 20)}"
        assert small.encode([text]) == [small._plain(text)]
        assert len(small.words.keys() | small.older.keys()) <= 150
    assert learnt["common"] == learnt["words"] == 1


def test_token_rollup_counts_each_batch_once(spark):
    rollup = scratch_folder(spark, "rollup")
    counted = lambda rows: spark.createDataFrame(rows, token_counts.COUNTS_SCHEMA)
    first = counted([(1, "a", "en", "v1", 10), (2, "a", "en", "v1", 5), (3, None, None, "v1", 0), (4, "b", "de", "v1", 7)])
    assert token_counts.commit_batch(token_counts.signed_changes(added=first), rollup, "day/1")
    assert not token_counts.commit_batch(token_counts.signed_changes(added=first), rollup, "day/1")
    # An attempt that stopped half way has no success mark and doesn't count.
    token_counts.signed_changes(added=first).write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false"
    ).parquet(f"{rollup}/day2/broken")
    revised = token_counts.signed_changes(counted([(1, "a", "en", "v1", 10)]), counted([(1, "a", "en", "v1", 12)]))
    token_counts.commit_batch(revised, rollup, "day2")
    token_counts.commit_batch(token_counts.signed_changes(removed=first.where("doc_id = 4")), rollup, "day3")
    totals = {tuple(r) for r in token_counts.token_totals(spark, rollup).collect()}
    assert totals == {("a", "en", "v1", 2, 17), (None, None, "v1", 1, 0)}


def test_token_counts_of_odd_rows(spark, odd_docs, no_docs):
    path = tokenizer_path("word_bpe_49k.json")
    counts = token_counts.count_tokens(odd_docs, path).collect()
    assert len(counts) == odd_docs.count()
    assert all(r["tokens"] == 0 for r in counts if r["doc_id"] in (None, 20, 21, 22))
    assert token_counts.count_tokens(no_docs, path).count() == 0
    assert token_counts.token_totals(spark, scratch_folder(spark, "nothing")).count() == 0


def test_corpus_totals_cover_every_document(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    counts = token_counts.count_tokens(docs, tokenizer_path("word_bpe_49k.json"))
    expected = counts.groupBy(*token_counts.GROUP).agg(F.count("*"), F.sum("tokens"))
    assert sorted(token_counts.corpus_token_totals(spark, small_dir).collect(), key=str) == sorted(expected.collect(), key=str)


def test_packed_pieces_give_back_every_id(odd_docs, no_docs):
    path = tokenizer_path("word_bpe_49k.json")
    pieces = packing.pack_documents(odd_docs, path).toPandas()
    sequences = pieces.groupby("sequence_id").agg(n=("length", "sum"), window=("window", "first"))
    assert (sequences["n"] == sequences["window"]).all()
    assert all(n & (n - 1) == 0 and n <= 4096 for n in sequences["n"])
    for _, own in pieces.sort_values("offset").groupby("sequence_id"):
        assert own["offset"].tolist() == [0, *np.cumsum(own["length"])[:-1]]
    expected = Counter()
    for row in odd_docs.collect():
        expected[row["doc_id"]] += len(encoder(path).encode([row["text"]])[0]) // 4 + 1
    got = pieces.groupby("doc_id", dropna=False)["length"].sum()
    assert {None if key != key else int(key): n for key, n in got.items()} == expected
    assert packing.pack_documents(no_docs, path).count() == 0


def _measures(text: str | None) -> tuple:
    text = text or ""
    words, lines = WORD.findall(text), [line for line in text.split("\n") if WORD.search(line)]
    windows = defaultdict(list)
    for i in range(len(words) - 2):
        windows[tuple(words[i : i + 3])].append(i)
    repeated = {i + k for at in windows.values() if len(at) > 1 for i in at for k in range(3)}
    symbols = sum(c in "#*$%&|<>" for c in text)
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(repeated)


def test_text_measures_match_plain_counting(spark, odd_docs, no_docs):
    texts = ["a b c a b c", "a a a a", "a a a", "x\n\nx\n \nx y\r\nx y\r\n", "*a* |b| &<c>#$%", "É 𝒳𝒳 \x0b\x0c", "a b"]
    docs = odd_docs.unionByName(spark.createDataFrame([doc_row(100 + i, t) for i, t in enumerate(texts)], DOCS_SCHEMA))
    rows = docs.select("text", quality_rules.text_measures(F.col("text")).alias("m")).collect()
    for row in rows:
        assert tuple(row["m"])[:5] == _measures(row["text"])
    assert no_docs.select(quality_rules.text_measures(F.col("text"))).count() == 0


def test_binomial_tail_and_cutoffs(spark):
    from math import comb

    cases = [(0, 50, 0.03), (2, 300, 0.03), (7, 500, 0.05)]
    for k, n, p in cases:
        exact = sum(comb(n, i) * p**i * (1 - p) ** (n - i) for i in range(k + 1))
        tail = quality_rules.binomial_tail(F.lit(k).cast("long"), F.lit(n).cast("long"), p)
        assert spark.range(1).select(tail).first()[0] == pytest.approx(exact, rel=1e-9)
    # 1,000 good texts of "en": 5 above 400, 50 above 120. "xx" has too few for any proof.
    rows = [("en", 50)] * 945 + [("en", 150)] * 50 + [("en", 500)] * 5 + [("xx", 10)] * 20 + [(None, 10)] * 500
    cutoffs = quality_rules.choose_cutoffs(spark.createDataFrame(rows, "stratum string, severity int"))
    assert {(r["stratum"], r["cutoff"]) for r in cutoffs.collect()} == {("en", 150), (None, 100)}


def test_quality_filter_keeps_columns_and_rejects_short_texts(odd_docs, no_docs, odd_labels):
    kept = quality_rules.keep_good(odd_docs, odd_labels)
    assert kept.columns == odd_docs.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted([1, 1, *range(1, 20), 25])
    assert quality_rules.keep_good(no_docs, odd_labels).count() == 0


def test_rare_languages_get_the_cutoff_of_all(spark):
    rows = [(i, sentence(i, 60), "en" if i < 300 else "de") for i in range(320)]
    # Made up for the test: texts full of symbols, in a language with few labels, one with none, and none given.
    rows += [(400 + i, " *** ".join(sentence(i, 60).split()), lang) for i, lang in enumerate(("en", "de", "xx", None))]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    labels = spark.createDataFrame([(i, 1) for i in range(320)], "doc_id long, quality int")
    assert {r["doc_id"] for r in quality_rules.keep_good(docs, labels).collect()} == set(range(320))


def test_calibration_is_monotone_and_keeps_rates():
    rng = np.random.default_rng(1)
    raw = rng.random(4000)
    chance = fit_calibration(raw, rng.random(4000) < raw**2)
    at = chance(np.linspace(0, 1, 50))
    assert (np.diff(at) >= 0).all() and abs(at - np.linspace(0, 1, 50) ** 2).max() < 0.12
    assert fit_calibration([], [])(np.array([3.0])) == 0.5


@pytest.fixture(scope="module")
def labelled(spark):
    """Texts made up for the tests: low quality has symbols after each word, toxic text has the words grumbo or vexle."""
    docs, labels = [], []
    for i in range(600):
        poor, toxic = i % 3 == 0, i % 4 == 0
        words = sentence(1000 + i, 80).split()
        if toxic:
            words[::10] = ["grumbo", "vexle"] * 4
        docs.append(doc_row(i, "*** ".join(words) if poor else " ".join(words)))
        labels.append((i, int(not poor), int(toxic)))
    return spark.createDataFrame(docs, DOCS_SCHEMA), spark.createDataFrame(labels, "doc_id long, quality int, toxic int")


def test_classifiers_on_held_out_labels(labelled):
    docs, labels = labelled
    learned, rest = labels.where("doc_id < 400"), docs.where("doc_id >= 400")
    model = compression_classifier.fit_classifier(docs, learned)
    right = [r["predicted"] == int(r["doc_id"] % 3 != 0) for r in compression_classifier.score_quality(rest, model).collect()]
    assert np.mean(right) > 0.95
    kept = {r["doc_id"] for r in toxicity.drop_toxic(rest, labels).collect()}
    assert kept == {i for i in range(400, 600) if i % 4}
    index = toxicity.fit_examples(docs, learned)
    scored = toxicity.score_toxicity(rest.drop("toxicity"), index).collect()
    assert np.mean([r["toxicity"]["predicted"] == int(r["doc_id"] % 4 == 0) for r in scored]) > 0.95


def test_search_finds_the_exact_neighbours(labelled, monkeypatch):
    monkeypatch.setattr(toxicity, "EXAMPLES", 130)
    docs, labels = labelled
    index = toxicity.fit_examples(docs, labels)
    assert len(index.labels) == 260 and index.cell_blocks.max() == 4
    dense = np.zeros((len(index.labels), len(index.term_weights)))
    cell_terms = np.repeat(np.arange(len(index.term_cells) - 1), np.diff(index.term_cells))
    term = np.repeat(cell_terms, np.diff(index.starts))
    dense[index.examples, term] = index.weights
    for row in docs.limit(100).collect():
        found = toxicity.terms(row["text"])
        ids, weights = index.vector(found)
        cosines = dense[:, ids] @ weights
        assert np.linalg.norm(weights) == pytest.approx(1)
        expected = np.sort(cosines)[::-1][: toxicity.NEIGHBOURS]
        assert index.nearest(found)[1] == pytest.approx(expected[expected > 0], abs=1e-6)
        others = np.sort(cosines[index.keys != row["doc_id"]])[::-1][: toxicity.NEIGHBOURS]
        assert index.nearest(found, row["doc_id"])[1] == pytest.approx(others[others > 0], abs=1e-6)


def test_index_grows_with_its_postings():
    """Examples made up for the test: each has ten words of its own, so no block shares a term with another."""
    rows = [{"key": i, "label": i % 2, "terms": [f"w{i}x{j}" for j in range(10)], "counts": [1] * 10} for i in range(3000)]
    index = toxicity.build_index(pa.Table.from_pylist(rows))
    assert len(index.examples) == 30_000
    assert sum(v.size for v in vars(index).values() if isinstance(v, np.ndarray)) < 10 * len(index.examples)


def test_toxic_texts_of_a_rare_language_are_found(spark):
    """Texts made up for the test: the toxic word is grumbo, but zurrak in a language with 20 of 2,420 toxic texts."""
    docs, labels = [], []
    for i in range(5000):
        rare = i >= 4800
        toxic = i % 10 == 0 if rare else i % 2 == 0
        docs.append(doc_row(i, sentence(i, 30) + (" zurrak" if rare else " grumbo") * 3 * toxic))
        labels.append((i, int(toxic)))
    index = toxicity.fit_examples(
        spark.createDataFrame(docs, DOCS_SCHEMA), spark.createDataFrame(labels, "doc_id long, toxic int")
    )
    new = [doc_row(i, sentence(i, 30) + " zurrak" * 3 * (i % 2)) for i in range(9000, 9020)]
    scored = toxicity.score_toxicity(spark.createDataFrame(new, DOCS_SCHEMA).drop("toxicity"), index).collect()
    assert [r["toxicity"]["predicted"] for r in scored] == [r["doc_id"] % 2 for r in scored]


def test_classifiers_take_odd_rows(odd_docs, no_docs, odd_labels):
    for model in (compression_classifier.fit_classifier(odd_docs, odd_labels), None):
        scores = [r["score"] for r in compression_classifier.score_quality(odd_docs, model).collect()]
        assert len(scores) == odd_docs.count() and all(0 <= s <= 1 for s in scores)
    assert compression_classifier.fit_classifier(no_docs, odd_labels) is None
    assert compression_classifier.score_quality(no_docs, None).count() == 0
    kept = toxicity.drop_toxic(odd_docs, odd_labels)
    assert kept.columns == odd_docs.columns and kept.count() == odd_docs.count()
    assert toxicity.drop_toxic(no_docs, odd_labels.limit(0)).count() == 0


def test_votes_hold_the_counted_terms_of_one_text_at_a_time():
    rows = [{"key": i, "label": i % 2, "terms": [f"w{i % 2}", f"v{i}"], "counts": [1, 1]} for i in range(60)]
    index, alive = toxicity.build_index(pa.Table.from_pylist(rows)), weakref.WeakSet()

    class Terms(Counter):
        __hash__ = object.__hash__

    def counted():
        for i in range(10):
            found = Terms([f"w{i % 2}"])
            alive.add(found)
            assert len(alive) <= 2
            yield found

    assert index.votes(counted())[0].tolist() == [0, 1] * 5
