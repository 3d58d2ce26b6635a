"""Toxicity from the nearest labelled examples by TF-IDF cosine."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, replace
from itertools import repeat

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from indexlake.llm.calibration import Calibration, fit_calibration
from indexlake.llm.tables import free_name, hash_bucket, labelled_texts, written

# Labelled documents of each class that the terms' weights are learnt from, at most, and those that become examples.
FIT_ROWS = 3_000
EXAMPLES = 2_000
# Every term counts. Those that mark toxic or clean examples more clearly than chance would do once in
# e^8.5 times count by how clearly they do; the others all count this little.
CHANCE_EVIDENCE = 8.5
LEAST_EVIDENCE = 0.001
NEIGHBOURS = 15
BLOCK_EXAMPLES = 64
# More than single-precision bounds can be off.
ROUNDING = 1e-5

LETTERS = re.compile(r"[^\W\d_]+")


def terms(text: str | None) -> Counter:
    """Lower-case words of the whole text, with their counts."""
    return Counter(LETTERS.findall(text.lower())) if isinstance(text, str) else Counter()


def spans(starts: np.ndarray, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of everything in the chosen groups, where ``starts`` has each group's first place; and the groups' sizes."""
    first = starts[chosen].astype(np.int64)
    size = starts[chosen + 1] - first
    return np.repeat(first - np.cumsum(size) + size, size) + np.arange(size.sum()), size


@dataclass(frozen=True)
class ExampleIndex:
    """Inverted index of labelled examples, in blocks that know each term's highest weight.

    Postings are ordered by term, then by example, so a term's postings within
    one block are neighbours. They form a cell; a term has cells only for the blocks
    that hold it, so the index grows with its postings. Examples with the same strongest
    term stand together, which makes the blocks' bounds tight.
    """

    vocabulary: dict[str, int]
    term_weights: np.ndarray
    labels: np.ndarray
    keys: np.ndarray
    term_cells: np.ndarray  # first cell of each term; terms that no example has are beyond it
    cell_blocks: np.ndarray
    cell_max: np.ndarray
    starts: np.ndarray  # of each cell, in the postings
    examples: np.ndarray
    weights: np.ndarray
    calibration: Calibration | None = None

    def vector(self, found: Mapping[str, int]) -> tuple[np.ndarray, np.ndarray]:
        """Known ones among the counted terms and their weights, of length 1 in all."""
        ids = np.array([self.vocabulary.get(term, -1) for term in found], int)
        counts = np.array(list(found.values()), float)[ids >= 0]
        ids = ids[ids >= 0]
        weights = (1 + np.log(counts)) * self.term_weights[ids]
        return ids, weights / (np.linalg.norm(weights) or 1)

    def _add(self, cosines: np.ndarray, cells: np.ndarray, weights: np.ndarray) -> None:
        """Add the products of the text's weights with the examples of these cells."""
        places, size = spans(self.starts, cells)
        cosines += np.bincount(self.examples[places], self.weights[places] * np.repeat(weights, size), len(cosines))

    def nearest(self, found: Mapping[str, int], leave_out: int | None = None) -> tuple[np.ndarray, np.ndarray]:
        """The exact ``NEIGHBOURS`` nearest examples with a positive cosine, nearest first.

        The block with the highest bound is scored first; then only blocks whose
        bound reaches the cosine of the last neighbour found so far.
        """
        ids, weights = self.vector(found)
        indexed = ids < len(self.term_cells) - 1
        cells, size = spans(self.term_cells, ids[indexed])
        weights = np.repeat(weights[indexed], size)
        cosines = np.zeros(len(self.labels))
        if len(cells):
            blocks = self.cell_blocks[cells]
            bounds = np.bincount(blocks, weights * self.cell_max[cells])
            first = blocks == bounds.argmax()
            self._add(cosines, cells[first], weights[first])
            # One more than asked for, as one may be left out.
            reached = np.partition(cosines, -NEIGHBOURS - 1)[-NEIGHBOURS - 1] if len(cosines) > NEIGHBOURS else 0
            rest = ~first & (bounds >= max(reached - ROUNDING, 1e-12))[blocks]
            self._add(cosines, cells[rest], weights[rest])
        if leave_out is not None:
            cosines[self.keys == leave_out] = 0
        reached = np.partition(cosines, -NEIGHBOURS)[-NEIGHBOURS] if len(cosines) > NEIGHBOURS else 0
        best = np.flatnonzero((cosines > 0) & (cosines >= reached))
        best = best[np.lexsort((self.keys[best], -cosines[best]))][:NEIGHBOURS]
        return best, cosines[best]

    def votes(
        self, texts: Iterable[Mapping[str, int]], leave_out: Sequence[int] | None = None
    ) -> tuple[np.ndarray, list[list[int]]]:
        """Each text's share of toxic neighbours, nearer ones weighing more, or -1 without any; and their keys.

        Counted terms take many times their text's memory, so pass an iterator that counts one text at a time.
        """
        found = [self.nearest(text, key) for text, key in zip(texts, leave_out or repeat(None))]
        shares = [float(c @ self.labels[best] / c.sum()) if len(best) else -1.0 for best, c in found]
        return np.array(shares, float), [self.keys[best].tolist() for best, _ in found]


def term_evidence(toxic: np.ndarray, clean: np.ndarray, rate: float) -> np.ndarray:
    """How clearly each term's examples differ from the toxic ``rate`` of all: chance would do it once in e^this times.

    Chernoff's bound for a binomial count. It needs no least frequency, so the
    terms of a rare language count as well.
    """
    both = toxic + clean
    parts = ((toxic, both * rate), (clean, both * (1 - rate)))
    return np.maximum(sum(n * np.log(np.maximum(n, 1) / np.maximum(expected, 1e-12)) for n, expected in parts), 0)


def build_index(sample: pa.Table) -> ExampleIndex:
    """Index of ``key, label, terms, counts`` rows; terms weigh by rarity and by evidence for either class.

    All rows count for the terms' weights, the first ``EXAMPLES`` of each class
    in order of a hash of their keys are indexed.
    """
    sample = sample.sort_by("key").combine_chunks()
    keys, labels = (sample[name].to_numpy() for name in ("key", "label"))
    lengths = pc.list_value_length(sample["terms"]).to_numpy().astype(np.int64)
    names = pc.list_flatten(sample["terms"]).combine_chunks()
    vocabulary = names.unique().sort()
    term = pc.index_in(names, vocabulary).to_numpy().astype(np.int64)
    counts = pc.list_flatten(sample["counts"]).to_numpy()
    owner = np.repeat(np.arange(len(keys)), lengths)

    seen = np.bincount(term, minlength=len(vocabulary))
    toxic = np.bincount(term, labels[owner], len(vocabulary))
    evidence = term_evidence(toxic, seen - toxic, labels.mean() if len(labels) else 0.5)
    term_weights = (np.log((len(keys) + 1) / (seen + 1)) + 1) * np.where(
        evidence >= CHANCE_EVIDENCE, evidence, LEAST_EVIDENCE
    )
    weights = (1 + np.log(counts)) * term_weights[term]
    weights /= np.sqrt(np.bincount(owner, weights**2, len(keys)))[owner]

    shuffled = pd.util.hash_array(keys)
    chosen = np.concatenate([np.flatnonzero(labels == v)[np.argsort(shuffled[labels == v])][:EXAMPLES] for v in (0, 1)])
    strongest = np.full(len(keys), -1)
    rising = np.argsort(weights, kind="stable")
    strongest[owner[rising]] = term[rising]
    chosen = chosen[np.lexsort((keys[chosen], strongest[chosen]))]
    place = np.full(len(keys), -1)
    place[chosen] = np.arange(len(chosen))

    # Terms that only other rows have come last. They aren't in the index, but count for the texts' lengths.
    own = place[owner] >= 0
    indexed = np.bincount(term[own], minlength=len(vocabulary)) > 0
    by_use = np.argsort(~indexed, kind="stable")
    example, term, weights = place[owner[own]], np.argsort(by_use)[term[own]], weights[own].astype(np.float32)
    blocks = max(1, -(-len(chosen) // BLOCK_EXAMPLES))
    order = np.lexsort((example, term))
    example, term, weights = example[order], term[order], weights[order]
    cells, starts = np.unique(term * blocks + example // BLOCK_EXAMPLES, return_index=True)
    return ExampleIndex(
        vocabulary={name: i for i, name in enumerate(vocabulary.take(pa.array(by_use)).to_pylist())},
        term_weights=term_weights[by_use],
        labels=labels[chosen].astype(float),
        keys=keys[chosen],
        term_cells=np.searchsorted(cells, np.arange(int(indexed.sum()) + 1) * blocks).astype(np.int32),
        cell_blocks=(cells % blocks).astype(np.int32),
        cell_max=np.maximum.reduceat(weights, starts) if len(starts) else weights,
        starts=np.append(starts, len(weights)).astype(np.int32),
        examples=example.astype(np.int32),
        weights=weights,
    )


def fit_examples(docs: DataFrame, labels: DataFrame, label: str = "toxic") -> ExampleIndex:
    """Index of labelled documents over all their terms, learnt from at most ``FIT_ROWS`` of each class.

    Each example's vote, taken without itself, calibrates the score at the
    classes' own rates in ``labels``.
    """
    rates = {r["label"]: r["count"] for r in labels.groupBy(F.col(label).alias("label")).count().collect()}

    def extract(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [terms(text) for text in batch.pop("text")]
            yield batch.assign(terms=[list(t) for t in found], counts=[list(t.values()) for t in found])

    chosen = labelled_texts(docs, labels, label, FIT_ROWS)
    chosen = chosen.mapInPandas(extract, "key long, label int, terms array<string>, counts array<int>")
    chosen = written(chosen, "toxicity-examples")
    index = build_index(chosen.toArrow())
    shared = docs.sparkSession.sparkContext.broadcast(index)

    def leave_one_out(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = (dict(zip(*row)) for row in zip(batch["terms"], batch["counts"]))
            yield batch[["label"]].assign(vote=shared.value.votes(texts, batch["key"].tolist())[0])

    voted = chosen.mapInPandas(leave_one_out, "label int, vote double").toPandas()
    shared.destroy()
    totals = voted["label"].value_counts()
    weight = voted["label"].map({v: rates.get(v, 0) / max(1, totals.get(v, 0)) for v in (0, 1)})
    return replace(index, calibration=fit_calibration(voted["vote"], voted["label"], weight))


def score_toxicity(docs: DataFrame, index: ExampleIndex, threshold: float = 0.7) -> DataFrame:
    """Add ``score``, ``predicted`` and ``evidence`` (keys of the nearest examples) in a struct ``toxicity``.

    The whole text counts. Texts that share no term with any example, empty and
    NULL ones among them, have no neighbours and get the chance of such texts.
    Repeated rows are scored alike; an empty table gives no rows.
    """
    shared = docs.sparkSession.sparkContext.broadcast(index)

    @F.pandas_udf("score double, predicted int, evidence array<long>")
    def judge(text: pd.Series) -> pd.DataFrame:
        known = shared.value
        votes, evidence = known.votes(terms(t) for t in text)
        score = known.calibration(votes)
        return pd.DataFrame({"score": score, "predicted": (score >= threshold).astype(int), "evidence": evidence})

    return docs.withColumn(free_name(docs, "toxicity"), judge("text"))


def drop_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that are not predicted toxic, with their own columns."""
    name = free_name(docs, "toxicity")
    scored = score_toxicity(docs, fit_examples(docs, labels))
    return scored.where(F.col(name)["predicted"] == 0).drop(name)


def scored_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of all documents of the folder; a third of the labels is held out."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    held_out = hash_bucket(F.col("doc_id"), 3) == 1
    index = fit_examples(docs, labels.where(~held_out))
    return score_toxicity(docs, index).select("doc_id", held_out.alias("held_out"), "toxicity.*")
