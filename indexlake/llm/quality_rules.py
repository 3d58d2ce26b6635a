"""Quality rules whose cutoffs bound the share of good documents they reject.

Everything here is built from Spark's own column functions.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from indexlake.llm.tables import WORD_GAP, free_name, written

# A text of fewer words fails, and so does one with more repeated words than this share.
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
# The strictest limit each rule may get: measure -> share of the words (characters for capitals,
# lines for repeated lines) in percent.
STRICTEST_PERCENT = {"symbols": 30, "capitals": 30, "dup_lines": 50, "repeats": 30}
# At most this share of a stratum's good documents may be rejected, with this chance of an error in any stratum.
MAX_FALSE_REJECTION = 0.03
ERROR_CHANCE = 0.05
# Severities are counted in hundredths of the strictest limits, up to this many.
TOP_SEVERITY = 10_000


def _bound(value: Column, body) -> Column:
    """``body(value)`` with the value computed once: a lambda variable, which Catalyst doesn't inline."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def _repeat_words(words: Column) -> Column:
    """Words inside three-word windows that occur twice or more in the text."""
    windows = F.transform(
        F.slice(words, F.lit(1), F.greatest(F.size(words) - 2, F.lit(0))),
        lambda word, i: F.xxhash64(word, F.get(words, i + 1), F.get(words, i + 2)),
    )

    def covered(starts: Column) -> Column:
        steps = F.transform(starts, lambda at, i: F.least(F.lit(3), F.coalesce(F.get(starts, i + 1) - at, F.lit(3))))
        return F.aggregate(steps, F.lit(0), lambda total, step: total + step)

    def repeated(ordered: Column) -> Column:
        same = lambda a, i: F.coalesce(a["hash"] == F.get(ordered, i)["hash"], F.lit(False))
        # An index of -1 would be out of bounds in any case; get() then gives NULL.
        twice = F.filter(ordered, lambda a, i: same(a, i - 1) | same(a, i + 1))
        return _bound(F.array_sort(F.transform(twice, lambda a: a["at"])), covered)

    def count(hashes: Column) -> Column:
        placed = F.transform(hashes, lambda h, i: F.struct(h.alias("hash"), i.alias("at")))
        return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), F.lit(0)).otherwise(
            _bound(F.sort_array(placed), repeated)
        )

    return _bound(windows, count)


def text_measures(text: Column) -> Column:
    """Struct of counts over the whole text: words, their characters, symbols, capitals, repeated lines and words.

    Words are runs of characters other than ASCII white space. A NULL or empty
    text has 0 everywhere.
    """
    text = F.coalesce(text, F.lit(""))
    inner = F.btrim(text, F.lit(" \t\n\x0b\f\r"))
    words = F.when(inner == "", F.array().cast("array<string>")).otherwise(F.split(inner, WORD_GAP))
    lines = F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(" \t\x0b\f\r")) != "")
    kept = lambda pattern: F.length(F.regexp_replace(text, pattern, ""))
    return _bound(
        words,
        lambda w: F.struct(
            F.size(w).cast("long").alias("n_words"),
            F.length(F.concat_ws("", w)).cast("long").alias("word_chars"),
            kept(r"[^#*$%&|<>]+").cast("long").alias("n_symbols"),
            _bound(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
            _repeat_words(w).cast("long").alias("n_repeat_words"),
            kept(r"[^\p{Lu}]+").cast("long").alias("n_capitals"),
            F.size(F.split(text, "\n")).cast("long").alias("n_lines"),
        ),
    )


def with_measures(docs: DataFrame, name: str, *columns: str | Column) -> DataFrame:
    """The chosen columns and the text's measures.

    The measures pass through a generator, because Catalyst would otherwise copy
    their expression into every filter and column that reads them.
    """
    return docs.select(*columns, F.explode(F.array(text_measures(F.col("text")))).alias(name))


def fails_base_rules(m: Column) -> Column:
    return (m["n_words"] < MIN_WORDS) | (100 * m["n_repeat_words"] > MAX_REPEAT_PERCENT * m["n_words"])


def severity(m: Column) -> Column:
    """How far a text goes towards the strictest limits, in percent of the one it is nearest to."""
    shares = {
        "symbols": (m["n_symbols"], m["n_words"]),
        "capitals": (m["n_capitals"], m["word_chars"]),
        "dup_lines": (m["n_dup_lines"], m["n_lines"]),
        "repeats": (m["n_repeat_words"], m["n_words"]),
    }
    parts = [
        F.ceil(10_000 * count / (F.greatest(total, F.lit(1)) * STRICTEST_PERCENT[rule]))
        for rule, (count, total) in shares.items()
    ]
    return F.least(F.greatest(*parts), F.lit(TOP_SEVERITY)).cast("int")


def binomial_tail(rejected: Column, good: Column, risk: float) -> Column:
    """P(X <= rejected) for X ~ Binomial(good, risk), summed term by term."""
    odds = math.log(risk / (1 - risk))
    start = good * F.lit(math.log1p(-risk))

    def add(state: Column, i: Column) -> Column:
        term = state["term"] + F.log((good - i + 1) / i) + F.lit(odds)
        return F.struct(term.alias("term"), (state["total"] + F.exp(term)).alias("total"))

    steps = F.when(rejected > 0, F.sequence(F.lit(1).cast("long"), rejected)).otherwise(F.array().cast("array<bigint>"))
    return F.aggregate(steps, F.struct(start.alias("term"), F.exp(start).alias("total")), add, lambda s: s["total"])


def choose_cutoffs(
    holdout: DataFrame, max_false_rejection: float = MAX_FALSE_REJECTION, error_chance: float = ERROR_CHANCE
) -> DataFrame:
    """The strictest safe cutoff per stratum, from good documents with ``stratum`` and ``severity``.

    A cutoff is safe if so few good documents lie above it that, were the true
    share of false rejections over ``max_false_rejection``, so few would be seen
    only with chance ``error_chance`` / number of strata (Bonferroni). Within a
    stratum the cutoffs are tested from lax to strict until one fails, which
    needs no correction. None is stricter than 100. A stratum with too few good
    documents for any proof has no row.
    """
    counts = holdout.groupBy("stratum", F.greatest("severity", F.lit(100)).alias("cutoff"))
    counts = written(counts.agg(F.count("*").alias("at")), "severities")
    strata = counts.groupBy("stratum").agg(F.sum("at").alias("good"))
    strata = strata.crossJoin(F.broadcast(strata.agg(F.count("*").alias("strata"))))
    # Only the counted severities and 100 itself can be the strictest safe cutoff.
    counts = counts.unionByName(strata.select("stratum", F.lit(100).alias("cutoff"), F.lit(0).cast("long").alias("at")))
    counts = counts.groupBy("stratum", "cutoff").agg(F.sum("at").alias("at"))
    laxer = Window.partitionBy("stratum").orderBy(F.desc("cutoff")).rowsBetween(Window.unboundedPreceding, -1)
    above = counts.select("stratum", "cutoff", F.coalesce(F.sum("at").over(laxer), F.lit(0)).alias("rejected"))
    tested = above.alias("a").join(strata.alias("s"), F.expr("a.stratum <=> s.stratum"))
    # Above the expected count no bound can hold, and the sum need not be taken.
    hopeful = F.col("rejected") <= F.col("good") * max_false_rejection
    tail = binomial_tail(F.when(hopeful, F.col("rejected")).otherwise(F.lit(0)), F.col("good"), max_false_rejection)
    safe = tested.where(hopeful & (tail <= F.lit(error_chance) / F.col("strata")))
    return safe.groupBy(F.col("a.stratum").alias("stratum")).agg(
        F.min("cutoff").alias("cutoff"), F.min_by("rejected", "cutoff").alias("rejected"), F.first("good").alias("good")
    )


def cutoffs_from_labels(measured: DataFrame, labels: DataFrame) -> DataFrame:
    """Cutoffs from ``doc_id, lang, m`` rows and ``labels`` (quality 1: good), written once.

    There is one per language with enough good documents for a proof, and one
    for all languages together (``stratum.overall``), which counts as one more
    test. That one bounds the false rejections of the whole, not of a language.
    """
    good = labels.where("quality = 1").select("doc_id").distinct()
    holdout = measured.where(~fails_base_rules(F.col("m"))).join(good, "doc_id", "left_semi")
    own = F.struct(F.col("lang").alias("value"), F.lit(False).alias("overall"))
    overall = F.struct(F.lit(None).cast("string").alias("value"), F.lit(True).alias("overall"))
    holdout = holdout.select(severity(F.col("m")).alias("severity"), F.explode(F.array(own, overall)).alias("stratum"))
    return written(choose_cutoffs(holdout), "cutoffs")


def judge(measured: DataFrame, cutoffs: DataFrame, measures: str = "m", stratum: str = "lang") -> DataFrame:
    """Add ``severity``, ``cutoff``, ``base_failed`` and ``kept`` in a struct column ``verdict``.

    Where a language has no cutoff of its own, the one for all languages holds.
    Only if there are too few good documents for that one too is it NULL, and
    the base rules alone decide.
    """
    m = F.col(f"d.{measures}")
    own = cutoffs.where("NOT stratum.overall").select("stratum.value", "cutoff")
    overall = cutoffs.where("stratum.overall").select("cutoff")
    joined = measured.alias("d").join(own.alias("c"), F.expr(f"d.{stratum} <=> c.value"), "left")
    joined = joined.join(F.broadcast(overall.alias("o")), F.lit(True), "left")
    cutoff = F.coalesce("c.cutoff", "o.cutoff")
    above = F.coalesce(severity(m) > cutoff, F.lit(False))
    verdict = F.struct(
        severity(m).alias("severity"),
        cutoff.alias("cutoff"),
        fails_base_rules(m).alias("base_failed"),
        (~fails_base_rules(m) & ~above).alias("kept"),
    )
    return joined.select("d.*", verdict.alias("verdict"))


def keep_good(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that pass the rules, with their own columns.

    The labelled documents are measured once more to set the cutoffs; no text is
    shuffled. Repeated rows are judged alike, and an empty table stays empty.
    """
    name = free_name(docs, "measures")
    cutoffs = cutoffs_from_labels(with_measures(docs, "m", "doc_id", "lang"), labels)
    verdict = judge(with_measures(docs, name, F.struct("*").alias("row"), "lang"), cutoffs, name)
    return verdict.where("verdict.kept").select("row.*")


def judged_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures and verdict of every document of the folder."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    measured = written(docs.select("doc_id", "lang", text_measures(F.col("text")).alias("m")), "measures")
    judged = judge(measured, cutoffs_from_labels(measured, labels))
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return judged.select(
        "doc_id", *(f"m.{c}" for c in counts), "verdict.base_failed", "verdict.kept", "verdict.severity", "verdict.cutoff"
    )
