"""Personal data in texts, and the words beside it that give it away.

Everything here is built from Spark's own column functions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from indexlake.llm.tables import written

# The patterns never go back over what they have read, so long runs of one kind of character take no longer.
# An address may start where the one before it ended, otherwise only where a run of its characters starts.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
KINDS = [*PATTERNS, "term"]
OCTET = "0*(?:25[0-5]|2[0-4][0-9]|1[0-9]{2}|[0-9]{1,2})"
# A term is a whole word of at least three letters.
TERM = r"(?<![^\s(\"'])\p{L}{3,}+(?![^\s.,;:!?)\"'])"

# A term discloses a value by the share of the value's own information that it carries. From the first share
# on it is generalised to its initial, from the second on it is removed.
GENERALISE, REMOVE = 0.75, 0.9
# A value known from more than one text in 2 to this power is no secret.
SECRET_BITS = 5

BLOCK = 256


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with the value computed once."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def running_totals(values: Column) -> Column:
    """Sums of an array's whole numbers up to each place; in blocks, as each step copies what it has so far."""
    start = F.struct(F.lit(0).cast("long").alias("total"), F.array().cast("array<bigint>").alias("seen"))

    def add(state: Column, value: Column) -> Column:
        total = state["total"] + value
        return F.struct(total.alias("total"), F.concat(state["seen"], F.array(total)).alias("seen"))

    total = lambda part: F.aggregate(part, start, add, lambda state: state["seen"])
    blocks = F.transform(
        F.sequence(F.lit(0), F.floor((F.size(values) - 1) / BLOCK).cast("int")),
        lambda i: total(F.slice(values, i * BLOCK + 1, F.lit(BLOCK))),
    )

    def joined(blocks: Column) -> Column:
        ends = total(F.transform(blocks, lambda b: F.get(b, F.size(b) - 1)))
        shift = lambda ends: F.flatten(
            F.transform(blocks, lambda b, i: F.transform(b, lambda x: x + F.coalesce(F.get(ends, i - 1), F.lit(0))))
        )
        return _let(ends, shift)

    return F.when(F.size(values) > 0, _let(blocks, joined)).otherwise(F.array().cast("array<bigint>"))


def find_spans(text: Column, pattern: str, valid: Callable[[Column], Column] | None = None) -> Column:
    """All matches of a pattern in the whole text: ``start, end, value``.

    The matches are cut out of the text. The lengths of the pieces give their places.
    """
    valid = valid or (lambda value: F.lit(True))

    def placed(values: Column, ends: Column) -> Column:
        def span(value: Column, i: Column) -> Column:
            end = F.get(ends, i)
            return F.struct((end - F.length(value)).alias("start"), end.alias("end"), value.alias("value"))

        return F.filter(F.transform(values, span), lambda s: valid(s["value"]))

    def located(values: Column) -> Column:
        lengths = lambda gaps: F.transform(values, lambda value, i: (F.length(value) + F.length(F.get(gaps, i))).cast("long"))
        cut = _let(F.split(text, pattern, -1), lambda gaps: _let(running_totals(lengths(gaps)), lambda ends: placed(values, ends)))
        nothing = F.array().cast("array<struct<start:bigint,end:bigint,value:string>>")
        return F.when(F.exists(values, valid), cut).otherwise(nothing)

    return _let(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), located)


def is_valid(kind: str, value: Column) -> Column:
    """Whether a match has the parts and digits that its kind asks for."""
    digits = F.translate(value, "+ ().-", "")
    if kind == "ip":
        return value.rlike(rf"^{OCTET}(?:\.{OCTET}){{3}}$")
    if kind == "card":
        return F.when(F.length(digits).between(14, 19), F.call_function("luhn_check", digits)).otherwise(F.lit(False))
    if kind == "phone":
        return F.length(digits).between(10, 15)
    return F.lit(True)


def personal_data(text: Column) -> Column:
    """E-mail addresses, IP addresses, card and phone numbers in a text, ordered by start, then by kind."""

    def spans(kind: str) -> Column:
        # An empty text in place of one without the sign that its kind needs spares it the search.
        needed = {"email": "@", "phone": "+"}.get(kind, "")
        searched = F.when(text.contains(needed), text).otherwise("") if needed else text
        rest = ("end", "value")
        return F.transform(
            find_spans(searched, PATTERNS[kind], lambda value: is_valid(kind, value)),
            lambda s: F.struct(s["start"].alias("start"), F.lit(KINDS.index(kind)).alias("kind"), *(s[c].alias(c) for c in rest)),
        )

    return F.sort_array(F.concat(*map(spans, PATTERNS)))


def replaced_spans(text: Column, spans: Column, new: Callable[[Column], Column]) -> Column:
    """The text with ``new(span)`` for every span; where spans overlap, the first one's stands for all."""

    def replace(state: Column, s: Column) -> Column:
        before = F.substring(text, state["at"].cast("int") + 1, (s["start"] - state["at"]).cast("int"))
        done = F.when(s["start"] >= state["at"], F.concat(state["done"], before, new(s))).otherwise(state["done"])
        return F.struct(F.greatest(state["at"], s["end"]).alias("at"), done.alias("done"))

    start = F.struct(F.lit(0).cast("long").alias("at"), F.lit("").alias("done"))
    rest = lambda state: F.concat(state["done"], F.substring(text, state["at"].cast("int") + 1, F.length(text)))
    return F.aggregate(spans, start, replace, rest)


def protected_values(found: DataFrame, total: int) -> DataFrame:
    """``row, entity, n_entity, repeated``: the secret values of every text that stand in different surroundings.

    Those are different texts, or different places of one text, where the value is ``repeated``.
    """
    entity = lambda s: F.concat_ws(":", s["kind"], F.translate(F.lower(s["value"]), " ()-", ""))
    values = found.select("row", "context", F.explode(F.transform("base", entity)).alias("entity"))
    values = values.groupBy("row", "context", "entity").agg((F.count("*") > 1).alias("repeated"))
    known = values.groupBy("entity").agg(F.count("*").alias("n_entity"), F.min("context").alias("low"), F.max("context").alias("high"), F.bool_or("repeated").alias("twice"))
    known = known.where((F.lit(float(total)) >= F.col("n_entity") * 2**SECRET_BITS) & (F.col("twice") | (F.col("low") != F.col("high"))))
    return values.join(known.select("entity", "n_entity"), "entity").select("row", "entity", "n_entity", "repeated")


def disclosures(docs: DataFrame, found: DataFrame, protected: DataFrame, total: int) -> DataFrame:
    """``entity, term, share``: terms that give a protected value away, and how much of its information they carry.

    The information of a value is -log p(value), over all texts; what a term
    tells about it is their pointwise mutual information. Both are counted in
    texts, copies included. A term counts wherever it stands in a text with the
    value, but only if the value has two different surroundings there, so that
    copies of one text prove nothing.
    """
    pairs = protected.join(found.select("row", "context", "terms.value"), "row")
    pairs = pairs.select("entity", "n_entity", "repeated", "context", F.explode(F.array_distinct("value")).alias("term")).groupBy("entity", "n_entity", "term")
    pairs = pairs.agg(
        F.count("*").alias("n_both"), F.min("context").alias("low"), F.max("context").alias("high"), F.bool_or("repeated").alias("twice")
    ).where("twice OR low != high")
    words = F.array_distinct(F.regexp_extract_all(F.lower(F.coalesce("text", F.lit(""))), F.lit(TERM), F.lit(0)))
    known = docs.select(F.explode(words).alias("term")).groupBy("term").agg(F.count("*").alias("n_term"))
    information = F.log(F.lit(float(total)) / F.col("n_entity"))
    told = information + F.log(F.col("n_both") / F.col("n_term"))
    return pairs.join(known, "term").select("entity", "term", (told / information).alias("share")).where(F.col("share") >= GENERALISE)


def find_disclosing_spans(docs: DataFrame, *keep: str) -> DataFrame:
    """The columns ``keep`` of every document, its personal data ``base`` and all ``spans`` to sanitise.

    ``spans`` adds to the personal data the terms of the same text that disclose it. Each
    has ``start, kind, end, action``; kinds are numbered as in ``KINDS``, places
    count code points and ends are exclusive. A NULL or empty text has no spans.
    Repeated rows are treated alike, each as a text of its own; an empty table
    gives no rows. Only places, values and the terms of texts with personal data are shuffled.
    """
    text = F.coalesce("text", F.lit(""))
    kept = F.struct(*(F.col(f"`{c}`") for c in keep)).alias("kept")
    found = docs.select(F.monotonically_increasing_id().alias("row"), kept, text.alias("text"), personal_data(text).alias("base"))
    # The personal data itself has no terms. Blanks in its place leave all others where they are.
    blank = replaced_spans(F.col("text"), F.col("base"), lambda s: F.repeat(F.lit(" "), (s["end"] - s["start"]).cast("int")))
    blank = F.when(F.size("base") > 0, blank).otherwise("")
    terms = F.transform(find_spans(F.col("blank"), TERM), lambda t: F.struct(t["start"].alias("start"), t["end"].alias("end"), F.lower(t["value"]).alias("value")))
    found = found.select("row", "kept", "base", F.xxhash64("text").alias("context"), blank.alias("blank"))
    found = written(found.select("row", "kept", "base", "context", terms.alias("terms")), "personal-data")
    total = found.count()
    protected = written(protected_values(found, total), "protected-values")
    telling = disclosures(docs, found, protected, total)
    shares = protected.join(telling, "entity").groupBy("row", "term").agg(F.max("share").alias("share"))
    shares = shares.groupBy("row").agg(F.map_from_entries(F.collect_list(F.struct("term", "share"))).alias("shares"))

    def flagged(t: Column) -> Column:
        action = F.when(F.try_element_at("shares", t["value"]) >= REMOVE, "remove").otherwise("generalise")
        return F.struct(t["start"].alias("start"), F.lit(KINDS.index("term")).alias("kind"), t["end"].alias("end"), action.alias("action"))

    flags = F.transform(F.filter("terms", lambda t: F.map_contains_key("shares", t["value"])), flagged)
    base = F.transform("base", lambda s: F.struct(s["start"].alias("start"), s["kind"].alias("kind"), s["end"].alias("end"), F.lit("label").alias("action")))
    spans = F.when(F.col("shares").isNull(), base).otherwise(F.sort_array(F.concat(base, flags)))
    return found.join(shares, "row", "left").select("kept", "base", spans.alias("spans"))


def sanitised_text(text: Column, spans: Column) -> Column:
    """The text with labels for personal data, initials for generalised terms and ``[...]`` for removed ones.

    Where spans overlap, the first one's replacement stands for all.
    """
    names = F.array(*(F.lit(f"[{kind}]") for kind in KINDS))

    def replacement(s: Column) -> Column:
        initial = F.concat(F.substring(text, s["start"].cast("int") + 1, F.lit(1)), F.lit("."))
        return F.when(s["action"] == "label", F.get(names, s["kind"])).when(s["action"] == "remove", "[...]").otherwise(initial)

    return replaced_spans(text, spans, replacement)


def sanitise_documents(docs: DataFrame) -> DataFrame:
    """The documents with sanitised texts; other columns stay as they are, and so do NULL texts."""
    found = find_disclosing_spans(docs, *docs.columns)
    clean = sanitised_text(F.col("kept.text"), F.col("spans"))
    return found.select(*(clean.alias(c) if c == "text" else F.col(f"kept.`{c}`") for c in docs.columns))


def joined_spans(spans: Column) -> Column:
    """``kind:start:end`` of all spans, joined by commas."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")


def documents_with_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data and disclosing terms in every document of the folder."""
    found = find_disclosing_spans(spark.read.parquet(f"{data_dir}/documents.parquet"), "doc_id")
    number = lambda kind: F.size(F.filter("base", lambda s: s["kind"] == KINDS.index(kind))).cast("long")
    return found.select(
        "kept.doc_id",
        *(number(kind).alias(f"n_{kind}") for kind in PATTERNS),
        F.sha2(joined_spans(F.col("base")), 256).alias("base_sha256"),
        joined_spans(F.col("spans")).alias("spans"),
    )
