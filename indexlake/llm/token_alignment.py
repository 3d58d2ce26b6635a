"""Alignment of two tokenizers: which of their tokens cover the same bytes, and how often corpus-wide."""

from __future__ import annotations

import hashlib
import heapq
import re
import struct
from array import array
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pandas as pd
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from indexlake.llm.tables import written
from indexlake.llm.tokens import tokenizer_path

# No token of either tokenizer reaches over a single space between two other characters; it may begin with it.
CUT = re.compile(r"(?<=\S) (?=\S)")
BYTE_PIECE = re.compile(r"<0x([0-9A-F]{2})>")
SPACE_MARK = "▁"
# Words whose tokens one worker remembers; beyond that it starts afresh.
KNOWN_WORDS = 300_000
# A run ends once it holds this many links or documents. Runs are divided by B id into parts.
RUN_LINKS, RUN_DOCS = 1 << 21, 1 << 16
PARTS = 16
# Runs that one task merges or reads together.
FAN_IN = 64
# A pair is one number, the B id above the A id; a record has the document's place in its run below that.
ID_BITS, PLACE_BITS = 20, 16

MEASURES = ["n_a", "n_b", "n_groups", "n_links"]
# Packed counts of a word, and those of one whose tokens don't give its bytes back.
COUNTS = struct.Struct("<5q")
BROKEN = COUNTS.pack(0, 0, 0, 0, 1)
SPILL_SCHEMA = (
    "run long, place int, doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, "
    "part int, pairs binary, records binary"
)
RUN_SCHEMA = "part int, run long, pairs binary"


def byte_level_alphabet() -> dict[str, int]:
    """The character that byte-level vocabularies write for each byte: itself if printable, else one from 256 on."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class WordAligner:
    """Aligns texts word by word, remembering each word with the space or line feed before it.

    A word is written without its space; one that begins with white space of its own has it in front.

    For a word it keeps packed counts (A tokens, B tokens, groups, links, and
    whether the tokens fail to give the bytes back), its linked pairs and its groups.
    """

    def __init__(self, path_a: str, path_b: str):
        self.a = Tokenizer.from_file(path_a)
        self.a.encode_special_tokens = True
        self.b = SentencePieceProcessor(model_file=path_b)
        alphabet = byte_level_alphabet()
        entries = self.a.get_vocab(with_added_tokens=False).items()
        self.bytes_a = {i: bytes(map(alphabet.__getitem__, entry)) for entry, i in entries}
        self.bytes_b = [self._piece(self.b.id_to_piece(i)) for i in range(self.b.get_piece_size())]
        self.known: dict[str, tuple[bytes, bytes, bytes] | None] = {}

    @staticmethod
    def _piece(piece: str) -> bytes:
        raw = BYTE_PIECE.fullmatch(piece)
        return bytes([int(raw[1], 16)]) if raw else piece.replace(SPACE_MARK, " ").encode()

    def _align(self, text: str, ids_a: list[int], ids_b: list[int]) -> tuple[bytes, bytes, bytes]:
        raw = text.encode()
        own_a, own_b = list(map(self.bytes_a.__getitem__, ids_a)), list(map(self.bytes_b.__getitem__, ids_b))
        if b"".join(own_a) != raw or b"".join(own_b) != raw:
            return BROKEN, b"", b""
        # ``lead`` is how far the A tokens read so far are ahead of the B tokens.
        links, groups = [], []
        at_a = at_b = from_a = from_b = 0
        lead = len(own_a[0]) - len(own_b[0])
        while True:
            links.append(ids_b[at_b] << ID_BITS | ids_a[at_a])
            step_a, step_b = lead <= 0, lead >= 0
            at_a, at_b = at_a + step_a, at_b + step_b
            if step_a and step_b:
                if at_a - from_a == at_b - from_b == 1:
                    groups.append(f"{ids_a[from_a]}|{ids_b[from_b]}")
                else:
                    groups.append(f"{','.join(map(str, ids_a[from_a:at_a]))}|{','.join(map(str, ids_b[from_b:at_b]))}")
                from_a, from_b = at_a, at_b
                if at_a == len(ids_a):
                    return COUNTS.pack(at_a, at_b, len(groups), len(links), 0), array("q", links).tobytes(), ";".join(groups).encode()
            if step_a:
                lead += len(own_a[at_a])
            if step_b:
                lead -= len(own_b[at_b])

    def _learn(self, words: list[str]) -> None:
        for at in range(0, len(words), 1024):
            part = words[at : at + 1024]
            whole = [word if word[0] in " \n" else f" {word}" for word in part]
            found_a = self.a.encode_batch_fast(whole, add_special_tokens=False)
            # B puts a space in front by itself; before a line feed it is a token of its own, and one too many.
            found_b = self.b.encode([text.removeprefix(" ") for text in whole], num_threads=1)
            for word, text, a, b in zip(part, whole, found_a, found_b):
                self.known[word] = self._align(text, a.ids, b[1:] if text[0] == "\n" else b)

    def words(self, text: str) -> list[str]:
        """The text cut at single spaces and before single line feeds, where these stand between other characters."""
        words = text.replace("\n", " \n").split(" ")
        if all(words) and not any(w[-1].isspace() or w[w[0] == "\n"].isspace() for w in {*words}):
            return words
        first, *others = CUT.split(text)
        return [f" {first}" if first[0].isspace() else first, *others]

    def align(self, texts: list[str]) -> Iterator[tuple[list[int], bytes, str]]:
        """For each text its ``MEASURES``, linked pairs and the digest of its groups."""
        split = [self.words(text) if text else [] for text in texts]
        if len(self.known) > KNOWN_WORDS:
            self.known.clear()
        self._learn(list({*chain(*split)} - self.known.keys()))
        for words in split:
            counts, links, groups = zip(*map(self.known.__getitem__, words)) if words else ((), (), ())
            total = np.frombuffer(b"".join(counts), "<i8").reshape(-1, 5).sum(0).tolist()
            if not words or total[4]:
                yield [0, 0, 0, 0], b"", ""
            else:
                yield total[:4], b"".join(links), hashlib.sha256(b";".join(groups)).hexdigest()


_aligners: dict[tuple[str, str], WordAligner] = {}


def aligner(path_a: str, path_b: str) -> WordAligner:
    """The process's aligner for two files; a worker keeps it from task to task."""
    if (path_a, path_b) not in _aligners:
        _aligners[path_a, path_b] = WordAligner(path_a, path_b)
    return _aligners[path_a, path_b]


def pack_arrays(*arrays: np.ndarray) -> bytes:
    """Arrays of one length as compressed columns."""
    columns = b"".join(np.ascontiguousarray(a, "<i8").view("<u1").reshape(-1, 8).T.tobytes() for a in arrays)
    return zstandard.ZstdCompressor(level=1).compress(columns)


def unpack_arrays(data: bytes, count: int) -> list[np.ndarray]:
    columns = np.frombuffer(zstandard.ZstdDecompressor().decompress(data), "<u1")
    return [np.ascontiguousarray(a.T).view("<i8").ravel() for a in columns.reshape(count, 8, -1)]


def sorted_run(run: int, links: list[bytes]) -> pd.DataFrame:
    """A run's links by document, counted, ordered by B id and divided into parts."""
    place = np.repeat(np.arange(len(links)), [len(own) // 8 for own in links])
    records = np.sort(np.frombuffer(b"".join(links), "<i8") << PLACE_BITS | place)
    first = np.flatnonzero(np.append(True, records[1:] != records[:-1]))
    times, records = np.diff(np.append(first, len(records))), records[first]
    part = (records >> (PLACE_BITS + ID_BITS)) % PARTS
    rows = []
    for number in np.unique(part).tolist():
        own, n = records[part == number], times[part == number]
        pair = own >> PLACE_BITS
        starts = np.flatnonzero(np.append(True, pair[1:] != pair[:-1]))
        pairs = pack_arrays(np.diff(pair[starts], prepend=0), np.add.reduceat(n, starts))
        rows.append((run, number, pairs, pack_arrays(np.diff(own, prepend=0), n)))
    return pd.DataFrame(rows, columns=["run", "part", "pairs", "records"]).assign(groups_sha256=None)


def _spill(docs: DataFrame, path_a: str, path_b: str) -> DataFrame:
    """One row per document, and one per part of each run of pair-document records."""
    names = [part.split()[0] for part in SPILL_SCHEMA.split(", ")]

    def spill(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        align = aligner(path_a, path_b).align
        run, links, held = TaskContext.get().partitionId() << 32, [], 0
        for batch in batches:
            for at in range(0, len(batch), 64):
                part = batch.iloc[at : at + 64]
                measures, pairs, digests = zip(*align([t if isinstance(t, str) else "" for t in part["text"]]))
                rows = pd.DataFrame(list(measures), columns=MEASURES)
                rows = rows.assign(doc_id=part["doc_id"].astype("Int64").array, groups_sha256=digests, run=run)
                yield rows.assign(place=np.arange(len(links), len(links) + len(part))).reindex(columns=names)
                links += pairs
                held += sum(map(len, pairs)) // 8
                if held >= RUN_LINKS or len(links) > RUN_DOCS - 64:
                    yield sorted_run(run, links).reindex(columns=names)
                    run, links, held = run + 1, [], 0
        if held:
            yield sorted_run(run, links).reindex(columns=names)

    return docs.select(F.col("doc_id").cast("long"), F.col("text")).mapInPandas(spill, SPILL_SCHEMA)


def read_pairs(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """The ordered pairs of a run and how often each is linked."""
    steps, counts = unpack_arrays(data, 2)
    return np.cumsum(steps), counts


def merge_pairs(runs: list[bytes]) -> bytes:
    """Merge ordered runs with a heap, adding up the counts of equal pairs."""

    def stream(data: bytes) -> Iterator[tuple[int, int]]:
        pairs, counts = read_pairs(data)
        for at in range(0, len(pairs), 4096):
            yield from zip(pairs[at : at + 4096].tolist(), counts[at : at + 4096].tolist())

    pairs, totals = [], []
    for pair, count in heapq.merge(*map(stream, runs)):
        if pairs and pairs[-1] == pair:
            totals[-1] += count
        else:
            pairs.append(pair)
            totals.append(count)
    return pack_arrays(np.diff(np.array(pairs, np.int64), prepend=0), np.array(totals, np.int64))


def count_pairs(runs: DataFrame) -> DataFrame:
    """Merge all runs of each part into one, ``FAN_IN`` or so at a time, so that no task holds more."""

    def merge(rows: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"part": rows["part"].iloc[:1], "run": rows["next"].iloc[:1], "pairs": [merge_pairs(list(rows["pairs"]))]})

    runs = runs.select("part", "run", "pairs")
    left = runs.select("run").distinct().count()
    while left > 1:
        left = -(-left // FAN_IN)
        grouped = runs.withColumn("next", F.pmod(F.xxhash64("run"), F.lit(left))).groupBy("part", "next")
        runs = written(grouped.applyInPandas(merge, RUN_SCHEMA), "merged-pairs")
    return runs


def contributions(runs: DataFrame, totals: DataFrame) -> DataFrame:
    """``run, place, n_best, count_sum``: what every document's links come to, given the corpus-wide counts.

    Totals are ordered by B id, so each B id's highest count is that of a
    stretch. Runs of one part are dealt to slices that each get a copy of its totals.
    """
    slices = -(-runs.select("run").distinct().count() // FAN_IN) or 1

    def weigh(runs: pd.DataFrame, totals: pd.DataFrame) -> pd.DataFrame:
        found = [pd.DataFrame({"run": [], "place": [], "n_best": [], "count_sum": []}, dtype=np.int64)]
        if len(runs):
            pairs, counts = read_pairs(totals["pairs"].iloc[0])
            side = pairs >> ID_BITS
            starts = np.flatnonzero(np.append(True, side[1:] != side[:-1]))
            highest = np.repeat(np.maximum.reduceat(counts, starts), np.diff(np.append(starts, len(pairs))))
            best = counts == highest
            for run, data in zip(runs["run"], runs["records"]):
                steps, n = unpack_arrays(data, 2)
                records = np.cumsum(steps)
                place, at = records & ((1 << PLACE_BITS) - 1), np.searchsorted(pairs, records >> PLACE_BITS)
                order = np.argsort(place, kind="stable")
                firsts = np.flatnonzero(np.append(True, np.diff(place[order]) > 0))
                add = lambda values: np.add.reduceat(values[order], firsts)
                found.append(
                    pd.DataFrame(
                        {"run": run, "place": place[order][firsts], "n_best": add(n * best[at]), "count_sum": add(n * counts[at])}
                    )
                )
        return pd.concat(found)

    runs = runs.select("part", "run", "records", F.pmod(F.xxhash64("run"), F.lit(slices)).alias("slice"))
    totals = totals.select("part", "pairs", F.explode(F.expr(f"sequence(0L, {slices - 1}L)")).alias("slice"))
    weighed = runs.groupBy("part", "slice").cogroup(totals.groupBy("part", "slice"))
    weighed = weighed.applyInPandas(weigh, "run long, place int, n_best long, count_sum long")
    return weighed.groupBy("run", "place").agg(F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum"))


def align_documents(docs: DataFrame, path_a: str, path_b: str) -> DataFrame:
    """Compare a byte-level tokenizer A with a sentence-piece one B on every ``doc_id, text`` row.

    Both read the text behind one space. Bytes at which tokens of both end divide
    it into groups; an A and a B token are linked where they overlap. Returns the
    numbers of tokens, groups and links, a digest of the groups, ``n_best``, the
    links whose pair is the most frequent one of its B token in all documents,
    and ``count_sum``, the corpus-wide counts of the links' pairs, added up.

    Texts that are NULL or empty, or whose tokens don't give their bytes back,
    have no tokens and zeros throughout. Repeated rows are counted each, a NULL id
    stays NULL, other columns are ignored, and an empty table gives no rows.
    """
    spilled = written(_spill(docs, path_a, path_b), "token-links")
    runs = spilled.where("part IS NOT NULL")
    found = spilled.where("part IS NULL").select("run", "place", "doc_id", *MEASURES, "groups_sha256")
    found = found.join(contributions(runs, count_pairs(runs)), ["run", "place"], "left")
    return found.fillna(0, ["n_best", "count_sum"]).select("doc_id", *MEASURES, "n_best", "count_sum", "groups_sha256")


def aligned_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Byte-level BPE against sentence pieces on all documents of the folder."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return align_documents(docs, tokenizer_path("byte_bpe_50k.json"), tokenizer_path("piece_bpe_32k.model"))
