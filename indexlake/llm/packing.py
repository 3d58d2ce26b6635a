"""Packing of documents into training sequences of several context sizes."""

from __future__ import annotations

import zlib
from collections import deque
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from indexlake.llm.tokens import encoder, tokenizer_path

WINDOWS = (4096, 2048, 1024, 512)
STEP_TOKENS = 65_536
# Token ids that one task holds back while it looks for pieces that fit.
BUFFER_TOKENS = 1 << 20
END_OF_TEXT = 2

PIECES_SCHEMA = (
    "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, "
    "sequence_id long, offset long, window int, step_id long"
)


class WindowPacker:
    """Fills windows of several sizes from a stream of documents, in bounded memory.

    A document longer than the largest window fills whole windows; what is left
    of it joins the tier of the smallest window that holds it. Long windows are
    packed first and their gaps take pieces of the shorter tiers, the last piece
    being cut to fit, so that every window is full. What remains at the end is
    cut into windows of smaller powers of two, which need no padding either.

    Windows of one size are dealt to steps of equal token counts.
    """

    def __init__(self, windows: tuple[int, ...], step_tokens: int, first_id: int):
        self.windows = windows
        self.step_tokens = step_tokens
        self.tiers: dict[int, deque] = {w: deque() for w in windows}
        self.pending = 0
        self.next_sequence = self.next_step = first_id
        self.open_steps: dict[int, tuple[int, int]] = {}
        self.rows: list[tuple] = []

    def add(self, doc_id, ids: np.ndarray) -> None:
        largest, start = self.windows[0], 0
        while len(ids) - start >= largest:
            self._emit(largest, [(doc_id, ids, start, start + largest)])
            start += largest
        if start < len(ids):
            self._queue((doc_id, ids, start, len(ids)))

    def _queue(self, piece: tuple) -> None:
        length = piece[3] - piece[2]
        self.tiers[min(w for w in self.windows if w >= length)].append(piece)
        self.pending += length

    def _take(self, room: int) -> tuple:
        """A piece for a gap: from the longest tier that surely fits, else cut from the shortest one."""
        tier = next((w for w in self.windows if w <= room and self.tiers[w]), None)
        tier = tier or next(w for w in reversed(self.windows) if self.tiers[w])
        doc_id, ids, start, end = self.tiers[tier].popleft()
        self.pending -= end - start
        if end - start > room:
            self._queue((doc_id, ids, start + room, end))
            end = start + room
        return doc_id, ids, start, end

    def pack(self, last: bool = False) -> None:
        """Fill windows while the held pieces suffice; with ``last``, place everything."""
        for window in self.windows:
            while self.tiers[window] and self.pending >= window:
                self._fill(window, self.tiers[window].popleft())
        while last and self.pending:
            self._fill(1 << (self.pending.bit_length() - 1), None)

    def _fill(self, window: int, first: tuple | None) -> None:
        pieces, room = [], window
        if first:
            pieces, room = [first], window - (first[3] - first[2])
            self.pending -= first[3] - first[2]
        while room:
            pieces.append(self._take(room))
            room -= pieces[-1][3] - pieces[-1][2]
        self._emit(window, pieces)

    def _emit(self, window: int, pieces: list[tuple]) -> None:
        step, room = self.open_steps.get(window, (0, 0))
        if room < window:
            step, room = self.next_step, max(self.step_tokens, window)
            self.next_step += 1
        self.open_steps[window] = (step, room - window)
        offset = 0
        for doc_id, ids, start, end in pieces:
            crc = zlib.crc32(ids[start:end])
            self.rows.append((doc_id, start, end - start, crc, len(ids), self.next_sequence, offset, window, step))
            offset += end - start
        self.next_sequence += 1

    def take_rows(self) -> pd.DataFrame:
        names = [part.split()[0] for part in PIECES_SCHEMA.split(", ")]
        rows, self.rows = self.rows, []
        return pd.DataFrame(rows, columns=names).astype({"doc_id": "Int64"})


def pack_documents(
    docs: DataFrame,
    tokenizer: str,
    windows: tuple[int, ...] = WINDOWS,
    step_tokens: int = STEP_TOKENS,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Pack all documents into full sequences; returns one row per piece of a document.

    Every task packs the documents that it reads, so nothing is shuffled and a
    lost task is repeated alone. ``windows`` are powers of two, largest first.
    A document's ids are those of its text and a closing id; a NULL or empty
    text has the closing id alone. Repeated rows are packed each on their own,
    a NULL key stays NULL, other columns are ignored, and no rows give none.
    """

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode = encoder(tokenizer).encode
        packer = WindowPacker(windows, step_tokens, TaskContext.get().partitionId() << 36)
        end = np.array([END_OF_TEXT], "<u4").tobytes()
        for batch in batches:
            for at in range(0, len(batch), 256):
                part = batch.iloc[at : at + 256]
                keys = [None if pd.isna(k) else int(k) for k in part["key"]]
                texts = [t if isinstance(t, str) else None for t in part["text"]]
                for doc_id, ids in zip(keys, encode(texts)):
                    packer.add(doc_id, np.frombuffer(ids + end, "<u4"))
                if packer.pending >= BUFFER_TOKENS:
                    packer.pack()
                yield packer.take_rows()
        packer.pack(last=True)
        yield packer.take_rows()

    chosen = docs.select(F.col(key).cast("long").alias("key"), F.col(text).cast("string").alias("text"))
    return chosen.mapInPandas(pack, PIECES_SCHEMA)


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents of the folder, packed into sequences of up to 4096 tokens."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return pack_documents(docs, tokenizer_path("word_bpe_49k.json"))
