"""WARC archives in which repeated payloads are stored once and revisited."""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from indexlake.llm.tables import scratch_folder, written

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
# Bytes in one archive file at most, unless a single record is longer. This bounds what a reading task holds.
FILE_BYTES = 64 << 20
READ_BYTES = 1 << 14
EMPTY_MEMBER = gzip.compress(b"", mtime=0)
UNSAFE_IN_HEADER = re.compile(r"[\x00-\x20\x7f]")
HEXADECIMAL, BASE32 = "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"

RECORDS_SCHEMA = (
    "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long, url string"
)


def payload_digest(payload: Column) -> Column:
    """Upper-case base32 SHA-1 of a text's UTF-8 bytes: each 40 bits are 10 hexadecimal and 8 base-32 digits."""
    digits = F.sha1(payload.cast("binary"))
    parts = [F.lpad(F.conv(F.substring(digits, at, 10), 16, 32), 8, "0") for at in (1, 11, 21, 31)]
    return F.translate(F.concat(*parts), HEXADECIMAL, BASE32)


def resolve_revisits(pages: DataFrame, minimum_bytes: int = 0) -> DataFrame:
    """Add ``payload_digest``, ``record_type`` and ``refers_to`` to ``page_id, url, payload`` rows.

    Of the pages with equal payloads of at least ``minimum_bytes``, the one with
    the largest id is the response and the others revisit it. Only digests and
    ids are shuffled to find repeats, and payloads meet the result by page id
    as well, so a payload that a third of all pages share isn't gathered in one
    place. A repeated id with the same
    payload gives two responses; pages without an id are responses unless
    another page has their payload.
    """
    digested = pages.withColumn("payload_digest", payload_digest(F.col("payload")))
    digests = digested.where(F.octet_length("payload") >= minimum_bytes).select("page_id", "payload_digest")
    digests = written(digests, "payload-digests")
    repeats = digests.groupBy("payload_digest").agg(F.max("page_id").alias("refers_to"), F.count("*").alias("n"))
    repeats = repeats.where("n > 1 AND refers_to IS NOT NULL").drop("n")
    revisits = digests.join(repeats, "payload_digest").where(~F.col("page_id").eqNullSafe(F.col("refers_to")))
    revisits = written(revisits.distinct(), "revisits").alias("revisits")
    same_page = F.col("pages.page_id").eqNullSafe(F.col("revisits.page_id"))
    same_payload = F.col("pages.payload_digest") == F.col("revisits.payload_digest")
    kind = F.when(F.col("refers_to").isNull(), "response").otherwise("revisit")
    return (
        digested.alias("pages")
        .join(revisits, same_page & same_payload, "left")
        .select("pages.*", kind.alias("record_type"), "refers_to")
    )


def _record_id(page_id) -> str:
    return f"<urn:x-page:{'' if pd.isna(page_id) else int(page_id)}>"


def warc_record(page_id, url, payload: str, digest: str, kind: str, refers_to, captured: str) -> bytes:
    """One gzip member holding a WARC record; a revisit has the page's HTTP header only."""
    body = payload.encode("utf-8", "surrogatepass")
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(body)}\r\n\r\n".encode()
    block = http + body if kind == "response" else http
    target = UNSAFE_IN_HEADER.sub(lambda m: f"%{ord(m[0]):02X}", url or "") or _record_id(page_id)[1:-1]
    fields = {
        "WARC-Type": kind,
        "WARC-Record-ID": _record_id(page_id),
        "WARC-Date": captured,
        "WARC-Target-URI": target,
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if kind == "revisit":
        fields |= {"WARC-Refers-To": _record_id(refers_to), "WARC-Profile": REVISIT_PROFILE}
    head = "WARC/1.1\r\n" + "".join(f"{name}: {value}\r\n" for name, value in fields.items())
    return gzip.compress(head.encode() + b"\r\n" + block + b"\r\n\r\n", 6, mtime=0)


def write_archives(resolved: DataFrame, folder: str, captured: datetime | None = None) -> None:
    """Write one WARC record per row, each a gzip member of its own, as archive tools expect.

    Each task begins a new archive file, in the next ``archive=`` folder, where
    the current one would exceed ``FILE_BYTES``.
    Spark's text writer commits the files, so a lost task leaves nothing behind.
    It ends every row with a separator. That is a zero byte here, which stands
    for the last byte of the member: the highest byte of the record's size, and
    zero below 16 MiB. After a longer record an empty member supplies it.
    """
    date = (captured or datetime.now(timezone.utc)).strftime("%Y-%m-%dT%H:%M:%SZ")
    columns = ["page_id", "url", "payload", "payload_digest", "record_type", "refers_to"]

    def records(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        archive = used = 0
        for batch in batches:
            for at in range(0, len(batch), 100):
                found = []
                for row in batch.iloc[at : at + 100].itertuples(index=False, name=None):
                    member = warc_record(*row, date)
                    member += EMPTY_MEMBER if member[-1] else b""
                    if used and used + len(member) > FILE_BYTES:
                        archive, used = archive + 1, 0
                    used += len(member)
                    found.append((member[:-1], archive))
                yield pd.DataFrame(found, columns=["record", "archive"])

    rows = resolved.select(*columns).mapInPandas(records, "record binary, archive int")
    rows = rows.select(F.col("record").cast("string"), "archive")
    rows.write.partitionBy("archive").option("lineSep", "\0").text(folder)


def members(data: bytes) -> Iterator[bytes]:
    """The content of each gzip member in turn.

    The archive is read in short stretches, because the decompressor copies
    whatever of its input lies behind the member's end.
    """
    view, at = memoryview(data), 0
    while at < len(view):
        unzip, parts = zlib.decompressobj(wbits=31), []
        while not unzip.eof:
            stretch = view[at : at + READ_BYTES]
            if not stretch:
                raise ValueError("the archive ends within a record")
            parts.append(unzip.decompress(stretch))
            at += len(stretch) - len(unzip.unused_data)
        if content := b"".join(parts):
            yield content


def parse_record(record: bytes) -> tuple:
    """``page_id, payload_bytes, payload_digest, record_type, refers_to, url`` of a record written here."""
    head, _, block = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    page = lambda name: int(x) if (x := fields.get(name, "").rpartition(":")[2].rstrip(">")) else None
    http, _, payload = block[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    length = int(http.rpartition(b": ")[2])
    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    if fields["WARC-Type"] == "response":
        if base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest or len(payload) != length:
            raise ValueError(f"damaged payload in record {fields['WARC-Record-ID']}")
    return page("WARC-Record-ID"), length, digest, fields["WARC-Type"], page("WARC-Refers-To"), fields["WARC-Target-URI"]


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """The records of all archives in the folder; a damaged response fails the read."""
    names = [part.split()[0] for part in RECORDS_SCHEMA.split(", ")]

    def parse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for content in batch["content"]:
                frame = pd.DataFrame([parse_record(r) for r in members(content)], columns=names)
                yield frame.astype({"page_id": "Int64", "refers_to": "Int64"})

    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(folder)
    return files.select("content").mapInPandas(parse, RECORDS_SCHEMA)


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every page of the folder to WARC archives without repeated payloads, and read them back."""
    pages = spark.read.parquet(f"{data_dir}/pages.parquet")
    folder = scratch_folder(spark, "warc")
    payload = F.coalesce("html", F.lit("")).alias("payload")
    write_archives(resolve_revisits(pages.select("page_id", "url", payload)), folder)
    return read_archives(spark, folder).drop("url")
