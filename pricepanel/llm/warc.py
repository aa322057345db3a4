"""Web archives (WARC): writing pages with revisit records, and reading damaged archives.

Archives hold one gzip member per record, so a reader can start at any member.
A page whose payload another record already holds becomes a revisit record
that names it.

The reader checks every record: the member's checksum, the version line and
length, and the payload digest. After a failed check it searches for the next
valid member or version line, goes on from there, and reports the bytes it
passed over as a gap. It does so inside a member as well, and of a damaged or
cut off one it reads what can be unpacked.
"""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricepanel.llm.scratch import Scratch

VERSION = b"WARC/1."
MEMBER = b"\x1f\x8b\x08"
GAP = "gap"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
# Compressed bytes unpacked at a time, as zlib copies all that follow a member; a power of 16.
_PIECE = 1 << 16
_START = re.compile(rb"\x1f\x8b\x08|WARC/1\.")
_NAME = "<urn:record:{}>"


def _digest(payload: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _gzip(data: bytes) -> bytes:
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    return packer.compress(data) + packer.flush()


def format_record(name: str | None, url: str | None, payload: bytes, refers_to: str | None, date: str) -> bytes:
    """One gzip member with the record of a page, or its revisit record."""
    block = _HTTP if refers_to is not None else _HTTP + payload
    head = [
        "WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}", f"WARC-Record-ID: {_NAME.format(name or '')}", f"WARC-Date: {date}",
        f"WARC-Payload-Digest: {_digest(payload)}", f"X-Payload-Length: {len(payload)}", "Content-Type: application/http;msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    if url is not None:
        head.append("WARC-Target-URI: " + re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url))
    if refers_to is not None:
        head += [f"WARC-Refers-To: {_NAME.format(refers_to)}", f"WARC-Profile: {REVISIT_PROFILE}"]
    return _gzip("\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n")


def _write_members(date: str):
    """Each page's member without its last byte, which is always zero and is written as the row separator."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 200):
                members = []
                for row in batch.slice(at, 200).to_pylist():
                    member = format_record(row["name"], row["url"], (row["html"] or "").encode(), row["refers_to"], date)
                    if member[-1]:  # the size's high byte, from 16 MB on: an empty member ends in zero
                        member += _gzip(b"")
                    members.append(member[:-1])
                raw = pa.array(members, pa.binary())
                yield pa.record_batch([pa.StringArray.from_buffers(len(raw), raw.buffers()[1], raw.buffers()[2])], ["value"])

    return run


def write_archives(
    pages: DataFrame, path: str, min_revisit_bytes: int = 1000, date: str = "2025-01-01T00:00:00Z",
    id_col: str = "page_id", url_col: str = "url", html_col: str = "html",
) -> None:
    """Write one record per page to archives under the new folder ``path``, one archive a task.

    Of pages with equal payloads of at least ``min_revisit_bytes``, the one with
    the largest id is a response and the others revisit it. A null page has an
    empty payload, a null url no target, and a null id an empty record name,
    which is read back as null. Rows that repeat that id are responses too. Other columns are not read.
    """
    scratch = Scratch(pages.sparkSession, "archive-index")
    rows = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"), F.col(html_col).alias("html")).withColumn(
        "digest", F.when(F.octet_length("html") >= min_revisit_bytes, F.sha1("html"))
    )
    originals = scratch.save(
        rows.where("digest is not null").groupBy("digest").agg(F.max("id").alias("original"), F.count("*").alias("n")).where("n > 1").drop("n"),
        "originals",
    )
    refers_to = F.when(~F.col("original").eqNullSafe(F.col("id")), F.col("original").cast("string"))
    records = rows.join(originals, "digest", "left").select(F.col("id").cast("string").alias("name"), "url", "html", refers_to.alias("refers_to"))
    records.mapInArrow(_write_members(date), "value string").write.option("lineSep", "\0").text(path)


@dataclass
class Record:
    """A record found at ``offset``, or a gap of quarantined bytes; inside a member, both have the member's place.

    ``verified`` tells that a checksum or digest confirms the record.
    """

    offset: int
    length: int
    kind: str
    headers: dict[str, str] = field(default_factory=dict)
    payload: bytes | None = None
    verified: bool = False


def _parse(data: bytes, at: int) -> tuple[Record, int] | None:
    """The record whose version line is at ``at``, and where it ends; None if a check fails."""
    head_end = data.find(b"\r\n\r\n", at)
    if not data.startswith(VERSION, at) or head_end < 0:
        return None
    lines = data[at:head_end].decode("utf-8", "replace").split("\r\n")[1:]
    if not all(":" in line or line[:1] in " \t" for line in lines):  # cut off, and another record follows
        return None
    headers = {k.strip().lower(): v.strip() for k, _, v in (line.partition(":") for line in lines)}
    size = headers.get("content-length", "")
    if not size.isdecimal():
        return None
    end = head_end + 4 + int(size)
    if data[end : end + 4] != b"\r\n\r\n":
        return None
    block, kind = data[head_end + 4 : end], headers.get("warc-type", "")
    payload = block.partition(b"\r\n\r\n")[2] if headers.get("content-type", "").startswith("application/http") else block
    claimed = headers.get("warc-payload-digest", "")
    digested = kind != "revisit" and claimed.startswith("sha1:")
    if digested and claimed != _digest(payload):
        return None
    return Record(at, end + 4 - at, kind, headers, None if kind == "revisit" else payload, digested), end + 4


def _unpack(data: bytes, at: int) -> tuple[bytes, int | None]:
    """The content of the member at ``at`` as far as it can be unpacked, and its end; None if it is damaged or cut off."""
    unpacker, pieces, end = zlib.decompressobj(31), [], at
    try:
        while end < len(data) and not unpacker.eof:
            piece = data[end : end + _PIECE]
            pieces.append(unpacker.decompress(piece))
            end += len(piece)
        return b"".join(pieces), end - len(unpacker.unused_data) if unpacker.eof else None
    except zlib.error:
        unpacker, pieces, size = zlib.decompressobj(31), [], _PIECE
    while size:  # an error loses the piece's content, so the piece is tried again in smaller ones
        before = unpacker.copy()
        try:
            pieces.append(unpacker.decompress(data[at : at + size]))
            at += size
        except zlib.error:
            unpacker, size = before, size // 16
    return b"".join(pieces), None


def _packed_size(data: bytes, at: int, size: int) -> int:
    """How many bytes of the member at ``at`` hold the first ``size`` bytes of its content."""
    unpacker, end, left = zlib.decompressobj(31), at, size - 1  # one less, so that damage right behind them isn't reached
    while left > 0:
        piece = data[end : end + _PIECE]
        left -= len(unpacker.decompress(piece, left))
        end += len(piece) - len(unpacker.unconsumed_tail)
    return end - at


def _records_at(data: bytes, at: int) -> tuple[list[Record], int] | None:
    """The records of the member or plain record at ``at``, and where it ends; None if a check fails."""
    if not data.startswith(MEMBER, at):
        found = _parse(data, at)
        return found and ([found[0]], found[1])
    text, end = _unpack(data, at)
    whole, inner, lost, records = end is not None, 0, 0, []
    while inner < len(text):
        found = _parse(text, inner)
        if found:
            if lost < inner:
                records.append(Record(at, 0, GAP))
            records.append(found[0])
            inner = lost = found[1]
        else:
            start = text.find(VERSION, inner + 1)
            inner = start if start >= 0 else len(text)
    if not records and (text or not whole):
        return None
    if not whole:  # what follows the last record is searched like any other damage
        end = at + _packed_size(data, at, lost)
    elif lost < len(text):
        records.append(Record(at, 0, GAP))
    for record in records:
        record.offset, record.length, record.verified = at, end - at, record.kind != GAP and (whole or record.verified)
    return records, end


def salvage(data: bytes) -> Iterator[Record]:
    """All valid records of an archive, in order, and the gaps between them."""
    at = lost = 0
    while at < len(data):
        found = _records_at(data, at)
        if found:
            if lost < at:
                yield Record(lost, at - lost, GAP)
            yield from found[0]
            at = lost = found[1]
        else:
            start = _START.search(data, at + 1)
            at = start.start() if start else len(data)
    if lost < len(data):
        yield Record(lost, len(data) - lost, GAP)


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["archive", "offset", "length", "record_type", "record_id", "url", "refers_to", "payload_bytes", "payload_digest", "payload", "verified"]
    kinds = [pa.string(), pa.int64(), pa.int64(), pa.string(), pa.string(), pa.string(), pa.string(), pa.int64(), pa.string(), pa.binary(), pa.bool_()]

    def named(text: str | None) -> str | None:
        return re.sub(r"^<(urn:record:)?|>$", "", text) or None if text else None

    def row(archive: str, r: Record) -> tuple:
        size = r.headers.get("x-payload-length", "") if r.payload is None else str(len(r.payload))
        claimed = r.headers.get("warc-payload-digest", "").removeprefix("sha1:")
        digest = hashlib.sha1(r.payload).hexdigest() if r.payload is not None else base64.b32decode(claimed).hex() if re.fullmatch("[A-Z2-7]{32}", claimed) else None
        return (archive, r.offset, r.length, r.kind, named(r.headers.get("warc-record-id")), r.headers.get("warc-target-uri"),
                named(r.headers.get("warc-refers-to")), int(size) if size.isdecimal() else None, digest, r.payload, r.verified)

    for batch in batches:
        for archive, content in zip(batch.column("path"), batch.column("content")):
            rows: list[tuple] = []
            for record in salvage(content.as_py()):
                rows.append(row(archive.as_py(), record))
                if len(rows) == 200:
                    yield pa.record_batch([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)
                    rows = []
            if rows:
                yield pa.record_batch([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """The records of all archives under ``path``, gzip or plain, and a row of type ``gap`` per stretch of lost bytes.

    Columns: ``archive``, ``offset`` and ``length`` in it, ``record_type``,
    ``record_id``, ``url``, ``refers_to``, ``payload_bytes``, ``payload_digest``
    (SHA-1 as hex; for revisits as recorded), ``payload`` (null for revisits)
    and ``verified``: false where neither the member's checksum nor a digest
    confirms the record, as it can be in a damaged member. Records and gaps
    inside a member have the member's offset and length. A task holds one
    archive in memory at a time; an empty archive gives no rows.
    """
    files = spark.read.format("binaryFile").load(path).select("path", "content")
    return files.mapInArrow(
        _read,
        "archive string, offset bigint, length bigint, record_type string, record_id string, url string, refers_to string, "
        "payload_bytes bigint, payload_digest string, payload binary, verified boolean",
    )
