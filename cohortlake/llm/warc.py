"""Web archives: WARC files with one compressed member per record, and a reader that survives damage.

The writer stores every payload once. Of records with the same payload the one
with the smallest page id is a ``response``; the others are ``revisit``
records that refer to it. Payloads under ``SMALLEST_SHARED`` bytes are always
stored. Spark writes the files, so the folder may be in any store it knows;
each file holds about ``FILE_BYTES`` or one larger record.

The reader checks every record: compressed members must decompress with the
right checksum, headers must be complete, the block must have the length that
they state and, for responses, the digest that they state. After a failed check it
searches for the next version line, also inside a member and in what could be
unpacked of a damaged one, or for the next member, and goes on from there. What it skips is reported as a gap with its
place, so nothing is lost without notice.

Odd rows: a NULL payload is empty. NULL urls are left out of the header. A
page without an id stores its payload, unless a page with an id has the same.
Rows that repeat the smallest id all store it. An empty table gives a folder
without archives. Only the id, url and payload columns are read, so other
columns may have any names.
"""

from __future__ import annotations

import hashlib
import re
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SMALLEST_SHARED = 100
FILE_BYTES = 16 << 20
_VERSION = b"WARC/1.1\r\n"
_ANY_VERSION = re.compile(rb"WARC/1\.[01]\r\n")
_MEMBER = b"\x1f\x8b\x08"
_RECORD_ID = re.compile(r"<urn:page:(-?\d*)>")
#: A compressed member without content, which Spark puts at the end of each file.
_EMPTY_MEMBER = zlib.compressobj(9, zlib.DEFLATED, 31).flush()


def _record(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None) -> bytes:
    headers = [f"WARC-Type: {'response' if refers_to is None else 'revisit'}", f"WARC-Record-ID: <urn:page:{'' if page_id is None else page_id}>"]
    if url is not None:
        headers.append("WARC-Target-URI: " + re.sub(r"\s", "%20", url))
    headers += ["WARC-Date: 1970-01-01T00:00:00Z", f"WARC-Payload-Digest: sha256:{digest}", "Content-Type: text/html; charset=utf-8"]
    block = payload
    if refers_to is not None:
        headers += ["WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest", f"WARC-Refers-To: <urn:page:{refers_to}>", f"X-Payload-Length: {len(payload)}"]
        block = b""
    headers.append(f"Content-Length: {len(block)}")
    return _VERSION + "\r\n".join(headers).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def write_archives(pages: DataFrame, folder: str, id_col: str = "page_id", url_col: str = "url", payload_col: str = "html") -> None:
    """Write one record for each page to compressed archives in ``folder``."""
    payload = F.coalesce(F.col(f"`{payload_col}`"), F.lit(""))
    rows = pages.select(F.col(f"`{id_col}`").cast("long").alias("id"), F.col(f"`{url_col}`").cast("string").alias("url"), payload.alias("payload"), F.sha2(payload, 256).alias("digest"))
    shared = rows.where(F.octet_length("payload") >= SMALLEST_SHARED).groupBy(F.col("digest").alias("of")).agg(F.min("id").alias("least"), F.count("*").alias("n")).where("n > 1").select("of", "least")
    linked = rows.join(shared, F.col("digest") == F.col("of"), "left")
    refers_to = F.when(~F.col("id").eqNullSafe(F.col("least")), F.col("least"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        members: list[bytes] = []
        size = 0
        for batch in batches:
            for i in range(batch.num_rows):
                page_id, url, payload, digest, original = (column[i].as_py() for column in batch.columns)
                packer = zlib.compressobj(4, zlib.DEFLATED, 31)
                members.append(packer.compress(_record(page_id, url, payload.encode(), digest, original)) + packer.flush())
                size += len(members[-1])
                if size >= FILE_BYTES:
                    yield pa.RecordBatch.from_pydict({"value": [b"".join(members)]})
                    members, size = [], 0
        if members:
            yield pa.RecordBatch.from_pydict({"value": [b"".join(members)]})

    files = linked.select("id", "url", "payload", "digest", refers_to.alias("refers_to")).mapInArrow(run, "value binary")
    writer = files.select(F.col("value").cast("string")).write.option("maxRecordsPerFile", 1)
    writer.option("encoding", "ISO-8859-1").option("lineSep", _EMPTY_MEMBER.decode("latin-1")).text(folder)


def _parse(data: bytes, start: int) -> tuple[dict[str, str], bytes, int] | None:
    """Headers, block and end of the record at ``start``; None if it fails a check."""
    version = _ANY_VERSION.match(data, start)
    end = data.find(b"\r\n\r\n", start)
    if not version or end < 0:
        return None
    headers = {}
    for line in data[version.end() : end].decode("utf-8", "replace").split("\r\n"):
        name, colon, value = line.partition(":")
        if not colon:
            return None
        headers[name.strip().lower()] = value.strip()
    length = headers.get("content-length", "")
    if not (length.isascii() and length.isdigit()):
        return None
    block = data[end + 4 : end + 4 + int(length)]
    end += 4 + int(length)
    if len(block) != int(length) or data[end : end + 4] != b"\r\n\r\n":
        return None
    digest = headers.get("warc-payload-digest", "")
    if headers.get("warc-type") == "response" and digest.startswith("sha256:") and hashlib.sha256(block).hexdigest() != digest[7:]:
        return None
    return headers, block, end + 4


def _member(data: bytes, start: int) -> tuple[bytes, int, bool]:
    """Content and end of the compressed member at ``start``, and whether it is whole; else the content up to the damage."""
    unpacker, parts, at = zlib.decompressobj(31), [], start
    try:
        while not unpacker.eof and at < len(data):  # in steps, as what follows the member is copied
            parts.append(unpacker.decompress(data[at : at + 16384]))
            at += 16384
    except zlib.error:
        # The failed step returned nothing: repeat it byte by byte.
        unpacker, parts = zlib.decompressobj(31), []
        try:
            for k in range(start, at, 16384):
                parts.append(unpacker.decompress(data[k : k + 16384]))
            for k in range(at, min(at + 16384, len(data))):
                parts.append(unpacker.decompress(data[k : k + 1]))
        except zlib.error:
            pass
        return b"".join(parts), at, False
    return b"".join(parts), min(at, len(data)) - len(unpacker.unused_data), unpacker.eof


def _places(data: bytes, start: int, sizes: list[int]) -> list[int]:
    """How far the member at ``start`` must be read to unpack each of the ascending ``sizes``."""
    unpacker, at, done, rest, places = zlib.decompressobj(31), start, 0, b"", []
    for size in sizes:
        while done < size:
            if not rest:
                rest = data[at : at + 16384]
                at += len(rest)
            done += len(unpacker.decompress(rest, size - done))
            rest = unpacker.unconsumed_tail
        places.append(at - len(rest))
    return places


def _records_in(content: bytes, whole: bool) -> list[tuple[int, int, dict[str, str], bytes]]:
    """``(start, end, headers, block)`` of the sound records in a member's content.

    Without the member's checksum, the last record must have a digest that
    matches, as must one before it: what was unpacked after that may be wrong.
    """
    found, at = [], 0
    while version := _ANY_VERSION.search(content, at):
        at = version.start()
        if record := _parse(content, at):
            headers, block, end = record
            found.append((at, end, headers, block))
            at = end
        else:
            at += 1
    while found and not whole and not (found[-1][2].get("warc-type") == "response" and found[-1][2].get("warc-payload-digest", "").startswith("sha256:")):
        found.pop()
    return found


def salvage(data: bytes) -> Iterator[tuple[int, int, dict[str, str] | None, bytes]]:
    """``(start, end, headers, block)`` of every sound record; headers are None for a skipped gap.

    Places are byte positions in ``data``. Compressed and plain records may follow each other.
    The records of a whole member all have the member's place. In a damaged
    one, each record and gap has the place of its own compressed bytes.
    """
    at = gap = 0
    while at < len(data):
        if data.startswith(_MEMBER, at):
            content, end, whole = _member(data, at)
            found = _records_in(content, whole)
            if found or (whole and not content):
                if gap < at:
                    yield gap, at, None, b""
                borders = [0, *(x for start, stop, _, _ in found for x in (start, stop)), len(content) if whole else found[-1][1]]
                if whole and borders[::2] == borders[1::2]:
                    for _, _, headers, block in found:
                        yield at, end, headers, block
                else:
                    places = _places(data, at, borders)
                    if whole:
                        places[-1] = end
                    for k in range(0, len(places), 2):
                        if borders[k] < borders[k + 1]:
                            yield places[k], places[k + 1], None, b""
                        if k // 2 < len(found):
                            yield places[k + 1], places[k + 2], *found[k // 2][2:]
                    end = places[-1]
                at = gap = end
                continue
        elif record := _parse(data, at):
            if gap < at:
                yield gap, at, None, b""
            yield at, record[2], *record[:2]
            at = gap = record[2]
            continue
        version = _ANY_VERSION.search(data, at + 1)
        at = min((x for x in (data.find(_MEMBER, at + 1), version.start() if version else -1) if x >= 0), default=len(data))
    if gap < at:
        yield gap, at, None, b""


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """All records and gaps of the archives in ``folder``.

    Records have ``record_type``, ``page_id``, ``url``, ``payload_bytes``,
    ``payload_digest``, ``refers_to`` and ``payload`` (NULL for revisits).
    Gaps have the type ``damaged``. Both have ``file``, ``start`` and ``end``.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file, content in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                rows, size = [], 0
                for start, end, headers, block in salvage(content.as_py()):
                    if headers is None:
                        rows.append({"record_type": "damaged", "file": file, "start": start, "end": end})
                    else:
                        rows.append({"file": file, "start": start, "end": end, **_row(headers, block)})
                    size += len(block)
                    if size > FILE_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, size = [], 0
                yield pa.RecordBatch.from_pylist(rows, schema)

    schema = pa.schema([("record_type", pa.string()), ("page_id", pa.int64()), ("url", pa.string()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("refers_to", pa.int64()), ("payload", pa.binary()), ("file", pa.string()), ("start", pa.int64()), ("end", pa.int64())])
    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(folder).select("path", "content")
    return files.mapInArrow(run, "record_type string, page_id long, url string, payload_bytes long, payload_digest string, refers_to long, payload binary, file string, start long, end long")


def _page_id(name: str) -> int | None:
    found = _RECORD_ID.fullmatch(name)
    return int(found[1]) if found and found[1] else None


def _row(headers: dict[str, str], block: bytes) -> dict:
    revisit = headers.get("warc-type") == "revisit"
    stated = headers.get("warc-payload-digest", "").removeprefix("sha256:")
    length = headers.get("x-payload-length", "")
    return {
        "record_type": headers.get("warc-type"),
        "page_id": _page_id(headers.get("warc-record-id", "")),
        "url": headers.get("warc-target-uri"),
        "payload_bytes": (int(length) if length.isdigit() else None) if revisit else len(block),
        "payload_digest": stated if revisit else hashlib.sha256(block).hexdigest(),
        "refers_to": _page_id(headers.get("warc-refers-to", "")) if revisit else None,
        "payload": None if revisit else block,
    }
