"""Web archives (WARC 1.1, one gzip member per record), written and read by distributed tasks.

Reading is splittable although gzip has no index.  A task owns a range of
bytes.  It looks for the gzip magic number from the start of its range on, and
takes a candidate for a member only if it inflates to a WARC header.  From
there on members follow each other.  A record belongs to the range that its
member starts in, so each is read once, even where it runs on into the next
range.

Files are opened through ``pyarrow.fs``: local and shared folders, HDFS, S3,
Google or Azure storage.
"""

from __future__ import annotations

import base64
import hashlib
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinerank.operators.joins import sized_broadcast
from cinerank.session import materialize, work_path

SPLIT_BYTES = 32 << 20
_CHUNK = 1 << 16
_MAGIC = b"\x1f\x8b\x08"
_FOUND = pa.schema(
    [
        ("id", pa.int64()),
        ("url", pa.string()),
        ("record_type", pa.string()),
        ("refers_to", pa.int64()),
        ("payload_digest", pa.string()),
        ("payload_bytes", pa.int64()),
        ("payload", pa.binary()),
    ]
)


def payload_digest(payload: bytes) -> str:
    """SHA-1 in upper-case base32, as archives name it."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _record(row: dict) -> bytes:
    payload = (row["payload"] or "").encode()
    name = f"<urn:record:{'' if row['id'] is None else row['id']}>"
    url = "".join(c if c.isprintable() and c != " " else "%{:02X}".format(ord(c)) for c in row["url"] or "")
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
    headers = [
        "WARC/1.1",
        f"WARC-Type: {'response' if row['refers_to'] is None else 'revisit'}",
        f"WARC-Record-ID: {name}",
        "WARC-Date: 1970-01-01T00:00:00Z",
        f"WARC-Target-URI: {url or name[1:-1]}",
        f"WARC-Payload-Digest: sha1:{payload_digest(payload)}",
        f"X-Payload-Length: {len(payload)}",
        "Content-Type: application/http;msgtype=response",
    ]
    block = http + payload
    if row["refers_to"] is not None:
        block = http
        headers += [
            "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
            f"WARC-Refers-To: <urn:record:{row['refers_to']}>",
        ]
    headers.append(f"Content-Length: {len(block)}")
    pack = zlib.compressobj(6, zlib.DEFLATED, 31)
    return pack.compress("\r\n".join(headers).encode() + b"\r\n\r\n" + block + b"\r\n\r\n") + pack.flush()


def write_warc(pages: DataFrame, id_col: str, url_col: str, payload_col: str, revisit_from: int = 0) -> DataFrame:
    """Write one record per row into new archives under the checkpoint folder; returns (path, bytes) of the files.

    Of rows with equal payloads of at least ``revisit_from`` bytes, the one
    with the largest id is written in full, as a response; the others are
    revisits that refer to it.  A null payload is empty.  A row with a null id
    is a response that nothing refers to.  Rows that repeat an id are records
    of their own, each by its payload.

    Each attempt of a task writes a file of its own, and only the files of
    attempts that succeeded are returned.
    """
    spark = pages.sparkSession
    folder = work_path(spark, "warc")
    rows = pages.select(
        F.col(id_col).cast("long").alias("id"), F.col(url_col).alias("url"), F.col(payload_col).alias("payload")
    )
    content = F.coalesce("payload", F.lit(""))
    rows = rows.withColumn("digest", F.sha2(content, 256))
    keys = rows.filter(F.col("id").isNotNull() & (F.octet_length(content) >= revisit_from)).select("id", "digest")
    last = keys.groupBy("digest").agg(F.max("id").alias("refers_to"), F.count("*").alias("n")).filter("n > 1")
    revisits = keys.join(last, "digest").filter("id <> refers_to").distinct()
    revisits = revisits.select("id", "digest", "refers_to")
    rows = rows.join(sized_broadcast(materialize(revisits, "revisits")), ["id", "digest"], "left").drop("digest")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, base = fs.FileSystem.from_uri(folder)
        store.create_dir(base)
        name, size = f"{base}/{uuid.uuid4().hex}.warc.gz", 0
        with store.open_output_stream(name, compression=None) as out:
            for batch in batches:
                for row in batch.to_pylist():
                    size += out.write(_record(row))
        yield pa.RecordBatch.from_pydict({"path": [f"{folder}/{name.rpartition('/')[2]}"], "bytes": [size]})

    return materialize(rows.mapInArrow(write, "path string, bytes long"), "archives")


def _inflate(file: pa.NativeFile, at: int, most: int | None = None) -> tuple[bytes, int] | None:
    """What the gzip member at ``at`` holds, up to ``most`` bytes, and where it ends; None if there is none."""
    unpack, out = zlib.decompressobj(31), []
    file.seek(at)
    try:
        while not unpack.eof:
            chunk = file.read(_CHUNK)
            if not chunk:
                return None
            at += len(chunk)
            out.append(unpack.decompress(chunk, most or 0))
            if most:
                break
    except zlib.error:
        return None
    return b"".join(out), at - len(unpack.unused_data)


def _first_member(file: pa.NativeFile, start: int, end: int) -> int | None:
    """Where the first member that starts in a range does so."""
    at, held = start, b""
    while at < end:
        file.seek(at + len(held))
        chunk = file.read(_CHUNK)
        held += chunk
        found = held.find(_MAGIC)
        while found >= 0 and at + found < end:
            head = _inflate(file, at + found, 16)
            if head and head[0].startswith(b"WARC/1."):
                return at + found
            found = held.find(_MAGIC, found + 1)
        if not chunk:
            return None
        keep = min(len(held), len(_MAGIC) - 1)
        at, held = at + len(held) - keep, held[len(held) - keep :]
    return None


def _records(content: bytes) -> Iterator[dict]:
    """The records of an inflated member; revisits have no payload of their own."""
    at = 0
    while content.startswith(b"WARC/1.", at):
        body = content.index(b"\r\n\r\n", at) + 4
        lines = content[at:body].decode("utf-8", "replace").split("\r\n")[1:]
        fields = {k.strip().lower(): v.strip() for k, _, v in (line.partition(":") for line in lines if line)}
        at = body + int(fields["content-length"])
        block = content[body:at]
        while content.startswith(b"\r\n", at):
            at += 2
        if fields.get("warc-type") not in ("response", "revisit"):
            continue
        row = {"record_type": fields["warc-type"], "url": fields.get("warc-target-uri")}
        for name, field in (("id", "warc-record-id"), ("refers_to", "warc-refers-to")):
            number = fields.get(field, "").strip("<>").rpartition(":")[2]
            row[name] = int(number) if number.lstrip("-").isdigit() else None
        digest = fields.get("warc-payload-digest", "").rpartition(":")[2]
        length = fields.get("x-payload-length")
        if row["record_type"] == "response":
            payload = block.partition(b"\r\n\r\n")[2] if block.startswith(b"HTTP/") else block
            if digest not in ("", payload_digest(payload)):
                raise ValueError(f"payload of record {fields.get('warc-record-id')} does not match its digest")
            row |= {"payload": payload, "payload_digest": payload_digest(payload), "payload_bytes": len(payload)}
        else:
            row |= {"payload": None, "payload_digest": digest, "payload_bytes": int(length) if length else None}
        yield row


def read_warc(spark: SparkSession, archives: DataFrame, split_bytes: int = SPLIT_BYTES) -> DataFrame:
    """The response and revisit records of the archives in a table of (path, bytes).

    Columns: id (the number that ends the record id, else null), url,
    record_type, refers_to, payload_digest (bare base32 SHA-1), payload_bytes,
    payload (binary; null for revisits).  A revisit gives the digest and size
    of the payload it stands for.  A payload that does not match its digest is
    an error.  Where an archive cannot be inflated, a record of the type
    ``damaged`` with its path as url stands for what was passed over.
    """
    starts = F.sequence(F.lit(0).cast("long"), F.greatest(F.col("bytes") - 1, F.lit(0)), F.lit(split_bytes).cast("long"))
    ranges = archives.select("path", F.explode(starts).alias("start"), "bytes")
    ranges = ranges.withColumn("end", F.least(F.col("start") + split_bytes, "bytes"))
    ranges = ranges.repartition(spark.sparkContext.defaultParallelism, "path", "start")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in batch.to_pylist():
                store, path = fs.FileSystem.from_uri(part["path"])
                rows, held = [], 0
                with store.open_input_file(path) as file:
                    at = _first_member(file, part["start"], part["end"])
                    while at is not None and at < part["end"]:
                        member = _inflate(file, at)
                        if member is None:  # damaged or padded: report it and go on to the next member
                            rows.append({"record_type": "damaged", "url": part["path"]})
                            at = _first_member(file, at + 1, part["end"])
                            continue
                        for row in _records(member[0]):
                            rows.append(row)
                            held += len(row.get("payload") or b"")
                        at = member[1]
                        if held > 8 << 20 or len(rows) >= 5000:
                            yield pa.RecordBatch.from_pylist(rows, schema=_FOUND)
                            rows, held = [], 0
                yield pa.RecordBatch.from_pylist(rows, schema=_FOUND)

    kinds = "id long, url string, record_type string, refers_to long, payload_digest string, payload_bytes long, payload binary"
    return ranges.mapInArrow(read, kinds)


def archive_pages(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """Write pages to archives and read the records back, with their payloads."""
    return read_warc(pages.sparkSession, write_warc(pages, id_col, url_col, html_col))
