"""Web archives (WARC 1.1) written from and read into a table of record chunks.

A large payload travels as rows of (record, chunk number, bytes), never as one value: the writer appends chunks to an
open record, the reader cuts a record into chunks as it comes off the file and carries the digest of what has passed.
Pages with equal payloads are stored once; the others become ``revisit`` records that refer to it.  Every record is a
gzip member of its own.
"""

from __future__ import annotations

import gzip
import hashlib
import time
import zlib
from base64 import b32encode
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.common import lookup, stored
from tessera.llm.files import create_file, open_file
from tessera.session import fresh_dir
from tessera.sources.tables import read_table

CHUNK_BYTES = 256 * 1024
ROWS_AT_ONCE = 64
RECORD_URN = "urn:page:"


def page_records(pages: DataFrame, min_bytes: int = 0, id_col: str = "page_id", url_col: str = "url",
                 html_col: str = "html") -> DataFrame:
    """One row per page with its payload, digest, and whether it repeats the payload of another page.

    Of the pages with one payload of at least ``min_bytes`` the one with the largest id is the ``response``; smaller
    payloads are never shared.  A null payload is empty.  Rows that repeat the largest id are responses too.
    """
    payload = F.coalesce(F.col(html_col), F.lit("")).cast("binary")
    records = (pages.select(F.col(id_col).cast("long").alias("page_id"), F.col(url_col).alias("url"),
                            payload.alias("payload"))
               .withColumn("payload_bytes", F.octet_length("payload").cast("long"))
               .withColumn("sha1", F.unhex(F.sha1("payload"))))
    copies = stored(records.where(F.col("payload_bytes") >= min_bytes).groupBy("sha1")
                    .agg(F.max("page_id").alias("first_page"), F.count("*").alias("n"))
                    .where("n > 1"), "page-copies")
    repeats = F.col("first_page").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("first_page"))
    return lookup(records, copies, "sha1", "n").select(
        "page_id", "url", "payload", "payload_bytes", "sha1", F.when(repeats, F.col("first_page")).alias("refers_to"))


def record_chunks(records: DataFrame) -> DataFrame:
    """The rows of ``page_records`` as consecutive chunk rows; empty payloads and revisits have one empty chunk."""
    sent = F.when(F.col("refers_to").isNull(), F.col("payload_bytes")).otherwise(F.lit(0))
    last = F.greatest(F.ceil(sent / CHUNK_BYTES), F.lit(1)) - 1
    numbered = records.select("*", last.alias("last"), F.explode(F.sequence(F.lit(0).cast("long"), last)).alias("chunk_no"))
    # Each chunk is cut when its row is made, so the chunks of a record are never held together.
    chunk = F.substring(F.col("payload"), (F.col("chunk_no") * CHUNK_BYTES + 1).cast("int"), F.lit(CHUNK_BYTES))
    return numbered.select("page_id", "url", "payload_bytes", "sha1", "refers_to", "chunk_no",
                           (F.col("chunk_no") == F.col("last")).alias("is_last"),
                           F.when(F.col("refers_to").isNull(), chunk).otherwise(F.lit(b"")).alias("chunk"))


def _header(row: dict, date: str) -> bytes:
    revisit = row["refers_to"] is not None
    http = (f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
            f"Content-Length: {row['payload_bytes']}\r\n\r\n").encode()
    fields = [
        ("WARC-Type", "revisit" if revisit else "response"),
        ("WARC-Record-ID", f"<{RECORD_URN}{'' if row['page_id'] is None else row['page_id']}>"),
        ("WARC-Date", date),
        ("WARC-Payload-Digest", "sha1:" + b32encode(row["sha1"]).decode()),
        ("Content-Type", "application/http; msgtype=response"),
        ("Content-Length", str(len(http) + (0 if revisit else row["payload_bytes"]))),
    ]
    if row["url"]:
        fields.append(("WARC-Target-URI", quote(row["url"], safe="%/:=&?~#+!$,;'@()*[]")))
    if revisit:
        fields.append(("WARC-Profile", "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"))
        fields.append(("WARC-Refers-To", f"<{RECORD_URN}{row['refers_to']}>"))
    return b"WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields).encode() + b"\r\n" + http


def _write_task(folder: str, date: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        uri, out, member = None, None, None
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS_AT_ONCE):
                for row in batch.slice(at, ROWS_AT_ONCE).to_pylist():
                    if out is None:
                        uri, out = create_file(folder, "pages.warc.gz")
                    if row["chunk_no"] == 0:
                        member = zlib.compressobj(wbits=31)
                        out.write(member.compress(_header(row, date)))
                    out.write(member.compress(row["chunk"]))
                    if row["is_last"]:
                        out.write(member.compress(b"\r\n\r\n") + member.flush())
        if out is not None:
            out.close()
            yield pa.RecordBatch.from_pydict({"path": [uri]})
    return run


def write_archives(pages: DataFrame, min_bytes: int = 0) -> DataFrame:
    """Writes one archive per task into a new folder and returns the list of complete archives."""
    folder = fresh_dir(pages.sparkSession, "archives")
    date = time.strftime("%Y-%m-%dT%H:%M:%SZ", time.gmtime())
    chunks = record_chunks(page_records(pages, min_bytes))
    return stored(chunks.mapInArrow(_write_task(folder, date), "path string"), "archive-list")


def _fields(stream) -> dict[str, str]:
    """Header lines up to the empty one, by lower-case name."""
    found = {}
    while (line := stream.readline()) not in (b"\r\n", b""):
        name, _, value = line.decode().partition(":")
        found[name.strip().lower()] = value.strip()
    return found


def _page_of(urn: str | None) -> int | None:
    number = (urn or "").strip("<>").removeprefix(RECORD_URN)
    return int(number) if number else None


def read_chunks(source) -> Iterator[dict]:
    """The records of an open archive, chunk by chunk, each with the size and digest of the payload up to there.

    Of a revisit, which holds no payload, size and digest are those that its header states.
    """
    stream = gzip.GzipFile(fileobj=source)
    while stream.readline():
        warc = _fields(stream)
        stream.readline()
        http = _fields(stream)
        record = {"page_id": _page_of(warc["warc-record-id"]), "record_type": warc["warc-type"],
                  "refers_to": _page_of(warc.get("warc-refers-to"))}
        stated, length = warc["warc-payload-digest"].removeprefix("sha1:"), int(http["content-length"])
        if record["record_type"] == "revisit":
            yield record | {"chunk_no": 0, "is_last": True, "chunk": b"", "payload_bytes": length,
                            "payload_digest": stated}
        else:
            digest, passed, number = hashlib.sha1(), 0, 0
            while passed < length or number == 0:
                chunk = stream.read(min(CHUNK_BYTES, length - passed))
                if not chunk and length:
                    raise EOFError("the archive ends inside a record")
                digest.update(chunk)
                passed += len(chunk)
                so_far = b32encode(digest.digest()).decode()
                if passed == length and so_far != stated:
                    raise ValueError(f"payload of page {record['page_id']} does not match its digest")
                yield record | {"chunk_no": number, "is_last": passed == length, "chunk": chunk,
                                "payload_bytes": passed, "payload_digest": so_far}
                number += 1
        stream.read(4)


CHUNK_SCHEMA = pa.schema([
    ("page_id", pa.int64()), ("record_type", pa.string()), ("refers_to", pa.int64()), ("chunk_no", pa.int64()),
    ("is_last", pa.bool_()), ("chunk", pa.binary()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string())])
CHUNK_DDL = ("page_id long, record_type string, refers_to long, chunk_no long, is_last boolean, chunk binary, "
             "payload_bytes long, payload_digest string")


def _read_task(with_payload: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch.column(0).to_pylist():
                with open_file(path) as source:
                    rows = []
                    for row in read_chunks(source):
                        rows.append(row if with_payload else row | {"chunk": None})
                        if len(rows) == ROWS_AT_ONCE:
                            yield pa.RecordBatch.from_pylist(rows, schema=CHUNK_SCHEMA)
                            rows = []
                    yield pa.RecordBatch.from_pylist(rows, schema=CHUNK_SCHEMA)
    return run


def read_archives(archives: DataFrame, with_payload: bool = True) -> DataFrame:
    """The chunk table of the listed archives; without payload, ``chunk`` is null."""
    return archives.repartition(max(1, archives.count())).mapInArrow(_read_task(with_payload), CHUNK_DDL)


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archives all pages, reads the archives back, and returns one row per record."""
    chunks = read_archives(write_archives(read_table(spark, folder, "pages")), with_payload=False)
    return chunks.where("is_last").select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
