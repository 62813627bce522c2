"""Removal of lines that repeat across documents.

Lines are reduced to hashes, which are dealt to tasks by range of (hash, document) and sorted by document and place.  A
task reads them in that order and keeps the lines of the first document of every hash.  The range also splits the lines
of a very frequent hash; a task whose first hash began in an earlier range knows that all of them go.  What comes back is
a compressed bitmap of kept lines per document, not text.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.common import ASCII_SPACE
from tessera.session import ensure_checkpoint_dir
from tessera.sources.tables import read_table

#: Shorter lines always stay.
LEAST_CHARS = 10
_SPACE = ASCII_SPACE.encode()
ROWS_AT_ONCE = 512


def line_key(line: bytes, least_chars: int) -> bytes | None:
    """The line without outer white space and with A to Z in lower case; none if it is short."""
    key = line.strip(_SPACE).lower()
    if len(key) < least_chars or (len(key) < 4 * least_chars and len(key.decode(errors="replace")) < least_chars):
        return None
    return key


LINE_SCHEMA = pa.schema([("high", pa.int64()), ("low", pa.int64()), ("_id", pa.int64()), ("_text", pa.int64()),
                         ("line", pa.int64())])


def _line_task(least_chars: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS_AT_ONCE):
                digests, places = [], []
                for doc_id, text_hash, text in zip(*(c.to_pylist() for c in batch.slice(at, ROWS_AT_ONCE).columns)):
                    for number, line in enumerate((text or b"").split(b"\n")):
                        key = line_key(line, least_chars)
                        if key is not None:
                            digests.append(hashlib.blake2b(key, digest_size=16).digest())
                            places.append((doc_id, text_hash, number))
                halves = np.frombuffer(b"".join(digests), "<i8").reshape(-1, 2).T
                rest = zip(*places) if places else ((), (), ())
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, pa.int64()) for c in (*halves, *rest)], schema=LINE_SCHEMA)
    return run


def _later_task(continued: frozenset[int]):
    """The lines of all but the first document of every hash; ``continued`` are ranges whose first hash began before."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # The first document of the current hash: its id, and 1 (0 without an id) or 2 if it lies in an earlier range.
        last, first_id, first_kind = None, 0, 2
        for batch in batches:
            if not batch.num_rows:
                continue
            high, low = batch.column(0).to_numpy(), batch.column(1).to_numpy()
            kinds = batch.column(2).is_valid().to_numpy(zero_copy_only=False).astype(np.int8)
            ids = batch.column(2).fill_null(0).to_numpy()
            new = np.ones(len(high), bool)
            new[1:] = (high[1:] != high[:-1]) | (low[1:] != low[:-1])
            new[0] = batch.column(5)[0].as_py() not in continued if last is None else last != (high[0], low[0])
            first_ids, first_kinds = np.append(first_id, ids[new]), np.append(first_kind, kinds[new])
            run_of = np.cumsum(new)
            later = (ids != first_ids[run_of]) | (kinds != first_kinds[run_of])
            last, first_id, first_kind = (high[-1], low[-1]), first_ids[-1], first_kinds[-1]
            yield batch.select(["_id", "_text", "line"]).filter(pa.array(later))
    return run


def _bitmap_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keeps = []
        for lines in batch.column(2):
            dropped = lines.values.to_numpy()
            keep = np.ones(int(dropped.max()) // 8 * 8 + 8, bool)
            keep[dropped] = False
            keeps.append(zlib.compress(np.packbits(keep).tobytes()))
        yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(keeps, pa.binary())],
                                         names=["_id", "_text", "keep"])


def kept_lines(keep: bytes | None, n_lines: int) -> np.ndarray:
    """Which of the lines a bitmap keeps; those after its end stay, and without a bitmap all do."""
    kept = np.ones(n_lines, bool)
    if keep is not None:
        bits = np.unpackbits(np.frombuffer(zlib.decompress(keep), np.uint8))[:n_lines].astype(bool)
        kept[:len(bits)] = bits
    return kept


def _bitmaps(base: DataFrame, least_chars: int) -> DataFrame:
    """(_id, _text, keep) of the documents that lose lines; ``base`` are (_id, _text, text)."""
    ensure_checkpoint_dir(base.sparkSession)
    lines = base.mapInArrow(_line_task(least_chars), "high long, low long, _id long, _text long, line long")
    # The checkpoint fixes the ranges, so a repeated task meets the same neighbours.
    dealt = (lines.repartitionByRange("high", "low", "_id").sortWithinPartitions("high", "low", "_id", "_text", "line")
             .withColumn("part", F.spark_partition_id()).checkpoint())
    digest = F.struct("high", "low")
    ends = dealt.groupBy("part").agg(F.min(digest).alias("first"), F.max(digest).alias("last")).orderBy("part").collect()
    continued = frozenset(b.part for a, b in zip(ends, ends[1:]) if a.last == b.first)
    later = dealt.mapInArrow(_later_task(continued), "_id long, _text long, line long")
    return later.groupBy("_id", "_text").agg(F.collect_list("line").alias("lines")).mapInArrow(
        _bitmap_task, "_id long, _text long, keep binary")


KEPT_SCHEMA = pa.schema([("_id", pa.int64()), ("n_lines", pa.int64()), ("n_dropped", pa.int64()), ("keep", pa.binary()),
                         ("text", pa.binary())])


def _keep_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, batch.num_rows, ROWS_AT_ONCE):
            rows = []
            for doc_id, text, keep in zip(*(c.to_pylist() for c in batch.slice(at, ROWS_AT_ONCE).columns)):
                lines = (text or b"").split(b"\n")
                kept = kept_lines(keep, len(lines))
                rows.append((doc_id, len(lines), int((~kept).sum()), keep,
                             text or b"" if kept.all() else b"\n".join(lines[k] for k in np.flatnonzero(kept))))
            yield pa.RecordBatch.from_arrays([pa.array(c, t.type) for c, t in zip(zip(*rows), KEPT_SCHEMA)],
                                             schema=KEPT_SCHEMA)


def remove_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                          least_chars: int = LEAST_CHARS) -> DataFrame:
    """One row per document: id, ``n_lines``, ``n_dropped``, the bitmap ``keep`` (null: all) and the remaining ``text``.

    A line goes if a document with a smaller id has it too, apart from outer white space and the case of A to Z.
    All lines of that first document stay, also when they repeat in it.  Rows with one id count as one document; rows
    without an id are one document before all others.  Null and empty texts are one empty line.
    """
    base = docs.select(F.col(id_col).cast("long").alias("_id"), F.xxhash64(text_col).alias("_text"),
                       F.col(text_col).cast("binary").alias("text"))
    bitmaps = _bitmaps(base, least_chars).withColumnsRenamed({"_id": "_of", "_text": "_of_text"})
    joined = base.join(bitmaps, F.col("_id").eqNullSafe(F.col("_of")) & (F.col("_text") == F.col("_of_text")), "left")
    return (joined.select("_id", "text", "keep")
            .mapInArrow(_keep_task, "_id long, n_lines long, n_dropped long, keep binary, text binary")
            .withColumn("text", F.col("text").cast("string")).withColumnRenamed("_id", id_col))


def document_lines(spark: SparkSession, folder: str) -> DataFrame:
    """How many lines every document has and loses, with a digest of what remains."""
    return remove_repeated_lines(read_table(spark, folder, "documents")).select(
        "doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
