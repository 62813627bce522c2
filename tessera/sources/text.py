"""Text documents: one row per file, and the lines inside them.

A document table has one row per file, ``(doc_id, body)``.  It can come from
the ``text_files`` table or from a folder of raw files read whole.  Lines are
cut out of each body with column expressions, so a file is never shuffled to
be split and all files are processed in parallel.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.functions.text import BOM, body_lines, line_byte_sizes
from tessera.operators.joins import join_measured
from tessera.sources.tables import read_table


def documents_from_table(text_files: DataFrame) -> DataFrame:
    """``(doc_id, body)`` from a table of ``(path, body)`` rows."""
    return text_files.select(F.col("path").alias("doc_id"), F.col("body"))


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The ``text_files`` table of a data folder as ``(doc_id, body)``."""
    return documents_from_table(read_table(spark, folder, "text_files"))


def read_text_folder(spark: SparkSession, path: str) -> DataFrame:
    """A folder (or glob) of raw UTF-8 text files as ``(doc_id, body)``, one row per file."""
    return (spark.read.option("recursiveFileLookup", "true")
            .text(path, wholetext=True)
            .select(F.col("_metadata.file_path").alias("doc_id"), F.col("value").alias("body")))


def read_text_folder_lines(spark: SparkSession, path: str) -> DataFrame:
    """A folder (or glob) of raw text files as ``(doc_id, line_no, line)``, read in splits.

    Unlike ``read_text_folder`` a large file is split across many tasks.
    Line numbers come from a per-block summary: each split of a file is a
    block whose rows carry consecutive ids, so a line's number is the lines of
    the file's earlier blocks plus its distance from its block's first row.
    The block summary has one row per split and is broadcast only after its
    size is measured.  A byte-order mark is dropped from a file's first line.
    """
    raw = (spark.read.option("recursiveFileLookup", "true").text(path)
           .select(F.col("_metadata.file_path").alias("doc_id"),
                   F.col("_metadata.file_block_start").alias("block_start"),
                   F.monotonically_increasing_id().alias("row_id"),
                   F.col("value").alias("line")))
    earlier = Window.partitionBy("doc_id").orderBy("block_start").rowsBetween(Window.unboundedPreceding, -1)
    blocks = (raw.groupBy("doc_id", "block_start")
              .agg(F.min("row_id").alias("first_row"), F.count(F.lit(1)).alias("n"))
              .select("doc_id", "block_start", "first_row",
                      F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("base")))
    numbered = join_measured(raw, blocks, ["doc_id", "block_start"])
    line_no = (F.col("base") + F.col("row_id") - F.col("first_row")).cast("bigint")
    return numbered.select(
        "doc_id", line_no.alias("line_no"),
        F.when(line_no == 0, F.regexp_replace("line", "^" + BOM, "")).otherwise(F.col("line")).alias("line"))


def _starts_in_split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cuts rows that end at LF into lines and gives each the number of bytes before it in its split of the file.

    A task reads its splits one after another, each from front to back.
    """
    split, passed = None, 0
    for batch in batches:
        n = batch.num_rows
        if not n:
            continue
        doc, block, row = batch.columns
        sizes = pc.binary_length(row).to_numpy().astype(np.int64) + 1
        before = np.cumsum(sizes) - sizes
        other = pc.or_(pc.not_equal(doc.slice(1), doc.slice(0, n - 1)), pc.not_equal(block.slice(1), block.slice(0, n - 1)))
        firsts = np.append(0, np.flatnonzero(other.to_numpy(zero_copy_only=False)) + 1)
        starts = before - np.repeat(before[firsts], np.diff(np.append(firsts, n)))
        if (doc[0].as_py(), block[0].as_py()) == split:
            starts[:firsts[1] if len(firsts) > 1 else n] += passed
        split, passed = (doc[n - 1].as_py(), block[n - 1].as_py()), int(starts[-1] + sizes[-1])
        # A CR before the LF belongs to the end mark; any other ends a line of its own.
        pieces = pc.split_pattern(pc.replace_substring_regex(row, r"\r$", ""), "\r")
        lines, of = pieces.flatten(), pc.list_parent_indices(pieces).to_numpy()
        lengths = pc.binary_length(lines).to_numpy().astype(np.int64) + 1
        ends = np.cumsum(lengths)
        inside = ends - lengths
        inside -= inside[np.searchsorted(of, of)]
        yield pa.RecordBatch.from_arrays([doc.take(pa.array(of)), block.take(pa.array(of)), lines,
                                          pa.array(starts[of] + inside)], names=["doc_id", "block_start", "line", "start"])


def read_text_folder_offsets(spark: SparkSession, path: str) -> DataFrame:
    """A folder (or glob) of raw text files as ``(doc_id, offset, line)``, read in splits, without a shuffle of lines.

    ``offset`` is the byte at which the line starts, as in ``line_offsets``.  A line's place in its split is counted in the
    task that reads it; the bytes of the earlier splits come from a summary with one row per split.  Lines end at LF, CR
    or CRLF.  In compressed files, offsets count uncompressed bytes.
    """
    raw = (spark.read.option("recursiveFileLookup", "true").option("lineSep", "\n").text(path)
           .select(F.col("_metadata.file_path").alias("doc_id"), F.col("_metadata.file_block_start").alias("block_start"),
                   F.col("_metadata.file_size").alias("file_size"), F.col("value").alias("line")))
    whole = Window.partitionBy("doc_id")
    earlier = whole.orderBy("block_start").rowsBetween(Window.unboundedPreceding, -1)
    # Reading drops a byte-order mark, so three bytes are missing from the sum; the last line may lack its LF.
    mark = F.when((F.col("file_size") - F.sum("n").over(whole)).between(2, 3), 3).otherwise(0)
    blocks = (raw.groupBy("doc_id", "block_start")
              .agg(F.sum(F.octet_length("line") + 1).alias("n"), F.first("file_size").alias("file_size"))
              .select("doc_id", "block_start", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("base"),
                      mark.alias("mark")))
    placed = raw.select("doc_id", "block_start", "line").mapInArrow(
        _starts_in_split, "doc_id string, block_start long, line string, start long")
    offset = F.col("base") + F.col("start")
    return join_measured(placed, blocks, ["doc_id", "block_start"]).select(
        "doc_id", F.when(offset > 0, offset + F.col("mark")).otherwise(0).cast("bigint").alias("offset"), "line")


def read_lines(documents: DataFrame) -> DataFrame:
    """One row per line: ``(doc_id, line_no, line)``, ``line_no`` from 0 within its file.

    A line ends at LF, CR or CRLF; a final end mark adds no empty line, an
    empty file gives no rows and a leading byte-order mark is dropped.
    """
    return documents.select(
        "doc_id", F.posexplode(body_lines(F.col("body"))).alias("line_no", "line")
    ).select("doc_id", F.col("line_no").cast("bigint"), "line")


@F.pandas_udf(T.ArrayType(T.LongType()))
def _exclusive_running_sums(sizes: pd.Series) -> pd.Series:
    """Per array: element k becomes the sum of elements 0..k-1 (so element 0 is 0).

    Spark has no linear-time scan over an array, and a window over the lines of
    one file would shuffle the whole corpus; this runs inside the task that
    already holds the file, on one integer per line.
    """
    def starts(values):
        if values is None:
            return None
        arr = np.asarray(values, dtype=np.int64)
        out = np.zeros(len(arr), dtype=np.int64)
        if len(arr) > 1:
            np.cumsum(arr[:-1], out=out[1:])
        return out
    return sizes.map(starts)


def line_offsets(documents: DataFrame) -> DataFrame:
    """Each line with the byte offset of its start in its file: ``(doc_id, offset, line)``.

    The offset counts UTF-8 bytes of earlier lines, their end marks (LF or CR
    1, CRLF 2) and a dropped byte-order mark (3).
    """
    with_offsets = documents.select(
        "doc_id",
        body_lines(F.col("body")).alias("lines"),
        _exclusive_running_sums(line_byte_sizes(F.col("body"))).alias("offsets"))
    return with_offsets.select(
        "doc_id", F.posexplode("lines").alias("line_no", "line"), "offsets"
    ).select("doc_id", F.get(F.col("offsets"), F.col("line_no")).alias("offset"), "line")
