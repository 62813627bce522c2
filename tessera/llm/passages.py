"""Removal of passages that repeat across documents.

Texts are cut into units, the lines and sentences.  Units are normalised and reduced to digests, and of every digest
the earliest occurrence stays.  Later ones go, alone or in a row, unless they hold only a few words; so stray phrases stay.
Spans refer to the original text.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.common import lookup, stored
from tessera.sources.tables import read_table

_UNIT = re.compile(r"[^.!?\n]+[.!?]*")
#: A repeated unit, or several in a row, goes from this many words on.  Passages are often cut in mid-sentence, so few of
#: their units repeat as a whole; this only spares stray phrases.
LEAST_WORDS = 8


def units(text: str) -> Iterator[tuple[int, int, int, str]]:
    """Start, end, number of words and normalised text (lower case, single spaces) of all units that hold a word."""
    for found in _UNIT.finditer(text):
        words = found.group().lower().split()
        if words:
            yield found.start(), found.end(), len(words), " ".join(words)


UNIT_SCHEMA = pa.schema([("_id", pa.int64()), ("unit", pa.int32()), ("n_words", pa.int32()), ("digest", pa.binary())])


def _unit_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, batch.num_rows, 512):
            ids, numbers, sizes, digests = [], [], [], []
            part = batch.slice(at, 512)
            for doc_id, text in zip(part.column(0).to_pylist(), part.column(1)):
                for number, (_, _, n_words, unit) in enumerate(units(text.as_py() or "")):
                    ids.append(doc_id)
                    numbers.append(number)
                    sizes.append(n_words)
                    digests.append(hashlib.blake2b(unit.encode(), digest_size=12).digest())
            yield pa.RecordBatch.from_arrays([pa.array(c, t.type) for c, t in zip(
                (ids, numbers, sizes, digests), UNIT_SCHEMA)], schema=UNIT_SCHEMA)


def repeated_spans(text: str, repeats: list[int], least_words: int = LEAST_WORDS) -> list[tuple[int, int]]:
    """Spans of the runs of repeated units (given by number, ascending) that hold enough words."""
    wanted, spans, run, words = set(repeats), [], None, 0
    for number, (start, end, n_words, _) in enumerate(units(text)):
        if number in wanted:
            run, words = (run[0] if run else start, end), words + n_words
            continue
        if run and words >= least_words:
            spans.append(run)
        run, words = None, 0
    return spans + [run] if run and words >= least_words else spans


SPAN_SCHEMA = pa.schema([("_id", pa.int64()), ("text", pa.string()),
                         ("removed", pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))])


def _cut_task(least_words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc_id, text, repeats in zip(*(column.to_pylist() for column in batch.columns)):
                spans = repeated_spans(text, repeats, least_words)
                if spans:
                    edges = [0, *(edge for span in spans for edge in span), len(text)]
                    kept = "".join(text[a:b] for a, b in zip(edges[::2], edges[1::2]))
                    rows.append({"_id": doc_id, "text": kept,
                                 "removed": [{"start": a, "end": b} for a, b in spans]})
            yield pa.RecordBatch.from_pylist(rows, schema=SPAN_SCHEMA)
    return run


def repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      least_words: int = LEAST_WORDS) -> DataFrame:
    """One row per document that loses a passage: id, the remaining text, and the removed spans in characters.

    The earliest occurrence is that in the smallest id, then the first in the text.  Rows with the same id count as
    one document; rows without an id come first.  Null and blank texts have no units.
    """
    base = docs.select(F.col(id_col).cast("long").alias("_id"), F.col(text_col).alias("_text"))
    parts = base.mapInArrow(_unit_task, "_id long, unit int, n_words int, digest binary")
    firsts = stored(parts.groupBy("digest").agg(F.min(F.struct("_id", "unit")).alias("first"), F.count("*").alias("n"))
                    .where("n > 1").select("digest", F.col("first._id").alias("first_id"),
                                           F.col("first.unit").alias("first_unit"), "n"), "passage-firsts")
    later = lookup(parts, firsts, "digest", "n", grows=True).where(
        F.col("n").isNotNull() & ~(F.col("_id").eqNullSafe(F.col("first_id")) & (F.col("unit") == F.col("first_unit"))))
    repeats = stored(later.where("_id is not null").groupBy("_id").agg(
        F.sort_array(F.collect_set("unit")).alias("repeats"), F.sum("n_words").alias("words"), F.count("*").alias("n"))
        .where(F.col("words") >= least_words).drop("words"), "passage-repeats")
    return (lookup(base, repeats, "_id", "n", grows=True).where("repeats is not null").select("_id", "_text", "repeats")
            .mapInArrow(_cut_task(least_words), "_id long, text string, removed array<struct<start:long,end:long>>")
            .withColumnRenamed("_id", id_col))


def document_passages(spark: SparkSession, folder: str) -> DataFrame:
    """The documents that lose repeated passages, with what remains of them."""
    return repeated_passages(read_table(spark, folder, "documents"))
