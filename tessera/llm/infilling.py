"""Fill-in-the-middle examples: texts whose middle part is moved to the end, behind marks.

A text is cut twice between its units (runs of the letters A to Z, and every other character).  The marks are inserted
at the cuts of a byte buffer, and parts change places inside it: reversing two neighbouring parts and then both
together swaps them.  The same rotations in reverse order restore the text exactly.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.sources.tables import read_table

PREFIX, SUFFIX, MIDDLE = b"<P>", b"<S>", b"<M>"
SEED = 1
#: Per cent of the texts that stay plain, and of the others that start with their suffix.
PLAIN_PERCENT, SUFFIX_FIRST_PERCENT = 10, 20
ROWS_AT_ONCE = 256


def _unit_starts(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """The byte positions of all units and of all characters of a UTF-8 text."""
    data = np.frombuffer(text, np.uint8)
    letter = ((data | 32) >= ord("a")) & ((data | 32) <= ord("z"))
    first = (data & 0xC0) != 0x80
    inside = letter.copy()
    inside[1:] &= letter[:-1]
    inside[:1] = False
    return np.flatnonzero(first & ~inside), np.flatnonzero(first)


def _swap(buffer: bytearray, start: int, cut: int, end: int) -> None:
    """Exchanges the neighbouring parts ``start:cut`` and ``cut:end`` by three reversals."""
    for a, b in ((start, cut), (cut, end), (start, end)):
        buffer[a:b] = buffer[a:b][::-1]


def rearrange(text: bytes, cuts: tuple[int, int], form: str) -> bytes:
    """The text with marks and its middle, between the two byte positions, at the end."""
    buffer = bytearray(text)
    for at, mark in ((cuts[1], SUFFIX), (cuts[0], MIDDLE), (0, PREFIX)):
        buffer[at:at] = mark
    middle, suffix = cuts[0] + len(PREFIX), cuts[1] + len(PREFIX) + len(MIDDLE)
    _swap(buffer, middle if form == "psm" else 0, suffix, len(buffer))
    return bytes(buffer)


def restore(output: bytes, form: str) -> bytes:
    """The text that ``rearrange`` was given."""
    if form == "plain":
        return output
    buffer = bytearray(output)
    if form == "psm":
        _swap(buffer, buffer.index(SUFFIX), buffer.index(MIDDLE), len(buffer))
    else:
        _swap(buffer, 0, buffer.index(PREFIX), len(buffer))
    for mark in (SUFFIX, MIDDLE, PREFIX):
        at = buffer.index(mark)
        del buffer[at:at + len(mark)]
    return bytes(buffer)


def _example(doc_id: int | None, text: bytes, seed: int, plain: int, suffix_first: int) -> tuple:
    draw = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).digest()
    one, other, stay, order = (int.from_bytes(draw[k:k + 4], "big") for k in range(0, 16, 4))
    units, characters = _unit_starts(text)
    n = len(units)
    if not text or stay % 100 >= 100 - plain or any(mark in text for mark in (PREFIX, SUFFIX, MIDDLE)):
        return doc_id, n, "plain", None, None, text
    first, last = (int(units[k]) if k < n else len(text) for k in sorted((one % (n + 1), other % (n + 1))))
    before, until = np.searchsorted(characters, (first, last)).tolist()
    form = "spm" if order % 100 < suffix_first else "psm"
    return doc_id, n, form, before, until - before, rearrange(text, (first, last), form)


EXAMPLE_SCHEMA = pa.schema([("_id", pa.int64()), ("n", pa.int64()), ("form", pa.string()),
                            ("prefix_chars", pa.int64()), ("middle_chars", pa.int64()), ("output", pa.binary())])


def _example_task(*settings: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS_AT_ONCE):
                part = batch.slice(at, ROWS_AT_ONCE)
                rows = [_example(doc_id, text or b"", *settings)
                        for doc_id, text in zip(part.column(0).to_pylist(), part.column(1).to_pylist())]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t.type) for c, t in zip(zip(*rows), EXAMPLE_SCHEMA)], schema=EXAMPLE_SCHEMA)
    return run


def fill_in_middle(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", seed: int = SEED,
                   plain_percent: int = PLAIN_PERCENT, suffix_first_percent: int = SUFFIX_FIRST_PERCENT) -> DataFrame:
    """One row per document: id, number of units ``n``, ``form``, lengths of prefix and middle, and ``output``.

    Forms are ``psm`` (prefix, suffix, middle), ``spm`` (suffix first) and ``plain``: the text as it is, without
    lengths.  Null texts count as empty.  Empty texts and those that hold a mark stay plain.  All draws depend on the
    seed and the id alone, so repeated rows give equal examples; rows without an id share one draw.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("_id"), F.col(text_col).cast("binary"))
    made = rows.mapInArrow(_example_task(seed, plain_percent, suffix_first_percent),
                           "_id long, n long, form string, prefix_chars long, middle_chars long, output binary")
    return made.withColumn("output", F.col("output").cast("string")).withColumnRenamed("_id", id_col)


def restored(output: Column, form: Column) -> Column:
    """The original text of an example, from its output and form."""
    @F.arrow_udf("binary")
    def texts(outputs: pa.Array, forms: pa.Array) -> pa.Array:
        return pa.array((restore(o.as_py(), f.as_py()) for o, f in zip(outputs, forms)), pa.binary())
    return texts(output.cast("binary"), form).cast("string")


def document_infilling(spark: SparkSession, folder: str) -> DataFrame:
    """Fill-in-the-middle examples of all documents, with digests of the example and of the text restored from it."""
    made = fill_in_middle(read_table(spark, folder, "documents"))
    return made.select("doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
                       F.sha2(restored(F.col("output"), F.col("form")), 256).alias("restored_sha256"))
