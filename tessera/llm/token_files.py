"""Token ids of a document collection in compact binary files.

Documents are dealt into files by ascending id, so the files in order hold one long sequence of ids.  A file is made
of independently coded blocks (see ``rans``) followed by an index with the frequency table, the place of every block and
the length of every document; it can be decoded alone.  Tasks read and write a file piece by piece and never hold it
whole.  The folder's table ``files`` lists the valid files; others are left from lost tasks.

File layout: ``TOKS``, the blocks, the index, the index's length as 8 bytes, ``TOKS``.  A block is its coder states
(8 bytes each) and its words (4 bytes each).  The index is a numpy archive with ``scaled`` (the shared frequencies),
``first_id``, ``n_ids``, ``crc32``, ``offset`` and ``n_words`` per block and ``doc_id``, ``has_id`` and ``doc_ids``
(length) per document.
"""

from __future__ import annotations

import io
import os
import zlib
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm.common import remove_written, stored
from tessera.llm.files import create_file, open_file
from tessera.llm.rans import BLOCK_IDS, LANES, Block, FrequencyTable, decode_blocks, encode_blocks
from tessera.session import fresh_dir
from tessera.sources.tables import read_table

MAGIC = b"TOKS"
BLOCKS_AT_ONCE = 32
#: A file holds about so many bytes of text.  Tasks encode every distinct word once, so larger files cost less.
FILE_BYTES = 32 << 20
REMEMBERED_WORDS = 500_000
TEXTS_AT_ONCE = 1024
SUMMING_TASKS = 8
END_ID = 2
#: Marks that tokenizers commonly part from the word before them.
MARKS = ".,;:!?#$%&*"
#: Packs the plain ids, which lie on disk until the use of every id is known.
PACKING = "zstd"
#: Letters up to the end of the extended Latin blocks never combine with each other.
LATIN_END = 0x250


class _Letters(dict):
    """How a tokenizer writes single letters for its model; those that may depend on their neighbours become NUL."""

    def __init__(self, tokenizer):
        super().__init__()
        self._normalizer, self._cut = tokenizer.normalizer, tokenizer.pre_tokenizer
        # Letters can only be looked up one by one if a run of them stays in one piece.
        self._usable = self._cut is not None and len(self._cut.pre_tokenize_str("abc\u00e9")) == 1

    def __missing__(self, code: int) -> str:
        letter = self._normalizer.normalize_str(chr(code)) if self._normalizer else chr(code)
        plain = self._usable and code < LATIN_END and len(letter) == 1 and letter.isalpha() and chr(code).isalpha()
        self[code] = self._cut.pre_tokenize_str(letter)[0][0] if plain else "\0"
        return self[code]


class WordTokenizer(dict):
    """Token ids of texts under a vocabulary that drops white space, so every word is encoded on its own and once.

    As a dictionary it holds the coded ids of the words met so far.
    """

    def __init__(self, path: str):
        super().__init__()
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer
        self._tokenizer = Tokenizer.from_file(path)
        self.size = self._tokenizer.get_vocab_size()
        self.dtype = np.dtype("<u2" if self.size <= 1 << 16 else "<u4")
        self._type = "H" if self.dtype.itemsize == 2 else "I"
        if self._coded(" ab\n\tcd  ") != self._coded("ab") + self._coded("cd"):
            raise ValueError(f"{path} encodes white space; only vocabularies that drop it can be used word by word")
        self._folds_case = self._coded("ABC Xy") == self._coded("abc xy")
        self._letters, self._model = _Letters(self._tokenizer), self._tokenizer.model
        cut = self._tokenizer.pre_tokenizer
        self._marks = MARKS if cut and [piece for piece, _ in cut.pre_tokenize_str("ab" + MARKS)] == ["ab", MARKS] else ""

    def _coded(self, text: str) -> bytes:
        return array(self._type, self._tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    def __missing__(self, word: bytes) -> bytes:
        text = word.decode()
        letters = text.translate(self._letters)
        stem = text.rstrip(self._marks) if self._marks else text
        if "\0" not in letters:
            # Plain words go straight to the model, without the steps that prepare any text for it.
            coded = array(self._type, [token.id for token in self._model.tokenize(letters)]).tobytes()
        elif len(stem) < len(text) and stem[-1:].isalpha():
            # Marks at the end stand apart, so the word before them is encoded only once.
            coded = self[stem.encode()] + self[text[len(stem):].encode()]
        else:
            coded = self._coded(text)
        self[word] = coded
        return coded

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, each text followed by ``end_id``, and how many belong to every text."""
        if len(self) > REMEMBERED_WORDS:
            self.clear()
        self[b""] = b""
        texts = pc.fill_null(texts, "")
        words = pc.ascii_split_whitespace(pc.ascii_lower(texts) if self._folds_case else texts)
        numbered = words.flatten().dictionary_encode()
        # One piece of ids per distinct word, and the end mark as the last.
        pieces = [self[word] for word in numbered.dictionary.cast(pa.binary()).to_pylist()]
        pieces.append(array(self._type, [end_id]).tobytes())
        lengths = np.array([len(piece) for piece in pieces]) // self.dtype.itemsize
        starts, pool = np.cumsum(lengths) - lengths, np.frombuffer(b"".join(pieces), self.dtype)
        last_words = words.offsets.to_numpy()[1:] - words.offsets[0].as_py()
        used = np.insert(numbered.indices.to_numpy().astype(np.int64), last_words, len(pieces) - 1)
        sizes = lengths[used]
        ends = np.cumsum(sizes)
        places = np.repeat(starts[used] - ends + sizes, sizes)
        places += np.arange(ends[-1])
        ids = pool[places]
        return ids, np.diff(ends[last_words + np.arange(len(texts))], prepend=0)


def _tokenize_task(path: str, folder: str, end_id: int):
    """Writes the plain ids of one ordered partition to a file and reports it with the use of every id."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = WordTokenizer(path)
        counts = np.zeros(max(tokenizer.size, end_id + 1), dtype=np.int64)
        part, out, uri, doc_ids, lengths = None, None, None, [], []
        for batch in batches:
            for at in range(0, batch.num_rows, TEXTS_AT_ONCE):
                piece = batch.slice(at, TEXTS_AT_ONCE)
                if out is None:
                    part = piece.column(0)[0].as_py()
                    uri, file = create_file(folder, f"plain-{part:06d}.ids")
                    out = pa.CompressedOutputStream(file, PACKING)
                ids, sizes = tokenizer.encode(piece.column(2), end_id)
                out.write(ids.tobytes())
                counts += np.bincount(ids, minlength=len(counts))
                doc_ids += piece.column(1).to_pylist()
                lengths += sizes.tolist()
        if out is not None:
            out.close()
            yield pa.RecordBatch.from_pydict({
                "part": [part], "plain": [uri], "n_ids": [sum(lengths)], "id_bytes": [tokenizer.dtype.itemsize],
                "counts": [counts], "doc_ids": [doc_ids], "lengths": [lengths]}, schema=PLAIN_SCHEMA)
    return run


PLAIN_SCHEMA = pa.schema([
    ("part", pa.int32()), ("plain", pa.string()), ("n_ids", pa.int64()), ("id_bytes", pa.int32()),
    ("counts", pa.list_(pa.int64())), ("doc_ids", pa.list_(pa.int64())), ("lengths", pa.list_(pa.int64()))])
PLAIN_DDL = ("part int, plain string, n_ids long, id_bytes int, counts array<long>, doc_ids array<long>, "
             "lengths array<long>")


def _sum_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = None
    for batch in batches:
        for counts in batch.column(0):
            own = counts.values.to_numpy()
            total = own.copy() if total is None else total + own
    if total is not None:
        yield pa.RecordBatch.from_arrays([pa.array([total], pa.list_(pa.int64()))], names=["counts"])


def _write_file(out, plain, dtype: np.dtype, doc_ids: list, lengths: list, table: FrequencyTable) -> None:
    out.write(MAGIC)
    at, first = len(MAGIC), 0
    index: list[tuple] = []
    while piece := plain.read(BLOCKS_AT_ONCE * BLOCK_IDS * dtype.itemsize):
        for block in encode_blocks(np.frombuffer(piece, dtype), table):
            data = block.states.astype("<u8").tobytes() + block.words.astype("<u4").tobytes()
            out.write(data)
            index.append((first, block.n_ids, block.crc32, at, len(block.words)))
            at += len(data)
            first += block.n_ids
    columns = np.array(index, dtype=np.int64).reshape(-1, 5).T
    packed = io.BytesIO()
    np.savez_compressed(
        packed, scaled=table.scaled, **dict(zip(("first_id", "n_ids", "crc32", "offset", "n_words"), columns)),
        doc_id=np.array([d or 0 for d in doc_ids], dtype=np.int64), has_id=np.array([d is not None for d in doc_ids]),
        doc_ids=np.array(lengths, dtype=np.int64))
    out.write(packed.getvalue() + len(packed.getvalue()).to_bytes(8, "little") + MAGIC)


def _encode_task(folder: str, scaled: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = FrequencyTable(scaled)
        for batch in batches:
            for row in batch.to_pylist():
                uri, out = create_file(folder, f"tokens-{row['part']:06d}.toks")
                with out, pa.CompressedInputStream(open_file(row["plain"]), PACKING) as plain:
                    _write_file(out, plain, np.dtype(f"<u{row['id_bytes']}"), row["doc_ids"], row["lengths"], table)
                yield pa.RecordBatch.from_pylist(
                    [{"part": row["part"], "name": uri.rsplit("/", 1)[1], "first_id": row["first_id"]}], schema=FILE_SCHEMA)
    return run


FILE_SCHEMA = pa.schema([("part", pa.int32()), ("name", pa.string()), ("first_id", pa.int64())])


def write_token_files(docs: DataFrame, tokenizer_path: str, end_id: int = END_ID, id_col: str = "doc_id",
                      text_col: str = "text") -> str:
    """Writes the ids of all texts, each followed by ``end_id``, and returns the folder.

    Its table ``files`` has one row per file: ``part``, ``name`` and ``first_id``, the number of ids in earlier files.
    Documents come in ascending order of their integer id, null first and rows of one id by text.  A null text is empty.
    A vocabulary that encodes white space is refused.
    """
    WordTokenizer(tokenizer_path)
    spark = docs.sparkSession
    folder, passing = fresh_dir(spark, "token-files"), fresh_dir(spark, "token-plain")
    rows = docs.select(F.col(id_col).cast("long").alias("_id"), F.col(text_col).alias("_text"))
    n_files = 1 + int(rows.agg(F.sum(F.octet_length("_text"))).first()[0] or 0) // FILE_BYTES
    ordered = (rows.repartitionByRange(n_files, "_id").sortWithinPartitions("_id", "_text")
               .select(F.spark_partition_id().alias("_part"), "_id", "_text"))
    plain = stored(ordered.mapInArrow(_tokenize_task(tokenizer_path, passing, end_id), PLAIN_DDL), "token-lists")
    # At most SUMMING_TASKS rows, each as long as the vocabulary.
    sums = plain.select("counts").coalesce(SUMMING_TASKS).mapInArrow(_sum_task, "counts array<long>").collect()
    scaled = FrequencyTable.from_counts(np.sum([row["counts"] for row in sums], axis=0)).scaled \
        if sums else np.zeros(1, np.uint64)
    # The ordered pass reads two numbers per file.
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = plain.select("part", F.coalesce(F.sum("n_ids").over(before), F.lit(0)).alias("first_id"))
    tasks = plain.drop("counts").join(starts, "part").repartition(max(1, plain.count()))
    files = tasks.mapInArrow(_encode_task(folder, scaled), "part int, name string, first_id long")
    files.write.parquet(f"{folder}/files")
    if sums:
        remove_written(spark, passing)
    return folder


class TokenFile:
    """A written file, open for reading from any position."""

    def __init__(self, source):
        self._source = source
        size = source.size()
        source.seek(size - 12)
        tail = source.read(12)
        if tail[8:] != MAGIC:
            raise ValueError("not a complete token file")
        length = int.from_bytes(tail[:8], "little")
        source.seek(size - 12 - length)
        self.index = dict(np.load(io.BytesIO(source.read(length))))
        self._table = FrequencyTable(self.index["scaled"])

    def _blocks(self, first: int, last: int) -> np.ndarray:
        blocks = []
        for b in range(first, last):
            n_words = int(self.index["n_words"][b])
            self._source.seek(int(self.index["offset"][b]))
            data = self._source.read(8 * LANES + 4 * n_words)
            blocks.append(Block(int(self.index["n_ids"][b]), int(self.index["crc32"][b]),
                                np.frombuffer(data, "<u8", LANES), np.frombuffer(data, "<u4", n_words, 8 * LANES)))
        return decode_blocks(blocks, self._table)

    def ids(self, start: int, stop: int) -> Iterator[np.ndarray]:
        """The ids at positions ``start`` to ``stop`` of the file, in pieces; only their blocks are decoded."""
        firsts = self.index["first_id"]
        block = max(0, int(np.searchsorted(firsts, start, side="right")) - 1)
        while start < stop:
            until = min(block + BLOCKS_AT_ONCE, len(firsts))
            piece = self._blocks(block, until)
            offset = start - int(firsts[block])
            piece = piece[offset:offset + stop - start]
            yield piece
            start += len(piece)
            block = until

    def documents(self) -> Iterator[tuple[int | None, int, list[np.ndarray]]]:
        """Every document in order: its id, the position of its first id, and its ids in one or more pieces."""
        lengths = self.index["doc_ids"]
        pieces, held = self.ids(0, int(lengths.sum())), np.zeros(0, np.uint32)
        start = 0
        for doc_id, has_id, length in zip(self.index["doc_id"], self.index["has_id"], lengths):
            own, missing = [], int(length)
            while missing:
                if not len(held):
                    held = next(pieces)
                own.append(held[:missing])
                held = held[missing:]
                missing -= len(own[-1])
            yield (int(doc_id) if has_id else None), start, own
            start += int(length)


def _read_task(folder: str, with_ids: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                path = f"{folder}/{row['name']}"
                rows: list[dict] = []
                size = 0
                with open_file(path) as source:
                    for doc_id, start, pieces in TokenFile(source).documents():
                        crc = 0
                        for piece in pieces:
                            crc = zlib.crc32(piece.astype("<u4").tobytes(), crc)
                        length = sum(map(len, pieces))
                        rows.append({"doc_id": doc_id, "start": row["first_id"] + start, "n_tokens": length,
                                     "ids_crc32": crc, "path": path, "ids": np.concatenate(pieces) if with_ids else None})
                        size += length if with_ids else 100
                        if size > 1_000_000:
                            yield pa.RecordBatch.from_pylist(rows, schema=READ_SCHEMA)
                            rows, size = [], 0
                if rows:
                    yield pa.RecordBatch.from_pylist(rows, schema=READ_SCHEMA)
    return run


READ_SCHEMA = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("n_tokens", pa.int64()),
                         ("ids_crc32", pa.int64()), ("path", pa.string()), ("ids", pa.list_(pa.int32()))])


def read_token_files(spark: SparkSession, folder: str, with_ids: bool = True) -> DataFrame:
    """One row per document of a folder of token files: id, ``start``, ``n_tokens``, ``ids_crc32``, ``path`` and ``ids``.

    ``start`` counts the ids of all documents before it, ``path`` is its file.  ``ids`` are null if not asked for.
    """
    files = spark.read.schema("part int, name string, first_id long").parquet(f"{folder}/files")
    return files.repartition(max(1, files.count())).mapInArrow(
        _read_task(folder, with_ids), "doc_id long, start long, n_tokens long, ids_crc32 long, path string, ids array<int>")


def tokenize_to_files(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Writes the token files of ``docs`` and returns what they hold: place, length, checksum and file of every document."""
    return read_token_files(docs.sparkSession, write_token_files(docs, tokenizer_path), with_ids=False).drop("ids")


def default_tokenizer() -> str:
    """The word vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Writes all documents as token files and reads them back."""
    return tokenize_to_files(read_table(spark, folder, "documents"), default_tokenizer())
