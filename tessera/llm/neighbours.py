"""Near-duplicate texts: a similarity join on the word n-grams of texts by MinHash banding.

Texts with the same n-grams are one text from the start.  Of every other text a signature of minima is taken and cut into
bands; texts that agree in a whole band meet in a bucket.  Only the band hashes are shuffled to find the buckets.

Every text of a bucket then gets a home, the smallest text that its buckets lead to, and moves there once.  Texts with one
home are compared in one task on their full n-gram sets, or in several blocks if there are many.  Buckets that reach over
several blocks name the pairs of blocks that are compared as well; their tasks read the blocks from files.  So every two
texts of a bucket are compared exactly once, and a large group of near copies never becomes a list of its pairs.
"""

from __future__ import annotations

import hashlib
import io
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.common import Replaced, lookup, stored
from tessera.llm.files import create_file, open_file
from tessera.session import fresh_dir
from tessera.sources.tables import read_table

NGRAM = 5
THRESHOLD = 0.8
#: Two texts at the threshold agree in one of the bands with probability 1 - (1 - 0.8 ** ROWS) ** BANDS = 0.9993.
BANDS, ROWS = 24, 6
#: How often homes are passed on inside buckets.  It decides how texts are dealt to blocks, not which are compared.
HOME_ROUNDS = 2
#: Blocks hold about so many n-grams; each text counts as ``TEXT_COST`` more.
BLOCK_GRAMS, TEXT_COST = 400_000, 200
WORDS_AT_ONCE = 1 << 16

_DRAW = np.random.default_rng(11)
_LETTERS = _DRAW.integers(0, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_PLACES = _DRAW.integers(0, 1 << 63, NGRAM, dtype=np.uint64) | np.uint64(1)
_MASKS, _FACTORS = _DRAW.integers(0, 1 << 32, (2, BANDS * ROWS, 1), dtype=np.uint32)
_FACTORS |= np.uint32(1)
_BAND_FACTORS = _DRAW.integers(0, 1 << 63, (BANDS, ROWS), dtype=np.uint64) | np.uint64(1)
_HALF, _MIX = np.uint64(32), np.uint64(0xD6E8FEB86659FD93)
_BASE = 0x9E3779B97F4A7C15


@lru_cache(maxsize=4)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """The powers of the hash base and of its inverse, modulo 2 ** 64."""
    return tuple(np.cumprod(np.append(np.uint64(1), np.full(size, base, np.uint64)))
                 for base in (_BASE, pow(_BASE, -1, 1 << 64)))


def _word_hashes(text: bytes) -> np.ndarray:
    """A hash of every word, a run of bytes other than ASCII white space, in order."""
    data = np.frombuffer(text, np.uint8)
    space = (data == 32) | ((data >= 9) & (data <= 13))
    edges = np.flatnonzero(np.diff(np.concatenate(([1], space, [1])).astype(np.int8)))
    starts, ends = edges[::2], edges[1::2]
    hashes = np.empty(len(starts), np.uint64)
    for at in range(0, len(starts), WORDS_AT_ONCE):
        start, end = starts[at:at + WORDS_AT_ONCE], ends[at:at + WORDS_AT_ONCE]
        piece, first = data[start[0]:end[-1]], start[0]
        power, inverse = _powers(1 << len(piece).bit_length())
        sums = np.append(np.uint64(0), np.cumsum(_LETTERS[piece] * power[:len(piece)]))
        hashes[at:at + WORDS_AT_ONCE] = (sums[end - first] - sums[start - first]) * inverse[start - first]
    return hashes ^ (hashes >> _HALF)


def text_grams(text: bytes | None) -> np.ndarray:
    """Hashes of the distinct n-grams of a text, ascending; a text with fewer words is one n-gram."""
    words = _word_hashes(text or b"")
    if not len(words):
        return words
    size = min(NGRAM, len(words))
    grams = sum(words[k:len(words) - size + 1 + k] * _PLACES[k] for k in range(size))
    grams = (grams ^ (grams >> _HALF)) * _MIX
    return np.unique(grams ^ (grams >> _HALF))


def band_hashes(grams: np.ndarray) -> np.ndarray:
    """One hash per band of the text's MinHash signature."""
    short, lowest = (grams >> _HALF).astype(np.uint32), None
    for at in range(0, len(short), 2048):
        part = ((short[at:at + 2048] ^ _MASKS) * _FACTORS).min(axis=1)
        lowest = part if lowest is None else np.minimum(lowest, part)
    bands = ((lowest.reshape(BANDS, ROWS) + np.uint64(1)) * _BAND_FACTORS).sum(axis=1, dtype=np.uint64)
    return (bands ^ (bands >> _HALF)).astype(np.int64)


def _sign_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        digests, sizes, bands = [], [], []
        for text in batch.column(2):
            grams = text_grams(text.as_py())
            digests.append(hashlib.blake2b(grams.tobytes(), digest_size=16).digest() if len(grams) else None)
            sizes.append(len(grams))
            bands.append(band_hashes(grams) if len(grams) else None)
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), batch.column(1), pa.array(digests, pa.binary()), pa.array(sizes, pa.int32()),
             pa.array(bands, pa.list_(pa.int64()))], names=["_id", "node", "digest", "size", "bands"])


def _shared_grams(one: list[np.ndarray], other: list[np.ndarray]) -> np.ndarray:
    """How many n-grams each text of one list shares with each of the other."""
    known = np.intersect1d(np.concatenate(one), np.concatenate(other))
    shape = len(one), len(other)
    shared = np.zeros(shape, np.float32)
    sides = []
    for texts in (one, other):
        text, gram = np.repeat(np.arange(len(texts)), [len(t) for t in texts]), np.concatenate(texts)
        held = np.isin(gram, known)
        text, gram = text[held], np.searchsorted(known, gram[held])
        order = np.argsort(gram, kind="stable")
        sides.append((text[order], gram[order], np.bincount(gram, minlength=len(known))))
    (text_a, gram_a, uses_a), (text_b, gram_b, uses_b) = sides
    # N-grams of many texts are columns of a matrix product; the pairs of the others are counted one by one.
    many = uses_a * uses_b * 200 > shared.size
    columns = np.flatnonzero(many)
    for at in range(0, len(columns), 1024):
        part = columns[at:at + 1024]
        matrices = []
        for text, gram, n in ((text_a, gram_a, len(one)), (text_b, gram_b, len(other))):
            held = np.isin(gram, part)
            matrix = np.zeros((n, len(part)), np.float32)
            matrix[text[held], np.searchsorted(part, gram[held])] = 1
            matrices.append(matrix)
        shared += matrices[0] @ matrices[1].T
    text_a, gram_a = text_a[~many[gram_a]], gram_a[~many[gram_a]]
    starts, ends = np.cumsum(uses_b) - uses_b, np.cumsum(uses_b[gram_a])
    at = 0
    while at < len(gram_a):
        to = max(at + 1, int(np.searchsorted(ends, (ends[at - 1] if at else 0) + (1 << 22))))
        n = uses_b[gram_a[at:to]]
        places = np.arange(n.sum()) + np.repeat(starts[gram_a[at:to]] - np.cumsum(n) + n, n)
        shared += np.bincount(np.repeat(text_a[at:to], n) * len(other) + text_b[places],
                              minlength=shared.size).reshape(shape)
        at = to
    return shared


LINK_SCHEMA = pa.schema([("a", pa.int64()), ("b", pa.int64()), ("n", pa.int64()), ("block", pa.int64()),
                         ("path", pa.string())])
LINK_DDL = "a long, b long, n long, block long, path string"


def _links(nodes: np.ndarray, grams: list[np.ndarray], one: np.ndarray, other: np.ndarray) -> pa.RecordBatch:
    """Compares the texts at the places ``one`` with those at ``other``, which are the same places or all different.

    Returns every linked text, the first text of its group, and its number of links.
    """
    sizes = np.array([len(g) for g in grams])
    shared = _shared_grams([grams[k] for k in one], [grams[k] for k in other]).astype(np.float64)
    links = shared / (sizes[one][:, None] + sizes[other] - shared) >= THRESHOLD
    links &= one[:, None] != other
    first, before = np.arange(len(nodes)), None
    while before is None or (first != before).any():
        before = first.copy()
        first[other] = np.minimum(first[other], np.where(links, first[one][:, None], len(nodes)).min(axis=0))
        first[one] = np.minimum(first[one], np.where(links, first[other], len(nodes)).min(axis=1))
    degrees = np.zeros(len(nodes), np.int64)
    degrees[one] = links.sum(axis=1)
    if one[0] != other[0]:
        degrees[other] = links.sum(axis=0)
    tied = np.flatnonzero(degrees)
    return _link_rows(a=nodes[tied], b=nodes[first[tied]], n=degrees[tied])


def _link_rows(**columns) -> pa.RecordBatch:
    size = len(next(iter(columns.values())))
    return pa.RecordBatch.from_arrays([pa.array(columns[t.name], t.type) if t.name in columns else pa.nulls(size, t.type)
                                       for t in LINK_SCHEMA], schema=LINK_SCHEMA)


def _block_task(folder: str):
    """Compares the texts of every block; blocks that meet others are also written to a file."""
    def finished(block: int, meets: bool, nodes: list[int], grams: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
        if len(nodes) > 1:
            places = np.arange(len(nodes))
            yield _links(np.array(nodes), grams, places, places)
        if meets:
            packed = io.BytesIO()
            np.savez(packed, nodes=np.array(nodes), sizes=np.array([len(g) for g in grams]), grams=np.concatenate(grams))
            uri, out = create_file(folder, f"block-{block & (1 << 64) - 1:016x}.npz")
            with out:
                out.write(packed.getbuffer())
            yield _link_rows(block=[block], path=[uri])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, nodes, grams = None, [], []
        for batch in batches:
            for block, meets, node, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(),
                                                batch.column(2).to_pylist(), batch.column(3)):
                if nodes and current != (block, meets):
                    yield from finished(*current, nodes, grams)
                    nodes, grams = [], []
                current = block, meets
                nodes.append(node)
                grams.append(text_grams(text.as_py()))
        if nodes:
            yield from finished(*current, nodes, grams)
    return run


def _meeting_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compares the texts of two blocks, read from their files."""
    for batch in batches:
        for paths in zip(*(column.to_pylist() for column in batch.columns)):
            nodes, grams, ends = [], [], []
            for path in paths:
                with open_file(path) as source:
                    block = np.load(io.BytesIO(source.read()))
                    nodes.append(block["nodes"])
                    grams += np.split(block["grams"], np.cumsum(block["sizes"])[:-1])
                ends.append(len(grams))
            yield _links(np.concatenate(nodes), grams, np.arange(ends[0]), np.arange(ends[0], ends[1]))


def _homes(members: DataFrame) -> DataFrame:
    """(node, home, size, copies) of the texts in buckets; ``members`` are (key, node, size, copies, first, n)."""
    label = F.min("home").alias("home")
    per_node = [F.first("size").alias("size"), F.first("copies").alias("copies")]
    homes = Replaced(members.withColumnRenamed("first", "home").groupBy("node").agg(label, *per_node), "near-homes")
    for _ in range(HOME_ROUNDS):
        buckets = stored(members.join(homes.table.select("node", "home"), "node").groupBy("key").agg(
            label, F.count("*").alias("n")), "near-passed")
        homes.replace(lookup(members.drop("n"), buckets, "key", "n").groupBy("node").agg(label, *per_node))
    return homes.table


def _bucket_links(texts: DataFrame, bodies: DataFrame) -> DataFrame:
    """(a, b, n): every text with links, a text of its group and how many links were found there.

    ``texts`` are (node, size, copies, bands), ``bodies`` (node, _text) with all copies.
    """
    banded = texts.select("node", "size", "copies", F.explode("bands").alias("key"))
    buckets = stored(banded.groupBy("key").agg(F.min("node").alias("first"), F.count("*").alias("n")).where("n > 1"),
                     "near-buckets")
    members = stored(lookup(banded, buckets, "key", "n").where("n is not null"), "near-members")
    homes = _homes(members)
    loads = stored(homes.groupBy("home").agg(F.ceil(F.sum(F.col("size") + TEXT_COST) / BLOCK_GRAMS).alias("parts"),
                                             F.count("*").alias("n")), "near-loads")
    blocks = stored(lookup(homes, loads, "home", "n").select(
        "node", "copies", F.xxhash64("home", F.pmod(F.xxhash64("node"), "parts")).alias("block")), "near-blocks")
    # A bucket names as many pairs as it reaches blocks, not texts.
    reached = members.select("key", "node").join(blocks, "node").groupBy("key").agg(
        F.sort_array(F.collect_set("block")).alias("blocks")).where(F.size("blocks") > 1)
    pairs = F.flatten(F.transform("blocks", lambda one, k: F.transform(
        F.slice("blocks", k + 2, F.size("blocks")), lambda other: F.struct(one.alias("one"), other.alias("other")))))
    meetings = stored(reached.select(F.explode(pairs).alias("p")).select("p.*").distinct(), "near-meetings")
    meeting = meetings.select(F.explode(F.array("one", "other")).alias("block")).distinct().withColumn("meets", F.lit(True))
    placed = stored(blocks.join(meeting, "block", "left").select("node", "copies", "block", F.coalesce(
        "meets", F.lit(False)).alias("meets")), "near-placed")
    moved = (lookup(bodies, placed, "node", "copies").where("block is not null").dropDuplicates(["node"])
             .select("block", "meets", "node", F.lower("_text").cast("binary")).repartition("block")
             .sortWithinPartitions("block"))
    found = stored(moved.mapInArrow(_block_task(fresh_dir(texts.sparkSession, "near-files")), LINK_DDL), "near-found")
    files = found.where("path is not null").select("block", "path")
    for end in ("one", "other"):
        meetings = meetings.join(files.withColumnsRenamed({"block": end, "path": f"path_{end}"}), end)
    across = meetings.select("path_one", "path_other").repartition(F.xxhash64("path_one", "path_other"))
    return found.where("a is not null").union(across.mapInArrow(_meeting_task, LINK_DDL)).select("a", "b", "n")


def components(links: DataFrame) -> DataFrame:
    """(node, root) for every node of the links (a, b) but the roots, the smallest nodes of their components."""
    edges = Replaced(links.select(F.greatest("a", "b").alias("v"), F.least("a", "b").alias("u")).where("v != u"), "edges")
    # Every node keeps only its smallest neighbour; its other smaller neighbours are tied to that one instead.
    while True:
        lowest = stored(edges.table.groupBy("v").agg(F.min("u").alias("m"), F.count("*").alias("n")), "lowest")
        if lowest.where("n > 1").isEmpty():
            break
        tied = lookup(edges.table, lowest, "v", "n").select(F.explode(F.array(
            F.struct("v", F.col("m").alias("u")), F.struct(F.col("u").alias("v"), F.col("m").alias("u")))).alias("e"))
        edges.replace(tied.select("e.*").where("v != u").distinct())
    parents = Replaced(lowest.select(F.col("v").alias("node"), F.col("m").alias("root")), "parents")
    while True:
        uses = parents.table.groupBy("root").agg(F.count("*").alias("n"))
        above = uses.join(parents.table.select(F.col("node").alias("root"), F.col("root").alias("next")), "root")
        above = stored(above, "above")
        if above.isEmpty():
            return parents.table
        parents.replace(lookup(parents.table, above, "root", "n").select(
            "node", F.coalesce("next", "root").alias("root")))


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: id, ``class_id`` (the smallest id of its group) and ``n_links``.

    ``n_links`` counts the copies of the document and the verified links of its text to other texts.  Two texts at
    exactly the threshold are missed with probability 0.0007, more similar ones less often.
    Texts shorter than an n-gram are compared as a whole.  Null and blank texts are never linked; their class is their
    own id.  Repeated rows are copies of each other.  Rows without an id count as copies, but never name a class that
    has an id.
    """
    base = docs.select(F.col(id_col).cast("long").alias("_id"), F.col(text_col).alias("_text"),
                       F.xxhash64(text_col).alias("node"))
    signed = stored(base.select("_id", "node", F.lower("_text").cast("binary")).mapInArrow(
        _sign_task, "_id long, node long, digest binary, size int, bands array<long>"), "near-signed")
    texts = stored(signed.where("digest is not null").groupBy("digest").agg(
        F.min(F.struct("node", "size", "bands")).alias("first"), F.count("*").alias("copies"), F.min("_id").alias("id"))
        .select("digest", "first.*", "copies", "id"), "near-distinct")
    links = stored(_bucket_links(texts.select("node", "size", "copies", "bands"), base.select("node", "_text")), "near-links")
    degree = links.groupBy(F.col("a").alias("node")).agg(F.sum("n").alias("degree"))
    linked = stored(texts.select("digest", "node", "copies", "id").join(components(links), "node", "left")
                    .join(degree, "node", "left").where("copies > 1 or degree > 0")
                    .select("digest", "copies", "id", F.coalesce("root", "node").alias("root"),
                            (F.col("copies") - 1 + F.coalesce("degree", F.lit(0))).alias("n_links")), "near-linked")
    groups = stored(linked.groupBy("root").agg(F.min("id").alias("class_id"), F.count("*").alias("n")), "near-groups")
    classes = lookup(linked, groups, "root", "n").select("digest", "copies", "class_id", "n_links")
    return lookup(signed.select("_id", "digest"), stored(classes, "near-classes"), "digest", "copies").select(
        F.col("_id").alias(id_col), F.coalesce("class_id", "_id").alias("class_id"),
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"))


def document_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate classes of all documents."""
    return near_duplicates(read_table(spark, folder, "documents"))
