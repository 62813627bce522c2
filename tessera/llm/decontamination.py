"""Search for benchmark passages in documents, edited ones included.

A random walk over the words of a window (the CGK embedding) turns a small edit distance into a small Hamming
distance: it repeats or passes each word by a coin drawn from the step and the word, so two windows fall back into
step soon after an edit.  Windows that agree in a few sampled steps are candidates; the draw is repeated to reach the
recall wanted.  Each candidate is then checked by its exact edit distance in words.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.common import words_of
from tessera.sources.tables import read_table

DRAWS = 10
SAMPLED_STEPS = 5
#: A match may differ from its item in one word of five.
EDIT_SHARE = 0.2
ITEMS_AT_ONCE = 5000
WORDS_AT_ONCE = 1_000_000


def window_size(item_words: int) -> int:
    """The largest power of two such that steps of half a window cannot miss a whole window inside the item.

    Items under five words take windows one word shorter than they are, which are sought at every word.
    """
    if item_words < 5:
        return max(1, item_words - 1)
    size = 4
    while item_words >= 3 * size - 1:
        size *= 2
    return size


def walk_keys(words: np.ndarray, starts: np.ndarray, size: int, draw: int) -> np.ndarray:
    """Keys of the windows of ``size`` words at ``starts``: the words that the walk meets at the sampled steps."""
    random = np.random.default_rng([size, draw])
    steps = 2 * size
    sampled = set(random.choice(steps, min(SAMPLED_STEPS, steps), replace=False).tolist())
    coins = random.integers(1, 1 << 63, steps, dtype=np.uint64) | np.uint64(1)
    at, last = starts.copy(), starts + size - 1
    keys = np.zeros(len(starts), dtype=np.uint64)
    for step in range(max(sampled) + 1):
        word = words[at]
        if step in sampled:
            keys = (keys ^ word) * np.uint64(0x9E3779B97F4A7C15)
        at += ((word * coins[step]) >> np.uint64(63)).astype(np.int64)
        np.minimum(at, last, out=at)
    return keys


def best_match(item: np.ndarray, words: np.ndarray) -> tuple[int, int]:
    """The least number of word edits between ``item`` and any run of ``words``, and where that run ends."""
    places = np.arange(len(words) + 1)
    row = np.zeros(len(words) + 1, dtype=np.int64)
    for n, word in enumerate(item, 1):
        new = np.empty_like(row)
        new[0] = n
        new[1:] = np.minimum(row[:-1] + (words != word), row[1:] + 1)
        row = np.minimum.accumulate(new - places) + places
    end = int(row.argmin())
    return int(row[end]), end


class BenchmarkIndex:
    """Walk keys of every window of every item, by window size and draw."""

    def __init__(self, items: list[tuple[int, np.ndarray]]):
        self.items = items
        by_size: dict[int, list[tuple[int, int]]] = defaultdict(list)
        for number, (_, words) in enumerate(items):
            size = window_size(len(words))
            by_size[size] += [(number, offset) for offset in range(len(words) - size + 1)]
        self.tables = []
        flat = np.concatenate([words for _, words in items]) if items else np.zeros(0, np.uint64)
        first = np.cumsum([0] + [len(words) for _, words in items])
        for size, places in sorted(by_size.items()):
            places = np.array(places)
            for draw in range(DRAWS):
                keys = walk_keys(flat, first[places[:, 0]] + places[:, 1], size, draw)
                order = np.argsort(keys, kind="stable")
                present = np.zeros(1 << 16, dtype=bool)
                present[keys >> np.uint64(48)] = True
                self.tables.append((size, draw, keys[order], places[order], present))

    def candidates(self, words: np.ndarray, bounds: np.ndarray) -> set[tuple[int, int, int]]:
        """(document, item, place of the item's first word) for all windows that share a key with an item.

        Documents lie in ``words`` one after another, document ``d`` from ``bounds[d]`` to ``bounds[d + 1]``.
        """
        found: set[tuple[int, int, int]] = set()
        starts, at_size = np.zeros(0, np.int64), None
        for size, draw, keys, places, present in self.tables:
            if size != at_size:
                starts = np.concatenate([np.arange(a, b - size + 1, max(1, size // 2)) for a, b in zip(bounds, bounds[1:])])
                at_size = size
            own = walk_keys(words, starts, size, draw)
            likely = np.flatnonzero(present[own >> np.uint64(48)])
            low = np.searchsorted(keys, own[likely], side="left")
            high = np.searchsorted(keys, own[likely], side="right")
            for hit in np.flatnonzero(high > low):
                start = int(starts[likely[hit]])
                doc = int(np.searchsorted(bounds, start, side="right")) - 1
                for number, offset in places[low[hit]:high[hit]].tolist():
                    # Edits shift the place a little; near places are one candidate.
                    found.add((doc, number, (start - offset) // 4 * 4))
        return found

    def matches(self, words: np.ndarray, bounds: np.ndarray) -> dict[tuple[int, int], tuple[int, int]]:
        """(document, item) to (edits, place of the last word in the document) of the closest match, if close enough."""
        best: dict[tuple[int, int], tuple[int, int]] = {}
        for doc, number, place in self.candidates(words, bounds):
            item = self.items[number][1]
            allowed = int(len(item) * EDIT_SHARE)
            low = max(int(bounds[doc]), place - allowed)
            part = words[low:min(int(bounds[doc + 1]), place + 4 + len(item) + allowed)]
            if np.isin(item, part, invert=True).sum() > allowed:
                continue
            edits, end = best_match(item, part)
            match = (edits, low + end - int(bounds[doc]))
            if edits <= allowed and match < best.get((doc, number), (allowed + 1, 0)):
                best[doc, number] = match
        return best


def _search_task(items: list[tuple[int, np.ndarray]]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = BenchmarkIndex(items)
        for batch in batches:
            ids = batch.column(0).to_pylist()
            lengths = np.diff(batch.column(1).offsets.to_numpy())
            words = batch.column(1).flatten().to_numpy().view(np.uint64)
            bounds = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int64)
            first = 0
            while first < len(ids):
                last = max(first + 1, int(np.searchsorted(bounds, bounds[first] + WORDS_AT_ONCE)))
                last = min(last, len(ids))
                own = bounds[first:last + 1]
                rows = [{"_id": ids[first + doc], "item_id": items[number][0], "last_word": end, "edits": edits,
                         "similarity": 1 - edits / len(items[number][1])}
                        for (doc, number), (edits, end) in sorted(index.matches(words, own).items())]
                yield pa.RecordBatch.from_pylist(rows, schema=MATCH_SCHEMA)
                first = last
    return run


MATCH_SCHEMA = pa.schema([("_id", pa.int64()), ("item_id", pa.int64()), ("last_word", pa.int64()),
                          ("edits", pa.int64()), ("similarity", pa.float64())])


def _hashed(df: DataFrame, id_col: str, text_col: str) -> DataFrame:
    return df.select(F.col(id_col).cast("long").alias("_id"),
                     F.transform(words_of(F.lower(text_col)), lambda w: F.xxhash64(w)).alias("_words"))


def find_benchmark(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document and benchmark item found in it: ids, edits, similarity, and the match's last word's number.

    Words are compared in lower case.  An item under five words matches only where it stands unchanged; empty items and null texts match nothing.  The benchmark is searched
    in blocks of about ``ITEMS_AT_ONCE`` items, so its size is not limited.  Repeated rows give repeated results.
    """
    items = _hashed(benchmark, "item_id", "text").where(F.size("_words") > 0).distinct()
    blocks = -(-items.count() // ITEMS_AT_ONCE) or 1
    hashed, found = _hashed(docs, id_col, text_col), None
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("_words"), F.lit(blocks)) == block).orderBy("_id", "_words").collect()
        part = hashed.mapInArrow(
            _search_task([(r["_id"], np.array(r["_words"], dtype=np.int64).view(np.uint64)) for r in rows]),
            "_id long, item_id long, last_word long, edits long, similarity double")
        found = part if found is None else found.union(part)
    return found.withColumnRenamed("_id", id_col)


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All benchmark passages in all documents."""
    return find_benchmark(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
