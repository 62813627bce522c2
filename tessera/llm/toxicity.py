"""Toxicity scores from averaged subword embeddings under a linear softmax.

A word is the mean of the vectors of its character n-grams and of itself, so a misspelt insult still shares most of
its vectors with the one seen in training.  Embeddings and softmax weights are trained together.  With two classes the
softmax needs one number per n-gram, its vector times the difference of the class weights; training and scoring both
work on these numbers.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.wordscores import WORD, WordScores
from tessera.sources.tables import read_table

BUCKETS = 1 << 17
DIMENSIONS = 8
PIECES = (3, 4, 5)
#: Each average includes so many words without a pull, so that one odd word does not condemn a very short text.
NEUTRAL_WORDS = 20
#: The model is fitted on so many labelled texts at most, drawn by a hash of their ids, up to half of them toxic.
TRAINING_TEXTS = 4000
STEPS, RATE, PENALTY, LEAST_TEXTS = 200, 0.1, 0.005, 5
THRESHOLD = 0.7


def subwords(word: str) -> list[int]:
    """Buckets of a word with its ends marked, first, and of its character n-grams."""
    marked = f"<{word}>"
    return [zlib.crc32(marked.encode()) % BUCKETS] + [
        zlib.crc32(marked[i:i + n].encode()) % BUCKETS for n in PIECES for i in range(len(marked) - n + 1)]


def shares(n_buckets: np.ndarray) -> np.ndarray:
    """Weights of the buckets of words, one word after another, from the number of buckets of each.

    Half of a word's vector is that of the word itself, its first bucket, the rest the mean of its n-grams.
    """
    weights = np.repeat(0.5 / np.maximum(1, n_buckets - 1), n_buckets)
    weights[np.cumsum(n_buckets) - n_buckets] = 0.5
    return weights


class ToxicityModel:
    """``parts`` is the pull of n-gram buckets toward the toxic class, ``bias`` that of any text."""

    def __init__(self, parts: dict[int, float], bias: float):
        self.parts, self.bias = parts, bias

    def score_word(self, word: str) -> tuple[float]:
        whole, *pieces = subwords(word)
        pull = self.parts.get(whole, 0.0) / 2
        known = [self.parts[p] for p in pieces if p in self.parts]
        return (pull + sum(known) / (2 * len(pieces)) if known else pull,)

    def probability(self, total: float, n_words: int) -> float:
        """Of a text, from the sum of its word scores; 0 words leave the share of toxic texts in training."""
        return float(1 / (1 + np.exp(-np.clip(total / (n_words + NEUTRAL_WORDS) + self.bias, -50, 50))))


#: The distinct words of a text, separated by blanks, and their counts as 4-byte integers.
PackedWords = tuple[str, bytes]


def word_counts(text: str | None | PackedWords) -> Counter[str]:
    if isinstance(text, tuple):
        return Counter(dict(zip(text[0].split(), np.frombuffer(text[1], np.int32).tolist())))
    return Counter(regex.findall(WORD, (text or "").lower()))


def _bucket_shares(texts: list[str | PackedWords]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text number, bucket and weight of every n-gram bucket in every text's average."""
    spread: dict[str, np.ndarray] = {}
    sizes, buckets, weights = [0], [np.zeros(0, np.int32)], [np.zeros(0, np.float32)]
    for text in texts:
        words = word_counts(text)
        for word in words:
            if word not in spread:
                spread[word] = np.array(subwords(word), dtype=np.int32)
        if words:
            found = [spread[w] for w in words]
            n_buckets = np.array([len(b) for b in found])
            total = np.bincount(np.concatenate(found), shares(n_buckets) * np.repeat(list(words.values()), n_buckets))
            buckets.append(np.flatnonzero(total).astype(np.int32))
            weights.append((total[buckets[-1]] / (words.total() + NEUTRAL_WORDS)).astype(np.float32))
        sizes.append(len(buckets[-1]) if words else 0)
    docs = np.repeat(np.arange(len(texts), dtype=np.int32), sizes[1:])
    return docs, np.concatenate(buckets), np.concatenate(weights)


def train(texts: list[str | PackedWords], toxic: np.ndarray, seed: int = 5, stands_for: np.ndarray | None = None) -> ToxicityModel:
    """Fits embeddings and softmax weights together by gradient steps on the mean log loss.

    Texts may be given as their packed word counts.  ``stands_for`` is the number of texts that each text counts as, one if not given.
    Buckets are scaled to like spread, and a penalty on the length of each embedding clears those without a steady
    effect.  Without texts of both classes every text gets the share of toxic ones.
    """
    part = np.ones(len(texts)) if stands_for is None else stands_for
    part = part / max(part.sum(), 1e-12)
    rate = float(np.clip(toxic @ part, 1e-3, 1 - 1e-3))
    bias = float(np.log(rate / (1 - rate)))
    doc, bucket, weight = _bucket_shares(texts)
    often = np.bincount(bucket, minlength=BUCKETS) >= LEAST_TEXTS
    used = often[bucket]
    # Only the buckets in use are kept, numbered anew.
    doc, bucket, weight = doc[used], (np.cumsum(often, dtype=np.int32) - 1)[bucket[used]], weight[used]
    buckets = np.flatnonzero(often)
    if not len(doc) or toxic.min() == toxic.max():
        return ToxicityModel({}, bias)
    scale = 1 / np.sqrt(np.bincount(bucket, weight ** 2 * part[doc], len(buckets)) + 1e-7)
    weight *= scale[bucket].astype(np.float32)
    random = np.random.default_rng(seed)
    embedding = random.normal(0, 1e-3, (BUCKETS, DIMENSIONS))[buckets]
    direction = random.normal(0, 1, DIMENSIONS)
    direction /= np.linalg.norm(direction)
    for _ in range(STEPS):
        logits = np.bincount(doc, weight * (embedding @ direction)[bucket], len(texts)) + bias
        error = (1 / (1 + np.exp(-np.clip(logits, -50, 50))) - toxic) * part
        slope = np.bincount(bucket, error[doc] * weight, len(buckets))
        turn = slope @ embedding
        embedding -= RATE * slope[:, None] * direction
        length = np.linalg.norm(embedding, axis=1, keepdims=True)
        embedding *= np.maximum(0, 1 - RATE * PENALTY / np.maximum(length, 1e-12))
        direction -= RATE * turn
        bias -= RATE * float(error.sum())
    parts = embedding @ direction * scale
    return ToxicityModel({int(buckets[b]): float(parts[b]) for b in np.flatnonzero(parts)}, bias)


def class_draws(n_toxic: int, n_clean: int) -> tuple[int, int]:
    """How many toxic and clean texts to draw: half of ``TRAINING_TEXTS`` each, or more where the other has fewer."""
    half = TRAINING_TEXTS // 2
    return min(n_toxic, max(half, TRAINING_TEXTS - n_clean)), min(n_clean, max(half, TRAINING_TEXTS - n_toxic))


def _count_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        bags = [word_counts(text.as_py()) for text in batch.column(2)]
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), batch.column(1), pa.array([" ".join(bag) for bag in bags], pa.string()),
             pa.array([np.array(list(bag.values()), np.int32).tobytes() for bag in bags], pa.binary())],
            names=["_id", "_toxic", "words", "counts"])


def fit_toxicity_model(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id",
                       text_col: str = "text", label_col: str = "toxic") -> ToxicityModel:
    """Trains on at most ``TRAINING_TEXTS`` labelled texts; labels without a value or a text are left out.

    N-grams in fewer than ``LEAST_TEXTS`` of these texts are ignored.  Of rows with one id one text is used.  Tasks count
    the words, so that a very long text reaches the driver as its distinct words only.  Toxic and clean texts are drawn apart, so that rare toxic ones are not lost, and weighted back to their true shares.
    """
    labelled = (labels.where(F.col(label_col).isNotNull()).groupBy(F.col(id_col).alias("_id"))
                .agg((F.max(label_col) > 0).alias("_toxic")))
    sizes = labelled.agg(F.count_if("_toxic"), F.count_if(~F.col("_toxic"))).first()
    draws = class_draws(*sizes)
    in_order = labelled.orderBy(F.xxhash64("_id"), "_id")
    drawn = in_order.where("_toxic").limit(draws[0]).union(in_order.where("not _toxic").limit(draws[1]))
    # The drawn labels, and with them the collected rows, are bounded by TRAINING_TEXTS.
    rows = (docs.select(F.col(id_col).cast("long").alias("_id"), F.col(text_col).alias("_text")).where("_text is not null")
            .join(F.broadcast(drawn), "_id").select("_id", "_toxic", "_text")
            .mapInArrow(_count_task, "_id long, _toxic boolean, words string, counts binary")
            .groupBy("_id", "_toxic").agg(F.min(F.struct("words", "counts")).alias("bag"))
            .orderBy("_id").select("_toxic", "bag.*").collect())
    toxic = np.array([float(r["_toxic"]) for r in rows])
    toxic_part, clean_part = (size / max(1, draw) for size, draw in zip(sizes, draws))
    return train([(r["words"], bytes(r["counts"])) for r in rows], toxic, stands_for=np.where(toxic > 0, toxic_part, clean_part))


def _score_task(model: ToxicityModel):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = WordScores(model.score_word, 1)
        for batch in batches:
            scores = []
            for text in batch.column(1):
                total, n_words = words.total(text.as_py())
                scores.append(model.probability(float(total[0]), n_words))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores, pa.float64())], names=["_id", "score"])
    return run


def score_toxicity(docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: id, ``score`` and ``predicted`` (1 from ``THRESHOLD`` on).

    Null texts and those without a word get the share of toxic texts in training; repeated rows are scored each.
    """
    return (docs.select(F.col(id_col).cast("long").alias("_id"), F.col(text_col).alias("_text"))
            .mapInArrow(_score_task(model), "_id long, score double")
            .select(F.col("_id").alias(id_col), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted")))


def held_out(id_col: str = "doc_id"):
    """A third of all ids, by checksum, from which nothing is learned."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % 3 == 1


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Scores all documents with a model fitted on the labelled documents that are not held out."""
    docs = read_table(spark, folder, "documents")
    model = fit_toxicity_model(docs, read_table(spark, folder, "labels").where(~held_out()))
    return score_toxicity(docs, model).select("doc_id", held_out().alias("held_out"), "score", "predicted")
