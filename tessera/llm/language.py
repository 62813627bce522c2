"""Language identification that looks at whole words first and at ever shorter pieces of words it does not know."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm.wordscores import WORD, WordScores
from tessera.sources.tables import read_table

UNDETERMINED = "und"
PIECES = (5, 4, 3, 2, 1)
#: The model is fitted on so many labelled texts at most, drawn by a hash of their ids.
TRAINING_TEXTS = 6000
KEPT_PER_LENGTH = 10_000


class WordFirstModel:
    """Log frequencies per language of words (length 0) and of word pieces by length."""

    def __init__(self, entries: list[tuple[str, int, str, int, int]]):
        """``entries`` are (language, length, unit, uses, uses of all units of that length in the language)."""
        self.languages = sorted({e[0] for e in entries})
        column = {name: i for i, name in enumerate(self.languages)}
        totals: dict[int, np.ndarray] = {}
        for language, length, _, _, total in entries:
            totals.setdefault(length, np.ones(len(self.languages)))[column[language]] = total + 1
        # A unit that a language lacks counts as half a use there.
        uses: dict[tuple[int, str], np.ndarray] = {}
        for language, length, unit, n, _ in entries:
            uses.setdefault((length, unit), np.full(len(self.languages), 0.5))[column[language]] = n
        self._scores: dict[int, dict[str, tuple[float, ...]]] = {n: {} for n in (0, *PIECES)}
        for (length, unit), by_language in uses.items():
            self._scores[length][unit] = tuple(np.log(by_language / totals[length]).tolist())

    def score(self, word: str) -> tuple[float, ...]:
        """Log frequency of a word by language: its own, or the mean of its longest known pieces."""
        known = self._scores[0].get(word)
        if known is not None:
            return known
        marked = f"_{word}_"
        for length in PIECES:
            scores = self._scores[length]
            found = [scores[piece] for i in range(len(marked) - length + 1)
                     if (piece := marked[i:i + length]) in scores]
            if found:
                return tuple([sum(column) / len(found) for column in zip(*found)])
        return (0.0,) * len(self.languages)


def _pieces(marked: Column, size: int) -> Column:
    """All runs of ``size`` characters, as (length, unit)."""
    starts = F.sequence(F.lit(1), F.greatest(F.char_length(marked) - size + 1, F.lit(1)))
    return F.transform(starts, lambda i: F.struct(
        F.lit(size).alias("length"), F.substring(marked, i, F.lit(size)).alias("unit")))


def fit_language_model(labelled: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                       lang_col: str = "lang") -> WordFirstModel:
    """Counts words and word pieces of at most ``TRAINING_TEXTS`` texts and keeps the most used of each length.

    Rows without an id or a language teach nothing; of rows that share both, the smallest text counts.
    """
    named = labelled.select(F.col(id_col).alias("_id"), F.col(lang_col).alias("lang"), F.col(text_col).alias("text"))
    # Only ids travel to be drawn; the drawn ones are bounded by TRAINING_TEXTS.
    drawn = (named.select("_id", "lang").dropna().distinct()
             .orderBy(F.xxhash64("_id"), "_id", "lang").limit(TRAINING_TEXTS))
    sample = named.join(F.broadcast(drawn), ["_id", "lang"]).groupBy("_id", "lang").agg(F.min("text").alias("text"))
    words = (sample.select("lang", F.explode(F.regexp_extract_all(F.lower("text"), F.lit(f"({WORD})"))).alias("word"))
             .groupBy("lang", "word").agg(F.count("*").alias("n")))
    units = F.concat(F.array(F.struct(F.lit(0).alias("length"), F.col("word").alias("unit"))),
                     *[_pieces(F.concat(F.lit("_"), F.col("word"), F.lit("_")), size) for size in PIECES])
    counted = (words.select("lang", "n", F.explode(units).alias("u"))
               .groupBy("lang", "u.length", "u.unit").agg(F.sum("n").alias("n")))
    group = Window.partitionBy("lang", "length")
    kept = (counted.withColumn("total", F.sum("n").over(group))
            .withColumn("place", F.row_number().over(group.orderBy(F.desc("n"), "unit")))
            .where(F.col("place") <= KEPT_PER_LENGTH))
    rows = kept.select("lang", "length", "unit", "n", "total").orderBy("lang", "length", "place").collect()
    return WordFirstModel([tuple(r) for r in rows])


def _predict_task(model: WordFirstModel):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = WordScores(model.score, len(model.languages))
        for batch in batches:
            langs, scores = [], []
            for text in batch.column(1):
                total, n_words = words.total(text.as_py())
                if n_words == 0 or not model.languages:
                    langs.append(UNDETERMINED)
                    scores.append(0.0)
                    continue
                odds = np.exp(total - total.max())
                langs.append(model.languages[int(odds.argmax())])
                scores.append(float(odds.max() / odds.sum()))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(langs, pa.string()), pa.array(scores, pa.float64())],
                names=["_id", "lang_pred", "score"])
    return run


def predict_language(docs: DataFrame, model: WordFirstModel, id_col: str = "doc_id",
                     text_col: str = "text") -> DataFrame:
    """One row per input row: id, ``lang_pred`` and ``score``, the language's share of the likelihood.

    Texts that are null or hold no letter are ``und`` with score 0; ties go to the first language in order.
    """
    return (docs.select(F.col(id_col).cast("long").alias("_id"), F.col(text_col).alias("_text"))
            .mapInArrow(_predict_task(model), "_id long, lang_pred string, score double")
            .withColumnRenamed("_id", id_col))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicts the language of all documents; a quarter of them, by checksum of the id, is held out of the fit."""
    docs = read_table(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    model = fit_language_model(docs.where(~held_out))
    return predict_language(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
