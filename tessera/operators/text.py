"""Word statistics over lines of text.

Every statistic is a column expression followed by one aggregation, so the
map side combines counts before the shuffle and a very frequent word costs
one row per task, not one row per occurrence.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions.text import initial, space_tokens, whitespace_tokens

TOKENIZERS = {"space": space_tokens, "whitespace": whitespace_tokens}


def split_lines(lines: DataFrame) -> DataFrame:
    """Each line as the array of its space tokens: ``(doc_id, line_no, words)``."""
    return lines.select("doc_id", "line_no", space_tokens(F.col("line")).alias("words"))


def tokenize(lines: DataFrame, mode: str = "space") -> DataFrame:
    """One row per token occurrence: ``(doc_id, line_no, token_no, word)``."""
    tokens = TOKENIZERS[mode](F.col("line"))
    return lines.select("doc_id", "line_no", F.posexplode(tokens).alias("token_no", "word"))


def words(lines: DataFrame, mode: str = "space") -> DataFrame:
    """Just the tokens, one row per occurrence (column ``word``)."""
    return lines.select(F.explode(TOKENIZERS[mode](F.col("line"))).alias("word"))


def word_pairs(lines: DataFrame, mode: str = "whitespace") -> DataFrame:
    """``(word, 1)`` per occurrence, with no grouping step."""
    return words(lines, mode).select("word", F.lit(1).alias("one"))


def word_count(lines: DataFrame, mode: str = "space", lower: bool = False) -> DataFrame:
    """Occurrences per distinct token (optionally case-folded)."""
    w = words(lines, mode)
    if lower:
        w = w.select(F.lower("word").alias("word"))
    return w.groupBy("word").agg(F.count(F.lit(1)).alias("n"))


def word_length_count(lines: DataFrame, mode: str = "space", unit: str = "chars") -> DataFrame:
    """Histogram of token lengths in code points (``chars``) or UTF-8 bytes (``bytes``)."""
    length = F.length("word") if unit == "chars" else F.octet_length("word")
    return (words(lines, mode).groupBy(length.cast("int").alias("length"))
            .agg(F.count(F.lit(1)).alias("n")))


def avg_word_length_by_initial(lines: DataFrame, mode: str = "space", unit: str = "chars",
                               lower: bool = True) -> DataFrame:
    """Mean token length per initial character; empty tokens are left out."""
    w = words(lines, mode).where(F.col("word") != "")
    first = F.lower(initial(F.col("word"))) if lower else initial(F.col("word"))
    length = F.length("word") if unit == "chars" else F.octet_length("word")
    return (w.groupBy(first.alias("initial"))
            .agg((F.sum(length) / F.count(F.lit(1))).alias("avg_length"), F.count(F.lit(1)).alias("n")))


def avg_word_length_truncated(lines: DataFrame, mode: str = "whitespace") -> DataFrame:
    """Mean UTF-8 length per initial as an integer quotient, returned as a double."""
    w = words(lines, mode).where(F.col("word") != "")
    return (w.groupBy(initial(F.col("word")).alias("initial"))
            .agg(F.sum(F.octet_length("word")).alias("total"), F.count(F.lit(1)).alias("n"))
            .select("initial", F.expr("CAST(total div n AS DOUBLE)").alias("avg_length")))


def line_count(lines: DataFrame) -> DataFrame:
    return lines.agg(F.count(F.lit(1)).alias("n_lines"))


def distinctive_words(lines: DataFrame, n_files: int, k: int = 10) -> DataFrame:
    """Per file the ``k`` words that set it apart: ``(doc_id, rank, word, n, n_files, score)``.

    A word's score is its occurrences in the file times the logarithm of ``n_files``, the number of all files, over the
    number of files that hold it.  Case is folded; words of every file score 0 and never appear.  Ties go by word.
    """
    counts = (lines.select("doc_id", F.explode(whitespace_tokens(F.col("line"))).alias("word"))
              .groupBy("doc_id", F.lower("word").alias("word")).agg(F.count(F.lit(1)).alias("n")))
    # Both sides of the join read ``n``, so Spark cuts and counts the words once and shares the shuffled counts.
    # Words of all files drop out before the join, so the most frequent ones meet nothing in it.
    spread = counts.groupBy("word").agg(F.count_if(F.col("n") > 0).alias("n_files")).where(F.col("n_files") < n_files)
    scored = counts.join(spread, "word").withColumn(
        "score", F.round(F.col("n") * F.log(F.lit(float(n_files)) / F.col("n_files")), 6)).where("score > 0")
    best = Window.partitionBy("doc_id").orderBy(F.desc("score"), "word")
    return scored.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select(
        "doc_id", "rank", "word", "n", "n_files", "score")
