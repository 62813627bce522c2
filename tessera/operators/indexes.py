"""Corpus numbering and inverted indexes.

Corpus order is: files by path ascending (binary order), lines in file
order, tokens in line order.  Numbers are assigned without a global window:
each file gets the count of lines (or tokens) of all files before it from a
two-level running total over a per-file summary, and each line or token adds
its index inside the file, which ``posexplode`` yields in the task that
already holds the file.

Posting lists are built in two steps: sorted runs per word and position
range (spread over many tasks, so a frequent word is sorted in parallel),
then one concatenation of the runs per word in range order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions.text import body_lines, file_space_tokens, space_tokens, whitespace_tokens
from tessera.operators.joins import join_measured
from tessera.operators.numbering import exclusive_running_totals
from tessera.sources.text import line_offsets

# Width of the position range whose postings are sorted together in step one.
RUN_WIDTH = 1 << 20


def _file_sizes(unit: str):
    lines = body_lines(F.col("body"))
    counted = lines if unit == "n_lines" else file_space_tokens(lines)
    return F.coalesce(F.size(counted), F.lit(0)).cast("bigint").alias(unit)


def file_bases(documents: DataFrame, unit: str = "n_lines") -> DataFrame:
    """``(doc_id, <unit>_before)``: lines (``n_lines``) or space tokens (``n_tokens``) of all earlier files."""
    per_file = documents.select("doc_id", _file_sizes(unit))
    return exclusive_running_totals(per_file, ["doc_id"], [unit]).drop(unit)


def _with_bases(documents: DataFrame, unit: str) -> DataFrame:
    """Attach each file's base; the per-file table is broadcast only when its measured size allows."""
    return join_measured(documents, file_bases(documents, unit), "doc_id")


def number_lines(documents: DataFrame) -> DataFrame:
    """``(line_id, doc_id, line)`` with a gap-free 0-based corpus-wide line number."""
    return (_with_bases(documents, "n_lines")
            .select("doc_id", "n_lines_before", F.posexplode(body_lines(F.col("body"))).alias("i", "line"))
            .select((F.col("n_lines_before") + F.col("i")).alias("line_id"), "doc_id", "line"))


def number_tokens(documents: DataFrame) -> DataFrame:
    """``(position, word)``: every space token with a gap-free 0-based corpus position."""
    return (_with_bases(documents, "n_tokens")
            .select("n_tokens_before",
                    F.posexplode(file_space_tokens(body_lines(F.col("body")))).alias("i", "word"))
            .select((F.col("n_tokens_before") + F.col("i")).alias("position"), "word"))


def word_line_postings(numbered_lines: DataFrame) -> DataFrame:
    """Distinct ``(word, line_id)`` pairs of space tokens.

    Tokens are de-duplicated inside each line, and a line id belongs to one
    line, so the pairs are distinct without a shuffle.
    """
    return numbered_lines.select(
        F.explode(F.array_distinct(space_tokens(F.col("line")))).alias("word"), "line_id")


def sorted_postings(pairs: DataFrame, key: str, value: str, out: str, run_width: int = RUN_WIDTH) -> DataFrame:
    """``(key, out)`` where ``out`` is the ascending list of the ``value``s of each key.

    Step one sorts the values of each (key, value range) run; step two
    concatenates a key's runs in range order, which is linear.
    """
    runs = (pairs.groupBy(key, F.floor(F.col(value) / run_width).alias("_run"))
            .agg(F.sort_array(F.collect_list(value)).alias("_values")))
    return runs.groupBy(key).agg(
        F.flatten(F.transform(F.sort_array(F.collect_list(F.struct("_run", "_values"))),
                              lambda r: r["_values"])).alias(out))


def inverted_index_positions(documents: DataFrame) -> DataFrame:
    """For every space token, all its corpus positions, ascending."""
    return sorted_postings(number_tokens(documents), "word", "position", "positions")


def inverted_index_lines(documents: DataFrame) -> DataFrame:
    """For every space token, the ascending distinct corpus line numbers holding it."""
    return sorted_postings(word_line_postings(number_lines(documents)), "word", "line_id", "line_ids")


def _offset_postings(lines: DataFrame) -> DataFrame:
    """``(doc_id, offset, word)`` once per distinct whitespace token of each line."""
    return lines.select(
        "doc_id", "offset", F.explode(F.array_distinct(whitespace_tokens(F.col("line")))).alias("word"))


def inverted_index_offsets(documents: DataFrame, by_document: bool = False) -> DataFrame:
    """Byte offsets of the lines holding each whitespace token."""
    return index_line_offsets(line_offsets(documents), by_document)


def index_line_offsets(lines: DataFrame, by_document: bool = False) -> DataFrame:
    """The offset index of lines whose offsets are known, ``(doc_id, offset, line)``.

    ``by_document=False`` merges all files (equal offsets of different files
    appear once); ``True`` keeps one row per (word, file).
    """
    postings = _offset_postings(lines)
    if by_document:
        return (postings.groupBy("word", "doc_id")
                .agg(F.sort_array(F.collect_list("offset")).alias("offsets")))
    return sorted_postings(postings.select("word", "offset").distinct(), "word", "offset", "offsets")
