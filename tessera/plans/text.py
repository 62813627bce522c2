"""Text jobs: lines, tokens, word statistics, corpus numbering and inverted indexes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import indexes
from tessera.operators import text as ops
from tessera.operators.ordering import sort_by_key, top_k
from tessera.session import ensure_checkpoint_dir, fresh_dir
from tessera.sources import sinks
from tessera.sources import text as src

TOP_K = 10
DEFAULT_REDUCERS = 4


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return src.read_documents(spark, folder)


def lines(spark: SparkSession, folder: str) -> DataFrame:
    return src.read_lines(documents(spark, folder))


def read_lines(spark: SparkSession, folder: str) -> DataFrame:
    return lines(spark, folder)


def line_offsets(spark: SparkSession, folder: str) -> DataFrame:
    return src.line_offsets(documents(spark, folder))


def line_count(spark: SparkSession, folder: str) -> DataFrame:
    return ops.line_count(lines(spark, folder))


def split_lines(spark: SparkSession, folder: str) -> DataFrame:
    return ops.split_lines(lines(spark, folder))


def tokenize_whitespace(spark: SparkSession, folder: str) -> DataFrame:
    return ops.tokenize(lines(spark, folder), "whitespace").select(
        "doc_id", "line_no", F.col("token_no").cast("int"), "word")


def word_count(spark: SparkSession, folder: str) -> DataFrame:
    return ops.word_count(lines(spark, folder), "space")


def word_count_lower(spark: SparkSession, folder: str) -> DataFrame:
    return ops.word_count(lines(spark, folder), "space", lower=True)


def word_count_sorted(spark: SparkSession, folder: str) -> DataFrame:
    return sort_by_key(word_count(spark, folder), "word")


def top_words(spark: SparkSession, folder: str, k: int = TOP_K) -> DataFrame:
    return top_k(word_count(spark, folder), k, ["n"], ["word"])


def word_length_count(spark: SparkSession, folder: str) -> DataFrame:
    return ops.word_length_count(lines(spark, folder), "space", "chars")


def avg_word_length_by_initial(spark: SparkSession, folder: str) -> DataFrame:
    return ops.avg_word_length_by_initial(lines(spark, folder), "space", "chars", lower=True)


def number_lines(spark: SparkSession, folder: str) -> DataFrame:
    return indexes.number_lines(documents(spark, folder))


def number_tokens(spark: SparkSession, folder: str) -> DataFrame:
    return indexes.number_tokens(documents(spark, folder))


def word_line_postings(spark: SparkSession, folder: str) -> DataFrame:
    return indexes.word_line_postings(indexes.number_lines(documents(spark, folder)))


def inverted_index_positions(spark: SparkSession, folder: str) -> DataFrame:
    return indexes.inverted_index_positions(documents(spark, folder))


def inverted_index_lines(spark: SparkSession, folder: str) -> DataFrame:
    return indexes.inverted_index_lines(documents(spark, folder))


def inverted_index_offsets_by_file(spark: SparkSession, folder: str) -> DataFrame:
    return indexes.inverted_index_offsets(documents(spark, folder), by_document=True)


# --- batch jobs over a folder of text files ------------------------------------
# The line jobs take a line table ``(doc_id, line_no, line)`` (from
# ``read_text_folder_lines`` for raw files, which splits large files across
# tasks), an output folder and a reducer count, and write tab-separated text.
# The offset index takes whole documents, since offsets are counted per file.

def word_count_to_text(lines_df: DataFrame, output: str, reducers: int = DEFAULT_REDUCERS) -> None:
    counts = ops.word_count(lines_df, "whitespace")
    sinks.write_key_value_text(counts, output, "word", "n", files=reducers)


def word_length_count_to_text(lines_df: DataFrame, output: str, reducers: int = DEFAULT_REDUCERS) -> None:
    hist = ops.word_length_count(lines_df, "whitespace", "bytes")
    sinks.write_key_value_text(hist, output, "length", "n", files=reducers)


def avg_word_length_to_text(lines_df: DataFrame, output: str, reducers: int = DEFAULT_REDUCERS) -> DataFrame:
    """Writes ``initial<TAB>avg_length`` and returns the full result (with counts), checkpointed once."""
    ensure_checkpoint_dir(lines_df.sparkSession)
    result = ops.avg_word_length_by_initial(lines_df, "whitespace", "bytes",
                                            lower=False).checkpoint(eager=True)
    sinks.write_key_value_text(result, output, "initial", "avg_length", files=reducers)
    return result


def avg_word_length_truncated_to_text(lines_df: DataFrame, output: str,
                                      reducers: int = DEFAULT_REDUCERS) -> None:
    result = ops.avg_word_length_truncated(lines_df, "whitespace")
    sinks.write_key_value_text(result, output, "initial", "avg_length", files=reducers)


def inverted_index_offsets_to_text(lines_df: DataFrame, output: str, reducers: int = DEFAULT_REDUCERS) -> None:
    """Writes the index of ``(doc_id, offset, line)`` rows, equal offsets of different files once."""
    index = indexes.index_line_offsets(lines_df)
    sinks.write_key_value_text(index, output, "word", "offsets", files=reducers)


def word_pairs_to_text(lines_df: DataFrame, output: str) -> None:
    """Map-only: ``word<TAB>1`` per occurrence, no shuffle and no aggregation."""
    pairs = ops.word_pairs(lines_df, "whitespace")
    pairs.select(F.concat_ws("\t", "word", F.col("one").cast("string")).alias("value")) \
        .write.mode("overwrite").text(output)


def word_count_job_on_folder(spark: SparkSession, input_folder: str, output_folder: str,
                             reducers: int = DEFAULT_REDUCERS) -> None:
    word_count_to_text(src.read_text_folder_lines(spark, input_folder), output_folder, reducers)


def word_count_job(spark: SparkSession, folder: str) -> DataFrame:
    out = fresh_dir(spark, "word-count")
    word_count_to_text(lines(spark, folder), out)
    return sinks.read_key_value_text(spark, out, "word", "n", value_type="bigint")


def word_length_count_job(spark: SparkSession, folder: str) -> DataFrame:
    out = fresh_dir(spark, "word-length-count")
    word_length_count_to_text(lines(spark, folder), out)
    return sinks.read_key_value_text(spark, out, "length", "n", key_type="int", value_type="bigint")


def avg_word_length_job(spark: SparkSession, folder: str) -> DataFrame:
    return avg_word_length_to_text(lines(spark, folder), fresh_dir(spark, "avg-word-length"))


def avg_word_length_truncated_job(spark: SparkSession, folder: str) -> DataFrame:
    out = fresh_dir(spark, "avg-word-length-truncated")
    avg_word_length_truncated_to_text(lines(spark, folder), out)
    return sinks.read_key_value_text(spark, out, "initial", "avg_length", value_type="double")


def inverted_index_offsets_job(spark: SparkSession, folder: str) -> DataFrame:
    out = fresh_dir(spark, "inverted-index-offsets")
    inverted_index_offsets_to_text(line_offsets(spark, folder), out)
    return sinks.read_key_value_text(spark, out, "word", "offsets", value_type="array<bigint>")


def word_pairs_map_only(spark: SparkSession, folder: str) -> DataFrame:
    out = fresh_dir(spark, "word-pairs")
    word_pairs_to_text(lines(spark, folder), out)
    return sinks.read_key_value_text(spark, out, "word", "one", value_type="int")


def distinctive_words_by_file(spark: SparkSession, folder: str) -> DataFrame:
    """The ten words of every file that set it apart from the rest of the collection."""
    return ops.distinctive_words(lines(spark, folder), documents(spark, folder).count(), TOP_K)
