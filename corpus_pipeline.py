"""Prepares a document collection for training, stage by stage.

Each stage works on the documents that the one before it kept, written as Parquet in the shared work folder:
toxic documents go, one document of each near-duplicate group stays, documents with benchmark passages go, sources are
mixed to their target weights, and the rest is written as token files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.common import stored, words_of
from tessera.llm.decontamination import find_benchmark
from tessera.llm.mixing import mix_sources
from tessera.llm.neighbours import near_duplicates
from tessera.llm.token_files import default_tokenizer, tokenize_to_files
from tessera.llm.toxicity import fit_toxicity_model, held_out, score_toxicity
from tessera.sources.tables import read_table

LEAST_ITEM_WORDS = 5


def _keep(docs: DataFrame, ids: DataFrame, how: str) -> DataFrame:
    return docs.join(stored(ids, "kept-ids"), "doc_id", how).select(docs.columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that are not predicted toxic; those without an id stay."""
    model = fit_toxicity_model(docs, read_table(spark, folder, "labels").where(~held_out()))
    return _keep(docs, score_toxicity(docs, model).where("predicted = 1").select("doc_id"), "left_anti")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The document with the smallest id of every group; of repeated rows one stays."""
    others = near_duplicates(docs).where("class_id != doc_id").select("doc_id")
    return _keep(docs, others, "left_anti").dropDuplicates()


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents in which no benchmark item was found; those without an id or a text stay.

    Items under ``LEAST_ITEM_WORDS`` words are phrases that clean documents hold too, so they remove nothing.
    """
    items = read_table(spark, folder, "benchmark").where(F.size(words_of("text")) >= LEAST_ITEM_WORDS)
    found = find_benchmark(docs, items)
    return _keep(docs, found.select("doc_id").distinct(), "left_anti")


def mix_to_weights(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Each document as often as the mix takes it, to the nearest whole number; documents not taken go.

    Rows with one id, or without any, are all repeated as often as the one that is taken most.
    """
    copies = F.round(F.try_divide("taken", "size")).cast("int")
    taken = mix_sources(docs).groupBy(F.col("doc_id").alias("of")).agg(F.max(copies).alias("copies")).where("copies > 0")
    rows = docs.select(F.col("doc_id").alias("id"), F.struct(*docs.columns).alias("row"))
    repeated = rows.join(stored(taken, "taken-ids"), F.col("id").eqNullSafe(F.col("of")))
    return repeated.select("row", F.explode(F.sequence(F.lit(1), "copies"))).select("row.*")


def write_tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Writes the token files; returns the file, place, length and checksum of every document; a null text is empty."""
    return tokenize_to_files(docs, default_tokenizer())


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("mixing", mix_to_weights),
    ("tokens", write_tokens),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Applies all stages to the documents of the folder."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), f"corpus-{name}")
    return docs
