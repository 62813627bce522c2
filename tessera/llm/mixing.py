"""Mixing sources to target weights.

Word budgets are handed out in equal blocks by the highest quotients (Sainte-Laguë), first to the sources and then
to the shards of each source.  A shard fills its whole number of blocks from its own documents in a seeded order, so
no step needs more than one shard of one source in a task, whatever a source's share of the collection.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm.common import stored, words_of
from tessera.operators.joins import join_measured
from tessera.sources.tables import read_table

BLOCK_WORDS = 16
DOCS_PER_SHARD = 5000
MOST_REPEATS = 3


def apportion(table: DataFrame, group: list[str], item: str, votes: str, seats: str) -> DataFrame:
    """Adds ``quota``: the whole number of a group's ``seats`` that each item gets by highest quotients.

    The quotients of an item are votes / 1, votes / 3, votes / 5 and so on.  Rounding votes to their fair share gives
    the result for a nearby number of seats; only the few quotients that can close the gap are then ranked.  Ties go
    to the smaller item.  Items without votes get nothing.
    """
    whole = Window.partitionBy(*group)
    total, n = F.sum(votes).over(whole), F.count("*").over(whole)
    share = F.when(total > 0, F.col(votes) / total * F.col(seats)).otherwise(0.0)
    rounded = (table.withColumn("_share", share).withColumn("_n", n)
               .withColumn("_near", F.floor(F.col("_share") + 0.5))
               .withColumn("_gap", F.when(total > 0, F.col(seats) - F.sum("_near").over(whole)).otherwise(F.lit(0))))
    # No item moves further than this when the divisor moves to close the gap.
    reach = (F.ceil(F.col("_share") * F.col("_n") / (2 * F.greatest(F.col(seats), F.lit(1)))) + 1).cast("int")
    steps = F.when((F.col("_gap") != 0) & (F.col(votes) > 0), F.sequence(F.lit(1), reach))
    seat = F.when(F.col("_gap") > 0, F.col("_near") + F.col("_step")).otherwise(F.col("_near") - F.col("_step") + 1)
    quotient = F.col(votes) / (2 * seat - 1) * F.signum(F.col("_gap"))
    order = Window.partitionBy(*group).orderBy(F.desc("_quotient"), item, "_step")
    moves = (rounded.select(*group, item, votes, "_gap", "_near", F.explode(steps).alias("_step"))
             .where(seat >= 1).withColumn("_quotient", quotient)
             .withColumn("_rank", F.row_number().over(order)).where(F.col("_rank") <= F.abs("_gap"))
             .groupBy(*group, item).agg(F.sum(F.signum("_gap")).cast("long").alias("_moved")))
    return (rounded.join(moves, [*group, item], "left")
            .withColumn("quota", F.col("_near") + F.coalesce("_moved", F.lit(0)))
            .select(*table.columns, "quota"))


def source_targets(sources: DataFrame, size: str = "source_size") -> DataFrame:
    """Adds ``target``: each source's words in a mix as large as all sources together.

    Sources in code point order weigh 1, 2, 3 and again 1, 2, 3.  No target exceeds three times its source; what is
    cut off goes to the others by weight.  The ordered pass reads one row per source, never documents.
    """
    weighed = sources.withColumn("_weight", (F.row_number().over(Window.orderBy("source_key")) - 1) % 3 + 1)
    limit = F.col(size) * MOST_REPEATS
    by_limit = Window.orderBy(limit / F.col("_weight"), "source_key").rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy(F.lit(1))
    left = F.sum(size).over(everything) - F.coalesce(F.sum(limit).over(by_limit), F.lit(0))
    weight_left = F.sum("_weight").over(everything) - F.coalesce(F.sum("_weight").over(by_limit), F.lit(0))
    # Words per unit of weight rise until the first source that is not cut, and fall after it.
    return (weighed.withColumn("_level", left / weight_left)
            .withColumn("target", F.least(limit.cast("double"), F.max("_level").over(everything) * F.col("_weight")))
            .select(*sources.columns, "target"))


def mix_sources(docs: DataFrame, seed: int = 17, id_col: str = "doc_id", text_col: str = "text",
                source_col: str = "source") -> DataFrame:
    """One row per document: its size in words, its source's size and target, and ``taken``, the words the mix takes.

    ``taken`` counts repeats and is at most three times the size.  Documents are taken in an order drawn from the
    seed and the id, so reruns agree.  Null and blank texts have size zero; a null source is a source of its own that
    comes last.  Repeated ids are separate documents.
    """
    named = F.when(F.col(source_col).isNull(), F.lit("1")).otherwise(F.concat(F.lit("0"), F.col(source_col)))
    sized = stored(docs.select(F.col(id_col).alias("_id"), named.alias("source_key"),
                               F.size(words_of(F.col(text_col))).cast("long").alias("size")), "mix-sizes")
    sources = source_targets(sized.groupBy("source_key").agg(
        F.sum("size").alias("source_size"), F.ceil(F.count("*") / DOCS_PER_SHARD).alias("_shards")))
    seats = F.round(F.sum("source_size").over(Window.partitionBy(F.lit(1))) / BLOCK_WORDS).cast("long")
    sources = apportion(sources.withColumn("_all", F.lit(1)).withColumn("_seats", seats),
                        ["_all"], "source_key", "target", "_seats")
    sources = stored(sources.select("source_key", "source_size", "_shards", "target",
                                    F.col("quota").alias("_source_blocks")), "mix-sources")
    drawn: Column = F.xxhash64(F.lit(seed), F.col("_id"))
    placed = join_measured(sized, sources, "source_key").withColumn("_draw", drawn).withColumn(
        "_shard", F.pmod(F.xxhash64(F.lit(seed + 1), F.col("_id")), F.col("_shards")))
    shards = placed.groupBy("source_key", "_shard").agg(
        F.sum("size").alias("_shard_size"), F.first("_source_blocks").alias("_source_blocks"))
    quotas = apportion(shards, ["source_key"], "_shard", "_shard_size", "_source_blocks")
    in_order = (Window.partitionBy("source_key", "_shard").orderBy("_draw", "_id", "size")
                .rowsBetween(Window.unboundedPreceding, -1))
    filled = (placed.join(quotas.select("source_key", "_shard", "_shard_size", "quota"), ["source_key", "_shard"])
              .withColumn("_before", F.coalesce(F.sum("size").over(in_order), F.lit(0)))
              .withColumn("_words", F.least(F.col("quota") * BLOCK_WORDS, MOST_REPEATS * F.col("_shard_size")))
              .withColumn("_rounds", F.when(F.col("_shard_size") > 0, F.floor(F.col("_words") / F.col("_shard_size")))
                          .otherwise(F.lit(0))))
    last_round = F.col("_words") - F.col("_rounds") * F.col("_shard_size") - F.col("_before")
    taken = F.col("_rounds") * F.col("size") + F.greatest(F.lit(0), F.least(F.col("size"), last_round))
    return filled.select(F.col("_id").alias(id_col), "size", "source_size", "target", taken.cast("long").alias("taken"))


def mix_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Mixes all documents of the folder by source."""
    return mix_sources(read_table(spark, folder, "documents"))
