"""Two tables stored so that they can be joined on a key again and again without an exchange.

Both are bucketed on the key and a part number.  The rows of a key are dealt over several parts, and the smaller table
holds each of its rows once per part.  So a key with a third of all rows fills many buckets instead of one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

PART = "_part"
BUCKETS, PARTS = 64, 16


def store_co_partitioned(facts: DataFrame, details: DataFrame, key: str, names: tuple[str, str], folder: str,
                         buckets: int = BUCKETS, parts: int = PARTS) -> None:
    """Stores ``facts`` and the smaller ``details`` under two table names that are not in use, with their files in ``folder``.

    A part takes the rows of a key by a hash of all columns.  Choose ``buckets`` by the size of ``facts``.
    """
    numbered = facts.withColumn(PART, F.pmod(F.xxhash64(*facts.columns), F.lit(parts)).cast("int"))
    repeated = details.withColumn(PART, F.explode(F.sequence(F.lit(0), F.lit(parts - 1))))
    for table, name in zip((numbered, repeated), names):
        # Dealt as the buckets are, so every bucket is one file.
        (table.repartition(buckets, key, PART).write.bucketBy(buckets, key, PART).sortBy(key, PART)
         .option("path", f"{folder}/{name}").saveAsTable(name))


def join_co_partitioned(spark: SparkSession, key: str, names: tuple[str, str]) -> DataFrame:
    """Inner join of two tables stored together; every bucket is joined where it is read."""
    facts, details = map(spark.table, names)
    return facts.join(details.hint("merge"), [key, PART]).drop(PART)
