"""An archive that holds every message of a feed once, although the feed delivers some again.

Each micro-batch writes, under its own number, the earliest delivery of every message in it, and the broken lines apart.
Nothing is kept in memory between batches, so the feed may run for years and a repeated batch rewrites only itself.  The
earliest delivery overall is settled when the archive is read or merged; it wins even if it came in last.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.sources.tweets import CITY, HASHTAGS, SENTIMENT, sentiment_number
from tessera.streaming.sink import has_data

FIELDS = 10
DELIVERY_SCHEMA = "message_id string, arrived_at timestamp, line string, batch_id int"
BROKEN_SCHEMA = "arrived_at timestamp, line string, batch_id int"
_TIME = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"


def _pieces(line: Column) -> Column:
    return F.split(line, r"\|", -1)


def earliest(deliveries: DataFrame) -> DataFrame:
    """One (message_id, arrived_at, line) per message: the earliest arrival, ties by line in binary order."""
    first = F.min(F.struct("arrived_at", "line")).alias("first")
    return deliveries.groupBy("message_id").agg(first).select("message_id", "first.*")


def parse_messages(deliveries: DataFrame) -> DataFrame:
    """The fields of whole messages; a ``|`` inside the text stays part of it."""
    pieces = _pieces(F.col("line"))
    n = F.size(pieces)
    created = F.get(pieces, 1)
    return deliveries.select(
        "message_id", "arrived_at",
        F.when(created.rlike(_TIME), F.try_to_timestamp(F.concat(created, F.lit("Z")), F.lit("yyyy-MM-dd HH:mm:ssX")))
        .alias("created_at"),
        F.get(pieces, HASHTAGS).alias("hashtags"), sentiment_number(F.get(pieces, SENTIMENT)).alias("sentiment"),
        F.get(pieces, CITY).alias("city"), F.array_join(F.slice(pieces, 7, n - 9), "|").alias("text"),
        F.get(pieces, n - 3).alias("country"))


def run_archive(lines: DataFrame, checkpoint: str, output: str) -> None:
    """Archives all lines available in the stream ``(ts, line)`` and stops; a later call goes on from ``checkpoint``."""
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        pieces = _pieces(F.col("line"))
        whole = (F.size(pieces) >= FIELDS) & (F.get(pieces, 0) != "")
        rows = batch.select(F.get(pieces, 0).alias("message_id"), F.col("ts").alias("arrived_at"), "line",
                            F.coalesce(whole, F.lit(False)).alias("whole")).persist()
        earliest(rows.where("whole")).write.mode("overwrite").parquet(f"{output}/messages/batch_id={batch_id}")
        rows.where("not whole").select("arrived_at", "line").write.mode("overwrite").parquet(
            f"{output}/broken/batch_id={batch_id}")
        rows.unpersist()
    query = (lines.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()


def _stored(spark: SparkSession, path: str, schema: str) -> DataFrame:
    rows = spark.read.schema(schema).parquet(path) if has_data(spark, path) else spark.createDataFrame([], schema)
    return rows.drop("batch_id")


def read_archive(spark: SparkSession, output: str) -> DataFrame:
    """Every message once, parsed."""
    return parse_messages(earliest(_stored(spark, f"{output}/messages", DELIVERY_SCHEMA)))


def read_broken(spark: SparkSession, output: str) -> DataFrame:
    """The lines set aside, with their arrival times; a line delivered again appears again."""
    return _stored(spark, f"{output}/broken", BROKEN_SCHEMA)
