"""Streaming jobs replayed from files as separate micro-batches, with restarts."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from tessera.sources.tweets import ingest_tweets

SCHEMA = "line string, arrived_at timestamp"
# A slide boundary: a multiple of 30 seconds since the epoch.
T0 = dt.datetime(2016, 6, 1, 10, 0, 0)


def add_file(spark, folder, name, rows):
    """One Parquet file per call, so each becomes one micro-batch."""
    spark.createDataFrame(rows, SCHEMA).coalesce(1).write.parquet(os.path.join(folder, name))


def at(seconds):
    return T0 + dt.timedelta(seconds=seconds)


def test_long_inner_spaces_split_quickly(spark):
    from pyspark.sql import functions as F

    from tessera.functions.text import space_tokens

    line = "a" + " " * 100_000 + "b  "
    sizes = spark.createDataFrame([(line,)], "line string").select(F.size(space_tokens(F.col("line")))).first()
    assert sizes[0] == 100_001
