"""A stored table of daily temperatures per station that grows with the observation files that arrive.

The table is kept as mergeable parts: lowest, highest, sum and number of readings per station and day.  They lie in one
folder per month of observation.  New files are summarised alone and merged into the months that they touch, so late
readings correct earlier days and no earlier file is read again.  Every update ends with one small commit, which names
the files taken in and the new place of every month it changed; until then, readers see the table as it was.

The store has one writer at a time.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.weather import present_readings
from tessera.sources.weather import ingest_readings

PART_SCHEMA = "station_id string, day string, lowest int, highest int, total bigint, n bigint, month string"
COMMIT_SCHEMA = "source_file string, month string, place string, number int"


def merged(parts: DataFrame) -> DataFrame:
    """One part per station and day."""
    return parts.groupBy("station_id", "day", "month").agg(
        F.min("lowest").alias("lowest"), F.max("highest").alias("highest"), F.sum("total").alias("total"), F.sum("n").alias("n"))


class DailyTemperatures:
    """The table under ``path``, a folder that all executors share."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark, self._path = spark, path.rstrip("/")

    def _commits(self) -> DataFrame:
        try:
            return self._spark.read.schema(COMMIT_SCHEMA).parquet(f"{self._path}/commits/*")
        except AnalysisException:
            return self._spark.createDataFrame([], COMMIT_SCHEMA)

    def _parts(self, commits: DataFrame, only: list[str] | None = None) -> DataFrame:
        """The current parts of all months or of some."""
        months = commits.where("place is not null").groupBy("month").agg(F.max_by("place", "number").alias("place"))
        if only is not None:
            months = months.where(F.col("month").isin(only))
        # One row per month.
        places: dict[str, list[str]] = {}
        for row in months.collect():
            places.setdefault(row.place, []).append(row.month)
        read = self._spark.read.schema(PART_SCHEMA)
        return reduce(DataFrame.unionByName, (
            read.parquet(f"{self._path}/parts/{place}").where(F.col("month").isin(own)) for place, own in places.items()),
            self._spark.createDataFrame([], PART_SCHEMA))

    def files(self) -> DataFrame:
        """The names of all files taken in so far (``source_file``)."""
        return self._commits().where("source_file is not null").select("source_file")

    def take_in(self, weather_lines: DataFrame) -> None:
        """Adds the readings of files that are new by name; ``weather_lines`` are (line, source_file).

        A file must arrive whole.  Lines without a file name count as one file.
        """
        commits = self._commits()
        named = weather_lines.withColumn("source_file", F.coalesce("source_file", F.lit("")))
        new = named.join(commits.where("source_file is not null").select("source_file"), "source_file", "left_anti")
        readings = present_readings(ingest_readings(new)).select(
            "station_id", F.concat("year", "month", "day").alias("day"), F.col("temp_tenths").alias("t"),
            F.concat("year", F.lit("-"), "month").alias("month"))
        place = uuid.uuid4().hex
        fresh = f"{self._path}/new/{place}"
        readings.groupBy("station_id", "day", "month").agg(
            F.min("t").alias("lowest"), F.max("t").alias("highest"), F.sum("t").alias("total"), F.count("*").alias("n")
        ).write.parquet(fresh)
        added = self._spark.read.schema(PART_SCHEMA).parquet(fresh)
        touched = [row.month for row in added.select("month").distinct().collect()]
        months = merged(added.unionByName(self._parts(commits, touched)))
        months.repartition("month", F.pmod(F.hash("station_id"), F.lit(8))).write.partitionBy("month").parquet(
            f"{self._path}/parts/{place}")
        number = (commits.agg(F.max("number")).first()[0] or 0) + 1
        places = self._spark.createDataFrame([(None, month, place) for month in touched], "source_file string, month string, place string")
        names = new.select("source_file").distinct().select("source_file", *[F.lit(None).cast("string").alias(c) for c in ("month", "place")])
        # One file, so that the commit appears at once or not at all.
        names.unionByName(places).withColumn("number", F.lit(number)).coalesce(1).write.parquet(
            f"{self._path}/commits/{number:08d}")

    def table(self) -> DataFrame:
        """(station_id, day, min_temp, max_temp, avg_temp, n_readings) over all files taken in, in degrees."""
        return self._parts(self._commits()).select(
            "station_id", "day", (F.col("lowest") / 10).alias("min_temp"), (F.col("highest") / 10).alias("max_temp"),
            (F.col("total") / F.col("n") / 10).alias("avg_temp"), F.col("n").alias("n_readings"))
