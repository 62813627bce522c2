"""The published CSV files of the movie ratings and the weather station list, read into the tables that jobs take.

Fields are separated by commas; one with a comma, a double quote or a line break is quoted, and its quotes are doubled.
Every field is read as text first, and what it holds decides whether the record stays.  So header lines need no special
care, wherever they stand, and broken lines are left out.  Files with free text are read record by record, since a
record may span lines; ratings hold only numbers, so one large file of them is read by many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

MOVIES = ["movie_id", "title", "genres"]
RATINGS = ["user_id", "movie_id", "rating", "epoch_seconds"]
TAGS = ["user_id", "movie_id", "tag", "epoch_seconds"]
STATIONS = ["usaf", "wban", "name", "country", "state", "call_sign", "latitude", "longitude", "elevation", "date_begin",
            "date_end"]
STATION_NUMBERS = ["latitude", "longitude", "elevation"]


def _records(spark: SparkSession, path: str, columns: list[str], spans_lines: bool = True) -> DataFrame:
    """All records as text; empty fields without quotes and missing ones are null, ``raw`` is set if the count differs."""
    schema = ", ".join(f"{name} string" for name in [*columns, "raw"])
    return spark.read.schema(schema).csv(path, escape='"', multiLine=spans_lines, mode="PERMISSIVE",
                                         columnNameOfCorruptRecord="raw")


def _number(name: str, kind: str = "bigint") -> Column:
    """The field as a number, white space around it ignored; null if it is none."""
    return F.trim(name).try_cast(kind).alias(name)


def _text(name: str) -> Column:
    return F.coalesce(name, F.lit("")).alias(name)


def read_movies_csv(spark: SparkSession, path: str) -> DataFrame:
    """The movie list, as ``ingest_movies`` takes it; records without a whole number as id or without genres go."""
    return _records(spark, path, MOVIES).select(_number("movie_id"), _text("title"), "genres").dropna(
        subset=["movie_id", "genres"])


def read_ratings_csv(spark: SparkSession, path: str) -> DataFrame:
    """Rating events, as ``ingest_ratings`` takes them; records in which a field is no number go."""
    return _records(spark, path, RATINGS, spans_lines=False).select(
        _number("user_id"), _number("movie_id"), _number("rating", "double"), _number("epoch_seconds")).dropna()


def read_tags_csv(spark: SparkSession, path: str) -> DataFrame:
    """Tag events, as ``ingest_tags`` takes them; an empty tag is ``''``, records without whole ids and time go."""
    return _records(spark, path, TAGS).select(
        _number("user_id"), _number("movie_id"), _text("tag"), _number("epoch_seconds")).dropna()


def read_stations_csv(spark: SparkSession, path: str, on_error: str = "drop") -> DataFrame:
    """The station list, as ``ingest_stations`` takes it.

    A record is bad if it has fewer than 11 fields, or coordinates or an elevation that are neither empty nor numbers.
    Bad records are dropped (``on_error='drop'``) or stop the job (``on_error='fail'``), but for header lines.
    """
    if on_error not in ("drop", "fail"):
        raise ValueError("on_error must be 'drop' or 'fail'")
    # A record with more fields than columns also has a different count, but its last column or the field after it is filled.
    wider = F.from_csv("raw", ", ".join(f"c{k} string" for k in range(len(STATIONS) + 1)), {"escape": '"'})[f"c{len(STATIONS)}"]
    good = F.col("raw").isNull() | F.col("date_end").isNotNull() | wider.isNotNull()
    for name in STATION_NUMBERS:
        good = good & (F.col(name).isNull() | F.trim(name).try_cast("double").isNotNull() | (F.trim(name) == ""))
    records = _records(spark, path, STATIONS)
    if on_error == "fail":
        header = F.lower("usaf") == "usaf"
        shown = F.concat(F.lit("bad station record: "), F.coalesce("raw", F.concat_ws(",", *STATIONS)))
        records = records.where(~F.coalesce(header, F.lit(False))).where(
            F.when(good, F.lit(True)).otherwise(F.raise_error(shown)))
    return records.where(good).select(*[
        _number(name, "double") if name in STATION_NUMBERS else _text(name) for name in STATIONS])
