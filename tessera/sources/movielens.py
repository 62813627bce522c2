"""Movie list, rating events and tag events.

Validation follows the rules of the rating pipeline: a row with a missing
field is dropped, times are reduced to their UTC calendar year, and text
fields keep their content exactly except for the cleaning stated per column.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.functions.time import utc_year

# Java-style trim: every character at or below U+0020 at either end.
_EDGE_CONTROL = r"^[\x00-\x20]+|[\x00-\x20]+\z"


def trim_control(text: Column) -> Column:
    return F.regexp_replace(text, _EDGE_CONTROL, "")


def unquote(text: Column) -> Column:
    """Drop one leading and one trailing double quote where present."""
    return F.regexp_replace(F.regexp_replace(text, r'^"', ""), r'"\z', "")


def ingest_movies(movies: DataFrame) -> DataFrame:
    """Movies whose trimmed genre list is present and non-empty, with a clean title."""
    genres = trim_control(F.col("genres"))
    return (movies.where(genres.isNotNull() & (genres != ""))
            .select(F.col("movie_id").cast("bigint"),
                    unquote(trim_control(F.col("title"))).alias("title"),
                    genres.alias("genres")))


def _with_year(events: DataFrame, columns: list[str]) -> DataFrame:
    year = utc_year(F.col("epoch_seconds"))
    complete = F.lit(True)
    for c in columns + ["epoch_seconds"]:
        complete = complete & F.col(c).isNotNull()
    return (events.where(complete)
            .select(*columns, year.alias("year"))
            .where(F.col("year").isNotNull()))


def ingest_ratings(ratings: DataFrame) -> DataFrame:
    """Complete rating rows with the UTC year of the rating; ratings kept as given."""
    return _with_year(ratings, ["user_id", "movie_id", "rating"])


def ingest_tags(tags: DataFrame) -> DataFrame:
    """Complete tag rows with the UTC year; the tag text is kept byte for byte."""
    return _with_year(tags, ["user_id", "movie_id", "tag"])
