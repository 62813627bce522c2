"""The pipe-separated message feed.

Fields of a message line, 0-based: 0 id, 1 creation time, 2 hashtags
(space-separated), 3 sentiment (-1, 0, 1), 4 city, 5 handle, 6 text,
7 country, 8 language, 9 share count.  There is no quoting: a ``|`` inside the
text shifts the later fields, and the shifted values are taken as they fall.
The same parse serves batch reads and stream reads.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HASHTAGS, SENTIMENT, CITY, COUNTRY = 2, 3, 4, 7
TWEET_COLUMNS = ["ts", "hashtags", "sentiment", "city", "country"]


def sentiment_number(text: Column) -> Column:
    """An optional sign and decimal digits as a number; anything else is null."""
    return F.when(text.rlike(r"^[+-]?[0-9]+\z"), text.try_cast("int"))


def ingest_tweets(tweet_lines: DataFrame, line: str = "line", ts: str = "arrived_at") -> DataFrame:
    """``(ts, hashtags, sentiment, city, country)`` per non-empty line.

    A field beyond the end of the line is null, and so is a sentiment that is no number.
    """
    fields = F.split(F.col(line), r"\|", -1)
    return (tweet_lines.where(F.col(line) != "")
            .select(F.col(ts).alias("ts"),
                    F.get(fields, HASHTAGS).alias("hashtags"),
                    sentiment_number(F.get(fields, SENTIMENT)).alias("sentiment"),
                    F.get(fields, CITY).alias("city"),
                    F.get(fields, COUNTRY).alias("country")))
