"""Weather observations: fixed-width lines and the station list.

Field layout of an observation line, 0-based and end-exclusive: usaf 4-10,
wban 10-15, date 15-23 (yyyyMMdd), air temperature in signed tenths of a
degree Celsius 87-92 (``+0021``), its quality code at 92.  A temperature of
``+9999`` means "missing".
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MISSING_TENTHS = 9999
MIN_LINE_CHARS = 93
# Column layout: name -> (0-based start, end exclusive).
LAYOUT = {
    "usaf": (4, 10),
    "wban": (10, 15),
    "year": (15, 19),
    "month": (19, 21),
    "day": (21, 23),
    "temp": (87, 92),
    "quality": (92, 93),
}
READING_COLUMNS = ["usaf", "wban", "station_id", "year", "month", "day",
                   "temp_tenths", "temperature", "valid_temperature", "source_file"]
STATION_TEXT = ["name", "country", "state", "call_sign", "date_begin", "date_end"]
STATION_NUMBERS = ["latitude", "longitude", "elevation"]
STATION_COLUMNS = ["station_id", "usaf", "wban", "name", "country", "state", "call_sign",
                   "latitude", "longitude", "elevation", "date_begin", "date_end"]


def field(line: Column, name: str) -> Column:
    start, end = LAYOUT[name]
    return F.substring(line, start + 1, end - start)


def parseable(line: Column) -> Column:
    """Long enough, and the temperature field is a sign and four digits."""
    return (F.length(line) >= MIN_LINE_CHARS) & field(line, "temp").rlike(r"^[+-][0-9]{4}\z")


def ingest_readings(weather_lines: DataFrame, on_error: str = "drop") -> DataFrame:
    """Parse raw observation lines into typed readings.

    ``temperature`` is the reading in whole degrees, truncated toward zero
    (-29 tenths gives -2.0; the missing marker 9999 gives 999.0).
    ``valid_temperature`` is true when the quality code is ``1``.  Lines that
    cannot be parsed are dropped (``on_error='drop'``) or stop the job with an
    error (``on_error='fail'``).
    """
    if on_error not in ("drop", "fail"):
        raise ValueError("on_error must be 'drop' or 'fail'")
    line = F.col("line")
    ok = parseable(line)
    if on_error == "drop":
        rows = weather_lines.where(ok)
    else:
        rows = weather_lines.where(
            F.when(ok, F.lit(True)).otherwise(
                F.raise_error(F.concat(F.lit("unparseable weather line: "), F.coalesce(line, F.lit("null"))))))
    tenths = field(line, "temp").try_cast("int")
    return rows.select(
        field(line, "usaf").alias("usaf"),
        field(line, "wban").alias("wban"),
        F.concat(field(line, "usaf"), field(line, "wban")).alias("station_id"),
        field(line, "year").alias("year"),
        field(line, "month").alias("month"),
        field(line, "day").alias("day"),
        tenths.alias("temp_tenths"),
        # Integer division truncates toward zero: -29 div 10 = -2.
        F.expr("CAST(try_cast(substring(line, 88, 5) AS INT) div 10 AS DOUBLE)").alias("temperature"),
        (field(line, "quality") == "1").alias("valid_temperature"),
        F.col("source_file"),
    )


def ingest_stations(stations: DataFrame) -> DataFrame:
    """Typed station list keyed by ``station_id`` = usaf followed by wban.

    Unknown coordinates or elevation become 0.0 and absent text becomes ''.
    A station listed twice keeps both rows.
    """
    return stations.select(
        F.concat("usaf", "wban").alias("station_id"),
        "usaf", "wban",
        *[F.coalesce(F.col(c), F.lit("")).alias(c) for c in ["name", "country", "state", "call_sign"]],
        *[F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c) for c in STATION_NUMBERS],
        *[F.coalesce(F.col(c), F.lit("")).alias(c) for c in ["date_begin", "date_end"]],
    )
