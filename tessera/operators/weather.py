"""Temperature summaries and station joins.

Two temperature columns exist per reading: ``temp_tenths`` (exact tenths of a
degree) and ``temperature`` (whole degrees, truncated toward zero).  Jobs that
report tenths aggregate the integer tenths and divide once at the end, so the
result cannot depend on summation order.

Every join of readings to stations aggregates first where the question
allows it (one row per station id instead of one per reading), so the join
never sees the skew of a busy station.  No broadcast is forced: the station
table grows with the data, and Spark broadcasts it only when its measured
size is below ``spark.sql.autoBroadcastJoinThreshold`` (adaptive execution
re-checks at run time and splits skewed partitions otherwise).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.sources.weather import MISSING_TENTHS

READING_FIELDS = ["station_id", "year", "month", "day", "temp_tenths", "temperature", "valid_temperature"]


def present_readings(readings: DataFrame) -> DataFrame:
    """Readings that have a temperature; quality codes are not used."""
    return readings.where(F.col("temp_tenths") != MISSING_TENTHS)


def station_lookup(stations: DataFrame) -> DataFrame:
    """Narrow station dimension ``(station_id, country, elevation)`` for joins."""
    return stations.select("station_id", "country", "elevation")


def stations_in_country(stations: DataFrame, code: str = "UK") -> DataFrame:
    """Stations whose country code equals ``code`` exactly."""
    return (stations.where(F.col("country") == F.lit(code))
            .select("station_id", "name", "country", "latitude", "longitude", "elevation"))


def avg_temp_by_year_month(readings: DataFrame) -> DataFrame:
    """Mean temperature in degrees (tenths kept) per ``yyyyMM``, missing readings dropped."""
    return (present_readings(readings)
            .groupBy(F.concat("year", "month").alias("year_month"))
            .agg((F.sum("temp_tenths") / F.count(F.lit(1)) / 10.0).alias("avg_temp")))


def max_temp_by_year(readings: DataFrame) -> DataFrame:
    """Highest temperature in degrees (tenths kept) per year, missing readings dropped."""
    return (present_readings(readings).groupBy("year")
            .agg((F.max("temp_tenths") / 10.0).alias("max_temp")))


def max_temp_by_year_month(readings: DataFrame) -> DataFrame:
    """Highest temperature (tenths kept) per ``yyyyMM``."""
    return (present_readings(readings)
            .groupBy(F.concat("year", "month").alias("year_month"))
            .agg((F.max("temp_tenths") / 10.0).alias("max_temp")))


def avg_temp_by_month_unfiltered(readings: DataFrame) -> DataFrame:
    """Mean whole-degree temperature per calendar month with missing readings counted as 999."""
    return readings.groupBy("month").agg(F.avg("temperature").alias("avg_temp"))


def monthly_temp_summary(readings: DataFrame) -> DataFrame:
    """Mean and highest whole-degree temperature per calendar month in one pass."""
    return (present_readings(readings).groupBy("month")
            .agg(F.avg("temperature").alias("avg_temp"), F.max("temperature").alias("max_temp")))


def avg_temp_by_month(readings: DataFrame) -> DataFrame:
    return monthly_temp_summary(readings).select("month", "avg_temp")


def max_temp_by_month(readings: DataFrame) -> DataFrame:
    return monthly_temp_summary(readings).select("month", "max_temp")


def readings_with_stations(readings: DataFrame, stations: DataFrame,
                           co_partition: int | None = None) -> DataFrame:
    """Present readings paired with every station row of the same id (inner join).

    ``co_partition=n`` hash-partitions both sides on ``station_id`` into ``n``
    partitions first, so the join itself needs no further exchange and a
    caller can reuse (and cache) the partitioned sides across several joins.
    """
    reading_side = present_readings(readings).select(
        "station_id", "year", "month", "day", "temp_tenths", "temperature")
    station_side = stations.select("station_id", "name", "country", "elevation")
    if co_partition:
        reading_side = reading_side.repartition(co_partition, "station_id")
        station_side = station_side.repartition(co_partition, "station_id")
    return reading_side.join(station_side, "station_id", "inner")


def station_maxima(readings: DataFrame) -> DataFrame:
    """Highest whole-degree temperature per station id, before any join."""
    return present_readings(readings).groupBy("station_id").agg(F.max("temperature").alias("m"))


def max_temp_by_station(readings: DataFrame, stations: DataFrame) -> DataFrame:
    """Highest whole-degree temperature per station name (namesakes merge).

    Aggregates per station id first, joins the small result to the station
    list and takes the maximum again per name: max is associative, so this
    equals the join-first plan with far less data in the join.
    """
    names = stations.select("station_id", "name")
    return (station_maxima(readings).join(names, "station_id")
            .groupBy("name").agg(F.max("m").alias("max_temp")))


def max_temp_in_country(readings: DataFrame, stations: DataFrame, code: str = "UK") -> DataFrame:
    """``max_temp_by_station`` restricted to stations of one country."""
    names = stations.where(F.col("country") == F.lit(code)).select("station_id", "name")
    return (station_maxima(readings).join(names, "station_id")
            .groupBy("name").agg(F.max("m").alias("max_temp")))


def hottest_stations(readings: DataFrame, stations: DataFrame, code: str = "UK") -> DataFrame:
    """Station names of one country, hottest first, ties by name."""
    return (max_temp_in_country(readings, stations, code)
            .select("max_temp", "name")
            .orderBy(F.col("max_temp").desc(), F.col("name").asc()))


def hottest_station_per_country(readings: DataFrame, stations: DataFrame) -> DataFrame:
    """Per country: the highest whole-degree temperature, the first name reaching it and the name count."""
    per_name = (station_maxima(readings)
                .join(stations.select("station_id", "name", "country"), "station_id")
                .groupBy("country", "name").agg(F.max("m").alias("m")))
    return per_name.groupBy("country").agg(
        F.min_by("name", F.struct((-F.col("m")).alias("neg_m"), F.col("name"))).alias("name"),
        F.max("m").alias("max_temp"),
        F.count(F.lit(1)).alias("n_stations"))


def country_month_temp(readings: DataFrame, stations: DataFrame) -> DataFrame:
    """Mean and highest whole-degree temperature and reading count per country and month.

    Readings are summarised per station id and month first (sum, count, max),
    then weighted by how many station rows carry that id and country.
    """
    per_station = (present_readings(readings).groupBy("station_id", "month")
                   .agg(F.sum("temperature").alias("s"), F.count(F.lit(1)).alias("n"),
                        F.max("temperature").alias("m")))
    countries = stations.select("station_id", "country")
    return (per_station.join(countries, "station_id")
            .groupBy("country", "month")
            .agg((F.sum("s") / F.sum("n")).alias("avg_temp"), F.max("m").alias("max_temp"),
                 F.sum("n").alias("n_readings")))


def avg_temp_by_country(readings: DataFrame, stations: DataFrame) -> DataFrame:
    """Mean whole-degree temperature and pair count per country (station rows counted each)."""
    per_station = (present_readings(readings).groupBy("station_id")
                   .agg(F.sum("temperature").alias("s"), F.count(F.lit(1)).alias("n")))
    return (per_station.join(stations.select("station_id", "country"), "station_id")
            .groupBy("country")
            .agg((F.sum("s") / F.sum("n")).alias("avg_temp"), F.sum("n").alias("n_readings")))


def max_temp_by_station_broadcast(readings: DataFrame, stations: DataFrame,
                                  max_bytes: int | None = None) -> DataFrame:
    """``max_temp_by_station`` with the station names shipped to every task.

    The names are broadcast only when their measured size is within
    ``max_bytes`` (default: the session's broadcast threshold); beyond it the
    job falls back to a shuffle join with the same result.
    """
    from tessera.operators.joins import join_measured
    names = stations.select("station_id", "name")
    return (join_measured(station_maxima(readings), names, "station_id", max_bytes=max_bytes)
            .groupBy("name").agg(F.max("m").alias("max_temp")))


HOTTEST_PLANS = ("naive", "early_filter", "early_aggregate", "both")


def hottest_stations_plan(readings: DataFrame, stations: DataFrame, code: str = "UK",
                          plan: str = "both") -> DataFrame:
    """``hottest_stations`` written four equivalent ways, to compare their physical plans.

    ``naive`` joins every reading to every station and filters afterwards;
    ``early_filter`` keeps only the country's stations before the join;
    ``early_aggregate`` reduces readings to one maximum per station id first;
    ``both`` does both (the form ``hottest_stations`` uses).
    """
    if plan not in HOTTEST_PLANS:
        raise ValueError(f"plan must be one of {HOTTEST_PLANS}")
    names = stations.select("station_id", "name", "country")
    if plan in ("early_filter", "both"):
        names = names.where(F.col("country") == F.lit(code))
    if plan in ("early_aggregate", "both"):
        facts = station_maxima(readings)
    else:
        facts = present_readings(readings).select("station_id", F.col("temperature").alias("m"))
    joined = facts.join(names, "station_id")
    if plan in ("naive", "early_aggregate"):
        joined = joined.where(F.col("country") == F.lit(code))
    return (joined.groupBy("name").agg(F.max("m").alias("max_temp"))
            .select("max_temp", "name").orderBy(F.col("max_temp").desc(), F.col("name").asc()))
