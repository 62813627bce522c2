"""Weather jobs: ingestion, monthly and yearly summaries, station joins, SQL over Parquet."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import weather as ops
from tessera.operators.daily_store import DailyTemperatures
from tessera.plans.sql import sql_over_views
from tessera.session import fresh_dir
from tessera.sources import sinks
from tessera.sources.co_partitioned import join_co_partitioned, store_co_partitioned
from tessera.sources.tables import read_table
from tessera.sources.weather import ingest_readings as parse_readings
from tessera.sources.weather import ingest_stations as parse_stations

HOME_COUNTRY = "UK"
DEFAULT_REDUCERS = 4

# Mean whole-degree temperature per station country over present readings,
# summarised per station before the join so the join sees one row per station.
AVG_TEMP_BY_COUNTRY_SQL = """
WITH per_station AS (
  SELECT station_id, sum(temperature) AS s, count(*) AS n
  FROM readings
  WHERE temp_tenths <> 9999
  GROUP BY station_id
)
SELECT st.country, sum(p.s) / sum(p.n) AS avg_temp, sum(p.n) AS n_readings
FROM per_station p JOIN stations st ON p.station_id = st.station_id
GROUP BY st.country
"""


def readings(spark: SparkSession, folder: str) -> DataFrame:
    return parse_readings(read_table(spark, folder, "weather_lines"))


def stations(spark: SparkSession, folder: str) -> DataFrame:
    return parse_stations(read_table(spark, folder, "stations"))


def read_weather_folder(spark: SparkSession, path: str) -> DataFrame:
    """Raw observation files as ``(line, source_file)``."""
    return spark.read.text(path).select(F.col("value").alias("line"),
                                        F.col("_metadata.file_name").alias("source_file"))


def ingest_readings(spark: SparkSession, folder: str) -> DataFrame:
    return readings(spark, folder)


def ingest_stations(spark: SparkSession, folder: str) -> DataFrame:
    return stations(spark, folder)


def present_readings(spark: SparkSession, folder: str) -> DataFrame:
    return ops.present_readings(readings(spark, folder)).select(*ops.READING_FIELDS)


def station_lookup(spark: SparkSession, folder: str) -> DataFrame:
    return ops.station_lookup(stations(spark, folder))


def stations_in_country(spark: SparkSession, folder: str, code: str = HOME_COUNTRY) -> DataFrame:
    return ops.stations_in_country(stations(spark, folder), code)


def readings_with_stations(spark: SparkSession, folder: str) -> DataFrame:
    return ops.readings_with_stations(readings(spark, folder), stations(spark, folder))


def readings_with_stored_stations(spark: SparkSession, folder: str) -> DataFrame:
    """``readings_with_stations`` from tables stored for repeated joins, which need no exchange."""
    base = fresh_dir(spark, "co-partitioned")
    names = tuple(f"{table}_{uuid.uuid4().hex}" for table in ("readings", "stations"))
    present = ops.present_readings(readings(spark, folder)).select(
        "station_id", "year", "month", "day", "temp_tenths", "temperature")
    store_co_partitioned(present, stations(spark, folder).select("station_id", "name", "country", "elevation"),
                         "station_id", names, base)
    return join_co_partitioned(spark, "station_id", names)


def max_temp_by_station(spark: SparkSession, folder: str) -> DataFrame:
    return ops.max_temp_by_station(readings(spark, folder), stations(spark, folder))


def max_temp_in_country(spark: SparkSession, folder: str, code: str = HOME_COUNTRY) -> DataFrame:
    return ops.max_temp_in_country(readings(spark, folder), stations(spark, folder), code)


def hottest_stations(spark: SparkSession, folder: str, code: str = HOME_COUNTRY) -> DataFrame:
    return ops.hottest_stations(readings(spark, folder), stations(spark, folder), code)


def hottest_station_per_country(spark: SparkSession, folder: str) -> DataFrame:
    return ops.hottest_station_per_country(readings(spark, folder), stations(spark, folder))


def monthly_temp_by_country(spark: SparkSession, folder: str) -> DataFrame:
    return ops.country_month_temp(readings(spark, folder), stations(spark, folder))


def avg_temp_by_month(spark: SparkSession, folder: str) -> DataFrame:
    return ops.avg_temp_by_month(readings(spark, folder))


def max_temp_by_month(spark: SparkSession, folder: str) -> DataFrame:
    return ops.max_temp_by_month(readings(spark, folder))


def max_temp_by_year_month(spark: SparkSession, folder: str) -> DataFrame:
    return ops.max_temp_by_year_month(readings(spark, folder))


# --- jobs that write files -------------------------------------------------

def avg_temperature_to_text(lines: DataFrame, output: str, reducers: int = DEFAULT_REDUCERS) -> None:
    """Mean temperature (tenths kept) per ``yyyyMM`` as ``key<TAB>value`` text in ``reducers`` files."""
    sinks.write_key_value_text(ops.avg_temp_by_year_month(parse_readings(lines)), output,
                               "year_month", "avg_temp", files=reducers)


def max_temperature_to_text(lines: DataFrame, output: str, reducers: int = DEFAULT_REDUCERS) -> None:
    """Highest temperature (tenths kept) per year as ``key<TAB>value`` text in ``reducers`` files."""
    sinks.write_key_value_text(ops.max_temp_by_year(parse_readings(lines)), output,
                               "year", "max_temp", files=reducers)


def monthly_average_to_tuples(lines: DataFrame, output: str) -> None:
    """Mean whole-degree temperature per month, missing readings counted as 999, as
    ``(month,avg_temp)`` lines in month order in one file; fails if ``output`` exists."""
    result = ops.avg_temp_by_month_unfiltered(parse_readings(lines)).orderBy("month")
    sinks.write_tuple_text(result, output, ["month", "avg_temp"], files=1, mode="errorifexists")


def avg_temperature_job_on_folder(spark: SparkSession, input_folder: str, output_folder: str,
                                  reducers: int = DEFAULT_REDUCERS) -> None:
    avg_temperature_to_text(read_weather_folder(spark, input_folder), output_folder, reducers)


def max_temperature_job_on_folder(spark: SparkSession, input_folder: str, output_folder: str,
                                  reducers: int = DEFAULT_REDUCERS) -> None:
    max_temperature_to_text(read_weather_folder(spark, input_folder), output_folder, reducers)


def weather_monthly_app_on_folder(spark: SparkSession, input_folder: str, output_folder: str) -> None:
    monthly_average_to_tuples(read_weather_folder(spark, input_folder), output_folder)


def avg_temperature_job(spark: SparkSession, folder: str) -> DataFrame:
    out = fresh_dir(spark, "avg-temperature")
    avg_temperature_to_text(read_table(spark, folder, "weather_lines"), out)
    return sinks.read_key_value_text(spark, out, "year_month", "avg_temp", value_type="double")


def max_temperature_job(spark: SparkSession, folder: str) -> DataFrame:
    out = fresh_dir(spark, "max-temperature")
    max_temperature_to_text(read_table(spark, folder, "weather_lines"), out)
    return sinks.read_key_value_text(spark, out, "year", "max_temp", value_type="double")


def weather_monthly_app(spark: SparkSession, folder: str) -> DataFrame:
    out = fresh_dir(spark, "weather-monthly")
    monthly_average_to_tuples(read_table(spark, folder, "weather_lines"), out)
    fields = F.split(F.regexp_replace(F.col("value"), r"^\(|\)\z", ""), ",", 2)
    return (spark.read.text(out)
            .select(F.get(fields, 0).alias("month"), F.get(fields, 1).cast("double").alias("avg_temp"))
            .orderBy("month"))


def write_weather_parquet(readings_df: DataFrame, stations_df: DataFrame, output: str) -> tuple[str, str]:
    """Store readings (a folder of many files) and stations as Parquet, replacing earlier output."""
    readings_path, stations_path = f"{output}/readings", f"{output}/stations"
    sinks.convert_to_parquet(readings_df, readings_path,
                             min_files=readings_df.sparkSession.sparkContext.defaultParallelism)
    sinks.convert_to_parquet(stations_df, stations_path, files=1)
    return readings_path, stations_path


def readings_to_parquet(spark: SparkSession, folder: str) -> DataFrame:
    readings_path, _ = write_weather_parquet(readings(spark, folder), stations(spark, folder),
                                             fresh_dir(spark, "weather-parquet"))
    return sinks.scan_parquet(spark, readings_path)


def avg_temp_by_country_sql(spark: SparkSession, folder: str) -> DataFrame:
    """Mean temperature per country, in SQL over the Parquet copies of readings and stations."""
    readings_path, stations_path = write_weather_parquet(
        readings(spark, folder), stations(spark, folder), fresh_dir(spark, "weather-sql"))
    return sql_over_views(spark, {"readings": sinks.scan_parquet(spark, readings_path),
                                  "stations": sinks.scan_parquet(spark, stations_path)}, AVG_TEMP_BY_COUNTRY_SQL)


def max_temp_by_station_broadcast(spark: SparkSession, folder: str) -> DataFrame:
    """Highest whole-degree temperature per station name, station names shipped to every task when small."""
    return ops.max_temp_by_station_broadcast(readings(spark, folder), stations(spark, folder))


def avg_temp_by_month_unfiltered(spark: SparkSession, folder: str) -> DataFrame:
    """Mean whole-degree temperature per calendar month with missing readings counted as 999."""
    return ops.avg_temp_by_month_unfiltered(readings(spark, folder))


def temperature_pairs_to_text(lines: DataFrame, output: str) -> None:
    """Map-only: ``year<TAB>tenths`` per present reading, written without a shuffle."""
    pairs = ops.present_readings(parse_readings(lines)).select("year", "temp_tenths")
    pairs.select(F.concat_ws("\t", "year", F.col("temp_tenths").cast("string")).alias("value")) \
        .write.mode("overwrite").text(output)


def temperature_pairs_map_only(spark: SparkSession, folder: str) -> DataFrame:
    out = fresh_dir(spark, "temperature-pairs")
    temperature_pairs_to_text(read_table(spark, folder, "weather_lines"), out)
    return sinks.read_key_value_text(spark, out, "year", "temp_tenths", value_type="int")


def daily_station_temperatures(spark: SparkSession, folder: str) -> DataFrame:
    """Daily lowest, highest and mean temperature per station, from a stored table that takes in files as they arrive.

    The files of all but the last month of receipt arrive first; then the whole folder is offered again, of which only
    the last month's files are new.
    """
    lines = read_table(spark, folder, "weather_lines")
    received = F.substring("source_file", 1, len("obs-yyyy-mm"))
    store = DailyTemperatures(spark, fresh_dir(spark, "daily-temperatures"))
    store.take_in(lines.where(received < lines.agg(F.max(received)).first()[0]))
    store.take_in(lines)
    return store.table()
