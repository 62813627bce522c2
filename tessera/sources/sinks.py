"""Sinks: tab-separated key/value text, tuple text, CSV and Parquet.

Each writer takes a save ``mode``; the defaults follow the jobs that use them
(key/value text, CSV and Parquet replace earlier output, tuple text refuses
to overwrite).  Small final results are brought to the requested file count
with ``repartition`` so that the stage that computes them stays parallel.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def _as_text(c: Column, dtype: str) -> Column:
    if dtype.startswith("array"):
        return F.concat(F.lit("["), F.array_join(c.cast("array<string>"), ", "), F.lit("]"))
    return c.cast("string")


def write_key_value_text(df: DataFrame, path: str, key: str, value: str,
                         files: int = 1, mode: str = "overwrite") -> None:
    """Write ``key<TAB>value`` lines into ``files`` files, each sorted by key.

    Rows are hash-partitioned on the key, as a MapReduce job with ``files``
    reducers would do, and sorted inside each file.  A reducer without keys
    leaves an empty file.
    """
    dtypes = dict(df.dtypes)
    line = F.concat_ws("\t", _as_text(F.col(key), dtypes[key]), _as_text(F.col(value), dtypes[value]))
    (df.repartitionById(files, F.pmod(F.hash(key), F.lit(files))).sortWithinPartitions(key)
       .select(line.alias("value"))
       .write.mode(mode).text(path))
    _add_empty_files(df.sparkSession, path, files)


def _add_empty_files(spark: SparkSession, path: str, files: int) -> None:
    """Spark writes no file for most empty partitions; this adds the missing ones under the next free part numbers."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    store = folder.getFileSystem(spark._jsc.hadoopConfiguration())
    written = {int(status.getPath().getName().split("-")[1]) for status in store.listStatus(folder)
               if status.getPath().getName().startswith("part-")}
    free = (number for number in range(files) if number not in written)
    for number, _ in zip(free, range(files - len(written))):
        store.create(spark._jvm.org.apache.hadoop.fs.Path(folder, f"part-{number:05d}-empty.txt"), False).close()


def read_key_value_text(spark: SparkSession, path: str, key: str, value: str,
                        key_type: str = "string", value_type: str = "string") -> DataFrame:
    """Read back ``key<TAB>value`` lines; ``array<bigint>`` values are parsed from ``[a, b]``."""
    parts = F.split(F.col("value"), "\t", 2)
    raw_value = F.get(parts, 1)
    if value_type.startswith("array"):
        inner = F.regexp_replace(raw_value, r"^\[|\]\z", "")
        parsed = F.when(inner == "", F.array().cast(value_type)).otherwise(
            F.split(inner, ", ").cast(value_type))
    else:
        parsed = raw_value.cast(value_type)
    return spark.read.text(path).select(F.get(parts, 0).cast(key_type).alias(key), parsed.alias(value))


def write_tuple_text(df: DataFrame, path: str, columns: list[str], name: str = "",
                     files: int = 1, mode: str = "errorifexists") -> None:
    """Write each row as ``(a,b,...)`` or ``Name(a,b,...)`` text; keeps the row order when ``files`` is 1."""
    line = F.concat(F.lit(name + "("), F.concat_ws(",", *[F.col(c).cast("string") for c in columns]), F.lit(")"))
    out = df.select(line.alias("value"))
    out = out.coalesce(files) if files == 1 else out.repartition(files)
    out.write.mode(mode).text(path)


NULL_TEXT = "\\N"
CSV_FORMAT = {"header": "false", "escape": '"', "nullValue": NULL_TEXT, "ignoreLeadingWhiteSpace": "false",
              "ignoreTrailingWhiteSpace": "false"}
#: A text that looks like the mark of a null, or like an escaped one, gets one more backslash in front.
_LIKE_NULL = r"^\\+N\z"


def export_csv(df: DataFrame, path: str, files: int = 1, mode: str = "overwrite") -> None:
    """CSV without header in ``files`` files, replacing earlier output by default.

    Values keep their padding and line breaks; a null is written as ``\\N``, the text ``\\N`` as ``\\\\N``, an empty string
    as ``""``.
    """
    columns = [F.when(F.col(c).rlike(_LIKE_NULL), F.concat(F.lit("\\"), c)).otherwise(F.col(c)).alias(c)
               if kind == "string" else F.col(c) for c, kind in df.dtypes]
    df.select(columns).repartition(files).write.mode(mode).options(**CSV_FORMAT).csv(path)


def read_csv(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read header-less CSV written by ``export_csv`` (quotes doubled inside quoted fields)."""
    rows = spark.read.schema(schema).options(multiLine=True, **CSV_FORMAT).csv(path)
    return rows.select([F.when(F.col(c).rlike(_LIKE_NULL), F.substr(c, F.lit(2))).otherwise(F.col(c)).alias(c)
                        if kind == "string" else F.col(c) for c, kind in rows.dtypes])


def convert_to_parquet(df: DataFrame, path: str, files: int | None = None,
                       mode: str = "overwrite", min_files: int | None = None) -> None:
    """Write a table as Parquet.

    ``files`` fixes the file count.  Otherwise the scan's own split is kept
    (no shuffle); ``min_files`` spreads a table that arrives in fewer
    partitions over that many files.
    """
    if files:
        out = df.repartition(files)
    elif min_files and df.rdd.getNumPartitions() < min_files:
        out = df.repartition(min_files)
    else:
        out = df
    out.write.mode(mode).parquet(path)


def scan_parquet(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


def count_data_files(spark: SparkSession, path: str) -> int:
    """Number of data files Spark sees under a written table folder."""
    return len(spark.read.parquet(path).inputFiles())
