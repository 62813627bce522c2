"""Helpers shared by the document operators: stored intermediates, words, and joins on skewed keys."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.joins import measured_bytes
from tessera.session import fresh_dir

ASCII_SPACE = " \t\n\x0b\f\r"
LOOKUP_BROADCAST_BYTES = 48 * 1024 * 1024
HOT_KEYS = 1000
#: Without this setting shuffle files stay on disk until the garbage collector of Spark's driver happens to run.
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Writes ``df`` to the shared work folder and reads it back, so that lost executors cost no recomputation."""
    return read_stored(write_stored(df, name), df)


def write_stored(df: DataFrame, name: str) -> str:
    """Writes ``df`` to a new folder of the shared work folder and returns its path.

    The shuffle files that this took are removed as soon as it is written.
    """
    path, conf = fresh_dir(df.sparkSession, name), df.sparkSession.conf
    before = conf.get(SHUFFLE_CLEANUP, "false")
    conf.set(SHUFFLE_CLEANUP, "true")
    try:
        df.write.parquet(path)
    finally:
        conf.set(SHUFFLE_CLEANUP, before)
    return path


def read_stored(path: str, like: DataFrame) -> DataFrame:
    return like.sparkSession.read.schema(like.schema).parquet(path)


def remove_written(spark: SparkSession, path: str) -> None:
    """Removes a folder that this run wrote, given by the path that its writer returned."""
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    place.getFileSystem(spark._jsc.hadoopConfiguration()).delete(place, True)


class Replaced:
    """A table that a loop replaces again and again; only the newest version stays on disk."""

    def __init__(self, df: DataFrame, name: str):
        self._name, self._path = name, write_stored(df, name)
        self.table = read_stored(self._path, df)

    def replace(self, df: DataFrame) -> DataFrame:
        """Stores ``df``, which may read the version before, and then removes that one."""
        before, self._path = self._path, write_stored(df, self._name)
        self.table = read_stored(self._path, df)
        remove_written(df.sparkSession, before)
        return self.table


def words_of(text: Column) -> Column:
    """The runs of characters other than ASCII white space; an empty array for null and blank texts."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+"), "")


def lookup(rows: DataFrame, table: DataFrame, key: str, uses: str, grows: bool = False) -> DataFrame:
    """Left join of ``rows`` to a stored ``table`` with one row per ``key``, safe for keys of any frequency.

    ``uses`` names the column of ``table`` with the number of ``rows`` that hold the key.  A table of small
    measured size is broadcast.  Otherwise the at most ``HOT_KEYS`` keys that each hold more than one in
    ``HOT_KEYS`` of the matching rows are broadcast, their rows are spread evenly, and the rest meet in a shuffle.  ``grows`` names tables
    that grow with ``rows`` and always take this second way.
    """
    values = [c for c in table.columns if c != key]
    if not grows and measured_bytes(table) <= LOOKUP_BROADCAST_BYTES:
        return rows.join(F.broadcast(table), key, "left")
    total = table.agg(F.sum(uses)).first()[0] or 0
    hot = table.where(F.col(uses) * HOT_KEYS > total)
    cold = table.where(F.col(uses) * HOT_KEYS <= total)
    hot_side = hot.select(F.col(key), F.struct(*values).alias("_hot"))
    cold_side = cold.select(F.col(key).alias("_cold_key"), F.struct(*values).alias("_cold"))
    spread = F.when(F.col("_hot").isNull(), F.xxhash64(key)).otherwise(F.xxhash64(*rows.columns))
    marked = rows.join(F.broadcast(hot_side), key, "left").withColumn("_spread", spread)
    cold_side = cold_side.withColumn("_spread", F.xxhash64("_cold_key"))
    # Hot rows carry another spread value, so they are dealt evenly and match nothing here.
    same = (marked["_spread"] == cold_side["_spread"]) & (marked[key] == cold_side["_cold_key"])
    joined = marked.join(cold_side.hint("shuffle_merge"), same, "left")
    return joined.select(key, *[c for c in rows.columns if c != key],
                         *[F.coalesce(F.col("_hot")[v], F.col("_cold")[v]).alias(v) for v in values])
