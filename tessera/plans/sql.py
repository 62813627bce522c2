"""SQL over named tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def sql_over_views(spark: SparkSession, tables: dict[str, DataFrame], statement: str) -> DataFrame:
    """Run ``statement`` with each DataFrame as a temporary view under its name.

    The views last until the statement is analysed; a view of the session that had the same name is then put back.
    """
    temporary = {t.name for t in spark.catalog.listTables() if t.isTemporary}
    earlier = {name: spark.table(name) for name in tables if name in temporary}
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    try:
        return spark.sql(statement)
    finally:
        for name in tables:
            if name in earlier:
                earlier[name].createOrReplaceTempView(name)
            else:
                spark.catalog.dropTempView(name)
