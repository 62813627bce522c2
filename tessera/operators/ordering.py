"""Sorting and top-k with a deterministic order (ties broken by key)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def sort_by_key(df: DataFrame, *keys: str) -> DataFrame:
    """Total ascending order on the keys (a range-partitioned sort, no single task)."""
    return df.orderBy(*[F.col(k).asc() for k in keys])


def sort_by_value(df: DataFrame, values: list[str], keys: list[str], descending: bool = True) -> DataFrame:
    """Order by measures, ties broken by the keys ascending."""
    measure = [F.col(v).desc() if descending else F.col(v).asc() for v in values]
    return df.orderBy(*measure, *[F.col(k).asc() for k in keys])


def top_k(df: DataFrame, k: int, values: list[str], keys: list[str], descending: bool = True) -> DataFrame:
    """The first ``k`` rows of ``sort_by_value``: Spark plans it as a per-partition top-k, not a full sort."""
    return sort_by_value(df, values, keys, descending).limit(k)
