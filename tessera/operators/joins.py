"""Join helpers that broadcast only what has a measured size."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_BROADCAST_BYTES = 64 * 1024 * 1024


def broadcast_limit(spark) -> int:
    """The session's broadcast threshold in bytes, -1 when broadcasts are off, or 64 MiB when it is unset."""
    raw = spark.conf.get("spark.sql.autoBroadcastJoinThreshold", None)
    found = re.fullmatch(r"(-?\d+)\s*([kmgt]?)i?b?", str(raw or "").strip().lower())
    if not found:
        return DEFAULT_BROADCAST_BYTES
    return max(-1, int(found.group(1)) * 1024 ** " kmgt".index(found.group(2) or " "))


def measured_bytes(small: DataFrame) -> int:
    """Approximate in-memory size of a (materialized) small table: 16 bytes per field plus what varies in length.

    Strings and binaries count with their bytes, arrays, maps and structs with those of their text form.  Runs one
    aggregate over ``small``; call it only on a table that is cheap to scan, such as a checkpointed per-file summary.
    """
    size = F.lit(0)
    for field in small.schema.fields:
        kind = field.dataType.typeName()
        own = F.col(f"`{field.name}`")
        if kind in ("array", "map", "struct", "variant"):
            own = own.cast("string")
        varies = kind in ("string", "binary", "array", "map", "struct", "variant")
        size = size + (F.coalesce(F.octet_length(own), F.lit(0)) if varies else F.lit(0)) + 16
    total = small.agg(F.sum(size).alias("bytes")).first()["bytes"]
    return int(total or 0)


def join_measured(big: DataFrame, small: DataFrame, on, how: str = "inner",
                  max_bytes: int | None = None) -> DataFrame:
    """Join ``big`` to ``small``; broadcast ``small`` only when its measured size is within the limit.

    Beyond the limit this is an ordinary shuffle join, which adaptive
    execution may still turn into a broadcast or split when skewed.
    """
    limit = max_bytes if max_bytes is not None else broadcast_limit(big.sparkSession)
    if measured_bytes(small) <= limit:
        return big.join(F.broadcast(small), on, how)
    return big.join(small, on, how)
