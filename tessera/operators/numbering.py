"""Gap-free numbering in a total order without moving all rows to one task.

``exclusive_running_totals`` is a two-level scan: rows are range-partitioned
on the order key into ordered blocks, running sums are taken inside each
block, and the block totals (one row per block, so bounded by the block
count) are summed in order and broadcast back.  The blocked table is
checkpointed first, so the block of a row cannot change if a task is re-run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.session import ensure_checkpoint_dir


def exclusive_running_totals(df: DataFrame, order_by: list[str], values: list[str],
                             blocks: int | None = None) -> DataFrame:
    """Adds ``<value>_before``: the sum of ``value`` over all rows that precede the row.

    ``order_by`` must identify rows uniquely (ties have no defined order).
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    n_blocks = blocks or int(spark.conf.get("spark.sql.shuffle.partitions"))
    blocked = (df.repartitionByRange(n_blocks, *order_by)
               .withColumn("_block", F.spark_partition_id())
               .checkpoint(eager=True))
    inside = Window.partitionBy("_block").orderBy(*order_by).rowsBetween(Window.unboundedPreceding, -1)
    local = blocked.select(
        "*", *[F.coalesce(F.sum(v).over(inside), F.lit(0)).alias(f"_local_{v}") for v in values])
    totals = blocked.groupBy("_block").agg(*[F.sum(v).alias(f"_total_{v}") for v in values])
    # One row per block: the ordered scan over it is bounded by the block count.
    earlier = Window.orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    bases = totals.select(
        "_block", *[F.coalesce(F.sum(f"_total_{v}").over(earlier), F.lit(0)).alias(f"_base_{v}")
                    for v in values])
    return local.join(F.broadcast(bases), "_block").select(
        *df.columns,
        *[(F.col(f"_base_{v}") + F.col(f"_local_{v}")).cast("bigint").alias(f"{v}_before") for v in values])
