"""Numeric helpers with exact, order-independent semantics."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_half_up(value: Column, digits: int = 2) -> Column:
    """Round to ``digits`` decimals with halves toward positive infinity.

    ``round`` in Spark sends halves away from zero (-0.125 -> -0.13); the
    message-feed sentiment mean rounds -0.125 to -0.12, so use floor(x + 0.5).
    """
    scale = 10 ** digits
    return F.floor(value * scale + F.lit(0.5)) / F.lit(float(scale))
