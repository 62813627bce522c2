"""Calendar helpers that do not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Epoch seconds of 0001-01-01T00:00:00Z and 9999-12-31T23:59:59Z: the range of
# instants whose UTC calendar year has four digits.
MIN_EPOCH_SECONDS = -62135596800
MAX_EPOCH_SECONDS = 253402300799
SECONDS_PER_DAY = 86400


def in_year_range(epoch_seconds: Column) -> Column:
    return epoch_seconds.between(MIN_EPOCH_SECONDS, MAX_EPOCH_SECONDS)


def utc_year(epoch_seconds: Column) -> Column:
    """UTC calendar year of an instant given in epoch seconds; null outside 0001-9999.

    Days since the epoch are taken with floor division, so the result does not
    depend on ``spark.sql.session.timeZone`` and negative instants work.
    """
    days = ((epoch_seconds - F.pmod(epoch_seconds, F.lit(SECONDS_PER_DAY)))
            / F.lit(SECONDS_PER_DAY)).cast("int")
    return F.when(in_year_range(epoch_seconds), F.year(F.date_from_unix_date(days)))
