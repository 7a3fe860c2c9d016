"""Column expressions for pricing stays.

A stay is billed per started hour at the slot's hourly rate: one millisecond
over an hour bills two hours, zero time bills nothing, and there is no
minimum charge, grace period or daily cap. Time is measured in whole
milliseconds so that a stay of 1 h 0.5 s is not under-billed.
"""

from __future__ import annotations

import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from lotwise.sources.schemas import TOTAL

MS_PER_HOUR = 3_600_000
_EPOCH = datetime.datetime(1970, 1, 1)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ntz(value: datetime.datetime | str) -> Column:
    """A zone-less timestamp literal."""
    if isinstance(value, str):
        value = datetime.datetime.fromisoformat(value)
    return F.lit(value).cast("timestamp_ntz")


def epoch_millis(ts: Column | str) -> Column:
    """Whole milliseconds since the epoch of a zone-less timestamp."""
    return F.timestamp_diff("MILLISECOND", ntz(_EPOCH), _col(ts))


def millis_between(start: Column | str, end: Column | str) -> Column:
    return epoch_millis(end) - epoch_millis(start)


def duration_hours(start: Column | str, end: Column | str) -> Column:
    """Fractional hours between two timestamps, from whole milliseconds."""
    return millis_between(start, end) / F.lit(float(MS_PER_HOUR))


def billed_hours(hours: Column) -> Column:
    """Started hours: the ceiling of the fractional duration."""
    return F.ceil(hours).cast("bigint")


def fee(billed: Column, hourly_rate: Column | str) -> Column:
    """Started hours times the hourly rate, exact in decimal; null without a rate."""
    return (billed.cast("decimal(18,0)") * _col(hourly_rate)).cast(TOTAL)
