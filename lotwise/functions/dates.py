"""UTC day and month buckets and pushable date-range predicates."""

from __future__ import annotations

import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from lotwise.functions.billing import ntz


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def as_date(d: datetime.date | str) -> datetime.date:
    return datetime.date.fromisoformat(d) if isinstance(d, str) else d


def on_days(c: Column | str, start: datetime.date | str | None,
            end: datetime.date | str | None) -> Column:
    """``start <= to_date(c) <= end``, written as a timestamp range.

    A bare comparison on the column reaches the Parquet reader as pushed
    filters, which a function of the column would not. A bound may be None.
    """
    if start is None and end is None:
        return _col(c).isNotNull()
    if end is None:
        return _col(c) >= ntz(datetime.datetime.combine(as_date(start), datetime.time()))
    if start is None:
        return _col(c) < ntz(datetime.datetime.combine(
            as_date(end) + datetime.timedelta(days=1), datetime.time()))
    lo = datetime.datetime.combine(as_date(start), datetime.time())
    hi = datetime.datetime.combine(as_date(end) + datetime.timedelta(days=1), datetime.time())
    return (_col(c) >= ntz(lo)) & (_col(c) < ntz(hi))


def on_day(c: Column | str, day: datetime.date | str) -> Column:
    return on_days(c, day, day)


def day_of(as_of: datetime.datetime | str) -> datetime.date:
    if isinstance(as_of, str):
        as_of = datetime.datetime.fromisoformat(as_of)
    return as_of.date()


def month_text(c: Column | str) -> Column:
    return F.date_format(_col(c), "yyyy-MM")
