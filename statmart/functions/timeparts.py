"""Time-zone independent calendar parts of timestamps.

Timestamps are instants; these helpers read their UTC calendar day and month
from the microseconds since the epoch, so results do not depend on the
session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_MICROS_PER_DAY = 86_400_000_000


def utc_date(ts: Column | str) -> Column:
    """UTC calendar day of a timestamp, as a date."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(_MICROS_PER_DAY)).cast("int"))


def month_index(d: Column | str) -> Column:
    """year * 12 + month of a date, for month arithmetic on integers."""
    d = F.col(d) if isinstance(d, str) else d
    return F.year(d) * 12 + F.month(d)


def month_from_index(i: Column | str) -> Column:
    """First day of the month with the given ``year * 12 + month`` index."""
    i = F.col(i) if isinstance(i, str) else i
    return F.make_date(F.floor((i - 1) / 12).cast("int"), ((i - 1) % 12 + 1).cast("int"), F.lit(1))
