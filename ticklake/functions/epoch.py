"""UTC calendar arithmetic on epoch milliseconds.

All calculations use integer arithmetic, so results do not depend on the session time zone.
"""

import time

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    date_from_unix_date,
    floor,
    lpad,
    pmod,
    timestamp_millis,
    unix_date,
)

SECOND = 1_000
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR

# Start of year 1 and year 10000, in epoch milliseconds.
YEAR_1_MILLIS = -62_135_596_800_000
YEAR_10000_MILLIS = 253_402_300_800_000

_MILLIS_PER_UNIT = {"s": SECOND, "m": MINUTE, "h": HOUR, "d": DAY}


def now() -> int:
    """Return the current time in epoch milliseconds."""
    return time.time_ns() // 1_000_000


def today() -> str:
    """Return the current UTC date as ``yyyy-MM-dd``."""
    return time.strftime("%Y-%m-%d", time.gmtime())


def interval_to_millis(interval: str) -> int:
    """Convert an interval such as ``15m``, ``4h`` or ``1d`` to milliseconds."""
    count, unit = interval[:-1], interval[-1:]
    if not count.isdecimal() or int(count) == 0 or unit not in _MILLIS_PER_UNIT:
        raise ValueError(
            f"Not an interval: {interval!r}. Use a count and one of s, m, h, d."
        )
    return int(count) * _MILLIS_PER_UNIT[unit]


def _column(value: Column | str) -> Column:
    return col(value) if isinstance(value, str) else value


def period_index(millis: Column | str, width: int) -> Column:
    """Return the index, from the epoch, of the ``width``-ms period containing ``millis``."""
    return floor(_column(millis) / width)


def floor_to_period(millis: Column | str, width: int) -> Column:
    """Round ``millis`` down to the start of its ``width``-ms period, in epoch milliseconds."""
    return period_index(millis, width) * width


def period_start(millis: Column | str, width: int) -> Column:
    """Return the start of the ``width``-ms period containing ``millis``, as a timestamp."""
    return timestamp_millis(floor_to_period(millis, width))


def epoch_day_to_date(epoch_day: Column | str) -> Column:
    """Convert days since the epoch to a ``yyyy-MM-dd`` string."""
    return date_from_unix_date(_column(epoch_day).cast("int")).cast("string")


def date_to_epoch_day(date: Column | str) -> Column:
    """Convert a ``yyyy-MM-dd`` date to days since the epoch."""
    return unix_date(_column(date).cast("date")).cast("long")


def utc_date(millis: Column | str) -> Column:
    """Return the UTC date of ``millis`` as a ``yyyy-MM-dd`` string."""
    return epoch_day_to_date(period_index(millis, DAY))


def utc_hour(millis: Column | str) -> Column:
    """Return the UTC hour of ``millis`` as a zero-padded string, ``00`` to ``23``."""
    return lpad(pmod(period_index(millis, HOUR), 24).cast("string"), 2, "0")


def days_since_monday(epoch_day: Column | str) -> Column:
    """Return the day of the week, from 0 (Monday) to 6 (Sunday). Epoch day 0 was a Thursday."""
    return pmod(_column(epoch_day) + 3, 7)
