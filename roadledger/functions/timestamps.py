"""Parsing of the register's day-first accident times.

Accident times arrive as text such as ``19/07/2017 04:01:34`` or
``18/01/2015 09:33``: day first, one or two digits for day, month, hour,
minute and second, a four-digit year, with or without seconds. They carry no
zone, so they become ``TIMESTAMP_NTZ`` values and never shift with the session
time zone. Anything else (ISO text, ``NI``, impossible dates such as 31/02)
becomes null instead of failing the job.

Everything here is a Column expression, so it runs inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# day/month/year hour:minute[:second], each part one or two digits, four-digit year
DAY_FIRST_PATTERN = r"^(\d{1,2})/(\d{1,2})/(\d{4}) (\d{1,2}):(\d{1,2})(:\d{1,2})?$"


def parse_day_first_timestamp(text: Column | str) -> Column:
    """Read ``d/M/yyyy H:m:s`` or ``d/M/yyyy H:m`` text as a zone-free timestamp.

    Outer spaces are removed first. Returns null for null, blank or
    unreadable text and for values that are not a real calendar time.
    """
    t = F.trim(F.col(text) if isinstance(text, str) else text)
    year_first = F.regexp_replace(t, DAY_FIRST_PATTERN, "$3-$2-$1 $4:$5$6")
    return F.when(t.rlike(DAY_FIRST_PATTERN), year_first.try_cast("timestamp_ntz"))


def ntz_micros(ts: Column | str) -> Column:
    """Microseconds since 1970-01-01 00:00 of a zone-free timestamp, as a long."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.timestamp_diff("MICROSECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), c)


MICROS_PER_DAY = 86_400_000_000


def whole_days_between(start: Column, end: Column) -> Column:
    """Whole days from ``start`` to ``end``, rounded down (negative when end is first)."""
    micros = F.timestamp_diff("MICROSECOND", start, end)
    return ((micros - F.pmod(micros, F.lit(MICROS_PER_DAY))) / F.lit(MICROS_PER_DAY)).cast("bigint")


def iso_day_of_week(ts: Column | str) -> Column:
    """ISO day of week of a timestamp: 1 = Monday ... 7 = Sunday."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return (F.weekday(c) + 1).cast("int")
