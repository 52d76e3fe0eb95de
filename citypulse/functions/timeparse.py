"""Wall-clock time parsing and time-of-day slots.

All feed times are local wall clock without a zone, so they become
TIMESTAMP_NTZ and are never shifted by the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# 'yyyy-M-d H:m:s' with one- or two-digit fields, as written by the card and GPS feeds.
WALL_TIME_PATTERN = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2} [0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}\z"
# 'yyyy-MM-ddTHH:mm:ss.000Z' of the cell-phone feeds; the 'Z' is not a zone.
ISO_TIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\.000Z\z"


def _try_ntz(c: Column) -> Column:
    return c.try_cast("timestamp_ntz")


def parse_wall_time(c: Column) -> Column:
    """Timestamp of 'yyyy-M-d H:m:s' text naming a real calendar time, else null."""
    return F.when(F.coalesce(c.rlike(WALL_TIME_PATTERN), F.lit(False)), _try_ntz(c))


def parse_iso_wall_time(c: Column) -> Column:
    """Timestamp of exactly 'yyyy-MM-ddTHH:mm:ss.000Z' text, read as wall clock, else null."""
    return F.when(
        F.coalesce(c.rlike(ISO_TIME_PATTERN), F.lit(False)),
        _try_ntz(F.concat(c.substr(1, 10), F.lit(" "), c.substr(12, 8))),
    )


def second_of_day(t: Column) -> Column:
    """Seconds since midnight, 0..86399; the date is ignored."""
    return F.hour(t) * 3600 + F.minute(t) * 60 + F.second(t)


def hour_of_day(t: Column) -> Column:
    return F.hour(t)


def slot_of_day(t: Column, width_s: int) -> Column:
    """Integer slot of the time of day for slots of width_s seconds (date ignored)."""
    if width_s == 1:
        return second_of_day(t)
    if width_s == 3600:
        return F.hour(t)
    return F.floor(second_of_day(t) / F.lit(width_s)).cast("int")


def five_minute_slot(t: Column) -> Column:
    """hour * 12 + floor(minute / 5): 0..287."""
    return (F.hour(t) * 12 + F.floor(F.minute(t) / 5)).cast("int")


def seconds_between(start: Column, end: Column) -> Column:
    """Whole seconds from start to end as BIGINT, whatever the session's time zone."""
    days = F.datediff(end.cast("date"), start.cast("date")).cast("bigint")
    return days * 86400 + second_of_day(end) - second_of_day(start)
