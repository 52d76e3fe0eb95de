"""Text helpers for comma-separated raw records.

Records are split on a plain ',' with no quoting: a quote is an ordinary
character, exactly as the feeds are written.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Suffix of subway station names in the station to district list.
SUBWAY_SUFFIX = "地铁站"
# Suffix of bus stop names there.
BUS_SUFFIX = "公交站"
# One trailing character removed from station names in tap records.
STATION_SUFFIX = "站"

# A plain decimal number: optional sign, digits with an optional fraction (or a
# bare fraction).  No exponent; empty text, 'NaN' and 'Infinity' are not.
DECIMAL_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)\z"


def fields(line: Column | str) -> Column:
    """All fields of a record, keeping empty trailing fields."""
    return F.split(F.col(line) if isinstance(line, str) else line, ",", -1)


def fields_once(line: Column | str) -> Column:
    """fields(line) as a generator column, for use in select(): one array per line.

    A plain split column is inlined by the optimizer into every filter that
    tests a parsed field, so each line would be split once per field tested.
    A generated column stays one value per row that filters and projections
    read, which keeps parsing to a single split of each line.  The generator
    yields exactly one row per input row (the array always has one element).
    """
    return F.explode(F.array(fields(line)))


def n_fields(parts: Column) -> Column:
    return F.size(parts)


def field(parts: Column, i: int | Column) -> Column:
    """Field i (0-based) or null past the end; never raises under ANSI mode."""
    return F.get(parts, i)


def is_decimal(c: Column) -> Column:
    """True when the text is a plain decimal number; false (not null) otherwise."""
    return F.coalesce(c.rlike(DECIMAL_PATTERN), F.lit(False))


def strip_station_suffix(c: Column) -> Column:
    """Remove one trailing '站' character; nothing else is trimmed."""
    return F.when(c.endswith(STATION_SUFFIX), c.substr(F.lit(1), F.length(c) - 1)).otherwise(c)


def strip_subway_suffix(c: Column) -> Column:
    """Remove a trailing '地铁站' when present, else keep the whole name."""
    n = len(SUBWAY_SUFFIX)
    return F.when(c.endswith(SUBWAY_SUFFIX), c.substr(F.lit(1), F.length(c) - n)).otherwise(c)


def mask_id(c: Column) -> Column:
    """Swap the first two and last two characters of an id.

    n >= 4: last two + middle + first two; n = 3: last two + first; n <= 2:
    unchanged.  Works on characters, not bytes, and is a bijection on ids of
    one length.
    """
    n = F.length(c)
    return (
        F.when(n >= 4, F.concat(F.right(c, F.lit(2)), c.substr(F.lit(3), n - 4), F.left(c, F.lit(2))))
        .when(n == 3, F.concat(F.right(c, F.lit(2)), F.left(c, F.lit(1))))
        .otherwise(c)
    )
