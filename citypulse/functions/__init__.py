"""Column expressions used by the jobs: every function maps Columns to a Column."""

from citypulse.functions.text import (
    field,
    fields,
    fields_once,
    is_decimal,
    mask_id,
    n_fields,
    strip_station_suffix,
    strip_subway_suffix,
)
from citypulse.functions.timeparse import (
    hour_of_day,
    parse_iso_wall_time,
    parse_wall_time,
    second_of_day,
    seconds_between,
    slot_of_day,
    five_minute_slot,
)
from citypulse.functions.geometry import point_in_edges, point_in_ring, ring_edges

__all__ = [
    "field",
    "fields",
    "fields_once",
    "is_decimal",
    "mask_id",
    "n_fields",
    "strip_station_suffix",
    "strip_subway_suffix",
    "hour_of_day",
    "parse_iso_wall_time",
    "parse_wall_time",
    "second_of_day",
    "seconds_between",
    "slot_of_day",
    "five_minute_slot",
    "point_in_ring",
    "point_in_edges",
    "ring_edges",
]
