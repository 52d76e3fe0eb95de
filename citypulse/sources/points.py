"""Keyed point lists: 'key:p1|p2|...' lines, one row per listed point."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def keyed_points(lines: DataFrame) -> DataFrame:
    """key = text before the first ':'; the rest split on '|', one row per piece.

    Lines without ':' give nothing; 'key:' gives one row with an empty point.
    Points are kept as text, untrimmed and with repeats.
    """
    has_key = F.instr("line", ":") > 0
    rest = F.substr(F.col("line"), F.instr("line", ":") + 1)
    return (
        lines.where(has_key)
        .select(
            F.substring_index("line", ":", 1).alias("key"),
            F.posexplode(F.split(rest, r"\|", -1)).alias("pos", "point"),
        )
        .select("key", F.col("pos").cast("int").alias("pos"), "point")
    )
