"""Polygon documents: traffic zones and districts.

Each document is one JSON text {"out_edge": [{"geo_id": ..., "geo_array":
[[x, y], ...]}, ...], "minmax": {"min_x", "min_y", "max_x", "max_y"}}.  A polygon's
place in out_edge is its rank: where polygons overlap, the earliest wins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

GEO_SCHEMA = (
    "out_edge ARRAY<STRUCT<geo_id: STRING, geo_array: ARRAY<ARRAY<DOUBLE>>>>, "
    "minmax STRUCT<min_x: DOUBLE, min_y: DOUBLE, max_x: DOUBLE, max_y: DOUBLE>"
)


def polygons(docs: DataFrame, kind: str) -> DataFrame:
    """One row per polygon of the document of `kind`: ord, geo_id text, ring, box.

    geo_id is read as its JSON text, so integer ids stay '1167' and names keep
    their characters.  ring keeps vertex order and any repeated closing vertex.
    """
    doc = docs.where(F.col("kind") == kind).select(F.from_json("doc", GEO_SCHEMA).alias("d"))
    return doc.select(
        F.posexplode("d.out_edge").alias("ord", "e"),
        F.col("d.minmax.min_x").alias("min_x"),
        F.col("d.minmax.min_y").alias("min_y"),
        F.col("d.minmax.max_x").alias("max_x"),
        F.col("d.minmax.max_y").alias("max_y"),
    ).select(
        F.col("ord").cast("int").alias("ord"),
        F.col("e.geo_id").alias("geo_id"),
        F.transform("e.geo_array", lambda p: F.struct(p[0].alias("x"), p[1].alias("y"))).alias("ring"),
        "min_x",
        "min_y",
        "max_x",
        "max_y",
    )


def zones(docs: DataFrame) -> DataFrame:
    """Traffic zones: ord, zone_id, ring and the document's box on every row."""
    return polygons(docs, "zone").withColumnRenamed("geo_id", "zone_id").select(
        "ord", "zone_id", "ring", "min_x", "min_y", "max_x", "max_y"
    )


def districts(docs: DataFrame) -> DataFrame:
    """Districts: ord, district name, ring."""
    return polygons(docs, "district").select("ord", F.col("geo_id").alias("district"), "ring")
