"""Point to polygon lookup through a 50 x 50 cell index.

The box of the polygons is cut into n x n cells whose centres sit on an evenly
spaced lattice from the box's low corner to its high corner (step = range /
(n - 1), origin shifted half a step).  A polygon is listed in every cell its
bounding box touches, so for a point the even-odd test only runs against the
few polygons of its cell, earliest document position first.  This is exact: a
point inside a ring lies inside the ring's bounding box, and the cell number is
monotone in the coordinate.

The cell table has at most n x n rows and is joined to the points with a
broadcast hash join after a size check, so points are never shuffled for the
lookup.  Above the size limit the same cell key drives an ordinary shuffle join.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from citypulse.functions.geometry import point_in_edges, ring_edges

GRID_CELLS = 50
# Zone lookup: outside the box or in no zone.
NO_ZONE = "-1"
# District lookup: in no district.
NO_DISTRICT = "None"
# Largest cell table broadcast to every task (serialized estimate).
MAX_BROADCAST_BYTES = 64 * 1024 * 1024


@dataclass(frozen=True)
class Box:
    min_x: float
    min_y: float
    max_x: float
    max_y: float


@dataclass
class CellIndex:
    """A polygon cell index: its frame, the cell table and the miss value."""

    box: Box
    cells: DataFrame
    default: str
    box_test: bool
    n: int = GRID_CELLS
    broadcast_ok: bool = True


def cell_of(v: Column, lo: float, hi: float, n: int = GRID_CELLS) -> Column:
    """Cell number of a coordinate: floor((v - (lo - step / 2)) / step), step = (hi - lo) / (n - 1)."""
    step = (hi - lo) / (n - 1)
    return F.floor((v - F.lit(lo - step / 2)) / F.lit(step)).cast("int")


def _clip(c: Column, n: int) -> Column:
    return F.least(F.greatest(c, F.lit(0)), F.lit(n - 1))


def _spans(polys: DataFrame, id_col: str, box: Box, n: int) -> DataFrame:
    """Per polygon: ord, id, edges and the range of cells its bounding box covers."""
    def cells(axis: str, low: float, high: float) -> tuple[Column, Column]:
        values = F.transform("ring", lambda v: v[axis])
        return cell_of(F.array_min(values), low, high, n), cell_of(F.array_max(values), low, high, n)

    (x0, x1), (y0, y1) = cells("x", box.min_x, box.max_x), cells("y", box.min_y, box.max_y)
    spans = polys.select("ord", F.col(id_col).alias("id"), ring_edges(F.col("ring")).alias("edges"),
                         x0.alias("cx0"), x1.alias("cx1"), y0.alias("cy0"), y1.alias("cy1"))
    # A polygon wholly outside the box is in no cell.
    touching = spans.where((F.col("cx1") >= 0) & (F.col("cx0") < n) & (F.col("cy1") >= 0) & (F.col("cy0") < n))
    return touching.withColumns({c: _clip(F.col(c), n) for c in ("cx0", "cx1", "cy0", "cy1")})


def _cell_table(spans: DataFrame) -> DataFrame:
    """cx, cy, cands: the polygons covering each cell, earliest document position first."""
    return (
        spans.select(
            F.explode(F.sequence("cx0", "cx1")).alias("cx"),
            "cy0",
            "cy1",
            F.struct("ord", "id", "edges").alias("cand"),
        )
        .select("cx", F.explode(F.sequence("cy0", "cy1")).alias("cy"), "cand")
        .groupBy("cx", "cy")
        .agg(F.sort_array(F.collect_list("cand")).alias("cands"))
    )


def _edge_cells(spans: DataFrame) -> Column:
    """Sum over polygons of (cells covered x edges): the edges the cell table holds."""
    cells = (F.col("cx1") - F.col("cx0") + 1) * (F.col("cy1") - F.col("cy0") + 1)
    return F.coalesce(F.sum(cells.cast("bigint") * F.size("edges")), F.lit(0)).alias("edge_cells")


def _fits_broadcast(edge_cells: int, n: int) -> bool:
    """Size check of a cell table: about 40 bytes per stored edge plus a row per cell."""
    return 40 * int(edge_cells) + 64 * n * n <= MAX_BROADCAST_BYTES


def build_index(polys: DataFrame, id_col: str, box: Box, default: str, box_test: bool,
                n: int = GRID_CELLS) -> CellIndex:
    """Cell table (cx, cy, cands sorted by ord) for polygons with ord, id_col, ring."""
    spans = _spans(polys, id_col, box, n)
    size = spans.agg(_edge_cells(spans)).first()
    return CellIndex(box, _cell_table(spans), default, box_test, n, _fits_broadcast(size["edge_cells"], n))


def _zone_box(zones: DataFrame) -> DataFrame:
    return zones.agg(*[F.min(c).alias(c) for c in ("min_x", "min_y", "max_x", "max_y")])


def _vertex_box(polys: DataFrame) -> DataFrame:
    v = polys.select(F.explode("ring").alias("v"))
    return v.agg(F.min("v.x").alias("min_x"), F.min("v.y").alias("min_y"),
                 F.max("v.x").alias("max_x"), F.max("v.y").alias("max_y"))


def zone_index(zones: DataFrame, n: int = GRID_CELLS) -> CellIndex:
    """Index of the zones over the document's box; misses are '-1'."""
    b = _zone_box(zones).first()
    box = Box(b["min_x"], b["min_y"], b["max_x"], b["max_y"])
    return build_index(zones, "zone_id", box, NO_ZONE, box_test=True, n=n)


def district_index(districts: DataFrame, n: int = GRID_CELLS) -> CellIndex:
    """Index of the districts over the extent of their vertices; misses are 'None'.

    District lookup has no box test of its own; a point outside every ring's
    extent is in no district, so using the extent as the box changes nothing.
    """
    b = _vertex_box(districts).first()
    box = Box(b["min_x"], b["min_y"], b["max_x"], b["max_y"])
    return build_index(districts, "district", box, NO_DISTRICT, box_test=True, n=n)


def zone_and_district_indexes(zones: DataFrame, districts: DataFrame,
                              n: int = GRID_CELLS) -> tuple[CellIndex, CellIndex]:
    """Both indexes of zone_index and district_index with two small jobs in all.

    One job reads both frames' boxes, one both cell-table size checks.
    """
    boxes = {r["kind"]: Box(r["min_x"], r["min_y"], r["max_x"], r["max_y"]) for r in (
        _zone_box(zones).select(F.lit("zone").alias("kind"), "*")
        .unionByName(_vertex_box(districts).select(F.lit("district").alias("kind"), "*"))
        .collect()
    )}
    zspans = _spans(zones, "zone_id", boxes["zone"], n)
    dspans = _spans(districts, "district", boxes["district"], n)
    sizes = {r["kind"]: r["edge_cells"] for r in (
        zspans.agg(_edge_cells(zspans)).select(F.lit("zone").alias("kind"), "edge_cells")
        .unionByName(dspans.agg(_edge_cells(dspans)).select(F.lit("district").alias("kind"), "edge_cells"))
        .collect()
    )}
    return (
        CellIndex(boxes["zone"], _cell_table(zspans), NO_ZONE, True, n, _fits_broadcast(sizes["zone"], n)),
        CellIndex(boxes["district"], _cell_table(dspans), NO_DISTRICT, True, n,
                  _fits_broadcast(sizes["district"], n)),
    )


def grid_listing(index: CellIndex) -> DataFrame:
    """cx, cy and the ids of the cell's candidate polygons in document order."""
    return index.cells.select("cx", "cy", F.transform("cands", lambda c: c["id"]).alias("zone_ids"))


def locate(points: DataFrame, index: CellIndex, out_col: str, lon: str = "lon", lat: str = "lat") -> DataFrame:
    """Add out_col = id of the first polygon containing (lon, lat), else the miss value."""
    b = index.box
    x, y = F.col(lon), F.col(lat)
    inside = x.between(b.min_x, b.max_x) & y.between(b.min_y, b.max_y)
    keyed = points.withColumns({
        "_cx": F.when(inside, cell_of(x, b.min_x, b.max_x, index.n)),
        "_cy": F.when(inside, cell_of(y, b.min_y, b.max_y, index.n)),
    })
    cells = index.cells.select(F.col("cx").alias("_kx"), F.col("cy").alias("_ky"), F.col("cands").alias("_cands"))
    if index.broadcast_ok:
        cells = F.broadcast(cells)
    joined = keyed.join(cells, (F.col("_cx") == F.col("_kx")) & (F.col("_cy") == F.col("_ky")), "left")
    hit = F.filter("_cands", lambda c: point_in_edges(c["edges"], x, y))
    return joined.select(*points.columns, F.coalesce(F.get(hit, 0)["id"], F.lit(index.default)).alias(out_col))


def tag_zone_district(points: DataFrame, zidx: CellIndex, didx: CellIndex,
                      lon: str = "lon", lat: str = "lat") -> DataFrame:
    """Add zone and district columns to rows with lon/lat."""
    return locate(locate(points, zidx, "zone", lon, lat), didx, "district", lon, lat)
