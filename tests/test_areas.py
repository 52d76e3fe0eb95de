"""Shares of zone areas per district against known figures and a raster of points."""

from collections import Counter, defaultdict

import numpy as np
import pytest
from citypulse.operators.areas import district_shares
from citypulse.operators.spatial import district_index
from citypulse.plans import geo, inputs

RING = "array<struct<x: double, y: double>>"


def shares(spark, zones, districts):
    z = spark.createDataFrame([(i, name, ring) for i, (name, ring) in enumerate(zones)], f"ord int, zone_id string, ring {RING}")
    d = spark.createDataFrame([(i, name, ring) for i, (name, ring) in enumerate(districts)], f"ord int, district string, ring {RING}")
    return {(r.zone_id, r.district): round(r.share, 9) for r in district_shares(z, d, district_index(d)).collect()}


def box(x0, y0, x1, y1):
    return [(x0, y0), (x1, y0), (x1, y1), (x0, y1)]


def test_known_shares(spark):
    districts = [("west", box(0., 0., 2., 4.)), ("east", box(1., 0., 4., 4.)), ("east", box(4., 0., 5., 4.))]
    bow = [(0., 0.), (2., 2.), (2., 0.), (0., 2.)]
    star = [(3., 0.), (4., 3.), (1.5, 1.1), (4.5, 1.1), (2., 3.)]
    zones = [("split", box(1., 1., 5., 2.)), ("bow", bow), ("edge", box(-1., 3., 1., 5.)), ("away", box(9., 9., 10., 10.)),
             ("flat", [(0., 0.), (1., 1.), (2., 2.)]), ("none", []), ("gone", None), ("star", star)]
    found = shares(spark, zones, districts)
    star_found = {d: found.pop(("star", d)) for d in ("west", "east")}
    assert found == {("split", "west"): 0.25, ("split", "east"): 0.75, ("bow", "west"): 1.0,
                     ("edge", "west"): 0.25, ("edge", "None"): 0.75, ("away", "None"): 1.0}
    turned = [("star", star[2:] + star[:2]), ("star back", star[::-1]), ("star closed", star + star[:1])]
    again = shares(spark, turned, districts)
    assert {(z, d): again[z, d] for z, _ in turned for d in star_found} == {(z, d): s for z, _ in turned for d, s in star_found.items()}


def contains(ring, x, y):
    inside = np.zeros(x.shape, bool)
    for a, b in zip(ring, ring[-1:] + ring[:-1]):
        if a.y != b.y:
            inside ^= ((a.y > y) != (b.y > y)) & (x < (b.x - a.x) * (y - a.y) / (b.y - a.y) + a.x)
    return inside


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_shares_equal_a_raster(spark, tables, request):
    folder, found = request.getfixturevalue(tables), defaultdict(dict)
    for r in geo.zone_district_shares(spark, folder).collect():
        found[r.ord][r.district] = r.share
    districts = sorted(inputs.districts(spark, folder).collect(), key=lambda r: r.ord)
    several = 0
    for z in inputs.zones(spark, folder).collect():
        xs, ys = [v.x for v in z.ring], [v.y for v in z.ring]
        steps = (np.arange(300) + 0.5) / 300
        x, y = np.meshgrid(min(xs) + steps * (max(xs) - min(xs)), min(ys) + steps * (max(ys) - min(ys)))
        inside = contains(z.ring, x, y)
        x, y = x[inside], y[inside]
        names = np.full(x.shape, "None", object)
        for d in reversed(districts):
            names[contains(d.ring, x, y)] = d.district
        expected = {name: n / len(names) for name, n in Counter(names).items()}
        for name in expected.keys() | found[z.ord].keys():
            assert found[z.ord].get(name, 0) == pytest.approx(expected.get(name, 0), abs=0.01), (z.ord, name)
        assert sum(found[z.ord].values()) == pytest.approx(1 if len(names) else 0, abs=0.001)
        several += len(expected) > 1
    assert several
