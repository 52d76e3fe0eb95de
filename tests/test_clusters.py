"""Density clusters against a comparison of all pairs of places."""

import random

import pytest
from citypulse.operators.clusters import clusters, groups
from citypulse.session import materialize
from test_nearest import metres


def all_pairs(places, eps_m, least):
    near = {p: [q for q in places if metres(*p, *q) <= eps_m] for p in places}
    busy = {p for p in places if sum(places[q] for q in near[p]) >= least}
    found, left = set(), set(busy)
    while left:
        group, todo = set(), [left.pop()]
        while todo:
            place = todo.pop()
            group.add(place)
            todo += [q for q in near[place] if q in left]
            left.difference_update(near[place])
        found.add(frozenset(group))
    return found


@pytest.mark.parametrize("lon,lat,spread,least", [(114.0, 22.5, 0.012, 3), (114.0, 22.5, 0.006, 6), (-70.0, -53.0, 0.012, 3), (0.0, 0.0, 0.012, 4), (20.0, 78.0, 0.02, 3)])
def test_clusters_equal_all_pairs(spark, lon, lat, spread, least):
    draw = random.Random(f"{lon} {lat} {spread}")
    # Loose places, a crowd within one cell, and a long chain with gaps just under and over the limit.
    places = {(lon + draw.uniform(-spread, spread), lat + draw.uniform(-spread, spread)): draw.choice((1, 1, 1, 2)) for _ in range(500)}
    places |= {(round(lon + draw.uniform(0, 0.0008), 5), round(lat + draw.uniform(0, 0.0008), 5)): 1 for _ in range(200)}
    north = lat + 2 * spread
    for i in range(60):
        north += 0.00089 if i % 20 else 0.00091
        places[lon, north] = 5
    rows = spark.createDataFrame([(*p, n) for p, n in places.items()], "lon double, lat double, n bigint")
    found = {}
    for r in clusters(rows, 100, least).collect():
        found.setdefault(r.cluster, set()).add((r.lon, r.lat))
    expected = all_pairs(places, 100, least)
    assert {frozenset(x) for x in found.values()} == expected and len(expected) > 3


def test_no_busy_places(spark):
    rows = spark.createDataFrame([(1.0, 1.0, 2), (1.0, 2.0, 1)], "lon double, lat double, n bigint")
    assert clusters(rows, 100, 3).count() == 0 and clusters(rows.limit(0), 100, 3).count() == 0


def test_size_estimates_stay_small_in_long_chains(spark, monkeypatch):
    """Two chains of nodes in random order; an estimate that grows with each round would fill the driver's memory."""
    order = list(range(4000))
    random.Random(4).shuffle(order)
    chains = order[:2500], order[2500:]
    links = spark.createDataFrame([x for c in chains for x in zip(c, c[1:])], "a bigint, b bigint")
    sizes = []

    def measured(df):
        saved = materialize(df)
        sizes.append(saved._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
        return saved

    monkeypatch.setattr("citypulse.operators.clusters.materialize", measured)
    found = {r.node: r.root for r in groups(spark.range(4000).toDF("node"), links).collect()}
    assert found == {node: min(c) for c in chains for node in c}
    assert max(sizes) < 10_000_000 and len(sizes) < 40
