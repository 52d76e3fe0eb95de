"""Nearest subway stations of taxi trips, and pick-ups after exits, against scans of all stations and taps."""

import datetime as dt
import math
from collections import defaultdict

import pytest
from citypulse.operators.nearest import NearestStation
from citypulse.operators.following import seen_before
from citypulse.plans import ingest, inputs, subway, vehicles


def metres(lon, lat, other_lon, other_lat):
    a, b, c, d = map(math.radians, (lon, lat, other_lon, other_lat))
    h = math.sin((d - b) / 2) ** 2 + math.cos(b) * math.cos(d) * math.sin((c - a) / 2) ** 2
    return 2 * 6_371_000 * math.asin(math.sqrt(h))


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_alternatives_equal_a_scan_of_all_stations(spark, tables, request):
    folder, stations = request.getfixturevalue(tables), {}
    for r in inputs.district_lines(spark, folder).orderBy("line_no").collect():
        name, lon, lat = r.line.split(",")[:3]
        try:
            place = float(lon), float(lat)
        except ValueError:
            continue
        if name.endswith("地铁站"):
            stations.setdefault(name.removesuffix("地铁站"), place)
    means = {(r.o, r.d): r.mean_trip_s for r in subway.od_mean_time(spark, folder).collect()}
    trips = {(t.plate, t.start_time): t for t in vehicles.taxi_trips(spark, folder).collect()}
    rows = vehicles.taxi_subway_alternative(spark, folder).collect()
    assert rows and len(rows) == len(trips)
    for r in rows:
        t = trips[r.plate, r.start_time]
        for station, distance, lon, lat in ((r.start_station, r.start_m, t.start_lon, t.start_lat), (r.end_station, r.end_m, t.end_lon, t.end_lat)):
            best = min(metres(lon, lat, *place) for place in stations.values())
            assert distance == pytest.approx(best, abs=0.01) and metres(lon, lat, *stations[station]) == pytest.approx(best, abs=0.01)
        assert r.trip_s == t.trip_s and r.subway_s == means.get((r.start_station, r.end_station))


def test_ties_far_points_and_no_stations(spark):
    points = spark.createDataFrame([(0, 1.0, 1.0), (1, 90.0, -45.0), (2, None, 1.0)], "id int, x double, y double")
    stations = spark.createDataFrame([("b", 1.0, 1.5), ("a", 1.0, 1.5), ("c", 3.0, 0.0)], "station string, lon double, lat double")
    found = {r.id: r.at_station for r in NearestStation(stations).add(points, "at", "x", "y").collect()}
    assert found == {0: "a", 1: "c", 2: None}
    assert {r.at_m for r in NearestStation(stations.limit(0)).add(points, "at", "x", "y").collect()} == {None}


@pytest.mark.parametrize("tables,near_m,window_s", [("sf001", 1000, 600), ("odd", 3000, 7200)])
def test_pickups_after_exits_equal_a_nested_loop(spark, tables, near_m, window_s, request):
    folder, exits, groups = request.getfixturevalue(tables), defaultdict(set), defaultdict(list)
    for tap in ingest.ingest_subway_taps(spark, folder).where("not tap_in").collect():
        exits[tap.station].add((tap.time, tap.card_id))
    for r in vehicles.taxi_subway_alternative(spark, folder).where(f"start_m <= {near_m}").collect():
        first = r.start_time - dt.timedelta(seconds=window_s)
        before = [(t, card) for t, card in exits[r.start_station] if first <= t <= r.start_time]
        gap = (r.start_time - max(before)[0]).total_seconds() if before else None
        groups[r.start_station, r.start_time.hour].append((len({card for _, card in before}), gap))
    expected = {}
    for key, pickups in groups.items():
        gaps = [gap for _, gap in pickups if gap is not None]
        expected[key] = len(pickups), len(gaps), sum(n for n, _ in pickups), sum(gaps) / len(gaps) if gaps else None
    rows = vehicles.taxi_pickups_after_exits(spark, folder, near_m, window_s).collect()
    assert {(r.station, r.hour): (r.pickups, r.after_exit, r.exits, r.mean_gap_s) for r in rows} == expected
    assert any(r.after_exit for r in rows)


def test_a_card_counts_once_for_each_event(spark):
    def at(second):
        return dt.datetime(2025, 3, 4, 7, 59) + dt.timedelta(seconds=second)

    ntz = "station string, {}time timestamp_ntz"
    taps = [("s", "a", at(0)), ("s", "a", at(50)), ("s", "a", at(50)), ("s", "b", at(60)), ("t", "a", at(55)), (None, "a", at(1))]
    events = [("s", at(x)) for x in (0, 49, 60, 60, 150, 151, 160, 161)] + [("u", at(3))]
    found = seen_before(spark.createDataFrame(events, ntz.format("")), spark.createDataFrame(taps, ntz.format("card_id string, ")), 100)
    assert {(r.station, (r.time - at(0)).seconds): (r.n, r.cards, r.gap_s) for r in found.collect()} == {
        ("s", 0): (1, 1, 0), ("s", 49): (1, 1, 49), ("s", 60): (2, 2, 0), ("s", 150): (1, 2, 90), ("s", 151): (1, 1, 91),
        ("s", 160): (1, 1, 100), ("s", 161): (1, 0, None), ("u", 3): (1, 0, None)}
