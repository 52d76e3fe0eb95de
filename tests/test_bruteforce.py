"""Jobs without reference SQL, checked against plain-Python restatements of
their rules on the stored tables (small enough to walk row by row)."""

import os
from collections import Counter, defaultdict

import pytest

from compare import norm
from citypulse.operators.trips import car_stop_split
from citypulse.plans import density, geo, ingest, vehicles
from citypulse.sources import gps
from citypulse.sources.tables import read_table


def _car_rows(spark, data_dir):
    fixes = gps.car_fixes(read_table(spark, data_dir, "car_gps"), keep_raw=True).collect()
    by_car = defaultdict(list)
    for r in fixes:
        by_car[r.car_id].append(r)
    for rows in by_car.values():
        rows.sort(key=lambda r: (r.time, r.raw))
    return by_car


def _stop_split_python(by_car, gap_s, dwell_s):
    out = Counter()
    for car, rows in by_car.items():
        sessions, cur = [], [rows[0]]
        for prev, r in zip(rows, rows[1:]):
            if (r.time - prev.time).total_seconds() > gap_s:
                sessions.append(cur)
                cur = []
            cur.append(r)
        sessions.append(cur)
        for s in sessions:
            # Runs of equal positions: (first index, last index).
            runs, i = [], 0
            while i < len(s):
                j = i
                while j + 1 < len(s) and (s[j + 1].lon, s[j + 1].lat) == (s[i].lon, s[i].lat):
                    j += 1
                runs.append((i, j))
                i = j + 1
            cuts = [(a, b) for a, b in runs
                    if b > a and b != len(s) - 1 and (s[b].time - s[a].time).total_seconds() >= dwell_s]
            start = 0
            bounds = []
            for a, b in cuts:
                bounds.append((start, a))
                start = b
            bounds.append((start, len(s) - 1))
            for a, b in bounds:
                p, q = s[a], s[b]
                if (p.lon, p.lat) == (q.lon, q.lat):
                    continue
                out[norm((car, p.time, q.time, int((q.time - p.time).total_seconds()),
                          p.lon, p.lat, q.lon, q.lat, b - a + 1))] += 1
    return out


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("gap_s,dwell_s", [(30, 20), (600, 60), (21600, 0)])
def test_car_stop_split_matches_python(spark, folder, gap_s, dwell_s):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    want = _stop_split_python(_car_rows(spark, data_dir), gap_s, dwell_s)
    fixes = gps.car_fixes(read_table(spark, data_dir, "car_gps"), keep_raw=True)
    got = Counter(tuple(norm(x) for x in r) for r in car_stop_split(fixes, gap_s, dwell_s).collect())
    assert got == want


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_taxi_routes_agree_with_trips(spark, folder):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    trips = vehicles.taxi_trips(spark, data_dir).select("plate", "start_time", "end_time", "o", "d", "n_points")
    routes = vehicles.taxi_trip_routes(spark, data_dir)
    got = Counter((r.plate, r.start_time, r.end_time, r.o, r.d, len(r.route)) for r in routes.collect())
    want = Counter(tuple(r) for r in trips.collect())
    assert got == want
    for r in routes.collect():
        times = [p.time for p in r.route]
        assert times == sorted(times)
        assert times[0] == r.start_time and times[-1] == r.end_time


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approx_density_within_bound(spark, folder):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    exact = {(r.slot, r.lon, r.lat): r.users for r in density.crowd_density_5min(spark, data_dir).collect()}
    approx = density.density_5min_approx(spark, data_dir).collect()
    assert Counter((r.slot, r.lon, r.lat) for r in approx) == Counter(
        (r.slot, r.lon, r.lat) for r in density.crowd_density_5min(spark, data_dir).collect())
    for r in approx:
        users = exact[(r.slot, r.lon, r.lat)]
        assert r.users_est >= 1
        assert abs(r.users_est - users) <= max(2, 0.1 * users)


def test_zone_grid_law(spark, sf001):
    """A point's zone is the first zone of its cell's list that contains it."""
    cells = {(r.cx, r.cy): r.zone_ids for r in geo.zone_grid_index(spark, sf001).collect()}
    assert all(0 <= cx < 50 and 0 <= cy < 50 for cx, cy in cells)
    zones = geo.zones_load(spark, sf001).collect()
    order = {z.zone_id: z.ord for z in zones}
    for ids in cells.values():
        assert [order[i] for i in ids] == sorted(order[i] for i in ids)
    pz = geo.point_zone(spark, sf001).collect()
    z0 = zones[0]
    step_x = (z0.max_x - z0.min_x) / 49
    step_y = (z0.max_y - z0.min_y) / 49
    for p in pz:
        if p.zone == "-1":
            continue
        cx = int((p.lon - (z0.min_x - step_x / 2)) // step_x)
        cy = int((p.lat - (z0.min_y - step_y / 2)) // step_y)
        assert p.zone in cells[(cx, cy)]


def test_mask_is_bijection_per_length(spark, sf001):
    rows = ingest.mask_card_ids(spark, sf001).collect()
    by_len = defaultdict(set)
    for r in rows:
        assert len(r.masked) == len(r.card_id)
        by_len[len(r.card_id)].add(r.masked)
    counts = Counter(len(r.card_id) for r in rows)
    assert all(len(by_len[n]) == c for n, c in counts.items())


def test_records_json_parse(spark, sf001):
    import json

    rows = [json.loads(r.json) for r in ingest.records_json(spark, sf001).collect()]
    taps = ingest.ingest_subway_taps(spark, sf001).collect()
    assert len(rows) == len(taps)
    assert set(rows[0]) == {"user_id", "time", "in_station", "station_id", "station_name", "route_name", "train_id"}
    assert Counter((d["user_id"], d["time"], d["station_id"]) for d in rows) == Counter(
        (t.card_id, t.time.strftime("%Y-%m-%dT%H:%M:%S"), t.station) for t in taps)


def test_bus_masked_feed_only_changes_card_field(spark, sf001):
    from citypulse.functions.text import mask_id
    from pyspark.sql import functions as F

    out = [r.line for r in ingest.bus_masked_feed(spark, sf001).collect()]
    raw = read_table(spark, sf001, "card_taps")
    bus_lines = raw.where(F.get(F.split("line", ",", -1), 4) == "31").select(
        "line", mask_id(F.get(F.split("line", ",", -1), 1)).alias("m")).collect()
    want = []
    for r in bus_lines:
        f = r.line.split(",")
        if len(f) >= 15:
            want.append(",".join([f[0], r.m] + f[2:]))
    assert len(out) == len(ingest.ingest_bus_taps(spark, sf001).collect())
    assert Counter(out) <= Counter(want)
