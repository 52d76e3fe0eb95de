"""Passengers per section, home and work zones, and the intake of all feeds, against plain restatements."""

import os
import re
from collections import Counter, defaultdict, deque

import pytest
from compare import spark_rows
from citypulse.operators import network
from citypulse.operators.spatial import Box, build_index, grid_listing
from citypulse.plans import ingest, inputs, intake, subway


def best_paths(neighbours, start):
    """The path with the fewest sections to every station, the smallest list among equals."""
    paths, level = {start: [start]}, {start: [start]}
    while level:
        after = {}
        for station, path in level.items():
            for other in neighbours[station]:
                if other not in paths and (other not in after or [*path, other] < after[other]):
                    after[other] = [*path, other]
        paths |= after
        level = after
    return paths


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_section_load_follows_every_trip(spark, tables, request):
    folder = request.getfixturevalue(tables)
    lines, neighbours = defaultdict(dict), defaultdict(set)
    for r in inputs.line_stops(spark, folder).collect():
        lines[r.line][r.pos] = r.station
    for stops in lines.values():
        for pos, station in stops.items():
            if stops.get(pos + 1, station) != station:
                neighbours[station].add(stops[pos + 1])
                neighbours[stops[pos + 1]].add(station)
    paths = {s: best_paths(neighbours, s) for s in list(neighbours)}
    expected, flow = Counter(), Counter()
    for t in subway.subway_trips(spark, folder).select("o", "d", "start_time").collect():
        path = paths.get(t.o, {}).get(t.d)
        if path:
            expected.update((a, b, t.start_time.hour) for a, b in zip(path[:-1], path[1:], strict=True))
            flow.update({(t.o, t.start_time.hour): 1})
            flow.subtract({(t.d, t.start_time.hour): 1})
    rows = subway.subway_section_load(spark, folder).collect()
    assert expected and {(r.from_station, r.to_station, r.hour): r.passengers for r in rows} == expected
    for r in rows:
        flow[r.from_station, r.hour] -= r.passengers
        flow[r.to_station, r.hour] += r.passengers
    assert not any(flow.values())


def test_equal_paths_take_the_smallest_stations(spark):
    # A made-up ring with a branch, and a line that nothing else touches.
    lines = {"A": "a b c d e f a", "B": "f x y", "C": "p q"}
    stops = [(line, pos, s) for line, names in lines.items() for pos, s in enumerate(names.split(), 1)]
    rows = network.shortest_paths(spark.createDataFrame(stops, "line string, pos int, station string")).collect()
    paths = {(r.o, r.d): "".join(r.path) for r in rows}
    assert paths["a", "d"] == "abcd" and paths["d", "a"] == "dcba" and paths["y", "c"] == "yxfabc" and paths["c", "f"] == "cbaf"
    assert len(paths) == 8 * 7 + 2


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_intake_balances_and_equals_single_ingests(spark, tables, request, tmp_path):
    folder, out = request.getfixturevalue(tables), str(tmp_path / "out")
    rows = intake.ingest_all_feeds(spark, folder, out).collect()
    assert len({(r.feed, r.upload_day) for r in rows}) == len(rows)
    for r in rows:
        assert r.lines == r.accepted + r.skipped + r.short + r.bad_number + r.bad_time and r.late <= r.accepted
    lines = Counter()
    for feed in intake.COLUMNS:
        for r in spark.read.parquet(f"{folder}/{feed}.parquet").select("file").collect():
            day = next((p for p in r.file.split("/") if re.fullmatch(r"\d{4}-\d\d-\d\d", p)), None)
            lines[feed, day] += 1
    assert {(r.feed, r.upload_day and str(r.upload_day)): r.lines for r in rows} == lines
    assert spark_rows(intake.rejects(spark, out)) == spark_rows(ingest.ingest_rejects(spark, folder))
    single = {"taxi_gps": ingest.ingest_taxi_fixes, "car_gps": ingest.ingest_car_fixes,
              "phone_telecom": ingest.ingest_telecom, "phone_unicom": ingest.ingest_unicom}
    for feed, job in single.items():
        assert spark_rows(intake.accepted(spark, out, feed)) == spark_rows(job(spark, folder)), feed
    taps = intake.accepted(spark, out, "card_taps")
    assert spark_rows(taps.where("mode = 'subway'").drop("mode")) == spark_rows(ingest.ingest_subway_taps(spark, folder))
    assert spark_rows(taps.where("mode = 'bus'")) == spark_rows(ingest.ingest_bus_taps(spark, folder))


def test_each_feed_is_scanned_once(spark, odd):
    for name, parsed in intake.parsed_feeds(spark, odd).items():
        plan = parsed._jdf.queryExecution().executedPlan().toString()
        assert len(re.findall(rf"FileScan parquet.*{name}\.parquet", plan)) == 1


def test_days_are_real_dates_in_the_path(spark):
    paths = ["feed/2025-02-30/2025-03-04/a.txt", "feed/2025-3-4/a", "2025-03-05", "x/2025-03-06b/y", "feed"]
    days = spark.createDataFrame([(p,) for p in paths], "file string").select(intake.upload_day()).collect()
    assert [str(d[0]) for d in days] == ["2025-03-04", "None", "2025-03-05", "None", "None"]


def test_polygons_outside_the_box_are_in_no_cell(spark):
    def square(x, y):
        return [(x, y), (x + 1.0, y), (x + 1.0, y + 1.0), (x, y + 1.0)]

    polygons = [(0, "in", square(1.0, 1.0)), (1, "out", square(20.0, 1.0)), (2, "below", square(1.0, -9.0)), (3, "edge", square(-0.5, 4.0))]
    rings = spark.createDataFrame(polygons, "ord int, zone_id string, ring array<struct<x:double,y:double>>")
    cells = grid_listing(build_index(rings, "zone_id", Box(0.0, 0.0, 10.0, 10.0), "-1", True)).collect()
    assert {i for r in cells for i in r.zone_ids} == {"in", "edge"}
