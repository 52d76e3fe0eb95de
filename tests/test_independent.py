"""Jobs checked against independent restatements.

* zone and district loading against plain JSON parsing of the documents;
* taxi and car fix ingest against a Python parse and a numpy even-odd scan over
  every polygon (no cell index);
* the cross-mode district comparison against Python grouping of its parts;
* the JSON waiting profile against the table it is made from;
* the streaming jobs against the batch jobs, with the stream stopped and
  restarted while files arrive, and run again with nothing new.
"""

import datetime as dt
import json
import math
import os
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from compare import diff, norm, spark_rows
from citypulse.plans import density, geo, ingest, streams, subway, vehicles

DECIMAL = re.compile(r"[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)")
WALL_TIME = re.compile(r"([0-9]{4})-([0-9]{1,2})-([0-9]{1,2}) ([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})")


def folder(name: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def geo_doc(data_dir: str, kind: str) -> dict:
    rows = pq.read_table(f"{data_dir}/geo_docs.parquet").to_pylist()
    return json.loads(next(r["doc"] for r in rows if r["kind"] == kind))


def wall_time(text):
    m = WALL_TIME.fullmatch(text) if text is not None else None
    if not m:
        return None
    try:
        return dt.datetime(*map(int, m.groups()))
    except ValueError:
        return None


def lookup(xs: np.ndarray, ys: np.ndarray, doc: dict, miss: str, box: bool) -> list[str]:
    """Id of the first polygon (document order) holding each point, by the even-odd rule."""
    out = np.full(len(xs), None, dtype=object)
    ok = np.ones(len(xs), dtype=bool)
    if box:
        mm = doc["minmax"]
        ok = (xs >= mm["min_x"]) & (xs <= mm["max_x"]) & (ys >= mm["min_y"]) & (ys <= mm["max_y"])
    for poly in doc["out_edge"]:
        ring = [(float(x), float(y)) for x, y in poly["geo_array"]]
        inside = np.zeros(len(xs), dtype=bool)
        for k in range(len(ring)):
            xi, yi = ring[k]
            xj, yj = ring[k - 1]
            straddles = (yi > ys) != (yj > ys)
            with np.errstate(divide="ignore", invalid="ignore"):
                cross = (xj - xi) * (ys - yi) / (yj - yi) + xi
            inside ^= straddles & (xs < cross)
        take = inside & ok & np.array([v is None for v in out])
        out[take] = str(poly["geo_id"])
    return [miss if v is None else v for v in out]


def tag(points: list[tuple[float, float]], data_dir: str) -> dict:
    distinct = sorted(set(points))
    xs = np.array([p[0] for p in distinct])
    ys = np.array([p[1] for p in distinct])
    zones = lookup(xs, ys, geo_doc(data_dir, "zone"), "-1", box=True)
    districts = lookup(xs, ys, geo_doc(data_dir, "district"), "None", box=False)
    return {p: (z, d) for p, z, d in zip(distinct, zones, districts)}


def feed_lines(data_dir: str, name: str) -> list[str]:
    return pq.read_table(f"{data_dir}/{name}.parquet", columns=["line"]).column("line").to_pylist()


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_zones_and_districts_load(spark, name):
    d = folder(name)
    for kind, job in [("zone", geo.zones_load), ("district", geo.districts_load)]:
        doc = geo_doc(d, kind)
        mm = doc["minmax"]
        want = Counter()
        for i, e in enumerate(doc["out_edge"]):
            row = [i, str(e["geo_id"]), tuple((float(x), float(y)) for x, y in e["geo_array"])]
            if kind == "zone":
                row += [mm["min_x"], mm["min_y"], mm["max_x"], mm["max_y"]]
            want[tuple(norm(v) for v in row)] += 1
        got = spark_rows(job(spark, d))
        assert got == want, diff(got, want)


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_taxi_fixes_match_python(spark, name):
    d = folder(name)
    parsed = []
    for line in feed_lines(d, "taxi_gps"):
        f = line.split(",")
        if len(f) < 4 or not (DECIMAL.fullmatch(f[1]) and DECIMAL.fullmatch(f[2])):
            continue
        t = wall_time(f[3].strip("."))
        if t is not None:
            parsed.append((f[0], t, float(f[1]), float(f[2]), f[-3] == "1"))
    tags = tag([(r[2], r[3]) for r in parsed], d)
    want = Counter(tuple(norm(v) for v in (*r, *tags[(r[2], r[3])])) for r in parsed)
    got = spark_rows(ingest.ingest_taxi_fixes(spark, d))
    assert got == want, diff(got, want)


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_car_fixes_match_python(spark, name):
    d = folder(name)
    parsed = []
    for line in feed_lines(d, "car_gps"):
        f = line.split(",")
        if len(f) < 4 or not (DECIMAL.fullmatch(f[1]) and DECIMAL.fullmatch(f[2])):
            continue
        t = wall_time(f[3])
        if t is not None:
            parsed.append((f[0], t, float(f[1]), float(f[2])))
    tags = tag([(r[2], r[3]) for r in parsed], d)
    want = Counter(tuple(norm(v) for v in (*r, *tags[(r[2], r[3])])) for r in parsed)
    got = spark_rows(ingest.ingest_car_fixes(spark, d))
    assert got == want, diff(got, want)


def test_multimode_is_grouping_of_its_parts(spark, sf001):
    groups = defaultdict(list)
    for r in subway.trip_district_tags(spark, sf001).collect():
        if r.o_district is not None and r.d_district is not None:
            groups[("subway", r.o_district, r.d_district)].append(r.trip_s)
    for mode, job in [("taxi", vehicles.taxi_trips), ("car", vehicles.car_sessions)]:
        for r in job(spark, sf001).collect():
            if r.o_district != "None" and r.d_district != "None":
                groups[(mode, r.o_district, r.d_district)].append(r.trip_s)
    want = Counter(
        (m, o, d, len(v), norm(sum(v) / len(v)), min(v)) for (m, o, d), v in groups.items()
    )
    got = spark_rows(vehicles.multimode_district_od_time(spark, sf001))
    assert got == want, diff(got, want)
    assert {k[0] for k in want} == {"subway", "taxi", "car"}


def test_waiting_json_is_the_hourly_profile(spark, sf001):
    rows = subway.waiting_by_hour_json(spark, sf001).collect()
    assert len(rows) == 1
    doc = json.loads(rows[0].doc)
    prof = {str(r.slot): r.avg_waiting_min for r in subway.waiting_by_hour_minutes(spark, sf001).collect()}
    assert set(doc) == set(prof)
    for k, v in prof.items():
        assert math.isclose(doc[k], v, rel_tol=1e-9)


def _write_parts(table: pa.Table, files: list[str], dest: str, first: int) -> None:
    """Write the rows of the given upload files as one part file, numbered `first`."""
    os.makedirs(dest, exist_ok=True)
    mask = pa.compute.is_in(table.column("file"), value_set=pa.array(files))
    pq.write_table(table.filter(mask), os.path.join(dest, f"part-{first:04d}.parquet"))


def _arrive_in_two_steps(src: str, dest_root: str, name: str):
    """Yield after every other upload file is in place (two parts), then after the rest.

    Files of every day arrive in both steps, so the second run updates counts
    that the first run already wrote.
    """
    table = pq.read_table(f"{src}/{name}.parquet")
    files = sorted(set(table.column("file").to_pylist()))
    first, rest = files[0::2], files[1::2]
    dest = os.path.join(dest_root, f"{name}.parquet")
    _write_parts(table, first[0::2], dest, 0)
    _write_parts(table, first[1::2], dest, 1)
    yield
    _write_parts(table, rest, dest, 2)
    yield


def test_density_stream_restart_equals_batch(spark, tmp_path):
    src = folder("odd")
    feeds, state = str(tmp_path / "feeds"), str(tmp_path / "state")
    steps = _arrive_in_two_steps(src, feeds, "phone_telecom")
    next(steps)
    streams.stream_crowd_density(spark, feeds, state).count()
    next(steps)
    want = spark_rows(density.density_by_date(spark, src))
    got = spark_rows(streams.stream_crowd_density(spark, feeds, state))
    assert got == want, diff(got, want)
    again = spark_rows(streams.stream_crowd_density(spark, feeds, state))
    assert again == want, diff(again, want)
    from pyspark.sql import functions as F

    rejects = spark_rows(streams.stream_density_rejects(spark, feeds, state))
    want_rejects = spark_rows(ingest.ingest_rejects(spark, src).where(F.col("feed") == "phone_telecom"))
    assert rejects == want_rejects, diff(rejects, want_rejects)


def test_tap_stream_restart_equals_batch(spark, tmp_path):
    from pyspark.sql import functions as F

    src = folder("odd")
    feeds, state = str(tmp_path / "feeds"), str(tmp_path / "state")
    steps = _arrive_in_two_steps(src, feeds, "card_taps")
    next(steps)
    streams.stream_ingest_taps(spark, feeds, state).count()
    next(steps)
    got = spark_rows(streams.stream_ingest_taps(spark, feeds, state))
    sub = ingest.ingest_subway_taps(spark, src).withColumn("mode", F.lit("subway"))
    want = spark_rows(sub.unionByName(ingest.ingest_bus_taps(spark, src)))
    assert got == want, diff(got, want)
    rejects = spark_rows(streams.stream_tap_rejects(spark, feeds, state))
    want_rejects = spark_rows(ingest.ingest_rejects(spark, src).where(F.col("feed") == "card_taps"))
    assert rejects == want_rejects, diff(rejects, want_rejects)
    again = spark_rows(streams.stream_ingest_taps(spark, feeds, state))
    assert again == want, diff(again, want)


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_stop_split_od_min_from_pieces(spark, name):
    d = folder(name)
    pieces = vehicles.car_stop_split(spark, d).collect()
    zones = geo_doc(d, "zone")
    xs = np.array([p.start_lon for p in pieces] + [p.end_lon for p in pieces])
    ys = np.array([p.start_lat for p in pieces] + [p.end_lat for p in pieces])
    tags = lookup(xs, ys, zones, "-1", box=True)
    n = len(pieces)
    groups = defaultdict(list)
    for i, p in enumerate(pieces):
        o, dd = tags[i], tags[n + i]
        if o != dd:
            groups[(o, dd)].append(p.trip_s)
    want = Counter((o, dd, min(v), len(v)) for (o, dd), v in groups.items())
    got = spark_rows(vehicles.car_stop_split_od_min(spark, d))
    assert got == want, diff(got, want)
    assert len(want) > 0
