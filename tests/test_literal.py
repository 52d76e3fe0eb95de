"""Small hand-written inputs for the edge cases: malformed lines, ties,
midnight and hour edges, repeated lines, polygon edges.

All records below are made up for the tests."""

import datetime as dt

from pyspark.sql import functions as F

from citypulse.functions.geometry import point_in_ring
from citypulse.functions.text import mask_id
from citypulse.operators.sequences import with_previous, with_segment
from citypulse.operators.trips import subway_trips
from citypulse.sources.cards import parse_taps, subway_taps
from citypulse.sources.gps import parse_car, parse_taxi
from citypulse.sources.phones import LAYOUTS, parse_phone
from citypulse.sources.points import keyed_points
from citypulse.sources.tables import lines_from


def tap(card, code, time, station, gate="G1", rec="1"):
    return f"{rec},{card},0,200,{code},1.00,OP,T1,{time},20250303,M,0,L1,{station},{gate},"


def test_tap_status_and_reasons(spark):
    lines = [
        tap("C1", "21", "2025-03-03 08:00:00", "甲站"),
        tap("C1", "22", "2025-3-3 8:1:2", "乙"),
        tap("C1", "31", "2025-03-03 08:00:00", "丙站"),
        tap("C1", "41", "bad", "丁"),
        tap("C1", "21", "2025-03-04 25:61:00", "甲"),
        tap("C1", "22", "2025/03/04 08:01:02", "甲"),
        "1,C1,0,200,21,1.00,OP",
        "1,C1,0",
        tap("C1", "21", "2025-02-30 08:00:00", "甲"),
    ]
    got = [(r.status, r.station) for r in parse_taps(lines_from(spark, lines)).collect()]
    assert got == [
        ("subway", "甲"), ("subway", "乙"), ("bus", "丙"), ("other", "丁"), ("bad_time", "甲"),
        ("bad_time", "甲"), ("short", None), ("short", None), ("bad_time", "甲"),
    ]


def test_station_suffix_removes_one_character_only(spark):
    lines = [tap("C1", "21", "2025-03-03 08:00:00", "甲站站"), tap("C1", "21", "2025-03-03 08:00:00", " 站 ")]
    got = [r.station for r in subway_taps(lines_from(spark, lines)).collect()]
    assert got == ["甲站", " 站 "]


def test_pairing_rules_and_ties(spark):
    lines = [
        tap("C1", "21", "2025-03-03 08:00:00", "A", gate="G2"),
        tap("C1", "21", "2025-03-03 08:00:00", "B", gate="G1"),  # earlier by gate: overwritten by the G2 tap-in
        tap("C1", "22", "2025-03-03 08:30:00", "C"),
        tap("C1", "22", "2025-03-03 08:40:00", "D"),  # tap-out without tap-in
        tap("C1", "21", "2025-03-03 23:59:59", "E"),
        tap("C1", "22", "2025-03-04 00:10:00", "F"),  # across midnight and hour buckets
        tap("C1", "21", "2025-03-04 09:00:00", "G"),
        tap("C1", "21", "2025-03-04 09:00:00", "G"),  # exact repeat
        tap("C1", "22", "2025-03-04 09:20:00", "G"),  # same station: dropped
        tap("C2", "22", "2025-03-04 09:20:00", "X"),
    ]
    taps = subway_taps(lines_from(spark, lines), keep_raw=True)
    got = sorted((r.card_id, r.o, r.d, r.trip_s) for r in subway_trips(taps).collect())
    assert got == [("C1", "A", "C", 1800), ("C1", "E", "F", 601)]
    kept = sorted((r.o, r.d) for r in subway_trips(taps, keep_same_station=True).collect())
    assert kept == [("A", "C"), ("E", "F"), ("G", "G")]


def test_previous_row_across_many_buckets(spark):
    rows = [("k", dt.datetime(2025, 3, 3, h % 24, 0, 0) + dt.timedelta(days=h // 24), h) for h in range(0, 60, 7)]
    df = spark.createDataFrame(rows, "k string, time timestamp_ntz, v int")
    got = sorted((r.v, r.prev_v) for r in with_previous(df, ["k"], ["time"], ["v"]).collect())
    vs = [r[2] for r in rows]
    assert got == list(zip(vs, [None] + vs[:-1]))


def test_segments_across_buckets(spark):
    base = dt.datetime(2025, 3, 3, 22, 0, 0)
    starts = [True, False, False, True, False, False, False]
    rows = [("k", base + dt.timedelta(minutes=50 * i), s, i) for i, s in enumerate(starts)]
    df = spark.createDataFrame(rows, "k string, time timestamp_ntz, s boolean, i int")
    seg = with_segment(df, ["k"], ["time", "i"], F.col("s"))
    got = sorted((r.i, r.seg.i) for r in seg.collect())
    assert got == [(0, 0), (1, 0), (2, 0), (3, 3), (4, 3), (5, 3), (6, 3)]
    # The entity's first record opens a segment even when the flag is false.
    seg2 = with_segment(df, ["k"], ["time", "i"], F.lit(False))
    assert {r.seg.i for r in seg2.collect()} == {0}


def test_gps_reasons(spark):
    taxi = parse_taxi(lines_from(spark, [
        "T1,114.0,22.5,.2025-03-03 08:00:00.,D,1,1,1,1,c",
        "T1,114.0,22.5,2025-03-03 08:00:00,D,1,1,0,1,c,",  # trailing field: flag read from field n-3
        "T1,114.0,22.5,2025-03-03 08:00:00,D,1,1,0,1,c",
        "T1,x,22.5,2025-03-03 08:00:00,D,1,1,1,1,c",
        "T1,114.0,,2025-03-03 08:00:00",
        "T1,114.0,22.5",
        "T1,114.0,22.5,2025-13-03 08:00:00",
    ])).collect()
    assert [(r.status, r.occupied) for r in taxi][:3] == [("ok", True), ("ok", True), ("ok", False)]
    assert [r.status for r in taxi][3:] == ["bad_number", "bad_number", "short", "bad_time"]
    car = parse_car(lines_from(spark, ["P1,NaN,22.5,2025-03-03 08:00:00", "P1", "P1,1e3,22.5,2025-03-03 08:00:00"]))
    assert [r.status for r in car.collect()] == ["bad_number", "short", "bad_number"]


def test_phone_time_is_wall_clock(spark):
    lines = [
        "U1,2025-03-03T23:59:59.000Z,114.1,22.5,,1",
        "U1,2025-03-03T23:59:59.500Z,114.1,22.5,,1",
        "U1,2025-03-03 23:59:59,114.1,22.5,,1",
        "U1,2025-03-03T23:59:59.000Z,114.1",
        "U1,2025-03-03T23:59:59.000Z,114.1,",
    ]
    rows = parse_phone(lines_from(spark, lines), LAYOUTS["telecom"]).collect()
    assert rows[0].status == "ok" and rows[0].time == dt.datetime(2025, 3, 3, 23, 59, 59) and rows[0].slot == 287
    assert rows[0].lon == "114.1"
    assert [r.status for r in rows[1:]] == ["bad_time", "bad_time", "short", "bad_number"]


def test_keyed_points(spark):
    lines = ["A#1:1,2|3,4|3,4", "B#2:", "no key here", "C:x|", "D::|"]
    got = [(r.key, r.pos, r.point) for r in keyed_points(lines_from(spark, lines)).collect()]
    assert got == [("A#1", 0, "1,2"), ("A#1", 1, "3,4"), ("A#1", 2, "3,4"), ("B#2", 0, ""),
                   ("C", 0, "x"), ("C", 1, ""), ("D", 0, ":"), ("D", 1, "")]


def test_mask_lengths(spark):
    df = spark.createDataFrame([(s,) for s in ["", "a", "ab", "abc", "abcd", "abcdefgh", "龍鳳呈祥五"]], "s string")
    got = [r.m for r in df.select(mask_id(F.col("s")).alias("m")).collect()]
    assert got == ["", "a", "ab", "bca", "cdab", "ghcdefab", "祥五呈龍鳳"]


def test_point_in_ring_edges_and_concave(spark):
    square = [(0.0, 0.0), (2.0, 0.0), (2.0, 2.0), (0.0, 2.0)]
    concave = [(0.0, 0.0), (4.0, 0.0), (4.0, 4.0), (2.0, 1.0), (0.0, 4.0)]
    pts = [(0.0, 1.0), (2.0, 1.0), (1.0, 0.0), (1.0, 2.0), (1.0, 1.0), (3.5, 3.0), (-0.1, 1.0)]
    df = spark.createDataFrame([(x, y) for x, y in pts], "x double, y double")
    def ring(vs):
        return F.array(*[F.struct(F.lit(a).alias("x"), F.lit(b).alias("y")) for a, b in vs])

    rows = df.select(point_in_ring(ring(square), F.col("x"), F.col("y")).alias("sq"),
                     point_in_ring(ring(concave), F.col("x"), F.col("y")).alias("cc")).collect()
    # Left and bottom edges in, right and top edges out.
    assert [r.sq for r in rows] == [True, False, True, False, True, False, False]
    # (1, 1) and (3.5, 3) are inside the concave ring; (3, 3) would lie in its notch.
    assert [r.cc for r in rows][4:6] == [True, True]
