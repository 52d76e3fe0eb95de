"""Ends of bus rides, journeys of several rides, and trips between stays, on made-up records."""

import datetime as dt

from citypulse.operators.journeys import bus_rides, journeys
from citypulse.operators.stays import moves, stays


def at(minutes):
    return dt.datetime(2025, 3, 4, 7, 0) + dt.timedelta(minutes=minutes)


def test_riders_leave_at_the_stop_nearest_to_their_next_boarding(spark):
    places = spark.createDataFrame(
        [("bus", "a", 0.0, 0.0), ("bus", "b", 0.0, 1.0), ("bus", "c", 0.0, 2.0), ("bus", "c2", 0.0, 2.0), ("subway", "m", 0.0, 2.0), ("subway", "a", 0.0, 0.9)],
        "status string, station string, lon double, lat double")
    # (card, minute, status, tapped in, station, line)
    taps = [("x", 0, "bus", False, "a", "1"), ("x", 30, "subway", False, "a", "L"), ("x", 40, "subway", True, "m", "L"),
            ("x", 300, "bus", False, "c", "1"), ("x", 2000, "bus", False, "b", "1"),
            ("y", 0, "bus", False, "b", "1"), ("y", 0, "bus", False, "b", "1"), ("y", 600, "bus", False, "b", "1"),
            ("z", 0, "bus", False, "unlisted", "1"), ("z", 9, "bus", False, "c2", "1"), ("z", 10, "subway", True, "gone", "L"),
            ("w", 0, "bus", False, "a", "2"), ("w", 5, "subway", True, "m", "L")]
    rows = [(card, at(m), str(m), f"{card}{m}", status, tap_in, station, line) for card, m, status, tap_in, station, line in taps]
    frame = spark.createDataFrame(rows, "card_id string, time timestamp_ntz, train_id string, raw string, status string, tap_in boolean, station string, line string")
    found = {(r.card_id, r.start_time): (r.o, r.d, r.walk_m and round(r.walk_m)) for r in bus_rides(frame, places).collect()}
    degree = 111195
    assert found == {
        ("x", at(0)): ("a", "c", 0),  # the tap-out before doesn't count, and of two stops at one place the first name does
        ("x", at(300)): ("c", None, None),  # over a day until the next boarding
        ("x", at(2000)): ("b", None, None),
        ("y", at(0)): ("b", "a", degree), ("y", at(600)): ("b", None, None),
        ("z", at(0)): ("unlisted", "c", 0), ("z", at(9)): ("c2", None, None),
        ("w", at(0)): ("a", None, None)}  # a route with no other stop


def test_rides_continue_a_journey_within_the_limit(spark):
    rides = [("x", "subway", 0, 50, "a", "b"), ("x", "bus", 80, 80, "b", None), ("x", "bus", 80, 80, "b", None), ("x", "bus", 111, 111, "c", "d"),
             ("x", "subway", 141, 150, "d", "a"), ("y", "bus", 59, 59, "q", None)]
    frame = spark.createDataFrame([(c, m, at(s), at(e), o, d) for c, m, s, e, o, d in rides],
                                  "card_id string, mode string, start_time timestamp_ntz, last_tap timestamp_ntz, o string, d string")
    assert {tuple(r[:5]) + (tuple(r.modes),) for r in journeys(frame, 1800).collect()} == {
        ("x", at(0), at(80), "a", None, ("subway", "bus", "bus")), ("x", at(111), at(150), "c", "a", ("bus", "subway")),
        ("y", at(59), at(59), "q", None, ("bus",))}


def test_trips_lead_from_stay_to_stay(spark):
    seen = [("u", 0, "1"), ("u", 10, "1"), ("u", 15, "7"), ("u", 20, "2"), ("u", 20, "2"), ("u", 130, "2"), ("u", 251, "3"), ("u", 270, "3"),
            ("u", 300, "3"), ("u", 330, "1"), ("u", 339, "1"), ("u", 345, "3"), ("u", 355, "3"), ("v", 0, "1"), ("v", 9, "1"), ("v", 20, "2"), ("v", 40, "2")]
    found = stays(spark.createDataFrame([(u, at(m), z) for u, m, z in seen], "user_id string, time timestamp_ntz, zone string"))
    assert {tuple(r) for r in found.collect()} == {
        ("u", "1", at(0), at(10)), ("u", "2", at(20), at(130)), ("u", "3", at(251), at(300)), ("u", "3", at(345), at(355)), ("v", "2", at(20), at(40))}
    # The third stay comes too late after the second, and the last is in the same zone as the one before.
    assert [tuple(r) for r in moves(found).collect()] == [("u", "1", "2", at(10))]
