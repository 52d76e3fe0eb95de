"""Command line: run one report over a data folder and write it.

    python -m citypulse.cli REPORT --data DIR --out DIR [--param NAME=VALUE ...]

REPORT is one of the names listed by `--list`.  Each report is written the way
its readers use it: tables as parquet (one folder per station, station pair,
district or district pair where the report is made for one), exports as text or JSON lines.  Rejected
feed lines can be written alongside with --rejects DIR.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import functions as F

from citypulse import sinks
from citypulse.plans import density, geo, ingest, intake, journeys, network, streams, subway, vehicles, walking

# Report name -> (job, writer, writer arguments).
REPORTS = {
    "ingest_subway_taps": (ingest.ingest_subway_taps, sinks.write_table, {}),
    "ingest_bus_taps": (ingest.ingest_bus_taps, sinks.write_table, {}),
    "ingest_taxi_fixes": (ingest.ingest_taxi_fixes, sinks.write_table, {}),
    "ingest_car_fixes": (ingest.ingest_car_fixes, sinks.write_table, {}),
    "ingest_telecom": (ingest.ingest_telecom, sinks.write_table, {}),
    "ingest_unicom": (ingest.ingest_unicom, sinks.write_table, {}),
    "ingest_rejects": (ingest.ingest_rejects, sinks.write_per_group, {"keys": ["feed"]}),
    "keyed_points": (ingest.keyed_points, sinks.write_table, {}),
    "mask_card_ids": (ingest.mask_card_ids, sinks.write_table, {}),
    "bus_masked_feed": (ingest.bus_masked_feed, sinks.write_text, {}),
    "bus_masked_feed_rejects": (ingest.bus_masked_feed_rejects, sinks.write_table, {}),
    "ingest_all_feeds": (intake.ingest_all_feeds, sinks.write_table, {}),
    "records_json": (ingest.records_json, sinks.write_text, {}),
    "zones_load": (geo.zones_load, sinks.write_table, {}),
    "districts_load": (geo.districts_load, sinks.write_table, {}),
    "point_zone": (geo.point_zone, sinks.write_table, {}),
    "point_district": (geo.point_district, sinks.write_table, {}),
    "zone_grid_index": (geo.zone_grid_index, sinks.write_table, {}),
    "zone_district_shares": (geo.zone_district_shares, sinks.write_table, {}),
    "line_stops_load": (network.line_stops_load, sinks.write_table, {}),
    "station_lines": (network.station_lines, sinks.write_table, {}),
    "station_districts": (network.station_districts, sinks.write_table, {}),
    "district_stations": (network.district_stations, sinks.write_table, {}),
    "subway_trips": (subway.subway_trips, sinks.write_table, {}),
    "in_vehicle_time": (subway.in_vehicle_time, sinks.write_table, {}),
    "od_mean_time": (subway.od_mean_time, sinks.write_table, {}),
    "od_hour_matrix": (subway.od_hour_matrix, sinks.write_table, {}),
    "od_time_percentiles": (subway.od_time_percentiles, sinks.write_table, {}),
    "trip_waiting_rows": (subway.trip_waiting_rows, sinks.write_table, {}),
    "city_waiting_by_second": (subway.city_waiting_by_second, sinks.write_table, {}),
    "waiting_by_hour": (subway.waiting_by_hour, sinks.write_table, {}),
    "waiting_by_hour_minutes": (subway.waiting_by_hour_minutes, sinks.write_table, {}),
    "waiting_by_hour_json": (subway.waiting_by_hour_json, sinks.write_json_document, {}),
    "trips_per_user": (subway.trips_per_user, sinks.write_json_lines, {}),
    "waiting_station_pair": (subway.waiting_station_pair, sinks.write_per_group, {"keys": ["o", "d"]}),
    "waiting_from_station": (subway.waiting_from_station, sinks.write_per_group, {"keys": ["o"]}),
    "start_vs_travel": (subway.start_vs_travel, sinks.write_table, {}),
    "waiting_by_district": (subway.waiting_by_district, sinks.write_per_group, {"keys": ["side", "district"]}),
    "taps_in_district_trips": (subway.taps_in_district_trips, sinks.write_table, {}),
    "trip_district_tags": (subway.trip_district_tags, sinks.write_table, {}),
    "station_hourly_flows": (subway.station_hourly_flows, sinks.write_table, {}),
    "bus_boardings_by_route_hour": (subway.bus_boardings_by_route_hour, sinks.write_table, {}),
    "bus_subway_transfers": (subway.bus_subway_transfers, sinks.write_table, {}),
    "subway_section_load": (subway.subway_section_load, sinks.write_table, {}),
    "bus_trips": (journeys.bus_trips, sinks.write_table, {}),
    "transit_journeys": (journeys.transit_journeys, sinks.write_table, {}),
    "taxi_trips": (vehicles.taxi_trips, sinks.write_table, {}),
    "taxi_trip_routes": (vehicles.taxi_trip_routes, sinks.write_json_lines, {}),
    "taxi_od_min": (vehicles.taxi_od_min, sinks.write_table, {}),
    "taxi_delay_by_hour": (vehicles.taxi_delay_by_hour, sinks.write_table, {}),
    "taxi_delay_by_district": (vehicles.taxi_delay_by_district, sinks.write_per_group, {"keys": ["scope", "o_district", "d_district"]}),
    "car_sessions": (vehicles.car_sessions, sinks.write_table, {}),
    "car_stop_split": (vehicles.car_stop_split, sinks.write_table, {}),
    "car_od_min": (vehicles.car_od_min, sinks.write_table, {}),
    "car_stop_split_od_min": (vehicles.car_stop_split_od_min, sinks.write_table, {}),
    "car_delay_by_hour": (vehicles.car_delay_by_hour, sinks.write_table, {}),
    "car_delay_by_district": (vehicles.car_delay_by_district, sinks.write_per_group, {"keys": ["scope", "o_district", "d_district"]}),
    "multimode_district_od_time": (vehicles.multimode_district_od_time, sinks.write_table, {}),
    "taxi_subway_alternative": (vehicles.taxi_subway_alternative, sinks.write_table, {}),
    "taxi_pickups_after_exits": (vehicles.taxi_pickups_after_exits, sinks.write_table, {}),
    "taxi_ranks": (vehicles.taxi_ranks, sinks.write_table, {}),
    "taxi_occupancy_by_zone_hour": (vehicles.taxi_occupancy_by_zone_hour, sinks.write_table, {}),
    "zone_speed_by_hour": (vehicles.zone_speed_by_hour, sinks.write_table, {}),
    "visit_counts": (density.visit_counts, sinks.write_table, {}),
    "crowd_density_5min": (density.crowd_density_5min, sinks.write_table, {}),
    "unicom_crowd_density_5min": (density.unicom_crowd_density_5min, sinks.write_table, {}),
    "phone_commute_matrix": (density.phone_commute_matrix, sinks.write_table, {}),
    "phone_trip_matrix": (density.phone_trip_matrix, sinks.write_table, {}),
    "density_by_date": (density.density_by_date, sinks.write_per_group, {"keys": ["date"]}),
    "density_5min_approx": (density.density_5min_approx, sinks.write_table, {}),
    "zone_hourly_density": (density.zone_hourly_density, sinks.write_table, {}),
    "density_rounded_cells": (density.density_rounded_cells, sinks.write_table, {}),
    "prev_stations": (walking.prev_stations, sinks.write_table, {}),
    "next_stations": (walking.next_stations, sinks.write_table, {}),
    "station_pairs": (walking.station_pairs, sinks.write_table, {}),
    "to_target_from_prev": (walking.to_target_from_prev, sinks.write_table, {}),
    "from_target_to_prev": (walking.from_target_to_prev, sinks.write_table, {}),
    "from_target_to_next": (walking.from_target_to_next, sinks.write_table, {}),
    "to_target_from_next": (walking.to_target_from_next, sinks.write_table, {}),
    "through_target_same_line": (walking.through_target_same_line, sinks.write_table, {}),
    "fastest_by_arrival_hour": (walking.fastest_by_arrival_hour, sinks.write_table, {}),
    "trip_common_lines": (walking.trip_common_lines, sinks.write_table, {}),
    "walking_time": (walking.walking_time, sinks.write_table, {}),
    "walking_time_all_stations": (walking.walking_time_all_stations, sinks.write_table, {}),
    "walking_time_by_hour": (walking.walking_time_by_hour, sinks.write_table, {}),
    "stream_ingest_taps": (streams.stream_ingest_taps, sinks.write_table, {}),
    "stream_crowd_density": (streams.stream_crowd_density, sinks.write_table, {}),
    "stream_car_drives": (streams.stream_car_drives, sinks.write_table, {}),
}


def _coerce(fn, name: str, text: str):
    default = inspect.signature(fn).parameters[name].default
    if isinstance(default, int) and not isinstance(default, bool):
        return int(text)
    return None if text == "" else text


def run(spark, report: str, data_dir: str, out: str, params: dict[str, str] | None = None,
        rejects: str | None = None) -> None:
    """Build one report over data_dir and write it to out."""
    job, writer, kwargs = REPORTS[report]
    args = {k: _coerce(job, k, v) for k, v in (params or {}).items()}
    table = job(spark, data_dir, **args)
    # A folder can be named by a parameter that the report's rows don't repeat.
    for key in set(kwargs.get("keys", [])) - set(table.columns):
        table = table.withColumn(key, F.lit(args.get(key, inspect.signature(job).parameters[key].default)))
    writer(table, out, **kwargs)
    if rejects:
        sinks.write_per_group(ingest.ingest_rejects(spark, data_dir), rejects, keys=["feed"])


def main(argv: list[str] | None = None) -> None:
    p = argparse.ArgumentParser(prog="citypulse", description=__doc__.split("\n\n")[0])
    p.add_argument("report", nargs="?")
    p.add_argument("--data")
    p.add_argument("--out")
    p.add_argument("--param", action="append", default=[], help="NAME=VALUE job parameter")
    p.add_argument("--rejects", help="also write rejected feed lines here")
    p.add_argument("--list", action="store_true")
    a = p.parse_args(argv)
    if a.list or not a.report:
        print("\n".join(sorted(REPORTS)))
        return
    from citypulse.session import build_session

    spark = build_session(f"citypulse-{a.report}")
    params = dict(kv.split("=", 1) for kv in a.param)
    run(spark, a.report, a.data, a.out, params, a.rejects)


if __name__ == "__main__":
    main()
