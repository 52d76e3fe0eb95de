"""Every job with a reference SQL statement returns the same rows as DuckDB
running that statement over the same raw tables."""

import pytest

from compare import diff, duck_rows, spark_rows
from citypulse.plans import density, geo, ingest, journeys, network, subway, vehicles, walking

CASES = [
    (ingest.ingest_subway_taps, ingest.INGEST_SUBWAY_TAPS_SQL),
    (ingest.ingest_bus_taps, ingest.INGEST_BUS_TAPS_SQL),
    (ingest.ingest_telecom, ingest.INGEST_TELECOM_SQL),
    (ingest.ingest_unicom, ingest.INGEST_UNICOM_SQL),
    (ingest.ingest_rejects, ingest.INGEST_REJECTS_SQL),
    (ingest.keyed_points, ingest.KEYED_POINTS_SQL),
    (ingest.mask_card_ids, ingest.MASK_CARD_IDS_SQL),
    (network.line_stops_load, network.LINE_STOPS_LOAD_SQL),
    (network.station_lines, network.STATION_LINES_SQL),
    (network.station_districts, network.STATION_DISTRICTS_SQL),
    (network.district_stations, network.DISTRICT_STATIONS_SQL),
    (geo.point_zone, geo.POINT_ZONE_SQL),
    (geo.point_district, geo.POINT_DISTRICT_SQL),
    (subway.subway_trips, subway.SUBWAY_TRIPS_SQL),
    (subway.in_vehicle_time, subway.IN_VEHICLE_TIME_SQL),
    (subway.od_mean_time, subway.OD_MEAN_TIME_SQL),
    (subway.od_hour_matrix, subway.OD_HOUR_MATRIX_SQL),
    (subway.od_time_percentiles, subway.OD_TIME_PERCENTILES_SQL),
    (subway.trip_waiting_rows, subway.TRIP_WAITING_ROWS_SQL),
    (subway.city_waiting_by_second, subway.CITY_WAITING_BY_SECOND_SQL),
    (subway.waiting_by_hour, subway.WAITING_BY_HOUR_SQL),
    (subway.waiting_by_hour_minutes, subway.WAITING_BY_HOUR_MINUTES_SQL),
    (subway.trips_per_user, subway.TRIPS_PER_USER_SQL),
    (subway.waiting_station_pair, subway.WAITING_STATION_PAIR_SQL),
    (subway.waiting_from_station, subway.WAITING_FROM_STATION_SQL),
    (subway.start_vs_travel, subway.START_VS_TRAVEL_SQL),
    (subway.waiting_by_district, subway.WAITING_BY_DISTRICT_SQL),
    (subway.taps_in_district_trips, subway.TAPS_IN_DISTRICT_TRIPS_SQL),
    (subway.trip_district_tags, subway.TRIP_DISTRICT_TAGS_SQL),
    (subway.station_hourly_flows, subway.STATION_HOURLY_FLOWS_SQL),
    (subway.bus_boardings_by_route_hour, subway.BUS_BOARDINGS_BY_ROUTE_HOUR_SQL),
    (subway.bus_subway_transfers, subway.BUS_SUBWAY_TRANSFERS_SQL),
    (journeys.bus_trips, journeys.BUS_TRIPS_SQL),
    (journeys.transit_journeys, journeys.TRANSIT_JOURNEYS_SQL),
    (vehicles.taxi_trips, vehicles.TAXI_TRIPS_SQL),
    (vehicles.car_sessions, vehicles.CAR_SESSIONS_SQL),
    (vehicles.taxi_od_min, vehicles.TAXI_OD_MIN_SQL),
    (vehicles.car_od_min, vehicles.CAR_OD_MIN_SQL),
    (vehicles.taxi_delay_by_hour, vehicles.TAXI_DELAY_BY_HOUR_SQL),
    (vehicles.car_delay_by_hour, vehicles.CAR_DELAY_BY_HOUR_SQL),
    (vehicles.taxi_delay_by_district, vehicles.TAXI_DELAY_BY_DISTRICT_SQL),
    (vehicles.car_delay_by_district, vehicles.CAR_DELAY_BY_DISTRICT_SQL),
    (vehicles.taxi_occupancy_by_zone_hour, vehicles.TAXI_OCCUPANCY_BY_ZONE_HOUR_SQL),
    (vehicles.zone_speed_by_hour, vehicles.ZONE_SPEED_BY_HOUR_SQL),
    (vehicles.taxi_ranks, vehicles.TAXI_RANKS_SQL),
    (density.visit_counts, density.VISIT_COUNTS_SQL),
    (density.crowd_density_5min, density.CROWD_DENSITY_5MIN_SQL),
    (density.density_by_date, density.DENSITY_BY_DATE_SQL),
    (density.density_rounded_cells, density.DENSITY_ROUNDED_CELLS_SQL),
    (density.zone_hourly_density, density.ZONE_HOURLY_DENSITY_SQL),
    (density.phone_commute_matrix, density.PHONE_COMMUTE_MATRIX_SQL),
    (density.phone_trip_matrix, density.PHONE_TRIP_MATRIX_SQL),
    (walking.prev_stations, walking.PREV_STATIONS_SQL),
    (walking.next_stations, walking.NEXT_STATIONS_SQL),
    (walking.station_pairs, walking.STATION_PAIRS_SQL),
    (walking.to_target_from_prev, walking.TO_TARGET_FROM_PREV_SQL),
    (walking.from_target_to_prev, walking.FROM_TARGET_TO_PREV_SQL),
    (walking.from_target_to_next, walking.FROM_TARGET_TO_NEXT_SQL),
    (walking.to_target_from_next, walking.TO_TARGET_FROM_NEXT_SQL),
    (walking.through_target_same_line, walking.THROUGH_TARGET_SAME_LINE_SQL),
    (walking.fastest_by_arrival_hour, walking.FASTEST_BY_ARRIVAL_HOUR_SQL),
    (walking.trip_common_lines, walking.TRIP_COMMON_LINES_SQL),
    (walking.walking_time, walking.WALKING_TIME_SQL),
    (walking.walking_time_all_stations, walking.WALKING_TIME_ALL_STATIONS_SQL),
    (walking.walking_time_by_hour, walking.WALKING_TIME_BY_HOUR_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, job, sql, folder):
    import os

    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    got = spark_rows(job(spark, data_dir))
    want = duck_rows(data_dir, sql)
    assert got == want, diff(got, want)
