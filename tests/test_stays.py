"""Stays, congestion, voyages and speed in waves on rows worked out by hand."""

import datetime as dt

import pytest

from fathomline.operators import stays

SCHEMA = "row_id long, mmsi string, timestamp timestamp, latitude double, longitude double, navigation_status int, speed_knots double"
SEA = "response_id long, item_pos int, time_index int, timestamp timestamp, latitude double, longitude double, wave_height_m double"
KM_PER_DEGREE = 6371.0 * 3.141592653589793 / 180


def at(hour):
    return dt.datetime(2025, 3, 1) + dt.timedelta(hours=hour)


@pytest.fixture(scope="module")
def tracks(spark):
    """One vessel moors, sails, waits at anchor and moors again over two days; another only lies in the first port."""
    first = [(0, 0.0, 5), (2, 0.0, None), (4, 0.01, 5), (6, 1.0, 0), (8, 1.5, 15), (20, 2.0, 8), (23, 3.0, 1), (25, 3.0, 1), (26, 3.0, 5), (27, 3.5, 0)]
    rows = [(i, "a", at(hour), lat, 0.1, status, 10.0 + i) for i, (hour, lat, status) in enumerate(first)]
    rows += [(20, "b", at(4), 0.1, 0.1, 5, 0.0), (21, "b", at(5), 0.1, 0.1, 0, 20.0), (22, "b", at(5), 0.1, 0.1, 5, 0.0)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def test_stays_pass_over_undefined_statuses_and_midnight(tracks):
    found = {r.first_row_id: r for r in stays.anchorage_calls(tracks).collect()}
    assert {k: (r.mmsi, r.navigation_status, r.start_timestamp, r.end_timestamp, r.duration_seconds, r.position_count) for k, r in found.items()} == {
        0: ("a", 5, at(0), at(4), 4 * 3600.0, 2), 6: ("a", 1, at(23), at(25), 2 * 3600.0, 2), 8: ("a", 5, at(26), at(26), 0.0, 1),
        20: ("b", 5, at(4), at(4), 0.0, 1), 22: ("b", 5, at(5), at(5), 0.0, 1)}
    assert found[0].max_distance_km == pytest.approx(0.01 * KM_PER_DEGREE) and found[6].max_distance_km == 0


def test_congestion_counts_vessels_at_both_ends_of_a_stay(tracks):
    found = {(r.lat_cell, r.navigation_status): r for r in stays.port_congestion(stays.anchorage_calls(tracks)).collect()}
    port = found[0, 5]
    assert (port.call_count, port.vessel_count, port.total_seconds, port.median_seconds) == (3, 2, 4 * 3600.0, 0.0)
    assert (port.peak_vessels, port.peak_timestamp) == (2, at(4))
    assert set(found) == {(0, 5), (6, 1), (6, 5)} and found[6, 1].peak_timestamp == at(23)


def test_a_vessel_back_at_the_same_instant_counts_once(spark):
    rows = [(0, "a", at(0), 0.1, 0.1, 5, 0.0), (1, "a", at(1), 0.1, 0.1, 5, 0.0), (2, "a", at(1), 0.2, 0.1, 0, 1.0), (3, "a", at(1), 0.1, 0.2, 5, 0.0)]
    [port] = stays.port_congestion(stays.anchorage_calls(spark.createDataFrame(rows, SCHEMA))).collect()
    assert (port.call_count, port.vessel_count, port.peak_vessels, port.peak_timestamp) == (2, 1, 1, at(0))


def test_voyages_with_their_waves(spark, tracks):
    sea = spark.createDataFrame([(1, 0, 0, at(6), 1.0, 0.1, 2.5), (1, 0, 1, at(8), 1.5, 0.1, -1.0), (1, 0, 2, at(20), 2.0, 0.1, 0.5)], SEA)
    found = {r.departure_row_id: r for r in stays.voyage_sea_states(tracks, sea).collect()}
    assert set(found) == {2, 20}
    trip = found[2]
    assert (trip.arrival_row_id, trip.duration_seconds, trip.position_count, trip.wave_count) == (6, 19 * 3600.0, 3, 2)
    assert (trip.mean_wave_height_m, trip.max_wave_height_m) == (1.5, 2.5)
    assert trip.distance_km == pytest.approx(2.99 * KM_PER_DEGREE)
    assert (found[20].position_count, found[20].wave_count, found[20].mean_wave_height_m) == (1, 0, None)


def test_speed_loss_counts_every_vessel_once(spark):
    speeds = [("a", 0.4, 10.0), ("a", 0.9, 20.0), ("a", 1.2, 12.0), ("b", 0.1, 10.0), ("b", 1.0, 6.0), ("b", 1.9, 4.0), ("c", 1.5, 9.0), ("a", 1.5, 102.3)]
    rows = [(i, v, at(5 * i), 10.0, 10.0, 0, speed) for i, (v, _, speed) in enumerate(speeds)]
    sea = spark.createDataFrame([(i, 0, 0, at(5 * i), 10.0, 10.0, height) for i, (_, height, _) in enumerate(speeds)], SEA)
    found = {(r.mmsi, r.wave_band): (r.position_count, r.mean_speed_knots, r.speed_ratio, r.fleet_speed_ratio)
             for r in stays.speed_loss_in_waves(spark.createDataFrame(rows, SCHEMA), sea).collect()}
    fleet = pytest.approx((0.8 + 0.5) / 2)
    assert found == {("a", 0): (2, 15.0, 1.0, 1.0), ("b", 0): (1, 10.0, 1.0, 1.0), ("a", 1): (1, 12.0, 0.8, fleet),
                     ("b", 1): (2, 5.0, 0.5, fleet), ("c", 1): (1, 9.0, None, fleet)}


def test_no_positions(spark):
    none = spark.createDataFrame([], SCHEMA)
    calls = stays.anchorage_calls(none)
    sea = spark.createDataFrame([], SEA)
    assert [d.count() for d in (calls, stays.port_congestion(calls), stays.voyage_sea_states(none, sea), stays.speed_loss_in_waves(none, sea))] == [0] * 4
