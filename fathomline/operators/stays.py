"""Stays of vessels at anchor or in port, the voyages between them, and what waves cost in speed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.geo import haversine_km, half_degree_cell
from .fleet import FASTEST_KNOTS, STILL_STATUSES, with_neighbours
from .marine import CLEAN_MARINE_SQL
from .positions import CLEAN_POSITIONS_SQL
from .quantiles import exact_quantiles
from .spacetime_join import brute_force_sql, nearest_spacetime_join

UNDER_WAY = 0
UNDEFINED = 15
_POINT = ["timestamp", "row_id", "latitude", "longitude"]


def _day_runs(positions: DataFrame) -> DataFrame:
    """Positions that state a status, with ``track_date``, ``kind`` (the status of a stay, else -1) and their ``run`` in that day."""
    day = Window.partitionBy("mmsi", "track_date").orderBy("timestamp", "row_id")
    status = F.col("navigation_status")
    stated = positions.filter(status.isNotNull() & (status != UNDEFINED)).withColumn("track_date", F.to_date("timestamp")).withColumn(
        "kind", F.when(status.isin(STILL_STATUSES), status).otherwise(-1))
    changed = F.coalesce((F.col("kind") != F.lag("kind").over(day)).cast("int"), F.lit(0))
    return stated.withColumn("changed", changed).withColumn(
        "run", F.sum("changed").over(day.rowsBetween(Window.unboundedPreceding, 0))).drop("changed")


def _joined_runs(day_runs: DataFrame) -> DataFrame:
    """One row per run and day, with the number of the vessel's run (``stay``) that it is part of."""
    vessel = Window.partitionBy("mmsi").orderBy("first.timestamp", "first.row_id")
    point = F.struct(*_POINT)
    runs = day_runs.groupBy("mmsi", "track_date", "run", "kind").agg(F.min(point).alias("first"), F.max(point).alias("last"))
    changed = F.coalesce((F.col("kind") != F.lag("kind").over(vessel)).cast("int"), F.lit(0))
    return runs.withColumn("changed", changed).withColumn(
        "stay", F.sum("changed").over(vessel.rowsBetween(Window.unboundedPreceding, 0))).drop("changed")


def anchorage_calls(positions: DataFrame) -> DataFrame:
    """Every stay at anchor (status 1) or moored (5), with place, start, end and duration.

    A stay is a longest run of a vessel's positions of one such status; positions without a
    defined status are passed over. Runs are found within each day and then joined, so a
    busy vessel is spread over as many tasks as it has days.
    """
    rows = _day_runs(positions)
    stay = Window.partitionBy("mmsi", "stay")
    begun = _joined_runs(rows).filter("kind > 0").select("mmsi", "track_date", "run", F.min("first").over(stay).alias("begin"))
    from_first = haversine_km(F.col("begin.latitude"), F.col("begin.longitude"), F.col("latitude"), F.col("longitude"))
    calls = rows.filter("kind > 0").join(begun, ["mmsi", "track_date", "run"]).groupBy("mmsi", "kind", "begin").agg(
        F.max("timestamp").alias("end_timestamp"), F.count("*").alias("position_count"), F.max(from_first).alias("max_distance_km"))
    return calls.select(
        F.col("begin.row_id").alias("first_row_id"), "mmsi", F.col("kind").cast("int").alias("navigation_status"),
        F.col("begin.timestamp").alias("start_timestamp"), "end_timestamp",
        ((F.unix_micros("end_timestamp") - F.unix_micros("begin.timestamp")) / 1e6).alias("duration_seconds"),
        "begin.latitude", "begin.longitude", "position_count", "max_distance_km")


def _peaks(calls: DataFrame, place: list[str]) -> DataFrame:
    """The largest number of vessels that lie in a place at one instant, and the first such instant.

    Arrivals and departures are counted per instant and summed up per day first, so a busy
    place is spread over as many tasks as it has days.
    """
    # A vessel that leaves a place and returns at the same instant counts once there.
    own = Window.partitionBy(*place, "mmsi").orderBy("start_timestamp", "end_timestamp")
    again = F.coalesce(F.col("start_timestamp") <= F.lag("end_timestamp").over(own), F.lit(False))
    merged = calls.withColumn("again", again).withColumn(
        "part", F.sum(F.when(F.col("again"), 0).otherwise(1)).over(own.rowsBetween(Window.unboundedPreceding, 0))).groupBy(
        *place, "mmsi", "part").agg(F.min("start_timestamp").alias("start"), F.max("end_timestamp").alias("end"))
    events = merged.select(*place, F.inline(F.array(
        F.struct(F.col("start").alias("at"), F.lit(1).alias("come"), F.lit(0).alias("gone")),
        F.struct(F.col("end").alias("at"), F.lit(0).alias("come"), F.lit(1).alias("gone"))))).groupBy(*place, "at").agg(
        F.sum("come").alias("come"), F.sum("gone").alias("gone")).withColumn("day", F.to_date("at"))
    earlier = Window.partitionBy(*place).orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = events.groupBy(*place, "day").agg(F.sum(F.col("come") - F.col("gone")).alias("change")).select(
        *place, "day", F.coalesce(F.sum("change").over(earlier), F.lit(0)).alias("before"))
    upto = Window.partitionBy(*place, "day").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    # Vessels that leave at an instant are still there at that instant.
    there = F.col("before") + F.sum(F.col("come") - F.col("gone")).over(upto) + F.col("gone")
    return events.join(days, [*place, "day"]).withColumn("vessels", there).groupBy(*place).agg(
        F.max(F.struct("vessels", (-F.unix_micros("at")).alias("early"))).alias("peak")).select(
        *place, F.col("peak.vessels").alias("peak_vessels"), F.timestamp_micros(-F.col("peak.early")).alias("peak_timestamp"))


def port_congestion(calls: DataFrame) -> DataFrame:
    """Per half-degree cell and status: stays, vessels, time spent there and the most vessels at one instant."""
    place = ["lat_cell", "lon_cell", "navigation_status"]
    placed = calls.withColumn("lat_cell", half_degree_cell(F.col("latitude"))).withColumn("lon_cell", half_degree_cell(F.col("longitude")))
    totals = placed.groupBy(*place, "mmsi").agg(F.count("*").alias("calls"), F.sum("duration_seconds").alias("seconds")).groupBy(*place).agg(
        F.sum("calls").alias("call_count"), F.count("*").alias("vessel_count"), F.sum("seconds").alias("total_seconds"))
    medians = exact_quantiles(placed, ["duration_seconds"], [0.5], place).select(*place, F.col("quantiles")[0].alias("median_seconds"))
    return totals.join(medians, place).join(_peaks(placed, place), place).select(
        *place, "call_count", "vessel_count", "total_seconds", "median_seconds", "peak_vessels", "peak_timestamp")


def _with_wave_height(positions: DataFrame, sea_state: DataFrame) -> DataFrame:
    """``row_id`` and ``wave_height_m`` of the positions whose nearest sea-state row has a height that is possible."""
    return nearest_spacetime_join(positions.select("row_id", "timestamp", "latitude", "longitude"), sea_state, carry=["wave_height_m"]).filter(
        "wave_height_m >= 0 and not isnan(wave_height_m)").select("row_id", "wave_height_m")


def _voyages(positions: DataFrame) -> DataFrame:
    """``departure`` and ``arrival`` of every voyage: from one stay to the next with other positions between."""
    runs = _joined_runs(_day_runs(positions)).groupBy("mmsi", "stay", "kind").agg(F.min("first").alias("first"), F.max("last").alias("last"))
    vessel = Window.partitionBy("mmsi").orderBy("stay")
    # Runs of positions under way are longest runs too, so the one before such a run is a stay.
    return runs.withColumn("between", F.lag("kind").over(vessel)).withColumn("departure", F.lag("last", 2).over(vessel)).filter(
        "kind > 0 and between < 0 and departure is not null").select("mmsi", "departure", F.col("first").alias("arrival"))


def voyage_sea_states(positions: DataFrame, sea_state: DataFrame) -> DataFrame:
    """Every voyage between two stays, with distance, duration and the waves met.

    Voyages are matched to positions by vessel and day. Voyages without any sea state stay.
    """
    voyages = _voyages(positions)
    days = voyages.withColumn("track_date", F.explode(F.sequence(F.to_date("departure.timestamp"), F.to_date("arrival.timestamp"))))
    place = F.struct("timestamp", "row_id")
    end = lambda name: F.struct(F.col(f"{name}.timestamp"), F.col(f"{name}.row_id"))
    leg = haversine_km(F.col("latitude"), F.col("longitude"), F.col("previous.latitude"), F.col("previous.longitude"))
    on_way = with_neighbours(positions).withColumn("leg_km", leg).join(days, ["mmsi", "track_date"]).filter(
        (place > end("departure")) & (place <= end("arrival"))).select(
        "row_id", "timestamp", "latitude", "longitude", "leg_km", "mmsi", "departure", "arrival", (place < end("arrival")).alias("between"))
    waves = _with_wave_height(on_way.filter("between"), sea_state)
    height = F.when(F.col("between"), F.col("wave_height_m"))
    met = on_way.join(waves, "row_id", "left").groupBy("mmsi", "departure", "arrival").agg(
        F.sum("leg_km").alias("distance_km"), F.count_if("between").alias("position_count"), F.count(height).alias("wave_count"),
        F.avg(height).alias("mean_wave_height_m"), F.max(height).alias("max_wave_height_m"))
    point = lambda name: [F.col(f"{name}.{field}").alias(f"{name}_{field}") for field in ("timestamp", "latitude", "longitude")]
    return met.select(
        F.col("departure.row_id").alias("departure_row_id"), "mmsi", *point("departure"), F.col("arrival.row_id").alias("arrival_row_id"),
        *point("arrival"), ((F.unix_micros("arrival.timestamp") - F.unix_micros("departure.timestamp")) / 1e6).alias("duration_seconds"),
        "distance_km", "position_count", "wave_count", "mean_wave_height_m", "max_wave_height_m")


def speed_loss_in_waves(positions: DataFrame, sea_state: DataFrame) -> DataFrame:
    """Mean speed under way per vessel and metre of wave height, against the vessel's own speed in calm water.

    ``fleet_speed_ratio`` counts every vessel once, however often it broadcasts.
    """
    sailing = positions.filter((F.col("navigation_status") == UNDER_WAY) & F.col("speed_knots").between(0, FASTEST_KNOTS))
    bands = sailing.select("row_id", "mmsi", "speed_knots").join(_with_wave_height(sailing, sea_state), "row_id").groupBy(
        "mmsi", F.floor("wave_height_m").alias("wave_band")).agg(F.count("*").alias("position_count"), F.avg("speed_knots").alias("mean_speed_knots"))
    calm = F.max(F.when(F.col("wave_band") == 0, F.col("mean_speed_knots"))).over(Window.partitionBy("mmsi"))
    rated = bands.withColumn("speed_ratio", F.try_divide("mean_speed_knots", calm))
    fleet = rated.groupBy("wave_band").agg(F.avg("speed_ratio").alias("fleet_speed_ratio"))
    return rated.join(fleet, "wave_band").select(
        "mmsi", "wave_band", "position_count", "mean_speed_knots", "speed_ratio", "fleet_speed_ratio")


# ---------------------------------------------------------------- reference SQL

_POSITIONS = CLEAN_POSITIONS_SQL.replace("ais_broadcasts", "voyage_broadcasts")
_SEA_STATE = CLEAN_MARINE_SQL.replace("marine_forecasts", "voyage_forecasts")


def _km(a: str, b: str) -> str:
    return (f"2 * 6371.0 * asin(least(1.0, sqrt(pow(sin(radians({b}.latitude - {a}.latitude) / 2), 2) + cos(radians({a}.latitude))"
            f" * cos(radians({b}.latitude)) * pow(sin(radians({b}.longitude - {a}.longitude) / 2), 2))))")


# Numbering a vessel's positions over all and within each kind gives every run its own difference.
ANCHORAGE_CALLS_SQL = f"""
WITH p AS (SELECT *, CASE WHEN navigation_status IN (1, 5) THEN navigation_status ELSE -1 END AS kind
           FROM ({_POSITIONS}) WHERE navigation_status IS NOT NULL AND navigation_status <> 15),
n AS (SELECT *, row_number() OVER (PARTITION BY mmsi ORDER BY timestamp, row_id)
                - row_number() OVER (PARTITION BY mmsi, kind ORDER BY timestamp, row_id) AS run FROM p),
f AS (SELECT mmsi, kind, run, arg_min(row_id, (timestamp, row_id)) AS first_row_id FROM n WHERE kind > 0 GROUP BY ALL)
SELECT f.first_row_id, n.mmsi, CAST(n.kind AS INTEGER) AS navigation_status, s.timestamp AS start_timestamp, max(n.timestamp) AS end_timestamp,
       (epoch_us(max(n.timestamp)) - epoch_us(s.timestamp)) / 1e6 AS duration_seconds, s.latitude, s.longitude,
       count(*) AS position_count, max({_km('s', 'n')}) AS max_distance_km
FROM n JOIN f USING (mmsi, kind, run) JOIN p s ON s.row_id = f.first_row_id
GROUP BY f.first_row_id, n.mmsi, n.kind, s.timestamp, s.latitude, s.longitude"""

PORT_CONGESTION_SQL = f"""
WITH c AS (SELECT *, CAST(floor(latitude / 0.5) AS BIGINT) AS lat_cell, CAST(floor(longitude / 0.5) AS BIGINT) AS lon_cell
           FROM ({ANCHORAGE_CALLS_SQL})),
instants AS (SELECT a.lat_cell, a.lon_cell, a.navigation_status, a.start_timestamp AS instant, count(DISTINCT b.mmsi) AS vessels
       FROM c a JOIN c b ON a.lat_cell = b.lat_cell AND a.lon_cell = b.lon_cell AND a.navigation_status = b.navigation_status
        AND a.start_timestamp BETWEEN b.start_timestamp AND b.end_timestamp GROUP BY ALL),
peak AS (SELECT lat_cell, lon_cell, navigation_status, max(vessels) AS peak_vessels, arg_min(instant, (-vessels, instant)) AS peak_timestamp
         FROM instants GROUP BY ALL)
SELECT lat_cell, lon_cell, navigation_status, count(*) AS call_count, count(DISTINCT mmsi) AS vessel_count,
       sum(duration_seconds) AS total_seconds, median(duration_seconds) AS median_seconds, any_value(peak_vessels) AS peak_vessels,
       any_value(peak_timestamp) AS peak_timestamp
FROM c JOIN peak USING (lat_cell, lon_cell, navigation_status) GROUP BY lat_cell, lon_cell, navigation_status"""

_WAVES = f"""SELECT row_id, wave_height_m FROM ({brute_force_sql('p', 'marine', carry=['wave_height_m'])}) WHERE wave_height_m >= 0"""

VOYAGE_SEA_STATES_SQL = f"""
WITH p AS MATERIALIZED (SELECT * FROM ({_POSITIONS})), marine AS MATERIALIZED (SELECT * FROM ({_SEA_STATE})),
waves AS MATERIALIZED ({_WAVES}),
o AS (SELECT *, row_number() OVER w AS place, lag(latitude) OVER w AS p_latitude, lag(longitude) OVER w AS p_longitude
      FROM p WINDOW w AS (PARTITION BY mmsi ORDER BY timestamp, row_id)),
stated AS (SELECT *, lag(navigation_status IN (1, 5)) OVER (PARTITION BY mmsi ORDER BY place) AS p_still,
                  lead(navigation_status IN (1, 5)) OVER (PARTITION BY mmsi ORDER BY place) AS n_still
           FROM o WHERE navigation_status IS NOT NULL AND navigation_status <> 15),
leave AS (SELECT * FROM stated WHERE navigation_status IN (1, 5) AND NOT n_still),
arrive AS (SELECT * FROM stated WHERE navigation_status IN (1, 5) AND NOT p_still),
v AS (SELECT d.mmsi, d.place AS d_place, min(a.place) AS a_place FROM leave d JOIN arrive a ON a.mmsi = d.mmsi AND a.place > d.place GROUP BY ALL),
legs AS (SELECT o.*, struct_pack(latitude := o.latitude, longitude := o.longitude) AS here,
                struct_pack(latitude := p_latitude, longitude := p_longitude) AS there FROM o)
SELECT d.row_id AS departure_row_id, d.mmsi, d.timestamp AS departure_timestamp, d.latitude AS departure_latitude,
       d.longitude AS departure_longitude, a.row_id AS arrival_row_id, a.timestamp AS arrival_timestamp, a.latitude AS arrival_latitude,
       a.longitude AS arrival_longitude, (epoch_us(a.timestamp) - epoch_us(d.timestamp)) / 1e6 AS duration_seconds,
       sum({_km('l.there', 'l.here')}) AS distance_km, a.place - d.place - 1 AS position_count,
       count(wave_height_m) FILTER (l.place < a.place) AS wave_count, avg(wave_height_m) FILTER (l.place < a.place) AS mean_wave_height_m,
       max(wave_height_m) FILTER (l.place < a.place) AS max_wave_height_m
FROM v JOIN o d ON d.mmsi = v.mmsi AND d.place = d_place JOIN o a ON a.mmsi = v.mmsi AND a.place = a_place
JOIN legs l ON l.mmsi = v.mmsi AND l.place > d_place AND l.place <= a_place LEFT JOIN waves ON waves.row_id = l.row_id
GROUP BY d.row_id, d.mmsi, d.timestamp, d.latitude, d.longitude, d.place, a.row_id, a.timestamp, a.latitude, a.longitude, a.place"""

SPEED_LOSS_IN_WAVES_SQL = f"""
WITH p AS MATERIALIZED (SELECT * FROM ({_POSITIONS}) WHERE navigation_status = 0 AND speed_knots BETWEEN 0 AND 102.2),
marine AS MATERIALIZED (SELECT * FROM ({_SEA_STATE})), waves AS MATERIALIZED ({_WAVES}),
b AS (SELECT mmsi, CAST(floor(wave_height_m) AS BIGINT) AS wave_band, count(*) AS position_count, avg(speed_knots) AS mean_speed_knots
      FROM p JOIN waves USING (row_id) GROUP BY ALL),
r AS (SELECT b.*, b.mean_speed_knots / nullif(calm.mean_speed_knots, 0) AS speed_ratio
      FROM b LEFT JOIN b calm ON calm.mmsi = b.mmsi AND calm.wave_band = 0)
SELECT *, avg(speed_ratio) OVER (PARTITION BY wave_band) AS fleet_speed_ratio FROM r"""
