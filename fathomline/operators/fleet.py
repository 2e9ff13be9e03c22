"""Answers about single vessels and ships: tracks, unreachable positions, identities, emissions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.geo import haversine_km
from .fuel import CLEAN_FUEL_SQL, FUEL_COLUMNS
from .identity import FLATTEN_IDENTITY_SQL
from .positions import CLEAN_POSITIONS_SQL

# AIS status codes of a vessel that lies still: at anchor, moored.
STILL_STATUSES = [1, 5]
# The fastest speed a broadcast can state (102.2 knots) and the slack for rounded coordinates.
FASTEST_KNOTS = 102.2
FASTEST_KM_PER_SECOND = FASTEST_KNOTS * 1.852 / 3600
SLACK_KM = 1.0


def with_neighbours(positions: DataFrame) -> DataFrame:
    """Add ``track_date`` (UTC) and the vessel's ``previous`` and ``next`` position as structs.

    Positions are ordered by time, then ``row_id``. Neighbours are looked up within a
    vessel's day; only the first and last position of each day are compared across days,
    so a busy vessel is spread over as many tasks as it has days.
    """
    point = F.struct("timestamp", "row_id", "latitude", "longitude", "navigation_status")
    dated = positions.withColumn("track_date", F.to_date("timestamp"))
    days = Window.partitionBy("mmsi").orderBy("track_date")
    edges = dated.groupBy("mmsi", "track_date").agg(F.min(point).alias("first"), F.max(point).alias("last")).select(
        F.col("mmsi").alias("_mmsi"), F.col("track_date").alias("_date"), F.lag("last").over(days).alias("_before"),
        F.lead("first").over(days).alias("_after"))
    day = Window.partitionBy("mmsi", "track_date").orderBy("timestamp", "row_id")
    inside = dated.withColumn("previous", F.lag(point).over(day)).withColumn("next", F.lead(point).over(day))
    joined = inside.join(edges, (F.col("mmsi") == F.col("_mmsi")) & (F.col("track_date") == F.col("_date")))
    return joined.withColumn("previous", F.coalesce("previous", "_before")).withColumn("next", F.coalesce("next", "_after")).drop(
        "_mmsi", "_date", "_before", "_after")


def _distance_to(other: str) -> Column:
    return haversine_km(F.col("latitude"), F.col("longitude"), F.col(f"{other}.latitude"), F.col(f"{other}.longitude"))


def _seconds_to(other: str) -> Column:
    return F.abs(F.unix_micros("timestamp") - F.unix_micros(F.col(f"{other}.timestamp"))) / 1e6


def position_tracks(positions: DataFrame) -> DataFrame:
    """Per vessel and UTC day: first and last position, distance sailed and time at anchor.

    A leg leads from a vessel's previous position to the present one and counts on the
    present one's day, so the days of a vessel add up to its whole track.
    """
    still = F.col("previous.navigation_status").isin(STILL_STATUSES)
    legs = with_neighbours(positions).withColumn("leg_km", _distance_to("previous")).withColumn(
        "still_seconds", F.when(still, _seconds_to("previous")))
    point = F.struct("timestamp", "row_id", "latitude", "longitude")
    days = legs.groupBy("mmsi", "track_date").agg(
        F.count("*").alias("position_count"), F.min(point).alias("first"), F.max(point).alias("last"),
        F.coalesce(F.sum("leg_km"), F.lit(0.0)).alias("distance_km"), F.coalesce(F.max("leg_km"), F.lit(0.0)).alias("longest_leg_km"),
        F.coalesce(F.sum("still_seconds"), F.lit(0.0)).alias("anchor_seconds"))
    ends = [F.col(f"{end}.{field}").alias(f"{end}_{field}") for end in ("first", "last") for field in ("timestamp", "latitude", "longitude")]
    return days.select("mmsi", "track_date", "position_count", *ends, "distance_km", "longest_leg_km", "anchor_seconds")


def flag_unreachable_positions(positions: DataFrame) -> DataFrame:
    """Flag positions too far from both neighbours for any speed a broadcast can state.

    A good position beside a single faulty one conflicts with one neighbour only and is
    not flagged, nor are a vessel's first and last positions.
    """
    conflict = lambda km, other: F.coalesce(km > SLACK_KM + FASTEST_KM_PER_SECOND * _seconds_to(other), F.lit(False))
    measured = with_neighbours(positions).withColumn("previous_km", _distance_to("previous")).withColumn("next_km", _distance_to("next"))
    return measured.select(
        "row_id", "mmsi", "timestamp", "latitude", "longitude", "previous_km", "next_km",
        (conflict(F.col("previous_km"), "previous") & conflict(F.col("next_km"), "next")).alias("unreachable"))


def full_mmsi(mmsi: Column) -> Column:
    """An MMSI with the leading zeros that it loses where it is carried as a number."""
    return F.when(mmsi.rlike("^[0-9]{1,8}$"), F.lpad(mmsi, 9, "0")).otherwise(mmsi)


def identify_vessels(positions: DataFrame, identities: DataFrame) -> DataFrame:
    """Every vessel of the broadcasts with its most recent identity record, and how many there are."""
    seen = positions.groupBy(full_mmsi(F.col("mmsi")).alias("mmsi")).agg(
        F.count("*").alias("position_count"), F.min("timestamp").alias("first_seen"), F.max("timestamp").alias("last_seen"))
    fields = ["vessel_id", "name", "vessel_type", "flag", "imo"]
    known = identities.filter("mmsi is not null").groupBy(full_mmsi(F.col("mmsi")).alias("mmsi")).agg(
        F.count("*").alias("identity_count"), F.count_distinct("vessel_id").alias("vessel_id_count"),
        F.max(F.struct("updated_at", "response_id", "entry_pos", *fields)).alias("latest"))
    return seen.join(known, "mmsi", "left").select(
        "mmsi", "position_count", "first_seen", "last_seen", F.coalesce("identity_count", F.lit(0)).alias("identity_count"),
        F.coalesce("vessel_id_count", F.lit(0)).alias("vessel_id_count"),
        *[F.col(f"latest.{field}").alias(field) for field in [*fields, "updated_at"]])


def ship_emissions(clean_fuel: DataFrame) -> DataFrame:
    """Total distance, fuel and CO2 of every ship, and its CO2 per distance against that of its type."""
    sums = ["distance", "fuel_consumption", "co2_emissions"]
    reports = clean_fuel.dropna(subset=["ship_id", *sums]).dropDuplicates(FUEL_COLUMNS)
    ships = reports.groupBy("ship_id", "ship_type").agg(
        F.count("*").alias("report_count"), F.sum("distance").alias("total_distance"),
        F.sum("fuel_consumption").alias("total_fuel"), F.sum("co2_emissions").alias("total_co2"))
    per = lambda amount, distance: F.try_divide(F.col(amount), F.col(distance))
    types = reports.groupBy(F.col("ship_type").alias("_type")).agg(
        F.sum("co2_emissions").alias("_co2"), F.sum("distance").alias("_distance")).select(
        "_type", per("_co2", "_distance").alias("type_co2_per_distance"))
    rated = ships.withColumn("fuel_per_distance", per("total_fuel", "total_distance")).withColumn(
        "co2_per_distance", per("total_co2", "total_distance"))
    return rated.join(types, F.col("ship_type").eqNullSafe(F.col("_type"))).select(
        "ship_id", "ship_type", "report_count", "total_distance", "total_fuel", "total_co2", "fuel_per_distance",
        "co2_per_distance", "type_co2_per_distance", per("co2_per_distance", "type_co2_per_distance").alias("relative_co2"))


# ---------------------------------------------------------------- reference SQL

def _km(a: str, b: str) -> str:
    inner = (f"pow(sin(radians({b}latitude - {a}latitude) / 2), 2) + cos(radians({a}latitude)) * cos(radians({b}latitude))"
             f" * pow(sin(radians({b}longitude - {a}longitude) / 2), 2)")
    return f"CASE WHEN {b}latitude IS NOT NULL THEN 2 * 6371.0 * asin(least(1.0, sqrt({inner}))) END"


_NEIGHBOURS = f"""
SELECT *, CAST(timestamp AS DATE) AS track_date,
       lag(timestamp) OVER w AS p_time, lag(latitude) OVER w AS p_latitude, lag(longitude) OVER w AS p_longitude,
       lag(navigation_status) OVER w AS p_status,
       lead(timestamp) OVER w AS n_time, lead(latitude) OVER w AS n_latitude, lead(longitude) OVER w AS n_longitude
FROM ({CLEAN_POSITIONS_SQL}) WINDOW w AS (PARTITION BY mmsi ORDER BY timestamp, row_id)"""

POSITION_TRACKS_SQL = f"""
SELECT mmsi, track_date, count(*) AS position_count,
       arg_min(timestamp, (timestamp, row_id)) AS first_timestamp, arg_min(latitude, (timestamp, row_id)) AS first_latitude,
       arg_min(longitude, (timestamp, row_id)) AS first_longitude, arg_max(timestamp, (timestamp, row_id)) AS last_timestamp,
       arg_max(latitude, (timestamp, row_id)) AS last_latitude, arg_max(longitude, (timestamp, row_id)) AS last_longitude,
       coalesce(sum({_km('', 'p_')}), 0) AS distance_km, coalesce(max({_km('', 'p_')}), 0) AS longest_leg_km,
       coalesce(sum(CASE WHEN p_status IN (1, 5) THEN epoch_us(timestamp) - epoch_us(p_time) END) / 1e6, 0) AS anchor_seconds
FROM ({_NEIGHBOURS}) GROUP BY mmsi, track_date"""

FLAG_UNREACHABLE_POSITIONS_SQL = f"""
SELECT row_id, mmsi, timestamp, latitude, longitude, previous_km, next_km,
       coalesce(previous_km > 1 + 102.2 * 1.852 / 3600 * (epoch_us(timestamp) - epoch_us(p_time)) / 1e6, FALSE)
       AND coalesce(next_km > 1 + 102.2 * 1.852 / 3600 * (epoch_us(n_time) - epoch_us(timestamp)) / 1e6, FALSE) AS unreachable
FROM (SELECT *, {_km('', 'p_')} AS previous_km, {_km('', 'n_')} AS next_km FROM ({_NEIGHBOURS}))"""

_FULL = "CASE WHEN regexp_full_match(mmsi, '[0-9]{1,8}') THEN lpad(mmsi, 9, '0') ELSE mmsi END"

IDENTIFY_VESSELS_SQL = f"""
WITH seen AS (
  SELECT {_FULL} AS mmsi, count(*) AS position_count, min(timestamp) AS first_seen, max(timestamp) AS last_seen
  FROM ({CLEAN_POSITIONS_SQL}) GROUP BY 1
), known AS (SELECT * EXCLUDE (mmsi), {_FULL} AS mmsi FROM ({FLATTEN_IDENTITY_SQL}) WHERE mmsi IS NOT NULL),
latest AS (SELECT *, row_number() OVER (PARTITION BY mmsi ORDER BY updated_at DESC NULLS LAST, response_id DESC, entry_pos DESC) AS place,
                  count(*) OVER (PARTITION BY mmsi) AS identity_count FROM known),
ids AS (SELECT mmsi, count(DISTINCT vessel_id) AS vessel_id_count FROM known GROUP BY mmsi)
SELECT s.*, coalesce(l.identity_count, 0) AS identity_count, coalesce(i.vessel_id_count, 0) AS vessel_id_count,
       l.vessel_id, l.name, l.vessel_type, l.flag, l.imo, l.updated_at
FROM seen s LEFT JOIN latest l ON l.mmsi = s.mmsi AND l.place = 1 LEFT JOIN ids i ON i.mmsi = s.mmsi"""

SHIP_EMISSIONS_SQL = f"""
WITH r AS (SELECT DISTINCT {', '.join(FUEL_COLUMNS)} FROM ({CLEAN_FUEL_SQL})
           WHERE ship_id IS NOT NULL AND distance IS NOT NULL AND fuel_consumption IS NOT NULL AND co2_emissions IS NOT NULL),
ships AS (SELECT ship_id, ship_type, count(*) AS report_count, sum(distance) AS total_distance, sum(fuel_consumption) AS total_fuel,
                 sum(co2_emissions) AS total_co2 FROM r GROUP BY ship_id, ship_type),
types AS (SELECT ship_type, sum(co2_emissions) / nullif(sum(distance), 0) AS type_co2_per_distance FROM r GROUP BY ship_type)
SELECT s.*, total_fuel / nullif(total_distance, 0) AS fuel_per_distance, total_co2 / nullif(total_distance, 0) AS co2_per_distance,
       type_co2_per_distance, total_co2 / nullif(total_distance, 0) / nullif(type_co2_per_distance, 0) AS relative_co2
FROM ships s JOIN types t ON s.ship_type IS NOT DISTINCT FROM t.ship_type"""
