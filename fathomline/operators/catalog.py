"""One dictionary of the cleaned tables: what every column holds, in which unit, and how complete it is.

Unit, role, canonical field and meaning are kept as column metadata. Spark writes them
into Parquet files with the schema, so whoever reads a cleaned table has them at hand.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .fuel import CANONICAL_FIELDS
from .model import TARGETS

FUEL_MEANINGS = {
    "record_id": "landing order of the report", "ship_id": "ship as named by the source", "ship_type": "kind of ship",
    "route_id": "route sailed", "month": "English month name", "distance": "distance sailed in the month",
    "fuel_type": "fuel burnt", "fuel_consumption": "fuel burnt in the month", "co2_emissions": "CO2 emitted in the month",
    "weather_conditions": "prevailing weather", "engine_efficiency": "efficiency of the engine",
}
FEATURE_MEANINGS = FUEL_MEANINGS | {
    "distance_per_efficiency": "distance divided by efficiency", "efficiency_inverse": "one divided by efficiency",
    "month_number": "1 to 12 for a known month name",
}
MEANINGS = {
    "clean_fuel": FUEL_MEANINGS,
    "modeling_dataset": FEATURE_MEANINGS,
    "clean_positions": {
        "row_id": "landing order of the broadcast", "mmsi": "radio identity of the vessel", "timestamp": "time of the broadcast",
        "longitude": "east of Greenwich", "latitude": "north of the equator", "speed_knots": "speed over ground",
        "course_over_ground_deg": "direction of travel", "heading_deg": "direction of the bow", "vessel_name": "name as broadcast",
        "imo": "hull number as broadcast", "call_sign": "radio call sign", "vessel_type": "kind of vessel",
        "navigation_status": "under way, at anchor, moored and so on", "length_m": "length of the vessel", "width_m": "width of the vessel",
        "draft_m": "depth of the vessel below the water line", "cargo": "kind of cargo", "transceiver": "class of the transmitter",
    },
    "clean_marine": {
        "response_id": "landed response the row comes from", "item_pos": "place of the location in the response",
        "time_index": "place of the hour in the location's series", "local_time": "hour as the response gives it",
        "timestamp": "hour in universal time", "latitude": "grid point north of the equator", "longitude": "grid point east of Greenwich",
        "wave_height_m": "height of all waves", "wave_direction_deg": "direction of all waves", "wave_period_s": "time between waves",
        "wind_wave_height_m": "height of waves made by local wind", "wind_wave_direction_deg": "direction of waves made by local wind",
        "swell_wave_height_m": "height of swell from afar", "swell_wave_direction_deg": "direction of swell from afar",
        "ocean_current_velocity_m_s": "speed of the current", "ocean_current_direction_deg": "direction of the current",
        "sea_surface_temperature_c": "temperature of the water at the surface", "source": "service that gave the data",
        "is_invalid": "whether a value is physically impossible",
    },
    "clean_identity": {
        "response_id": "landed page the hit comes from", "entry_pos": "place of the hit on the page",
        "vessel_id": "vessel as the registry names it", "vessel_type": "kind of vessel", "name": "name of the vessel",
        "flag": "state of registration", "mmsi": "radio identity of the vessel", "imo": "hull number", "speed_knots": "speed of the vessel",
        "updated_at": "when the record was last changed",
    },
}
# Units told by the end of a column's name, longest ending first.
SUFFIX_UNITS = {"_knots": "knots", "_deg": "degrees", "_m_s": "m/s", "_m": "m", "_s": "s", "_c": "°C"}
UNCONFIRMED_UNITS = ["distance", "fuel_consumption", "co2_emissions", "engine_efficiency"]
POSITION_CODES = ["vessel_type", "navigation_status", "cargo"]
IDENTITY_CANONICAL = {"vessel_id": "vessel_id", "vessel_type": "vessel_type", "updated_at": "period", "speed_knots": "speed"}
FEATURE_ROLES = {"record_id": None, "ship_id": "identifier", "route_id": "metadata"} | dict.fromkeys(TARGETS, "target")


def unit_of(table: str, column: str, data_type: str) -> str:
    """Unit of a column, ``n/a`` where it has none and ``unconfirmed`` where the source does not state it."""
    if data_type == "timestamp":
        return "UTC"
    if column in ("latitude", "longitude"):
        return "degrees"
    if column in UNCONFIRMED_UNITS:
        return "unconfirmed"
    if table == "clean_positions" and column in POSITION_CODES:
        return "AIS code"
    unit = next((unit for suffix, unit in SUFFIX_UNITS.items() if column.endswith(suffix)), "n/a")
    return "deg" if table == "clean_marine" and unit == "degrees" else unit


def with_meanings(df: DataFrame, table: str) -> DataFrame:
    """The cleaned table with unit, role, canonical field and meaning as metadata of every column."""
    canonical = {"clean_fuel": {source: name for name, source in CANONICAL_FIELDS if source}, "clean_identity": IDENTITY_CANONICAL}

    def facts(column: str, data_type: str) -> dict[str, str]:
        found = {
            "unit": unit_of(table, column, data_type), "description": MEANINGS[table][column],
            "role": FEATURE_ROLES.get(column, "feature") if table == "modeling_dataset" else None,
            "canonical_field": canonical.get(table, {}).get(column),
        }
        return {name: value for name, value in found.items() if value is not None}

    return df.select(*[F.col(f.name).alias(f.name, metadata=facts(f.name, f.dataType.simpleString())) for f in df.schema.fields])


def catalog_of(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per table and column: type, the facts in its metadata, and how many values are missing.

    Each table is read once; an empty one has zero rows and no missing values.
    """
    def entries(table: str, df: DataFrame) -> DataFrame:
        counts = df.agg(F.count("*").alias("rows"), *[F.count(F.col(f.name)).alias(f"present_{i}") for i, f in enumerate(df.schema.fields)])
        text = lambda value: F.lit(value).cast("string")
        return counts.select(F.inline(F.array(*[F.struct(
            text(table).alias("table_name"), text(f.name).alias("column_name"), text(f.dataType.simpleString()).alias("data_type"),
            *[text(f.metadata.get(fact)).alias(fact) for fact in ("unit", "role", "canonical_field", "description")],
            F.col("rows").alias("row_count"), (F.col("rows") - F.col(f"present_{i}")).alias("null_count"),
        ) for i, f in enumerate(df.schema.fields)])))

    return reduce(DataFrame.unionByName, [entries(table, df) for table, df in tables.items()])
