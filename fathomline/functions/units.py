"""Sea-state unit conversion to the standard unit of each variable."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The ten hourly sea-state variables, in their fixed report order.
MARINE_VARIABLES = [
    "wave_height",
    "wave_direction",
    "wave_period",
    "wind_wave_height",
    "wind_wave_direction",
    "swell_wave_height",
    "swell_wave_direction",
    "ocean_current_velocity",
    "ocean_current_direction",
    "sea_surface_temperature",
]

# Output column of each variable, named with its standard unit.
MARINE_COLUMNS = {
    "wave_height": "wave_height_m",
    "wave_direction": "wave_direction_deg",
    "wave_period": "wave_period_s",
    "wind_wave_height": "wind_wave_height_m",
    "wind_wave_direction": "wind_wave_direction_deg",
    "swell_wave_height": "swell_wave_height_m",
    "swell_wave_direction": "swell_wave_direction_deg",
    "ocean_current_velocity": "ocean_current_velocity_m_s",
    "ocean_current_direction": "ocean_current_direction_deg",
    "sea_surface_temperature": "sea_surface_temperature_c",
}

# Standard unit of each variable.
STANDARD_UNITS = {
    "wave_height": "m",
    "wave_direction": "°",
    "wave_period": "s",
    "wind_wave_height": "m",
    "wind_wave_direction": "°",
    "swell_wave_height": "m",
    "swell_wave_direction": "°",
    "ocean_current_velocity": "m/s",
    "ocean_current_direction": "°",
    "sea_surface_temperature": "°C",
}

HEIGHT_VARIABLES = ["wave_height", "wind_wave_height", "swell_wave_height"]
DIRECTION_VARIABLES = ["wave_direction", "wind_wave_direction", "swell_wave_direction", "ocean_current_direction"]

# Unit spellings recognised for conversion, matched exactly.
FEET_UNITS = ["ft", "feet", "foot"]
KMH_UNITS = ["km/h", "kmh"]
KNOT_UNITS = ["kn", "knot", "knots"]
FEET_PER_SECOND_UNITS = ["ft/s"]
FAHRENHEIT_UNITS = ["F", "°F", "fahrenheit"]

FEET_TO_M = 0.3048
KNOT_TO_M_S = 0.514444


def converted(variable: str, value: Column, unit: Column) -> tuple[Column, Column]:
    """(value in the standard unit, resulting unit) for one variable.

    A null unit means the value is already standard. Unknown units pass with
    their value unchanged and their unit kept. Wave period is never converted.
    """
    std = F.lit(STANDARD_UNITS[variable])
    if variable in HEIGHT_VARIABLES:
        hit = unit.isin(FEET_UNITS)
        return F.when(hit, value * FEET_TO_M).otherwise(value), F.when(hit | unit.isNull(), std).otherwise(unit)
    if variable == "ocean_current_velocity":
        kmh = unit.isin(KMH_UNITS)
        kn = unit.isin(KNOT_UNITS)
        fts = unit.isin(FEET_PER_SECOND_UNITS)
        v = (
            F.when(kmh, value / 3.6)
            .when(kn, value * KNOT_TO_M_S)
            .when(fts, value * FEET_TO_M)
            .otherwise(value)
        )
        return v, F.when(kmh | kn | fts | unit.isNull(), std).otherwise(unit)
    if variable == "sea_surface_temperature":
        hit = unit.isin(FAHRENHEIT_UNITS)
        return F.when(hit, (value - 32.0) * 5.0 / 9.0).otherwise(value), F.when(hit | unit.isNull(), std).otherwise(unit)
    return value, F.when(unit.isNull(), std).otherwise(unit)


def current_velocity_m_s(value: Column, unit: Column) -> Column:
    """Current velocity to m/s from its stated unit, taking km/h when none is stated."""
    stated = F.coalesce(unit, F.lit("km/h"))
    return converted("ocean_current_velocity", value, stated)[0]


def height_m(value: Column, unit: Column) -> Column:
    """A height to metres when stated in feet; other units pass unchanged."""
    return F.when(unit.isin(FEET_UNITS), value * FEET_TO_M).otherwise(value)
