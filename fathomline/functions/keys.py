"""Stable request keys for archived sea-state requests."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def coordinate_text(coords: Column) -> Column:
    """Coordinates list as text at 6 decimal places, in request order."""
    return F.array_join(
        F.transform(
            coords,
            lambda c: F.concat(
                c["latitude"].cast("decimal(10,6)").cast("string"),
                F.lit(","),
                c["longitude"].cast("decimal(10,6)").cast("string"),
            ),
        ),
        ";",
    )


def sea_state_request_key(query_date: Column, coordinates: Column, variables: Column) -> Column:
    """SHA-256 of the request: date, ordered coordinates (6 dp) and ordered variables."""
    canonical = F.to_json(
        F.struct(
            F.date_format(query_date, "yyyy-MM-dd").alias("date"),
            coordinate_text(coordinates).alias("coordinates"),
            variables.alias("variables"),
        )
    )
    return F.sha2(canonical, 256)
