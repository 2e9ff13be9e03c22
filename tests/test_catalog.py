"""The catalog of the cleaned tables against entries worked out by hand."""

from fathomline.operators import catalog
from fathomline.plans import jobs


def test_catalog_counts_missing_values(spark):
    fuel = spark.createDataFrame(
        [(1, "A", None, 2.5), (2, None, None, 3.0), (3, "B", "May", float("nan"))],
        "record_id long, ship_id string, month string, distance double")
    features = spark.createDataFrame([], "record_id long, route_id string, co2_emissions double, month_number int")
    found = catalog.catalog_of({"clean_fuel": catalog.with_meanings(fuel, "clean_fuel"),
                                "modeling_dataset": catalog.with_meanings(features, "modeling_dataset")}).drop("description")
    assert sorted(map(tuple, found.collect()), key=lambda r: r[:2]) == [
        ("clean_fuel", "distance", "double", "unconfirmed", None, "distance", 3, 0),
        ("clean_fuel", "month", "string", "n/a", None, "period", 3, 2),
        ("clean_fuel", "record_id", "bigint", "n/a", None, None, 3, 0),
        ("clean_fuel", "ship_id", "string", "n/a", None, "vessel_id", 3, 1),
        ("modeling_dataset", "co2_emissions", "double", "unconfirmed", "target", None, 0, 0),
        ("modeling_dataset", "month_number", "int", "n/a", "feature", None, 0, 0),
        ("modeling_dataset", "record_id", "bigint", "n/a", None, None, 0, 0),
        ("modeling_dataset", "route_id", "string", "n/a", "metadata", None, 0, 0),
    ]


def test_catalog_is_written_beside_the_cleaned_tables(spark, data_root, tmp_path):
    paths = jobs.catalog_job(spark, f"{data_root}/sf0.001", str(tmp_path))
    rows = spark.read.parquet(paths["data_catalog"]).collect()
    found = {(r["table_name"], r["column_name"]): r for r in rows}
    assert len(found) == len(rows) == 11 + 14 + 18 + 19 + 10
    assert all(r["description"] and r["unit"] for r in rows)
    units = {
        ("clean_positions", "timestamp"): "UTC", ("clean_positions", "heading_deg"): "degrees", ("clean_positions", "cargo"): "AIS code",
        ("clean_positions", "latitude"): "degrees", ("clean_marine", "wave_direction_deg"): "deg", ("clean_marine", "local_time"): "n/a",
        ("clean_marine", "ocean_current_velocity_m_s"): "m/s", ("clean_marine", "wave_period_s"): "s",
        ("clean_marine", "sea_surface_temperature_c"): "°C", ("clean_identity", "speed_knots"): "knots", ("clean_identity", "vessel_type"): "n/a",
    }
    assert {key: found[key]["unit"] for key in units} == units
    assert found["clean_identity", "updated_at"]["canonical_field"] == "period"
    positions = spark.read.parquet(paths["clean_positions"])
    assert positions.schema["draft_m"].metadata["unit"] == "m"
    assert found["clean_positions", "draft_m"]["null_count"] == positions.filter("draft_m is null").count()
    assert found["clean_positions", "draft_m"]["row_count"] == positions.count()
