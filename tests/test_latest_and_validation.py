"""Latest positions from streams, compressed CSV as a stream, and cross-validation of the model."""

import datetime as dt
import random

import numpy as np
import pytest
import zstandard

from fathomline.operators import model, positions, validation
from fathomline.sources.positions_csv import stream_positions_csv
from fathomline.streaming.latest import read_latest_positions, start_latest_positions
from fathomline.streaming.positions import read_counters, start_position_stream
from tests.test_model_decisions import SCHEMA, coefficients, fleet_reports, long_design
from tests.test_positions import raw_rows


def test_latest_positions_by_hand(spark, tmp_path):
    """A late row never replaces a newer one, ties go to the row landed last, and a restart counts nothing twice."""
    drops = [[(0, "1", "2025-03-01T10:00:00", "1", "1"), (1, "2", "2025-03-01T10:00:00", "2", "2"), (2, "1", "2025-03-01T12:00:00", "3", "3")],
             [(3, "1", "2025-03-01T11:00:00", "4", "4"), (4, "2", "2025-03-01T10:00:00", "5", "5"), (5, None, "2025-03-01T13:00:00", "6", "6")],
             [(6, "2", "12:00:00", "7", "7"), (7, "3", "2025-03-01T09:00:00", "181", "8"), (8, "4", "2025-03-01T09:00:00", "8", "8")]]
    source, table, checkpoint = str(tmp_path / "landing"), str(tmp_path / "table"), str(tmp_path / "checkpoint")
    assert read_latest_positions(spark, table).count() == 0
    for k, rows in enumerate(drops):
        drop = raw_rows(spark, rows)
        drop.coalesce(1).write.parquet(f"{source}/drop={k}")
        landing = spark.readStream.schema(drop.schema).option("maxFilesPerTrigger", 1).parquet(f"{source}/drop=*")
        start_latest_positions(landing, table, checkpoint, available_now=True).awaitTermination()
    found = {r.mmsi: (r.row_id, r.timestamp, r.longitude, r.latitude, r.broadcast_count) for r in read_latest_positions(spark, table).collect()}
    ten, noon, nine = (dt.datetime(2025, 3, 1, h) for h in (10, 12, 9))
    at = {i: (float(lon), float(lat)) for rows in drops for i, _, _, lon, lat in rows}
    assert {m: (f[0], f[1], f[4]) for m, f in found.items()} == {"1": (2, noon, 3), "2": (4, ten, 2), "4": (8, nine, 1)}
    assert all(set(f[2:4]) == set(at[f[0]]) for f in found.values())


def write_csv(path, text, **options):
    path.write_bytes(zstandard.ZstdCompressor(**options).compress(text.encode()))


def test_streams_read_misnamed_compressed_csv_by_column_name(spark, tmp_path):
    landing = tmp_path / "landing"
    landing.mkdir()
    write_csv(landing / "a.csv.zst", "MMSI,Base Date Time,LON,LAT,longitude,latitude\n1,2025-03-01T10:00:00,,,5,6\n")
    write_csv(landing / "b.tgz", "latitude,longitude,base-date-time,mmsi\n7,8,2025-03-01T11:00:00,1\n\n\"9\",10,2025-03-01T11:00:00,2\n9,10,2025-03-01T11:00:00,2\n")
    stream = stream_positions_csv(spark, str(landing), max_files_per_trigger=1)
    root = tmp_path / "out"
    start_latest_positions(stream, str(root / "latest"), str(root / "c1"), available_now=True).awaitTermination()
    found = {r.mmsi: (r.latitude, r.longitude, r.speed_knots, r.broadcast_count) for r in read_latest_positions(spark, str(root / "latest")).collect()}
    assert found == {"1": (7.0, 8.0, None, 2), "2": (9.0, 10.0, None, 2)}
    job = start_position_stream(spark, stream_positions_csv(spark, str(landing)), None, str(root / "sink"), str(root / "counters"), str(root / "c2"),
                                available_now=True)
    job.await_all()
    job.stop()
    counters = read_counters(spark, str(root / "counters"), str(root / "sink")).first()
    assert (counters.raw_rows, counters.kept_rows, counters.duplicate_observations) == (4, 3, 1)
    (landing / "c.zst").write_text("mmsi\n1\n")
    query = start_latest_positions(stream_positions_csv(spark, str(landing)), str(root / "latest"), str(root / "c1"), available_now=True)
    with pytest.raises(Exception, match="not Zstandard"):
        query.awaitTermination()


def test_latest_positions_of_landed_rows(spark, data_root):
    from fathomline.plans import jobs

    base = f"{data_root}/sf0.001"
    valid = positions.filter_valid_positions(spark.read.parquet(f"{base}/ais_broadcasts.parquet")).toPandas()
    last = valid.sort_values(["timestamp", "row_id"]).groupby("mmsi").tail(1)
    found = jobs.stream_latest_positions(spark, base).toPandas()
    assert dict(zip(found.mmsi, found.row_id, strict=True)) == dict(zip(last.mmsi, last.row_id, strict=True))
    assert dict(zip(found.mmsi, found.broadcast_count, strict=True)) == valid.groupby("mmsi").size().to_dict()


def test_cross_validation_equals_separate_fits(spark):
    rng = random.Random(2)
    ships = [None, "b", "B", "é", "a", "z1", "z2"]
    order = [None, "B", "a", "b", "z1", "z2", "é"]
    rows = [(*r, rng.choice(ships)) for r in fleet_reports(9, 120, seed=3)]
    training = spark.createDataFrame(rows, f"{SCHEMA}, ship_id string").repartition(4)
    found = {(r.fold, r.target): r for r in validation.cross_validate(training).collect()}
    assert len(found) == 10
    X, terms, y = long_design(training)
    fold = np.array([order.index(r[-1]) % 5 for r in sorted(rows)])
    for f in range(5):
        beta, *_ = np.linalg.lstsq(X[fold != f], y[fold != f], rcond=None)
        actual = np.expm1(y[fold == f])
        error = np.expm1(X[fold == f] @ beta) - actual
        for j, target in enumerate(model.TARGETS):
            r = found[f, target]
            e, a = error[:, j], actual[:, j]
            assert (r.fit_rows, r.test_rows) == ((fold != f).sum(), (fold == f).sum())
            assert (r.mean_error, r.mean_absolute_error, r.root_mean_squared_error, r.r_squared) == pytest.approx(
                (e.mean(), np.abs(e).mean(), np.sqrt((e**2).mean()), 1 - (e**2).sum() / ((a - a.mean()) ** 2).sum()), rel=1e-6)
    assert len(coefficients(model.fit_log_linear(training), spark, terms)) == len(terms)


def test_cross_validation_of_one_ship(spark):
    """No other ship to learn from: the measures are null."""
    rows = [(*r, "only") for r in fleet_reports(2, 4, seed=5)]
    found = validation.cross_validate(spark.createDataFrame(rows, f"{SCHEMA}, ship_id string")).collect()
    assert [(r.fold, r.fit_rows, r.test_rows, r.mean_error, r.r_squared) for r in found] == [(0, 0, 4, None, None)] * 2


def test_ship_excess_equals_residuals_of_a_plain_fit(spark):
    rng = random.Random(4)
    rows = [(*r, rng.choice([None, "b", "B", "é"])) for r in fleet_reports(5, 90, seed=6)]
    training = spark.createDataFrame(rows, f"{SCHEMA}, ship_id string").repartition(3)
    X, _, y = long_design(training)
    left = y - X @ np.linalg.lstsq(X, y, rcond=None)[0]
    ships = np.array([str(r[-1]) for r in sorted(rows)])
    found = validation.ship_excess(training).collect()
    assert {str(r.ship_id) for r in found} == set(ships)
    for r in found:
        own = left[ships == str(r.ship_id)]
        fuel, co2 = own.mean(axis=0)
        assert r.report_count == len(own)
        assert (r.fuel_residual, r.co2_residual, r.fuel_excess_percent, r.co2_excess_percent, r.max_fuel_residual) == pytest.approx(
            (fuel, co2, 100 * np.expm1(fuel), 100 * np.expm1(co2), own[:, 0].max()), abs=1e-7)
