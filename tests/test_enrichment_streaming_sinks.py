"""Historical enrichment, the position stream, writers, archive and the compressed CSV reader."""

import datetime as dt
import json
import os

import pytest
import zstandard
from pyspark.sql import functions as F

from fathomline.functions.units import MARINE_VARIABLES
from fathomline.operators import positions
from fathomline.sources import archive, sinks
from fathomline.sources.positions_csv import scan_positions
from fathomline.streaming.positions import read_counters, start_position_stream
from tests.test_positions import raw_rows

D = dt.date(2025, 3, 1)


def points(spark, rows):
    return spark.createDataFrame(rows, "row_id bigint, mmsi string, timestamp timestamp, latitude double, "
                                       "longitude double, speed_knots double")


def archive_rows(spark, rows):
    return spark.createDataFrame(rows, "response_id bigint, query_date date, "
                                       "coordinates array<struct<latitude:double,longitude:double>>, "
                                       "variables array<string>, landed_at timestamp, body string")


def item(lat, lon, hours, wave=None, units=None):
    h = {"time": [f"2025-03-01T{x:02d}:00" for x in hours]}
    for v in MARINE_VARIABLES:
        h[v] = [float(i) for i in range(len(hours))]
    if wave is not None:
        h["wave_height"] = wave
    out = {"utc_offset_seconds": 0, "hourly": h}
    if lat is not None:
        out["latitude"], out["longitude"] = lat, lon
    if units:
        out["hourly_units"] = units
    return out


def test_stream_matches_batch_keys_across_restart(spark, tmp_path):
    rows = []
    for i in range(60):
        rows.append((i, f"{i % 5:09d}", f"2025-03-01T00:{i % 20:02d}:00", "1.0", str(i % 20)))
    rows += [(60, None, "2025-03-01T00:00:00", "1", "1"), (61, "000000001", "12:00:00", "1", "1"),
             (62, "000000001", "2025-03-01T00:00:00", "181", "1")]
    raw = raw_rows(spark, rows)
    src = tmp_path / "landing"
    for part in range(3):
        raw.where((F.col("row_id") % 3) == part).coalesce(1).write.parquet(str(src / f"drop={part}"))
    schema = raw.schema
    root = tmp_path / "stream"
    args = (spark, str(src) + "/drop=*", schema, str(root / "sink"), str(root / "counters"), str(root / "ckpt"))
    job = start_position_stream(*args, max_files_per_trigger=1)
    job.await_all()
    job.stop()
    job = start_position_stream(*args, max_files_per_trigger=1)
    job.await_all()
    job.stop()
    sink = spark.read.parquet(str(root / "sink"))
    batch = positions.clean_positions(raw)
    keys = positions.POSITION_KEY
    assert sink.select(*keys).exceptAll(batch.select(*keys)).count() == 0
    assert batch.select(*keys).exceptAll(sink.select(*keys)).count() == 0
    c = read_counters(spark, str(root / "counters"), str(root / "sink")).first()
    q = positions.position_quality(raw).first()
    assert (c.raw_rows, c.kept_rows, c.duplicate_observations, c.invalid_timestamps, c.invalid_coordinates) == (
        q.raw_rows, q.kept_rows, q.duplicate_observations, q.invalid_timestamps, q.invalid_coordinates)


def test_write_clean_round_trip_and_empty_header(spark, tmp_path):
    df = spark.createDataFrame([(1, "a"), (2, None)], "id bigint, name string")
    paths = sinks.write_clean(df, str(tmp_path), "t")
    back = spark.read.option("header", True).schema(df.schema).csv(paths["csv"])
    assert sorted(back.collect()) == sorted(df.collect())
    assert sorted(spark.read.parquet(paths["parquet"]).collect()) == sorted(df.collect())
    empty = sinks.write_clean(df.limit(0), str(tmp_path), "e")
    text = "".join(open(os.path.join(empty["csv"], f)).read() for f in os.listdir(empty["csv"])
                   if f.endswith(".csv"))
    assert text.startswith("id,name")


def test_archive_is_append_only(spark, tmp_path):
    # Made-up landed responses, one with a deliberately broken body.
    fc = spark.createDataFrame([(0, 1.0, 2.0, D, D, "GMT", ["a"], dt.datetime(2025, 3, 2), "{bad")],
                               "response_id bigint, latitude double, longitude double, start_date date, "
                               "end_date date, timezone string, variables array<string>, landed_at timestamp, "
                               "body string")
    ar = archive_rows(spark, [(0, D, [{"latitude": 1.0, "longitude": 2.0}], ["a"], dt.datetime(2025, 3, 2), "[]")])
    ids = spark.createDataFrame([(0, "q", "d", 25, 0, dt.datetime(2025, 3, 2), "{}")],
                                "response_id bigint, query string, dataset string, page_limit int, page_offset int, "
                                "landed_at timestamp, body string")
    path = str(tmp_path / "archive")
    landed = archive.landed_payloads(fc, ar, ids)
    assert archive.append_to_archive(landed, path) == 3
    assert archive.append_to_archive(landed, path) == 0
    got = spark.read.parquet(path)
    assert got.count() == 3 and got.where("endpoint = 'forecast'").first().payload == "{bad"


def test_zstd_scan_checks_magic_and_reads_misnamed(spark, tmp_path):
    # Made-up broadcast files: one misnamed .tgz and one uncompressed file that must be refused.
    text = "MMSI,Base-Date Time,LAT\n" + "".join(f"{i:09d},2025-03-01T00:00:00,{i}\n" for i in range(2000))
    d = tmp_path / "drop"
    d.mkdir()
    (d / "a.csv.zst").write_bytes(zstandard.ZstdCompressor().compress(text.encode()))
    (d / "b.tgz").write_bytes(zstandard.ZstdCompressor().compress(text.encode()))
    df = scan_positions(spark, str(d))
    assert df.columns == ["row_id", "mmsi", "base_date_time", "lat"]
    assert df.count() == 4000 and df.first().mmsi.startswith("0")
    assert sorted(r.row_id for r in df.collect()) == list(range(4000))
    plain = tmp_path / "plain"
    plain.mkdir()
    (plain / "c.csv").write_text(text)
    with pytest.raises(ValueError):
        scan_positions(spark, str(plain))


def test_stream_lateness_bound_keeps_rows_within_it(spark, tmp_path):
    # Made-up broadcasts: the second drop holds a row 30 minutes behind the first
    # drop's latest time (within a 2-hour bound) and a repeat of a first-drop key.
    first = raw_rows(spark, [(0, "000000001", "2025-03-01T10:00:00", "1", "1"),
                             (1, "000000001", "2025-03-01T12:00:00", "1", "2")])
    second = raw_rows(spark, [(2, "000000001", "2025-03-01T11:30:00", "1", "3"),
                              (3, "000000001", "2025-03-01T12:00:00", "1", "2")])
    src = tmp_path / "landing"
    first.coalesce(1).write.parquet(str(src / "drop=0"))
    second.coalesce(1).write.parquet(str(src / "drop=1"))
    root = tmp_path / "stream"
    job = start_position_stream(spark, str(src) + "/drop=*", first.schema, str(root / "sink"), str(root / "c"),
                                str(root / "ck"), lateness="2 hours", max_files_per_trigger=1)
    job.await_all()
    job.stop()
    kept = sorted(r.row_id for r in spark.read.parquet(str(root / "sink")).collect())
    assert kept == [0, 1, 2]


def test_scan_positions_matches_columns_by_name(spark, tmp_path):
    for name, text in {"a.csv.zst": "MMSI,LAT,LON\n1,10,20\n2,11,21\n", "b.tgz": "MMSI,LON,LAT,SOG\n3,22,12,5\n"}.items():
        (tmp_path / name).write_bytes(zstandard.ZstdCompressor().compress(text.encode()))
    rows = {r["mmsi"]: (r["lat"], r["lon"], r["sog"]) for r in scan_positions(spark, str(tmp_path)).collect()}
    assert rows == {"1": ("10", "20", None), "2": ("11", "21", None), "3": ("12", "22", "5")}
