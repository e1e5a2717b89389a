"""Landing responses, staging from the raw zone, and daily CSV snapshots."""

from __future__ import annotations

import datetime as dt
import glob
import json
import math

from pyspark.sql import functions as F

from quotemill.plans.ingest import ingest
from quotemill.plans.snapshots import (
    latest_run_per_day,
    latest_runs,
    read_daily_csv,
    snapshot_records,
    write_daily_csv,
)
from quotemill.schemas import SNAPSHOT_SCHEMA
from quotemill.sinks.zones import landed_manifest, one_line, read_landing_log, read_raw_zone
from tests.builders import poll, polls

# Made-up responses, one pretty-printed and one with a NaN price.
PRETTY = '[\n  {"id": "alpha", "symbol": "alp", "current_price": 1.5,\n   "roi": {"times": 1.2}}\n]'
NAN_BODY = '[{"id":"beta","current_price":NaN,"ingestion_timestamp":"2024-03-01T00:10:00+02:00"}]'


def _same_json(a: str, b: str) -> bool:
    def norm(v):
        if isinstance(v, float) and math.isnan(v):
            return "NaN"
        if isinstance(v, list):
            return [norm(x) for x in v]
        if isinstance(v, dict):
            return {k: norm(x) for k, x in v.items()}
        return v
    return norm(json.loads(a)) == norm(json.loads(b))


def test_ingest_lands_each_storable_response_once(spark, scratch):
    log = polls(spark, [
        poll("a", 0, PRETTY), poll("a", 0, PRETTY), poll("b", 10, NAN_BODY),
        poll("c", 20, '{"status":{"error_code":1}}'), poll("d", 30, "[{\"id\":"),
        poll("e", 40, "<html>", status=503), poll("f", 50, None, status=None, error="read timed out"),
    ])
    raw_root = f"{scratch}/raw"
    status = {r.poll_id.rsplit("-", 1)[1]: r for r in ingest(log, raw_root).collect()}
    assert {k: r.status for k, r in status.items()} == {"a": 200, "b": 200, "c": 200, "d": 500, "e": 500, "f": 500}
    assert all(r.poll_id in r.location and r.error is None for r in status.values() if r.status == 200)
    assert all(r.location is None and r.error for r in status.values() if r.status == 500)
    landed = {r.poll_id.rsplit("-", 1)[1]: r.body for r in read_raw_zone(spark, raw_root).collect()}
    assert sorted(landed) == ["a", "b", "c"]
    assert "\n" not in landed["a"] and _same_json(landed["a"], PRETTY) and _same_json(landed["b"], NAN_BODY)
    again = ingest(log, raw_root).collect()
    assert sorted((r.poll_id, r.status) for r in again) == sorted((r.poll_id, r.status) for r in status.values())
    assert read_raw_zone(spark, raw_root).count() == 3
    assert landed_manifest(spark, raw_root).count() == 3
    log_rows = sorted(tuple(r) for r in read_landing_log(spark, raw_root).collect())
    assert log_rows == sorted(tuple(r) for r in read_raw_zone(spark, raw_root).collect())


def test_objects_are_not_listed_when_the_raw_zone_is_read(spark, scratch):
    raw_root = f"{scratch}/raw"
    ingest(polls(spark, [poll(str(n), n, PRETTY) for n in range(20)]), raw_root)
    bodies = read_raw_zone(spark, raw_root)
    assert bodies.count() == 20
    assert not [file for file in bodies.inputFiles() if file.endswith(".json")]


def _snap(spark, rows):
    return spark.createDataFrame(rows, SNAPSHOT_SCHEMA)


def test_daily_csv_round_trip_and_day_replacement(spark, scratch):
    d1, d2 = dt.date(2024, 3, 1), dt.date(2024, 3, 2)
    rows = [
        ("alpha", " alp ", 88197.0, 1.2e12, 3.5e10, d1, "2024-03-01T10:00:00.000001+00:00", "quotehub"),
        ("alpha", " alp ", 88197.0, 1.2e12, 3.5e10, d1, "2024-03-01T10:00:00.000001+00:00", "quotehub"),
        (None, "BET", float("nan"), None, 0.5, d1, "2024-03-01T10:00:00.000001+00:00", "quotehub"),
        ("", 'say "hi", ok', 126.0, None, None, d2, "2024-03-02T10:00:00.000001+00:00", "quotehub"),
    ]
    folder = f"{scratch}/snapshots"
    write_daily_csv(_snap(spark, rows), folder)
    back = [tuple(r) for r in read_daily_csv(spark, folder).collect()]
    def key(r):
        return tuple("NaN" if isinstance(v, float) and math.isnan(v) else v for v in r)

    assert sorted(map(key, back), key=str) == sorted(map(key, rows), key=str)
    lines = open(glob.glob(f"{folder}/day=2024-03-02/*.csv")[0], newline="").read()
    assert lines.startswith("coin_id,symbol,price_usd,market_cap_usd,volume_24h_usd,snapshot_date,ingestion_timestamp,source\r\n")
    write_daily_csv(_snap(spark, [("gamma", "gam", 1.0, 2.0, 3.0, d2, "2024-03-02T11:00:00.000001+00:00", "quotehub")]), folder)
    after = read_daily_csv(spark, folder)
    assert after.where(F.col("snapshot_date") == d1).count() == 3
    assert [r.coin_id for r in after.where(F.col("snapshot_date") == d2).collect()] == ["gamma"]
    write_daily_csv(_snap(spark, []), folder)
    assert read_daily_csv(spark, folder).count() == 4


def test_snapshot_runs(spark):
    full = '[{"id":"alpha","symbol":"alp","current_price":"12.5","market_cap":null,"total_volume":3}]'
    later = '[{"id":null,"symbol":"x","current_price":2,"market_cap":1,"total_volume":3},{"id":"alpha","symbol":"alp","current_price":{"usd":1},"market_cap":1,"total_volume":3}]'
    broken = '[{"id":"alpha","symbol":"alp","current_price":2,"total_volume":3}]'
    log = polls(spark, [
        poll("a", 0, full), poll("b", 60, later), poll("c", 120, broken), poll("d", 180, "[]"),
        poll("e", 24 * 60 + 5, full), poll("f", 30, full, lane="flagship"),
    ])
    rec = latest_run_per_day(snapshot_records(log)).collect()
    by_day = {}
    for r in rec:
        by_day.setdefault(r.snapshot_date, []).append(r)
    day1 = sorted(by_day[dt.date(2024, 3, 1)], key=lambda r: r.element_index)
    assert [r.poll_id.rsplit("-", 1)[1] for r in day1] == ["b", "b"]
    assert day1[0].coin_id is None and day1[1].price_usd is None
    assert day1[0].ingestion_timestamp == "2024-03-01T01:00:00.000000+00:00" and day1[0].source == "quotehub"
    day2 = by_day[dt.date(2024, 3, 2)]
    assert len(day2) == 1 and day2[0].price_usd == 12.5 and day2[0].market_cap_usd is None


def test_latest_snapshot_run_per_day(spark):
    d = dt.date(2024, 3, 1)
    rows = [
        ("alpha", "alp", 1.0, 1.0, 1.0, d, "2024-03-01T10:00:00.000000+00:00", "quotehub"),
        ("alpha", "alp", 2.0, 1.0, 1.0, d, "2024-03-01T12:00:00.000000+02:00", "quotehub"),
        ("alpha", "alp", 3.0, 1.0, 1.0, d, "2024-03-01T11:00:00.000000+00:00", "quotehub"),
        ("beta", "bet", 5.0, None, 1.0, d, "2024-03-01T11:00:00.000000+00:00", "quotehub"),
        ("beta", "bet", 4.0, None, 1.0, d, "2024-03-01T11:00:00.000000+00:00", "quotehub"),
        (None, "x", 1.0, 1.0, 1.0, d, "2024-03-01T11:00:00.000000+00:00", "quotehub"),
    ]
    got = {r.coin_id: r.price_usd for r in latest_runs(_snap(spark, rows)).collect()}
    assert got == {"alpha": 3.0, "beta": 4.0}


def test_folders_given_as_paths_or_file_uris(spark, scratch):
    from quotemill.session import filesystem_for

    for loc in (scratch, f"file:{scratch}", f"file://{scratch}"):
        fs_, path = filesystem_for(loc)
        assert path == scratch and type(fs_).__name__ == "LocalFileSystem"
    log = polls(spark, [poll("a", 0, PRETTY)])
    raw_root = f"file:{scratch}/raw"
    ingest(log, raw_root)
    assert [r.poll_id.rsplit("-", 1)[1] for r in read_raw_zone(spark, raw_root).collect()] == ["a"]


def test_bodies_land_on_one_line(spark):
    bodies = ['[{"id": "a b"}]', '[\r\n{"id":\n\n"a"}\r]', "", None]
    found = spark.createDataFrame([(b,) for b in bodies], "body string").select(one_line("body")).collect()
    assert [r[0] for r in found] == ['[{"id": "a b"}]', '[ {"id": "a"} ]', "", None]
