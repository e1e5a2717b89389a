"""Poll-log queries at sf0.01 against plain-Python versions built on the json module."""

from __future__ import annotations

import datetime as dt
import json
import math
import re

import pyarrow.parquet as pq
import pytest
from quotemill.plans.catalog import catalog_crawl_register
from quotemill.plans.ingest import ingest_job
from quotemill.plans.staging import raw_json_scan, stage_job
from tests.conftest import scale_dir

ISO = re.compile(r"^\d{4}-\d{2}-\d{2}([T ]\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?(Z|[+-]\d{2}:\d{2})?)?$")


@pytest.fixture(scope="module")
def root():
    return scale_dir("sf0.01")


@pytest.fixture(scope="module")
def log(root):
    rows = pq.read_table(f"{root}/poll_log.parquet").to_pylist()
    seen = {}
    for r in rows:
        seen.setdefault(r["poll_id"], r)
    return list(seen.values())


def parse(body):
    if body is None:
        return "missing", None
    try:
        v = json.loads(body)
    except ValueError:
        return "invalid", None
    if isinstance(v, list):
        return "array", v
    if isinstance(v, dict):
        return "object", v
    return "invalid", None


def text(v):
    if v is None:
        return None
    if isinstance(v, str):
        return v
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, int):
        return str(v)
    return json.dumps(v, separators=(",", ":"))


def number(v):
    if isinstance(v, bool) or not isinstance(v, (int, float)):
        return None
    return float(v)


def iso(t):
    if not isinstance(t, str) or not ISO.match(t):
        return None
    try:
        v = dt.datetime.fromisoformat(t.replace("Z", "+00:00"))
    except ValueError:
        return None
    if v.tzinfo is not None:
        v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return v


def key(v):
    return "NaN" if isinstance(v, float) and math.isnan(v) else v


def records(log, statuses=(200,)):
    for r in log:
        if r["http_status"] not in statuses or r["body"] is None:
            continue
        kind, v = parse(r["body"])
        units = v if kind == "array" else [v] if kind == "object" else [None]
        for e in units:
            yield r, kind, e


def test_raw_json_scan(spark, root, log):
    want = []
    for r, _, e in records(log):
        e = e if isinstance(e, dict) else {}
        want.append((r["poll_id"], text(e.get("id")), text(e.get("symbol")), text(e.get("ingestion_timestamp")),
                     number(e.get("current_price")), number(e.get("market_cap")), number(e.get("total_volume"))))
    got = [tuple(x) for x in raw_json_scan(spark, root).collect()]
    assert sorted(map(lambda t: tuple(map(key, t)), got), key=str) == sorted(map(lambda t: tuple(map(key, t)), want), key=str)


def test_stage_job(spark, root, log):
    want = []
    for r, kind, e in records(log):
        if kind not in ("array", "object"):
            continue
        e = e if isinstance(e, dict) else {}
        if e.get("id") is None:
            continue
        want.append((text(e.get("id")), text(e.get("symbol")), number(e.get("current_price")),
                     number(e.get("market_cap")), number(e.get("total_volume")), iso(e.get("ingestion_timestamp"))))
    got = [tuple(x)[:6] for x in stage_job(spark, root, run_ts="2024-06-01T00:00:00Z").collect()]
    assert sorted(map(lambda t: tuple(map(key, t)), got), key=str) == sorted(map(lambda t: tuple(map(key, t)), want), key=str)


def test_ingest_statuses_and_catalog_count(spark, root, log):
    want = {}
    elements = 0
    for r in log:
        kind, v = parse(r["body"])
        ok = r["http_status"] == 200 and kind in ("array", "object")
        want[r["poll_id"]] = 200 if ok else 500
        if ok:
            elements += len(v) if kind == "array" else 1
    got = {x.poll_id: x.status for x in ingest_job(spark, root).collect()}
    assert got == want
    assert catalog_crawl_register(spark, root).first().row_count == elements
