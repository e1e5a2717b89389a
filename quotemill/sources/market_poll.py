"""Polling the quote provider from executors.

``watchlist_chunks`` turns the watchlist into request chunks with Spark (the
active ids of each collector lane, in list order, ``chunk_size`` ids per
request). ``fetch_chunks`` sends one request per chunk from the executors
with ``mapInPandas``, so polling a large watchlist is spread over the cluster;
it returns the raw body of each response with its status, exactly what the
raw zone stores. ``MarketQuotesSource`` offers the same fetch as a Spark data
source (``spark.read.format("market_quotes")``) for an ad-hoc id list, one
input partition per chunk.

The transport speaks HTTP(S); a ``file://`` endpoint serves a stored response
instead, which is how polls are replayed offline.
"""

from __future__ import annotations

import datetime as dt
import urllib.error
import urllib.parse
import urllib.request
import uuid
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
import time

from pyspark.sql.datasource import DataSource, DataSourceReader, DataSourceStreamReader, InputPartition

from quotemill.session import ship_code

FETCH_SCHEMA = (
    "poll_id string, collector string, lane string, chunk int, vs_currency string, requested_ids array<string>, "
    "poll_ts timestamp, http_status int, error string, body string"
)
SOURCE_SCHEMA = "poll_ts timestamp, chunk int, requested_ids array<string>, http_status int, error string, body string"


def fetch(endpoint: str, ids: list[str], vs_currency: str = "usd", timeout: float = 10.0) -> tuple[int | None, str | None, str | None]:
    """One request for ``ids``; returns (status, body, error). A timeout gives
    status None. HTTP errors keep their status and body."""
    url = endpoint
    if urllib.parse.urlparse(endpoint).scheme in ("http", "https"):
        query = urllib.parse.urlencode({"vs_currency": vs_currency, "ids": ",".join(ids)})
        url = f"{endpoint}{'&' if '?' in endpoint else '?'}{query}"
    try:
        with urllib.request.urlopen(url, timeout=timeout) as resp:
            return getattr(resp, "status", None) or 200, resp.read().decode("utf-8", "replace"), None
    except urllib.error.HTTPError as exc:
        return exc.code, exc.read().decode("utf-8", "replace"), str(exc)
    except (TimeoutError, urllib.error.URLError, OSError) as exc:
        return None, None, str(exc)


def watchlist_chunks(watchlist: DataFrame, at=None, chunk_size: int = 50) -> DataFrame:
    """Request chunks: the ids active at ``at`` (default: never removed) per
    collector lane, in list order, ``chunk_size`` per chunk."""
    wl = watchlist.dropDuplicates(["collector", "lane", "asset_id"])
    if at is None:
        wl = wl.where(F.col("removed_at").isNull())
    else:
        t = F.lit(at).cast("timestamp")
        wl = wl.where((F.col("added_at") <= t) & (F.col("removed_at").isNull() | (t < F.col("removed_at"))))
    w = Window.partitionBy("collector", "lane").orderBy("position", "asset_id")
    ranked = wl.withColumn("chunk", F.floor((F.row_number().over(w) - 1) / chunk_size).cast("int"))
    return ranked.groupBy("collector", "lane", "chunk", "vs_currency").agg(
        F.sort_array(F.collect_list(F.struct("position", "asset_id"))).alias("_ids")
    ).select("collector", "lane", "chunk", "vs_currency", F.col("_ids.asset_id").alias("requested_ids"))


def request_id(collector: str, lane: str, sent: dt.datetime) -> str:
    """A poll id with the time of the request, as in the poll log. Requests of one
    second differ in the random part behind it."""
    return f"{collector}-{lane[:1]}-{sent:%Y-%m-%d-%H-%M-%S}-{uuid.uuid4().hex}"


def fetch_chunks(
    chunks: DataFrame, endpoint: str, timeout: float = 10.0, tasks: int = 32, transport: Callable = fetch
) -> DataFrame:
    """Send one request per chunk from the executors, spread over ``tasks`` tasks;
    one row per response, with an id of its own.

    ``{collector}`` in ``endpoint`` stands for the collector's name. ``transport``
    sends a request; it is called as ``fetch`` is. Reading the result
    again sends the requests again, so store it before using it twice.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            rows = []
            for rec in pdf.itertuples(index=False):
                ids = list(rec.requested_ids)
                sent = dt.datetime.now(dt.timezone.utc)
                status, body, error = transport(endpoint.replace("{collector}", rec.collector), ids, rec.vs_currency, timeout)
                rows.append((request_id(rec.collector, rec.lane, sent), rec.collector, rec.lane, rec.chunk, rec.vs_currency, ids, sent, status, error, body))
            yield pd.DataFrame(rows, columns=[
                "poll_id", "collector", "lane", "chunk", "vs_currency", "requested_ids", "poll_ts", "http_status", "error", "body",
            ]).astype({"http_status": "Int32"})

    ship_code(chunks.sparkSession)
    return chunks.repartition(tasks, "collector", "lane", "chunk").mapInPandas(run, FETCH_SCHEMA)


class _Chunk(InputPartition):
    def __init__(self, index: int, ids: list[str]):
        self.index = index
        self.ids = ids


class _Reader(DataSourceReader):
    def __init__(self, options: dict):
        self.ids = [i for i in options.get("ids", "").split(",") if i]
        self.size = int(options.get("chunk_size", "50"))
        self.endpoint = options["endpoint"]
        self.currency = options.get("vs_currency", "usd")
        self.timeout = float(options.get("timeout", "10"))

    def partitions(self):
        return [_Chunk(i, self.ids[s:s + self.size]) for i, s in enumerate(range(0, len(self.ids), self.size))]

    def read(self, partition: _Chunk):
        sent = dt.datetime.now(dt.timezone.utc)
        status, body, error = fetch(self.endpoint, partition.ids, self.currency, self.timeout)
        yield (sent, partition.index, partition.ids, status, error, body)


class _Tick(InputPartition):
    def __init__(self, tick: int, index: int, ids: list[str]):
        self.tick = tick
        self.index = index
        self.ids = ids


class _StreamReader(DataSourceStreamReader):
    """A poll per timer tick: the offset is the tick number (``interval``
    seconds since the epoch); each micro-batch polls once, for its latest tick,
    one partition per chunk. Missed ticks are not polled late: a quote poll
    describes the moment it is made."""

    def __init__(self, options: dict):
        self.batch = _Reader(options)
        self.interval = float(options.get("interval", "600"))

    def _now(self) -> int:
        return int(time.time() // self.interval)

    def initialOffset(self) -> dict:
        return {"tick": self._now() - 1}

    def latestOffset(self) -> dict:
        return {"tick": self._now()}

    def partitions(self, start: dict, end: dict):
        if end["tick"] <= start["tick"]:
            return []
        return [_Tick(end["tick"], c.index, c.ids) for c in self.batch.partitions()]

    def read(self, partition: _Tick):
        sent = dt.datetime.now(dt.timezone.utc)
        status, body, error = fetch(self.batch.endpoint, partition.ids, self.batch.currency, self.batch.timeout)
        yield (sent, partition.index, partition.ids, status, error, body)

    def commit(self, end: dict) -> None:
        return None


class MarketQuotesSource(DataSource):
    """``spark.read.format("market_quotes").option("ids", "a,b").option("endpoint", url)``;
    ``spark.readStream`` with the same options and ``interval`` (seconds) polls on a timer."""

    @classmethod
    def name(cls) -> str:
        return "market_quotes"

    def schema(self) -> str:
        return SOURCE_SCHEMA

    def reader(self, schema) -> DataSourceReader:
        return _Reader(self.options)

    def streamReader(self, schema) -> DataSourceStreamReader:
        return _StreamReader(self.options)


def register(spark) -> None:
    spark.dataSource.register(MarketQuotesSource)

