"""Live ingest: poll the provider for the current watchlist and land the responses.

One call does what a collector does on every timer tick. Responses are stored as
they arrive, before anything else reads them, so no request is sent twice. Then
they land as polls of the log do: one raw object for each successful response.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotemill.functions import json_body as jb
from quotemill.plans.ingest import ingest
from quotemill.session import use_utc, work_dir
from quotemill.sinks.zones import read_raw_zone
from quotemill.sources.market_poll import fetch, fetch_chunks, watchlist_chunks


def poll_and_land(
    watchlist: DataFrame, endpoint: str, raw_root: str, chunk_size: int = 50, timeout: float = 10.0, transport: Callable = fetch
) -> DataFrame:
    """Request quotes for every id that is on ``watchlist`` now and land the responses.

    Returns one row per request: ``poll_id``, ``collector``, ``lane``,
    ``requested_ids``, ``poll_ts``, ``status`` (200 if the response landed, else
    500), ``location`` of the raw object and ``error``. A failed request lands
    nothing and doesn't stop the others.
    """
    spark = use_utc(watchlist.sparkSession)
    arrived = f"{work_dir(spark, 'live_polls')}/responses"
    fetch_chunks(watchlist_chunks(watchlist, chunk_size=chunk_size), endpoint, timeout, transport=transport).write.parquet(arrived)
    polls = spark.read.parquet(arrived)
    landed = ingest(polls, raw_root)
    return polls.select("poll_id", "collector", "lane", "requested_ids", "poll_ts").join(landed, "poll_id")


def landed_prices(requests: DataFrame, raw_root: str) -> DataFrame:
    """What became of every asset that ``requests`` (from ``poll_and_land``) asked for.

    One row per ``collector``, ``lane`` and ``asset_id``: ``poll_id``, ``status`` and
    ``error`` of its request, and ``price_usd`` as the raw zone has it, null where the
    response doesn't hold the asset. Only objects of these requests' days are read.
    """
    asked = requests.select("collector", "lane", F.explode("requested_ids").alias("asset_id"), "poll_id", "status", "error")
    days = [row.day for row in requests.where("status = 200").select(F.to_date("poll_ts").cast("string").alias("day")).distinct().collect()]
    if not days:
        return asked.withColumn("price_usd", F.lit(None).cast("double"))
    objects = read_raw_zone(requests.sparkSession, raw_root, days)
    objects = objects.join(requests.select("poll_id"), "poll_id", "left_semi")
    elements = objects.select("poll_id", F.explode(jb.body_elements("body")).alias("element"))
    quote = jb.parse_element(F.col("element"))
    prices = elements.select("poll_id", quote["id"].alias("asset_id"), quote["current_price"].cast("double").alias("price_usd"))
    return asked.join(prices.groupBy("poll_id", "asset_id").agg(F.max("price_usd").alias("price_usd")), ["poll_id", "asset_id"], "left").select(
        "collector", "lane", "asset_id", "poll_id", "status", "error", "price_usd"
    )
