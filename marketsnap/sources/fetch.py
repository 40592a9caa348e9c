"""Fetching the three feeds on executors and landing the responses.

A run requests the assets and exchanges feeds, then one markets request per asset id taken
from the assets response it just fetched (never a second assets request).  Requests are rows
of a DataFrame; the fetch runs in `mapInPandas`, so concurrency is bounded by the number of
partitions and no response passes through the driver.  Every response is landed with its
status (NULL on timeout) before anything parses it, because tasks can be retried.

Two fetchers share one output schema: `http_fetcher` calls the API; `replay_fetcher` answers
from responses already landed (for backfills and tests).
"""

from __future__ import annotations

import datetime as dt
import http.client
import urllib.error
import urllib.request
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketsnap.functions import norm_key
from marketsnap.plans.ingest import feed_rows, run_flags
from marketsnap.schemas import PAYLOAD_SCHEMA

REQUEST_SCHEMA = "feed string, request_url string, run_ts timestamp, asset_id string"
RESPONSE_COLUMNS = ["feed", "request_url", "run_ts", "asset_id", "http_status", "fetched_at", "body"]
RESPONSE_SCHEMA = ("feed string, request_url string, run_ts timestamp, asset_id string, http_status int, "
                   "fetched_at timestamp, body string")

Fetcher = Callable[[DataFrame], DataFrame]


def _limited(limit: int | None, mark: str) -> str:
    return "" if limit is None else f"{mark}limit={limit}"


def feed_requests(spark: SparkSession, base_url: str, run_ts: dt.datetime,
                  assets_limit: int | None = 20, exchanges_limit: int | None = 150) -> DataFrame:
    """The run's first two requests: the assets and exchanges feeds (None: no limit asked for)."""
    base = base_url.rstrip("/")
    return spark.createDataFrame([
        ("assets", f"{base}/assets{_limited(assets_limit, '?')}", run_ts, None),
        ("exchanges", f"{base}/exchanges{_limited(exchanges_limit, '?')}", run_ts, None),
    ], REQUEST_SCHEMA)


def markets_requests(assets_responses: DataFrame, base_url: str, markets_limit: int | None = 10) -> DataFrame:
    """One markets request per asset id found in the fetched assets responses (None: no limit asked for)."""
    base = base_url.rstrip("/")
    ids = feed_rows(assets_responses, "assets").select(F.col("id").alias("asset_id"), F.col("processado_em").alias("run_ts")).where(
        F.col("asset_id").isNotNull()).distinct()
    url = F.concat(F.lit(f"{base}/markets?baseId="), F.url_encode("asset_id"), F.lit(_limited(markets_limit, "&")))
    return ids.select(F.lit("markets").alias("feed"), url.alias("request_url"), "run_ts", "asset_id")


def requested_asset(url: str) -> Column:
    """The asset id that a markets URL asks for; null if it names none."""
    return F.when(F.col(url).rlike("[?&]baseId="), F.try_url_decode(F.regexp_extract(url, r"[?&]baseId=([^&]*)", 1)))


def http_fetcher(token: str | None = None, timeout: float = 30.0, partitions: int = 8,
                 opener: Callable[[], urllib.request.OpenerDirector] = urllib.request.build_opener) -> Fetcher:
    """Fetch over HTTP on executors.  The token travels in the task closure only (never in a
    column, a URL or a plan); every request has a timeout; non-200 answers are kept, and a
    connection cut off midway counts as one without an answer.  `partitions` is the number of
    requests under way at a time.  `opener` is called once in each task and makes what opens the URLs,
    for proxies, cookies or handlers of one's own."""

    def fetch_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        headers = {"Authorization": f"Bearer {token}"} if token else {}
        director = opener()
        for batch in batches:
            out = []
            for row in batch.itertuples(index=False):
                status, body = None, None
                try:
                    req = urllib.request.Request(row.request_url, headers=headers)
                    with director.open(req, timeout=timeout) as resp:
                        # Non-HTTP sources (file: URLs of a local mirror) carry no status.
                        status = getattr(resp, "status", None) or 200
                        body = resp.read().decode("utf-8", errors="replace")
                except urllib.error.HTTPError as err:
                    status, body = err.code, err.read().decode("utf-8", errors="replace")
                except (OSError, http.client.HTTPException):
                    status, body = None, None
                out.append((row.feed, row.request_url, row.run_ts, row.asset_id, status,
                            pd.Timestamp.now(tz="UTC"), body))
            yield pd.DataFrame(out, columns=RESPONSE_COLUMNS)

    def fetch(requests: DataFrame) -> DataFrame:
        return requests.repartition(partitions).mapInPandas(fetch_batches, RESPONSE_SCHEMA)

    return fetch


def replay_fetcher(landed: DataFrame) -> Fetcher:
    """Answer requests from landed responses: the earliest landed response of the same run
    and feed (and, for markets, the same asset id taken from its URL)."""
    answers = landed.select(
        "feed", "run_ts", "http_status", "fetched_at", "body", "payload_id",
        norm_key(F.url_decode(F.regexp_extract("request_url", r"[?&]baseId=([^&]*)", 1))).alias("asset_key"))
    first = Window.partitionBy("feed", "run_ts", "asset_key").orderBy("fetched_at", "payload_id")
    answers = answers.withColumn("n", F.row_number().over(first)).where(F.col("n") == 1).drop("n", "payload_id")

    def fetch(requests: DataFrame) -> DataFrame:
        keyed = requests.withColumn("asset_key", F.when(F.col("feed") == "markets", norm_key("asset_id"))
                                    .otherwise(F.lit("")))
        answered = answers.withColumn("asset_key", F.coalesce("asset_key", F.lit("")))
        return keyed.join(answered, ["feed", "run_ts", "asset_key"], "inner").select(*RESPONSE_COLUMNS)

    return fetch


def land(responses: DataFrame, landing: str) -> DataFrame:
    """Write responses below `landing`; returns all that is landed there."""
    out = responses.select(
        F.xxhash64("run_ts", "request_url", "fetched_at").alias("payload_id"),
        "feed", "request_url", "http_status", "fetched_at", "run_ts", "body")
    out.write.mode("append").parquet(landing)
    return responses.sparkSession.read.schema(PAYLOAD_SCHEMA).parquet(landing)


def fetch_in_turn(fetcher: Fetcher, addresses: DataFrame, base_url: str, run_ts: dt.datetime, landing: str) -> DataFrame:
    """Fetch one run feed by feed from the API's addresses (feed, request_url); returns its landed responses.

    A failed assets or exchanges response ends the run before the next feed.  Each asset found is
    requested at every markets address that names it, else at its usual address below `base_url`,
    however many assets there are.
    """
    known = addresses.select("feed", "request_url").distinct()
    for feed in ("assets", "exchanges"):
        requests = known.where(F.col("feed") == feed).select(
            "feed", "request_url", F.lit(run_ts).alias("run_ts"), F.lit(None).cast("string").alias("asset_id"))
        landed = land(fetcher(requests), landing).where(F.col("run_ts") == F.lit(run_ts))
        if not run_flags(landed).where(f"{feed}_failed").isEmpty():
            return landed
    usual = markets_requests(landed.where("feed = 'assets'"), base_url, None)
    named = known.where("feed = 'markets'").select(requested_asset("request_url").alias("asset_id"), F.col("request_url").alias("address"))
    requests = usual.join(named, "asset_id", "left").select(
        "feed", F.coalesce("address", "request_url").alias("request_url"), "run_ts", "asset_id")
    return land(fetcher(requests), landing).where(F.col("run_ts") == F.lit(run_ts))


def fetch_run(spark: SparkSession, fetcher: Fetcher, base_url: str, run_ts: dt.datetime,
              landing: str, markets_limit: int | None = 10, assets_limit: int | None = 20,
              exchanges_limit: int | None = 150) -> DataFrame:
    """Fetch one run's three feeds and land every response below `landing`; returns them.

    The limits are passed on to the API as the most records to return; None asks for no limit.

    Responses are written before they are used: the markets requests are built from the
    landed assets responses, so a retried task never changes which ids are requested.
    """
    first = land(fetcher(feed_requests(spark, base_url, run_ts, assets_limit, exchanges_limit)), landing)
    assets = first.where((F.col("feed") == "assets") & (F.col("run_ts") == F.lit(run_ts)))
    return land(fetcher(markets_requests(assets, base_url, markets_limit)), landing).where(F.col("run_ts") == F.lit(run_ts))
