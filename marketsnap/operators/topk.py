"""Top-k selections that mirror the feed's request limits."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketsnap.functions import norm_key, num
from marketsnap.operators.snapshot import in_second, newest_second_micros
from marketsnap.schemas import MARKET_FIELDS, STAMP


def top_assets_by_market_cap(assets: DataFrame, n: int | None = 20, second: int | None = None) -> DataFrame:
    """The `n` largest assets of a batch by market cap (NULL last, ties by key, NULL key last);
    position 1..n.

    A global order with a limit plans as a top-k (each task keeps n rows), so nothing but
    n rows per task reaches the final sort.
    """
    second = newest_second_micros(assets) if second is None else second
    if second is None:
        return assets.sparkSession.createDataFrame([], "position int, asset_key string, market_cap double")
    per_asset = (
        in_second(assets, second)
        .select(norm_key("id").alias("asset_key"), num("marketCapUsd").alias("cap"))
        .groupBy("asset_key").agg(F.max("cap").alias("market_cap"))
    )
    order = [F.col("market_cap").desc_nulls_last(), F.col("asset_key").asc_nulls_last()]
    ordered = per_asset.orderBy(*order)
    if n is not None:
        ordered = ordered.limit(n)
    w = Window.orderBy(*order)
    return ordered.select(F.row_number().over(w).cast("int").alias("position"), "asset_key", "market_cap")


def top_exchanges_by_rank(exchanges: DataFrame, n: int | None = 150) -> DataFrame:
    """The first `n` exchanges of the newest exchanges batch by listed rank (NULL last)."""
    second = newest_second_micros(exchanges)
    if second is None:
        return exchanges.sparkSession.createDataFrame([], "position int, exchange_key string, rank_value double")
    per_exchange = (
        in_second(exchanges, second)
        .select(norm_key("exchangeId").alias("exchange_key"), num("rank").alias("r"))
        .groupBy("exchange_key").agg(F.min("r").alias("rank_value"))
    )
    order = [F.col("rank_value").asc_nulls_last(), F.col("exchange_key").asc_nulls_last()]
    ordered = per_exchange.orderBy(*order)
    if n is not None:
        ordered = ordered.limit(n)
    return ordered.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("position"),
                          "exchange_key", "rank_value")


def top_markets_per_asset(markets: DataFrame, n: int = 10, second: int | None = None,
                          keep_rows: bool = False) -> DataFrame:
    """Each asset's `n` highest-volume markets in a markets batch second (any quote).

    Ties: exchange key, quote key, price text (NULL last).  `row_number() <= n` plans as a window group
    limit, so a hot asset is cut to n rows per task before its shuffle.  With `keep_rows`
    the raw market columns are kept (to feed the route builder).
    """
    second = newest_second_micros(markets) if second is None else second
    if second is None:
        return markets.sparkSession.createDataFrame(
            [], "asset_key string, position int, exchange_key string, quote_key string, volume double, price_text string")
    rows = in_second(markets, second).select(
        *([F.col(c) for c in MARKET_FIELDS + [STAMP]] if keep_rows else []),
        norm_key("baseId").alias("asset_key"),
        norm_key("exchangeId").alias("exchange_key"),
        norm_key("quoteId").alias("quote_key"),
        num("volumeUsd24Hr").alias("volume"),
        F.col("priceQuote").alias("price_text"),
    )
    w = Window.partitionBy("asset_key").orderBy(
        F.col("volume").desc_nulls_last(), F.col("exchange_key").asc_nulls_last(),
        F.col("quote_key").asc_nulls_last(), F.col("price_text").asc_nulls_last())
    ranked = rows.withColumn("position", F.row_number().over(w).cast("int")).where(F.col("position") <= n)
    if keep_rows:
        return ranked
    return ranked.select("asset_key", "position", "exchange_key", "quote_key", "volume", "price_text")
