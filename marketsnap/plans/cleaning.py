"""The markets history as clean, typed rows, with the unusable ones set aside."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketsnap.functions import DOLLAR_QUOTES, batch_second_utc, norm_key, num
from marketsnap.plans import sqltext as q
from marketsnap.schemas import STAMP
from marketsnap.sources.tables import RawTables

CLEAN, UNUSABLE = "clean_markets", "unusable_markets"


def unusable_reason() -> Column:
    """Why a raw markets row cannot be used, the first reason that applies; null for a usable row."""
    missing = [F.when(F.col(c).isNull(), f"no {c}") for c in ("exchangeId", "baseId", "quoteId", "priceQuote")]
    return F.coalesce(*missing, F.when(num("priceQuote").isNull(), "price is no number"),
                      F.when(num("priceQuote") <= 0, "price is not above 0"))


def clean_markets(raw: RawTables) -> DataFrame:
    """One row for each batch, exchange, asset and quote with usable market rows, and its price in USD.

    The newest row tells price and volume (ties: the larger volume, then the lower price); `low` and
    `high` span all rows.  Dollar equivalents are worth one dollar, other quotes the greatest price
    of that asset in the same batch; without one the USD price is NULL.
    """
    pair = ["batch_second", "exchange_key", "asset_key", "quote_key"]
    rows = raw.markets.where(unusable_reason().isNull()).select(
        batch_second_utc(STAMP).alias("batch_second"), norm_key("exchangeId").alias("exchange_key"), norm_key("baseId").alias("asset_key"),
        norm_key("quoteId").alias("quote_key"), num("priceQuote").alias("price"), num("volumeUsd24Hr").alias("volume"), F.col(STAMP).alias("at"))
    newest = F.max_by(F.struct("price", "volume"), F.struct("at", "volume", -F.col("price")))
    pairs = rows.groupBy(*pair).agg(newest.alias("newest"), F.min("price").alias("low"), F.max("price").alias("high"), F.count(F.lit(1)).alias("rows"))
    worth = (raw.assets.select(batch_second_utc(STAMP).alias("batch_second"), norm_key("id").alias("rate_key"), num("priceUsd").alias("usd"))
             .where((F.col("usd") > 0) & F.col("rate_key").isNotNull()).groupBy("batch_second", "rate_key").agg(F.max("usd").alias("usd")))
    # Most rows have a dollar quote and need no rate; a key of their own spreads them over the join's tasks.
    is_dollar = F.col("quote_key").isin(*DOLLAR_QUOTES)
    rate_key = F.when(is_dollar, F.concat_ws(" ", "exchange_key", "asset_key")).otherwise(F.col("quote_key"))
    price = F.col("newest.price")
    return (pairs.withColumn("rate_key", rate_key).join(worth, ["batch_second", "rate_key"], "left")
            .select(*pair, price.alias("price"), "low", "high", F.col("newest.volume").alias("volume"), "rows",
                    (price * F.when(is_dollar, 1.0).otherwise(F.col("usd"))).alias("price_usd")))


def write_clean_markets(raw: RawTables, root: str) -> DataFrame:
    """Write the clean rows, partitioned by day, and the unusable ones with their reason below `root`; returns the clean rows."""
    clean = clean_markets(raw)
    # By ranges, so that a day with many rows is written by several tasks, and each task writes few days.
    (clean.withColumn("day", F.to_date("batch_second")).repartitionByRange("day", "batch_second", "asset_key", "exchange_key")
     .write.partitionBy("day").parquet(f"{root}/{CLEAN}"))
    raw.markets.withColumn("reason", unusable_reason()).where("reason is not null").write.parquet(f"{root}/{UNUSABLE}")
    return raw.markets.sparkSession.read.schema(clean.schema).parquet(f"{root}/{CLEAN}").select(*clean.columns)


# --- the same result as SQL (DuckDB) ----------------------------------------------------

CLEAN_MARKET_HISTORY_SQL = f"""
WITH m AS (
  SELECT {q.second('processado_em')} AS s, {q.norm('exchangeId')} AS e, {q.norm('baseId')} AS b, {q.norm('quoteId')} AS k,
         {q.num('priceQuote')} AS p, {q.num('volumeUsd24Hr')} AS v, processado_em AS t
  FROM tb_markets WHERE exchangeId IS NOT NULL AND baseId IS NOT NULL AND quoteId IS NOT NULL
),
r AS (
  SELECT *, row_number() OVER (PARTITION BY s, e, b, k ORDER BY t DESC, v DESC NULLS LAST, p) AS n,
         min(p) OVER w AS low, max(p) OVER w AS high, count(*) OVER w AS c
  FROM m WHERE p > 0 WINDOW w AS (PARTITION BY s, e, b, k)
),
u AS (SELECT {q.second('processado_em')} AS s, {q.norm('id')} AS k, max({q.num('priceUsd')}) AS usd
      FROM tb_assets WHERE {q.num('priceUsd')} > 0 GROUP BY 1, 2)
SELECT r.s AS batch_second, e AS exchange_key, b AS asset_key, r.k AS quote_key, p AS price, low, high, v AS volume, c AS rows,
       CASE WHEN r.k IN ({q.DOLLARS}) THEN p ELSE p * usd END AS price_usd
FROM r LEFT JOIN u ON u.s = r.s AND u.k = r.k WHERE n = 1
"""
