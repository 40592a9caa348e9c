"""Market statistics over batches: price dispersion, premiums, volume shares, quote mix,
coverage, listing spans, cross-feed checks and approximate counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketsnap.functions import (
    DOLLAR_QUOTES,
    batch_second_utc,
    hours_between,
    is_dollar_quote,
    norm_key,
    num,
)
from marketsnap.operators.snapshot import in_second, micros_to_datetime, newest_second_micros
from marketsnap.plans import sqltext as q
from marketsnap.schemas import STAMP
from marketsnap.sources.tables import RawTables


def priced_dollar_markets(markets: DataFrame) -> DataFrame:
    """Dollar-quoted market rows with a readable positive price, keyed by batch second."""
    return (markets.where(is_dollar_quote("quoteId"))
            .select(batch_second_utc(STAMP).alias("batch_second"), norm_key("baseId").alias("asset_key"),
                    norm_key("exchangeId").alias("exchange_key"), num("priceQuote").alias("price"))
            .where(F.col("price") > 0))


def asset_price_dispersion(raw: RawTables) -> DataFrame:
    """Per batch second and asset: spread of dollar-quoted prices across its markets."""
    return priced_dollar_markets(raw.markets).groupBy("batch_second", "asset_key").agg(
        F.count(F.lit(1)).alias("markets"),
        F.min("price").alias("min_price"), F.max("price").alias("max_price"),
        F.avg("price").alias("mean_price"), F.stddev_samp("price").alias("stddev_price"),
    ).withColumn("spread", F.col("max_price") / F.col("min_price") - 1.0)


RANGES_PER_DOUBLING = 256  # a price range spans about 0.3 %


def batch_medians(rows: DataFrame, group: tuple[str, ...] = ("batch_second", "asset_key")) -> DataFrame:
    """Exact median price and number of markets per batch second and asset, or another group
    (mean of the two middle values for an even count).  A NULL in the group is a value like others.

    No task holds all prices of an asset: equal prices are counted first, then the prices in
    each narrow range; only the ranges that the middle ranks fall into are put in order.
    """
    # As one struct, the group also joins where a part of it is NULL.
    names, group = group, ["of"]
    prices = (rows.groupBy(F.struct(*names).alias("of"), "price").agg(F.count(F.lit(1)).alias("n"))
              .withColumn("range", F.floor(F.log2("price") * RANGES_PER_DOUBLING)))
    everything = Window.partitionBy(*group)
    ranges = (prices.groupBy(*group, "range").agg(F.sum("n").alias("in_range"))
              .withColumn("markets", F.sum("in_range").over(everything))
              .withColumn("before", F.sum("in_range").over(everything.orderBy("range")) - F.col("in_range")))
    lower, upper = F.floor((F.col("markets") - 1) / 2), F.floor(F.col("markets") / 2)
    middle = ranges.where((F.col("before") <= upper) & (F.col("before") + F.col("in_range") > lower))
    last = F.col("before") + F.sum("n").over(Window.partitionBy(*group, "range").orderBy("price"))

    def half(rank):
        return F.when((F.col("last") - F.col("n") <= rank) & (F.col("last") > rank), F.col("price") / 2).otherwise(0.0)

    return (prices.join(middle, [*group, "range"]).withColumn("last", last)
            .groupBy(*group).agg(F.sum(half(lower) + half(upper)).alias("median"), F.first("markets").alias("markets"))
            .select("of.*", "median", "markets"))


def exchange_price_premium(raw: RawTables) -> DataFrame:
    """How far each exchange's dollar prices sit from the per-batch median of the same asset."""
    rows = priced_dollar_markets(raw.markets)
    asset = F.struct("batch_second", "asset_key").alias("of")  # joins rows without an asset id, too
    medians = batch_medians(rows).select(asset, "median")
    premium = rows.select("exchange_key", "price", asset).join(medians, "of").select(
        "exchange_key", (F.col("price") / F.col("median") - 1.0).alias("premium"))
    return premium.where(F.col("exchange_key").isNotNull()).groupBy("exchange_key").agg(
        F.count(F.lit(1)).alias("market_rows"),
        F.avg("premium").alias("avg_premium"),
        F.avg(F.when(F.col("premium") > 0, 1.0).otherwise(0.0)).alias("above_share"),
    )


def implied_quote_values(raw: RawTables) -> DataFrame:
    """What one unit of each quote asset was worth in USD per batch, by the assets that trade against it.

    Each asset values a quote at its own USD price over its median price in that quote; the median over
    the assets counts.  `peg_gap` tells how far a dollar equivalent was from one dollar.
    """
    prices = (raw.assets.select(batch_second_utc(STAMP).alias("batch_second"), norm_key("id").alias("asset_key"), num("priceUsd").alias("p"))
              .where((F.col("p") > 0) & F.col("asset_key").isNotNull()).groupBy("batch_second", "asset_key").agg(F.max("p").alias("asset_price")))
    quotes = (raw.markets.select(batch_second_utc(STAMP).alias("batch_second"), norm_key("baseId").alias("asset_key"),
                                 norm_key("quoteId").alias("quote_key"), num("priceQuote").alias("price"))
              .where((F.col("price") > 0) & F.col("asset_key").isNotNull() & F.col("quote_key").isNotNull()))
    values = (batch_medians(quotes, ("batch_second", "asset_key", "quote_key")).join(prices, ["batch_second", "asset_key"])
              .select("batch_second", "quote_key", (F.col("asset_price") / F.col("median")).alias("price")))
    return batch_medians(values, ("batch_second", "quote_key")).select(
        "batch_second", "quote_key", F.col("markets").alias("assets"), F.col("median").alias("usd_value"),
        F.when(F.col("quote_key").isin(*DOLLAR_QUOTES), F.col("median") - 1.0).alias("peg_gap"))


def cross_feed_price_check(raw: RawTables) -> DataFrame:
    """Per batch second and asset: the assets feed's USD price against the median market price."""
    asset_prices = (raw.assets.select(batch_second_utc(STAMP).alias("batch_second"),
                                      norm_key("id").alias("asset_key"), num("priceUsd").alias("p"))
                    .groupBy("batch_second", "asset_key").agg(F.max("p").alias("asset_price"))
                    .where(F.col("asset_price") > 0))
    markets = batch_medians(priced_dollar_markets(raw.markets)).withColumnRenamed("median", "market_median")
    return asset_prices.join(markets, ["batch_second", "asset_key"], "inner").select(
        "batch_second", "asset_key", "asset_price", "market_median", "markets",
        (F.col("asset_price") / F.col("market_median") - 1.0).alias("deviation"))


def vwap_deviation(raw: RawTables) -> DataFrame:
    """Per asset of the newest assets batch: its dollar prices against its reported VWAP."""
    second = newest_second_micros(raw.assets)
    if second is None:
        return raw.assets.sparkSession.createDataFrame(
            [], "asset_key string, vwap double, markets bigint, min_dev double, max_dev double, mean_abs_dev double")
    vwaps = (in_second(raw.assets, second).select(norm_key("id").alias("asset_key"), num("vwap24Hr").alias("v"))
             .groupBy("asset_key").agg(F.max("v").alias("vwap")).where(F.col("vwap") > 0))
    rows = priced_dollar_markets(in_second(raw.markets, second))
    dev = rows.join(vwaps, "asset_key", "inner").withColumn("dev", F.col("price") / F.col("vwap") - 1.0)
    return dev.groupBy("asset_key").agg(
        F.first("vwap").alias("vwap"), F.count(F.lit(1)).alias("markets"),
        F.min("dev").alias("min_dev"), F.max("dev").alias("max_dev"), F.avg(F.abs("dev")).alias("mean_abs_dev"))


def exchange_volume_share(raw: RawTables) -> DataFrame:
    """Per batch second: each exchange's share of dollar-quoted market volume."""
    per = (raw.markets.where(is_dollar_quote("quoteId"))
           .select(batch_second_utc(STAMP).alias("batch_second"), norm_key("exchangeId").alias("exchange_key"),
                   num("volumeUsd24Hr").alias("v"))
           .where(F.col("exchange_key").isNotNull())
           .groupBy("batch_second", "exchange_key")
           .agg(F.count(F.lit(1)).alias("markets"), F.coalesce(F.sum("v"), F.lit(0.0)).alias("volume")))
    total = F.sum("volume").over(Window.partitionBy("batch_second"))
    return per.withColumn("share", F.when(total != 0, F.col("volume") / total))


def quote_mix(raw: RawTables) -> DataFrame:
    """Per batch second: markets per quote asset, their share, and whether it is a dollar."""
    per = (raw.markets.select(batch_second_utc(STAMP).alias("batch_second"), norm_key("quoteId").alias("quote_key"))
           .groupBy("batch_second", "quote_key").agg(F.count(F.lit(1)).alias("markets")))
    total = F.sum("markets").over(Window.partitionBy("batch_second"))
    return per.select("batch_second", "quote_key", "markets", (F.col("markets") / total).alias("share"),
                      F.coalesce(F.col("quote_key").isin(*DOLLAR_QUOTES), F.lit(False)).alias("is_dollar"))


def asset_exchange_coverage(raw: RawTables) -> DataFrame:
    """Per asset of the newest markets batch: exchanges, quotes, dollar and other rows."""
    second = newest_second_micros(raw.markets)
    if second is None:
        return raw.markets.sparkSession.createDataFrame(
            [], "asset_key string, exchanges bigint, quotes bigint, dollar_rows bigint, other_rows bigint")
    rows = in_second(raw.markets, second).select(
        norm_key("baseId").alias("asset_key"), norm_key("exchangeId").alias("exchange_key"),
        norm_key("quoteId").alias("quote_key")).where(F.col("asset_key").isNotNull())
    dollar = F.coalesce(F.col("quote_key").isin(*DOLLAR_QUOTES), F.lit(False))
    return rows.groupBy("asset_key").agg(
        F.countDistinct("exchange_key").alias("exchanges"), F.countDistinct("quote_key").alias("quotes"),
        F.count(F.when(dollar, 1)).alias("dollar_rows"), F.count(F.when(~dollar, 1)).alias("other_rows"))


def market_pair_spans(raw: RawTables) -> DataFrame:
    """When each (exchange, base, quote) pair was listed, in how many batches, and if it still is."""
    newest = newest_second_micros(raw.markets)
    newest_lit = (F.lit(micros_to_datetime(newest).replace(tzinfo=None)).cast("timestamp_ntz")
                  if newest is not None else F.lit(None).cast("timestamp_ntz"))
    rows = (raw.markets.select(norm_key("exchangeId").alias("exchange_key"), norm_key("baseId").alias("asset_key"),
                               norm_key("quoteId").alias("quote_key"), batch_second_utc(STAMP).alias("s"))
            .where(F.col("exchange_key").isNotNull() & F.col("asset_key").isNotNull() & F.col("quote_key").isNotNull()))
    per_second = rows.groupBy("exchange_key", "asset_key", "quote_key", "s").agg(F.count(F.lit(1)).alias("n"))
    return per_second.groupBy("exchange_key", "asset_key", "quote_key").agg(
        F.min("s").alias("first_seen"), F.max("s").alias("last_seen"), F.count(F.lit(1)).alias("batches"),
        F.sum("n").alias("rows"),
    ).withColumn("active", F.col("last_seen") == newest_lit)


def unmatched_market_assets(raw: RawTables) -> DataFrame:
    """Markets whose asset has no assets row in the same batch second (routes drop them)."""
    asset_keys = raw.assets.select(batch_second_utc(STAMP).alias("batch_second"), norm_key("id").alias("asset_key"))
    asset_seconds = asset_keys.select("batch_second").distinct()
    markets = raw.markets.select(batch_second_utc(STAMP).alias("batch_second"), norm_key("baseId").alias("asset_key"),
                                 is_dollar_quote("quoteId").alias("dollar"))
    per = markets.groupBy("batch_second", "asset_key").agg(
        F.count(F.lit(1)).alias("market_rows"), F.count(F.when(F.col("dollar"), 1)).alias("dollar_rows"))
    known = asset_keys.where(F.col("asset_key").isNotNull()).distinct()
    return (per.join(asset_seconds, "batch_second", "left_semi")
            .join(known, ["batch_second", "asset_key"], "left_anti"))


def unknown_exchange_markets(raw: RawTables) -> DataFrame:
    """Exchanges named by markets that the exchanges history never lists."""
    listed = raw.exchanges.select(norm_key("exchangeId").alias("exchange_key")).where(
        F.col("exchange_key").isNotNull()).distinct()
    rows = raw.markets.select(norm_key("exchangeId").alias("exchange_key"), norm_key("baseId").alias("asset_key"),
                              STAMP).where(F.col("exchange_key").isNotNull())
    return rows.join(listed, "exchange_key", "left_anti").groupBy("exchange_key").agg(
        F.count(F.lit(1)).alias("market_rows"), F.countDistinct("asset_key").alias("assets"),
        F.min(STAMP).alias("first_seen"), F.max(STAMP).alias("last_seen"))


def previous_second(probes: DataFrame, events: DataFrame) -> DataFrame:
    """For each probe second, the latest event second strictly before it (NULL if none).

    Both inputs hold one row per batch second (bounded by the schedule), so they are merged
    in one ordered scan.  Columns of `probes` plus `previous`.
    """
    merged = (probes.select("batch_second", F.lit(0).alias("kind"), *[c for c in probes.columns if c != "batch_second"])
              .unionByName(events.select("batch_second", F.lit(1).alias("kind")), allowMissingColumns=True))
    w = Window.orderBy("batch_second", F.col("kind").desc()).rowsBetween(Window.unboundedPreceding, -1)
    return (merged.withColumn("previous", F.max(F.when(F.col("kind") == 1, F.col("batch_second"))).over(w))
            .where(F.col("kind") == 0).drop("kind"))


def _seconds(df: DataFrame) -> DataFrame:
    return df.select(batch_second_utc(STAMP).alias("batch_second")).distinct()


def orphan_market_batches(raw: RawTables) -> DataFrame:
    """Markets batch seconds with no assets row in the same second."""
    per = raw.markets.groupBy(batch_second_utc(STAMP).alias("batch_second")).agg(F.count(F.lit(1)).alias("market_rows"))
    assets = _seconds(raw.assets)
    orphans = per.join(assets, "batch_second", "left_anti")
    return previous_second(orphans, assets).withColumnRenamed("previous", "previous_assets_second").select(
        "batch_second", "market_rows", "previous_assets_second")


def stale_publish_runs(raw: RawTables) -> DataFrame:
    """Exchanges batch seconds without assets: the refined tables were republished from an
    older assets batch."""
    assets = _seconds(raw.assets)
    runs = _seconds(raw.exchanges).join(assets, "batch_second", "left_anti")
    found = previous_second(runs, assets)
    return found.select(
        F.col("batch_second").alias("run_second"), F.col("previous").alias("used_assets_second"),
        hours_between(F.col("batch_second").cast("timestamp"), F.col("previous").cast("timestamp")).alias("stale_hours"))


def approx_distinct_pairs_daily(raw: RawTables, rsd: float = 0.005) -> DataFrame:
    """Rows per UTC day and an approximate count of distinct trading pairs (HyperLogLog++)."""
    rows = raw.markets.select(F.to_date(STAMP).alias("day"), norm_key("exchangeId").alias("e"),
                              norm_key("baseId").alias("b"), norm_key("quoteId").alias("qk"))
    complete = F.col("e").isNotNull() & F.col("b").isNotNull() & F.col("qk").isNotNull()
    return rows.groupBy("day").agg(
        F.count(F.lit(1)).alias("rows"),
        F.approx_count_distinct(F.when(complete, F.struct("e", "b", "qk")), rsd).cast("double").alias("pairs"))


def approx_top_exchanges(raw: RawTables, n: int = 10) -> DataFrame:
    """The exchanges with the most market rows in history.

    Counting per key is an aggregate with map-side combine, so the counts are exact at no
    extra cost; only the n largest reach the final sort.
    """
    counts = (raw.markets.select(norm_key("exchangeId").alias("exchange_key")).where(F.col("exchange_key").isNotNull())
              .groupBy("exchange_key").agg(F.count(F.lit(1)).cast("double").alias("approx_rows")))
    return counts.orderBy(F.col("approx_rows").desc(), "exchange_key").limit(n)


# --- the same results as SQL (DuckDB) ---------------------------------------------------

_PRICED = f"""
WITH r AS (SELECT {q.second('processado_em')} AS batch_second, {q.norm('baseId')} AS asset_key,
                  {q.norm('exchangeId')} AS exchange_key, {q.num('priceQuote')} AS price
           FROM tb_markets WHERE {q.is_dollar('quoteId')} AND {q.num('priceQuote')} > 0)"""

ASSET_PRICE_DISPERSION_SQL = _PRICED + """
SELECT batch_second, asset_key, count(*) AS markets, min(price) AS min_price, max(price) AS max_price,
       avg(price) AS mean_price, stddev_samp(price) AS stddev_price, max(price) / min(price) - 1 AS spread
FROM r GROUP BY 1, 2
"""

EXCHANGE_PRICE_PREMIUM_SQL = _PRICED + """,
m AS (SELECT batch_second, asset_key, median(price) AS med FROM r GROUP BY 1, 2),
p AS (SELECT r.exchange_key, r.price / m.med - 1 AS premium FROM r JOIN m
      ON r.batch_second = m.batch_second AND r.asset_key IS NOT DISTINCT FROM m.asset_key)
SELECT exchange_key, count(*) AS market_rows, avg(premium) AS avg_premium,
       avg(CASE WHEN premium > 0 THEN 1.0 ELSE 0.0 END) AS above_share
FROM p WHERE exchange_key IS NOT NULL GROUP BY 1
"""

IMPLIED_QUOTE_VALUES_SQL = f"""
WITH a AS (SELECT {q.second('processado_em')} AS s, {q.norm('id')} AS k, max({q.num('priceUsd')}) AS usd FROM tb_assets GROUP BY 1, 2),
m AS (SELECT {q.second('processado_em')} AS s, {q.norm('baseId')} AS k, {q.norm('quoteId')} AS quote_key, median({q.num('priceQuote')}) AS price
      FROM tb_markets WHERE {q.num('priceQuote')} > 0 GROUP BY 1, 2, 3)
SELECT s AS batch_second, quote_key, count(*) AS assets, median(usd / price) AS usd_value,
       CASE WHEN quote_key IN ({q.DOLLARS}) THEN median(usd / price) - 1 END AS peg_gap
FROM a JOIN m USING (s, k) WHERE usd > 0 AND quote_key IS NOT NULL GROUP BY 1, 2
"""

CROSS_FEED_PRICE_CHECK_SQL = _PRICED + f""",
a AS (SELECT {q.second('processado_em')} AS batch_second, {q.norm('id')} AS asset_key,
             max({q.num('priceUsd')}) AS asset_price FROM tb_assets GROUP BY 1, 2),
m AS (SELECT batch_second, asset_key, median(price) AS market_median, count(*) AS markets FROM r GROUP BY 1, 2)
SELECT batch_second, asset_key, asset_price, market_median, markets, asset_price / market_median - 1 AS deviation
FROM a JOIN m USING (batch_second, asset_key) WHERE asset_price > 0
"""

VWAP_DEVIATION_SQL = f"""
WITH bs AS (SELECT max({q.second('processado_em')}) AS b FROM tb_assets),
v AS (SELECT {q.norm('id')} AS asset_key, max({q.num('vwap24Hr')}) AS vwap FROM tb_assets, bs
      WHERE {q.second('processado_em')} = bs.b GROUP BY 1),
r AS (SELECT {q.norm('baseId')} AS asset_key, {q.num('priceQuote')} AS price FROM tb_markets, bs
      WHERE {q.second('processado_em')} = bs.b AND {q.is_dollar('quoteId')} AND {q.num('priceQuote')} > 0),
d AS (SELECT asset_key, vwap, price / vwap - 1 AS dev FROM r JOIN v USING (asset_key) WHERE vwap > 0)
SELECT asset_key, any_value(vwap) AS vwap, count(*) AS markets, min(dev) AS min_dev, max(dev) AS max_dev,
       avg(abs(dev)) AS mean_abs_dev
FROM d GROUP BY 1
"""

EXCHANGE_VOLUME_SHARE_SQL = f"""
WITH p AS (SELECT {q.second('processado_em')} AS batch_second, {q.norm('exchangeId')} AS exchange_key,
                  count(*) AS markets, coalesce(sum({q.num('volumeUsd24Hr')}), 0) AS volume
           FROM tb_markets WHERE {q.is_dollar('quoteId')} AND {q.norm('exchangeId')} IS NOT NULL GROUP BY 1, 2)
SELECT batch_second, exchange_key, markets, volume,
       CASE WHEN sum(volume) OVER (PARTITION BY batch_second) <> 0
            THEN volume / sum(volume) OVER (PARTITION BY batch_second) END AS share
FROM p
"""

QUOTE_MIX_SQL = f"""
WITH p AS (SELECT {q.second('processado_em')} AS batch_second, {q.norm('quoteId')} AS quote_key, count(*) AS markets
           FROM tb_markets GROUP BY 1, 2)
SELECT batch_second, quote_key, markets, markets / sum(markets) OVER (PARTITION BY batch_second) AS share,
       coalesce(quote_key IN ({q.DOLLARS}), false) AS is_dollar
FROM p
"""

ASSET_EXCHANGE_COVERAGE_SQL = f"""
WITH ms AS (SELECT max({q.second('processado_em')}) AS b FROM tb_markets),
r AS (SELECT {q.norm('baseId')} AS asset_key, {q.norm('exchangeId')} AS exchange_key, {q.norm('quoteId')} AS quote_key
      FROM tb_markets, ms WHERE {q.second('processado_em')} = ms.b)
SELECT asset_key, count(DISTINCT exchange_key) AS exchanges, count(DISTINCT quote_key) AS quotes,
       count(*) FILTER (WHERE coalesce(quote_key IN ({q.DOLLARS}), false)) AS dollar_rows,
       count(*) FILTER (WHERE NOT coalesce(quote_key IN ({q.DOLLARS}), false)) AS other_rows
FROM r WHERE asset_key IS NOT NULL GROUP BY 1
"""

MARKET_PAIR_SPANS_SQL = f"""
WITH r AS (SELECT {q.norm('exchangeId')} AS exchange_key, {q.norm('baseId')} AS asset_key,
                  {q.norm('quoteId')} AS quote_key, {q.second('processado_em')} AS s FROM tb_markets)
SELECT exchange_key, asset_key, quote_key, min(s) AS first_seen, max(s) AS last_seen,
       count(DISTINCT s) AS batches, count(*) AS rows, max(s) = (SELECT max(s) FROM r) AS active
FROM r WHERE exchange_key IS NOT NULL AND asset_key IS NOT NULL AND quote_key IS NOT NULL GROUP BY 1, 2, 3
"""

UNMATCHED_MARKET_ASSETS_SQL = f"""
WITH a AS (SELECT DISTINCT {q.second('processado_em')} AS batch_second, {q.norm('id')} AS asset_key FROM tb_assets),
m AS (SELECT {q.second('processado_em')} AS batch_second, {q.norm('baseId')} AS asset_key,
             count(*) AS market_rows, count(*) FILTER (WHERE {q.is_dollar('quoteId')}) AS dollar_rows
      FROM tb_markets GROUP BY 1, 2)
SELECT m.* FROM m
WHERE m.batch_second IN (SELECT batch_second FROM a)
  AND NOT EXISTS (SELECT 1 FROM a WHERE a.batch_second = m.batch_second AND a.asset_key = m.asset_key)
"""

UNKNOWN_EXCHANGE_MARKETS_SQL = f"""
SELECT {q.norm('exchangeId')} AS exchange_key, count(*) AS market_rows, count(DISTINCT {q.norm('baseId')}) AS assets,
       min(processado_em) AS first_seen, max(processado_em) AS last_seen
FROM tb_markets
WHERE {q.norm('exchangeId')} IS NOT NULL
  AND {q.norm('exchangeId')} NOT IN (SELECT {q.norm('exchangeId')} FROM tb_exchanges WHERE exchangeId IS NOT NULL)
GROUP BY 1
"""

ORPHAN_MARKET_BATCHES_SQL = f"""
WITH a AS (SELECT DISTINCT {q.second('processado_em')} AS s FROM tb_assets),
m AS (SELECT {q.second('processado_em')} AS s, count(*) AS market_rows FROM tb_markets GROUP BY 1)
SELECT m.s AS batch_second, market_rows, (SELECT max(a.s) FROM a WHERE a.s < m.s) AS previous_assets_second
FROM m WHERE m.s NOT IN (SELECT s FROM a)
"""

STALE_PUBLISH_RUNS_SQL = f"""
WITH a AS (SELECT DISTINCT {q.second('processado_em')} AS s FROM tb_assets),
e AS (SELECT DISTINCT {q.second('processado_em')} AS s FROM tb_exchanges WHERE {q.second('processado_em')} NOT IN (SELECT s FROM a)),
u AS (SELECT e.s AS run_second, (SELECT max(a.s) FROM a WHERE a.s < e.s) AS used_assets_second FROM e)
SELECT run_second, used_assets_second,
       (epoch_us(run_second) - epoch_us(used_assets_second)) / 3600000000.0 AS stale_hours
FROM u
"""

APPROX_TOP_EXCHANGES_SQL = f"""
SELECT {q.norm('exchangeId')} AS exchange_key, CAST(count(*) AS DOUBLE) AS approx_rows
FROM tb_markets WHERE {q.norm('exchangeId')} IS NOT NULL
GROUP BY 1 ORDER BY approx_rows DESC, exchange_key LIMIT 10
"""

TOP_ASSETS_BY_MARKET_CAP_SQL = f"""
WITH bs AS (SELECT max({q.second('processado_em')}) AS b FROM tb_assets),
a AS (SELECT {q.norm('id')} AS asset_key, max({q.num('marketCapUsd')}) AS market_cap FROM tb_assets, bs
      WHERE {q.second('processado_em')} = bs.b GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY market_cap DESC NULLS LAST, asset_key) AS INTEGER) AS position,
       asset_key, market_cap
FROM a ORDER BY position LIMIT 20
"""

TOP_EXCHANGES_BY_RANK_SQL = f"""
WITH es AS (SELECT max({q.second('processado_em')}) AS b FROM tb_exchanges),
e AS (SELECT {q.norm('exchangeId')} AS exchange_key, min({q.num('rank')}) AS rank_value FROM tb_exchanges, es
      WHERE {q.second('processado_em')} = es.b GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY rank_value ASC NULLS LAST, exchange_key) AS INTEGER) AS position,
       exchange_key, rank_value
FROM e ORDER BY position LIMIT 150
"""

TOP_MARKETS_PER_ASSET_SQL = f"""
WITH ms AS (SELECT max({q.second('processado_em')}) AS b FROM tb_markets),
r AS (SELECT {q.norm('baseId')} AS asset_key, {q.norm('exchangeId')} AS exchange_key, {q.norm('quoteId')} AS quote_key,
             {q.num('volumeUsd24Hr')} AS volume, priceQuote AS price_text
      FROM tb_markets, ms WHERE {q.second('processado_em')} = ms.b),
k AS (SELECT *, CAST(row_number() OVER (PARTITION BY asset_key ORDER BY volume DESC NULLS LAST,
              exchange_key, quote_key, price_text) AS INTEGER) AS position
      FROM r)
SELECT asset_key, position, exchange_key, quote_key, volume, price_text FROM k WHERE position <= 10
"""
