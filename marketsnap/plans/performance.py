"""How the whole market and each asset fared over all batches: index, returns, risk."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketsnap.functions import batch_second_utc, norm_key, num
from marketsnap.plans import sqltext as q
from marketsnap.schemas import STAMP
from marketsnap.sources.tables import RawTables


def valued_assets(raw: RawTables) -> DataFrame:
    """asset_key, batch_second, price and cap: the greatest positive ones of each asset and batch, else NULL.

    Rows without an id are one more entry per batch, with a NULL key, so that no batch is lost.
    """
    def positive(c: str):
        return F.max(F.when(num(c) > 0, num(c)))

    return (raw.assets.groupBy(norm_key("id").alias("asset_key"), batch_second_utc(STAMP).alias("batch_second"))
            .agg(positive("priceUsd").alias("price"), positive("marketCapUsd").alias("cap")))


def price_steps(valued: DataFrame) -> DataFrame:
    """The priced batches of each asset with its priced batch before: `before` (batch_second, price, cap) and `ret`."""
    by_asset = Window.partitionBy("asset_key").orderBy("batch_second")
    return (valued.where(F.col("asset_key").isNotNull() & F.col("price").isNotNull())
            .withColumn("before", F.lag(F.struct("batch_second", "price", "cap")).over(by_asset))
            .withColumn("ret", F.col("price") / F.col("before.price") - 1.0))


def market_index_history(raw: RawTables) -> DataFrame:
    """Per batch: number of assets, total capitalisation, the leader's share, and a price index that starts at 100.

    The index grows by the mean return of all assets priced now and before, weighted by their
    capitalisation then.  An asset that misses batches counts with its return since its last price.
    """
    valued = valued_assets(raw)
    known = F.col("asset_key").isNotNull()
    cap = F.when(known, F.col("cap"))
    batches = valued.groupBy("batch_second").agg(
        F.count("asset_key").alias("assets"), F.sum(cap).alias("total_cap"), F.max(cap).alias("top_cap"),
        F.min_by("asset_key", F.when(cap.isNotNull(), F.struct(-F.col("cap"), F.col("asset_key")))).alias("leader"))
    weight = F.when(F.col("ret").isNotNull(), F.col("before.cap"))
    moves = price_steps(valued).groupBy("batch_second").agg(
        (F.sum(weight * F.col("ret")) / F.sum(weight)).alias("market_return"))
    # One row per batch from here on, two a day, so the running product may be made in one task.
    so_far = Window.orderBy("batch_second").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    joined = batches.join(moves, "batch_second", "left").withColumn("market_return", F.coalesce("market_return", F.lit(0.0)))
    return joined.select(
        "batch_second", "assets", "total_cap", "leader", (F.col("top_cap") / F.col("total_cap")).alias("leader_share"),
        "market_return", (F.lit(100.0) * F.product(F.col("market_return") + 1.0).over(so_far)).alias("index_level"))


def asset_risk_profile(raw: RawTables) -> DataFrame:
    """Per asset over its priced batches: total return, volatility, beta against the market index, and worst fall.

    Returns run from one priced batch to the next, however far apart, and are compared with the
    index over the same time.
    """
    levels = market_index_history(raw).select("batch_second", "index_level")
    earlier = levels.select(F.col("batch_second").alias("since"), F.col("index_level").alias("level_before"))
    so_far = Window.partitionBy("asset_key").orderBy("batch_second").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    steps = (price_steps(valued_assets(raw)).withColumn("fall", 1.0 - F.col("price") / F.max("price").over(so_far))
             .withColumn("since", F.col("before.batch_second"))
             .join(levels, "batch_second").join(earlier, "since", "left")
             .withColumn("m", F.col("index_level") / F.col("level_before") - 1.0))
    return steps.groupBy("asset_key").agg(
        F.count("ret").alias("returns"),
        (F.max_by("price", "batch_second") / F.min_by("price", "batch_second") - 1.0).alias("total_return"),
        F.stddev_samp("ret").alias("volatility"),
        F.when((F.count("ret") > 1) & (F.max("m") > F.min("m")), F.covar_samp("ret", "m") / F.var_samp("m")).alias("beta"),
        F.max("fall").alias("max_drawdown"))


# --- the same results as SQL (DuckDB) ---------------------------------------------------

_STEPS = f"""
WITH v AS (
  SELECT {q.norm('id')} AS k, {q.second('processado_em')} AS s,
         max({q.num('priceUsd')}) FILTER (WHERE {q.num('priceUsd')} > 0) AS price,
         max({q.num('marketCapUsd')}) FILTER (WHERE {q.num('marketCapUsd')} > 0) AS cap
  FROM tb_assets GROUP BY 1, 2
),
steps AS (
  SELECT k, s, price, lag(s) OVER w AS ps, lag(cap) OVER w AS pcap, price / lag(price) OVER w - 1 AS r,
         max(price) OVER w AS peak
  FROM v WHERE k IS NOT NULL AND price IS NOT NULL WINDOW w AS (PARTITION BY k ORDER BY s)
),
moves AS (SELECT s, sum(r * pcap) / sum(pcap) AS r FROM steps WHERE r IS NOT NULL AND pcap IS NOT NULL GROUP BY s),
ranked AS (SELECT *, row_number() OVER (PARTITION BY s ORDER BY cap DESC NULLS LAST, k) AS n FROM v WHERE k IS NOT NULL),
idx AS (
  SELECT b.s AS batch_second, (SELECT count(*) FROM ranked WHERE s = b.s) AS assets,
         (SELECT sum(cap) FROM ranked WHERE s = b.s) AS total_cap,
         (SELECT k FROM ranked WHERE s = b.s AND n = 1 AND cap IS NOT NULL) AS leader,
         (SELECT max(cap) / sum(cap) FROM ranked WHERE s = b.s) AS leader_share,
         coalesce(m.r, 0) AS market_return,
         100 * product(1 + coalesce(m.r, 0)) OVER (ORDER BY b.s) AS index_level
  FROM (SELECT DISTINCT s FROM v) b LEFT JOIN moves m ON m.s = b.s
)"""

MARKET_INDEX_HISTORY_SQL = _STEPS + "\nSELECT * FROM idx"

ASSET_RISK_PROFILE_SQL = _STEPS + """,
paired AS (
  SELECT steps.*, l.index_level / e.index_level - 1 AS m
  FROM steps JOIN idx l ON l.batch_second = s LEFT JOIN idx e ON e.batch_second = ps
)
SELECT k AS asset_key, count(r) AS returns, arg_max(price, s) / arg_min(price, s) - 1 AS total_return,
       stddev_samp(r) AS volatility,
       CASE WHEN count(r) > 1 AND max(m) > min(m) THEN covar_samp(r, m) / var_samp(m) END AS beta,
       max(1 - price / peak) AS max_drawdown
FROM paired GROUP BY k
"""
