"""Whether routes can be traded: loops within one exchange, margins one batch later, prices that other markets
confirm, and the exchanges that open the largest margins."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketsnap.functions import DOLLAR_QUOTES, batch_second_utc, is_dollar_quote, local_wall_time, norm_key, num, utc_wall
from marketsnap.operators.routes import pick_legs, routes_from_legs
from marketsnap.plans import sqltext as q
from marketsnap.plans.arbitrage import ARBITRAGE_HISTORY_LEGS_SQL, keyed_route_history
from marketsnap.plans.markets import batch_medians
from marketsnap.schemas import STAMP
from marketsnap.sources.tables import RawTables


def triangular_routes(raw: RawTables) -> DataFrame:
    """Profitable loops dollars -> first -> second -> dollars on one exchange, for every batch.

    All dollar equivalents are one currency, in which most markets are quoted.  So the search
    starts from the markets between two other currencies; each looks up the best dollar
    rates of its two ends, which are one row per batch, exchange and currency.
    """
    place = ["batch_second", "exchange_key"]
    rows = (raw.markets.select(batch_second_utc(STAMP).alias("batch_second"), norm_key("exchangeId").alias("exchange_key"),
                               norm_key("baseId").alias("base"), norm_key("quoteId").alias("quote"), num("priceQuote").alias("price"))
            .where(F.col("exchange_key").isNotNull() & F.col("base").isNotNull() & F.col("quote").isNotNull() & (F.col("price") > 0)))
    base_dollar, quote_dollar = (F.col(c).isin(*DOLLAR_QUOTES) for c in ("base", "quote"))
    own, inverse = F.col("price"), 1.0 / F.col("price")
    dollars = (rows.where(base_dollar != quote_dollar)
               .groupBy(*place, F.when(base_dollar, F.col("quote")).otherwise(F.col("base")).alias("currency"))
               .agg(F.max(F.when(base_dollar, own).otherwise(inverse)).alias("bought"),
                    F.max(F.when(base_dollar, inverse).otherwise(own)).alias("sold")))
    ways = F.explode(F.array(F.struct(F.col("base").alias("first_key"), F.col("quote").alias("second_key"), own.alias("rate")),
                             F.struct(F.col("quote").alias("first_key"), F.col("base").alias("second_key"), inverse.alias("rate"))))
    between = (rows.where(~base_dollar & ~quote_dollar & (F.col("base") != F.col("quote"))).select(*place, ways.alias("way"))
               .groupBy(*place, "way.first_key", "way.second_key").agg(F.max("way.rate").alias("rate")))
    first = dollars.select(*place, F.col("currency").alias("first_key"), "bought")
    second = dollars.select(*place, F.col("currency").alias("second_key"), "sold")
    gain = F.col("bought") * F.col("rate") * F.col("sold") - 1.0
    return (between.join(first, [*place, "first_key"]).join(second, [*place, "second_key"])
            .select(*place, "first_key", "second_key", gain.alias("gain")).where(F.col("gain") > 0))


def route_decay(raw: RawTables) -> DataFrame:
    """Each historic route with what its two exchanges asked and paid for the asset one batch later.

    Exchanges match by id, so a changed display name does not end a route.  The newest batch has no
    later one, so its routes are left out.
    """
    seconds = raw.assets.select(batch_second_utc(STAMP).alias("batch_second")).distinct()
    following = seconds.withColumn("next_second", F.lead("batch_second").over(Window.orderBy("batch_second"))).where("next_second is not null")
    routes = keyed_route_history(raw).select("batch_second", "id_moeda", "buy_key", "sell_key",
                                             F.col("vlr_margem_lucro_percentual").alias("margin")).join(following, "batch_second")
    offers = (raw.markets.where(is_dollar_quote("quoteId"))
              .select(batch_second_utc(STAMP).alias("offered"), norm_key("baseId").alias("asset"),
                      norm_key("exchangeId").alias("key"), num("priceQuote").alias("price")).where(F.col("price") > 0))
    bought, sold = F.col("key") == F.col("buy_key"), F.col("key") == F.col("sell_key")
    same = (F.col("offered") == F.col("next_second")) & (F.col("asset") == F.col("id_moeda"))

    margin: Column = F.col("later_sell") / F.col("later_buy") - 1.0
    # Grouped as they were joined, the offers of both exchanges move once.
    return (routes.join(offers, same & (bought | sold), "left")
            .groupBy("next_second", "id_moeda", "batch_second", "buy_key", "sell_key", "margin")
            .agg(F.min(F.when(bought, F.col("price"))).alias("later_buy"), F.max(F.when(sold, F.col("price"))).alias("later_sell"))
            .select("batch_second", "id_moeda", "next_second", "buy_key", "sell_key", "margin", "later_buy", "later_sell",
                    margin.alias("later_margin")))


def route_confirmation(prices: DataFrame) -> DataFrame:
    """Each historic route with the gaps of its two prices to the asset's median, and the margin without its exchanges.

    `prices` are the rows of `history_prices`, read three times, so write them first.  A wrong quote
    shows as a large gap beside a small or missing `other_margin`.
    """
    of = ["batch_second", "id_moeda"]

    def routes(rows: DataFrame) -> DataFrame:
        return routes_from_legs(pick_legs(rows, ["batch_second"]), ["batch_second"], local_wall_time(F.col("batch_second")))

    found = routes(prices).select(
        *of, F.col("vlr_margem_lucro_percentual").alias("margin"), F.col("vlr_preco_compra").alias("buy"), F.col("vlr_preco_venda").alias("sell"),
        F.array("nome_corretora_compra", "nome_corretora_venda").alias("own"))
    others = prices.join(found.select(*of, "own"), of).where(~F.coalesce(F.array_contains("own", F.col("nome_corretora")), F.lit(False)))
    # An asset with a route has no price that is missing or not above 0.
    medians = batch_medians(prices.where("preco > 0").withColumnRenamed("preco", "price"), tuple(of))
    return (found.join(medians, of)
            .join(routes(others).select(*of, F.col("vlr_margem_lucro_percentual").alias("other_margin")), of, "left")
            .select(utc_wall("batch_second").alias("batch_second"), "id_moeda", "margin", "markets", F.col("median").alias("median_price"),
                    (F.col("buy") / F.col("median") - 1.0).alias("buy_gap"), (F.col("sell") / F.col("median") - 1.0).alias("sell_gap"),
                    "other_margin"))


def exchange_offers(raw: RawTables) -> DataFrame:
    """Per batch and asset, the lowest and highest dollar price of each exchange, as an array `offers`.

    An array has at most one entry for each exchange, however many market rows there are.
    """
    of = ["batch_second", "asset_key"]
    rows = (raw.markets.where(is_dollar_quote("quoteId"))
            .select(batch_second_utc(STAMP).alias("batch_second"), norm_key("baseId").alias("asset_key"),
                    norm_key("exchangeId").alias("exchange_key"), num("priceQuote").alias("price"))
            .where((F.col("price") > 0) & F.col("asset_key").isNotNull() & F.col("exchange_key").isNotNull()))
    return (rows.groupBy(*of, "exchange_key").agg(F.min("price").alias("low"), F.max("price").alias("high"))
            .groupBy(*of).agg(F.collect_list(F.struct("exchange_key", "low", "high")).alias("offers")))


def exchange_shortlist(offers: DataFrame, n: int = 10) -> DataFrame:
    """The n exchanges to trade on, each the one that adds the most margin to those before it.

    `offers` are the rows of `exchange_offers`, read once for each position, so write them first.  A
    batch and asset counts with its best margin between two of the chosen exchanges.  The first
    exchange is the one that offers the most assets over all batches.  Ties go to the smaller key.
    """
    chosen, total, rows = [], 0.0, []
    def state(best: Column, low: Column, high: Column) -> Column:
        return F.named_struct(F.lit("best"), best, F.lit("low"), low, F.lit("high"), high)

    def best_with(known: Column, offer: Column) -> Column:
        return F.greatest(known["best"], offer["high"] / known["low"], known["high"] / offer["low"])

    def take(known: Column, offer: Column) -> Column:
        return state(best_with(known, offer), F.least(known["low"], offer["low"]), F.greatest(known["high"], offer["high"]))

    unknown = F.lit(None).cast("double")
    while len(rows) < n:
        # One pass over the offers of a case, as each exchange has one there.
        known = F.aggregate(F.filter("offers", lambda o: o["exchange_key"].isin(chosen)), state(F.lit(1.0), unknown, unknown), take)
        entries = offers.select(known.alias("known"), F.explode("offers").alias("new")).where(~F.col("new.exchange_key").isin(chosen))
        added = best_with(F.col("known"), F.col("new")) - F.col("known.best")
        gain = F.sum(added) if chosen else F.count(F.lit(1)).cast("double")
        # Sums differ in their last digits with the order of rows, which must not decide a tie.
        top = (entries.groupBy("new.exchange_key").agg(gain.alias("gain"))
               .orderBy(F.round("gain", 9).desc(), "exchange_key").first())
        if top is None:
            break
        total += top["gain"] if chosen else 0.0
        chosen.append(top["exchange_key"])
        rows.append((len(chosen), top["exchange_key"], total))
    return offers.sparkSession.createDataFrame(rows, "position int, exchange_key string, total_margin double")


# --- the same results as SQL (DuckDB) ---------------------------------------------------

def _currency(x: str) -> str:
    return f"CASE WHEN {q.is_dollar(x)} THEN '$' ELSE {q.norm(x)} END"


TRIANGULAR_ROUTES_SQL = f"""
WITH m AS (
  SELECT {q.second('processado_em')} AS s, {q.norm('exchangeId')} AS e, {_currency('baseId')} AS b, {_currency('quoteId')} AS q,
         {q.num('priceQuote')} AS p
  FROM tb_markets WHERE exchangeId IS NOT NULL AND baseId IS NOT NULL AND quoteId IS NOT NULL
),
r AS (
  SELECT s, e, x, y, max(rate) AS rate
  FROM (SELECT s, e, b AS x, q AS y, p AS rate FROM m WHERE p > 0 UNION ALL SELECT s, e, q, b, 1 / p FROM m WHERE p > 0) t
  WHERE x <> y GROUP BY ALL
)
SELECT one.s AS batch_second, one.e AS exchange_key, one.y AS first_key, two.y AS second_key,
       one.rate * two.rate * three.rate - 1 AS gain
FROM r one JOIN r two ON two.s = one.s AND two.e = one.e AND two.x = one.y
JOIN r three ON three.s = one.s AND three.e = one.e AND three.x = two.y
WHERE one.x = '$' AND three.y = '$' AND two.y <> '$' AND one.rate * two.rate * three.rate - 1 > 0
"""

ROUTE_DECAY_SQL = f"""
WITH h AS ({ARBITRAGE_HISTORY_LEGS_SQL}),
n AS (SELECT s, lead(s) OVER (ORDER BY s) AS next_s FROM (SELECT DISTINCT {q.second('processado_em')} AS s FROM tb_assets)),
o AS (
  SELECT {q.second('processado_em')} AS s, {q.norm('baseId')} AS k, {q.norm('exchangeId')} AS e, {q.num('priceQuote')} AS p
  FROM tb_markets WHERE {q.is_dollar('quoteId')}
),
l AS (SELECT s, k, e, min(p) AS low, max(p) AS high FROM o WHERE p > 0 GROUP BY ALL)
SELECT h.batch_second, h.id_moeda, n.next_s AS next_second, h.buy_key, h.sell_key, h.vlr_margem_lucro_percentual AS margin,
       b.low AS later_buy, c.high AS later_sell, c.high / b.low - 1 AS later_margin
FROM h JOIN n ON n.s = h.batch_second AND n.next_s IS NOT NULL
LEFT JOIN l b ON b.s = n.next_s AND b.k = h.id_moeda AND b.e = h.buy_key
LEFT JOIN l c ON c.s = n.next_s AND c.k = h.id_moeda AND c.e = h.sell_key
"""
