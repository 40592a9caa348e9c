"""Arbitrage routes: the newest batch, every batch of history, and related market views."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketsnap.functions import (
    DOLLAR_QUOTES,
    batch_second,
    batch_second_utc,
    local_wall_time,
    norm_key,
    num,
    parser,
    title_case,
    utc_wall,
)
from marketsnap.operators.dimension import (
    exchange_display_name,
    exchange_name_spells,
    latest_exchange_names,
)
from marketsnap.operators.gates import check_source
from marketsnap.operators.routes import (
    asset_legs,
    asset_markets,
    asset_names,
    buy_order,
    dollar_markets,
    pick_legs,
    priced_markets,
    routes_from_legs,
    sell_order,
    with_exchange_names_as_of,
)
from marketsnap.operators.snapshot import in_second, newest_second_micros, second_literal
from marketsnap.operators.topk import top_assets_by_market_cap, top_markets_per_asset
from marketsnap.plans import sqltext as q
from marketsnap.schemas import ARBITRAGE_COLUMNS, STAMP
from marketsnap.sources.tables import RawTables


def newest_assets_second(raw: RawTables) -> int:
    """Newest batch second of the assets history; DQ_ERROR_01 when there is none."""
    return check_source(newest_second_micros(raw.assets))


def _priced_newest(raw: RawTables, second: int, strict: bool, markets: DataFrame | None = None) -> DataFrame:
    names = asset_names(in_second(raw.assets, second), [])
    batch_markets = dollar_markets(markets if markets is not None else in_second(raw.markets, second), [])
    return priced_markets(batch_markets, names, latest_exchange_names(raw.exchanges), [], parser(strict))


def arbitrage_routes(raw: RawTables, second: int | None = None, strict: bool = True,
                     markets: DataFrame | None = None) -> DataFrame:
    """Best buy and sell route per asset in the newest assets batch (the arbitrage table).

    Exchange names come from each exchange's newest row over all history.  Non-numbers in
    used rows fail the job (PARSE_ERROR) when `strict`.  `markets` narrows the markets
    considered (already restricted to the batch second).
    """
    second = newest_assets_second(raw) if second is None else second
    legs = pick_legs(_priced_newest(raw, second, strict, markets), [])
    processed = local_wall_time(second_literal(second))
    return routes_from_legs(legs, [], processed).select(*ARBITRAGE_COLUMNS)


def dollar_quoted_markets(raw: RawTables, strict: bool = True) -> DataFrame:
    """Newest-batch markets in a dollar quote, one row per market row and matching asset row."""
    second = newest_assets_second(raw)
    parse = parser(strict)
    assets = (in_second(raw.assets, second)
              .select(norm_key("id").alias("id_moeda"), F.col("name").alias("asset_name"))
              .where(F.col("id_moeda").isNotNull()))
    markets = dollar_markets(in_second(raw.markets, second), [])
    return (
        markets.join(assets, "id_moeda", "inner")
        .join(latest_exchange_names(raw.exchanges), "exchange_key", "left")
        .select(
            "id_moeda",
            title_case(F.coalesce(F.col("asset_name"), F.col("baseId"))).alias("nome_moeda"),
            exchange_display_name(F.col("exchange_name"), F.col("exchangeId")).alias("nome_corretora"),
            "quote_key",
            parse("priceQuote", "priceQuote").alias("preco"),
            parse("volumeUsd24Hr", "volumeUsd24Hr").alias("volume"),
        )
    )


def market_price_extremes(raw: RawTables) -> DataFrame:
    """Cheapest and dearest dollar market per asset of the newest batch, before any route filter."""
    second = newest_assets_second(raw)
    legs = pick_legs(_priced_newest(raw, second, strict=True), [])
    return legs.select(
        "id_moeda",
        F.col("buy.exchange").alias("buy_exchange"), F.col("buy.price").alias("buy_price"),
        F.col("buy.volume").alias("buy_volume"),
        F.col("sell.exchange").alias("sell_exchange"), F.col("sell.price").alias("sell_price"),
        F.col("sell.volume").alias("sell_volume"),
        "markets",
    )


PAIR_PARTS = 16


def route_candidates(raw: RawTables) -> DataFrame:
    """Every profitable (buy exchange, sell exchange) pair per asset of the newest batch.

    Markets are first reduced to one row per asset and exchange (low, high); the pairs are
    then an equi-join on the asset.  The output is quadratic in exchanges per asset by
    definition, never in market rows.  The buy side of an asset is dealt over several parts,
    each joined with a copy of its sell side, so one asset's pairs come from several tasks.
    """
    second = newest_assets_second(raw)
    per_exchange = (
        _priced_newest(raw, second, strict=False)
        .where(F.col("preco") > 0)
        .groupBy("id_moeda", "nome_corretora")
        .agg(F.min("preco").alias("low"), F.max("preco").alias("high"))
    )
    buy = per_exchange.select("id_moeda", F.col("nome_corretora").alias("buy_exchange"),
                              F.col("low").alias("buy_price"),
                              F.pmod(F.hash("nome_corretora"), F.lit(PAIR_PARTS)).alias("part"))
    sell = per_exchange.select("id_moeda", F.col("nome_corretora").alias("sell_exchange"),
                               F.col("high").alias("sell_price"),
                               F.explode(F.sequence(F.lit(0), F.lit(PAIR_PARTS - 1))).alias("part"))
    return (
        buy.join(sell, ["id_moeda", "part"], "inner")
        .where((F.col("buy_exchange") != F.col("sell_exchange")) & (F.col("sell_price") > F.col("buy_price")))
        .select("id_moeda", "buy_exchange", "sell_exchange", "buy_price", "sell_price",
                (F.col("sell_price") / F.col("buy_price") - 1.0).alias("margin"))
    )


def arbitrage_routes_top20(raw: RawTables, assets_n: int = 20, markets_n: int = 10) -> DataFrame:
    """Arbitrage routes within the feed's request scope: the top assets by market cap, each
    with its highest-volume markets (taken before the dollar filter) of the batch second."""
    second = newest_assets_second(raw)
    top_assets = top_assets_by_market_cap(raw.assets, assets_n, second).select("asset_key")
    batch_markets = in_second(raw.markets, second)
    scoped = top_markets_per_asset(batch_markets, markets_n, second, keep_rows=True)
    scoped = scoped.join(top_assets, "asset_key", "left_semi").drop("asset_key", "position")
    return arbitrage_routes(raw, second, strict=True, markets=scoped)


def converted_quote_routes(raw: RawTables) -> DataFrame:
    """Best route per asset of the newest batch over markets in any quote, priced in USD.

    A dollar-equivalent quote counts as 1 USD; any other quote is converted with its own
    USD price from the same assets batch (the greatest readable `priceUsd` of that asset);
    markets whose quote has no such price are left out.  Numbers read leniently, so text
    that is not a number drops only its own market.  Columns as the arbitrage table, plus the
    quote of each leg.
    """
    second = newest_assets_second(raw)
    assets = in_second(raw.assets, second)
    names = asset_names(assets, [])
    rates = (assets.select(norm_key("id").alias("quote_key"), num("priceUsd").alias("p"))
             .where(F.col("quote_key").isNotNull())
             .groupBy("quote_key").agg(F.max("p").alias("rate")))
    markets = in_second(raw.markets, second).select(
        norm_key("baseId").alias("id_moeda"), "baseId", "exchangeId",
        norm_key("exchangeId").alias("exchange_key"), norm_key("quoteId").alias("quote_key"),
        "priceQuote", "volumeUsd24Hr")
    priced = (markets.join(rates, "quote_key", "left")
              .withColumn("usd_rate", F.when(F.col("quote_key").isin(*DOLLAR_QUOTES), F.lit(1.0))
                          .otherwise(F.col("rate")))
              .where(F.col("usd_rate").isNotNull())
              .withColumn("priceQuote", num("priceQuote") * F.col("usd_rate")))

    def read(c, what=None):
        return F.col(c) if c == "priceQuote" else num(c)  # the price is already a USD number

    rows = priced_markets(priced, names, latest_exchange_names(raw.exchanges), [], read)
    leg = F.struct(F.col("nome_corretora").alias("exchange"), F.col("preco").alias("price"),
                   F.col("volume").alias("volume"), F.col("quote_key").alias("quote"))
    legs = rows.groupBy("id_moeda").agg(
        F.min("nome_moeda").alias("nome_moeda"),
        F.min_by(leg, F.struct(buy_order(), F.col("quote_key"))).alias("buy"),
        F.min_by(leg, F.struct(sell_order(), F.col("quote_key"))).alias("sell"))
    return routes_from_legs(legs, [], local_wall_time(second_literal(second)),
                            F.col("buy.quote").alias("buy_quote"), F.col("sell.quote").alias("sell_quote"))


# --- every batch of history -------------------------------------------------------------

def _history_markets(raw: RawTables, seconds: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """The dollar markets of every batch second with exchange names as of then, and the `asset_names` of every second."""
    by = ["batch_second"]
    assets, markets = raw.assets, raw.markets
    if seconds is not None:
        # A stamp bound the scan can use (row-group statistics, day partitions) before the
        # exact semi-join on the second.
        first = seconds.agg(F.min("batch_second").alias("m")).first()["m"]
        if first is not None:
            assets = assets.where(F.col(STAMP) >= F.lit(first))
            markets = markets.where(F.col(STAMP) >= F.lit(first))
    assets = assets.withColumn("batch_second", batch_second(STAMP))
    markets = markets.withColumn("batch_second", batch_second(STAMP))
    if seconds is not None:
        assets = assets.join(seconds, "batch_second", "left_semi")
        markets = markets.join(seconds, "batch_second", "left_semi")
    # Numbers take less room than their text when rows move.
    typed = dollar_markets(markets, by).withColumns({c: num(c) for c in ("priceQuote", "volumeUsd24Hr")})
    return with_exchange_names_as_of(typed, exchange_name_spells(raw.exchanges)), asset_names(assets, by)


def history_prices(raw: RawTables) -> DataFrame:
    """The dollar markets of every asset and assets batch second, with exchange names as of that second.

    Assets are joined last, which leaves the markets of an asset and second side by side.
    """
    markets, names = _history_markets(raw)
    return asset_markets(markets, names, ["batch_second"], lambda c, what=None: F.col(c))


def _history_legs(raw: RawTables, seconds: DataFrame | None = None, *more: str) -> DataFrame:
    """The cheapest and dearest dollar market of every asset and assets batch second."""
    markets, names = _history_markets(raw, seconds)
    return asset_legs(markets.withColumnsRenamed({"priceQuote": "preco", "volumeUsd24Hr": "volume"}), names, ["batch_second"], *more)


def arbitrage_history(raw: RawTables, seconds: DataFrame | None = None) -> DataFrame:
    """Best route per asset for every assets batch second (lenient numbers, no gate).

    Exchange names are as of each second: the newest exchange row stamped before the end
    of the second.  `seconds` (column batch_second, zoned) restricts the batches computed.
    """
    legs = _history_legs(raw, seconds)
    routes = routes_from_legs(legs, ["batch_second"], local_wall_time(F.col("batch_second")))
    return routes.select(utc_wall("batch_second").alias("batch_second"), *ARBITRAGE_COLUMNS)


def keyed_route_history(raw: RawTables) -> DataFrame:
    """The routes of `arbitrage_history` with the ids of their exchanges, buy_key and sell_key.

    Of markets that tie in price, name and volume, the one with the smallest id is the leg.
    """
    legs = _history_legs(raw, None, "exchange_key")
    routes = routes_from_legs(legs, ["batch_second"], local_wall_time(F.col("batch_second")),
                              F.col("buy.exchange_key").alias("buy_key"), F.col("sell.exchange_key").alias("sell_key"))
    return routes.withColumn("batch_second", utc_wall("batch_second"))


def daily_spread_stats(raw: RawTables, history: DataFrame | None = None) -> DataFrame:
    """Per asset and UTC day: how many batches had a route and how large the margin was."""
    history = arbitrage_history(raw) if history is None else history
    days = (raw.assets.select(batch_second_utc(STAMP).alias("s")).distinct()
            .groupBy(F.to_date("s").alias("day")).agg(F.count(F.lit(1)).alias("batches_in_day")))
    stats = history.groupBy("id_moeda", F.to_date("batch_second").alias("day")).agg(
        F.count(F.lit(1)).alias("routes"),
        F.avg("vlr_margem_lucro_percentual").alias("avg_margin"),
        F.min("vlr_margem_lucro_percentual").alias("min_margin"),
        F.max("vlr_margem_lucro_percentual").alias("max_margin"),
        F.min_by("batch_second", F.struct(-F.col("vlr_margem_lucro_percentual"), F.col("batch_second"))).alias("best_batch"),
    )
    return stats.join(days, "day", "left").select(
        "id_moeda", "day", "routes", "avg_margin", "min_margin", "max_margin", "best_batch",
        F.coalesce("batches_in_day", F.lit(0)).cast("bigint").alias("batches_in_day"))


def route_persistence(raw: RawTables, history: DataFrame | None = None) -> DataFrame:
    """Streaks of consecutive assets batches in which an asset kept the same buy and sell exchange.

    Batches are numbered once (a small table, one row per batch second); a streak is a run of
    consecutive numbers with the same pair, found per asset with the gaps-and-islands trick.
    """
    history = arbitrage_history(raw) if history is None else history
    seconds = raw.assets.select(batch_second_utc(STAMP).alias("batch_second")).distinct()
    numbered = seconds.withColumn("seq", F.row_number().over(Window.orderBy("batch_second")))
    rows = history.join(numbered, "batch_second", "inner")
    w = Window.partitionBy("id_moeda").orderBy("seq")
    prev = F.lag(F.struct("seq", "nome_corretora_compra", "nome_corretora_venda")).over(w)
    rows = rows.withColumn("prev", prev).withColumn(
        "starts",
        F.when(F.col("prev").isNull(), 1)
        .when((F.col("prev.seq") != F.col("seq") - 1)
              | (F.col("prev.nome_corretora_compra") != F.col("nome_corretora_compra"))
              | (F.col("prev.nome_corretora_venda") != F.col("nome_corretora_venda")), 1)
        .otherwise(0),
    )
    rows = rows.withColumn("streak", F.sum("starts").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    return rows.groupBy("id_moeda", "streak").agg(
        F.min("batch_second").alias("first_second"),
        F.first("nome_corretora_compra").alias("buy_exchange"),
        F.first("nome_corretora_venda").alias("sell_exchange"),
        F.max("batch_second").alias("last_second"),
        F.count(F.lit(1)).alias("batches"),
        F.avg("vlr_margem_lucro_percentual").alias("avg_margin"),
    ).drop("streak")


def exchange_leg_frequency(raw: RawTables, history: DataFrame | None = None) -> DataFrame:
    """How often each exchange was the buy or the sell leg of a route across history."""
    history = arbitrage_history(raw) if history is None else history
    legs = history.select(
        F.explode(F.array(
            F.struct(F.col("nome_corretora_compra").alias("exchange_name"), F.lit(True).alias("is_buy"),
                     F.col("vlr_margem_lucro_percentual").alias("margin")),
            F.struct(F.col("nome_corretora_venda").alias("exchange_name"), F.lit(False).alias("is_buy"),
                     F.col("vlr_margem_lucro_percentual").alias("margin")),
        )).alias("leg"),
        "id_moeda",
    ).select("leg.*", "id_moeda")
    return legs.groupBy("exchange_name").agg(
        F.count(F.when(F.col("is_buy"), 1)).alias("buy_legs"),
        F.count(F.when(~F.col("is_buy"), 1)).alias("sell_legs"),
        F.countDistinct("id_moeda").alias("assets"),
        F.avg(F.when(F.col("is_buy"), F.col("margin"))).alias("avg_buy_margin"),
    )


def approx_margin_quantiles(raw: RawTables, history: DataFrame | None = None,
                            probabilities=(0.5, 0.9, 0.99), accuracy: int = 10_000) -> DataFrame:
    """Approximate margin quantiles over every route in history (rank error about N / accuracy)."""
    history = arbitrage_history(raw) if history is None else history
    probs = [float(p) for p in probabilities]
    agg = history.agg(
        F.count(F.lit(1)).alias("n_routes"),
        F.percentile_approx("vlr_margem_lucro_percentual", probs, accuracy).alias("q"),
    )
    # An empty history still gives one row per probability, with no margin.
    margins = F.coalesce(F.col("q"), F.array_repeat(F.lit(None).cast("double"), len(probs)))
    return agg.select(
        F.explode(F.arrays_zip(F.array(*[F.lit(p) for p in probs]).alias("p"), margins.alias("margin"))).alias("z"),
        "n_routes",
    ).select(F.col("z.p").alias("p"), "n_routes", F.col("z.margin").alias("margin"))



# --- the same results as SQL (DuckDB) ---------------------------------------------------
# Independent statements of the same results: windows over every joined row instead of
# aggregates, for tests to compare against.

_NEWEST_PAIRS = f"""
WITH a AS (SELECT *, {q.second('processado_em')} AS s FROM tb_assets),
bs AS (SELECT max(s) AS b FROM a),
ab AS (SELECT {q.norm('id')} AS k, name FROM a, bs WHERE a.s = bs.b AND {q.norm('id')} IS NOT NULL),
m AS (
  SELECT {q.norm('baseId')} AS k, baseId, exchangeId, {q.norm('exchangeId')} AS ek,
         {q.norm('quoteId')} AS quote_key, priceQuote, volumeUsd24Hr
  FROM tb_markets, bs
  WHERE {q.second('processado_em')} = bs.b AND {q.is_dollar('quoteId')}
),
e AS (
  SELECT ek, name FROM (
    SELECT {q.norm('exchangeId')} AS ek, name,
           row_number() OVER (PARTITION BY {q.norm('exchangeId')}
                              ORDER BY processado_em DESC, name ASC NULLS FIRST) AS rn
    FROM tb_exchanges) t
  WHERE rn = 1 AND ek IS NOT NULL
),
j AS (
  SELECT m.k AS id_moeda,
         {q.title('coalesce(ab.name, m.baseId)')} AS nome_moeda,
         {q.title(f"coalesce(e.name, {q.slug_words('m.exchangeId')})")} AS nome_corretora,
         m.quote_key,
         __PRICE__ AS preco,
         __VOLUME__ AS volume
  FROM m JOIN ab ON m.k = ab.k LEFT JOIN e ON m.ek = e.ek
)"""


def _pairs(strict: bool = True) -> str:
    conv = q.strict if strict else q.num
    return _NEWEST_PAIRS.replace("__PRICE__", conv("m.priceQuote")).replace("__VOLUME__", conv("m.volumeUsd24Hr"))


def _legs(by: str = "", keyed: bool = False) -> str:
    """Both legs per asset (and `by`), ranked over every joined market row; `keyed` adds their exchange ids."""
    tie, keys = (", exchange_key", ", b.exchange_key AS buy_key, s.exchange_key AS sell_key") if keyed else ("", "")
    part = f"{by}, id_moeda" if by else "id_moeda"
    on = " AND ".join(f"{t}.{c} = n.{c}" for c in part.split(", ") for t in ["__T__"])
    return f""",
buy AS (SELECT *, row_number() OVER (PARTITION BY {part}
          ORDER BY preco ASC NULLS FIRST, nome_corretora ASC NULLS FIRST, volume DESC NULLS LAST{tie}) AS rn FROM j),
sell AS (SELECT *, row_number() OVER (PARTITION BY {part}
          ORDER BY preco DESC NULLS LAST, nome_corretora ASC NULLS FIRST, volume DESC NULLS LAST{tie}) AS rn FROM j),
n AS (SELECT {part}, min(nome_moeda) AS nome_moeda, count(*) AS markets FROM j GROUP BY {part}),
legs AS (
  SELECT n.*,
         b.nome_corretora AS buy_exchange, b.preco AS buy_price, b.volume AS buy_volume,
         s.nome_corretora AS sell_exchange, s.preco AS sell_price, s.volume AS sell_volume{keys}
  FROM n JOIN buy b ON {on.replace("__T__", "b")} AND b.rn = 1
         JOIN sell s ON {on.replace("__T__", "s")} AND s.rn = 1
)"""


_LEGS = _legs()

_ROUTE_COLUMNS = """id_moeda, nome_moeda,
       buy_exchange AS nome_corretora_compra, buy_price AS vlr_preco_compra,
       sell_exchange AS nome_corretora_venda, sell_price AS vlr_preco_venda,
       sell_price / buy_price - 1 AS vlr_margem_lucro_percentual,
       CASE WHEN buy_volume IS NULL OR sell_volume IS NULL THEN NULL
            ELSE least(buy_volume, sell_volume) END AS vlr_volume_gargalo_usd"""

ARBITRAGE_ROUTES_SQL = _pairs() + _LEGS + f"""
SELECT {_ROUTE_COLUMNS},
       {q.local('bs.b')} AS dt_hr_processado
FROM legs, bs
WHERE buy_exchange <> sell_exchange AND buy_price > 0
"""

DOLLAR_QUOTED_MARKETS_SQL = _pairs() + """
SELECT id_moeda, nome_moeda, nome_corretora, quote_key, preco, volume FROM j
"""

MARKET_PRICE_EXTREMES_SQL = _pairs() + _LEGS + """
SELECT id_moeda, buy_exchange, buy_price, buy_volume, sell_exchange, sell_price, sell_volume, markets
FROM legs
"""

ROUTE_CANDIDATES_SQL = _pairs(strict=False) + """,
x AS (SELECT id_moeda, nome_corretora, min(preco) AS low, max(preco) AS high
      FROM j WHERE preco > 0 GROUP BY id_moeda, nome_corretora)
SELECT b.id_moeda, b.nome_corretora AS buy_exchange, s.nome_corretora AS sell_exchange,
       b.low AS buy_price, s.high AS sell_price, s.high / b.low - 1 AS margin
FROM x b JOIN x s ON b.id_moeda = s.id_moeda
WHERE b.nome_corretora <> s.nome_corretora AND s.high > b.low
"""

# Every assets batch second; exchange names as of the end of each second (an ASOF join).
_HISTORY_ROWS = f"""
WITH a AS (SELECT *, {q.second('processado_em')} AS s FROM tb_assets),
ab AS (SELECT s, {q.norm('id')} AS k, name FROM a WHERE {q.norm('id')} IS NOT NULL),
m AS (
  SELECT {q.second('processado_em')} AS s, {q.second('processado_em')} + INTERVAL 1 SECOND AS s_end,
         {q.norm('baseId')} AS k, baseId, exchangeId, {q.norm('exchangeId')} AS ek, priceQuote, volumeUsd24Hr
  FROM tb_markets WHERE {q.is_dollar('quoteId')}
),
ev AS (
  SELECT {q.norm('exchangeId')} AS ek, processado_em AT TIME ZONE 'UTC' AS t, name,
         row_number() OVER (PARTITION BY {q.norm('exchangeId')}, processado_em ORDER BY name ASC NULLS FIRST) AS rn
  FROM tb_exchanges WHERE {q.norm('exchangeId')} IS NOT NULL
),
e AS (SELECT ek, t, name FROM ev WHERE rn = 1),
me AS (SELECT m.*, e.name AS ename FROM m ASOF LEFT JOIN e ON m.ek = e.ek AND m.s_end > e.t),
j AS (
  SELECT me.s AS batch_second, me.k AS id_moeda,
         {q.title('coalesce(ab.name, me.baseId)')} AS nome_moeda,
         {q.title(f"coalesce(me.ename, {q.slug_words('me.exchangeId')})")} AS nome_corretora,
         {q.num('me.priceQuote')} AS preco, {q.num('me.volumeUsd24Hr')} AS volume,
         me.ek AS exchange_key
  FROM me JOIN ab ON me.s = ab.s AND me.k = ab.k
)"""

_HISTORY_PAIRS = _HISTORY_ROWS + _legs("batch_second") + f""",
routes AS (
  SELECT batch_second, {_ROUTE_COLUMNS}, {q.local('batch_second')} AS dt_hr_processado
  FROM legs WHERE buy_exchange <> sell_exchange AND buy_price > 0
)"""

ARBITRAGE_HISTORY_SQL = _HISTORY_PAIRS + """
SELECT * FROM routes
"""

ROUTE_CONFIRMATION_SQL = _HISTORY_PAIRS + """,
o AS (
  SELECT j.* FROM j JOIN routes r USING (batch_second, id_moeda)
  WHERE coalesce(j.nome_corretora NOT IN (r.nome_corretora_compra, r.nome_corretora_venda), true)
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY batch_second, id_moeda
                               ORDER BY preco, nome_corretora NULLS FIRST, volume DESC NULLS LAST) AS low,
         row_number() OVER (PARTITION BY batch_second, id_moeda
                            ORDER BY preco DESC, nome_corretora NULLS FIRST, volume DESC NULLS LAST) AS high
  FROM o
),
p AS (SELECT batch_second, id_moeda, median(preco) AS median_price FROM j GROUP BY ALL),
counted AS (SELECT s AS batch_second, k AS id_moeda, count(*) AS markets FROM m GROUP BY ALL)
SELECT r.batch_second, r.id_moeda, r.vlr_margem_lucro_percentual AS margin, counted.markets, p.median_price,
       r.vlr_preco_compra / p.median_price - 1 AS buy_gap, r.vlr_preco_venda / p.median_price - 1 AS sell_gap,
       CASE WHEN b.nome_corretora <> s.nome_corretora THEN s.preco / b.preco - 1 END AS other_margin
FROM routes r JOIN p USING (batch_second, id_moeda) JOIN counted USING (batch_second, id_moeda)
LEFT JOIN ranked b ON b.batch_second = r.batch_second AND b.id_moeda = r.id_moeda AND b.low = 1
LEFT JOIN ranked s ON s.batch_second = r.batch_second AND s.id_moeda = r.id_moeda AND s.high = 1
"""

ARBITRAGE_HISTORY_LEGS_SQL = _HISTORY_ROWS + _legs("batch_second", keyed=True) + f"""
SELECT batch_second, {_ROUTE_COLUMNS}, buy_key, sell_key FROM legs WHERE buy_exchange <> sell_exchange AND buy_price > 0
"""

DAILY_SPREAD_STATS_SQL = _HISTORY_PAIRS + f""",
days AS (SELECT CAST(s AS DATE) AS day, count(DISTINCT s) AS batches_in_day FROM a GROUP BY 1)
SELECT id_moeda, CAST(batch_second AS DATE) AS day, count(*) AS routes,
       avg(vlr_margem_lucro_percentual) AS avg_margin, min(vlr_margem_lucro_percentual) AS min_margin,
       max(vlr_margem_lucro_percentual) AS max_margin,
       arg_min(batch_second, (-vlr_margem_lucro_percentual, batch_second)) AS best_batch,
       any_value(days.batches_in_day) AS batches_in_day
FROM routes JOIN days ON days.day = CAST(batch_second AS DATE)
GROUP BY 1, 2
"""

ROUTE_PERSISTENCE_SQL = _HISTORY_PAIRS + """,
seq AS (SELECT s, row_number() OVER (ORDER BY s) AS n FROM (SELECT DISTINCT s FROM a) t),
r AS (SELECT routes.*, seq.n FROM routes JOIN seq ON seq.s = routes.batch_second),
f AS (SELECT *, CASE WHEN lag(n) OVER w = n - 1
                      AND lag(nome_corretora_compra) OVER w = nome_corretora_compra
                      AND lag(nome_corretora_venda) OVER w = nome_corretora_venda THEN 0 ELSE 1 END AS starts
      FROM r WINDOW w AS (PARTITION BY id_moeda ORDER BY n)),
g AS (SELECT *, sum(starts) OVER (PARTITION BY id_moeda ORDER BY n) AS streak FROM f)
SELECT id_moeda, min(batch_second) AS first_second, any_value(nome_corretora_compra) AS buy_exchange,
       any_value(nome_corretora_venda) AS sell_exchange, max(batch_second) AS last_second,
       count(*) AS batches, avg(vlr_margem_lucro_percentual) AS avg_margin
FROM g GROUP BY id_moeda, streak
"""

EXCHANGE_LEG_FREQUENCY_SQL = _HISTORY_PAIRS + """,
l AS (SELECT nome_corretora_compra AS exchange_name, true AS is_buy, vlr_margem_lucro_percentual AS m, id_moeda FROM routes
      UNION ALL
      SELECT nome_corretora_venda, false, vlr_margem_lucro_percentual, id_moeda FROM routes)
SELECT exchange_name, count(*) FILTER (WHERE is_buy) AS buy_legs, count(*) FILTER (WHERE NOT is_buy) AS sell_legs,
       count(DISTINCT id_moeda) AS assets, avg(m) FILTER (WHERE is_buy) AS avg_buy_margin
FROM l GROUP BY 1
"""

_GATE_CTES = _HISTORY_PAIRS + f""",
mb AS (SELECT DISTINCT m.s FROM m JOIN ab ON m.s = ab.s AND m.k = ab.k
       WHERE {q.bad_number('m.priceQuote')} OR {q.bad_number('m.volumeUsd24Hr')}),
abad AS (SELECT DISTINCT s FROM a WHERE {q.bad_number('priceUsd')} OR {q.bad_number('marketCapUsd')}
         OR {q.bad_number('volumeUsd24Hr')} OR {q.bad_number('changePercent24Hr')} OR {q.bad_number('vwap24Hr')}),
rc AS (SELECT batch_second, count(*) AS routes FROM routes GROUP BY 1),
ss AS (SELECT DISTINCT s FROM a),
gates AS (
  SELECT ss.s AS batch_second, coalesce(rc.routes, 0) AS routes,
         CASE WHEN ss.s IN (SELECT s FROM mb) THEN 'PARSE_ERROR' WHEN coalesce(rc.routes, 0) = 0 THEN 'DQ_ERROR_03'
              ELSE 'ok' END AS arbitrage_status,
         CASE WHEN ss.s IN (SELECT s FROM abad) THEN 'PARSE_ERROR' ELSE 'ok' END AS overview_status
  FROM ss LEFT JOIN rc ON rc.batch_second = ss.s
)"""

GATE_BACKTEST_SQL = _GATE_CTES + """
SELECT * FROM gates
"""

PUBLISHED_ROUTES_AS_OF_SQL = _GATE_CTES + """
SELECT id_moeda, nome_moeda, nome_corretora_compra, vlr_preco_compra, nome_corretora_venda, vlr_preco_venda,
       vlr_margem_lucro_percentual, vlr_volume_gargalo_usd, dt_hr_processado
FROM routes WHERE batch_second = (SELECT max(batch_second) FROM gates WHERE arbitrage_status = 'ok')
"""

_TOP_SCOPE = f"""
WITH b0 AS (SELECT max({q.second('processado_em')}) AS b FROM tb_assets),
top_assets AS (
  SELECT k FROM (
    SELECT {q.norm('id')} AS k, max({q.num('marketCapUsd')}) AS cap FROM tb_assets, b0
    WHERE {q.second('processado_em')} = b0.b GROUP BY 1) t
  ORDER BY cap DESC NULLS LAST, k LIMIT 20
),
ranked AS (
  SELECT tb_markets.*, row_number() OVER (PARTITION BY {q.norm('baseId')}
           ORDER BY {q.num('volumeUsd24Hr')} DESC NULLS LAST, {q.norm('exchangeId')}, {q.norm('quoteId')},
                    priceQuote) AS pos
  FROM tb_markets, b0 WHERE {q.second('processado_em')} = b0.b
),
scoped AS (SELECT * EXCLUDE (pos) FROM ranked WHERE pos <= 10 AND {q.norm('baseId')} IN (SELECT k FROM top_assets))"""

ARBITRAGE_ROUTES_TOP20_SQL = _TOP_SCOPE + ",\n" + ARBITRAGE_ROUTES_SQL.strip()[len("WITH "):].replace(
    "FROM tb_markets, bs", "FROM scoped, bs")

CONVERTED_QUOTE_ROUTES_SQL = f"""
WITH a AS (SELECT *, {q.second('processado_em')} AS s FROM tb_assets),
bs AS (SELECT max(s) AS b FROM a),
ab AS (SELECT {q.norm('id')} AS k, name, {q.num('priceUsd')} AS usd FROM a, bs WHERE a.s = bs.b AND {q.norm('id')} IS NOT NULL),
rates AS (SELECT k AS quote_key, max(usd) AS rate FROM ab GROUP BY k),
m AS (
  SELECT {q.norm('baseId')} AS k, baseId, exchangeId, {q.norm('exchangeId')} AS ek,
         {q.norm('quoteId')} AS quote_key, priceQuote, volumeUsd24Hr
  FROM tb_markets, bs WHERE {q.second('processado_em')} = bs.b
),
mr AS (
  SELECT m.*, CASE WHEN m.quote_key IN ({q.DOLLARS}) THEN 1.0 ELSE rates.rate END AS usd_rate
  FROM m LEFT JOIN rates ON rates.quote_key = m.quote_key
),
e AS (
  SELECT ek, name FROM (
    SELECT {q.norm('exchangeId')} AS ek, name,
           row_number() OVER (PARTITION BY {q.norm('exchangeId')}
                              ORDER BY processado_em DESC, name ASC NULLS FIRST) AS rn
    FROM tb_exchanges) t
  WHERE rn = 1 AND ek IS NOT NULL
),
j AS (
  SELECT mr.k AS id_moeda,
         {q.title('coalesce(ab.name, mr.baseId)')} AS nome_moeda,
         {q.title(f"coalesce(e.name, {q.slug_words('mr.exchangeId')})")} AS nome_corretora,
         mr.quote_key,
         {q.num('mr.priceQuote')} * mr.usd_rate AS preco,
         {q.num('mr.volumeUsd24Hr')} AS volume
  FROM mr JOIN ab ON mr.k = ab.k LEFT JOIN e ON mr.ek = e.ek
  WHERE mr.usd_rate IS NOT NULL
)""" + _legs() + f""",
quotes AS (
  SELECT n.id_moeda, b.quote_key AS buy_quote, s.quote_key AS sell_quote
  FROM n JOIN buy b ON b.id_moeda = n.id_moeda AND b.rn = 1 JOIN sell s ON s.id_moeda = n.id_moeda AND s.rn = 1
)
SELECT legs.{_ROUTE_COLUMNS.replace(", nome_moeda", ", legs.nome_moeda", 1)},
       {q.local('bs.b')} AS dt_hr_processado, quotes.buy_quote, quotes.sell_quote
FROM legs JOIN quotes USING (id_moeda), bs
WHERE buy_exchange <> sell_exchange AND buy_price > 0
"""
