"""Arbitrage building blocks: dollar-quoted market rows, their two legs, and the route filter."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketsnap.functions import (
    bottleneck_volume,
    is_dollar_quote,
    norm_key,
    slug_to_words,
    spread_margin,
    title_case,
)


def asset_names(assets: DataFrame, by: list[str]) -> DataFrame:
    """One row per asset key (and `by` columns) with what its display name needs.

    The route name is the least title-cased `coalesce(asset name, market baseId)` over all
    asset/market pairs; keeping the least asset title and whether a nameless row exists gives
    the same value without joining every copy of an asset row to every market row.
    """
    return (
        assets.select(*by, norm_key("id").alias("id_moeda"), "name")
        .where(F.col("id_moeda").isNotNull())
        .groupBy(*by, "id_moeda")
        .agg(F.min(title_case("name")).alias("asset_title"),
             F.max(F.col("name").isNull()).alias("nameless"),
             F.count(F.lit(1)).alias("asset_rows"))
    )


def dollar_markets(markets: DataFrame, by: list[str]) -> DataFrame:
    """Markets quoted in a dollar equivalent, with normalised keys; numbers still text."""
    return markets.where(is_dollar_quote("quoteId")).select(
        *by,
        norm_key("baseId").alias("id_moeda"),
        "baseId",
        "exchangeId",
        norm_key("exchangeId").alias("exchange_key"),
        norm_key("quoteId").alias("quote_key"),
        "priceQuote",
        "volumeUsd24Hr",
    )


def asset_markets(markets: DataFrame, names: DataFrame, by: list[str], parse) -> DataFrame:
    """Markets of known assets with the asset's display name and typed price and volume.

    `names` comes from `asset_names`.  Numbers are parsed after the join, so only used rows are read.
    """
    name = F.least(F.col("asset_title"), F.when(F.col("nameless"), title_case("baseId")))
    return (
        markets.join(names, [*by, "id_moeda"], "inner")
        .withColumns({"nome_moeda": name, "preco": parse("priceQuote", "priceQuote"), "volume": parse("volumeUsd24Hr", "volumeUsd24Hr")})
        .drop("asset_title", "nameless", "baseId", "priceQuote", "volumeUsd24Hr")
    )


def _with_display_names(markets: DataFrame) -> DataFrame:
    """`nome_corretora` in place of exchange_title and exchangeId; the id's words if there is no title."""
    name = F.coalesce(F.col("exchange_title"), title_case(slug_to_words("exchangeId")))
    return markets.withColumn("nome_corretora", name).drop("exchange_title", "exchangeId")


def with_exchange_names(markets: DataFrame, exchange_names: DataFrame, by: list[str]) -> DataFrame:
    """markets with `nome_corretora` in place of exchangeId.

    `exchange_names` maps exchange_key (plus `by`) to a raw name, title-cased here once per
    exchange rather than once per market row; the slug fallback is cased only for markets whose
    exchange has no name.
    """
    titled = exchange_names.select(*by, "exchange_key", title_case("exchange_name").alias("exchange_title"))
    return _with_display_names(markets.join(titled, [*by, "exchange_key"], "left"))


def with_exchange_names_as_of(markets: DataFrame, spells: DataFrame) -> DataFrame:
    """markets with `nome_corretora`, the name at their batch_second, in place of exchangeId.

    `spells` comes from `exchange_name_spells`.  Every task gets all of them, so markets stay where they
    are, grouped by asset or not, however many there are.
    """
    spells = F.broadcast(spells.withColumnRenamed("exchange_key", "named_key"))
    second, until = F.col("batch_second"), F.col("until")
    held = (F.col("exchange_key") == F.col("named_key")) & (F.col("since") <= second) & (until.isNull() | (second < until))
    return _with_display_names(markets.join(spells, held, "left").drop("named_key", "since", "until"))


def priced_markets(markets: DataFrame, names: DataFrame, exchange_names: DataFrame, by: list[str], parse) -> DataFrame:
    """Dollar markets of known assets with display names and typed price and volume."""
    return with_exchange_names(asset_markets(markets, names, by, parse), exchange_names, by)


def leg_candidates(markets: DataFrame, by: list[str]) -> DataFrame:
    """Of markets with typed prices, those that may be a leg of a route: each asset's cheapest and dearest, ties included.

    Few markets are left to look up exchange names for.  An asset with a price that is missing or
    not above 0 has no route, so none of its markets stay.  `nome_moeda` becomes that of the asset.
    """
    asset = Window.partitionBy(*by, "id_moeda")
    low, high = F.min("preco").over(asset), F.max("preco").over(asset)
    whole = F.count(F.when(F.col("preco").isNull(), 1)).over(asset) == 0
    return (markets.withColumns({"nome_moeda": F.min("nome_moeda").over(asset), "low": low, "high": high, "whole": whole})
            .where(F.col("whole") & (F.col("low") > 0) & ((F.col("preco") == F.col("low")) | (F.col("preco") == F.col("high"))))
            .drop("low", "high", "whole"))


def buy_order() -> Column:
    """Lowest price first, NULL lowest; ties: smaller exchange name (NULL first), higher volume."""
    return F.struct(F.col("preco").alias("price"), F.col("nome_corretora").alias("exchange"),
                    F.col("volume").isNull().alias("no_volume"), (-F.col("volume")).alias("minus_volume"))


def sell_order() -> Column:
    """Highest price first, NULL lowest; same ties as the buy leg."""
    return F.struct(F.col("preco").isNull().alias("no_price"), (-F.col("preco")).alias("minus_price"),
                    F.col("nome_corretora").alias("exchange"),
                    F.col("volume").isNull().alias("no_volume"), (-F.col("volume")).alias("minus_volume"))


def pick_legs(priced: DataFrame, by: list[str], *more: str) -> DataFrame:
    """Per asset: the cheapest and dearest market, each with its own exchange and volume.

    Two minima of ordering structs in one aggregation (partial aggregation before the
    shuffle) instead of ranking every row twice.  An ordering holds all that a leg consists of, so
    nothing else moves.  `markets` counts market/asset row pairs, as a row-level join of the batch
    would.  The columns `more` become part of each leg and settle full ties, the smallest first.
    """
    def leg(first: str, price: Column) -> Column:
        return F.struct(F.col(f"{first}.order.exchange").alias("exchange"), price.alias("price"),
                        (-F.col(f"{first}.order.minus_volume")).alias("volume"), *[F.col(f"{first}.{c}").alias(c) for c in more])

    return priced.groupBy(*by, "id_moeda").agg(
        F.min("nome_moeda").alias("nome_moeda"),
        F.min(F.struct(buy_order().alias("order"), *more)).alias("buy"),
        F.min(F.struct(sell_order().alias("order"), *more)).alias("sell"),
        F.sum("asset_rows").alias("markets"),
    ).withColumns({"buy": leg("buy", F.col("buy.order.price")), "sell": leg("sell", -F.col("sell.order.minus_price"))})


def asset_legs(markets: DataFrame, names: DataFrame, by: list[str], *more: str) -> DataFrame:
    """`pick_legs` of markets that have typed prices and exchange names but no asset yet.

    Each task reduces its markets to one row per asset before any move, and assets are joined to
    those few rows, so a long history moves no markets.  `names` comes from `asset_names`.
    """
    own = markets.withColumns({"nome_moeda": title_case("baseId"), "asset_rows": F.lit(1)})
    return (
        pick_legs(own, by, *more).join(names, [*by, "id_moeda"], "inner")
        .withColumns({"nome_moeda": F.least(F.col("asset_title"), F.when(F.col("nameless"), F.col("nome_moeda"))),
                      "markets": F.col("markets") * F.col("asset_rows")})
        .drop("asset_title", "nameless", "asset_rows")
    )


def routes_from_legs(legs: DataFrame, by: list[Column | str], processed: Column, *more: Column) -> DataFrame:
    """Keep assets whose legs are on different exchanges with a positive buy price.

    A NULL name or price fails the test, so a NULL, zero or negative lowest price removes
    the whole asset.  `more` columns of the legs come last.
    """
    return legs.where(
        (F.col("buy.exchange") != F.col("sell.exchange")) & (F.col("buy.price") > 0)
    ).select(
        *by,
        "id_moeda",
        "nome_moeda",
        F.col("buy.exchange").alias("nome_corretora_compra"),
        F.col("buy.price").alias("vlr_preco_compra"),
        F.col("sell.exchange").alias("nome_corretora_venda"),
        F.col("sell.price").alias("vlr_preco_venda"),
        spread_margin(F.col("buy.price"), F.col("sell.price")).alias("vlr_margem_lucro_percentual"),
        bottleneck_volume(F.col("buy.volume"), F.col("sell.volume")).alias("vlr_volume_gargalo_usd"),
        processed.alias("dt_hr_processado"),
        *more,
    )
