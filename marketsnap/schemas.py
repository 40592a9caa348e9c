"""Table schemas: raw feed histories, landed responses and the two refined tables."""

from __future__ import annotations

from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

STAMP = "processado_em"
PARTITION = "ingest_date"

# Allowed payload fields per feed, in table order (the raw tables add the run stamp).
ASSET_FIELDS = [
    "id", "rank", "symbol", "name", "supply", "maxSupply", "marketCapUsd",
    "volumeUsd24Hr", "priceUsd", "changePercent24Hr", "vwap24Hr", "explorer",
]
EXCHANGE_FIELDS = [
    "exchangeId", "name", "rank", "percentTotalVolume", "volumeUsd", "tradingPairs",
    "socket", "exchangeUrl", "updated",
]
MARKET_FIELDS = [
    "exchangeId", "baseId", "quoteId", "baseSymbol", "quoteSymbol", "volumeUsd24Hr",
    "priceQuote", "volumePercent",
]
# The markets feed sometimes names the volume share this way instead.
VOLUME_SHARE_ALIAS = "percentExchangeVolume"

FEED_FIELDS = {"assets": ASSET_FIELDS, "exchanges": EXCHANGE_FIELDS, "markets": MARKET_FIELDS}
FEED_TABLE = {"assets": "tb_assets", "exchanges": "tb_exchanges", "markets": "tb_markets"}
RAW_TABLES = ["tb_assets", "tb_exchanges", "tb_markets"]

# Text columns that carry numbers, per raw table.
NUMERIC_COLUMNS = {
    "tb_assets": ["rank", "supply", "maxSupply", "marketCapUsd", "volumeUsd24Hr", "priceUsd",
                  "changePercent24Hr", "vwap24Hr"],
    "tb_exchanges": ["rank", "percentTotalVolume", "volumeUsd", "tradingPairs", "updated"],
    "tb_markets": ["volumeUsd24Hr", "priceQuote", "volumePercent"],
}


def raw_schema(fields: list[str]) -> StructType:
    return StructType([StructField(f, StringType()) for f in fields] + [StructField(STAMP, TimestampType())])


RAW_SCHEMAS = {
    "tb_assets": raw_schema(ASSET_FIELDS),
    "tb_exchanges": raw_schema(EXCHANGE_FIELDS),
    "tb_markets": raw_schema(MARKET_FIELDS),
}

PAYLOAD_SCHEMA = StructType([
    StructField("payload_id", LongType()),
    StructField("feed", StringType()),
    StructField("request_url", StringType()),
    StructField("http_status", IntegerType()),
    StructField("fetched_at", TimestampType()),
    StructField("run_ts", TimestampType()),
    StructField("body", StringType()),
])

ARBITRAGE_SCHEMA = StructType([
    StructField("id_moeda", StringType()),
    StructField("nome_moeda", StringType()),
    StructField("nome_corretora_compra", StringType()),
    StructField("vlr_preco_compra", DoubleType()),
    StructField("nome_corretora_venda", StringType()),
    StructField("vlr_preco_venda", DoubleType()),
    StructField("vlr_margem_lucro_percentual", DoubleType()),
    StructField("vlr_volume_gargalo_usd", DoubleType()),
    StructField("dt_hr_processado", TimestampNTZType()),
])
ARBITRAGE_COLUMNS = ARBITRAGE_SCHEMA.fieldNames()
ARBITRAGE_LAYOUT = ["id_moeda", "nome_moeda", "nome_corretora_compra", "nome_corretora_venda"]

OVERVIEW_SCHEMA = StructType([
    StructField("id_moeda", StringType()),
    StructField("nome_moeda", StringType()),
    StructField("sigla_moeda", StringType()),
    StructField("vlr_preco_usd", DoubleType()),
    StructField("vlr_market_cap_usd", DoubleType()),
    StructField("vlr_volume_24h_usd", DoubleType()),
    StructField("vlr_variacao_24h_pct", DoubleType()),
    StructField("vlr_vwap_24h", DoubleType()),
    StructField("desc_sentimento_tendencia", StringType()),
    StructField("dt_hr_processado", TimestampNTZType()),
])
OVERVIEW_COLUMNS = OVERVIEW_SCHEMA.fieldNames()
OVERVIEW_LAYOUT = ["id_moeda", "nome_moeda"]

ARBITRAGE_TABLE = "tb_arbitragem_analitica"
OVERVIEW_TABLE = "tb_mercado_macro_analitica"
