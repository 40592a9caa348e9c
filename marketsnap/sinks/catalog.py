"""The five tables under fixed names in a Spark catalog, with column descriptions and labels.

Each name is a view over the files of its table.  Spark lists them anew for every query, and the view
of a refined table looks up the newest published version, so readers who know only the names see
each append and each publish at once.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

from marketsnap.schemas import (
    ARBITRAGE_SCHEMA,
    ARBITRAGE_TABLE,
    OVERVIEW_SCHEMA,
    OVERVIEW_TABLE,
    PARTITION,
    RAW_SCHEMAS,
    STAMP,
)
from marketsnap.sinks.tables import COMMITS, published_version
from marketsnap.sources.tables import histories_dir

REFINED_SCHEMAS = {ARBITRAGE_TABLE: ARBITRAGE_SCHEMA, OVERVIEW_TABLE: OVERVIEW_SCHEMA}

# Column descriptions, in English.
DESCRIPTIONS = {
    "tb_assets": {
        "id": "Asset slug", "rank": "Rank by market capitalisation", "symbol": "Ticker",
        "name": "Display name", "supply": "Circulating supply", "maxSupply": "Maximum supply",
        "marketCapUsd": "Market capitalisation in USD", "volumeUsd24Hr": "Traded volume over 24 hours in USD",
        "priceUsd": "Price in USD", "changePercent24Hr": "Price change over 24 hours in percent",
        "vwap24Hr": "Volume-weighted average price over 24 hours", "explorer": "Block explorer URL",
        "processado_em": "UTC time of the collection run",
    },
    "tb_exchanges": {
        "exchangeId": "Exchange slug", "name": "Display name", "rank": "Rank by volume",
        "percentTotalVolume": "Share of total volume in percent", "volumeUsd": "Traded volume in USD",
        "tradingPairs": "Number of trading pairs", "socket": "Whether a live socket is offered",
        "exchangeUrl": "Website", "updated": "Last update, epoch milliseconds",
        "processado_em": "UTC time of the collection run",
    },
    "tb_markets": {
        "exchangeId": "Exchange slug", "baseId": "Asset traded", "quoteId": "Asset it is priced in",
        "baseSymbol": "Ticker of the asset traded", "quoteSymbol": "Ticker of the quote asset",
        "volumeUsd24Hr": "Traded volume over 24 hours in USD", "priceQuote": "Price of one unit in the quote asset",
        "volumePercent": "Share of the exchange's volume in percent",
        "processado_em": "UTC time of the collection run",
    },
    ARBITRAGE_TABLE: {
        "id_moeda": "Normalised asset id", "nome_moeda": "Asset display name",
        "nome_corretora_compra": "Exchange to buy on", "vlr_preco_compra": "Buy price",
        "nome_corretora_venda": "Exchange to sell on", "vlr_preco_venda": "Sell price",
        "vlr_margem_lucro_percentual": "Gross margin as a fraction (0.10 is 10%)",
        "vlr_volume_gargalo_usd": "Smaller of the two legs' volumes",
        "dt_hr_processado": "Batch second as America/Sao_Paulo wall time",
    },
    OVERVIEW_TABLE: {
        "id_moeda": "Normalised asset id", "nome_moeda": "Asset display name", "sigla_moeda": "Upper-case ticker",
        "vlr_preco_usd": "Price in USD", "vlr_market_cap_usd": "Market capitalisation in USD",
        "vlr_volume_24h_usd": "Volume over 24 hours in USD", "vlr_variacao_24h_pct": "Change over 24 hours in percent",
        "vlr_vwap_24h": "Volume-weighted average price over 24 hours",
        "desc_sentimento_tendencia": "Trend label: Alta (up), Baixa (down) or Neutro",
        "dt_hr_processado": "Batch second as America/Sao_Paulo wall time",
    },
}

TABLE_COMMENTS = {
    "tb_assets": "Assets feed history, one row per asset per run",
    "tb_exchanges": "Exchanges feed history, one row per exchange per run",
    "tb_markets": "Markets feed history, one row per trading pair per run",
    ARBITRAGE_TABLE: "Best cross-exchange route per asset in the newest batch",
    OVERVIEW_TABLE: "Typed, trend-labelled assets of the newest batch",
}

LAYERS = {"tb_assets": "raw", "tb_exchanges": "raw", "tb_markets": "raw", ARBITRAGE_TABLE: "refined",
          OVERVIEW_TABLE: "refined"}


def _quote(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _stored_rows(spark: SparkSession, folder: str, table: str) -> str | None:
    """A query for the rows of a raw table below a folder, stored as one file or by day; None without rows."""
    names = ", ".join(f"`{f.name}`" for f in RAW_SCHEMAS[table].fields)
    for path, day in ((f"{folder}/{table}.parquet", f"to_date(`{STAMP}`)"), (f"{folder}/{table}", f"`{PARTITION}`")):
        try:
            spark.read.parquet(path)
        except AnalysisException:
            continue
        return f"SELECT {names}, {day} AS `{PARTITION}` FROM parquet.`{path}`"
    return None


class TableNames:
    """The names of the five tables in one namespace.

    `raw_roots` are the folders that hold the raw histories (rows of all of them count), and
    `refined_root` is where the refined tables are published.  Writers call `follow` after a step that
    may change which files belong to a name: a table's first load or publish, or a compaction.
    """

    def __init__(self, spark: SparkSession, namespace: str, refined_root: str, *raw_roots: str):
        self._spark, self._namespace, self._refined_root, self._raw_roots = spark, namespace, refined_root, raw_roots
        self._current: dict[str, str] = {}
        spark.sql(f"CREATE NAMESPACE IF NOT EXISTS `{namespace}`")

    def _rows(self, table: str) -> tuple[list[str], str | None]:
        """The columns of a table and a query for its rows, None if it has none yet."""
        if table in RAW_SCHEMAS:
            folders = [histories_dir(self._spark, root) for root in self._raw_roots]
            found = [rows for folder in folders if (rows := _stored_rows(self._spark, folder, table))]
            return [f"{f.name} {f.dataType.simpleString()}" for f in RAW_SCHEMAS[table].fields] + [f"{PARTITION} date"], " UNION ALL ".join(found)
        schema, path = REFINED_SCHEMAS[table], f"{self._refined_root}/{table}"
        columns = [f"{f.name} {f.dataType.simpleString()}" for f in schema.fields]
        if published_version(self._spark, self._refined_root, table) is None:
            return columns, None
        names = ", ".join(f"`{f.name}`" for f in schema.fields)
        return columns, f"SELECT {names} FROM parquet.`{path}` WHERE v = (SELECT max(version) FROM parquet.`{path}/{COMMITS}`)"

    def follow(self, *tables: str) -> None:
        """Let the names (default: all five) stand for the files that now hold their tables; an absent table is empty."""
        for table in tables or TABLE_COMMENTS:
            columns, rows = self._rows(table)
            if not rows:
                rows = f"SELECT {', '.join(f'CAST(NULL AS {kind}) AS `{name}`' for name, kind in map(str.split, columns))} WHERE false"
            if rows == self._current.get(table):
                continue
            notes = DESCRIPTIONS[table] | {PARTITION: "UTC day of the run"}
            described = ", ".join(f"`{name}` COMMENT {_quote(notes[name])}" for name, _ in map(str.split, columns))
            self._spark.sql(f"CREATE OR REPLACE VIEW `{self._namespace}`.`{table}` ({described}) COMMENT {_quote(TABLE_COMMENTS[table])} "
                            f"TBLPROPERTIES ('layer' = {_quote(LAYERS[table])}, 'project' = 'marketsnap') AS {rows}")
            self._current[table] = rows


def create_tables(spark: SparkSession, namespace: str, refined_root: str, *raw_roots: str) -> TableNames:
    """Declare the five tables in `namespace`, whether they hold rows yet or not."""
    names = TableNames(spark, namespace, refined_root, *raw_roots)
    names.follow()
    return names
