"""Publishing the two refined tables behind their gates."""

from __future__ import annotations

from pyspark.sql import DataFrame

from marketsnap.plans.arbitrage import arbitrage_routes
from marketsnap.plans.overview import market_overview
from marketsnap.schemas import (
    ARBITRAGE_LAYOUT,
    ARBITRAGE_SCHEMA,
    ARBITRAGE_TABLE,
    OVERVIEW_LAYOUT,
    OVERVIEW_SCHEMA,
    OVERVIEW_TABLE,
)
from marketsnap.sinks.tables import publish_snapshot, read_published
from marketsnap.sources.tables import RawTables


def publish_arbitrage(raw: RawTables, root: str, second: int | None = None) -> int:
    """Gate and publish the arbitrage table; returns the rows published.

    Raises GateError (DQ_ERROR_01 / DQ_ERROR_03) or a PARSE_ERROR failure; the published
    table is then left as it was.
    """
    _, rows = publish_snapshot(arbitrage_routes(raw, second), root, ARBITRAGE_TABLE, ARBITRAGE_LAYOUT)
    return rows


def publish_overview(raw: RawTables, root: str, second: int | None = None) -> int:
    """Gate and publish the market overview table; returns the rows published."""
    _, rows = publish_snapshot(market_overview(raw, second), root, OVERVIEW_TABLE, OVERVIEW_LAYOUT)
    return rows


def published_arbitrage(raw_or_spark, root: str) -> DataFrame:
    spark = raw_or_spark.assets.sparkSession if isinstance(raw_or_spark, RawTables) else raw_or_spark
    return read_published(spark, root, ARBITRAGE_TABLE, ARBITRAGE_SCHEMA)


def published_overview(raw_or_spark, root: str) -> DataFrame:
    spark = raw_or_spark.assets.sparkSession if isinstance(raw_or_spark, RawTables) else raw_or_spark
    return read_published(spark, root, OVERVIEW_TABLE, OVERVIEW_SCHEMA)
