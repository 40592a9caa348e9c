"""Jobs over a folder of tables: each takes (spark, tables_dir) and returns a DataFrame.

Jobs that write (raw appends, publishing, history tables, quarantine, compaction) write into
a new folder below the cluster's shared folder (`spark.checkpoint.dir`) and return what they
read back from it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketsnap.operators import topk
from marketsnap.plans import arbitrage as arb
from marketsnap.plans import assets as ast
from marketsnap.plans import markets as mkt
from marketsnap.plans import overview as ovw
from marketsnap.plans import performance as perf
from marketsnap.plans import quality as qa
from marketsnap.plans import trading
from marketsnap.plans.cleaning import write_clean_markets
from marketsnap.plans.consensus import consensus_values
from marketsnap.plans.forecast import margin_forecast
from marketsnap.plans.ingest import load_audit
from marketsnap.plans.load import compact_histories, ingest_all, ingest_feed_rows, reload_runs
from marketsnap.plans.publish import (
    publish_arbitrage,
    publish_overview,
    published_arbitrage,
    published_overview,
)
from marketsnap.plans.refresh import catch_up_runs, refresh_run, republish
from marketsnap.schemas import ARBITRAGE_LAYOUT, ARBITRAGE_SCHEMA, ARBITRAGE_TABLE, PARTITION, RAW_SCHEMAS
from marketsnap.session import configure, job_dir
from marketsnap.sinks.tables import publish_snapshot, read_published, write_partitioned
from marketsnap.sources.tables import RawTables, read_payloads


def _raw(spark: SparkSession, tables_dir: str) -> RawTables:
    configure(spark)
    return RawTables.load(spark, tables_dir)


def _payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    configure(spark)
    return read_payloads(spark, tables_dir)


# --- refined tables ---------------------------------------------------------------------

def arbitrage_routes_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute, gate and publish the arbitrage table; returns the published rows."""
    raw = _raw(spark, tables_dir)
    root = job_dir(spark, "arbitrage")
    publish_arbitrage(raw, root)
    return published_arbitrage(spark, root)


def market_overview_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute, gate and publish the market overview table; returns the published rows."""
    raw = _raw(spark, tables_dir)
    root = job_dir(spark, "overview")
    publish_overview(raw, root)
    return published_overview(spark, root)


def arbitrage_routes_top20_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Arbitrage routes within the request scope (top 20 assets x top 10 markets), gated."""
    raw = _raw(spark, tables_dir)
    root = job_dir(spark, "arbitrage-top20")
    publish_snapshot(arb.arbitrage_routes_top20(raw), root, ARBITRAGE_TABLE, ARBITRAGE_LAYOUT)
    return read_published(spark, root, ARBITRAGE_TABLE, ARBITRAGE_SCHEMA)


def dollar_quoted_markets_job(spark, tables_dir):
    return arb.dollar_quoted_markets(_raw(spark, tables_dir))


def market_price_extremes_job(spark, tables_dir):
    return arb.market_price_extremes(_raw(spark, tables_dir))


def route_candidates_job(spark, tables_dir):
    return arb.route_candidates(_raw(spark, tables_dir))


def converted_quote_routes_job(spark, tables_dir):
    return arb.converted_quote_routes(_raw(spark, tables_dir))


# --- history ----------------------------------------------------------------------------

def _history_table(spark: SparkSession, df: DataFrame, job: str) -> DataFrame:
    """Write a history table partitioned by UTC day of batch_second; read it back."""
    path = f"{job_dir(spark, job)}/{job}"
    by_day = df.withColumn(PARTITION, F.to_date("batch_second"))
    by_day = by_day.repartitionByRange(int(spark.conf.get("spark.sql.shuffle.partitions")),
                                       F.col(PARTITION), F.col("batch_second"), F.col("id_moeda"))
    write_partitioned(by_day, path, PARTITION)
    return spark.read.parquet(path).drop(PARTITION)


def arbitrage_history_job(spark, tables_dir):
    return _history_table(spark, arb.arbitrage_history(_raw(spark, tables_dir)), "arbitrage_history")


def overview_history_job(spark, tables_dir):
    return _history_table(spark, ovw.overview_history(_raw(spark, tables_dir)), "overview_history")


def daily_spread_stats_job(spark, tables_dir):
    return arb.daily_spread_stats(_raw(spark, tables_dir))


def route_persistence_job(spark, tables_dir):
    return arb.route_persistence(_raw(spark, tables_dir))


def exchange_leg_frequency_job(spark, tables_dir):
    return arb.exchange_leg_frequency(_raw(spark, tables_dir))


def approx_margin_quantiles_job(spark, tables_dir):
    return arb.approx_margin_quantiles(_raw(spark, tables_dir))


def gate_backtest_job(spark, tables_dir):
    return qa.gate_backtest(_raw(spark, tables_dir))


def published_routes_as_of_job(spark, tables_dir, as_of: dt.datetime | None = None):
    return qa.published_routes_as_of(_raw(spark, tables_dir), as_of)


# --- assets and exchanges ---------------------------------------------------------------

def asset_daily_ohlc_job(spark, tables_dir):
    return ast.asset_daily_ohlc(_raw(spark, tables_dir))


def asset_return_series_job(spark, tables_dir):
    return ast.asset_return_series(_raw(spark, tables_dir))


def trend_transitions_job(spark, tables_dir):
    return ast.trend_transitions(_raw(spark, tables_dir))


def rank_movers_job(spark, tables_dir):
    return ast.rank_movers(_raw(spark, tables_dir))


def asset_listing_spans_job(spark, tables_dir):
    return ast.asset_listing_spans(_raw(spark, tables_dir))


def asset_dimension_job(spark, tables_dir):
    return ast.asset_dimension(_raw(spark, tables_dir))


def asset_attribute_history_job(spark, tables_dir):
    return ast.asset_attribute_history(_raw(spark, tables_dir))


def exchange_name_history_job(spark, tables_dir):
    return ast.exchange_name_history(_raw(spark, tables_dir))


def exchange_rebrands_job(spark, tables_dir):
    return ast.exchange_rebrands(_raw(spark, tables_dir))


def exchange_latest_names_job(spark, tables_dir):
    return ast.exchange_latest_names(_raw(spark, tables_dir))


def latest_batch_assets_job(spark, tables_dir):
    return ast.latest_batch_assets(_raw(spark, tables_dir))


def latest_batch_second_job(spark, tables_dir):
    return ast.latest_batch_second(_raw(spark, tables_dir))


def top_assets_by_market_cap_job(spark, tables_dir):
    return topk.top_assets_by_market_cap(_raw(spark, tables_dir).assets, 20)


def top_exchanges_by_rank_job(spark, tables_dir):
    return topk.top_exchanges_by_rank(_raw(spark, tables_dir).exchanges, 150)


def top_markets_per_asset_job(spark, tables_dir):
    return topk.top_markets_per_asset(_raw(spark, tables_dir).markets, 10)


# --- markets ----------------------------------------------------------------------------

def asset_price_dispersion_job(spark, tables_dir):
    return mkt.asset_price_dispersion(_raw(spark, tables_dir))


def exchange_price_premium_job(spark, tables_dir):
    return mkt.exchange_price_premium(_raw(spark, tables_dir))


def cross_feed_price_check_job(spark, tables_dir):
    return mkt.cross_feed_price_check(_raw(spark, tables_dir))


def vwap_deviation_job(spark, tables_dir):
    return mkt.vwap_deviation(_raw(spark, tables_dir))


def exchange_volume_share_job(spark, tables_dir):
    return mkt.exchange_volume_share(_raw(spark, tables_dir))


def quote_mix_job(spark, tables_dir):
    return mkt.quote_mix(_raw(spark, tables_dir))


def asset_exchange_coverage_job(spark, tables_dir):
    return mkt.asset_exchange_coverage(_raw(spark, tables_dir))


def market_pair_spans_job(spark, tables_dir):
    return mkt.market_pair_spans(_raw(spark, tables_dir))


def unmatched_market_assets_job(spark, tables_dir):
    return mkt.unmatched_market_assets(_raw(spark, tables_dir))


def unknown_exchange_markets_job(spark, tables_dir):
    return mkt.unknown_exchange_markets(_raw(spark, tables_dir))


def orphan_market_batches_job(spark, tables_dir):
    return mkt.orphan_market_batches(_raw(spark, tables_dir))


def stale_publish_runs_job(spark, tables_dir):
    return mkt.stale_publish_runs(_raw(spark, tables_dir))


def approx_distinct_pairs_daily_job(spark, tables_dir):
    return mkt.approx_distinct_pairs_daily(_raw(spark, tables_dir))


def approx_top_exchanges_job(spark, tables_dir):
    return mkt.approx_top_exchanges(_raw(spark, tables_dir))


# --- quality ----------------------------------------------------------------------------

def payload_quarantine_job(spark, tables_dir):
    """Quarantine unloadable responses into their own table; returns that table."""
    path = f"{job_dir(spark, 'payload_quarantine')}/payload_quarantine"
    qa.payload_quarantine(_payloads(spark, tables_dir)).write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def payload_field_drift_job(spark, tables_dir):
    return qa.payload_field_drift(_payloads(spark, tables_dir))


def run_completeness_job(spark, tables_dir):
    return qa.run_completeness(_payloads(spark, tables_dir))


def response_status_summary_job(spark, tables_dir):
    return qa.response_status_summary(_payloads(spark, tables_dir))


def numeric_parse_quarantine_job(spark, tables_dir):
    """Count bad numeric text and write the rows holding it to per-table quarantine tables."""
    raw = _raw(spark, tables_dir)
    root = job_dir(spark, "numeric_quarantine")
    for name, df in raw.by_name().items():
        qa.quarantined_rows(df, name).write.mode("errorifexists").parquet(f"{root}/{name}")
    return qa.numeric_parse_quarantine(raw)


def column_null_profile_job(spark, tables_dir):
    return qa.column_null_profile(_raw(spark, tables_dir))


def duplicate_raw_rows_job(spark, tables_dir):
    return qa.duplicate_raw_rows(_raw(spark, tables_dir))


def compact_raw_history_job(spark, tables_dir):
    """Rewrite the three histories without repeated appends; returns the compacted markets."""
    raw = _raw(spark, tables_dir)
    root = job_dir(spark, "compact")
    compact_histories(raw, root)
    return RawTables.load_present(spark, root).markets.select(*RAW_SCHEMAS["tb_markets"].fieldNames())


def source_freshness_check_job(spark, tables_dir):
    return qa.source_freshness_check(_raw(spark, tables_dir))


def volume_gate_report_job(spark, tables_dir):
    return qa.volume_gate_report(_raw(spark, tables_dir))


def load_audit_job(spark, tables_dir):
    return load_audit(_raw(spark, tables_dir).by_name())


# --- loading and refreshing -------------------------------------------------------------

def _ingest_job(spark, tables_dir, feed):
    payloads = _payloads(spark, tables_dir)
    root = job_dir(spark, f"ingest-{feed}")
    return ingest_feed_rows(spark, payloads, feed, root)


def ingest_assets_job(spark, tables_dir):
    return _ingest_job(spark, tables_dir, "assets")


def ingest_exchanges_job(spark, tables_dir):
    return _ingest_job(spark, tables_dir, "exchanges")


def ingest_markets_job(spark, tables_dir):
    return _ingest_job(spark, tables_dir, "markets")


def refresh_run_job(spark, tables_dir, run_ts: dt.datetime | None = None):
    """One run end to end on top of the given history; returns the run report."""
    configure(spark)
    history = RawTables.load(spark, tables_dir)
    payloads = read_payloads(spark, tables_dir)
    return refresh_run(spark, payloads, history, job_dir(spark, "refresh"), run_ts)


def catch_up_runs_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Catch up on all landed runs, with the tables named in a new namespace for the time of the job."""
    payloads, root = _payloads(spark, tables_dir), job_dir(spark, "catch-up")
    namespace = "catch_up_" + root.rpartition("-")[2]
    try:
        return catch_up_runs(spark, payloads, tables_dir, root, namespace)
    finally:
        spark.sql(f"DROP NAMESPACE IF EXISTS `{namespace}` CASCADE")


def reload_runs_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load all landed responses, heal their runs from the newest good ones, and publish from the healed tables."""
    payloads, root = _payloads(spark, tables_dir), job_dir(spark, "reload")
    ingest_all(spark, payloads, root)
    report = reload_runs(payloads, _raw(spark, tables_dir).plus(RawTables.load_present(spark, root)), root)
    republish(RawTables.load_present(spark, root), root)
    return report


# --- performance and trading --------------------------------------------------------------

def market_index_history_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return perf.market_index_history(_raw(spark, tables_dir))


def asset_risk_profile_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return perf.asset_risk_profile(_raw(spark, tables_dir))


def implied_quote_values_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return mkt.implied_quote_values(_raw(spark, tables_dir))


def consensus_values_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return consensus_values(_raw(spark, tables_dir))


def margin_forecast_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return margin_forecast(_raw(spark, tables_dir).assets, arbitrage_history_job(spark, tables_dir))


def triangular_routes_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trading.triangular_routes(_raw(spark, tables_dir))


def route_decay_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trading.route_decay(_raw(spark, tables_dir))


def route_confirmation_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    folder = job_dir(spark, "route-prices")
    arb.history_prices(_raw(spark, tables_dir)).write.parquet(folder)
    return trading.route_confirmation(spark.read.parquet(folder))


def exchange_shortlist_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    folder = job_dir(spark, "exchange-offers")
    trading.exchange_offers(_raw(spark, tables_dir)).write.parquet(folder)
    return trading.exchange_shortlist(spark.read.parquet(folder))


def clean_market_history_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return write_clean_markets(_raw(spark, tables_dir), job_dir(spark, "clean-markets"))
