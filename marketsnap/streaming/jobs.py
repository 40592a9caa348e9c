"""Streaming jobs over a folder of tables: each takes (spark, tables_dir).

The landed responses (`feed_payloads.parquet`, one file or a folder of them) are read as a file stream; state, checkpoints
and outputs go to a new folder below the cluster's shared folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketsnap.plans.publish import published_arbitrage
from marketsnap.session import configure, job_dir
from marketsnap.sources.tables import RawTables
from marketsnap.streaming.refresh import IncrementalRefresh, PayloadLateness, payload_stream

# Either name a table may have.  Given a pattern, a file stream takes single files and folders alike.
PAYLOAD_TABLE = "{feed_payloads,feed_payloads.parquet}"


def _stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    return payload_stream(spark, f"{tables_dir}/{PAYLOAD_TABLE}")


def _refresh(spark: SparkSession, tables_dir: str, job: str, publish: bool, routes: bool) -> IncrementalRefresh:
    configure(spark)
    root = job_dir(spark, job)
    refresh = IncrementalRefresh(spark, RawTables.load(spark, tables_dir), root, publish=publish, routes=routes)
    refresh.run(_stream(spark, tables_dir), f"{root}/_checkpoint")
    return refresh


def incremental_refresh_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream-ingest the landed responses and republish; returns the final arbitrage table."""
    refresh = _refresh(spark, tables_dir, "incremental_refresh", publish=True, routes=False)
    return published_arbitrage(spark, refresh.root)


def stream_ingest_audit_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream-ingest the landed responses; returns rows appended per raw table and run."""
    return _refresh(spark, tables_dir, "stream_ingest_audit", publish=False, routes=False).store.audit()


def stream_route_history_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream-ingest and keep arbitrage routes per batch second the stream touched."""
    return _refresh(spark, tables_dir, "stream_route_history", publish=False, routes=True).route_history()


def payload_lateness_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Streaming report of responses that arrived after a newer run had arrived."""
    configure(spark)
    root = job_dir(spark, "payload_lateness")
    job = PayloadLateness(spark, root)
    job.run(_stream(spark, tables_dir), f"{root}/_checkpoint")
    return job.report()
