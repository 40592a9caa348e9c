"""Streaming jobs against their batch equivalents, under any micro-batching, replays and
restarts.  The landed responses are split into several files in a scrambled order, so a
run's responses (a failed assets response included) arrive across micro-batches."""

import os

import duckdb
import pytest
from pyspark.sql import functions as F

from helpers import rows_of, tuples
from marketsnap.plans.arbitrage import arbitrage_history, arbitrage_routes
from marketsnap.plans.load import ingest_all
from marketsnap.plans.publish import published_arbitrage
from marketsnap.sources.tables import RawTables, read_payloads
from marketsnap.streaming.jobs import PAYLOAD_TABLE
from marketsnap.streaming.refresh import (
    PAYLOAD_LATENESS_SQL,
    IncrementalRefresh,
    PayloadLateness,
    payload_stream,
)

PARTS = 4


@pytest.fixture(scope="module")
def tables(data_dir):
    return os.path.join(data_dir, "sf0.01")


@pytest.fixture(scope="module")
def landing(spark, tables, tmp_path_factory):
    """The landed responses written as PARTS files, part k holding payload_id % PARTS == k,
    written last part first."""
    root = str(tmp_path_factory.mktemp("landing"))
    payloads = read_payloads(spark, tables)
    for k in reversed(range(PARTS)):
        part = payloads.where(F.col("payload_id") % PARTS == k).coalesce(1)
        part.write.parquet(f"{root}/staging/part-{PARTS - k}")
    return root, payloads


def _publish_file(spark, root, index):
    """Move one staged part into the watched folder as a single Parquet file."""
    src = f"{root}/staging/part-{index}"
    name = next(f for f in os.listdir(src) if f.endswith(".parquet"))
    os.makedirs(f"{root}/watched", exist_ok=True)
    os.link(f"{src}/{name}", f"{root}/watched/feed_payloads_{index}.parquet")


@pytest.fixture(scope="module")
def batch_result(spark, tables, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("batch"))
    payloads = read_payloads(spark, tables)
    audit = ingest_all(spark, payloads, root)
    raw = RawTables.load(spark, tables).plus(RawTables.load_present(spark, root))
    return audit, raw


def test_restart_and_scrambled_order_match_batch(spark, tables, landing, batch_result, tmp_path):
    root, _ = landing
    audit, raw = batch_result
    job = IncrementalRefresh(spark, RawTables.load(spark, tables), str(tmp_path / "out"), publish=True, routes=True)
    checkpoint = str(tmp_path / "checkpoint")
    for index in (1, 2):
        _publish_file(spark, root, index)
    job.run(payload_stream(spark, f"{root}/watched", max_files=1), checkpoint)
    for index in (3, 4):  # restart from the checkpoint after more files landed
        _publish_file(spark, root, index)
    job.run(payload_stream(spark, f"{root}/watched", max_files=1), checkpoint)

    assert rows_of(job.store.audit()) == rows_of(audit)
    assert rows_of(published_arbitrage(spark, job.root)) == rows_of(arbitrage_routes(raw))
    seconds = audit.where(F.col("table_name").isin("tb_assets", "tb_markets")).select(
        F.date_trunc("second", "run_ts").alias("batch_second")).distinct()
    assert rows_of(job.route_history()) == rows_of(arbitrage_history(raw, seconds))



def test_replaying_a_micro_batch_is_idempotent(spark, tables, batch_result, tmp_path):
    audit, _ = batch_result
    job = IncrementalRefresh(spark, RawTables.load(spark, tables), str(tmp_path), publish=False)
    payloads = read_payloads(spark, tables)
    for epoch in range(PARTS):
        part = payloads.where(F.col("payload_id") % PARTS == epoch)
        job.handle(part, epoch)
        job.handle(part, epoch)  # the same micro-batch delivered again
    assert rows_of(job.store.audit()) == rows_of(audit)
    for table, df in job.store.raw().by_name().items():
        assert df.count() == sum(r["rows"] for r in audit.where(F.col("table_name") == table).collect())


def test_lateness_under_any_batching(spark, tables, landing, tmp_path):
    root, payloads = landing
    job = PayloadLateness(spark, str(tmp_path))
    for epoch in range(PARTS):
        job.handle(payloads.where(F.col("payload_id") % PARTS == (PARTS - 1 - epoch)), epoch)
    con = duckdb.connect()
    con.sql(f"CREATE VIEW feed_payloads AS SELECT * FROM '{tables}/feed_payloads.parquet'")
    assert rows_of(job.report()) == tuples(con.sql(PAYLOAD_LATENESS_SQL).fetchall())


def test_a_new_checkpoint_on_an_old_root_keeps_all_rows(spark, tables, batch_result, tmp_path):
    audit, _ = batch_result
    stream = f"{tables}/{PAYLOAD_TABLE}"
    for attempt in ("first", "second"):  # micro-batches count from 0 again
        job = IncrementalRefresh(spark, RawTables.load(spark, tables), str(tmp_path / "out"), publish=False)
        job.run(payload_stream(spark, stream), str(tmp_path / attempt))
        assert rows_of(job.store.audit()) == rows_of(audit)
        for table, df in job.store.raw().by_name().items():
            assert df.count() == sum(r["rows"] for r in audit.where(F.col("table_name") == table).collect())


def test_file_and_folder_give_equal_streams(spark, tables, tmp_path):
    payloads = read_payloads(spark, tables)
    payloads.repartition(3).write.parquet(str(tmp_path / "feed_payloads.parquet"))
    reports = []
    for name, path in (("file", f"{tables}/{PAYLOAD_TABLE}"), ("folder", str(tmp_path / PAYLOAD_TABLE))):
        job = PayloadLateness(spark, str(tmp_path / name))
        job.run(payload_stream(spark, path), str(tmp_path / f"{name}-checkpoint"))
        reports.append(rows_of(job.report()))
    assert reports[0] and reports[0] == reports[1]
