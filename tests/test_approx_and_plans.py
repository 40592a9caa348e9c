"""Approximate queries against exact answers, the replaying fetcher, and plan shapes."""

import datetime as dt
import json
import math
import os
import re

import pytest
from pyspark.sql import functions as F

from helpers import raw_tables, rows_of, ts
from marketsnap.functions import norm_key
from marketsnap.operators.dimension import exchange_name_spells
from marketsnap.operators.routes import asset_legs, leg_candidates, with_exchange_names_as_of
from marketsnap.plans import arbitrage, markets
from marketsnap.plans.forecast import margin_forecast
from marketsnap.plans.ingest import feed_rows
from marketsnap.plans.quality import compacted, duplicate_raw_rows, source_freshness_check
from marketsnap.plans.refresh import scheduled_run
from marketsnap.plans.trading import route_decay
from marketsnap.sinks import tables
from marketsnap.sources.fetch import fetch_run, http_fetcher, replay_fetcher
from marketsnap.sinks.tables import append_raw
from marketsnap.sources.tables import RawTables, read_payloads, stored_by_day


@pytest.fixture(scope="module")
def folder(data_dir):
    return os.path.join(data_dir, "sf0.01")


@pytest.fixture(scope="module")
def raw(spark, folder):
    return RawTables.load(spark, folder)


def test_distinct_pairs_within_two_percent(raw):
    approx = {r["day"]: r for r in markets.approx_distinct_pairs_daily(raw).collect()}
    keys = raw.markets.select(F.to_date("processado_em").alias("day"), norm_key("exchangeId").alias("e"),
                              norm_key("baseId").alias("b"), norm_key("quoteId").alias("q"))
    exact = keys.groupBy("day").agg(
        F.count(F.lit(1)).alias("rows"),
        F.countDistinct(F.when(F.col("e").isNotNull() & F.col("b").isNotNull() & F.col("q").isNotNull(),
                               F.struct("e", "b", "q"))).alias("pairs")).collect()
    assert len(exact) == len(approx)
    for r in exact:
        got = approx[r["day"]]
        assert got["rows"] == r["rows"]
        assert abs(got["pairs"] - r["pairs"]) <= 0.02 * r["pairs"]


def test_margin_quantiles_follow_the_rank_rule(raw):
    history = arbitrage.arbitrage_history(raw)
    margins = sorted(r[0] for r in history.select("vlr_margem_lucro_percentual").collect())
    n = len(margins)
    for row in arbitrage.approx_margin_quantiles(raw, history).collect():
        assert row["n_routes"] == n
        target = math.ceil(row["p"] * n)
        ranks = [i + 1 for i, m in enumerate(margins) if m == row["margin"]]
        assert ranks and min(abs(r - target) for r in ranks) <= 0.01 * n


def test_freshness_with_fixed_clock(raw):
    now = dt.datetime(2025, 1, 1, 0, 0, 2, tzinfo=dt.timezone.utc)
    fresh = source_freshness_check(raw, now=now, max_age_hours=3).first()
    assert fresh["newest_second"] == dt.datetime(2024, 12, 31, 22, 0, 2)
    assert fresh["age_hours"] == pytest.approx(2.0) and fresh["passed"] is True and fresh["code"] is None
    stale = source_freshness_check(raw, now=now, max_age_hours=1).first()
    assert stale["passed"] is False and stale["code"] == "STALE_SOURCE"


def test_replayed_fetch_loads_like_the_landed_run(spark, folder, tmp_path):
    landed = read_payloads(spark, folder)
    run_ts = dt.datetime(2025, 1, 1, 12, 0, 2, 105323, tzinfo=dt.timezone.utc)
    fetched = fetch_run(spark, replay_fetcher(landed), "https://api.feedhub.example/v3", run_ts,
                        str(tmp_path / "landing"))
    original = landed.where(F.col("run_ts") == F.lit(run_ts))
    for feed in ("assets", "exchanges"):
        assert sorted(feed_rows(fetched, feed).collect()) == sorted(feed_rows(original, feed).collect())
    # one markets request per fetched asset id
    assets = feed_rows(original, "assets").select("id").distinct().count()
    assert fetched.where(F.col("feed") == "markets").count() == assets


def test_newest_batch_filter_reaches_the_scan(raw):
    plan = arbitrage.arbitrage_routes(raw)._jdf.queryExecution().sparkPlan().toString()
    assert "PushedFilters: [IsNotNull(processado_em), GreaterThanOrEqual(processado_em" in plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_history_plan_has_no_pairs_or_python(raw):
    plan = arbitrage.arbitrage_history(raw)._jdf.queryExecution().sparkPlan().toString()
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    assert "EvalPython" not in plan


def test_http_fetcher_against_a_file_mirror(spark, tmp_path):
    """The executor-side fetcher over file: URLs of a mirror made up for the test; the
    missing markets file stands for a timed-out request."""
    mirror = tmp_path / "api"
    mirror.mkdir()
    assets = [{"id": "a", "name": "A"}, {"id": "b", "name": "B"}]
    (mirror / "assets?limit=20").write_text(json.dumps({"data": assets}))
    (mirror / "exchanges?limit=150").write_text(json.dumps({"data": [{"exchangeId": "x", "name": "X"}]}))
    (mirror / "markets?baseId=a&limit=10").write_text(json.dumps({"data": [
        {"exchangeId": "x", "baseId": "a", "quoteId": "tether", "priceQuote": 1.5, "volumeUsd24Hr": "2"}]}))
    run_ts = dt.datetime(2025, 2, 1, 12, 0, tzinfo=dt.timezone.utc)
    landed = fetch_run(spark, http_fetcher(timeout=5, partitions=2), f"file://{mirror}", run_ts,
                       str(tmp_path / "landing"))
    status = {(r["feed"], r["request_url"].rsplit("/", 1)[-1]): r["http_status"] for r in landed.collect()}
    assert status == {("assets", "assets?limit=20"): 200, ("exchanges", "exchanges?limit=150"): 200,
                      ("markets", "markets?baseId=a&limit=10"): 200, ("markets", "markets?baseId=b&limit=10"): None}
    rows = feed_rows(landed, "markets").collect()
    assert [(r["baseId"], r["priceQuote"]) for r in rows] == [("a", "1.5")]


def test_requests_without_limits_go_out_in_parallel(spark, tmp_path):
    """A mirror of 50 assets made up for the test, larger than the usual limits."""
    mirror = tmp_path / "api"
    mirror.mkdir()
    (mirror / "assets").write_text(json.dumps({"data": [{"id": f"a{i}", "name": "A"} for i in range(50)]}))
    (mirror / "exchanges").write_text(json.dumps({"data": []}))
    run_ts = dt.datetime(2025, 2, 3, tzinfo=dt.timezone.utc)
    fetcher = http_fetcher(timeout=5, partitions=4)
    landed = fetch_run(spark, fetcher, f"file://{mirror}", run_ts, str(tmp_path / "landing"), None, None, None)
    requests = landed.where("feed = 'markets'").select("feed", "request_url", "run_ts", F.lit("a").alias("asset_id"))
    assert requests.where("request_url not like '%limit=%'").count() == 50
    assert fetcher(requests).select(F.spark_partition_id().alias("p")).distinct().count() == 4


def test_margin_quantiles_on_empty_history(spark):
    empty = raw_tables(spark)
    rows = arbitrage.approx_margin_quantiles(empty, arbitrage.arbitrage_history(empty)).collect()
    assert [(r["p"], r["n_routes"], r["margin"]) for r in rows] == [(0.5, 0, None), (0.9, 0, None), (0.99, 0, None)]


def test_scheduled_run_from_a_file_mirror(spark, tmp_path):
    """Fetch, land, load and publish one run from a mirror made up for the test."""
    mirror = tmp_path / "api"
    mirror.mkdir()
    (mirror / "assets?limit=20").write_text(json.dumps({"data": [{"id": "a", "name": "A", "priceUsd": "2"}]}))
    (mirror / "exchanges?limit=150").write_text(json.dumps({"data": [{"exchangeId": "x", "name": "X"}]}))
    (mirror / "markets?baseId=a&limit=10").write_text(json.dumps({"data": [
        {"exchangeId": "x", "baseId": "a", "quoteId": "tether", "priceQuote": "1", "volumeUsd24Hr": "3"},
        {"exchangeId": "y", "baseId": "a", "quoteId": "dai", "priceQuote": "1.2", "volumeUsd24Hr": "4"}]}))
    run_ts = dt.datetime(2025, 2, 2, 12, 0, tzinfo=dt.timezone.utc)
    report = scheduled_run(spark, http_fetcher(timeout=5), f"file://{mirror}", raw_tables(spark),
                           str(tmp_path / "landing"), str(tmp_path / "work"), run_ts).first()
    assert (report["assets_rows"], report["exchanges_rows"], report["markets_rows"]) == (1, 1, 2)
    assert (report["arbitrage_rows"], report["overview_rows"], report["status"]) == (1, 1, "ok")


def test_day_partitions_are_pruned_for_the_newest_batch(spark, raw, tmp_path):
    root = str(tmp_path / "raw")
    for name, df in raw.by_name().items():
        append_raw(df.drop("ingest_date"), f"{root}/{name}")
    stored = RawTables.load_present(spark, root)
    assert stored_by_day(stored.markets)
    plan = arbitrage.arbitrage_routes(stored)._jdf.queryExecution().sparkPlan().toString()
    assert "PartitionFilters: [isnotnull(ingest_date" in plan and "(ingest_date" in plan
    assert rows_of(arbitrage.arbitrage_routes(stored)) == rows_of(arbitrage.arbitrage_routes(raw))


def test_only_possible_legs_stay(spark):
    """Exchange names settle ties in price, so ties stay; an asset with an unknown or zero price has no route."""
    rows = [("a", 1.0, "x"), ("a", 1.0, "y"), ("a", 2.0, "z"), ("a", 3.0, "x"), ("b", None, "x"), ("b", 2.0, "y"), ("c", 0.0, "x"), ("c", 1.0, "y")]
    rows = spark.createDataFrame(rows, "id_moeda string, preco double, exchange_key string").withColumn("nome_moeda", F.col("exchange_key"))
    kept = leg_candidates(rows, []).select("id_moeda", "preco", "exchange_key", "nome_moeda")
    assert rows_of(kept) == [("a", 1.0, "x", "x"), ("a", 1.0, "y", "x"), ("a", 3.0, "x", "x")]


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_more_rows_go_to_more_tasks(spark, monkeypatch):
    monkeypatch.setattr(tables, "ROWS_PER_TASK", 10)
    raw = raw_tables(spark, assets=[{"id": str(i % 200), "processado_em": ts("2024-01-01 12:00:00")} for i in range(400)])
    once = compacted(raw.assets, "tb_assets")
    assert re.findall(r"Exchange .*, (\d+)\)", _plan(once)) == ["40"]
    assert once.count() == 200
    copies = duplicate_raw_rows(raw)
    assert "40" in re.findall(r"Exchange hashpartitioning\(id.*, (\d+)\)", _plan(copies))
    assert copies.select("table_name", "rows", "distinct_rows").collect() == [("tb_assets", 400, 200)]


def test_later_offers_are_read_once(spark):
    scans = re.findall(r"ExistingRDD\s*\[exchangeId#\d+,\s*baseId", _plan(route_decay(raw_tables(spark))))
    assert len(scans) == 2  # prices of the routes, later offers


def test_prices_of_an_asset_are_written_together(spark):
    plan = _plan(arbitrage.history_prices(raw_tables(spark)))
    assert "id_moeda" in re.search(r"Join \[(.*?)\]", plan)[1]


@pytest.mark.parametrize("query", [
    arbitrage.route_persistence,
    arbitrage.daily_spread_stats,
    arbitrage.arbitrage_history,
    lambda raw: margin_forecast(raw.assets, arbitrage.arbitrage_history(raw)),
    arbitrage.approx_margin_quantiles,
])
def test_markets_stay_grouped_while_exchanges_are_named(spark, query):
    """Exchange names come to the markets, which move by asset and second only."""
    plan = _plan(query(raw_tables(spark)))
    moved = re.findall(r"Exchange hashpartitioning\((.*?), \d+\)", plan)
    assert moved and not [keys for keys in moved if "exchange_key" in keys and "batch_second" in keys]
    assert "BroadcastHashJoin [exchange_key" in plan


@pytest.mark.parametrize("query", [
    arbitrage.daily_spread_stats,
    arbitrage.arbitrage_history,
    lambda raw: margin_forecast(raw.assets, arbitrage.arbitrage_history(raw)),
    arbitrage.approx_margin_quantiles,
])
def test_markets_are_reduced_to_legs_before_they_move(spark, query):
    """What moves by asset and second is one row per asset from each task, never the markets themselves."""
    moved = re.findall(r"Exchange hashpartitioning\(batch_second#\w+, id_moeda.*\n\W*(?:\*\(\d+\) )?(\w+)", _plan(query(raw_tables(spark))))
    assert moved and all(step.endswith("Aggregate") for step in moved)


def test_legs_of_markets_without_assets_yet(spark):
    """Each asset row counts for every market; a nameless one lets the market's own id name the asset."""
    markets = spark.createDataFrame(
        [("a", "a", "X", 1.0, 5.0), ("a", "A", "W", 1.0, None), ("a", "a", "Y", 3.0, 2.0), ("b", "b", "X", None, 1.0), ("b", "b", "Y", 2.0, 1.0), ("c", "c", "X", 1.0, 1.0)],
        "id_moeda string, baseId string, nome_corretora string, preco double, volume double")
    names = spark.createDataFrame([("a", "Zed", True, 2), ("b", "Bee", False, 1)], "id_moeda string, asset_title string, nameless boolean, asset_rows long")
    legs = asset_legs(markets, names, []).select("id_moeda", "nome_moeda", "buy", "sell", "markets")
    assert sorted(map(tuple, legs.collect())) == [
        ("a", "A", ("W", 1.0, None), ("Y", 3.0, 2.0), 6), ("b", "Bee", ("X", None, 1.0), ("Y", 2.0, 1.0), 2)]


def test_exchange_names_as_of_each_second(spark):
    day = "2024-01-01 12:00:"
    listed = [("x", "one", "01"), ("X ", "ONE", "02"), ("x", "late", "03.2"), ("x", "two", "03.7"), ("x", None, "05"), ("x", "two", "07"), (None, "no key", "01")]
    names = raw_tables(spark, exchanges=[{"exchangeId": i, "name": n, "processado_em": ts(day + at)} for i, n, at in listed]).exchanges
    spells = exchange_name_spells(names)
    got = spells.select("exchange_key", F.second("since").alias("since"), F.second("until").alias("until"), "exchange_title")
    assert rows_of(got) == rows_of(spark.createDataFrame(
        [("x", 1, 3, "One"), ("x", 3, 5, "Two"), ("x", 5, 7, None), ("x", 7, None, "Two")], got.schema))
    asked = spark.createDataFrame([(k, k, ts(f"{day}{s:02}"), s) for k, s in [("x", 0), ("x", 1), ("x", 2), ("x", 3), ("x", 6), ("x", 9), ("y-z", 3), (None, 3)]],
                                  "exchangeId string, exchange_key string, batch_second timestamp, s int")
    named = with_exchange_names_as_of(asked, spells).select("exchange_key", "s", "nome_corretora")
    assert {(k, s): n for k, s, n in named.collect()} == {
        ("x", 0): "X", ("x", 1): "One", ("x", 2): "One", ("x", 3): "Two", ("x", 6): "X", ("x", 9): "Two", ("y-z", 3): "Y Z", (None, 3): None}
