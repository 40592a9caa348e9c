"""Gates and safe publishing: a failed run never blanks or half-replaces a table.

All rows are made up for the test.
"""

import datetime as dt
import os

import pytest

from helpers import raw_tables, rows_of, ts
from marketsnap.operators.gates import GateError
from marketsnap.plans.arbitrage import arbitrage_routes
from marketsnap.plans.publish import publish_arbitrage, publish_overview, published_arbitrage, published_overview
from marketsnap.plans.quality import published_routes_as_of, source_freshness_check, volume_gate_report

T1 = ts("2024-03-01 12:00:00.100")
T2 = ts("2024-03-01 22:00:00.200")


def good_run(stamp, price="10"):
    assets = [{"id": "a", "name": "a", "symbol": "a", "priceUsd": price, "changePercent24Hr": "1",
               "processado_em": stamp}]
    markets = [{"exchangeId": "x", "baseId": "a", "quoteId": "tether", "priceQuote": "9", "volumeUsd24Hr": "1",
                "processado_em": stamp},
               {"exchangeId": "y", "baseId": "a", "quoteId": "tether", "priceQuote": "11", "volumeUsd24Hr": "2",
                "processado_em": stamp}]
    return assets, markets


def test_empty_assets_fail_with_code_01(spark, scratch):
    with pytest.raises(GateError) as err:
        publish_arbitrage(raw_tables(spark), scratch)
    assert err.value.code == "DQ_ERROR_01"
    report = source_freshness_check(raw_tables(spark)).first()
    assert report["passed"] is False and report["code"] == "DQ_ERROR_01"


def test_no_route_keeps_previous_table(spark, scratch):
    a1, m1 = good_run(T1)
    first = raw_tables(spark, a1, [], m1)
    assert publish_arbitrage(first, scratch) == 1
    before = rows_of(published_arbitrage(spark, scratch))
    a2, _ = good_run(T2)
    second = raw_tables(spark, a1 + a2, [], m1)  # new assets, no markets in their batch
    with pytest.raises(GateError) as err:
        publish_arbitrage(second, scratch)
    assert err.value.code == "DQ_ERROR_03"
    assert rows_of(published_arbitrage(spark, scratch)) == before
    versions = [d for d in os.listdir(os.path.join(scratch, "tb_arbitragem_analitica")) if d.startswith("v=")]
    assert len(versions) == 1  # the failed candidate was never written
    gates = {r["table_name"]: r for r in volume_gate_report(second).collect()}
    assert gates["tb_arbitragem_analitica"]["code"] == "DQ_ERROR_03"
    assert gates["tb_mercado_macro_analitica"]["passed"] is True


def test_parse_error_in_overview_keeps_previous_rows(spark, scratch):
    a1, m1 = good_run(T1)
    publish_overview(raw_tables(spark, a1, [], m1), scratch)
    before = rows_of(published_overview(spark, scratch))
    a2, m2 = good_run(T2, price="N/A")
    raw = raw_tables(spark, a1 + a2, [], m1 + m2)
    assert publish_arbitrage(raw, scratch) == 1  # the arbitrage table does not read priceUsd
    with pytest.raises(Exception, match="PARSE_ERROR"):
        publish_overview(raw, scratch)
    assert rows_of(published_overview(spark, scratch)) == before


def test_volume_report_counts_no_rows_where_a_number_cannot_be_parsed(spark):
    for junk, counts in (({"price": "N/A"}, (1, 0)), ({}, (0, 1))):
        a, m = good_run(T2, **junk)
        if not junk:
            m[0]["priceQuote"] = "N/A"
        report = {r["table_name"]: r["candidate_rows"] for r in volume_gate_report(raw_tables(spark, a, [], m)).collect()}
        assert (report["tb_arbitragem_analitica"], report["tb_mercado_macro_analitica"]) == counts


def test_routes_as_of_a_time_in_any_zone(spark):
    a1, m1 = good_run(T1)
    a2, m2 = good_run(T2)
    a3, _ = good_run(T2 + dt.timedelta(hours=1))  # no markets: this run's publish fails
    raw = raw_tables(spark, a1 + a2 + a3, [], m1 + m2)
    old, new = (rows_of(arbitrage_routes(raw_tables(spark, a, [], m))) for a, m in ((a1, m1), (a2, m2)))
    east = dt.timezone(dt.timedelta(hours=9))
    assert old != new and rows_of(published_routes_as_of(raw)) == new
    assert rows_of(published_routes_as_of(raw, T2.astimezone(east))) == new
    assert rows_of(published_routes_as_of(raw, (T2 - dt.timedelta(seconds=1)).astimezone(east))) == old
    assert rows_of(published_routes_as_of(raw, T1 - dt.timedelta(days=1))) == []


def test_runs_in_one_second_are_one_batch(spark, scratch):
    a, m = good_run(ts("2024-03-02 12:00:00.100"))
    b, _ = good_run(ts("2024-03-02 12:00:00.900"))
    assert publish_overview(raw_tables(spark, a + b, [], m), scratch) == 2
