"""Loading landed responses: drift, aliases, failures and run-level rules.

Every response below is made up for the test, including the broken ones.
"""

import json

from helpers import raw_tables, ts
from marketsnap.plans.ingest import feed_rows, response_checks
from marketsnap.plans.load import ingest_all
from marketsnap.plans.quality import payload_field_drift, payload_quarantine
from marketsnap.plans.refresh import catch_up_runs, refresh_run
from marketsnap.schemas import PAYLOAD_SCHEMA

R1 = ts("2025-01-01 12:00:00.100")
R2 = ts("2025-01-01 22:00:00.200")
R3 = ts("2025-01-02 12:00:00.300")
R4 = ts("2025-01-02 22:00:00.400")


def body(records):
    return json.dumps({"data": records})


def payload(pid, feed, run, status=200, text=None, url=None):
    url = url or f"https://api.example/v3/{feed}?limit=10"
    return (pid, feed, url, status, run, run, text)


def payloads(spark, rows):
    return spark.createDataFrame(rows, PAYLOAD_SCHEMA)


ASSET = {"id": "alpha", "rank": 1, "symbol": "ALP", "name": "Alpha", "priceUsd": "1.50", "extra": {"x": [1]},
         "changePercent24Hr": None, "explorer": True}
MARKETS_A = [{"exchangeId": "x", "baseId": "alpha", "quoteId": "tether", "priceQuote": 2.5, "volumeUsd24Hr": "3",
              "percentExchangeVolume": "0.5"},
             {"exchangeId": "y", "baseId": "alpha", "quoteId": "tether", "priceQuote": "2.6", "volumeUsd24Hr": "4",
              "volumePercent": None, "percentExchangeVolume": "0.7"},
             {"exchangeId": "z", "baseId": "alpha", "quoteId": "tether", "priceQuote": "2.7", "volumeUsd24Hr": "5",
              "volumePercent": "0.9", "percentExchangeVolume": "0.1"}]


def test_values_become_json_text(spark):
    p = payloads(spark, [payload(1, "assets", R1, text=body([ASSET | {"name": "true"}]))])
    row = feed_rows(p, "assets").first()
    assert row["id"] == "alpha" and row["rank"] == "1" and row["priceUsd"] == "1.50"
    assert row["explorer"] == "True" and row["name"] == "true" and row["changePercent24Hr"] is None and row["supply"] is None
    assert "extra" not in row.asDict()


def test_volume_share_alias(spark):
    p = payloads(spark, [payload(1, "assets", R1, text=body([ASSET])),
                         payload(2, "markets", R1, text=body(MARKETS_A))])
    got = {r["exchangeId"]: r["volumePercent"] for r in feed_rows(p, "markets").collect()}
    assert got == {"x": "0.5", "y": "0.7", "z": "0.9"}


def test_run_rules(spark):
    rows = [
        # R1: a good run, with one rate-limited markets request and a re-landed copy
        payload(1, "assets", R1, text=body([ASSET])),
        payload(2, "exchanges", R1, text=body([{"exchangeId": "x", "name": "X", "tradingPairs": 5}])),
        payload(3, "markets", R1, text=body(MARKETS_A[:1])),
        payload(4, "markets", R1, status=429, text='{"error":"Too Many Requests"}'),
        payload(5, "markets", R1, text=body(MARKETS_A[:1])),
        # R2: assets failed: nothing loads
        payload(6, "assets", R2, status=500, text='{"error":"x"}'),
        payload(7, "exchanges", R2, text=body([{"exchangeId": "x"}])),
        payload(8, "markets", R2, text=body(MARKETS_A)),
        # R3: exchanges timed out: assets stay, markets skipped
        payload(9, "assets", R3, text=body([ASSET])),
        payload(10, "exchanges", R3, status=None, text=None),
        payload(11, "markets", R3, text=body(MARKETS_A)),
        # R4: empty assets feed skips markets; one cut-off markets body would also void them
        payload(12, "assets", R4, text='{"data": []}'),
        payload(13, "exchanges", R4, text=body([{"exchangeId": "x"}])),
        payload(14, "markets", R4, text=body(MARKETS_A)),
        payload(15, "markets", R4, text='{"data": [{"exchangeId": "x"'),
    ]
    p = payloads(spark, rows)

    def per_run(feed):
        grouped = feed_rows(p, feed).groupBy("processado_em").count().collect()
        return {r["processado_em"].replace(tzinfo=None): r["count"] for r in grouped}

    def naive(t):
        return t.replace(tzinfo=None)

    assets, exchanges, markets = per_run("assets"), per_run("exchanges"), per_run("markets")
    assert assets == {naive(R1): 1, naive(R3): 1}
    assert exchanges == {naive(R1): 1, naive(R4): 1}
    assert markets == {naive(R1): 2}

    reasons = {r["payload_id"]: r["reason"] for r in payload_quarantine(p).collect()}
    assert reasons == {4: "http_status", 6: "http_status", 10: "timeout", 12: "no_data", 15: "invalid_json"}

    drift = {(r["feed"], r["field"]): r for r in payload_field_drift(p).collect()}
    assert drift[("markets", "percentExchangeVolume")]["allowed"] is False
    assert drift[("assets", "extra")]["records"] == 2
    assert drift[("assets", "maxSupply")]["records"] == 0


def test_ingest_all_and_refresh(spark, scratch):
    rows = [payload(1, "assets", R1, text=body([ASSET])),
            payload(2, "exchanges", R1, text=body([{"exchangeId": "x", "name": "X"}])),
            payload(3, "markets", R1, text=body(MARKETS_A))]
    p = payloads(spark, rows)
    audit = {(r["table_name"], r["rows"]) for r in ingest_all(spark, p, f"{scratch}/all").collect()}
    assert audit == {("tb_assets", 1), ("tb_exchanges", 1), ("tb_markets", 3)}

    report = refresh_run(spark, p, raw_tables(spark), f"{scratch}/run").first()
    assert (report["assets_rows"], report["exchanges_rows"], report["markets_rows"]) == (1, 1, 3)
    assert report["arbitrage_rows"] == 1 and report["overview_rows"] == 1 and report["status"] == "ok"

    failed = payloads(spark, [payload(1, "assets", R2, status=500, text="{}")])
    report = refresh_run(spark, failed, raw_tables(spark), f"{scratch}/failed").first()
    assert report["status"] == "FEED_ERROR" and report["arbitrage_rows"] is None


def test_refresh_stops_at_first_gate(spark, scratch):
    # new assets but their markets are quoted in bitcoin only: no route
    markets = [dict(m, quoteId="bitcoin") for m in MARKETS_A]
    p = payloads(spark, [payload(1, "assets", R1, text=body([ASSET])),
                         payload(2, "markets", R1, text=body(markets))])
    report = refresh_run(spark, p, raw_tables(spark), scratch).first()
    assert report["status"] == "DQ_ERROR_03" and report["overview_rows"] is None
    assert report["markets_rows"] == 3


def test_a_repeated_name_is_one_field_of_a_record(spark):
    p = payloads(spark, [payload(1, "assets", R1, text='{"data": [{"id": "a", "id": "b"}, {"id": "c"}]}')])
    assert [r["records"] for r in payload_field_drift(p).where("feed = 'assets' and field = 'id'").collect()] == [2]


def test_readers_by_name_follow_a_catch_up(spark, scratch):
    rows = [payload(1, "assets", R1, text=body([ASSET])), payload(2, "exchanges", R1, text=body([{"exchangeId": "x", "name": "X"}])),
            payload(3, "markets", R1, text=body(MARKETS_A)),
            payload(4, "assets", R2, status=500, text="{}"),
            payload(5, "assets", R3, text=body([ASSET, ASSET])), payload(6, "markets", R3, text=body(MARKETS_A[:1])),
            payload(7, "assets", R4, text=body([ASSET])), payload(8, "markets", R4, text=body(MARKETS_A))]
    for name, df in raw_tables(spark).by_name().items():
        df.drop("ingest_date").write.parquet(f"{scratch}/given/{name}.parquet")
    found = catch_up_runs(spark, payloads(spark, rows), f"{scratch}/given", f"{scratch}/work", "catch_up_test").collect()
    state = {(r["run_ts"].replace(tzinfo=None), r["table_name"]): (r["status"], r["rows"]) for r in found}
    assert len(found) == 20
    counts = {R1: ("ok", 1, 1, 3, 1, 1), R2: ("FEED_ERROR", 1, 1, 3, 1, 1), R3: ("DQ_ERROR_03", 3, 1, 4, 1, 1), R4: ("ok", 4, 1, 7, 1, 1)}
    tables = ("tb_assets", "tb_exchanges", "tb_markets", "tb_arbitragem_analitica", "tb_mercado_macro_analitica")
    assert state == {(run.replace(tzinfo=None), table): (status, n) for run, (status, *rows) in counts.items()
                     for table, n in zip(tables, rows, strict=True)}
    newest = {r["table_name"]: str(r["newest"]) for r in found if r["run_ts"].replace(tzinfo=None) == R3.replace(tzinfo=None)}
    assert (newest["tb_assets"], newest["tb_exchanges"], newest["tb_arbitragem_analitica"]) == (
        "2025-01-02 12:00:00", "2025-01-01 12:00:00", "2025-01-01 09:00:00")


def test_what_counts_as_json(spark):
    # Bodies made up for the test: repeated names, text after the value, elements that are no objects.
    cases = [
        ('{"data": [{"id": "a", "id": "b"}]}', True, 1), ('{"data": []} more', False, 0), ('{"data": []}, 1', False, 0),
        ('{"data": [1, null, {"id": "a"}, "x"]}', True, 1), ("", False, 0), ("null", True, 0), (None, False, 0),
        ("{'data': []}", False, 0), ('{"data": [NaN]}', False, 0), ('{"data": [{"id": "a"', False, 0), ("{}", True, 0),
        ('{"data": []}] rest', False, 0), ("1], [2", False, 0), ('1}, {"v": 2', False, 0), ('1, "w": 2', False, 0),
    ]
    rows = spark.createDataFrame([(k, "assets", 200, body) for k, (body, _, _) in enumerate(cases)],
                                 "k int, feed string, http_status int, body string")
    found = {r["k"]: (r["is_json"], r["n_records"]) for r in response_checks(rows).collect()}
    assert [found[k] for k in range(len(cases))] == [(valid, n) for _, valid, n in cases]
