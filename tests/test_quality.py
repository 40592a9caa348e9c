"""Quality and market reports on rows made up for the test."""

from statistics import median

from helpers import raw_tables, ts
from marketsnap.plans.markets import exchange_price_premium
from marketsnap.plans.quality import volume_gate_report

RUN, LATER = ts("2024-05-01 12:00:00"), ts("2024-05-01 22:00:00")


def market(exchange, base, price):
    return {"exchangeId": exchange, "baseId": base, "quoteId": "tether", "priceQuote": price, "volumeUsd24Hr": "1", "processado_em": RUN}


def test_gate_report_counts_with_the_newest_exchange_names(spark):
    assets, markets = [{"id": "a", "name": "A", "processado_em": RUN}], [market("x", "a", "1"), market("y", "a", "2")]
    names = [{"exchangeId": "x", "name": "X", "processado_em": RUN}, {"exchangeId": "y", "name": "Y", "processado_em": RUN}]

    def routes(*later):
        report = volume_gate_report(raw_tables(spark, assets, [*names, *later], markets)).collect()
        return next((r["candidate_rows"], r["code"]) for r in report if r["table_name"] == "tb_arbitragem_analitica")

    assert routes() == (1, None)
    assert routes({"exchangeId": "y", "name": "x", "processado_em": LATER}) == (0, "DQ_ERROR_03")


def test_premium_counts_markets_without_an_asset_id(spark):
    rows = [("x", None, 1.0), ("y", None, 3.0), ("y", None, 4.0), ("x", "a", 2.0), ("y", "a", 5.0)]
    found = exchange_price_premium(raw_tables(spark, markets=[market(e, b, str(p)) for e, b, p in rows])).collect()
    middle = {base: median(p for _, b, p in rows if b == base) for base in (None, "a")}
    for row in found:
        premiums = [p / middle[b] - 1 for e, b, p in rows if e == row["exchange_key"]]
        assert row["market_rows"] == len(premiums) and abs(row["avg_premium"] - sum(premiums) / len(premiums)) < 1e-12
    assert len(found) == 2
