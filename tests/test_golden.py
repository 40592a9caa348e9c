"""A small batch whose routes and overview were worked out by hand.

All rows are made up for the test.  The old batch must be ignored; the new one exercises
dirty keys, name fallbacks, NULL and zero prices, ties and single-exchange assets.
"""

import datetime as dt

import pytest

from helpers import raw_tables, rows_of, ts, tuples
from marketsnap.plans.arbitrage import arbitrage_routes, converted_quote_routes, market_price_extremes
from marketsnap.plans.overview import market_overview

OLD = ts("2024-01-14 22:00:00.250")
NEW = ts("2024-01-15 12:00:00.500")
LOCAL = dt.datetime(2024, 1, 15, 9, 0, 0)


def asset(batch, id, symbol, name, price, cap, vol, change, vwap):
    return {"id": id, "symbol": symbol, "name": name, "priceUsd": price, "marketCapUsd": cap,
            "volumeUsd24Hr": vol, "changePercent24Hr": change, "vwap24Hr": vwap, "processado_em": batch}


ASSETS = [
    asset(OLD, "alpha", "alp", "alpha coin", "N/A", "1", "1", "1", "1"),
    asset(OLD, "retired", "ret", "retired", "1", "1", "1", "1", "1"),
    asset(NEW, " Alpha ", " alp", "alpha coin", "110", "1100", "50", "2.5", "108"),
    asset(NEW, "beta", "bet", None, "10", "900", "40", "-1.5", "11"),
    asset(NEW, "gamma", "gam", "GAMMA-x", "5", "800", "30", "0", "5"),
    asset(NEW, "delta", "del", " delta ", "2", "700", "20", None, "None"),
    asset(NEW, "theta", "the", "theta", "3", "600", "10", "nan", "3"),
    asset(NEW, "sigma", "sig", "sigma", "17", "500", "5", "0.1", "17"),
    asset(NEW, "omega", "omg", "omega", "1", "400", "1", "-0.1", "1"),
]

EXCHANGES = [
    {"exchangeId": "north", "name": "former name", "processado_em": OLD},
    {"exchangeId": " NORTH ", "name": "north.io", "processado_em": NEW},
    {"exchangeId": "south", "name": "SOUTH market", "processado_em": OLD},
]


def market(batch, ex, base, quote, price, vol):
    return {"exchangeId": ex, "baseId": base, "quoteId": quote, "priceQuote": price, "volumeUsd24Hr": vol,
            "processado_em": batch}


MARKETS = [
    market(OLD, "north", "alpha", "tether", "1", "1"),
    market(NEW, "north", "alpha", "tether", "100", "500"),
    market(NEW, "south", "ALPHA", " USD-Coin ", "125", "300"),
    market(NEW, "far-east_dex", "alpha", "dai", "110", "5"),
    market(NEW, "south", "alpha", "bitcoin", "N/A", "1"),
    market(NEW, "far-east_dex", "beta", "tether", "8", None),
    market(NEW, "north", "beta", "tether", "12", "70"),
    market(NEW, "north", "gamma", "tether", "4", "1"),
    market(NEW, "north", "gamma", "dai", "6", "1"),
    market(NEW, "south", "gamma", "tether", "5", "1"),
    market(NEW, "north", "delta", "tether", "0", "1"),
    market(NEW, "south", "delta", "tether", "2", "1"),
    market(NEW, "far-east_dex", "delta", "tether", "3", "1"),
    market(NEW, "north", "theta", "tether", None, "1"),
    market(NEW, "south", "theta", "tether", "2", "1"),
    market(NEW, "far-east_dex", "theta", "tether", "3", "1"),
    market(NEW, "south", "sigma", "tether", "16", "10"),
    market(NEW, "north", "sigma", "tether", "16", "20"),
    market(NEW, "far-east_dex", "sigma", "tether", "18", "40"),
    market(NEW, "north", "omega", "tether", "1", "1"),
    market(NEW, "north", "retired", "tether", "1", "1"),
    market(NEW, "south", "retired", "tether", "2", "1"),
]


@pytest.fixture(scope="module")
def golden(spark):
    return raw_tables(spark, ASSETS, EXCHANGES, MARKETS)


def test_routes(golden):
    assert rows_of(arbitrage_routes(golden)) == tuples([
        ("alpha", "Alpha Coin", "North.Io", 100.0, "South Market", 125.0, 0.25, 300.0, LOCAL),
        ("beta", "Beta", "Far East Dex", 8.0, "North.Io", 12.0, 0.5, None, LOCAL),
        ("sigma", "Sigma", "North.Io", 16.0, "Far East Dex", 18.0, 0.125, 20.0, LOCAL),
    ])


def test_overview(golden):
    assert rows_of(market_overview(golden)) == tuples([
        ("alpha", "Alpha Coin", "ALP", 110.0, 1100.0, 50.0, 2.5, 108.0, "Alta", LOCAL),
        ("beta", None, "BET", 10.0, 900.0, 40.0, -1.5, 11.0, "Baixa", LOCAL),
        ("gamma", "Gamma-X", "GAM", 5.0, 800.0, 30.0, 0.0, 5.0, "Neutro", LOCAL),
        ("delta", "Delta", "DEL", 2.0, 700.0, 20.0, None, None, "Neutro", LOCAL),
        ("theta", "Theta", "THE", 3.0, 600.0, 10.0, None, 3.0, "Neutro", LOCAL),
        ("sigma", "Sigma", "SIG", 17.0, 500.0, 5.0, 0.1, 17.0, "Alta", LOCAL),
        ("omega", "Omega", "OMG", 1.0, 400.0, 1.0, -0.1, 1.0, "Baixa", LOCAL),
    ])


def test_extremes_keep_dropped_assets(golden):
    got = {r["id_moeda"]: r for r in market_price_extremes(golden).collect()}
    assert got["delta"]["buy_price"] == 0.0
    assert got["theta"]["buy_price"] is None and got["theta"]["sell_price"] == 3.0
    assert got["gamma"]["buy_exchange"] == got["gamma"]["sell_exchange"] == "North.Io"
    assert got["omega"]["markets"] == 1


def test_routes_ignore_row_order_and_partitioning(spark, golden):
    shuffled = golden.with_tables(markets=golden.markets.repartition(7), assets=golden.assets.repartition(3))
    assert rows_of(arbitrage_routes(shuffled)) == rows_of(arbitrage_routes(golden))


def test_converted_quotes(spark):
    """Rows made up for the test: an asset priced in tether and in bitcoin, bitcoin's own USD
    price in the batch, and a euro market that has no price to convert with."""
    assets = [asset(NEW, "alpha", "alp", "alpha", "11", "1", "1", "1", "1"),
              asset(NEW, "bitcoin", "btc", "bitcoin", "100", "1", "1", "1", "1")]
    markets = [market(NEW, "x", "alpha", "tether", "10", "5"),
               market(NEW, "y", "alpha", "bitcoin", "0.12", "7"),
               market(NEW, "z", "alpha", "euro", "50", "9")]
    got = converted_quote_routes(raw_tables(spark, assets, [], markets)).collect()
    assert [(r["id_moeda"], r["nome_corretora_compra"], r["vlr_preco_compra"], r["nome_corretora_venda"],
             round(r["vlr_preco_venda"], 9), round(r["vlr_margem_lucro_percentual"], 9), r["buy_quote"],
             r["sell_quote"]) for r in got] == [("alpha", "X", 10.0, "Y", 12.0, 0.2, "tether", "bitcoin")]
