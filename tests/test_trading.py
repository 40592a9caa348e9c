"""Choosing exchanges, and setting unusable market rows aside.  All rows are made up for the test."""

import itertools
import random

from helpers import raw_tables, ts
from marketsnap.plans.cleaning import UNUSABLE, write_clean_markets
from marketsnap.plans.trading import exchange_offers, exchange_shortlist

RUNS = [ts("2024-05-01 12:00:00.250"), ts("2024-05-02 12:00:00")]


def market(run, exchange, base, price, quote="tether"):
    return {"exchangeId": exchange, "baseId": base, "quoteId": quote, "priceQuote": price, "processado_em": run}


def total(prices, chosen):
    """The best margin between two of the chosen exchanges, summed over batches and assets."""
    cases = {case for case, _ in prices}
    return sum(max([0.0, *(max(prices[c, s]) / min(prices[c, b]) - 1 for b, s in itertools.permutations(chosen, 2)
                           if (c, b) in prices and (c, s) in prices)]) for c in cases)


def test_shortlist_equals_trying_every_exchange(spark):
    dice = random.Random(5)
    rows = [market(run, e, a, str(dice.randint(90, 120))) for run in RUNS for a in "abc" for e in "pqrstuv" for _ in range(2) if dice.random() < 0.7]
    rows += [market(RUNS[0], "w", "a", "1", "euro"), market(RUNS[0], None, "a", "1"), market(RUNS[0], "w", "a", "0"), rows[0]]
    prices = {}
    for r in rows[:-4]:
        prices.setdefault(((r["processado_em"], r["baseId"]), r["exchangeId"]), []).append(float(r["priceQuote"]))
    exchanges = sorted({e for _, e in prices})
    chosen = [min(exchanges, key=lambda e: (-sum(x == e for _, x in prices), e))]
    while len(chosen) < len(exchanges):
        chosen.append(min(set(exchanges) - set(chosen), key=lambda e: (-round(total(prices, [*chosen, e]), 9), e)))
    offers = exchange_offers(raw_tables(spark, markets=rows))
    found = exchange_shortlist(offers).orderBy("position").collect()
    assert [r["exchange_key"] for r in found] == chosen
    assert all(abs(r["total_margin"] - total(prices, chosen[:r["position"]])) < 1e-9 for r in found)
    assert exchange_shortlist(offers, 2).count() == 2 and exchange_shortlist(offers.limit(0)).count() == 0


def test_unusable_rows_are_kept_with_their_reason(spark, scratch):
    rows = [market(RUNS[0], "x", "a", "2"), market(RUNS[0], None, "a", "2"), market(RUNS[0], "x", None, None), market(RUNS[0], "x", "a", "N/A"),
            market(RUNS[0], "x", "a", "-1"), market(RUNS[1], "x", "a", "3", "euro"), market(RUNS[1], "x", "a", "3", None)]
    clean = write_clean_markets(raw_tables(spark, markets=rows), scratch)
    assert sorted((r["quote_key"], r["price"], r["price_usd"]) for r in clean.collect()) == [("euro", 3.0, None), ("tether", 2.0, 2.0)]
    assert sorted(r["reason"] for r in spark.read.parquet(f"{scratch}/{UNUSABLE}").collect()) == [
        "no baseId", "no exchangeId", "no quoteId", "price is no number", "price is not above 0"]
