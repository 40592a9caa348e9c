"""Consensus values against a dense least-squares solution.  The markets are made up for the test."""

import math
import random

import numpy as np
import pytest

from helpers import raw_tables, ts
from marketsnap.plans.consensus import consensus_values

RUN, LATER = ts("2024-05-01 12:00:00.250"), ts("2024-05-02 12:00:00")


def market(base, quote, price, run=RUN):
    return {"baseId": base, "quoteId": quote, "priceQuote": price, "processado_em": run}


def test_values_are_the_least_squares_solution(spark):
    draw = random.Random(5)
    names = ["tether", "dai", *(f"c{i}" for i in range(40))]
    rows = [(f"c{i}", f"c{i - 1}" if i else "tether", 2.0) for i in range(40)]  # a long chain to the dollar
    rows += [(*draw.sample(names, 2), math.exp(draw.gauss(0, 3))) for _ in range(150)] + [("c7", "dai", 3.0)] * 500
    found = consensus_values(raw_tables(spark, [], [], [market(f" {b.upper()}", q, repr(p)) for b, q, p in rows])).collect()

    place = {name: max(i - 2, -1) for i, name in enumerate(names)}
    used = [(place[b], place[q], p) for b, q, p in rows if place[b] != place[q]]
    system = np.zeros((len(used), 41))  # the last column is the dollar's
    for line, (b, q, _) in zip(system, used):
        line[b] += 1
        line[q] -= 1
    best = np.linalg.lstsq(system[:, :40], np.log([p for *_, p in used]), rcond=None)[0]
    assert len(found) == 40
    for row in found:
        i = int(row["currency_key"][1:])
        assert row["usd_value"] == pytest.approx(math.exp(best[i]), rel=1e-9)
        assert row["markets"] == sum(i in pair[:2] for pair in used)
        assert row["dollar_markets"] == sum(i in pair[:2] and -1 in pair[:2] for pair in used)


def test_odd_markets_and_currencies_without_a_way_to_the_dollar(spark):
    rows = [market("a", "Tether ", "4"), market("a", "usd-coin", "1"), market("b", "a", "0.5"), market("dai", "tether", "7"), market("a", "a", "9"),
            market("x", "y", "3"), market("", "a", "1"), market(None, "tether", "1"), market("b", None, "1"), market("b", "tether", "n/a"),
            market("b", "tether", "0"), market("b", "tether", "1e999"), market("b", "tether", None), market("x", "y", "3", LATER)]
    found = {r["currency_key"]: (round(r["usd_value"], 9), r["markets"], r["dollar_markets"])
             for r in consensus_values(raw_tables(spark, [], [], rows)).collect()}
    assert found == {"a": (2.0, 4, 2), "b": (1.0, 1, 0), "": (2.0, 1, 0)}
    assert consensus_values(raw_tables(spark)).count() == 0
