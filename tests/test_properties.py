"""Arbitrage routes (newest batch and every batch of history) against a brute-force Python
reading of the rules, on random batches.

The generated rows are made up for the test: a few assets, exchanges and markets over a few
batches, with ties, NULL / zero / `nan` / junk prices, exchange rows stamped before, within
and after a batch, unknown exchanges, dirty keys and repeats.
"""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from helpers import raw_tables, ts
from marketsnap.functions.market import DOLLAR_QUOTES
from marketsnap.plans.arbitrage import arbitrage_history, arbitrage_routes

OLD = ts("2024-02-01 12:00:00.100")
NEW = ts("2024-02-01 22:00:00.900")
NEW_SAME_SECOND = ts("2024-02-01 22:00:00.200")
LOCAL_NEW = dt.datetime(2024, 2, 1, 19, 0, 0)
DELIMITERS = set(' ()[]{}/|\\<>!?@"^#$&~_,.:;*%+-\t')

ids = st.sampled_from(["alpha", " Alpha", "BETA", "beta ", "gamma"])
names = st.sampled_from([None, "alpha coin", "BETA", "gam-ma", "None"])
exchanges = st.sampled_from(["north", " NORTH", "south", "far-east_dex", "x_y"])
exchange_names = st.sampled_from([None, "north.io", "South market", "Z"])
quotes = st.sampled_from(["tether", " USD-Coin", "dai", "bitcoin", "euro"])
prices = st.sampled_from([None, "nan", "None", "0", "-1", "1", "2", "2", "3", "10"])
volumes = st.sampled_from([None, "1", "5", "5", "7"])
stamps = st.sampled_from([OLD, NEW, NEW_SAME_SECOND])

asset_rows = st.lists(st.fixed_dictionaries({"id": ids, "name": names, "processado_em": stamps}),
                      min_size=1, max_size=6)
exchange_rows = st.lists(st.fixed_dictionaries({"exchangeId": exchanges, "name": exchange_names,
                                                "processado_em": stamps}), max_size=5)
market_rows = st.lists(st.fixed_dictionaries({"exchangeId": exchanges, "baseId": ids, "quoteId": quotes,
                                              "priceQuote": prices, "volumeUsd24Hr": volumes,
                                              "processado_em": stamps}), max_size=14)


def norm(s):
    return None if s is None else s.strip().lower()


def title(s):
    if s is None:
        return None
    out, start = [], True
    for ch in s:
        out.append(ch.upper() if start else ch.lower())
        start = ch in DELIMITERS
    return "".join(out)


def number(s):
    return None if s is None or s.strip() in ("None", "nan") else float(s)


def second(t):
    return t.replace(microsecond=0)


def brute_force(assets, exchange_list, markets):
    b = max(second(a["processado_em"]) for a in assets)
    batch_assets = [a for a in assets if second(a["processado_em"]) == b and norm(a["id"])]
    newest = {}
    for e in exchange_list:
        key = norm(e["exchangeId"])
        order = (-e["processado_em"].timestamp(), e["name"] is not None, e["name"] or "")
        if key not in newest or order < newest[key][0]:
            newest[key] = (order, e["name"])
    rows = {}
    for m in markets:
        if second(m["processado_em"]) != b or norm(m["quoteId"]) not in DOLLAR_QUOTES:
            continue
        for a in batch_assets:
            if norm(a["id"]) != norm(m["baseId"]):
                continue
            ename = newest.get(norm(m["exchangeId"]), (None, None))[1]
            exchange = title(ename if ename is not None else m["exchangeId"].replace("-", " ").replace("_", " "))
            rows.setdefault(norm(m["baseId"]), []).append(
                (title(a["name"] if a["name"] is not None else m["baseId"]), exchange,
                 number(m["priceQuote"]), number(m["volumeUsd24Hr"])))
    local = (b + dt.timedelta(hours=-3)).replace(tzinfo=None)
    out = []
    for key, group in rows.items():
        def tie(r):
            return (r[1] is not None, r[1] or "", r[3] is None, -(r[3] or 0))

        buy = min(group, key=lambda r: (r[2] is not None, r[2] if r[2] is not None else 0, *tie(r)))
        sell = min(group, key=lambda r: (r[2] is None, -(r[2] or 0), *tie(r)))
        if buy[1] is None or sell[1] is None or buy[1] == sell[1] or buy[2] is None or buy[2] <= 0:
            continue
        volume = None if buy[3] is None or sell[3] is None else min(buy[3], sell[3])
        out.append((key, min(r[0] for r in group), buy[1], buy[2], sell[1], sell[2],
                    round(sell[2] / buy[2] - 1, 9), volume, local))
    return sorted(out)


@settings(max_examples=25, deadline=None, suppress_health_check=list(HealthCheck))
@given(assets=asset_rows, exchange_list=exchange_rows, markets=market_rows)
def test_routes_match_brute_force(spark, assets, exchange_list, markets):
    got = arbitrage_routes(raw_tables(spark, assets, exchange_list, markets)).collect()
    rows = sorted(tuple(round(v, 9) if isinstance(v, float) else v for v in r) for r in got)
    assert rows == brute_force(assets, exchange_list, markets)
    assert all(r[6] >= 0 for r in rows)
    assert len({r[0] for r in rows}) == len(rows)


LATE = ts("2024-02-02 12:00:00.300")
history_stamps = st.sampled_from([OLD, NEW, NEW_SAME_SECOND, LATE])
history_prices = st.sampled_from([None, "nan", "N/A", "0", "1", "2", "3", "10"])
history_assets = st.lists(st.fixed_dictionaries({"id": ids, "name": names, "processado_em": history_stamps}),
                          min_size=1, max_size=6)
history_exchanges = st.lists(st.fixed_dictionaries({"exchangeId": exchanges, "name": exchange_names,
                                                    "processado_em": history_stamps}), max_size=6)
history_markets = st.lists(st.fixed_dictionaries({"exchangeId": exchanges, "baseId": ids, "quoteId": quotes,
                                                  "priceQuote": history_prices, "volumeUsd24Hr": volumes,
                                                  "processado_em": history_stamps}), max_size=14)


def lenient(s):
    try:
        return None if s is None else float(s.strip())
    except ValueError:
        return None


def brute_force_history(assets, exchange_list, markets):
    out = []
    for b in sorted({second(a["processado_em"]) for a in assets}):
        end = b + dt.timedelta(seconds=1)
        # exchanges as of the end of second b
        visible = [e for e in exchange_list if e["processado_em"] < end]
        batch_assets = [a for a in assets if second(a["processado_em"]) == b]
        batch_markets = [m for m in markets if second(m["processado_em"]) == b]
        numeric = [dict(m, priceQuote=_spell(lenient(m["priceQuote"])), volumeUsd24Hr=m["volumeUsd24Hr"])
                   for m in batch_markets]
        for row in brute_force(batch_assets, visible, numeric):
            out.append((b.replace(tzinfo=None), *row[:-1],
                        (b + dt.timedelta(hours=-3)).replace(tzinfo=None)))
    return sorted(out)


def _spell(value):
    return None if value is None else repr(value)


@settings(max_examples=20, deadline=None, suppress_health_check=list(HealthCheck))
@given(assets=history_assets, exchange_list=history_exchanges, markets=history_markets)
def test_history_matches_brute_force(spark, assets, exchange_list, markets):
    got = arbitrage_history(raw_tables(spark, assets, exchange_list, markets)).collect()
    rows = sorted(tuple(round(v, 9) if isinstance(v, float) else v for v in r) for r in got)
    assert rows == brute_force_history(assets, exchange_list, markets)
