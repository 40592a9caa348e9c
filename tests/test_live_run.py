"""Live runs through the HTTP fetcher.  All addresses and answers are made up for the test; nothing is connected to."""

import io
import json
from email.message import Message
from urllib.request import BaseHandler, build_opener
from urllib.response import addinfourl

import pytest

from helpers import raw_tables, ts
from marketsnap.plans.refresh import live_run
from marketsnap.sources.fetch import http_fetcher

API = "https://api.example/v3"
RUN = ts("2024-05-01 12:00:00")
ASSETS = [f"coin {i}" for i in range(30)]


def data(*records):
    return 200, json.dumps({"data": records})


def offers(asset):
    return data(*({"exchangeId": e, "baseId": asset, "quoteId": "tether", "priceQuote": p} for e, p in (("x", "1"), ("y", "2"))))


def fetcher(answers):
    """An HTTP fetcher whose URLs are answered from a dict: no status is a timeout, an unknown URL a 404."""
    def opener():
        class Answers(BaseHandler):
            handler_order = 0

            def https_open(self, request):
                status, body = answers.get(request.full_url, (404, "{}"))
                if status is None:
                    raise TimeoutError
                answer = addinfourl(io.BytesIO(body.encode()), Message(), request.full_url, status)
                answer.msg = ""
                return answer

        return build_opener(Answers())

    return http_fetcher(opener=opener)


def run(spark, scratch, answers):
    known = [(feed, url) for url in answers for feed in ("assets", "exchanges", "markets") if f"/{feed}" in url]
    requests, report = live_run(spark, fetcher(answers), spark.createDataFrame(known, "feed string, request_url string"), API,
                                raw_tables(spark), f"{scratch}/landed", scratch, RUN)
    landed = spark.read.parquet(f"{scratch}/landed")
    assert landed.count() == landed.select("request_url").distinct().count()
    return {(r["feed"], r["asset_id"]): (r["responses"], r["failed"], r["records"]) for r in requests.collect()}, report.first()


def test_every_asset_is_requested_and_failures_are_told(spark, scratch):
    answers = {f"{API}/assets?offset=0": data(*({"id": a} for a in ASSETS[:20])),
               f"{API}/assets?offset=20": data(*({"id": a} for a in ASSETS[20:]), {"id": None}, 7),
               f"{API}/exchanges": data({"exchangeId": "x"}, {"exchangeId": "y"})}
    for asset in ASSETS[:27]:
        answers[f"{API}/markets?baseId={asset.replace(' ', '%20')}&page=1"] = offers(asset)
    answers[f"{API}/markets?baseId=coin%200&page=2"] = (None, "")
    answers[f"{API}/markets?baseId=coin%2027"] = (429, "slow down")
    answers[f"{API}/markets?baseId=coin%2028"] = (204, "")
    found, report = run(spark, scratch, answers)
    assert found == {("assets", None): (2, 0, 32), ("exchanges", None): (1, 0, 2), ("markets", "coin 0"): (2, 1, 2),
                     **{("markets", a): (1, 0, 2) for a in ASSETS[1:27]}, **{("markets", a): (1, 1, 0) for a in ASSETS[27:]}}
    assert (report["status"], report["markets_rows"], report["arbitrage_rows"]) == ("ok", 54, 27)


@pytest.mark.parametrize("failing,requested,loaded", [("assets", {"assets"}, 0), ("exchanges", {"assets", "exchanges"}, 1)])
def test_a_failed_feed_ends_the_run(spark, scratch, failing, requested, loaded):
    answers = {f"{API}/assets": data({"id": "a"}), f"{API}/exchanges": data({"exchangeId": "x"}), f"{API}/markets?baseId=a": offers("a")}
    answers[f"{API}/{failing}"] = (200, "<html>")
    found, report = run(spark, scratch, answers)
    assert {feed for feed, _ in found} == requested and found[failing, None] == (1, 1, 0)
    assert (report["status"], report["assets_rows"], report["markets_rows"]) == ("FEED_ERROR", loaded, 0)
