"""Healing runs from landed responses.  The responses are made up for the test."""

import json

from helpers import raw_tables, rows_of, ts
from marketsnap.plans.load import reload_runs
from marketsnap.schemas import PAYLOAD_SCHEMA
from marketsnap.sinks.catalog import create_tables
from marketsnap.sources.tables import RawTables

OLD, RUN, FAILED = ts("2024-05-01 12:00:00"), ts("2024-05-02 12:00:00.5"), ts("2024-05-03 12:00:00")


def body(*records):
    return json.dumps({"data": list(records)})


def test_runs_are_replaced_by_their_newest_good_responses(spark, scratch):
    asset, market = {"id": "a", "priceUsd": "1"}, {"exchangeId": "x", "baseId": "a"}
    responses = [
        ("assets", "/assets", 200, 1, RUN, body(asset)),
        ("assets", "/assets", 200, 2, RUN, body({**asset, "priceUsd": "2"}, {"id": "b"})),
        ("assets", "/assets", 200, 3, RUN, body()),
        ("assets", "/assets", 500, 4, RUN, body(asset)),
        ("exchanges", "/exchanges", None, 1, RUN, None),
        ("markets", "/markets?baseId=a", 200, 1, RUN, body(market, {**market, "exchangeId": "y"})),
        ("markets", "/markets?baseId=b", 200, 1, RUN, "not JSON"),
        ("markets", None, 200, 1, RUN, body({**market, "baseId": "c"})),
        ("assets", "/assets", 404, 1, FAILED, body(asset)),
        ("assets", "/assets", 200, 1, None, body(asset)),
    ]
    payloads = spark.createDataFrame([(i, feed, url, status, OLD.replace(hour=n), run, text)
                                      for i, (feed, url, status, n, run, text) in enumerate(responses)], PAYLOAD_SCHEMA)
    stamped = {"id": "a", "processado_em": RUN}
    raw = raw_tables(spark, [stamped, stamped, stamped, {"id": "a", "processado_em": OLD}, {"id": "a", "processado_em": FAILED}, {"id": "n"},
                             {"id": "a", "processado_em": RUN.replace(microsecond=0)}],
                     [{"exchangeId": "x", "processado_em": RUN}], [])
    names = create_tables(spark, "reload_test", scratch, scratch)
    report = reload_runs(payloads, raw, scratch, names)
    assert rows_of(report.select("table_name", "rows_before", "rows_after")) == [("tb_assets", 3, 2), ("tb_markets", 0, 3)]
    healed = RawTables.load_present(spark, scratch)
    assert rows_of(healed.assets.where("priceUsd IS NOT NULL").select("id", "priceUsd")) == [("a", "2")]
    counts = [df.count() for df in healed.by_name().values()]
    assert counts == [6, 1, 3] == [spark.table(f"reload_test.{t}").count() for t in healed.by_name()]

    again = reload_runs(payloads, healed, scratch, names)
    assert rows_of(again.select("table_name", "rows_before", "rows_after")) == [("tb_assets", 2, 2), ("tb_markets", 3, 3)]
    for before, after in zip(healed.by_name().values(), RawTables.load_present(spark, scratch).by_name().values(), strict=True):
        assert rows_of(before) == rows_of(after)
