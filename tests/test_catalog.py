"""Declaring the tables in the session catalog.  The rows are made up for the test."""

from helpers import raw_frame, raw_tables, ts
from marketsnap.plans.load import compact_histories
from marketsnap.plans.publish import publish_arbitrage, publish_overview
from marketsnap.sinks.catalog import create_tables
from marketsnap.sinks.tables import append_raw
from marketsnap.sources.tables import RawTables, histories_dir

RUN = ts("2024-05-01 12:00:00.250")


def test_create_tables_with_comments(spark, scratch):
    assets = [{"id": "a", "name": "A", "priceUsd": "2", "processado_em": RUN}]
    markets = [{"exchangeId": "x", "baseId": "a", "quoteId": "tether", "priceQuote": "1", "processado_em": RUN},
               {"exchangeId": "y", "baseId": "a", "quoteId": "dai", "priceQuote": "2", "processado_em": RUN}]
    raw = raw_tables(spark, assets, [], markets)
    for name, df in raw.by_name().items():
        if not df.isEmpty():
            append_raw(df.drop("ingest_date"), f"{scratch}/raw/{name}")
    publish_arbitrage(raw, f"{scratch}/refined")
    publish_overview(raw, f"{scratch}/refined")
    names = create_tables(spark, "snap_test", f"{scratch}/refined", f"{scratch}/raw")
    assert len(spark.catalog.listTables("snap_test")) >= 5
    assert spark.table("snap_test.tb_assets").count() == 1
    assert spark.table("snap_test.tb_arbitragem_analitica").first()["vlr_margem_lucro_percentual"] == 1.0
    later = ts("2024-05-02 12:00:00")
    append_raw(raw_frame(spark, "tb_assets", [{"id": "b", "processado_em": later}]), f"{scratch}/raw/tb_assets")
    assert [r["id"] for r in spark.sql("SELECT id FROM snap_test.tb_assets WHERE ingest_date = '2024-05-02'").collect()] == ["b"]
    append_raw(raw_frame(spark, "tb_assets", [{"id": "b", "processado_em": later}]), f"{scratch}/raw/tb_assets")
    assert spark.table("snap_test.tb_assets").count() == 3 and spark.table("snap_test.tb_exchanges").count() == 0
    compact_histories(RawTables.load_present(spark, f"{scratch}/raw"), f"{scratch}/raw", names)
    assert spark.table("snap_test.tb_assets").count() == 2
    markets[1]["priceQuote"] = "4"
    publish_arbitrage(raw_tables(spark, assets, [], markets), f"{scratch}/refined")
    assert [r["vlr_margem_lucro_percentual"] for r in spark.table("snap_test.tb_arbitragem_analitica").collect()] == [3.0]
    described = {r["col_name"]: r["comment"] for r in spark.sql("DESCRIBE TABLE snap_test.tb_markets").collect()}
    assert described["priceQuote"] == "Price of one unit in the quote asset"
    props = {r["key"]: r["value"] for r in spark.sql("SHOW TBLPROPERTIES snap_test.tb_markets").collect()}
    assert props["layer"] == "raw"


def test_readers_and_loads_follow_a_compaction(spark, scratch):
    asset = {"id": "a", "name": "A", "processado_em": RUN}
    for table, row in (("tb_assets", asset), ("tb_exchanges", {"exchangeId": "x", "processado_em": RUN}),
                       ("tb_markets", {"baseId": "a", "processado_em": RUN})):
        append_raw(raw_frame(spark, table, [row, row]), f"{scratch}/{table}")
    assert RawTables.load(spark, scratch).assets.count() == 2
    folder = compact_histories(RawTables.load(spark, scratch), scratch)
    assert histories_dir(spark, scratch) == folder
    assert [df.count() for df in RawTables.load(spark, scratch).by_name().values()] == [1, 1, 1]
    append_raw(raw_frame(spark, "tb_assets", [asset]), f"{histories_dir(spark, scratch)}/tb_assets")
    assert RawTables.load_present(spark, scratch).assets.count() == 2
