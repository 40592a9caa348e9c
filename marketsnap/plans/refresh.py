"""One scheduled run end to end: load its three feeds, then publish both refined tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketsnap.operators.gates import FEED_ERROR, failure_code
from marketsnap.operators.snapshot import micros_to_datetime
from marketsnap.plans.arbitrage import ARBITRAGE_ROUTES_SQL
from marketsnap.plans.ingest import body_elements, on_newest_run, response_checks, run_flags
from marketsnap.plans.overview import MARKET_OVERVIEW_SQL
from marketsnap.plans.load import append_feed, record_audit
from marketsnap.plans.publish import publish_arbitrage, publish_overview
from marketsnap.schemas import ARBITRAGE_TABLE, FEED_TABLE, OVERVIEW_TABLE, RAW_SCHEMAS, STAMP
from marketsnap.sinks.catalog import TableNames, create_tables
from marketsnap.sources.fetch import Fetcher, fetch_in_turn, fetch_run, requested_asset
from marketsnap.sources.tables import RawTables

# The steps after a load, and the table that each publishes.
PUBLISHES = (("arbitrage", publish_arbitrage), ("overview", publish_overview))
REFINED = {"arbitrage": ARBITRAGE_TABLE, "overview": OVERVIEW_TABLE}

REPORT_SCHEMA = ("run_ts timestamp, assets_rows bigint, exchanges_rows bigint, markets_rows bigint, "
                 "arbitrage_rows bigint, overview_rows bigint, status string")


def newest_run(payloads: DataFrame) -> dt.datetime | None:
    micros = payloads.agg(F.max(F.unix_micros("run_ts")).alias("m")).first()["m"]
    return None if micros is None else micros_to_datetime(micros)


def _rows(audit: DataFrame) -> int:
    return int(audit.agg(F.coalesce(F.sum("rows"), F.lit(0)).alias("n")).first()["n"])


def refresh_run(spark: SparkSession, payloads: DataFrame, history: RawTables, root: str,
                run_ts: dt.datetime | None = None, names: TableNames | None = None) -> DataFrame:
    """Load run `run_ts` (default: the newest landed run) on top of `history`, then publish
    arbitrage and overview below `root`, stopping at the first failure.

    Appends made before a failure stay.  Each refined table is replaced atomically on its
    own, so after an overview failure the two may show different batches.  Readers of `names` see
    each append and each publish as it is made.  Returns one report row: rows appended per feed, rows published per table, and the status.
    """
    run_ts = newest_run(payloads) if run_ts is None else run_ts
    counts = {"assets": 0, "exchanges": 0, "markets": 0}
    published = {"arbitrage": None, "overview": None}

    def report(status: str) -> DataFrame:
        return spark.createDataFrame(
            [(run_ts, counts["assets"], counts["exchanges"], counts["markets"],
              published["arbitrage"], published["overview"], status)], REPORT_SCHEMA)

    if run_ts is None:
        return report(FEED_ERROR)
    run = payloads.where(F.col("run_ts") == F.lit(run_ts))
    flags_df = run_flags(run).persist()
    try:
        flags = flags_df.first()
        if flags is None:
            return report(FEED_ERROR)
        for feed in ("assets", "exchanges", "markets"):
            if feed == "assets" and flags["assets_failed"]:
                return report(FEED_ERROR)
            if feed == "exchanges" and flags["exchanges_failed"]:
                return report(FEED_ERROR)
            audit = append_feed(run, feed, root, flags_df)
            record_audit(audit, root)
            counts[feed] = _rows(audit)
            if names is not None:
                names.follow(FEED_TABLE[feed])
    finally:
        flags_df.unpersist()

    raw = history.plus(RawTables.load_present(spark, root))
    for step, publish in PUBLISHES:
        try:
            published[step] = publish(raw, root)
            if names is not None:
                names.follow(REFINED[step])
        except Exception as exc:
            code = failure_code(exc)
            if code is None:
                raise
            return report(code)
    return report("ok")


def republish(raw: RawTables, root: str, names: TableNames | None = None) -> None:
    """Publish arbitrage, then overview; a table that fails its gate or holds a bad number stays as it was."""
    for step, publish in PUBLISHES:
        try:
            publish(raw, root)
        except Exception as exc:
            if failure_code(exc) is None:
                raise
        if names is not None:
            names.follow(REFINED[step])


STATE_SCHEMA = "run_ts timestamp, table_name string, status string, rows bigint, newest timestamp_ntz"


def catch_up_runs(spark: SparkSession, payloads: DataFrame, history_root: str, root: str, namespace: str) -> DataFrame:
    """Load and publish every landed run in time order on top of the history below `history_root`.

    The five tables are declared in `namespace` first and published from the history; one whose
    publish fails stays empty.  A run that fails does not stop later ones.  Returns what a reader
    who knows only the names finds after each run: run_ts, table_name, the run's status, the table's
    rows, and its newest batch.  Loads and published tables lie below `root`.
    """
    history = RawTables.load(spark, history_root)
    names = create_tables(spark, namespace, root, history_root, root)
    republish(history, root, names)
    read = " UNION ALL ".join(
        f"SELECT '{table}' AS table_name, count(*) AS rows, {newest} AS newest FROM `{namespace}`.`{table}`"
        for table, newest in [*((raw, f"CAST(date_trunc('second', max({STAMP})) AS timestamp_ntz)") for raw in RAW_SCHEMAS),
                              *((refined, "max(dt_hr_processado)") for refined in REFINED.values())])
    found = []
    for row in payloads.select("run_ts").distinct().orderBy("run_ts").collect():  # two runs a day
        status = refresh_run(spark, payloads, history, root, row["run_ts"], names).first()["status"]
        found += [(row["run_ts"], state["table_name"], status, state["rows"], state["newest"]) for state in spark.sql(read).collect()]
    return spark.createDataFrame(found, STATE_SCHEMA)


# --- the same results as SQL (DuckDB) ---------------------------------------------------
# The newest run's report when it loads and publishes, or fails on a feed or the volume gate
# (a parse failure stops the statement itself).

REFRESH_RUN_SQL = f"""
WITH counts AS ({on_newest_run({
    "assets_rows": "SELECT * FROM ingested_assets",
    "exchanges_rows": "SELECT * FROM ingested_exchanges",
    "markets_rows": "SELECT * FROM ingested_markets",
    "arbitrage_rows": ARBITRAGE_ROUTES_SQL,
    "overview_rows": MARKET_OVERVIEW_SQL,
})}),
run AS (SELECT max(run_ts) AS run_ts FROM feed_payloads),
failed AS (
  SELECT bool_or(feed = 'assets' AND (http_status IS NULL OR http_status <> 200 OR NOT coalesce(json_valid(body), false))) AS af,
         bool_or(feed = 'exchanges' AND (http_status IS NULL OR http_status <> 200 OR NOT coalesce(json_valid(body), false))) AS ef
  FROM feed_payloads WHERE run_ts = (SELECT run_ts FROM run)
)
SELECT run.run_ts,
       CASE WHEN coalesce(af, false) THEN 0 ELSE assets_rows END AS assets_rows,
       CASE WHEN coalesce(af, false) OR coalesce(ef, false) THEN 0 ELSE exchanges_rows END AS exchanges_rows,
       CASE WHEN coalesce(af, false) OR coalesce(ef, false) THEN 0 ELSE markets_rows END AS markets_rows,
       CASE WHEN coalesce(af, false) OR coalesce(ef, false) OR arbitrage_rows = 0 THEN NULL ELSE arbitrage_rows END
         AS arbitrage_rows,
       CASE WHEN coalesce(af, false) OR coalesce(ef, false) OR arbitrage_rows = 0 OR overview_rows = 0 THEN NULL
            ELSE overview_rows END AS overview_rows,
       CASE WHEN coalesce(af, false) OR coalesce(ef, false) THEN 'FEED_ERROR'
            WHEN arbitrage_rows = 0 OR overview_rows = 0 THEN 'DQ_ERROR_03' ELSE 'ok' END AS status
FROM run, counts, failed
"""


def scheduled_run(spark: SparkSession, fetcher, base_url: str, history: RawTables, landing: str, root: str,
                  run_ts: dt.datetime | None = None, **limits: int | None) -> DataFrame:
    """A collection run end to end: fetch the three feeds on executors (markets per fetched
    asset id), land every response below `landing`, then load and publish as `refresh_run`.

    `fetcher` is `sources.fetch.http_fetcher(...)` for the live API (or a replaying fetcher);
    the run is stamped `run_ts`, by default the current UTC time.  `limits` are those of `fetch_run`.
    """
    run_ts = dt.datetime.now(dt.timezone.utc) if run_ts is None else run_ts
    landed = fetch_run(spark, fetcher, base_url, run_ts, landing, **limits)
    return refresh_run(spark, landed, history, root, run_ts)


def request_outcomes(landed: DataFrame) -> DataFrame:
    """Per feed, and per asset for markets: responses landed, how many failed, and the records in the others."""
    usable = F.coalesce("usable", F.lit(False))
    records = F.when(usable, F.coalesce(F.size(body_elements(F.col("body"))), F.lit(0))).otherwise(0)
    return (response_checks(landed, count_feeds=())
            .groupBy("feed", F.when(F.col("feed") == "markets", requested_asset("request_url")).alias("asset_id"))
            .agg(F.count(F.lit(1)).alias("responses"), F.count_if(~usable).alias("failed"), F.sum(records).alias("records")))


def live_run(spark: SparkSession, fetcher: Fetcher, addresses: DataFrame, base_url: str, history: RawTables, landing: str, root: str,
             run_ts: dt.datetime | None = None) -> tuple[DataFrame, DataFrame]:
    """Fetch a run feed by feed as `fetch_in_turn` does, then load and publish it as `refresh_run` does.

    Returns the outcome of the requests and the run's report.  The run is stamped `run_ts`, by
    default the current UTC time.
    """
    run_ts = dt.datetime.now(dt.timezone.utc) if run_ts is None else run_ts
    landed = fetch_in_turn(fetcher, addresses, base_url, run_ts, landing)
    return request_outcomes(landed), refresh_run(spark, landed, history, root, run_ts)
