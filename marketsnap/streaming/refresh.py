"""Streaming jobs: incremental refresh, ingest audit, route history and payload lateness.

All read landed responses with a file stream and do their work in `foreachBatch`; every
write is keyed by micro-batch id or by run, so replaying a micro-batch or restarting from
the checkpoint neither loses nor repeats rows.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketsnap.functions import batch_second, hours_between
from marketsnap.operators.gates import failure_code
from marketsnap.plans.arbitrage import ARBITRAGE_HISTORY_SQL, ARBITRAGE_ROUTES_SQL, arbitrage_history
from marketsnap.plans.ingest import on_ingested
from marketsnap.plans.publish import publish_arbitrage, publish_overview
from marketsnap.schemas import ARBITRAGE_COLUMNS, PAYLOAD_SCHEMA
from marketsnap.sources.tables import RawTables
from marketsnap.streaming.ingest import EPOCH, LandedRuns, _overwrite_partitions


def payload_stream(spark: SparkSession, landing: str, max_files: int | None = None) -> DataFrame:
    """Landed responses as a stream: Parquet files appearing below `landing`, a folder or a pattern."""
    reader = spark.readStream.schema(PAYLOAD_SCHEMA)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(landing)


def run_available(stream: DataFrame, handler, checkpoint: str) -> None:
    """Process everything available now, micro-batch by micro-batch, then stop."""
    query = (stream.writeStream.foreachBatch(handler)
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()


def _publish_all(raw: RawTables, root: str) -> dict[str, str]:
    """Republish both refined tables; a failed gate or parse keeps the previous table."""
    status = {}
    for step, publish in (("arbitrage", publish_arbitrage), ("overview", publish_overview)):
        try:
            publish(raw, root)
            status[step] = "ok"
        except Exception as exc:
            code = failure_code(exc)
            if code is None:
                raise
            status[step] = code
    return status


class IncrementalRefresh:
    """Ingest landed responses and republish both refined tables after each micro-batch.

    `history` is the raw history already loaded (read in place, never copied); the stream's
    rows live below `root`.  The refined tables are published below `root` as well.
    """

    def __init__(self, spark: SparkSession, history: RawTables, root: str, publish: bool = True,
                 routes: bool = False):
        self.spark = spark
        self.history = history
        self.root = root.rstrip("/")
        self.store = LandedRuns(spark, f"{self.root}/stream")
        self.publish = publish
        self.routes = routes

    def raw(self) -> RawTables:
        return self.history.plus(self.store.raw())

    def handle(self, batch: DataFrame, epoch: int) -> None:
        """Load one micro-batch.  Its id is not used: a new checkpoint counts from 0 again."""
        version = self.store.next_version()
        touched = self.store.process(batch, version)
        if self.publish:
            _publish_all(self.raw(), self.root)
        if self.routes:
            self._upsert_routes(touched, version)

    # route history kept per batch second ------------------------------------------------
    @property
    def routes_path(self) -> str:
        return f"{self.root}/route_history"

    @property
    def route_manifest_path(self) -> str:
        return f"{self.root}/route_manifest"

    def _upsert_routes(self, touched: DataFrame, epoch: int) -> None:
        """Recompute routes for the batch seconds this micro-batch can change.

        The seconds reported are those where the stream added assets or markets rows.  A
        touched run changes its own second, and (through exchange names as of a second)
        later ones, so every reported second at or after the earliest touched second is
        recomputed and written by second, replacing what was there.
        """
        manifest = self.store.manifest()
        reported = (manifest.where(F.col("table_name").isin("tb_assets", "tb_markets") & (F.col("rows") > 0))
                    .select(batch_second("run_ts").alias("batch_second")).distinct())
        earliest = touched.agg(F.min(batch_second("run_ts")).alias("m")).first()["m"]
        touched_seconds = touched.select(batch_second("run_ts").alias("batch_second")).distinct()
        recompute = reported.where(F.col("batch_second") >= F.lit(earliest))
        keys = recompute.unionByName(touched_seconds).distinct()
        routes = arbitrage_history(self.raw(), recompute)
        out = routes.select("*", F.unix_micros(F.col("batch_second").cast("timestamp")).alias("second_key"),
                            F.lit(epoch).alias("load_epoch"))
        _overwrite_partitions(out, self.routes_path, "second_key")
        entries = keys.select(F.unix_micros("batch_second").alias("second_key"),
                              F.lit(epoch).alias("load_epoch"), F.lit(epoch).alias(EPOCH))
        _overwrite_partitions(entries, self.route_manifest_path, EPOCH)

    def route_history(self) -> DataFrame:
        columns = ["batch_second", *ARBITRAGE_COLUMNS]
        try:
            rows = self.spark.read.parquet(self.routes_path)
            entries = self.spark.read.parquet(self.route_manifest_path)
        except AnalysisException:
            return arbitrage_history(self.history).limit(0)
        current = entries.groupBy("second_key").agg(F.max("load_epoch").alias("load_epoch"))
        return rows.join(current, ["second_key", "load_epoch"], "left_semi").select(*columns)

    def run(self, stream: DataFrame, checkpoint: str) -> None:
        run_available(stream, self.handle, checkpoint)


# --- lateness ---------------------------------------------------------------------------

def lateness_report(meta: DataFrame) -> DataFrame:
    """Responses that arrived after a newer run had already arrived.

    newest_seen(P) is the greatest run_ts among responses fetched strictly before P.  It is
    a prefix maximum over fetch time, computed in three levels: among the responses of one
    second, among the seconds of a day (one row each), and across days (one row each).
    """
    rows = meta.select("payload_id", "feed", "run_ts", "fetched_at",
                       F.to_date("fetched_at").alias("day"), F.date_trunc("second", "fetched_at").alias("second"),
                       F.unix_micros("fetched_at").alias("f"))
    within = F.max("run_ts").over(Window.partitionBy("second").orderBy("f").rangeBetween(Window.unboundedPreceding, -1))
    seconds = rows.groupBy("day", "second").agg(F.max("run_ts").alias("newest"))
    days = seconds.groupBy("day").agg(F.max("newest").alias("newest"))

    def earlier(window: Window) -> Column:
        return F.max("newest").over(window.rowsBetween(Window.unboundedPreceding, -1))

    before = (seconds.select("day", "second", earlier(Window.partitionBy("day").orderBy("second")).alias("before_second"))
              .join(days.select("day", earlier(Window.orderBy("day")).alias("before_day")), "day").drop("day"))
    seen = rows.withColumn("within_second", within).join(before, "second")
    newest = F.greatest("within_second", "before_second", "before_day")
    return (seen.withColumn("newest_seen", newest)
            .where(F.col("run_ts") < F.col("newest_seen"))
            .select("payload_id", "feed", "run_ts", "fetched_at", "newest_seen",
                    hours_between(F.col("newest_seen"), F.col("run_ts")).alias("late_hours"), "day"))


class PayloadLateness:
    """Keep the lateness report current as responses stream in (any arrival order)."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    @property
    def meta_path(self) -> str:
        return f"{self.root}/landed_meta"

    @property
    def report_path(self) -> str:
        return f"{self.root}/lateness"

    def handle(self, batch: DataFrame, epoch: int) -> None:
        meta = batch.select("payload_id", "feed", "run_ts", "fetched_at", F.lit(epoch).alias(EPOCH))
        _overwrite_partitions(meta, self.meta_path, EPOCH)
        first_day = batch.agg(F.min(F.to_date("fetched_at")).alias("d")).first()["d"]
        if first_day is None:
            return
        # Adding a response can only raise newest_seen for responses fetched after it, and a
        # late response stays late, so only fetch days from the batch's earliest onward change.
        everything = self.spark.read.parquet(self.meta_path).drop(EPOCH).dropDuplicates(["payload_id"])
        report = lateness_report(everything).where(F.col("day") >= F.lit(first_day))
        _overwrite_partitions(report, self.report_path, "day")

    def report(self) -> DataFrame:
        cols = ["payload_id", "feed", "run_ts", "fetched_at", "newest_seen", "late_hours"]
        try:
            return self.spark.read.parquet(self.report_path).select(*cols)
        except AnalysisException:
            return self.spark.createDataFrame(
                [], "payload_id bigint, feed string, run_ts timestamp, fetched_at timestamp, "
                    "newest_seen timestamp, late_hours double")

    def run(self, stream: DataFrame, checkpoint: str) -> None:
        run_available(stream, self.handle, checkpoint)


# --- the same results as SQL (DuckDB) ---------------------------------------------------

PAYLOAD_LATENESS_SQL = """
WITH p AS (SELECT payload_id, feed, run_ts, fetched_at FROM feed_payloads),
s AS (SELECT p.*, (SELECT max(e.run_ts) FROM p e WHERE e.fetched_at < p.fetched_at) AS newest_seen FROM p)
SELECT payload_id, feed, run_ts, fetched_at, newest_seen,
       (epoch_us(newest_seen) - epoch_us(run_ts)) / 3600000000.0 AS late_hours
FROM s WHERE run_ts < newest_seen
"""

INCREMENTAL_REFRESH_SQL = on_ingested(ARBITRAGE_ROUTES_SQL)

STREAM_ROUTE_HISTORY_SQL = on_ingested(ARBITRAGE_HISTORY_SQL.replace(
    "SELECT * FROM routes",
    "SELECT * FROM routes WHERE batch_second IN ("
    "SELECT date_trunc('second', processado_em AT TIME ZONE 'UTC') FROM ingested_assets UNION "
    "SELECT date_trunc('second', processado_em AT TIME ZONE 'UTC') FROM ingested_markets)"))
