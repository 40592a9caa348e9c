"""Incremental loading of landed responses with Structured Streaming.

Each micro-batch is handled in `foreachBatch`, in three idempotent steps:

1. **Land** the micro-batch's responses into `landed/run_key=<run>/epoch=<version>`, so a
   run's responses can be read without scanning the others.  Each load has its own version, one
   above the newest recorded one.  A response that arrives again, by a replay, a restart or a
   second file, is recognised by its `payload_id` when its run is rebuilt.
2. **Rebuild the runs it touches.**  Whether a run's responses load depends on all of that
   run's responses (a failed assets response arriving late voids what was loaded), so every
   touched run is rebuilt from all its landed responses and written to `raw/<table>`,
   partitioned by day, run and version; the rows that readers use stay in place.
3. **Record** rows per table and run, zeros included, in `manifest/epoch=<version>`.  The newest
   manifest entry of a (table, run) names the version whose rows are current: readers switch
   only once all rows are written, and a run that shrinks to nothing is hidden.

Readers take the raw rows whose (run, version) matches the current manifest entry.
"""

from __future__ import annotations

from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketsnap.plans.ingest import feed_rows, run_flags
from marketsnap.schemas import FEED_TABLE, PARTITION, RAW_SCHEMAS, STAMP
from marketsnap.sources.tables import RawTables

RUN_KEY = "run_key"
EPOCH = "epoch"
LOAD_EPOCH = "load_epoch"


def _overwrite_partitions(df: DataFrame, path: str, *partitions: str) -> None:
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partitions).parquet(path))


class LandedRuns:
    """The landed-response store and the raw rows rebuilt from it, below `root`."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    # paths
    @property
    def landed_path(self) -> str:
        return f"{self.root}/landed"

    @property
    def manifest_path(self) -> str:
        return f"{self.root}/manifest"

    def raw_path(self, table: str) -> str:
        return f"{self.root}/raw/{table}"

    # writing
    def next_version(self) -> int:
        """The version of the next load: one above all recorded ones."""
        newest = self.manifest().agg(F.max(EPOCH)).first()[0]
        return 0 if newest is None else newest + 1

    def land(self, batch: DataFrame, epoch: int) -> None:
        landed = batch.withColumn(RUN_KEY, F.unix_micros("run_ts")).withColumn(EPOCH, F.lit(epoch))
        _overwrite_partitions(landed, self.landed_path, RUN_KEY, EPOCH)

    def landed(self, run_keys: list[int] | None = None) -> DataFrame:
        """Landed responses, each once, optionally only those of some runs (read by partition)."""
        df = self.spark.read.parquet(self.landed_path)
        if run_keys is not None:
            df = df.where(F.col(RUN_KEY).isin(run_keys))
        return df.drop(EPOCH, RUN_KEY).dropDuplicates(["payload_id"])

    def rebuild(self, touched: DataFrame, epoch: int) -> DataFrame:
        """Rebuild the raw rows of the touched runs (column run_ts); returns the manifest rows
        written for them.  Only the touched runs' landed partitions are read: one key per run
        in the micro-batch (a handful), so the list is collected."""
        keys = [r[0] for r in touched.select(F.unix_micros("run_ts")).collect()]
        payloads = self.landed(keys).join(touched, "run_ts", "left_semi").persist()
        try:
            flags = run_flags(payloads).persist()
            manifests = []
            for feed, table in FEED_TABLE.items():
                rows = feed_rows(payloads, feed, flags).persist()
                try:
                    counts = rows.groupBy(F.col(STAMP).alias("run_ts")).agg(F.count(F.lit(1)).alias("rows"))
                    manifest = (touched.join(counts, "run_ts", "left")
                                .select(F.lit(table).alias("table_name"), "run_ts",
                                        F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"))).persist()
                    if manifest.where(F.col("rows") > 0).limit(1).count() > 0:
                        out = rows.select(
                            "*",
                            F.to_date(STAMP).alias(PARTITION),
                            F.unix_micros(STAMP).alias(RUN_KEY),
                            F.lit(epoch).alias(LOAD_EPOCH),
                        )
                        _overwrite_partitions(out, self.raw_path(table), PARTITION, RUN_KEY, LOAD_EPOCH)
                    manifests.append(manifest)
                finally:
                    rows.unpersist()
            flags.unpersist()
        finally:
            payloads.unpersist()
        manifest = reduce(lambda a, b: a.unionByName(b), manifests)
        out = manifest.select("table_name", F.unix_micros("run_ts").alias(RUN_KEY), "run_ts", "rows",
                              F.lit(epoch).alias(EPOCH))
        _overwrite_partitions(out, self.manifest_path, EPOCH)
        for m in manifests:
            m.unpersist()
        return out

    def process(self, batch: DataFrame, epoch: int) -> DataFrame:
        """One micro-batch: land, rebuild the touched runs, record.  Returns the touched runs."""
        self.land(batch, epoch)
        touched = batch.select("run_ts").distinct()
        self.rebuild(touched, epoch)
        return touched

    # reading
    def manifest(self) -> DataFrame:
        """Current entry per (table, run): rows loaded and the micro-batch that wrote them."""
        try:
            m = self.spark.read.parquet(self.manifest_path)
        except AnalysisException:
            return self.spark.createDataFrame(
                [], f"table_name string, {RUN_KEY} bigint, run_ts timestamp, rows bigint, {EPOCH} int")
        latest = m.groupBy("table_name", RUN_KEY).agg(
            F.max_by(F.struct("run_ts", "rows", EPOCH), EPOCH).alias("cur"))
        return latest.select("table_name", RUN_KEY, "cur.run_ts", "cur.rows", F.col(f"cur.{EPOCH}").alias(EPOCH))

    def audit(self) -> DataFrame:
        """Rows appended per raw table and run (runs that load nothing are left out)."""
        return self.manifest().where(F.col("rows") > 0).select("table_name", "run_ts", "rows")

    def raw_table(self, table: str) -> DataFrame:
        schema = RAW_SCHEMAS[table]
        try:
            rows = self.spark.read.parquet(self.raw_path(table))
        except AnalysisException:
            return self.spark.createDataFrame([], schema).withColumn(PARTITION, F.to_date(STAMP))
        current = (self.manifest().where(F.col("table_name") == table)
                   .select(RUN_KEY, F.col(EPOCH).alias(LOAD_EPOCH)))
        kept = rows.join(current, [RUN_KEY, LOAD_EPOCH], "left_semi")
        return kept.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields], F.col(PARTITION))

    def raw(self) -> RawTables:
        return RawTables.of({t: self.raw_table(t) for t in RAW_SCHEMAS})
