"""Appending landed responses to the raw histories, and compacting those histories."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketsnap.plans.ingest import feed_rows, record_rows, response_checks, run_flags
from marketsnap.plans.quality import compacted
from marketsnap.schemas import FEED_TABLE, PARTITION, RAW_SCHEMAS, STAMP
from marketsnap.sinks.catalog import TableNames
from marketsnap.sinks.tables import append_raw, day_layout
from marketsnap.sources.tables import COMPACTIONS, RawTables, histories_dir, read_table

AUDIT_SCHEMA = "table_name string, run_ts timestamp, rows bigint"


def append_feed(payloads: DataFrame, feed: str, root: str, flags: DataFrame | None = None) -> DataFrame:
    """Append one feed's rows to its raw table below `root`; returns the audit rows
    (table_name, run_ts, rows) of what was appended.  An empty feed writes nothing."""
    rows = feed_rows(payloads, feed, flags).persist()
    try:
        table = FEED_TABLE[feed]
        audit = (rows.groupBy(F.col(STAMP).alias("run_ts")).agg(F.count(F.lit(1)).alias("rows"))
                 .select(F.lit(table).alias("table_name"), "run_ts", "rows"))
        counts = audit.collect()
        spark = payloads.sparkSession
        if counts:
            append_raw(rows, f"{histories_dir(spark, root)}/{table}")
        return spark.createDataFrame([tuple(r) for r in counts], AUDIT_SCHEMA)
    finally:
        rows.unpersist()


def record_audit(audit: DataFrame, root: str) -> None:
    """Keep rows loaded per table and run in the load audit table below `root`."""
    audit.write.mode("append").parquet(f"{root}/_load_audit")


def ingest_feed_rows(spark: SparkSession, payloads: DataFrame, feed: str, root: str) -> DataFrame:
    """Load one feed from landed responses into a raw table below `root` and return the
    rows appended (read back from the table)."""
    audit = append_feed(payloads, feed, root)
    record_audit(audit, root)
    table = FEED_TABLE[feed]
    schema = RAW_SCHEMAS[table]
    try:
        return read_table(spark, histories_dir(spark, root), table, schema, folder=True).select(*schema.fieldNames())
    except AnalysisException:
        return spark.createDataFrame([], schema)


def ingest_all(spark: SparkSession, payloads: DataFrame, root: str) -> DataFrame:
    """Load all three feeds; returns the load audit (rows per table and run)."""
    flags = run_flags(payloads).persist()
    try:
        audits = [append_feed(payloads, feed, root, flags) for feed in ("assets", "exchanges", "markets")]
    finally:
        flags.unpersist()
    audit = audits[0].unionByName(audits[1]).unionByName(audits[2])
    record_audit(audit, root)
    return spark.read.parquet(f"{root}/_load_audit")


# --- compaction ---------------------------------------------------------------------------

def compact_histories(raw: RawTables, root: str, names: TableNames | None = None) -> str:
    """Rewrite the three histories without repeated appends, partitioned by day.

    Readers and later loads below `root` follow the newest entry of the compaction log; it is
    appended only after all three tables are fully written, so readers see the old or the new
    contents, never a mix.  Rows loaded while this runs are not in the new version, so run it
    between loads.  `names` then stand for the new version, too.  Returns its folder.
    """
    return replace_histories({name: compacted(df, name) for name, df in raw.by_name().items()}, root, names)


def replace_histories(tables: dict[str, DataFrame], root: str, names: TableNames | None = None) -> str:
    """Write the three histories as a new version, then let readers and loads below `root` follow it.

    Rows that have their day partition are already laid out by it.
    """
    spark = tables["tb_assets"].sparkSession
    version = f"{dt.datetime.now(dt.timezone.utc):%Y%m%d%H%M%S%f}-{uuid.uuid4().hex[:8]}"
    target = f"{root}/v={version}"
    for name, df in tables.items():
        rows = df if PARTITION in df.columns else day_layout(df.withColumn(PARTITION, F.to_date(STAMP)))
        rows.write.mode("errorifexists").partitionBy(PARTITION).parquet(f"{target}/{name}")
    spark.createDataFrame([(version,)], "version string").write.mode("append").parquet(f"{root}/{COMPACTIONS}")
    if names is not None:
        names.follow()
    return target


# --- reloading ----------------------------------------------------------------------------

def newest_good_responses(payloads: DataFrame) -> DataFrame:
    """Of each request of a run, the response fetched last among those that hold records."""
    good = response_checks(payloads).where("usable AND n_records > 0 AND run_ts IS NOT NULL")
    newest = F.max_by("body", F.struct("fetched_at", "payload_id", F.xxhash64("body")))
    return good.groupBy("run_ts", "feed", "request_url").agg(newest.alias("body"))


def reload_runs(payloads: DataFrame, raw: RawTables, root: str, names: TableNames | None = None) -> DataFrame:
    """Replace every landed run in the histories by its newest good responses.

    A run's rows in a table are those stamped exactly with it; a table keeps them if no response of its
    feed is good.  This undoes repeated and partial loads, and a failed response blocks no others.
    The histories are written anew as a whole and switched as by `compact_histories`, so this is a
    repair for once in a while, between loads.  Returns run_ts, table_name, rows_before and
    rows_after.  Doing it again changes nothing.
    """
    spark = payloads.sparkSession
    folder = f"{root}/_reloads/{uuid.uuid4().hex}"
    healed = {}
    for feed, table in FEED_TABLE.items():
        history = raw.by_name()[table]
        record_rows(newest_good_responses(payloads.where(F.col("feed") == feed)), feed).write.parquet(f"{folder}/{table}")
        rows = spark.read.schema(RAW_SCHEMAS[table]).parquet(f"{folder}/{table}")
        after = rows.groupBy(STAMP).agg(F.count(F.lit(1)).alias("rows_after"))
        before = history.groupBy(STAMP).agg(F.count(F.lit(1)).alias("rows_before"))
        report = f"{folder}/report/table_name={table}"
        after.join(before, STAMP, "left").select(
            F.col(STAMP).alias("run_ts"), F.coalesce("rows_before", F.lit(0)).alias("rows_before"), "rows_after").coalesce(1).write.parquet(report)
        # Written, the list of runs has a known size, by which Spark decides whether to broadcast it.
        runs = spark.read.schema("run_ts timestamp").parquet(report)
        kept = history.select(*rows.columns).join(runs, F.col(STAMP) == F.col("run_ts"), "left_anti")
        healed[table] = kept.unionByName(rows)
    replace_histories(healed, root, names)
    return (spark.read.schema("run_ts timestamp, rows_before bigint, rows_after bigint, table_name string").parquet(f"{folder}/report")
            .select("run_ts", "table_name", "rows_before", "rows_after"))
