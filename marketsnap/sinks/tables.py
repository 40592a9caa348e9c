"""Writing tables: day-partitioned raw appends, laid-out refined tables, safe publishing."""

from __future__ import annotations

import datetime as dt
import time
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from marketsnap.operators.gates import check_volume
from marketsnap.schemas import PARTITION, STAMP

COMMITS = "_commits"
COMMIT_SCHEMA = "version string, rows bigint, published_at timestamp"


def append_raw(df: DataFrame, path: str) -> int:
    """Append rows to a raw history partitioned by UTC day of the stamp; returns rows written.

    An empty batch writes nothing.  The count is observed during the write (one pass).
    """
    obs = Observation(f"append_{uuid.uuid4().hex}")
    out = df.withColumn(PARTITION, F.to_date(F.col(STAMP))).observe(obs, F.count(F.lit(1)).alias("rows"))
    if df.isEmpty():
        return 0
    out.write.mode("append").partitionBy(PARTITION).parquet(path)
    return int(obs.get["rows"])


def day_layout(df: DataFrame, partitions: int | None = None) -> DataFrame:
    """Range-partition rows by day, stamp and a row hash before a day-partitioned write.

    Each task then holds a contiguous run of days, so the write makes about one file per day
    and task boundary instead of one per day and task; the stamp and hash let a heavy day or
    run spread over several tasks.
    """
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    cols = [F.col(c) for c in df.columns]
    return df.repartitionByRange(n, F.col(PARTITION), F.col(STAMP), F.xxhash64(*cols))


ROWS_PER_TASK = 500_000


def task_count(df: DataFrame) -> int:
    """Partitions for whole rows of `df` that a task keeps in memory: more for more rows, so no task's part grows."""
    return max(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-df.count() // ROWS_PER_TASK))


def write_partitioned(df: DataFrame, path: str, partition: str, mode: str = "overwrite") -> None:
    """Write a derived table partitioned by one column (dynamic overwrite replaces only the
    partitions present in `df`)."""
    df.write.mode(mode).option("partitionOverwriteMode", "dynamic").partitionBy(partition).parquet(path)


ROWS_PER_FILE = 1_000_000


def write_clustered(df: DataFrame, path: str, layout: list[str], rows: int | None = None,
                    rows_per_file: int = ROWS_PER_FILE) -> int:
    """Write `df` laid out by its lookup columns; returns rows written.

    With a known row count the number of files follows from it: one sorted file when it fits,
    otherwise a range partitioning into files of about `rows_per_file` rows, each sorted.
    Without one, a global sort lets adaptive execution choose the partitions.
    """
    obs = Observation(f"clustered_{uuid.uuid4().hex}")
    if rows is None:
        laid_out = df.orderBy(*layout)
    elif rows <= rows_per_file:
        laid_out = df.coalesce(1).sortWithinPartitions(*layout)
    else:
        laid_out = df.repartitionByRange(-(-rows // rows_per_file), *layout).sortWithinPartitions(*layout)
    laid_out.observe(obs, F.count(F.lit(1)).alias("rows")).write.mode("errorifexists").parquet(path)
    return int(obs.get["rows"])


def _new_version() -> str:
    return f"{time.time_ns() // 1000:020d}-{uuid.uuid4().hex[:8]}"


def publish_snapshot(df: DataFrame, root: str, name: str, layout: list[str], min_rows: int = 1) -> tuple[str, int]:
    """Replace the contents of refined table `name` below `root`, or leave it untouched.

    Check, write, switch: the candidate is persisted and counted first, so a parse failure
    or a failed volume gate stops the publish before anything is written.  A passing
    candidate is written into a new version folder, and only then is a commit record
    appended, which is what readers follow.  A refined table holds at most one row per asset
    (or per asset row of one batch), so keeping it in memory is cheap.  Returns (version
    path, rows).
    """
    spark = df.sparkSession
    candidate = df.persist()
    try:
        rows = check_volume(candidate.count(), name, min_rows)
        version = _new_version()
        path = f"{root}/{name}/v={version}"
        write_clustered(candidate, path, layout, rows)
    finally:
        candidate.unpersist()
    now = dt.datetime.now(dt.timezone.utc)
    spark.createDataFrame([(version, rows, now)], COMMIT_SCHEMA).coalesce(1).write.mode("append").parquet(
        f"{root}/{name}/{COMMITS}")
    spark.read.parquet(path).createOrReplaceTempView(name)
    return path, rows


def published_version(spark: SparkSession, root: str, name: str) -> str | None:
    """Path of the version of `name` that readers see, or None before the first publish."""
    try:
        commits = spark.read.schema(COMMIT_SCHEMA).parquet(f"{root}/{name}/{COMMITS}")
    except AnalysisException:
        return None
    top = commits.agg(F.max("version").alias("v")).first()["v"]
    return None if top is None else f"{root}/{name}/v={top}"


def read_published(spark: SparkSession, root: str, name: str, schema) -> DataFrame:
    """The published contents of `name` (empty with the table's schema before any publish)."""
    path = published_version(spark, root, name)
    if path is None:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)
