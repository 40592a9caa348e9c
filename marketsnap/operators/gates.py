"""Data-quality gates: one-row reports, and the error that stops a publish."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    BooleanType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from marketsnap.functions.numbers import PARSE_ERROR

NO_SOURCE = "DQ_ERROR_01"     # the assets history has no stamped row
NO_ROWS = "DQ_ERROR_03"       # a candidate table came out empty
STALE_SOURCE = "STALE_SOURCE"  # the newest batch is older than allowed
FEED_ERROR = "FEED_ERROR"     # the assets or exchanges response of a run failed


class GateError(RuntimeError):
    """A gate refused a publish; the published table stays as it was."""

    def __init__(self, code: str, message: str):
        super().__init__(f"{code}: {message}")
        self.code = code


def failure_code(exc: BaseException) -> str | None:
    """The status code for an exception raised by a job, or None if it is not a known failure."""
    if isinstance(exc, GateError):
        return exc.code
    if PARSE_ERROR in str(exc):
        return PARSE_ERROR
    return None


FRESHNESS_SCHEMA = StructType([
    StructField("newest_second", TimestampNTZType()),
    StructField("age_hours", DoubleType()),
    StructField("passed", BooleanType()),
    StructField("code", StringType()),
])

VOLUME_SCHEMA = StructType([
    StructField("table_name", StringType()),
    StructField("candidate_rows", LongType()),
    StructField("passed", BooleanType()),
    StructField("code", StringType()),
])


def freshness_report(spark: SparkSession, newest: dt.datetime | None, now: dt.datetime | None,
                     max_age_hours: float | None = None) -> DataFrame:
    """Source gate: is there a batch, and (optionally) is it recent enough."""
    age = None
    if newest is not None and now is not None:
        age = (now - newest).total_seconds() / 3600.0
    passed = newest is not None and (max_age_hours is None or (age is not None and age <= max_age_hours))
    code = None if passed else (NO_SOURCE if newest is None else STALE_SOURCE)
    wall = newest.replace(tzinfo=None) if newest is not None else None
    return spark.createDataFrame([(wall, age, passed, code)], FRESHNESS_SCHEMA)


def volume_report(spark: SparkSession, counts: dict[str, int], min_rows: int = 1) -> DataFrame:
    """Volume gate: candidate rows per refined table against a minimum."""
    rows = [(name, int(n), n >= min_rows, None if n >= min_rows else NO_ROWS) for name, n in counts.items()]
    return spark.createDataFrame(rows, VOLUME_SCHEMA)


def check_source(newest_micros: int | None) -> int:
    if newest_micros is None:
        raise GateError(NO_SOURCE, "the assets history has no stamped row")
    return newest_micros


def check_volume(rows: int, table: str, min_rows: int = 1) -> int:
    if rows < min_rows:
        raise GateError(NO_ROWS, f"{table} candidate has {rows} rows; the published table is kept")
    return rows
