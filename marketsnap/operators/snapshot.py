"""Finding and isolating a batch: the rows of one run share a stamp within one second."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketsnap.schemas import PARTITION, STAMP
from marketsnap.sources.tables import stored_by_day

MICROS = 1_000_000
_EPOCH = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)


def newest_second_micros(df: DataFrame, ts: str = STAMP) -> int | None:
    """Newest batch second of `df` as epoch microseconds, or None when no row has a stamp.

    One small action.  When the table carries its day partition, the newest day is found first
    and only that day's stamps are scanned.
    """
    source = df
    if stored_by_day(df):
        day = df.agg(F.max(PARTITION).alias("d")).first()["d"]
        if day is None:
            return None
        source = df.where(F.col(PARTITION) == F.lit(day))
    top = source.agg(F.max(F.unix_micros(F.col(ts))).alias("m")).first()["m"]
    if top is None:
        return None
    return (top // MICROS) * MICROS


def micros_to_datetime(micros: int) -> dt.datetime:
    return _EPOCH + dt.timedelta(microseconds=micros)


def second_literal(micros: int) -> Column:
    """A batch second as a timestamp literal (constant-folded, so it reaches the Parquet scan)."""
    return F.lit(micros_to_datetime(micros)).cast("timestamp")


def in_second(df: DataFrame, micros: int, ts: str = STAMP) -> DataFrame:
    """Rows whose stamp falls in the second starting at `micros`.

    A half-open range on the bare column (pushed into the scan) plus the day partition
    (pruned), instead of comparing a truncated stamp, which neither prunes nor pushes.
    """
    start = micros_to_datetime(micros)
    cond = (F.col(ts) >= F.lit(start)) & (F.col(ts) < F.lit(start + dt.timedelta(seconds=1)))
    if stored_by_day(df):
        cond = cond & (F.col(PARTITION) == F.lit(start.date()))
    return df.where(cond)


def newest_batch(df: DataFrame, ts: str = STAMP) -> tuple[int | None, DataFrame]:
    """The newest batch second and its rows (empty when the table has no stamp)."""
    micros = newest_second_micros(df, ts)
    if micros is None:
        return None, df.limit(0)
    return micros, in_second(df, micros, ts)
