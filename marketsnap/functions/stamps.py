"""Batch seconds, day partitions and local wall time.

Assume a UTC session (see `marketsnap.session.configure`): casts between zoned and wall-clock
timestamps use the session zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from marketsnap.functions.text import _col

LOCAL_TZ = "America/Sao_Paulo"


def batch_second(ts: Column | str) -> Column:
    """The stamp truncated (never rounded) to its second; stays a zoned timestamp."""
    return F.date_trunc("second", _col(ts))


def utc_wall(ts: Column | str) -> Column:
    """A zoned timestamp as UTC wall-clock time (timestamp_ntz)."""
    return _col(ts).cast("timestamp_ntz")


def batch_second_utc(ts: Column | str) -> Column:
    return utc_wall(batch_second(ts))


def ingest_date(ts: Column | str) -> Column:
    """UTC day of a stamp: the partition value of the raw histories."""
    return F.to_date(_col(ts))


def local_wall_time(ts: Column | str, tz: str = LOCAL_TZ) -> Column:
    """The same instant as wall-clock time in `tz`, with that zone's historic offsets."""
    return F.convert_timezone(F.lit("UTC"), F.lit(tz), utc_wall(ts))


def hours_between(later: Column, earlier: Column) -> Column:
    """(later - earlier) in hours, as a double."""
    return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(3_600_000_000.0)
