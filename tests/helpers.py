"""Small builders shared by the tests."""

from __future__ import annotations

import datetime as dt
import math

from marketsnap.schemas import RAW_SCHEMAS
from marketsnap.sources.tables import RawTables

UTC = dt.timezone.utc


def ts(text: str) -> dt.datetime:
    """A UTC instant from 'YYYY-MM-DD HH:MM:SS[.ffffff]'."""
    return dt.datetime.fromisoformat(text).replace(tzinfo=UTC)


def raw_frame(spark, table: str, rows: list[dict]):
    """A raw table from dicts; unlisted columns are NULL."""
    schema = RAW_SCHEMAS[table]
    data = [tuple(r.get(f.name) for f in schema.fields) for r in rows]
    return spark.createDataFrame(data, schema)


def raw_tables(spark, assets=(), exchanges=(), markets=()) -> RawTables:
    return RawTables.of({
        "tb_assets": raw_frame(spark, "tb_assets", list(assets)),
        "tb_exchanges": raw_frame(spark, "tb_exchanges", list(exchanges)),
        "tb_markets": raw_frame(spark, "tb_markets", list(markets)),
    })


def normalise(value):
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return round(value, 6) if abs(value) < 1e6 else float(f"{value:.9g}")
    if isinstance(value, dt.datetime) and value.tzinfo is not None:
        return value.astimezone(UTC).replace(tzinfo=None)
    if hasattr(value, "as_integer_ratio") and not isinstance(value, (int, float)):
        return round(float(value), 6)
    return value


def rows_of(df) -> list[tuple]:
    return sorted((tuple(normalise(v) for v in r) for r in df.collect()), key=_order)


def tuples(rows) -> list[tuple]:
    return sorted((tuple(normalise(v) for v in r) for r in rows), key=_order)


def _order(row):
    return tuple((v is None, str(type(v)), v if v is not None else 0) for v in row)
