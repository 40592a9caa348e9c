"""Helpers shared by the text operations: Arrow passes over a text column, written tables."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from marketsnap.session import job_dir

PIECE_BYTES = 2 << 20


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def column(name: str) -> Column:
    """A top-level column by its exact name, dots and all."""
    return F.col("`" + name.replace("`", "``") + "`")


def without(df: DataFrame, *names: str) -> DataFrame:
    """df without the columns of these names, in any case."""
    taken = {n.lower() for n in names}
    return df.select(*[column(c) for c in df.columns if c.lower() not in taken])


def free_name(df: DataFrame, name: str) -> str:
    """The name, with underscores after it if df has a column of that name in any case."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def stored(df: DataFrame, job: str) -> DataFrame:
    """df written below the shared folder and read again: lost executors cost no earlier work."""
    spark = df.sparkSession
    path = job_dir(spark, job)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def value_buffers(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Offsets (from 0) and bytes of a text or binary array without nulls."""
    wide = pa.types.is_large_string(values.type) or pa.types.is_large_binary(values.type)
    _, ends, data = values.buffers()
    if not len(values) or data is None:
        return np.zeros(len(values) + 1, np.int64), np.zeros(0, np.uint8)
    offsets = np.frombuffer(ends, np.int64 if wide else np.int32)
    offsets = offsets[values.offset:values.offset + len(values) + 1].astype(np.int64)
    return offsets - offsets[0], np.frombuffer(data, np.uint8)[offsets[0]:offsets[-1]]


def filled(values: pa.Array) -> pa.Array:
    """The array with nulls as empty values."""
    if not values.null_count:
        return values
    binary = pa.types.is_binary(values.type) or pa.types.is_large_binary(values.type)
    return pc.fill_null(values, b"" if binary else "")


def pieces(batch: pa.RecordBatch, at: list[int], size: int = PIECE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows with about `size` bytes in the columns `at`, one row at least."""
    if not batch.num_rows:
        return
    ends = sum(value_buffers(filled(batch.column(i)))[0][1:] for i in at)
    begin = 0
    while begin < batch.num_rows:
        done = int(ends[begin - 1]) if begin else 0
        end = max(begin + 1, int(np.searchsorted(ends, done + size, "right")))
        yield batch.slice(begin, end - begin)
        begin = end


def add_columns(df: DataFrame, text: str, start: Callable[[], Callable[[pa.Array], list[pa.Array]]],
                schema: str, size: int = PIECE_BYTES) -> DataFrame:
    """df with the columns that a function of its texts makes.

    `start` runs once in each task and returns the function, which gets the texts of a run of
    rows (null as empty) and returns one array for each column of `schema`.  Columns of df
    with those names are replaced.  The pass shuffles nothing and holds about `size` bytes
    of text at a time.
    """
    made = StructType.fromDDL(schema)
    kept = without(df, *made.names)
    at = kept.columns.index(text)
    out = StructType([*kept.schema.fields, *made.fields])
    names = out.names

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compute = start()
        for batch in batches:
            for piece in pieces(batch, [at], size):
                yield pa.RecordBatch.from_arrays([*piece.columns, *compute(filled(piece.column(at)))], names=names)

    # Spark looks up the input's columns by unquoted names, which fails for names with dots.
    return kept.toDF(*[f"c{i}" for i in range(len(kept.columns))]).mapInArrow(run, out)


def share(key: Column) -> Column:
    """A number from 0 to 1 that depends on the key alone, for repeatable sampling."""
    return F.pmod(F.xxhash64(key), F.lit(1_000_003)) / 1_000_003


def lists(counts: np.ndarray, values: pa.Array) -> pa.ListArray:
    """One list for each count, taken from the values in order."""
    return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(counts)]).astype(np.int32)), values)


def packed(ids: np.ndarray, ends: np.ndarray) -> pa.Array:
    """Binary values of little-endian unsigned 32-bit integers: ids[ends[i]:ends[i + 1]] for each i."""
    return pa.Array.from_buffers(pa.binary(), len(ends) - 1, [
        None, pa.py_buffer((4 * ends).astype(np.int32)), pa.py_buffer(ids.astype("<u4"))])
