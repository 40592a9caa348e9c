"""Document sizes in flat token files, which hold ids and end-of-document ids but no index.

Files are cut into blocks of a fixed size that tasks read and search on their own.  A document
may span blocks: a prefix scan over the blocks, first inside groups of them and then over the
groups, tells each block where the document that it begins in started.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketsnap.llm.frames import stored

BLOCK_BYTES = 8 << 20
GROUP = 1024  # blocks that one step of the scan orders together


def open_store(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path or URI, and the path in it."""
    if path.startswith("file:/") and not path.startswith("file://"):
        path = path.removeprefix("file:")
    return fs.FileSystem.from_uri(path)


def _ends(blocks: DataFrame, separator: int, width: int, size: int) -> DataFrame:
    """For each block (file, block): the places of its separators, counted in ids from the file's begin."""
    kind = np.dtype(f"<u{width}")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                store, path = open_store(row["file"])
                with store.open_input_file(path) as source:
                    data = source.read_at(size, row["block"] * size)
                ids = np.frombuffer(data, kind, len(data) // width)
                ends = np.flatnonzero(ids == separator) + row["block"] * (size // width)
                yield pa.RecordBatch.from_pylist([row | {"ends": ends}], schema)

    schema = pa.schema([("file", pa.string()), ("block", pa.int64()), ("ends", pa.list_(pa.int64()))])
    return blocks.mapInArrow(run, "file string, block bigint, ends array<bigint>")


def document_sizes(spark: SparkSession, path: str, separator: int, width: int = 2,
                   block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """file, document (its number in the file from 0), start, n_tokens, ended for every document.

    `width` is the number of bytes of an id (little-endian, unsigned).  n_tokens leaves out the
    separator.  Two separators in a row enclose an empty document.  Ids after the last
    separator are a document that has not ended; an empty file has none.  Bytes at the end of
    a file that make no whole id are ignored.
    """
    size = block_bytes // width * width
    files = spark.read.format("binaryFile").load(path).select(F.col("path").alias("file"), "length")
    blocks = files.where("length > 0").select("file", F.explode(F.sequence(
        F.lit(0).cast("bigint"), F.floor((F.col("length") - 1) / size))).alias("block"))
    found = stored(_ends(blocks.repartition("file", "block"), separator, width, size), "token-ends")

    counts = found.select("file", "block", F.floor(F.col("block") / GROUP).alias("group"),
                          F.array_max("ends").alias("last"), F.size("ends").cast("bigint").alias("n"))
    inside = Window.partitionBy("file", "group").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    over = Window.partitionBy("file").orderBy("group").rowsBetween(Window.unboundedPreceding, -1)
    groups = (counts.groupBy("file", "group").agg(F.max("last").alias("last"), F.sum("n").alias("n"))
              .select("file", "group", F.max("last").over(over).alias("far_last"), F.sum("n").over(over).alias("far_n")))
    carried = (counts.select("file", "block", "group", F.max("last").over(inside).alias("near_last"),
                             F.sum("n").over(inside).alias("near_n"))
               .join(groups, ["file", "group"])
               .select("file", "block",
                       (F.coalesce("near_last", "far_last", F.lit(-1)) + 1).alias("begin"),
                       (F.coalesce("near_n", F.lit(0)) + F.coalesce("far_n", F.lit(0))).alias("before")))
    ended = (found.where(F.size("ends") > 0).join(carried, ["file", "block"])
             .withColumn("starts", F.concat(F.array("begin"), F.transform("ends", lambda end: end + 1)))
             .select("file", "before", F.posexplode(F.arrays_zip("starts", "ends")).alias("i", "one"))
             .select("file", "before", "i", F.col("one.starts").alias("start"), F.col("one.ends").alias("end"))
             .where("end is not null")
             .select("file", (F.col("before") + F.col("i")).alias("document"), "start",
                     (F.col("end") - F.col("start")).alias("n_tokens"), F.lit(True).alias("ended")))
    totals = counts.groupBy("file").agg(F.max("last").alias("last"), F.sum("n").alias("document"))
    open_end = (files.join(totals, "file")
                .select("file", "document", (F.coalesce("last", F.lit(-1)) + 1).alias("start"),
                        F.floor(F.col("length") / width).alias("ids"))
                .where("ids > start")
                .select("file", "document", "start", (F.col("ids") - F.col("start")).alias("n_tokens"), F.lit(False).alias("ended")))
    return ended.union(open_end)
