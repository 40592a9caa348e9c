"""Token files: documents' ids in document order, entropy-coded in independent blocks.

The files are Parquet, so Spark commits them whole and reads them from any store.  Each row
holds a run of documents: their numbers of ids, a frequency table counted over all their ids,
and the blocks that share it, each with its code, checkpoints (see `rans`) and checksum.
`part` and `first` place the row in the whole sequence.  Any block can be decoded alone.
"""

from __future__ import annotations

import functools
import os
import zlib
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

from marketsnap.llm import rans
from marketsnap.llm.chunks import ChunkEncoder
from marketsnap.llm.frames import column, filled, packed, pieces, read_table
from marketsnap.session import job_dir

END = 0  # id after each document
TOKENIZER = "byte_bpe_50k.json"

RUN_BYTES = 32 << 20  # text of the documents that share a frequency table, or one longer document
TEXT_BYTES = 8 << 20  # text tokenised at a time
BLOCK_IDS = 1 << 20

FILES = ("part int, first bigint, n_ids bigint, doc_ids array<bigint>, doc_sizes array<bigint>, slots array<int>, "
         "blocks array<struct<n_ids: int, code: binary, states: binary, starts: array<int>, crc32: bigint>>")


class TextTokenizer:
    """Ids of texts by a byte-level BPE tokenizer file; no special tokens, nor their strings."""

    def __init__(self, definition: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark runs as many tasks as there are cores
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.encode_special_tokens = True
        self.size = self._tokenizer.get_vocab_size()
        space = self._tokenizer.encode(" ", add_special_tokens=False).tokens[0]
        self._opens = np.zeros(self.size, bool)
        for piece, i in self._tokenizer.get_vocab().items():
            self._opens[i] = piece.startswith(space)
        self.encode = ChunkEncoder(self._words, self._text).encode

    def vocabulary(self) -> dict[str, int]:
        return self._tokenizer.get_vocab()

    def _ids(self, text: str) -> np.ndarray:
        return np.array(self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, "<u4")

    def _text(self, text: str) -> bytes:
        return self._ids(text).tobytes()

    def _words(self, words: list[str]) -> list[bytes]:
        # A space stands before each word and nowhere else, so ids that begin with one begin a word.
        out: list[bytes] = []
        for at in range(0, len(words), 4096):
            ids = self._ids(" " + " ".join(words[at:at + 4096]))
            data, first = ids.tobytes(), [*(4 * np.flatnonzero(self._opens[ids])).tolist(), 4 * len(ids)]
            out += [data[a:b] for a, b in zip(first[:-1], first[1:], strict=True)]
        return out


@functools.lru_cache(maxsize=2)
def tokenizer(definition: str) -> TextTokenizer:
    """One tokenizer for each Python worker, kept between tasks."""
    return TextTokenizer(definition)


def with_ends(texts: pa.Array, known: TextTokenizer) -> tuple[np.ndarray, np.ndarray]:
    """The texts' ids with END after each text, and how many each has."""
    ids, ends = known.encode(texts)
    return np.insert(ids, ends[1:], END), np.diff(ends) + 1


def coded(ids: np.ndarray, size: int) -> dict:
    """Ids below `size` as blocks that share one frequency table."""
    table = rans.FrequencyTable.of(np.bincount(ids, minlength=size))
    blocks = []
    for at in range(0, len(ids), BLOCK_IDS):
        block = ids[at:at + BLOCK_IDS]
        code, states, starts = rans.encode(block, table)
        blocks.append({"n_ids": len(block), "code": code, "states": states, "starts": starts, "crc32": zlib.crc32(code)})
    return {"slots": table.width.astype(np.int32), "blocks": blocks}


def decoded(row: dict) -> np.ndarray:
    """The ids of a row of token files.  Raises an error if the checksum of a block is wrong."""
    table = rans.FrequencyTable.from_width(row["slots"])
    slots, ids = table.slots(), []
    for block in row["blocks"]:
        if zlib.crc32(block["code"]) != block["crc32"]:
            raise ValueError(f"a block of {row['part']}/{row['first']} is damaged")
        ids.append(rans.decode(block["n_ids"], block["code"], block["states"], block["starts"], table, slots))
    return np.concatenate(ids)


def write_token_files(docs: DataFrame, definition: str, path: str) -> None:
    """Write the ids of docs (doc_id, text) in ascending order of doc_id.

    Null texts are empty, null ids come first, and rows with one id are ordered by text.  Each
    text is tokenised once: a task counts the ids of a run of documents and then codes them.
    """
    schema = to_arrow_schema(StructType.fromDDL(FILES))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, part, first = tokenizer(definition), TaskContext.get().partitionId(), 0
        for batch in batches:
            for docs_run in pieces(batch, [1], RUN_BYTES):
                made = [with_ends(filled(piece.column(1)), known) for piece in pieces(docs_run, [1], TEXT_BYTES)]
                ids, sizes = (np.concatenate(each) for each in zip(*made, strict=True))
                row = {"part": part, "first": first, "n_ids": len(ids), "doc_ids": docs_run.column(0), "doc_sizes": sizes}
                first += len(ids)
                row |= coded(ids, known.size)
                yield pa.RecordBatch.from_arrays([pa.array([row[f.name]], f.type) for f in schema], schema=schema)

    ordered = docs.select(column("doc_id").cast("bigint").alias("doc_id"), "text").repartitionByRange("doc_id")
    (ordered.sortWithinPartitions("doc_id", "text").mapInArrow(run, FILES)
     .write.option("compression", "uncompressed").parquet(path))


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """doc_id, start (ids of all documents before it), and ids (packed, with the end id) from token files.

    A block whose checksum is wrong stops the job.
    """
    files = spark.read.schema(FILES).parquet(path)
    sizes = sorted((r["part"], r["n"]) for r in files.groupBy("part").agg(F.sum("n_ids").alias("n")).collect())
    before = dict(zip([part for part, _ in sizes], np.cumsum([0, *(n for _, n in sizes)]).tolist(), strict=False))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                row = {name: batch.column(i)[k].as_py() for i, name in enumerate(batch.schema.names)}
                ends = np.concatenate([[0], np.cumsum(row["doc_sizes"])])
                start = before[row["part"]] + row["first"] + ends[:-1]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(row["doc_ids"], pa.int64()), pa.array(start), packed(decoded(row), ends)],
                    names=["doc_id", "start", "ids"])

    return files.mapInArrow(run, "doc_id bigint, start bigint, ids binary")


def token_file_index(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write all documents as token files, read them back, and tell where each document's ids are."""
    definition = Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER).read_text(encoding="utf-8")
    path = job_dir(spark, "token-files")
    write_token_files(read_table(spark, tables_dir, "documents").select("doc_id", "text"), definition, path)
    return read_documents(spark, path).select(
        "doc_id", "start", F.expr("octet_length(ids) div 4").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))
