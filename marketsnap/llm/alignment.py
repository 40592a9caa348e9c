"""Alignment of two tokenizers' ids of the same texts, and how often ids correspond.

Both tokenizers cut a text's bytes into tokens.  Places where tokens of both end cut the text into
groups, most of them with one token on each side.  While that goes on, the two lists of token
ends agree when read at a constant shift.  So the lists are compared over stretches that
double in length; where they differ, the stretch is halved to find the place, the few tokens
up to the next common end are gone through one by one, and reading goes on at the new shift.
"""

from __future__ import annotations

import functools
import os
from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import sha256
from itertools import chain
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType
from sentencepiece import SentencePieceProcessor

from marketsnap.llm.chunks import ChunkEncoder
from marketsnap.llm.frames import add_columns, column, filled, lists, pieces, read_table, stored, value_buffers
from marketsnap.llm.token_files import TOKENIZER, TextTokenizer

PIECES = "piece_bpe_32k.model"
REMEMBERED_PIECES = 50_000  # the sentencepiece model encodes words faster than the other tokenizer
RUN_BYTES = 8 << 20  # text of the documents that look up their pairs' counts together
TEXT_BYTES = 1 << 20  # text tokenised at a time

# How byte-level BPE writes bytes as letters: printable ones stand for themselves, the others follow from 256 on.
PRINTABLE = [*range(33, 127), *range(161, 173), *range(174, 256)]


def letter_bytes() -> dict[str, int]:
    """The byte of each letter that byte-level BPE uses."""
    others = [b for b in range(256) if b not in PRINTABLE]
    return {chr(b): b for b in PRINTABLE} | {chr(256 + i): b for i, b in enumerate(others)}


def links(a: list[int], b: list[int]) -> tuple[list[int], list[int]]:
    """The numbers of all overlapping tokens (i, j) in order, from where tokens end; both end at the same place."""
    left: list[int] = []
    right: list[int] = []
    at, shift, total = 0, 0, len(a)
    while at < total:
        if a[at] == b[at + shift]:
            begin, step = at, 1
            while at < total and a[at:at + step] == b[at + shift:at + shift + step]:
                at += step
                step *= 2
            at = min(at, total)
            while at < total and step > 1:
                step //= 2
                if a[at:at + step] == b[at + shift:at + shift + step]:
                    at += step
            left += range(begin, at)
            right += range(begin + shift, at + shift)
            if at == total:
                break
        i, j = at, at + shift
        x, y = a[i], b[j]
        while x != y:
            left.append(i)
            right.append(j)
            if x < y:
                i += 1
                x = a[i]
            else:
                j += 1
                y = b[j]
        left.append(i)
        right.append(j)
        at, shift = i + 1, j - i
    return left, right


@dataclass(frozen=True)
class Aligned:
    """Texts' ids by both tokenizers (`begins` has one more entry, the end) and the links between tokens."""

    ids: tuple[np.ndarray, np.ndarray]
    begins: tuple[np.ndarray, np.ndarray]
    links: tuple[np.ndarray, np.ndarray]
    closes: np.ndarray  # links that end a group


class TokenizerPair:
    """A byte-level BPE tokenizer file and a sentencepiece model, which puts a space before a text."""

    def __init__(self, definition: str, model: bytes):
        first, second = TextTokenizer(definition), SentencePieceProcessor()
        second.LoadFromSerializedProto(model)
        space = second.piece_to_id("▁")

        def words(chunks: list[str]) -> list[bytes]:
            found = [ids or [space] for ids in second.encode(chunks, num_threads=1)]
            data = np.fromiter(chain.from_iterable(found), "<u4").tobytes()
            ends = [0, *(4 * np.cumsum(np.fromiter(map(len, found), np.int64))).tolist()]
            return [data[a:b] for a, b in zip(ends[:-1], ends[1:], strict=True)]

        # Each chunk but an empty one begins with a space, which the model adds by itself.
        self._encoders = first.encode, ChunkEncoder(words, lambda text: words([text[1:]])[0] if text else b"",
                                                     REMEMBERED_PIECES).encode
        known = letter_bytes()
        pieces_a = [b""] * first.size
        for piece, i in first.vocabulary().items():
            pieces_a[i] = bytes(known[c] for c in piece) if all(c in known for c in piece) else piece.encode()
        pieces_b = [bytes([int(second.id_to_piece(i)[3:5], 16)]) if second.is_byte(i)
                    else second.id_to_piece(i).replace("▁", " ").encode() for i in range(second.get_piece_size())]
        self.pieces = tuple(np.array([*table, None], object)[:-1] for table in (pieces_a, pieces_b))
        self.lengths = tuple(np.array([len(piece) for piece in table]) for table in (pieces_a, pieces_b))
        numbers = [[str(i).encode() for i in range(len(table))] for table in (pieces_a, pieces_b)]
        self._written = np.array([n + end for table, last in zip(numbers, (b"|", b";"), strict=True)
                                  for end in (b",", last) for n in table], object)

    def align(self, texts: pa.Array) -> Aligned:
        """Tokens and links of texts (none null).  An empty text has none, nor one that a tokenizer does not give back."""
        spaced = pc.if_else(pc.equal(pc.binary_length(texts), 0), "", pc.binary_join_element_wise(" ", texts, ""))
        offsets, data = value_buffers(spaced)
        whole = data.tobytes()
        coded = [encode(spaced) for encode in self._encoders]
        same = np.ones(len(texts), bool)
        for (ids, begins), table, lengths in zip(coded, self.pieces, self.lengths, strict=True):
            joined = b"".join(table[ids].tolist())
            if joined != whole:
                ends = np.concatenate([[0], np.cumsum(lengths[ids])])[begins]
                same &= [joined[a:b] == whole[c:d] for a, b, c, d in zip(ends[:-1], ends[1:], offsets[:-1], offsets[1:], strict=True)]
        if not same.all():
            coded = [(ids[np.repeat(same, np.diff(begins))], np.concatenate([[0], np.cumsum(np.diff(begins) * same)]))
                     for ids, begins in coded]
        ends = [np.cumsum(lengths[ids]) for (ids, _), lengths in zip(coded, self.lengths, strict=True)]
        left, right = (np.array(side, np.int64) for side in links(*(e.tolist() for e in ends)))
        return Aligned(tuple(ids for ids, _ in coded), tuple(begins for _, begins in coded), (left, right), ends[0][left] == ends[1][right])

    def digests(self, found: Aligned) -> list[str]:
        """For each text the SHA-256 of its groups, written like `a1,a2|b1;a3|b2,b3`; empty without tokens."""
        last = [side[found.closes] for side in found.links]
        sizes = [len(table) for table in self.pieces]
        codes = np.empty(sum(map(len, found.ids)), np.int64)
        groups = []
        for ids, final in zip(found.ids, last, strict=True):
            ends = np.zeros(len(ids), np.int64)
            ends[final] = 1
            groups.append((ends, np.cumsum(ends) - ends))
        # Before a token of the first kind stand the second kind's tokens of earlier groups; the other way, also those of its own.
        (ends, group), (ends_b, group_b) = groups
        codes[np.arange(len(ends)) + np.concatenate([[0], last[1] + 1])[group]] = found.ids[0] + sizes[0] * ends
        codes[np.arange(len(ends_b)) + (last[0] + 1)[group_b]] = found.ids[1] + 2 * sizes[0] + sizes[1] * ends_b
        written = self._written[codes].tolist()
        at = (found.begins[0] + found.begins[1]).tolist()
        return [sha256(b"".join(written[a:b])[:-1]).hexdigest() if b > a else "" for a, b in zip(at[:-1], at[1:], strict=True)]


@functools.lru_cache(maxsize=1)
def tokenizers(definition: str, model: bytes) -> TokenizerPair:
    """One pair for each Python worker, kept between tasks."""
    return TokenizerPair(definition, model)


def align(docs: DataFrame, definition: str, model: bytes, text: str = "text") -> DataFrame:
    """docs with `groups`: for each group of tokens its ids by the first and by the second tokenizer.

    Null and empty texts have no groups, nor has a text that a tokenizer does not give back byte for byte.  An
    existing column `groups` is replaced.
    """
    def start():
        known = tokenizers(definition, model)

        def compute(texts: pa.Array) -> list[pa.Array]:
            found = known.align(texts)
            sides = [lists(np.diff(side[found.closes], prepend=-1), pa.array(ids.astype(np.int32)))
                     for ids, side in zip(found.ids, found.links, strict=True)]
            before = np.searchsorted(found.links[0][found.closes], found.begins[0])
            return [lists(np.diff(before), pa.StructArray.from_arrays(sides, ["a", "b"]))]

        return compute

    return add_columns(docs, text, start, "groups array<struct<a:array<int>,b:array<int>>>", TEXT_BYTES)


RUNS = ("run bigint, doc_ids array<bigint>, n_a array<bigint>, n_b array<bigint>, n_groups array<bigint>, n_links array<bigint>, "
        "groups_sha256 array<string>, links binary, pairs array<bigint>, pair_docs array<bigint>")


def _runs(docs: DataFrame, definition: str, model: bytes) -> DataFrame:
    """Runs of documents (doc_id, text) with their alignments: each link as a number into the run's distinct pairs of ids."""
    schema = to_arrow_schema(StructType.fromDDL(RUNS))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, number = tokenizers(definition, model), TaskContext.get().partitionId() << 33
        for batch in batches:
            for some in pieces(batch, [1], RUN_BYTES):
                made: dict[str, list] = {name: [] for name in ("n_a", "n_b", "n_groups", "n_links", "groups_sha256")}
                codes = []
                for piece in pieces(some, [1], TEXT_BYTES):
                    found = known.align(filled(piece.column(1)))
                    before = np.searchsorted(found.links[0], found.begins[0])
                    groups = np.concatenate([[0], np.cumsum(found.closes)])[before]
                    for name, begins in zip(made, (*found.begins, groups, before), strict=False):
                        made[name].append(np.diff(begins))
                    made["groups_sha256"] += known.digests(found)
                    codes.append(found.ids[0][found.links[0]].astype(np.int64) << 32 | found.ids[1][found.links[1]])
                columns = {name: np.concatenate(parts) if name != "groups_sha256" else parts for name, parts in made.items()}
                at, pairs = pd.factorize(np.concatenate(codes))
                held = pd.unique(np.repeat(np.arange(some.num_rows), columns["n_links"]) * max(len(pairs), 1) + at)
                # The low bytes of all numbers come first, then the next ones, which compresses better.
                planes = np.ascontiguousarray(at.astype("<u4").view(np.uint8).reshape(-1, 4).T).tobytes()
                row = columns | {"run": number, "doc_ids": some.column(0), "links": zstandard.compress(planes, 1), "pairs": pairs,
                                 "pair_docs": np.bincount(held % max(len(pairs), 1), minlength=len(pairs))}
                number += 1
                yield pa.RecordBatch.from_arrays([pa.array([row[f.name]], f.type) for f in schema], schema=schema)

    return docs.select(column("doc_id").cast("bigint"), "text").mapInArrow(run, RUNS)


def _counted(runs: DataFrame) -> DataFrame:
    """For each run the counts of its pairs over all documents, negative where the first id has a more frequent pair.

    A run asks for its distinct pairs only, so a pair that all documents have takes one row for each run.
    """
    asked = runs.select("run", F.posexplode(F.arrays_zip("pairs", "pair_docs")).alias("at", "pair")).select(
        "run", "at", F.col("pair.pairs").alias("pair"), F.col("pair.pair_docs").alias("n"))
    counts = asked.groupBy("pair").agg(F.sum("n").alias("n"))
    best = F.max("n").over(Window.partitionBy(F.shiftright("pair", 32)))
    signed = counts.select("pair", F.when(F.col("n") == best, F.col("n")).otherwise(-F.col("n")).alias("count"))
    return (asked.drop("n").join(signed, "pair").groupBy("run")
            .agg(F.array_sort(F.collect_list(F.struct("at", "count")))["count"].alias("counts")))


def correspondence(docs: DataFrame, definition: str, model: bytes) -> DataFrame:
    """Per document (doc_id, text): its tokens, groups and links, and how usual its links are.

    A pair of ids counts as often as documents hold it linked.  n_best: links whose count is the highest
    of their first id, ties included; count_sum: the sum over all links.  groups_sha256 digests the groups.
    Documents without tokens (see `align`) have zeros and an empty digest.
    """
    runs = stored(_runs(docs, definition, model), "aligned-runs")
    out = StructType.fromDDL("doc_id bigint, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, n_best bigint, "
                             "count_sum bigint, groups_sha256 string")
    target = to_arrow_schema(out)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                row = {name: batch.column(i)[k] for i, name in enumerate(batch.schema.names)}
                counts = row["counts"].values.to_numpy() if row["counts"].is_valid else np.zeros(0, np.int64)
                planes = np.frombuffer(zstandard.decompress(row["links"].as_py()), np.uint8).reshape(4, -1)
                held = counts[np.ascontiguousarray(planes.T).view("<u4").ravel()]
                ends = np.concatenate([[0], np.cumsum(row["n_links"].values.to_numpy())])
                made = {name: row[name].values for name in ("n_a", "n_b", "n_groups", "n_links", "groups_sha256")}
                made |= {"doc_id": row["doc_ids"].values,
                         "n_best": np.diff(np.concatenate([[0], np.cumsum(held > 0)])[ends]),
                         "count_sum": np.diff(np.concatenate([[0], np.cumsum(np.abs(held))])[ends])}
                yield pa.RecordBatch.from_arrays([pa.array(made[f.name], f.type) for f in target], schema=target)

    return runs.drop("pairs", "pair_docs").join(_counted(runs), "run", "left").mapInArrow(run, out)


def token_correspondence(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """How the ids of a byte-level BPE tokenizer and of a sentencepiece model correspond, for every document."""
    folder = Path(tokenizer_dir or os.environ["TOKENIZER_DIR"])
    return correspondence(read_table(spark, tables_dir, "documents"), (folder / TOKENIZER).read_text(encoding="utf-8"),
                          (folder / PIECES).read_bytes())
