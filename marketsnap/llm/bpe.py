"""Byte-level BPE encoding and decoding with a sentencepiece model made from a rank file.

A rank file lists byte strings with their merge ranks.  `piece_model` writes them down as a
sentencepiece BPE model: each byte becomes one character, a piece's score is its negative
rank, and text passes through unchanged.  Merging the best-scored pair first is then the
same as merging the lowest rank first, so the ids equal the rank file's own.
"""

from __future__ import annotations

import base64
import codecs
import functools
import os
import struct
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from marketsnap.llm.chunks import REMEMBERED, ChunkEncoder
from marketsnap.llm.frames import add_columns, column, lists, packed, read_table, value_buffers

# How rank files of this kind split a text before merging.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

MULTILINGUAL_RANKS = "byte_bpe_multi_50k.tiktoken"

# One letter for each byte value: no control characters, no white space.
BYTE_LETTERS = "".join(chr(0x100 + b) for b in range(256))

# The same, with a line feed for the byte 255, which no UTF-8 text has.
APART = BYTE_LETTERS[:255] + "\n"


def read_ranks(path: str | Path) -> bytes:
    """The rank file's content, which tasks get with their code (under 1 MB for 50,000 pieces)."""
    return Path(path).read_bytes()


def ranked_pieces(ranks: bytes) -> list[bytes]:
    """Byte strings in rank order; a piece's position is its id."""
    pairs = [line.split() for line in ranks.splitlines() if line.strip()]
    pieces = [base64.b64decode(piece) for piece, _ in sorted(pairs, key=lambda pair: int(pair[1]))]
    if sorted(int(rank) for _, rank in pairs) != list(range(len(pieces))):
        raise ValueError("ranks must run from 0 without gaps")
    return pieces


def letters(data: bytes) -> str:
    return codecs.charmap_decode(data, "strict", BYTE_LETTERS)[0]


def _varint(n: int) -> bytes:
    out = bytearray()
    while n > 127:
        out.append(n & 127 | 128)
        n >>= 7
    return bytes([*out, n])


def _number(field: int, value: int) -> bytes:
    return _varint(field << 3) + _varint(value)


def _block(field: int, data: bytes) -> bytes:
    return _varint(field << 3 | 2) + _varint(len(data)) + data


def piece_model(pieces: list[bytes]) -> bytes:
    """A serialised sentencepiece model (protocol buffer) with these pieces, ids in order.

    The piece for unknown text comes last; text cannot reach it, as all bytes are pieces.
    """
    absent = (1 << 64) - 1  # -1: no such special piece
    model = bytearray()
    for rank, piece in enumerate(pieces):
        score = _varint(2 << 3 | 5) + struct.pack("<f", -rank)
        model += _block(1, _block(1, letters(piece).encode()) + score)
    model += _block(1, _block(1, b"<unk>") + _number(3, 2))
    # Trainer: type BPE, number of pieces, ids of unknown, begin, end and padding.
    model += _block(2, _number(3, 2) + _number(4, len(pieces) + 1) + _number(40, len(pieces))
                    + _number(41, absent) + _number(42, absent) + _number(43, absent))
    # Normaliser: identity; no space added, removed or escaped.
    model += _block(3, _block(1, b"identity") + _number(3, 0) + _number(4, 0) + _number(5, 0))
    return bytes(model)


class PieceTokenizer:
    """Ids of texts and back, for one rank file."""

    def __init__(self, ranks: bytes):
        self.pieces = ranked_pieces(ranks)
        self._model = SentencePieceProcessor()
        self._model.LoadFromSerializedProto(piece_model(self.pieces))
        self._parts = regex.compile(SPLIT_PATTERN).findall
        self._known: dict[str, bytes] = {}
        self._chunks = ChunkEncoder(self._words, self._text)
        self._bytes = np.array([*self.pieces, b""], dtype=object)

    def _learn(self, parts: list[str]) -> None:
        """Encode parts and remember their ids.

        They go through the model in one string, with a line feed between them: it is in no
        piece, so nothing merges across it, and it comes back as the id for unknown text.
        """
        joined = codecs.charmap_decode("\udcff".join(parts).encode("utf-8", "surrogateescape"), "strict", APART)[0]
        ids = np.array(self._model.encode(joined), "<u4")
        apart = ids == len(self.pieces)
        ends = np.append(np.flatnonzero(apart), len(ids)) - np.arange(len(parts))
        data, last = ids[~apart].tobytes(), [0, *(4 * ends).tolist()]
        self._known.update(zip(parts, [data[a:b] for a, b in zip(last[:-1], last[1:], strict=True)], strict=True))

    def _part_ids(self, parts: list[str]) -> list[bytes]:
        if len(self._known) > REMEMBERED:
            self._known.clear()
        new = [part for part in set(parts) if part not in self._known]
        for at in range(0, len(new), 512):
            self._learn(new[at:at + 512])
        return list(map(self._known.__getitem__, parts))

    def _text(self, text: str) -> bytes:
        return b"".join(self._part_ids(self._parts(text)))

    def _words(self, words: list[str]) -> list[bytes]:
        # A space stands before each word and nowhere else, so parts that begin with one begin a word.
        parts = self._parts(" " + " ".join(words))
        ids = self._part_ids(parts)
        first = [i for i, part in enumerate(parts) if part[0] == " "]
        return [ids[a] if b == a + 1 else b"".join(ids[a:b])
                for a, b in zip(first, [*first[1:], len(parts)], strict=True)]

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        return self._chunks.encode(texts)

    def decode(self, ids: np.ndarray) -> bytes:
        return b"".join(self._bytes[ids].tolist())


@functools.lru_cache(maxsize=2)
def tokenizer(ranks: bytes) -> PieceTokenizer:
    """One tokenizer for each Python worker, kept between tasks."""
    return PieceTokenizer(ranks)


def encode(docs: DataFrame, ranks: bytes, text: str = "text") -> DataFrame:
    """docs with `token_ids`: each whole text's ids, as little-endian unsigned 32-bit integers.

    A null text counts as empty and has no ids.  The split pattern's matches are encoded
    separately, without special tokens.  An existing column token_ids is replaced.
    """
    def start():
        known = tokenizer(ranks)
        return lambda texts: [packed(*known.encode(texts))]

    return add_columns(docs, text, start, "token_ids binary")


def decode(tokens: DataFrame, ranks: bytes, token_ids: str = "token_ids") -> DataFrame:
    """tokens with `decoded`: the bytes that each row's ids stand for (null ids as none)."""
    def start():
        known = tokenizer(ranks)

        def compute(rows: pa.Array) -> list[pa.Array]:
            offsets, data = value_buffers(rows)
            ids = data.view("<u4")
            ends = offsets // 4
            return [pa.array([known.decode(ids[a:b]) for a, b in zip(ends[:-1], ends[1:], strict=True)], pa.binary())]

        return compute

    return add_columns(tokens, token_ids, start, "decoded binary")


def id_lists(tokens: DataFrame, token_ids: str = "token_ids") -> DataFrame:
    """tokens with `ids`: the packed ids as an array of integers."""
    def compute(rows: pa.Array) -> list[pa.Array]:
        offsets, data = value_buffers(rows)
        return [lists(np.diff(offsets) // 4, pa.array(data.view("<u4").astype(np.int32)))]

    return add_columns(tokens, token_ids, lambda: compute, "ids array<int>")


def token_digests(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Per document: number of ids, and digests of its ids and of the text decoded from them."""
    ranks = read_ranks(Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], MULTILINGUAL_RANKS))
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    tokens = encode(docs, ranks).select("doc_id", "token_ids")
    return decode(tokens, ranks).select(
        "doc_id",
        F.expr("octet_length(token_ids) div 4").alias("n_tokens"),
        F.sha2(column("token_ids"), 256).alias("ids_sha256"),
        F.sha2(column("decoded"), 256).alias("decoded_sha256"),
    )
