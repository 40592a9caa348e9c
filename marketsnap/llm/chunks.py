"""Tokenise whole texts through a memory of their space-separated chunks.

Byte-level BPE splits text by a pattern under which a space opens a new part whenever the
character before it is no white space.  So a text may be cut there, and each chunk encoded
on its own gives the same ids as the whole text.  Texts repeat most of their chunks; Arrow
finds the distinct ones of a run of texts, each task remembers the ids of those that it met
lately, and numpy puts the ids of all texts together.
"""

from __future__ import annotations

import re
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

REMEMBERED = 300_000

# White space of any script with a space after it, for Arrow, whose \s knows ASCII only.
_SPACE_AFTER_SPACE = r"[\s\x0B\x1C-\x1F\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}] "
_CUT = re.compile(r"(?<=\S)(?= )")


class ChunkEncoder:
    """Ids of texts as little-endian unsigned 32-bit integers.

    `encode_words` gets distinct chunks that hold no space and end in no white space, and
    returns the ids of each with a space before it; `encode_text` encodes any text.
    """

    def __init__(self, encode_words: Callable[[list[str]], list[bytes]], encode_text: Callable[[str], bytes],
                 remembered: int = REMEMBERED):
        self._most = remembered
        self._encode_words, self._encode_text = encode_words, encode_text
        self._words: dict[str, bytes] = {}
        self._earlier: dict[str, bytes] = {}  # met before `_words` was last begun anew
        self._others: dict[str, bytes] = {}

    def _other(self, chunk: str) -> bytes:
        ids = self._others.get(chunk)
        if ids is None:
            ids = self._others[chunk] = self._encode_text(chunk)
        return ids

    def _known(self, words: list[str]) -> list[bytes]:
        new = [word for word in words if word not in self._words]
        if self._earlier:
            self._words.update((word, self._earlier[word]) for word in new if word in self._earlier)
            new = [word for word in new if word not in self._words]
        last = [word for word in new if not word or word[-1].isspace()]  # these end a text
        self._words.update((word, self._encode_text(" " + word)) for word in last)
        if last:
            new = [word for word in new if word not in self._words]
        if new:
            self._words.update(zip(new, self._encode_words(new), strict=True))
        return list(map(self._words.__getitem__, words))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts (none null) in order, and where each text's begin and the last one's end."""
        if len(self._words) > self._most:
            self._earlier, self._words = self._words, {}
        if len(self._others) > self._most:
            self._others.clear()
        spaced = pc.match_substring_regex(texts, _SPACE_AFTER_SPACE)
        chunks = pc.split_pattern(pc.if_else(spaced, "", texts), " ")
        first = chunks.offsets.to_numpy()
        distinct = chunks.values.dictionary_encode()
        ids = self._known(distinct.dictionary.to_pylist())
        # No space stands before a text's first chunk; texts with runs of spaces are one such chunk.
        place = distinct.indices.to_numpy().astype(np.int64)
        place[first[:-1]] = len(ids) + np.arange(len(texts))
        ids += map(self._other, chunks.values.take(pa.array(first[:-1])).to_pylist())
        for i in np.flatnonzero(spaced.to_numpy(zero_copy_only=False)).tolist():
            ids[i - len(texts)] = b"".join(map(self._other, _CUT.split(texts[i].as_py())))
        size = np.fromiter(map(len, ids), np.int64, len(ids)) // 4
        begin, sizes = (np.cumsum(size) - size)[place], size[place]
        ends = np.concatenate([[0], np.cumsum(sizes)])
        at = np.repeat(begin - ends[:-1], sizes)
        at += np.arange(len(at))
        return np.frombuffer(b"".join(ids), "<u4")[at], ends[first]
