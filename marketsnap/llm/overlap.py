"""Benchmark decontamination: verbatim runs of benchmark words inside documents.

Documents are cut into shards of a few megabytes, and each shard gets a suffix array over
its words, sorted to a depth of nine.  Every suffix of every benchmark item is looked up in
it by binary search; what agrees there is compared further word by word, and neighbouring
matches are joined into the longest verbatim ones, with their places in item and document.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketsnap.llm.frames import add_columns, column, free_name, lists, read_table, without
from marketsnap.llm.words import split_words

WINDOW = 10
DEPTH = 9
BLOCK_BYTES = 32 << 20  # benchmark text that each task holds at once

MATCHES = "array<struct<item_id:string,item_start:int,doc_start:int,n_words:int>>"


@dataclass(frozen=True)
class Queries:
    """All windows of a block of benchmark items, as numbers into its distinct words."""

    ids: np.ndarray       # item_id as text, for each item
    distinct: np.ndarray  # word hashes, sorted
    words: np.ndarray     # all items' words
    item: np.ndarray      # for each window: its item,
    start: np.ndarray     # its first word in `words`,
    offset: np.ndarray    # the same, counted from the item's first word,
    long: np.ndarray      # and its number of words

    @classmethod
    def of(cls, ids: list[str], texts: list[str], window: int) -> Queries:
        words, first = split_words(pa.array(texts, pa.string()))
        counts = np.diff(first)
        runs = np.where(counts >= window, counts - window + 1, np.minimum(counts, 1))
        item = np.repeat(np.arange(len(ids)), runs)
        offset = np.arange(len(item)) - np.repeat(np.cumsum(runs) - runs, runs)
        distinct, numbers = np.unique(words, return_inverse=True)
        return cls(np.array(ids, dtype=object), distinct, numbers, item, offset + first[:-1][item], offset,
                   np.minimum(counts, window)[item])


def _three(a: np.ndarray, b: np.ndarray, c: np.ndarray, base: int) -> np.ndarray:
    """One number for three ranks below base, in the order of (a, b, c)."""
    return (a.astype(np.int64) * base + b) * base + c


def _onward(ranks: np.ndarray, by: int) -> np.ndarray:
    """Ranks `by` places further on; 0, below all ranks, beyond the end."""
    return np.concatenate([ranks[by:], np.zeros(min(by, len(ranks)), ranks.dtype)])


class SuffixArray:
    """Suffixes of a word sequence in the order of their first nine words.

    Words are ranked from 1, then runs of three words, then runs of nine by three of those.
    """

    LONGEST = 1 << 20  # words; ranks of three then fit in 64 bits

    def __init__(self, words: np.ndarray):
        self.words, ranks = np.unique(words, return_inverse=True)
        self.ranks, self.base = ranks + 1, len(self.words) + 1
        self.threes, ranks = np.unique(
            _three(self.ranks, _onward(self.ranks, 1), _onward(self.ranks, 2), self.base), return_inverse=True)
        threes, self.wide = ranks + 1, len(self.threes) + 1
        nines = _three(threes, _onward(threes, 3), _onward(threes, 6), self.wide)
        self.order = np.argsort(nines)
        self.nines = nines[self.order]

    def find(self, queries: Queries) -> tuple[np.ndarray, np.ndarray]:
        """All (window, place) pairs where a window of the queries stands in the sequence."""
        at = np.minimum(np.searchsorted(self.words, queries.distinct), len(self.words) - 1)
        rank = np.where(self.words[at] == queries.distinct, at + 1, -1)[queries.words]
        places = np.arange(max(DEPTH, int(queries.long.max(initial=0))))
        inside = places < queries.long[:, None]
        rows = rank[np.minimum(queries.start[:, None] + places, len(rank) - 1)]
        able = np.flatnonzero((~inside | (rows > 0)).all(1))
        rows, inside = rows[able], inside[able]
        low, high = np.where(inside, rows, 0), np.where(inside, rows, self.base - 1)
        least, most = [], []
        for k in range(0, DEPTH, 3):
            begun = inside[:, k]
            first = np.searchsorted(self.threes, _three(*low[:, k:k + 3].T, self.base)) + 1
            last = np.searchsorted(self.threes, _three(*high[:, k:k + 3].T, self.base), "right")
            least.append(np.where(begun, first, 0))
            most.append(np.where(begun, last, self.wide - 1))
        begin = np.searchsorted(self.nines, _three(*least, self.wide))
        end = np.searchsorted(self.nines, _three(*most, self.wide), "right")
        found = np.where(np.logical_and.reduce([a <= b for a, b in zip(least, most, strict=True)]), end - begin, 0)
        found = np.maximum(found, 0)
        window = np.repeat(np.arange(len(able)), found)
        place = self.order[np.arange(len(window)) - np.repeat(np.cumsum(found) - found, found)
                           + np.repeat(begin, found)]
        for k in range(DEPTH, len(places)):
            beyond = place + k
            same = self.ranks[np.minimum(beyond, len(self.ranks) - 1)] == rows[window, k]
            right = ~inside[window, k] | ((beyond < len(self.ranks)) & same)
            window, place = window[right], place[right]
        return able[window], place


def longest_matches(words: np.ndarray, first: np.ndarray, queries: Queries) -> tuple[np.ndarray, ...]:
    """Document, item, first word in item and document, and length of each longest verbatim match.

    `first` tells where each document's words begin.  Matches are ordered by document and place.
    """
    windows, places = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    more = int(queries.long.max(initial=1)) - 1
    for at in range(0, len(words) if len(queries.item) else 0, SuffixArray.LONGEST):
        window, place = SuffixArray(words[at:at + SuffixArray.LONGEST + more]).find(queries)
        own = place < SuffixArray.LONGEST
        windows.append(window[own])
        places.append(place[own] + at)
    window, place = np.concatenate(windows), np.concatenate(places)
    doc = np.searchsorted(first, place, "right") - 1
    whole = place + queries.long[window] <= first[doc + 1]
    window, place, doc = window[whole], place[whole], doc[whole]
    item, shift = queries.item[window], place - queries.offset[window]
    order = np.lexsort((place, shift, item))
    window, place, doc, item, shift = (x[order] for x in (window, place, doc, item, shift))
    follows = np.zeros(len(place), bool)
    follows[1:] = ((item[1:] == item[:-1]) & (shift[1:] == shift[:-1]) & (doc[1:] == doc[:-1])
                   & (place[1:] == place[:-1] + 1))
    heads = np.flatnonzero(~follows)
    tails = np.append(heads[1:], len(place)) - 1 if len(heads) else heads
    length = place[tails] - place[heads] + queries.long[window[heads]]
    order = np.lexsort((item[heads], place[heads]))
    heads, length = heads[order], length[order]
    return doc[heads], item[heads], queries.offset[window[heads]], place[heads] - first[doc[heads]], length


def _search(docs: DataFrame, queries: Queries, text: str, names: tuple[str, str]) -> DataFrame:
    shared = docs.sparkSession.sparkContext.broadcast(queries)

    def start():
        known = shared.value

        def compute(texts: pa.Array) -> list[pa.Array]:
            words, first = split_words(texts)
            doc, item, item_start, doc_start, length = longest_matches(words, first, known)
            rows = pa.StructArray.from_arrays(
                [pa.array(known.ids[item], pa.string()), *(pa.array(x.astype(np.int32)) for x in (item_start, doc_start, length))],
                names=["item_id", "item_start", "doc_start", "n_words"])
            return [pa.array(np.diff(first)), lists(np.bincount(doc, minlength=len(texts)), rows)]

        return compute

    return add_columns(docs, text, start, f"`{names[0]}` bigint, `{names[1]}` {MATCHES}")


def find_overlaps(docs: DataFrame, benchmark: DataFrame, text: str = "text", window: int = WINDOW,
                  names: tuple[str, str] = ("n_words", "matches")) -> DataFrame:
    """docs with their number of words and all longest verbatim matches with benchmark items.

    benchmark has item_id and text.  A match covers `window` words at least; an item of fewer
    words, but not none, matches as a whole.  Null texts have no words; a null item_id reads as
    empty text.  Columns of these names are replaced.  Tasks hold the benchmark in blocks of
    about 32 MB of text, so it may have any size; documents are read once and never shuffled.
    """
    items = benchmark.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item_id"),
                             "text").where(F.col("text").isNotNull())
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = size // BLOCK_BYTES + 1
    found = docs
    parts = []
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()
        queries = Queries.of([r["item_id"] for r in rows], [r["text"] for r in rows], window)
        parts.append(names[1] if not block else f"{names[1]}_{block}")
        found = _search(found, queries, text, (names[0], parts[-1]))
    if blocks > 1:
        found = without(found.withColumn(names[1], F.concat(*[column(p) for p in parts])), *parts[1:])
    return found


def words_hit(matches: Column) -> Column:
    """Number of words that the matches cover, each counted once."""
    spans = F.array_sort(F.transform(matches, lambda m: F.struct(
        m["doc_start"].alias("begin"), (m["doc_start"] + m["n_words"]).alias("end"))))
    return F.aggregate(
        spans, F.struct(F.lit(0).alias("upto"), F.lit(0).alias("hit")),
        lambda s, m: F.struct(
            F.greatest(s["upto"], m["end"]).alias("upto"),
            (s["hit"] + F.greatest(F.lit(0), m["end"] - F.greatest(m["begin"], s["upto"]))).alias("hit")),
        lambda s: s["hit"].cast("bigint"))


def contamination_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: words, words inside benchmark passages, and the items they come from."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    found = find_overlaps(docs, read_table(spark, tables_dir, "benchmark"))
    items = F.array_sort(F.array_distinct(F.col("matches.item_id")))
    hit = words_hit(F.col("matches"))
    return found.select(
        "doc_id", "n_words", hit.alias("n_hit"), F.size(items).cast("bigint").alias("n_items"),
        F.sha2(F.array_join(items, ",").cast("binary"), 256).alias("items_sha256"),
        (F.size("matches") > 0).alias("contaminated"))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """docs without those that hold a benchmark passage; all columns stay as they are.

    Null and empty texts hold none, so they stay.
    """
    names = free_name(docs, "n_words"), free_name(docs, "matches")
    return without(find_overlaps(docs, benchmark, names=names).where(F.size(names[1]) == 0), *names)
