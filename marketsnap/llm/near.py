"""Near-duplicate documents by DartMinHash signatures, banding and exact comparison.

A document is a weighted set: its runs of five words, each weighing as often as it stands
there.  Darts that depend only on a run, its copy number and a seed fall on that unit of weight
at random times and hit one of the signature's coordinates; each coordinate keeps its
earliest dart.  Two documents keep the same dart with a probability equal to their weighted
Jaccard similarity.  Documents that agree in a whole band of coordinates are candidates and
are then compared exactly.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketsnap.llm.frames import add_columns, column, filled, free_name, lists, pieces, read_table, stored
from marketsnap.llm.words import mix, shingles, split_words

WIDTH = 5
SIMILAR = 0.8
BANDS = 24
ROWS = 6  # a pair at the threshold agrees in some band with probability 0.999
BLOCK_TEXTS, BLOCK_BYTES = 1000, 4 << 20  # texts of one group are compared all with all in blocks of about this size
COLUMNS = 4096
FILTER_BITS = 1 << 26  # 8 MB, in bitmaps of 2^15 bits

_NEXT, _PLACE, _COPY, _BAND = (np.uint64(c) for c in (
    0xD1B54A32D192ED03, 0xABC98388FB8FAC03, 0x8CB92BA72F3D8DD7, 0xAEF17502108EF2D9))
_EMPTY = np.uint64((1 << 64) - 1)


def weight_units(words: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """One hash for each word run and copy number of it in its text, and the text's number."""
    runs, text = shingles(words, first, WIDTH)
    marked = runs + mix(text.astype(np.uint64) * _COPY)
    order = np.argsort(marked)
    fresh = np.ones(len(order), bool)
    fresh[1:] = marked[order[1:]] != marked[order[:-1]]
    begin = np.maximum.accumulate(np.where(fresh, np.arange(len(order)), 0))
    copy = np.empty(len(order), np.uint64)
    copy[order] = np.arange(len(order)) - begin
    return mix(runs + copy * _COPY), text


def signatures(units: np.ndarray, text: np.ndarray, texts: int, size: int) -> np.ndarray:
    """The earliest dart of each coordinate, for each text; all ones where a text has no words.

    Darts are thrown up to a time by which a text's units together expect enough of them to
    hit all coordinates; a text that misses one goes on to twice that time.
    """
    earliest = np.full(texts * size, _EMPTY)
    weight = np.bincount(text, minlength=texts)
    until = (size * np.log(size) + 2 * size) / np.maximum(weight, 1)
    dart, time = units, np.zeros(len(units))
    waiting = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)], [np.zeros(0)]
    while True:
        while len(dart):
            dart = mix(dart + _NEXT)
            time = time - np.log((dart >> np.uint64(11)).astype(np.float64) * 2.0 ** -53 + 2.0 ** -54)
            late = time > until[text]
            for kept, values in zip(waiting, (dart, text, time), strict=True):
                kept.append(values[late])
            dart, text, time = dart[~late], text[~late], time[~late]
            _hit(earliest, dart, text, time, size)
        missing = (earliest.reshape(texts, size) == _EMPTY).any(1) & (weight > 0)
        if not missing.any():
            return earliest.reshape(texts, size)
        until = np.where(missing, until * 2, until)
        dart, text, time = (np.concatenate(kept) for kept in waiting)
        again = missing[text]
        dart, text, time = dart[again], text[again], time[again]
        waiting = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)], [np.zeros(0)]
        late = time > until[text]
        for kept, values in zip(waiting, (dart, text, time), strict=True):
            kept.append(values[late])
        dart, text, time = dart[~late], text[~late], time[~late]
        _hit(earliest, dart, text, time, size)


def _hit(earliest: np.ndarray, dart: np.ndarray, text: np.ndarray, time: np.ndarray, size: int) -> None:
    """Let darts land: time in the upper 32 bits (positive floats sort as integers), name in the lower."""
    place = mix(dart ^ _PLACE)
    value = (time.astype(np.float32).view(np.uint32).astype(np.uint64) << np.uint64(32)) | (place >> np.uint64(32))
    at = text * size + (place & np.uint64(0xFFFFFFFF)).astype(np.int64) % size
    np.minimum.at(earliest, at, value)


def sketches(docs: DataFrame, text: str = "text") -> DataFrame:
    """docs with `words_digest` (128 bits of all words in order) and `bands`, a number for each band.

    Both are null for texts without words.
    """
    def compute(texts: pa.Array) -> list[pa.Array]:
        words, first = split_words(texts)
        units, owner = weight_units(words, first)
        signed = signatures(units, owner, len(texts), BANDS * ROWS).reshape(len(texts), BANDS, ROWS)
        key = np.arange(BANDS, dtype=np.uint64) * _BAND
        for k in range(ROWS):
            key = mix(key + signed[:, :, k])
        some = np.diff(first) > 0
        digests = [hashlib.blake2b(words[a:b].tobytes(), digest_size=16).digest() if b > a else None
                   for a, b in zip(first[:-1], first[1:], strict=True)]
        return [pa.array(digests, pa.binary()),
                lists(some * BANDS, pa.array(key[some].astype(np.int64).ravel()))]

    return add_columns(docs, text, lambda: compute, "words_digest binary, bands array<bigint>")


def similarities(left: pa.Array, right: pa.Array) -> np.ndarray:
    """Weighted Jaccard similarity of the five-word runs of texts, row by row."""
    sides = [weight_units(*split_words(filled(side))) for side in (left, right)]
    sizes = [np.bincount(pair, minlength=len(left)) for _, pair in sides]
    marked = np.sort(np.concatenate([units + mix(pair.astype(np.uint64) + _BAND) for units, pair in sides]))
    shared = marked[1:][marked[1:] == marked[:-1]]
    owner = np.concatenate([units + mix(pair.astype(np.uint64) + _BAND) for units, pair in sides[:1]])
    order = np.argsort(owner)
    both = np.bincount(sides[0][1][order[np.searchsorted(owner[order], shared)]], minlength=len(left))
    return both / np.maximum(sizes[0] + sizes[1] - both, 1)


def similar_pairs(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """The pairs (a, b) whose texts (columns id, text) are similar enough."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch, [2, 3]):
                alike = pa.array(similarities(piece.column(2), piece.column(3)) >= SIMILAR)
                yield piece.select([0, 1]).filter(alike)

    both = (pairs.join(texts.select(column("id").alias("a"), column("text").alias("text_a")), "a")
            .join(texts.select(column("id").alias("b"), column("text").alias("text_b")), "b")
            .select("a", "b", "text_a", "text_b"))
    return both.mapInArrow(run, pairs.select("a", "b").schema)


def shared_units(units: np.ndarray, text: np.ndarray, texts: int) -> np.ndarray:
    """For each two texts, the number of units that both have; 0 where it cannot reach SIMILAR.

    A text that shares too few units with all others together is left out beforehand.  The
    others are multiplied as a matrix of texts and units, a range of units at a time.
    """
    size, both = np.bincount(text, minlength=texts), np.zeros((texts, texts), np.float32)
    while len(units):
        _, unit, owners = np.unique(units, return_inverse=True, return_counts=True)
        shared = owners[unit] > 1
        kept = shared & (np.bincount(text[shared], minlength=texts) / np.maximum(size, 1) >= SIMILAR)[text]
        if kept.all():
            break
        units, text = units[kept], text[kept]
    if not len(units):
        return both
    # Units are numbered by the first text that has them, so a range of them concerns few texts if texts share little.
    least = np.full(len(owners), texts)
    np.minimum.at(least, unit, text)
    place = np.empty(len(owners), np.int64)
    place[np.argsort(least, kind="stable")] = np.arange(len(owners))
    order = np.argsort(place[unit], kind="stable")
    unit, text = place[unit][order], text[order]
    for begin in range(0, len(owners), COLUMNS):
        a, b = np.searchsorted(unit, (begin, begin + COLUMNS))
        rows, row = np.unique(text[a:b], return_inverse=True)
        has = np.zeros((len(rows), COLUMNS), np.float32)
        has[row, unit[a:b] - begin] = 1
        both[np.ix_(rows, rows)] += has @ has.T
    return both


def connecting_pairs(texts: pa.Array, joined: np.ndarray) -> tuple[list[int], list[int]]:
    """Pairs of similar texts that connect all texts which any similar pairs connect.

    The texts marked in `joined` are known to be connected already.
    """
    units, owner = weight_units(*split_words(filled(texts)))
    size, both = np.bincount(owner, minlength=len(texts)), shared_units(units, owner, len(texts))
    left, right, seen = [], [], joined.copy()
    reached = np.flatnonzero(joined).tolist()
    for start in [None, *np.flatnonzero(~joined & (both.sum(1) > 0)).tolist()]:
        if start is not None and not seen[start]:
            seen[start] = True
            reached.append(start)
        while reached:
            at = reached.pop(0)  # breadth first, as classes of short paths take fewer passes
            alike = both[at] / np.maximum(size[at] + size - both[at].astype(np.float64), 1) >= SIMILAR
            found = np.flatnonzero(alike & ~seen).tolist()
            seen[found] = True
            left += [at] * len(found)
            right += found
            reached += found
    return left, right


def connected_apart(pairs: DataFrame, alike: DataFrame, texts: DataFrame) -> DataFrame:
    """Similar pairs (a, b) among texts that were compared with the same head, but are not all similar to it.

    pairs holds (text, head), alike those of them that are similar.  Each text that its head
    does not link is compared with all others of that head.  Texts of large groups are dealt into
    parts, and each two parts that may hold such a pair are compared in a block of their own.
    """
    members = (pairs.join(alike.withColumn("joined", F.lit(True)), ["a", "b"], "left")
               .select("a", "b", F.coalesce("joined", F.lit(False)).alias("joined"))
               .join(texts.select(F.col("id").alias("a"), "size"), "a"))

    def parts(which: Column) -> Column:
        return F.greatest(F.ceil(F.count_if(which) / BLOCK_TEXTS),
                          F.ceil(F.coalesce(F.sum(F.when(which, F.col("size"))), F.lit(0)) / BLOCK_BYTES)).cast("int")

    groups = (members.groupBy("b").agg(parts(~F.col("joined")).alias("open"), parts(F.col("joined")).alias("closed"),
                                       F.count(F.lit(1)).alias("n"))
              .where("n > 1 and open > 0"))
    part = F.when(F.col("joined"), F.col("open") + F.pmod(F.xxhash64("a"), F.col("closed"))).otherwise(
        F.pmod(F.xxhash64("a"), F.col("open"))).cast("int")
    # Parts below `open` meet all parts, the others only those; a part meets itself inside any of its blocks.
    others = F.filter(F.sequence(F.lit(0), F.when(F.col("joined"), F.col("open")).otherwise(F.col("open") + F.col("closed")) - 1),
                      lambda other: (other != F.col("part")) | (F.col("open") + F.col("closed") == 1))
    blocks = (members.join(groups, "b").withColumn("part", part)
              .select("a", "b", "joined", "part", F.explode(others).alias("other"))
              .select("a", "b", "joined", F.least("part", "other").alias("i"), F.greatest("part", "other").alias("j")))

    def run(block: pa.Table) -> pa.Table:
        ids = block.column("a").combine_chunks()
        left, right = connecting_pairs(block.column("text").combine_chunks(), block.column("joined").to_numpy())
        return pa.table({"a": ids.take(pa.array(left, pa.int64())), "b": ids.take(pa.array(right, pa.int64()))})

    return (stored(blocks, "near-blocks").join(texts.select(F.col("id").alias("a"), "text"), "a")
            .groupBy("b", "i", "j").applyInArrow(run, alike.schema))


def rows_of(rows: DataFrame, ids: DataFrame) -> DataFrame:
    """The rows whose `id` is among the distinct ids.

    Bitmaps of hashed ids, FILTER_BITS in all however many ids there are, are sent to the rows
    first, so that few rows of other ids are moved for the exact join.
    """
    spot = F.pmod(F.xxhash64("id"), F.lit(FILTER_BITS))
    chunk, bit = F.shiftright(spot, 15).alias("chunk"), spot.bitwiseAND(F.lit((1 << 15) - 1))
    marked = ids.groupBy(chunk).agg(F.bitmap_construct_agg(bit).alias("bits"))
    byte = F.conv(F.hex(F.substring("bits", (F.shiftright(bit, 3) + 1).cast("int"), F.lit(1))), 16, 10).cast("int")
    maybe = rows.withColumn("chunk", chunk).join(F.broadcast(marked), "chunk").where(F.getbit(byte, (bit % 8).cast("int")) == 1)
    return maybe.drop("chunk", "bits").join(ids, "id")  # Spark would run a semi join before the filter


def _ranked(members: DataFrame) -> DataFrame:
    """The members (band, id) of bands that several share, with each id's rank.

    A member's rank is the number of members it meets over all its bands, so the text that
    others were copied from outranks its copies and becomes the head of their groups.
    """
    sizes = members.groupBy("band").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    shared = stored(members.join(sizes, "band"), "near-shared")  # most bands have one member, so this is far smaller
    return stored(shared.join(shared.groupBy("id").agg(F.sum("n").alias("rank")), "id"), "near-members")


def _compare(ranked: DataFrame, texts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Compare the members of each band's group with the head of the group.

    Returns all pairs (member, head) and the similar ones.
    """
    heads = ranked.groupBy("band").agg(F.max(F.struct("rank", "id"))["id"].alias("head"))
    pairs = stored(ranked.join(heads, "band").where("id <> head")
                   .select(F.col("id").alias("a"), F.col("head").alias("b")).distinct(), "near-pairs")
    alike = stored(similar_pairs(pairs, texts), "near-links")
    return pairs, alike


def links(banded: DataFrame, texts: DataFrame) -> DataFrame:
    """Similar pairs (a, b) among documents (id, bands), one row for each id.

    Documents that share a band are compared with one head of the group.  Those that differ
    from a head are compared with all others of that head.  So any two similar documents that
    share a band are connected, if not always by a pair of their own.
    """
    ranked = _ranked(banded.select("id", F.explode(F.array_distinct("bands")).alias("band")))
    grouped = stored(ranked.select("id").distinct(), "near-ids")
    texts = stored(rows_of(texts, grouped).withColumn("size", F.octet_length("text")), "near-texts")
    pairs, alike = _compare(ranked, texts)
    return (alike.union(connected_apart(pairs, alike, texts)).select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())


def components(edges: DataFrame) -> DataFrame:
    """(id, class_id) for all ends of edges (a, b), class_id being the smallest connected id.

    Each pass ties every id to the smallest one among its neighbours and itself, first over
    its larger neighbours, then over its smaller ones, until nothing changes.
    """
    edges = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    before = None
    while True:
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        large = (both.where(F.col("b") > F.col("a")).join(least, "a")
                 .select(F.col("b").alias("a"), F.col("least").alias("b")).distinct())
        least = large.groupBy("a").agg(F.min("b").alias("least"))
        small = large.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        edges = stored(small.where(F.col("a") > F.col("b")).union(least.select("a", F.col("least").alias("b"))).distinct(),
                       "near-classes")
        state = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            ends = edges.select(F.col("a").alias("id"), F.col("b").alias("class_id"))
            return ends.union(ends.select(F.col("class_id").alias("id"), "class_id").distinct())
        before = state


def _row_name(key: str, text: str) -> Column:
    """A row's id together with a hash of its text, as rows may share an id but not the text."""
    return F.struct(column(key).alias("key"), F.xxhash64(column(text)).alias("copy"))


def classes(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row for each document: id, class_id (the smallest id of its near-duplicates), links, kept, copy.

    Documents with the same words in the same order form one node first, named by their
    smallest id; `links` counts the other nodes that the node was found similar to, which need
    not be all, as nodes already connected are not compared again.  Documents
    without words, and those without an id, are alone: their class_id is their own id.  `kept`
    marks the document that stands for its class; `copy`, a hash of the text, tells rows with the
    same id apart.
    """
    rows = docs.select(_row_name(key, text).alias("id"), column(text).alias("text"))
    sketched = stored(sketches(rows).select("id", "words_digest", "bands"), "near-sketches")
    unnamed, sketched = sketched.where("id.key is null"), sketched.where("id.key is not null")
    # The same words give the same bands, so any row of a node may tell them.
    nodes = stored(sketched.where("words_digest is not null").groupBy("words_digest")
                   .agg(F.min("id").alias("node"), F.first("bands").alias("bands")), "near-nodes")
    named = (sketched.select("id", "words_digest").join(nodes.drop("bands"), "words_digest", "left")
             .withColumn("node", F.coalesce("node", "id")))
    edges = stored(links(nodes.select(F.col("node").alias("id"), "bands"), rows), "near-links")
    degree = (edges.select("a").union(edges.select("b")).groupBy(F.col("a").alias("node"))
              .agg(F.count(F.lit(1)).alias("links")))
    found = components(edges).withColumnRenamed("id", "node").join(degree, "node")
    everyone = named.select("id", "node").join(found, "node", "left")
    judged = (everyone.select("id", F.coalesce("class_id", "node").alias("class"), F.coalesce("links", F.lit(0)).alias("links"))
              .union(unnamed.select("id", F.col("id").alias("class"), F.lit(0).alias("links"))))
    return judged.select(F.col("id.key").alias("id"), F.col("class.key").alias("class_id"), "links",
                         (F.col("id") == F.col("class")).alias("kept"), F.col("id.copy").alias("copy"))


def near_duplicate_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its class of near-duplicates."""
    found = classes(read_table(spark, tables_dir, "documents"))
    return found.select(F.col("id").alias("doc_id"), "class_id", "links", "kept")


def drop_near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """docs with one document of each class, the one with the smallest id; all columns stay.

    Null and empty texts, texts without words and documents without an id all stay.
    """
    name = free_name(docs, "gone")
    gone = classes(docs, key, text).where("not kept").select(F.struct(F.col("id").alias("key"), "copy").alias(name)).distinct()
    return docs.join(gone, _row_name(key, text) == F.col(name), "left_anti")
