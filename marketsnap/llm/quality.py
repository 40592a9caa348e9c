"""Document quality by Bradley-Terry ranking.

Marked documents give preference pairs: one of good quality beats one of poor quality.  The
chance that a document wins is the logistic function of the difference of two scores, each a
weighted sum of text features.  The threshold is the quantile of scores that leaves out as
many documents as were marked poor.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketsnap.llm.frames import add_columns, column, lists, read_table, stored, value_buffers
from marketsnap.llm.language import fold
from marketsnap.llm.words import shingles, split_words

RIVALS = 8       # good documents that each poor one is compared with, at least
BLOCK = 2_000    # marked documents that are compared among each other
FEWEST = 50      # expected number of good and of poor documents in a block, at least
RANKS = 10_000   # precision of the quantiles that enclose the threshold
ACCEPTED = 0.3   # score at the threshold

# Kinds of bytes whose shares are features.
KINDS = np.full(256, 7, np.int64)
for _kind, _bytes in enumerate((b"abcdefghijklmnopqrstuvwxyz", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b" \t\r",
                                b"\n", b".,;:'\"-()?", bytes(range(128, 256)))):
    KINDS[list(_bytes)] = _kind
FEATURES = 8 + 6


def _fresh_share(values: np.ndarray, text: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Share of distinct values in each text."""
    order = np.lexsort((values, text))
    new = np.ones(len(order), bool)
    new[1:] = (values[order][1:] != values[order][:-1]) | (text[order][1:] != text[order][:-1])
    return np.bincount(text[order[new]], minlength=len(counts)) / np.maximum(counts, 1)


def text_features(texts: pa.Array) -> np.ndarray:
    """One row of features for each text; all are finite, also for empty texts."""
    offsets, data = value_buffers(texts)
    rows, size = len(texts), np.diff(offsets)
    kinds = np.bincount(np.repeat(np.arange(rows), size) * 8 + KINDS[data], minlength=rows * 8).reshape(rows, 8)
    words, first = split_words(texts)
    counts = np.diff(first)
    owner = np.repeat(np.arange(rows), counts)
    again = np.bincount(owner[1:][(words[1:] == words[:-1]) & (owner[1:] == owner[:-1])], minlength=rows)
    runs, text = shingles(words, first, 3)
    letters = kinds[:, [0, 1, 2, 6]].sum(1)
    return np.column_stack([
        kinds / np.maximum(size, 1)[:, None], np.log1p(size), np.log1p(counts), letters / np.maximum(counts, 1),
        again / np.maximum(counts, 1), _fresh_share(words, owner, counts),
        _fresh_share(runs, text, np.bincount(text, minlength=rows))])


def with_features(docs: DataFrame, text: str = "text") -> DataFrame:
    """docs with `features`, an array of numbers made from each whole text (null as empty)."""
    def compute(texts: pa.Array) -> list[pa.Array]:
        return [lists(np.full(len(texts), FEATURES), pa.array(text_features(texts).ravel()))]

    return add_columns(docs, text, lambda: compute, "features array<double>")


def expanded(plain: np.ndarray, middle: np.ndarray, spread: np.ndarray) -> np.ndarray:
    """Scaled features and their squares."""
    scaled = np.clip((plain - middle) / spread, -6, 6)
    return np.hstack([scaled, scaled ** 2])


def marked_pairs(known: DataFrame, counts: dict[int, int], middle: np.ndarray, spread: np.ndarray) -> DataFrame:
    """`difference` of the scaled features for pairs of a good and a poor document.

    known has `mark` (a hash of the key), features and quality.  Every one of its documents is in a pair; poor ones have
    RIVALS rivals or more.  Pairs are made within blocks of about BLOCK documents; the rarer kind goes to as many
    blocks as it takes for each to have some.
    """
    blocks = -(-sum(counts.values()) // BLOCK)
    good, poor = (min(blocks, -(-FEWEST * blocks // counts[kind])) for kind in (1, 0))
    copies = F.sequence(F.lit(0), F.when(F.col("quality") == 1, good).otherwise(poor) - 1)
    dealt = known.withColumn("block", F.explode(F.transform(copies, lambda i: F.pmod(F.col("mark") + i, F.lit(blocks)))))

    def compare(block: pa.Table) -> pa.Table:
        block = block.sort_by("mark")
        rows = expanded(np.array(block["features"].to_pylist()), middle, spread)
        is_good = block["quality"].to_numpy() == 1
        good, poor = rows[is_good], rows[~is_good]
        made = np.zeros((0, rows.shape[1]))
        if len(good) and len(poor):
            rivals = np.arange(len(poor) * RIVALS) * 7919 % len(good)
            made = np.vstack([good[rivals] - np.repeat(poor, RIVALS, axis=0), good - poor[np.arange(len(good)) * 7919 % len(poor)]])
        return pa.table({"difference": lists(np.full(len(made), rows.shape[1]), pa.array(made.ravel()))})

    return dealt.groupBy("block").applyInArrow(compare, "difference array<double>")


def rank_pairs(pairs: DataFrame, steps: int = 25, hold: float = 1.0) -> np.ndarray:
    """Weights under which good documents beat poor ones: logistic loss on all feature differences.

    Each of Newton's steps is one pass over the pairs, which returns one row of sums for each task.
    """
    size = 2 * FEATURES
    weights = np.zeros(size)
    for _ in range(steps):
        def sums(batches: Iterator[pa.RecordBatch], weights: np.ndarray = weights) -> Iterator[pa.RecordBatch]:
            slope, bend = np.zeros(size), np.zeros((size, size))
            for batch in batches:
                difference = batch.column(0).flatten().to_numpy().reshape(-1, size)
                lose = 1 / (1 + np.exp(np.clip(difference @ weights, -30, 30)))
                slope += difference.T @ lose
                bend += (difference * (lose * (1 - lose))[:, None]).T @ difference
            yield pa.RecordBatch.from_arrays([lists(np.array([size * (size + 1)]), pa.array(np.vstack([slope, bend]).ravel()))], ["sums"])

        total = np.sum([row["sums"] for row in pairs.mapInArrow(sums, "sums array<double>").collect()], axis=0).reshape(-1, size)
        change = np.linalg.solve(total[1:] + hold * np.eye(size), total[0] - hold * weights)
        weights = weights + change
        if np.abs(change).max() < 1e-9:
            break
    return weights


def exact_quantile(values: DataFrame, part: float) -> float:
    """The quantile of the column `value`, between two neighbours in proportion.

    Two approximate quantiles enclose it; only the values between them are put in order.
    """
    near = [max(0.0, part - 2 / RANKS), min(1.0, part + 2 / RANKS)]
    low, high = values.agg(F.percentile_approx("value", near, RANKS)).first()[0]
    n, before = values.agg(F.count("value"), F.count_if(F.col("value") < low)).first()
    inside = values.where(F.col("value").between(low, high)).groupBy("value").count().orderBy("value").toPandas()
    at = (n - 1) * part
    found = np.searchsorted(before + inside["count"].cumsum(), [np.floor(at), np.ceil(at)], "right")
    below, above = inside["value"].to_numpy()[np.minimum(found, len(inside) - 1)]
    return float(below + (above - below) * (at - np.floor(at)))


def quality_scores(featured: DataFrame, marked: DataFrame, key: str = "doc_id") -> DataFrame:
    """featured with `score` (0 to 1) and `predicted` (1 from the threshold on).

    marked has the key and quality (1 good, 0 poor; others are left out); all of them are learned
    from.  Without both kinds of marks, every document scores 0.5.
    """
    marks = marked.where(F.col("quality").isin(0, 1)).select(key, "quality")
    known = stored(featured.select(key, "features").join(marks, key)
                   .select(F.xxhash64(column(key)).alias("mark"), "features", F.col("quality").cast("int").alias("quality")), "marked-features")
    counts = {row["quality"]: row["count"] for row in known.groupBy("quality").count().collect()}
    if len(counts) < 2:
        return featured.withColumns({"score": F.lit(0.5), "predicted": F.lit(1)})
    feature = [F.get("features", F.lit(k)) for k in range(FEATURES)]
    moments = np.array(known.agg(*[F.avg(x) for x in feature], *[F.stddev_pop(x) for x in feature]).first())
    middle, spread = moments[:FEATURES], moments[FEATURES:] + 1e-6

    weights = rank_pairs(stored(marked_pairs(known, counts, middle, spread), "marked-pairs"))
    rank: Column = F.lit(0.0)
    for k, x in enumerate(feature):
        scaled = F.greatest(F.lit(-6.0), F.least(F.lit(6.0), (x - float(middle[k])) / float(spread[k])))
        rank = rank + scaled * (float(weights[k]) + scaled * float(weights[FEATURES + k]))
    threshold = exact_quantile(known.select(rank.alias("value")), counts[0] / sum(counts.values()))
    score = 1 / (1 + F.exp(threshold - float(np.log(ACCEPTED / (1 - ACCEPTED))) - rank))
    return featured.withColumn("score", score).withColumn("predicted", (F.col("score") >= ACCEPTED).cast("int"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document; a fifth of them is held out of the ranking."""
    held_out = fold(F.col("doc_id"), 5) == 0
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    featured = stored(with_features(docs).drop("text"), "quality-features")
    scored = quality_scores(featured, read_table(spark, tables_dir, "labels").where(~held_out))
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted")
