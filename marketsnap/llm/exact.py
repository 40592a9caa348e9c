"""Exact duplicates: documents with the same text up to white space."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketsnap.llm.frames import column, free_name, read_table

# What counts as white space: tab, line feed, vertical tab, form feed, carriage return, space.
SPACES = r"[\x20\x09-\x0D]+"


def normalised(text: Column) -> Column:
    """The text with each run of white space as one space; null as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), SPACES, " ")


def content_hash(text: Column) -> Column:
    """128 bits that depend on the content alone."""
    return F.unhex(F.md5(text.cast("binary")))


def text_classes(docs: DataFrame, key: str = "doc_id", text: str = "text", hashed=content_hash) -> DataFrame:
    """One row for each distinct normalised text: hash128, text_sha256, keep_id, group_size.

    The group key is the 128-bit hash together with the text itself, so Spark compares the
    bytes of texts whose hashes agree, and a collision makes two groups.  Copies are merged
    before the shuffle: a group that holds a third of all rows sends one row from each task.
    keep_id is the smallest id; it is null only if no row of the group has an id.
    """
    rows = docs.select(column(key).alias("id"), normalised(column(text)).alias("content"))
    groups = (rows.groupBy(hashed(F.col("content")).alias("hash128"), "content")
              .agg(F.min("id").alias("keep_id"), F.count(F.lit(1)).alias("group_size")))
    return groups.select("hash128", F.sha2("content", 256).alias("text_sha256"), "keep_id", "group_size")


def duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", hashed=content_hash) -> DataFrame:
    """One row for each row of docs: its id, keep_id, group_size, kept, text_sha256.

    Null texts count as empty.  Ids are stable names: of equal texts the smallest stays.  Rows
    that repeat an id with the same text are one document, so each of them is marked kept.
    """
    rows = docs.select(column(key).alias("id"), normalised(column(text)).alias("content"))
    named = rows.select("id", hashed(F.col("content")).alias("hash128"), F.sha2("content", 256).alias("text_sha256"))
    found = named.join(text_classes(docs, key, text, hashed), ["hash128", "text_sha256"])
    return found.select(column("id").alias(key), "keep_id", "group_size",
                        F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")


def drop_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", hashed=content_hash) -> DataFrame:
    """docs with one row for each distinct normalised text, the one with the smallest id.

    All columns stay as they are.  Of rows that repeat both id and text, one stays.
    """
    mark, digest, own_hash, own_digest, least = (free_name(docs, n) for n in ("kept_hash", "kept_digest", "class_hash", "class_digest", "class_id"))
    keep = text_classes(docs, key, text, hashed).select(
        F.col("hash128").alias(own_hash), F.col("text_sha256").alias(own_digest), F.col("keep_id").alias(least))
    content = normalised(column(text))
    rows = docs.withColumns({mark: hashed(content), digest: F.sha2(content, 256)})
    kept = rows.join(keep, (F.col(mark) == F.col(own_hash)) & (F.col(digest) == F.col(own_digest))
                     & column(key).eqNullSafe(F.col(least)), "left_semi")
    return kept.dropDuplicates([mark, digest]).select(*[column(c) for c in docs.columns])


def exact_duplicate_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the document that stands for its text."""
    return duplicates(read_table(spark, tables_dir, "documents"))
