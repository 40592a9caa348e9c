"""From raw documents to a tokenised training corpus, stage by stage.

Each stage gets the session, the documents that the stage before it kept, and the folder of the
tables, and returns the documents that it keeps.  Between stages the documents are written
as Parquet below the shared folder, so a lost executor or a failed stage costs no earlier
stage's work.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from marketsnap.llm import bpe, exact, language, near, overlap
from marketsnap.llm.frames import read_table, stored


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents whose language can be told."""
    return language.keep_identified(docs)


def drop_exact_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of those with equal texts."""
    return exact.drop_duplicates(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return near.drop_near_duplicates(docs)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that hold no passage of a benchmark item."""
    return overlap.drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add each document's token ids, packed as little-endian unsigned 32-bit integers."""
    return bpe.encode(docs, bpe.read_ranks(Path(os.environ["TOKENIZER_DIR"], bpe.MULTILINGUAL_RANKS)))


STAGES = [
    ("language identification", identify_language),
    ("exact duplicates", drop_exact_duplicates),
    ("near duplicates", drop_near_duplicates),
    ("benchmark passages", drop_benchmark_passages),
    ("token ids", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The tokenised corpus made from the table `documents`."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"corpus-{name.replace(' ', '-')}")
    return docs
