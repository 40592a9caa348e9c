"""Secrets in text: known forms of credentials, and strings that their surroundings cannot explain.

Known forms are assignments to names like `password`, cloud access keys and long hexadecimal runs.
Other long strings near a word that speaks of credentials are weighed by compression: zstandard
starts from a dictionary of identifiers that are common around such words, compresses the
surrounding text with and without the string, and the difference is what the string adds.  Names,
paths and repeated values add little; a random key adds nearly its full length and is reported.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from itertools import accumulate

import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketsnap.llm.frames import add_columns, column, read_table

KINDS = ("assign", "access", "hex", "novel")  # the order of spans that begin at one place

# Pattern, the group that holds the secret, and its least length.  A shorter match is dropped.
FORMS = {
    "assign": (re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A), 2, 6),
    "access": (re.compile(r"AKIA[A-Z0-9]+"), 0, 20),
    "hex": (re.compile(r"[0-9a-f]{24,}"), 0, 24),
}

SENSITIVE = "passw|secret|token|api.?key|credential|private.?key|access.?key|bearer|authori[sz]ation"
_SENSITIVE = re.compile(SENSITIVE, re.I)
CANDIDATE = re.compile(r"(?<![A-Za-z0-9+/_.=-])(?=[A-Za-z+/_.=-]*[0-9])(?=[0-9+/_.=-]*[A-Za-z])[A-Za-z0-9+/_.=-]{16,}")
BEFORE = 64    # characters before a string in which a sensitive word makes it a candidate
AROUND = 256   # characters of surrounding text on each side that may explain it
NOVEL = 0.7    # compressed bytes for each character; random hexadecimal digits take about 0.8, joined names under 0.5
LEVEL = 15

# No part of a longer string with digits or signs, so keys do not enter, however often they are repeated.
IDENTIFIER = r"(?<![\p{L}\p{N}_+/=])[\p{L}_]{4,40}(?![\p{L}\p{N}_+/=])"
DICTIONARY_WORDS = 8000  # zstandard looks back over a bounded dictionary; the most frequent identifiers fill it

SPANS = "array<struct<kind:string,start:int,end:int,novelty:double>>"


def identifier_dictionary(docs: DataFrame, text: str = "text", words: int = DICTIONARY_WORDS) -> bytes:
    """The most frequent identifiers in texts with sensitive words, the most frequent one last.

    All such texts are counted.
    """
    content = column(text)
    found = (docs.where(content.rlike(f"(?i){SENSITIVE}"))
             .select(F.explode(F.regexp_extract_all(content, F.lit(IDENTIFIER), F.lit(0))).alias("word"))
             .groupBy("word").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
             .orderBy(F.desc("n"), "word").limit(words))
    return " ".join(row["word"] for row in reversed(found.collect())).encode()


class Novelty:
    """Compressed bytes that a string adds to its surroundings, for each of its characters."""

    def __init__(self, dictionary: bytes):
        known = zstandard.ZstdCompressionDict(dictionary.rjust(8), dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        known.precompute_compress(level=LEVEL)
        self._compress = zstandard.ZstdCompressor(level=LEVEL, dict_data=known, write_content_size=False).compress

    def __call__(self, text: str, start: int, end: int) -> float:
        around = (text[max(0, start - AROUND):start] + "\n" + text[end:end + AROUND]).encode()
        return (len(self._compress(around + text[start:end].encode())) - len(self._compress(around))) / (end - start)


def find_spans(text: str, novelty: Novelty) -> list[tuple[str, int, int, float]]:
    """All secrets of a text as (kind, start, end, novelty), by start and kind; places count code points."""
    found = [(kind, m.start(), m.end(), novelty(text, *m.span(group)))
             for kind, (pattern, group, least) in FORMS.items() for m in pattern.finditer(text) if len(m[group]) >= least]
    found.sort(key=lambda span: span[1])
    starts, reach = [span[1] for span in found], list(accumulate((span[2] for span in found), max))
    for m in CANDIDATE.finditer(text):
        before = bisect_left(starts, m.end())
        if before and reach[before - 1] > m.start():
            continue  # part of a known form
        if _SENSITIVE.search(text, max(0, m.start() - BEFORE), m.start()):
            added = novelty(text, *m.span())
            if added >= NOVEL:
                found.append(("novel", m.start(), m.end(), added))
    return sorted(found, key=lambda span: (span[1], KINDS.index(span[0])))


def scan(docs: DataFrame, dictionary: bytes, text: str = "text") -> DataFrame:
    """docs with `secrets`: kind, start, end (exclusive) and novelty of each secret found in the whole text.

    Known forms are always reported, whatever their novelty.  Null and empty texts have none.  An existing
    column `secrets` is replaced.
    """
    possible = f"(?i){SENSITIVE}|AKIA[A-Z0-9]|[0-9a-f]{{24}}"

    def start():
        novelty = Novelty(dictionary)

        def compute(texts: pa.Array) -> list[pa.Array]:
            spans: list[list[dict]] = [[] for _ in range(len(texts))]
            for i in pc.indices_nonzero(pc.match_substring_regex(texts, possible)).to_pylist():
                spans[i] = [dict(zip(("kind", "start", "end", "novelty"), span, strict=True)) for span in find_spans(texts[i].as_py(), novelty)]
            kind = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("novelty", pa.float64())])
            return [pa.array(spans, pa.list_(kind))]

        return compute

    return add_columns(docs, text, start, f"secrets {SPANS}")


def listed(spans: Column) -> Column:
    """Spans as text: kind:start:end, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: numbers of secrets of each known form, a digest of their places, and the places of all."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    found = scan(docs, identifier_dictionary(docs))

    def count(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("bigint")

    known = F.filter("secrets", lambda s: s["kind"] != "novel")
    return found.select("doc_id", count("assign").alias("n_assign"), count("access").alias("n_access"), count("hex").alias("n_hex"),
                        F.sha2(listed(known).cast("binary"), 256).alias("base_sha256"), listed(F.col("secrets")).alias("spans"))
