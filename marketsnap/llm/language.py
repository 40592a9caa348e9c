"""Language identification by prediction by partial matching over bytes.

Each language gets a tree of byte contexts of up to three bytes with counts of what follows.
The length of a text's code under a language's frozen counts is the sum over its bytes of
-log2 P(byte | longest known context), where a byte that a context never saw costs an escape
and is looked up in the next shorter context.  The language with the shortest code wins.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketsnap.llm.frames import add_columns, column, filled, free_name, pieces, read_table, share, value_buffers, without

ORDER = 3
SAMPLED_DOCS = 1500  # expected number of training texts for each language
LEAST_SEEN = 3  # contexts seen less often are left out
UNDETERMINED = "und"

# Upper case counts as lower case, and ASCII characters other than letters as one space.
SYMBOL = np.zeros(256, np.uint8)
SYMBOL[0x61:0x7B] = np.arange(1, 27)
SYMBOL[0x41:0x5B] = np.arange(1, 27)
SYMBOL[0x80:] = np.arange(27, 155)
SYMBOLS = 155


def _before(symbols: np.ndarray, starts: np.ndarray, back: int) -> np.ndarray:
    """The symbol `back` places earlier in the same text, or a space before its first."""
    out = np.zeros_like(symbols)
    out[back:] = symbols[:-back]
    for k in range(back):
        at = starts + k
        out[at[at < len(out)]] = 0
    return out


def _text_starts(offsets: np.ndarray) -> np.ndarray:
    return offsets[:-1][np.diff(offsets) > 0]


def _count_runs(labelled: DataFrame) -> DataFrame:
    """How often each run of ORDER + 1 symbols stands in the texts of each language."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch, [0]):
                langs = np.array(piece.column(1).to_pylist(), dtype=object)
                for lang in sorted(set(langs)):
                    texts = filled(piece.column(0)).filter(pa.array(langs == lang))
                    offsets, data = value_buffers(texts)
                    symbols, starts = SYMBOL[data].astype(np.int64), _text_starts(offsets)
                    code = symbols.copy()
                    for back in range(1, ORDER + 1):
                        code += _before(symbols, starts, back) * SYMBOLS ** back
                    runs, seen = np.unique(code, return_counts=True)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([lang] * len(runs), pa.string()), pa.array(runs), pa.array(seen)],
                        names=["lang", "run", "seen"])

    counted = labelled.select("text", "lang").mapInArrow(run, "lang string, run bigint, seen bigint")
    return counted.groupBy("lang", "run").agg(F.sum("seen").alias("seen"))


@dataclass(frozen=True)
class ContextTrees:
    """All languages' trees over one set of contexts, laid out as tables.

    `follow[c * width + s]` is the longest known context after symbol s in context c;
    `bits[l][c * width + s]` is the cost of s there in language l.
    """

    languages: list[str]
    narrow: np.ndarray  # from a byte to its column in the tables
    width: int
    follow: np.ndarray
    bits: np.ndarray

    def code_lengths(self, texts: pa.Array) -> np.ndarray:
        """Bits for each text (row) in each language (column)."""
        offsets, data = value_buffers(texts)
        total = np.zeros((len(texts), len(self.languages)))
        if not len(data):
            return total
        symbols, starts = self.narrow[data], _text_starts(offsets)
        context = np.zeros(len(symbols), np.int32)
        for back in range(ORDER, 0, -1):
            context = self.follow[context * self.width + _before(symbols, starts, back)]
        at = context * self.width + symbols
        for k, bits in enumerate(self.bits):
            total[np.diff(offsets) > 0, k] = np.add.reduceat(bits[at], starts, dtype=np.float64)
        return total


def build_trees(languages: list[str], lang: np.ndarray, run: np.ndarray, seen: np.ndarray) -> ContextTrees:
    """Trees from counts: `seen` times symbol run `run` (the last symbol lowest) in language `lang`."""
    last = run % SYMBOLS
    used = np.union1d(last, [0])
    width = len(used)
    column_of = np.zeros(SYMBOLS, np.int32)
    column_of[used] = np.arange(width)
    digits = [column_of[run // SYMBOLS ** k % SYMBOLS].astype(np.int64) for k in range(ORDER + 1)]

    # Contexts by length; a context's code has its last symbol lowest.
    codes, first = [np.zeros(1, np.int64)], [0]
    for length in range(1, ORDER + 1):
        code = sum(digits[k + 1] * width ** k for k in range(length))
        found, where = np.unique(code, return_inverse=True)
        first.append(first[-1] + len(codes[-1]))
        codes.append(found[np.bincount(where, weights=seen) >= LEAST_SEEN])

    def place(length: int, code: np.ndarray) -> np.ndarray:
        """Number of the context with this code, or -1."""
        if not len(codes[length]):
            return np.full(code.shape, -1)
        at = np.minimum(np.searchsorted(codes[length], code), len(codes[length]) - 1)
        return np.where(codes[length][at] == code, at + first[length], -1)

    size = first[-1] + len(codes[-1])
    follow = np.zeros((size, width), np.int32)
    bits = np.zeros((len(languages), size, width), np.float32)
    symbols = np.arange(width)
    for length in range(ORDER + 1):
        rows = slice(first[length], first[length] + len(codes[length]))
        shorter = place(length - 1, codes[length] % width ** (length - 1)) if length else None
        onward = follow[shorter] if length else np.zeros((1, width), np.int32)
        if length < ORDER:
            longer = place(length + 1, codes[length][:, None] * width + symbols)
            follow[rows] = np.where(longer >= 0, longer, onward)
        else:
            follow[rows] = onward
        at = place(length, sum((digits[k + 1] * width ** k for k in range(length)), np.zeros(len(run), np.int64)))
        for k in range(len(languages)):
            mine = (lang == k) & (at >= 0)
            counts = np.bincount((at[mine] - first[length]) * width + digits[0][mine], weights=seen[mine],
                                 minlength=len(codes[length]) * width).reshape(-1, width)
            total, kinds = counts.sum(1, keepdims=True), (counts > 0).sum(1, keepdims=True)
            below = bits[k][shorter] if length else np.full((1, width), np.log2(width))
            with np.errstate(divide="ignore", invalid="ignore"):
                known = -np.log2(counts / (total + kinds))
                escape = np.where(total > 0, -np.log2(kinds / (total + kinds)), 0)
            bits[k][rows] = np.where(counts > 0, known, escape + below)
    narrow = column_of[SYMBOL]
    return ContextTrees(languages, narrow, width, follow.ravel(), bits.reshape(len(languages), size * width))


def train(labelled: DataFrame, key: str = "doc_id", sampled: int = SAMPLED_DOCS) -> ContextTrees:
    """Trees from texts with a known language (columns text, lang and the key).

    About `sampled` texts of each language are used whole, chosen by a hash of their key;
    rows with a null text or language are left out.  What reaches the driver are counts of
    symbol runs, bounded by the sample.
    """
    usable = labelled.where(F.col("text").isNotNull() & F.col("lang").isNotNull())
    sizes = {r["lang"]: r["n"] for r in usable.groupBy("lang").agg(F.count(F.lit(1)).alias("n")).collect()}
    if not sizes:
        return build_trees([], *(np.zeros(0, np.int64) for _ in range(3)))
    rate = F.create_map(*[F.lit(x) for lang, n in sizes.items() for x in (lang, min(1.0, sampled / n))])
    chosen = usable.where(share(column(key)) <= F.element_at(rate, F.col("lang")))
    counts = _count_runs(chosen).toPandas()
    languages = sorted(counts["lang"].unique())
    return build_trees(languages, counts["lang"].map({x: k for k, x in enumerate(languages)}).to_numpy(np.int64),
                       counts["run"].to_numpy(), counts["seen"].to_numpy())


def identify(docs: DataFrame, trees: ContextTrees, text: str = "text",
             names: tuple[str, str] = ("lang_pred", "score")) -> DataFrame:
    """docs with the predicted language and its score, its share of the likelihood of all languages.

    A null text, a text without any letter, or trees without languages give `und` and score 0.
    Ties go to the language that sorts first.  Columns of these names are replaced.
    """
    lang, score = names
    known = docs.sparkSession.sparkContext.broadcast(trees)

    def start():
        languages = np.array([*known.value.languages, UNDETERMINED], dtype=object)

        def compute(texts: pa.Array) -> list[pa.Array]:
            if len(languages) == 1:
                return [pa.array([UNDETERMINED] * len(texts), pa.string()), pa.array(np.zeros(len(texts)))]
            length = known.value.code_lengths(texts)
            odds = np.exp2(np.maximum(length.min(1, keepdims=True) - length, -1000))
            return [pa.array(languages[length.argmin(1)], pa.string()), pa.array(1 / odds.sum(1))]

        return compute

    judged = add_columns(docs, text, start, f"`{lang}` string, `{score}` double")
    unknown = ~F.coalesce(column(text).rlike(r"\p{L}"), F.lit(False)) | (column(lang) == UNDETERMINED)
    return judged.withColumns({lang: F.when(unknown, UNDETERMINED).otherwise(column(lang)),
                               score: F.when(unknown, 0.0).otherwise(column(score))})


def fold(key: Column, folds: int) -> Column:
    """A repeatable fold number for a key."""
    return F.pmod(F.crc32(key.cast("string").cast("binary")), F.lit(folds))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of every document; a quarter of them is held out of training."""
    docs = read_table(spark, tables_dir, "documents")
    held_out = fold(F.col("doc_id"), 4) == 2
    trees = train(docs.where(~held_out))
    return identify(docs.select("doc_id", "text"), trees).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score")


def keep_identified(docs: DataFrame, key: str = "doc_id", least: float = 0.4) -> DataFrame:
    """docs without those whose language cannot be told; all columns stay as they are.

    A document goes if its text is null or has no letter, or if no language holds at least
    the share `least` of the likelihood.  The trees learn from the documents' own `lang`.
    """
    names = free_name(docs, "language"), free_name(docs, "language_share")
    judged = identify(docs, train(docs, key), names=names)
    return without(judged.where((column(names[0]) != UNDETERMINED) & (column(names[1]) >= least)), *names)
