"""Key normalisation and display-name casing, as built-in column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode white space (the White_Space property) as a Java regex class: \s covers the ASCII
# controls, \p{Z} the space separators (no-break space included), plus NEL and vertical tab.
WS_CLASS = r"[\s\p{Z}\u0085\u000B]"
WS_EDGES = rf"^{WS_CLASS}+|{WS_CLASS}+$"

# The same characters listed one by one, in code point order: tab, line feed, vertical tab,
# form feed, carriage return, space, next line, no-break space, Ogham space mark, the
# spaces U+2000 to U+200A, line separator, paragraph separator, narrow no-break space,
# medium mathematical space, ideographic space.
WS_CHARS = ("\t\n\x0b\x0c\r \x85\xa0\u1680" + "".join(chr(c) for c in range(0x2000, 0x200B))
            + "\u2028\u2029\u202f\u205f\u3000")

# Characters after which a new word starts in a display name, besides white space.
WORD_DELIMITERS = '()[]{}/|\\<>!?@"^#$&~_,.:;*%+-'

_DELIM_CLASS = r"[\s\p{Z}\u0085\u000B" + "".join("\\" + ch for ch in WORD_DELIMITERS) + "]"
_AFTER_DELIMITER = f"(?<={_DELIM_CLASS})"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_ws(c: Column | str) -> Column:
    """Strip Unicode white space (tabs and no-break spaces too) from both ends.

    A character-set trim, cheaper per row than the equivalent regex `WS_EDGES`.
    """
    return F.btrim(_col(c), F.lit(WS_CHARS))


def norm_key(c: Column | str) -> Column:
    """Join/partition key form of an id: trimmed and lower-cased."""
    return F.lower(trim_ws(c))


def norm_symbol(c: Column | str) -> Column:
    """Ticker form: trimmed and upper-cased."""
    return F.upper(trim_ws(c))


def title_case(c: Column | str) -> Column:
    """Capitalise the first character of each word and lower-case the rest.

    A word starts at the beginning and after any white space or delimiter, so
    `gate.io` becomes `Gate.Io` and `far-east_dex` becomes `Far-East_Dex` (Spark's
    `initcap` only splits on spaces).
    """
    pieces = F.split(_col(c), _AFTER_DELIMITER)
    cased = F.transform(
        pieces, lambda p: F.concat(F.upper(F.substring(p, 1, 1)), F.lower(F.substring(p, 2, 1 << 30)))
    )
    return F.array_join(cased, "")


def slug_to_words(c: Column | str) -> Column:
    """Turn an exchange slug into words: `-` and `_` become spaces."""
    return F.translate(_col(c), "-_", "  ")
