"""Text column expressions: blanks, hashtags, words and keyword matches.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation and never leave the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

UPPER_ASCII = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
LOWER_ASCII = "abcdefghijklmnopqrstuvwxyz"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_blank(text: Column | str) -> Column:
    """True when the text is null, empty or only white space."""
    t = _col(text)
    return t.isNull() | t.rlike(r"^[\s]*$")


def has_content(text: Column | str) -> Column:
    """True when the text holds a character other than white space."""
    t = _col(text)
    return t.isNotNull() & ~t.rlike(r"^[\s]*$")


def space_pieces(text: Column | str) -> Column:
    """Split on the space character U+0020 only, keeping empty pieces.

    Tabs and newlines do not split, so ``"end\\n#tag"`` stays one piece.
    """
    return F.split(_col(text), " ", -1)


def hashtags(text: Column | str) -> Column:
    """Array of the pieces that start with ``#``, exactly as written, repeats kept."""
    return F.filter(space_pieces(text), lambda p: p.startswith("#"))


def distinct_hashtags(text: Column | str) -> Column:
    """Hashtags of one text, each distinct tag string once."""
    return F.array_distinct(hashtags(text))


def fold_ascii(text: Column | str) -> Column:
    """Map A-Z to a-z and leave every other character as it is.

    ``lower`` would also fold non-ASCII letters (the Kelvin sign becomes ``k``),
    which the word rule must not see.
    """
    return F.translate(_col(text), UPPER_ASCII, LOWER_ASCII)


def words(text: Column | str) -> Column:
    """Maximal runs of a-z after folding A-Z; every other character separates."""
    pieces = F.split(fold_ascii(text), "[^a-z]+", -1)
    return F.filter(pieces, lambda w: w != "")


def contains_literal(text: Column | str, keyword: str | Column) -> Column:
    """Case-sensitive literal substring test, code point by code point.

    Null text gives null, which a filter treats as no match. With a literal
    keyword the filter reaches the Parquet scan as ``StringContains``.
    """
    t = _col(text)
    kw = keyword if isinstance(keyword, Column) else F.lit(keyword)
    return t.contains(kw)


def mentions(text: Column | str) -> Column:
    """Handles mentioned in the text: ``@`` followed by letters, digits or ``_``,
    folded to lower case (handles are case-insensitive); repeats kept."""
    found = F.regexp_extract_all(_col(text), F.lit(r"@([A-Za-z0-9_]+)"), 1)
    return F.transform(found, lambda h: fold_ascii(h))
