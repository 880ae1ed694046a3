"""Words, contexts and n-grams as column expressions.

Whitespace here is ASCII whitespace only: space, tab, LF, VT, FF and CR. A
no-break space and every other Unicode character belong to a word.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Java regular expressions for one run of ASCII whitespace, and one word.
WHITESPACE_RUN = r"[ \t\n\x0B\f\r]+"
WORD = r"[^ \t\n\x0B\f\r]+"
_WHITESPACE = " \t\n\x0b\f\r"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def pieces(text: Column | str) -> Column:
    """Cut at every run of whitespace. A leading run gives an empty first piece."""
    return F.split(_col(text), WHITESPACE_RUN, -1)


def trimmed(text: Column | str) -> Column:
    """``text`` without ASCII whitespace at its ends; other line breaks and spaces belong to words."""
    return F.btrim(_col(text), F.lit(_WHITESPACE))


def trimmed_pieces(text: Column | str) -> Column:
    """Cut at runs of whitespace, ignoring leading and trailing runs.

    Null text gives null; text with no word gives an empty array.
    """
    inner = trimmed(text)
    return F.when(inner == "", F.array().cast("array<string>")).otherwise(F.split(inner, WHITESPACE_RUN, -1))


def normalized_text(text: Column | str) -> Column:
    """Words of ``text`` joined by single spaces; case is kept."""
    return F.array_join(trimmed_pieces(text), " ")


def _leading_pieces(text: Column | str) -> Column:
    # At most three pieces: the first two and the unsplit rest.
    return F.split(_col(text), WHITESPACE_RUN, 3)


def context_w1(ngram: Column | str) -> Column:
    """First piece of an n-gram (empty when it starts with whitespace)."""
    return F.get(_leading_pieces(ngram), 0)


def context_w2(ngram: Column | str) -> Column:
    """Second piece of an n-gram; null when it has only one."""
    return F.get(_leading_pieces(ngram), 1)


def words(text: Column | str) -> Column:
    """All words of a text: the maximal runs of non-whitespace characters."""
    return F.regexp_extract_all(_col(text), F.lit(WORD), 0)
