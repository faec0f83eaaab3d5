"""Hangul keyword tokens and whitespace handling."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Any maximal run of characters outside the Hangul syllables block U+AC00..U+D7A3.
_NOT_HANGUL_RUN = r"[^\x{AC00}-\x{D7A3}]+"
# Leading or trailing Unicode whitespace (tabs, newlines, no-break and ideographic spaces).
_EDGE_SPACE = r"(?U)^\s+|\s+$"


def clean_hangul(text: Column) -> Column:
    """Replace every run of non-syllable characters by one space, then trim.

    Digits, Latin letters, bare jamo, emoji and punctuation act as separators.
    A null text stays null.
    """
    return F.trim(F.regexp_replace(text, _NOT_HANGUL_RUN, " "))


def keyword_tokens(text: Column, stopwords: Sequence[str], min_len: int = 2) -> Column:
    """Space-split tokens of the cleaned text, without stop words and short tokens.

    Stop words match exactly; repeats are kept in text order.  A null text
    gives an empty array, so callers can count tokens without special cases.
    """
    stop = F.array(*[F.lit(w) for w in sorted(set(stopwords))]) if stopwords else F.array().cast("array<string>")
    parts = F.split(F.coalesce(clean_hangul(text), F.lit("")), " ")
    return F.filter(parts, lambda t: (F.length(t) >= min_len) & ~F.array_contains(stop, t))


def token_parts(text: Column) -> Column:
    """All space-separated parts of the cleaned text (a null text gives one empty part)."""
    return F.split(F.coalesce(clean_hangul(text), F.lit("")), " ")


def keep_token(word: Column, min_len: int = 2) -> Column:
    """Row condition for a token: long enough.  Stop words are left out by a join."""
    return F.length(word) >= min_len


def strip_unicode_space(text: Column) -> Column:
    """Remove all leading and trailing Unicode whitespace."""
    return F.regexp_replace(text, _EDGE_SPACE, "")
