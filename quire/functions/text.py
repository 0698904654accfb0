"""Column expressions for cleaning and analysing article text.

All of these run inside the JVM (regular expressions, ``transform``,
``filter``); only stemming needs Python and lives in ``stemmer``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode white space as Python's str.strip/str.split see it: Java's (?U)\s plus
# the four information separators U+001C-U+001F.
WS = r"(?U)[\s\x1c-\x1f]"
# Control characters deleted after white space is collapsed.
CONTROL = r"[\x00-\x08\x0b\x0c\x0e-\x1f\x7f]"
# Analysed tokens: maximal runs of Unicode letters, combining marks and decimal digits.
TOKEN = r"[\p{L}\p{M}\p{Nd}]+"
# Keyword and trigram words: maximal runs of Unicode letters and digits.
WORD = r"[\p{L}\p{Nd}]+"

# English stop words removed by the search analyser (the Lucene English list).
STOP_WORDS = (
    "a an and are as at be but by for if in into is it no not of on or such "
    "that the their then there these they this to was will with"
).split()


def strip_ws(col: Column) -> Column:
    """Remove leading and trailing Unicode white space."""
    return F.regexp_replace(col, f"^{WS}+|{WS}+$", "")


def clean_text(col: Column) -> Column:
    """NULL to '', strip, collapse white space runs to one space, then drop controls.

    Controls are deleted after collapsing, so ``"a \\x00 b"`` keeps two spaces.
    """
    collapsed = F.regexp_replace(strip_ws(F.coalesce(col, F.lit(""))), f"{WS}+", " ")
    return F.regexp_replace(collapsed, CONTROL, "")


def simple_lower(col: Column) -> Column:
    """Each character in simple lower case, which maps one character to one.

    ``lower`` differs for two letters: it splits a dotted capital I and gives a
    final sigma its own form.
    """
    return F.lower(F.translate(col, "Σİ", "σi"))


def words(col: Column, pattern: str = WORD) -> Column:
    """Maximal runs of ``pattern`` in simple lower case, as an array (empty for NULL)."""
    return F.regexp_extract_all(simple_lower(F.coalesce(col, F.lit(""))), F.lit(pattern), 0)


def remove_bracket_tags(col: Column) -> Column:
    """Drop search-field tags such as ``[Title/Abstract]`` from a query text."""
    return F.regexp_replace(col, r"\[[^\]]*\]", " ")


def non_empty_stripped(arr: Column) -> Column:
    """Strip each element and keep the non-empty ones, order kept."""
    return F.filter(F.transform(arr, strip_ws), lambda x: x != "")
