"""Snowball English (Porter2) stemmer and ASCII folding for search terms.

The stemmer follows the published Snowball English algorithm.  It runs on
executors through an Arrow-batched pandas UDF; each batch stems only its
distinct tokens and a per-worker cache remembers words already seen.
"""

from __future__ import annotations

import sys
import unicodedata

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType

_VOWELS = frozenset("aeiouy")
_DOUBLES = ("bb", "dd", "ff", "gg", "mm", "nn", "pp", "rr", "tt")
_LI_ENDINGS = frozenset("cdeghkmnrt")

# Whole words with a fixed stem, checked before anything else.
_EXCEPTIONS = {
    "skis": "ski", "skies": "sky", "dying": "die", "lying": "lie", "tying": "tie",
    "idly": "idl", "gently": "gentl", "ugly": "ugli", "early": "earli", "only": "onli",
    "singly": "singl", "sky": "sky", "news": "news", "howe": "howe", "atlas": "atlas",
    "cosmos": "cosmos", "bias": "bias", "andes": "andes",
}
# Words left alone once step 1a has run.
_AFTER_1A = frozenset(
    ["inning", "outing", "canning", "herring", "earring", "proceed", "exceed", "succeed"]
)
# Prefixes after which region R1 starts.
_R1_PREFIXES = ("gener", "commun", "arsen")

_STEP2 = (
    ("ization", "ize"), ("ational", "ate"), ("fulness", "ful"), ("ousness", "ous"),
    ("iveness", "ive"), ("tional", "tion"), ("biliti", "ble"), ("lessli", "less"),
    ("entli", "ent"), ("ation", "ate"), ("alism", "al"), ("aliti", "al"), ("ousli", "ous"),
    ("iviti", "ive"), ("fulli", "ful"), ("enci", "ence"), ("anci", "ance"), ("abli", "able"),
    ("izer", "ize"), ("ator", "ate"), ("alli", "al"), ("bli", "ble"), ("ogi", "og"), ("li", ""),
)
_STEP3 = (
    ("ational", "ate"), ("tional", "tion"), ("alize", "al"), ("icate", "ic"), ("iciti", "ic"),
    ("ative", ""), ("ical", "ic"), ("ness", ""), ("ful", ""),
)
_STEP4 = (
    "ement", "ance", "ence", "able", "ible", "ment", "ant", "ent", "ism", "ate", "iti",
    "ous", "ive", "ize", "ion", "al", "er", "ic",
)


def _is_vowel(word: str, i: int) -> bool:
    return word[i] in _VOWELS


def _regions(word: str) -> tuple[int, int]:
    def after_vc(start: int) -> int:
        for i in range(start + 1, len(word)):
            if not _is_vowel(word, i) and _is_vowel(word, i - 1):
                return i + 1
        return len(word)

    p1 = None
    for prefix in _R1_PREFIXES:
        if word.startswith(prefix):
            p1 = len(prefix)
            break
    if p1 is None:
        p1 = after_vc(0)
    p2 = after_vc(p1) if p1 < len(word) else len(word)
    return p1, p2


def _short_syllable_end(word: str) -> bool:
    """True when ``word`` ends in a short syllable."""
    n = len(word)
    if n >= 3:
        if (not _is_vowel(word, n - 1) and word[n - 1] not in "wxY"
                and _is_vowel(word, n - 2) and not _is_vowel(word, n - 3)):
            return True
    return n == 2 and _is_vowel(word, 0) and not _is_vowel(word, 1)


def _has_vowel(part: str) -> bool:
    return any(c in _VOWELS for c in part)


def stem(word: str) -> str:
    """Stem one lower-case word."""
    if word in _EXCEPTIONS:
        return _EXCEPTIONS[word]
    if len(word) <= 2:
        return word
    if word.startswith("'"):
        word = word[1:]
    # Prelude: y at the start or after a vowel is a consonant, marked Y.
    chars = list(word)
    for i, c in enumerate(chars):
        if c == "y" and (i == 0 or chars[i - 1] in _VOWELS):
            chars[i] = "Y"
    word = "".join(chars)
    p1, p2 = _regions(word)

    # Step 0: possessive endings.
    for suffix in ("'s'", "'s", "'"):
        if word.endswith(suffix):
            word = word[: -len(suffix)]
            break

    # Step 1a.
    if word.endswith("sses"):
        word = word[:-2]
    elif word.endswith("ied") or word.endswith("ies"):
        word = word[:-2] if len(word) > 4 else word[:-1]
    elif word.endswith("us") or word.endswith("ss"):
        pass
    elif word.endswith("s"):
        if _has_vowel(word[:-2]):
            word = word[:-1]

    if word in _AFTER_1A:
        return word

    # Step 1b.
    for suffix in ("eedly", "ingly", "edly", "eed", "ing", "ed"):
        if word.endswith(suffix):
            stem_part = word[: -len(suffix)]
            if suffix in ("eed", "eedly"):
                if len(stem_part) >= p1:
                    word = stem_part + "ee"
            elif _has_vowel(stem_part):
                word = stem_part
                if word.endswith(("at", "bl", "iz")):
                    word += "e"
                elif word.endswith(_DOUBLES):
                    word = word[:-1]
                elif p1 >= len(word) and _short_syllable_end(word):
                    word += "e"
            break

    # Step 1c.
    if len(word) > 2 and word[-1] in "yY" and not _is_vowel(word, len(word) - 2):
        word = word[:-1] + "i"

    # Step 2.
    for suffix, repl in _STEP2:
        if word.endswith(suffix):
            start = len(word) - len(suffix)
            if start >= p1:
                if suffix == "ogi":
                    if start > 0 and word[start - 1] == "l":
                        word = word[:start] + repl
                elif suffix == "li":
                    if start > 0 and word[start - 1] in _LI_ENDINGS:
                        word = word[:start]
                else:
                    word = word[:start] + repl
            break

    # Step 3.
    for suffix, repl in _STEP3:
        if word.endswith(suffix):
            start = len(word) - len(suffix)
            if start >= p1 and (suffix != "ative" or start >= p2):
                word = word[:start] + repl
            break

    # Step 4.
    for suffix in _STEP4:
        if word.endswith(suffix):
            start = len(word) - len(suffix)
            if start >= p2:
                if suffix == "ion":
                    if start > 0 and word[start - 1] in "st":
                        word = word[:start]
                else:
                    word = word[:start]
            break

    # Step 5.
    if word.endswith("e"):
        start = len(word) - 1
        if start >= p2 or (start >= p1 and not _short_syllable_end(word[:-1])):
            word = word[:-1]
    elif word.endswith("l"):
        start = len(word) - 1
        if start >= p2 and start > 0 and word[start - 1] == "l":
            word = word[:-1]

    return word.replace("Y", "y")


def ascii_fold(term: str) -> str:
    """Canonical decomposition with combining marks removed; other characters kept."""
    decomposed = unicodedata.normalize("NFD", term)
    return "".join(c for c in decomposed if not unicodedata.category(c).startswith("M"))


_CACHE: dict[str, str] = {}
_CACHE_LIMIT = 500_000


def search_term(token: str) -> str:
    """Stem a lower-case token, then fold it to ASCII, as the search analyser does."""
    term = _CACHE.get(token)
    if term is None:
        term = ascii_fold(stem(token))
        if len(_CACHE) < _CACHE_LIMIT:
            _CACHE[token] = term
    return term


@pandas_udf(StringType())
def _search_terms(tokens: pd.Series) -> pd.Series:
    distinct = pd.unique(tokens.dropna())
    mapping = {t: search_term(t) for t in distinct}
    return tokens.map(mapping)


def search_term_col(col: Column) -> Column:
    """Column version of :func:`search_term` (Arrow-batched)."""
    return _search_terms(col)


# Ship this module's code with the UDF so executors need no installed copy.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
