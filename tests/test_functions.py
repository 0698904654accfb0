"""Column functions on small hand-built rows, including odd ones."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from quire.functions.dates import multi_format_date, strict_iso_date
from quire.functions.stemmer import ascii_fold, stem
from quire.functions.text import clean_text
from quire.plans.articles import category_keywords


def one(spark, expr, value, ddl="v string"):
    return spark.createDataFrame([(value,)], ddl).select(expr.alias("out")).first()["out"]


@pytest.mark.parametrize("raw,want", [
    ("  a\t\nb c ", "a b c"),
    (None, ""),
    ("a \x00 b", "a  b"),
    ("a\x1fb", "a b"),
    (" x y　", "x y"),
    ("Role of\u000bTP53", "Role of TP53"),
])
def test_clean_text(spark, raw, want):
    assert one(spark, clean_text(F.col("v")), raw) == want


@pytest.mark.parametrize("word,want", [
    ("consign", "consign"), ("consigned", "consign"), ("knightly", "knight"), ("generously", "generous"),
    ("dying", "die"), ("news", "news"), ("skies", "sky"), ("cries", "cri"), ("ties", "tie"),
    ("proteins", "protein"), ("sequencing", "sequenc"), ("relational", "relat"), ("hopping", "hop"),
    ("communication", "communic"), ("arsenal", "arsenal"), ("succeeding", "succeed"), ("by", "by"),
])
def test_stemmer_known_pairs(word, want):
    assert stem(word) == want


def test_ascii_fold_removes_marks_only():
    assert ascii_fold("schrödinger") == "schrodinger"
    assert ascii_fold("naïve") == "naive"
    assert ascii_fold("ß") == "ß"


@pytest.mark.parametrize("raw,want", [
    ("2024-03-05", dt.date(2024, 3, 5)), ("2024-02-30", None), ("2024-Spring-01", None), ("2024-00-01", None),
    ("", None), (" 2024-03-05", None), ("2024-3-05", None),
])
def test_strict_iso_date(spark, raw, want):
    assert one(spark, strict_iso_date(F.col("v")), raw) == want


@pytest.mark.parametrize("raw,want", [
    ("2024-03-05", dt.date(2024, 3, 5)), ("2024-03", dt.date(2024, 3, 1)), ("2024", dt.date(2024, 1, 1)),
    ("86400000", dt.date(1970, 1, 2)), ("0", dt.date(1970, 1, 1)), ("2024-13", None), (" 2024", None),
    ("99999999999999999999", None), ("253402300800000", None), ("2024-Spring-01", None),
])
def test_multi_format_date(spark, raw, want):
    assert one(spark, multi_format_date(F.col("v")), raw) == want


def test_category_keywords_order_and_unknown(spark):
    got = one(spark, category_keywords(F.col("v")), ["q-bio.GN", "math.CO", "cs.LG"], "v array<string>")
    assert got == ["genomics", "machine learning"]
