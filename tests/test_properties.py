"""Property tests: results that must not depend on partitioning, repetition or input order."""

from __future__ import annotations

import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from quire.functions.text import clean_text
from quire.operators.maintenance import keep_first

CONTROL = re.compile(r"[\x00-\x08\x0b\x0c\x0e-\x1f\x7f]")

rows = st.lists(st.tuples(st.sampled_from(["a", "b", "c"]), st.integers(0, 3), st.text(max_size=3)),
                min_size=1, max_size=30)


@settings(max_examples=15, deadline=None)
@given(rows, st.integers(1, 5))
def test_first_wins_ignores_partitioning_and_is_idempotent(spark, data, parts):
    df = spark.createDataFrame(data, "k string, o int, v string")
    once = keep_first(df.repartition(parts), ["k"], ["o"])
    twice = keep_first(once.repartition(parts + 1), ["k"], ["o"])
    want = {}
    for k, o, v in data:
        if k not in want or (o, v) < want[k]:
            want[k] = (o, v)
    got = {r["k"]: (r["o"], r["v"]) for r in once.collect()}
    assert got == want
    assert {r["k"]: (r["o"], r["v"]) for r in twice.collect()} == want


@settings(max_examples=10, deadline=None)
@given(st.lists(st.text(alphabet=st.characters(codec="utf-8"), max_size=12), min_size=1, max_size=20))
def test_clean_text_matches_python_whitespace_rules(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "v string")
    got = [r["c"] for r in df.select(clean_text(F.col("v")).alias("c")).collect()]
    assert got == [CONTROL.sub("", " ".join(t.split())) for t in texts]
