"""Multi-word phrases whose words occur together more often than by chance."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quire.functions.text import STOP_WORDS, WS, simple_lower

LONGEST = 4  # words in a phrase
WEIGHT_DECIMALS = 6


def _runs(texts: DataFrame) -> DataFrame:
    """(id, run): neighbouring words with only white space between them, in lower case."""
    lower = simple_lower(F.coalesce("text", F.lit("")))
    apart = F.regexp_replace(lower, r"[^\p{L}\p{Nd}\s\x1c-\x1f\x85\p{Z}]+", "\n.\n")  # a full stop ends a run
    words = F.split(F.regexp_replace(apart, f"{WS}+", " "), " ")
    runs = F.split(F.array_join(F.filter(words, lambda w: w != ""), " "), r"\.")
    return texts.select("id", F.explode(runs).alias("run")).select(
        "id", F.filter(F.split("run", " "), lambda w: w != "").alias("run")).where(F.size("run") > 0)


def _candidates(runs: DataFrame) -> DataFrame:
    """(id, phrase) for each place of two to LONGEST different telling words in a row."""
    windows = lambda size: F.transform(F.sequence(F.lit(1), F.size("run") - size + 1), lambda i: F.slice("run", i, size))
    parts = [F.when(F.size("run") >= size, windows(size)).otherwise(F.array()) for size in range(2, LONGEST + 1)]
    telling = lambda w: (F.length(w) >= 2) & ~w.isin(*STOP_WORDS)
    found = runs.select("id", F.explode(F.flatten(F.array(*parts))).alias("words")).where(
        (F.size(F.array_distinct("words")) == F.size("words")) & F.forall("words", telling))
    return found.select("id", F.array_join("words", " ").alias("phrase"))


def weighted_phrases(texts: DataFrame, min_articles: int = 2) -> DataFrame:
    """(phrase, weight) over all ``texts(id, text)``.

    The weight of a phrase is its number of occurrences times the log of how
    many times more often its words stand together than if they were spread at
    random.  Kept are positive weights of phrases in ``min_articles`` or more.
    """
    runs = _runs(texts)
    counts = runs.select(F.explode("run").alias("word")).groupBy("word").agg(F.count(F.lit(1)).alias("n_word"))
    total = counts.agg(F.sum("n_word").cast("double").alias("n_all"))
    phrases = _candidates(runs).groupBy("phrase", "id").agg(F.count(F.lit(1)).alias("n")).groupBy("phrase").agg(
        F.sum("n").alias("n"), F.count(F.lit(1)).alias("articles")).where(F.col("articles") >= min_articles)
    expected = phrases.select("phrase", F.explode(F.split("phrase", " ")).alias("word")).join(counts, "word").groupBy("phrase").agg(
        F.sum(F.log(F.col("n_word").cast("double"))).alias("logs"), F.count(F.lit(1)).alias("k"))
    weight = F.col("n") * (F.log(F.col("n").cast("double")) + (F.col("k") - 1) * F.log("n_all") - F.col("logs"))
    scored = phrases.join(expected, "phrase").join(F.broadcast(total))  # one row
    return scored.select("phrase", F.round(weight, WEIGHT_DECIMALS).alias("weight")).where("weight > 0")


def article_phrases(texts: DataFrame, n: int = 5) -> DataFrame:
    """(id, rank, phrase, weight): each article's ``n`` heaviest phrases of which no two share a word."""
    own = _candidates(_runs(texts)).distinct().join(weighted_phrases(texts), "phrase")
    ranked = F.sort_array(F.collect_list(F.struct((-F.col("weight")).alias("order"), "phrase", "weight")))
    taken = lambda acc: F.flatten(F.transform(acc, lambda x: F.split(x["phrase"], " ")))
    free = lambda acc, x: (F.size(acc) < n) & ~F.arrays_overlap(taken(acc), F.split(x["phrase"], " "))
    lists = own.groupBy("id").agg(ranked.alias("ranked"))
    chosen = F.aggregate("ranked", F.slice("ranked", 1, 1), lambda acc, x: F.when(free(acc, x), F.concat(acc, F.array(x))).otherwise(acc))
    return lists.select("id", F.posexplode(chosen)).select(
        "id", (F.col("pos") + 1).alias("rank"), F.col("col.phrase").alias("phrase"), F.col("col.weight").alias("weight"))
