"""Recommendations for readers without a history."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

# The pool of all articles; the other pools hold the articles of one topic.
ANY_TOPIC = ""


def starter_recommendations(readers: DataFrame, articles: DataFrame, touched: DataFrame, k: int = 10,
                            block: int = 100_000) -> DataFrame:
    """The k most read articles each reader hasn't touched, those on the reader's topics first.

    ``readers(user_id, topics)``, ``articles(article_id, topics, n_readers)``,
    ``touched(user_id, article_id)``, distinct.

    Articles are ranked once for each topic and once for all topics, in blocks
    of about ``block``.  From each ranking a reader needs only the first k
    articles and one more for every touched article of the block, so readers
    are never paired with all articles.
    """
    blocks = max(1, -(-articles.count() // block))
    cut = F.pmod(F.xxhash64("article_id"), F.lit(blocks)).cast("int")
    pooled = articles.select("article_id", "n_readers", cut.alias("block"), F.explode(
        F.array_union(F.array(F.lit(ANY_TOPIC)), "topics")).alias("pool"))
    best = Window.partitionBy("pool", "block").orderBy(F.col("n_readers").desc(), "article_id")
    ranked = pooled.withColumn("place", F.row_number().over(best))
    sizes = pooled.groupBy("pool", "block").agg(F.count(F.lit(1)).alias("size"))
    seen = touched.join(articles.select("article_id"), "article_id", "left_semi").groupBy(
        "user_id", cut.alias("block")).agg(F.count(F.lit(1)).alias("seen"))
    asked = readers.select("user_id", F.explode(F.array_union(F.array(F.lit(ANY_TOPIC)), "topics")).alias("pool"))
    need = F.least(F.col("size"), F.lit(k) + F.coalesce("seen", F.lit(0)))
    wanted = asked.join(sizes, "pool").join(seen, ["user_id", "block"], "left").select(
        "user_id", "pool", "block", F.explode(F.sequence(F.lit(1), need.cast("int"))).alias("place"))
    found = wanted.join(ranked, ["pool", "block", "place"]).groupBy("user_id", "article_id", "n_readers").agg(
        F.bool_or(F.col("pool") != ANY_TOPIC).alias("matched"))
    order = Window.partitionBy("user_id").orderBy(F.col("matched").desc(), F.col("n_readers").desc(), "article_id")
    return found.join(touched, ["user_id", "article_id"], "left_anti").withColumn(
        "rank", F.row_number().over(order).cast("int")).filter(F.col("rank") <= k).select(
        "user_id", "rank", "article_id", "matched", "n_readers")
