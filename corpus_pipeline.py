"""Turn raw documents into token sequences for training.

Stages run in order, each on all documents that the one before has kept, and
each result is written before the next stage reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quire.llm import decontaminate, language, pieces, simhash, surrogates
from quire.llm.common import read_table, stored
from quire.llm.queries import SURROGATE_KEY, tokenizer_file
from quire.session import prepare


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose language can't be told; ``lang`` becomes the language found."""
    return language.keep_identified(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return simhash.keep_one_each(docs)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a passage of a benchmark item."""
    return decontaminate.keep_uncontaminated(docs, read_table(spark, sf_dir, "benchmark"))


def replace_private_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Put surrogates in the place of personal data and credentials."""
    return surrogates.rewritten(docs, SURROGATE_KEY)


def segment(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode every text as sampled pieces; the text is what the pieces spell."""
    return pieces.sample_pieces(docs, tokenizer_file("piece_bpe_32k.model"), decoded="text")


STAGES = [
    ("language", identify_language),
    ("near duplicates", drop_near_duplicates),
    ("benchmark passages", drop_benchmark_passages),
    ("private data", replace_private_data),
    ("pieces", segment),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages on the ``documents`` table of a folder."""
    docs = read_table(prepare(spark), sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
