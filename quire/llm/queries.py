"""The operators applied to whole tables, each ``(spark, tables_folder) -> DataFrame``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quire.llm import decontaminate, language, neighbours, overlap, pieces, quality, resample, simhash, substrings, surrogates, token_files, warc
from quire.llm.common import read_table, stored
from quire.session import prepare, run_dir

SURROGATE_KEY = "quire"  # a deployment passes a secret of its own


def _fold(parts: int):
    """Splits documents into folds that don't change with the table."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(parts))


def _held_out(parts: int, fold: int):
    return F.coalesce(_fold(parts) == fold, F.lit(False))


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def page_archives(spark: SparkSession, root: str) -> DataFrame:
    """Store all pages as WARC archives and read them back: one row per page."""
    files = warc.write_archives(read_table(prepare(spark), root, "pages"), run_dir(spark, "warc"))
    return warc.read_archives(spark, files).select(
        warc.page_of("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        warc.page_of("refers_to").alias("refers_to"), "url")


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """What is left of each document without passages of 400 bytes that occur twice."""
    found = substrings.remove_repeats(read_table(prepare(spark), root, "documents").select("doc_id", "text"))
    return found.select("doc_id", "n_bytes", "n_removed", F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document, learned from three quarters of those that state it."""
    docs = read_table(prepare(spark), root, "documents").select("doc_id", "text", "lang")
    model = language.train_language_model(docs.where(~_held_out(4, 2)))
    return language.identify_languages(docs.select("doc_id", "text"), model).select("doc_id", _held_out(4, 2).alias("held_out"), "lang_pred", "score")


def benchmark_contamination(spark: SparkSession, root: str) -> DataFrame:
    """Which documents hold passages of benchmark items, of which items, and how many words of them."""
    docs = read_table(prepare(spark), root, "documents").select("doc_id", "text")
    found = decontaminate.mark_contamination(docs, read_table(spark, root, "benchmark"))
    hit = F.aggregate("hits", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return found.select(
        "doc_id", F.col("n_words").cast("long").alias("n_words"), hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.size("hits") > 0).alias("contaminated"))


def vector_neighbours(spark: SparkSession, root: str) -> DataFrame:
    """The 20 nearest of every twentieth vector among all others."""
    vectors = read_table(prepare(spark), root, "embeddings")
    found = neighbours.nearest_neighbours(vectors, vectors.where("vec_id % 20 = 0"))
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), "score")


def document_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Write all documents as token files and describe what the files hold."""
    docs = read_table(prepare(spark), root, "documents")
    files, places = token_files.write_token_files(docs, run_dir(spark, "tokens"), tokenizer_file("word_bpe_49k.json"))
    read = token_files.with_checksums(token_files.read_token_files(spark, files)).drop("ids")
    return read.join(places, ["part", "place"]).select("doc_id", "start", "n_tokens", "ids_crc32")


def document_pieces(spark: SparkSession, root: str) -> DataFrame:
    """A sampled segmentation of every document, and the text that it spells."""
    docs = read_table(prepare(spark), root, "documents").select("doc_id", "text")
    found = pieces.sample_pieces(docs, tokenizer_file("piece_bpe_32k.model"), decoded="text")
    return found.select("doc_id", F.size("piece_ids").alias("n_pieces"), "piece_ids", "text")


def private_data(spark: SparkSession, root: str) -> DataFrame:
    """Every document with surrogates for personal data and credentials."""
    return surrogates.replace_entities(read_table(prepare(spark), root, "documents").select("doc_id", "text"), SURROGATE_KEY)


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """A quality score for every document, learned from two thirds of the labelled ones."""
    docs = read_table(prepare(spark), root, "documents").select("doc_id", "text")
    pooled = stored(quality.with_pooled_vectors(docs, quality.word_vectors(docs)).drop("text"), "pooled")
    model = quality.train_quality_model(pooled.where(~_held_out(3, 1)), read_table(spark, root, "labels"))
    return quality.score_quality(pooled, model).select("doc_id", _held_out(3, 1).alias("held_out"), "score", "predicted")


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """The fingerprint of every document and the group of near duplicates it belongs to."""
    found = simhash.near_duplicates(read_table(prepare(spark), root, "documents"))
    return found.select("doc_id", simhash.hex_fingerprint().alias("fingerprint"), "component_id")


def benchmark_like_documents(spark: SparkSession, root: str) -> DataFrame:
    """Draw the twentieth of all documents whose wording is most like the benchmark's, with seeded noise."""
    found = resample.importance_ranks(read_table(prepare(spark), root, "documents"), read_table(spark, root, "benchmark"))
    return found.select("doc_id", "n_features", "weight", "score", F.col("rank").cast("long").alias("rank"))


def overlapping_documents(spark: SparkSession, root: str) -> DataFrame:
    """The groups of documents that share nine tenths of their three-word runs."""
    return overlap.overlapping_documents(read_table(prepare(spark), root, "documents"))
