"""Decode the landed article topic into typed unified article records.

Each message value is parsed once into a VARIANT; fields are then read with
``try_variant_get`` so that one badly typed field becomes NULL instead of
discarding the whole record, and a value that is not a complete JSON object
is kept visible with ``is_corrupt``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The unified 18-field article record as it travels on the topic.
STRING_FIELDS = (
    "id", "source", "title", "abstract", "journal", "doi", "pmid", "arxiv_id",
    "publication_date", "language", "processing_status", "collected_at",
)
ARRAY_FIELDS = ("authors", "keywords", "references", "mesh_terms", "arxiv_categories")
INT_FIELDS = ("citations_count",)
VALID_SOURCES = ("pubmed", "arxiv", "s2orc", "manual")
VALID_STATUSES = ("raw", "silver", "gold", "error")


def parsed_value(value: Column) -> Column:
    """The message value as a VARIANT, NULL when it is not valid JSON."""
    return F.try_parse_json(value)


def is_json_object(variant: Column) -> Column:
    """True when the VARIANT holds a JSON object."""
    return F.coalesce(F.startswith(F.schema_of_variant(variant), F.lit("OBJECT")), F.lit(False))


def field(variant: Column, name: str, type_ddl: str) -> Column:
    return F.try_variant_get(variant, f"$.{name}", type_ddl)


def decode_fields(variant: Column, corrupt: Column) -> list[Column]:
    """Typed unified fields of a parsed value; all NULL when ``corrupt``."""
    cols = []
    for name in STRING_FIELDS:
        cols.append(F.when(~corrupt, field(variant, name, "string")).alias(name))
    for name in ARRAY_FIELDS:
        cols.append(F.when(~corrupt, field(variant, name, "array<string>")).alias(name))
    for name in INT_FIELDS:
        cols.append(F.when(~corrupt, field(variant, name, "int")).alias(name))
    return cols


def decode_messages(messages: DataFrame) -> DataFrame:
    """One typed row per message: msg_id, msg_key, published_at, is_corrupt and the fields."""
    parsed = messages.select(
        "msg_id", "msg_key", "published_at", F.try_parse_json("msg_value").alias("_v")
    ).withColumn("is_corrupt", ~is_json_object(F.col("_v")))
    return parsed.select(
        "msg_id", "msg_key", "published_at", "is_corrupt",
        *decode_fields(F.col("_v"), F.col("is_corrupt")),
    )
