"""Validation, schema audit and declared-constraint checks.

Rules are ordered ``when`` chains evaluated per row inside whole-stage
codegen; nothing here shuffles.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quire.functions.text import WS
from quire.sources.messages import VALID_SOURCES, VALID_STATUSES

REQUIRED_ARTICLE_FIELDS = ("id", "source", "title", "collected_at")


def first_failure(rules: list[tuple[Column, str]]) -> Column:
    """The label of the first rule whose condition holds, else NULL."""
    expr = None
    for cond, label in reversed(rules):
        expr = F.when(cond, F.lit(label)) if expr is None else F.when(cond, F.lit(label)).otherwise(expr)
    return expr


def article_rejection(df: DataFrame, corrupt_col: str | None = "is_corrupt") -> Column:
    """The producer's validator: first failing rule, NULL when the record is valid."""
    rules: list[tuple[Column, str]] = []
    if corrupt_col:
        rules.append((F.col(corrupt_col), "corrupt"))
    for name in REQUIRED_ARTICLE_FIELDS:
        c = F.col(name).cast("string")
        rules.append((c.isNull() | (c == ""), f"missing_{name}"))
    rules.append((~F.col("source").isin(*VALID_SOURCES), "invalid_source"))
    rules.append((F.col("title").rlike(f"^{WS}+$"), "blank_title"))
    return first_failure(rules)


def validate_articles(decoded: DataFrame) -> DataFrame:
    """Add ``is_valid`` and ``reason`` (first failing rule) to decoded articles."""
    return decoded.withColumn("reason", article_rejection(decoded)).withColumn(
        "is_valid", F.col("reason").isNull()
    )


# Declared JSON types of the raw article collection.
_AUDIT_STRINGS = (
    "id", "source", "title", "abstract", "publication_date", "journal", "doi", "pmid",
    "arxiv_id", "processing_status",
)
_AUDIT_ARRAYS = ("authors", "keywords", "references", "mesh_terms", "arxiv_categories")
_INTEGER_TYPES = ("TINYINT", "SMALLINT", "INT", "BIGINT")


def schema_audit(messages: DataFrame) -> DataFrame:
    """Warnings per message against the raw collection's declared schema.

    Messages are never rejected: every row comes out with a (possibly empty)
    ordered list of warning codes.
    """
    v = F.try_parse_json("msg_value")
    base = messages.select("msg_id", v.alias("_v"))
    obj = F.coalesce(F.startswith(F.schema_of_variant("_v"), F.lit("OBJECT")), F.lit(False))

    def node(name: str) -> Column:
        return F.variant_get(F.col("_v"), f"$.{name}", "variant")

    def kind(name: str) -> Column:
        return F.schema_of_variant(node(name))

    def present(name: str) -> Column:
        return node(name).isNotNull() & ~F.is_variant_null(node(name))

    checks: list[Column] = []
    for name in REQUIRED_ARTICLE_FIELDS:
        checks.append(F.when(~present(name), F.lit(f"missing_{name}")))
    for name in _AUDIT_STRINGS:
        checks.append(F.when(present(name) & (kind(name) != "STRING"), F.lit(f"type_{name}")))
    for name in _AUDIT_ARRAYS:
        checks.append(F.when(present(name) & ~F.startswith(kind(name), F.lit("ARRAY")), F.lit(f"type_{name}")))
    checks.append(
        F.when(present("citations_count") & ~kind("citations_count").isin(*_INTEGER_TYPES),
               F.lit("type_citations_count"))
    )
    collected = F.try_variant_get(F.col("_v"), "$.collected_at", "string")
    checks.append(
        F.when(
            present("collected_at")
            & ((kind("collected_at") != "STRING") | F.try_to_timestamp(collected).isNull()),
            F.lit("type_collected_at"),
        )
    )
    source = F.try_variant_get(F.col("_v"), "$.source", "string")
    status = F.try_variant_get(F.col("_v"), "$.processing_status", "string")
    checks.append(
        F.when((kind("source") == "STRING") & ~source.isin(*VALID_SOURCES), F.lit("enum_source"))
    )
    checks.append(
        F.when((kind("processing_status") == "STRING") & ~status.isin(*VALID_STATUSES),
               F.lit("enum_processing_status"))
    )
    warnings = F.when(~obj, F.array(F.lit("corrupt"))).otherwise(F.array_compact(F.array(*checks)))
    return base.select("msg_id", warnings.alias("warnings"))


def document_audit(documents: DataFrame, collection: str, key: str, declared: dict[str, str]) -> DataFrame:
    """Per document, the declared fields whose value the collection's schema forbids.

    A NULL column is stored as an explicit null, which no declared type
    allows.  Fields that aren't declared, or that the documents lack, are fine.
    """
    types = dict(documents.dtypes)
    wrong = [F.when(F.lit(types[name].split("<")[0] != kind) | F.col(name).isNull(), F.lit(f"type_{name}"))
             for name, kind in sorted(declared.items()) if name in types]
    return documents.select(F.lit(collection).alias("collection"), F.col(key).alias("doc_id"),
                            F.array_compact(F.array(*wrong)).alias("warnings"))


def _violations(df: DataFrame, table: str, key: str, rules: list[tuple[Column, str]]) -> DataFrame:
    labels = [F.when(cond, F.lit(rule)) for cond, rule in rules]
    return df.select(
        F.lit(table).alias("table_name"),
        F.col(key).cast("string").alias("row_key"),
        F.explode(F.array_compact(F.array(*labels))).alias("rule"),
    )


def constraint_violations(
    interactions: DataFrame, accounts: DataFrame, sessions: DataFrame, vectors: DataFrame,
    dims: int = 64,
) -> DataFrame:
    """Every (table, row key, rule) broken by a declared column constraint."""
    def longer(c: str, n: int) -> Column:
        return F.coalesce(F.length(c) > n, F.lit(False))

    parts = [
        _violations(interactions, "user_interactions", "id", [
            (F.col("rating").isNotNull() & ~F.col("rating").between(1, 5), "rating_range"),
            (F.col("user_id").isNull() | F.col("article_id").isNull() | F.col("action_type").isNull(), "not_null"),
            (longer("action_type", 50) | longer("article_id", 255), "length"),
        ]),
        _violations(accounts, "user_accounts", "id", [
            (F.col("email").isNull() | F.col("nom").isNull() | F.col("mot_de_passe").isNull(), "not_null"),
            (longer("email", 255) | longer("nom", 255) | longer("prenom", 255)
             | longer("mot_de_passe", 255) | longer("institution", 500), "length"),
        ]),
        _violations(sessions, "login_sessions", "id", [
            (F.col("user_id").isNull() | F.col("token").isNull() | F.col("expires_at").isNull(), "not_null"),
        ]),
        _violations(vectors, "article_vectors", "article_id", [
            (F.col("embedding").isNotNull() & (F.size("embedding") != dims), "dims"),
        ]),
    ]
    return reduce(DataFrame.unionByName, parts).distinct()
