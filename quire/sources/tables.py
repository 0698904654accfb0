"""Readers for the stored tables.

Every table is one Parquet dataset named after the table inside a folder.
Reads are lazy, so Catalyst prunes columns and pushes filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TABLES = (
    "fetch_payloads",
    "article_messages",
    "articles_metadata",
    "article_vectors",
    "user_accounts",
    "account_updates",
    "account_deletions",
    "user_interactions",
    "login_sessions",
    "recommendation_logs",
    "job_logs",
)


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` stored under folder ``root``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def write_table(df: DataFrame, path: str, mode: str = "overwrite", partition_by: list[str] | None = None) -> None:
    """Write ``df`` as Parquet; ``mode='ignore'`` leaves an existing table alone."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def store_table(df: DataFrame, path: str, recreate: bool = False, partition_by: list[str] | None = None) -> None:
    """Store a dataset under its declared schema.

    An existing table is left alone unless ``recreate`` is set, in which case
    it is replaced, as index setup creates or re-creates a collection.
    """
    write_table(df, path, mode="overwrite" if recreate else "ignore", partition_by=partition_by)
