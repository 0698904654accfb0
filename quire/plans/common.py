"""Shared parameters and helpers for the end-to-end jobs."""

from __future__ import annotations

import datetime as dt
import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quire.session import prepare, run_dir, shared_table
from quire.sources.store import children
from quire.sources.tables import read_table, write_table

# Fixed run instant used when a job is not given one, so reruns agree.
DEFAULT_NOW = dt.datetime(2026, 1, 1, 0, 0, 0)
# Time split between training and evaluation activity.
EVAL_CUT = dt.datetime(2025, 7, 1, 0, 0, 0)
# Embedding model used by search and recommendation unless told otherwise.
DEFAULT_MODEL = "biobert"


def ts_lit(value: dt.datetime) -> Column:
    """A UTC timestamp literal."""
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp")


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    prepare(spark)
    return read_table(spark, root, name)


def persist_and_read(
    spark: SparkSession, df: DataFrame, job: str, partition_by: list[str] | None = None
) -> DataFrame:
    """Write ``df`` as a new table under the shared folder and read it back.

    Writing cuts the lineage and makes the result survive executor loss.
    """
    path = run_dir(spark, job)
    write_table(df, path, partition_by=partition_by)
    out = spark.read.parquet(path)
    return out.select(*df.columns)


def warehouse_table(root: str, name: str) -> str:
    """Name of the stored table that a job keeps for one folder of source tables."""
    return f"{hashlib.sha1(root.rstrip('/').encode()).hexdigest()[:12]}/{name}"


def append_new(spark: SparkSession, rows: DataFrame, name: str, key: str = "id",
               partition_by: list[str] | None = None, spread: list[str] | None = None) -> DataFrame:
    """Append the rows whose ``key`` a stored table lacks, and return the whole table.

    A rerun or an overlapping batch therefore adds nothing twice.  The rows
    must have unique keys among themselves.  ``spread`` names columns by whose
    ranges the new rows are divided among files.
    """
    path = shared_table(spark, name)
    if any(not name.startswith(("_", ".")) for name in children(spark, path)):  # else the first run creates the table
        rows = rows.join(spark.read.parquet(path).select(key), key, "left_anti").select(*rows.columns)
    if spread:
        rows = rows.repartitionByRange(*spread)
    write_table(rows, path, mode="append", partition_by=partition_by)
    return spark.read.parquet(path)
