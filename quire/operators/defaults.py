"""Declared column defaults of the stored tables.

Omitted columns are filled the way the table declarations do: generated ids,
the current time, empty lists, zero counts and boolean flags.  Generated ids
are derived from the row's own values so that a retried job produces the same
id instead of a new random one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def derived_uuid(*cols: str) -> Column:
    """A UUID-shaped id computed from the given columns (stable across retries)."""
    h = F.sha2(F.to_json(F.struct(*[F.col(c).cast("string").alias(f"c{i}") for i, c in enumerate(cols)])), 256)
    return F.concat_ws("-", F.substring(h, 1, 8), F.substring(h, 9, 4), F.substring(h, 13, 4),
                       F.substring(h, 17, 4), F.substring(h, 21, 12))


def _defaults(now: Column) -> dict[str, dict[str, tuple[Column | None, T.DataType]]]:
    # Per table: column -> (default, type); None for the derived id.
    empty = F.array().cast("array<string>")
    return {
        "users": {"id": (None, T.StringType()), "domaines": (empty, T.ArrayType(T.StringType())),
                  "is_active": (F.lit(True), T.BooleanType()), "created_at": (now, T.TimestampType()),
                  "updated_at": (now, T.TimestampType())},
        "interactions": {"id": (None, T.StringType()), "duration_seconds": (F.lit(0), T.IntegerType()),
                         "timestamp": (now, T.TimestampType())},
        "recommendation_logs": {"id": (None, T.StringType()), "results_ids": (empty, T.ArrayType(T.StringType())),
                                "results_count": (F.lit(0), T.IntegerType()), "timestamp": (now, T.TimestampType())},
        "articles_metadata": {"citations_count": (F.lit(0), T.IntegerType()),
                              "is_embedded": (F.lit(False), T.BooleanType()),
                              "created_at": (now, T.TimestampType()), "updated_at": (now, T.TimestampType())},
    }


def column_defaults(df: DataFrame, table: str, now: Column) -> DataFrame:
    """Fill omitted or NULL columns of ``table`` with their declared defaults.

    A generated id depends on every value that the row was given.
    """
    spec = _defaults(now)[table]
    key_cols = [c for c in df.columns if c not in spec or spec[c][0] is not None]
    given = [F.col(c).alias(f"_given_{i}") for i, c in enumerate(key_cols)]
    out = df.select("*", *given)
    for name, (default, dtype) in spec.items():
        value = derived_uuid(*[f"_given_{i}" for i in range(len(given))]) if default is None else default
        if name in out.columns:
            out = out.withColumn(name, F.coalesce(F.col(name), value.cast(dtype)))
        else:
            out = out.withColumn(name, value.cast(dtype))
    return out.drop(*[f"_given_{i}" for i in range(len(given))])
