"""Keyed table maintenance: first-wins dedupe, inserts, upserts, cascades.

Each operator returns the new snapshot as a DataFrame; callers write it to a
new path and never overwrite a table that the plan is still reading.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def keep_first(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str]) -> DataFrame:
    """One row per key: the row that is smallest in ``order``, then in its own values.

    Implemented as ``groupBy`` + ``min`` of one struct holding the order keys
    followed by the whole row.  The row itself breaks any remaining tie, so
    the result never depends on partitioning.  The aggregate is computed
    partially before the shuffle, so a hot key (an article resent thousands
    of times) is reduced map-side instead of in a single task.
    """
    keys = list(keys)
    others = [c for c in df.columns if c not in keys]
    order_cols = [(F.col(c) if isinstance(c, str) else c).alias(f"_o{i}") for i, c in enumerate(order)]
    packed = F.struct(*order_cols, *[F.col(c) for c in others])
    agg = df.groupBy(*keys).agg(F.min(packed).alias("_row"))
    return agg.select(*keys, *[F.col(f"_row.{c}").alias(c) for c in others]).select(*df.columns)


def insert_if_absent(target: DataFrame, new: DataFrame, key: str) -> DataFrame:
    """``INSERT ... ON CONFLICT DO NOTHING``: add only rows whose key is absent."""
    fresh = new.join(target.select(key), on=key, how="left_anti")
    return target.unionByName(fresh)


def upsert(
    target: DataFrame,
    source: DataFrame,
    key: str,
    update_cols: Sequence[str],
    now: Column,
    insert_defaults: dict[str, Column],
) -> DataFrame:
    """Merge ``source`` into ``target`` by key, stamping ``updated_at = now`` on touched rows.

    Rows only in the target keep all values; rows in both take ``update_cols``
    from the source; rows only in the source are inserted with
    ``insert_defaults`` for the remaining target columns.
    """
    t = target.withColumn("_in_target", F.lit(True)).alias("t")
    s = source.select(key, *update_cols).withColumn("_in_source", F.lit(True)).alias("s")
    joined = t.join(s, on=key, how="full_outer")
    in_source = F.coalesce(F.col("s._in_source"), F.lit(False))
    in_target = F.coalesce(F.col("t._in_target"), F.lit(False))
    out = []
    for c in target.columns:
        if c == key:
            out.append(F.col(key))
        elif c in update_cols:
            out.append(F.when(in_source, F.col(f"s.{c}")).otherwise(F.col(f"t.{c}")).alias(c))
        elif c == "updated_at":
            out.append(F.when(in_source, now).otherwise(F.col("t.updated_at")).alias(c))
        elif c in insert_defaults:
            out.append(F.when(in_target, F.col(f"t.{c}")).otherwise(insert_defaults[c]).alias(c))
        else:
            out.append(F.col(f"t.{c}").alias(c))
    return joined.select(*out)


def deleted_users(deletions: DataFrame, accounts: DataFrame) -> DataFrame:
    """Distinct requested user ids that match an account exactly."""
    return (
        deletions.select("user_id").distinct()
        .join(accounts.select(F.col("id").alias("user_id")), on="user_id", how="left_semi")
    )


def delete_cascade(child: DataFrame, deleted: DataFrame, fk: str = "user_id") -> DataFrame:
    """Rows of ``child`` whose ``fk`` is not a deleted user (NULL keys stay)."""
    return child.join(deleted.select(F.col("user_id").alias(fk)), on=fk, how="left_anti").select(*child.columns)


def delete_set_null(child: DataFrame, deleted: DataFrame, fk: str = "user_id") -> DataFrame:
    """Keep every row; ``fk`` becomes NULL when it is a deleted user."""
    marks = deleted.select(F.col("user_id").alias("_del_id"), F.lit(True).alias("_deleted"))
    joined = child.join(marks, child[fk] == marks["_del_id"], "left")
    return joined.select(
        *[F.when(F.col("_deleted"), F.lit(None).cast("string")).otherwise(F.col(c)).alias(c) if c == fk else F.col(c)
          for c in child.columns]
    )


def foreign_key_orphans(child: DataFrame, parents: DataFrame, fk: str = "user_id") -> DataFrame:
    """Rows whose non-NULL ``fk`` has no parent id."""
    return child.filter(F.col(fk).isNotNull()).join(
        parents.select(F.col("id").alias(fk)), on=fk, how="left_anti"
    )


def apply_change_feed(
    accounts: DataFrame,
    changes: DataFrame,
    columns: Sequence[str],
    now: Column,
    key: str = "id",
) -> DataFrame:
    """Apply a change feed: per column, the latest non-NULL change wins.

    Changes are ordered by (changed_at, change_id); redelivered change rows
    (same change_id) count once.  Touched accounts get ``updated_at = now``.
    The feed is reduced to one row per account before it meets the account
    table, with ``max_by`` on each column, which aggregates partially.
    """
    feed = changes.dropDuplicates(["change_id"])
    order = F.struct("changed_at", "change_id")
    latest = feed.groupBy(F.col("user_id").alias(key)).agg(
        *[F.max_by(F.col(c), F.when(F.col(c).isNotNull(), order)).alias(f"_new_{c}") for c in columns],
        F.lit(True).alias("_touched"),
    )
    joined = accounts.join(latest, on=key, how="left")
    out = []
    for c in accounts.columns:
        if c in columns:
            out.append(F.coalesce(F.col(f"_new_{c}"), F.col(c)).alias(c))
        elif c == "updated_at":
            out.append(F.when(F.col("_touched"), now).otherwise(F.col(c)).alias(c))
        else:
            out.append(F.col(c))
    return joined.select(*out)
