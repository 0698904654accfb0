"""Helpers shared by the training-data operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType, _parse_datatype_string

from quire.session import prepare, run_dir

ROWS = 512  # rows that Python computes on at once, whatever size of batch Spark sends
Columns = Callable[[pa.RecordBatch], list]


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` under the shared folder and read it back.

    The written table survives lost executors, cuts the lineage, and gives the
    planner a true size, so that only small tables are ever broadcast.
    """
    path = run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def with_arrow_columns(df: DataFrame, schema: str, start: Callable[[], Columns]) -> DataFrame:
    """Append columns that Python computes from Arrow batches.

    ``start`` runs once per task and returns a function from a record batch to
    one list or Arrow array per column of ``schema``.  Input columns that carry
    one of those names are replaced.
    """
    added = _parse_datatype_string(schema)
    names = {f.name.lower() for f in added.fields}
    keep = [i for i, f in enumerate(df.schema.fields) if f.name.lower() not in names]
    out = StructType([df.schema.fields[i] for i in keep] + added.fields)
    types = [to_arrow_type(f.dataType) for f in added.fields]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        columns = start()
        for batch in (whole.slice(at, ROWS) for whole in batches for at in range(0, whole.num_rows, ROWS)):
            new = [
                values if isinstance(values, pa.Array) else pa.array(values, kind)
                for values, kind in zip(columns(batch), types, strict=True)
            ]
            yield pa.RecordBatch.from_arrays([batch.column(i) for i in keep] + new, names=out.names)
        pa.default_memory_pool().release_unused()  # the process waits for other tasks

    prepare(df.sparkSession)
    return df.mapInArrow(run, out)


def utf8(batch: pa.RecordBatch, column: str) -> list[bytes]:
    """The column's texts as UTF-8 bytes; null becomes empty."""
    return [x or b"" for x in batch.column(column).cast(pa.binary()).to_pylist()]


def _row_key() -> dict[str, Column]:
    return {"_id": F.coalesce("doc_id", F.lit(-(1 << 63))), "_hash": F.xxhash64(F.coalesce("text", F.lit("")))}


def with_row_key(docs: DataFrame) -> DataFrame:
    """Append ``_id`` and ``_hash``, never null, which tell apart rows that share a ``doc_id``.

    Only rows that agree in id and text share a key.
    """
    return docs.withColumns(_row_key())


def rows_of(docs: DataFrame, keys: DataFrame, once: bool = False) -> DataFrame:
    """The rows of ``docs`` whose row key is among ``keys``, all columns as they were.

    With ``once``, one row of each key.
    """
    whole = docs.select(F.struct("*").alias("row"), *(c.alias(name) for name, c in _row_key().items()))
    found = whole.join(keys, ROW_KEY, "left_semi")
    return (found.dropDuplicates(ROW_KEY) if once else found).select("row.*")


ROW_KEY = ["_id", "_hash"]


def numbered(df: DataFrame, name: str, order: list[Column]) -> DataFrame:
    """Append ``name``: each row's place, from 0, when all rows are in ``order``.

    Rows are sorted in ranges, each by its own task; only the sizes of the
    ranges are added up in one place.
    """
    place = F.monotonically_increasing_id()  # the range's number above 33 bits for the row inside
    ranges = stored(df.repartitionByRange(*order).sortWithinPartitions(*order).withColumn(name, place), "ranges")
    ranges = ranges.withColumns({"_range": F.shiftright(name, 33), name: F.col(name).bitwiseAND((1 << 33) - 1)})
    before = F.sum("count").over(Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1))
    starts = ranges.groupBy("_range").count().select("_range", F.coalesce(before, F.lit(0)).alias("_start"))
    return ranges.join(starts, "_range").withColumn(name, F.col(name) + F.col("_start")).drop("_range", "_start")


def labelled_sample(rows: DataFrame, label: str, per_label: int, max_labels: int, key: list[str]) -> DataFrame:
    """About ``per_label`` rows of each of the ``max_labels`` most frequent labels.

    Rows are picked by a hash of the ``key`` columns, at a rate that the counts
    over all rows give, so the sample is bounded and the same on every run.
    """
    counts = rows.groupBy(label).count().where(F.col(label).isNotNull()).orderBy(F.desc("count"), label).limit(max_labels).collect()
    if not counts:
        return rows.limit(0)
    rate = F.create_map(*[F.lit(x) for value, n in counts for x in (value, per_label / n)])[F.col(label)]
    return rows.where(F.pmod(F.xxhash64(*key), F.lit(1 << 20)) < rate * (1 << 20))


def filesystem(path: str) -> tuple[pa.fs.FileSystem, str]:
    """The Arrow file system of a path or URI, and the path inside it."""
    return pa.fs.FileSystem.from_uri(path)
