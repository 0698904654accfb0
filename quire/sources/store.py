"""Tables that jobs keep between runs and publish together.

A run writes new folders, which nobody reads yet, and then one manifest that
lists the folders of every table.  Readers follow the newest manifest, so they
see all tables before the run or all after it, and a run that fails halfway
leaves nothing behind that counts.  Folders are never changed once written.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

MOST_FOLDERS = 8  # a table that is read by key is written anew beyond this


def children(spark: SparkSession, path: str) -> list[str]:
    """Names in a folder of any file system that Spark reads; none if there is no folder."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    files = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return [f.getPath().getName() for f in files.listStatus(folder)] if files.exists(folder) else []


class TableStore:
    """The tables under one folder, as their newest manifest lists them.

    ``marks`` are texts that runs leave for later ones, such as how far they
    have read their input.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder

    def version(self) -> int:
        """The number of the newest manifest that was written whole; 0 before the first."""
        numbers = sorted(children(self.spark, f"{self.folder}/manifests"), reverse=True)
        return next((int(n) for n in numbers if "_SUCCESS" in children(self.spark, f"{self.folder}/manifests/{n}")), 0)

    def manifest(self) -> dict:
        """``version``, ``marks`` and per table its key and folders, each with the part that it holds."""
        version = self.version()
        if not version:
            return {"version": 0, "marks": {}, "tables": {}}
        return json.loads(self.spark.read.text(f"{self.folder}/manifests/{version:08d}").first()["value"])

    def mark(self, name: str) -> str | None:
        return self.manifest()["marks"].get(name)

    def read(self, name: str) -> DataFrame | None:
        """A table's current rows, or None if no run has written it."""
        table = self.manifest()["tables"].get(name)
        return table and self._rows(table)

    def _rows(self, table: dict) -> DataFrame:
        folders, key = [f for _, f in table["folders"]], table["key"]
        if key is None or len(folders) == 1:
            return self.spark.read.option("mergeSchema", "false").parquet(*folders)
        parts = [self.spark.read.parquet(f).withColumn("_age", F.lit(-i)) for i, f in enumerate(folders)]
        rows = reduce(DataFrame.unionByName, parts)
        columns = [c for c in rows.columns if c not in (*key, "_age")]
        newest = rows.groupBy(*key).agg(F.min_by(F.struct(*columns), "_age").alias("_row"))
        return newest.select(*key, "_row.*").select(*[c for c in rows.columns if c != "_age"])

    def begin(self) -> Change:
        return Change(self)


class Change:
    """One run's additions; nothing is visible before ``publish``."""

    def __init__(self, store: TableStore):
        self.store, self.now = store, store.manifest()

    def _write(self, name: str, rows: DataFrame, by: str | None = None) -> list[list[str]]:
        path = f"{self.store.folder}/tables/{name}/{uuid.uuid4().hex}"
        if by is None:
            rows.write.parquet(path)
            return [["", path]]
        # The column itself stays in the files, so that a single folder is complete.
        dealt = rows.withColumn("_part", F.col(by).cast("string")).hint("rebalance", "_part")  # large parts get several files
        dealt.write.partitionBy("_part").parquet(path)
        parts = [p for p in children(self.store.spark, path) if p.startswith("_part=")]
        return [["" if "__HIVE_DEFAULT" in p else unquote(p.removeprefix("_part=")), f"{path}/{p}"] for p in parts]

    def append(self, name: str, rows: DataFrame, by: str | None = None) -> DataFrame:
        """Add rows to a table, a folder for each value of ``by``; returns them as written."""
        written, spark = self._write(name, rows, by), self.store.spark
        table = self.now["tables"].setdefault(name, {"key": None, "folders": []})
        if by or not table["folders"] or not spark.read.parquet(written[0][1]).isEmpty():
            table["folders"] += written
        return spark.read.schema(rows.schema).parquet(*[f for _, f in written]) if written else spark.createDataFrame([], rows.schema)

    def upsert(self, name: str, rows: DataFrame, key: list[str]) -> DataFrame:
        """Put rows with a unique key in the place of stored ones with that key; returns them as written.

        Only the new rows are written.  Readers take the newest row of each
        key; after some runs the table is written as one folder again.
        """
        written = self._write(name, rows)
        table = self.now["tables"].setdefault(name, {"key": key, "folders": []})
        table["folders"] += written
        if len(table["folders"]) > MOST_FOLDERS:
            table["folders"] = self._write(name, self.store._rows(table))
        return self.store.spark.read.schema(rows.schema).parquet(written[0][1])

    def replace_parts(self, name: str, by: str, keep: Callable[[str], bool | Column]) -> None:
        """Keep or drop whole parts, or write one anew with the rows for which a condition holds.

        Parts that stay keep their files.
        """
        table = self.now["tables"][name]
        kept, cut = [], []
        for part, folder in table["folders"]:
            condition = keep(part)
            if condition is True:
                kept.append([part, folder])
            elif condition is not False:
                cut.append(self.store.spark.read.parquet(folder).where(condition))
        table["folders"] = kept + (self._write(name, reduce(DataFrame.unionByName, cut), by) if cut else [])

    def read(self, name: str) -> DataFrame | None:
        """A table with this run's changes."""
        table = self.now["tables"].get(name)
        return table and self.store._rows(table)

    def mark(self, name: str, value: str) -> None:
        self.now["marks"][name] = value

    def publish(self) -> None:
        """Make the changes visible, all at once.

        Fails if another run has published since this one began.
        """
        if (newest := self.store.version()) != self.now["version"]:
            raise RuntimeError(f"version {newest} exists since this run began; begin again")
        # A manifest that a lost run left unfinished keeps its number.
        number = 1 + max(map(int, children(self.store.spark, f"{self.store.folder}/manifests")), default=0)
        text = self.store.spark.createDataFrame([(json.dumps(self.now | {"version": number}),)], "value string")
        text.coalesce(1).write.mode("error").text(f"{self.store.folder}/manifests/{number:08d}")
