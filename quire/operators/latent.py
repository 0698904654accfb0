"""Text vectors learned from the texts themselves, by a low-rank factorisation.

Articles and terms form a sparse matrix of TF-IDF weights.  Its strongest
singular directions bring together terms that occur with the same other terms,
so articles on one subject lie close even where they share few words.  The
model is a table of terms with their weights and loadings; later texts get
vectors from it without new training.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quire.functions.text import STOP_WORDS, WORD, words
from quire.session import run_dir

BUCKETS = 1 << 15  # terms are hashed into so many columns, which bounds the model
TINY = 1e-6  # share of a fixed random direction, for texts that no learned one covers

PASSES = 8  # times that the factorisation reads the rows
ROWS_AT_ONCE = 128
SUMMED_AT_ONCE = 512  # buckets whose sums are sent as one row


def _term_counts(texts: DataFrame) -> DataFrame:
    """(id, bucket, weight) with damped counts of the terms of ``texts(id, text)``."""
    terms = texts.select("id", F.explode(words(F.col("text"), WORD)).alias("term")).where(
        (F.length("term") >= 2) & ~F.col("term").isin(*STOP_WORDS))
    bucket = F.pmod(F.xxhash64("term"), F.lit(BUCKETS)).cast("int").alias("bucket")
    return terms.groupBy("id", bucket).agg((1 + F.log(F.count(F.lit(1)).cast("double"))).alias("weight"))


def _correlated(matrix: DataFrame, basis: np.ndarray) -> np.ndarray:
    """The product of the matrix of ``(bucket, x)`` rows, transposed, with itself and ``basis``."""
    shared = matrix.sparkSession.sparkContext.broadcast(basis)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = shared.value
        total = np.zeros_like(own)
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS_AT_ONCE):
                part = batch.slice(at, ROWS_AT_ONCE)
                bucket, x = (part.column(c).flatten().to_numpy() for c in ("bucket", "x"))
                sizes = part.column("bucket").value_lengths().to_numpy()
                products = np.add.reduceat(own[bucket] * x[:, None], np.cumsum(sizes) - sizes)
                order = np.argsort(bucket, kind="stable")
                found, first = np.unique(bucket[order], return_index=True)
                row = np.repeat(np.arange(len(sizes)), sizes)[order]
                total[found] += np.add.reduceat(products[row] * x[order, None], first)
        parts = total.reshape(BUCKETS // SUMMED_AT_ONCE, -1)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(parts), dtype=np.int32)), pa.array(list(parts))], ["place", "part"])

    parts = matrix.mapInArrow(run, "place int, part array<double>")
    sums = parts.groupBy("place").agg(vector_to_array(Summarizer.sum(array_to_vector("part"))).alias("total")).orderBy("place").toArrow()
    out = sums["total"].combine_chunks().flatten().to_numpy().reshape(basis.shape)
    shared.destroy()
    return out


def _strongest_directions(matrix: DataFrame, dims: int) -> np.ndarray:
    """The strongest right singular vectors, as columns, by a block Lanczos iteration of ``PASSES`` steps at most."""
    block = np.linalg.qr(np.random.default_rng(1).normal(size=(BUCKETS, dims)))[0]
    basis, images = np.zeros((BUCKETS, 0)), np.zeros((BUCKETS, 0))
    for _ in range(PASSES):
        image = _correlated(matrix, block)
        basis, images = np.hstack([basis, block]), np.hstack([images, image])
        rest, size, _ = np.linalg.svd(image - basis @ (basis.T @ image), full_matrices=False)
        rest = rest[:, size > 1e-9 * np.linalg.norm(images, axis=0).max()]  # below that are rounding errors
        if not rest.shape[1]:
            break
        block = np.linalg.qr(rest - basis @ (basis.T @ rest))[0]
    small = basis.T @ images
    strength, turned = np.linalg.eigh((small + small.T) / 2)
    kept = np.argsort(-strength)[:dims]
    return basis @ turned[:, kept[strength[kept] > 1e-12 * strength.max()]]


def train_text_vectors(texts: DataFrame, dims: int = 64) -> DataFrame:
    """The model ``(bucket, idf, loadings)`` of all ``texts(id, text)``.

    Only terms of two texts or more take part.  The factorisation reads the
    distributed rows a few times only, however many there are, and
    multiplies them with ``dims`` vectors of ``BUCKETS`` numbers at once.
    """
    spark = texts.sparkSession

    def stored(df: DataFrame, name: str) -> DataFrame:
        path = run_dir(spark, name)
        df.write.parquet(path)
        return spark.read.schema(df.schema).parquet(path)

    counts = stored(_term_counts(texts), "term_counts")
    total = counts.select("id").distinct().count()
    idf = stored(counts.groupBy("bucket").agg(F.count(F.lit(1)).alias("df")).where("df > 1").select(
        "bucket", F.log((F.lit(total) + 1.0) / F.col("df")).alias("idf")), "term_rarity")
    weighted = counts.join(idf, "bucket").select("id", "bucket", (F.col("weight") * F.col("idf")).alias("x"))
    rows = weighted.groupBy("id").agg(F.sort_array(F.collect_list(F.struct("bucket", "x"))).alias("row"), F.sqrt(F.sum(F.col("x") ** 2)).alias("norm")).where("norm > 0")
    matrix = stored(rows.select("row.bucket", F.transform("row.x", lambda x: x / F.col("norm")).alias("x")), "term_matrix")
    loadings = _strongest_directions(matrix, min(dims, max(1, total - 1))) if not matrix.isEmpty() else np.zeros((BUCKETS, 0))
    random = np.random.default_rng(0).normal(size=(BUCKETS, dims)) * TINY
    random[:, :loadings.shape[1]] += loadings
    model = spark.createDataFrame([(i, row.tolist()) for i, row in enumerate(random)], "bucket int, loadings array<double>").join(idf, "bucket")
    return model.select("bucket", "idf", "loadings")


def text_vectors(texts: DataFrame, model: DataFrame) -> DataFrame:
    """(id, embedding) of unit length; null for a text that has no term of the model."""
    part = F.transform("loadings", lambda x: x * F.col("weight") * F.col("idf"))
    sums = _term_counts(texts).join(model, "bucket").groupBy("id").agg(vector_to_array(Summarizer.sum(array_to_vector(part))).alias("total"))
    norm = F.sqrt(F.aggregate("total", F.lit(0.0), lambda a, x: a + x * x))
    unit = sums.withColumn("norm", norm).select("id", F.when(F.col("norm") > 0, F.transform("total", lambda x: (x / F.col("norm")).cast("float"))).alias("embedding"))
    return texts.select("id").join(unit, "id", "left")


cloudpickle.register_pickle_by_value(sys.modules[__name__])
