"""Learned text vectors: related articles lie closer than with hashed words, and later texts get vectors, too."""

from __future__ import annotations

import numpy as np
from helpers import data_path

from quire.operators.latent import _strongest_directions, text_vectors, train_text_vectors
from quire.plans import articles, vectors


def agreement(embeddings: dict, domains: dict) -> float:
    """How much more often the ten nearest share an article's domain than any two articles do, from 0 to 1."""
    names = [i for i in embeddings if embeddings[i] is not None and domains.get(i)]
    matrix, labels = np.array([embeddings[i] for i in names]), np.array([domains[i] for i in names])
    scores = matrix @ matrix.T
    np.fill_diagonal(scores, -np.inf)
    near = np.argsort(-scores, axis=1)[:, :10]
    same = labels[:, None] == labels[None, :]
    np.fill_diagonal(same, False)
    at_random = same.sum() / (len(names) * (len(names) - 1))
    return (np.take_along_axis(same, near, 1).mean() - at_random) / (1 - at_random)


def test_articles_of_one_domain_lie_close(spark):
    root = data_path("sf0.1")
    found = vectors.learned_text_vectors(spark, root).collect()
    silver = articles.silver_rows(spark, root).select("id", "source", "domain").collect()
    domains = {r["id"]: r["domain"] for r in silver if r["source"] == "arxiv"}
    assert {r["article_id"] for r in found} == {r["id"] for r in silver} and len(found) == len(silver)
    for r in found:
        assert r["embedding"] is None or (len(r["embedding"]) == 64 and abs(np.linalg.norm(r["embedding"]) - 1) < 1e-4)
    learned = agreement({r["article_id"]: r["embedding"] for r in found}, domains)
    hashed = {r["id"]: r["embedding"] for r in vectors.article_embedding(spark, root).collect()}
    print("agreement", learned, agreement(hashed, domains))
    assert learned >= 2 / 3 and learned > agreement(hashed, domains)


def test_later_texts_get_vectors_without_training(spark):
    texts = [("a", "gene therapy trial"), ("b", "Therapy of a gene"), ("c", "neural network model"), ("d", "network model"), ("e", "unique words"), ("f", None)]
    model = train_text_vectors(spark.createDataFrame(texts, "id string, text string"))
    later = [*texts, ("g", "GENE THERAPY TRIAL"), ("h", "a network thing")]
    found = {r["id"]: r["embedding"] for r in text_vectors(spark.createDataFrame(later, "id string, text string"), model).collect()}
    assert found["e"] is None and found["f"] is None
    assert np.allclose(found["a"], found["g"], atol=1e-4)
    assert np.dot(found["h"], found["c"]) > 0.9 > 0.1 > abs(np.dot(found["h"], found["a"]))


def test_training_reads_the_texts_a_fixed_number_of_times(spark):
    # Made-up texts of random words, more of them than the vectors have values.
    rng = np.random.default_rng(3)
    texts = [(str(i), " ".join(f"word{w}" for w in rng.zipf(1.3, 30) % 300)) for i in range(200)]
    spark.sparkContext.setJobGroup("train", "train")
    train_text_vectors(spark.createDataFrame(texts, "id string, text string"))
    jobs = spark.sparkContext.statusTracker().getJobIdsForGroup("train")
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert 0 < len(jobs) < 80


def test_directions_are_the_strongest_singular_vectors(spark):
    rng = np.random.default_rng(4)
    dense = rng.normal(size=(60, 40)) * np.geomspace(1, 0.01, 40)
    rows = [(list(range(40)), row.tolist()) for row in dense]
    found = _strongest_directions(spark.createDataFrame(rows, "bucket array<int>, x array<double>"), 5)[:40]
    wanted = np.linalg.svd(dense)[2][:5].T
    assert np.allclose(np.abs((found * wanted).sum(0)), 1, atol=1e-9)
