"""Vector links and nearest-vector search against brute force, odd vectors included."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from gridcast.llm import quantised_links
from gridcast.llm.posting_lists import nearest_vectors
from gridcast.llm.quantised_links import linked_vectors

SCHEMA = "vec_id long, embedding array<float>, label int"


@pytest.fixture(scope="module")
def vectors():
    """Clustered vectors with exact copies, by their number."""
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(30, 16))
    x = (centres[rng.integers(0, 30, 900)] + rng.normal(scale=0.25, size=(900, 16))).astype(np.float32)
    x[800:850] = x[0]
    return x


@pytest.fixture(scope="module")
def table(spark, vectors):
    odd = [(-1, None, 0), (-2, [0.0] * 16, 0), (-3, [None] * 16, 0), (-4, [float("nan")] * 16, 0), (-5, [float("inf")] * 16, 0)]
    return spark.createDataFrame([(i, v.tolist(), 1) for i, v in enumerate(vectors)] + odd, SCHEMA).cache()


def test_links_equal_those_of_all_pairs(table, vectors, monkeypatch):
    monkeypatch.setattr(quantised_links, "TILE", 200)
    unit = vectors.astype(float) / np.linalg.norm(vectors.astype(float), axis=1, keepdims=True)
    linked = unit @ unit.T >= 0.9
    np.fill_diagonal(linked, False)
    root = np.arange(len(unit))
    while True:
        lower = np.minimum(root, np.where(linked, root[None], len(unit)).min(1))
        if (lower == root).all():
            break
        root = lower
    got = {r.vec_id: r for r in linked_vectors(table).collect()}
    assert len(got) == len(vectors) + 5
    assert all(got[-i].n_links == 0 and got[-i].component_id == -i and got[-i].kept for i in range(1, 6))
    assert [got[i].n_links for i in range(len(unit))] == linked.sum(1).tolist()
    assert [got[i].component_id for i in range(len(unit))] == root.tolist()


def test_search_finds_nearly_all_nearest_vectors(table, vectors):
    rows = nearest_vectors(table, F.col("vec_id") % 20 == 0, list_rows=50).orderBy("query_id", "rank").collect()
    hits = 0
    for q in range(0, len(vectors), 20):
        own = [r for r in rows if r.query_id == q]
        distance = np.sqrt(((vectors.astype(float) - vectors[q].astype(float)) ** 2).sum(1))
        assert [r.rank for r in own] == list(range(1, 11)) and q not in {r.vec_id for r in own}
        assert [(r.score, r.vec_id) for r in own] == sorted((r.score, r.vec_id) for r in own)
        assert np.allclose([r.score for r in own], distance[[r.vec_id for r in own]], rtol=1e-12)
        distance[q] = np.inf
        hits += sum(r.score <= np.sort(distance)[9] + 1e-12 for r in own)
    assert hits >= 0.9 * len(rows)


def test_search_finds_nearly_all_nearest_of_many_lists(spark):
    """Without clusters, near vectors are spread over far more lists than there are near vectors."""
    x = np.random.default_rng(1).normal(size=(20_000, 48))
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    df = spark.createDataFrame(pd.DataFrame({"vec_id": range(len(x)), "embedding": x.tolist()}))
    found = nearest_vectors(df, F.col("vec_id") % 200 == 0, list_rows=10).toPandas().groupby("query_id")["vec_id"].agg(set)
    likeness = x[::200] @ x.T
    likeness[np.arange(100), np.arange(0, len(x), 200)] = -1
    nearest = np.argsort(-likeness, axis=1)[:, :10]
    assert sum(len(found[200 * i] & set(near)) for i, near in enumerate(nearest.tolist())) >= 0.9 * nearest.size


def test_few_or_no_vectors(spark):
    few = spark.createDataFrame([(0, [1.0, 0.0], 0), (1, [0.0, 1.0], 0), (2, [1.0, 0.0], 0)], SCHEMA)
    assert [(r.query_id, r.rank, r.vec_id) for r in nearest_vectors(few, F.col("vec_id") == 0).orderBy("rank").collect()] == [
        (0, 1, 2), (0, 2, 1)]
    nothing = spark.createDataFrame([], SCHEMA)
    assert nearest_vectors(nothing, F.lit(True)).collect() == [] and linked_vectors(nothing).collect() == []
