"""Nearest neighbours from balanced posting lists.

Centroids come from halving a bounded sample again and again, so lists are about
equally long. A graph of near centroids, small enough for every task's memory,
finds the lists closest to a vector. Vectors near a boundary are stored in several
lists, and a query reads the lists whose centroids are not much farther than its
nearest one. The more lists there are, the more a query may read: near vectors are
then spread over more of them. Distances are then computed from the original vectors.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridcast.llm.quantised_links import usable
from gridcast.llm.token_blocks import materialised

#: Vectors in one piece of a posting list; longer lists are searched in several tasks.
PIECE_ROWS = 8192


def balanced_centroids(sample: np.ndarray, n_lists: int, seed: int = 17) -> np.ndarray:
    """Centroids of ``n_lists`` equal parts: the largest part is halved along the line between two means."""
    rng, parts = np.random.default_rng(seed), [sample]
    while len(parts) < n_lists:
        k = max(range(len(parts)), key=lambda i: len(parts[i]))
        part = parts.pop(k)
        if len(part) < 2:
            parts.append(part)
            break
        a, b = part[rng.choice(len(part), 2, replace=False)]
        for _ in range(5):
            side = part @ (a - b)
            high = side > np.median(side)
            if not high.any() or high.all():
                break
            a, b = part[high].mean(0), part[~high].mean(0)
        order = np.argsort(part @ (a - b), kind="stable")
        parts += [part[order[:len(part) // 2]], part[order[len(part) // 2:]]]
    return np.stack([p.mean(0) for p in parts])


@dataclass
class CentroidGraph:
    """Centroids, each joined to its nearest ones and to a few random ones."""

    centroids: np.ndarray
    degree: int = 16

    def __post_init__(self) -> None:
        c, n = self.centroids, len(self.centroids)
        self.square = (c ** 2).sum(1)
        near = [np.argsort(self.square - 2 * c[i] @ c.T, kind="stable")[1:self.degree + 1] for i in range(n)]
        far = np.random.default_rng(n).integers(0, n, (n, 4))
        self.joined = np.column_stack([np.stack(near), far]) if n > 1 else np.zeros((1, 1), np.int64)

    def nearest(self, x: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
        """For each row, up to ``width`` centroids and distances, nearest first; unused places are infinitely far.

        All searches walk the graph at once: each keeps its best ``width``
        centroids and looks at their neighbours until nothing better turns up.
        Where that would look at as many centroids as there are, all are compared.
        """
        n = len(self.centroids)
        width = min(width, n)
        if width * self.joined.shape[1] >= n:
            d = self.square - 2 * x @ self.centroids.T
            best = np.argsort(d, axis=1, kind="stable")[:, :width]
            return best, np.sqrt(np.maximum(np.take_along_axis(d, best, 1) + (x ** 2).sum(1)[:, None], 0))
        best = np.tile(np.linspace(0, n - 1, width).astype(np.int64), (len(x), 1))
        before = -1.0
        while True:
            pool = np.sort(np.concatenate((best, self.joined[best].reshape(len(x), -1)), axis=1), axis=1)
            d = self.square[pool] - 2 * np.take_along_axis(x @ self.centroids.T, pool, 1) if n <= 1024 else (
                self.square[pool] - 2 * np.einsum("nd,nkd->nk", x, self.centroids[pool]))
            d[:, 1:][pool[:, 1:] == pool[:, :-1]] = np.inf
            order = np.argsort(d, axis=1, kind="stable")[:, :width]
            best, d = np.take_along_axis(pool, order, 1), np.take_along_axis(d, order, 1)
            now = d[np.isfinite(d)].sum()
            if now == before:
                return best, np.sqrt(np.maximum(d + (x ** 2).sum(1)[:, None], 0))
            before = now


def nearest_vectors(df: DataFrame, is_query: Column, key: str = "vec_id", vector: str = "embedding", k: int = 10,
                    sample: int = 20_000, list_rows: int = 1024, most_lists: int = 4096, replicas: int = 4,
                    store_ratio: float = 1.15, probes: int = 64, search_ratio: float = 1.4, seed: int = 17) -> DataFrame:
    """The ``k`` nearest other rows found for each query row, by Euclidean distance.

    Centroids are fitted on about ``sample`` rows, or 16 for each list if that is
    more; every row is stored, in up to ``replicas`` lists whose centroids are within
    ``store_ratio`` of its nearest. A query reads up to ``probes`` lists within
    ``search_ratio``, or four times the square root of their number if that is more. Returns
    ``query_id``, ``rank`` (from 1; ties to the smaller key), ``vec_id`` and
    ``score``, the distance in double precision. Null or zero vectors and those with
    null or infinite components take no part.
    """
    rows = materialised(df.where(usable(F.col(vector))).select(
        F.col(key).cast("bigint").alias("id"), F.col(vector).cast("array<double>").alias("v"), is_query.alias("q")))
    n = rows.count()
    result = "query_id bigint, rank int, vec_id bigint, score double"
    if not n:
        return df.sparkSession.createDataFrame([], result)
    n_lists = min(n // list_rows + 1, most_lists)
    sample, probes = max(sample, 16 * n_lists), max(probes, 4 * math.isqrt(n_lists))
    luck = F.xxhash64(F.lit(seed), "id") / 2.0**64 + 0.5
    drawn = np.stack(rows.where(luck < sample / n).orderBy("id").toPandas()["v"] if n > 100 else rows.toPandas()["v"])
    graph = df.sparkSession.sparkContext.broadcast(
        CentroidGraph(balanced_centroids(drawn, n_lists, seed)))

    def assign(width: int, ratio: float):
        step = max(min(1024, 65_536 // width), 1)

        def fn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for at in range(0, batch.num_rows, step):
                    part = batch.slice(at, step)
                    x = np.asarray(part["v"].flatten()).reshape(part.num_rows, -1)
                    best, d = graph.value.nearest(x, width)
                    row, place = np.nonzero(d <= ratio * d[:, :1] + 1e-12)
                    yield pa.RecordBatch.from_arrays([pa.array(best[row, place]), part["id"].take(pa.array(row)),
                                                      part["v"].take(pa.array(row))], names=["list", "id", "v"])
        return fn

    schema = "list bigint, id bigint, v array<double>"
    stored = materialised(rows.select("id", "v").mapInArrow(assign(replicas, store_ratio), schema))
    pieces = stored.groupBy("list").agg(F.ceil(F.count(F.lit(1)) / PIECE_ROWS).alias("pieces"))
    lists = stored.join(F.broadcast(pieces), "list").withColumn("piece", F.pmod(F.xxhash64("id"), "pieces")).drop("pieces")
    asked = rows.where("q").select("id", "v").mapInArrow(assign(probes, search_ratio), schema).join(
        F.broadcast(pieces), "list").withColumn("piece", F.explode(F.sequence(F.lit(0), F.col("pieces") - 1))).drop("pieces")

    def search(queries: pa.Table, there: pa.Table) -> pa.Table:
        out = []
        if queries.num_rows and there.num_rows:
            q, x = (np.asarray(t["v"].combine_chunks().flatten()).reshape(t.num_rows, -1) for t in (queries, there))
            qid, xid = np.asarray(queries["id"]), np.asarray(there["id"])
            order = np.argsort(xid)
            x, xid, square = x[order], xid[order], (x[order] ** 2).sum(1)
            for i, one in enumerate(q):
                rough = square - 2 * x @ one
                rough[xid == qid[i]] = np.inf
                bound = np.partition(rough, k - 1)[k - 1] if len(rough) > k else np.inf
                near = np.flatnonzero((rough <= bound + 1e-9 * (abs(bound) + one @ one + 1)) & np.isfinite(rough))
                exact = np.sqrt(((x[near] - one) ** 2).sum(1))
                best = np.argsort(exact, kind="stable")[:k]
                out += zip([int(qid[i])] * len(best), xid[near[best]].tolist(), exact[best].tolist())
        a, b, c = zip(*out) if out else ((), (), ())
        return pa.table({"query_id": pa.array(a, pa.int64()), "vec_id": pa.array(b, pa.int64()), "score": pa.array(c, pa.float64())})

    found = asked.groupBy("list", "piece").cogroup(lists.groupBy("list", "piece")).applyInArrow(
        search, "query_id bigint, vec_id bigint, score double")
    nearest = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return found.distinct().withColumn("rank", F.row_number().over(nearest)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")
