"""Centroid clustering in whole numbers, with Orchard's search for the nearest centroid.

Every centroid keeps the others in a list, nearest first. A vector walks the list of
the best centroid known so far and jumps to the list of any closer one it meets. It
may stop at the first centroid that lies more than twice its own distance away: by
the triangle inequality neither that one nor any behind it can be as near. Components
are scaled and rounded down to whole numbers, so sums, means and distances are exact
and do not depend on how the rows are spread over tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridcast.llm.token_blocks import materialised

#: Components of this size or more would overflow 64-bit squared distances.
LARGEST = 65_536


@dataclass
class CentroidLists:
    """Centroids (one row each, whole numbers) and, for each, the others by distance."""

    centroids: np.ndarray

    def __post_init__(self) -> None:
        c = self.centroids
        apart = np.stack([((c - one) ** 2).sum(1) for one in c])
        np.fill_diagonal(apart, -1)
        self.others = np.argsort(apart, axis=1, kind="stable")[:, 1:]
        self.gaps = np.take_along_axis(apart, self.others, 1)

    def nearest(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number of each row's nearest centroid (the smaller of two equally near) and the squared distance."""
        c, n = self.centroids, len(x)
        best, place = np.zeros(n, np.int64), np.zeros(n, np.int64)
        distance = ((x - c[0]) ** 2).sum(1)
        visited = np.zeros((n, len(c)), bool)
        visited[:, 0] = True
        walking = np.arange(n if len(c) > 1 else 0)
        while len(walking):
            walking = walking[self.gaps[best[walking], place[walking]] <= 4 * distance[walking]]
            met = self.others[best[walking], place[walking]]
            place[walking] += 1
            new = ~visited[walking, met]
            row, met = walking[new], met[new]
            visited[row, met] = True
            there = ((x[row] - c[met]) ** 2).sum(1)
            closer = (there < distance[row]) | (there == distance[row]) & (met < best[row])
            row = row[closer]
            best[row], distance[row], place[row] = met[closer], there[closer], 0
            walking = walking[place[walking] < len(c) - 1]
        return best, distance


def _complete(vector: Column, dimensions: int) -> Column:
    out = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) >= LARGEST))
    return F.coalesce((F.size(vector) == dimensions) & ~out, F.lit(False))


def _whole(vectors: pa.Array, dimensions: int, scale: int) -> np.ndarray:
    x = np.asarray(vectors.flatten(), np.float64).reshape(-1, dimensions)
    return np.floor(x * scale).astype(np.int64)


def cluster_vectors(df: DataFrame, k: int = 8, rounds: int = 10, key: str = "vec_id", vector: str = "embedding",
                    dimensions: int = 64, scale: int = 1024, seed: int = 3) -> DataFrame:
    """Assign every vector to one of ``k`` centroids, improved over ``rounds`` rounds.

    Components are multiplied by ``scale`` and rounded down. The vectors whose keys
    have the smallest seeded SHA-256 are the first centroids. A round moves each
    centroid to the mean of its vectors, rounded down; one without vectors stays.

    Returns ``key``, ``cluster`` (from 0), ``distance`` (squared), ``cluster_inertia`` and
    ``inertia`` (distances added up over the cluster and over all) and ``centroid``.
    Other columns are left out, so none can clash. Vectors that are null, do not have
    ``dimensions`` components, or hold one that is null, not finite or beyond
    ±``LARGEST`` give no row. Repeated rows are vectors of their own. With fewer than
    ``k`` vectors each starts a cluster, and an empty table gives no rows.

    Each round reads ``df`` again and sends one sum per task, centroid and component.
    """
    spark = df.sparkSession
    rows = df.where(_complete(F.col(vector), dimensions)).select(F.col(key).alias("id"), F.col(vector).alias("v"))
    drawn = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256)
    first = rows.orderBy(drawn, "v").limit(k).select("v").toArrow()["v"].combine_chunks()
    schema = f"{key} {df.schema[key].dataType.simpleString()}, cluster int, distance bigint"
    if not len(first):
        return spark.createDataFrame([], f"{schema}, cluster_inertia bigint, inertia bigint, centroid array<bigint>")
    centroids = _whole(first, dimensions, scale)

    for _ in range(rounds):
        lists = spark.sparkContext.broadcast(CentroidLists(centroids))

        def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = np.zeros((len(lists.value.centroids), dimensions + 1), np.int64)
            for batch in batches:
                x = _whole(batch["v"], dimensions, scale)
                np.add.at(total, lists.value.nearest(x)[0], np.column_stack([x, np.ones(len(x), np.int64)]))
            yield pa.RecordBatch.from_arrays([pa.array(range(len(total))), pa.array(total.tolist(), pa.list_(pa.int64()))],
                                             names=["cluster", "total"])

        parts = rows.select("v").mapInArrow(add_up, "cluster bigint, total array<bigint>")
        sums = np.zeros((len(centroids), dimensions + 1), np.int64)
        for r in parts.select("cluster", F.posexplode("total").alias("at", "x")).groupBy("cluster", "at").agg(F.sum("x")).collect():
            sums[r[0], r[1]] = r[2]
        full = sums[:, -1] > 0
        centroids = np.where(full[:, None], sums[:, :-1] // np.maximum(sums[:, -1:], 1), centroids)

    lists = spark.sparkContext.broadcast(CentroidLists(centroids))

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cluster, distance = lists.value.nearest(_whole(batch["v"], dimensions, scale))
            yield pa.RecordBatch.from_arrays([batch["id"], pa.array(cluster.astype(np.int32)), pa.array(distance)],
                                             names=[key, "cluster", "distance"])

    assigned = materialised(rows.mapInArrow(assign, schema))
    inertia = dict(assigned.groupBy("cluster").agg(F.sum("distance")).collect())
    clusters = spark.createDataFrame(
        [(c, d, sum(inertia.values()), centroids[c].tolist()) for c, d in inertia.items()],
        "cluster int, cluster_inertia bigint, inertia bigint, centroid array<bigint>")
    return assigned.join(F.broadcast(clusters), "cluster").select(key, "cluster", "distance", "cluster_inertia", "inertia", "centroid")
