"""All pairs of similar vectors, from products of 8-bit tiles with exact error bounds.

Vectors are scaled to length one and rounded to 8-bit integers. How far rounding
can move a product is known for each vector, so a pair whose rounded product stays
below the threshold by more than that is ruled out for certain. Only the others
are computed again from the original values in double precision. The work is a
grid of tiles, a task each; a tile reports sums per vector and a spanning forest
of its links, never the links themselves.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridcast.llm.components import smallest_reachable
from gridcast.llm.token_blocks import materialised

#: Vectors along the side of a tile, and of the strips in which its products are made.
TILE, STRIP = 4096, 512


def usable(vector: Column) -> Column:
    """Whether a vector has finite components only, and one that is not zero."""
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.coalesce(~bad & F.exists(vector, lambda x: x != 0), F.lit(False))


def rounded(unit: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """8-bit integers, scale and length of the rounding error of each unit vector."""
    scale = np.abs(unit).max(1) / 127
    q = np.rint(unit / scale[:, None]).astype(np.int8)
    return q, scale, np.linalg.norm(unit - q * scale[:, None], axis=1)


def tile_links(x: np.ndarray, y: np.ndarray, threshold: float):
    """For each row of ``x`` with links, its number and the linked rows of ``y``."""
    u, v = (m / np.linalg.norm(m, axis=1, keepdims=True) for m in (x, y))
    (q, s, e), (r, t, f) = rounded(u), rounded(v)
    kind = np.float32 if x.shape[1] * 127**2 < 2**24 else np.float64
    r = r.astype(kind).T
    for at in range(0, len(x), STRIP):
        own = slice(at, at + STRIP)
        product = q[own].astype(kind) @ r
        product *= t.astype(kind)
        floor = (threshold - 1e-5 - e[own] - (1 + e[own]) * f.max()) / s[own]
        row, column = np.nonzero(product >= floor[:, None].astype(kind))
        for i in range(0, len(row), 1 << 16):
            a, b = row[i:i + (1 << 16)] + at, column[i:i + (1 << 16)]
            linked = (u[a] * v[b]).sum(1) >= threshold
            a, b = a[linked], b[linked]
            cuts = np.flatnonzero(np.diff(a, prepend=-1))
            yield from zip(a[cuts].tolist(), np.split(b, cuts[1:]) if len(cuts) else [])


def linked_vectors(df: DataFrame, key: str = "vec_id", vector: str = "embedding", threshold: float = 0.9) -> DataFrame:
    """Link vectors whose cosine is at least ``threshold``, comparing all pairs.

    Returns ``key``, ``n_links`` (other rows linked directly, copies included),
    ``component_id`` (the smallest key reachable by links) and ``kept`` (whether it is
    the row's own). Equal vectors are compared once. Null or zero vectors and those
    with null or infinite components link with nothing. All vectors have one length.
    """
    rows = df.select(F.col(key).cast("bigint").alias("id"), F.when(usable(F.col(vector)), F.transform(
        vector, lambda x: x.cast("double") + 0.0)).alias("v"))
    distinct = materialised(rows.where("v is not null").groupBy("v").agg(F.min("id").alias("node"), F.count("*").alias("copies")))
    n_blocks = distinct.count() // TILE + 1

    def gather(block: tuple, g: pa.Table) -> pa.Table:
        v = np.asarray(g["v"].combine_chunks().flatten(), np.float64)
        return pa.table({"block": pa.array([block[0].as_py()], pa.int64()), "node": [g["node"].to_pylist()],
                         "copies": [g["copies"].to_pylist()], "v": pa.array([v.tobytes()], pa.binary())})

    blocks = materialised(distinct.withColumn("block", F.pmod(F.xxhash64("node"), F.lit(n_blocks))).groupBy("block").applyInArrow(
        gather, "block bigint, node array<bigint>, copies array<bigint>, v binary"))
    tiles = blocks.withColumn("with", F.explode(F.sequence(F.lit(0), F.lit(n_blocks - 1)))).withColumns(
        {"low": F.least("block", "with"), "high": F.greatest("block", "with")})

    def compare(g: pa.Table) -> pa.Table:
        part = {r["block"]: r for r in g.to_pylist()}
        low, high = g["low"][0].as_py(), g["high"][0].as_py()
        if low not in part or high not in part:
            return pa.table({"node": pa.array([], pa.int64()), "links": pa.array([], pa.int64()), "root": pa.array([], pa.int64())})
        x, y = ({"node": np.array(p["node"]), "copies": np.array(p["copies"]),
                 "v": np.frombuffer(p["v"]).reshape(len(p["node"]), -1)} for p in (part[low], part[high]))
        node = np.concatenate((x["node"], y["node"])) if low != high else x["node"]
        shift = len(x["node"]) if low != high else 0
        label, links = np.arange(len(node)), np.zeros(len(node), np.int64)
        for i, own in tile_links(x["v"], y["v"], threshold):
            if low == high:
                own = own[own != i]
            links[i] += y["copies"][own].sum()
            if shift:
                links[own + shift] += x["copies"][i]
            for other in set(label[own + shift].tolist()) - {label[i]}:
                label[label == max(other, label[i])] = min(other, label[i])
        at = np.flatnonzero((links > 0) | (label != np.arange(len(node))))
        return pa.table({"node": node[at], "links": links[at], "root": node[label[at]]})

    found = materialised(tiles.groupBy("low", "high").applyInArrow(compare, "node bigint, links bigint, root bigint"))
    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    roots = smallest_reachable(found.select(F.col("node").alias("a"), F.col("root").alias("b")))
    result = distinct.join(links, "node", "left").join(roots, "node", "left").select(
        F.col("v").alias("_v"), (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("root", "node").alias("component_id"))
    joined = rows.join(result, F.col("v") == F.col("_v"), "left")
    component = F.coalesce("component_id", "id")
    return joined.select(F.col("id").alias(key), F.coalesce("n_links", F.lit(0)).cast("bigint").alias("n_links"),
                         component.alias("component_id"), (component == F.col("id")).alias("kept"))
