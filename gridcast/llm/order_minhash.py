"""Near-duplicate documents by order min-hash and banded alignment.

A text is seen as its runs of five words, each labelled with how often it came
before. A sketch takes the runs with the smallest seeded hashes and keeps them in
text order, so two texts share it if they share those runs *and* their order: it
follows the edit distance, not only the vocabulary. Texts that share a sketch are
compared by aligning their common runs within a band around the diagonal.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator
from functools import reduce
from operator import add, and_

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridcast.llm.components import smallest_reachable
from gridcast.llm.token_blocks import materialised, mixed, window_hashes, word_hashes
from gridcast.llm.words import prepared, slices, split_words

#: Sketches per text, and word runs per sketch.
SKETCHES, RUNS = 12, 2
#: 64-bit numbers in the bitmap of a text's differences from a centre.
LONGS = 16
_STEP = np.uint64(0x9E3779B97F4A7C15)


def labelled_runs(h: np.ndarray, doc: np.ndarray, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Keys of all runs of ``words`` words inside one document, and their documents.

    The second occurrence of a run in a document has another key than the first.
    """
    run = window_hashes(h, words)
    whole = doc[:len(run)] == doc[words - 1:] if len(run) else np.empty(0, bool)
    run, doc = run[whole], doc[:len(whole)][whole]
    order = np.lexsort((np.arange(len(run)), run, doc))
    new = np.ones(len(run), bool)
    new[1:] = (run[order][1:] != run[order][:-1]) | (doc[order][1:] != doc[order][:-1])
    at = np.arange(len(run))
    label = np.empty(len(run), np.uint64)
    label[order] = (at - np.maximum.accumulate(np.where(new, at, 0))).astype(np.uint64)
    return mixed(run + label * _STEP), doc


def sketches(keys: np.ndarray, doc: np.ndarray, n_docs: int) -> np.ndarray:
    """``SKETCHES`` hashes for each document: its smallest runs under a seed, in text order. 0 without runs."""
    out = np.zeros((n_docs, SKETCHES), np.uint64)
    cuts = np.flatnonzero(np.diff(doc, prepend=-1))
    if not len(cuts):
        return out
    count = np.diff(cuts, append=len(doc))
    most = np.uint64(2**64 - 1)
    for k in range(SKETCHES):
        value = mixed(keys ^ mixed(np.array([k + 1], np.uint64) * _STEP))
        chosen = np.zeros(len(keys), bool)
        for _ in range(RUNS):
            smallest = np.repeat(np.minimum.reduceat(value, cuts), count)
            now = (value == smallest) & (value != most)
            chosen |= now
            value[now] = most
        at = np.flatnonzero(chosen)
        first = np.flatnonzero(np.diff(doc[at], prepend=-1))
        place = (np.arange(len(at)) - np.repeat(first, np.diff(first, append=len(at)))).astype(np.uint64)
        out[doc[cuts], k] = mixed(np.add.reduceat(mixed(keys[at] + place * _STEP), first) + np.uint64(k))
    return out


def aligned_similarity(x: np.ndarray, y: np.ndarray, threshold: float) -> float:
    """Shared share of two texts' word runs, aligned in order.

    ``x`` and ``y`` are the keys of their labelled runs. The alignment is the
    longest chain of common runs that rises in both texts. A pair that reaches
    ``threshold`` shifts by no more than the runs one text may have over the other,
    so only common runs in that band around the diagonal take part.
    """
    _, i, j = np.intersect1d(x, y, assume_unique=True, return_indices=True)
    near = np.abs(i - j) <= (1 / threshold - 1) * max(len(x), len(y)) + 1
    order = np.argsort(i[near])
    j = j[near][order]
    if len(j) < 2 or (np.diff(j) > 0).all():
        chain = len(j)
    else:
        tails: list[int] = []
        for p in j.tolist():
            k = bisect_left(tails, p)
            tails[k:k + 1] = [p]
        chain = len(tails)
    return chain / max(len(x) + len(y) - chain, 1)


def difference(x: np.ndarray, y: np.ndarray) -> tuple[int, int, bytes]:
    """How many runs two texts share, and a bitmap of the runs that only one of them has.

    The number between them says how many of those runs fell on a bit already set.
    """
    only = np.setxor1d(x, y, assume_unique=True)
    bits = np.zeros(64 * LONGS, np.uint8)
    bits[only % np.uint64(len(bits))] = 1
    return (len(x) + len(y) - len(only)) // 2, len(only) - int(bits.sum()), np.packbits(bits).tobytes()


def most_shared() -> Column:
    """Bits set in both bitmaps of a pair."""
    return reduce(add, (F.bit_count(F.col(f"bits.b{k}").bitwiseAND(F.col(f"other_bits.b{k}"))) for k in range(LONGS)))


def near_duplicates(df: DataFrame, key: str = "doc_id", text: str = "text", words: int = 5,
                    threshold: float = 0.8) -> DataFrame:
    """Group documents whose texts are near copies, directly or through others.

    Two texts are linked if at least ``threshold`` of their labelled runs of
    ``words`` words agree in order. Equal word sequences are one text from the
    start. Texts that share a sketch are first compared with one text among them,
    the centre: the one that shares sketches with most texts. That joins most
    copies of a large group, and copies already in one class are never paired.
    For two texts of different classes, what each shares with the centre and the
    differences from it that both have bound the runs they can have in common; they
    are compared only if that bound reaches ``threshold``, and once however many
    sketches they share. No group is cut or skipped.

    Returns the rows of ``df`` with ``class_id`` (the smallest key of the group) and
    ``kept`` (whether the row has that key), replacing columns so named. Null or
    empty texts and texts of white space match nothing. A text shorter than
    ``words`` matches equal texts only. Rows that repeat a key are one document. A
    row without a key is kept, with a null ``class_id``.
    """
    df = df.drop("class_id", "kept")

    def sketched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Workers idle during the joins that follow: what an earlier job prepared in them would take memory all the while.
        prepared.cache_clear()
        for batch in batches:
            for i, j in slices(batch["text"], 6 << 20):
                found, lengths = split_words(batch["text"].slice(i, j - i))
                coded = found.dictionary_encode()
                h = word_hashes(coded.dictionary)[np.asarray(coded.indices)]
                doc = np.repeat(np.arange(j - i), lengths)
                place = np.arange(len(h)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
                total = np.zeros(j - i, np.uint64)
                full = lengths > 0
                if full.any():
                    total[full] = mixed(np.add.reduceat(mixed(h + place.astype(np.uint64) * _STEP),
                                                        (np.cumsum(lengths) - lengths)[full]))
                keys, of = labelled_runs(h, doc, words)
                s = sketches(keys, of, j - i).view(np.int64)
                n = np.bincount(of, minlength=j - i)
                yield pa.RecordBatch.from_arrays([
                    batch["id"].slice(i, j - i), pa.array(total.view(np.int64), mask=~full), pa.array(n),
                    pa.ListArray.from_arrays(pa.array(np.concatenate(([0], np.cumsum((n > 0) * SKETCHES))).astype(np.int32)),
                                             pa.array(s[n > 0].ravel()))], names=["id", "node", "n", "sketches"])

    id_type = df.schema[key].dataType.simpleString()
    source = df.select(F.col(key).alias("id"), F.col(text).alias("text"))
    signed = materialised(source.mapInArrow(sketched, f"id {id_type}, node bigint, n bigint, sketches array<bigint>"))
    texts = signed.where("node is not null and id is not null").groupBy("node").agg(
        F.min("id").alias("id"), F.first("n").alias("n"), F.first("sketches").alias("sketches"))
    members = materialised(texts.select("node", "id", "n", F.posexplode("sketches").alias("place", "bucket")))
    sizes = members.groupBy("bucket").agg(F.count(F.lit(1)).alias("size")).where("size > 1")
    shared = members.join(sizes, "bucket")
    typical = shared.groupBy("node").agg(F.sum("size").alias("met"))
    shared = materialised(shared.drop("size").join(typical, "node"))
    centres = shared.groupBy("bucket").agg(F.max(F.struct("met", "node")).getField("node").alias("centre"))
    shared = shared.join(centres, "bucket")

    def coded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, j in slices(batch["text"], 6 << 20):
                found, lengths = split_words(batch["text"].slice(i, j - i))
                d = found.dictionary_encode()
                h = (word_hashes(d.dictionary) >> np.uint64(32)).astype(np.uint32)[np.asarray(d.indices)]
                ends = np.cumsum(lengths).tolist()
                yield pa.RecordBatch.from_arrays([batch["node"].slice(i, j - i), pa.array(
                    [h[a:b].tobytes() for a, b in zip([0, *ends], ends)], pa.binary())], names=["node", "words"])

    wanted = shared.select("node", "id").distinct()
    sequences = materialised(source.join(wanted, "id").select("node", "text").dropDuplicates(["node"]).mapInArrow(
        coded, "node bigint, words binary"))

    def runs(texts: pa.Array) -> Iterator[np.ndarray]:
        for t in texts:
            h = np.frombuffer(t.as_py(), np.uint32).astype(np.uint64)
            yield labelled_runs(h, np.zeros(len(h), np.int64), min(words, len(h)))[0]

    bitmap = [f"b{k}" for k in range(LONGS)]

    def with_centre(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            got = [(aligned_similarity(x, y, threshold), len(x), *difference(x, y))
                   for x, y in zip(runs(batch["x"]), runs(batch["y"]))]
            aligned, size, common, hidden, bits = zip(*got) if got else ([], [], [], [], [])
            yield pa.RecordBatch.from_arrays(
                [batch["a"], batch["b"], pa.array(aligned, pa.float64()), pa.array(size, pa.int64()),
                 pa.array(common, pa.int64()), pa.array(hidden, pa.int64()),
                 pa.StructArray.from_arrays(
                     [pa.array(c) for c in np.frombuffer(b"".join(bits), np.int64).reshape(-1, LONGS).T], bitmap)],
                names=["a", "b", "aligned", "centre_n", "common", "hidden", "bits"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            got = [aligned_similarity(x, y, threshold) for x, y in zip(runs(batch["x"]), runs(batch["y"]))]
            yield pa.RecordBatch.from_arrays([batch["a"], batch["b"], pa.array(got, pa.float64())], names=["a", "b", "aligned"])

    def side_by_side(pairs: DataFrame) -> DataFrame:
        left = sequences.select(F.col("node").alias("a"), F.col("words").alias("x"))
        right = sequences.select(F.col("node").alias("b"), F.col("words").alias("y"))
        return pairs.join(right, "b").join(left, "a").select("a", "b", "x", "y")

    first = materialised(side_by_side(
        shared.where("node != centre").select(F.col("centre").alias("a"), F.col("node").alias("b")).distinct()).mapInArrow(
        with_centre, "a bigint, b bigint, aligned double, centre_n bigint, common bigint, hidden bigint, "
                     f"bits struct<{', '.join(f'{b}: bigint' for b in bitmap)}>"))
    links = first.where(F.col("aligned") >= threshold).select("a", "b")
    roots = smallest_reachable(links)

    def of_several_classes(rows: DataFrame) -> DataFrame:
        """The rows with the class (``root``) each text is in by now, without buckets that hold one class only."""
        rows = rows.drop("root").join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
        mixed_up = rows.groupBy("bucket").agg(F.min("root").alias("_low"), F.max("root").alias("_high")).where("_low < _high")
        return rows.join(mixed_up.select("bucket"), "bucket", "left_semi")

    def linked(pairs: DataFrame) -> DataFrame:
        compared = side_by_side(pairs.distinct()).mapInArrow(compare, "a bigint, b bigint, aligned double")
        return materialised(compared.where(F.col("aligned") >= threshold).select("a", "b"))

    left = of_several_classes(shared.select("bucket", "place", "node", "centre"))
    # Texts of the centre's class need no comparison with each other, so one side is always outside of it.
    judged = (left.join(first.drop("aligned"), (F.col("centre") == F.col("a")) & (F.col("node") == F.col("b"))).drop("a", "b")
              .join(texts.select("node", "n", "sketches"), "node")
              .join(roots.select(F.col("node").alias("centre"), F.col("root").alias("centre_root")), "centre", "left")
              .withColumn("apart", F.col("root") != F.coalesce("centre_root", "centre"))
              .select("bucket", "place", "node", "n", "root", "apart", "centre_n", "common", "hidden", "bits", "sketches"))
    other = judged.select("bucket", *[F.col(c).alias(f"other_{c}") for c in judged.columns if c != "bucket"])
    both = F.col("common") + F.col("other_common") - F.col("centre_n")
    apart_by = F.col("centre_n") + F.least(F.col("n") - 2 * F.col("common"), F.col("other_n") - 2 * F.col("other_common"))
    needed = (threshold * (F.col("n") + F.col("other_n")) - 1e-6) / (1 + threshold)
    first_shared = reduce(and_, ((F.col("place") <= k) | (F.col("sketches")[k] != F.col("other_sketches")[k])
                                 for k in range(SKETCHES - 1)))
    rest = judged.where("apart").join(other, (judged["bucket"] == other["bucket"]) & (F.col("root") != F.col("other_root")) & (
        ~F.col("other_apart") | (F.col("node") < F.col("other_node"))) & (both + apart_by >= needed) & (
        both + F.least("hidden", "other_hidden") + most_shared() >= needed) & first_shared)
    links = links.unionByName(linked(rest.select(
        F.least("node", "other_node").alias("a"), F.greatest("node", "other_node").alias("b"))))

    groups = texts.select("node", "id").join(smallest_reachable(links), "node", "left").withColumn(
        "root", F.coalesce("root", "node"))
    smallest = groups.groupBy("root").agg(F.min("id").alias("class_id"))
    classes = signed.where("id is not null and node is not null").select("id", "node").distinct().join(
        groups.select("node", "root"), "node").join(smallest, "root").groupBy("id").agg(F.min("class_id").alias("class_id"))
    return (df.join(classes.withColumnRenamed("id", "_id"), F.col(key) == F.col("_id"), "left").drop("_id")
            .withColumn("class_id", F.coalesce("class_id", key))
            .withColumn("kept", F.coalesce(F.col("class_id") == F.col(key), F.lit(True))))
