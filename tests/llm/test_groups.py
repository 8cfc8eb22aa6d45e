"""Vector clusters, spelling variants and spot signatures against brute force, odd rows included."""

from __future__ import annotations

import hashlib
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from gridcast.llm.orchard_clustering import CentroidLists, cluster_vectors
from gridcast.llm.spelling_variants import spelling_variants, word_counts
from gridcast.llm.spot_signatures import fingerprint, likeness, matching_fingerprints, signatures


def test_search_by_neighbour_lists_equals_all_distances():
    rng = np.random.default_rng(2)
    centroids, x = rng.integers(-20, 20, (60, 3)), rng.integers(-25, 25, (5000, 3))
    centroids[7] = centroids[3]
    distance = ((x[:, None] - centroids) ** 2).sum(-1)
    cluster, nearest = CentroidLists(centroids).nearest(x)
    assert (nearest == distance.min(1)).all() and (cluster == distance.argmin(1)).all()
    assert CentroidLists(centroids[:1]).nearest(x)[0].max() == 0


def test_clusters_equal_those_of_plain_rounds(spark):
    rng = np.random.default_rng(5)
    x = rng.normal(size=(400, 4)).astype(np.float32)
    x[50:60] = x[0]
    odd = [(-1, None), (-2, [1.0] * 3), (-3, [None] * 4), (-4, [float("nan")] * 4), (-5, [float("inf")] * 4)]
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(-6, [0.0] * 4), (-6, [0.0] * 4)]
    df = spark.createDataFrame([(*r, "other") for r in rows + odd], "vec_id long, embedding array<float>, cluster string")
    whole = np.array([[int(np.floor(1024 * float(c))) for c in v] for _, v in rows])
    order = sorted(range(len(rows)), key=lambda i: hashlib.sha256(f"3:{rows[i][0]}".encode()).hexdigest())
    centroids = whole[order[:8]]
    for _ in range(10):
        own = ((whole[:, None] - centroids) ** 2).sum(-1).argmin(1)
        centroids = np.array([whole[own == c].sum(0) // (own == c).sum() if (own == c).any() else centroids[c] for c in range(8)])
    distance = ((whole[:, None] - centroids) ** 2).sum(-1)
    own, nearest = distance.argmin(1), distance.min(1)
    want = Counter((r[0], c, d, nearest[own == c].sum(), nearest.sum(), tuple(centroids[c])) for r, c, d in zip(rows, own, nearest))
    got = cluster_vectors(df.repartition(7), dimensions=4)
    assert Counter((*r[:5], tuple(r.centroid)) for r in got.collect()) == want
    assert len(cluster_vectors(df.where("vec_id in (1, 2)"), dimensions=4).collect()) == 2
    assert cluster_vectors(df.where("vec_id = -1"), dimensions=4).collect() == []


def one_edit(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1:] == short for i in range(len(long)))


def test_variants_equal_those_of_all_pairs(spark, monkeypatch):
    monkeypatch.setattr("gridcast.llm.spelling_variants.BLOCK", 40)
    rng = random.Random(3)
    n = {}
    for _ in range(60):
        word = "".join(rng.choice("abeéß") for _ in range(rng.randrange(5, 9)))
        for k in range(6):
            p, c = rng.randrange(len(word)), rng.choice(["", "x", "é", word[0] * 2])
            n[word[:p] + c + word[p + 1:]] = rng.choice([4, 5, 25, 26, 130, 700, 5000])
    counts = {w: k for w, k in n.items() if k >= 5}
    near = {a: [b for b in counts if one_edit(a, b)] for a in counts}
    best = {a: min(v, key=lambda b: (-counts[b], b)) for a, v in near.items() if v}
    form = {a: b for a, b in best.items() if counts[b] >= 5 * counts[a]}

    def root(w):
        while w in form:
            w = form[w]
        return w

    want = {(a, form.get(a), root(a), k, len(near[a]), counts[form[a]] if a in form else None) for a, k in counts.items()}
    assert len({root(a) != form.get(a, a) for a in counts}) == 2
    df = spark.createDataFrame([(*r, "other") for r in [*n.items(), (None, 9), ("", 9)]], "word string, n long, form string")
    assert {tuple(r) for r in spelling_variants(df).collect()} == want
    assert spelling_variants(df.limit(0)).collect() == []


def test_words_are_whole_runs_of_letters_in_whole_texts(spark):
    texts = ["Größer GRÖSSER größer-wordword1wordword", None, "", "short " * 50_000 + "letters", "Ärgerlich ärgerlich"]
    got = word_counts(spark.createDataFrame([(t,) for t in texts], "text string"))
    assert {tuple(r) for r in got.collect()} == {("größer", 2), ("grÖsser", 1), ("wordword", 2), ("letters", 1), ("Ärgerlich", 1), ("ärgerlich", 1)}


@pytest.fixture(scope="module")
def stories(spark):
    """Texts made up for this test, with copies, near copies, a shared passage and odd rows."""
    rng = random.Random(8)
    words = [f"w{i}" for i in range(300)] + ["the", "of", "is", "und"] * 25
    texts = [" ".join(rng.choices(words, k=rng.randrange(40, 200))) for _ in range(60)]
    texts += [t.upper().replace(" ", ", ") for t in texts[:5]]
    texts += [" ".join(["new", *t.split()[2:]]) for t in texts[:20]]
    texts += [f"{t} {texts[59]}" for t in texts[20:30]] + ["the of", "", None, "alone", "alone", "word " * 3000]
    return spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")


def test_signatures_are_the_content_words_after_anchors(spark):
    df = spark.createDataFrame([("Boats on THE river, of the town; is it?",), ("the of",), (None,), ("x",)], "text string")
    got = [set(r[0]) for r in df.select(signatures(F.col("text"))).collect()]
    chains = ["boats on", "river of the town", "town is it", "it", "x"]
    code = {r.c: r.h for r in spark.createDataFrame([(c,) for c in chains], "c string").select("c", F.hash("c").alias("h")).collect()}
    assert got == [{code[c] for c in chains[:4]}, set(), set(), {code["x"]}]


def test_matches_equal_those_of_all_pairs(spark, stories):
    signed = {r.doc_id: (frozenset(r.s), r.f) for r in stories.select("doc_id", signatures(F.col("text")).alias("s")).select(
        "doc_id", "s", fingerprint(F.col("s")).alias("f")).collect()}
    assert all((signed[a][0] == signed[b][0]) == (signed[a][1] == signed[b][1]) for a in signed for b in signed)
    first, rows = {}, Counter()
    for i, (s, _) in sorted(signed.items()):
        if s:
            first.setdefault(s, i)
            rows[first[s]] += 1
    sets = {i: s for s, i in first.items()}
    want = {(a, b): len(sets[a] & sets[b]) / len(sets[a] | sets[b]) for a in sets for b in sets if a < b}
    got = matching_fingerprints(stories).collect()
    assert {(r.a, r.b): pytest.approx(r.likeness) for r in got} == {p: x for p, x in want.items() if x >= 0.8} and len(got) >= 15
    assert all((r.n_a, r.n_b) == (rows[r.a], rows[r.b]) for r in got) and max(r.n_a for r in got) == 2
    assert matching_fingerprints(stories.limit(0)).collect() == []
    both = spark.createDataFrame([([1, 2], [2, 3]), ([], []), ([1], [])], "a array<int>, b array<int>")
    assert [r[0] for r in both.select(likeness(F.col("a"), F.col("b"))).collect()] == [pytest.approx(1 / 3), 1.0, 0.0]
