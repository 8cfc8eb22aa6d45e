"""The jobs over whole tables, checked by plain Python over the same rows."""

from __future__ import annotations

import os
import re
from collections import defaultdict
from math import log10
from zlib import crc32

import pytest

import corpus_pipeline
from gridcast.llm import queries
from gridcast.llm.budget_mixing import source_targets
from tests.conftest import data_dir

WORD = re.compile(r"[^\x20\x09-\x0D]+")
FOLDERS = ("sf0.001", "odd")


@pytest.fixture(scope="module", params=FOLDERS)
def folder(request):
    return data_dir(request.param)


@pytest.fixture(scope="module")
def documents(spark, folder):
    return spark.read.parquet(f"{folder}/documents.parquet").toPandas()


def shares(sizes: dict, total: float) -> dict:
    """Targets by taking the excess of full sources away again and again."""
    order = sorted((s for s in sizes if s is not None)) + [s for s in sizes if s is None]
    weight = {s: (3, 1, 2)[i % 3] for i, s in enumerate(order)}
    full = set()
    while True:
        left = total - sum(2 * sizes[s] for s in full)
        rest = sum(weight[s] for s in sizes if s not in full)
        target = {s: 2 * sizes[s] if s in full else left * weight[s] / rest for s in sizes}
        over = {s for s in sizes if target[s] > 2 * sizes[s] + 1e-6}
        if not over:
            return target
        full |= over


def test_mixture_meets_the_targets_of_every_source(spark, folder, documents):
    got = queries.source_mixture(spark, folder).toPandas().set_index("doc_id")
    sizes, taken = defaultdict(int), defaultdict(int)
    for r in documents.itertuples():
        size = len(WORD.findall(r.text or ""))
        assert got["size"][r.doc_id] == size and 0 <= got.taken[r.doc_id] <= 2 * size
        sizes[r.source] += size
        taken[r.source] += got.taken[r.doc_id]
    want = shares(sizes, 1.5 * sum(sizes.values()))
    for r in documents.itertuples():
        assert got.target[r.doc_id] == pytest.approx(want[r.source]) and got.source_size[r.doc_id] == sizes[r.source]
    assert all(taken[s] == pytest.approx(want[s], abs=max(0.02 * want[s], 50)) for s in sizes)


def test_targets_of_twenty_sources(spark):
    sizes = {f"s{i:02d}": 3 ** (i % 7) * 10 + i for i in range(20)} | {None: 40}
    df = spark.createDataFrame(list(sizes.items()), "source string, source_size long")
    want = shares(sizes, 1.5 * sum(sizes.values()))
    assert {r.source: r.target for r in source_targets(df).collect()} == {s: pytest.approx(t) for s, t in want.items()}


def test_base_scores_follow_from_word_counts(spark, folder, documents):
    tokens = {r.doc_id: [w for w in WORD.findall((r.text or "").translate({c: c + 32 for c in range(65, 91)}))] + [None]
              for r in documents.itertuples()}
    counts = defaultdict(int)
    for i, words in tokens.items():
        if crc32(str(i).encode()) % 7 != 2:
            for w in words:
                counts[w] += 1
    n, v = sum(counts.values()), len(counts)
    got = queries.text_log_probability(spark, folder).collect()
    assert len(got) == len(documents)
    for r in got:
        base = sum(log10((counts.get(w, 0) + 1) / (n + v + 1)) for w in tokens[r.doc_id])
        assert (r.n_tokens, r.train_tokens) == (len(tokens[r.doc_id]), n)
        assert r.base_score == pytest.approx(base)


def test_shards_report_every_text_once(spark, folder, documents):
    got = queries.shuffled_shards(spark, folder).toPandas()
    text = {r.doc_id: (r.text or "").encode() for r in documents.itertuples()}
    assert {r.doc_id: (r.size, r.text_crc32) for r in got.itertuples()} == {i: (len(t) + 1, crc32(t)) for i, t in text.items()}
    rows = got.groupby("shard").slot.agg(["count", "max", "nunique"])
    assert len(rows) == 16 and rows["count"].max() - rows["count"].min() <= 1 and (rows["max"] + 1 == rows["nunique"]).all()


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs the folder of tokenizer definitions")
def test_pipeline_keeps_clean_documents_and_packs_them(spark):
    root = data_dir("sf0.001")
    before = spark.read.parquet(f"{root}/documents.parquet").count()
    pieces = corpus_pipeline.run(spark, root).toPandas()
    assert pieces.doc_id.nunique() > 0.3 * before
    assert pieces.groupby("sequence_id").length.sum().max() <= 2048
