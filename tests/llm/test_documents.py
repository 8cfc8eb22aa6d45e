"""Operations on documents against brute force, exact round trips and known answers, odd rows included."""

from __future__ import annotations

import os
import random
import re
import weakref
from collections import Counter, defaultdict

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from gridcast.llm import fit_packing, words
from gridcast.llm.budget_mixing import mix_sources
from gridcast.llm.fit_packing import WordEncoder, pack_documents
from gridcast.llm.license_rules import KEYWORD, detect_licenses, signatures
from gridcast.llm.ngram_scoring import COUNTED, DELETED, HELD_OUT, score_texts
from gridcast.llm.order_minhash import near_duplicates
from gridcast.llm.shuffled_shards import shard_shuffled, write_shards
from gridcast.llm.substring_dedup import remove_repeats
from gridcast.llm.toxicity import fit_toxicity, score_toxicity
from tests.conftest import data_dir

#: ``size``, ``shard`` and ``class_id`` clash with columns that operations add.
SCHEMA = "doc_id long, text string, source string, size string, shard string, class_id string"


def documents(spark, texts):
    rows = [(i, t, None if i % 7 == 0 else f"s{i % 3}", "a", None, "b") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


def prose(seed, n_words, vocabulary=400):
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(n_words))


@pytest.fixture(scope="module")
def corpus(spark):
    """Texts made up for these tests: prose, exact and near copies, shared passages, odd texts and a repeated row."""
    passage = prose(999, 50)
    texts = [prose(i, 60 + i) for i in range(30)]
    for i in range(6):
        words = texts[i].split()
        words[10] = "changed"
        texts += [" ".join(words), texts[i + 10]]
    texts += [f"{prose(100 + i, 20)}\t{passage}\n{prose(200 + i, 15)}" for i in range(4)]
    texts += [f"{passage} {prose(300, 5)} {passage}", None, "", " \t\n ", "one", "one", "é ü 漢字 \x00", prose(400, 30_000, 10**6)]
    df = documents(spark, texts)
    return df.unionByName(df.where("doc_id = 3")).cache()


def words_of(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def test_repeated_windows_are_removed_as_by_brute_force(corpus):
    rows = corpus.collect()
    starts = Counter(tuple(w[i:i + 35]) for r in rows for w in [words_of(r.text)] for i in range(len(w) - 34))
    want = Counter()
    for r in rows:
        w = words_of(r.text)
        gone = {j for i in range(len(w) - 34) if starts[tuple(w[i:i + 35])] > 1 for j in range(i, i + 35)}
        want[r.doc_id, len(w), len(gone), " ".join(x for i, x in enumerate(w) if i not in gone)] += 1
    got = remove_repeats(corpus)
    assert got.columns == [*corpus.columns, "n_words", "n_removed"]
    assert Counter((r.doc_id, r.n_words, r.n_removed, r.text) for r in got.collect()) == want


def test_near_copies_share_a_class_and_others_stand_alone(corpus):
    rows = {r.doc_id: words_of(r.text) for r in corpus.collect()}
    runs = {i: Counter(tuple(w[k:k + 5]) for k in range(len(w) - 4)) or Counter([tuple(w)] if w else []) for i, w in rows.items()}
    root = {i: i for i in rows}
    for a in sorted(rows):
        for b in sorted(rows):
            common = sum((runs[a] & runs[b]).values())
            if a < b and common and common >= 0.8 * (sum(runs[a].values()) + sum(runs[b].values()) - common):
                low, high = sorted((root[a], root[b]))
                root = {i: low if r == high else r for i, r in root.items()}
    got = near_duplicates(corpus).collect()
    assert len(got) == corpus.count()
    assert {r.doc_id: r.class_id for r in got} == root
    assert all(r.kept == (r.class_id == r.doc_id) for r in got)


def test_mix_comes_near_its_targets_and_repeats_no_document_too_often(corpus):
    rows = mix_sources(corpus).collect()
    assert len(rows) == corpus.count()
    assert all(r["size"] == len(words_of(r.text)) and 0 <= r.copies <= 2 for r in rows)
    taken, target, own = defaultdict(int), {}, {}
    for r in rows:
        taken[r.source] += r["size"] * r.copies
        target[r.source], own[r.source] = r.target, r.source_size
    assert None in target
    assert sum(target.values()) == pytest.approx(1.5 * sum(own.values()))
    assert all(target[s] <= 2 * own[s] for s in target)
    largest = max(r["size"] for r in rows)
    assert all(abs(taken[s] - target[s]) <= largest for s in target)
    again = mix_sources(corpus.repartition(5)).collect()
    assert Counter((r.doc_id, r.copies) for r in rows) == Counter((r.doc_id, r.copies) for r in again)


def test_shards_hold_every_row_once_in_gapless_slots(corpus):
    rows = shard_shuffled(corpus, 5, bucket_bytes=1000).collect()
    assert Counter((r.doc_id, r.text) for r in rows) == Counter((r.doc_id, r.text) for r in corpus.collect())
    slots = defaultdict(list)
    for r in rows:
        slots[r.shard].append(r.slot)
    assert set(slots) == set(range(5))
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1


def test_stored_shards_equal_the_dealt_rows_in_slot_order(corpus, tmp_path):
    shards = shard_shuffled(corpus, 5, bucket_bytes=1000)
    stored = write_shards(shards, str(tmp_path / "shards"))
    assert stored.schema == shards.schema
    assert sorted(map(repr, stored.collect())) == sorted(map(repr, shards.collect()))
    files = list((tmp_path / "shards").glob("shard=*/*.parquet"))
    assert len({f.parent for f in files}) == 5
    for f in files:
        slots = pq.ParquetFile(f).read(["slot"])["slot"].to_pylist()
        assert slots == sorted(slots)


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs the folder of tokenizer definitions")
def test_packed_pieces_give_back_every_token(corpus):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    encoder = Tokenizer.from_file(path)
    pieces = pack_documents(corpus.where("doc_id != 3"), path, keep_ids=True).collect()
    documents_, sequences = defaultdict(list), defaultdict(list)
    for p in pieces:
        assert p.length == len(p.ids)
        documents_[p.doc_id].append((p.start, p.ids))
        sequences[p.sequence_id].append((p.offset, p.length))
    for r in corpus.where("doc_id != 3").collect():
        ids = [i for _, part in sorted(documents_[r.doc_id]) for i in part]
        assert ids == [*encoder.encode(r.text or "", add_special_tokens=False).ids, 0]
    for parts in sequences.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= 2048
    total = sum(p.length for p in pieces)
    assert len(sequences) <= total // 2048 + 2


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs the folder of tokenizer definitions")
def test_token_ids_stay_in_spark_while_pieces_are_placed(corpus, capsys):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pack_documents(corpus, path, keep_ids=True).explain()
    plan = capsys.readouterr().out
    assert "MapInArrow" not in plan
    assert plan.count("ArrowEvalPython") == 1


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs the folder of tokenizer definitions")
def test_words_in_use_stay_remembered_when_others_are_forgotten(monkeypatch):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as f:
        encoder = WordEncoder(f.read())
    monkeypatch.setattr(fit_packing, "REMEMBERED", 3)
    encoder.learn(["river", "stone", "cloud"])
    river = encoder.known["river"]
    encoder.learn(["river", "tree"])
    assert set(encoder.known) == {"river", "tree"}
    assert encoder.known["river"] is river


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs the folder of tokenizer definitions")
def test_ids_stay_right_while_the_encoder_forgets_and_known_words_are_not_encoded_again(monkeypatch):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as f:
        encoder = WordEncoder(f.read())
    monkeypatch.setattr(fit_packing, "REMEMBERED", 4)
    asked, encoded = [], encoder._encoded
    monkeypatch.setattr(encoder, "_encoded", lambda words: asked.append(words) or encoded(words))
    for text in ["River stone, cloud.", "a river... tree; x.,", None, "", "stone river \u00c9t\u00e9, 3.14,"]:
        ids, n = encoder(pa.array([text], pa.string()), 0)
        want = encoder.tokenizer.encode(text or "", add_special_tokens=False).ids
        assert ids.tolist() == [*want, 0] and n.tolist() == [len(want) + 1]
    assert sum(words.count("river") for words in asked) == 1


def test_finding_near_copies_frees_what_workers_had_prepared(spark):
    def held(batches):
        for batch in batches:
            yield pa.RecordBatch.from_pydict({"n": pa.array([words.prepared.cache_info().currsize], pa.int32())})

    def fill(batches):
        words.prepared(str, "reader")
        yield from held(batches)

    parts = spark.range(0, 32, 1, 32)
    assert {r.n for r in parts.mapInArrow(fill, "n int").collect()} == {1}
    near_duplicates(documents(spark, [f"text number {i}" for i in range(64)]).repartition(32)).collect()
    assert {r.n for r in parts.mapInArrow(held, "n int").collect()} == {0}


def test_a_worker_keeps_one_prepared_reader():
    class Reader:
        def __init__(self, what):
            self.what = what

    first = words.prepared(Reader, "a")
    assert words.prepared(Reader, "a") is first
    gone = weakref.ref(first)
    del first
    assert words.prepared(list, "b") == ["b"]
    assert gone() is None


def test_unused_memory_is_given_back_around_every_run_of_texts(monkeypatch):
    events = []

    class Pool:
        def release_unused(self):
            events.append("release")

    monkeypatch.setattr(words.pa, "default_memory_pool", Pool)
    events.extend(words.slices(pa.array(["abc", "de", None, "fghij"]), 5))
    assert [e for e in events if e != "release"] == [(0, 3), (3, 4)]
    assert events.count("release") == 3


def test_model_predicts_held_out_texts_better_than_single_words(spark):
    lines = ["the cat sat on the mat", "the dog sat on the rug", "a bird sang in the tree"]
    parts = [COUNTED, COUNTED, DELETED, HELD_OUT]
    rows = [(i, " ".join([lines[i % 3]] * 3), parts[i % 4], 0.0) for i in range(80)]
    rows += [(100, None, HELD_OUT, 0.0), (101, "", COUNTED, 0.0), (102, "unseen words", HELD_OUT, 0.0), (102, "unseen words", HELD_OUT, 0.0)]
    got = score_texts(spark.createDataFrame(rows, "doc_id long, text string, part int, score double")).collect()
    assert len(got) == len(rows)
    by_id = {r.doc_id: r for r in got}
    assert by_id[100].n_tokens == by_id[101].n_tokens == 1
    assert by_id[102].n_known == 1 and by_id[102].n_tokens == 3
    train = sum(len((t or "").split()) + 1 for _, t, p, _ in rows if p != HELD_OUT)
    assert all(r.train_tokens == train for r in got)
    assert all(r.score <= 0 for r in got)
    assert sum(r.score for r in got if r.doc_id < 80) > 0.5 * sum(r.base_score for r in got if r.doc_id < 80)


def test_licenses_are_found_and_contained_ones_suppressed(spark):
    texts = {
        "Released under the MIT License.": ({"mit"}, {"mit"}),
        "x (Apache License, Version 2.0) and CC-BY-NC": ({"apache-2", "cc-by-nc"}, {"apache-2", "cc-by-nc"}),
        "GNU Lesser General Public License v3": (set(), {"lgpl-3"}),
        "SPDX-License-Identifier: GPL-2.0-or-later": (set(), {"gpl"}),
        "licensed under the terms of the gnu general public license": (set(), {"gpl"}),
        "under the mit licenses": (set(), set()), "no such thing": (set(), set()), "": (set(), set()), None: (set(), set()),
    }
    df = spark.createDataFrame([(t, "old") for t in texts], "text string, n_words string")
    for r in detect_licenses(df).collect():
        base, every = texts[r.text]
        assert {p.label for p in r.phrases} == base, r
        assert base | {d.label for d in r.detections} == every, r
        assert r.n_words == len(re.findall(r"[0-9A-Za-z]+", r.text or ""))
    long = spark.createDataFrame([("word " * 50_000 + "under the mit license",)], "text string")
    assert detect_licenses(long).first().phrases[0].start == 50_000


def test_short_names_and_license_texts_are_recognised(spark):
    texts = {
        "Licensed under MIT.": {"mit"}, "released under the Apache 2.0 license": {"apache-2"}, "MPL 2.0": {"mpl"}, "CC0": {"cc0"},
        "Permission is hereby granted, free of charge, to any person obtaining a copy\nof this software and": {"mit"},
        " * Redistribution and use in source and binary\n * forms, with or without modification": {"bsd"},
        "Neither the name of the copyright holder nor the names of its\ncontributors may be used": {"bsd-3-clause"},
        "free and unencumbered software released into the public domain": {"unlicense"},
        "er kam mit dem Apache 2.0 an": set(), "we hereby thank all contributors": set(),
    }
    got = detect_licenses(spark.createDataFrame([(t,) for t in texts], "text string")).collect()
    assert {r.text: {d.label for d in r.detections} for r in got} == texts


def test_versions_joined_to_a_short_name_are_recognised(spark):
    texts = {"GPLv2": "gpl-2", "gplv3": "gpl-3", "License: GPLv3": "gpl-3", "GPL3": "gpl-3", "LGPLv3": "lgpl-3", "LGPLv2.1": "lgpl-2",
             "AGPLv3": "agpl-3"}
    got = detect_licenses(spark.createDataFrame([(t,) for t in texts], "text string")).collect()
    assert {r.text: [d.label for d in r.detections] for r in got} == {t: [label] for t, label in texts.items()}


def test_every_signature_has_a_keyword():
    assert len(signatures()) > 300
    assert all(re.search(KEYWORD, re.sub(r"\[cs\]", "c", pattern)) for _, pattern, _, _ in signatures())


def test_toxicity_is_recognised_in_held_out_sentences(spark):
    # Sentences and insults are made up for this test; some insults are disguised by inserted characters.
    rng = random.Random(5)
    calm, rude = ["river", "garden", "market", "window", "letter", "summer"], ["blorkhead", "snarfwit", "gruntface"]

    def sentence(i):
        words = [rng.choice(calm) for _ in range(12)]
        if i % 2:
            insult = rng.choice(rude)
            words[rng.randrange(12)] = insult if i % 3 else insult[:4] + "-" + insult[4:]
        return " ".join(words)

    rows = [(i, sentence(i), i % 2) for i in range(200)]
    df = spark.createDataFrame([(i, t, 9.0) for i, t, _ in rows] + [(500, None, 0.0), (501, "", 0.0), (501, "", 0.0)],
                               "doc_id long, text string, score double")
    labels = spark.createDataFrame([(i, y) for i, _, y in rows if i < 140], "doc_id long, toxic int")
    got = score_toxicity(df, fit_toxicity(df, labels)).collect()
    assert len(got) == 203 and all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.5) for r in got)
    truth = {i: y for i, _, y in rows}
    held_out = [r.predicted == truth[r.doc_id] for r in got if 140 <= r.doc_id < 200]
    assert sum(held_out) >= 0.9 * len(held_out)


def test_long_clean_texts_are_not_called_toxic_in_any_language(spark):
    folder, held_out = data_dir("sf0.1"), F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(5)) == 0
    df, labels = (spark.read.parquet(f"{folder}/{name}.parquet") for name in ("documents", "labels"))
    model = fit_toxicity(df, labels.where(~held_out))
    known = df.join(labels.where(held_out), "doc_id").where("text is not null").orderBy("doc_id").toPandas()
    insulting = known[(known.lang == "en") & (known.toxic == 1)].text.tolist()
    for lang in ("de", "en", "es", "fr"):
        clean, rng = known[(known.lang == lang) & (known.toxic == 0)].text.tolist(), random.Random(5)
        long = [" ".join(rng.choices(clean, k=75)) for _ in range(20)]
        score = model.score(pa.array(long))
        assert (score >= 0.5).mean() <= 0.05, lang
        assert model.score(pa.array([f"{a} {b}" for a, b in zip(long, insulting)])).mean() > score.mean()


@pytest.mark.parametrize("operation", [
    remove_repeats, near_duplicates, mix_sources, detect_licenses, lambda df: shard_shuffled(df, 4),
    lambda df: score_texts(df.withColumn("part", F.lit(COUNTED)))])
def test_empty_tables_give_no_rows(spark, operation):
    assert operation(spark.createDataFrame([], SCHEMA)).collect() == []


def test_variants_of_one_text_are_grouped_as_by_brute_force(spark):
    """Made-up variants of one text, up to 12 changed words each, so many differ from each other and from the original."""
    rng, base = random.Random(5), prose(77, 150, 10**6).split()
    texts = []
    for i in range(120):
        words = list(base)
        for p in rng.sample(range(150), rng.randrange(13)):
            words[p] = f"x{rng.randrange(40)}"
        texts.append(" ".join(words))
    runs = [{tuple(t.split()[i:i + 5]) for i in range(146)} for t in texts]
    group = list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            if len(runs[i] & runs[j]) >= 0.8 * len(runs[i] | runs[j]) and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    got = {r.doc_id: r.class_id for r in near_duplicates(documents(spark, texts)).collect()}
    assert 1 < len(set(group)) < len(texts)
    assert [got[i] for i in range(len(texts))] == group
