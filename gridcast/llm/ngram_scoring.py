"""Scoring texts with an interpolated n-gram model learned by deleted interpolation.

The probability of a token is a mixture of its relative frequency after the
previous token, its relative frequency alone, and a uniform floor. How far to
trust each depends on how often the context was seen, so every *bucket* of
context frequencies (a power of two each) has weights of its own. They are fitted
by expectation-maximisation on a part of the training documents that is deleted
from the counts while it is looked at.

Counts cover every training document. They are exchanged between blocks of
documents as distinct 64-bit keys (see ``token_blocks``), so neither the
vocabulary nor a document's tokens pass through the driver.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from gridcast.llm.token_blocks import (REQUEST, bucket_count, materialised, merged, mixed, pack, request,
                                       token_blocks, unpack, unpack_words, word_hashes)

HELD_OUT, COUNTED, DELETED = 0, 1, 2
_START, _END = np.uint64(0x5851F42D4C957F2D), np.uint64(0x14057B7EF767814F)
#: Held-out events with equal context bucket and mixture terms within 1/4 of a power of two share a cell.
_STEP = 4


class _Tokens:
    """A block's tokens with one end token per document, and the keys of their counts.

    Keys of single tokens are odd, keys of pairs even, so that a bucket can tell
    them apart.
    """

    def __init__(self, ids: bytes, dictionary: bytes, lengths: bytes):
        words = unpack(lengths, np.int32).astype(np.int64)
        self.lengths = words + 1
        ends = np.cumsum(self.lengths) - 1
        h = np.full(int(self.lengths.sum()), _END, np.uint64)
        word = np.ones(len(h), bool)
        word[ends] = False
        h[word] = word_hashes(unpack_words(dictionary))[unpack(ids, np.uint32)]
        before = np.concatenate(([_START], h[:-1]))[:len(h)]
        before[ends - words] = _START
        one, pair = np.uint64(1), np.uint64(0xFFFFFFFFFFFFFFFE)
        self.token, self.context = h | one, before | one
        self.pair = mixed(before * np.uint64(0x9E3779B97F4A7C15) + h) & pair

    def keys(self) -> tuple[np.ndarray, np.ndarray]:
        """The distinct keys and how often each occurs here; the start token counts once per document."""
        starts = np.full(len(self.lengths), _START | np.uint64(1))
        return np.unique(np.concatenate((self.token, self.pair, starts)), return_counts=True)


def _totals(requests: DataFrame) -> DataFrame:
    """Answer each block with its keys' counts over the training documents, and those of the deleted part.

    One more row per bucket, without a block, holds the number of distinct tokens
    and the number of all tokens that the training documents have there.
    """

    def answer(rows: pa.Table) -> pa.Table:
        sent, distinct, where, counts = merged(rows)
        part = np.repeat(np.array([b & 3 for b in rows["block"].to_pylist()]), [len(k) for k in sent])
        total = np.bincount(where, weights=counts * (part != HELD_OUT), minlength=len(distinct)).astype(np.int64)
        deleted = np.bincount(where, weights=counts * (part == DELETED), minlength=len(distinct)).astype(np.int64)
        ends = np.cumsum([0, *map(len, sent)])
        alone = total[(distinct & np.uint64(1) == 1) & (distinct != _START | np.uint64(1)) & (total > 0)]
        alone_deleted = deleted[(distinct & np.uint64(1) == 1) & (distinct != _START | np.uint64(1))].sum()
        spans = list(zip(ends, ends[1:]))
        return pa.table({
            "block": pa.array([*rows["block"].to_pylist(), None], pa.int64()),
            "bucket": pa.array([*rows["bucket"].to_pylist(), None], pa.int64()),
            "totals": pa.array([*(pack(total[where[i:j]]) for i, j in spans), None], pa.binary()),
            "deleted": pa.array([*(pack(deleted[where[i:j]]) if b & 3 == DELETED else None
                                   for (i, j), b in zip(spans, rows["block"].to_pylist())), None], pa.binary()),
            "vocabulary": pa.array([None] * len(sent) + [len(alone)], pa.int64()),
            "tokens": pa.array([None] * len(sent) + [int(alone.sum())], pa.int64()),
            "deleted_tokens": pa.array([None] * len(sent) + [int(alone_deleted)], pa.int64())})

    return requests.groupBy("bucket").applyInArrow(
        answer, "block bigint, bucket bigint, totals binary, deleted binary, vocabulary bigint, tokens bigint, "
                "deleted_tokens bigint")


def _counts(t: _Tokens, answers: pa.Table, column: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Counts of each token, of its context and of the pair."""
    order = np.argsort(np.asarray(answers["bucket"]))
    sent = answers[column].to_pylist()
    total = np.concatenate([unpack(sent[i], np.int64) for i in order])
    keys, _ = t.keys()
    return tuple(total[np.searchsorted(keys, x)] for x in (t.token, t.context, t.pair))


def _terms(token: np.ndarray, context: np.ndarray, pair: np.ndarray, tokens: int, vocabulary: int):
    """The context's bucket, and the three probabilities to mix."""
    bucket = np.frexp(context.astype(float))[1]
    after = pair / np.maximum(context, 1)
    return bucket, after, token / max(tokens, 1), 1.0 / (vocabulary + 1)


def fit_weights(cells: pd.DataFrame, floor: float, rounds: int = 100) -> np.ndarray:
    """Mixture weights per context bucket by expectation-maximisation.

    ``cells`` has ``bucket``, the ``after`` and ``alone`` probabilities of its
    events and their ``events``. Each bucket starts from equal weights and one
    pseudo-event per term, so a bucket without events mixes evenly. Row ``b`` of
    the result holds the weights of bucket ``b`` (0 to 64).
    """
    weights = np.full((65, 3), 1 / 3)
    p = np.column_stack((cells["after"], cells["alone"], np.full(len(cells), floor))).astype(float)
    b, n = cells["bucket"].to_numpy(int), cells["events"].to_numpy(float)
    for _ in range(rounds):
        share = weights[b] * p
        share *= (n / share.sum(1))[:, None]
        mass = np.column_stack([np.bincount(b, share[:, k], minlength=65) for k in range(3)]) + 1
        weights = mass / mass.sum(1, keepdims=True)
    return weights


def score_texts(df: DataFrame, text: str = "text", part: str = "part") -> DataFrame:
    """Log10 probability of each text under a model learned from the marked rows of ``df``.

    Column ``part`` says what a row serves for: 0 is held out, 1 and 2 are training
    texts, and 2 marks the part whose counts are deleted while the mixture weights
    are fitted (null counts as 0). Words are lower-cased (A-Z), and one end token
    closes each text. Returns the other columns of ``df`` and ``part`` with
    ``n_tokens``, ``n_known`` (tokens that occur in training texts),
    ``train_tokens``, ``base_score`` (add-one frequencies of single tokens) and
    ``score`` (the mixture), replacing columns so named. A null or empty text
    consists of its end token. Without training texts, every token is unknown.
    """
    added = ("n_tokens", "n_known", "train_tokens", "base_score", "score")
    df = df.drop(*added)
    role = F.coalesce(F.col(part).cast("int"), F.lit(HELD_OUT))
    blocks = token_blocks(df.withColumn("_role", role), text, part="_role", lower=True).withColumn(
        "block", F.col("block") * 4 + F.col("part"))
    n_buckets = bucket_count(blocks, 2.0)
    sequence = blocks.select("block", "part", "ids", "words", "lengths")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                yield request(row["block"], *_Tokens(row["ids"], row["words"], row["lengths"]).keys(), n_buckets)

    totals = materialised(_totals(sequence.mapInArrow(count, REQUEST)))
    vocabulary, tokens, deleted_tokens = (x or 0 for x in totals.agg(
        F.sum("vocabulary"), F.sum("tokens"), F.sum("deleted_tokens")).first())
    answers = totals.where("block is not null").select("block", "bucket", "totals", "deleted")

    def events(own: pa.Table, sent: pa.Table) -> pa.Table:
        out = []
        for row in own.to_pylist():
            t = _Tokens(row["ids"], row["words"], row["lengths"])
            rest = [a - b for a, b in zip(_counts(t, sent, "totals"), _counts(t, sent, "deleted"))]
            bucket, after, alone, _ = _terms(*rest, tokens - deleted_tokens, vocabulary)
            with np.errstate(divide="ignore"):
                a, b = (np.where(x > 0, np.round(np.log2(x) * _STEP), 1) for x in (after, alone))
            out.append(pd.DataFrame({"bucket": bucket, "a": a.astype(int), "b": b.astype(int)}).value_counts()
                       .rename("events").reset_index())
        return pa.Table.from_pandas(pd.concat(out).astype("int64"), preserve_index=False)

    cells = (sequence.where(F.col("part") == DELETED).groupBy("block")
             .cogroup(answers.where("deleted is not null").groupBy("block"))
             .applyInArrow(events, "bucket bigint, a bigint, b bigint, events bigint")
             .groupBy("bucket", "a", "b").agg(F.sum("events").alias("events")).orderBy("bucket", "a", "b").toPandas())
    for name, step in (("after", "a"), ("alone", "b")):
        cells[name] = np.where(cells[step] > 0, 0.0, 2.0 ** (cells[step] / _STEP))
    weights = fit_weights(cells, 1.0 / (vocabulary + 1))

    rest = [f for f in df.schema if f.name not in (text, part)]
    result = T.StructType([*rest, T.StructField(part, T.IntegerType()),
                           *(T.StructField(c, T.LongType()) for c in added[:3]),
                           *(T.StructField(c, T.DoubleType()) for c in added[3:])])
    arrow = to_arrow_schema(result)

    def score(own: pa.Table, sent: pa.Table) -> pa.Table:
        out = []
        for i in range(own.num_rows):
            row = own.slice(i, 1)
            t = _Tokens(*(row[c][0].as_py() for c in ("ids", "words", "lengths")))
            token, context, pair = _counts(t, sent, "totals")
            bucket, after, alone, floor = _terms(token, context, pair, tokens, vocabulary)
            w = weights[bucket]
            each = np.log10(w[:, 0] * after + w[:, 1] * alone + w[:, 2] * floor)
            base = np.log10((token + 1.0) / (tokens + vocabulary + 1.0))
            first = np.cumsum(t.lengths) - t.lengths
            docs = row["docs"].combine_chunks().flatten()
            kept = [docs.field(f.name) for f in rest]
            out.append(pa.Table.from_arrays([
                *kept, pa.array(np.full(len(docs), row["part"][0].as_py(), np.int32)), pa.array(t.lengths),
                pa.array(np.add.reduceat((token > 0).astype(np.int64), first)),
                pa.array(np.full(len(docs), tokens, np.int64)),
                pa.array(np.add.reduceat(base, first)), pa.array(np.add.reduceat(each, first))],
                names=arrow.names).cast(arrow))
        return pa.concat_tables(out) if out else arrow.empty_table()

    docs = blocks.select("block", "part", "docs", "ids", "words", "lengths").withColumn(
        "docs", F.transform("docs", lambda d: F.struct(*[d[f.name].alias(f.name) for f in rest])))
    return docs.groupBy("block").cogroup(answers.select("block", "bucket", "totals").groupBy("block")).applyInArrow(
        score, result)
