"""Exact removal of long passages that occur more than once in a corpus.

A passage is a window of consecutive words. Hashing every window of every
document is wasteful, so the search samples positions with a *difference cover*:
a set of residues modulo a period whose differences give every residue. Whatever
the positions of two equal windows, some offset inside them falls on a cover
position in both, so a shorter *anchor* hashed at cover positions only is bound
to be shared. Windows that hold a repeated anchor are then extended to full
length and compared over the whole corpus.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from gridcast.llm.token_blocks import (REQUEST, bucket_count, repeated_keys, request, token_blocks, unpack,
                                       unpack_sorted, unpack_words, window_hashes, word_hashes)

#: Difference covers by period: every residue is a difference of two members.
COVERS = {1: (0,), 3: (0, 1), 7: (0, 1, 3), 13: (0, 1, 3, 9), 21: (0, 1, 4, 14, 16)}


def anchor_plan(window: int) -> tuple[int, tuple[int, ...], int]:
    """Period, cover and anchor length for a window: the longest period that leaves anchors of 2/5 of the window."""
    period = max(p for p in COVERS if p == 1 or window - p + 1 >= 0.4 * window)
    return period, COVERS[period], window - period + 1


class _Words:
    """The word hashes of one block, and which windows lie inside one document."""

    def __init__(self, ids: bytes, words: bytes, lengths: bytes):
        self.words = unpack_words(words)
        self.lengths = unpack(lengths, np.int32).astype(np.int64)
        self.ids = unpack(ids, np.uint32)
        self.h = word_hashes(self.words)[self.ids]
        starts = np.cumsum(self.lengths) - self.lengths
        self.place = np.arange(len(self.h)) - np.repeat(starts, self.lengths)
        self.left = np.repeat(self.lengths, self.lengths) - self.place

    def starts(self, length: int) -> np.ndarray:
        """Whether a run of ``length`` words starts at each position."""
        return self.left >= length

    def hashes(self, length: int) -> np.ndarray:
        """The hash of the run at each position; meaningless where none starts."""
        out = np.zeros(len(self.h), np.uint64)
        got = window_hashes(self.h, length)
        out[:len(got)] = got
        return out


def _member(values: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Whether each value is among the sorted keys."""
    if not len(keys):
        return np.zeros(len(values), bool)
    return keys[np.minimum(np.searchsorted(keys, values), len(keys) - 1)] == values


def _answers(rows: pa.Table) -> np.ndarray:
    got = [unpack_sorted(k) for k in rows["keys"].to_pylist()]
    return np.sort(np.concatenate(got)) if got else np.empty(0, np.uint64)


def _runs(marks: np.ndarray, back: int, ahead: int) -> np.ndarray:
    """Positions with a mark among the ``back`` positions before them, themselves, or the ``ahead`` after them."""
    n = len(marks)
    total = np.concatenate(([0], np.cumsum(marks)))
    at = np.arange(n)
    return total[np.minimum(at + ahead + 1, n)] > total[np.maximum(at - back, 0)]


def remove_repeats(df: DataFrame, text: str = "text", window: int = 35) -> DataFrame:
    """Remove each word that a repeated window of ``window`` words covers.

    Every occurrence goes, the first one too, within one document as well as
    between documents; windows are judged on the texts as given. Returns the rows
    of ``df`` with ``text`` rebuilt from the kept words, joined by one space, and
    the columns ``n_words`` and ``n_removed`` (replacing columns so named). A null
    or empty text gives an empty text and no words; texts shorter than the window
    keep all words. Repeated rows stay, each losing what it shares. Equal windows
    are found by 64-bit hashes.
    """
    period, cover, anchor = anchor_plan(window)
    df = df.drop("n_words", "n_removed")
    blocks = token_blocks(df, text)
    cover_set = np.isin(np.arange(period), cover)
    n_anchor_buckets = bucket_count(blocks, len(cover) / period)
    n_window_buckets = bucket_count(blocks)
    sequence = blocks.select("block", "ids", "words", "lengths")

    def anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                w = _Words(row["ids"], row["words"], row["lengths"])
                at = w.starts(anchor) & cover_set[w.place % period]
                yield request(row["block"], *np.unique(w.hashes(anchor)[at], return_counts=True), n_anchor_buckets)

    def extend(own: pa.Table, shared: pa.Table) -> pa.Table:
        out = []
        for row in own.to_pylist():
            w = _Words(row["ids"], row["words"], row["lengths"])
            hit = w.starts(anchor) & cover_set[w.place % period]
            hit[hit] = _member(w.hashes(anchor)[hit], _answers(shared))
            at = w.starts(window) & _runs(hit, 0, period - 1)
            out.append(request(row["block"], *np.unique(w.hashes(window)[at], return_counts=True), n_window_buckets))
        return pa.Table.from_batches(out)

    columns = [f for f in df.schema if f.name != text]
    result = T.StructType([*columns, T.StructField(text, T.StringType()), T.StructField("n_words", T.LongType()),
                           T.StructField("n_removed", T.LongType())])
    arrow = to_arrow_schema(result)

    def cut(own: pa.Table, shared: pa.Table) -> pa.Table:
        keys, out = _answers(shared), []
        for i in range(own.num_rows):
            row = own.slice(i, 1)
            w = _Words(*(row[c][0].as_py() for c in ("ids", "words", "lengths")))
            at = w.starts(window) & _member(w.hashes(window), keys)
            gone = _runs(at, window - 1, 0)
            words = w.words.take(pa.array(w.ids[~gone])).to_pylist()
            before = np.concatenate(([0], np.cumsum(~gone)))
            ends = np.concatenate(([0], np.cumsum(w.lengths)))
            kept = before[ends]
            texts = [" ".join(words[a:b]) for a, b in zip(kept[:-1].tolist(), kept[1:].tolist())]
            docs = row["docs"].combine_chunks().flatten()
            out.append(pa.Table.from_arrays(
                [*docs.flatten(), pa.array(texts, pa.string()), pa.array(w.lengths),
                 pa.array(w.lengths - np.diff(kept))], names=arrow.names).cast(arrow))
        return pa.concat_tables(out) if out else arrow.empty_table()

    shared_anchors = repeated_keys(sequence.mapInArrow(anchors, REQUEST))
    windows = sequence.groupBy("block").cogroup(shared_anchors.groupBy("block")).applyInArrow(extend, REQUEST)
    shared_windows = repeated_keys(windows)
    cleaned = blocks.groupBy("block").cogroup(shared_windows.groupBy("block")).applyInArrow(cut, result)
    return cleaned.select(*[f"`{c}`" for c in df.columns], "n_words", "n_removed")
