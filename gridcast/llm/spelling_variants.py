"""Spelling variants of frequent words, found through products of letter counts.

A word is seen as how often it holds each letter. One inserted or deleted letter
moves that vector by a squared distance of 1, one replaced letter by 2. Words are
dealt by length into blocks, and the product of two blocks' letter counts gives all
squared distances at once. Only pairs at most 2 apart, in blocks of equal or adjacent
length, are compared letter by letter. A pair of blocks is one task's work. It reports
one line for each word, never the pairs.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridcast.llm.token_blocks import materialised
from gridcast.llm.words import plain, slices

#: Letters of words, after A-Z became lower case.
LETTERS = "a-zÀ-ÿ"
#: Words in a block, about, and rows of a product that are looked at together.
BLOCK, STRIP = 4096, 512


def word_counts(df: DataFrame, text: str = "text", shortest: int = 6) -> DataFrame:
    """``word`` and ``n``: the runs of at least ``shortest`` letters in all texts, A-Z in lower case, and how often each occurs."""
    run = re.compile(f"[{LETTERS}]{{{shortest},}}")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, j in slices(batch["text"], 4 << 20):
                found = Counter(run.findall("\n".join(plain(batch["text"].slice(i, j - i), lower=True).to_pylist())))
                yield pa.RecordBatch.from_arrays([pa.array(found.keys(), pa.string()), pa.array(found.values(), pa.int64())],
                                                 names=["word", "n"])

    return df.select(F.col(text).alias("text")).mapInArrow(count, "word string, n bigint").groupBy("word").agg(F.sum("n").alias("n"))


def letter_counts(words: np.ndarray, letters: np.ndarray) -> tuple[np.ndarray, np.ndarray, dict[tuple[int, int], slice]]:
    """Each word's letter counts, sorted by how many letters it has of one half of the alphabet and of another; the order; where each such pair stands."""
    place = np.searchsorted(letters, words) + len(letters) * np.arange(len(words))[:, None]
    counts = np.bincount(place.ravel(), minlength=len(words) * len(letters)).reshape(len(words), -1)
    first, second = counts[:, ::2].sum(1), counts[:, np.arange(len(letters)) // 2 % 2 == 0].sum(1)
    order = np.lexsort((second, first))
    halves = np.column_stack((first, second))[order]
    cuts = np.flatnonzero((np.diff(halves, axis=0, prepend=-1) != 0).any(1)).tolist()
    return counts[order], order, {tuple(halves[i].tolist()): slice(i, j) for i, j in zip(cuts, [*cuts[1:], len(words)])}


def near_pairs(x: np.ndarray, y: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Rows of ``x`` and ``y`` that differ by one edit.

    Both hold one word in each row, as code points. Words in ``y`` are as long as
    those in ``x`` or one letter longer. An edit changes the number of letters from
    any half of the alphabet by one at most, so only such parts are multiplied.
    """
    width, letters = x.shape[1], np.unique(np.concatenate((x.ravel(), y.ravel())))
    (a, row_of, own), (b, column_of, others) = (letter_counts(w, letters) for w in (x, y))
    # With the squares as two more letters, the product is the squared distance.
    kind = np.float32 if width < 2000 else np.float64
    square_a, square_b = (a ** 2).sum(1), (b ** 2).sum(1)
    a = np.column_stack((-2 * a, square_a, np.ones(len(a)))).astype(kind)
    b = np.column_stack((b, np.ones(len(b)), square_b)).astype(kind).T.copy()
    for (first, second), rows in own.items():
        for near in range(first - 1, first + 2):
            there = [others[near, k] for k in range(second - 1, second + 2) if (near, k) in others]
            if not there:
                continue
            columns = slice(there[0].start, there[-1].stop)
            size = columns.stop - columns.start
            for at in range(rows.start, rows.stop, STRIP):
                found = np.flatnonzero(a[at:min(at + STRIP, rows.stop)] @ b[:, columns] <= 2)
                i, j = row_of[found // size + at], column_of[found % size + columns.start]
                same = x[i] == y[j][:, :width]
                if y.shape[1] == width:
                    edited = same.sum(1) == width - 1
                else:
                    ahead = np.logical_and.accumulate(same, axis=1).sum(1)
                    behind = np.logical_and.accumulate((x[i] == y[j][:, 1:])[:, ::-1], axis=1).sum(1)
                    edited = ahead + behind >= width
                yield i[edited], j[edited]


def spelling_variants(words: DataFrame, least: int = 5, ratio: int = 5) -> DataFrame:
    """Point each rare spelling to a near and far more frequent one.

    ``words`` has distinct ``word`` and their counts ``n``; other columns are left out.
    Null or empty words and those with ``n`` below ``least`` take no part. Two words are
    near if one inserted, deleted or replaced letter turns one into the other. A word's
    ``form`` is the near word of largest ``n`` (ties: first in code-point order) if that is
    at least ``ratio`` times its own, else null, and ``form_n`` is the form's count.
    ``root`` is reached by following forms to the last; a word without a form is its own.
    ``n_near`` counts near words. An empty table gives no rows.
    """
    words = materialised(words.where((F.col("n") >= least) & (F.length("word") > 0)).select(
        "word", F.col("n").cast("bigint").alias("n"), F.length("word").alias("length")))
    sizes = words.groupBy("length").agg(F.ceil(F.count(F.lit(1)) / BLOCK).alias("blocks"))
    blocks = words.join(F.broadcast(sizes), "length").groupBy(
        "length", F.pmod(F.xxhash64("word"), "blocks").alias("block"), "blocks").agg(F.sort_array(F.collect_list(F.struct("word", "n"))).alias("words"))
    longer = sizes.select((F.col("length") - 1).alias("length"), F.col("blocks").alias("longer"))
    shorter = sizes.select((F.col("length") + 1).alias("length"), F.col("blocks").alias("shorter"))

    def tiles(n: str, make: Callable[[Column], Column]) -> Column:
        """The tiles of a block with each of ``n`` others."""
        return F.when(F.col(n) > 0, F.transform(F.sequence(F.lit(0).cast("bigint"), F.col(n) - 1), make)).otherwise(F.array())

    def tile(length: Column, low: Column, high: Column, step: int) -> Column:
        return F.struct(length.alias("length"), low.alias("low"), high.alias("high"), F.lit(step).alias("step"))

    length, block = F.col("length"), F.col("block")
    placed = materialised(blocks.join(F.broadcast(longer), "length", "left").join(F.broadcast(shorter), "length", "left"))
    dealt = placed.withColumn("tile", F.explode(F.concat(
        tiles("blocks", lambda i: tile(length, F.least(i, block), F.greatest(i, block), 0)),
        tiles("longer", lambda i: tile(length, block, i, 1)),
        tiles("shorter", lambda i: tile(length - 1, i, block, 1))))).select("tile", "length", "block", "words")

    schema = pa.schema({"word": pa.string(), "near": pa.int64(), "form_n": pa.int64(), "form": pa.string()})

    def compare(g: pa.Table) -> pa.Table:
        where = g["tile"][0].as_py()
        place = {key: i for i, key in enumerate(zip(g["length"].to_pylist(), g["block"].to_pylist()))}
        low, high = (where["length"], where["low"]), (where["length"] + where["step"], where["high"])
        if low not in place or high not in place:
            return schema.empty_table()
        held = [g["words"][place[side]].values for side in (low, high)]
        names, n = [w.field("word") for w in held], [np.asarray(w.field("n")) for w in held]
        codes = [np.frombuffer("".join(w.to_pylist()).encode("utf-32-le"), np.uint32).reshape(len(w), side[0])
                 for w, side in zip(names, (low, high))]
        found = list(near_pairs(*codes))
        i, j = (np.concatenate([p[k] for p in found] or [np.empty(0, np.int64)]) for k in (0, 1))
        out = []
        for own, other, a, b in ((0, 1, i, j), (1, 0, j, i))[:1 if low == high else 2]:
            order = np.lexsort((b, -n[other][b], a))
            a, b = a[order], b[order]
            cuts = np.flatnonzero(np.diff(a, prepend=-1))
            out.append(pa.Table.from_arrays([
                names[own].take(pa.array(a[cuts])), pa.array(np.diff(cuts, append=len(a))), pa.array(n[other][b[cuts]]),
                names[other].take(pa.array(b[cuts]))], schema=schema))
        return pa.concat_tables(out)

    found = dealt.groupBy("tile").applyInArrow(compare, "word string, near bigint, form_n bigint, form string")
    best = found.groupBy("word").agg(F.sum("near").alias("n_near"), F.min(F.struct(
        (-F.col("form_n")).alias("less"), F.col("form").alias("word"))).alias("best"))
    joined = words.join(best, "word", "left")
    kept = -F.col("best.less") >= ratio * F.col("n")
    forms = materialised(joined.select("word", F.when(kept, F.col("best.word")).alias("form"), "n",
                                       F.coalesce("n_near", F.lit(0)).cast("bigint").alias("n_near"),
                                       F.when(kept, -F.col("best.less")).alias("form_n")))
    # Counts grow by the ratio with every step, so chains are short; each join doubles the steps taken.
    most = forms.agg(F.max("n")).first()[0] or 1
    steps = 0
    while most >= least * ratio:
        most, steps = most // ratio, steps + 1
    jumps = forms.where("form is not null").select("word", F.col("form").alias("root"))
    for _ in range(steps.bit_length()):
        ahead = jumps.select(F.col("word").alias("at"), F.col("root").alias("further"))
        jumps = materialised(jumps.join(ahead, F.col("root") == F.col("at"), "left").select(
            "word", F.coalesce("further", "root").alias("root")))
    return forms.join(jumps, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
