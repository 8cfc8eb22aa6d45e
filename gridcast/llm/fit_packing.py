"""Packing tokenised documents into fixed-length training sequences by best-two-fit.

A sequence is filled greedily with the longest documents that still fit. If a gap
remains, its smallest document gives way to two unpacked ones that fill the
widened gap more tightly. Only lengths matter for this, and there are at most as
many as the sequence has tokens: the driver plans with the count of each length,
repeats a filling as often as the counts allow, and the documents of a length are
dealt to the planned places by number. The plan is as small for a trillion
documents as for a thousand, and wastes no more than one packing of all of them.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema
from tokenizers import Tokenizer

from gridcast.llm.ranking import numbered
from gridcast.llm.token_blocks import materialised
from gridcast.llm.words import prepared, slices, split_words

#: Encoded words that a worker remembers, some 40 bytes each.
REMEMBERED = 500_000


def runs(start: np.ndarray, size: np.ndarray) -> np.ndarray:
    """The numbers of ``size`` entries from each ``start`` on, one run after the other."""
    at = np.repeat(start - np.cumsum(size) + size, size)
    at += np.arange(len(at))
    return at


class WordEncoder:
    """Token ids of texts, with each distinct word encoded once.

    For tokenizers whose tokens never span white space. Sentence marks after a
    letter or digit are tokens of their own, so they are looked up separately.
    Words of letters only are encoded many at a time and told apart by the tokens
    that end a word. The words are remembered in one Arrow array, beside an array of
    all their ids; the first is the empty word.
    """

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.words = pa.array([""], pa.large_string())
        self.ids, self.size = np.empty(0, np.uint32), np.zeros(1, np.int64)
        ending = self.tokenizer.model.end_of_word_suffix
        self.ends = np.zeros(self.tokenizer.get_vocab_size(), bool)
        if ending:
            self.ends[[i for t, i in self.tokenizer.get_vocab().items() if t.endswith(ending)]] = True

    def _encoded(self, words: list[str]) -> Iterator[tuple[list[str], np.ndarray, np.ndarray]]:
        """The words in parts, in any order, each with all its ids and each word's number of them."""
        other = [w for w in words if not w.isalpha()]
        plain = [w for w in words if w.isalpha()]
        for i in range(0, len(plain), 1000):
            part = plain[i:i + 1000]
            ids = np.array(self.tokenizer.encode(" ".join(part), add_special_tokens=False).ids, np.uint32)
            cuts = np.flatnonzero(self.ends[ids]) + 1
            if len(cuts) == len(part) and cuts[-1] == len(ids):
                yield part, ids, np.diff(cuts, prepend=0)
            else:
                other += part
        for i in range(0, len(other), 1000):
            part = other[i:i + 1000]
            coded = [e.ids for e in self.tokenizer.encode_batch_fast(part, add_special_tokens=False)]
            yield part, np.array([n for ids in coded for n in ids], np.uint32), np.array([len(ids) for ids in coded])

    @property
    def known(self) -> dict[str, int]:
        """The remembered words and where they stand."""
        return {w: i for i, w in enumerate(self.words.to_pylist()) if w}

    def learn(self, words: list[str]) -> None:
        """Encode the words that are not remembered yet."""
        self.find(pa.array(words, pa.large_string()))

    def find(self, words: pa.Array) -> np.ndarray:
        """Where the words stand among the remembered ones; new ones are encoded. If they are too many, only those in use are kept."""
        at = np.asarray(pc.fill_null(pc.index_in(words, value_set=self.words), -1)).astype(np.int64)
        new = at < 0
        if new.any():
            unknown = words.filter(pa.array(new))
            distinct = unknown.unique()
            if len(self.words) + len(distinct) > REMEMBERED:
                kept = np.union1d(at[~new], [0])
                at[~new] = np.searchsorted(kept, at[~new])
                self.ids = self.ids[runs((np.cumsum(self.size) - self.size)[kept], self.size[kept])]
                self.words, self.size = self.words.take(pa.array(kept)), self.size[kept]
            parts, ids, sizes = zip(*self._encoded(distinct.to_pylist()))
            added = pa.array([w for part in parts for w in part], pa.large_string())
            at[new] = len(self.words) + np.asarray(pc.index_in(unknown, value_set=added))
            self.words = pa.concat_arrays([self.words, added])
            self.ids, self.size = np.concatenate([self.ids, *ids]), np.concatenate([self.size, *sizes])
        return at

    def __call__(self, texts: pa.Array, end: int) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, each followed by ``end``, and each text's number of ids with it."""
        words, lengths = split_words(texts)
        coded = words.dictionary_encode()
        entry = coded.dictionary.cast(pa.large_string())
        core = pc.utf8_rtrim(entry, ".,")
        cut = pc.and_(pc.utf8_is_alnum(pc.utf8_slice_codeunits(core, -1)), pc.invert(pc.match_substring(entry, "<|")))
        core = pc.if_else(cut, core, entry)
        marked = pc.less(pc.binary_length(core), pc.binary_length(entry))
        tails = pc.replace_substring_regex(entry.filter(marked), r"(?s)^.*[^.,]", "")
        small = pc.and_(pc.string_is_ascii(core), pc.invert(pc.match_substring(core, "<|")))
        core = pc.if_else(small, pc.ascii_lower(core), core)
        found = self.find(pa.concat_arrays([core, tails]))
        both = np.zeros((len(entry), 2), np.int64)
        both[:, 0] = found[:len(entry)]
        both[np.asarray(marked).astype(bool), 1] = found[len(entry):]
        n = self.size[both.ravel()]
        flat = np.append(self.ids[runs((np.cumsum(self.size) - self.size)[both.ravel()], n)], np.uint32(end))
        size = np.append(n.reshape(-1, 2).sum(1), 1)
        ends = np.cumsum(lengths + 1) - 1
        which = np.full(len(words) + len(lengths), len(entry))
        inner = np.ones(len(which), bool)
        inner[ends] = False
        which[inner] = np.asarray(coded.indices)
        n = size[which]
        return flat[runs((np.cumsum(size) - size)[which], n)], np.diff(np.cumsum(n)[ends], prepend=0)


def plan_sequences(counts: np.ndarray, capacity: int) -> pd.DataFrame:
    """Places for ``counts[n]`` documents of ``n`` tokens in as few sequences as best-two-fit finds.

    Each row gives a place to ``copies`` documents of ``length`` tokens, from number
    ``first`` on, at ``offset`` of the sequences from ``sequence`` on, one in each.
    """
    left = counts.astype(np.int64).copy()
    left[0] = 0
    given = np.zeros_like(left)
    places, sequence = [], 0
    sizes = np.arange(capacity + 1)
    while left.any():
        free, bin_ = left.copy(), []
        gap = capacity
        while True:
            fits = np.flatnonzero(free[:gap + 1])
            if not len(fits):
                break
            take = int(min(free[fits[-1]], gap // fits[-1]))
            bin_ += [int(fits[-1])] * take
            free[fits[-1]] -= take
            gap -= int(fits[-1]) * take
        while gap:
            smallest = bin_[-1]
            room = smallest + gap
            below = np.maximum.accumulate(np.where(free > 0, sizes, 0))
            a = np.flatnonzero(free[:room + 1])
            a = a[a < room]
            b = below[room - a]
            alone = (b == a) & (free[a] < 2)
            b = np.where(alone, below[np.maximum(a - 1, 0)], b)
            total = np.where(b > 0, a + b, 0)
            if not len(a) or total.max() <= smallest:
                break
            i = int(total.argmax())
            pair = sorted((int(a[i]), int(b[i])), reverse=True)
            free[smallest] += 1
            free[pair[0]] -= 1
            free[pair[1]] -= 1
            bin_ = sorted([*bin_[:-1], *pair], reverse=True)
            gap = capacity - sum(bin_)
        used = np.bincount(bin_, minlength=capacity + 1)
        copies = int((left[used > 0] // used[used > 0]).min())
        offset = 0
        for size in bin_:
            places.append((size, int(given[size]), copies, sequence, offset))
            given[size] += copies
            offset += size
        left -= used * copies
        sequence += copies
    return pd.DataFrame(places, columns=["length", "first", "copies", "sequence", "offset"], dtype="int64")


def pack_documents(df: DataFrame, tokenizer: str, text: str = "text", capacity: int = 2048, end: int = 0,
                   keep_ids: bool = False) -> DataFrame:
    """Tokenise the texts of ``df`` and place them in sequences of at most ``capacity`` tokens.

    ``tokenizer`` is the path of a tokenizer definition, read on the driver. Each
    text is followed by the token ``end``, so a null or empty text is that token
    alone. Only longer documents are cut, into full pieces and a last shorter one.
    Returns one row per piece: the other columns of ``df`` with ``piece``, ``start``
    (tokens of the document before it), ``length``, ``ids_crc32`` (of the ids as
    little-endian 32-bit numbers), ``sequence_id`` and ``offset``, replacing columns
    so named; with ``keep_ids`` also ``ids``. Repeated rows are packed each.
    """
    added = [T.StructField("piece", T.IntegerType()), T.StructField("start", T.LongType()),
             T.StructField("length", T.LongType()), T.StructField("ids_crc32", T.LongType())]
    if keep_ids:
        added.append(T.StructField("ids", T.ArrayType(T.IntegerType())))
    df = df.drop(*(f.name for f in added), "sequence_id", "offset", "ids")
    rest = [f for f in df.schema if f.name != text]
    schema = T.StructType([*rest, *added])
    arrow = to_arrow_schema(schema)
    with open(tokenizer, encoding="utf-8") as f:
        definition = df.sparkSession.sparkContext.broadcast(f.read())

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = prepared(WordEncoder, definition.value)
        for batch in batches:
            for i, j in slices(batch["text"], 2 << 20):
                ids, n = encode(batch["text"].slice(i, j - i), end)
                pieces = -(-n // capacity)
                doc = np.repeat(np.arange(j - i), pieces)
                piece = np.arange(len(doc)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
                start = piece * capacity
                length = np.minimum(n[doc] - start, capacity)
                at = (np.cumsum(n) - n)[doc] + start
                spans = list(zip(at.tolist(), (at + length).tolist()))
                columns = [batch[f.name].slice(i, j - i).take(pa.array(doc)) for f in rest]
                columns += [pa.array(piece.astype(np.int32)), pa.array(start), pa.array(length),
                            pa.array([zlib.crc32(ids[a:b]) for a, b in spans], pa.int64())]
                if keep_ids:
                    columns.append(pa.array([ids[a:b].astype(np.int32) for a, b in spans], pa.list_(pa.int32())))
                yield from pa.Table.from_arrays(columns, names=arrow.names).cast(arrow).to_batches()

    source = df.select(*(f"`{f.name}`" for f in rest), F.col(f"`{text}`").alias("text"))
    pieces = materialised(source.mapInArrow(cut, schema))
    lengths = pieces.groupBy("length").count().toPandas()
    counts = np.zeros(capacity + 1, np.int64)
    counts[lengths["length"]] = lengths["count"]
    plan = plan_sequences(counts, capacity).sort_values(["length", "first"])
    # Only lengths and numbers go to Python: ids stay in Spark's rows, and the encoder's words are not needed any more.
    of_length = {int(n): (g["first"].to_numpy(), g["sequence"].to_numpy(), g["offset"].to_numpy())
                 for n, g in plan.groupby("length")}

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, number: pd.Series) -> pd.DataFrame:
        prepared.cache_clear()
        sequence, offset = np.zeros(len(length), np.int64), np.zeros(len(length), np.int64)
        for n in length.unique():
            own = (length == n).to_numpy()
            first, sequences, offsets = of_length[int(n)]
            k = np.searchsorted(first, number[own], side="right") - 1
            sequence[own], offset[own] = sequences[k] + number[own] - first[k], offsets[k]
        return pd.DataFrame({"sequence_id": sequence, "offset": offset})

    by = ["ids_crc32", "start", *(f.name for f in rest if isinstance(f.dataType, (T.LongType, T.StringType)))]
    rows = numbered(pieces, ["length"], by, int(counts.sum()), "_place")
    return rows.withColumn("_at", place("length", "_place")).select(*(f"`{f.name}`" for f in schema), "_at.sequence_id", "_at.offset")
