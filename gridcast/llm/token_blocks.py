"""Word sequences in compact blocks, and the exchange of 64-bit keys between them.

Counting word sequences over a large corpus moves one row per occurrence if it
is written as a plain explode and group-by. Here documents are first written as
*blocks* of about a million words, as numbers into the block's own dictionary. A
block then sends each of its distinct 64-bit keys once, in sorted and compressed
runs, to the *bucket* that owns the key's range. The bucket adds up what all
blocks hold and answers each of them. A key that a third of all documents contain
is therefore one entry per block, and no group grows with its occurrences.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from gridcast.llm.words import slices, split_words
from gridcast.session import shared_root

BLOCK_BYTES = 6 << 20
#: Distinct keys that one bucket gets from the whole corpus, at most about this many.
BUCKET_KEYS = 1 << 20
REQUEST = "block bigint, bucket bigint, keys binary, counts binary"


def materialised(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and cut its lineage there."""
    shared_root(df.sparkSession)
    return df.checkpoint()


def pack(a: np.ndarray) -> bytes:
    """A number array as compressed bytes, equal byte positions side by side."""
    raw = np.ascontiguousarray(a).view(np.uint8).reshape(-1, a.dtype.itemsize).T.tobytes()
    return len(raw).to_bytes(8, "little") + pa.compress(raw, codec="zstd", asbytes=True)


def unpack(data: bytes, dtype) -> np.ndarray:
    """The array that ``pack`` was given."""
    size, width = int.from_bytes(data[:8], "little"), np.dtype(dtype).itemsize
    raw = pa.decompress(data[8:], decompressed_size=size, codec="zstd", asbytes=True) if size else b""
    return np.frombuffer(np.frombuffer(raw, np.uint8).reshape(width, -1).T.tobytes(), dtype)


def pack_sorted(keys: np.ndarray) -> bytes:
    """Sorted 64-bit keys as compressed differences."""
    return pack(np.diff(keys, prepend=np.uint64(0)))


def unpack_sorted(data: bytes) -> np.ndarray:
    return np.cumsum(unpack(data, np.uint64), dtype=np.uint64)


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly over their range (the finaliser of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def word_hashes(words: pa.Array) -> np.ndarray:
    """A 64-bit hash of each word, equal in every process."""
    return mixed(pd.util.hash_array(words.to_numpy(zero_copy_only=False).astype(object), categorize=False))


def window_hashes(h: np.ndarray, length: int) -> np.ndarray:
    """Hash of every run of ``length`` consecutive entries, by its start.

    Runs of 1, 2, 4, ... entries are combined, so the work grows with the
    logarithm of the length.
    """
    if len(h) < length:
        return np.empty(0, np.uint64)
    base, power = 0x9E3779B97F4A7C15, 1
    run, out, done = h, None, 0
    while True:
        if length & power:
            if out is None:
                out = run
            else:
                n = min(len(out), len(run) - done)
                out = out[:n] + run[done:done + n] * np.uint64(pow(base, done, 1 << 64))
            done += power
        if done == length:
            return mixed(out[:len(h) - length + 1])
        run = run[:-power] + run[power:] * np.uint64(pow(base, power, 1 << 64))
        power *= 2


def pack_words(words: pa.Array) -> bytes:
    """Distinct words as one compressed text."""
    return pack(np.frombuffer(" ".join(words.to_pylist()).encode(), np.uint8))


def unpack_words(data: bytes) -> pa.Array:
    text = unpack(data, np.uint8).tobytes().decode()
    return pc.split_pattern(pa.array([text] if text else [], pa.large_string()), " ").flatten()


def token_blocks(df: DataFrame, text: str = "text", part: str | None = None, lower: bool = False,
                 block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Write the documents of ``df`` as blocks and return the written table.

    Columns: ``block`` (unique number), ``part`` (the value of column ``part``,
    else 0; one per block), ``docs`` (all other columns of its documents, as
    structs), ``lengths`` (words of each document), ``ids`` (words as numbers into
    the block's dictionary), ``words`` (the dictionary) and ``n_words``.
    """
    rest = T.StructType([f for f in df.schema if f.name not in (text, part)])
    schema = T.StructType([
        T.StructField("block", T.LongType()), T.StructField("part", T.IntegerType()),
        T.StructField("docs", T.ArrayType(rest)), T.StructField("lengths", T.BinaryType()),
        T.StructField("ids", T.BinaryType()), T.StructField("words", T.BinaryType()),
        T.StructField("n_words", T.LongType())])
    arrow = to_arrow_schema(schema)
    struct = arrow.field("docs").type.value_type
    source = df.select(
        F.col(f"`{text}`").alias("text"), (F.col(f"`{part}`").cast("int") if part else F.lit(0)).alias("part"),
        F.struct(*[F.col(f"`{f.name}`") for f in rest]).alias("docs"))

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = TaskContext.get().partitionId() << 32
        for batch in batches:
            parts = np.asarray(batch["part"])
            for p in np.unique(parts):
                own = batch.filter(pa.array(parts == p))
                for i, j in slices(own["text"], block_bytes):
                    words, lengths = split_words(own["text"].slice(i, j - i), lower)
                    coded = words.dictionary_encode()
                    docs = own["docs"].slice(i, j - i).cast(struct)
                    yield pa.RecordBatch.from_arrays([
                        pa.array([block], pa.int64()), pa.array([int(p)], pa.int32()),
                        pa.ListArray.from_arrays(pa.array([0, j - i], pa.int32()), docs).cast(arrow.field("docs").type),
                        pa.array([pack(lengths.astype(np.int32))], pa.binary()),
                        pa.array([pack(np.asarray(coded.indices).astype(np.uint32))], pa.binary()),
                        pa.array([pack_words(coded.dictionary)], pa.binary()),
                        pa.array([len(words)], pa.int64())], schema=arrow)
                    block += 1

    return materialised(source.mapInArrow(build, schema))


def bucket_count(blocks: DataFrame, keys_per_word: float = 1.0) -> int:
    """How many buckets hold the keys of all blocks, if each word gives ``keys_per_word`` keys."""
    words = blocks.agg(F.sum("n_words")).first()[0] or 0
    return int(words * keys_per_word) // BUCKET_KEYS + 1


def request(block: int, keys: np.ndarray, counts: np.ndarray, n_buckets: int) -> pa.RecordBatch:
    """Rows that send a block's sorted distinct keys and their counts to the buckets."""
    owner = ((keys >> np.uint64(32)) * np.uint64(n_buckets)) >> np.uint64(32)
    cuts = np.concatenate(([0], np.flatnonzero(np.diff(owner)) + 1, [len(keys)])) if len(keys) else np.array([0])
    spans = list(zip(cuts[:-1], cuts[1:]))
    return pa.RecordBatch.from_arrays([
        pa.array([block] * len(spans), pa.int64()), pa.array([int(owner[i]) for i, _ in spans], pa.int64()),
        pa.array([pack_sorted(keys[i:j]) for i, j in spans], pa.binary()),
        pa.array([pack(counts[i:j].astype(np.int64)) for i, j in spans], pa.binary())],
        names=["block", "bucket", "keys", "counts"])


def merged(rows: pa.Table) -> tuple[list[np.ndarray], np.ndarray, np.ndarray, np.ndarray]:
    """What one bucket was sent: each row's keys, the distinct keys, where each sent key stands among them, all counts."""
    sent = [unpack_sorted(k) for k in rows["keys"].to_pylist()]
    distinct, where = np.unique(np.concatenate(sent), return_inverse=True)
    return sent, distinct, where, np.concatenate([unpack(c, np.int64) for c in rows["counts"].to_pylist()])


def repeated_keys(requests: DataFrame) -> DataFrame:
    """For each block, its keys whose counts over all blocks add up to two or more."""

    def answer(rows: pa.Table) -> pa.Table:
        sent, distinct, where, counts = merged(rows)
        twice = (np.bincount(where, weights=counts) >= 2)[where]
        ends = np.cumsum([0, *map(len, sent)])
        keys = [k[twice[i:j]] for k, i, j in zip(sent, ends, ends[1:])]
        full = [i for i, k in enumerate(keys) if len(k)]
        return pa.table({"block": rows["block"].take(pa.array(full, pa.int64())),
                         "keys": pa.array([pack_sorted(keys[i]) for i in full], pa.binary())})

    return requests.groupBy("bucket").applyInArrow(answer, "block bigint, keys binary")
