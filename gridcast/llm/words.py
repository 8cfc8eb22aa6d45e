"""Splitting whole texts into words, many documents at a time."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: A word is a maximal run of characters other than the ASCII white space below.
WORD = r"[^\x20\x09-\x0D]+"
_SPACES = {c: 0x20 for c in range(0x09, 0x0E)}
_AS_IS = bytes(_SPACES.get(c, c) for c in range(256))
_LOWER = bytes(c + 32 if 0x41 <= c <= 0x5A else _SPACES.get(c, c) for c in range(256))


@lru_cache(maxsize=1)
def prepared(make: Callable, what: Any) -> Any:
    """``make(what)``, which a worker keeps until it needs another.

    Workers outlive the job that they prepared a reader of texts for. With one for all
    kinds of readers, the words that an earlier job remembered do not add to a later one's.
    """
    return make(what)


def plain(texts: pa.Array, lower: bool = False) -> pa.Array:
    """The texts with every white-space character turned into a space, nulls into empty texts.

    With ``lower``, the letters A-Z become lower case. Both changes touch
    single-byte characters only, so they are made on the UTF-8 bytes at once.
    """
    if isinstance(texts, pa.ChunkedArray):
        texts = pa.concat_arrays(texts.chunks) if texts.num_chunks else pa.array([], pa.string())
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    if len(texts) == 0:
        return texts
    _, where, data = texts.buffers()
    at = np.frombuffer(where, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    raw = data.slice(at[0], at[-1] - at[0]).to_pybytes() if data is not None else b""
    return pa.LargeStringArray.from_buffers(
        len(texts), pa.py_buffer(at - at[0]), pa.py_buffer(raw.translate(_LOWER if lower else _AS_IS)))


def split_words(texts: pa.Array, lower: bool = False) -> tuple[pa.Array, np.ndarray]:
    """All words of the texts in order, and how many each text has."""
    parts = pc.split_pattern(plain(texts, lower), " ")
    flat = parts.flatten()
    full = np.asarray(pc.greater(pc.binary_length(flat), 0)).astype(bool)
    before = np.concatenate(([0], np.cumsum(full)))
    at = np.concatenate(([0], np.cumsum(np.asarray(pc.list_value_length(parts)).astype(np.int64))))
    return flat.filter(pa.array(full)), np.diff(before[at])


def slices(texts: pa.Array, most_bytes: int) -> Iterator[tuple[int, int]]:
    """Cut an array of texts into runs of about ``most_bytes``; a longer text is a run of its own.

    Before each run and after the last, Arrow gives the memory that it holds unused back
    to the system: else a worker keeps the most that any run needed, also while it idles.
    """
    size = np.asarray(pc.fill_null(pc.binary_length(texts), 0)).astype(np.int64)
    start, held = 0, 0
    for i, s in enumerate(size.tolist()):
        if held and held + s > most_bytes:
            pa.default_memory_pool().release_unused()
            yield start, i
            start, held = i, 0
        held += s
    if start < len(size):
        pa.default_memory_pool().release_unused()
        yield start, len(size)
    pa.default_memory_pool().release_unused()
