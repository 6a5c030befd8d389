"""Whole texts as numpy arrays inside Spark tasks.

:func:`map_texts` hands an operator the text column of a DataFrame piece by
piece, as Arrow arrays of a few megabytes, and appends the columns it returns.
:func:`hash_words` turns such an array into one 64-bit hash per word without a
Python loop over words or documents.
"""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterator
from contextlib import suppress

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..sources.tables import read_table

#: Bytes of text handed over at once; one longer text still comes whole.
PIECE_BYTES = 4 << 20
#: Bytes hashed at once; a longer word still is hashed whole.
BLOCK_BYTES = 1 << 18

# Space, tab, line feed, vertical tab, form feed and carriage return separate words.
_KIND = np.ones(256, dtype=np.uint8)
_KIND[[0x20, *range(0x09, 0x0E)]] = 0
_MARKS = _KIND.copy()
_MARKS[[b for b in range(0x21, 0x7F) if not chr(b).isalnum()]] = 2
_AS_IS = np.arange(256, dtype=np.uint8)
_LOWER = _AS_IS.copy()
_LOWER[ord("A"):ord("Z") + 1] += 32

_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))


def read_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "documents")


def release_memory() -> None:
    """Give back what a finished task no longer needs: Spark keeps its Python workers, and they keep their memory."""
    pa.default_memory_pool().release_unused()
    with suppress(AttributeError, OSError):  # only some C libraries can do this
        ctypes.CDLL(None).malloc_trim(0)


def pieces(batches: Iterator[pa.RecordBatch], column: str | int, size: int = PIECE_BYTES) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about ``size`` bytes of ``column``."""
    for batch in batches:
        if not batch.num_rows:
            continue
        ends = np.cumsum(byte_lengths(batch.column(column)))
        start = 0
        while start < batch.num_rows:
            done = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, done + size, side="right")))
            yield batch.slice(start, stop - start)
            start = stop


def byte_lengths(texts: pa.Array) -> np.ndarray:
    """UTF-8 length of every text; null counts as empty."""
    return pc.binary_length(texts).fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64)


def utf8(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All texts' bytes in one array, and where each text starts (one more entry than texts); null is empty."""
    column = texts.fill_null("").cast(pa.large_string())
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, dtype=np.int64)[column.offset:column.offset + len(column) + 1]
    if data is None or at[-1] == at[0]:
        return np.empty(0, dtype=np.uint8), np.zeros(len(column) + 1, dtype=np.int64)
    return np.frombuffer(data, dtype=np.uint8)[at[0]:at[-1]], at - at[0]


def map_texts(docs: DataFrame, compute: Callable[..., list], fields: list[T.StructField],
              keep: list[str], text: str = "text", also: tuple[str, ...] = ()) -> DataFrame:
    """Columns ``keep`` of ``docs`` and the columns that ``compute`` returns for each piece of texts.

    ``compute`` gets the texts and then the columns ``also``. A kept column
    with the name of a computed one is replaced by it.
    """
    added = {f.name.lower() for f in fields}
    keep = [c for c in keep if c.lower() not in added]
    schema = T.StructType([docs.schema[c] for c in keep] + fields)
    names = [f.name for f in schema]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches, len(keep)):
            columns = [piece.column(i) for i in range(len(keep))]
            columns += [c if isinstance(c, pa.Array) else pa.array(c) for c in compute(*piece.columns[len(keep):])]
            yield pa.RecordBatch.from_arrays(columns, names=names)
        release_memory()

    source = docs.select(*[F.col(f"`{c}`") for c in keep], F.col(text).cast("string").alias("__text"),
                         *[F.col(c).alias(f"__{i}") for i, c in enumerate(also)])
    return source.mapInArrow(run, schema)


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers so that every output bit depends on every input bit."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


_powers: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers 0 to ``n`` of the hash base and of its inverse, modulo 2**64."""
    size = max(BLOCK_BYTES, n) + 1
    if size not in _powers:
        _powers.clear()
        _powers[size] = tuple(np.cumprod(np.r_[np.uint64(1), np.full(size - 1, b, dtype=np.uint64)], dtype=np.uint64)
                              for b in (_BASE, _BASE_INVERSE))
    return _powers[size]


def hash_words(texts: pa.Array, lower: bool = True, split_marks: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """A hash of every word, and the index of each text's first word (one more entry than texts).

    Words are runs of characters other than space, tab and line breaks. With
    ``lower``, A-Z count as a-z; with ``split_marks``, runs of ASCII punctuation
    are words of their own. A word's hash is a polynomial in its bytes,
    taken from running sums over the block, so its position has no effect.
    """
    data, at = utf8(texts)
    table, kinds = _LOWER if lower else _AS_IS, _MARKS if split_marks else _KIND
    hashes, starts, pos = [], [], 0
    while pos < len(data):
        end = _block_end(data, at, pos)
        block = data[pos:end]
        kind = kinds[block]
        change = np.ones(len(block) + 1, dtype=bool)
        np.not_equal(kind[1:], kind[:-1], out=change[1:-1])
        change[at[np.searchsorted(at, pos):np.searchsorted(at, end)] - pos] = True
        first, last = (kind > 0) & change[:-1], (kind > 0) & change[1:]
        begin, stop = np.flatnonzero(first), np.flatnonzero(last) + 1
        up, down = powers(len(block))
        sums = np.zeros(len(block) + 1, dtype=np.uint64)
        np.cumsum((table[block].astype(np.uint64) + np.uint64(1)) * up[:len(block)], out=sums[1:])
        hashes.append(mix((sums[stop] - sums[begin]) * down[begin]))
        starts.append(begin + pos)
        pos = end
    if not hashes:
        return np.empty(0, dtype=np.uint64), np.zeros(len(texts) + 1, dtype=np.int64)
    return np.concatenate(hashes), np.searchsorted(np.concatenate(starts), at)


def _block_end(data: np.ndarray, at: np.ndarray, pos: int) -> int:
    """End of the block that starts at ``pos``: a text's end or a separator, never inside a word."""
    size = BLOCK_BYTES
    while pos + size < len(data):
        border = int(at[np.searchsorted(at, pos + size, side="right") - 1])
        if border > pos:
            return border
        spaces = np.flatnonzero(_KIND[data[pos:pos + size]] == 0)
        if len(spaces):
            return pos + int(spaces[-1]) + 1
        size *= 2
    return len(data)


def shingles(words: np.ndarray, n: int) -> np.ndarray:
    """A hash of every run of ``n`` words of one text; with fewer words, one of the whole sequence."""
    if not len(words):
        return words
    n = min(n, len(words))
    out = words[:len(words) - n + 1].copy()
    for k in range(1, n):
        out = out * _BASE + words[k:len(words) - n + 1 + k]
    return mix(out + np.uint64(n))
