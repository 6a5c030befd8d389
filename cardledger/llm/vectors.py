"""Exact integer inner products of many vectors with many others, block by block.

:func:`vector_blocks` packs the vectors of each task into blocks of integers
and stores them. :func:`scored_blocks` pairs every query block with every row
block and hands each pair to a function in the tasks. Neither side passes
through Spark's driver, and a task holds a few blocks and what it keeps per query.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..session import materialize

BLOCK_VECTORS = 2048
#: Components beyond this size are cut to it.
LARGEST = 1 << 62
LOWEST, HIGHEST = np.iinfo(np.int64).min, np.iinfo(np.int64).max


def whole_vector(vector: str) -> Column:
    """Whether a vector is there, without null, infinite or undefined components."""
    bad = F.exists(vector, lambda x: F.isnull(x) | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.col(vector).isNotNull() & ~F.coalesce(bad, F.lit(False))


def _matrix(vectors: pa.Array, scale: float) -> np.ndarray:
    """Each component times ``scale``, rounded down; shorter vectors end in zeros."""
    lengths = np.diff(vectors.offsets.to_numpy())
    values = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64) * scale
    values = np.clip(np.floor(values), -float(LARGEST), float(LARGEST)).astype(np.int64)
    width = max(1, int(lengths.max()))
    out = np.zeros((len(lengths), width), dtype=np.int64)
    out[np.arange(width) < lengths[:, None]] = values
    return out


def _integers(column: pa.Array) -> bytes:
    if pa.types.is_list(column.type):
        column = column.flatten()
    return column.to_numpy(zero_copy_only=False).astype(np.int64).tobytes()


def vector_blocks(rows: DataFrame, vector: str, columns: list[str], scale: float = 1.0, name: str = "vector-blocks") -> DataFrame:
    """The vectors of ``rows`` in stored blocks, each with the ``columns`` of its vectors.

    ``columns`` hold integers or, for every row alike many, lists of integers; none is null.
    """
    types = {"block": pa.int64(), "vectors": pa.int64(), "width": pa.int64(), "values": pa.binary()} | dict.fromkeys(columns, pa.binary())
    schema = T.StructType([T.StructField(n, T.BinaryType() if t == pa.binary() else T.LongType()) for n, t in types.items()])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 33
        for batch in batches:
            for start in range(0, batch.num_rows, BLOCK_VECTORS):
                part = batch.slice(start, BLOCK_VECTORS)
                values = _matrix(part.column(0), scale)
                size = next(t for t in (np.int16, np.int32, np.int64) if np.abs(values).max() <= np.iinfo(t).max)
                row = [number, len(values), values.shape[1], values.astype(size).tobytes(), *[_integers(c) for c in part.columns[1:]]]
                yield pa.RecordBatch.from_arrays([pa.array([x], t) for x, t in zip(row, types.values())], names=list(types))
                number += 1

    return materialize(rows.select(F.col(vector), *columns).mapInArrow(run, schema), name)


@dataclass
class Block:
    """Vectors as rows of an integer matrix, with their other columns."""

    number: int
    values: np.ndarray
    columns: dict[str, np.ndarray]


def _block(row: dict, side: str, columns: list[str]) -> Block:
    n, width = row[side + "vectors"], row[side + "width"]
    raw = row[side + "values"]
    values = np.frombuffer(raw, dtype=f"i{len(raw) // (n * width)}").reshape(n, width)
    held = {c: np.frombuffer(row[side + c], dtype=np.int64) for c in columns}
    return Block(row[side + "block"], values, {c: a if len(a) == n else a.reshape(n, -1) for c, a in held.items()})


def scored_blocks(queries: DataFrame, query_columns: list[str], rows: DataFrame, row_columns: list[str], start: Callable[[Block], object],
                  score: Callable[[object, Block, Block], None], result: Callable[[object, Block], list[np.ndarray]], names: list[str]) -> DataFrame:
    """Integer columns ``names`` that tasks gather for their query blocks from all row blocks.

    ``start`` makes what a task keeps for a query block, ``score`` takes in a
    row block, and ``result`` turns what was kept into columns.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept: dict[int, tuple[object, Block]] = {}
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1).to_pylist()[0]
                q, r = _block(row, "q_", query_columns), _block(row, "r_", row_columns)
                if q.number not in kept:
                    kept[q.number] = start(q), q
                score(kept[q.number][0], q, r)
        for state, q in kept.values():
            yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()) for a in result(state, q)], names=names)

    pairs = (queries.select(*[F.col(c).alias("q_" + c) for c in queries.columns])
             .crossJoin(rows.select(*[F.col(c).alias("r_" + c) for c in rows.columns])))
    return pairs.mapInArrow(run, T.StructType([T.StructField(c, T.LongType()) for c in names]))


def same_width(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Both matrices without the columns that only one has: those add nothing to an inner product."""
    width = min(a.shape[1], b.shape[1])
    return a[:, :width], b[:, :width]


def exact_type(a: np.ndarray, b: np.ndarray) -> type:
    """The fastest number type that holds every partial sum of the inner products without rounding."""
    most = float(np.abs(a).max(initial=0)) * float(np.abs(b).max(initial=0)) * a.shape[1]
    return np.float32 if most < 1 << 24 else np.float64 if most < 1 << 53 else np.int64


def products(queries: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """The inner product of every query (down) with every row (across)."""
    queries, rows = same_width(queries, rows)
    kind = exact_type(queries, rows)
    return queries.astype(kind) @ rows.astype(kind).T


class Best:
    """The ``k`` highest scores of each query so far; of equal scores, the smaller ids come first."""

    def __init__(self, queries: int, k: int):
        self.k = k
        self.query, self.score, self.id = (np.empty(0, dtype=np.int64) for _ in range(3))
        self.least = np.full(queries, LOWEST)
        self.least_id = np.full(queries, HIGHEST)

    def add(self, query: np.ndarray, score: np.ndarray, ids: np.ndarray) -> None:
        """Take in candidates, given by the index of their query, their score and their id."""
        better = (score > self.least[query]) | (score == self.least[query]) & (ids < self.least_id[query])
        if not better.any():
            return
        query, score, ids = (np.concatenate([a, b[better]]) for a, b in ((self.query, query), (self.score, score), (self.id, ids)))
        order = np.lexsort((ids, -score, query))
        place = np.arange(len(order)) - np.searchsorted(query[order], query[order])
        order, place = order[place < self.k], place[place < self.k]
        self.query, self.score, self.id = query[order], score[order], ids[order]
        last = place == self.k - 1
        self.least[self.query[last]], self.least_id[self.query[last]] = self.score[last], self.id[last]

    def bound(self, scores: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """The score that a candidate of each query must reach.

        For queries with fewer than ``k`` candidates so far, it comes from the
        ``scores`` of some new ones (across), of which those in ``counts`` count.
        """
        new = self.least == LOWEST
        if not new.any() or scores.shape[1] < self.k:
            return self.least
        held = np.where(counts[new], scores[new].astype(np.int64), LOWEST)
        least = self.least.copy()
        least[new] = np.partition(held, held.shape[1] - self.k, axis=1)[:, held.shape[1] - self.k]
        return least
