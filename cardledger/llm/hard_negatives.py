"""Hard negatives for contrastive training: near vectors of another label.

A *positive* of an anchor is one of its nearest vectors of the same label. For
each positive, a negative counts as hard if it scores at most as high, but not
much lower. The last step is a secondary sort: scored pairs are dealt by
anchor and sorted by (anchor, descending score, id). One pass over the sorted
rows opens a window at each positive and hands out the first negatives that
fall into it. It holds the open windows only, never an anchor's rows.

So that the shuffle doesn't carry every pair, two passes over blocks of
vectors choose the pairs first. Each task keeps an anchor's first positives,
then, with the final positives known, the first negatives of each window. What
a task drops has enough better pairs in the same task, so nothing is lost.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import materialize
from .vectors import LOWEST, Best, Block, products, scored_blocks, vector_blocks, whole_vector

#: Vectors whose scores give the first bound of an anchor.
FIRST = 2048
RESULT = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"


def hard_negatives(anchors: DataFrame, rows: DataFrame, positives: int = 5, negatives: int = 5, percent: int = 80,
                   key: str = "vec_id", vector: str = "embedding", label: str = "label", scale: float = 256.0) -> DataFrame:
    """For each anchor and each of its first ``positives``, the first ``negatives`` of the other labels.

    A negative must score at least ``percent`` of the positive's score and at
    most that score. Scores are inner products of the components times
    ``scale``, rounded down; higher ones come first, then smaller keys. ``rank``
    counts a positive's negatives from 1; a positive without any gives no row,
    nor does one with a score below zero.

    Keys and labels are integers. Rows with a null key, label or vector, or
    with a null, infinite or undefined component, take no part. Of anchors with
    the same key, the one with the largest vector counts; other repeated rows
    each take a rank.
    """
    def ready(df: DataFrame) -> DataFrame:
        return df.where(F.col(key).isNotNull() & F.col(label).isNotNull() & whole_vector(vector)).select(
            F.col(key).cast("bigint").alias("id"), F.col(label).cast("bigint").alias("label"), F.col(vector).alias("vector"))

    asked = ready(anchors).groupBy("id").agg(F.max(F.struct("vector", "label")).alias("row")).select("id", "row.label", "row.vector")
    stored = vector_blocks(ready(rows), "vector", ["id", "label"], scale)
    near = materialize(_nearest_positives(vector_blocks(asked, "vector", ["id", "label"], scale), stored, positives), "positives")

    scores = F.transform(F.sort_array(F.collect_list(F.struct("place", "score"))), lambda p: p["score"])
    padded = F.concat(scores, F.array_repeat(F.lit(LOWEST), F.lit(positives) - F.size(scores)))
    levels = near.groupBy(F.col("anchor").alias("id")).agg(padded.alias("levels"))
    windows = vector_blocks(asked.join(levels, "id"), "vector", ["id", "label", "levels"], scale)
    pairs = near.withColumn("negative", F.lit(0).cast("bigint")).unionByName(
        _window_negatives(windows, stored, positives, negatives, percent).withColumn("negative", F.lit(1).cast("bigint")))
    # A positive comes before the negatives with its score, so that they find its window open.
    keys = ["anchor", F.desc("score"), "negative", "id"]
    ordered = pairs.repartition("anchor").sortWithinPartitions(*keys).select("anchor", "score", "negative", "id", "place")
    return ordered.mapInArrow(lambda batches: _open_windows(batches, negatives), RESULT)


def _nearest_positives(anchors: DataFrame, rows: DataFrame, k: int) -> DataFrame:
    """The first ``k`` rows with each anchor's label: ``anchor``, ``id``, ``score`` and ``place`` from 0."""

    def score(best: Best, q: Block, r: Block) -> None:
        scores = products(q.values, r.values)
        few = slice(0, FIRST if (best.least == LOWEST).any() else 0)
        like = (q.columns["label"][:, None] == r.columns["label"][few]) & (q.columns["id"][:, None] != r.columns["id"][few])
        query, row = np.nonzero(scores >= best.bound(scores[:, few], like)[:, None])
        ids = r.columns["id"][row]
        like = (q.columns["label"][query] == r.columns["label"][row]) & (q.columns["id"][query] != ids)
        best.add(query[like], scores[query[like], row[like]].astype(np.int64), ids[like])

    found = scored_blocks(anchors, ["id", "label"], rows, ["id", "label"], lambda q: Best(len(q.values), k), score,
                          lambda best, q: [q.columns["id"][best.query], best.id, best.score], ["anchor", "id", "score"])
    place = F.row_number().over(Window.partitionBy("anchor").orderBy(F.desc("score"), "id")) - 1
    return found.withColumn("place", place.cast("bigint")).where(F.col("place") < k)


def _window_negatives(anchors: DataFrame, rows: DataFrame, windows: int, k: int, percent: int) -> DataFrame:
    """For the positive at each ``place``, the first ``k`` negatives of every task."""

    def share(score: np.ndarray) -> np.ndarray:
        """``percent`` of a score, rounded up, without passing 64 bits on the way."""
        return -(-score // 100 * percent + -score % 100 * percent // 100)

    def levels(q: Block) -> np.ndarray:
        return q.columns["levels"].reshape(len(q.values), windows)

    def score(kept: list[Best], q: Block, r: Block) -> None:
        scores = products(q.values, r.values)
        for place, best in enumerate(kept):
            top = levels(q)[:, place]
            least = np.where(top < 0, 1, np.maximum(share(np.maximum(top, 0)), best.least))  # no window below zero
            query, row = np.nonzero((scores >= least[:, None]) & (scores <= top[:, None]))
            other = q.columns["label"][query] != r.columns["label"][row]
            query, row = query[other], row[other]
            best.add(query, scores[query, row].astype(np.int64), r.columns["id"][row])

    def result(kept: list[Best], q: Block) -> list[np.ndarray]:
        parts = [(q.columns["id"][b.query], b.id, b.score, np.full(len(b.id), place)) for place, b in enumerate(kept)]
        return [np.concatenate(c) for c in zip(*parts)]

    return scored_blocks(anchors, ["id", "label", "levels"], rows, ["id", "label"], lambda q: [Best(len(q.values), k) for _ in range(windows)],
                         score, result, ["anchor", "id", "score", "place"])


def _open_windows(batches: Iterator[pa.RecordBatch], negatives: int) -> Iterator[pa.RecordBatch]:
    """Walks over sorted pairs and hands out the first negatives of each positive."""
    anchor, windows = None, {}
    names = [field.split()[0] for field in RESULT.split(", ")]
    types = [pa.int32() if name == "rank" else pa.int64() for name in names]
    for batch in batches:
        out = []
        for of, score, negative, number, place in zip(*(c.to_pylist() for c in batch.columns)):
            if of != anchor:
                anchor, windows = of, {}
            if not negative:
                windows[place] = [number, score, 0]
                continue
            window = windows[place]
            window[2] += 1
            if window[2] <= negatives:
                out.append((of, window[0], window[2], number, window[1], score))
        if out:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), types)], names=names)
