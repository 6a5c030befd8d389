"""Exact nearest vectors by inner product, found with MaxScore.

Each dimension is a term whose postings are a column of every block of
vectors. A block of queries goes through its terms from the one that can add
most to the one that can add least. The *essential* terms come first: without
them no vector can reach the lowest score that still counts. The other terms
are only added while a vector is competitive, that is, while its score so far
and the bound of the terms left reach that score. Each task keeps the best
vectors of its share of the table (a shard); a last step merges the shards.

All sums are exact integers, so the result equals that of comparing all pairs.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..sources.tables import read_table
from .vectors import LOWEST, Best, Block, exact_type, products, same_width, scored_blocks, vector_blocks, whole_vector

#: Terms after the essential ones are added so many at a time.
STEP = 8
#: With fewer competitive pairs than this share, each pair is finished by itself.
FEW = 1 / 16
#: Vectors whose scores give the first bound of a query.
FIRST = 512


def competitive_pairs(queries: np.ndarray, rows: np.ndarray, least: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Index of row, index of query and score of every pair that reaches the query's ``least`` score."""
    queries, rows = same_width(queries, rows)
    kind = exact_type(queries, rows)
    if kind is np.int64:
        scores = rows.astype(kind) @ queries.astype(kind).T
        row, query = np.nonzero(scores >= least)
        return row, query, scores[row, query]
    terms = np.argsort(-np.abs(queries).mean(axis=0) * np.abs(rows).max(axis=0), kind="stable")
    queries, rows = queries[:, terms].astype(kind), rows[:, terms].astype(kind)
    width, bound = len(terms), _bounds(queries, rows)
    floor = least.astype(np.float64)
    done = int((bound >= floor[:, None]).sum(axis=1).max())  # the essential terms
    done = min(width, max(done, 1))
    scores = rows[:, :done] @ queries[:, :done].T
    while True:
        alive = scores >= (floor - bound[:, done]).astype(kind)
        if done == width or np.count_nonzero(alive) < FEW * alive.size:
            break
        upto = min(width, done + STEP)
        scores += rows[:, done:upto] @ queries[:, done:upto].T
        done = upto
    row, query = np.nonzero(alive)
    score = scores[row, query]
    if done < width:
        score = score + np.einsum("ij,ij->i", rows[row, done:], queries[query, done:])
        reached = score >= floor[query]
        row, query, score = row[reached], query[reached], score[reached]
    return row, query, score.astype(np.int64)


def _bounds(queries: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """At [q, n]: the most that the terms from the n-th on can add to a score of query q, rounded up."""
    def rest(values: np.ndarray) -> np.ndarray:
        sums = np.cumsum(values[:, ::-1], axis=1, dtype=np.float64)[:, ::-1]
        return np.concatenate([sums, np.zeros((len(values), 1))], axis=1)

    by_term = rest(np.abs(queries).astype(np.float64) * np.abs(rows).max(axis=0))
    by_length = np.sqrt(rest(queries.astype(np.float64) ** 2)) * np.sqrt(rest(rows.astype(np.float64) ** 2).max(axis=0))
    return np.ceil(np.minimum(by_term, by_length * (1 + 1e-9)))


def nearest(queries: DataFrame, rows: DataFrame, k: int, key: str = "vec_id", vector: str = "embedding", scale: float = 256.0) -> DataFrame:
    """The ``k`` rows with the highest inner product for every query, without the query's own id.

    Components are multiplied by ``scale`` and rounded down first. Returns
    ``query_id``, ``rank`` (from 1), ``key`` and ``score``; equal scores come by
    smaller key. Rows with a null key, a null vector or a null, infinite or
    undefined component take no part. A shorter vector counts as if it ended
    in zeros. Of queries with the same key, the one with the largest vector
    counts; repeated rows each take a rank.
    """
    ready = F.col(key).isNotNull() & whole_vector(vector)
    asked = queries.where(ready).groupBy(F.col(key).cast("bigint").alias("id")).agg(F.max(vector).alias("vector"))
    stored = rows.where(ready).select(F.col(key).cast("bigint").alias("id"), F.col(vector).alias("vector"))
    blocks = [vector_blocks(df, "vector", ["id"], scale) for df in (asked, stored)]

    def start(q: Block) -> Best:
        return Best(len(q.values), k)

    def score(best: Best, q: Block, r: Block) -> None:
        own, few = q.columns["id"], slice(0, FIRST if (best.least == LOWEST).any() else 0)
        least = best.bound(products(q.values, r.values[few]), own[:, None] != r.columns["id"][few])
        row, query, scores = competitive_pairs(q.values, r.values, least)
        ids = r.columns["id"][row]
        other = ids != own[query]
        best.add(query[other], scores[other], ids[other])

    def result(best: Best, q: Block) -> list[np.ndarray]:
        return [q.columns["id"][best.query], best.id, best.score]

    found = scored_blocks(blocks[0], ["id"], blocks[1], ["id"], start, score, result, ["query_id", "id", "score"])
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", F.col("id").alias(key), "score")


def sampled_queries(key: str = "vec_id", every: int = 50) -> Column:
    """Whether a row's key makes it a query."""
    return F.col(key) % every == 0


def embedding_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every 50th embedding, by id, its five nearest others."""
    rows = read_table(spark, tables_dir, "embeddings")
    return nearest(rows.where(sampled_queries()), rows, k=5)
