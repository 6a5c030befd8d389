"""Joins and connected components that stay even when one key holds a large share of all rows."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import materialize

SLOTS = 1 << 20


def lookup(rows: DataFrame, groups: DataFrame, on: list[str], size: str) -> DataFrame:
    """``rows`` with the columns of their group; every row has one in ``groups``, which is stored.

    Groups with over a thousandth of all rows, of which there are fewer than a
    thousand, are broadcast; the others are found by a shuffled join, in which
    no key has more rows than that.
    """
    limit = (groups.agg(F.sum(size)).first()[0] or 0) / 1000
    large, small = groups.where(F.col(size) > limit), groups.where(F.col(size) <= limit)
    return rows.join(F.broadcast(large), on).unionByName(
        rows.join(F.broadcast(large.select(on)), on, "left_anti").join(small, on))


def slot(column: str):
    """One of ``SLOTS`` numbers for each value."""
    return F.pmod(F.xxhash64(column), F.lit(SLOTS)).cast("int")


def filled_slots(keys: DataFrame, column: str) -> np.ndarray:
    """A megabyte of flags: which slots hold a value of ``column``.

    Tasks can skip most rows without a partner by it before a join. With
    more keys than slots it lets more rows pass, but never drops one.
    """
    found = np.zeros(SLOTS, dtype=bool)
    found[keys.select(slot(column).alias("slot")).distinct().toArrow()["slot"].to_numpy()] = True
    return found


def components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component`` (smallest node reachable) of every node of the edges (``a``, ``b``).

    Alternating large-star and small-star steps: each node's neighbours are
    attached to its smallest neighbour until the graph is a set of stars.
    Smallest neighbours come from aggregations, so a hub with very many edges
    is summed up within tasks first.
    """
    ordered = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct()
    stars, seen = materialize(ordered, "stars"), None
    while True:
        both = stars.unionByName(stars.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        stars = materialize(small.unionByName(least.select("a", F.col("m").alias("b"))).distinct(), "stars")
        state = stars.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen:
            break
        seen = state
    return stars.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        stars.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
