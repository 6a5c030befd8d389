"""Vector search and hard negatives against a comparison of all pairs, over small tables that the tests make up."""

import random

import numpy as np
import pytest

from cardledger.llm.hard_negatives import hard_negatives
from cardledger.llm.vector_search import competitive_pairs, nearest

SCHEMA = "vec_id long, embedding array<double>, label int, __0 string, query_id int"
ODD = [(None, [1.0, 0.0], 1), (5, None, 1), (15, [None, 1.0], 1), (25, [float("nan"), 1.0], 2), (35, [float("inf")], 2),
       (45, [], 3), (55, [0.5], 3), (65, [0.25, 0.5, 0.5], None), (75, [-3.0, 1e30], 4)]


def made_up_rows(n=300, seed=3):
    """Few different components, so that many scores tie; every ninth vector repeats another."""
    rng = random.Random(seed)
    rows = [(i, [rng.choice((-0.5, 0.0, 0.25, 0.5)) for _ in range(6)], rng.randrange(4)) for i in range(100, 100 + n)]
    return [(i, rows[0][1] if i % 9 == 0 else v, y) for i, v, y in rows] + ODD


def table(spark, rows):
    return spark.createDataFrame([(*r, "kept out", 7) for r in rows], SCHEMA).repartition(5)


def usable(rows, labelled=False):
    ok = [r for r in rows if r[0] is not None and r[1] is not None and all(x is not None and np.isfinite(x) for x in r[1])]
    return [(i, [int(np.clip(np.floor(4 * x), -2 ** 62, 2 ** 62)) for x in v], y) for i, v, y in ok if not labelled or y is not None]


def ranked(of, rows):
    """All other rows with their score, best first. Sums wrap at 64 bits."""
    def score(a, b):
        total = sum(x * y for x, y in zip(a, b))
        return (total + 2 ** 63) % 2 ** 64 - 2 ** 63

    return sorted(((-score(of[1], v), i, y) for i, v, y in rows if i != of[0]))


def test_nearest_equals_comparing_all_pairs(spark):
    rows = made_up_rows()
    df = table(spark, rows)
    got = {(r.query_id, r["rank"]): (r.vec_id, r.score) for r in nearest(df.where("vec_id % 5 = 0"), df, k=4, scale=4.0).collect()}
    ready = usable(rows)
    want = {(q[0], n): (i, -s) for q in ready if q[0] % 5 == 0 for n, (s, i, _) in enumerate(ranked(q, ready)[:4], 1)}
    assert got == want


def test_competitive_pairs_lose_none():
    rng = np.random.default_rng(0)
    rows, queries = (rng.integers(-90, 90, (n, 40)) * (1 + 5 * (np.arange(40) < 8)) for n in (500, 30))
    scores = rows @ queries.T
    for least in (np.full(30, -10 ** 9), np.sort(scores, axis=0)[-5], np.full(30, 10 ** 9)):
        row, query, score = competitive_pairs(queries, rows, least)
        assert {*zip(row, query)} == {*zip(*np.nonzero(scores >= least))}
        assert (score == scores[row, query]).all()


def test_hard_negatives_equal_comparing_all_pairs(spark):
    rows = made_up_rows(seed=8)
    df = table(spark, rows)
    got = {tuple(r) for r in hard_negatives(df.where("vec_id % 5 = 0"), df, positives=3, negatives=2, percent=70, scale=4.0).collect()}
    ready, want = usable(rows, labelled=True), set()
    for anchor in (r for r in ready if r[0] % 5 == 0):
        order = ranked(anchor, ready)
        for p, positive, _ in [x for x in order if x[2] == anchor[2]][:3]:
            hard = [x for x in order if x[2] != anchor[2] and 70 * -p <= 100 * -x[0] <= 100 * -p][:2]
            want |= {(anchor[0], positive, n, i, -p, -s) for n, (s, i, _) in enumerate(hard, 1)}
    assert len(want) > 100
    assert got == want


@pytest.mark.parametrize("rows", [[], ODD[:5], [(10, [1.0], 1)]])
def test_tables_without_partners_give_no_row(spark, rows):
    df = table(spark, rows) if rows else spark.createDataFrame([], SCHEMA)
    assert nearest(df, df, k=3).collect() == hard_negatives(df, df).collect() == []


def test_repeated_rows_each_take_a_rank(spark):
    df = table(spark, [(1, [1.0], 1), (2, [1.0], 1), (2, [1.0], 1), (3, [0.9], 2), (3, [0.9], 2)])
    one = df.where("vec_id = 1")
    assert [r.vec_id for r in nearest(one, df, k=4).orderBy("rank").collect()] == [2, 2, 3, 3]
    assert sorted((r.positive_id, r["rank"], r.negative_id) for r in hard_negatives(one, df).collect()) == [(2, 1, 3), (2, 1, 3), (2, 2, 3), (2, 2, 3)]
