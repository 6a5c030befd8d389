"""Estimates stay within their stated error of exact values computed by brute force."""

from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from cardledger import jobs


@pytest.fixture(scope="module")
def ledger(small_dir):
    return {t: pq.read_table(f"{small_dir}/{t}.parquet").to_pylist()
            for t in ("ledger_merchants", "ledger_batches", "ledger_txns")}


def test_distinct_cards_per_merchant(spark, small_dir, ledger):
    batch_merchant = {b["id"]: b["merchant_id"] for b in ledger["ledger_batches"]}
    ext = {m["id"]: m["ext_merchant_id"] for m in ledger["ledger_merchants"]}
    cards = defaultdict(set)
    for t in ledger["ledger_txns"]:
        cards[ext[batch_merchant[t["batch_id"]]]].add(t["card_number"])
    got = {r.ext_merchant_id: r.est_cards for r in jobs.approx_distinct_cards_per_merchant(spark, small_dir).collect()}
    assert set(got) == set(cards)
    errors = [abs(got[k] - len(v)) / len(v) for k, v in cards.items()]
    assert all(e <= 0.10 for e in errors)
    assert sum(e <= 0.05 for e in errors) >= 0.95 * len(errors)
    assert all(got[k] == len(v) for k, v in cards.items() if len(v) <= 100)


def test_distinct_merchants_per_day(spark, small_dir, ledger):
    active = {t["batch_id"] for t in ledger["ledger_txns"]}
    per_day = defaultdict(set)
    for b in ledger["ledger_batches"]:
        if b["id"] in active:
            per_day[b["batch_date"]].add(b["merchant_id"])
    got = {r.batch_date: r.est_merchants for r in jobs.approx_distinct_merchants_per_day(spark, small_dir).collect()}
    assert set(got) == set(per_day)
    assert all(abs(got[d] - len(v)) <= 0.10 * len(v) for d, v in per_day.items())


def test_amount_quantiles(spark, small_dir, ledger):
    groups = defaultdict(list)
    for t in ledger["ledger_txns"]:
        groups[t["card_type"]].append(t["amount"])
    for r in jobs.approx_amount_quantiles(spark, small_dir).collect():
        values = sorted(groups[r.card_type])
        n = len(values)
        assert r.rows == n
        for q, est in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            exact_rank = next(i for i in range(1, n + 1) if i >= q * n)
            ranks = [i + 1 for i, v in enumerate(values) if float(v) == est]
            assert ranks, (r.card_type, q)
            assert min(abs(k - exact_rank) for k in ranks) <= 0.01 * n + 1


def test_top_merchants_share(spark, small_dir, ledger):
    batch_merchant = {b["id"]: b["merchant_id"] for b in ledger["ledger_batches"]}
    ext = {m["id"]: m["ext_merchant_id"] for m in ledger["ledger_merchants"]}
    counts = Counter(ext[batch_merchant[t["batch_id"]]] for t in ledger["ledger_txns"])
    n = len(ledger["ledger_txns"])
    got = {r.ext_merchant_id: r.est_count for r in jobs.approx_top_merchants(spark, small_dir).collect()}
    assert {k for k, c in counts.items() if c > 0.01 * n} <= set(got)
    assert not {k for k, c in counts.items() if c < 0.009 * n} & set(got)
    assert all(abs(got[k] - counts[k]) <= 0.001 * n for k in got)
    assert "740000000000000077" in got
