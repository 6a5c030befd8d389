"""Reports against sums computed in plain Python from the same tables."""

from collections import defaultdict
from decimal import Decimal

import pyarrow.parquet as pq
import pytest

from cardledger import jobs
from cardledger.operators import reports
from cardledger.sources.tables import read_ledger


@pytest.fixture(scope="module")
def ledger(spark, small_dir):
    return read_ledger(spark, small_dir)


@pytest.fixture(scope="module")
def rows(small_dir):
    """Every stored transaction with its batch and merchant, as dictionaries."""
    def table(name):
        return pq.read_table(f"{small_dir}/{name}.parquet").to_pylist()

    merchants = {m["id"]: m for m in table("ledger_merchants")}
    batches = {b["id"]: b for b in table("ledger_batches")}
    out = []
    for t in table("ledger_txns"):
        b = batches[t["batch_id"]]
        m = merchants[b["merchant_id"]]
        out.append(t | {"ref": b["batch_ref_num"], "day": b["batch_date"], "mid": m["ext_merchant_id"], "name": m["name"]})
    return out


def sums(rows, *keys):
    """(count, total) of the rows per key."""
    out = defaultdict(lambda: [0, Decimal(0)])
    for r in rows:
        entry = out[tuple(k(r) if callable(k) else r[k] for k in keys)]
        entry[0] += 1
        entry[1] += r["amount"]
    return {k: tuple(v) for k, v in out.items()}


def month(r):
    return r["day"].strftime("%Y-%m")


@pytest.mark.parametrize("mid", ["740000000000000077", "1", "001", "no-such-merchant"])
def test_merchant_stats(ledger, rows, mid):
    want = sums([r for r in rows if r["mid"] == mid and r["day"].year == 2023], "mid")
    assert [tuple(r) for r in reports.merchant_stats(ledger, mid).collect()] == list(want.values())


def test_one_batch(ledger, rows):
    mid, day, ref = reports.first_batch_of(ledger, reports.HOT_MERCHANT)
    mine = [r for r in rows if (r["mid"], r["day"], r["ref"]) == (mid, day, ref)]
    got = {(r.card_type,): (r.transactions_count, r.total) for r in reports.batch_card_stats(ledger, mid, day, ref).collect()}
    assert got == sums(mine, "card_type")
    assert reports.batch_transactions(ledger, mid, day, ref).count() == len(mine)
    assert reports.batch_transactions(ledger, mid, "1999-01-01", ref).count() == 0


def test_all_batches_and_days(ledger, rows):
    got = {(r.ext_merchant_id, r.batch_date, r.batch_ref_num, r.card_type): (r.transactions_count, r.total)
           for r in reports.all_batch_card_stats(ledger).collect()}
    assert got == sums(rows, "mid", "day", "ref", "card_type")
    got = {(r.batch_date, r.card_type): r.transactions_count for r in reports.daily_card_type_totals(ledger).collect()}
    assert got == {k: n for k, (n, _) in sums(rows, "day", "card_type").items()}


def test_top_merchants_by_month(ledger, rows):
    per_month = defaultdict(list)
    for (m, mid), (_, total) in sums(rows, month, "mid").items():
        per_month[m].append((-total, mid))
    want = {(m, mid) for m, v in per_month.items() for _, mid in sorted(v)[:10]}
    assert {(r.month, r.ext_merchant_id) for r in reports.top_merchants_by_month(ledger).collect()} == want


def test_import_reports(spark, small_dir, ledger, rows):
    per_import = sums(rows, "import_id")
    got = {(r["import_id"],): (r["rows"], r["total"]) for r in reports.import_history(ledger).collect()}
    assert got == per_import
    first = defaultdict(lambda: 1 << 62)
    for r in rows:
        first[r["import_id"]] = min(first[r["import_id"]], r["id"])
    assert reports.first_import_id(ledger) == min(first, key=first.get)
    assert sorted(r.present for r in jobs.import_exists(spark, small_dir).collect()) == [False, True]
    middle = reports.median_import_id(ledger)
    last = max(r["id"] for r in rows if r["import_id"] == middle)
    upto = {i for i in first if first[i] <= first[middle]}
    assert middle == sorted(first, key=first.get)[(len(first) - 1) // 2] and last >= first[middle]
    got = {(r.ext_merchant_id,): (r.transactions_count, r.total) for r in reports.ledger_as_of_import(ledger, middle).collect()}
    assert got == sums([r for r in rows if r["import_id"] in upto], "mid")


def test_refund_signs_and_activity(ledger, rows):
    wrong = {r["id"] for r in rows if (r["type"] == "Refund" and r["amount"] > 0) or (r["type"] == "Sale" and r["amount"] < 0)}
    assert {r.id for r in reports.refund_sign_mismatch(ledger).collect()} == wrong
    got = {(r.ext_merchant_id,): (r.transactions_count, r.total)
           for r in reports.merchant_activity(ledger).collect() if r.transactions_count}
    assert got == sums(rows, "mid")


def test_card_mix_and_volume(ledger, rows):
    got = {(r.ext_merchant_id, r.card_type): r.transactions_count for r in reports.card_type_mix(ledger).collect()}
    assert got == {k: n for k, (n, _) in sums(rows, "mid", "card_type").items()}
    got = {(r.ext_merchant_id, r.month): (r.transactions_count, r.total) for r in reports.monthly_merchant_volume(ledger).collect()}
    assert got == sums(rows, "mid", month)
