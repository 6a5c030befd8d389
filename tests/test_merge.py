"""Merging two ledgers and compacting one, on small made-up rows."""

from collections import Counter
from datetime import date
from decimal import Decimal

import pytest

from cardledger.plans import ingest, merge, upkeep
from cardledger.schema import LEDGER_SCHEMAS
from cardledger.sources.stored_ledger import StoredLedger
from cardledger.sources.tables import Ledger
from tests.test_ingest import counts, fresh_store

DAY = date(2024, 5, 1)


def ledger(spark, merchants, batches, transactions):
    """Merchants (id, ext id, name), batches (id, merchant, reference), transactions (id, batch, amount, import)."""
    ext = {m[0]: m[1] for m in merchants}
    rows = {"merchants": [dict(zip(("id", "ext_merchant_id", "name"), m)) for m in merchants],
            "batches": [{"id": i, "batch_id": f"{ext[m]}_{ref}_{DAY}", "merchant_id": m, "batch_ref_num": ref, "batch_date": DAY} for i, m, ref in batches],
            "transactions": [{"id": i, "batch_id": b, "transaction_date": DAY, "type": "Sale", "card_type": "VI", "card_number": None,
                              "amount": Decimal(a), "import_id": imp} for i, b, a, imp in transactions]}
    return Ledger(*[spark.createDataFrame([tuple(r[f] for f in LEDGER_SCHEMAS[t].fieldNames()) for r in of], LEDGER_SCHEMAS[t])
                    for t, of in rows.items()])


@pytest.fixture
def ours(spark):
    return ledger(spark, [(1, "A", "Ann"), (5, "B", "Bob")], [(1, 1, "r1"), (2, 5, "r2")],
                  [(1, 1, 10, "x"), (2, 1, 10, "x"), (9, 2, 3, "y")])


@pytest.fixture
def theirs(spark):
    return ledger(spark, [(1, "B", "Robert"), (2, "C", "Cy"), (3, "a", "Lower")], [(1, 1, "r2"), (2, 2, "r1"), (3, 2, "r3"), (4, 3, "r4")],
                  [(1, 1, 4, "x"), (2, 1, 4, "x"), (3, 2, 7, "z"), (4, 3, 5, "z"), (5, 3, 5, "z")])


def test_merged_ledger(spark, ours, theirs):
    store = fresh_store(spark, ours)
    left_out = merge.merge_ledger(store, theirs)
    assert [(r.ext_merchant_id, r.batch_ref_num, r.held_by, r.transactions) for r in left_out.collect()] == [("C", "r1", "A", 1)]
    got = {tuple(r) for r in merge.merchant_totals(store.read(), left_out).collect()}
    assert got == {("A", "Ann", 1, 2, Decimal(20), 0), ("B", "Bob", 1, 3, Decimal(11), 0), ("C", "Cy", 1, 2, Decimal(10), 1), ("a", "Lower", 1, 0, None, 0)}
    merged = store.read()
    for table in (merged.merchants, merged.batches, merged.transactions):
        assert table.count() == table.select("id").distinct().count()
    kept = {r.id: (r.batch_id, r.amount, r.import_id) for r in merged.transactions.collect()}
    assert all(kept[r.id] == (r.batch_id, r.amount, r.import_id) for r in ours.transactions.collect())
    # Both ledgers had an import x: rolling back ours leaves theirs.
    ingest.rollback(store, "x")
    assert Counter(r.amount for r in store.read().transactions.collect()) == {Decimal(3): 1, Decimal(4): 2, Decimal(5): 2}


def test_merged_ids_move_up_together(spark, ours):
    """Ids used once keep their distances, so nothing is sorted; repeated and missing ones are numbered anew."""
    rows = [(4, 1, 1, "p"), (90, 1, 2, "p"), (70, 1, 3, "q")]
    apart = ledger(spark, [(1, "D", "Di")], [(1, 1, "r9")], rows)
    store = fresh_store(spark, ours)
    merge.merge_ledger(store, apart)
    assert {r.id: int(r.amount) for r in store.read().transactions.where("id > 9").collect()} == {10: 1, 76: 3, 96: 2}
    assert store.read().last_id == 96
    mixed = ledger(spark, [(1, "D", "Di")], [(1, 1, "r9")], [*rows, (4, 1, 5, "s"), (None, 1, 6, "s")])
    merge.merge_ledger(store, mixed)
    assert sorted(r.id for r in store.read().transactions.where("id > 96").collect()) == [97, 98, 99, 100, 101]


def test_merge_with_empty_ledgers(spark, ours):
    none = ledger(spark, [], [], [])
    store = fresh_store(spark)
    assert merge.merge_ledger(store, none).isEmpty() and counts(store) == (0, 0, 0)
    assert merge.merge_ledger(store, ours).isEmpty() and counts(store) == (2, 2, 3)
    assert merge.merge_ledger(store, none).isEmpty() and counts(store) == (2, 2, 3)


def test_stopped_merge_can_start_again(spark, ours, theirs, monkeypatch):
    store = fresh_store(spark, ours)

    def stop(*args, **kwargs):
        raise OSError("stopped")

    with monkeypatch.context() as broken:
        broken.setattr(StoredLedger, "commit", stop)
        with pytest.raises(OSError):
            merge.merge_ledger(store, theirs)
    assert store.read().transactions.count() == 3
    assert merge.merge_ledger(store, theirs).count() == 1
    assert counts(store) == (4, 4, 7)


def test_compacted_imports_keep_every_row(spark, ours, theirs, monkeypatch):
    store = fresh_store(spark, ours)
    merge.merge_ledger(store, theirs)
    before = Counter(store.read().transactions.collect())
    history = upkeep.versions(store).count()
    with monkeypatch.context() as broken:
        broken.setattr(StoredLedger, "_put_in_place", lambda self, aside: (_ for _ in ()).throw(OSError("stopped")))
        with pytest.raises(OSError):
            upkeep.compact(store)
    assert Counter(store.read().transactions.collect()) == before
    store.recover()
    assert Counter(store.read().transactions.collect()) == before and upkeep.versions(store).count() == history
    assert store.stored("transactions").select("load", "part").distinct().count() == 1
    assert not upkeep.compact(store)
    ingest.rollback(store, "y")
    assert Counter(store.read().transactions.collect()) == Counter({r: n for r, n in before.items() if r.import_id != "y"})
