"""History, rejects, double loads, exports and statements of a stored ledger, on small made-up files."""

import datetime as dt
import random
import tempfile
from collections import Counter, defaultdict
from decimal import Decimal

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from cardledger import jobs
from cardledger.operators.exports import export_reports, read_exported
from cardledger.operators.statements import match_refunds
from cardledger.plans import ingest, upkeep
from cardledger.schema import BATCHES_SCHEMA, MERCHANTS_SCHEMA, TRANSACTIONS_SCHEMA
from cardledger.session import materialize
from cardledger.sources.tables import Ledger, Reports, read_ledger
from tests.fixtures import F1, F2, report_tables
from tests.test_ingest import counts, fresh_store


def test_history_and_rejects(spark):
    store = fresh_store(spark)
    files, lines = report_tables(spark, [("a", F1), ("b", F2)])
    rep = Reports(files, lines)
    ids = spark.createDataFrame([("a", "first"), ("b", "second")], "file_id string, import_id string")
    ingest.import_files(store, rep, ["a", "b"], import_ids=ids)
    ingest.rollback(store, "first")
    got = [(r.change, r.import_id, r.transactions, r.total_txns) for r in upkeep.versions(store).orderBy("version", "import_id").collect()]
    assert got == [("added", "first", 8, 10), ("added", "second", 2, 10), ("removed", "first", 8, 2)]
    kept_out = upkeep.quarantine(store).collect()
    assert {(r.import_id, r.reason, r.reason_records, r.text) for r in kept_out} == {
        ("second", "batch_conflict", 2, F2[2]), ("second", "batch_conflict", 2, F2[4])}


def test_double_loads_compare_few_transactions_in_full(spark, monkeypatch):
    """An import with a transaction of its own is held by none, so only what others share with the rest is compared."""
    rows = [(1, "a", 1), (2, "a", 2), (3, "b", 1), (4, "b", 2), (5, "b", 3), (6, "c", 4), (7, "c", 5), (8, "c", None), (9, None, 1)]
    transactions = spark.createDataFrame([(i, 1, None, "Sale", "VI", None, None if a is None else Decimal(a), imp) for i, imp, a in rows], TRANSACTIONS_SCHEMA)
    compared = {}

    def count(df, name, *args):
        out = materialize(df, name, *args)
        compared[name] = out.count()
        return out

    monkeypatch.setattr(upkeep, "materialize", count)
    found = upkeep.double_loads(Ledger(None, None, transactions)).collect()
    assert [tuple(r) for r in found] == [("a", "b")]
    assert compared["import-contents"] == 5  # amounts 1 and 2 in a and b, and 1 without an import


def test_double_loads_against_sets(spark):
    store = fresh_store(spark)
    files, lines = report_tables(spark, [("whole", F1), ("again", F1), ("part", F1[:4]), ("other", F2)])
    ids = files.select("file_id", F.col("file_id").alias("import_id"))
    for name in ("whole", "again", "part", "other"):
        ingest.import_files(store, Reports(files, lines), [name], import_ids=ids)
    found = {r.import_id: r.held_by for r in upkeep.remove_double_loads(store).collect()}
    assert set(found) == {"again", "part"} and found["again"] == "whole"
    assert {r.import_id for r in store.table("transactions").select("import_id").distinct().collect()} == {"whole", "other"}
    assert upkeep.remove_double_loads(store).isEmpty()


def test_exported_files_restore_the_ledger(spark, tiny_dir):
    from cardledger.sources.files import read_report_files
    ledger = read_ledger(spark, tiny_dir)
    folder = tempfile.mkdtemp(prefix="exported-") + "/files"
    export_reports(ledger, folder)
    assert read_exported(spark, folder).count() == ledger.transactions.count()
    store = fresh_store(spark)
    ingest.import_backlog(store, read_report_files(spark, f"{folder}/*/*.csv"))
    assert counts(store)[2] == ledger.transactions.count()
    total = {r[0] for led in (ledger, store.read()) for r in led.transactions.agg(F.sum("amount")).collect()}
    assert len(total) == 1


def test_exported_files_are_written_by_many_tasks(spark):
    """Made-up transactions of 40 small imports."""
    day = dt.date(2023, 1, 20)
    rows = [(i, 1, day, "Sale", "VI", "****", Decimal(i), f"import-{i % 40}") for i in range(80)]
    ledger = Ledger(spark.createDataFrame([(1, "m", "M")], MERCHANTS_SCHEMA), spark.createDataFrame([(1, "m_1", 1, "1", day)], BATCHES_SCHEMA),
                    spark.createDataFrame(rows, TRANSACTIONS_SCHEMA))
    folder = tempfile.mkdtemp(prefix="exported-") + "/files"
    export_reports(ledger, folder)
    files = spark.read.text(f"{folder}/*/*.csv").inputFiles()
    assert len(files) == 40
    assert len({f.rpartition("/")[2].split("-")[1] for f in files}) > 1


def test_refunds_of_one_shared_card_number(spark):
    """Made-up transactions of one merchant that all have the same masked card number."""
    rng, start = random.Random(3), dt.date(2023, 1, 20)
    rows = [(i, 1, start + dt.timedelta(rng.randrange(120)) if rng.random() < 0.97 else None, "Refund" if i % 3 == 0 else "Sale",
             "VI", rng.choice(["****", "****", "****", ""]), Decimal(rng.randrange(1, 60)) * (-1 if i % 3 == 0 else 1), "x") for i in range(900)]
    ledger = Ledger(spark.createDataFrame([(1, "m", "M")], MERCHANTS_SCHEMA), spark.createDataFrame([(1, "m_1", 1, "1", start)], BATCHES_SCHEMA),
                    spark.createDataFrame(rows, TRANSACTIONS_SCHEMA))
    want = {}
    for i, _, day, kind, _, card, amount, _ in rows:
        if kind == "Refund":
            fits = [(r[2], r[0], r[6]) for r in rows if r[3] == "Sale" and r[5] == card != "" and day and r[2] and r[2] <= day and r[6] >= -amount]
            sale = max(fits, default=None)
            want[i] = (sale[1], sale[2], (day - sale[0]).days) if sale else (None, None, None)
    assert {r.id: (r.sale_id, r.sale_amount, r.days_between) for r in match_refunds(ledger).collect()} == want


def test_refunds_and_balances(spark, small_dir):
    merchant = {b["id"]: b["merchant_id"] for b in pq.read_table(f"{small_dir}/ledger_batches.parquet").to_pylist()}
    rows = pq.read_table(f"{small_dir}/ledger_txns.parquet").to_pylist()
    sales = defaultdict(list)
    for r in rows:
        if r["type"] == "Sale" and r["card_number"] and r["transaction_date"]:
            sales[merchant[r["batch_id"]], r["card_number"]].append((r["transaction_date"], r["id"], r["amount"]))
    want = {}
    for r in rows:
        if r["type"] == "Refund" and r["amount"] < 0:
            fits = [s for s in sales[merchant[r["batch_id"]], r["card_number"]]
                    if r["transaction_date"] and s[0] <= r["transaction_date"] and s[2] >= -r["amount"]]
            want[r["id"]] = max(fits)[1] if fits else None
    assert {r.id: r.sale_id for r in jobs.match_refunds(spark, small_dir).collect()} == want
    statements = jobs.merchant_statements(spark, small_dir).collect()
    assert sum(r.transactions_count for r in statements) == len(rows)
    last = {}
    for r in sorted(statements, key=lambda r: (r.batch_date, r.batch_ref_num)):
        last[r.ext_merchant_id] = r.balance
    sums = Counter()
    for r in rows:
        sums[merchant[r["batch_id"]]] += r["amount"]
    assert sorted(last.values()) == sorted(sums.values())
