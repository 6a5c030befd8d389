"""Imports onto a stored ledger: golden files, rollback, resume, cascades and exports."""

import decimal
import os
import shutil
import tempfile

import pytest
from pyspark.sql import functions as F

from cardledger.operators import reports
from cardledger.operators.cascade import IdCollision
from cardledger.plans import ingest
from cardledger.sources.stored_ledger import StoredLedger
from cardledger.sources.tables import Reports, read_ledger, read_reports
from tests.fixtures import F1, F2, F3_CHANGES, f3_lines, report_tables

D = decimal.Decimal


def fresh_store(spark, seed=None):
    store = StoredLedger(spark, tempfile.mkdtemp(prefix="ledger-") + "/store")
    ingest.create_ledger(store, seed)
    return store


def counts(store):
    led = store.read()
    return led.merchants.count(), led.batches.count(), led.transactions.count()


@pytest.fixture(scope="module")
def f1_store(spark):
    store = fresh_store(spark)
    files, lines = report_tables(spark, [("f1", F1)])
    ingest.import_report(store, Reports(files, lines), "f1")
    return store


def test_f1_ledger_sizes_and_names(f1_store):
    assert counts(f1_store) == (3, 5, 8)
    names = {r.ext_merchant_id: r.name for r in f1_store.read().merchants.collect()}
    assert names["001"] == 'Alpha "A", Ltd'


def test_f1_reports(f1_store):
    led = f1_store.read()
    rows = reports.batch_transactions(led, "001", "2020-03-01", "100").collect()
    assert len(rows) == 4
    stats = {r.card_type: (r.transactions_count, r.type, r.total)
             for r in reports.batch_card_stats(led, "001", "2020-03-01", "100").collect()}
    assert stats == {"VI": (3, "Refund", D("15.50")), "MC": (1, "Sale", D("7.25"))}
    ms = reports.merchant_stats(led, "001", "2020-03-01", "2020-03-10").collect()
    assert [(r.transactions_count, r.total) for r in ms] == [(5, D("23.75"))]
    assert reports.merchant_stats(led, "424242", "2020-03-01", "2020-03-10").count() == 0
    by_count = reports.top_merchants_by_count(led, "2020-03-01", "2020-03-10").collect()
    assert [(r.ext_merchant_id, r.transactions_count) for r in by_count] == [
        ("001", 5), ("1", 1), ("999999999999999999", 1)]
    by_amount = reports.top_merchants_by_amount(led, "2020-03-01", "2020-03-10").collect()
    assert [(r.ext_merchant_id, r.total) for r in by_amount] == [
        ("999999999999999999", D("500.00")), ("1", D("30.00")), ("001", D("23.75"))]


def test_importing_twice_doubles_transactions(spark):
    store = fresh_store(spark)
    files, lines = report_tables(spark, [("a", F1), ("b", F1)])
    rep = Reports(files, lines)
    ingest.import_report(store, rep, "a")
    ingest.import_report(store, rep, "b")
    assert counts(store) == (3, 5, 16)


def test_f2_on_top_of_f1_then_rollback(spark):
    store = fresh_store(spark)
    files, lines = report_tables(spark, [("f1", F1), ("f2", F2)])
    rep = Reports(files, lines)
    ingest.import_report(store, rep, "f1")
    out = ingest.import_report(store, rep, "f2").collect()[0]
    assert (out.rows_read, out.rows_loaded, out.rows_rejected) == (4, 2, 2)
    assert counts(store) == (6, 6, 10)
    names = {r.ext_merchant_id: r.name for r in store.read().merchants.collect()}
    assert names["001"] == 'Alpha "A", Ltd'
    rejects = {r.text.split(",")[0]: r.reason for r in store.table("rejects").collect()}
    assert rejects == {"2": "batch_conflict", "3": "batch_conflict"}
    ingest.rollback(store, out.import_id)
    assert counts(store) == (6, 6, 8)
    # The removal is visible from another session on the same folder.
    assert StoredLedger(spark.newSession(), store.root).read().transactions.count() == 8


def test_bad_values_are_rejected_or_coerced(spark):
    store = fresh_store(spark)
    files, lines = report_tables(spark, [("f3", f3_lines())])
    out = ingest.import_report(store, Reports(files, lines), "f3").collect()[0]
    expected_rejects = sum(1 for _, _, r in F3_CHANGES if r)
    assert out.rows_rejected == expected_rejects
    assert out.rows_loaded == len(F3_CHANGES) - expected_rejects
    amounts = sorted(r.amount for r in store.read().transactions.collect())
    assert D("1.01") in amounts and D("-1.01") in amounts and D("1000.00") in amounts
    types = {r.type for r in store.read().transactions.collect()}
    assert types == {"Sale", ""}
    cards = {r.card_type for r in store.read().transactions.collect()}
    assert cards == {"VI", ""}


def test_header_failure_writes_nothing(spark):
    store = fresh_store(spark)
    broken = [F1[0].replace("Merchant ID", "merchant id")] + F1[1:]
    files, lines = report_tables(spark, [("bad", broken)])
    with pytest.raises(ingest.HeaderError, match="mid"):
        ingest.import_report(store, Reports(files, lines), "bad")
    assert counts(store) == (0, 0, 0)
    assert store.table("import_log").count() == store.table("history").count() == 0


@pytest.fixture(scope="module")
def two_files(spark):
    files, lines = report_tables(spark, [("f1", F1), ("f2", F2)])
    return Reports(files, lines)


@pytest.fixture(scope="module")
def both_store(spark, two_files):
    store = fresh_store(spark)
    ingest.import_backlog(store, two_files)
    return store


def copy_of(store):
    return StoredLedger(store.spark, shutil.copytree(store.root, tempfile.mkdtemp(prefix="ledger-") + "/store"))


@pytest.mark.parametrize("failing, cleans_up", [("merchants", False), ("transactions", True), ("transactions", False), ("import_log", False), ("history", False)])
def test_a_failed_or_stopped_write_leaves_no_import(spark, monkeypatch, f1_store, two_files, failing, cleans_up):
    """After a write of an import fails, or the process ends there, nothing of it counts, and a later run loads the file once."""
    store = copy_of(f1_store)
    original = store.write

    def failing_write(table, rows, *args, **options):
        if table != "history":
            original(table, rows, *args, **options)
        if table == failing:
            raise OSError("disk full (made up for the test)")

    with monkeypatch.context() as patched:
        patched.setattr(store, "write", failing_write)
        if not cleans_up:  # as if the process had ended
            patched.setattr(store, "recover", lambda: None)
        with pytest.raises(OSError):
            ingest.import_report(store, two_files, "f2")
    assert store.table("transactions").count() == 8
    assert [r.file_id for r in store.table("import_log").collect()] == ["f1"]
    assert plain_transactions(spark, store).count() == 8 or not cleans_up
    ingest.resume(store, two_files)
    assert counts(store) == (6, 6, 10)
    assert plain_transactions(spark, store).count() == 10
    assert sorted(r.file_id for r in store.table("import_log").collect()) == ["f1", "f2"]


def plain_transactions(spark, store):
    """What any Parquet reader sees of the stored transactions."""
    return spark.newSession().read.parquet(f"{store.root}/transactions")


def test_rollback_removes_exactly_one_import(spark):
    store = fresh_store(spark)
    files, lines = report_tables(spark, [("a", F1), ("b", F1)])
    rep = Reports(files, lines)
    ingest.import_backlog(store, rep)
    first, second = sorted(r.import_id for r in store.table("transactions").select("import_id").distinct().collect())
    for unknown in (first[:14] + ".", first[:-1], first.upper(), "no-such-import"):
        ingest.rollback(store, unknown)
    assert plain_transactions(spark, store).count() == 16
    ingest.rollback(store, first)
    assert {r.import_id for r in plain_transactions(spark, store).collect()} == {second}
    # The file stays out of later runs until it is asked for by name.
    ingest.import_backlog(store, rep)
    assert plain_transactions(spark, store).count() == 8
    ingest.import_files(store, rep, ["a"])
    assert plain_transactions(spark, store).count() == 16


def delete_alpha(store):
    ingest.cascade_delete(store, store.read().merchants.where("ext_merchant_id = '001'").select("id"))


def roll_back_first(store):
    ingest.rollback(store, store.table("import_log").where("file_id = 'f1'").first()["import_id"])


@pytest.mark.parametrize("change, after", [(delete_alpha, (5, 4, 4)), (roll_back_first, (6, 6, 2))])
def test_a_stopped_rewrite_loses_no_table(spark, monkeypatch, both_store, change, after):
    """Whichever write fails, all tables are whole: as before the change or as after it."""
    from pyspark.sql import DataFrameWriter

    original, seen = DataFrameWriter.parquet, []
    for allowed in range(20):
        store, left = copy_of(both_store), [allowed]

        def parquet(writer, path, *args, **options):
            if path.startswith(store.root):
                left[0] -= 1
                if left[0] < 0:
                    raise OSError("disk full (made up for the test)")
            return original(writer, path, *args, **options)

        with monkeypatch.context() as patched:
            patched.setattr(DataFrameWriter, "parquet", parquet)
            try:
                change(store)
                break
            except OSError:
                seen.append(counts(store))
        store.recover()
        assert plain_transactions(spark, store).count() == store.table("transactions").count() == seen[-1][2]
    assert counts(store) == after
    assert set(seen) == {(6, 6, 10), after}


def test_tables_without_a_history_keep_their_rows(spark, tiny_dir):
    led = read_ledger(spark, tiny_dir)
    root = tempfile.mkdtemp(prefix="ledger-") + "/store"
    led.merchants.write.parquet(f"{root}/merchants")
    led.transactions.write.partitionBy("import_id").parquet(f"{root}/transactions")
    store = StoredLedger(spark, root)
    ingest.create_ledger(store, led)
    assert counts(store) == (led.merchants.count(), led.batches.count(), led.transactions.count())
    assert store.read().transactions.exceptAll(led.transactions.select(*store.read().transactions.columns)).isEmpty()
    ingest.rollback(store, reports.last_import_id(store.read()))
    assert 0 < plain_transactions(spark, store).count() < led.transactions.count()


def test_import_folder_refuses_used_id(spark, tiny_dir):
    store = fresh_store(spark, read_ledger(spark, tiny_dir))
    used = reports.last_import_id(store.read())
    with pytest.raises(ingest.ImportIdInUse):
        ingest.import_folder(store, read_reports(spark, tiny_dir), used)


def test_cascade_delete_and_update(spark, f1_store):
    store = fresh_store(spark, f1_store.read())
    alpha = store.read().merchants.where("ext_merchant_id = '001'").select("id")
    ingest.cascade_delete(store, alpha)
    assert counts(store) == (2, 3, 3)
    before = {r.ext_merchant_id: (r.transactions_count, r.total)
              for r in reports.all_merchant_stats(store.read(), "2020-01-01", "2020-12-31").collect()}
    id_map = store.read().merchants.select(F.col("id").alias("old_id"), (F.col("id") + 100).alias("new_id"))
    ingest.cascade_update(store, id_map)
    after = {r.ext_merchant_id: (r.transactions_count, r.total)
             for r in reports.all_merchant_stats(store.read(), "2020-01-01", "2020-12-31").collect()}
    assert before == after
    clash = store.read().merchants.select(F.col("id").alias("old_id"), F.lit(7).cast("bigint").alias("new_id"))
    with pytest.raises(IdCollision):
        ingest.cascade_update(store, clash)


def test_create_ledger_is_idempotent(spark, tiny_dir):
    led = read_ledger(spark, tiny_dir)
    store = fresh_store(spark, led)
    again = ingest.create_ledger(StoredLedger(spark.newSession(), store.root), led)
    assert {r.table_name: r.row_count for r in again.collect()} == {
        "merchants": led.merchants.count(), "batches": led.batches.count(),
        "transactions": led.transactions.count()}
    assert store.version() == 1


def test_custom_mapping_and_broken_mapping(spark):
    from cardledger.operators.mapping import header_check
    custom = {"mid": "MID", "dba": "DBA", "batch_date": "BD", "batch_ref_num": "REF", "trans_date": "TD",
              "trans_type": "TT", "trans_card_type": "CT", "trans_card_num": "CN", "trans_amount": "AMT"}
    header = "BD,MID,AMT,Note,DBA,REF,CT,TD,TT,CN"
    files, lines = report_tables(spark, [("c", [header] + F1[1:])], mapping=custom)
    assert [r.status for r in header_check(Reports(files, lines)).collect()] == ["ok"]
    eight = {k: v for k, v in custom.items() if k != "dba"}
    files, lines = report_tables(spark, [("e", [header] + F1[1:])], mapping=eight)
    row = header_check(Reports(files, lines)).first()
    assert (row.status, list(row.missing_fields)) == ("failed", ["dba"])
    broken = files.withColumn("mapping_json", F.lit("{not json"))
    assert header_check(Reports(broken, lines)).first().status == "failed"


def test_header_only_file_and_one_large_batch(spark):
    store = fresh_store(spark)
    header = F1[0]
    # 2,500 made-up records of a single batch, spread over several partitions.
    big = [header] + [f"2020-03-01,555,1.00,n{i},Big,900,VI,2020-03-01,Sale,****{i:04d}" for i in range(2500)]
    files, lines = report_tables(spark, [("empty", [header]), ("big", big)])
    rep = Reports(files, lines.repartition(7))
    out = {r.file_id: (r.status, r.rows_read, r.rows_loaded) for r in ingest.import_backlog(store, rep).collect()}
    assert out == {"empty": ("loaded", 0, 0), "big": ("loaded", 2500, 2500)}
    assert counts(store) == (1, 1, 2500)
    ids = [r.id for r in store.read().transactions.collect()]
    assert len(set(ids)) == 2500
