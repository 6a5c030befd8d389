"""Physical plans keep work on the JVM, partitioned and pruned."""

import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from cardledger import jobs
from cardledger.plans import import_plan as ip
from cardledger.plans import ingest
from cardledger.session import fresh_path, materialize, names_in
from cardledger.sources.tables import Reports
from tests.fixtures import F1, F2, report_tables
from tests.test_ingest import fresh_store

LEDGER_JOBS = ["top_merchants_by_count", "top_merchants_by_amount", "all_merchant_stats", "all_batch_card_stats",
               "top_merchants_by_month", "daily_card_type_totals", "import_history", "merchant_activity",
               "duplicate_transactions", "ledger_integrity", "approx_distinct_cards_per_merchant"]
REPORT_JOBS = ["scan_report", "header_check", "map_columns", "conform_types", "file_shape_audit", "import_counts",
               "rejected_rows", "late_batches", "extract_merchants"]


def plan_of(df) -> str:
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


def test_name_drift_stores_no_records(spark, tiny_dir, monkeypatch):
    stored = []
    monkeypatch.setattr(ip, "materialize", lambda df, name, *args: stored.append(name) or materialize(df, name, *args))
    jobs.merchant_name_drift(spark, tiny_dir).collect()
    assert "claims" in stored and "records" not in stored


def test_batches_whose_hashes_are_equal_stay_apart(spark, monkeypatch):
    hashed = ip.key_hash
    monkeypatch.setattr(ip, "key_hash", lambda seed: hashed(seed) if seed else F.lit(7) + F.length("mid") * 0)
    files, lines = report_tables(spark, [("a", F1)])
    plan = ip.ImportPlan(Reports(files, lines), fresh_store(spark).read())
    rows = ip.NumberedImport(plan).transactions()
    assert plan.key_seed == 1
    assert Counter(r["count"] for r in rows.groupBy("batch_id").count().collect()) == {4: 1, 1: 4}


@pytest.mark.parametrize("name", LEDGER_JOBS + REPORT_JOBS)
def test_no_python_and_no_global_window(spark, tiny_dir, name):
    plan = plan_of(getattr(jobs, name)(spark, tiny_dir))
    assert "EvalPython" not in plan
    assert not re.search(r"Window \[.*\], \[\], \[", plan), "window without partitioning"


def test_reports_prune_columns_and_push_filters(spark, tiny_dir):
    plan = plan_of(jobs.top_merchants_by_count(spark, tiny_dir))
    txn_scan = next(line for line in plan.splitlines() if "ledger_txns" in line)
    assert "ReadSchema: struct<batch_id:bigint,amount:decimal(18,2)>" in txn_scan
    batch_scan = next(line for line in plan.splitlines() if "ledger_batches" in line)
    assert "GreaterThanOrEqual(batch_date" in batch_scan
    assert "TakeOrderedAndProject" in plan
    assert re.search(r"HashAggregate\(keys=\[batch_id.*partial_count", plan)


def test_top_per_month_limits_before_the_shuffle(spark, tiny_dir):
    plan = plan_of(jobs.top_merchants_by_month(spark, tiny_dir))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_record_scan_pushes_filters(spark, tiny_dir):
    plan = plan_of(jobs.conform_types(spark, tiny_dir))
    assert "PushedFilters: [IsNotNull(record_no), IsNotNull(text), GreaterThan(record_no,0)" in plan


def test_temporary_tables_go_when_their_block_ends(spark):
    from cardledger.session import materialize, path_exists, temporary_tables
    kept = materialize(spark.range(5), "probe")
    with temporary_tables(spark):
        path = materialize(spark.range(5), "probe").inputFiles()[0]
        assert path_exists(spark, path)
    assert not path_exists(spark, path)
    assert kept.count() == 5


def test_dates_do_not_follow_the_session_time_zone(spark, small_dir):
    base = sorted(tuple(r) for r in jobs.late_batches(spark, small_dir).collect())
    months = sorted(tuple(r) for r in jobs.sender_volume(spark, small_dir).collect())
    spark.conf.set("spark.sql.session.timeZone", "Pacific/Kiritimati")
    try:
        assert sorted(tuple(r) for r in jobs.late_batches(spark, small_dir).collect()) == base
        assert sorted(tuple(r) for r in jobs.sender_volume(spark, small_dir).collect()) == months
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_rejects_do_not_shuffle_all_records(spark):
    plan = ip.ImportPlan(Reports(*report_tables(spark, [("a", F1), ("b", F2)])), fresh_store(spark).read())
    assert Counter(r.reason for r in plan.rejected_rows.collect()) == {"batch_conflict": 2}
    assert "hashpartitioning" not in plan_of(plan.rejected_rows)


def test_stored_records_keep_only_texts_of_rejects(spark):
    files, lines = report_tables(spark, [("a", F1), ("b", F2)])
    plan = ip.ImportPlan(Reports(files, lines), fresh_store(spark).read())
    assert plan.valid_records.count() > 0 and plan.valid_records.where("text IS NOT NULL").isEmpty()
    texts = {(r.file_id, r.record_no): r.text for r in lines.collect()}
    rejects = plan.rejected_rows.collect()
    assert rejects and all(r.text == texts[r.file_id, r.record_no] for r in rejects)


def test_many_new_transactions_are_written_where_they_are(spark):
    store = fresh_store(spark)
    rows = spark.range(60).selectExpr("id", "id AS batch_id", "DATE'2023-01-02' AS transaction_date", "'SALE' AS type", "'VISA' AS card_type", "'1' AS card_number",
                                      "CAST(1 AS DECIMAL(18,2)) AS amount", "concat('i', id % 5) AS import_id").repartition(3, "id")
    for load, size, files in ((8, 60, 1), (9, 2_000_000, 3)):
        store.write("transactions", rows, load, size=size, spread=True)
        written = spark.read.parquet(store.path("transactions", load))
        assert len(written.inputFiles()) == files and written.count() == 60


def test_additions_have_no_folder_per_import(spark):
    plan = ip.ImportPlan(Reports(*report_tables(spark, [("a", F1), ("b", F2)])), fresh_store(spark).read(), ip.ALONE)
    root = fresh_path(spark, "additions")
    loaded = {r.import_id: r.rows_loaded for r in ingest.write_additions(spark, plan, root).collect()}
    assert not [name for name in names_in(spark, f"{root}/transactions") if "=" in name]
    assert Counter(r.import_id for r in spark.read.parquet(f"{root}/transactions").collect()) == loaded
