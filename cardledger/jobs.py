"""One job per query: ``job(spark, tables_dir) -> DataFrame``.

Each job reads the received reports (``report_files``, ``report_lines``) and
the stored ledger (``ledger_merchants``, ``ledger_batches``, ``ledger_txns``)
from ``tables_dir`` and returns a lazy DataFrame. Parameters a job needs
default to values derived from the data, as described on each job.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .operators import approx, audits, cascade, exports, extract, mapping, reports, statements
from .plans import import_plan as ip
from .plans import ingest, upkeep
from .session import fresh_path, materialize
from .sources import jdbc
from .sources.stored_ledger import StoredLedger
from .sources.tables import read_ledger, read_reports

log = logging.getLogger("cardledger")

# ----------------------------------------------------------------- reading files


def scan_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every field of every data record, by file, record and position."""
    return mapping.scan_report(read_reports(spark, tables_dir))


def header_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per file: can its header and mapping be imported, and what is missing or repeated."""
    return mapping.header_check(read_reports(spark, tables_dir))


def file_shape_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per file: blank, short, long and multi-line records and a byte-order mark."""
    return mapping.file_shape_audit(read_reports(spark, tables_dir))


def map_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records of importable files projected onto the nine logical fields.

    Files that cannot be bound go to a table of failed files, with the fields
    whose header is missing; the ``cardledger`` logger says where it is.
    """
    rep = read_reports(spark, tables_dir)
    headers = mapping.file_headers(rep)
    path = fresh_path(spark, "failed-files")
    headers.where(F.col("status") == "failed").select("file_id", "missing_fields").write.parquet(path)
    log.info("files that cannot be imported are listed in %s", path)
    return mapping.mapped_records(rep, headers)


def conform_types(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed, normalized records with their reject reason."""
    return mapping.conform_types(read_reports(spark, tables_dir))


def resent_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files whose whole content repeats an earlier file."""
    return mapping.resent_files(read_reports(spark, tables_dir))


def extract_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return extract.extract_transactions(mapping.conform_types(read_reports(spark, tables_dir)))


def extract_merchants(spark: SparkSession, tables_dir: str) -> DataFrame:
    return extract.extract_merchants(mapping.conform_types(read_reports(spark, tables_dir)))


def extract_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    return extract.extract_batches(mapping.conform_types(read_reports(spark, tables_dir)))


def late_batches(spark: SparkSession, tables_dir: str, days: int = 30) -> DataFrame:
    """Incoming batches whose file arrived more than ``days`` days after the batch date."""
    rep = read_reports(spark, tables_dir)
    return extract.late_batches(mapping.conformed_records(rep, keep=("received_at",)), days)


# ------------------------------------------------------- planning the backlog


def _plan(spark: SparkSession, tables_dir: str, mode: str = ip.SEQUENTIAL, per_record: bool = False) -> ip.ImportPlan:
    return ip.ImportPlan(read_reports(spark, tables_dir), read_ledger(spark, tables_dir), mode,
                         per_record=per_record)


def merge_merchants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored merchants plus, numbered after them, the merchants the backlog adds."""
    return ip.NumberedImport(_plan(spark, tables_dir)).all_merchants


def assign_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ids of the merchants the backlog adds: max stored id + 1 onward, in ext id order."""
    return ip.NumberedImport(_plan(spark, tables_dir)).merchants.select("ext_merchant_id", "id")


def merge_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored batches plus the batches the backlog adds, each with its merchant's ext id."""
    plan = _plan(spark, tables_dir)
    numbered = ip.NumberedImport(plan)
    m = plan.ledger.merchants.select(F.col("id").alias("merchant_id"), "ext_merchant_id")
    stored = plan.ledger.batches.join(m, "merchant_id", "left").select(
        "id", "batch_id", "ext_merchant_id", "batch_ref_num", "batch_date")
    return stored.unionByName(numbered.batches.select("id", "batch_id", "ext_merchant_id", "batch_ref_num",
                                                      "batch_date"))


def resolve_merchant_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each new batch's text key with the surrogate id of its merchant."""
    return ip.NumberedImport(_plan(spark, tables_dir)).batches.select("batch_id", "merchant_id")


def resolve_batch_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each loaded incoming transaction with the surrogate id of its batch."""
    numbered = ip.NumberedImport(_plan(spark, tables_dir, per_record=True))
    tx = numbered.transactions()
    b = numbered.plan.ledger.batches.select("id", "batch_ref_num", "batch_date").unionByName(
        numbered.batches.select("id", "batch_ref_num", "batch_date"))
    return tx.join(b.withColumnRenamed("id", "batch_id"), "batch_id").select(
        "file_id", "record_no", "batch_id", "batch_ref_num", "batch_date")


def append_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The transactions table after appending the backlog's loaded records, tagged by their file.

    The new rows are appended to a copy of the stored ledger, and the table is read back.
    """
    plan = _plan(spark, tables_dir, per_record=True)
    numbered = ip.NumberedImport(plan)
    store = _seeded_ledger(spark, tables_dir, "append")
    store.write("merchants", numbered.merchants)
    store.write("batches", numbered.batches)
    store.write("transactions", numbered.transactions(), load=2)
    store.commit(ingest.imports_in(store.spark.read.parquet(store.path("transactions", 2))), 2)
    ledger = store.read()
    keys = ledger.batches.select(F.col("id").alias("batch_id"), F.col("batch_id").alias("batch_key"))
    return ledger.transactions.join(keys, "batch_id", "left").select(
        "batch_key", "transaction_date", "type", "card_type", "card_number", "amount", "import_id")


def rejected_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every incoming record kept out of the ledger, with its first reason and raw text.

    The rejects are written to a quarantine table in the work folder, which is returned.
    """
    rows = _plan(spark, tables_dir, per_record=True).rejected_rows
    return materialize(rows.select("file_id", "record_no", "reason", "text"), "rejects")


def import_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per importable file: records read, loaded and rejected by reason."""
    return ip.import_counts(_plan(spark, tables_dir))


def batch_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merchants that lost records because another merchant held their batch reference and date."""
    return ip.batch_conflicts(_plan(spark, tables_dir))


def merchant_name_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Incoming merchant names differing from the kept name: cosmetic variants or renames."""
    return ip.merchant_name_drift(_plan(spark, tables_dir))


def reject_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected records per sender, month of receipt and reason."""
    return ip.reject_summary(_plan(spark, tables_dir))


def sender_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per sender and month of receipt: files, records read/loaded/rejected, loaded amount."""
    return ip.sender_volume(_plan(spark, tables_dir))


# ------------------------------------------------------------ ledger reports


def batch_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transactions of one batch; default: the batch with the most transactions."""
    ledger = read_ledger(spark, tables_dir)
    return reports.batch_transactions(ledger, *(reports.busiest_batch(ledger) or (None, None, None)))


def batch_card_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per card type of one batch; default: the batch with the most transactions."""
    ledger = read_ledger(spark, tables_dir)
    return reports.batch_card_stats(ledger, *(reports.busiest_batch(ledger) or (None, None, None)))


def merchant_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count and total of the busiest (hot) merchant over 2023."""
    return reports.merchant_stats(read_ledger(spark, tables_dir), reports.HOT_MERCHANT)


def top_merchants_by_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.top_merchants_by_count(read_ledger(spark, tables_dir))


def top_merchants_by_amount(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.top_merchants_by_amount(read_ledger(spark, tables_dir))


def all_batch_card_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.all_batch_card_stats(read_ledger(spark, tables_dir))


def all_merchant_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.all_merchant_stats(read_ledger(spark, tables_dir))


def top_merchants_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.top_merchants_by_month(read_ledger(spark, tables_dir))


def daily_card_type_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.daily_card_type_totals(read_ledger(spark, tables_dir))


def import_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.import_history(read_ledger(spark, tables_dir))


def ledger_as_of_import(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per merchant totals right after the median import (by smallest transaction id)."""
    ledger = read_ledger(spark, tables_dir)
    return reports.ledger_as_of_import(ledger, reports.median_import_id(ledger))


def refund_sign_mismatch(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.refund_sign_mismatch(read_ledger(spark, tables_dir))


def merchant_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.merchant_activity(read_ledger(spark, tables_dir))


def import_exists(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Presence of the newest import id and of an unknown one."""
    ledger = read_ledger(spark, tables_dir)
    return reports.import_exists(ledger, [reports.last_import_id(ledger), "no-such-import"])


def duplicate_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audits.duplicate_transactions(read_ledger(spark, tables_dir))


def reloaded_imports(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audits.reloaded_imports(read_ledger(spark, tables_dir))


def ledger_integrity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audits.ledger_integrity(read_ledger(spark, tables_dir))


def approx_distinct_cards_per_merchant(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.approx_distinct_cards_per_merchant(read_ledger(spark, tables_dir))


def approx_amount_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.approx_amount_quantiles(read_ledger(spark, tables_dir))


def approx_top_merchants(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.approx_top_merchants(read_ledger(spark, tables_dir))


def approx_distinct_merchants_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.approx_distinct_merchants_per_day(read_ledger(spark, tables_dir))


# ------------------------------------------------- jobs that write a ledger
# These copy the given ledger tables below the session's work folder, run the
# change there and read the result back.

def _seeded_ledger(spark: SparkSession, tables_dir: str, name: str) -> StoredLedger:
    store = StoredLedger(spark, fresh_path(spark, name))
    ingest.create_ledger(store, read_ledger(spark, tables_dir))
    return store


def create_ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Create the ledger tables, seeded from the given ledger; a second call in a new session changes nothing."""
    store = _seeded_ledger(spark, tables_dir, "ledger")
    again = StoredLedger(spark.newSession(), store.root)
    return ingest.create_ledger(again, read_ledger(spark, tables_dir)).select("table_name", "row_count")


def import_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Import each received file by itself onto the stored ledger and write what it adds."""
    plan = _plan(spark, tables_dir, ip.ALONE, per_record=True)
    return ingest.write_additions(spark, plan, fresh_path(spark, "additions"))


def import_backlog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Import every received file in arrival order onto a copy of the stored ledger."""
    return ingest.import_backlog(_seeded_ledger(spark, tables_dir, "backlog"), read_reports(spark, tables_dir))


def import_folder(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Import all received files as one import onto a copy of the stored ledger."""
    store = _seeded_ledger(spark, tables_dir, "folder")
    return ingest.import_folder(store, read_reports(spark, tables_dir), "folder-import-000000001")


def rollback_import(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Remove the import of the oldest transaction from a copy of the stored ledger; the rest remain."""
    store = _seeded_ledger(spark, tables_dir, "rollback")
    oldest = reports.first_import_id(store.read())
    if oldest is not None:
        ingest.rollback(store, oldest)
    return StoredLedger(spark.newSession(), store.root).table("transactions")


def cascade_delete(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delete merchants whose id ends in 7 with their batches and transactions; list what remains."""
    store = _seeded_ledger(spark, tables_dir, "cascade-delete")
    ingest.cascade_delete(store, store.table("merchants").where(F.col("id") % 10 == 7).select("id"))
    return cascade.transactions_with_owners(store.read())


def cascade_update(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Add 10^17 to every merchant id and rewrite the batches that refer to them."""
    store = _seeded_ledger(spark, tables_dir, "cascade-update")
    ingest.cascade_update(store, store.table("merchants").select(F.col("id").alias("old_id"), (F.col("id") + F.lit(10 ** 17)).alias("new_id")))
    return cascade.batches_with_merchants(store.read())


def export_ledger_jdbc(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Copy the ledger into an embedded Derby database in bounded batches and read the counts back."""
    url = jdbc.derby_url(fresh_path(spark, "derby").removeprefix("file://"))
    jdbc.create_tables(spark, url)
    jdbc.export_ledger(read_ledger(spark, tables_dir), url, jdbc.DERBY_PROPERTIES)
    return jdbc.read_back_counts(spark, url, jdbc.DERBY_PROPERTIES)


def monthly_merchant_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per merchant and batch month: batches, transactions, refunds and total."""
    return reports.monthly_merchant_volume(read_ledger(spark, tables_dir))


def card_type_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per merchant and card type: count, total and their shares of the merchant's business."""
    return reports.card_type_mix(read_ledger(spark, tables_dir))


def merchant_statements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every merchant's monthly statements, written by month and read back."""
    path = fresh_path(spark, "statements")
    rows = statements.merchant_statements(read_ledger(spark, tables_dir))
    rows.hint("rebalance", "month").write.partitionBy("month").parquet(path)
    return spark.read.schema(rows.schema).parquet(path).select(*statements.STATEMENT_COLUMNS)


def merchant_card_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per merchant and month: each card type's share of transactions and amount."""
    return statements.merchant_card_mix(read_ledger(spark, tables_dir))


def match_refunds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The sale that each refund most likely reverses."""
    return statements.match_refunds(read_ledger(spark, tables_dir))


def late_corrections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Import the backlog onto a copy of the stored ledger, then list the statements of closed months that it changed."""
    store = _seeded_ledger(spark, tables_dir, "late-corrections")
    ingest.import_backlog(store, read_reports(spark, tables_dir))
    return statements.late_corrections(store.read(), store.table("import_log"))


def settlement_gaps(spark: SparkSession, tables_dir: str, days: int = 30) -> DataFrame:
    """Periods of more than ``days`` days in which a merchant settled nothing."""
    return statements.settlement_gaps(read_ledger(spark, tables_dir), days)


def refund_backlog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per merchant and month: refunds without any sale behind them."""
    return statements.refund_backlog(read_ledger(spark, tables_dir))


def export_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the ledger as one report file per import and read the records back."""
    path = fresh_path(spark, "exported")
    exports.export_reports(read_ledger(spark, tables_dir), path)
    return exports.read_exported(spark, path)


def remove_double_loads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Remove imports that others hold from a copy of the ledger; list the merchants that lost transactions."""
    store = _seeded_ledger(spark, tables_dir, "double-loads")
    return upkeep.totals_after_removal(read_ledger(spark, tables_dir), upkeep.remove_double_loads(store))
