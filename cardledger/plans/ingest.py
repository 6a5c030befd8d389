"""Import jobs: change a stored ledger (see ``sources.stored_ledger``).

An import checks headers before any write, then appends new merchants, new
batches, transactions, rejects and its log, and last its history, with which
it takes effect. If a write fails, the import's transactions are removed and
the error is raised again. What a stopped run left is removed when the next
change begins, or by :func:`resume`; merchants and batches stay. Its files
count as not handled, so the next run imports them.

Files that a run has handled are remembered in the import log, loaded or
failed, and later runs pass over them, also after a rollback. Asking for a
file by name imports it again.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators.cascade import cascade_delete as plan_cascade_delete
from ..operators.cascade import cascade_update as plan_cascade_update
from ..schema import LEDGER_SCHEMAS, TOTAL_TYPE
from ..session import materialize, path_exists, put_marker, temporary_tables
from ..sources.stored_ledger import StoredLedger
from ..sources.tables import Ledger, Reports
from .import_plan import FOLDER, PAIR, SCOPE, SEQUENTIAL, ImportPlan, NumberedImport, file_import_ids

TABLES = ("merchants", "batches", "transactions")
STATUS = ("file_id", "status", "rows_read", "rows_loaded", "rows_rejected")


class HeaderError(ValueError):
    """A file's mapping lacks a field or its header lacks a mapped header text."""


class ImportIdInUse(ValueError):
    """The requested import id already tags stored transactions."""


def create_ledger(store: StoredLedger, seed: Ledger | None = None) -> DataFrame:
    """Create the ledger tables unless they exist; return each table's row count.

    ``seed`` fills the tables that are missing (default: empty tables). Calling
    again on an existing ledger changes nothing. Tables that lie in the folder
    without a history, from whatever source, keep all their rows and get one.
    """
    store.recover()
    if not store.exists():
        missing = [t for t in TABLES if not path_exists(store.spark, store.path(t))]
        begun = f"{store.root}/being_created"
        if path_exists(store.spark, begun):  # an earlier call was stopped: what it left is not whole
            missing = list(TABLES)
        rows = {t: _typed(getattr(seed, t), t) if seed is not None else store.spark.createDataFrame([], LEDGER_SCHEMAS[t]) for t in missing}
        if len(missing) == len(TABLES):
            put_marker(store.spark, begun)
            for t in TABLES:
                of = rows[t]
                store.write(t, of, 1 if t == "transactions" else None, "overwrite", of.count() if t == "transactions" else 0)
            held = rows["transactions"]
            store.commit(imports_in(held), 1, held.agg(F.max("id")).first()[0])
        else:
            found = {t: store.spark.read.schema(LEDGER_SCHEMAS[t]).parquet(store.path(t)) for t in TABLES if t not in missing}
            held = (rows | found)["transactions"]
            store.replace(rows | found, imports_in(held), held.agg(F.max("id")).first()[0])
    return table_counts(store)


def _typed(rows: DataFrame, table: str) -> DataFrame:
    return rows.select(*[F.col(f.name).cast(f.dataType) for f in LEDGER_SCHEMAS[table]])


def imports_in(transactions: DataFrame) -> DataFrame:
    """How many transactions each import added, as rows for the history."""
    return transactions.groupBy("import_id").agg(F.count("*").alias("transactions")).withColumn("change", F.lit("added"))


def table_counts(store: StoredLedger) -> DataFrame:
    """One row per ledger table: table_name, row_count, amount_sum (transactions only)."""
    ledger = store.read()
    amount = {t: F.sum("amount") if t == "transactions" else F.lit(None) for t in TABLES}
    rows = [getattr(ledger, t).agg(F.count("*").alias("row_count"), amount[t].cast(TOTAL_TYPE).alias("amount_sum"))
            .select(F.lit(t).alias("table_name"), "row_count", "amount_sum") for t in TABLES]
    return rows[0].unionByName(rows[1]).unionByName(rows[2])


def new_prefix(transactions: DataFrame) -> str:
    """14 characters from the clock, a letter first, that begin no import id in use."""
    while True:
        prefix = f"i{time.time_ns() // 1000:013x}"
        if transactions.where(F.startswith("import_id", F.lit(prefix))).isEmpty():
            return prefix


def _import(store: StoredLedger, reports: Reports, mode: str, files: DataFrame | list | None, import_id: str | None = None,
            step: str | None = None, import_ids: DataFrame | None = None) -> str:
    """Import the given files onto the ledger as it is now; returns the name of this step in the import log."""
    step = step or f"run-{time.time_ns()}"
    store.recover()
    load = store.version() + 1
    with temporary_tables(store.spark):
        plan = ImportPlan(reports, store.read(), mode, files)
        numbered = NumberedImport(plan)
        if import_id is not None:
            ids = plan.headers.where(F.col("status") == "ok").select("file_id", F.lit(import_id).alias("import_id"))
        elif import_ids is not None:
            ids = plan.headers.where(F.col("status") == "ok").select("file_id").join(import_ids, "file_id")
        else:
            ids = file_import_ids(plan.headers, new_prefix(plan.ledger.transactions))
        log = plan.file_status.join(ids, "file_id", "left").withColumns(
            {"step": F.lit(step), "logged_at": F.current_timestamp()})
        log = materialize(log, "import-log")
        merchants, batches, last_id = numbered.merchants, numbered.batches, numbered.last_id
        added = log.where("rows_loaded > 0").groupBy("import_id").agg(F.sum("rows_loaded").alias("transactions"))
        size = added.agg(F.sum("transactions")).first()[0] or 0

        # The parents of transactions come first; they stay even if the transactions fail.
        store.write("new_merchants", merchants.join(plan.new_merchants.select("ext_merchant_id", "first_file_id"), "ext_merchant_id")
                    .select(F.col("ext_merchant_id").alias("mid"), "name", "first_file_id", F.lit(step).alias("step")))
        store.write("merchants", merchants)
        store.write("batches", batches)
        try:
            store.write("transactions", numbered.transactions(ids), load, size=size, spread=True)
            store.write("rejects", plan.rejected_rows.join(ids, "file_id"), load)
            store.write("import_log", log, load)
            store.commit(added.withColumn("change", F.lit("added")), load, last_id)
        except Exception:
            store.recover()
            raise
    return step


def import_report(store: StoredLedger, reports: Reports, file_id: str) -> DataFrame:
    """Import one file; raises :class:`HeaderError` (writing nothing) if its header cannot be bound."""
    one = ImportPlan(reports, store.read(), SEQUENTIAL, [file_id]).headers.select("status", "missing_fields").collect()
    if not one:
        raise KeyError(f"no received file {file_id!r}")
    if one[0]["status"] != "ok":
        raise HeaderError(f"{file_id}: missing fields or headers: {', '.join(one[0]['missing_fields'])}")
    step = _import(store, reports, SEQUENTIAL, [file_id])
    return logged(store, step).select("file_id", "import_id", "rows_read", "rows_loaded", "rows_rejected")


def logged(store: StoredLedger, step: str) -> DataFrame:
    """The import log of one step."""
    return store.table("import_log").where(F.col("step") == F.lit(step))


def import_folder(store: StoredLedger, reports: Reports, import_id: str, file_ids: list[str] | DataFrame | None = None) -> DataFrame:
    """Import many files as one import tagged ``import_id``; files failing the header check are skipped and logged."""
    if not store.table("transactions").where(F.col("import_id") == F.lit(import_id)).isEmpty():
        raise ImportIdInUse(f"import id {import_id!r} is already in the ledger")
    return logged(store, _import(store, reports, FOLDER, file_ids, import_id=import_id)).select(*STATUS)


def import_files(store: StoredLedger, reports: Reports, files: DataFrame | list[str], step: str | None = None,
                 import_ids: DataFrame | None = None) -> DataFrame:
    """Import these files in arrival order, each as its own import, whether handled before or not; returns their log.

    ``import_ids`` (``file_id``, ``import_id``) names unused ids; by default they come from the clock.
    """
    return logged(store, _import(store, reports, SEQUENTIAL, files, step=step, import_ids=import_ids))


def import_backlog(store: StoredLedger, reports: Reports) -> DataFrame:
    """Import every received file that no run has handled yet, each as its own import, and report on all files."""
    todo = reports.files.select("file_id").join(store.table("import_log"), "file_id", "left_anti")
    if not todo.isEmpty():
        import_files(store, reports, todo)
    return backlog_result(store, reports)


def backlog_result(store: StoredLedger, reports: Reports) -> DataFrame:
    """Per received file: how its latest import went, with the ledger's transaction count."""
    latest = store.table("import_log").groupBy("file_id").agg(F.max_by(F.struct(*STATUS[1:]), "logged_at").alias("last"))
    total = store.table("transactions").agg(F.count("*").alias("total_txns"))
    return reports.files.select("file_id").join(latest, "file_id", "left").select(
        "file_id", F.coalesce("last.status", F.lit("waiting")).alias("status"),
        *[F.coalesce(f"last.{c}", F.lit(0)).cast("bigint").alias(c) for c in STATUS[2:]]).join(F.broadcast(total))


def resume(store: StoredLedger, reports: Reports) -> DataFrame:
    """Finish a stopped run: remove or complete what it left half written, then import every file not yet handled."""
    store.recover()
    return import_backlog(store, reports)


def rollback(store: StoredLedger, import_id: str) -> None:
    """Remove every transaction of exactly ``import_id``; merchants and batches stay, an unknown id changes nothing."""
    store.recover()
    held = store.table("transactions").where(F.col("import_id") == F.lit(import_id)).count()
    if held:
        store.remove_import(import_id, store.spark.createDataFrame([("removed", import_id, held)], "change string, import_id string, transactions bigint"))


def rewrite(store: StoredLedger, ledger: Ledger, tables: tuple[str, ...]) -> None:
    """Put the given tables in place of the stored ones, all or none; changed imports are recorded."""
    with temporary_tables(store.spark):
        rows = {t: getattr(ledger, t) for t in tables}
        lost = store.spark.createDataFrame([], "change string, import_id string, transactions bigint")
        if "transactions" in tables:
            rows["transactions"] = materialize(rows["transactions"], "transactions-left")
            after = imports_in(rows["transactions"]).select("import_id", F.col("transactions").alias("left"))
            lost = imports_in(store.table("transactions")).join(after, "import_id", "left").select(
                F.lit("removed").alias("change"), "import_id", (F.col("transactions") - F.coalesce("left", F.lit(0))).alias("transactions"))
        store.replace(rows, materialize(lost.where("transactions > 0"), "imports-lost"))


def cascade_delete(store: StoredLedger, merchant_ids: DataFrame) -> None:
    """Delete merchants with their batches and those batches' transactions."""
    store.recover()
    rewrite(store, plan_cascade_delete(store.read(), merchant_ids), TABLES)


def cascade_update(store: StoredLedger, id_map: DataFrame) -> None:
    """Change merchant ids (old_id -> new_id) and the batches referring to them; refuses collisions."""
    store.recover()
    rewrite(store, plan_cascade_update(store.read(), id_map), ("merchants", "batches"))


def write_additions(spark: SparkSession, plan: ImportPlan, root: str) -> DataFrame:
    """What each file would add if it alone were imported, written below ``root``.

    For a plan that takes every file alone. Tables ``merchants``, ``batches``,
    ``transactions`` and ``rejects`` hold the rows of each import together, with
    its ``import_id`` and ids from the stored maximum on, so the number of
    files follows the number of rows, not of imports; ``failed_files`` names what a header lacks.
    Returns one row per imported file.
    """
    ledger = plan.ledger
    ids = materialize(file_import_ids(plan.headers, new_prefix(ledger.transactions)), "import-ids")
    tagged = ids.withColumnRenamed("file_id", SCOPE)
    last = {t: getattr(ledger, t).agg(F.coalesce(F.max("id"), F.lit(0))).first()[0] for t in TABLES}

    def write(rows: DataFrame, name: str) -> None:
        rows.hint("rebalance", "import_id").sortWithinPartitions("import_id").write.parquet(f"{root}/{name}")

    def numbered(rows: DataFrame, order: str, start: int) -> DataFrame:
        return rows.withColumn("id", F.row_number().over(Window.partitionBy(SCOPE).orderBy(order)) + F.lit(start))

    merchants = materialize(numbered(plan.new_merchants, "ext_merchant_id", last["merchants"]), "new-merchants")
    write(merchants.join(tagged, SCOPE).select("id", "ext_merchant_id", "name", "import_id"), "merchants")
    stored = ledger.merchants.select(F.col("id").alias("stored_id"), "ext_merchant_id")
    batches = numbered(plan.new_batches, "first_record", last["batches"])
    batches = materialize(batches.join(merchants.select(SCOPE, "ext_merchant_id", F.col("id").alias("new_id")), [SCOPE, "ext_merchant_id"], "left")
                          .join(stored, "ext_merchant_id", "left"), "new-batches")
    write(batches.join(tagged, SCOPE).select("id", "batch_id", F.coalesce("new_id", "stored_id").alias("merchant_id"), *PAIR, "import_id"), "batches")
    loaded = plan.loaded_records(batches.select(SCOPE, *PAIR, F.col("id").alias("new_batch_id")), ids, F.col("record_no") + F.lit(last["transactions"]))
    write(loaded.select("id", "batch_id", "transaction_date", "type", "card_type", "card_number", "amount", "import_id"), "transactions")
    write(plan.rejected_rows.drop(SCOPE).join(ids, "file_id"), "rejects")
    plan.headers.where(F.col("status") == "failed").select("file_id", "missing_fields").write.parquet(f"{root}/failed_files")
    return plan.file_counts.join(ids, "file_id").select("file_id", "import_id", "rows_read", "rows_loaded", "rows_rejected")
