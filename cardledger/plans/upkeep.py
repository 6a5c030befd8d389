"""Looking after a stored ledger: its history, its rejects, imports loaded twice, and very many small ones."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..operators.audits import CONTENT_COLUMNS
from ..schema import TOTAL_TYPE
from ..session import materialize
from ..sources.stored_ledger import PART_ROWS, StoredLedger
from ..sources.tables import Ledger
from .ingest import rewrite


def versions(store: StoredLedger) -> DataFrame:
    """Every change to the transactions: imports added or removed, and how many transactions there were after it."""
    history = store.stored("history").where("change IS NOT NULL").withColumnRenamed("load", "version")
    signed = F.when(F.col("change") == "added", F.col("transactions")).otherwise(-F.col("transactions"))
    per_version = history.groupBy("version").agg(F.sum(signed).alias("net"))  # one row per change to the ledger
    total = per_version.select("version", F.sum("net").over(Window.orderBy("version")).alias("total_txns"))
    return history.join(total, "version").select("version", "change", "import_id", "transactions", "total_txns", "changed_at")


def quarantine(store: StoredLedger) -> DataFrame:
    """Every record kept out of the ledger, with how many its import lost for the same reason."""
    rejects = store.table("rejects")
    counts = rejects.groupBy("import_id", "reason").agg(F.count("*").alias("reason_records"))
    return rejects.join(counts, ["import_id", "reason"]).select("import_id", "record_no", "reason", "reason_records", "text")


def compact(store: StoredLedger) -> bool:
    """Store the transactions of many small imports together; returns whether there was anything to gain.

    Each change to the ledger adds files of its own, so reading slows down as
    imports add up. This writes all transactions anew in as few partitions as
    their number needs, with every value kept; a stop at any point loses none.
    Single imports can be rolled back as before. The whole table is
    rewritten, so run it once many changes have come in, not after each.
    """
    store.recover()
    held = store.stored("transactions")
    now = held.groupBy("load", "part").count().agg(F.count("*").alias("parts"), F.sum("count").alias("size")).first()
    # Imports are dealt by hash, so some of the partitions may stay empty.
    if now["parts"] <= (now["size"] or 0) // PART_ROWS + 1:
        return False
    unchanged = store.spark.createDataFrame([], "change string, import_id string, transactions bigint")
    store.replace({"transactions": held.drop("load", "part")}, unchanged)
    return True


def import_totals(ledger: Ledger) -> DataFrame:
    """Transactions and their signed total for each import in the ledger."""
    return ledger.transactions.groupBy("import_id").agg(F.count("*").alias("transactions"), F.sum("amount").cast(TOTAL_TYPE).alias("total"))


def double_loads(ledger: Ledger) -> DataFrame:
    """Imports whose transactions another import holds at least as often: ``import_id`` and ``held_by``.

    Of imports with the same transactions, the first stays. An import with a
    transaction that no other has is held by none; short hashes find nearly all
    of these, so few transactions are compared in full. Another import is only
    compared with those that have its rarest transaction.
    """
    rows = ledger.transactions.withColumn("print", F.xxhash64(*CONTENT_COLUMNS))
    imports = materialize(rows.groupBy("import_id").agg(F.count("*").alias("other_size"), F.min("id").alias("other_first"))
                          .withColumn("number", F.monotonically_increasing_id()), "imports")
    prints = rows.join(imports.select("import_id", "number"), "import_id").groupBy("print").agg(
        F.min("number").alias("number"), F.max("number").alias("last"))
    alone = prints.where("number = last").select("number").distinct()
    doubtful = materialize(imports.join(alone, "number", "left_anti").select("import_id"), "doubtful-imports")
    shared_prints = materialize(rows.join(doubtful, "import_id", "left_semi").select("print").distinct(), "shared-prints")

    rows = rows.join(shared_prints, "print", "left_semi").withColumn("content", F.struct(*CONTENT_COLUMNS))
    rows = rows.withColumn("content", F.sha2(F.to_json("content", {"ignoreNullFields": "false"}), 256))
    counts = materialize(rows.groupBy("import_id", "content").agg(F.count("*").alias("n"), F.min("id").alias("first")), "import-contents")
    shared = counts.groupBy("content").agg(F.count("*").alias("imports"))
    sizes = counts.join(doubtful, "import_id", "left_semi").join(shared, "content").groupBy("import_id").agg(
        F.count("*").alias("distinct"), F.sum("n").alias("size"), F.min("first").alias("first"),
        F.min_by("content", F.struct("imports", "content")).alias("rarest"), F.min("imports").alias("imports"))
    other = counts.select("content", F.col("import_id").alias("held_by"))
    pairs = (sizes.where("imports > 1").join(other, F.col("rarest") == F.col("content")).where("import_id <> held_by")
             .join(imports.select(F.col("import_id").alias("held_by"), "other_size", "other_first"), "held_by")
             .where("other_size > size OR other_size = size AND other_first < first").select("import_id", "held_by", "distinct"))
    theirs = counts.select(F.col("import_id").alias("held_by"), "content", F.col("n").alias("held"))
    matched = (pairs.join(counts.select("import_id", "content", "n"), "import_id").join(theirs, ["held_by", "content"]).where("held >= n")
               .groupBy("import_id", "held_by", "distinct").count().where("count = distinct"))
    return matched.groupBy("import_id").agg(F.min("held_by").alias("held_by"))


def remove_double_loads(store: StoredLedger) -> DataFrame:
    """Remove the imports that :func:`double_loads` finds; returns them."""
    store.recover()
    ledger = store.read()
    found = materialize(double_loads(ledger), "double-loads")
    if not found.isEmpty():
        rewrite(store, replace(ledger, transactions=ledger.transactions.join(found, "import_id", "left_anti")), ("transactions",))
    return found


def totals_after_removal(before: Ledger, removed: DataFrame) -> DataFrame:
    """Per merchant that lost transactions with the ``removed`` imports: what went and what is left."""
    gone = F.col("held_by").isNotNull()
    rows = before.transactions.join(removed, "import_id", "left").groupBy("batch_id").agg(
        F.count_if(gone).alias("removed_count"), F.sum(F.when(gone, F.col("amount"))).alias("removed_total"),
        F.count_if(~gone).alias("transactions_count"), F.sum(F.when(~gone, F.col("amount"))).alias("total"))
    b = before.batches.select(F.col("id").alias("batch_id"), "merchant_id")
    m = before.merchants.select(F.col("id").alias("merchant_id"), "ext_merchant_id")
    sums = [F.coalesce(F.sum(c), F.lit(0)).cast(t).alias(c) for c, t in (
        ("removed_count", "bigint"), ("removed_total", "decimal(28,2)"), ("transactions_count", "bigint"), ("total", "decimal(28,2)"))]
    return rows.join(b, "batch_id").groupBy("merchant_id").agg(*sums).where("removed_count > 0").join(m, "merchant_id").select(
        "ext_merchant_id", "removed_count", "removed_total", "transactions_count", "total")
