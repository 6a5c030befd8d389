"""Take the ledger of another installation into the stored one."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.keys import assign_new_ids, distinct_numbers, max_id, with_dense_index
from ..schema import LEDGER_SCHEMAS, TOTAL_TYPE
from ..session import fresh_path, materialize, temporary_tables
from ..sources.stored_ledger import StoredLedger
from ..sources.tables import Ledger
from .import_plan import PAIR
from .ingest import imports_in, new_prefix


def merge_ledger(store: StoredLedger, other: Ledger) -> DataFrame:
    """Add ``other``, which numbered its rows by itself, to the stored ledger; returns the batches that stay out.

    Merchants are the same if their external ids are equal, and the stored name
    stays. Batches are the same if merchant, reference and date are equal; they
    then hold the transactions of both. Where another merchant already holds a
    reference and date, the batch stays out with its transactions, and the
    result names that merchant: ``ext_merchant_id``, ``batch_ref_num``,
    ``batch_date``, ``held_by`` and how many ``transactions`` the batch had.

    Stored rows keep their ids, new ones get ids above them. An import id that
    both ledgers use is replaced by a new one, so each import can still be
    rolled back alone. All of ``other`` takes effect at once; a merge that was
    stopped can be started again. A merge that ended must not be: equal
    transactions count each, as in an import. Batches without a merchant and
    transactions without a batch are not taken over.
    """
    store.recover()
    spark, ledger, load = store.spark, store.read(), store.version() + 1
    with temporary_tables(spark):
        names = other.merchants.groupBy("ext_merchant_id").agg(F.min_by("name", "id").alias("name"))
        new = names.join(ledger.merchants, "ext_merchant_id", "left_anti")
        merchants = materialize(assign_new_ids(new, ledger.merchants, ["ext_merchant_id"]), "merged-merchants")
        owners = (ledger.merchants.unionByName(merchants.select(*ledger.merchants.columns))
                  .groupBy("ext_merchant_id").agg(F.min("id").alias("merchant_id")))

        theirs = other.merchants.select(F.col("id").alias("merchant_id"), "ext_merchant_id")
        incoming = materialize(other.batches.join(theirs, "merchant_id").drop("merchant_id").join(owners, "ext_merchant_id"), "incoming-batches")
        free = incoming.join(ledger.batches, [*PAIR], "left_anti").groupBy(*PAIR).agg(
            F.min_by(F.struct("batch_id", "merchant_id"), "id").alias("first"))
        batches = materialize(assign_new_ids(free.select("first.*", *PAIR), ledger.batches, [*PAIR]), "merged-batches")
        holders = (ledger.batches.unionByName(batches.select(*ledger.batches.columns))
                   .groupBy(*PAIR, "merchant_id").agg(F.min("id").alias("new_id")))
        places = materialize(incoming.join(holders, [*PAIR, "merchant_id"], "left").select(
            F.col("id").alias("batch_id"), "new_id", "ext_merchant_id", *PAIR), "batch-places")

        left_out = fresh_path(spark, "batches-left-out")
        sizes = other.transactions.groupBy("batch_id").agg(F.count("*").alias("transactions"))
        held_by = holders.join(owners, "merchant_id").groupBy(*PAIR).agg(F.min("ext_merchant_id").alias("held_by"))
        (places.where("new_id IS NULL").join(sizes, "batch_id", "left").join(held_by, [*PAIR])
         .select("ext_merchant_id", *PAIR, "held_by", F.coalesce("transactions", F.lit(0)).cast("bigint").alias("transactions"))
         .write.parquet(left_out))

        size = other.transactions.count()
        rows, last = _with_new_ids(other.transactions, size, max(ledger.last_id or 0, max_id(ledger.transactions)))
        rows = _with_free_import_ids(rows, ledger.transactions).join(
            places.where("new_id IS NOT NULL").select("batch_id", "new_id"), "batch_id").drop("batch_id").withColumnRenamed("new_id", "batch_id")

        store.write("merchants", merchants)
        store.write("batches", batches)
        try:
            store.write("transactions", rows, load, size=size)
            written = spark.read.schema(LEDGER_SCHEMAS["transactions"]).parquet(store.path("transactions", load))
            store.commit(imports_in(written), load, last)
        except Exception:
            store.recover()
            raise
    return spark.read.parquet(left_out)


def _with_new_ids(rows: DataFrame, size: int, last: int) -> tuple[DataFrame, int]:
    """``rows`` with ids above ``last`` in the order of their own, and the largest id given out.

    Ids that occur once each all move up by the same number, which needs no sorting. Others are numbered anew.
    """
    low, high = rows.agg(F.min("id"), F.max("id")).first()
    if size and distinct_numbers(rows, "id").first()[0] == size:
        shift = last + 1 - low
        if max(shift, high + shift) < 2 ** 63:
            return rows.withColumn("id", F.col("id") + F.lit(shift).cast("bigint")), high + shift
    numbered = with_dense_index(rows.withColumnRenamed("id", "their_id"), ["their_id"], "id", start=last + 1)
    return numbered.drop("their_id"), last + size


def _with_free_import_ids(rows: DataFrame, stored: DataFrame) -> DataFrame:
    """``rows`` with new import ids in place of those that ``stored`` transactions use."""
    taken = rows.select("import_id").distinct().join(stored.select("import_id").distinct(), "import_id", "left_semi")
    numbered = with_dense_index(taken, ["import_id"], "number", start=1)
    prefix = new_prefix(stored.select("import_id").union(rows.select("import_id")))
    renamed = materialize(numbered.select("import_id", F.format_string(f"{prefix}.%08d", "number").alias("free_id")), "free-import-ids")
    return rows.join(renamed, "import_id", "left").withColumn("import_id", F.coalesce("free_id", "import_id")).drop("free_id")


def merchant_totals(ledger: Ledger, left_out: DataFrame) -> DataFrame:
    """Per merchant of a merged ledger: batches, transactions, their total, and transactions that stayed out."""
    sums = ledger.transactions.groupBy("batch_id").agg(F.count("*").alias("n"), F.sum("amount").alias("amount"))
    held = (ledger.batches.select(F.col("id").alias("batch_id"), "merchant_id").join(sums, "batch_id", "left").groupBy("merchant_id")
            .agg(F.count("*").alias("batches"), F.sum("n").alias("transactions_count"), F.sum("amount").alias("total")))
    lost = left_out.groupBy("ext_merchant_id").agg(F.sum("transactions").alias("left_out"))

    def count(column: str):
        return F.coalesce(column, F.lit(0)).cast("bigint").alias(column)

    return (ledger.merchants.withColumnRenamed("id", "merchant_id").join(held, "merchant_id", "left").join(lost, "ext_merchant_id", "left")
            .select("ext_merchant_id", "name", count("batches"), count("transactions_count"), F.col("total").cast(TOTAL_TYPE).alias("total"),
                    count("left_out")))
