"""Cascading deletes and id updates across merchants -> batches -> transactions.

Parquet tables cannot be updated in place, so each function returns a new
ledger; the caller writes it (see ``plans.ingest``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..sources.tables import Ledger


class IdCollision(ValueError):
    """A merchant id update would give two merchants the same id."""


def cascade_delete(ledger: Ledger, merchant_ids: DataFrame) -> Ledger:
    """Remove merchants (column ``id`` of ``merchant_ids``), their batches and those batches' transactions."""
    gone = merchant_ids.select(F.col("id").alias("merchant_id")).distinct()
    merchants = ledger.merchants.join(gone.withColumnRenamed("merchant_id", "id"), "id", "left_anti")
    batches = ledger.batches.join(gone, "merchant_id", "left_anti")
    gone_batches = ledger.batches.join(gone, "merchant_id", "left_semi").select(F.col("id").alias("batch_id"))
    transactions = ledger.transactions.join(gone_batches, "batch_id", "left_anti")
    return Ledger(merchants, batches, transactions)


def cascade_update(ledger: Ledger, id_map: DataFrame, check: bool = True) -> Ledger:
    """Change merchant ids by ``id_map`` (old_id, new_id) and rewrite the batches that refer to them.

    With ``check`` the update is refused with :class:`IdCollision` when two
    merchants would end up with the same id.
    """
    mapping = id_map.select(F.col("old_id").alias("id"), F.col("new_id")).dropDuplicates(["id"])
    merchants = (ledger.merchants.join(mapping, "id", "left")
                 .select(F.coalesce("new_id", "id").alias("id"), "ext_merchant_id", "name"))
    if check:
        clash = merchants.groupBy("id").count().where(F.col("count") > 1).limit(1).collect()
        if clash:
            raise IdCollision(f"merchant id {clash[0]['id']} would be held by {clash[0]['count']} merchants")
    batch_map = mapping.select(F.col("id").alias("merchant_id"), "new_id")
    batches = (ledger.batches.join(batch_map, "merchant_id", "left")
               .select("id", "batch_id", F.coalesce("new_id", "merchant_id").alias("merchant_id"),
                       "batch_ref_num", "batch_date"))
    return Ledger(merchants, batches, ledger.transactions)


def batches_with_merchants(ledger: Ledger) -> DataFrame:
    """Each batch with its merchant id and the merchant's ext id."""
    m = ledger.merchants.select(F.col("id").alias("merchant_id"), "ext_merchant_id")
    return ledger.batches.join(m, "merchant_id", "left").select("id", "merchant_id", "ext_merchant_id")


def transactions_with_owners(ledger: Ledger) -> DataFrame:
    """Each transaction with its batch's merchant id and ext id."""
    b = ledger.batches.select(F.col("id").alias("batch_id"), "merchant_id")
    m = ledger.merchants.select(F.col("id").alias("merchant_id"), "ext_merchant_id")
    return (ledger.transactions.select("id", "batch_id").join(b, "batch_id", "left")
            .join(m, "merchant_id", "left").select("id", "batch_id", "merchant_id", "ext_merchant_id"))


# The default cascades as plain SQL, for comparison on an independent engine.

CASCADE_DELETE_SQL = """
SELECT t.id, t.batch_id, b.merchant_id, m.ext_merchant_id
FROM ledger_txns t
LEFT JOIN ledger_batches b ON t.batch_id = b.id
LEFT JOIN ledger_merchants m ON b.merchant_id = m.id
WHERE NOT EXISTS (SELECT 1 FROM ledger_batches d WHERE d.id = t.batch_id
                  AND d.merchant_id IN (SELECT id FROM ledger_merchants WHERE id % 10 = 7))
"""

CASCADE_UPDATE_SQL = """
SELECT b.id, b.merchant_id + 100000000000000000 AS merchant_id, m.ext_merchant_id
FROM ledger_batches b LEFT JOIN ledger_merchants m ON b.merchant_id = m.id
"""
