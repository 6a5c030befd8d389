"""Checks over the stored ledger: copies, reloaded imports and integrity."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..schema import CARD_TYPES, TRANSACTION_TYPES
from ..session import materialize
from ..sources.tables import Ledger

COPY_COLUMNS = ["batch_id", "transaction_date", "type", "card_type", "card_number", "amount", "import_id"]
CONTENT_COLUMNS = ["batch_id", "transaction_date", "type", "card_type", "card_number", "amount"]


def duplicate_transactions(ledger: Ledger) -> DataFrame:
    """Groups of two or more transactions equal in every column but the id.

    ``GROUP BY`` treats NULL dates as equal, as required. A group that holds a
    large share of all rows is still fine: the count is partially aggregated
    in every task before the shuffle.
    """
    return (ledger.transactions.groupBy(*COPY_COLUMNS)
            .agg(F.count(F.lit(1)).alias("copies"), F.min("id").alias("min_id"))
            .where(F.col("copies") >= 2))


def _content_hash(seed: int) -> F.Column:
    return F.xxhash64(F.lit(seed), *[F.col(c) for c in CONTENT_COLUMNS])


def reloaded_imports(ledger: Ledger) -> DataFrame:
    """Imports whose rows repeat an earlier import's rows exactly (as multisets).

    Rows are first counted per (import, content): the multiset of every
    import. Each import's fingerprint (rows, distinct rows and two sums of
    independent 64-bit row hashes weighted by multiplicity) comes from that
    table. Imports sharing a fingerprint are compared row by row with the
    earliest one of their group (imports are ordered by smallest transaction
    id), so no pairs within a group are formed and no import's rows are
    gathered in one place.
    """
    content = ledger.transactions.groupBy("import_id", *CONTENT_COLUMNS).agg(
        F.count(F.lit(1)).alias("mult"), F.min("id").alias("first_id"))

    def weighted(seed: int) -> F.Column:
        return _content_hash(seed).cast("decimal(38,0)") * F.col("mult")

    # One row per import, read by two branches: written once.
    per_import = materialize(content.groupBy("import_id").agg(
        F.sum("mult").alias("rows"), F.min("first_id").alias("first_id"),
        F.sum(weighted(1)).alias("h1"), F.sum(weighted(2)).alias("h2"),
        F.count(F.lit(1)).alias("distinct_rows")), "import-fingerprints")
    fingerprint = ["rows", "distinct_rows", "h1", "h2"]
    leaders = (per_import.groupBy(*fingerprint)
               .agg(F.min_by("import_id", F.struct("first_id", "import_id")).alias("leader"),
                    F.count(F.lit(1)).alias("members"))
               .where(F.col("members") > 1))
    candidates = (per_import.join(leaders, fingerprint)
                  .where(F.col("import_id") != F.col("leader"))
                  .select("import_id", "leader", "rows", "distinct_rows"))
    # Exact check: every distinct row of the import occurs in its leader with the same multiplicity;
    # both hold the same number of distinct rows, so the multisets are equal.
    keyed = content.select("import_id", F.struct(*CONTENT_COLUMNS).alias("row_key"), "mult")
    mine = keyed.join(candidates.select("import_id", "leader"), "import_id")
    theirs = keyed.select(F.col("import_id").alias("leader"), F.col("row_key").alias("leader_row"), F.col("mult").alias("leader_mult"))
    theirs = theirs.join(candidates.select("leader").distinct(), "leader", "left_semi")
    matched = (mine.join(theirs, (mine.leader == theirs.leader) & mine.row_key.eqNullSafe(theirs.leader_row)
                         & (mine.mult == theirs.leader_mult))
               .groupBy(mine.import_id).agg(F.count(F.lit(1)).alias("matched_rows")))
    return (candidates.join(matched, "import_id")
            .where(F.col("matched_rows") == F.col("distinct_rows"))
            .select("import_id", F.col("leader").alias("duplicate_of"), "rows"))


INTEGRITY_CHECKS = ("dup_merchant_id", "dup_ext_merchant_id", "dup_batch_id_text", "dup_batch_ref_date",
                    "orphan_batches", "orphan_txns", "bad_batch_key", "bad_type", "bad_card_type",
                    "null_transaction_date")


def _surplus(df: DataFrame, cols: list[str], check: str) -> DataFrame:
    """Rows beyond the first of each repeated value of ``cols``."""
    return (df.groupBy(*cols).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1)
            .agg(F.sum(F.col("n") - 1).alias("violations")).select(F.lit(check).alias("check"), "violations"))


def _count(df: DataFrame, check: str) -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias("violations")).select(F.lit(check).alias("check"), "violations")


def ledger_integrity(ledger: Ledger) -> DataFrame:
    """One row per check with the number of offending rows."""
    m, b, t = ledger.merchants, ledger.batches, ledger.transactions
    merchant_ids = m.select(F.col("id").alias("merchant_id")).distinct()
    batch_ids = b.select(F.col("id").alias("batch_id")).distinct()
    # One pass over transactions: per batch, the row count and the domain violations.
    per_batch = t.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(~F.coalesce(F.col("type").isin(*TRANSACTION_TYPES, ""), F.lit(False))).alias("bad_type"),
        F.count_if(~F.coalesce(F.col("card_type").isin(*CARD_TYPES, ""), F.lit(False))).alias("bad_card_type"),
        F.count_if(F.col("transaction_date").isNull()).alias("null_transaction_date"))
    known = batch_ids.withColumn("_known", F.lit(True))
    tx_checks = ("orphan_txns", "bad_type", "bad_card_type", "null_transaction_date")
    totals = per_batch.join(known, "batch_id", "left").agg(
        F.sum(F.when(F.col("_known").isNull(), F.col("n")).otherwise(0)).alias("orphan_txns"),
        *[F.sum(c).alias(c) for c in tx_checks[1:]])
    # A batch is right if its key follows from any merchant with its merchant id, so repeated ids add no violations.
    expected_key = F.concat_ws("_", "ext_merchant_id", "batch_ref_num", F.date_format("batch_date", "yyyy-MM-dd"))
    known_merchants = m.select(F.col("id").alias("merchant_id"), "ext_merchant_id")
    right = b.join(known_merchants, "merchant_id").where(F.col("batch_id") == expected_key).select("id", "batch_id").distinct()
    owned = b.join(merchant_ids, "merchant_id", "left_semi")
    bad_keys = owned.join(right, (owned["id"] == right["id"]) & (owned["batch_id"] == right["batch_id"]), "left_anti")
    tx_rows = totals.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("check"), F.col(c).alias("violations")) for c in tx_checks])).alias("r")).select("r.*")
    parts = [
        _surplus(m, ["id"], "dup_merchant_id"),
        _surplus(m, ["ext_merchant_id"], "dup_ext_merchant_id"),
        _surplus(b, ["batch_id"], "dup_batch_id_text"),
        _surplus(b, ["batch_ref_num", "batch_date"], "dup_batch_ref_date"),
        _count(b.join(merchant_ids, "merchant_id", "left_anti"), "orphan_batches"),
        _count(bad_keys, "bad_batch_key"),
        tx_rows,
    ]
    out = reduce(DataFrame.unionByName, parts)
    return out.select("check", F.coalesce("violations", F.lit(0)).cast("bigint").alias("violations"))


# The same checks as plain SQL over ledger_merchants, ledger_batches and
# ledger_txns, for comparison on an independent engine.

DUPLICATE_TRANSACTIONS_SQL = """
SELECT batch_id, transaction_date, type, card_type, card_number, amount, import_id,
       count(*) AS copies, min(id) AS min_id
FROM ledger_txns
GROUP BY batch_id, transaction_date, type, card_type, card_number, amount, import_id
HAVING count(*) >= 2
"""

RELOADED_IMPORTS_SQL = """
WITH content AS (
  SELECT import_id, min(id) AS first_id, count(*) AS rows,
         list(struct_pack(b := batch_id, d := transaction_date, t := type, c := card_type, n := card_number,
                           a := amount)
              ORDER BY batch_id, transaction_date NULLS FIRST, type, card_type, card_number, amount) AS rows_list
  FROM ledger_txns GROUP BY import_id)
SELECT x.import_id, arg_min(y.import_id, y.first_id) AS duplicate_of, x.rows
FROM content x JOIN content y ON x.rows_list = y.rows_list AND y.first_id < x.first_id
GROUP BY x.import_id, x.rows
"""

LEDGER_INTEGRITY_SQL = """
SELECT 'dup_merchant_id' AS "check", count(*) - count(DISTINCT id) AS violations FROM ledger_merchants
UNION ALL SELECT 'dup_ext_merchant_id', count(*) - count(DISTINCT ext_merchant_id) FROM ledger_merchants
UNION ALL SELECT 'dup_batch_id_text', count(*) - count(DISTINCT batch_id) FROM ledger_batches
UNION ALL SELECT 'dup_batch_ref_date', count(*) - count(DISTINCT (batch_ref_num, batch_date)) FROM ledger_batches
UNION ALL SELECT 'orphan_batches', count(*) FROM ledger_batches b
  WHERE NOT EXISTS (SELECT 1 FROM ledger_merchants m WHERE m.id = b.merchant_id)
UNION ALL SELECT 'orphan_txns', count(*) FROM ledger_txns t
  WHERE NOT EXISTS (SELECT 1 FROM ledger_batches b WHERE b.id = t.batch_id)
UNION ALL SELECT 'bad_batch_key', count(*) FROM ledger_batches b
  WHERE merchant_id IN (SELECT id FROM ledger_merchants) AND NOT EXISTS (
    SELECT 1 FROM ledger_merchants m WHERE m.id = b.merchant_id
    AND b.batch_id = m.ext_merchant_id || '_' || b.batch_ref_num || '_' || strftime(b.batch_date, '%Y-%m-%d'))
UNION ALL SELECT 'bad_type', count(*) FROM ledger_txns WHERE coalesce(type NOT IN ('Sale', 'Refund', ''), true)
UNION ALL SELECT 'bad_card_type', count(*) FROM ledger_txns
  WHERE coalesce(card_type NOT IN ('VI', 'DC', 'AX', 'MC', ''), true)
UNION ALL SELECT 'null_transaction_date', count(*) FROM ledger_txns WHERE transaction_date IS NULL
"""
