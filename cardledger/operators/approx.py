"""Estimates over the stored ledger: distinct counts, quantiles and heavy hitters.

Distinct counts use theta sketches, which merge per task before the shuffle and
hold up to 4,096 values as they are: small counts are exact.
Quantiles use ``percentile_approx`` (a mergeable quantile summary that
returns values that occur in the data).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..sources.tables import Ledger

# A sketch keeps 2**12 values; beyond that its relative standard error is about 1.6 %.
SKETCH_LOG_SIZE = 12
# Accuracy of the quantile summary: rank error at most 1/QUANTILE_ACCURACY of the group.
QUANTILE_ACCURACY = 10000


def distinct_estimate(df: DataFrame, group_cols: list[str], value_col: str, out_col: str) -> DataFrame:
    """Per group: an estimate of the distinct non-null ``value_col`` count, exact for small groups."""
    sketch = F.theta_sketch_agg(value_col, SKETCH_LOG_SIZE)
    return df.groupBy(*group_cols).agg(F.theta_sketch_estimate(sketch).cast("double").alias(out_col))


def _merchant_rows(ledger: Ledger) -> DataFrame:
    b = ledger.batches.select(F.col("id").alias("batch_id"), "merchant_id")
    return ledger.transactions.select("batch_id", "card_number").join(b, "batch_id")


def approx_distinct_cards_per_merchant(ledger: Ledger) -> DataFrame:
    """Per merchant with transactions: estimated distinct card numbers."""
    est = distinct_estimate(_merchant_rows(ledger), ["merchant_id"], "card_number", "est_cards")
    m = ledger.merchants.select(F.col("id").alias("merchant_id"), "ext_merchant_id")
    return est.join(m, "merchant_id").select("ext_merchant_id", "est_cards")


def approx_distinct_merchants_per_day(ledger: Ledger) -> DataFrame:
    """Per batch date: estimated distinct merchants among batches that have transactions."""
    active = ledger.transactions.select("batch_id").distinct()
    b = ledger.batches.select(F.col("id").alias("batch_id"), "merchant_id", "batch_date")
    rows = b.join(active, "batch_id", "left_semi")
    return distinct_estimate(rows, ["batch_date"], "merchant_id", "est_merchants")


def approx_amount_quantiles(ledger: Ledger) -> DataFrame:
    """Per card type: row count and approximate p50, p90, p99 of amount."""
    q = F.percentile_approx("amount", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return ledger.transactions.groupBy("card_type").agg(F.count(F.lit(1)).alias("rows"), q.alias("q")).select(
        "card_type", "rows",
        F.col("q")[0].cast("double").alias("p50"),
        F.col("q")[1].cast("double").alias("p90"),
        F.col("q")[2].cast("double").alias("p99"))


def approx_top_merchants(ledger: Ledger, share: float = 0.01) -> DataFrame:
    """Merchants holding more than ``share`` of all stored transactions, with their counts.

    Counting per merchant is a partially aggregated group-by (per batch first,
    then per merchant), which is as cheap as a frequency sketch here and
    gives the count exactly.
    """
    per_batch = ledger.transactions.groupBy("batch_id").agg(F.count(F.lit(1)).alias("n"))
    b = ledger.batches.select(F.col("id").alias("batch_id"), "merchant_id")
    per_merchant = per_batch.join(b, "batch_id").groupBy("merchant_id").agg(F.sum("n").alias("n"))
    total = ledger.transactions.count()
    m = ledger.merchants.select(F.col("id").alias("merchant_id"), "ext_merchant_id")
    heavy = per_merchant.where(F.col("n") > F.lit(total * share))
    return heavy.join(m, "merchant_id").select("ext_merchant_id", F.col("n").cast("double").alias("est_count"))
