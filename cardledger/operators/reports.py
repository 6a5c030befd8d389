"""Reports over the stored ledger.

Every report joins ``transactions -> batches -> merchants`` on surrogate ids.
Transactions are the big table, so each plan first aggregates them per
``batch_id`` (partial aggregation happens before the shuffle) and only then
joins the far smaller batch and merchant tables. Date filters apply to
``batches.batch_date`` and reach the Parquet scan; ``transaction_date`` is only
displayed. Amounts are summed as decimals, never as doubles.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..schema import TOTAL_TYPE
from ..sources.tables import Ledger
from .keys import with_dense_index

DEFAULT_START = dt.date(2023, 1, 1)
DEFAULT_END = dt.date(2023, 12, 31)
HOT_MERCHANT = "740000000000000077"


def _total(col: str = "amount") -> F.Column:
    return F.sum(col).cast(TOTAL_TYPE)


def _batch_ids(ledger: Ledger, ext_merchant_id: str, batch_date, batch_ref_num: str) -> DataFrame:
    """Surrogate ids of the batch named by merchant, date and reference."""
    m = ledger.merchants.where(F.col("ext_merchant_id") == F.lit(ext_merchant_id)).select(
        F.col("id").alias("merchant_id"))
    b = ledger.batches.where((F.col("batch_date") == F.lit(batch_date).cast("date"))
                             & (F.col("batch_ref_num") == F.lit(batch_ref_num)))
    return b.join(m, "merchant_id").select(F.col("id").alias("batch_id"))


def transactions_of(ledger: Ledger, batch_ids: DataFrame) -> DataFrame:
    """Transactions whose batch_id is in ``batch_ids`` (column ``batch_id``)."""
    return ledger.transactions.join(batch_ids, "batch_id", "left_semi")


def batch_transactions(ledger: Ledger, ext_merchant_id: str, batch_date, batch_ref_num: str) -> DataFrame:
    """All transactions of one batch, repeats kept, in no order."""
    t = transactions_of(ledger, _batch_ids(ledger, ext_merchant_id, batch_date, batch_ref_num))
    return t.select("transaction_date", "type", "card_type", "card_number", "amount")


def batch_card_stats(ledger: Ledger, ext_merchant_id: str, batch_date, batch_ref_num: str) -> DataFrame:
    """Per card type of one batch: count, smallest type string and signed total."""
    t = transactions_of(ledger, _batch_ids(ledger, ext_merchant_id, batch_date, batch_ref_num))
    return t.groupBy("card_type").agg(
        F.count(F.lit(1)).alias("transactions_count"),
        F.min("type").alias("type"),
        _total().alias("total"))


def _per_batch(ledger: Ledger) -> DataFrame:
    """Transactions pre-aggregated per batch: count and signed total."""
    return ledger.transactions.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum("amount").alias("amount"))


def _merchant_totals(ledger: Ledger, start, end) -> DataFrame:
    """Per merchant id: count and total of transactions in batches dated in [start, end]."""
    b = ledger.batches.where(F.col("batch_date").between(F.lit(start).cast("date"), F.lit(end).cast("date")))
    per_batch = _per_batch(ledger).join(b.select(F.col("id").alias("batch_id"), "merchant_id"), "batch_id")
    return per_batch.groupBy("merchant_id").agg(
        F.sum("n").alias("transactions_count"), F.sum("amount").cast(TOTAL_TYPE).alias("total"))


def merchant_stats(ledger: Ledger, ext_merchant_id: str, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """Count and total for one merchant over a batch-date range; no row when nothing matches."""
    m = ledger.merchants.where(F.col("ext_merchant_id") == F.lit(ext_merchant_id)).select(
        F.col("id").alias("merchant_id"))
    b = ledger.batches.where(F.col("batch_date").between(F.lit(start).cast("date"), F.lit(end).cast("date")))
    b = b.join(m, "merchant_id", "left_semi").select(F.col("id").alias("batch_id"), "merchant_id")
    t = transactions_of(ledger, b.select("batch_id")).join(b, "batch_id")
    return t.groupBy("merchant_id").agg(
        F.count(F.lit(1)).alias("transactions_count"), _total().alias("total")).drop("merchant_id")


def all_merchant_stats(ledger: Ledger, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """merchant_stats for every merchant with transactions in the range."""
    totals = _merchant_totals(ledger, start, end)
    m = ledger.merchants.select(F.col("id").alias("merchant_id"), "ext_merchant_id", "name")
    return totals.join(m, "merchant_id").select("ext_merchant_id", "name", "transactions_count", "total")


def top_merchants(ledger: Ledger, start=DEFAULT_START, end=DEFAULT_END, n: int = 10,
                  by: str = "transactions_count") -> DataFrame:
    """The first ``n`` merchants by ``by`` (descending), ties to the smaller ext id as text."""
    if by not in ("transactions_count", "total"):
        raise ValueError(f"cannot rank merchants by {by!r}")
    return (all_merchant_stats(ledger, start, end)
            .orderBy(F.col(by).desc(), F.col("ext_merchant_id").asc())
            .limit(n)
            .select("ext_merchant_id", "name", "total", "transactions_count"))


def top_merchants_by_count(ledger: Ledger, start=DEFAULT_START, end=DEFAULT_END, n: int = 10) -> DataFrame:
    return top_merchants(ledger, start, end, n, "transactions_count")


def top_merchants_by_amount(ledger: Ledger, start=DEFAULT_START, end=DEFAULT_END, n: int = 10) -> DataFrame:
    return top_merchants(ledger, start, end, n, "total")


def all_batch_card_stats(ledger: Ledger) -> DataFrame:
    """batch_card_stats of every batch that has transactions."""
    per = ledger.transactions.groupBy("batch_id", "card_type").agg(
        F.count(F.lit(1)).alias("transactions_count"), F.min("type").alias("type"), _total().alias("total"))
    b = ledger.batches.select(F.col("id").alias("batch_id"), "merchant_id", "batch_date", "batch_ref_num")
    m = ledger.merchants.select(F.col("id").alias("merchant_id"), "ext_merchant_id")
    return per.join(b, "batch_id").join(m, "merchant_id").select(
        "ext_merchant_id", "batch_date", "batch_ref_num", "card_type", "transactions_count", "type", "total")


def top_merchants_by_month(ledger: Ledger, n: int = 10) -> DataFrame:
    """Per batch month (yyyy-MM), the ``n`` merchants with the largest totals.

    The per-month ``row_number() <= n`` is planned as a window group limit, so
    each task keeps only its local top ``n`` per month before the shuffle.
    """
    b = ledger.batches.select(F.col("id").alias("batch_id"), "merchant_id",
                              F.date_format("batch_date", "yyyy-MM").alias("month"))
    per = (_per_batch(ledger).join(b, "batch_id")
           .groupBy("month", "merchant_id")
           .agg(F.sum("n").alias("transactions_count"), F.sum("amount").cast(TOTAL_TYPE).alias("total")))
    m = ledger.merchants.select(F.col("id").alias("merchant_id"), "ext_merchant_id", "name")
    per = per.join(m, "merchant_id")
    w = Window.partitionBy("month").orderBy(F.col("total").desc(), F.col("ext_merchant_id").asc())
    return (per.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n)
            .select("month", F.col("rank").cast("int").alias("rank"), "ext_merchant_id", "name", "total",
                    "transactions_count"))


def daily_card_type_totals(ledger: Ledger) -> DataFrame:
    """Per batch date and card type: count, refunds, net total and gross sales."""
    per = ledger.transactions.groupBy("batch_id", "card_type").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("type") == "Refund").alias("refunds"),
        F.sum("amount").alias("amount"),
        F.sum(F.when(F.col("amount") > 0, F.col("amount"))).alias("gross"))
    b = ledger.batches.select(F.col("id").alias("batch_id"), "batch_date")
    return per.join(b, "batch_id").groupBy("batch_date", "card_type").agg(
        F.sum("n").alias("transactions_count"),
        F.sum("refunds").alias("refunds"),
        F.sum("amount").cast(TOTAL_TYPE).alias("total"),
        F.sum("gross").cast(TOTAL_TYPE).alias("gross_sales"))


def refund_sign_mismatch(ledger: Ledger) -> DataFrame:
    """Positive refunds and negative sales, with their merchant."""
    t = ledger.transactions.where(((F.col("type") == "Refund") & (F.col("amount") > 0))
                                  | ((F.col("type") == "Sale") & (F.col("amount") < 0)))
    b = ledger.batches.select(F.col("id").alias("batch_id"), "merchant_id")
    m = ledger.merchants.select(F.col("id").alias("merchant_id"), "ext_merchant_id")
    return t.join(b, "batch_id").join(m, "merchant_id").select("id", "ext_merchant_id", "type", "amount",
                                                                "import_id")


def merchant_activity(ledger: Ledger) -> DataFrame:
    """Per stored merchant: batches, active days, first/last batch date, count and total."""
    per_batch = _per_batch(ledger)
    b = ledger.batches.select(F.col("id").alias("batch_id"), "merchant_id", "batch_date")
    per_merchant = (b.join(per_batch, "batch_id", "left")
                    .groupBy("merchant_id")
                    .agg(F.count(F.lit(1)).alias("batches"),
                         F.countDistinct("batch_date").alias("active_days"),
                         F.min("batch_date").alias("first_batch_date"),
                         F.max("batch_date").alias("last_batch_date"),
                         F.sum("n").alias("transactions_count"),
                         F.sum("amount").cast(TOTAL_TYPE).alias("total")))
    m = ledger.merchants.select(F.col("id").alias("merchant_id"), "ext_merchant_id", "name")
    return m.join(per_merchant, "merchant_id", "left").select(
        "ext_merchant_id", "name",
        F.coalesce("batches", F.lit(0)).cast("bigint").alias("batches"),
        F.coalesce("active_days", F.lit(0)).cast("bigint").alias("active_days"),
        "first_batch_date", "last_batch_date",
        F.coalesce("transactions_count", F.lit(0)).cast("bigint").alias("transactions_count"),
        "total")


def import_history(ledger: Ledger) -> DataFrame:
    """Per stored import: rows, total, batches touched, id range and batch-date span."""
    per = ledger.transactions.groupBy("import_id", "batch_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum("amount").alias("amount"),
        F.min("id").alias("first_id"), F.max("id").alias("last_id"))
    b = ledger.batches.select(F.col("id").alias("batch_id"), "batch_date")
    return per.join(b, "batch_id", "left").groupBy("import_id").agg(
        F.sum("n").alias("rows"),
        F.sum("amount").cast(TOTAL_TYPE).alias("total"),
        F.count(F.lit(1)).alias("batches"),
        F.min("first_id").alias("first_id"),
        F.max("last_id").alias("last_id"),
        F.min("batch_date").alias("min_batch_date"),
        F.max("batch_date").alias("max_batch_date"))


def import_exists(ledger: Ledger, import_ids: list[str]) -> DataFrame:
    """One row per asked import id: whether any transaction carries it (exact match)."""
    spark = ledger.transactions.sparkSession
    asked = spark.createDataFrame([(i,) for i in dict.fromkeys(import_ids)], "import_id string")
    found = (ledger.transactions.where(F.col("import_id").isin(list(dict.fromkeys(import_ids))))
             .select("import_id").distinct().withColumn("present", F.lit(True)))
    return asked.join(found, "import_id", "left").select(
        "import_id", F.coalesce("present", F.lit(False)).alias("present"))


def rollback_transactions(transactions: DataFrame, import_id: str) -> DataFrame:
    """The transactions that remain once ``import_id`` is removed (exact match)."""
    return transactions.where(F.col("import_id") != F.lit(import_id))


def transactions_as_of(ledger: Ledger, import_id: str) -> DataFrame:
    """Transactions of ``import_id`` and of every import whose smallest id is smaller."""
    firsts = ledger.transactions.groupBy("import_id").agg(F.min("id").alias("first_id"))
    row = firsts.where(F.col("import_id") == F.lit(import_id)).first()
    if row is None:
        return ledger.transactions.limit(0)
    keep = firsts.where(F.col("first_id") <= F.lit(row["first_id"])).select("import_id")
    return ledger.transactions.join(keep, "import_id", "left_semi")


def ledger_as_of_import(ledger: Ledger, import_id: str) -> DataFrame:
    """Per merchant count and total as the ledger stood right after ``import_id``."""
    t = transactions_as_of(ledger, import_id)
    per_batch = t.groupBy("batch_id").agg(F.count(F.lit(1)).alias("n"), F.sum("amount").alias("amount"))
    b = ledger.batches.select(F.col("id").alias("batch_id"), "merchant_id")
    m = ledger.merchants.select(F.col("id").alias("merchant_id"), "ext_merchant_id")
    return (per_batch.join(b, "batch_id").groupBy("merchant_id")
            .agg(F.sum("n").alias("transactions_count"), F.sum("amount").cast(TOTAL_TYPE).alias("total"))
            .join(m, "merchant_id").select("ext_merchant_id", "transactions_count", "total"))


# ---------------------------------------------------------------------------
# Default parameters, derived from the data with small aggregations.

def busiest_batch(ledger: Ledger) -> tuple[str, dt.date, str]:
    """(ext_merchant_id, batch_date, batch_ref_num) of the batch with most transactions, ties to smallest id."""
    top = (ledger.transactions.groupBy("batch_id").agg(F.count(F.lit(1)).alias("n"))
           .orderBy(F.col("n").desc(), F.col("batch_id").asc()).limit(1))
    return _batch_params(ledger, top)


def first_batch_of(ledger: Ledger, ext_merchant_id: str) -> tuple[str, dt.date, str] | None:
    """The batch with the smallest id of a merchant."""
    m = ledger.merchants.where(F.col("ext_merchant_id") == ext_merchant_id).select(
        F.col("id").alias("merchant_id"))
    top = (ledger.batches.join(m, "merchant_id", "left_semi").orderBy("id").limit(1)
           .select(F.col("id").alias("batch_id")))
    return _batch_params(ledger, top)


def _batch_params(ledger: Ledger, top: DataFrame):
    b = ledger.batches.select(F.col("id").alias("batch_id"), "merchant_id", "batch_date", "batch_ref_num")
    m = ledger.merchants.select(F.col("id").alias("merchant_id"), "ext_merchant_id")
    row = top.join(b, "batch_id").join(m, "merchant_id").select(
        "ext_merchant_id", "batch_date", "batch_ref_num").first()
    return None if row is None else (row[0], row[1], row[2])


def last_import_id(ledger: Ledger) -> str | None:
    """import_id of the transaction with the largest id."""
    row = ledger.transactions.agg(F.max_by("import_id", "id")).first()
    return row[0] if row else None


def first_import_id(ledger: Ledger) -> str | None:
    """import_id of the transaction with the smallest id."""
    row = ledger.transactions.agg(F.min_by("import_id", "id")).first()
    return row[0] if row else None


def median_import_id(ledger: Ledger) -> str | None:
    """The import whose smallest transaction id is the lower median of all imports' smallest ids.

    Imports are numbered by their smallest id with a distributed dense index,
    so no task or driver holds the list of imports.
    """
    firsts = ledger.transactions.groupBy("import_id").agg(F.min("id").alias("first_id"))
    ranked = with_dense_index(firsts, ["first_id", "import_id"], "pos")
    n = ranked.count()
    if n == 0:
        return None
    return ranked.where(F.col("pos") == (n - 1) // 2).first()["import_id"]


# ---------------------------------------------------------------------------
# The same reports as plain SQL over tables named ledger_merchants,
# ledger_batches and ledger_txns, with the jobs' default parameters. Tests run
# them on an independent engine and compare.

BUSIEST_BATCH_SQL = """
WITH busiest AS (
  SELECT batch_id FROM ledger_txns GROUP BY batch_id ORDER BY count(*) DESC, batch_id LIMIT 1)
"""

BATCH_TRANSACTIONS_SQL = BUSIEST_BATCH_SQL + """
SELECT t.transaction_date, t.type, t.card_type, t.card_number, t.amount
FROM ledger_txns t
JOIN ledger_batches b ON t.batch_id = b.id
JOIN ledger_merchants m ON b.merchant_id = m.id
JOIN (SELECT b2.batch_date, b2.batch_ref_num, m2.ext_merchant_id
      FROM busiest x JOIN ledger_batches b2 ON b2.id = x.batch_id
      JOIN ledger_merchants m2 ON b2.merchant_id = m2.id) p
  ON b.batch_date = p.batch_date AND b.batch_ref_num = p.batch_ref_num AND m.ext_merchant_id = p.ext_merchant_id
"""

BATCH_CARD_STATS_SQL = BUSIEST_BATCH_SQL + """
SELECT t.card_type, count(*) AS transactions_count, min(t.type) AS type,
       CAST(sum(t.amount) AS DECIMAL(28,2)) AS total
FROM ledger_txns t
JOIN ledger_batches b ON t.batch_id = b.id
JOIN ledger_merchants m ON b.merchant_id = m.id
JOIN (SELECT b2.batch_date, b2.batch_ref_num, m2.ext_merchant_id
      FROM busiest x JOIN ledger_batches b2 ON b2.id = x.batch_id
      JOIN ledger_merchants m2 ON b2.merchant_id = m2.id) p
  ON b.batch_date = p.batch_date AND b.batch_ref_num = p.batch_ref_num AND m.ext_merchant_id = p.ext_merchant_id
GROUP BY t.card_type
"""

# Sums per merchant over 2023, from sums per batch.
_YEAR_SQL = """
WITH batch_sums AS (
  SELECT batch_id AS id, count(*) AS n, sum(amount) AS amount FROM ledger_txns GROUP BY ALL),
year_sums AS (
  SELECT merchant_id, sum(n)::BIGINT AS transactions_count, sum(amount)::DECIMAL(28,2) AS total
  FROM ledger_batches JOIN batch_sums USING (id)
  WHERE year(batch_date) = 2023 GROUP BY ALL)
"""

MERCHANT_STATS_SQL = _YEAR_SQL + """
SELECT transactions_count, total FROM year_sums
WHERE merchant_id IN (SELECT id FROM ledger_merchants WHERE ext_merchant_id = '740000000000000077')
"""

ALL_MERCHANT_STATS_SQL = _YEAR_SQL + """
SELECT ext_merchant_id, name, transactions_count, total
FROM ledger_merchants, year_sums WHERE year_sums.merchant_id = ledger_merchants.id
"""

TOP_MERCHANTS_BY_COUNT_SQL = f"""
SELECT ext_merchant_id, name, total, transactions_count FROM ({ALL_MERCHANT_STATS_SQL})
QUALIFY row_number() OVER (ORDER BY transactions_count DESC, ext_merchant_id) <= 10
"""

TOP_MERCHANTS_BY_AMOUNT_SQL = f"""
SELECT ext_merchant_id, name, total, transactions_count FROM ({ALL_MERCHANT_STATS_SQL})
QUALIFY row_number() OVER (ORDER BY total DESC, ext_merchant_id) <= 10
"""

ALL_BATCH_CARD_STATS_SQL = """
SELECT m.ext_merchant_id, b.batch_date, b.batch_ref_num, t.card_type, count(*) AS transactions_count,
       min(t.type) AS type, CAST(sum(t.amount) AS DECIMAL(28,2)) AS total
FROM ledger_txns t
JOIN ledger_batches b ON t.batch_id = b.id
JOIN ledger_merchants m ON b.merchant_id = m.id
GROUP BY m.ext_merchant_id, b.batch_date, b.batch_ref_num, t.card_type
"""

TOP_MERCHANTS_BY_MONTH_SQL = """
SELECT month, rank, ext_merchant_id, name, total, transactions_count FROM (
  SELECT month, ext_merchant_id, name, total, transactions_count,
         CAST(row_number() OVER (PARTITION BY month ORDER BY total DESC, ext_merchant_id) AS INTEGER) AS rank
  FROM (SELECT strftime(b.batch_date, '%Y-%m') AS month, m.ext_merchant_id, m.name,
               CAST(sum(t.amount) AS DECIMAL(28,2)) AS total, count(*) AS transactions_count
        FROM ledger_txns t JOIN ledger_batches b ON t.batch_id = b.id
        JOIN ledger_merchants m ON b.merchant_id = m.id
        GROUP BY 1, m.id, m.ext_merchant_id, m.name) s) r
WHERE rank <= 10
"""

DAILY_CARD_TYPE_TOTALS_SQL = """
SELECT b.batch_date, t.card_type, count(*) AS transactions_count,
       count(*) FILTER (WHERE t.type = 'Refund') AS refunds,
       CAST(sum(t.amount) AS DECIMAL(28,2)) AS total,
       CAST(sum(t.amount) FILTER (WHERE t.amount > 0) AS DECIMAL(28,2)) AS gross_sales
FROM ledger_txns t JOIN ledger_batches b ON t.batch_id = b.id
GROUP BY b.batch_date, t.card_type
"""

IMPORT_HISTORY_SQL = """
SELECT t.import_id, count(*) AS rows, CAST(sum(t.amount) AS DECIMAL(28,2)) AS total,
       count(DISTINCT t.batch_id) AS batches, min(t.id) AS first_id, max(t.id) AS last_id,
       min(b.batch_date) AS min_batch_date, max(b.batch_date) AS max_batch_date
FROM ledger_txns t LEFT JOIN ledger_batches b ON t.batch_id = b.id
GROUP BY t.import_id
"""

LEDGER_AS_OF_IMPORT_SQL = """
WITH firsts AS (SELECT import_id, min(id) AS first_id FROM ledger_txns GROUP BY import_id),
     ranked AS (SELECT import_id, first_id, row_number() OVER (ORDER BY first_id, import_id) - 1 AS pos,
                       count(*) OVER () AS n FROM firsts),
     cut AS (SELECT first_id FROM ranked WHERE pos = (n - 1) // 2)
SELECT m.ext_merchant_id, count(*) AS transactions_count, CAST(sum(t.amount) AS DECIMAL(28,2)) AS total
FROM ledger_txns t
JOIN firsts f ON t.import_id = f.import_id
JOIN ledger_batches b ON t.batch_id = b.id
JOIN ledger_merchants m ON b.merchant_id = m.id
WHERE f.first_id <= (SELECT first_id FROM cut)
GROUP BY m.ext_merchant_id
"""

REFUND_SIGN_MISMATCH_SQL = """
SELECT t.id, m.ext_merchant_id, t.type, t.amount, t.import_id
FROM ledger_txns t JOIN ledger_batches b ON t.batch_id = b.id JOIN ledger_merchants m ON b.merchant_id = m.id
WHERE (t.type = 'Refund' AND t.amount > 0) OR (t.type = 'Sale' AND t.amount < 0)
"""

MERCHANT_ACTIVITY_SQL = """
WITH per_batch AS (SELECT batch_id, count(*) AS n, sum(amount) AS amount FROM ledger_txns GROUP BY batch_id)
SELECT m.ext_merchant_id, m.name, count(b.id) AS batches, count(DISTINCT b.batch_date) AS active_days,
       min(b.batch_date) AS first_batch_date, max(b.batch_date) AS last_batch_date,
       CAST(coalesce(sum(p.n), 0) AS BIGINT) AS transactions_count, CAST(sum(p.amount) AS DECIMAL(28,2)) AS total
FROM ledger_merchants m
LEFT JOIN ledger_batches b ON b.merchant_id = m.id
LEFT JOIN per_batch p ON p.batch_id = b.id
GROUP BY m.id, m.ext_merchant_id, m.name
"""

IMPORT_EXISTS_SQL = """
WITH asked AS (
  SELECT (SELECT arg_max(import_id, id) FROM ledger_txns) AS import_id
  UNION ALL SELECT 'no-such-import')
SELECT a.import_id, EXISTS (SELECT 1 FROM ledger_txns t WHERE t.import_id = a.import_id) AS present
FROM asked a
"""

ROLLBACK_IMPORT_SQL = """
SELECT * FROM ledger_txns
WHERE import_id <> (SELECT arg_min(import_id, id) FROM ledger_txns)
"""


def monthly_merchant_volume(ledger: Ledger) -> DataFrame:
    """Per merchant and batch month (yyyy-MM): batches, transactions, refunds and signed total."""
    per_batch = ledger.transactions.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("type") == "Refund").alias("refunds"),
        F.sum("amount").alias("amount"))
    b = ledger.batches.select(F.col("id").alias("batch_id"), "merchant_id",
                              F.date_format("batch_date", "yyyy-MM").alias("month"))
    per = per_batch.join(b, "batch_id").groupBy("merchant_id", "month").agg(
        F.count(F.lit(1)).alias("batches"), F.sum("n").alias("transactions_count"),
        F.sum("refunds").alias("refunds"), F.sum("amount").cast(TOTAL_TYPE).alias("total"))
    m = ledger.merchants.select(F.col("id").alias("merchant_id"), "ext_merchant_id")
    return per.join(m, "merchant_id").select("ext_merchant_id", "month", "batches", "transactions_count",
                                             "refunds", "total")


def card_type_mix(ledger: Ledger) -> DataFrame:
    """Per merchant and card type: count and total, and their shares of the merchant's count and net total."""
    per = ledger.transactions.groupBy("batch_id", "card_type").agg(
        F.count(F.lit(1)).alias("n"), F.sum("amount").alias("amount"))
    b = ledger.batches.select(F.col("id").alias("batch_id"), "merchant_id")
    per = per.join(b, "batch_id").groupBy("merchant_id", "card_type").agg(
        F.sum("n").alias("transactions_count"), F.sum("amount").cast(TOTAL_TYPE).alias("total"))
    whole = per.groupBy("merchant_id").agg(F.sum("transactions_count").alias("_n"), F.sum("total").alias("_t"))
    m = ledger.merchants.select(F.col("id").alias("merchant_id"), "ext_merchant_id")
    return per.join(whole, "merchant_id").join(m, "merchant_id").select(
        "ext_merchant_id", "card_type", "transactions_count", "total",
        (F.col("transactions_count") / F.col("_n")).alias("count_share"),
        F.when(F.col("_t") != 0, (F.col("total") / F.col("_t")).cast("double")).alias("amount_share"))


MONTHLY_MERCHANT_VOLUME_SQL = """
SELECT m.ext_merchant_id, strftime(b.batch_date, '%Y-%m') AS month, count(DISTINCT b.id) AS batches,
       count(*) AS transactions_count, count(*) FILTER (WHERE t.type = 'Refund') AS refunds,
       CAST(sum(t.amount) AS DECIMAL(28,2)) AS total
FROM ledger_txns t JOIN ledger_batches b ON t.batch_id = b.id JOIN ledger_merchants m ON b.merchant_id = m.id
GROUP BY m.id, m.ext_merchant_id, 2
"""

CARD_TYPE_MIX_SQL = """
WITH per AS (
  SELECT b.merchant_id, t.card_type, count(*) AS transactions_count, CAST(sum(t.amount) AS DECIMAL(28,2)) AS total
  FROM ledger_txns t JOIN ledger_batches b ON t.batch_id = b.id GROUP BY b.merchant_id, t.card_type),
whole AS (SELECT merchant_id, sum(transactions_count) AS n, sum(total) AS t FROM per GROUP BY merchant_id)
SELECT m.ext_merchant_id, p.card_type, p.transactions_count, p.total,
       p.transactions_count / w.n AS count_share,
       CASE WHEN w.t <> 0 THEN CAST(p.total AS DOUBLE) / CAST(w.t AS DOUBLE) END AS amount_share
FROM per p JOIN whole w ON p.merchant_id = w.merchant_id JOIN ledger_merchants m ON p.merchant_id = m.id
"""
