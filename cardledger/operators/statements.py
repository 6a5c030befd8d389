"""Reports that read transactions in order: statements with balances, card mix, and sales behind refunds."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.conform import utc_month
from ..schema import TOTAL_TYPE
from ..sources.tables import Ledger

STATEMENT_COLUMNS = ("ext_merchant_id", "month", "batch_date", "batch_ref_num", "name", "transactions_count", "total", "balance")


def _month(day: str = "batch_date") -> F.Column:
    return F.date_format(day, "yyyy-MM")


def _merchants(ledger: Ledger) -> DataFrame:
    return ledger.merchants.select(F.col("id").alias("merchant_id"), "ext_merchant_id", "name")


def merchant_statements(ledger: Ledger) -> DataFrame:
    """Per stored batch with transactions: its count and total, and the merchant's balance after it.

    Balances run over all of a merchant's batches by date and reference. To
    keep a merchant with very many batches out of one task, they run within
    each month first; what earlier months add is one row per merchant and month.
    """
    per_batch = ledger.transactions.groupBy("batch_id").agg(F.count("*").alias("transactions_count"), F.sum("amount").cast(TOTAL_TYPE).alias("total"))
    b = ledger.batches.select(F.col("id").alias("batch_id"), "merchant_id", "batch_date", "batch_ref_num", _month().alias("month"))
    rows = per_batch.join(b, "batch_id")
    so_far = Window.partitionBy("merchant_id", "month").orderBy("batch_date", "batch_ref_num").rowsBetween(Window.unboundedPreceding, 0)
    earlier = Window.partitionBy("merchant_id").orderBy("month").rowsBetween(Window.unboundedPreceding, -1)
    opening = (rows.groupBy("merchant_id", "month").agg(F.sum("total").alias("sum"))
               .select("merchant_id", "month", F.coalesce(F.sum("sum").over(earlier), F.lit(0)).alias("opening")))
    return (rows.withColumn("within", F.sum("total").over(so_far)).join(opening, ["merchant_id", "month"]).join(_merchants(ledger), "merchant_id")
            .withColumn("balance", (F.col("opening") + F.col("within")).cast("decimal(38,2)")).select(*STATEMENT_COLUMNS))


def merchant_card_mix(ledger: Ledger) -> DataFrame:
    """Per merchant, month and card type: count and total, and their shares of the merchant's month.

    ``amount_share`` is NULL where the month's total is zero.
    """
    per_batch = ledger.transactions.groupBy("batch_id", "card_type").agg(F.count("*").alias("n"), F.sum("amount").alias("amount"))
    b = ledger.batches.select(F.col("id").alias("batch_id"), "merchant_id", _month().alias("month"))
    per = per_batch.join(b, "batch_id").groupBy("merchant_id", "month", "card_type").agg(
        F.sum("n").alias("transactions_count"), F.sum("amount").cast(TOTAL_TYPE).alias("total"))
    whole = Window.partitionBy("merchant_id", "month")
    n, total = F.sum("transactions_count").over(whole), F.sum("total").over(whole)
    return per.select("*", (F.col("transactions_count") / n).alias("count_share"),
                      F.when(total != 0, F.col("total").cast("double") / total.cast("double")).alias("amount_share")).join(
        _merchants(ledger), "merchant_id").select("ext_merchant_id", "month", "card_type", "transactions_count", "total", "count_share", "amount_share")


def match_refunds(ledger: Ledger) -> DataFrame:
    """For every refund, the latest earlier sale on the same card that covers it; NULLs where there is none.

    Very many transactions may share one masked card number, so refunds never
    meet single sales. They find the day first, by the largest sale of each day in
    the refund's month or else of each month before it. Within that day, sales and
    refunds are ordered by amount, and the largest id so far is the sale.
    """
    t = ledger.transactions.join(ledger.batches.select(F.col("id").alias("batch_id"), "merchant_id"), "batch_id")
    card, asked = ["merchant_id", "card_number"], ["merchant_id", "card_number", "day", "needed"]
    refunds = t.where("type = 'Refund' AND amount < 0").select("id", *card, "amount", F.col("transaction_date").alias("day"), (-F.col("amount")).alias("needed"))
    sales = (t.where("type = 'Sale' AND card_number <> '' AND transaction_date IS NOT NULL AND amount > 0")
             .groupBy(*card, F.col("transaction_date").alias("sale_day"), F.col("amount").alias("sale_amount")).agg(F.max("id").alias("sale_id")))
    days = sales.groupBy(*card, "sale_day").agg(F.max("sale_amount").alias("largest")).withColumn("month", F.trunc("sale_day", "month"))
    months = days.groupBy(*card, F.col("month").alias("sale_month")).agg(F.max("largest").alias("largest"))

    wanted = refunds.where("card_number <> '' AND day IS NOT NULL").select(*asked).distinct().withColumn("month", F.trunc("day", "month"))
    same = wanted.join(days, [*card, "month"]).where("sale_day <= day AND largest >= needed").groupBy(*asked).agg(F.max("sale_day").alias("sale_day"))
    before = (wanted.join(same, asked, "left_anti").join(months, card).where("sale_month < month AND largest >= needed")
              .groupBy(*asked).agg(F.max("sale_month").alias("month"))
              .join(days, [*card, "month"]).where("largest >= needed").groupBy(*asked).agg(F.max("sale_day").alias("sale_day")))
    found = same.unionByName(before)

    places = found.select(*card, "sale_day", F.col("needed").alias("sale_amount")).distinct().withColumn("sale", F.lit(None).cast("struct<sale_id:bigint,sale_amount:decimal(18,2)>"))
    by_amount = Window.partitionBy(*card, "sale_day").orderBy(F.desc("sale_amount")).rangeBetween(Window.unboundedPreceding, 0)
    sold = (sales.select(*card, "sale_day", "sale_amount", F.struct("sale_id", "sale_amount").alias("sale")).unionByName(places)
            .select(*card, "sale_day", F.col("sale_amount").alias("needed"), F.col("sale").isNull().alias("place"), F.max("sale").over(by_amount).alias("sale"))
            .where("place").drop("place"))
    best = found.join(sold, [*card, "sale_day", "needed"])
    return refunds.join(best, asked, "left").join(_merchants(ledger), "merchant_id").select(
        "id", "ext_merchant_id", "amount", "sale.sale_id", "sale.sale_amount", F.datediff("day", "sale_day").alias("days_between"))


def late_corrections(ledger: Ledger, import_log: DataFrame) -> DataFrame:
    """Statements of closed months that late batches changed: the balance without and with the late transactions.

    A month closes when it ends. A transaction is late for every month from its
    batch's on that had closed when its file arrived (``received_at`` in
    ``import_log``; of an import of several files, the last counts). Transactions
    of imports without a log are never late. Each late group raises the late sum
    in its batch's month and lowers it in the month of its arrival, so one
    running sum per merchant gives the late part of every month.
    """
    received = import_log.groupBy("import_id").agg(utc_month(F.max("received_at")).alias("arrived"))
    per_batch = ledger.transactions.groupBy("batch_id", "import_id").agg(F.count("*").alias("n"), F.sum("amount").alias("amount"))
    b = ledger.batches.select(F.col("id").alias("batch_id"), "merchant_id", _month().alias("month"))
    per = per_batch.join(b, "batch_id").join(received, "import_id", "left").groupBy("merchant_id", "month", "arrived").agg(
        F.sum("n").alias("n"), F.sum("amount").alias("amount"))
    late = per.where("arrived > month")
    none = F.lit(0)
    steps = (per.select("merchant_id", "month", "amount", F.lit(True).alias("own"), none.alias("late_n"), none.alias("late_amount"))
             .unionByName(late.select("merchant_id", "month", none.alias("amount"), F.lit(False).alias("own"), F.col("n").alias("late_n"), F.col("amount").alias("late_amount")))
             .unionByName(late.select("merchant_id", F.col("arrived").alias("month"), none.alias("amount"), F.lit(False).alias("own"),
                                      (-F.col("n")).alias("late_n"), (-F.col("amount")).alias("late_amount"))))
    per_month = steps.groupBy("merchant_id", "month").agg(F.max("own").alias("own"), *[F.sum(c).alias(c) for c in ("amount", "late_n", "late_amount")])
    so_far = Window.partitionBy("merchant_id").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    sums = per_month.select("merchant_id", "month", "own", *[F.sum(c).over(so_far).alias(c) for c in ("amount", "late_n", "late_amount")])
    return sums.where("own AND late_n > 0").join(_merchants(ledger), "merchant_id").select(
        "ext_merchant_id", "month", F.col("late_n").cast("bigint").alias("late_transactions"),
        (F.col("amount") - F.col("late_amount")).cast("decimal(38,2)").alias("balance_before"), F.col("amount").cast("decimal(38,2)").alias("balance_after"))


def settlement_gaps(ledger: Ledger, days: int = 30) -> DataFrame:
    """Runs of more than ``days`` days on which a merchant settled nothing, after a day on which it did.

    A gap without an end counts up to the last day on which any merchant settled.
    """
    settled = ledger.transactions.select(F.col("batch_id").alias("id")).distinct()
    dates = ledger.batches.join(settled, "id").select("merchant_id", F.col("batch_date").alias("last_settled")).distinct()
    latest = dates.agg(F.max("last_settled")).first()[0]
    following = F.lead("last_settled").over(Window.partitionBy("merchant_id").orderBy("last_settled"))
    gaps = dates.withColumn("next_settled", following).withColumn("days_without", F.coalesce(
        F.datediff("next_settled", "last_settled") - 1, F.datediff(F.lit(latest).cast("date"), "last_settled")))
    return gaps.where(F.col("days_without") > days).join(_merchants(ledger), "merchant_id").select(
        "ext_merchant_id", "last_settled", "next_settled", "days_without")


def refund_backlog(ledger: Ledger) -> DataFrame:
    """Per merchant and month of batch: refunds without an earlier sale on the same card that covers them.

    Sales are summed up to the largest of each merchant, card and day first, so
    a card number that very many transactions share stays a few rows a day.
    """
    b = ledger.batches.select(F.col("id").alias("batch_id"), "merchant_id", _month().alias("month"))
    t = ledger.transactions.join(b, "batch_id").withColumnRenamed("transaction_date", "day")
    card = ["merchant_id", "card_number", "day"]
    usable = "card_number <> '' AND day IS NOT NULL"
    refund = (F.col("type") == "Refund") & (F.col("amount") < 0)
    refunds = t.where(refund).groupBy(*card, "month", "amount").agg(F.count("*").alias("n"))
    days = t.where(usable).where(refund | (F.col("type") == "Sale")).groupBy(*card).agg(F.max(F.when(F.col("type") == "Sale", F.col("amount"))).alias("sale"))
    so_far = Window.partitionBy("merchant_id", "card_number").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    covered = days.select(*card, F.max("sale").over(so_far).alias("largest"))
    open_refunds = refunds.join(covered, card, "left").where("largest IS NULL OR largest < -amount")
    return open_refunds.groupBy("merchant_id", "month").agg(F.sum("n").cast("bigint").alias("refunds"), F.sum(F.col("amount") * F.col("n")).cast(TOTAL_TYPE).alias("total")).join(
        _merchants(ledger), "merchant_id").select("ext_merchant_id", "month", "refunds", "total")


SETTLEMENT_GAPS_SQL = """
WITH d AS (SELECT DISTINCT merchant_id, batch_date AS last_settled FROM ledger_batches b WHERE EXISTS (SELECT 1 FROM ledger_txns t WHERE t.batch_id = b.id)),
g AS (SELECT *, lead(last_settled) OVER (PARTITION BY merchant_id ORDER BY last_settled) AS next_settled FROM d)
SELECT ext_merchant_id, last_settled, next_settled,
       coalesce(next_settled - last_settled - 1, (SELECT max(last_settled) FROM d) - last_settled)::INT AS days_without
FROM g JOIN ledger_merchants m ON m.id = merchant_id
WHERE coalesce(next_settled - last_settled - 1, (SELECT max(last_settled) FROM d) - last_settled) > 30
"""

REFUND_BACKLOG_SQL = """
WITH t AS (SELECT x.*, b.merchant_id, strftime(b.batch_date, '%Y-%m') AS "month" FROM ledger_txns x JOIN ledger_batches b ON b.id = x.batch_id)
SELECT ext_merchant_id, "month", count(*) AS refunds, sum(amount)::DECIMAL(28,2) AS total
FROM t r JOIN ledger_merchants m ON m.id = r.merchant_id
WHERE type = 'Refund' AND amount < 0 AND NOT EXISTS (
  SELECT 1 FROM t s WHERE s.type = 'Sale' AND s.merchant_id = r.merchant_id AND s.card_number = r.card_number AND s.card_number <> ''
  AND s.amount >= -r.amount AND s.transaction_date <= r.transaction_date)
GROUP BY ALL
"""

MERCHANT_CARD_MIX_SQL = """
SELECT ext_merchant_id, strftime(batch_date, '%Y-%m') AS "month", card_type, count(*) AS transactions_count,
       sum(amount)::DECIMAL(28,2) AS total, count(*) / sum(count(*)) OVER w AS count_share,
       sum(amount)::DOUBLE / nullif(sum(sum(amount)) OVER w, 0)::DOUBLE AS amount_share
FROM ledger_txns t, ledger_batches b, ledger_merchants m WHERE t.batch_id = b.id AND b.merchant_id = m.id
GROUP BY 1, 2, 3 WINDOW w AS (PARTITION BY ext_merchant_id, strftime(batch_date, '%Y-%m'))
"""

MERCHANT_STATEMENTS_SQL = """
WITH s AS (SELECT batch_id AS id, count(*) AS transactions_count, sum(amount)::DECIMAL(28,2) AS total FROM ledger_txns GROUP BY 1)
SELECT ext_merchant_id, strftime(batch_date, '%Y-%m') AS "month", batch_date, batch_ref_num, name, transactions_count, total,
       sum(total) OVER (PARTITION BY merchant_id ORDER BY batch_date, batch_ref_num)::DECIMAL(38,2) AS balance
FROM s JOIN ledger_batches b USING (id) JOIN ledger_merchants m ON m.id = b.merchant_id
"""

MATCH_REFUNDS_SQL = """
WITH t AS (SELECT x.*, b.merchant_id, m.ext_merchant_id FROM ledger_txns x
           JOIN ledger_batches b ON b.id = x.batch_id JOIN ledger_merchants m ON m.id = b.merchant_id)
SELECT r.id, r.ext_merchant_id, r.amount, s.id AS sale_id, s.amount AS sale_amount, (r.transaction_date - s.transaction_date)::INT AS days_between
FROM t r LEFT JOIN t s ON s.type = 'Sale' AND s.merchant_id = r.merchant_id AND s.card_number = r.card_number AND s.card_number <> ''
  AND s.amount >= -r.amount AND s.transaction_date <= r.transaction_date
WHERE r.type = 'Refund' AND r.amount < 0
QUALIFY row_number() OVER (PARTITION BY r.id ORDER BY s.transaction_date DESC NULLS LAST, s.id DESC) = 1
"""
