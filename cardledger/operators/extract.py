"""Normalization of valid records into transactions, merchants and batches."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.conform import batch_key, utc_date


def valid(conformed: DataFrame) -> DataFrame:
    """Records that passed every value check."""
    return conformed.where(F.col("reason").isNull())


def extract_transactions(conformed: DataFrame) -> DataFrame:
    """One fact row per valid record, with its text batch key; the import tag is its file_id."""
    return valid(conformed).select(
        "file_id", "record_no",
        batch_key(F.col("mid"), F.col("batch_ref_num"), F.col("batch_date")).alias("batch_key"),
        "transaction_date", "type", "card_type", "card_number", "amount",
        F.col("file_id").alias("import_id"))


def extract_merchants(conformed: DataFrame) -> DataFrame:
    """Per (file, mid): the name on the last valid record and the number of valid records."""
    return valid(conformed).groupBy("file_id", "mid").agg(
        F.max_by("name", "record_no").alias("name"), F.count(F.lit(1)).alias("records"))


def extract_batches(conformed: DataFrame) -> DataFrame:
    """Per (file, mid, ref, date): the text key, first record and number of valid records."""
    return valid(conformed).groupBy("file_id", "mid", "batch_ref_num", "batch_date").agg(
        F.min("record_no").alias("first_record"), F.count(F.lit(1)).alias("records")).select(
        "file_id", "mid", "batch_ref_num", "batch_date",
        batch_key(F.col("mid"), F.col("batch_ref_num"), F.col("batch_date")).alias("batch_key"),
        "first_record", "records")


def late_batches(conformed: DataFrame, days: int = 30) -> DataFrame:
    """Incoming batches whose file arrived more than ``days`` calendar days after the batch date.

    ``conformed`` must carry ``received_at``.
    """
    per = valid(conformed).groupBy("file_id", "received_at", "mid", "batch_ref_num", "batch_date").agg(
        F.count(F.lit(1)).alias("records"))
    late = F.datediff(utc_date(F.col("received_at")), F.col("batch_date"))
    return (per.withColumn("days_late", late.cast("int")).where(F.col("days_late") > days)
            .select("file_id", "mid", "batch_ref_num", "batch_date", "days_late", "records"))
