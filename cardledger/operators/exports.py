"""Writing a ledger back out as delimited report files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..schema import DEFAULT_MAPPING, FIELDS
from ..sources.tables import Ledger

CSV = {"header": True, "quote": '"', "escape": '"', "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}


def export_reports(ledger: Ledger, path: str) -> None:
    """Write one report file per import: ``<path>/import_id=<id>/part-*.csv``, each batch's records together.

    A file has the default header texts; dates are yyyy-MM-dd, a missing date is empty.
    """
    b = ledger.batches.select(F.col("id").alias("batch_id"), "merchant_id", "batch_date", "batch_ref_num")
    m = ledger.merchants.select(F.col("id").alias("merchant_id"), F.col("ext_merchant_id").alias("mid"), F.col("name").alias("dba"))
    values = {"trans_date": "transaction_date", "trans_type": "type", "trans_card_type": "card_type", "trans_card_num": "card_number",
              "trans_amount": "amount"}
    rows = ledger.transactions.join(b.join(m, "merchant_id"), "batch_id")
    # A fixed number of tasks: imports are small, and few tasks would write very many files one after another.
    tasks = int(ledger.transactions.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    fields = [F.coalesce(F.col(values.get(f, f)).cast("string"), F.lit("")).alias(DEFAULT_MAPPING[f]) for f in FIELDS]
    (rows.repartition(tasks, "import_id").sortWithinPartitions("import_id", "batch_id", "id").select("import_id", *fields)
     .write.partitionBy("import_id").options(**CSV, emptyValue="").csv(path))


def read_exported(spark: SparkSession, path: str) -> DataFrame:
    """The records of exported files: ``import_id`` and the nine fields as text."""
    schema = ", ".join(f"`{DEFAULT_MAPPING[f]}` string" for f in FIELDS) + ", import_id string"
    rows = spark.read.schema(schema).options(**CSV, multiLine=True).csv(path)
    return rows.select("import_id", *[F.coalesce(F.col(f"`{DEFAULT_MAPPING[f]}`"), F.lit("")).alias(f) for f in FIELDS])
