"""Reading the tables of a data folder: one Parquet file per table."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

REPORT_TABLES = ("report_files", "report_lines")
LEDGER_TABLES = {"merchants": "ledger_merchants", "batches": "ledger_batches",
                 "transactions": "ledger_txns"}


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """``<folder>/<name>.parquet`` as a DataFrame."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


@dataclass(frozen=True)
class Ledger:
    """The three stored tables: merchants 1:N batches 1:N transactions.

    ``transactions.batch_id`` is the numeric surrogate of ``batches.id``;
    ``batches.batch_id`` is the text key ``mid_ref_yyyy-MM-dd``. ``last_id``
    is the largest transaction id ever given out, where it is known.
    """

    merchants: DataFrame
    batches: DataFrame
    transactions: DataFrame
    last_id: int | None = None

    def tables(self) -> dict[str, DataFrame]:
        return {"merchants": self.merchants, "batches": self.batches,
                "transactions": self.transactions}


@dataclass(frozen=True)
class Reports:
    """Received files: one row per file and one row per raw record."""

    files: DataFrame
    lines: DataFrame


def read_ledger(spark: SparkSession, folder: str) -> Ledger:
    """The stored ledger kept as ``ledger_*`` tables in ``folder``."""
    return Ledger(*(read_table(spark, folder, LEDGER_TABLES[t])
                    for t in ("merchants", "batches", "transactions")))


def read_reports(spark: SparkSession, folder: str) -> Reports:
    """The received report files kept as ``report_*`` tables in ``folder``."""
    return Reports(read_table(spark, folder, "report_files"),
                   read_table(spark, folder, "report_lines"))
