"""Announced files that are still not whole when they are due, found as their records stream in.

Files arrive in any order, so a late file says nothing about the others. A file
is reported as soon as one of its own records comes after the due time. Files
that fall silent are reported at the end of a run, when everything that has
arrived is read and the clock is past their due time.

Spark's streaming state holds one bit for each record that came in time.
``<out>/progress`` has how far each file was after every micro-batch,
``<out>/reports`` what micro-batches reported and ``<out>/silent`` what the ends
of runs did. A file is reported once, also after a restart or a repeated micro-batch.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from ..session import path_exists
from .totals import latest

PROGRESS = "file_id string, arrived bigint, passed boolean"
REPORT = "file_id string, sender string, due_at timestamp, missing bigint"


def announced_files(files: DataFrame, manifests: DataFrame, hours: int = 24) -> DataFrame:
    """Per announced file its sender, record count and the time ``hours`` after it began to arrive."""
    began = files.groupBy("file_id").agg(F.min(F.struct("received_at", "sender")).alias("first"))
    sizes = manifests.groupBy("file_id").agg(F.max("record_count").alias("record_count"))
    due = F.col("first.received_at").cast("timestamp") + F.make_dt_interval(hours=F.lit(hours))
    return began.join(sizes, "file_id").select("file_id", "first.sender", "record_count", due.alias("due_at"))


def mark_arrivals(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Per file: how many different records came in time, and whether any came later."""
    seen, passed = state.get if state.exists else (b"", False)
    bits = np.unpackbits(np.frombuffer(seen, dtype=np.uint8))
    for rows in batches:
        in_time = rows["in_time"].to_numpy(dtype=bool)
        passed = passed or not in_time.all()
        numbers = rows["record_no"].to_numpy()[in_time]
        bits = np.pad(bits, (0, max(0, int(numbers.max(initial=-1)) + 1 - len(bits))))
        bits[numbers] = 1
    state.update((np.packbits(bits).tobytes(), bool(passed)))
    yield pd.DataFrame({"file_id": [key[0]], "arrived": [int(bits.sum())], "passed": [bool(passed)]})


def overdue_files(spark: SparkSession, out: str, before: int | None = None) -> DataFrame:
    """Every file reported so far, with the records that were missing when it was due.

    With ``before``, what that micro-batch and later ones reported is left out.
    """
    found = spark.createDataFrame([], REPORT)
    for kind in ("reports", "silent"):
        if path_exists(spark, f"{out}/{kind}"):
            rows = spark.read.schema(f"{REPORT}, epoch bigint").parquet(f"{out}/{kind}")
            found = found.unionByName((rows if before is None else rows.where(F.col("epoch").isNull() | (F.col("epoch") < before))).drop("epoch"))
    return found.dropDuplicates(["file_id"])


def _missing(progress: DataFrame, announced: DataFrame, how: str) -> DataFrame:
    missing = F.col("record_count") - F.coalesce("arrived", F.lit(0))
    return announced.join(progress, "file_id", how).select("file_id", "sender", "due_at", missing.alias("missing")).where("missing > 0")


def watch_files(arrivals: DataFrame, announced: DataFrame, out: str, checkpoint: str, now: dt.datetime | None = None) -> None:
    """Read the stream ``arrivals`` up to its present end and report files that are overdue.

    ``arrivals`` has ``file_id``, ``record_no`` and ``arrived_at`` of every record; a
    record that comes exactly at ``due_at`` is in time, and one that comes twice counts once.
    Records without a file or number are left out. ``now`` is the present time if not given.
    """
    spark = announced.sparkSession

    def report(batch: DataFrame, number: int) -> None:
        progress = f"{out}/progress/epoch={number:012d}"
        batch.write.mode("overwrite").parquet(progress)
        late = _missing(spark.read.schema(PROGRESS).parquet(progress).where("passed"), announced, "inner")
        known = overdue_files(spark, out, before=number).select("file_id")
        late.join(known, "file_id", "left_anti").write.mode("overwrite").parquet(f"{out}/reports/epoch={number:012d}")

    timed = (arrivals.where("file_id IS NOT NULL AND record_no >= 0").join(announced.select("file_id", "due_at"), "file_id")
             .select("file_id", "record_no", (F.col("arrived_at") <= F.col("due_at")).alias("in_time")))
    marked = timed.groupBy("file_id").applyInPandasWithState(mark_arrivals, PROGRESS, "seen binary, passed boolean", "update", GroupStateTimeout.NoTimeout)
    query = marked.writeStream.outputMode("update").foreachBatch(report).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()

    due = announced.where(F.col("due_at") < (F.lit(now) if now else F.current_timestamp()))
    silent = _missing(latest(spark, f"{out}/progress", ["file_id"], PROGRESS), due, "left")
    silent.join(overdue_files(spark, out).select("file_id"), "file_id", "left_anti").write.mode("append").parquet(f"{out}/silent")
