"""Surrogate keys: gap-free numbering in a global order, and id lookups.

A global ``row_number() OVER (ORDER BY k)`` runs in a single task. Instead the
rows are range-partitioned on the order key and sorted within partitions;
each row's index inside its partition comes from
``monotonically_increasing_id`` and each partition's offset from a per-partition
count (one small row per partition, so bounded by the partition count, not by
the data).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import materialize

_PID = "_pid"
_LOCAL = "_local"


def with_dense_index(df: DataFrame, order_cols: list, index_col: str, start: int = 0,
                     partitions: int | None = None) -> DataFrame:
    """Add ``index_col`` = start, start+1, ... following ``order_cols`` ascending.

    ``order_cols`` must identify rows uniquely for the numbering to be
    deterministic. The ranged, numbered copy is written to the work folder so
    a retried task cannot renumber rows.
    """
    spark = df.sparkSession
    n_parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = (df.repartitionByRange(n_parts, *order_cols)
              .sortWithinPartitions(*order_cols)
              .withColumn(_PID, F.spark_partition_id())
              .withColumn(_LOCAL, F.monotonically_increasing_id()))
    ranged = ranged.withColumn(_LOCAL, F.col(_LOCAL) - F.shiftleft(F.col(_PID).cast("bigint"), 33))
    ranged = materialize(ranged, "dense-index")
    sizes = sorted((r[0], r[1]) for r in ranged.groupBy(_PID).count().collect())
    offsets, running = [], start
    for pid, count in sizes:
        offsets.append((pid, running))
        running += count
    if not offsets:
        return ranged.drop(_PID, _LOCAL).withColumn(index_col, F.lit(None).cast("bigint"))
    offset_df = spark.createDataFrame(offsets, f"{_PID} int, _offset bigint")
    return (ranged.join(F.broadcast(offset_df), _PID)
            .withColumn(index_col, (F.col("_offset") + F.col(_LOCAL)).cast("bigint"))
            .drop(_PID, _LOCAL, "_offset"))


def max_id(df: DataFrame, col: str = "id") -> int:
    """Largest stored id, 0 for an empty table."""
    value = df.agg(F.max(col)).first()[0]
    return int(value) if value is not None else 0


def distinct_numbers(rows: DataFrame, column: str, *by: str) -> DataFrame:
    """Per ``by``: how many different whole numbers ``column`` has, as ``distinct``; NULL is none.

    Up to 64 neighbouring numbers meet as the bits of one, so dense numbers are hardly shuffled.
    """
    bits = F.bit_or(F.expr(f"shiftleft(1L, CAST({column} & 63 AS INT))")).alias("_bits")
    words = rows.groupBy(*by, F.shiftright(column, 6).alias("_word")).agg(bits)
    return words.groupBy(*by).agg(F.coalesce(F.sum(F.bit_count("_bits")), F.lit(0)).alias("distinct"))


def assign_new_ids(new_rows: DataFrame, stored: DataFrame, order_cols: list, id_col: str = "id") -> DataFrame:
    """Number ``new_rows`` from max(stored id) + 1 in ``order_cols`` order, without gaps."""
    return with_dense_index(new_rows, order_cols, id_col, start=max_id(stored) + 1)


def with_running_offset(df: DataFrame, order_cols: list, size_col: str, out_col: str, start: int = 0,
                        partitions: int | None = None) -> DataFrame:
    """Add ``out_col`` = start + sum of ``size_col`` over all rows before this one in ``order_cols`` order.

    A distributed exclusive prefix sum: rows are range-partitioned on the
    order, each partition's total comes from one small row per partition and
    the running sum inside a partition is a window over that partition only.
    """
    from pyspark.sql import Window

    spark = df.sparkSession
    n_parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = materialize(df.repartitionByRange(n_parts, *order_cols).withColumn(_PID, F.spark_partition_id()),
                         "running-offset")
    sums = sorted((r[0], r[1] or 0) for r in ranged.groupBy(_PID).agg(F.sum(size_col)).collect())
    offsets, running = [], start
    for pid, total in sums:
        offsets.append((pid, running))
        running += total
    if not offsets:
        return ranged.drop(_PID).withColumn(out_col, F.lit(None).cast("bigint"))
    offset_df = spark.createDataFrame(offsets, f"{_PID} int, _offset bigint")
    before = Window.partitionBy(_PID).orderBy(*order_cols).rowsBetween(Window.unboundedPreceding, -1)
    return (ranged.join(F.broadcast(offset_df), _PID)
            .withColumn(out_col, (F.col("_offset") + F.coalesce(F.sum(size_col).over(before), F.lit(0)))
                        .cast("bigint"))
            .drop(_PID, "_offset"))
