"""Delimited report files on disk, read into the ``report_files`` / ``report_lines`` shape.

Spark's CSV reader splits the files into records, with quoted delimiters, line
breaks and doubled quotes. Each record is then written as one line of text
with every field quoted, which is how received records are kept. A file is
read by one task, since only its start tells which line breaks are quoted.
"""

from __future__ import annotations

import json

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from ..functions.parsing import strip_bom
from .tables import Reports


def read_report_files(spark: SparkSession, paths: str | list[str], delimiter: str = ",", quote: str = '"',
                      mapping: dict[str, str] | None = None, sender: str = "local") -> Reports:
    """Received files and their records, one file per path (globs and folders allowed).

    ``file_id`` is the file's path and ``received_at`` its modification time.
    Blank lines are no records. An empty or missing file is an error.
    """
    if len(delimiter) != 1 or len(quote) != 1:
        raise ValueError("delimiter and quote must be single characters")
    separators = F.length("value") - F.length(F.replace("value", F.lit(delimiter), F.lit("")))
    widest = spark.read.text(paths).agg(F.max(separators)).first()[0]
    if widest is None:
        raise FileNotFoundError(f"no records in {paths!r}")
    fields = [f"_c{i}" for i in range(widest + 1)]
    records = (spark.read.schema(", ".join(f"{c} string" for c in fields))
               .csv(paths, sep=delimiter, quote=quote, escape=quote, multiLine=True)
               .select(*fields, F.col("_metadata.file_path").alias("file_id"), F.col("_metadata.file_modification_time").alias("received_at"))
               .withColumn("place", F.monotonically_increasing_id()))
    files = records.groupBy("file_id").agg(F.min("received_at").alias("received_at"), F.min("place").alias("first"))

    # Missing and empty fields at a record's end mean the same, so a record ends with its last value.
    last = F.coalesce(*[F.when(F.col(c).isNotNull(), F.lit(i + 1)) for i, c in reversed(list(enumerate(fields)))], F.lit(1))
    quoted = [F.concat(F.lit(quote), F.replace(F.coalesce(strip_bom(F.col(c)), F.lit("")), F.lit(quote), F.lit(2 * quote)), F.lit(quote))
              for c in fields]
    lines = records.join(files.select("file_id", "first"), "file_id").select(
        "file_id", (F.col("place") - F.col("first")).alias("record_no"),
        F.array_join(F.slice(F.array(*quoted), F.lit(1), last), delimiter).alias("text"))
    return Reports(files.select(
        "file_id", "received_at", F.lit(sender).alias("sender"), F.lit(delimiter).alias("delimiter"), F.lit(quote).alias("quote"),
        F.lit(json.dumps(mapping) if mapping else None).cast("string").alias("mapping_json")), lines)
