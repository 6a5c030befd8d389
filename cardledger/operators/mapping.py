"""From raw records to named, typed fields.

``report_lines`` holds one row per record of each received file; record 0 is
the header. A file's delimiter, quote and header mapping come from
``report_files``. The per-file facts (header positions of the nine fields,
status) form one small row per file that is joined to the records; Spark
broadcasts it when its measured size allows and shuffles otherwise.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.conform import conform
from ..functions.parsing import BOM, DIALECT, dialect_columns, has_quoted_line_break, split_record, strip_bom
from ..schema import DEFAULT_MAPPING, FIELDS
from ..sources.tables import Reports

FILE_COLUMNS = ["file_id", "received_at", "sender", "delimiter", "quote"]


def _default_mapping() -> F.Column:
    return F.create_map(*[F.lit(x) for kv in DEFAULT_MAPPING.items() for x in kv])


def file_headers(reports: Reports) -> DataFrame:
    """One row per received file with its header fields, mapping and field positions.

    Columns: file_id, received_at, sender, delimiter, quote, header (array),
    has_bom, positions (struct of 1-based positions, 0 when absent),
    missing_fields, duplicate_headers, status ('ok' or 'failed').
    """
    header_rows = reports.lines.where(F.col("record_no") == 0).select("file_id", F.col("text").alias("_h"))
    f = reports.files.join(header_rows, "file_id", "left").select(
        "*", *dialect_columns(F.col("delimiter"), F.col("quote")))
    header_text = strip_bom(F.coalesce(F.col("_h"), F.lit("")))
    # NULL means the default mapping; text that is no JSON object binds no field, so the file fails.
    mapping = F.when(F.col("mapping_json").isNull(), _default_mapping()).otherwise(
        F.from_json("mapping_json", T.MapType(T.StringType(), T.StringType())))
    f = f.select(*FILE_COLUMNS, *DIALECT,
                 split_record(header_text, F.col("quote")).alias("header"),
                 F.coalesce(F.startswith(F.col("_h"), F.lit(BOM)), F.lit(False)).alias("has_bom"),
                 mapping.alias("mapping"))
    positions = F.struct(*[
        F.coalesce(F.array_position(F.col("header"), F.element_at(F.col("mapping"), F.lit(name))),
                   F.lit(0)).cast("int").alias(name)
        for name in FIELDS])
    f = f.withColumn("positions", positions)
    missing = F.filter(F.array(*[F.when(F.col(f"positions.{n}") == 0, F.lit(n)) for n in sorted(FIELDS)]),
                       lambda n: n.isNotNull())
    dupes = F.array_sort(F.array_distinct(F.filter(
        F.col("header"), lambda h: F.size(F.filter(F.col("header"), lambda x: x == h)) > 1)))
    return (f.withColumn("missing_fields", missing)
            .withColumn("duplicate_headers", dupes)
            .withColumn("status", F.when(F.size("missing_fields") == 0, F.lit("ok")).otherwise(F.lit("failed")))
            .drop("mapping"))


def header_check(reports: Reports) -> DataFrame:
    """Per file: whether its header and mapping can be imported and what is missing."""
    return file_headers(reports).select("file_id", "status", "missing_fields", "duplicate_headers")


def data_records(reports: Reports, headers: DataFrame | None = None) -> DataFrame:
    """Non-blank records after the header, with their file's facts and split fields."""
    headers = headers if headers is not None else file_headers(reports)
    lines = reports.lines.where((F.col("record_no") > 0) & (F.col("text") != ""))
    facts = headers.select(*FILE_COLUMNS, *DIALECT, "status", "positions")
    return lines.join(facts, "file_id").withColumn("fields", split_record(F.col("text"), F.col("quote")))


def scan_report(reports: Reports) -> DataFrame:
    """One row per field of every non-blank data record: file_id, record_no, position, value."""
    files = reports.files.select("file_id", "quote", *dialect_columns(F.col("delimiter"), F.col("quote")))
    lines = reports.lines.where((F.col("record_no") > 0) & (F.col("text") != "")).join(files, "file_id")
    return lines.select("file_id", "record_no", F.posexplode(
        split_record(F.col("text"), F.col("quote"))).alias("p", "value")).select(
        "file_id", "record_no", (F.col("p") + 1).cast("int").alias("position"), "value")


def mapped_records(reports: Reports, headers: DataFrame | None = None, keep: tuple[str, ...] = ()) -> DataFrame:
    """Records of passing files projected onto the nine fields as unchanged strings.

    A field beyond the end of a short record is ''. ``keep`` names extra
    columns to carry along (for instance ``received_at`` or ``text``).
    """
    rec = data_records(reports, headers).where(F.col("status") == "ok")
    fields = [F.coalesce(F.try_element_at(F.col("fields"), F.col(f"positions.{n}")), F.lit("")).alias(n)
              for n in FIELDS]
    return rec.select("file_id", "record_no", *keep, *fields)


def map_columns(reports: Reports) -> DataFrame:
    return mapped_records(reports)


def conformed_records(reports: Reports, headers: DataFrame | None = None,
                      keep: tuple[str, ...] = ()) -> DataFrame:
    """Typed records with their reject reason (NULL when valid)."""
    return conform(mapped_records(reports, headers, keep), keep)


def conform_types(reports: Reports) -> DataFrame:
    return conformed_records(reports)


def file_shape_audit(reports: Reports) -> DataFrame:
    """Per file: records, blank, short, long and multi-line records, and a byte-order mark."""
    headers = file_headers(reports)
    lines = reports.lines.where(F.col("record_no") > 0).join(
        headers.select("file_id", "quote", *DIALECT, F.size("header").alias("width")), "file_id")
    blank = F.col("text") == ""
    n_fields = F.size(split_record(F.col("text"), F.col("quote")))
    per_file = lines.groupBy("file_id").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(blank).alias("blank_records"),
        F.count_if(~blank & (n_fields < F.col("width"))).alias("short_records"),
        F.count_if(~blank & (n_fields > F.col("width"))).alias("long_records"),
        F.count_if(has_quoted_line_break(F.col("text"), F.col("quote"))).alias(
            "multiline_records"))
    return headers.select("file_id", "has_bom").join(per_file, "file_id", "left").select(
        "file_id", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in
                     ("records", "blank_records", "short_records", "long_records", "multiline_records")],
        "has_bom")


def mapping_json(mapping: dict[str, str]) -> str:
    """A header mapping as the JSON text ``report_files.mapping_json`` holds."""
    return json.dumps(mapping)


def resent_files(reports: Reports) -> DataFrame:
    """Files whose whole content (all records' text in order, header included) repeats an earlier file.

    Each file gets a fingerprint: its record count and two sums of
    independent 64-bit hashes of (record_no, text). Files sharing a
    fingerprint are compared record by record with the earliest file of their
    group (by received_at, then file_id), so no pairs within a group are
    formed and no file's records are gathered in one place.
    """
    lines = reports.lines.select("file_id", "record_no", "text")
    order = reports.files.select("file_id", "received_at")
    per_file = lines.groupBy("file_id").agg(
        F.count(F.lit(1)).alias("records"),
        F.sum(F.xxhash64(F.lit(1), "record_no", "text").cast("decimal(38,0)")).alias("h1"),
        F.sum(F.xxhash64(F.lit(2), "record_no", "text").cast("decimal(38,0)")).alias("h2"))
    per_file = order.join(per_file, "file_id")
    fp = ["records", "h1", "h2"]
    leaders = (per_file.groupBy(*fp)
               .agg(F.min_by("file_id", F.struct("received_at", "file_id")).alias("original_file_id"),
                    F.count(F.lit(1)).alias("members"))
               .where(F.col("members") > 1))
    candidates = (per_file.join(leaders, fp).where(F.col("file_id") != F.col("original_file_id"))
                  .select("file_id", "original_file_id", "records"))
    mine = lines.join(candidates.select("file_id", "original_file_id"), "file_id")
    originals = candidates.select("original_file_id").distinct()
    theirs = lines.select(F.col("file_id").alias("original_file_id"), "record_no", F.col("text").alias("original_text")).join(
        originals, "original_file_id", "left_semi")
    matched = (mine.join(theirs, ["original_file_id", "record_no"], "left")
               .groupBy("file_id")
               .agg(F.count_if(F.col("text") == F.col("original_text")).alias("same")))
    return (candidates.join(matched, "file_id").where(F.col("same") == F.col("records"))
            .select("file_id", "original_file_id", "records"))
