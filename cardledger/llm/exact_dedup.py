"""Exact duplicates by an extendible-hash index kept as files on shared storage.

Only DataFrame operations run here. Building the index takes three steps:

1. *Entries*: each document's normalised text is hashed and digested, and
   (id, hash, digest) is written to the index folder. Texts stay where they are.
2. *Directory*: distinct hashes are counted by their leading bits. Starting
   from one bucket, every bucket with more than ``bucket_texts`` texts is split
   in two by its next bit, which doubles the directory when needed. The counts
   go ``SPARE_BITS`` deeper than evenly spread hashes need, so the directory
   grows with the corpus and every bucket can be split until it fits.
3. *Buckets*: texts are grouped by hash and then byte by byte, so texts whose
   hashes collide stay apart as a chain. Copies within a task are merged before
   the shuffle, so a text that a third of all documents share is sent once a
   task. Each bucket is then written by the task that owns it, with one row per
   distinct text.

Documents find their group by hash and digest; the buckets only arrange the index in files. Groups with more than a
thousandth of all documents (so fewer than a thousand) are looked up by a
broadcast join, all others by a shuffled one; no task gets a large group.
"""

from __future__ import annotations

import math
import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import materialize
from .texts import read_documents

SPARE_BITS = 4


def ascii_lower(text: Column) -> Column:
    """A-Z in lower case and every other character as it is; null becomes empty."""
    text = F.coalesce(text.cast("string"), F.lit(""))
    only_ascii = F.length(text) == F.octet_length(text)
    return F.when(only_ascii, F.lower(text)).otherwise(F.translate(text, string.ascii_uppercase, string.ascii_lowercase))


def split_buckets(counts: dict[int, int], bucket_texts: int, max_depth: int) -> list[tuple[int, int, int]]:
    """Buckets as (first slot, slots, depth), covering all ``2**max_depth`` slots.

    ``counts`` has the number of texts per slot. A bucket over ``bucket_texts``
    is split by its next bit until it fits or has a single slot.
    """
    full, done = [(0, 1 << max_depth, 0)], []
    while full:
        first, slots, depth = full.pop()
        if depth < max_depth and sum(counts.get(s, 0) for s in range(first, first + slots)) > bucket_texts:
            full += [(first + slots // 2, slots // 2, depth + 1), (first, slots // 2, depth + 1)]
        else:
            done.append((first, slots, depth))
    return done


def duplicate_groups(docs: DataFrame, key: str = "doc_id", text: str = "text", bucket_texts: int = 1_000_000) -> DataFrame:
    """Which documents have equal texts after lower-casing A-Z, and which one of each group stays.

    One row per input row: ``key``, ``keep_id`` (the group's largest key),
    ``group_size``, ``kept`` and ``text_sha256`` (lower-case hex of the
    normalised text). Null and empty texts are equal. Rows repeated with the
    same key count as members; each is ``kept`` if the key is ``keep_id``. Rows
    with a null key take part; a group of only such rows has a null ``keep_id``
    and keeps them all.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col(key).alias("__id"), ascii_lower(F.col(text)).alias("__text"))
    texts = texts.withColumn("__hash", F.xxhash64("__text"))

    entries = materialize(texts.select("__id", "__hash", F.sha2("__text", 256).alias("__sha")), "hash-index-entries")
    distinct = entries.agg(F.approx_count_distinct("__hash")).first()[0]
    depth = SPARE_BITS + math.ceil(math.log2(max(1, distinct / bucket_texts)))
    slot = F.shiftrightunsigned("__hash", 64 - depth).cast("int")
    counts = dict(entries.groupBy(slot.alias("slot")).agg(F.approx_count_distinct("__hash").alias("n")).collect())
    buckets = split_buckets(counts, bucket_texts, depth)
    directory = F.broadcast(spark.createDataFrame(
        [(s, b) for b, (first, slots, _) in enumerate(buckets) for s in range(first, first + slots)], "__slot int, __bucket int"))

    grouped = (texts.groupBy("__hash", "__text").agg(F.max("__id").alias("keep_id"), F.count("*").alias("group_size"))
               .select("__hash", F.sha2("__text", 256).alias("__sha"), "keep_id", "group_size", slot.alias("__slot"))
               .join(directory, "__slot").drop("__slot"))
    index = materialize(grouped.repartition("__bucket").sortWithinPartitions("__bucket", "__hash"), "hash-index-buckets")

    limit = (index.agg(F.sum("group_size")).first()[0] or 0) / 1000
    large, small = index.where(F.col("group_size") > limit), index.where(F.col("group_size") <= limit)
    on = ["__hash", "__sha"]
    found = (entries.join(F.broadcast(large), on).unionByName(
        entries.join(F.broadcast(large.select(on)), on, "left_anti").join(small, on)))
    return found.select(F.col("__id").alias(key), "keep_id", "group_size",
                        F.col("__id").eqNullSafe(F.col("keep_id")).alias("kept"), F.col("__sha").alias("text_sha256"))


def document_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its group of equal texts; the largest id of each group stays."""
    return duplicate_groups(read_documents(spark, tables_dir))


#: The same result in plain SQL. DuckDB's lower() maps all of Unicode, so A-Z are translated.
DOCUMENT_DUPLICATES_SQL = """
WITH t AS (
  SELECT doc_id, translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS body
  FROM documents)
SELECT doc_id, max(doc_id) OVER w AS keep_id, count(*) OVER w AS group_size,
       doc_id = max(doc_id) OVER w AS kept, sha256(body) AS text_sha256
FROM t WINDOW w AS (PARTITION BY body)
"""
