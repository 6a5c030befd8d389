"""A training corpus from raw documents, stage by stage.

Each stage takes the documents that the stage before it kept, with all their
columns, and returns those it keeps; the last returns packed token sequences.
No stage looks at ids to decide on a text, except to choose which copy stays.
Filters drop rows by a number of their own, so rows that share an id or have
none are judged by their own texts.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardledger.llm import decontaminate, exact_dedup, language_id, near_dedup, packing
from cardledger.llm.texts import read_documents
from cardledger.llm.tokens import tokenizer_path
from cardledger.session import discard, fresh_path, materialize, temporary_tables
from cardledger.sources.tables import read_table

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def _unused(docs: DataFrame, name: str) -> str:
    """``name``, made longer until no column has it."""
    taken = {c.lower() for c in docs.columns}
    while name in taken:
        name += "_"
    return name


def _numbered(docs: DataFrame) -> tuple[DataFrame, str]:
    """``docs`` with a number for each row, written so that every later read finds the same numbers, and that column's name."""
    row = _unused(docs, "row_number")
    return materialize(docs.withColumn(row, F.monotonically_increasing_id()), "numbered-documents"), row


def _one_of_each(rows: DataFrame, row: str, members: DataFrame, group: str, best: Column) -> DataFrame:
    """Of the numbered ``rows``, the one that the aggregate ``best`` (a struct with its number) chooses in each ``group``."""
    chosen = members.select(row, group).join(rows.select(row, "doc_id"), row).groupBy(group).agg(best.alias("best"))
    return rows.join(chosen.select(f"best.{row}"), row, "left_semi").drop(row)


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops texts without a language: those without a letter, and null ones.

    Where no row names its language, none can be learned, and the letters alone decide.
    """
    model = language_id.fit(docs)
    if not model.languages:
        return docs.where(F.regexp_like("text", F.lit(r"\p{L}")))
    names = _unused(docs, "language_found"), _unused(docs, "language_score")
    found = language_id.identify(docs, model, keep=docs.columns, names=names)
    return found.where(F.col(names[0]) != language_id.UNKNOWN).drop(*names)


def one_of_equal_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps the document with the largest id of those whose texts differ at most in the case of A-Z."""
    rows, row = _numbered(docs)
    return _one_of_each(rows, row, exact_dedup.duplicate_groups(rows, key=row), "keep_id", F.max(F.struct("doc_id", row)))


def one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps the smallest id of each group linked by 80 % equal five-word shingles; a row without an id only if all are."""
    rows, row = _numbered(docs)
    return _one_of_each(rows, row, near_dedup.near_duplicates(rows, words=5, percent=80, key=row), "component_id",
                        F.min(F.struct(F.isnull("doc_id"), "doc_id", row)))


def without_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that hold a passage of the ``benchmark`` table."""
    rows, row = _numbered(docs)
    leaks = decontaminate.find_leaks(rows, read_table(spark, sf_dir, "benchmark"), key=row)
    # Stored first: once their number is known to be small, they are broadcast and no text is shuffled.
    leaking = materialize(leaks.select(row).distinct(), "leaking-documents")
    return rows.join(leaking, row, "left_anti").drop(row)


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of all texts in sequences of at most 4,096."""
    return packing.pack(docs, tokenizer_path())


STAGES: list[tuple[str, Stage]] = [
    ("language", known_language),
    ("exact duplicates", one_of_equal_texts),
    ("near duplicates", one_of_near_duplicates),
    ("benchmarks", without_benchmarks),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` table; each stage's rows are written before the next reads them, and deleted after that."""
    docs, before = read_documents(spark, sf_dir), None
    for name, stage in STAGES:
        path = fresh_path(spark, name.replace(" ", "-"))
        with temporary_tables(spark):
            stage(spark, docs, sf_dir).write.parquet(path)
        if before:
            discard(spark, before)
        docs, before = spark.read.parquet(path), path
    return docs
