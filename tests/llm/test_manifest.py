"""The Merkle manifest against a recursive one, over small tables that the tests make up."""

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from cardledger.llm.manifest import folded, leaf, manifest

SCHEMA = "doc_id long, lang string, text string, number int, proof string"
COLUMNS = ["doc_id", "lang", "text"]


def digest(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def row_digest(row):
    return digest(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in row[:3]])


def root_of(nodes, fanout):
    while len(nodes) > 1:
        nodes = [digest(*nodes[i:i + fanout]) for i in range(0, len(nodes), fanout)]
    return nodes[0]


def made_up_rows(sizes):
    rows = [(n * 7 % 1000, lang, f"text {n} é" if n % 5 else None) for lang, size in sizes.items() for n in range(size)]
    return [(*r, 1, "own") for r in rows]


@pytest.mark.parametrize("fanout, sizes", [(2, {"en": 45, None: 1, "de": 8, "Z": 9, "é": 3}), (3, {"en": 100, "fr": 10}), (2, {None: 1})])
def test_manifest_equals_recursive_hashing(spark, fanout, sizes):
    rows = made_up_rows(sizes)
    df = spark.createDataFrame(rows, SCHEMA).repartition(4)
    got = manifest(df, COLUMNS, fanout=fanout, partition_leaves=8).withColumn("folded", folded(F.col("leaf"), F.col("proof"))).collect()
    order = sorted(sizes, key=lambda lang: (lang is not None, (lang or "").encode()))
    subroots = {lang: root_of([row_digest(r) for r in sorted((r for r in rows if r[1] == lang), key=lambda r: r[0])], fanout) for lang in order}
    root = root_of([subroots[lang] for lang in order], fanout)
    lang_of = {row_digest(r): r[1] for r in rows}
    assert sorted(r.leaf for r in got) == sorted(lang_of)
    assert all(r.subroot == subroots[lang_of[r.leaf]] and r.root == r.folded == root for r in got)


def test_a_changed_row_does_not_fold_to_the_root(spark):
    df = spark.createDataFrame(made_up_rows({"en": 20}), SCHEMA)
    received = {c: F.col(c) for c in COLUMNS} | {"text": F.when(F.col("doc_id") == 7, F.lit("text 1 e")).otherwise(F.col("text"))}
    rows = manifest(df, COLUMNS, keep={"received": leaf(received)}).withColumn("folded", folded(F.col("received"), F.col("proof")))
    assert [r.doc_id for r in rows.where("folded <> root").collect()] == [7]


def test_repeated_rows_null_keys_and_storage_order(spark):
    rows = [(None, None, None, 1, "a"), (None, None, None, 1, "a"), (3, None, "", 1, "a"), (3, None, "x", 1, "a")]
    roots = {r.root for parts in (1, 3) for r in manifest(spark.createDataFrame(rows, SCHEMA).repartition(parts), COLUMNS, partition_leaves=2).collect()}
    leaves = [row_digest(rows[0])] * 2 + sorted(row_digest(r) for r in rows[2:])
    assert roots == {root_of(leaves, 2)}


def test_an_empty_table_gives_no_row(spark):
    assert manifest(spark.createDataFrame([], SCHEMA), COLUMNS).collect() == []
