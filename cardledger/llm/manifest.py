"""A Merkle manifest: one digest for a whole table, and a short proof for every row.

Each row is a leaf. The rows of a group (such as a language) form a tree in the
order of their keys; the groups' roots form a tree on top. A node is the
SHA-256 of its up to ``fanout`` children, written as hexadecimal text; a last
child without others is hashed alone.

Rows are numbered across all tasks and cut into partitions of ``fanout**k``
leaves, each a whole subtree that one task hashes. The partitions then learn
the rest by a *butterfly exchange*. In round r, each one swaps its subtree's
root with those whose number differs in digit r only, and hashes the common
parent itself. So every partition knows its own upper proof as soon as the
root is known, and nothing is handed back down. A group never meets in one task:
an exchange joins ``fanout`` rows.

:func:`folded` recomputes the root from a leaf and its proof, so a received row
can be checked without the rest of the table.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..operators.keys import with_dense_index
from ..session import materialize

#: A partition has at most this many leaves.
PARTITION_LEAVES = 4096
#: After so many rounds of exchange the result is stored, so that a lost executor repeats few of them.
STORED_EVERY = 8
PROOF = T.ArrayType(T.StructType([T.StructField("left", T.StringType()), T.StructField("right", T.StringType())]))


def leaf(columns: dict[str, Column] | list[str]) -> Column:
    """The digest of a row: each value as its length in UTF-8 bytes, a colon and the value; ``-`` for null."""
    values = [F.col(c).cast("string") for c in columns] if isinstance(columns, list) else [c.cast("string") for c in columns.values()]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(v).cast("string"), F.lit(":"), v), F.lit("-")) for v in values]), 256)


def folded(node: Column, proof: Column) -> Column:
    """The root that follows from a leaf and its proof."""
    return F.aggregate(proof, node, lambda below, level: F.sha2(F.concat(level["left"], below, level["right"]), 256))


def siblings(proof: Column) -> Column:
    """All digests of a proof as one text, from the leaf up and from left to right."""
    return F.array_join(F.transform(proof, lambda level: F.concat(level["left"], level["right"])), "")


def manifest(rows: DataFrame, columns: list[str], key: str = "doc_id", group: str = "lang", keep: dict[str, Column] | None = None,
             fanout: int = 2, partition_leaves: int = PARTITION_LEAVES) -> DataFrame:
    """Every row's ``key``, ``leaf``, ``subroot`` (of its group), ``root`` and ``proof``.

    ``proof`` has a (left, right) pair of digest texts for each level above the
    leaf: what stands before and after the node when its parent is hashed.
    ``keep`` adds columns computed from the row, under new names.

    Groups come in the order of their UTF-8 bytes, null first; null keys come
    first too. Rows with the same key come in the order of their digests, so
    the root does not depend on how the table is stored. An empty table gives
    no row.
    """
    size = fanout
    while size * fanout <= partition_leaves:
        size *= fanout
    keep = keep or {}
    leaves = rows.select(F.col(group).alias("group"), F.col(key).alias("key"), leaf(columns).alias("leaf"),
                         *[c.alias(f"kept_{name}") for name, c in keep.items()], F.monotonically_increasing_id().alias("row"))
    numbered = materialize(with_dense_index(leaves, ["group", "key", "leaf", "row"], "index").drop("row"), "numbered-leaves")
    groups = numbered.groupBy("group").agg(F.min("index").alias("first"), F.count("*").alias("leaves"))
    groups = materialize(with_dense_index(groups, ["group"], "number"), "leaf-groups")
    placed = numbered.join(groups, numbered["group"].eqNullSafe(groups["group"])).select(
        "number", F.floor((F.col("index") - F.col("first")) / size).alias("part"), (F.col("index") - F.col("first")).alias("place"), "leaves",
        "key", "leaf", *[f"kept_{name}" for name in keep])

    parts = placed.groupBy("number", "part", "leaves").agg(F.sort_array(F.collect_list(F.struct("place", "leaf"))).alias("held"))
    roots = parts.select("number", "part", F.ceil(F.col("leaves") / size).alias("parts"), F.transform("held", lambda x: x["leaf"]).alias("held"),
                         (F.col("leaves") > size).alias("full")).mapInArrow(_roots(fanout, size), "number long, part long, parts long, node string")
    upper = exchange(roots, fanout).withColumnRenamed("node", "subroot").withColumnRenamed("proof", "middle")
    tops = upper.where("part = 0").select(F.lit(0).cast("long").alias("number"), F.col("number").alias("part"), F.col("subroot").alias("node"))
    tops = exchange(tops.withColumn("parts", F.lit(groups.count()).cast("long")), fanout)
    upper = upper.join(tops.select(F.col("part").alias("number"), F.col("node").alias("root"), F.col("proof").alias("top")), "number").select(
        "number", "part", "subroot", "root", F.concat("middle", "top").alias("upper"))

    schema = T.StructType([placed.schema[c] for c in ("number", "part", "key", "leaf", *[f"kept_{name}" for name in keep])]).add("lower", PROOF)
    proved = placed.groupBy("number", "part").applyInArrow(_lower_proofs(fanout, size, schema.names), schema)
    return proved.join(upper, ["number", "part"]).select(
        F.col("key").alias(key), "leaf", "subroot", "root", F.concat("lower", "upper").alias("proof"), *[F.col(f"kept_{name}").alias(name) for name in keep])


def exchange(nodes: DataFrame, fanout: int = 2) -> DataFrame:
    """The root above each ``node`` and the proof that leads to it, by butterfly exchange.

    ``nodes`` has a tree's ``number``, the place ``part`` of the node among the
    tree's ``parts``, and its digest ``node``. Every tree is filled up with
    empty parts to a power of ``fanout``, so that each part has all its partners.
    """
    nodes = materialize(nodes.select("number", "part", "parts", "node"), "subtree-roots")
    most, width, rounds = nodes.agg(F.max("parts")).first()[0] or 1, 1, 0
    while width < most:
        width, rounds = width * fanout, rounds + 1
    whole = F.lit(1).cast("long")
    for k in range(rounds):
        whole = F.when(F.col("parts") > fanout ** k, F.lit(fanout ** (k + 1))).otherwise(whole)
    filled = nodes.where("part = 0").select("number", "parts", whole.alias("whole")).where("whole > parts").select(
        "number", F.explode(F.sequence("parts", F.col("whole") - 1)).alias("part"), "parts", F.lit(None).cast("string").alias("node"))
    state = nodes.unionByName(filled).withColumn("proof", F.array().cast(PROOF))
    for k in range(rounds):
        stride = fanout ** k
        digit = F.floor(F.col("part") / stride) % fanout
        partners = Window.partitionBy("number", F.floor(F.col("part") / (stride * fanout)), F.col("part") % stride).orderBy("part")
        swapped = state.withColumn("swapped", F.collect_list(F.coalesce("node", F.lit(""))).over(partners.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)))
        before, after = F.slice("swapped", F.lit(1), digit.cast("int")), F.slice("swapped", digit.cast("int") + 2, F.lit(fanout))
        level = F.struct(F.array_join(before, "").alias("left"), F.array_join(after, "").alias("right"))
        parent = F.array_join("swapped", "")
        running = F.col("parts") > stride  # smaller trees have their root already
        state = swapped.select("number", "part", "parts", F.when(~running, F.col("node")).when(parent != "", F.sha2(parent, 256)).alias("node"),
                               F.when(running, F.concat("proof", F.array(level))).otherwise(F.col("proof")).alias("proof"))
        if (k + 1) % STORED_EVERY == 0:
            state = materialize(state, "exchange")
    return materialize(state.where(F.col("part") < F.col("parts")).drop("parts"), "upper-proofs")


def _parents(nodes: list[str], fanout: int) -> list[str]:
    return [sha256("".join(nodes[i:i + fanout]).encode()).hexdigest() for i in range(0, len(nodes), fanout)]


def _levels(nodes: list[str], fanout: int, size: int, full: bool) -> list[list[str]]:
    """The nodes of a partition's subtree, level by level; a partition among others goes up to the height of ``size`` leaves."""
    levels, width = [nodes], size
    while width > 1 if full else len(levels[-1]) > 1:
        levels.append(_parents(levels[-1], fanout))
        width //= fanout
    return levels


def _roots(fanout: int, size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            top = [_levels(held.as_py(), fanout, size, full.as_py())[-1][0] for held, full in zip(batch.column("held"), batch.column("full"))]
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(top, pa.string())], names=["number", "part", "parts", "node"])
    return run


def _lower_proofs(fanout: int, size: int, names: list[str]):
    pair = pa.struct([("left", pa.string()), ("right", pa.string())])

    def run(part: pa.Table) -> pa.Table:
        part = part.sort_by("place")
        levels = _levels(part.column("leaf").to_pylist(), fanout, size, part.column("leaves")[0].as_py() > size)[:-1]
        around = []
        for nodes in levels:
            starts = [i - i % fanout for i in range(len(nodes))]
            around.append([{"left": "".join(nodes[s:i]), "right": "".join(nodes[i + 1:s + fanout])} for i, s in enumerate(starts)])
        proofs = [[level[i // fanout ** k] for k, level in enumerate(around)] for i in range(len(part))]
        return part.select(names[:-1]).append_column(names[-1], pa.array(proofs, pa.list_(pair)))
    return run
