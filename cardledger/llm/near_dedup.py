"""Near-duplicates: an LSH forest over MinHash signatures, confirmed on full shingle sets.

1. A text's set is its distinct word shingles. Texts with equal sets become one
   class, so thousands of copies cost no more than one text from here on.
2. Each class has ``TREES * DEPTH`` MinHash values. Every tree sorts all classes
   by its own ``DEPTH`` values. Similar texts share long prefixes and so stand
   close together; each is compared with its next ``NEIGHBOURS`` that share at
   least the first value. Where few texts share it, all of them are compared;
   in crowded regions those with the longest common prefixes are, so the depth
   follows the region. Two bits of every value are enough to drop pairs that are far
   from similar.
3. Candidates are confirmed by the intersection of their full sets: first the
   ``FIRST`` most similar of each text, then all others whose texts are still
   in different components. A large group is thus joined by a few links per
   text, and no candidate that could join two components is left out.
4. Where more than ``NEIGHBOURS`` texts share two values, as pages of one
   template do, a text's partner may stand beyond its neighbours. The partners of
   such *crowded* texts are found exactly: similar sets must share one of their
   rarest shingles, so texts of different components that do are confirmed, too.

The first three steps are linear in the number of classes: a text has at most
``2 * TREES * NEIGHBOURS`` candidates there.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..session import materialize
from .graphs import SLOTS, components, filled_slots, lookup, slot
from .texts import hash_words, map_texts, mix, pieces, read_documents, shingles

TREES, DEPTH, NEIGHBOURS, FIRST = 12, 8, 16, 3
#: Stands for the similarity where a text is named as crowded.
CROWDED = 2.0
_FACTORS = mix(np.arange(1, TREES * DEPTH + 1, dtype=np.uint64)) | np.uint64(1)
#: Values of which the two kept bits differ, by the exclusive or of a byte that holds four.
_DIFFERENT = np.array([sum((x >> s) & 3 > 0 for s in (0, 2, 4, 6)) for x in range(256)], dtype=np.uint8)


def minhash(values: np.ndarray) -> np.ndarray:
    """The smallest value of the set under each of the hash functions, scrambled and cut to 32 bits.

    The larger a set, the smaller its least values; scrambled, they differ in
    their upper bits at every size.
    """
    least = np.full(len(_FACTORS), np.iinfo(np.uint64).max, dtype=np.uint64)
    for start in range(0, len(values), 1024):
        np.minimum(least, (values[start:start + 1024, None] * _FACTORS).min(axis=0), out=least)
    return (mix(least) >> np.uint64(32)).astype(np.uint32)


def shingle_sets(texts: pa.Array, words: int) -> Iterator[np.ndarray]:
    """Sorted distinct shingle hashes of each text."""
    hashes, at = hash_words(texts)
    for a, b in zip(at[:-1], at[1:]):
        yield np.unique(shingles(hashes[a:b], words))


def signatures(docs: DataFrame, keep: list[str], text: str, words: int) -> DataFrame:
    """Set size, a hash of the set, the trees' sort keys and two bits of each MinHash value."""

    def compute(texts: pa.Array) -> list:
        rows = []
        for found in shingle_sets(texts, words):
            values = minhash(found)
            # Two bytes of each value order the trees; its lowest two bits go to the sketch.
            order = (values >> np.uint32(16)).astype(">u2").reshape(TREES, DEPTH)
            low = (values & np.uint32(3)).astype(np.uint8).reshape(-1, 4) << np.array([0, 2, 4, 6], dtype=np.uint8)
            whole = [int(mix(found ^ s).sum(dtype=np.uint64)) for s in (np.uint64(1), np.uint64(2))]
            rows.append((len(found), b"".join(w.to_bytes(8, "little") for w in whole), [o.tobytes() for o in order],
                         low.sum(axis=1, dtype=np.uint8).tobytes()))
        size, same, orders, sketch = zip(*rows)
        return [pa.array(size, pa.int64()), pa.array(same, pa.binary()), pa.array(orders, pa.list_(pa.binary())),
                pa.array(sketch, pa.binary())]

    fields = [T.StructField("n_shingles", T.LongType()), T.StructField("__same", T.BinaryType()),
              T.StructField("__orders", T.ArrayType(T.BinaryType())), T.StructField("__sketch", T.BinaryType())]
    return map_texts(docs, compute, fields, keep, text)


def candidates(classes: DataFrame, similarity: float) -> DataFrame:
    """Pairs (``a`` < ``b``) close in a tree's order, with their estimated similarity ``near``.

    Crowded texts come as pairs of their own (``a`` = ``b``) with ``near`` = ``CROWDED``.
    Pairs estimated four standard deviations below ``similarity`` are left out.
    A pair that a partition's border parts in one tree is found in the others.
    """
    spread = np.sqrt(similarity * (1 - similarity) + (1 - similarity) / 3) / np.sqrt(TREES * DEPTH)
    least = similarity - 4 * float(spread)
    id_type = classes.schema["id"].dataType

    def neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: pa.Table | None = None
        for batch in batches:
            rows = pa.Table.from_batches([batch]) if held is None else pa.concat_tables([held, pa.Table.from_batches([batch])])
            old = 0 if held is None else held.num_rows
            rows = rows.combine_chunks()
            held = rows.slice(max(0, rows.num_rows - NEIGHBOURS))
            n = rows.num_rows
            region = np.frombuffer(b"".join(rows["region"].to_pylist()), dtype=[("first", "V3"), ("second", "V2")])
            first = region["first"]
            sketch = np.frombuffer(b"".join(rows["sketch"].to_pylist()), dtype=np.uint8).reshape(n, -1)
            left, right, near = [], [], []
            for step in range(1, NEIGHBOURS + 1):
                i = np.arange(max(0, old - step), n - step)
                i = i[first[i] == first[i + step]]
                for part in np.array_split(i, len(i) // 50_000 + 1):
                    differ = _DIFFERENT[sketch[part] ^ sketch[part + step]].sum(axis=1)
                    similar = 1 - differ / (TREES * DEPTH) * 4 / 3
                    good = similar >= least
                    left.append(part[good])
                    right.append(part[good] + step)
                    near.append(similar[good])
            i = np.arange(max(0, old - NEIGHBOURS), n - NEIGHBOURS)
            i = i[region[i] == region[i + NEIGHBOURS]]
            crowded = np.union1d(i, i + NEIGHBOURS)
            left.append(crowded)
            right.append(crowded)
            near.append(np.full(len(crowded), CROWDED))
            ids = rows["id"].combine_chunks()
            yield pa.RecordBatch.from_arrays([ids.take(pa.array(np.concatenate(left))), ids.take(pa.array(np.concatenate(right))),
                                              pa.array(np.concatenate(near))], names=["x", "y", "near"])

    trees = classes.select("id", "sketch", F.posexplode("orders").alias("tree", "order"))
    tree = F.unhex(F.lpad(F.hex("tree"), 2, "0"))
    ranged = (trees.select("id", "sketch", "order", F.concat(tree, F.substring("order", 1, 4)).alias("region"), "tree")
              .repartitionByRange("tree", "order", "id").sortWithinPartitions("tree", "order", "id")
              .select("id", "sketch", "region"))
    schema = T.StructType([T.StructField("x", id_type), T.StructField("y", id_type), T.StructField("near", T.DoubleType())])
    return (ranged.mapInArrow(neighbours, schema).where((F.col("x") != F.col("y")) | (F.col("near") == CROWDED))
            .groupBy(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b")).agg(F.max("near").alias("near")))


def confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs whose full sets have 100 * intersection >= ``percent`` * union."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "x"):
            good = []
            for x, y in zip(batch.column("x").to_pylist(), batch.column("y").to_pylist()):
                x, y = np.frombuffer(x, "<u8"), np.frombuffer(y, "<u8")
                both = len(np.intersect1d(x, y, assume_unique=True))
                good.append(100 * both >= percent * (len(x) + len(y) - both))
            yield batch.select(["a", "b"]).filter(pa.array(good, pa.bool_()))

    left = sets.select(F.col("id").alias("a"), F.col("set").alias("x"))
    right = sets.select(F.col("id").alias("b"), F.col("set").alias("y"))
    schema = T.StructType([T.StructField(c, sets.schema["id"].dataType) for c in ("a", "b")])
    return pairs.select("a", "b").join(left, "a").join(right, "b").select("a", "b", "x", "y").mapInArrow(compare, schema)


def rare_shingles(sets: DataFrame, percent: int) -> DataFrame:
    """The rarest shingles of each set, of those that another set may have: enough for any similar set to share one.

    ``place`` is the shingle's place in its set, rarest first, and ``size`` the
    set's. ``early`` shingles are enough to meet sets of the same size or larger.
    """

    def slots(values: np.ndarray) -> np.ndarray:
        return (values % np.uint64(SLOTS)).astype(np.int64)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(SLOTS, dtype=np.int64)
        for batch in batches:
            for found in batch.column("set"):
                np.add.at(counts, slots(np.frombuffer(found.as_buffer(), "<u8")), 1)
        filled = np.flatnonzero(counts)
        yield pa.RecordBatch.from_pydict({"slot": filled, "n": counts[filled]})

    sums = sets.select("set").mapInArrow(count, "slot long, n long").groupBy("slot").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(SLOTS, dtype=np.int64)
    counts[sums["slot"].to_numpy()] = sums["n"].to_numpy()
    shared = sets.sparkSession.sparkContext.broadcast(counts)

    def rarest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "set"):
            rows, shingle, place, size, early = [], [], [], [], []
            for row, found in enumerate(batch.column("set")):
                values = np.frombuffer(found.as_buffer(), "<u8")
                n = len(values)
                often = shared.value[slots(values)]
                # Sets are sorted, so equally frequent shingles stand in the same order everywhere.
                order = np.argsort(often, kind="stable")[:n + 1 + (-percent * n) // 100]
                at = np.flatnonzero(often[order] > 1)
                rows.append(np.full(len(at), row))
                shingle.append(values[order[at]].view(np.int64))
                place.append(at)
                size.append(np.full(len(at), n))
                early.append(at <= n + (-2 * percent * n) // (100 + percent))
            rows, *columns = (np.concatenate(c) for c in (rows, shingle, place, size, early))
            yield pa.RecordBatch.from_arrays([batch.column("id").take(pa.array(rows)), *map(pa.array, columns)], names=schema.names)

    schema = T.StructType([T.StructField("id", sets.schema["id"].dataType), *[T.StructField(c, T.LongType()) for c in ("shingle", "place", "size")],
                           T.StructField("early", T.BooleanType())])
    return sets.select("id", "set").mapInArrow(rarest, schema)


def crowded_pairs(sets: DataFrame, own: DataFrame, percent: int) -> DataFrame:
    """Pairs of different components that may be ``percent`` % similar; no pair that is so is left out.

    ``own`` has the component of each ``node`` that has links. Most texts that
    share a shingle are often of one component; they are not compared with each other.
    """
    rare = rare_shingles(sets, percent).join(own.withColumnRenamed("node", "id"), "id", "left").withColumn("of", F.coalesce("component", "id"))
    rare = materialize(rare.drop("component"), "rare-shingles")
    mixed = rare.groupBy("shingle").agg(F.min("of").alias("low"), F.max("of").alias("high"), F.mode("of", True).alias("main"),
                                        F.max("early").alias("any")).where("low <> high AND any").select("shingle", "main")
    rare = materialize(rare.join(mixed, "shingle"), "rare-shingles")
    small = rare.where("early").select("shingle", *[F.col(c).alias(f"{c}_a") for c in ("id", "place", "size", "of", "main")])
    large = rare.select("shingle", *[F.col(c).alias(f"{c}_b") for c in ("id", "place", "size", "of", "main")])
    # Both hold what follows the first shingle they share at most.
    enough = (100 + percent) * F.least(F.expr("size_a - place_a"), F.expr("size_b - place_b")) >= percent * (F.col("size_a") + F.col("size_b"))
    fit = F.expr("size_a <= size_b AND of_a <> of_b") & enough
    found = small.where("of_a <> main_a").join(large, "shingle").where(fit).unionByName(
        small.where("of_a = main_a").join(large.where("of_b <> main_b"), "shingle").where(fit))
    return found.select(F.least("id_a", "id_b").alias("a"), F.greatest("id_a", "id_b").alias("b")).distinct()


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Components of texts whose shingle sets are at least ``percent`` % similar.

    One row per input row: ``key``, ``n_shingles`` (distinct runs of ``words``
    words, A-Z lower-cased; a shorter text is one run), ``component_id`` (the
    smallest key reachable over links) and ``kept`` (it is the row's own key).
    Null texts and texts without words have no shingles and link with nothing.
    Rows that share a key are one document with several texts. A row with a null key
    links with nothing, has a null component and is kept.
    """
    every = materialize(signatures(docs, [key], text, words).withColumnRenamed(key, "id"), "signatures")
    linked = every.where("n_shingles > 0 AND id IS NOT NULL")
    groups = materialize(
        linked.groupBy("__same", "n_shingles").agg(
            F.min(F.struct("id", F.col("__orders").alias("orders"), F.col("__sketch").alias("sketch"))).alias("first"),
            F.count("*").alias("size")), "shingle-classes")

    near = materialize(candidates(groups.select("first.*"), percent / 100), "near-candidates")
    sets = materialize(_full_sets(docs, near, key, text, words), "shingle-sets")
    pairs, crowded = near.where("a <> b"), near.where("a = b").select(F.col("a").alias("id"))
    sides = pairs.select("a", "b", "near", F.explode(F.array("a", "b")).alias("side"))
    rank = F.row_number().over(Window.partitionBy("side").orderBy(F.desc("near"), "a", "b"))
    best = sides.withColumn("rank", rank).where(F.col("rank") <= FIRST).select("a", "b").distinct()
    edges = materialize(confirmed(best, sets, percent), "near-links")

    own = components(edges)
    rest = pairs.join(best, ["a", "b"], "left_anti")
    for side in ("a", "b"):
        rest = rest.join(own.select(F.col("node").alias(side), F.col("component").alias(f"of_{side}")), side, "left")
    rest = rest.where(F.coalesce("of_a", "a") != F.coalesce("of_b", "b"))
    more = materialize(confirmed(rest, sets, percent), "near-links")
    own = components(own.select(F.col("node").alias("a"), F.col("component").alias("b")).unionByName(more))
    if not crowded.isEmpty():
        beyond = materialize(crowded_pairs(sets.join(crowded, "id"), own, percent), "near-candidates")
        more = materialize(confirmed(beyond, sets, percent), "near-links")

    # Rows that share a key but not a class join their classes, too.
    rows = linked.select("id", "__same", "n_shingles")
    rows = materialize(lookup(rows, groups.select("__same", "n_shingles", F.col("first.id").alias("rep"), "size"),
                              ["__same", "n_shingles"], "size").select("id", "n_shingles", "rep"), "near-members")
    repeated = rows.groupBy("id").agg(F.min("rep").alias("a"), F.max("rep").alias("b")).where("a <> b")
    again = rows.join(repeated.select("id", "a"), "id").select(F.col("rep").alias("b"), "a")
    joined = components(own.select(F.col("node").alias("a"), F.col("component").alias("b")).unionByName(more).unionByName(again))
    sizes = rows.groupBy("rep").agg(F.count("*").alias("size")).join(
        joined.withColumnRenamed("node", "rep"), "rep", "left").select("rep", "size", F.coalesce("component", "rep").alias("component_id"))
    found = lookup(rows, materialize(sizes, "near-components"), ["rep"], "size").select("id", "n_shingles", "component_id")
    alone = every.where("n_shingles = 0 OR id IS NULL").select("id", "n_shingles", F.col("id").alias("component_id"))
    return found.unionByName(alone).select(F.col("id").alias(key), "n_shingles", "component_id",
                                           F.col("id").eqNullSafe(F.col("component_id")).alias("kept"))


def _full_sets(docs: DataFrame, pairs: DataFrame, key: str, text: str, words: int) -> DataFrame:
    """``id`` and ``set`` of the documents that occur in ``pairs``."""
    needed = pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct()
    flags = docs.sparkSession.sparkContext.broadcast(filled_slots(needed, "id"))

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "text"):
            batch = batch.filter(pa.array(flags.value[batch.column("slot").to_numpy()]))
            if batch.num_rows:
                sets = [s.astype("<u8").tobytes() for s in shingle_sets(batch.column("text"), words)]
                yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(sets, pa.binary())], names=["id", "set"])

    schema = T.StructType([T.StructField("id", docs.schema[key].dataType), T.StructField("set", T.BinaryType())])
    source = docs.select(F.col(key).alias("id"), F.col(text).cast("string").alias("text")).where("id IS NOT NULL AND text IS NOT NULL")
    return source.withColumn("slot", slot("id")).mapInArrow(compute, schema).join(needed, "id")


def document_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Components of documents that share at least 85 % of their three-word shingles."""
    return near_duplicates(read_documents(spark, tables_dir), words=3, percent=85)
