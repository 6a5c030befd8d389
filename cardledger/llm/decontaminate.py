"""Benchmark passages in training texts, found by spaced seeds and confirmed word by word.

A *window* is 13 neighbouring words of a benchmark item (the whole item if it is
shorter). An item occurs in a text where at least 80 % of a window's words
stand in the text in the same places, so replaced words do not hide it.

A seed is the hash of five words chosen by a fixed mask that skips the words
between. The three masks are complete: however the allowed number of
replaced words lies in a window, one mask finds five untouched words.

1. Tasks hash every position of every text under every mask and keep those
   whose hash may be a benchmark seed, by a bitmap of fixed size. What is left
   is joined with the benchmark's seeds.
2. Around these hits, the text's words and the item's words are compared at
   the same shift.

Neither the texts nor the benchmark are broadcast; only the bitmap is.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..session import materialize
from ..sources.tables import read_table
from .texts import hash_words, mix, pieces, read_documents

MASKS = ((0, 1, 2, 3, 4), (0, 1, 2, 4, 5), (0, 1, 3, 6, 7))
WINDOW, SHORTEST, PERCENT = 13, 5, 80
#: Positions that the seeds of one region may span, so that a region stays small where seeds follow each other without end.
REGION = 256
#: Slots of the bitmap; each seed fills three.
SLOT_BITS = 21
_STEP = np.uint64(0x9E3779B97F4A7C15)


def needed(window: int) -> int:
    """Matching words that a window needs; under eight words all of them."""
    return window if window < 8 else -(-window * PERCENT // 100)


def seeds(words: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash and position of every seed that lies within one text."""
    ends = np.repeat(at[1:], np.diff(at))
    hashes, places = [], []
    for number, mask in enumerate(MASKS):
        n = len(words) - mask[-1]
        if n <= 0:
            continue
        hashed = np.full(n, number + 1, dtype=np.uint64)
        for skip in mask:
            hashed = hashed * _STEP + words[skip:skip + n]
        inside = np.flatnonzero(np.arange(n) + mask[-1] < ends[:n])
        hashes.append(mix(hashed[inside]))
        places.append(inside)
    return np.concatenate([np.empty(0, np.uint64), *hashes]), np.concatenate([np.empty(0, np.int64), *places])


def slots(hashes: np.ndarray) -> list[np.ndarray]:
    """The three bitmap slots of each seed."""
    return [((hashes >> np.uint64(k * SLOT_BITS)) & np.uint64((1 << SLOT_BITS) - 1)).astype(np.int64) for k in range(3)]


def benchmark_seeds(benchmark: DataFrame, item: str, text: str) -> DataFrame:
    """``seed``, ``place`` and the ``item`` it belongs to, with the item's ``words``; items under five words have none."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "text", 1 << 18):
            words, at = hash_words(batch.column("text"))
            hashes, places = seeds(words, at)
            row = np.searchsorted(at, places, side="right") - 1
            bodies = pa.array([words[a:b].astype("<u8").tobytes() for a, b in zip(at[:-1], at[1:])], pa.binary())
            yield pa.RecordBatch.from_arrays(
                [pa.array(hashes.view(np.int64)), pa.array(places - at[row]), batch.column("item").take(pa.array(row)),
                 bodies.take(pa.array(row))], names=["seed", "place", "item", "words"])

    schema = T.StructType([T.StructField("seed", T.LongType()), T.StructField("place", T.LongType()),
                           T.StructField("item", benchmark.schema[item].dataType), T.StructField("words", T.BinaryType())])
    source = benchmark.select(F.col(item).alias("item"), F.col(text).cast("string").alias("text"))
    return source.where("item IS NOT NULL AND text IS NOT NULL").mapInArrow(run, schema)


def regions(docs: DataFrame, bitmap, key: str, text: str) -> DataFrame:
    """Parts of texts around possible seeds: ``doc``, ``first`` word, ``words``, and the ``seeds`` with their ``places``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        flags = bitmap.value
        for batch in pieces(batches, "text"):
            words, at = hash_words(batch.column("text"))
            hashes, places = seeds(words, at)
            found = np.logical_and.reduce([flags[slot] for slot in slots(hashes)])
            hashes, places = hashes[found], places[found]
            if not len(hashes):
                continue
            order = np.argsort(places, kind="stable")
            hashes, places = hashes[order], places[order]
            row = np.searchsorted(at, places, side="right") - 1
            # Hits whose surroundings overlap share a region, up to its size; each has all windows around its own hits.
            cut = np.flatnonzero((np.diff(places) > 2 * WINDOW) | (np.diff(row) > 0) | (np.diff((places - at[row]) // REGION) != 0)) + 1
            out = []
            for hits in np.split(np.arange(len(places)), cut):
                r = row[hits[0]]
                a, b = max(at[r], places[hits[0]] - WINDOW), min(at[r + 1], places[hits[-1]] + 2 * WINDOW)
                out.append((r, a - at[r], words[a:b].astype("<u8").tobytes(), hashes[hits].view(np.int64), places[hits] - a))
            rows, first, bodies, hit, place = zip(*out)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc").take(pa.array(np.array(rows))), pa.array(np.array(first, dtype=np.int64)), pa.array(bodies, pa.binary()),
                 pa.array(hit, pa.list_(pa.int64())), pa.array(place, pa.list_(pa.int64()))],
                names=["doc", "first", "words", "seeds", "places"])

    schema = T.StructType([T.StructField("doc", docs.schema[key].dataType), T.StructField("first", T.LongType()),
                           T.StructField("words", T.BinaryType()), T.StructField("seeds", T.ArrayType(T.LongType())),
                           T.StructField("places", T.ArrayType(T.LongType()))])
    source = docs.select(F.col(key).alias("doc"), F.col(text).cast("string").alias("text"))
    return source.where("doc IS NOT NULL AND text IS NOT NULL").mapInArrow(run, schema)


def common_shifts(hashes: np.ndarray, places: np.ndarray, item: np.ndarray) -> np.ndarray:
    """How far ``item`` must move for one of its seeds to lie on an equal one of a region."""
    own, at = seeds(item, np.array([0, len(item)]))
    order = np.argsort(own)
    start, stop = (np.searchsorted(own[order], hashes, side=side) for side in ("left", "right"))
    # Every region seed meets the run of equal item seeds from start to stop.
    n = stop - start
    partner = np.arange(n.sum()) + np.repeat(start - np.cumsum(n) + n, n)
    return np.unique(np.repeat(places, n) - at[order][partner])


def best_window(text: np.ndarray, item: np.ndarray, shift: int) -> tuple[int, int] | None:
    """(matching words, first word in ``text``) of the best window when item word i meets text word i + ``shift``.

    None if no window has enough matching words.
    """
    window = min(WINDOW, len(item))
    start, stop = max(0, -shift), min(len(item), len(text) - shift)
    if stop - start < window:
        return None
    sums = np.append(0, np.cumsum(item[start:stop] == text[start + shift:stop + shift]))
    matches = sums[window:] - sums[:-window]
    best = int(matches.argmax())
    return (int(matches[best]), start + shift + best) if matches[best] >= needed(window) else None


def find_leaks(docs: DataFrame, benchmark: DataFrame, key: str = "doc_id", text: str = "text",
               item: str = "item_id", item_text: str = "text") -> DataFrame:
    """Which benchmark items occur in which texts.

    One row per ``key`` and ``item`` with a hit: ``matches`` of ``window``
    words agree at best, from the text's word ``first_word`` on. Items of fewer
    than five words are no evidence and never reported; null texts and rows
    without an id take no part. Repeated rows count once.
    """
    stored = materialize(benchmark_seeds(benchmark, item, item_text), "benchmark-seeds")
    flags = np.zeros(1 << SLOT_BITS, dtype=bool)
    one = F.explode(F.array(*[F.shiftrightunsigned("seed", k * SLOT_BITS).bitwiseAND((1 << SLOT_BITS) - 1) for k in range(3)]))
    flags[stored.select(one.alias("slot")).distinct().toArrow()["slot"].to_numpy()] = True
    near = materialize(regions(docs, docs.sparkSession.sparkContext.broadcast(flags), key, text), "benchmark-regions")

    hits = near.select("doc", "first", F.explode(F.array_distinct("seeds")).alias("seed"))
    met = hits.join(stored.select("seed", "item").distinct(), "seed").select("doc", "first", "item").distinct()
    pairs = (met.join(near.withColumnRenamed("words", "text"), ["doc", "first"])
             .join(stored.select("item", F.col("words").alias("body")).distinct(), "item")
             .select("doc", "item", "first", "seeds", "places", "text", "body"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, found = [], []
            columns = [batch.column(c).to_pylist() for c in ("first", "text", "body")]
            for i, (first, body, other) in enumerate(zip(*columns)):
                region, words = np.frombuffer(body, "<u8"), np.frombuffer(other, "<u8")
                hashes, places = (batch.column(c)[i].values.to_numpy() for c in ("seeds", "places"))
                windows = [w for shift in common_shifts(hashes.view(np.uint64), places, words) if (w := best_window(region, words, shift))]
                if windows:
                    matches, start = max(windows, key=lambda w: (w[0], -w[1]))
                    rows.append(i)
                    found.append((matches, min(WINDOW, len(words)), first + start))
            numbers = np.array(found, dtype=np.int64).reshape(-1, 3)
            chosen = pa.array(rows, pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column("doc").take(chosen), batch.column("item").take(chosen),
                                              *map(pa.array, numbers.T.copy())], names=["doc", "item", "matches", "window", "first_word"])

    schema = T.StructType([pairs.schema["doc"], pairs.schema["item"],
                           *[T.StructField(c, T.LongType()) for c in ("matches", "window", "first_word")]])
    best = F.max(F.struct("matches", "window", (-F.col("first_word")).alias("back"))).alias("best")
    return (pairs.mapInArrow(compare, schema).groupBy("doc", "item").agg(best)
            .select(F.col("doc").alias(key), F.col("item").alias(item), "best.matches", "best.window",
                    (-F.col("best.back")).alias("first_word")))


def document_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document that holds a passage of the ``benchmark`` table, with the items found in it."""
    return find_leaks(read_documents(spark, tables_dir), read_table(spark, tables_dir, "benchmark"))
