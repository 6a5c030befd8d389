"""Text quality: logistic regression over hashed word n-grams, trained with FTRL.

A text's features are its words and pairs of neighbouring words, hashed into
``2**18`` buckets; a pair of equal words is one feature of its own, whatever
the word, since stuttering text repeats words that no training text has. Runs
of punctuation are words too. A bucket's value is its share of the text's
features, so length has no effect by itself.

Weights are learned with follow-the-regularised-leader updates (per-bucket
step sizes, L1 shrinkage to zero) on at most ``max_documents`` labelled texts,
picked by a hash of their id. Every text is then scored as a sparse dot
product inside the scan; nothing is shuffled.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..sources.tables import read_table
from .texts import hash_words, map_texts, mix, read_documents

BITS = 18
_REPEAT = np.uint64(0x5EED)
_PAIR = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class QualityModel:
    """One weight per bucket; ``bias`` decides texts without words."""

    weights: np.ndarray
    bias: float


def buckets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Feature buckets of all texts, and where each text's features start (one more entry than texts)."""
    words, at = hash_words(texts, lower=False, split_marks=True)
    pairs = mix(words[:-1] * _PAIR + words[1:])
    pairs[words[:-1] == words[1:]] = _REPEAT
    # Feature 2i is word i, feature 2i+1 the pair (i, i+1); a text's last word has no pair and counts again.
    both = np.empty(2 * len(words), dtype=np.uint64)
    both[0::2], both[1:-1:2] = words, pairs
    ends = at[1:][np.diff(at) > 0] - 1
    both[2 * ends + 1] = words[ends]
    return (mix(both) >> np.uint64(64 - BITS)).astype(np.int32), 2 * at


def fit(docs: DataFrame, labels: DataFrame, max_documents: int = 6000, epochs: int = 4, text: str = "text",
        key: str = "doc_id", label: str = "quality") -> QualityModel:
    """Learn from the ``labels`` (``key``, ``label`` 0 or 1) of documents; rows with null in either are skipped.

    At most ``max_documents`` labels are used, the first by a hash of the key:
    all others cost no more than reading them. Without any label the model
    scores every text 0.5.
    """
    sample = (labels.where(F.col(key).isNotNull() & F.col(label).isin(0, 1))
              .select(F.col(key).alias("__key"), F.col(label).cast("int").alias("__label"))
              .orderBy(F.xxhash64("__key"), "__key", "__label").limit(max_documents))
    labelled = docs.select(F.col(key).alias("__key"), F.col(text).alias("__text")).join(F.broadcast(sample), "__key")

    def features(texts: pa.Array) -> list:
        found, at = buckets(texts)
        rows = [np.unique(found[a:b], return_counts=True) for a, b in zip(at[:-1], at[1:])]
        return [[b.astype("<i4").tobytes() for b, _ in rows], [n.astype("<i4").tobytes() for _, n in rows]]

    rows = map_texts(labelled, features, [T.StructField("buckets", T.BinaryType()), T.StructField("counts", T.BinaryType())],
                     keep=["__key", "__label"], text="__text").toArrow().sort_by("__key").to_pylist()
    examples = [(np.frombuffer(r["buckets"], "<i4"), np.frombuffer(r["counts"], "<i4"), r["__label"]) for r in rows]
    return train(examples, epochs)


def train(examples: list[tuple[np.ndarray, np.ndarray, int]], epochs: int, alpha: float = 1.0, beta: float = 1.0,
          l1: float = 1e-4, l2: float = 1e-4, seed: int = 7) -> QualityModel:
    """FTRL-proximal over (buckets, counts, label) examples, in a new random order each epoch.

    Both labels weigh the same in total, however rare one is.
    """
    z, n = np.zeros((1 << BITS) + 1), np.zeros((1 << BITS) + 1)

    def weights(at: np.ndarray | slice) -> np.ndarray:
        shrunk = np.sign(z[at]) * np.maximum(np.abs(z[at]) - l1, 0)
        return -shrunk / ((beta + np.sqrt(n[at])) / alpha + l2)

    share = np.mean([y for *_, y in examples]) if examples else 0.5
    weigh = {1: 0.5 / max(share, 1e-9), 0: 0.5 / max(1 - share, 1e-9)}
    rng = np.random.default_rng(seed)
    for _ in range(epochs):
        for i in rng.permutation(len(examples)):
            found, counts, y = examples[i]
            at = np.append(found, 1 << BITS)
            x = np.append(SCALE * counts / max(counts.sum(), 1), 1.0)
            w = weights(at)
            g = (sigmoid(w @ x) - y) * x * weigh[y]
            root = np.sqrt(n[at])
            n[at] += g * g
            z[at] += g - (np.sqrt(n[at]) - root) / alpha * w
    w = weights(slice(None))
    return QualityModel(SCALE * w[:-1], float(w[-1]))


#: Shares of single features are small; this brings them to the order of the bias.
SCALE = 20.0


def sigmoid(x: np.ndarray | float) -> np.ndarray | float:
    return 1 / (1 + np.exp(-np.clip(x, -500, 500)))


def score(docs: DataFrame, model: QualityModel, keep: list[str], text: str = "text") -> DataFrame:
    """Columns ``keep`` and ``score``, the probability of label 1; null and empty texts get the model's bias."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def compute(texts: pa.Array) -> list:
        found, at = buckets(texts)
        sums = np.append(0, np.cumsum(shared.value.weights[found]))
        return [sigmoid(shared.value.bias + (sums[at[1:]] - sums[at[:-1]]) / np.maximum(np.diff(at), 1))]

    return map_texts(docs, compute, [T.StructField("score", T.DoubleType())], keep, text)


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's quality score, learned from two thirds of the labelled ids; the rest is held out."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    docs = read_documents(spark, tables_dir)
    labels = read_table(spark, tables_dir, "labels").where(~held_out)
    return (score(docs, fit(docs, labels), keep=["doc_id"])
            .select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")))
