"""Language identification: multinomial naive Bayes over hashed character n-grams.

Runs of one to three characters of the lower-cased text, padded at its end,
are hashed into ``2**16`` buckets. Training counts buckets per language in the
tasks that read the texts and sums the counts across tasks, over all labelled
rows. The log-probabilities (languages x 65,536 numbers, whatever the corpus
size) are broadcast, and a text's score per language is the sum of its
n-grams' entries.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .texts import map_texts, pieces, read_documents

BITS = 16
ORDERS = 3
UNKNOWN = "und"
_LETTER = regex.compile(r"\p{L}")
_STEP = np.uint32(0x9E3779B1)


@dataclass(frozen=True)
class LanguageModel:
    """``log_probs`` has a row of bucket log-probabilities per language, ``log_priors`` one number."""

    languages: list[str]
    log_probs: np.ndarray
    log_priors: np.ndarray


def ngram_buckets(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Buckets of the n-grams starting at each character (one row per order), and the texts' bounds."""
    pad = " " * (ORDERS - 1)
    lowered = [t.lower() for t in texts]
    lengths = np.fromiter(map(len, lowered), dtype=np.int64, count=len(texts))
    chars = np.frombuffer((pad.join(lowered) + pad).encode("utf-32-le", "replace"), dtype=np.uint32)
    ends = np.cumsum(lengths + len(pad)) - len(pad)
    n = len(chars) - len(pad)
    hashed, rows = np.zeros(n, dtype=np.uint32), np.empty((ORDERS, n), dtype=np.uint16)
    for order in range(ORDERS):
        hashed = (hashed + chars[order:order + n] + np.uint32(order + 1)) * _STEP
        hashed ^= hashed >> np.uint32(15)
        rows[order] = hashed >> np.uint32(32 - BITS)
    return rows, ends - lengths, ends


def fit(docs: DataFrame, text: str = "text", label: str = "lang") -> LanguageModel:
    """Learn from every row with a label; rows without text count towards the language's share only."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[str, np.ndarray] = {}
        for batch in pieces(batches, "text"):
            langs = np.array(batch.column("lang").to_pylist(), dtype=object)
            rows, starts, ends = ngram_buckets(batch.column("text").fill_null("").to_pylist())
            for lang in set(langs):
                own = counts.setdefault(lang, np.zeros((1 << BITS) + 1, dtype=np.int64))
                own[-1] += (langs == lang).sum()
                change = np.zeros(rows.shape[1] + 1, dtype=np.int32)
                np.add.at(change, starts[langs == lang], 1)
                np.add.at(change, ends[langs == lang], -1)
                chosen = np.cumsum(change[:-1]) > 0
                for row in rows:
                    own[:-1] += np.bincount(row[chosen], minlength=1 << BITS)
        for lang, own in counts.items():
            found = np.flatnonzero(own)
            yield pa.RecordBatch.from_pydict({"lang": pa.array([lang] * len(found), pa.string()),
                                              "bucket": pa.array(found, pa.int64()), "n": pa.array(own[found])})

    counted = (docs.where(F.col(label).isNotNull())
               .select(F.col(label).cast("string").alias("lang"), F.col(text).cast("string").alias("text"))
               .mapInArrow(count, "lang string, bucket long, n long")
               .groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toArrow())
    langs = counted["lang"].to_numpy()
    languages = sorted(set(langs))
    totals = np.zeros((len(languages), (1 << BITS) + 1))
    totals[np.searchsorted(languages, langs) if languages else [], counted["bucket"].to_numpy()] = counted["n"].to_numpy()
    smoothed = totals[:, :-1] + 0.5
    return LanguageModel(languages, np.log(smoothed / smoothed.sum(axis=1, keepdims=True)),
                         np.log(totals[:, -1] / max(totals[:, -1].sum(), 1)))


def classify(texts: list[str], model: LanguageModel) -> tuple[np.ndarray, np.ndarray]:
    """Most probable language of each text and its probability; ties go to the first by name.

    A text without a letter is ``und`` with score 0, as is any text where no language was learned.
    """
    lettered = np.fromiter((_LETTER.search(t) is not None for t in texts), dtype=bool, count=len(texts))
    if not model.languages or not lettered.any():
        return np.full(len(texts), UNKNOWN, dtype=object), np.zeros(len(texts))
    rows, starts, ends = ngram_buckets(texts)
    logs = np.empty((len(model.languages), len(texts)))
    for i, table in enumerate(model.log_probs):
        sums = np.zeros(rows.shape[1] + 1)
        per_char = table[rows[0]]
        for row in rows[1:]:
            per_char += table[row]
        np.cumsum(per_char, out=sums[1:])
        logs[i] = model.log_priors[i] + sums[ends] - sums[starts]
    best = logs.argmax(axis=0)
    score = 1 / np.exp(logs - logs.max(axis=0)).sum(axis=0)
    return np.where(lettered, np.array(model.languages, dtype=object)[best], UNKNOWN), np.where(lettered, score, 0.0)


def identify(docs: DataFrame, model: LanguageModel, keep: list[str], text: str = "text",
             names: tuple[str, str] = ("lang_pred", "score")) -> DataFrame:
    """Columns ``keep`` of every row, its language and the probability under ``names``; null text is ``und``."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def compute(texts: pa.Array) -> list:
        langs, scores = classify(texts.fill_null("").to_pylist(), shared.value)
        return [pa.array(langs, pa.string()), scores]

    return map_texts(docs, compute, [T.StructField(names[0], T.StringType()), T.StructField(names[1], T.DoubleType())],
                     keep, text)


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's language, learned from three quarters of the ids; the rest is held out."""
    docs = read_documents(spark, tables_dir)
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    return (identify(docs, fit(docs.where(~held_out)), keep=["doc_id"])
            .select("doc_id", held_out.alias("held_out"), "lang_pred", "score"))
