"""Token counts that follow edits without encoding a text again.

A text is cut before white space into segments of some two hundred characters.
No token crosses such a cut, so the text's count is the sum over its segments.
A segment tree holds characters and tokens per segment and their sums per
subtree. An edit finds its segments from the root, encodes only those, with
the segment before them if the edit takes away the white space at their start,
and corrects the sums on the way up.

The tree is a column (two short integer arrays), so it can be stored with the
documents and serve later edits.
"""

from __future__ import annotations

import re

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .pii import find_personal_data
from .texts import map_texts, read_documents
from .tokens import WordEncoder, tokenizer_path, word_encoder

SEGMENT = 200
_CUT = re.compile(r"[ \t-\r]")

TREE = T.StructType([T.StructField("chars", T.ArrayType(T.IntegerType())), T.StructField("tokens", T.ArrayType(T.IntegerType()))])
_TREE = pa.struct([("chars", pa.list_(pa.int32())), ("tokens", pa.list_(pa.int32()))])


def segments(text: str) -> list[str]:
    """The text in pieces of at least ``SEGMENT`` characters, each but the first starting with white space."""
    out, start = [], 0
    while cut := _CUT.search(text, start + SEGMENT):
        out.append(text[start:cut.start()])
        start = cut.start()
    return [*out, text[start:]]


class CountTree:
    """Characters and tokens of a text by segment, with sums over ever larger groups of segments.

    Node 1 is the root; nodes 2i and 2i + 1 are the halves of node i.
    """

    def __init__(self, text: str, chars: list[int], tokens: list[int]):
        ends = [0]
        for n in chars:
            ends.append(ends[-1] + n)
        self.texts = [text[a:b] for a, b in zip(ends, ends[1:])]
        self.leaves = 1 << max(0, len(chars) - 1).bit_length()
        pad = [0] * (self.leaves - len(chars))
        self.chars, self.tokens = [0] * self.leaves + chars + pad, [0] * self.leaves + tokens + pad
        for i in range(self.leaves - 1, 0, -1):
            self._sum(i)

    def _sum(self, i: int) -> None:
        self.chars[i] = self.chars[2 * i] + self.chars[2 * i + 1]
        self.tokens[i] = self.tokens[2 * i] + self.tokens[2 * i + 1]

    def find(self, at: int) -> tuple[int, int]:
        """The segment that holds character ``at``, and the character's place in it; the end is in the last one."""
        if at >= self.chars[1]:
            last = len(self.texts) - 1
            return last, len(self.texts[last])
        i = 1
        while i < self.leaves:
            i *= 2
            if at >= self.chars[i]:
                at -= self.chars[i]
                i += 1
        return i - self.leaves, at

    def replace(self, start: int, end: int, new: str, encoder: WordEncoder) -> int:
        """Put ``new`` in the place of characters ``start`` to ``end``; returns how many characters were encoded."""
        first, at = self.find(start)
        last = self.find(end - 1)[0] if end > start else first
        while at == 0 and first > 0:
            first -= 1
            at = len(self.texts[first])
        text = "".join(self.texts[first:last + 1])
        text = text[:at] + new + text[at + end - start:]
        for k in range(first, last + 1):
            self._set(k, text if k == first else "", len(encoder.encode(text.encode())) // 4 if k == first else 0)
        return len(text)

    def _set(self, k: int, text: str, tokens: int) -> None:
        self.texts[k] = text
        i = self.leaves + k
        self.chars[i], self.tokens[i] = len(text), tokens
        while i := i // 2:
            self._sum(i)

    def columns(self) -> dict:
        kept = [k for k, t in enumerate(self.texts) if t]
        return {"chars": [self.chars[self.leaves + k] for k in kept], "tokens": [self.tokens[self.leaves + k] for k in kept]}


def count_tokens(docs: DataFrame, tokenizer: str, keep: list[str], text: str = "text") -> DataFrame:
    """Columns ``keep``, ``n_tokens`` of the text and its ``tree``; a null or empty text has no tokens."""

    def compute(texts: pa.Array) -> list:
        encoder, trees = word_encoder(tokenizer), []
        for body in texts.fill_null("").to_pylist():
            parts = segments(body)
            trees.append({"chars": [len(p) for p in parts], "tokens": [len(encoder.encode(p.encode())) // 4 for p in parts]})
        return [pa.array([sum(t["tokens"]) for t in trees], pa.int64()), pa.array(trees, _TREE)]

    return map_texts(docs, compute, [T.StructField("n_tokens", T.LongType()), T.StructField("tree", TREE)], keep, text)


def recount_tokens(docs: DataFrame, tokenizer: str, keep: list[str], edits: str = "edits", text: str = "text",
                   tree: str = "tree") -> DataFrame:
    """Columns ``keep`` and the count after edits: ``edited_tokens``, ``edited_tree``, ``edited_chars_encoded``.

    ``edits`` is an array of (start, end, new) in characters of the unedited
    ``text``, whose ``tree`` comes from :func:`count_tokens`. Of overlapping
    edits, the one that starts first applies, and of those the longest; null
    is no edit. Texts without edits are not encoded at all.
    """

    def compute(texts: pa.Array, trees: pa.Array, changes: pa.Array) -> list:
        encoder, rows = word_encoder(tokenizer), []
        for body, kept, wanted in zip(texts.fill_null(""), trees, changes):
            if not wanted.is_valid or not len(wanted):
                counts = kept.as_py()
                rows.append((sum(counts["tokens"]), counts, 0))
                continue
            own, encoded = CountTree(body.as_py(), **kept.as_py()), 0
            for edit in reversed(applicable(wanted.as_py())):
                encoded += own.replace(edit["start"], edit["end"], edit["new"], encoder)
            rows.append((own.tokens[1], own.columns(), encoded))
        total, after, encoded = zip(*rows)
        return [pa.array(total, pa.int64()), pa.array(after, _TREE), pa.array(encoded, pa.int64())]

    fields = [T.StructField("edited_tokens", T.LongType()), T.StructField("edited_tree", TREE),
              T.StructField("edited_chars_encoded", T.LongType())]
    return map_texts(docs, compute, fields, keep, text, also=(tree, edits))


def applicable(edits: list[dict]) -> list[dict]:
    """The edits by start, without those that overlap an earlier one."""
    out: list[dict] = []
    for edit in sorted(edits, key=lambda e: (e["start"], -e["end"])):
        if not out or edit["start"] >= out[-1]["end"]:
            out.append(edit)
    return out


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's tokens as it is and with its personal data replaced by the name of their kind."""
    path = tokenizer_path()
    found = find_personal_data(read_documents(spark, tables_dir), keep=["doc_id", "text"])
    masks = F.transform("found", lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"),
                                                    F.concat(F.lit("["), s["kind"], F.lit("]")).alias("new")))
    counted = count_tokens(found.select("doc_id", "text", masks.alias("edits")), path, keep=["doc_id", "text", "edits"])
    after = recount_tokens(counted, path, keep=["doc_id", "n_tokens", "edits"])
    return after.select("doc_id", "n_tokens", F.size("edits").cast("long").alias("n_edits"),
                        F.col("edited_tokens").alias("masked_tokens"), F.col("edited_chars_encoded").alias("chars_encoded"))
