"""Packing tokenized texts into fixed-length training sequences.

Vector bin packing: a sequence has limits on tokens, segments and loss-bearing
tokens at once. Each task keeps a pool of tokenized texts and fills one
sequence at a time. Of the texts that still fit, it takes the one whose needs
point most in the direction of the room left (the largest dot product). If
none fits, it cuts one to fill the room. So sequences are full unless
the segment or loss limit ends them early.

Texts are tokenized and packed where they are read; nothing is shuffled, and a
task holds no more than its pool.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .texts import pieces, read_documents, release_memory
from .tokens import tokenizer_path, word_encoder

#: A pool is refilled up to this many texts or tokens.
POOL_TEXTS, POOL_TOKENS = 256, 1 << 21
#: Token id that ends every text.
END = 2


@dataclass(frozen=True)
class Limits:
    """What one sequence may hold."""

    tokens: int = 4096
    segments: int = 4096
    loss_tokens: int = 4096


@dataclass(frozen=True)
class Piece:
    """``length`` tokens of text ``text`` from ``start`` on, at ``offset`` of sequence ``sequence``."""

    text: int
    start: int
    length: int
    sequence: int
    offset: int


class Packer:
    """Fills sequences from a pool of texts given by length and number of leading tokens without loss."""

    def __init__(self, limits: Limits):
        self.limits = limits
        self.most = np.array([limits.tokens, limits.segments, limits.loss_tokens], dtype=float)
        self.texts: list[int] = []
        self.start = np.empty(0, dtype=np.int64)
        self.end = np.empty(0, dtype=np.int64)
        self.prompt = np.empty(0, dtype=np.int64)
        self.sequences = 0

    def add(self, texts: list[int], lengths: list[int], prompts: list[int]) -> None:
        self.texts += texts
        self.start = np.append(self.start, np.zeros(len(texts), dtype=np.int64))
        self.end = np.append(self.end, np.array(lengths, dtype=np.int64))
        self.prompt = np.append(self.prompt, np.array(prompts, dtype=np.int64))

    @property
    def tokens(self) -> int:
        return int((self.end - self.start).sum())

    def fill(self) -> list[Piece]:
        """The pieces of one more sequence.

        When the pool has too few tokens for a full one, the sequence ends at
        a power of two, a length that needs no padding.
        """
        left = self.tokens
        room = self.most.copy()
        if left < room[0]:
            room[0] = 1 << (left.bit_length() - 1)
        out, offset = [], 0
        while room[0] >= 1 and room[1] >= 1 and self.texts:
            needs = np.stack([self.end - self.start, np.ones(len(self.texts)),
                              self.end - np.maximum(self.start, np.minimum(self.prompt, self.end))], axis=1)
            fits = (needs <= room).all(axis=1)
            if fits.any():
                i = int(np.where(fits, (needs / self.most) @ (room / self.most), -1.0).argmax())
                length = int(needs[i, 0])
            else:
                without_loss = np.maximum(self.prompt - self.start, 0)
                cuts = np.minimum(np.minimum(needs[:, 0], room[0]), without_loss + room[2])
                i = int(cuts.argmax())
                length = int(cuts[i])
                if not length:
                    break
            start = int(self.start[i])
            out.append(Piece(self.texts[i], start, length, self.sequences, offset))
            room -= [length, 1, max(0, start + length - max(start, int(self.prompt[i])))]
            offset += length
            self.start[i] += length
            if self.start[i] == self.end[i]:
                self.texts.pop(i)
                self.start, self.end, self.prompt = (np.delete(a, i) for a in (self.start, self.end, self.prompt))
        self.sequences += 1
        return out


PIECE_FIELDS = [T.StructField("start", T.LongType()), T.StructField("length", T.LongType()),
                T.StructField("doc_tokens", T.LongType()), T.StructField("sequence_id", T.LongType()),
                T.StructField("offset", T.LongType()), T.StructField("ids", T.BinaryType())]


def pack(docs: DataFrame, tokenizer: str, limits: Limits = Limits(), key: str = "doc_id", text: str = "text",
         prompt: str | None = None) -> DataFrame:
    """Token sequences of all texts, one row per piece.

    ``start`` is the number of the text's tokens before the piece, ``ids`` its
    ``length`` token ids as little-endian unsigned 32-bit integers,
    ``doc_tokens`` the text's tokens including the end token, ``offset`` the
    piece's place in ``sequence_id``. A null or empty text is its end token.
    ``prompt`` names a column with the text that comes before ``text`` and
    bears no loss; null is none. Rows with equal or null keys are packed each.
    """
    source = docs.select(F.col(key).alias("key"), F.col(text).cast("string").cast("binary").alias("text"),
                         (F.col(prompt).cast("string") if prompt else F.lit(None)).cast("string").cast("binary").alias("prompt"))
    schema = T.StructType([T.StructField(key, docs.schema[key].dataType), *PIECE_FIELDS])
    end = np.array([END], dtype="<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, packer = word_encoder(tokenizer), Packer(limits)
        first = TaskContext.get().partitionId() << 33
        held: dict[int, tuple] = {}
        n = 0

        def sequences(last: bool = False) -> Iterator[pa.RecordBatch]:
            """Sequences from the pool, as long as enough is left to choose from and to fill them."""
            while packer.texts and (last or packer.tokens > POOL_TOKENS or len(packer.texts) > POOL_TEXTS and packer.tokens >= limits.tokens):
                rows = []
                for p in packer.fill():
                    name, ids = held[p.text]
                    rows.append((name, p.start, p.length, len(ids) // 4, first + p.sequence, p.offset,
                                 ids[4 * p.start:4 * (p.start + p.length)]))
                    if 4 * (p.start + p.length) == len(ids):
                        del held[p.text]
                done.extend(rows)
                if len(done) >= 1000:
                    yield batch_of(done)
                    done.clear()

        def batch_of(rows: list[tuple]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=schema.names)

        done: list[tuple] = []
        types: list[pa.DataType] = []
        for batch in pieces(batches, "text", 1 << 20):
            types = [batch.schema.field("key").type, *[pa.int64()] * 5, pa.binary()]
            for name, body, before in zip(*(batch.column(c).to_pylist() for c in ("key", "text", "prompt"))):
                lead = encoder.encode(before or b"")
                ids = lead + encoder.encode(body or b"") + end
                held[n] = name, ids
                packer.add([n], [len(ids) // 4], [len(lead) // 4])
                n += 1
                if n % POOL_TEXTS == 0:
                    yield from sequences()
            yield from sequences()
        yield from sequences(last=True)
        if done:
            yield batch_of(done)
        release_memory()

    return source.mapInArrow(run, schema)


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents in sequences of at most 4,096 tokens; every piece with a checksum of its ids."""
    packed = pack(read_documents(spark, tables_dir), tokenizer_path())
    return packed.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
