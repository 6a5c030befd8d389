"""Passages that an earlier document has already, removed byte by byte.

A byte goes if it lies in a 50-byte string that also starts in a document with
a smaller id. The first document with a passage keeps it whole.

Every 50-byte window belongs to its *anchor*: the smallest hash of the 24-byte
strings within it. Equal windows have equal anchors, so comparing texts around
equal anchors finds every repeat. Neighbouring windows mostly share theirs, which
leaves one *segment* of text for some fourteen windows.

1. Texts are stored as compressed blocks of a few megabytes.
2. Each block sends its anchors to the tasks that own their hashes, and gets
   back those that several segments have. It sends at most one row per
   anchor, however many owners there are.
3. Only segments with a shared anchor are sent on. A block sends equal segments
   once, for its smallest id; that settles passages that very many documents share.
   At the ends of such a passage the text around it differs from document to
   document. The many segments there are sent window by window, each to the
   owner of its own hash, so that no task gets all of them.
4. Owners find repeats. Equal segments are settled by their smallest id. What
   remains are segments that differ but may overlap, at the ends of repeated passages.
   Their windows are sorted, ties by document, and a window goes if an equal one
   has a smaller id.
5. Blocks get back the byte ranges to remove.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache, partial

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import materialize
from .texts import mix, pieces, read_documents, utf8

LENGTH = 50
GRAM = 24
#: Blocks for each task that owns a range of hashes: their number grows with the corpus, their size does not.
BLOCKS_PER_OWNER = 4
#: Bytes whose anchors are computed at once.
SPAN = 1 << 17
#: Different segments around one anchor beyond which their windows are dealt to many tasks.
CROWD = 4096
#: Windows of one anchor that are compared at once, more or less.
WINDOWS = 1 << 18
_BASE = np.uint64(0x9E3779B97F4A7C15)
_POWER = {n: np.uint64(pow(int(_BASE), n, 1 << 64)) for n in (1, 2, 4, 8)}


def segments(data: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Anchor, start and end of every segment; texts shorter than 50 bytes have none."""
    found = []
    first = 0
    while first < len(at) - 1:
        last = max(first + 1, int(np.searchsorted(at, at[first] + SPAN, side="right")) - 1)
        found.append(_segments(data[at[first]:at[last]], at[first:last + 1] - at[first], at[first]))
        first = last
    return tuple(np.concatenate(x) for x in zip(*found)) if found else (np.empty(0, np.uint64), *[np.empty(0, np.int64)] * 2)


def _segments(data: np.ndarray, at: np.ndarray, offset: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    if len(data) < LENGTH:
        return np.empty(0, np.uint64), np.empty(0, np.int64), np.empty(0, np.int64)
    one = data.astype(np.uint64) + np.uint64(1)
    for n in (1, 2, 4):
        one = one[:-n] * _POWER[n] + one[n:]
    eight = one
    grams = (eight[:-16] * _POWER[8] + eight[8:-8]) * _POWER[8] + eight[16:]
    least = mix(grams)
    reach = 1
    while 2 * reach <= LENGTH - GRAM + 1:
        least = np.minimum(least[:-reach], least[reach:])
        reach *= 2
    rest = LENGTH - GRAM + 1 - reach
    least = np.minimum(least[:len(least) - rest], least[rest:])
    whole = np.arange(len(least)) + LENGTH <= np.repeat(at[1:], np.diff(at))[:len(least)]
    change = np.append(True, least[1:] != least[:-1])
    starts = np.flatnonzero(whole & (change | ~np.append(False, whole[:-1])))
    ends = np.flatnonzero(whole & np.append(change[1:] | ~whole[1:], True)) + LENGTH
    return mix(least[starts]), starts + offset, ends + offset


@cache
def _compressor(level: int) -> zstandard.ZstdCompressor:
    return zstandard.ZstdCompressor(level=level)


def _pack(*arrays: np.ndarray | bytes, level: int = 5) -> bytes:
    return _compressor(level).compress(b"".join(a if isinstance(a, bytes) else a.tobytes() for a in arrays))


def _unpack(blob: bytes) -> bytes:
    return zstandard.ZstdDecompressor().decompress(blob)


def _pack_sorted(values: np.ndarray) -> bytes:
    """Ascending 32-bit numbers as their differences, whose upper bytes are mostly zero and come first."""
    steps = np.diff(values, prepend=np.uint32(0)).astype(">u4")
    return _pack(np.ascontiguousarray(steps.view(np.uint8).reshape(-1, 4).T), level=1)


def _unpack_sorted(blob: bytes) -> np.ndarray:
    steps = np.ascontiguousarray(np.frombuffer(_unpack(blob), np.uint8).reshape(4, -1).T).view(">u4").ravel()
    return np.cumsum(steps, dtype=np.uint32)


def store_blocks(docs: DataFrame) -> DataFrame:
    """``block``, ``ids`` in ascending order, ``ends`` of their texts, and the texts' bytes, compressed."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 33
        for batch in pieces(batches, "text"):
            batch = batch.sort_by("id")
            data, at = utf8(batch.column("text"))
            yield pa.RecordBatch.from_pydict({"block": [number], "ids": [batch.column("id").to_numpy().tobytes()],
                                              "ends": [at.tobytes()], "texts": [_pack(data, level=7)]})
            number += 1

    return docs.mapInArrow(run, "block long, ids binary, ends binary, texts binary")


def _opened(batch: pa.RecordBatch, i: int) -> tuple[int, np.ndarray, np.ndarray, np.ndarray]:
    block, ids, ends, texts = (batch.column(c)[i].as_py() for c in ("block", "ids", "ends", "texts"))
    return block, np.frombuffer(ids, np.int64), np.frombuffer(ends, np.int64), np.frombuffer(_unpack(texts), np.uint8)


def _keys(anchors: np.ndarray, owners: int) -> np.ndarray:
    """The owner of each anchor in the upper 32 bits, and half of the anchor below."""
    return anchors % np.uint64(owners) << np.uint64(32) | anchors >> np.uint64(32)


def _parts(keys: np.ndarray) -> Iterator[tuple[int, slice]]:
    """Each owner in ascending keys, and its part of them."""
    owner = (keys >> np.uint64(32)).astype(np.int64)
    cuts = np.flatnonzero(np.diff(owner, prepend=-1)).tolist()
    for start, stop in zip(cuts, [*cuts[1:], len(keys)]):
        yield int(owner[start]), slice(start, stop)


def block_anchors(batches: Iterator[pa.RecordBatch], owners: int) -> Iterator[pa.RecordBatch]:
    """Per block and owner, the anchors, each cut to 32 bits and listed once for every different segment around it."""
    for batch in batches:
        for i in range(batch.num_rows):
            block, _, at, data = _opened(batch, i)
            anchors, starts, ends = segments(data, at)
            _, place, counts = np.unique(anchors, return_inverse=True, return_counts=True)
            several, text = np.flatnonzero(counts[place] > 1), data.tobytes()
            different = {hash(text[a:b]): j for j, a, b in zip(several.tolist(), starts[several].tolist(), ends[several].tolist())}
            listed = np.append(np.flatnonzero(counts[place] == 1), np.array(list(different.values()), dtype=np.int64))
            keys = np.sort(_keys(anchors[listed], owners))
            rows = [(owner, _pack_sorted(keys[part].astype(np.uint32))) for owner, part in _parts(keys)]
            if rows:
                sent_to, packed = zip(*rows)
                yield pa.RecordBatch.from_pydict({"owner": list(sent_to), "block": [block] * len(rows), "anchors": list(packed)})


def shared_anchors(table: pa.Table, crowd: int) -> pa.Table:
    """Of one owner's anchors, those with several segments, again per block; ``crowded`` has those with more than ``crowd``."""
    lists = [_unpack_sorted(b) for b in table["anchors"].to_pylist()]
    found, counts = np.unique(np.concatenate(lists), return_counts=True)
    several, many = found[counts > 1], found[counts > crowd]
    own = [np.unique(x) for x in lists]
    return pa.table({"owner": table["owner"], "block": table["block"],
                     "anchors": pa.array([_pack_sorted(np.intersect1d(x, several, assume_unique=True)) for x in own], pa.binary()),
                     "crowded": pa.array([np.intersect1d(x, many, assume_unique=True).tobytes() for x in own], pa.binary())})


def _hashes(data: np.ndarray, places: np.ndarray) -> np.ndarray:
    """A hash of the 50 bytes from each place on."""
    hashed = np.zeros(len(places), dtype=np.uint64)
    for k in range(LENGTH):
        hashed = hashed * _BASE + data[places + k]
    return mix(hashed)


def _windows(data: np.ndarray, owners: int, names: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> list[np.ndarray]:
    """Every window of the segments as a segment of its own, whose anchor is its hash."""
    counts = ends - starts - LENGTH + 1
    before = np.cumsum(counts) - counts
    places = np.arange(counts.sum()) + np.repeat(starts - before, counts)
    return [_keys(_hashes(data, places), owners), np.repeat(names, counts), places, places + LENGTH]


def _first_copies(text: bytes, keys: np.ndarray, names: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, list[int]]:
    """Which segments no smaller id has, and the starts and ends of the others."""
    order = np.lexsort((names, keys))
    kept, settled = [], []
    key, seen = None, {}
    for first in range(0, len(order), SPAN):
        part = order[first:first + SPAN]
        for j, own, name, a, b in zip(part.tolist(), *(x[part].tolist() for x in (keys, names, starts, ends))):
            if own != key:
                key, seen = own, {}
            if seen.setdefault(text[a:b], name) < name:
                settled += (a, b)
            else:
                kept.append(j)
    return np.array(kept, dtype=np.int64), settled


def shared_segments(batches: Iterator[pa.RecordBatch], owners: int) -> Iterator[pa.RecordBatch]:
    """Per block and owner, the segments with a shared anchor: anchors, ids, starts, lengths and bytes.

    Segments of a crowded anchor go window by window, so that many tasks share
    them. Ranges that the block has settled itself go along under a negative owner.
    """
    for batch in batches:
        for i in range(batch.num_rows):
            block, ids, at, data = _opened(batch, i)
            anchors, starts, ends = segments(data, at)
            keys, text = _keys(anchors, owners), data.tobytes()
            lists = batch.column("shared")[i].as_py() or []
            shared, crowded = (np.concatenate([np.empty(0, np.uint64), *[np.uint64(r["owner"] << 32) | read(r[c]).astype(np.uint64) for r in lists if r[c]]])
                               for c, read in (("anchors", _unpack_sorted), ("crowded", partial(np.frombuffer, dtype=np.uint32))))
            _, place, counts = np.unique(keys, return_inverse=True, return_counts=True)
            mine = np.flatnonzero((counts[place] > 1) | np.isin(keys, shared))
            found = [keys[mine], ids[np.searchsorted(at, starts[mine], side="right") - 1], starts[mine], ends[mine]]
            kept, settled = _first_copies(text, *found)
            found = [x[kept] for x in found]
            split = np.isin(found[0], crowded)
            single = _windows(data, owners, *[x[split] for x in found[1:]])
            kept, more = _first_copies(text, *single)
            found = [np.append(x[~split], y[kept]) for x, y in zip(found, single)]
            order = np.argsort(found[0], kind="stable")
            keys, names, starts, ends = (x[order] for x in found)
            out = [(-1 - block % owners, np.array(settled + more, dtype=np.int32).tobytes())]
            for owner, part in _parts(keys):
                body = b"".join([text[a:b] for a, b in zip(starts[part].tolist(), ends[part].tolist())])
                out.append((owner, _pack(np.array([part.stop - part.start]), keys[part].astype(np.uint32), names[part], starts[part].astype(np.int32),
                                         (ends[part] - starts[part]).astype(np.int32), body)))
            sent_to, blobs = zip(*out)
            yield pa.RecordBatch.from_pydict({"owner": pa.array(sent_to, pa.int64()), "block": [block] * len(out), "found": list(blobs)})


def repeated_ranges(table: pa.Table) -> pa.Table:
    """Of one owner's segments, the byte ranges per block that a smaller id has, too."""
    if table["owner"][0].as_py() < 0:
        return pa.table({"block": table["block"], "ranges": table["found"]})
    blocks = table["block"].to_pylist()
    columns: list[list[np.ndarray]] = [[], [], [], [], []]
    bodies = []
    for number, blob in enumerate(table["found"].to_pylist()):
        raw = _unpack(blob)
        n, pos = int(np.frombuffer(raw, np.int64, 1)[0]), 8
        for column, kind in zip(columns, (np.uint32, np.int64, np.int32, np.int32)):
            column.append(np.frombuffer(raw, kind, n, pos))
            pos += n * np.dtype(kind).itemsize
        columns[4].append(np.full(n, number))
        bodies.append(raw[pos:])
    anchors, names, starts, lengths, rows = map(np.concatenate, columns)
    data = b"".join(bodies)
    ends = np.cumsum(lengths.astype(np.int64))
    begins = ends - lengths
    seen: dict[bytes, int] = {}
    whole, first = [], []
    order = np.argsort(names, kind="stable")
    for j, a, b, name in zip(order.tolist(), begins[order].tolist(), ends[order].tolist(), names[order].tolist()):
        earliest = seen.setdefault(data[a:b], name)
        (whole if earliest < name else first).append(j)
    ranges = [(rows[whole], starts[whole], starts[whole] + lengths[whole])]

    # Segments that differ but have an anchor in common may share some of their windows.
    first = np.array(first, dtype=np.int64)
    _, place, counts = np.unique(anchors[first], return_inverse=True, return_counts=True)
    first = first[counts[place] > 1]
    first = first[np.argsort(anchors[first], kind="stable")]
    for part in _groups(anchors[first], lengths[first]):
        own = first[part]
        windows = np.cumsum(lengths[own].astype(np.int64) - LENGTH + 1)
        before = np.append(0, windows)[:-1]
        gone = np.zeros(windows[-1], dtype=bool)
        for chosen, place, step in _slices(np.frombuffer(data, np.uint8), begins[own], windows):
            gone[chosen[_earlier(np.frombuffer(data, np.uint8), begins[own[place]] + step, names[own[place]])]] = True
        # Neighbouring windows of a segment make one range.
        change = np.append(True, gone[1:] != gone[:-1])
        change[before] = True
        start = np.flatnonzero(gone & change)
        end = np.flatnonzero(gone & np.append(change[1:], True))
        place = np.searchsorted(windows, start, side="right")
        offset = starts[own[place]] - before[place]
        ranges.append((rows[own[place]], offset + start, offset + end + LENGTH))
    row, start, end = map(np.concatenate, zip(*ranges))
    by_block = np.argsort(row, kind="stable")
    cuts = np.searchsorted(row[by_block], np.arange(len(blocks) + 1))
    spans = np.stack([start, end], axis=1).astype(np.int32)[by_block]
    return pa.table({"block": blocks, "ranges": pa.array([spans[a:b].tobytes() for a, b in zip(cuts[:-1], cuts[1:])], pa.binary())})


def _groups(anchors: np.ndarray, lengths: np.ndarray, most: int = 1 << 20) -> Iterator[slice]:
    """Slices of whole anchors with about ``most`` bytes at once."""
    start = 0
    sums = np.cumsum(lengths.astype(np.int64))
    while start < len(anchors):
        stop = int(np.searchsorted(sums, (sums[start - 1] if start else 0) + most, side="right"))
        stop = int(np.searchsorted(anchors, anchors[min(max(stop, start), len(anchors) - 1)], side="right"))
        yield slice(start, stop)
        start = stop


def _slices(data: np.ndarray, begins: np.ndarray, ends: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Number, segment and offset of every window, in slices of about ``WINDOWS``; equal windows are in the same slice.

    ``ends`` has the sums of the segments' windows.
    """
    before = np.append(0, ends)[:-1]
    total = int(ends[-1])

    def located(windows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        segment = np.searchsorted(ends, windows, side="right")
        return windows, segment, windows - before[segment]

    count = -(-total // WINDOWS)
    if count == 1:
        yield located(np.arange(total))
        return
    number = np.empty(total, dtype=np.int32)
    for start in range(0, total, WINDOWS):
        _, segment, step = located(np.arange(start, min(total, start + WINDOWS)))
        number[start:start + WINDOWS] = _hashes(data, begins[segment] + step) % np.uint64(count)
    for k in range(count):
        yield located(np.flatnonzero(number == k))


def _earlier(data: np.ndarray, places: np.ndarray, names: np.ndarray) -> np.ndarray:
    """Which windows equal one of a smaller id.

    UTF-8 has no byte 255, so a byte is raised by one to keep zeros, which
    numpy drops at a string's end.
    """
    windows = np.lib.stride_tricks.sliding_window_view(data, LENGTH)[places] + np.uint8(1)
    suffixes = np.ascontiguousarray(windows).view(f"S{LENGTH}").ravel()
    order = np.lexsort((names, suffixes))
    equal = np.append(False, suffixes[order][1:] == suffixes[order][:-1])
    leader = np.maximum.accumulate(np.where(equal, 0, np.arange(len(order))))
    return order[names[order] > names[order][leader]]


def remaining_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per document: sizes, removed runs and the bytes that stay."""
    for batch in batches:
        for i in range(batch.num_rows):
            _, ids, at, data = _opened(batch, i)
            lists = [np.frombuffer(b, np.int32) for b in batch.column("ranges")[i].as_py() or []]
            spans = np.concatenate([np.empty(0, np.int32), *lists]).reshape(-1, 2)
            depth = np.zeros(len(data) + 1, dtype=np.int64)
            depth += np.bincount(spans[:, 0], minlength=len(depth)) - np.bincount(spans[:, 1], minlength=len(depth))
            gone = np.cumsum(depth)[:-1] > 0
            removed = np.append(0, np.cumsum(gone))[at]
            begins = gone & np.append(True, ~gone[:-1])
            border = at[:-1][at[:-1] < len(data)]
            begins[border] = gone[border]
            runs = np.append(0, np.cumsum(begins))[at]
            kept = data[~gone].tobytes()
            left = (at - removed).tolist()
            yield pa.RecordBatch.from_pydict({
                "id": ids, "n_bytes": np.diff(at), "n_removed": np.diff(removed), "n_spans": np.diff(runs),
                "kept": pa.array([kept[a:b] for a, b in zip(left[:-1], left[1:])], pa.binary())})


def remove_repeats(docs: DataFrame, key: str = "doc_id", text: str = "text", crowd: int = CROWD) -> DataFrame:
    """``key``, ``n_bytes``, ``n_removed``, ``n_spans`` (removed runs) and ``kept``, the UTF-8 bytes left.

    ``key`` is an integer. Null texts are empty. Rows with equal ids do not
    remove each other's passages; rows with a null id neither lose nor remove any.
    Anchors with more than ``crowd`` different segments are shared out among tasks;
    the result is the same for every ``crowd``.
    """
    source = docs.select(F.col(key).cast("long").alias("id"), F.coalesce(F.col(text).cast("string"), F.lit("")).alias("text"))
    blocks = materialize(store_blocks(source.where("id IS NOT NULL")), "text-blocks")
    owners = max(16, blocks.count() // BLOCKS_PER_OWNER)
    anchors = blocks.mapInArrow(partial(block_anchors, owners=owners), "owner long, block long, anchors binary")
    shared = (anchors.groupBy("owner").applyInArrow(lambda table: shared_anchors(table, crowd), "owner long, block long, anchors binary, crowded binary")
              .groupBy("block").agg(F.collect_list(F.struct("owner", "anchors", "crowded")).alias("shared")))
    found = blocks.join(shared, "block", "left").mapInArrow(
        partial(shared_segments, owners=owners), "owner long, block long, found binary")
    ranges = found.groupBy("owner").applyInArrow(repeated_ranges, "block long, ranges binary")
    per_block = ranges.groupBy("block").agg(F.collect_list("ranges").alias("ranges"))
    fields = "id long, n_bytes long, n_removed long, n_spans long, kept binary"
    rest = blocks.join(per_block, "block", "left").mapInArrow(remaining_texts, fields)
    body = F.encode("text", "UTF-8")
    unnamed = source.where("id IS NULL").select("id", F.octet_length("text").cast("long").alias("n_bytes"), F.lit(0).cast("long").alias("n_removed"),
                                                F.lit(0).cast("long").alias("n_spans"), body.alias("kept"))
    return rest.unionByName(unnamed).withColumnRenamed("id", key)


def document_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with what is left after removing passages of 50 bytes that smaller ids have."""
    left = remove_repeats(read_documents(spark, tables_dir))
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
