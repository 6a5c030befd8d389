"""The jobs over a folder of documents against plain Python over the same tables, column by column."""

import hashlib
import math
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from cardledger.llm import decontaminate, language_id, packing, quality, repeated_passages
from cardledger.llm.tokens import tokenizer_path


def table(folder, name):
    return pq.read_table(f"{folder}/{name}.parquet").to_pylist()


def words(text):
    lower = re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x20\x09-\x0D]+", lower)


def remainder(doc_id, of):
    return zlib.crc32(str(doc_id).encode()) % of


@pytest.fixture(scope="module")
def texts(tiny_dir):
    return {d["doc_id"]: d["text"] or "" for d in table(tiny_dir, "documents")}


def test_languages_of_held_out_documents(spark, small_dir):
    docs = {d["doc_id"]: d for d in table(small_dir, "documents")}
    rows = language_id.document_languages(spark, small_dir).collect()
    assert sorted(r.doc_id for r in rows) == sorted(docs)
    known = {d["lang"] for d in docs.values()} - {None}
    right = []
    for r in rows:
        text, lang = docs[r.doc_id]["text"], docs[r.doc_id]["lang"]
        assert r.held_out == (remainder(r.doc_id, 4) == 2) and 0 <= r.score <= 1
        assert r.lang_pred in known | {"und"}
        assert (r.lang_pred == "und") == (not any(c.isalpha() for c in text or ""))
        if r.held_out and lang and r.lang_pred != "und":
            right.append(r.lang_pred == lang)
    assert np.mean(right) > 0.9


def test_quality_of_held_out_documents(spark, small_dir):
    labels = {r["doc_id"]: r["quality"] for r in table(small_dir, "labels")}
    rows = quality.document_quality(spark, small_dir).collect()
    assert sorted(r.doc_id for r in rows) == sorted(d["doc_id"] for d in table(small_dir, "documents"))
    assert all(r.held_out == (remainder(r.doc_id, 3) == 1) and 0 <= r.score <= 1 and r.predicted == (r.score >= 0.5) for r in rows)
    seen = [(r.score, labels[r.doc_id]) for r in rows if r.held_out and labels.get(r.doc_id) is not None]
    good, bad = ([s for s, label in seen if label == kind] for kind in (1, 0))
    ranked = np.mean([(g > b) + (g == b) / 2 for g in good for b in bad])
    assert ranked > 0.8


def test_reported_leaks_and_whole_windows(spark, tiny_dir, texts):
    """Every untouched window is reported, and every report has a window with enough words in place."""
    items = {b["item_id"]: words(b["text"]) for b in table(tiny_dir, "benchmark")}
    found = {(r.doc_id, r.item_id) for r in decontaminate.document_leaks(spark, tiny_dir).collect()}
    windows = defaultdict(set)
    for item, body in items.items():
        for k in range(len(body) - decontaminate.WINDOW + 1):
            windows[tuple(body[k:k + decontaminate.WINDOW])].add(item)
    split = {i: words(t) for i, t in texts.items()}
    untouched = {(i, item) for i, body in split.items() for k in range(len(body) - decontaminate.WINDOW + 1)
                 for item in windows.get(tuple(body[k:k + decontaminate.WINDOW]), ())}
    assert untouched and untouched <= found
    for doc, item in found:
        body, own = split[doc], items[item]
        size = min(len(own), decontaminate.WINDOW)
        best = 0
        for shift in range(-len(own) + size, len(body) - size + 1):
            first = max(0, -shift)
            same = [a == b for a, b in zip(own[first:], body[shift + first:])]
            sums = np.cumsum([0, *same])
            best = max(best, int((sums[size:] - sums[:-size]).max(initial=0)))
        assert best >= decontaminate.needed(size)


def test_checksums_of_packed_pieces(spark, tiny_dir, texts):
    tokenizer = Tokenizer.from_file(tokenizer_path())
    ids = {i: np.array([*tokenizer.encode(t, add_special_tokens=False).ids, 2], dtype="<u4") for i, t in texts.items()}
    ends, filled = Counter(), Counter()
    rows = packing.packed_documents(spark, tiny_dir).collect()
    for r in sorted(rows, key=lambda r: (r.doc_id, r.start)):
        assert r.start == ends[r.doc_id] and r.doc_tokens == len(ids[r.doc_id])
        ends[r.doc_id] += r.length
        assert r.ids_crc32 == zlib.crc32(ids[r.doc_id][r.start:r.start + r.length].tobytes())
    assert ends == {i: len(v) for i, v in ids.items()}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == filled[r.sequence_id]
        filled[r.sequence_id] += r.length
    assert max(filled.values()) <= 4096


def test_digests_of_texts_without_repeats(spark, tiny_dir, texts):
    first, want = {}, {}
    for i, text in sorted(texts.items()):
        body = text.encode()
        gone = np.zeros(len(body) + 1, dtype=bool)
        for p in range(len(body) - 49):
            if first.setdefault(body[p:p + 50], i) < i:
                gone[p:p + 50] = True
        runs = int((gone & ~np.append(False, gone[:-1])).sum())
        want[i] = (len(body), int(gone.sum()), runs, hashlib.sha256(np.frombuffer(body, np.uint8)[~gone[:-1]].tobytes()).hexdigest())
    rows = repeated_passages.document_repeats(spark, tiny_dir).collect()
    assert {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) for r in rows} == want


def test_documents_without_benchmarks_are_not_shuffled(spark, tmp_path):
    """Made-up documents, one of which holds the made-up benchmark item."""
    import corpus_pipeline
    item = " ".join(f"word{i}" for i in range(60))
    spark.createDataFrame([("b1", item)], "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs = spark.createDataFrame([(1, f"before {item} after"), (2, "a text of its own"), (3, None)], "doc_id long, text string")
    left = corpus_pipeline.without_benchmarks(spark, docs, str(tmp_path))
    assert sorted(r.doc_id for r in left.collect()) == [2, 3]
    assert "hashpartitioning" not in left._jdf.queryExecution().executedPlan().toString()
