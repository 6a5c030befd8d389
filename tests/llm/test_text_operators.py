"""The text operators against brute force, exact round trips and held-out accuracy, with odd rows.

All texts are made up for the tests, personal data and benchmark passages included.
"""

import hashlib
import os
import random
import re
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from cardledger.llm import (decontaminate, exact_dedup, language_id, near_dedup, packing, pii, quality,
                            repeated_passages, token_counts)
from cardledger.llm.texts import hash_words, mix
from cardledger.llm.tokens import tokenizer_path, word_encoder

SCHEMA = "doc_id long, text string, lang string, score string"
WORDS = "river stone cloud amber field north candle winter paper orbit maple tiger violin ocean copper".split()


def prose(seed, n, words=WORDS):
    rng = random.Random(seed)
    return " ".join(rng.choice(words) + str(rng.randrange(40)) for _ in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    """Copies, near copies, nulls, empty and very long texts, repeated ids, and a column named like a result."""
    base = prose(1, 200)
    words = base.split()
    rows = [(1, base), (2, base.upper()), (3, " ".join(words[:100] + ["changed"] + words[101:])), (4, None), (5, ""), (6, " \n\t"),
            (7, prose(2, 30_000)), (8, "one"), (9, "One"), (10, "naïve Été"), (11, prose(3, 60)), (11, prose(4, 60)), (None, base),
            (12, "start " + " ".join(words[20:60]) + " end"), (13, "x" * 70_000), (14, "ab " * 200), (15, "ab " * 200 + "c")]
    return spark.createDataFrame([(i, t, "en" if k % 2 else None, "kept") for k, (i, t) in enumerate(rows)], SCHEMA)


@pytest.fixture(scope="module")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)


def rows_of(df):
    return [(r["doc_id"], r["text"] or "") for r in df.collect()]


def test_hashed_words_match_a_plain_split():
    texts = ["a b", None, "", "  x\ty\x0b", "é B", "long" * 200_000 + " b", "b"]
    hashes, at = hash_words(pa.array(texts))
    split = [re.findall(r"[^\x20\x09-\x0D]+", (t or "").lower()) for t in texts]
    assert np.diff(at).tolist() == [len(w) for w in split]
    flat = [w for words in split for w in words]
    assert len(set(zip(flat, hashes.tolist()))) == len(set(flat)) == len(set(hashes.tolist()))


def test_languages(spark, docs, no_docs):
    rng = random.Random(5)
    vocabulary = {"en": ["the", "and", "where", "with", "this"], "de": ["der", "und", "wohin", "mit", "dieser"]}
    rows = [(i, " ".join(rng.choices(vocabulary[lang], k=12)), lang, None) for i in range(200) for lang in [("en", "de")[i % 2]]]
    model = language_id.fit(spark.createDataFrame(rows[:150], SCHEMA))
    got = language_id.identify(spark.createDataFrame(rows[150:], SCHEMA), model, keep=["doc_id", "lang"]).collect()
    assert all(r.lang_pred == r.lang and 0.5 < r.score <= 1 for r in got)
    odd = language_id.identify(docs, model, keep=["doc_id", "text", "score"]).collect()
    assert len(odd) == docs.count() and all((r.lang_pred == "und") == (not re.search("[a-zé]", (r.text or "").lower())) for r in odd)
    nothing = language_id.fit(no_docs)
    assert {r.lang_pred for r in language_id.identify(docs, nothing, keep=["doc_id"]).collect()} == {"und"}


def test_personal_data_matches_the_plain_patterns(docs):
    patterns = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+",
                "card": r"[0-9](?:[ -]?[0-9])+", "phone": r"\+[0-9][ ().0-9-]+[0-9]"}
    valid = {"email": lambda t: True, "ip": lambda t: all(int(p) < 256 for p in t.split(".")),
             "card": lambda t: 16 <= len(re.sub("[^0-9]", "", t)) <= 19 and pii.luhn(re.sub("[^0-9]", "", t)),
             "phone": lambda t: 8 <= len(re.sub("[^0-9]", "", t)) <= 15}
    rng = random.Random(3)
    texts = ["".join(rng.choices(rng.choice(["a.@1", "12.", "1 -+(", "é1.@+", "0123456789"]), k=rng.randrange(30))) for _ in range(20_000)]
    for text in [*texts, "me@mail.example.com, 10.0.0.256 or 10.0.0.25; 4111 1111 1111 1111, +1 (555) 010-9999"]:
        found = pii.find_spans(text)
        assert {k: found[k] for k in patterns} == {
            k: [m.span() for m in re.finditer(p, text) if valid[k](m.group())] for k, p in patterns.items()}
    told = pii.find_spans("IBAN: GB82 WEST 1234 5698 7654 32. See https://joe@host.example/a and https://host.example/b")
    assert [len(told[k]) for k in ("account", "url")] == [1, 1]
    assert all(r.found == [] for r in pii.find_personal_data(docs, ["doc_id"]).collect())


def test_secrets_and_phone_numbers_without_a_country_code():
    """The secrets and numbers are made up for the test."""
    cases = {'token = "0a1b2c3d4e5f"': "0a1b2c3d4e5f", "{'api_key': 'made-up-value'}": "made-up-value", "PASSWORD=notreal12345, next": "notreal12345",
             "Secret: x7Y-notreal-0 end": "x7Y-notreal-0", "the token: it was a round coin": None, "tokens = 12 and secrets": None,
             "password: unforgettable": None, "token": None, 'token = "': None}
    for text, secret in cases.items():
        assert [text[a:b] for a, b in pii.find_spans(text)["secret"]] == ([secret] if secret else []), text
    cases = {"call (555) 010-9999 now": "(555) 010-9999", "555-010-9999": "555-010-9999", "555.010.9999.": "555.010.9999", "+1 (555) 010-9999": None,
             "4111 555 010 9999": None, "555-010-99990": None, "555-010 9999": None, "x555-010-9999": None, "555 010 9999 1": None}
    for text, number in cases.items():
        assert [text[a:b] for a, b in pii.find_spans(text)["local_phone"]] == ([number] if number else []), text


def test_personal_data_columns_follow_their_rules(spark, tmp_path):
    """Counts and the checksum cover the four basic kinds; ``spans`` lists all."""
    text = 'é joe@host.example 10.0.0.1 token = "0a1b2c3d4e5f" ann@host.example'
    spark.createDataFrame([(1, text), (2, None), (2, text)], "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    got = sorted(pii.document_personal_data(spark, str(tmp_path)).collect(), key=lambda r: (r.doc_id, r.n_email))
    base = "email:2:18,email:51:67,ip:19:27"
    assert [(r.doc_id, r.n_email, r.n_ip, r.n_card, r.n_phone) for r in got] == [(1, 2, 1, 0, 0), (2, 0, 0, 0, 0), (2, 2, 1, 0, 0)]
    assert [r.base_sha256 for r in got] == [hashlib.sha256(t.encode()).hexdigest() for t in (base, "", base)]
    assert [r.spans for r in got] == [base + ",secret:37:49", "", base + ",secret:37:49"]


def test_exact_duplicates(docs, no_docs):
    got = sorted(((r.doc_id or 0, r.keep_id, r.group_size, r.kept, r.text_sha256) for r in exact_dedup.duplicate_groups(docs, bucket_texts=3).collect()))
    lower = [(i, re.sub("[A-Z]", lambda m: m[0].lower(), t)) for i, t in rows_of(docs)]
    want = []
    for i, t in lower:
        group = [j for j, u in lower if u == t]
        keep = max(j for j in group if j is not None)
        want.append((i or 0, keep, len(group), i == keep, hashlib.sha256(t.encode()).hexdigest()))
    assert got == sorted(want)
    assert exact_dedup.duplicate_groups(no_docs).count() == 0
    buckets = exact_dedup.split_buckets({0: 50, 1: 3, 9: 4}, 10, max_depth=4)
    assert sum(n for _, n, _ in buckets) == 16 and (0, 1, 4) in buckets


def brute_components(rows, words, percent):
    def shingles(text):
        w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text))
        return {tuple(w[i:i + words]) for i in range(max(1, len(w) - words + 1))} if w else set()

    sets = [(i, shingles(t)) for i, t in rows if i is not None]
    parent = {i: i for i, _ in sets}

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for k, (i, a) in enumerate(sets):
        for j, b in sets[:k]:
            if a and b and 100 * len(a & b) >= percent * len(a | b):
                x, y = sorted((root(i), root(j)))
                parent[y] = x
    return {i: root(i) for i, _ in sets}


def test_near_duplicates(spark, docs, no_docs):
    rng = random.Random(8)
    star = prose(20, 300).split()
    rows = rows_of(docs)
    for i in range(40):  # copies of one text that are near to it, but less near to each other
        copy = list(star)
        for place in rng.sample(range(300), 8 if i else 0):
            copy[place] = f"edit{i}x{place}"
        rows.append((100 + i, " ".join(copy)))
    df = spark.createDataFrame(rows, "doc_id long, text string")
    got = near_dedup.near_duplicates(df, words=3, percent=85).collect()
    assert {r.doc_id: r.component_id for r in got if r.doc_id is not None} == brute_components(rows, 3, 85)
    assert len(got) == len(rows) and near_dedup.near_duplicates(no_docs).count() == 0


def test_near_duplicates_among_many_pages_of_one_template(spark):
    """Made-up pages share most words but are not near duplicates, except for ten pairs."""
    common = prose(40, 200)
    rows = [(i, f"{common} " + " ".join(f"own{i}x{k}" for k in range(22))) for i in range(3000)]
    for i in range(10):
        kept = " ".join(f"own{i}x{k}" for k in range(9))
        rows.append((3000 + i, f"{common} {kept} " + " ".join(f"new{i}x{k}" for k in range(13))))
    df = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r.doc_id: r.component_id for r in near_dedup.near_duplicates(df, words=3, percent=85).collect()}
    assert got == {i: i % 3000 for i in range(3010)}


def test_sort_keys_of_long_texts_differ():
    for size in (10, 1_000, 300_000):
        keys = near_dedup.minhash(mix(np.arange(1, size + 1, dtype=np.uint64))) >> np.uint32(16)
        assert len(np.unique(keys)) > 90


def test_benchmark_passages(spark, docs, no_docs):
    item = prose(30, 40).split()
    changed = [w if i % 7 else "swapped" for i, w in enumerate(item)]
    texts = {1: prose(31, 50) + " " + " ".join(item) + " " + prose(32, 50), 2: prose(33, 90) + " " + " ".join(changed), 3: prose(34, 300),
             4: " ".join(item[5:25]), 5: " ".join(item[5:12]), 6: None, 7: ""}
    benchmark = spark.createDataFrame([(7, " ".join(item)), (8, "one two"), (9, None), (None, "a b c d e f")], "item_id long, text string")
    found = decontaminate.find_leaks(spark.createDataFrame(list(texts.items()), "doc_id long, text string"), benchmark).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(1, 7), (2, 7), (4, 7)}
    assert {r.doc_id: r.first_word for r in found}[1] == 50
    assert decontaminate.find_leaks(docs, benchmark).count() == decontaminate.find_leaks(no_docs, benchmark).count() == 0
    # A text of one repeated word has a seed at each place, and all of them fit.
    same = spark.createDataFrame([(1, "again " * 200_000 + prose(35, 20)), (2, "start " + "again " * 12 + "end")], "doc_id long, text string")
    item = spark.createDataFrame([(1, "again " * 13), (2, "again " * 40)], "item_id long, text string")
    assert sorted((r.doc_id, r.item_id, r.matches, r.first_word) for r in decontaminate.find_leaks(same, item).collect()) == [
        (1, 1, 13, 0), (1, 2, 13, 0), (2, 1, 12, 0), (2, 2, 12, 0)]
    # However the allowed replaced words lie in a window, a mask finds five untouched ones.
    from itertools import combinations
    for size in range(decontaminate.SHORTEST, decontaminate.WINDOW + 1):
        for lost in combinations(range(size), size - decontaminate.needed(size)):
            assert any(not set(lost) & {i + o for o in mask} for mask in decontaminate.MASKS for i in range(size - mask[-1]))


def test_packed_pieces_restore_every_text(docs, no_docs):
    path = tokenizer_path()
    rows = packing.pack(docs, path).collect()
    encode = word_encoder(path).tokenizer
    want = sorted(np.array([*encode.encode(t, add_special_tokens=False).ids, packing.END], "<u4").tobytes() for _, t in rows_of(docs))
    pieces, sequences = {}, {}
    for r in rows:
        if r.doc_id not in (None, 11):
            pieces.setdefault(r.doc_id, []).append((r.start, bytes(r.ids)))
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for joined in (b"".join(ids for _, ids in sorted(p)) for p in pieces.values()):
        assert joined in want
    assert sum(r.length for r in rows) == sum(map(len, want)) // 4
    for parts in sequences.values():
        ends = np.cumsum([n for _, n in sorted(parts)])
        assert [o for o, _ in sorted(parts)] == [0, *ends[:-1]] and ends[-1] <= 4096
    assert packing.pack(no_docs, path).count() == 0


def test_packer_keeps_all_limits():
    rng = random.Random(1)
    limits = packing.Limits(tokens=64, segments=4, loss_tokens=40)
    packer = packing.Packer(limits)
    lengths = [rng.randrange(1, 150) for _ in range(300)]
    prompts = [rng.randrange(0, n + 1) for n in lengths]
    packer.add(list(range(300)), lengths, prompts)
    done = [0] * 300
    while packer.texts:
        parts = packer.fill()
        assert parts and sum(p.length for p in parts) <= 64 and len(parts) <= 4
        assert sum(max(0, p.start + p.length - max(p.start, prompts[p.text])) for p in parts) <= 40
        for p in parts:
            assert p.start == done[p.text]
            done[p.text] += p.length
    assert done == lengths


def test_repeated_passages(docs, no_docs):
    rows = [(i, t.encode()) for i, t in rows_of(docs)]
    first = {}
    for i, body in sorted((r for r in rows if r[0] is not None), key=lambda r: r[0]):
        for p in range(len(body) - 49):
            first.setdefault(body[p:p + 50], i)
    want = []
    for i, body in rows:
        gone = np.zeros(len(body) + 1, dtype=bool)
        for p in range(len(body) - 49 if i is not None else 0):
            if first[body[p:p + 50]] < i:
                gone[p:p + 50] = True
        kept = bytes(np.frombuffer(body, np.uint8)[~gone[:-1]])
        want.append((i or 0, len(body), int(gone.sum()), int((gone[:-1] & ~np.append(False, gone[:-2])[:len(body)]).sum()), kept))
    for crowd in (repeated_passages.CROWD, 2):
        got = [(r.doc_id or 0, r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in repeated_passages.remove_repeats(docs, crowd=crowd).collect()]
        assert sorted(got) == sorted(want)
    assert repeated_passages.remove_repeats(no_docs).count() == 0


def test_rows_of_a_block_do_not_grow_with_the_owners():
    """Made-up block of random letters: at most one row per anchor, whatever the number of owners."""
    text = np.random.default_rng(5).integers(97, 123, 100_000).astype(np.uint8)
    block = pa.RecordBatch.from_pydict({"block": [0], "ids": [np.array([1]).tobytes()], "ends": [np.array([0, len(text)]).tobytes()],
                                        "texts": [repeated_passages._pack(text)]})
    anchors = len(np.unique(repeated_passages.segments(text, np.array([0, len(text)]))[0]))
    for owners in (16, 1_000_000_000):
        rows = sum(b.num_rows for b in repeated_passages.block_anchors(iter([block]), owners))
        assert rows <= min(owners, anchors)


def test_repeats_around_one_passage_of_very_many_documents():
    """Made-up segments: a shared passage, then text that only every second document repeats."""
    n = 200_000
    texts = [b"shared passage of 41 bytes, the same here%021d%c" % (i // 2, 97 + i % 2) for i in range(n)]
    size = len(texts[0])
    found = repeated_passages._pack(np.array([n]), np.full(n, 7, np.uint32), np.arange(n), np.arange(n, dtype=np.int32) * size, np.full(n, size, np.int32),
                                    b"".join(texts))
    table = pa.table({"owner": [0], "block": [0], "found": pa.array([found], pa.binary())})
    tracemalloc.start()
    ranges = np.frombuffer(repeated_passages.repeated_ranges(table)["ranges"][0].as_py(), np.int32).reshape(-1, 2)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    seen, want = set(), np.zeros(n * size, dtype=bool)
    for i, text in enumerate(texts):
        own = {text[p:p + 50]: p for p in range(size - 49)}
        for p in [p for window, p in own.items() if window in seen]:
            want[i * size + p:i * size + p + 50] = True
        seen.update(own)
    got = np.zeros(n * size, dtype=bool)
    for a, b in ranges:
        got[a:b] = True
    assert (got == want).all()
    assert peak < 1_500 * n, peak


def test_quality(spark, docs, no_docs):
    rows = [(i, prose(i, 40) if i % 2 else " ".join(w + "$$$" for w in prose(i, 40).split()), None, None) for i in range(160)]
    df = spark.createDataFrame(rows, SCHEMA)
    labels = spark.createDataFrame([(i, i % 2) for i in range(120)] + [(None, 1), (3, None)], "doc_id long, quality int")
    scored = quality.score(df, quality.fit(df, labels), keep=["doc_id"]).where("doc_id >= 120").collect()
    assert all((r.score >= 0.5) == bool(r.doc_id % 2) for r in scored)
    untrained = quality.fit(no_docs, labels)
    assert {r.score for r in quality.score(docs, untrained, keep=["doc_id"]).collect()} == {0.5}


def test_token_counts_follow_edits(docs, no_docs):
    path = tokenizer_path()
    encoder, rng = word_encoder(path), random.Random(5)

    def whole(text):
        return len(encoder.tokenizer.encode(text, add_special_tokens=False).ids)

    for _ in range(400):
        text = "".join(rng.choices(["ab", "the ", "\n", " ", "é", "'s", "1", "word "], k=rng.randrange(900)))
        parts = token_counts.segments(text)
        tree = token_counts.CountTree(text, [len(p) for p in parts], [whole(p) for p in parts])
        for _ in range(4):
            a = rng.randint(0, len(text))
            b, new = rng.randint(a, min(len(text), a + 30)), rng.choice(["", " ", "x", "re yz", "[email]"])
            tree.replace(a, b, new, encoder)
            text = text[:a] + new + text[b:]
            assert tree.tokens[1] == whole(text) and tree.chars[1] == len(text)
    edits = F.when(F.length("text") > 20, F.array(F.struct(F.lit(3).alias("start"), F.lit(9).alias("end"), F.lit("[x]").alias("new"))))
    counted = token_counts.count_tokens(docs.withColumn("edits", edits), path, keep=["doc_id", "text", "edits"])
    for r in token_counts.recount_tokens(counted, path, keep=["text", "edits", "n_tokens"]).collect():
        text = r.text or ""
        assert r.n_tokens == whole(text)
        assert r.edited_tokens == (whole(text[:3] + "[x]" + text[9:]) if r.edits else r.n_tokens)
    assert token_counts.count_tokens(no_docs, path, keep=["doc_id"]).count() == 0


def test_pipeline_keeps_clean_documents(spark):
    import corpus_pipeline
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    clean = spark.createDataFrame([(i, prose(50 + i, 80), "en", "kept") for i in range(6)] + [(90, prose(50, 80), "en", "a copy"), (91, None, None, None)], SCHEMA)
    seen = clean
    for _, stage in corpus_pipeline.STAGES[:-1]:
        seen = stage(spark, seen, folder)
        assert seen.columns == clean.columns
    assert {r.doc_id for r in seen.collect()} == {1, 2, 3, 4, 5, 90}
    packed = corpus_pipeline.STAGES[-1][1](spark, seen, folder)
    assert packed.select("doc_id").distinct().count() == 6


def test_pipeline_judges_rows_with_equal_or_no_ids_by_their_texts(spark):
    """Made-up texts, the benchmark passage included."""
    import corpus_pipeline
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    item = max((r.text for r in spark.read.parquet(f"{folder}/benchmark.parquet").select("text").collect() if r.text), key=len)
    near = prose(70, 80)
    rows = [(1, prose(71, 80)), (1, prose(72, 80)), (2, prose(72, 80)), (3, prose(73, 80)), (3, prose(73, 80)), (None, prose(74, 80)),
            (None, prose(73, 80)), (4, near), (None, near + " more"), (5, item), (5, prose(75, 80)), (None, item + " " + prose(76, 900))]
    seen = spark.createDataFrame([(i, t, "en", None) for i, t in rows], SCHEMA)
    for _, stage in corpus_pipeline.STAGES[1:-1]:
        seen = stage(spark, seen, folder)
    want = [rows[k] for k in (0, 2, 3, 5, 7, 10)]
    assert sorted(rows_of(seen), key=str) == sorted(want, key=str)


def test_short_texts_fill_their_sequences(spark):
    """Texts of a few tokens: what is left at the end of each of the two tasks goes into ever smaller powers of two, the rest is full."""
    df = spark.createDataFrame([(i, f"word {i % 7}") for i in range(30_000)], "doc_id long, text string").repartition(2)
    rows = packing.pack(df, tokenizer_path()).groupBy("sequence_id").agg(F.sum("length").alias("tokens")).collect()
    padding = sum(4096 - r.tokens for r in rows if r.tokens & (r.tokens - 1))
    assert padding < 0.01 * sum(r.tokens for r in rows)
    assert sum(r.tokens < 4096 for r in rows) <= 2 * 12


def test_remembered_words_stay_bounded(monkeypatch):
    encoder = word_encoder(tokenizer_path())
    monkeypatch.setattr("cardledger.llm.tokens.REMEMBERED_BYTES", 2000)
    texts = [f"word{i} stone{i % 9}".encode() for i in range(500)]
    encoded = [encoder.encode(t) for t in texts]
    assert encoder.held < 2100 and len(encoder) < 300
    encoder.make_room()
    assert encoder.held == sum(len(w) + len(ids) for w, ids in encoder.items())
    assert [encoder.encode(t) for t in texts] == encoded
