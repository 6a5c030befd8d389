"""The Spark jobs agree with a plain-Python importer on the small data set."""

from decimal import Decimal

import pyarrow.parquet as pq
import pytest

from cardledger import jobs
from tests.brute import Model, split


@pytest.fixture(scope="module")
def model(small_dir):
    return Model(small_dir)


@pytest.fixture(scope="module")
def backlog(model):
    return model.backlog()


def test_scan_report_matches_csv_module(spark, small_dir, model):
    got = {}
    for r in jobs.scan_report(spark, small_dir).collect():
        got.setdefault((r.file_id, r.record_no), {})[r.position] = r.value
    want = {}
    for f in model.files:
        for no, text in model.lines.get(f["file_id"], {}).items():
            if no == 0 or text == "":
                continue
            want[(f["file_id"], no)] = dict(enumerate(split(text, f["delimiter"], f["quote"]), start=1))
    assert got == want


def test_header_check(spark, small_dir, model):
    got = {r.file_id: (r.status, list(r.missing_fields), list(r.duplicate_headers))
           for r in jobs.header_check(spark, small_dir).collect()}
    want = {}
    for f in model.files:
        _, _, missing, dupes = model.header(f)
        want[f["file_id"]] = ("failed" if missing else "ok", missing, dupes)
    assert got == want


def test_conform_types(spark, small_dir, model):
    got = {(r.file_id, r.record_no): r.asDict() for r in jobs.conform_types(spark, small_dir).collect()}
    want = {}
    for f in model.files:
        recs = model.records(f)
        for no, _, _, c in recs or []:
            want[(f["file_id"], no)] = c
    assert set(got) == set(want)
    for key, c in want.items():
        g = got[key]
        assert g["reason"] == c["reason"], key
        if c["reason"] is None:
            for col in ("mid", "name", "batch_ref_num", "batch_date", "transaction_date", "type", "card_type",
                        "card_number", "amount"):
                assert g[col] == c[col], (key, col)


def test_import_counts(spark, small_dir, backlog):
    result, _, _ = backlog
    got = {r.file_id: r.asDict() for r in jobs.import_counts(spark, small_dir).collect()}
    want = {k: v["counts"] for k, v in result.items() if v is not None}
    assert set(got) == set(want)
    for k, counts in want.items():
        for col, n in counts.items():
            assert got[k][col] == n, (k, col)


def test_rejected_rows(spark, small_dir, backlog):
    result, _, _ = backlog
    got = sorted((r.file_id, r.record_no, r.reason, r.text) for r in jobs.rejected_rows(spark, small_dir).collect())
    want = sorted((k, no, reason, text) for k, v in result.items() if v for no, reason, text in v["rejects"])
    assert got == want


def test_merge_merchants(spark, small_dir, backlog, model):
    _, merchants, _ = backlog
    rows = jobs.merge_merchants(spark, small_dir).collect()
    assert {r.ext_merchant_id: r.name for r in rows} == merchants
    ids = [r.id for r in rows]
    assert len(ids) == len(set(ids))
    stored = {m["ext_merchant_id"]: m["id"] for m in model.merchants.values()}
    assert all(r.id == stored[r.ext_merchant_id] for r in rows if r.ext_merchant_id in stored)


def test_merge_batches(spark, small_dir, backlog):
    _, _, pairs = backlog
    rows = jobs.merge_batches(spark, small_dir).collect()
    assert {(r.batch_ref_num, r.batch_date): r.ext_merchant_id for r in rows} == pairs
    assert len({r.id for r in rows}) == len(rows)


def test_append_transactions_total(spark, small_dir, backlog):
    result, _, _ = backlog
    loaded = [c for v in result.values() if v for _, c in v["loaded"]]
    df = jobs.append_transactions(spark, small_dir)
    new = df.where("import_id like 'rpt-%'").collect()
    assert len(new) == len(loaded)
    assert sum(r.amount for r in new) == sum((c["amount"] for c in loaded), Decimal(0))


def _valid(model):
    for f in model.files:
        for no, text, rec, c in model.records(f) or []:
            if c["reason"] is None:
                yield f, no, c


def test_batch_conflicts(spark, small_dir, model):
    stored = dict(model.pairs)
    owners = dict(stored)
    lost = {}
    for f, no, c in _valid(model):
        pair = (c["batch_ref_num"], c["batch_date"])
        owner = owners.setdefault(pair, c["mid"])
        if owner != c["mid"]:
            k = (*pair, c["mid"])
            lost[k] = lost.get(k, 0) + 1
    want = {k: (owners[k[:2]], n, k[:2] in stored) for k, n in lost.items()}
    got = {(r.batch_ref_num, r.batch_date, r.mid): (r.owner_mid, r.lost_records, r.stored)
           for r in jobs.batch_conflicts(spark, small_dir).collect()}
    assert got == want


def test_merchant_name_drift(spark, small_dir, model, backlog):
    _, kept, _ = backlog
    seen = {}
    for f, no, c in _valid(model):
        seen[(c["mid"], c["name"])] = seen.get((c["mid"], c["name"]), 0) + 1

    def fold(s):
        return " ".join(s.split()).casefold()

    want = {(m, n): (kept[m], k, fold(n) == fold(kept[m])) for (m, n), k in seen.items() if n != kept[m]}
    got = {(r.mid, r.name): (r.kept_name, r.records, r.cosmetic)
           for r in jobs.merchant_name_drift(spark, small_dir).collect()}
    assert got == want


def test_late_batches(spark, small_dir, model):
    want = {}
    for f, no, c in _valid(model):
        late = (f["received_at"].date() - c["batch_date"]).days
        if late > 30:
            k = (f["file_id"], c["mid"], c["batch_ref_num"], c["batch_date"])
            want[k] = (late, want.get(k, (0, 0))[1] + 1)
    got = {(r.file_id, r.mid, r.batch_ref_num, r.batch_date): (r.days_late, r.records)
           for r in jobs.late_batches(spark, small_dir).collect()}
    assert got == want


def test_file_shape_audit(spark, small_dir, model):
    want = {}
    for f in model.files:
        header, _, _, _ = model.header(f)
        lines = model.lines.get(f["file_id"], {})
        recs = [t for n, t in lines.items() if n > 0]
        widths = [len(split(t, f["delimiter"], f["quote"])) for t in recs if t != ""]
        want[f["file_id"]] = (len(recs), sum(t == "" for t in recs), sum(w < len(header) for w in widths),
                              sum(w > len(header) for w in widths),
                              sum(("\n" in t or "\r" in t) for t in recs), lines.get(0, "").startswith("﻿"))
    got = {r.file_id: (r.records, r.blank_records, r.short_records, r.long_records, r.multiline_records,
                       r.has_bom) for r in jobs.file_shape_audit(spark, small_dir).collect()}
    assert got == want


def test_resent_files(spark, small_dir, model):
    first, want = {}, {}
    for f in model.files:
        lines = model.lines.get(f["file_id"], {})
        content = tuple(lines[k] for k in sorted(lines))
        if content in first:
            want[f["file_id"]] = (first[content], len(content))
        else:
            first[content] = f["file_id"]
    got = {r.file_id: (r.original_file_id, r.records) for r in jobs.resent_files(spark, small_dir).collect()}
    assert got == want


def test_import_report_each_file_alone(spark, small_dir, model):
    want = {}
    for f in model.files:
        recs = model.records(f)
        if recs is None:
            continue
        pairs, read, loaded = dict(model.pairs), 0, 0
        for no, text, rec, c in recs:
            read += 1
            if c["reason"] is None and pairs.setdefault((c["batch_ref_num"], c["batch_date"]), c["mid"]) == c["mid"]:
                loaded += 1
        want[f["file_id"]] = (read, loaded, read - loaded)
    rows = jobs.import_report(spark, small_dir).collect()
    assert {r.file_id: (r.rows_read, r.rows_loaded, r.rows_rejected) for r in rows} == want
    assert len({r.import_id for r in rows}) == len(rows)


def test_assign_ids_are_gap_free_in_ext_id_order(spark, small_dir, model, backlog):
    _, merchants, _ = backlog
    new = sorted(m for m in merchants if m not in model.merchants)
    top = max(m["id"] for m in model.merchants.values())
    got = {r.ext_merchant_id: r.id for r in jobs.assign_ids(spark, small_dir).collect()}
    assert got == {m: top + 1 + i for i, m in enumerate(new)}


def test_resolve_batch_ids(spark, small_dir, backlog):
    result, _, _ = backlog
    rows = jobs.resolve_batch_ids(spark, small_dir).collect()
    loaded = {(k, no): (c["batch_ref_num"], c["batch_date"]) for k, v in result.items() if v
              for no, c in v["loaded"]}
    assert {(r.file_id, r.record_no): (r.batch_ref_num, r.batch_date) for r in rows} == loaded
    by_pair = {}
    for r in rows:
        by_pair.setdefault((r.batch_ref_num, r.batch_date), set()).add(r.batch_id)
    assert all(len(ids) == 1 for ids in by_pair.values())


def test_import_folder_counts_match_sequential(spark, tiny_dir):
    small = Model(tiny_dir)
    result, _, _ = small.backlog()
    got = {r.file_id: (r.status, r.rows_read, r.rows_loaded, r.rows_rejected)
           for r in jobs.import_folder(spark, tiny_dir).collect()}
    want = {}
    for k, v in result.items():
        if v is None:
            want[k] = ("failed", 0, 0, 0)
        else:
            c = v["counts"]
            want[k] = ("loaded", c["rows_read"], c["rows_loaded"], c["rows_read"] - c["rows_loaded"])
    assert got == want


def test_resolve_merchant_ids(spark, small_dir, model, backlog):
    _, merchants, pairs = backlog
    ids = {r.ext_merchant_id: r.id for r in jobs.merge_merchants(spark, small_dir).collect()}
    want = {f"{mid}_{ref}_{day}": ids[mid] for (ref, day), mid in pairs.items() if (ref, day) not in model.pairs}
    got = jobs.resolve_merchant_ids(spark, small_dir).collect()
    assert len(got) == len(want) and {r.batch_id: r.merchant_id for r in got} == want
    assert set(ids) == set(merchants)


def test_late_corrections(spark, small_dir, model, backlog):
    """Every statement month by month, once with and once without the transactions that came after it closed."""
    loaded, _, _ = backlog
    stored = {b["id"]: b for b in pq.read_table(f"{small_dir}/ledger_batches.parquet").to_pylist()}
    mids = {m["id"]: m["ext_merchant_id"] for m in model.merchants.values()}
    rows = [(mids[stored[t["batch_id"]]["merchant_id"]], f"{stored[t['batch_id']]['batch_date']:%Y-%m}", "", t["amount"])
            for t in pq.read_table(f"{small_dir}/ledger_txns.parquet").to_pylist()]
    for f in model.files:
        for _, c in (loaded[f["file_id"]] or {"loaded": []})["loaded"]:
            rows.append((c["mid"], f"{c['batch_date']:%Y-%m}", f"{f['received_at']:%Y-%m}", c["amount"]))
    of = {}
    for mid, month, arrived, amount in rows:
        of.setdefault(mid, []).append((month, arrived, amount))
    want = {}
    for mid, own in of.items():
        for month in {m for m, _, _ in own}:
            upto = [(arrived, amount) for m, arrived, amount in own if m <= month]
            late = [amount for arrived, amount in upto if arrived > month]
            if late:
                total = sum(amount for _, amount in upto)
                want[mid, month] = (len(late), total - sum(late), total)
    got = {(r.ext_merchant_id, r.month): (r.late_transactions, r.balance_before, r.balance_after) for r in jobs.late_corrections(spark, small_dir).collect()}
    assert got == want and want


def test_refund_backlog_and_settlement_gaps(spark, small_dir, model):
    batches = {b["id"]: b for b in pq.read_table(f"{small_dir}/ledger_batches.parquet").to_pylist()}
    mids = {m["id"]: m["ext_merchant_id"] for m in model.merchants.values()}
    rows = [t | {"mid": mids[batches[t["batch_id"]]["merchant_id"]], "on": batches[t["batch_id"]]["batch_date"]}
            for t in pq.read_table(f"{small_dir}/ledger_txns.parquet").to_pylist()]
    sales, want, settled = {}, {}, {}
    for t in rows:
        settled.setdefault(t["mid"], set()).add(t["on"])
        if t["type"] == "Sale" and t["card_number"] and t["transaction_date"]:
            sales.setdefault((t["mid"], t["card_number"]), []).append((t["transaction_date"], t["amount"]))
    for t in rows:
        if t["type"] == "Refund" and t["amount"] < 0:
            day, fitting = t["transaction_date"], sales.get((t["mid"], t["card_number"]), [])
            if not day or not any(d <= day and a >= -t["amount"] for d, a in fitting):
                n, total = want.get((t["mid"], f"{t['on']:%Y-%m}"), (0, 0))
                want[t["mid"], f"{t['on']:%Y-%m}"] = (n + 1, total + t["amount"])
    assert {(r.ext_merchant_id, r.month): (r.refunds, r.total) for r in jobs.refund_backlog(spark, small_dir).collect()} == want

    last, gaps = max(max(days) for days in settled.values()), set()
    for mid, days in settled.items():
        days = [*sorted(days), None]
        gaps |= {(mid, a, b, (b - a).days - 1 if b else (last - a).days) for a, b in zip(days, days[1:])}
    assert {tuple(r) for r in jobs.settlement_gaps(spark, small_dir).collect()} == {g for g in gaps if g[3] > 30}
