"""A plain-Python model of the import rules, used as a brute-force check.

It parses every record with Python's ``csv`` module and imports files one
at a time with dictionaries, exactly as a single-threaded importer would.
"""

from __future__ import annotations

import csv
import datetime as dt
import json
import re
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

import pyarrow.parquet as pq

FIELDS = ["mid", "dba", "batch_date", "batch_ref_num", "trans_date", "trans_type", "trans_card_type",
          "trans_card_num", "trans_amount"]
DEFAULT = {"mid": "Merchant ID", "dba": "Merchant Name", "batch_date": "Batch Date",
           "batch_ref_num": "Batch Reference Number", "trans_date": "Transaction Date",
           "trans_type": "Transaction Type", "trans_card_type": "Transaction Card Type",
           "trans_card_num": "Transaction Card Number", "trans_amount": "Transaction Amount"}
WS = " \t\n\x0b\f\r"
AMOUNT = re.compile(r"[ \t\n\x0b\f\r]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[ \t\n\x0b\f\r]*")


def split(text, delimiter, quote):
    if text == "":
        return [""]
    return next(csv.reader([text], delimiter=delimiter, quotechar=quote, doublequote=True, strict=False))


def date(s):
    if not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", s) or s.startswith("0000"):
        return None
    try:
        return dt.date.fromisoformat(s)
    except ValueError:
        return None


def amount(s):
    if not AMOUNT.fullmatch(s):
        return None
    try:
        v = Decimal(s.strip(WS)).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
    except InvalidOperation:
        return None
    return v if abs(v) < Decimal(10) ** 16 else None


def member(s, members):
    key = s.rstrip(" ").lower()
    for m in members:
        if key == m.lower():
            return m
    return ""


def conform(rec):
    if not re.fullmatch(r"[0-9]{1,18}", rec["mid"]):
        return {"reason": "bad_mid"}
    if not re.fullmatch(r"[0-9]{1,24}", rec["batch_ref_num"]):
        return {"reason": "bad_batch_ref"}
    if date(rec["batch_date"]) is None:
        return {"reason": "bad_batch_date"}
    if amount(rec["trans_amount"]) is None:
        return {"reason": "bad_amount"}
    return {"reason": None, "mid": rec["mid"], "name": rec["dba"][:100], "batch_ref_num": rec["batch_ref_num"],
            "batch_date": date(rec["batch_date"]), "transaction_date": date(rec["trans_date"]),
            "type": member(rec["trans_type"], ("Sale", "Refund")),
            "card_type": member(rec["trans_card_type"], ("VI", "DC", "AX", "MC")),
            "card_number": rec["trans_card_num"][:20], "amount": amount(rec["trans_amount"])}


class Model:
    def __init__(self, folder):
        files = pq.read_table(f"{folder}/report_files.parquet").to_pylist()
        lines = pq.read_table(f"{folder}/report_lines.parquet").to_pylist()
        self.files = sorted(files, key=lambda f: (f["received_at"], f["file_id"]))
        self.lines = {}
        for row in lines:
            self.lines.setdefault(row["file_id"], {})[row["record_no"]] = row["text"]
        self.merchants = {m["ext_merchant_id"]: m for m in pq.read_table(f"{folder}/ledger_merchants.parquet").to_pylist()}
        by_id = {m["id"]: m["ext_merchant_id"] for m in self.merchants.values()}
        self.pairs = {}
        for b in pq.read_table(f"{folder}/ledger_batches.parquet").to_pylist():
            self.pairs.setdefault((b["batch_ref_num"], b["batch_date"]), by_id.get(b["merchant_id"]))

    def header(self, f):
        text = self.lines.get(f["file_id"], {}).get(0, "")
        if text.startswith("﻿"):
            text = text[1:]
        header = split(text, f["delimiter"], f["quote"])
        mapping = json.loads(f["mapping_json"]) if f["mapping_json"] is not None else DEFAULT
        pos = {}
        for field in FIELDS:
            h = mapping.get(field)
            pos[field] = header.index(h) if h is not None and h in header else None
        missing = sorted(k for k, v in pos.items() if v is None)
        dupes = sorted({h for h in header if header.count(h) > 1})
        return header, pos, missing, dupes

    def records(self, f):
        header, pos, missing, _ = self.header(f)
        if missing:
            return None
        out = []
        for no in sorted(self.lines.get(f["file_id"], {})):
            text = self.lines[f["file_id"]][no]
            if no == 0 or text == "":
                continue
            fields = split(text, f["delimiter"], f["quote"])
            rec = {k: (fields[p] if p < len(fields) else "") for k, p in pos.items()}
            out.append((no, text, rec, conform(rec)))
        return out

    def backlog(self):
        """Import all files in order; per file counts, rejects, loaded rows and new merchant names."""
        pairs = dict(self.pairs)
        merchants = {k: v["name"] for k, v in self.merchants.items()}
        result = {}
        for f in self.files:
            recs = self.records(f)
            if recs is None:
                result[f["file_id"]] = None
                continue
            counts = {"rows_read": 0, "rows_loaded": 0, "bad_mid": 0, "bad_batch_ref": 0, "bad_batch_date": 0,
                      "bad_amount": 0, "batch_conflict": 0}
            rejects, loaded, names = [], [], {}
            for no, text, rec, c in recs:
                counts["rows_read"] += 1
                if c["reason"]:
                    counts[c["reason"]] += 1
                    rejects.append((no, c["reason"], text))
                    continue
                names[c["mid"]] = c["name"]
            for mid, name in names.items():
                merchants.setdefault(mid, name)
            for no, text, rec, c in recs:
                if c["reason"]:
                    continue
                owner = pairs.setdefault((c["batch_ref_num"], c["batch_date"]), c["mid"])
                if owner != c["mid"]:
                    counts["batch_conflict"] += 1
                    rejects.append((no, "batch_conflict", text))
                else:
                    counts["rows_loaded"] += 1
                    loaded.append((no, c))
            result[f["file_id"]] = {"counts": counts, "rejects": rejects, "loaded": loaded}
        return result, merchants, pairs
