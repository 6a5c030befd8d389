"""Raw delimited files on disk import like the same records given as tables."""

import os
import tempfile

import pytest

from cardledger.operators import mapping
from cardledger.plans import ingest
from cardledger.sources.files import read_report_files
from cardledger.sources.stored_ledger import StoredLedger
from tests.fixtures import F1


def write(lines, name="report.csv", newline="\n", bom=False):
    folder = tempfile.mkdtemp(prefix="reports-")
    path = os.path.join(folder, name)
    with open(path, "w", encoding="utf-8", newline="") as fh:
        fh.write(("﻿" if bom else "") + newline.join(lines) + newline)
    return path


def test_multiline_records_bom_and_crlf(spark):
    # A made-up file: a quoted name with a line break, a blank line, Windows line ends and a byte-order mark.
    lines = F1[:2] + ['2020-03-01,001,7.25,"two\nlines",Alpha,100,MC,2020-03-01,Sale,****0002', ""] + F1[2:4]
    path = write(lines, newline="\r\n", bom=True)
    rep = read_report_files(spark, path)
    recs = sorted((r.record_no, r.text) for r in rep.lines.collect())
    assert [n for n, _ in recs] == list(range(5))
    assert any("two\nlines" in t for _, t in recs)
    checked = mapping.header_check(rep).collect()
    assert checked[0].status == "ok"


def test_file_import_matches_f1(spark):
    path = write(F1)
    rep = read_report_files(spark, path)
    store = StoredLedger(spark, tempfile.mkdtemp(prefix="ledger-") + "/s")
    ingest.create_ledger(store)
    file_id = rep.files.first().file_id
    out = ingest.import_report(store, rep, file_id).first()
    assert (out.rows_read, out.rows_loaded) == (8, 8)
    led = store.read()
    assert (led.merchants.count(), led.batches.count(), led.transactions.count()) == (3, 5, 8)


def test_semicolon_and_single_quote(spark):
    lines = [line.replace(",", ";").replace('"', "'") for line in F1]
    rep = read_report_files(spark, write(lines), delimiter=";", quote="'")
    counts = mapping.conform_types(rep).where("reason IS NULL").count()
    assert counts == 8


def test_missing_file_is_an_error(spark):
    with pytest.raises(Exception):
        read_report_files(spark, os.path.join(tempfile.mkdtemp(), "absent.csv"))


def test_apostrophes_in_unquoted_names(spark):
    lines = [line.replace('"', "'") for line in F1[:4]] + ["2020-03-01,8,3.00,,O'Brien,101,VI,2020-03-01,Sale,****0001"] + F1[4:5]
    rep = read_report_files(spark, write(lines), quote="'")
    names = [r.name for r in mapping.conform_types(rep).where("reason IS NULL").collect()]
    assert len(names) == 5 and "O'Brien" in names


def test_many_records_keep_their_order(spark):
    # Made-up records; every third one has a quoted name with a line break.
    body = [f'2020-03-01,{i + 1},1.00,"n{i}{chr(10) + "x" if i % 3 == 0 else ""}",Name,100,VI,2020-03-01,Sale,****0001' for i in range(1500)]
    rep = read_report_files(spark, write([F1[0]] + body))
    got = [r.mid for r in mapping.conform_types(rep).orderBy("record_no").collect()]
    assert got == [str(i + 1) for i in range(1500)]
