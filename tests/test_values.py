"""Value checks, record splitting and extracts on odd values; all values are made up."""

from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from cardledger import jobs
from cardledger.functions.conform import amount, digits, strict_date
from cardledger.functions.parsing import dialect_columns, split_record
from cardledger.operators.audits import ledger_integrity
from cardledger.operators.keys import distinct_numbers
from cardledger.schema import LEDGER_SCHEMAS
from cardledger.sources.tables import Ledger
from tests.brute import Model


def test_amounts(spark):
    want = {"1.00499999999999999999": "1.00", "1.005": "1.01", "-1.005": "-1.01", "0e50": "0.00", "1e3": "1000.00", "12345e-3": "12.35",
            "4.9e-3": "0.00", "1e17": None, "1e-999999999999": "0.00", "0e999999999999": "0.00", "1e999999999999": None, " 1.5 ": "1.50",
            "9999999999999999.99": "9999999999999999.99", "9999999999999999.995": None, "1,234.50": None, "1e": None, "": None}
    df = spark.createDataFrame([(v,) for v in want], "v string").select("v", amount(F.col("v")).cast("string").alias("a"))
    assert {r.v: r.a for r in df.collect()} == want


def test_ids_and_dates_end_where_the_value_ends(spark):
    df = spark.createDataFrame([("123\n", "2020-01-01\n"), ("123", "2020-01-01")], "id string, day string")
    got = df.select(digits(F.col("id"), 18).alias("a"), strict_date(F.col("day")).isNotNull().alias("b")).collect()
    assert [tuple(r) for r in got] == [(False, False), (True, True)]


def test_quoted_and_plain_records_split_alike(spark):
    # Made-up records; ~ stands for the delimiter.
    want = {'"a"~"b"': ["a", "b"], '""~""~""': ["", "", ""], '"a~b"~"c"': ["a~b", "c"], '"a""b"~"c"': ['a"b', "c"], '"a"~"b"~c"~"d"': ["a", "b", 'c"', "d"],
            '"a"~b~"c"': ["a", "b", "c"], '"~"~"': ["~", ""], '"': [""], '""': [""], 'a"b~c': ['a"b', "c"], 'a~"b~c"': ["a", "b~c"], "a~~": ["a", "", ""]}
    rows = [(t.replace("~", d), d, '"', [f.replace("~", d) for f in w]) for t, w in want.items() for d in ",|\t\\.^a1é" if d not in "ab" or "a" not in t]
    df = spark.createDataFrame(rows, "t string, delimiter string, quote string, want array<string>")
    df = df.select("*", *dialect_columns(F.col("delimiter"), F.col("quote"))).withColumn("got", split_record(F.col("t"), F.col("quote")))
    assert [r.t for r in df.collect() if r.got != r.want] == []
    # Java compiles no pattern for these.
    assert {r[0] for r in df.where("delimiter IN (',', '|')").select("_split_re").distinct().collect()} == {",", "\\|"}


def test_unterminated_quotes(spark):
    want = {'a,"bc,': ["a", "bc,"], '"a""b",': ['a"b', ""], ",": ["", ""], '"a,b"c,d': ["a,bc", "d"], '"': [""], 'x"y,z': ['x"y', "z"]}
    df = spark.createDataFrame([(t, ",", '"') for t in want], "t string, delimiter string, quote string")
    df = df.select("*", *dialect_columns(F.col("delimiter"), F.col("quote")))
    assert {r.t: r.f for r in df.select("t", split_record(F.col("t"), F.col("quote")).alias("f")).collect()} == want


def test_integrity_counts_each_batch_once(spark):
    import datetime as dt
    day = dt.date(2020, 1, 1)
    tables = {"merchants": [(1, "5", "A"), (1, "6", "B")], "batches": [(1, "wrong", 1, "7", day), (2, "6_8_2020-01-01", 1, "8", day)],
              "transactions": []}
    ledger = Ledger(*[spark.createDataFrame(rows, LEDGER_SCHEMAS[t]) for t, rows in tables.items()])
    found = {r.check: r.violations for r in ledger_integrity(ledger).collect() if r.violations}
    assert found == {"bad_batch_key": 1, "dup_merchant_id": 1}


@pytest.fixture(scope="module")
def model(tiny_dir):
    return Model(tiny_dir)


def test_mapped_and_extracted_records(spark, tiny_dir, model):
    records = {(f["file_id"], no): (rec, c) for f in model.files for no, _, rec, c in model.records(f) or []}
    mapped = {(r.file_id, r.record_no): r.asDict() for r in jobs.map_columns(spark, tiny_dir).collect()}
    assert {k: {f: v[f] for f in records[k][0]} for k, v in mapped.items()} == {k: rec for k, (rec, _) in records.items()}
    valid = {k: c for k, (_, c) in records.items() if c["reason"] is None}
    facts = {(r.file_id, r.record_no): (r.batch_key, r.amount) for r in jobs.extract_transactions(spark, tiny_dir).collect()}
    assert facts == {k: (f"{c['mid']}_{c['batch_ref_num']}_{c['batch_date']}", c["amount"]) for k, c in valid.items()}
    names, seen, batches = {}, Counter(), defaultdict(list)
    for (file_id, no), c in sorted(valid.items()):
        names[file_id, c["mid"]] = c["name"]
        seen[file_id, c["mid"]] += 1
        batches[file_id, c["mid"], c["batch_ref_num"], c["batch_date"]].append(no)
    assert {(r.file_id, r.mid): (r.name, r.records) for r in jobs.extract_merchants(spark, tiny_dir).collect()} == {
        k: (v, seen[k]) for k, v in names.items()}
    assert {(r.file_id, r.mid, r.batch_ref_num, r.batch_date): (r.first_record, r.records) for r in jobs.extract_batches(spark, tiny_dir).collect()} == {
        k: (min(v), len(v)) for k, v in batches.items()}


def test_sender_reports(spark, tiny_dir, model):
    result, _, _ = model.backlog()
    files, rejects = defaultdict(lambda: [0, 0, 0, 0]), Counter()
    for f in model.files:
        key, own = (f["sender"], f["received_at"].strftime("%Y-%m")), result[f["file_id"]]
        counts = own["counts"] if own else {"rows_read": 0, "rows_loaded": 0}
        for k, v in enumerate((1, own is None, counts["rows_read"], counts["rows_loaded"])):
            files[key][k] += v
        for _, reason, _ in own["rejects"] if own else []:
            rejects[(*key, reason)] += 1
    assert {(r.sender, r.month): [r.files, r.failed_files, r.rows_read, r.rows_loaded] for r in jobs.sender_volume(spark, tiny_dir).collect()} == files
    assert {(r.sender, r.month, r.reason): r.rejects for r in jobs.reject_summary(spark, tiny_dir).collect()} == rejects


def test_distinct_numbers(spark):
    rows = [("a", n) for n in (0, 1, 1, 63, 64, 64, 2 ** 40, -1, -1, None)] + [("b", None)]
    got = distinct_numbers(spark.createDataFrame(rows, "k string, n bigint"), "n", "k").collect()
    assert {r.k: r.distinct for r in got} == {"a": 6, "b": 0}
