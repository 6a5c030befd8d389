"""Audits on small ledgers built by the test (all values made up)."""

import datetime as dt
from decimal import Decimal

from cardledger.operators import audits
from cardledger.schema import BATCHES_SCHEMA, MERCHANTS_SCHEMA, TRANSACTIONS_SCHEMA
from cardledger.sources.tables import Ledger


def ledger(spark, txns):
    m = spark.createDataFrame([(1, "001", "Alpha")], MERCHANTS_SCHEMA)
    b = spark.createDataFrame([(1, "001_100_2020-03-01", 1, "100", dt.date(2020, 3, 1))], BATCHES_SCHEMA)
    t = spark.createDataFrame(txns, TRANSACTIONS_SCHEMA)
    return Ledger(m, b, t)


def row(i, imp, card="****1", amount="1.00", day=dt.date(2020, 3, 1)):
    return (i, 1, day, "Sale", "VI", card, Decimal(amount), imp)


def test_reloaded_imports(spark):
    txns = [
        row(1, "a"), row(2, "a"), row(3, "a", card="****2"),          # import a
        row(4, "b"), row(5, "b", card="****2"), row(6, "b"),          # same multiset as a, other order
        row(7, "c"), row(8, "c", card="****2"), row(9, "c", card="****2"),  # same rows, other multiplicities
        row(10, "d", day=None), row(11, "d"),                          # NULL date
        row(12, "e", day=None), row(13, "e"),                          # repeats d
        row(14, "f"), row(15, "f"), row(16, "f", card="****2"),       # repeats a again
    ]
    got = sorted(tuple(r) for r in audits.reloaded_imports(ledger(spark, txns)).collect())
    assert got == [("b", "a", 3), ("e", "d", 2), ("f", "a", 3)]


def test_duplicate_transactions_null_dates_equal(spark):
    txns = [row(1, "a", day=None), row(2, "a", day=None), row(3, "a"), row(4, "b", day=None)]
    got = [tuple(r) for r in audits.duplicate_transactions(ledger(spark, txns)).collect()]
    assert len(got) == 1 and got[0][-2:] == (2, 1)
