"""Small report files built by the tests. All names, ids and amounts are made up."""

from __future__ import annotations

import datetime as dt
import json

HEADER_F1 = ("Batch Date,Merchant ID,Transaction Amount,Note,Merchant Name,Batch Reference Number,"
             "Transaction Card Type,Transaction Date,Transaction Type,Transaction Card Number")
F1 = [
    HEADER_F1,
    "2020-03-01,001,10.00,range start,Alpha,100,VI,2020-02-28,Sale,****0001",
    "2020-03-01,001,10.00,duplicate,Alpha,100,VI,2020-02-28,Sale,****0001",
    "2020-03-01,001,-4.50,refund,Alpha,100,VI,2020-02-29,Refund,****0001",
    "2020-03-01,001,7.25,,Alpha,100,MC,2020-03-01,Sale,****0002",
    '2020-03-10,001,1.00,range end and rename,"Alpha ""A"", Ltd",100,AX,2020-03-10,Sale,****0003',
    "2020-03-05,999999999999999999,500.00,widest keys,Beta,999999999999999999999999,DC,2020-03-05,Sale,****0004",
    "2020-03-11,999999999999999999,900.00,batch out of range,Beta,200,VI,2020-03-09,Sale,****0005",
    "2020-03-05,1,30.00,not merchant 001,Gamma,300,MC,2020-03-04,Sale,****0006",
]
F2 = [
    ("Merchant ID,Merchant Name,Batch Date,Batch Reference Number,Transaction Date,Transaction Type,"
     "Transaction Card Type,Transaction Card Number,Transaction Amount"),
    "001,Renamed,2020-03-01,100,2020-03-01,Sale,VI,****0007,2.00",
    "2,Delta,2020-03-05,300,2020-03-05,Sale,VI,****0008,40.00",
    "4,Epsilon,2020-03-06,400,2020-03-06,Sale,MC,****0009,5.00",
    "3,Zeta,2020-03-06,400,2020-03-06,Sale,MC,****0010,6.00",
]
# One record per bad or odd value, on top of a valid row (made-up values).
F3_BASE = {"Merchant ID": "77", "Merchant Name": "Odd", "Batch Date": "2018-05-05",
           "Batch Reference Number": "55", "Transaction Date": "2018-05-05", "Transaction Type": "Sale",
           "Transaction Card Type": "VI", "Transaction Card Number": "****9999", "Transaction Amount": "1.00"}
F3_CHANGES = [
    ("Merchant ID", "", "bad_mid"), ("Merchant ID", "12a", "bad_mid"), ("Merchant ID", "1" * 19, "bad_mid"),
    ("Batch Reference Number", "", "bad_batch_ref"), ("Batch Reference Number", "1_2", "bad_batch_ref"),
    ("Batch Reference Number", "1" * 25, "bad_batch_ref"),
    ("Batch Date", "2018-02-30", "bad_batch_date"), ("Batch Date", "2018-5-5", "bad_batch_date"),
    ("Batch Date", "0000-00-00", "bad_batch_date"),
    ("Transaction Amount", "", "bad_amount"), ("Transaction Amount", "12abc", "bad_amount"),
    ("Transaction Amount", '"1,234.50"', "bad_amount"), ("Transaction Amount", "9" * 17, "bad_amount"),
    ("Transaction Amount", "1.005", None), ("Transaction Amount", "-1.005", None),
    ("Transaction Amount", "1e3", None), ("Transaction Date", "2018-02-30", None),
    ("Transaction Type", "sale", None), ("Transaction Type", "Void", None),
    ("Transaction Card Type", "vi ", None), ("Transaction Card Type", "JC", None),
    ("Merchant Name", "N" * 101, None), ("Transaction Card Number", "C" * 21, None),
]


def f3_lines() -> list[str]:
    cols = list(F3_BASE)
    out = [",".join(cols)]
    for col, value, _ in F3_CHANGES:
        row = dict(F3_BASE)
        row[col] = value
        out.append(",".join(row[c] for c in cols))
    return out


def report_tables(spark, files: list[tuple[str, list[str]]], delimiter: str = ",", quote: str = '"',
                  mapping: dict | None = None, start: dt.datetime = dt.datetime(2020, 4, 1)):
    """report_files / report_lines DataFrames for ``files`` = [(file_id, lines)], received in list order."""
    f_rows, l_rows = [], []
    for k, (file_id, lines) in enumerate(files):
        f_rows.append((file_id, start + dt.timedelta(hours=k), "sender-a", delimiter, quote,
                       json.dumps(mapping) if mapping else None))
        l_rows += [(file_id, i, text) for i, text in enumerate(lines)]
    files_df = spark.createDataFrame(f_rows, "file_id string, received_at timestamp, sender string, "
                                             "delimiter string, quote string, mapping_json string")
    lines_df = spark.createDataFrame(l_rows, "file_id string, record_no bigint, text string")
    return files_df, lines_df
