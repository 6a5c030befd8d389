"""Field names, default header mapping, value domains and ledger schemas."""

from __future__ import annotations

from pyspark.sql import types as T

# The nine logical fields of a report record, in their documented order.
FIELDS = (
    "mid",
    "dba",
    "batch_date",
    "batch_ref_num",
    "trans_date",
    "trans_type",
    "trans_card_type",
    "trans_card_num",
    "trans_amount",
)

# Header text each field has when a file comes with no mapping of its own.
DEFAULT_MAPPING = {
    "mid": "Merchant ID",
    "dba": "Merchant Name",
    "batch_date": "Batch Date",
    "batch_ref_num": "Batch Reference Number",
    "trans_date": "Transaction Date",
    "trans_type": "Transaction Type",
    "trans_card_type": "Transaction Card Type",
    "trans_card_num": "Transaction Card Number",
    "trans_amount": "Transaction Amount",
}

# Stored value domains: transaction types and card types; '' is "unknown".
TRANSACTION_TYPES = ("Sale", "Refund")
CARD_TYPES = ("VI", "DC", "AX", "MC")

# Width limits of stored text columns.
NAME_WIDTH = 100
CARD_NUMBER_WIDTH = 20
MID_DIGITS = 18
BATCH_REF_DIGITS = 24

# Reject reasons, in the order the checks run.
REJECT_REASONS = ("bad_mid", "bad_batch_ref", "bad_batch_date", "bad_amount", "batch_conflict")
VALUE_REASONS = REJECT_REASONS[:4]

AMOUNT_TYPE = T.DecimalType(18, 2)
TOTAL_TYPE = T.DecimalType(28, 2)

MERCHANTS_SCHEMA = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("ext_merchant_id", T.StringType()),
    T.StructField("name", T.StringType()),
])

BATCHES_SCHEMA = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("batch_id", T.StringType()),
    T.StructField("merchant_id", T.LongType()),
    T.StructField("batch_ref_num", T.StringType()),
    T.StructField("batch_date", T.DateType()),
])

TRANSACTIONS_SCHEMA = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("batch_id", T.LongType()),
    T.StructField("transaction_date", T.DateType()),
    T.StructField("type", T.StringType()),
    T.StructField("card_type", T.StringType()),
    T.StructField("card_number", T.StringType()),
    T.StructField("amount", AMOUNT_TYPE),
    T.StructField("import_id", T.StringType()),
])

LEDGER_SCHEMAS = {
    "merchants": MERCHANTS_SCHEMA,
    "batches": BATCHES_SCHEMA,
    "transactions": TRANSACTIONS_SCHEMA,
}
