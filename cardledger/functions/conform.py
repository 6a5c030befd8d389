"""Value checks and normalization of mapped report fields.

Checks run in this order and the first failing one names the record's
reject reason: ``bad_mid``, ``bad_batch_ref``, ``bad_batch_date``,
``bad_amount``. Other fields are coerced rather than rejected: unknown
types become '', text is cut to its stored width, an invalid transaction
date becomes NULL.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..schema import (AMOUNT_TYPE, BATCH_REF_DIGITS, CARD_NUMBER_WIDTH, CARD_TYPES, MID_DIGITS, NAME_WIDTH,
                      TRANSACTION_TYPES)

# \z is the very end; $ would also match before a final line break.
DATE_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
AMOUNT_SHAPE = r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*\z"
# Zero with any exponent, or a number with so small an exponent that it is below a cent.
VANISHING = r"^\s*[+-]?[0.]+[eE]|[eE]-0*[1-9][0-9]{4,}\s*\z"


def digits(col: Column, max_len: int) -> Column:
    """True when ``col`` is 1 to ``max_len`` ASCII digits."""
    return F.coalesce(F.regexp_like(col, F.lit(f"^[0-9]{{1,{max_len}}}\\z")), F.lit(False))


def strict_date(col: Column) -> Column:
    """The date written as yyyy-MM-dd, or NULL (no other shapes, no impossible days, no year 0)."""
    ok = F.coalesce(F.regexp_like(col, F.lit(DATE_SHAPE)), F.lit(False)) & (F.substring(col, 1, 4) != "0000")
    return F.when(ok, col.try_cast("date"))


def amount(col: Column) -> Column:
    """Signed decimal text (exponent allowed, outer spaces ignored) rounded half away from zero to cents.

    NULL when the text is no number or the rounded value does not fit decimal(18,2).
    The cast reads all digits and rounds once, so 1.00499 stays 1.00.
    """
    shaped = F.coalesce(F.regexp_like(col, F.lit(AMOUNT_SHAPE)), F.lit(False))
    zero = F.regexp_like(col, F.lit(VANISHING))
    return F.when(shaped, F.when(zero, F.lit(0).cast(AMOUNT_TYPE)).otherwise(col.try_cast(AMOUNT_TYPE)))


def enum_member(col: Column, members: tuple[str, ...]) -> Column:
    """The member equal to ``col`` ignoring case and trailing spaces, else ''."""
    key = F.lower(F.rtrim(col))
    out = F.lit("")
    for m in reversed(members):
        out = F.when(key == m.lower(), F.lit(m)).otherwise(out)
    return F.coalesce(out, F.lit(""))


def conform(mapped: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Typed columns of mapped records with their reject reason; all NULL when rejected.

    Values are parsed once in a first projection and judged in a second one,
    so no parse is repeated per output column.
    """
    parsed = mapped.select(
        "file_id", "record_no", *keep, "mid", "dba", "batch_ref_num", "trans_type", "trans_card_type",
        "trans_card_num",
        strict_date(F.col("batch_date")).alias("_batch_date"),
        strict_date(F.col("trans_date")).alias("_trans_date"),
        amount(F.col("trans_amount")).alias("_amount"))
    reason = (F.when(~digits(F.col("mid"), MID_DIGITS), F.lit("bad_mid"))
              .when(~digits(F.col("batch_ref_num"), BATCH_REF_DIGITS), F.lit("bad_batch_ref"))
              .when(F.col("_batch_date").isNull(), F.lit("bad_batch_date"))
              .when(F.col("_amount").isNull(), F.lit("bad_amount")))
    judged = parsed.withColumn("reason", reason)
    ok = F.col("reason").isNull()

    def value(c: Column, name: str) -> Column:
        return F.when(ok, c).alias(name)

    return judged.select(
        "file_id", "record_no", *keep,
        value(F.col("mid"), "mid"),
        value(F.substring("dba", 1, NAME_WIDTH), "name"),
        value(F.col("batch_ref_num"), "batch_ref_num"),
        value(F.col("_batch_date"), "batch_date"),
        value(F.col("_trans_date"), "transaction_date"),
        value(enum_member(F.col("trans_type"), TRANSACTION_TYPES), "type"),
        value(enum_member(F.col("trans_card_type"), CARD_TYPES), "card_type"),
        value(F.substring("trans_card_num", 1, CARD_NUMBER_WIDTH), "card_number"),
        value(F.col("_amount"), "amount"),
        "reason")


def batch_key(mid: Column, batch_ref_num: Column, batch_date: Column) -> Column:
    """Text key of a batch: ``mid_ref_yyyy-MM-dd``."""
    return F.concat(mid, F.lit("_"), batch_ref_num, F.lit("_"), F.date_format(batch_date, "yyyy-MM-dd"))


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def utc_month(ts: Column) -> Column:
    """The UTC month of a timestamp as yyyy-MM."""
    return F.date_format(utc_date(ts), "yyyy-MM")
