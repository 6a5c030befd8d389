"""Quote-aware splitting of delimited records, as JVM-side regular expressions.

A record is split with its file's delimiter ``D`` and quote ``Q``. A field is
either unquoted (everything up to the next ``D``; a ``Q`` inside it is kept)
or starts with ``Q``: then ``D`` and line breaks are data up to the closing
``Q``, ``QQ`` stands for one ``Q``, and any text after the closing ``Q`` up to
the next ``D`` is appended as it is.

The regular expressions of a dialect are built once per file
(:func:`dialect_columns`) and carried as columns next to the records, so
every record of a file uses the same compiled pattern and no pattern text is
built per record.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

BOM = "﻿"
DIALECT = ("_split_re", "_field_re", "_quoted_re", "_between_re", "_between", "_qq", "_d")
_SPECIAL = ".$|()[{^?*+\\"


def _char(col: Column) -> Column:
    """The first character of ``col`` as a regex escape ``\\x{h}``, safe inside and outside classes."""
    return F.format_string("\\x{%x}", F.ascii(col))


def _splitter(delimiter: Column) -> Column:
    """The delimiter as a regex of one character, escaped where it must be: Java splits on it without compiling a pattern."""
    d = F.substring(delimiter, 1, 1)
    plain = F.when(F.instr(F.lit(_SPECIAL), d) > 0, F.concat(F.lit("\\"), d)).otherwise(d)
    return F.when(F.length(d) > 0, plain).otherwise(_char(delimiter))


def dialect_columns(delimiter: Column, quote: Column) -> list[Column]:
    """Per-file pattern columns: plain split, raw field, quoted field, what lies between two quoted fields, doubled quote."""
    d, q = _char(delimiter), _char(quote)
    # Quoted body as an unrolled, possessive loop: Q [^Q]*+ (QQ [^Q]*+)*+ -- no backtracking.
    body = F.concat(F.lit("[^"), q, F.lit("]*+(?:"), q, q, F.lit("[^"), q, F.lit("]*+)*+"))
    # A field with the delimiter behind it. Each record gets one more delimiter, so its last field has one, too.
    # A quote that is never closed takes all the rest.
    field_re = F.concat(
        F.lit("(?s)(?:"), q, body, q, F.lit("[^"), d, F.lit("]*+"), d,
        F.lit("|"), q, body, F.lit("\\z|[^"), d, q, F.lit("][^"), d, F.lit("]*+"), d, F.lit("|"), d, F.lit(")"))
    quoted_re = F.concat(F.lit("(?s)^"), q, F.lit("("), body, F.lit(")(?:"), q, F.lit("(.*+))?\\z"))
    return [_splitter(delimiter).alias("_split_re"), field_re.alias("_field_re"), quoted_re.alias("_quoted_re"),
            F.concat(q, d, q).alias("_between_re"), F.concat(quote, F.substring(delimiter, 1, 1), quote).alias("_between"),
            F.concat(quote, quote).alias("_qq"), F.substring(delimiter, 1, 1).alias("_d")]


def _unquote(raw: Column, quote: Column) -> Column:
    # Common case without regex: "..." holding only doubled quotes inside.
    body = F.substring(raw, 2, F.length(raw) - 2)
    simple = (F.length(raw) >= 2) & F.endswith(raw, quote) & (F.instr(F.replace(body, F.col("_qq"), F.lit("")),
                                                                      quote) == 0)
    inner = F.replace(F.call_function("regexp_extract", raw, F.col("_quoted_re"), F.lit(1)), F.col("_qq"), quote)
    rest = F.call_function("regexp_extract", raw, F.col("_quoted_re"), F.lit(2))
    return (F.when(~F.startswith(raw, quote), raw)
            .when(simple, F.replace(body, F.col("_qq"), quote))
            .otherwise(F.concat(inner, rest)))


def raw_fields(text: Column) -> Column:
    """The record's fields with their quoting still in place (needs the dialect columns)."""
    found = F.regexp_extract_all(F.concat(text, F.col("_d")), F.col("_field_re"), F.lit(0))
    return F.transform(found, lambda f: F.substring(f, F.lit(1), F.length(f) - 1))


def split_record(text: Column, quote: Column) -> Column:
    """The record's field values (array<string>); empty fields are ''. Needs the dialect columns.

    Records in which no field starts with a quote take a plain split on the delimiter. So do, between
    the quotes, records of quoted fields only that have no other quotes. The rest is taken apart field by field.
    """
    plain = F.split(text, F.col("_split_re"), F.lit(-1))
    quoted = F.transform(raw_fields(text), lambda f: _unquote(f, quote))
    unquoted = (F.instr(text, quote) == 0) | (~F.startswith(text, quote) & (F.instr(text, F.concat(F.col("_d"), quote)) == 0))
    inner = F.substring(text, F.lit(2), F.length(text) - 2)
    all_quoted = (F.startswith(text, quote) & F.endswith(text, quote) & (F.length(text) > 1)
                  & (F.length("_between") == 3) & (F.instr(F.replace(inner, F.col("_between"), F.lit("")), quote) == 0))
    return F.when(unquoted, plain).when(all_quoted, F.split(inner, F.col("_between_re"), F.lit(-1))).otherwise(quoted)


def has_quoted_line_break(text: Column, quote: Column) -> Column:
    """True when a quoted field of the record holds a line break. Needs the dialect columns."""
    return F.exists(raw_fields(text), lambda f: F.startswith(f, quote) & F.regexp_like(f, F.lit("[\\r\\n]")))


def strip_bom(text: Column) -> Column:
    """``text`` without a leading byte-order mark."""
    return F.when(F.startswith(text, F.lit(BOM)), F.substring(text, 2, 1 << 30)).otherwise(text)
