"""Personal data in texts: anchors found by an Aho-Corasick automaton, grown by local parsers.

One pass of the automaton over a text yields its anchors: at-signs, digits,
plus signs before digits, address schemes and words that announce an account
("IBAN", "account no") or a secret ("token", "password"). Each anchor is then expanded by a parser for its kind
that looks only at the characters around it and decides where the item starts
and ends and whether it is valid.

Kinds found from their own characters:

* ``email``: ``[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\\.[A-Za-z0-9-]+)+``
* ``ip``: four numbers up to 255 joined by dots
* ``card``: 16 to 19 digits, single spaces or hyphens between them, with a valid Luhn sum
* ``phone``: a plus sign and 8 to 15 digits, with spaces, dots, brackets or hyphens among them

Kinds found from what announces them:

* ``account``: an IBAN with valid check digits, or 6 to 17 digits, after a cue word
* ``url``: a web address that carries a user name or an e-mail address
* ``secret``: the value assigned to a cue word by ``=`` or ``:``, as in ``token = "..."``;
  without quotes it needs 12 characters and a digit

A further kind follows from its layout alone:

* ``local_phone``: ten digits written as ``(555) 010-9999`` or ``555-010-9999`` without a country code

Every row gets its own spans, repeated rows too.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import cache

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .texts import map_texts, read_documents

KINDS = ("email", "ip", "card", "phone", "account", "url", "secret", "local_phone")
BASE_KINDS = KINDS[:4]
ACCOUNT_CUES = ("iban", "account number", "account no", "acct no", "kontonummer", "numéro de compte", "número de cuenta")
SECRET_CUES = ("token", "secret", "password", "passwd", "api key", "api_key", "api-key", "apikey", "access key", "access_key",
               "private key", "private_key", "passwort", "mot de passe", "contraseña")
SCHEMES = ("http://", "https://", "ftp://")

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DIGITS = frozenset("0123456789")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_DOTTED = re.compile(r"[0-9]+(?:\.[0-9]+){3}")
_DIGIT_RUN = re.compile(r"[0-9](?:[ -]?[0-9])*")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_ACCOUNT = re.compile(r"[ .:#=]{0,3}((?:[A-Za-z]{2}[0-9]{2}(?: ?[A-Za-z0-9]{4}){2,7}(?: ?[A-Za-z0-9]{1,3})?)|[0-9](?:[ -]?[0-9]){5,16})(?![A-Za-z0-9])")
_SECRET = re.compile(r"[\"']?[ \t]{0,3}[=:][ \t]{0,3}(?:\"([^\"\s]{6,})\"|'([^'\s]{6,})'|((?=[^\s0-9]*[0-9])[A-Za-z0-9_+/=.~-]{12,}))")
_LOCAL_PHONE = re.compile(r"(?<![\w+.-])(?<![0-9] )(?:\([0-9]{3}\) ?|[0-9]{3}([ .-]))[0-9]{3}(?(1)\1|[ .-])[0-9]{4}(?![ .-]?[0-9]|\w)")
_URL = re.compile(r"[^\s<>\"']+")

Span = tuple[int, int]


@cache
def anchors():
    """The automaton; its values are the kind of anchor and the anchor's length."""
    import ahocorasick

    automaton = ahocorasick.Automaton()
    automaton.add_word("@", ("@", 1))
    for digit in "0123456789":
        automaton.add_word(digit, ("digit", 1))
        automaton.add_word("+" + digit, ("plus", 2))
    for scheme in SCHEMES:
        automaton.add_word(scheme, ("scheme", len(scheme)))
    for kind, cues in (("cue", ACCOUNT_CUES), ("secret", SECRET_CUES)):
        for cue in cues:
            for form in {cue, cue.upper(), cue.capitalize(), cue.title()}:
                automaton.add_word(form, (kind, len(form)))
    automaton.make_automaton()
    return automaton


def luhn(digits: str) -> bool:
    """Whether the last digit makes the weighted digit sum a multiple of ten."""
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[-1::-2]))) % 10 == 0


def valid_iban(text: str) -> bool:
    """Whether the check digits of an account number with a country code are right."""
    code = text.replace(" ", "").upper()
    return 15 <= len(code) <= 34 and int("".join(str(int(c, 36)) for c in code[4:] + code[:4])) % 97 == 1


def find_spans(text: str) -> dict[str, list[Span]]:
    """All items of one text by kind, as (start, end) in characters; items of a kind never overlap."""
    found: dict[str, list[Span]] = {kind: [] for kind in KINDS}
    # Where the last parse of each kind stopped: what lies before is decided.
    done = dict.fromkeys(KINDS, 0)
    for last, (kind, length) in anchors().iter(text):
        at = last - length + 1
        if kind == "digit":
            if at >= done["card"]:
                run = _DIGIT_RUN.match(text, at)
                done["card"] = run.end()
                digits = "".join(c for c in run.group() if c in _DIGITS) if run.end() - at >= 16 else ""
                if 16 <= len(digits) <= 19 and luhn(digits):
                    found["card"].append(run.span())
            if at >= done["ip"]:
                numbers = _DOTTED.match(text, at)
                if numbers:
                    done["ip"] = numbers.end()
                    if all(len(n) <= 3 and int(n or 0) <= 255 for n in (p.lstrip("0") for p in numbers.group().split("."))):
                        found["ip"].append(numbers.span())
                else:
                    done["ip"] = _skip(text, at)
            if at >= done["local_phone"]:
                number = _LOCAL_PHONE.match(text, at - 1 if text[at - 1:at] == "(" else at)
                if number and not (found["phone"] and found["phone"][-1][1] > at):
                    found["local_phone"].append(number.span())
                    done["local_phone"] = number.end()
        elif kind == "@":
            domain = _DOMAIN.match(text, at + 1)
            start = at
            while domain and start > done["email"] and text[start - 1] in _LOCAL:
                start -= 1
            if start < at:
                found["email"].append((start, domain.end()))
                done["email"] = domain.end()
        elif kind == "plus":
            number = _PHONE.match(text, at)
            if number and 8 <= sum(c in _DIGITS for c in number.group()) <= 15:
                found["phone"].append(number.span())
        elif kind == "cue" and at >= done["account"]:
            account = _ACCOUNT.match(text, last + 1)
            if account and (account.group(1)[0] in _DIGITS or valid_iban(account.group(1))):
                found["account"].append(account.span(1))
                done["account"] = account.end()
        elif kind == "secret" and at >= done["secret"]:
            value = _SECRET.match(text, last + 1)
            if value:
                found["secret"].append(value.span(value.lastindex))
                done["secret"] = value.end()
        elif kind == "scheme" and at >= done["url"]:
            address = _URL.match(text, at)
            done["url"] = address.end()
            if "@" in address.group():
                found["url"].append(address.span())
    return found


def _skip(text: str, at: int) -> int:
    """End of the dotted numbers at ``at``, which are too few for an address from any of their digits."""
    while at < len(text) and (text[at] in _DIGITS or text[at] == "." and text[at + 1:at + 2] in _DIGITS):
        at += 1
    return at


def find_personal_data(docs: DataFrame, keep: list[str], text: str = "text") -> DataFrame:
    """Columns ``keep`` and ``found``: an array of (kind, start, end) per row, by kind and start; null text has none."""
    span = T.StructType([T.StructField("kind", T.StringType()), T.StructField("start", T.IntegerType()),
                         T.StructField("end", T.IntegerType())])
    arrow = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))

    def compute(texts: pa.Array) -> list:
        return [pa.array([list(_rows(find_spans(t))) for t in texts.fill_null("").to_pylist()], arrow)]

    return map_texts(docs, compute, [T.StructField("found", T.ArrayType(span))], keep, text)


def _rows(found: dict[str, list[Span]]) -> Iterator[dict]:
    for kind in KINDS:
        for start, end in found[kind]:
            yield {"kind": kind, "start": start, "end": end}


def document_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's personal data: counts, all spans and a checksum of those of the four basic kinds."""
    found = find_personal_data(read_documents(spark, tables_dir), keep=["doc_id"])

    def joined(kinds: tuple[str, ...]):
        spans = F.filter("found", lambda s: s["kind"].isin(*kinds))
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def counted(kind: str):
        return F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", *map(counted, BASE_KINDS), F.sha2(joined(BASE_KINDS), 256).alias("base_sha256"),
                        joined(KINDS).alias("spans"), *map(counted, KINDS[len(BASE_KINDS):]))
