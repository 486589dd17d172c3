"""Personal data in texts, found by expanding anchors.

An automaton finds the few places where personal data can be: at-signs, digits,
address schemes and words that announce an account. From each of them a small
parser reads outwards to the boundaries of the value and checks it (number
ranges, digit counts, check digits). The text between anchors is never parsed,
and each character is read a bounded number of times, so long runs of signs or
digits cost no more than prose.
"""

from __future__ import annotations

import re
import string
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone", "web_login", "account")
LOCAL = string.ascii_letters + string.digits + "._%+-"  # characters before an at-sign
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)++")
NUMBERS = re.compile(r"[0-9 ().+-]+")
DOTTED = re.compile(r"[0-9]++(?:\.[0-9]++)*+")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
LOGIN = re.compile(r"[^\s/@:?#<>\"']++:[^\s/@?#<>\"']++@[A-Za-z0-9.-]+")
#: Words that announce an account number, in the languages of the corpus.
CUES = ("iban", "account", "acct", "konto", "kontonummer", "cuenta", "compte")
AFTER_CUE = re.compile(r"(?: ?(?:no|nr|number|num)\b\.?)? {0,2}[:#=]? {0,2}", re.I | re.A)
ACCOUNT = re.compile(r"[0-9](?:[ -]?[0-9]){5,}(?![A-Za-z0-9])")
COUNTRY = re.compile("[A-Za-z]{2}[0-9]{2}")
#: Lengths of international account numbers by country.
IBAN_LENGTHS = {word[:2]: int(word[2:]) for word in (
    "AD24 AE23 AL28 AT20 AZ28 BA20 BE16 BG22 BH22 BR29 BY28 CH21 CR22 CY28 CZ24 DE22 DK18 DO28 EE20 EG29 ES24 FI18 FO18 "
    "FR27 GB22 GE22 GI23 GL18 GR27 GT28 HR21 HU28 IE22 IL23 IQ23 IS26 IT27 JO30 KW30 KZ20 LB28 LC32 LI21 LT20 LU20 LV21 "
    "LY25 MC27 MD24 ME22 MK19 MR27 MT31 MU30 NL18 NO15 PK24 PL28 PS29 PT25 QA29 RO24 RS22 SA24 SC31 SE24 SI19 SK24 SM27 "
    "ST25 SV28 TL23 TN24 TR26 UA29 VA22 VG24 XK20"
).split()}

Span = tuple[int, int, int]  # start, rank of the kind, end


def luhn(digits: str) -> bool:
    """Whether the last digit is the right check digit."""
    doubled = (2 * int(d) for d in digits[-2::-2])
    return (sum(int(d) for d in digits[::-2]) + sum(d - 9 if d > 9 else d for d in doubled)) % 10 == 0


def iban_end(text: str, start: int) -> int | None:
    """Where the international account number that starts here ends; its country sets the length, two digits check it."""
    length = IBAN_LENGTHS.get(text[start : start + 2].upper(), 0) if COUNTRY.match(text, start) else 0
    value, end = "", start
    while len(value) < length:
        if text[end : end + 1] == " ":  # groups may be set apart
            end += 1
        sign = text[end : end + 1]
        if not (sign.isascii() and sign.isalnum()):
            return None
        value += sign.upper()
        end += 1
    after = text[end : end + 1]
    if not length or (after.isascii() and after.isalnum()):
        return None
    return end if int("".join(str(int(c, 36)) for c in value[4:] + value[:4])) % 97 == 1 else None


@lru_cache(maxsize=1)
def anchors() -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for digit in string.digits:
        found.add_word(digit, "number")
    found.add_word("@", "email")
    found.add_word("://", "login")
    for cue in CUES:
        for spelling in (cue, cue.capitalize(), cue.upper()):
            found.add_word(spelling, "account")
    found.make_automaton()
    return found


def personal_spans(text: str | None) -> list[Span]:
    """Spans of personal data in code points, ordered by start and kind."""
    if not text:
        return []
    spans: list[Span] = []
    email_from = number_from = account_from = 0
    for end, kind in anchors().iter(text):
        if kind == "number":
            if end >= number_from:
                start = end - 1 if end > number_from and text[end - 1] == "+" else end
                number_from = NUMBERS.match(text, start).end()
                spans += numbers(text, start, number_from)
        elif kind == "email":
            before = text[email_from:end]
            start = email_from + len(before.rstrip(LOCAL))
            domain = DOMAIN.match(text, end + 1) if start < end else None
            email_from = domain.end() if domain else end + 1
            if domain:
                spans.append((start, 0, email_from))
        elif kind == "login":
            found = LOGIN.match(text, end + 1)
            if found:
                spans.append((end + 1, 4, found.end()))
        elif end >= account_from and (not text[end + 1 : end + 2].isalpha()):
            start = AFTER_CUE.match(text, end + 1).end()
            found = ACCOUNT.match(text, start)
            stop = found.end() if found else iban_end(text, start)
            if stop:
                account_from = stop
                spans.append((start, 5, stop))
    return sorted(spans)


def numbers(text: str, start: int, end: int) -> Iterator[Span]:
    """Addresses, cards and telephones in a stretch of digits and their separators."""
    if end - start < 7:
        return
    for run in DOTTED.finditer(text, start, end):
        if run[0].count(".") >= 3:
            parts = list(re.finditer("[0-9]+", run[0]))
            for at in range(0, len(parts) - 3, 4):
                four = parts[at : at + 4]
                if all(len(p[0].lstrip("0")) <= 3 and int(p[0].lstrip("0") or 0) <= 255 for p in four):
                    yield run.start() + four[0].start(), 1, run.start() + four[3].end()
    for run in CARD.finditer(text, start, end):
        digits = run[0].replace(" ", "").replace("-", "")
        if 14 <= len(digits) <= 19 and luhn(digits):
            yield run.start(), 2, run.end()
    for run in PHONE.finditer(text, start, end):
        if 10 <= sum(c.isdigit() for c in run[0]) <= 15:
            yield run.start(), 3, run.end()


def find_personal(text: Column) -> Column:
    """Array of spans (``kind``, ``start``, ``end``) of personal data in ``text``, by start and kind."""

    @F.arrow_udf("array<struct<kind: string, start: int, end: int>>")
    def spans(texts: pa.Array) -> pa.Array:
        rows = [
            [{"kind": KINDS[k], "start": s, "end": e} for s, k, e in personal_spans(t.as_py())] for t in texts
        ]
        return pa.array(rows, pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])))

    return spans(text)


def with_personal(docs: DataFrame, text: str = "text", spans: str = "personal") -> DataFrame:
    """``docs`` with the personal data of a text column in column ``spans``.

    Every row stays, with all its columns; a column already named like
    ``spans`` is replaced. Null and empty texts have no spans. Kinds: ``email``,
    ``ip``, ``card`` (14 to 19 digits with a right check digit), ``phone``
    (with country code), ``web_login`` (name and password in a web address)
    and ``account`` (a number after a word that announces it).
    """
    return docs.withColumn(spans, find_personal(F.col(text)))
