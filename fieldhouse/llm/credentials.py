"""Secrets in texts: known forms, and strings too random to be words.

Three patterns find assignments to words like ``password``, access keys and
long hexadecimal strings. Further long strings are judged by the Shannon
entropy of a window that slides over them: the counts of the characters in the
window are kept up to date by adding the one that enters and removing the one
that leaves. How much entropy is suspicious depends on the class of characters
the string is made of. A string is judged without its parts, between the signs that join
them, that read like words or names in a program, or that hold a word like
"example"; UUIDs and other harmless forms are on an allow-list.

Everything is built from Spark's own functions. Long lists of matches are worked
through in groups, so that cost grows with the text and not with its square.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldhouse.llm.names import unused

ASSIGN = (
    r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
)
ACCESS = "AKIA[A-Z0-9]{16,}"
HEX = "[0-9a-f]{24,}"
CANDIDATE = "[A-Za-z0-9+/_=-]{20,}"
WINDOW = 20
#: Character classes, the narrowest first, with the entropy in bits from which a window is suspicious.
CLASSES = (("^[0-9]+$", 3.0), ("^(?=.*[A-Z][a-z][A-Z])[A-Za-z_-]+$", 3.6), ("^[A-Za-z_-]+$", 4.1), ("^[0-9A-Fa-f-]+$", 3.0), ("^.+$", 3.8))
#: Candidates that are no secrets although they look random.
ALLOWED = (
    "^([A-Za-z_-]{1,19}=)?[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}$",  # UUIDs
    "^wJalrXUtnFEMI/K7MDENG/bPxRfiCYEXAMPLEKEY$",  # the sample key of a cloud provider's manual
    "^[=_/+-]*$",
)
#: Words and sequences that clear the part of a candidate, between the signs that join it, in which they stand.
SAMPLES = "(?i)example|placeholder|abcdefghij|0123456789"
#: Parts that read like words: capitals only begin them or stand for a short name, digits only end them, few have two letters.
WORDS = (
    "^(?!(?:.*?[A-Z][a-z](?![a-z])){3})"
    "(?:(?:[A-Z][a-z]+|[a-z]{2,}|[A-Z]{1,5}(?=[A-Z][a-z]|[0-9/_=-]|$))+[0-9]{0,4}|[0-9]{1,8})[=/_-]?$"
)
SYMBOLS = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_=-"
SPANS = "array<struct<start: int, end: int, value: string>>"
GROUP = 64


def bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use`` of a value that is computed once, however often it is used."""
    return F.transform(F.array(value), use)[0]


def in_groups(
    items: Column, carry: Column, after: Callable[[Column, Column], Column], work: Callable[[Column, Column], Column]
) -> Column:
    """What ``work`` makes of each group of items and of what was carried there.

    ``after`` gives what a group hands on to the next. Items added to one growing
    list would be copied again with each of them; groups keep the lists short.
    """

    def grouped(items: Column) -> Column:
        starts = F.sequence(F.lit(0), F.floor((F.size(items) - 1) / GROUP).cast("int"))
        return F.transform(starts, lambda at: F.slice(items, at * GROUP + 1, F.lit(GROUP)))

    def worked(groups: Column) -> Column:
        carried = F.aggregate(groups, F.array(carry), lambda done, group: F.array_append(done, after(F.element_at(done, -1), group)))
        return F.zip_with(groups, F.slice(carried, F.lit(1), F.size(groups)), work)

    return bound(bound(items, grouped), worked)


def located(text: Column, pattern: str, group: int = 0) -> Column:
    """Start, end and text (or a group) of each match of ``pattern``.

    The places follow from the lengths of the matches and of what lies between them.
    """
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    values = F.regexp_extract_all(text, F.lit(pattern), F.lit(group))
    gaps = F.transform(F.split(text, pattern, -1), lambda gap: F.length(gap))
    sizes = F.zip_with(gaps, F.transform(found, lambda m: F.length(m)), lambda gap, m: F.struct(gap.alias("gap"), m.alias("own")))
    steps = F.zip_with(F.slice(sizes, 1, F.size(found)), values, lambda s, v: F.struct(s["gap"].alias("gap"), s["own"].alias("own"), v.alias("value")))

    def add(done: Column, step: Column) -> Column:
        begin = done["at"] + step["gap"]
        end = begin + step["own"]
        span = F.struct(begin.alias("start"), end.alias("end"), step["value"].alias("value"))
        return F.struct(end.alias("at"), F.array_append(done["spans"], span).alias("spans"))

    def passed(at: Column, group: Column) -> Column:
        return F.aggregate(group, at, lambda at, step: at + step["gap"] + step["own"])

    def spans_of(group: Column, at: Column) -> Column:
        return F.aggregate(group, F.struct(at.alias("at"), F.array().cast(SPANS).alias("spans")), add, lambda done: done["spans"])

    spans = F.flatten(in_groups(steps, F.lit(0), passed, spans_of))
    return F.when(F.size(found) > 0, spans).otherwise(F.array().cast(SPANS))


def furthest(upto: Column, spans: Column) -> Column:
    """The largest end of ``spans`` and of what came before."""
    return F.aggregate(spans, upto, lambda done, s: F.greatest(done, s["end"]))


def covered(text: Column, spans: Column, cover: Callable[[Column, Column], Column]) -> Column:
    """``text`` with the ``spans``, ordered by start, replaced.

    ``cover`` is given how many characters a span adds to those before it, and
    whether it stands apart from them.
    """

    def copy(group: Column, at: Column) -> Column:
        def replaced(part: Column) -> Column:
            def add(done: Column, s: Column) -> Column:
                begin = F.greatest(s["start"], done["upto"])
                end = F.greatest(s["end"], begin)
                between = F.substring(part, done["upto"] - at + 1, begin - done["upto"])
                return F.struct(end.alias("upto"), F.concat(done["text"], between, cover(end - begin, s["start"] >= done["upto"])).alias("text"))

            return F.aggregate(group, F.struct(at.alias("upto"), F.lit("").alias("text")), add, lambda done: done["text"])

        return bound(F.substring(text, at + 1, furthest(at, group) - at), replaced)

    rest = F.substring(text, furthest(F.lit(0), spans) + 1, F.length(text))
    pieces = in_groups(spans, F.lit(0), furthest, copy)
    return F.when(F.size(spans) > 0, F.concat(F.array_join(pieces, ""), rest)).otherwise(text)


def weight(count: Column) -> Column:
    """What a character occurring ``count`` times adds to the sum that entropy is computed from."""
    return F.when(count > 0, count * F.log2(count.cast("double"))).otherwise(F.lit(0.0))


def highest_entropy(value: Column, window: int = WINDOW) -> Column:
    """Highest Shannon entropy, in bits, of any ``window`` neighbouring characters of ``value``.

    Characters outside ``SYMBOLS`` must not occur; shorter values have entropy 0.
    """
    places = F.transform(F.split(value, ""), lambda c: F.instr(F.lit(SYMBOLS), c))
    turns = F.zip_with(
        places,
        F.concat(F.array_repeat(F.lit(0), window), places),
        lambda enters, leaves: F.struct(enters.alias("enters"), leaves.alias("leaves")),
    )
    start = F.struct(
        F.array_repeat(F.lit(0), len(SYMBOLS)).alias("counts"),
        F.lit(0.0).alias("total"), F.lit(0).alias("read"), F.lit(0.0).alias("best"),
    )

    def slide(done: Column, turn: Column) -> Column:
        enters, leaves = turn["enters"], turn["leaves"]
        gone = F.when(leaves > 0, F.element_at(done["counts"], F.greatest(leaves, F.lit(1)))).otherwise(F.lit(0))
        there = F.element_at(done["counts"], enters) - F.when(enters == leaves, 1).otherwise(0)
        total = done["total"] - weight(gone) + weight(gone - 1) + weight(there + 1) - weight(there)
        counts = F.transform(
            done["counts"],
            lambda n, i: n + F.when(i == enters - 1, 1).otherwise(0) - F.when(i == leaves - 1, 1).otherwise(0),
        )
        entropy = F.when(done["read"] + 1 >= window, math.log2(window) - total / window).otherwise(F.lit(0.0))
        return F.struct(
            counts.alias("counts"), total.alias("total"), (done["read"] + 1).alias("read"),
            F.greatest(done["best"], entropy).alias("best"),
        )

    return F.aggregate(F.slice(turns, 1, F.length(value)), start, slide, lambda done: done["best"])


def unexplained(value: Column) -> Column:
    """A candidate without the parts that read like words or are told to be samples."""
    parts = F.filter(
        F.split(value, "(?<=[=/_-])"), lambda part: ~(part.rlike(SAMPLES) | ((F.length(part) > 2) & part.rlike(WORDS)))
    )
    return F.when(value.rlike(ALLOWED[0]) | value.rlike(ALLOWED[1]), value).otherwise(F.array_join(parts, ""))


def suspicious(value: Column) -> Column:
    """Whether a candidate is too random for its class of characters and on no allow-list."""
    least = F.coalesce(*[F.when(value.rlike(form), F.lit(bits)) for form, bits in CLASSES])
    allowed = F.lit(False)
    for form in ALLOWED:
        allowed = allowed | value.rlike(form)
    return F.when(allowed | (F.length(value) < WINDOW), False).otherwise(highest_entropy(value) >= least)


def of_kind(spans: Column, kind: str, rank: int) -> Column:
    return F.transform(
        spans,
        lambda s: F.struct(s["start"].alias("start"), F.lit(rank).alias("rank"), s["end"].alias("end"), F.lit(kind).alias("kind")),
    )


def with_secrets(docs: DataFrame, text: str = "text", spans: str = "secrets") -> DataFrame:
    """``docs`` with the secrets of a text column in column ``spans``.

    An array of ``kind``, ``start`` and ``end`` (code points, end exclusive) by
    start and kind: ``assign`` (a value of six or more characters given to a
    word like ``token``), ``access`` (access keys), ``hex`` (24 or more digits)
    and ``entropy`` (random strings outside the others). Every row stays, with
    all its columns; a column already named like ``spans`` is replaced. Null
    and empty texts have no secrets.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    assigned = F.filter(located(whole, ASSIGN, 2), lambda s: F.length(s["value"]) >= 6)
    known = F.concat(
        of_kind(assigned, "assign", 0), of_kind(located(whole, ACCESS), "access", 1), of_kind(located(whole, HEX), "hex", 2)
    )
    found, own = unused(docs, "known"), unused(docs, "random")
    located_known = docs.withColumn(found, F.array_sort(known))
    # Blanks keep the places of all else.
    others = covered(whole, F.col(found), lambda length, apart: F.repeat(F.lit(" "), length))
    random = F.filter(located(others, CANDIDATE), lambda s: bound(unexplained(s["value"]), suspicious))
    ordered = F.array_sort(F.concat(found, own))
    shown = F.transform(ordered, lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end")))
    return located_known.withColumn(own, of_kind(random, "entropy", 3)).withColumn(own, shown).drop(found, spans).withColumnRenamed(own, spans)


def without_secrets(docs: DataFrame, text: str = "text", mark: str = "[secret]") -> DataFrame:
    """``docs`` with each secret in a text column replaced by ``mark``; null texts stay null.

    Secrets that overlap are replaced together.
    """
    spans = unused(docs, "secrets")
    found = with_secrets(docs, text, spans)
    return found.withColumn(text, covered(F.col(text), F.col(spans), lambda length, apart: F.when(apart, mark).otherwise(""))).drop(spans)
