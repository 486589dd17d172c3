"""Languages of texts, as mixtures.

Each word is scored under every language by its letter trigrams. Expectation
maximisation then estimates which share of a text's words each language wrote.
The set of languages is the one with the best likelihood after a penalty for
every further language, so a few foreign words do not make a text bilingual.
"""

from __future__ import annotations

import uuid
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldhouse.llm.memory import remembered

ROWS_PER_LANGUAGE = 1000  # about so many labelled texts are learned from
REMEMBERED = 150_000  # words whose scores a worker keeps
WORDS_AT_ONCE = 250_000
UNDETERMINED = "und"


def letters(word: str) -> str:
    """The letters of a word between spaces, in lower case."""
    word = word.lower()
    return word if word.isalpha() else "".join(filter(str.isalpha, word))


def trigram_codes(words: Iterable[str]) -> np.ndarray:
    """A number for the trigram around each letter of ``words``, which consist of letters only."""
    text = f" {' '.join(words)} "
    signs = np.frombuffer(text.encode("utf-32-le"), np.uint32).astype(np.int64)
    places = np.flatnonzero(signs[1:-1] != ord(" ")) + 1
    return signs[places - 1] << 42 | signs[places] << 21 | signs[places + 1]


class LanguageModel:
    """Trigram likelihoods per language, and the languages' shares of the labelled texts."""

    def __init__(self, names: list[str], prior: np.ndarray, codes: np.ndarray, scores: np.ndarray):
        codes, scores = np.append(-1, codes), np.vstack([scores[-1:], scores])  # never without a code
        order = np.argsort(codes)
        self.names, self.prior, self.codes = names, prior, codes[order]
        self.scores = scores[np.append(order, len(codes))]  # the last is for all other trigrams
        self.label = uuid.uuid4().hex

    def ready(self) -> LanguageModel:
        """This model as the worker knows it, with the words it has met in earlier tasks."""
        return remembered(self.label, self.prepared)

    def prepared(self) -> LanguageModel:
        self.forget()
        return self

    def forget(self) -> None:
        self.rows: dict[str, int] = {}
        self.table = np.zeros((0, len(self.names)), np.float32)

    def meet(self, words: list[str]) -> None:
        """Adds the words' log likelihoods to ``table``; words without letters get row -1."""
        own = list(map(letters, words))
        sizes = np.fromiter(map(len, own), np.int64, len(own))
        if sizes.any():
            codes = trigram_codes(filter(None, own))
            at = np.minimum(np.searchsorted(self.codes, codes), len(self.codes) - 1)
            rows = np.where(self.codes[at] == codes, at, len(self.codes))
            starts = (np.cumsum(sizes) - sizes)[sizes > 0]
            summed = np.add.reduceat(self.scores[rows], starts).astype(np.float32)
            places = np.where(sizes > 0, len(self.table) + np.cumsum(sizes > 0) - 1, -1)
            self.table = np.concatenate([self.table, summed])
        else:
            places = np.full(len(words), -1)
        self.rows.update(zip(words, places.tolist()))

    def predict(self, texts: Iterable[str | None]) -> Iterator[tuple[str, float, list[str]]]:
        """Main language, its share, and the set of languages of each text."""
        some, size = [], 0
        for text in texts:
            some.append((text or "").split())
            size += len(some[-1])
            if size >= WORDS_AT_ONCE:
                yield from self.predict_words(some)
                some, size = [], 0
        yield from self.predict_words(some)

    def predict_words(self, texts: list[list[str]]) -> Iterator[tuple[str, float, list[str]]]:
        if len(self.rows) > REMEMBERED:
            self.forget()
        known = self.rows
        self.meet(list(set().union(*texts).difference(known)))
        at = np.fromiter(map(known.__getitem__, chain.from_iterable(texts)), np.int64)
        text = np.repeat(np.arange(len(texts)), [len(w) for w in texts])[at >= 0]
        at = at[at >= 0]
        counts = np.bincount(text, minlength=len(texts))
        if not len(at):
            yield from [(UNDETERMINED, 0.0, [])] * len(texts)
            return
        filled = np.flatnonzero(counts)
        scores = self.table[at]
        shares, sets = mixtures(scores, counts[filled], self.prior)
        results = {}
        for own, found, chosen in zip(filled.tolist(), shares, sets):
            main = int(np.argmax(np.where(chosen, found, -1)))
            results[own] = self.names[main], float(min(1, found[main])), [self.names[i] for i in np.flatnonzero(chosen)]
        for own in range(len(texts)):
            yield results.get(own, (UNDETERMINED, 0.0, []))


def mixtures(scores: np.ndarray, counts: np.ndarray, prior: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Language shares of each text and the chosen set, from its words' log likelihoods.

    ``scores`` has a row per word, those of a text together; ``counts`` are the
    texts' numbers of words. Sets of every size compete.
    """
    starts = np.cumsum(counts) - counts
    best = scores.max(1)
    likelihood = np.exp(scores - best[:, None])

    def fit(share: np.ndarray, rounds: int) -> tuple[np.ndarray, np.ndarray]:
        kept = share > 0
        for _ in range(rounds):
            joint = likelihood * np.repeat(share, counts, 0).astype(np.float32)
            joint /= joint.sum(1, keepdims=True) + np.float32(1e-30)
            share = (np.add.reduceat(joint, starts) + prior) * kept
            share /= share.sum(1, keepdims=True)
        mixed = (likelihood * np.repeat(share, counts, 0)).sum(1) + 1e-30
        return share, np.add.reduceat(np.log(mixed), starts) + np.log((share * prior).sum(1))

    full, _ = fit(np.tile(prior, (len(counts), 1)), 6)
    order = np.argsort(-full, 1, kind="stable")
    chosen = value = None
    for size in range(1, scores.shape[1] + 1):
        penalty = (size - 1) * (np.log(counts + 1.0) + 2.0)
        if chosen is not None and (value >= -penalty).all():
            break  # log likelihoods are below 0, so no larger set can win
        own = np.zeros(full.shape, bool)
        np.put_along_axis(own, order[:, :size], True, 1)
        _, fitted = fit(full * own / (full * own).sum(1, keepdims=True), 0 if size == 1 else 3)
        fitted = fitted - penalty
        if chosen is None:
            chosen, value = own, fitted
        else:
            better = fitted > value
            chosen, value = np.where(better[:, None], own, chosen), np.maximum(fitted, value)
    return full, chosen


def learn_languages(
    docs: DataFrame, text: str = "text", lang: str = "lang", rows_per_language: int = ROWS_PER_LANGUAGE
) -> LanguageModel:
    """A model of the languages named in column ``lang``.

    Rows without text or language are left out. About ``rows_per_language``
    texts of each language are read whole, chosen by a hash of their text.
    """
    labelled = docs.where(F.col(text).isNotNull() & F.col(lang).isNotNull()).select(
        F.col(text).alias("text"), F.col(lang).alias("lang")
    )
    sizes = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    if not sizes:
        return LanguageModel([], np.zeros(0), np.zeros(0, np.int64), np.zeros((1, 0)))
    parts = F.create_map(*[F.lit(x) for name, n in sizes.items() for x in (name, min(1.0, rows_per_language / n))])
    drawn = F.pmod(F.xxhash64("text"), F.lit(1_000_003)) < parts[F.col("lang")] * 1_000_003

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[str, Counter] = defaultdict(Counter)
        for batch in batches:
            for text, lang in zip(*batch.columns):
                codes, times = np.unique(trigram_codes(filter(None, map(letters, text.as_py().split()))), return_counts=True)
                found[lang.as_py()].update(dict(zip(codes.tolist(), times.tolist())))
        rows = [(lang, code, n) for lang, own in found.items() for code, n in own.items()]
        columns = zip(*rows) if rows else ([], [], [])
        yield pa.RecordBatch.from_arrays(
            [pa.array(c, t) for c, t in zip(columns, (pa.string(), pa.int64(), pa.int64()))], ["lang", "code", "n"]
        )

    counted = labelled.where(drawn).mapInArrow(count, "lang string, code bigint, n bigint")
    summed = counted.groupBy("lang", "code").agg(F.sum("n").alias("n")).collect()
    names = sorted(sizes)
    place = {name: i for i, name in enumerate(names)}
    grams: dict[int, np.ndarray] = {}
    for row in summed:
        grams.setdefault(row["code"], np.zeros(len(names)))[place[row["lang"]]] = row["n"]
    total = sum(grams.values(), np.zeros(len(names))) + 0.5 * (len(grams) + 1)
    scores = np.log((np.array([*grams.values(), np.zeros(len(names))]) + 0.5) / total)
    prior = np.array([sizes[n] for n in names], float)
    return LanguageModel(names, prior / prior.sum(), np.array(list(grams), np.int64), scores)


def find_languages(text: Column, model: LanguageModel) -> Column:
    """``lang``, its share ``score`` (0 to 1) and all ``languages`` of ``text``.

    Null and texts without a letter are ``und`` with score 0 and no languages.
    """
    @F.arrow_udf("struct<lang: string, score: double, languages: array<string>>")
    def found(texts: pa.Array) -> pa.Array:
        values = (t.as_py() for t in texts)
        rows = model.ready().predict(values) if model.names else [(UNDETERMINED, 0.0, [])] * len(texts)
        kind = pa.struct([("lang", pa.string()), ("score", pa.float64()), ("languages", pa.list_(pa.string()))])
        return pa.array([{"lang": a, "score": b, "languages": c} for a, b, c in rows], kind)

    return found(text)
