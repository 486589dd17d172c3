"""Near duplicates by ProbMinHash over weighted word shingles.

A text is the set of its five-word shingles, weighted by how often they occur.
Each shingle sends arrivals of a Poisson process whose rate is its weight to
randomly chosen registers; a register keeps the shingle that arrived first. Two
texts agree in a register with the probability Jaccard similarity of their
weighted shingles. A shingle stops sending once its next arrival comes too late
for every register, so long texts cost little more than reading them. Texts that
repeat shingles draw registers a second time with every weight 1, so that they
also meet texts that hold the same shingles in other numbers.

Registers are grouped into bands; texts that agree in a whole band are
candidates. They are compared shingle by shingle with the most central text of
their band group, the one that agrees most often with others, which for edited
copies is the text they stem from. Members that thereby fall into one class need
no further comparison. Between the classes that remain, texts are compared only
if they share one of their rarest shingles, which every link must (prefix
filtering), so a large group of copies does not grow into all its pairs.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldhouse.llm.components import components, with_classes
from fieldhouse.llm.copies import one_of_each
from fieldhouse.llm.memory import remembered
from fieldhouse.workspace import shared_root

SHINGLE_WORDS = 5
BANDS, ROWS = 32, 6
SIMILARITY = 0.8
REMEMBERED = 150_000  # words whose hashes a worker keeps
SHINGLES_AT_ONCE = 500_000
STEP = 0x9E3779B97F4A7C15


def mixed(x: np.ndarray) -> np.ndarray:
    """Well spread 64-bit integers, one for each given."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class WordHashes(dict):
    def __missing__(self, word: str) -> int:
        found = xxhash.xxh3_64_intdigest(word)
        if len(self) < REMEMBERED:
            self[word] = found
        return found


def shingles(text: str | None) -> np.ndarray:
    """Hashes of all five-word shingles of a text, in lower case; shorter texts are one shingle."""
    words = (text or "").lower().split()
    known = remembered("word hashes", WordHashes)
    hashes = np.fromiter(map(known.__getitem__, words), np.uint64, len(words))
    span = min(SHINGLE_WORDS, len(words))
    if not span:
        return hashes
    joined = np.zeros(len(words) - span + 1, np.uint64)
    for at in range(span):
        joined = joined * np.uint64(STEP) + hashes[at : len(words) - span + 1 + at]
    return mixed(joined)


def first_arrivals(elements: np.ndarray, weights: np.ndarray, owner: np.ndarray, owners: int, registers: int) -> np.ndarray:
    """For each owner and register the element that arrives first (owners x registers)."""
    earliest = np.full(owners * registers, np.inf)
    winner = np.zeros(owners * registers, np.uint64)
    time, latest, turn, next_look = np.zeros(len(elements)), np.full(owners, np.inf), 0, 1
    while len(elements):
        turn += 1
        drawn = mixed(elements + np.uint64(turn * STEP % 2**64))
        time = time - np.log1p((drawn >> np.uint64(11)) * -(2.0**-53)) / weights
        early = time < latest[owner]
        elements, weights, owner, time, drawn = (x[early] for x in (elements, weights, owner, time, drawn))
        register = owner * registers + (mixed(drawn) % np.uint64(registers)).astype(np.int64)
        np.minimum.at(earliest, register, time)
        won = earliest[register] == time
        winner[register[won]] = elements[won]
        if turn == next_look:  # late arrivals change nothing, so the limit may lag behind
            latest = earliest.reshape(owners, registers).max(1)
            next_look += 1 + turn // 4
    return winner.reshape(owners, registers)


def band_keys(texts: list[np.ndarray], bands: int, rows: int) -> list[np.ndarray]:
    """The 64-bit keys of each text's bands; texts without shingles get keys too.

    A text that repeats shingles also has the keys it would have without the repetitions.
    """
    weighted = [np.unique(t, return_counts=True) for t in texts]
    keys = list(weighted_keys(weighted, bands, rows)) if texts else []
    repeating = [i for i, (_, times) in enumerate(weighted) if (times > 1).any()]
    if repeating:
        once = [(weighted[i][0], np.ones(len(weighted[i][0]))) for i in repeating]
        for i, own in zip(repeating, weighted_keys(once, bands, rows)):
            keys[i] = np.append(keys[i], own[own != keys[i]])
    return keys


def weighted_keys(weighted: list[tuple[np.ndarray, np.ndarray]], bands: int, rows: int) -> np.ndarray:
    """A key for each text and band (texts x bands), from the texts' distinct shingles and their weights."""
    texts = range(len(weighted))
    owner = np.repeat(np.arange(len(texts)), [len(e) for e, _ in weighted])
    elements = np.concatenate([e for e, _ in weighted])
    weights = np.concatenate([w for _, w in weighted]).astype(float)
    first = first_arrivals(elements, weights, owner, len(texts), bands * rows).reshape(len(texts), bands, rows)
    keys = np.tile(np.arange(bands, dtype=np.uint64), (len(texts), 1))
    for row in range(rows):
        keys = mixed(keys * np.uint64(STEP) + first[:, :, row])
    return keys.view(np.int64)


def in_slices(texts: Iterable[str | None]) -> Iterator[list[np.ndarray]]:
    some, size = [], 0
    for text in texts:
        some.append(shingles(text))
        size += len(some[-1])
        if size >= SHINGLES_AT_ONCE:
            yield some
            some, size = [], 0
    if some:
        yield some


def text_identity(text: Column) -> Column:
    """A 128-bit digest of a text's words; null without words."""

    @F.arrow_udf("binary")
    def digest(texts: pa.Array) -> pa.Array:
        words = (" ".join((t or "").lower().split()) for t in (x.as_py() for x in texts))
        return pa.array([xxhash.xxh3_128_digest(w) if w else None for w in words], pa.binary())

    return digest(text)


def text_bands(text: Column, bands: int, rows: int) -> Column:
    @F.arrow_udf("array<bigint>")
    def keys(texts: pa.Array) -> pa.Array:
        found = [own for some in in_slices(t.as_py() for t in texts) for own in band_keys(some, bands, rows)]
        ends = np.cumsum([0, *map(len, found)], dtype=np.int32)
        return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate([np.zeros(0, np.int64), *found])))

    return keys(text)


def text_shingles(text: Column) -> Column:
    """The distinct shingles of a text as 32-bit hashes."""

    @F.arrow_udf("array<int>")
    def hashes(texts: pa.Array) -> pa.Array:
        rows = [np.unique(shingles(t).astype(np.uint32)).view(np.int32) for t in (x.as_py() for x in texts)]
        return pa.array(rows, pa.list_(pa.int32()))

    return hashes(text)


def links(pairs: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    """The pairs of texts (``a``, ``b``) whose sets of shingles are similar enough."""
    left = sets.select(F.col("node").alias("a"), F.col("shingles").alias("one"))
    right = sets.select(F.col("node").alias("b"), F.col("shingles").alias("other"))
    both = F.size(F.array_intersect("one", "other"))
    enough = both >= similarity * (F.size("one") + F.size("other") - both)
    return pairs.join(right, "b").join(left, "a").where(enough).select("a", "b")


def with_centres(grouped: DataFrame) -> DataFrame:
    """Members of band groups (``band``, ``node``, ``size``) with the ``centre`` of their group.

    The centre is the member whose groups are the largest taken together.
    """
    reach = grouped.groupBy("node").agg(F.sum("size").alias("reach"))
    central = F.max(F.struct("reach", "node"))["node"].alias("centre")
    return grouped.select("band", "node").join(grouped.join(reach, "node").groupBy("band").agg(central), "band")


def unsettled(grouped: DataFrame, roots: DataFrame) -> DataFrame:
    """Texts (``node``, ``root``) of band groups that hold more than one class."""
    classed = grouped.join(roots, "node", "left").select("band", "node", F.coalesce("root", "node").alias("root"))
    mixed_bands = classed.groupBy("band").agg(F.min("root").alias("least"), F.max("root").alias("most")).where("least != most")
    return classed.join(mixed_bands, "band", "left_semi").select("node", "root").distinct()


def rare_matches(texts: DataFrame, similarity: float) -> DataFrame:
    """Pairs of texts (``a``, ``b``) of different classes that may be similar enough.

    Shingles are ordered from rare to frequent. The first one that two similar
    texts share leaves room for all others they must share after it, so only
    the first few shingles of each text need to be matched, and only where both
    positions leave that room. No pair that is similar enough is missed.
    """
    each = texts.select("node", F.explode("shingles").alias("shingle"))
    counts = each.groupBy("shingle").agg(F.count(F.lit(1)).alias("texts")).where("texts > 1")
    shared = each.join(counts, "shingle").groupBy("node").agg(F.array_sort(F.collect_list(F.struct("texts", "shingle"))).alias("shared"))
    # shingles of one text only come first and match nothing; ``left`` counts a shingle and those after it
    ranked = texts.select("node", "root", F.size("shingles").alias("all")).join(shared, "node").select(
        "node", "root", "all", F.size("shared").alias("common"), F.posexplode("shared").alias("at", "found")
    ).select("node", "root", "all", (F.col("common") - F.col("at")).alias("left"), F.col("found.shingle").alias("shingle"))
    first = ranked.where(F.col("left") >= similarity * F.col("all") - 1e-6).checkpoint()
    a, b = first.alias("a"), first.alias("b")
    room = F.least("a.left", "b.left") * (1 + similarity) >= similarity * (F.col("a.all") + F.col("b.all")) - 1e-6
    met = (F.col("a.shingle") == F.col("b.shingle")) & (F.col("a.node") < F.col("b.node")) & (F.col("a.root") != F.col("b.root"))
    return a.join(b, met & room).select(F.col("a.node").alias("a"), F.col("b.node").alias("b")).distinct()


def near_duplicates(
    docs: DataFrame, key: str = "doc_id", text: str = "text",
    similarity: float = SIMILARITY, bands: int = BANDS, rows: int = ROWS,
) -> DataFrame:
    """One row per row of ``docs`` with its class of near duplicates.

    Two texts are linked when they share at least ``similarity`` of their
    distinct five-word shingles (in lower case); classes are what links
    connect. Texts with the same words are one class without comparison. Null
    texts and texts without words stay alone.

    Columns: the key; ``class_id``, the smallest key of the class;
    ``class_size``; ``kept``, true for one row of each class; ``words_digest``,
    which tells different texts apart.
    """
    shared_root(docs.sparkSession)
    source = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    named = source.select(
        "key", F.monotonically_increasing_id().alias("row"), text_identity(F.col("text")).alias("node"),
        text_bands(F.col("text"), bands, rows).alias("bands"),
    ).checkpoint()
    worded = named.where("node is not null")
    distinct = worded.groupBy("node").agg(F.first("bands").alias("bands"))
    members = distinct.select("node", F.explode("bands").alias("band"))
    sizes = members.groupBy("band").agg(F.count(F.lit(1)).alias("size")).where("size > 1")
    grouped = with_centres(members.join(sizes, "band").checkpoint()).checkpoint()

    involved = grouped.select("node").distinct()
    # rows may come in another order when they are read again, so texts are known by their words
    texts = source.select(text_identity(F.col("text")).alias("node"), "text").where("node is not null")
    texts = texts.groupBy("node").agg(F.first("text").alias("text"))
    sets = texts.join(involved, "node").select("node", text_shingles(F.col("text")).alias("shingles")).checkpoint()

    pairs = grouped.where("node != centre").select(F.col("node").alias("a"), F.col("centre").alias("b")).distinct()
    found = links(pairs, sets, similarity).checkpoint()
    roots = components(found, "a", "b")
    apart = unsettled(grouped, roots)
    more = links(rare_matches(sets.join(apart, "node"), similarity), sets, similarity).checkpoint()
    if not more.isEmpty():
        roots = components(found.union(more), "a", "b")

    classed = named.join(roots, "node", "left").select(
        "key", "row", "node",
        F.coalesce("root", "node", F.concat(F.lit(b"alone"), F.col("row").cast("string").cast("binary"))).alias("class"),
    )
    classes = classed.groupBy("class").agg(
        F.min("key").alias("class_id"), F.min(F.struct(F.col("key").isNull(), "key", "row"))["row"].alias("stays"),
        F.count(F.lit(1)).alias("class_size"),
    )
    return with_classes(classed, classes, "class", "class_size").select(
        F.col("key").alias(key), "class_id", "class_size", (F.col("row") == F.col("stays")).alias("kept"),
        F.col("node").alias("words_digest"),
    )


def without_near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with one row of each class of near duplicates, all columns kept.

    Texts without words stay. Rows are told apart by key and words; of rows
    that share both, one stays.
    """
    return one_of_each(docs, near_duplicates(docs, key, text), key, "words_digest", text_identity(F.col(text)))
