"""Texts alike by their SimHash: every pair of fingerprints within a few bits is found.

A fingerprint has 64 bits, each the majority of that bit over the hashes of a
text's shingles. Two fingerprints within ``radius`` bits differ by no more than
that in their number of set bits, in each quarter and over all quarters together.
So fingerprints are laid out in tiles of equal counts per quarter, and tiles whose
counts differ by more than the radius are never compared. All others are compared
bit by bit with numpy, a tile at a time against all it can match, which misses
nothing. The number of tiles that one can match is fixed, so what is shuffled grows
in step with the texts.

Equal fingerprints are compared once, and a comparison returns a forest that ties
together what it found alike instead of all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import product

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldhouse.llm.components import components, with_classes
from fieldhouse.workspace import shared_root

QUARTERS = 4
TILE_ROWS = 4096
COMPARED = 1 << 21  # pairs of fingerprints held at a time
HASHED = 1 << 16  # shingle hashes held at a time


def fingerprint(text: str | None, words: int = 4) -> int:
    """The SimHash of a text's shingles of ``words`` words, repeats included; 0 without words.

    A-Z are lower-cased and words end at ASCII white space. A text of fewer words is
    one shingle. Shingles are hashed as UTF-8 with XXH64, seed 42.
    """
    found = (text or "").encode("utf-8", "replace").lower().split()
    if not found:
        return 0
    joined = b" ".join(found)
    ends = np.cumsum(np.fromiter(map(len, found), np.int64, len(found)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    last = ends[min(words, len(found)) - 1 :]
    set_bits = np.zeros(64, np.int64)
    for at in range(0, len(last), HASHED):
        spans = zip(starts[at : at + HASHED].tolist(), last[at : at + HASHED].tolist())
        hashes = np.array([xxhash.xxh64_intdigest(joined[a:b], 42) for a, b in spans], "<u8")
        set_bits += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(set_bits * 2 > len(last), bitorder="little").view("<i8")[0])


def fingerprints(text: Column, words: int = 4) -> Column:
    """:func:`fingerprint` of every text, as a signed 64-bit number."""

    @F.arrow_udf("bigint")
    def prints(texts: pa.Array) -> pa.Array:
        return pa.array([fingerprint(value.as_py(), words) for value in texts], pa.int64())

    return prints(text)


def forest(one: np.ndarray, other: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect what the links ``one`` - ``other`` connect, at most one for each end."""
    nodes, ends = np.unique(np.concatenate([one, other]), return_inverse=True)
    a, b = ends[: len(one)], ends[len(one) :]
    root = np.arange(len(nodes))
    while True:
        least = np.minimum(root[a], root[b])
        if (root[a] == least).all() and (root[b] == least).all():
            break
        np.minimum.at(root, root[a], least)
        np.minimum.at(root, root[b], least)
        while (root[root] != root).any():
            root = root[root]
    tied = root != np.arange(len(nodes))
    return nodes[tied], nodes[root[tied]]


def alike(tile: np.ndarray, others: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Links between the fingerprints of a tile and those within ``radius`` bits, as a forest."""
    found: tuple[np.ndarray, np.ndarray] = (np.zeros(0, np.int64), np.zeros(0, np.int64))
    step = max(1, COMPARED // max(1, len(others)))
    for at in range(0, len(tile), step):
        rows = tile[at : at + step]
        apart = (rows[:, None] ^ others[None, :]).view(np.uint64)  # of a signed number, numpy counts the absolute value's bits
        a, b = np.nonzero(np.bitwise_count(apart) <= radius)
        if len(a):
            found = forest(np.concatenate([found[0], rows[a]]), np.concatenate([found[1], others[b]]))
    return found


def close_links(prints: DataFrame, radius: int = 4) -> DataFrame:
    """Links (``a``, ``b``) that connect all of the distinct fingerprints ``print`` within ``radius`` bits.

    Tiles are known by their counts of set bits, of which there are at most 17 ** 4;
    that bounds the table of tile sizes, which is broadcast.
    """
    width = 64 // QUARTERS
    counts = [F.bit_count(F.shiftrightunsigned("print", i * width).bitwiseAND(F.lit((1 << width) - 1))) for i in range(QUARTERS)]
    base = 2 * (width + radius) + 1  # leaves room for steps out of the range on either side
    tile = sum((count.cast("bigint") * base**i for i, count in enumerate(counts)), F.lit(0))
    tiled = prints.select("print", tile.alias("tile"))
    sizes = tiled.groupBy("tile").agg(F.ceil(F.count(F.lit(1)) / TILE_ROWS).alias("parts"))
    part = F.pmod(F.xxhash64("print"), F.col("parts"))
    tiles = tiled.join(F.broadcast(sizes), "tile").groupBy("tile", part.alias("part")).agg(F.collect_list("print").alias("prints"))

    # Each tile goes to those it can match, of two to the one with the smaller number only.
    steps = [s for s in product(range(-radius, radius + 1), repeat=QUARTERS) if sum(map(abs, s)) <= radius]
    down = sorted({sum(x * base**i for i, x in enumerate(s)) for s in steps if sum(x * base**i for i, x in enumerate(s)) <= 0})
    sent = tiles.select(
        "prints", F.col("part").alias("from_part"), F.col("tile").alias("from_tile"),
        F.explode(F.transform(F.lit(down), lambda step: step + F.col("tile"))).alias("tile"),
    ).join(F.broadcast(sizes), "tile").withColumn("part", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("parts") - 1)))
    sent = sent.where((F.col("tile") < F.col("from_tile")) | (F.col("part") <= F.col("from_part")))
    met = sent.groupBy("tile", "part", "from_part").agg(F.flatten(F.collect_list("prints")).alias("others"))

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for tile, others in zip(batch.column("prints"), batch.column("others")):
                a, b = alike(tile.values.to_numpy(), others.values.to_numpy(), radius)
                if len(a):
                    yield pa.record_batch([pa.array(a), pa.array(b)], ["a", "b"])

    return met.join(tiles, ["tile", "part"]).select("prints", "others").mapInArrow(work, "a bigint, b bigint")


def similar_texts(
    docs: DataFrame, key: str = "doc_id", text: str = "text", words: int = 4, radius: int = 4
) -> DataFrame:
    """Each row's fingerprint and the smallest key that a chain of close fingerprints leads to.

    Columns: the key, ``fingerprint`` (16 hexadecimal digits), ``component_id``.
    Texts are close if their fingerprints differ in at most ``radius`` bits. A null
    text counts as empty; texts without words have the fingerprint 0, which is
    linked like any other. Rows with a null key are linked too but lend no id.
    Whole texts are read; other columns are left out.
    """
    shared_root(docs.sparkSession)
    rows = docs.select(F.col(key).alias("id"), fingerprints(F.col(text), words).alias("print")).checkpoint()
    prints = rows.groupBy("print").agg(F.min("id").alias("id"), F.count(F.lit(1)).alias("rows"))
    roots = components(close_links(prints, radius), "a", "b")
    tied = prints.join(roots.withColumnRenamed("node", "print"), "print", "left")
    tied = tied.select("print", "id", "rows", F.coalesce("root", "print").alias("root"))
    least = tied.groupBy("root").agg(F.min("id").alias("component_id"))
    known = with_classes(rows, tied.join(least, "root").select("print", "rows", "component_id"), "print", "rows")
    return known.select(F.col("id").alias(key), F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")
