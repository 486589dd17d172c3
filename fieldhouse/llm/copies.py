"""Exact duplicates of whole texts, found by naming blocks.

A text is cut into blocks of fixed size. Every distinct block gets an integer
name, every distinct pair of neighbouring names gets one in turn, and so on
until a single name stands for the whole text. Names are 64-bit digests, which
alone could collide; so all blocks and pairs of the table are sorted by name
and compared, and should two different ones share a name, all are named anew
with the next seed. Equal names then prove equal texts.

Only this comparison moves text between machines, once, and repeated blocks
are merged before they move.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldhouse.llm.components import with_classes
from fieldhouse.llm.names import unused
from fieldhouse.workspace import shared_root

BLOCK_BYTES = 4096
ROWS_AT_ONCE = 500


def named_parts(text: bytes, seed: int, block_bytes: int = BLOCK_BYTES) -> tuple[int, list[tuple[int, bytes]]]:
    """The name of a whole text, and every name given on the way with what it stands for."""
    level, parts = 0, []
    contents = [b"\0" + text[at : at + block_bytes] for at in range(0, len(text) or 1, block_bytes)]
    while True:
        names = [xxhash.xxh3_64_intdigest(c, seed) - (1 << 63) for c in contents]
        parts += zip(names, contents)
        if len(names) == 1:
            return names[0], parts
        level += 1
        packed = [(n + (1 << 63)).to_bytes(8, "little") for n in names]
        contents = [bytes([level]) + b"".join(packed[at : at + 2]) for at in range(0, len(packed), 2)]


def compared(text: pa.Scalar) -> bytes:
    """The bytes that decide about equality: A-Z in lower case, all else unchanged; nothing for null."""
    return (text.as_py() or "").encode().lower()


def text_name(text: Column, seed: int) -> Column:
    """The ``name`` of a text and the ``digest`` of what is compared."""

    @F.arrow_udf("struct<name: bigint, digest: string>")
    def found(texts: pa.Array) -> pa.Array:
        rows = ((named_parts(t, seed)[0], hashlib.sha256(t).hexdigest()) for t in map(compared, texts))
        kind = pa.struct([("name", pa.int64()), ("digest", pa.string())])
        return pa.array([{"name": name, "digest": digest} for name, digest in rows], kind)

    return found(text)


def text_digest(text: Column) -> Column:
    @F.arrow_udf("string")
    def digest(texts: pa.Array) -> pa.Array:
        return pa.array([hashlib.sha256(compared(t)).hexdigest() for t in texts], pa.string())

    return digest(text)


def collision_free_seed(texts: DataFrame) -> int:
    """The first seed under which different blocks and pairs of a column of texts have different names."""

    def parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), ROWS_AT_ONCE):
                named = [part for t in batch.column(0)[at : at + ROWS_AT_ONCE] for part in named_parts(compared(t), seed)[1]]
                columns = [pa.array(c, kind) for c, kind in zip(zip(*named), (pa.int64(), pa.binary()))]
                yield pa.RecordBatch.from_arrays(columns, ["name", "content"])

    seed = 0
    while True:
        shared = texts.mapInArrow(parts, "name bigint, content binary").groupBy("name").agg(
            F.min("content").alias("least"), F.max("content").alias("most")
        )
        if shared.where("least != most").isEmpty():
            return seed
        seed += 1


def copy_classes(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per row of ``docs`` with the class of equal texts it belongs to.

    Texts are equal when they agree after lower-casing A-Z; null counts as
    empty text. The row with the largest key stays; among rows that also share
    the key, one. A class whose keys are all null keeps one of its rows.

    Columns: the key; ``keep_id``, the key of the row that stays; ``group_size``;
    ``kept``; ``text_sha256`` of the compared text.
    """
    spark = docs.sparkSession
    shared_root(spark)
    seed = collision_free_seed(docs.select(text))
    named = docs.select(
        F.col(key).alias("key"), text_name(F.col(text), seed).alias("found"), F.monotonically_increasing_id().alias("row")
    )
    named = named.select("key", "row", "found.name", F.col("found.digest").alias("text_sha256")).checkpoint()
    classes = named.groupBy("name").agg(
        F.max(F.struct("key", "row")).alias("stays"), F.count(F.lit(1)).alias("group_size")
    )
    return with_classes(named, classes, "name", "group_size").select(
        F.col("key").alias(key),
        F.col("stays.key").alias("keep_id"),
        "group_size",
        (F.col("row") == F.col("stays.row")).alias("kept"),
        "text_sha256",
    )


def without_copies(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with one row of each class of equal texts, all columns kept."""
    return one_of_each(docs, copy_classes(docs, key, text), key, "text_sha256", text_digest(F.col(text)))


def one_of_each(docs: DataFrame, classes: DataFrame, key: str, digest: str, own: Column) -> DataFrame:
    """The rows of ``docs`` that ``classes`` marks as ``kept``.

    Rows are told apart by their key and the digest ``own`` of their text, which
    ``classes`` has in column ``digest``; of rows that share both, one stays.
    """
    marks = classes.groupBy(F.col(key).alias("_key"), F.col(digest).alias("_digest")).agg(
        F.max("kept").alias("_kept"), F.count(F.lit(1)).alias("_rows")
    ).checkpoint()
    dropped = marks.where("not _kept").select("_key", "_digest")
    name = unused(docs, "_own")
    found = docs.withColumn(name, own)
    same = found[key].eqNullSafe(dropped["_key"]) & (found[name] == dropped["_digest"])
    kept = found.join(dropped, same, "left_anti")
    if not marks.where("_kept and _rows > 1").isEmpty():
        kept = kept.dropDuplicates([key, name])
    return kept.drop(name)
