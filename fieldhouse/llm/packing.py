"""Packing tokenised documents into training sequences of several lengths.

Documents are routed by length to context tiers (256, 512, ... up to the
longest window). Each tier is packed into windows of its own length: a window
starts with the longest waiting piece, its gap is filled from the pieces of
shorter tiers, longest fitting first, and a piece is cut only to close the last
gap. Short documents so share short windows and do not pay for long ones. Every
sequence ends up exactly as long as a power of two, so none needs padding.

Sequences of one length and of similar attention cost are then gathered into
step groups, so that the workers of a training step finish together.

Packing needs no shuffle: each task packs the documents it reads, a bounded
pool of tokens at a time.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldhouse.llm.wordtokens import word_tokenizer

SHORTEST_TIER = 256
POOL_TOKENS = 4_000_000  # tokens packed together
STEP_TOKENS = 16_384  # tokens of one training step
END_OF_TEXT = 1
SEQUENCES_PER_TASK = 1 << 33


class Piece(NamedTuple):
    document: int  # position in the pool
    start: int
    length: int


class Waiting:
    """Pieces waiting for a window, by length; finds the longest one that fits in constant time."""

    def __init__(self, longest: int):
        self.by_length: list[list[Piece]] = [[] for _ in range(longest + 1)]
        self.present = 0  # bit n is set when a piece of length n waits
        self.tokens = 0

    def add(self, piece: Piece) -> None:
        self.by_length[piece.length].append(piece)
        self.present |= 1 << piece.length
        self.tokens += piece.length

    def longest_up_to(self, length: int) -> int:
        """Length of the longest waiting piece of at most ``length``; 0 if none."""
        return max(0, (self.present & ((2 << length) - 1)).bit_length() - 1)

    def take(self, length: int) -> Piece:
        piece = self.by_length[length].pop()
        if not self.by_length[length]:
            self.present ^= 1 << length
        self.tokens -= length
        return piece


def pack(lengths: list[int], longest: int, shortest_tier: int = SHORTEST_TIER) -> Iterator[list[Piece]]:
    """Windows that hold every token of documents of the given lengths once.

    Each window's length is a power of two: a tier's own, or a smaller one for
    the last few windows when the remaining tokens no longer fill a tier.
    """
    waiting = Waiting(longest)
    for document, length in enumerate(lengths):
        whole = length - length % longest
        for start in range(0, whole, longest):
            yield [Piece(document, start, longest)]
        if length > whole:
            waiting.add(Piece(document, whole, length - whole))
    while waiting.tokens:
        first = waiting.longest_up_to(longest)
        tier = max(shortest_tier, 1 << (first - 1).bit_length())
        gap = min(tier, 1 << (waiting.tokens.bit_length() - 1))
        window = []
        while gap:
            fitting = waiting.longest_up_to(gap)
            if fitting:
                piece = waiting.take(fitting)
            else:
                whole = waiting.take((waiting.present & -waiting.present).bit_length() - 1)
                piece = whole._replace(length=gap)
                waiting.add(Piece(whole.document, whole.start + gap, whole.length - gap))
            window.append(piece)
            gap -= piece.length
        yield window


def step_groups(windows: list[list[Piece]], step_tokens: int) -> list[int]:
    """A group number for each window; a group's windows are equally long and cost about the same."""
    by_length = defaultdict(list)
    for at, window in enumerate(windows):
        by_length[sum(p.length for p in window)].append((sum(p.length**2 for p in window), at))
    groups, number = [0] * len(windows), 0
    for length in sorted(by_length):
        each = max(1, step_tokens // length)
        ranked = sorted(by_length[length])
        for rank, (_, at) in enumerate(ranked):
            groups[at] = number + rank // each
        number += -(-len(ranked) // each)
    return groups


PIECES = pa.schema([
    ("row", pa.int32()), ("start", pa.int64()), ("length", pa.int64()), ("token_ids", pa.binary()),
    ("doc_tokens", pa.int64()), ("sequence_id", pa.int64()), ("offset", pa.int64()),
    ("sequence_length", pa.int64()), ("step_id", pa.int64()),
])


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    key: str = "doc_id",
    text: str = "text",
    window: int = 2048,
    shortest_tier: int = SHORTEST_TIER,
    step_tokens: int = STEP_TOKENS,
    pool_tokens: int = POOL_TOKENS,
) -> DataFrame:
    """One row per piece of a document, placed in a training sequence.

    A document's tokens are those of the tokenizer file and an end mark; null
    and empty texts consist of the end mark alone. Rows with a null or repeated
    key are packed like any other. Other columns are not read.

    Columns: the key; ``start`` and ``length`` of the piece in its document's
    tokens; ``token_ids`` as little-endian unsigned 32-bit integers;
    ``doc_tokens`` of the document; ``sequence_id`` and the piece's ``offset``
    there; the ``sequence_length``; ``step_id``, the group of sequences that
    make one training step.
    """
    key_type = docs.schema[key].dataType
    schema = f"`{key}` {key_type.simpleString()}, " + (
        "start bigint, length bigint, token_ids binary, doc_tokens bigint, "
        "sequence_id bigint, offset bigint, sequence_length bigint, step_id bigint"
    )

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = word_tokenizer(tokenizer_file)
        context = TaskContext.get()
        first = (context.partitionId() if context else 0) * SEQUENCES_PER_TASK
        sequences = steps = first
        end = END_OF_TEXT.to_bytes(4, "little")
        for keys, tokens in pools(batches, tokenizer, end, pool_tokens):
            windows = list(pack([len(t) // 4 for t in tokens], window, shortest_tier))
            groups = step_groups(windows, step_tokens)
            for at in range(0, len(windows), 2000):
                yield placed(keys, tokens, windows[at : at + 2000], groups[at : at + 2000], sequences + at, steps)
            sequences += len(windows)
            steps += max(groups, default=-1) + 1

    def placed(keys, tokens, windows, groups, sequence, step) -> pa.RecordBatch:
        rows = []
        for at, (pieces, group) in enumerate(zip(windows, groups)):
            offset, length = 0, sum(p.length for p in pieces)
            for p in pieces:
                ids = tokens[p.document][4 * p.start : 4 * (p.start + p.length)]
                rows.append((p.document, p.start, p.length, ids, len(tokens[p.document]) // 4,
                             sequence + at, offset, length, step + group))
                offset += p.length
        columns = [pa.array(c, f.type) for c, f in zip(zip(*rows), PIECES)]
        return pa.RecordBatch.from_arrays([keys.take(columns[0]), *columns[1:]], [key, *PIECES.names[1:]])

    return docs.select(F.col(key), F.col(text)).mapInArrow(packed, schema)


def pools(
    batches: Iterator[pa.RecordBatch], tokenizer, end: bytes, pool_tokens: int
) -> Iterator[tuple[pa.Array, list[bytes]]]:
    """Keys and token ids of the documents, as many at a time as make up a pool."""
    keys, tokens, size = [], [], 0
    for batch in batches:
        own = [ids + end for ids in tokenizer.encode_all(t.as_py() for t in batch.column(1))]
        keys.append(batch.column(0))
        tokens += own
        size += sum(map(len, own)) // 4
        if size >= pool_tokens:
            yield pa.concat_arrays(keys), tokens
            keys, tokens, size = [], [], 0
    if tokens:
        yield pa.concat_arrays(keys), tokens
