"""Conversations brought back into the order system, user, assistant, user, assistant ...

A turn may be blank, said twice or cut off, and roles may repeat. The cheapest
edits (keep, change the role, delete, insert) that restore the order are a
shortest path through four states: nothing yet, after the system prompt, after
the user, after the assistant. It is found by divide and conquer: the costs of
reaching each state in the middle of a conversation from its start and of
finishing from there meet, the best state is fixed and both halves are solved
alone. So no table of all turns and states is ever held.

Spark numbers and judges the turns and hands Python one small number for each.
Conversations stream through a task in order, their texts never do: edits are
joined with them afterwards. Memory grows by one byte a turn.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fieldhouse.workspace import shared_root

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
COST = {KEEP: 0, REROLE: 1, DELETE: 2, INSERT: 5}
CUT_OFF = 5  # added for a truncated turn that stays
NOTHING, SYSTEM, USER, ASSISTANT, END = range(5)
WHITE = " \t\n\x0b\f\r"
FAULTS = ("blank", "duplicate", "truncated")
ROLES = "sua"  # initials; any other role is none of them


def spoken(state: int) -> int:
    """The state after the one role, user or assistant, that may be put in here."""
    return ASSISTANT if state == USER else USER


def steps_of(kind: int) -> list[list[tuple[int, int, str]]]:
    """For each state the (state after, cost, edits) of passing one turn, cheapest and first in order."""
    role, fault = divmod(kind, 3)
    found = []
    for start in range(4):
        best: dict[int, tuple[int, str]] = {}
        at, cost, edits = start, 0, ""
        for _ in range(3):  # with no, one or two turns inserted before it; more lead nowhere new
            ways = [(at, COST[DELETE], DELETE)]
            if fault != 1:
                ways.append((spoken(at), COST[REROLE] + CUT_OFF * (fault == 2), REROLE))
                if (role == 0 and at == NOTHING) or (role > 0 and spoken(at) == role + 1):
                    ways.append((role + 1, COST[KEEP] + CUT_OFF * (fault == 2), KEEP))
            for after, more, edit in ways:
                best[after] = min(best.get(after, (1 << 60, "")), (cost + more, edits + edit))
            at, cost, edits = spoken(at), cost + COST[INSERT], edits + INSERT
        found.append([(after, *way) for after, way in best.items()])
    return found


STEPS = [steps_of(kind) for kind in range(12)]
# A last step ends the conversation after nothing or an assistant, inserting what is missing.
FINISH = len(STEPS)
STEPS.append([[(END, COST[INSERT] * n, INSERT * n)] for n in (0, 2, 1, 0)])


def reached(turns: bytes, start: int) -> dict[int, tuple[int, int]]:
    """The cost of reaching each state after ``turns``, and the place of its edits among those of the others.

    Of equally cheap edits the first in order count. Edits leading to different
    states differ, and no turn's edits begin those of another, so their order is
    that of the edits before the last turn, then of the last turn's own.
    """
    best = {start: (0, 0)}
    for turn in turns:
        found: dict[int, tuple[int, int, str]] = {}
        for state, (cost, place) in best.items():
            for after, more, edits in STEPS[turn][state]:
                way = (cost + more, place, edits)
                if after not in found or way < found[after]:
                    found[after] = way
        order = sorted(found, key=lambda state: found[state][1:])
        best = {state: (found[state][0], place) for place, state in enumerate(order)}
    return best


def remaining(turns: bytes, end: int) -> dict[int, int]:
    """The cost of getting from each state through ``turns`` to ``end``."""
    costs = {end: 0}
    for turn in reversed(turns):
        costs = {
            state: min(ways) for state, steps in enumerate(STEPS[turn])
            if (ways := [more + costs[after] for after, more, _ in steps if after in costs])
        }
    return costs


def cheapest(turns: bytes, start: int, end: int) -> Iterator[str]:
    """The edits of each turn on the cheapest way from ``start`` to ``end``, the first in order if several are."""
    if len(turns) == 1:
        yield next(edits for after, _, edits in STEPS[turns[0]][start] if after == end)
        return
    middle = len(turns) // 2
    before, after = reached(turns[:middle], start), remaining(turns[middle:], end)
    crossing = min((cost + after[state], place, state) for state, (cost, place) in before.items() if state in after)[2]
    yield from cheapest(turns[:middle], start, crossing)
    yield from cheapest(turns[middle:], crossing, end)


@lru_cache(1 << 14)
def short(turns: bytes) -> tuple[str, ...]:
    return tuple(cheapest(turns, NOTHING, END))


def repaired(turns: bytes) -> Iterator[tuple[int, str, str | None]]:
    """Every edit of a conversation: the turn (from 1) it stands at, the edit, and the role given to a turn."""
    turns += bytes([FINISH])
    state = NOTHING
    for number, edits in enumerate(short(turns) if len(turns) <= 12 else cheapest(turns, NOTHING, END), 1):
        for edit in edits:
            role = None
            if edit in (INSERT, REROLE):
                state = spoken(state)
                role = "user" if state == USER else "assistant"
            elif edit == KEEP:
                state = turns[number - 1] // 3 + 1
            yield number, edit, role


def turns_in_order(conversations: DataFrame, key: str, turn: str, role: str, text: str) -> DataFrame:
    """Turns numbered within their conversation (``position``), with ``fault`` and ``misplaced``."""
    order = Window.partitionBy("key").orderBy("position")
    visible = F.rtrim(F.coalesce("text", F.lit("")), F.lit(WHITE))
    again = F.row_number().over(Window.partitionBy("key", "role", "text").orderBy("position")) > 1
    pair = F.concat(F.lag("initial").over(order), "initial")
    rows = conversations.select(
        F.col(key).alias("key"), F.col(turn).alias("turn"), F.col(role).alias("role"), F.col(text).alias("text")
    ).repartition("key")
    place = F.row_number().over(Window.partitionBy("key").orderBy("turn", "role", "text"))
    rows = rows.withColumn("position", place).withColumn("initial", F.coalesce(F.left("role", F.lit(1)), F.lit("")))
    fault = F.when(visible == "", "blank").when(again, "duplicate").when(~F.right(visible, F.lit(1)).isin(*".!?"), "truncated")
    return rows.withColumn("misplaced", (F.col("position") > 1) & ~pair.isin("su", "ua", "au")).withColumn("fault", fault)


def edits_of(turns: DataFrame) -> DataFrame:
    """The edits of every conversation (``key, position, place, edit, given``), ``place`` counting them."""
    role = F.coalesce(*[F.when(F.col("initial") == r, i) for i, r in enumerate(ROLES)], F.lit(3))
    fault = F.when(F.col("fault") == "truncated", 2).when(F.col("fault").isNotNull(), 1).otherwise(0)
    kind = turns.schema["key"].dataType.simpleString()

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = None

        def edited(key: pa.Array, turns: bytes) -> Iterator[pa.RecordBatch]:
            rows: list[tuple] = []
            for place, edit in enumerate(repaired(turns), 1):
                rows.append((place, *edit))
                if len(rows) == 50_000:
                    yield rows_of(key, rows)
                    rows = []
            yield rows_of(key, rows)

        def rows_of(key: pa.Array, rows: list[tuple]) -> pa.RecordBatch:
            places, positions, edits, given = zip(*rows) if rows else ((),) * 4
            return pa.record_batch([
                key.take(pa.array(np.zeros(len(rows), np.int64))), pa.array(positions, pa.int64()),
                pa.array(places, pa.int64()), pa.array(edits, pa.string()), pa.array(given, pa.string()),
            ], ["key", "position", "place", "edit", "given"])

        def joined(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            """Many small results as few batches."""
            waiting, rows = [], 0
            for part in parts:
                waiting.append(part)
                rows += part.num_rows
                if rows >= 50_000:
                    yield from pa.Table.from_batches(waiting).combine_chunks().to_batches()
                    waiting, rows = [], 0
            if waiting:
                yield from pa.Table.from_batches(waiting).combine_chunks().to_batches()

        def conversations() -> Iterator[pa.RecordBatch]:
            key, turns = None, bytearray()
            for batch in batches:
                numbers = batch.column("kind").to_numpy().astype(np.uint8).tobytes()
                starts = np.flatnonzero(batch.column("position").to_numpy() == 1).tolist()
                at = 0
                for start in [*starts, len(numbers)]:
                    turns += numbers[at:start]
                    if start < len(numbers):  # a new conversation begins
                        if key is not None:
                            yield from edited(key, bytes(turns))
                        key, turns = batch.column("key").slice(start, 1), bytearray()
                    at = start
            if key is not None:
                yield from edited(key, bytes(turns))

        yield from joined(conversations())

    numbered = turns.select("key", "position", (role * 3 + fault).cast("int").alias("kind"))
    in_order = numbered.repartition("key").sortWithinPartitions("key", "position")
    return in_order.mapInArrow(work, f"key {kind}, position bigint, place bigint, edit string, given string")


def repair_conversations(
    conversations: DataFrame, key: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text"
) -> tuple[DataFrame, DataFrame]:
    """The turns of each conversation as found, and as repaired.

    Turns are taken by ``turn`` (nulls first), those that share it by role and
    text. A turn is ``blank`` without a visible character, a ``duplicate`` if its
    role and text came before, ``truncated`` if it does not end with ``.``, ``!``
    or ``?``; the first that holds is its ``fault``. ``misplaced`` turns have a role
    that can't follow the one before. Roles are told by their initials; a null role
    is none of them, a null text is blank, and rows with a null key are one
    conversation. Other columns are left out.

    Blank and repeated turns are deleted. Otherwise the cheapest edits are made
    after which an optional system turn and one or more pairs of user and
    assistant remain, or nothing; of equally cheap ones, those whose letters come
    first in order.

    Returns the turns (``key, turn, role, text, position, initial, misplaced,
    fault``) and the edits (``key, place, edit, role, text, fault``): ``edit`` is K
    (kept), R (new role), D (deleted, shown as it was) or I (inserted, without text).
    """
    shared_root(conversations.sparkSession)
    turns = turns_in_order(conversations, key, turn, role, text).checkpoint()
    edits, own = edits_of(turns).alias("edits"), turns.alias("own")
    same = F.col("edits.key").eqNullSafe(F.col("own.key")) & (F.col("edits.position") == F.col("own.position"))
    put_in = F.col("edit") == INSERT
    return turns, edits.join(own, same, "left").select(
        "edits.key", "place", "edit", F.coalesce("given", "role").alias("role"),
        F.when(put_in, "").otherwise(F.col("text")).alias("text"), F.when(~put_in, F.col("fault")).alias("fault"),
    )


def transcripts(edits: DataFrame) -> DataFrame:
    """For each conversation the letters of its edits (``audit``) and the SHA-256 of what remains.

    The digest is that of the lines ``role:text``, joined by line breaks. Lines
    stream through the digest in order, so no conversation is held as one text.
    """
    kind = edits.schema["key"].dataType.simpleString()

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["key", "audit", "repaired_sha256"]

        def row(key: pa.Array, audit: list[str], digest) -> pa.RecordBatch:
            return pa.record_batch([key, pa.array(["".join(audit)]), pa.array([digest.hexdigest()])], names)

        key, audit, digest, first, done = None, [], None, True, []
        for batch in batches:
            columns = (batch.column(c).to_pylist() for c in ("place", "edit", "line"))
            for number, (place, edit, line) in enumerate(zip(*columns)):
                if place == 1:
                    if key is not None:
                        done.append(row(key, audit, digest))
                    key, audit, digest, first = batch.column("key").slice(number, 1), [], hashlib.sha256(), True
                audit.append(edit)
                if edit != DELETE:
                    digest.update(("" if first else "\n").encode() + line.encode())
                    first = False
            if done:
                yield from pa.Table.from_batches(done).combine_chunks().to_batches()
                done = []
        if key is not None:
            yield row(key, audit, digest)

    line = F.concat(F.coalesce("role", F.lit("")), F.lit(":"), F.coalesce("text", F.lit("")))
    lines = edits.select("key", "place", "edit", F.when(F.col("edit") != DELETE, line).alias("line"))
    in_order = lines.repartition("key").sortWithinPartitions("key", "place")
    return in_order.mapInArrow(work, f"key {kind}, audit string, repaired_sha256 string")


def conversation_report(
    conversations: DataFrame, key: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text"
) -> DataFrame:
    """One row per conversation: its faults, the cost of the repair, the edits and a digest of the result.

    ``gaps`` counts the turn numbers missing between the first and the last,
    ``illegal`` the turns whose role can't follow the one before. See
    :func:`repair_conversations` for the rest.
    """
    turns, edits = repair_conversations(conversations, key, turn, role, text)
    edits = edits.checkpoint()
    span = F.max("turn") - F.min("turn") + 1
    # Equal turns are adjacent, so a turn number is new if the one before differs.
    new = F.col("turn").isNotNull() & ~F.col("turn").eqNullSafe(F.lag("turn").over(Window.partitionBy("key").orderBy("position")))
    found = turns.withColumn("new", new).groupBy("key").agg(
        F.coalesce(span - F.count_if("new"), F.lit(0)).cast("long").alias("gaps"),
        *[F.count_if(F.col("fault") == fault).alias(fault) for fault in FAULTS],
        F.count_if("misplaced").alias("illegal"),
    )
    price = F.coalesce(*[F.when(F.col("edit") == edit, cost) for edit, cost in COST.items()])
    stays: Column = F.coalesce((F.col("fault") == "truncated") & (F.col("edit") != DELETE), F.lit(False))
    costs = edits.groupBy("key").agg(F.sum(price + F.when(stays, CUT_OFF).otherwise(0)).cast("long").alias("cost"))
    joined = found.alias("f").join(costs.alias("c"), F.expr("f.key <=> c.key")).join(
        transcripts(edits).alias("t"), F.expr("f.key <=> t.key")
    )
    return joined.select(F.col("f.key").alias(key), "gaps", *FAULTS, "illegal", "cost", "audit", "repaired_sha256")
