"""Repair the structure of conversations with the fewest edits.

A sound conversation has an optional system turn and then pairs of a user and
an assistant turn. Turns are kept, given another role, deleted or inserted, each
at a price, and the cheapest edits are found from the end backwards: the *cost
vector* of a place holds what the rest costs after each of the four things that
can stand before it (nothing, system, user, assistant).

Long conversations are cut into chunks that are worked on side by side:

1. Each chunk starts from a speculative cost vector at its end. After a few
   turns, vectors from different starts mostly differ by a constant only, and
   constants do not change which edits are best.
2. A fix-up pass hands each chunk the vector that really follows it and reruns
   it, only until old and new vectors differ by a constant.
3. With its true costs each chunk traces its edits for every way to enter it,
   and a last pass picks the way that the chunk before it leaves.

The second and third pass go through a conversation chunk by chunk. They read
one letter per turn and carry a vector, or a state, from chunk to chunk.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ngramkb.functions.words import WORD
from ngramkb.operators.ordering import numbered
from ngramkb.runtime import new_run_dir, stored

CHUNK = 1024
REROLE, DELETE, INSERT, CUT_OFF = 2, 3, 2, 1
# What stands before a place, and what each role may follow.
NOTHING, SYSTEM, USER, ASSISTANT = range(4)
FOLLOWS = {"s": {NOTHING: SYSTEM}, "u": {NOTHING: USER, SYSTEM: USER, ASSISTANT: USER}, "a": {USER: ASSISTANT}}
NEXT = (USER, USER, ASSISTANT, USER)  # after an inserted turn, or one with another role
ROLES = {USER: "user", ASSISTANT: "assistant"}
# One letter per turn: its role's initial (o: any other), for sound, cut-off and useless turns.
SOUND, CUT, USELESS = "suao", "SUAO", "0123"
Costs = tuple[int, int, int, int]


def _with_inserts(costs: list[int]) -> Costs:
    """The same place, when turns may be inserted before what follows."""
    user, assistant = costs[USER], costs[ASSISTANT]
    costs[USER], costs[ASSISTANT] = min(user, INSERT + assistant), min(assistant, INSERT + user)
    return tuple(min(c, INSERT + costs[NEXT[state]]) for state, c in enumerate(costs))


END: Costs = _with_inserts([0, 99, 99, 0])
SPECULATIVE: Costs = (0, 0, 0, 0)


def _edits(turn: str, state: int) -> Iterator[tuple[str, int, int]]:
    """What may be done with a turn after ``state``, in order of the letters: ``(edit, price, state after it)``."""
    yield "D", DELETE, state
    if turn not in USELESS:
        more = CUT_OFF if turn in CUT else 0
        role = turn.lower()
        if state in FOLLOWS.get(role, ()):
            yield "K", more, FOLLOWS[role][state]
        yield "R", REROLE + more, NEXT[state]


@lru_cache(None)
def costs_before(turn: str, after: Costs) -> Costs:
    """The cost vector before a turn, from that after it."""
    return _with_inserts([min(price + after[to] for _, price, to in _edits(turn, state)) for state in range(4)])


@lru_cache(None)
def _level(costs: Costs) -> Costs:
    """Vectors that differ by a constant are equal on their own level."""
    least = min(costs)
    return tuple(c - least for c in costs)


def costs_of_chunk(turns: str, end: Costs) -> Costs:
    for turn in reversed(turns):
        end = _level(costs_before(turn, end))
    return end


def fixed_up(turns: str, assumed: Costs, begin: Costs, end: Costs) -> Costs:
    """The vector before a chunk that ``end`` follows, if ``assumed`` at its end gave ``begin``."""
    for turn in reversed(turns):
        if assumed == end:
            return begin
        assumed, end = _level(costs_before(turn, assumed)), _level(costs_before(turn, end))
    return end


@lru_cache(None)
def _step(turn: str, after: Costs, state: int) -> tuple[str, int, int]:
    """The least letters of the cheapest edits up to and with this turn, their price, and the state after them."""
    now, letters, paid = costs_before(turn, after), "", 0
    while True:
        choices = list(_edits(turn, state))
        choices.insert(1, ("I", INSERT, NEXT[state]))
        for edit, price, to in choices:
            if price + (now if edit == "I" else after)[to] == now[state]:
                letters, paid, state = letters + edit, paid + price, to
                break
        if edit != "I":
            return letters, paid, state


def traced(turns: str, end: Costs, last: bool, state: int) -> tuple[str, int, int]:
    """``(edits, price, state after them)`` of a chunk entered in ``state``."""
    vectors = [end]
    for turn in reversed(turns):
        vectors.append(_level(costs_before(turn, vectors[-1])))
    letters, paid = [], 0
    for turn, after in zip(turns, reversed(vectors[:-1])):
        own, price, state = _step(turn, after, state)
        letters.append(own)
        paid += price
    while last and END[state]:
        letters.append("I")
        paid, state = paid + INSERT, NEXT[state]
    return "".join(letters), paid, state


def kept_turns(turns: str, edits: str, state: int) -> tuple[list[int | None], list[str | None]]:
    """Places of the turns that stay (None: inserted), and the new roles of those that get one."""
    places, roles, at = [], [], 0
    for edit in edits:
        if edit == "K":
            state = FOLLOWS[turns[at].lower()][state]
        elif edit != "D":
            state = NEXT[state]
        if edit != "D":
            places.append(None if edit == "I" else at)
            roles.append(None if edit == "K" else ROLES[state])
        at += edit != "I"
    return places, roles


def _speculate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        begins = [costs_of_chunk(turns, SPECULATIVE) for turns in batch["turns"].to_pylist()]
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(begins, pa.list_(pa.int32()))], [*batch.schema.names, "costs"])


def _fix_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Chunks come from the last of a conversation to its first; ``costs`` becomes the vector at a chunk's end."""
    before, begin = object(), END
    for batch in batches:
        ends, lasts = [], []
        for conv, turns, costs in zip(*(batch[c].to_pylist() for c in ("conv", "turns", "costs"))):
            lasts.append(conv != before)
            before, end = conv, END if conv != before else begin
            ends.append(end)
            begin = fixed_up(turns, SPECULATIVE, tuple(costs), _level(end))
        yield pa.RecordBatch.from_arrays([batch["conv"], batch["chunk"], batch["first"], batch["turns"],
                                          pa.array(ends, pa.list_(pa.int32())), pa.array(lasts)],
                                         ["conv", "chunk", "first", "turns", "costs", "last"])


def _trace(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each state in which a chunk may be entered: the one in which it is left."""
    for batch in batches:
        exits = [[traced(turns, tuple(costs), last, state)[2] for state in range(4)]
                 for turns, costs, last in zip(*(batch[c].to_pylist() for c in ("turns", "costs", "last")))]
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(exits, pa.list_(pa.int32()))], [*batch.schema.names, "exits"])


def _enter(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Chunks come in order; each gets the state that the one before it leaves, and whether the roles between them clash."""
    before, state, role = object(), NOTHING, ""
    for batch in batches:
        states, clashes = [], []
        for conv, turns, exits in zip(*(batch[c].to_pylist() for c in ("conv", "turns", "exits"))):
            initials = turns.translate(_INITIALS)
            if conv != before:
                before, state, role = conv, NOTHING, ""
            states.append(state)
            whole = role + initials
            clashes.append(sum(pair not in _SOUND_PAIRS for pair in zip(whole, whole[1:])))
            state, role = exits[state], initials[-1]
        yield pa.RecordBatch.from_arrays([*(batch[c] for c in ("conv", "chunk", "first", "turns", "costs", "last")),
                                          pa.array(states, pa.int32()), pa.array(clashes, pa.int64())],
                                         ["conv", "chunk", "first", "turns", "costs", "last", "state", "illegal"])


_INITIALS = str.maketrans(CUT + USELESS, SOUND * 2)
_SOUND_PAIRS = {("s", "u"), ("u", "a"), ("a", "u")}


def _write_edits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        edits, costs, places, roles = [], [], [], []
        for first, turns, end, last, state in zip(*(batch[c].to_pylist() for c in ("first", "turns", "costs", "last", "state"))):
            letters, paid, _ = traced(turns, tuple(end), last, state)
            own, new = kept_turns(turns, letters, state)
            edits.append(letters)
            costs.append(paid)
            places.append([None if at is None else first + at for at in own])
            roles.append(new)
        yield pa.RecordBatch.from_arrays(
            [batch["conv"], batch["chunk"], batch["illegal"], pa.array(edits), pa.array(costs, pa.int64()),
             pa.array(places, pa.list_(pa.int64())), pa.array(roles, pa.list_(pa.string()))],
            ["conv", "chunk", "illegal", "edits", "cost", "places", "roles"])


def _in_order(chunks: DataFrame, *order: Column) -> DataFrame:
    """All chunks of a conversation in one task, in order."""
    return chunks.repartition("conv").sortWithinPartitions("conv", *order)


@dataclass(frozen=True)
class Repair:
    """``audits``: a row per conversation; ``turns``: the repaired conversations."""

    audits: DataFrame
    turns: DataFrame


def repair(turns: DataFrame) -> Repair:
    """Repair ``turns`` (``conv_id, turn, role, text``), which are in order of ``turn``, null first.

    Turns with the same number follow by role and text. A null ``conv_id`` is a
    conversation of its own; null roles and texts count as empty. Other columns
    are not read.

    A turn is *blank* if its text has only ASCII white space, else a *duplicate*
    if the conversation has its role and text earlier, else *truncated* if the
    text does not end in ``.``, ``!`` or ``?``. Blank turns and duplicates must
    go. Of equally cheap edits, those count whose initials (Delete, Insert,
    Keep, Rerole) come first in the alphabet.

    ``audits`` has ``conv_id``, ``gaps`` (missing turn numbers between the least
    and the largest), ``blank``, ``duplicate``, ``truncated``, ``illegal``
    (neighbours whose roles may not follow each other), ``cost`` and ``audit``,
    the initials of all edits. ``turns`` has ``conv_id, chunk, place, role,
    text``; chunk and place give the order.
    """
    folder = new_run_dir(turns.sparkSession, "repair")
    text, role = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("text", "role"))
    # Compared as a struct, a null id is equal to itself.
    rows = turns.select(F.struct("conv_id").alias("conv"), "turn", role.alias("role"), text.alias("text"))
    key = F.xxhash64("role", "text")
    with numbered(rows, [F.col("conv"), F.col("turn").asc_nulls_first(), F.col("role"), F.col("text")]) as placed:
        placed = stored(placed.withColumns({
            "key": key, "blank": ~F.col("text").rlike(WORD),
            "ended": F.btrim("text", F.lit(" \t\n\x0b\f\r")).rlike(r"[.!?]\z")}), f"{folder}/rows")

    light = placed.drop("text")
    repeated = (light.groupBy("conv", "key").agg(F.min("position").alias("_first"), F.count(F.lit(1)).alias("_n"))
                .where("_n > 1").drop("_n"))
    initial = F.when(F.substring("role", 1, 1).isin("s", "u", "a"), F.instr(F.lit("sua"), F.substring("role", 1, 1))).otherwise(4)
    fault = (F.when(F.col("blank"), "blank").when(F.coalesce(F.col("position") > F.col("_first"), F.lit(False)), "duplicate")
             .when(~F.col("ended"), "truncated").otherwise("none"))
    letters = (F.when(F.col("fault").isin("blank", "duplicate"), USELESS).when(F.col("fault") == "truncated", CUT).otherwise(SOUND))
    judged = stored(light.join(repeated, ["conv", "key"], "left").withColumn("fault", fault)
                    .select("conv", "turn", "position", "fault", F.substring(letters, initial, F.lit(1)).alias("letter")),
                    f"{folder}/judged")
    faults = [F.sum((F.col("fault") == name).cast("bigint")).alias(name) for name in ("blank", "duplicate", "truncated")]
    numbers = (judged.groupBy("conv", "turn").agg(*faults).groupBy("conv").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count("turn"), F.lit(0)).cast("bigint").alias("gaps"),
        *(F.sum(name).alias(name) for name in ("blank", "duplicate", "truncated"))))

    conv = f"conv {judged.schema['conv'].dataType.simpleString()}"
    chunk = F.floor(F.col("position") / CHUNK)
    chunks = judged.groupBy("conv", chunk.alias("chunk")).agg(
        F.min("position").alias("first"),
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("position", "letter"))), lambda x: x["letter"]), "").alias("turns"))
    plain = f"{conv}, chunk bigint, first bigint, turns string, costs array<int>"
    ends = _in_order(chunks.mapInArrow(_speculate, plain), F.desc("chunk")).mapInArrow(_fix_up, plain + ", last boolean")
    exits = ends.repartition("conv", "chunk").mapInArrow(_trace, plain + ", last boolean, exits array<int>")
    entered = _in_order(exits, F.col("chunk")).mapInArrow(_enter, plain + ", last boolean, state int, illegal bigint")
    edited = stored(entered.repartition("conv", "chunk").mapInArrow(
        _write_edits, f"{conv}, chunk bigint, illegal bigint, edits string, cost bigint, places array<bigint>, roles array<string>"),
        f"{folder}/edits")

    written = F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("chunk", "edits"))), lambda x: x["edits"]), "")
    audits = edited.groupBy("conv").agg(F.sum("illegal").alias("illegal"), F.sum("cost").alias("cost"), written.alias("audit"))
    audits = numbers.join(audits, "conv").select("conv.conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit")

    left = edited.select("conv", "chunk", F.posexplode(F.arrays_zip("places", "roles")).alias("place", "turn")).select(
        "conv", "chunk", "place", F.col("turn.places").alias("position"), F.col("turn.roles").alias("new_role"))
    inserted = left.where("position is null").select("conv", "chunk", "place", F.col("new_role").alias("role"), F.lit("").alias("text"))
    kept = (left.where("position is not null").join(placed.select("position", "role", "text"), "position")
            .select("conv", "chunk", "place", F.coalesce("new_role", "role").alias("role"), "text"))
    return Repair(audits, kept.union(inserted).select("conv.conv_id", "chunk", "place", "role", "text"))


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    before, digest = None, None
    for batch in batches:
        ids, digests = [], []
        for conv, role, text in zip(*(batch[c].to_pylist() for c in ("conv", "role", "text"))):
            if conv != before:
                if digest is not None:
                    ids.append(before["conv_id"])
                    digests.append(digest.hexdigest())
                before, digest = conv, sha256()
            else:
                digest.update(b"\n")
            digest.update(f"{role}:{text}".encode())
        yield pa.RecordBatch.from_arrays([pa.array(ids, batch.schema.field("conv").type.field(0).type), pa.array(digests, pa.string())],
                                         ["conv_id", "sha256"])
    if digest is not None:
        kind = batch.schema.field("conv").type.field(0).type
        yield pa.RecordBatch.from_arrays([pa.array([before["conv_id"]], kind), pa.array([digest.hexdigest()])], ["conv_id", "sha256"])


def transcript_digests(turns: DataFrame) -> DataFrame:
    """``(conv_id, sha256)`` of each conversation of :func:`repair`, as lines of ``role:text``.

    SHA-256 reads a text from its start to its end, so a conversation passes
    through one task; it is sorted before and never held as a whole.
    """
    rows = turns.select(F.struct("conv_id").alias("conv"), "chunk", "place", "role", "text")
    return (rows.repartition("conv").sortWithinPartitions("conv", "chunk", "place").select("conv", "role", "text")
            .mapInArrow(_digests, f"conv_id {turns.schema['conv_id'].dataType.simpleString()}, sha256 string"))
