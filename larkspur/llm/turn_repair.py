"""Repairing the order of speakers in conversations at the least cost.

A conversation should be an optional system turn and then pairs of a user and
an assistant turn, or nothing at all.  Turns may be kept, given another role
or deleted, and empty turns may be inserted; a dynamic program over four
states (what was said last) finds the cheapest edits.

Turns are partitioned by conversation and sorted, and stream through Python
batch by batch with only the program's state in memory.  A first pass runs from
the last turn to the first and leaves on every turn one byte: the best edit in
each state.  Spark sorts the turns back, spilling to disk what does not fit, and
a second pass follows those bytes from the first turn to the last.  So a
conversation of any length takes no more memory than a short one.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: What was said last.
START, SYSTEM, USER, ASSISTANT = range(4)
ROLES = {USER: "user", ASSISTANT: "assistant"}
KEEP, REROLE, DELETE, INSERT, UNFINISHED = 0, 1, 2, 5, 5
EDITS = "DIKR"
#: The cost of what is missing after the last turn.
AT_END = (0, 2 * INSERT, INSERT, 0)

BLANKS = " \t\n\v\f\r"
TURNS = "turn long, fault string, old_role string, edit string, role string, text string"


def _answer(state: int) -> int:
    """The state after the next user or assistant turn."""
    return ASSISTANT if state == USER else USER


def _kept(state: int, initial: str) -> int | None:
    """The state after a turn whose role begins with ``initial``, if it may stand here."""
    if initial == "s" and state == START:
        return SYSTEM
    return _answer(state) if initial == ROLES[_answer(state)][0] else None


@lru_cache(maxsize=None)
def best_edits(ahead: tuple[int, ...], initial: str, fault: str | None) -> tuple[tuple[int, ...], int]:
    """The costs from each state before a turn on, given those after it, and the first edit of each.

    Costs are relative to the smallest, which leaves few different calls.  Of
    equally cheap edits the first in the alphabet counts.  Two bits of the
    result hold the edit of a state.
    """
    unfinished = UNFINISHED if fault == "truncated" else 0
    ways = [{"D": DELETE + cost} for cost in ahead]
    if fault in (None, "truncated"):
        for state, way in enumerate(ways):
            way["R"] = REROLE + unfinished + ahead[_answer(state)]
            if (after := _kept(state, initial)) is not None:
                way["K"] = KEEP + unfinished + ahead[after]
    for _ in range(2):  # Before one turn, at most two are worth inserting.
        costs = [min(way.values()) for way in ways]
        for state, way in enumerate(ways):
            way["I"] = INSERT + costs[_answer(state)]
    costs = [min(way.values()) for way in ways]
    edits = [min(way, key=lambda edit: (way[edit], edit)) for way in ways]
    return tuple(c - min(costs) for c in costs), sum(EDITS.index(e) << 2 * k for k, e in enumerate(edits))


def _plan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add ``best`` to turns that come in descending order."""
    conversation, ahead = None, AT_END
    for batch in batches:
        best = bytearray()
        for own, initial, fault in zip(*(batch.column(name).to_pylist() for name in ("conv_id", "initial", "fault"))):
            if own != conversation:
                conversation, ahead = own, AT_END
            ahead, edits = best_edits(ahead, initial, fault)
            best.append(edits)
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(best, pa.int16())], names=[*batch.schema.names, "best"])


def _edit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Carry out the edits on turns that come in ascending order."""
    conversation, state, last = None, START, None

    def close() -> Iterator[tuple]:
        nonlocal state
        while state in (SYSTEM, USER):
            state = _answer(state)
            yield conversation, None, "I", ROLES[state]

    def written(batch: pa.RecordBatch, rows: list[tuple]) -> pa.RecordBatch:
        ids, places, edits, roles = zip(*rows) if rows else ((), (), (), ())
        places = pa.array(places, pa.int64())
        turn, fault, old_role, text = (batch.column(name).take(places) for name in ("turn", "fault", "role", "text"))
        return pa.RecordBatch.from_arrays(
            [pa.array(ids, batch.schema.field("conv_id").type), turn, fault, old_role, pa.array(edits, pa.string()),
             pc.coalesce(pa.array(roles, pa.string()), old_role), pc.fill_null(text, "")],
            names=["conv_id", "turn", "fault", "old_role", "edit", "role", "text"])

    for last in batches:
        rows = []
        for place, (own, initial, best) in enumerate(zip(*(last.column(name).to_pylist() for name in ("conv_id", "initial", "best")))):
            if own != conversation:
                rows += close()
                conversation, state = own, START
            while (edit := EDITS[best >> 2 * state & 3]) == "I":
                state = _answer(state)
                rows.append((conversation, None, "I", ROLES[state]))
            if edit != "D":
                state = _kept(state, initial) if edit == "K" else _answer(state)
            rows.append((conversation, place, edit, ROLES[state] if edit == "R" else None))
        yield written(last, rows)
    if last is not None:
        yield written(last[:0], list(close()))


def edit_turns(turns: DataFrame) -> DataFrame:
    """Every turn of ``turns(conv_id, turn, role, text)`` with its ``edit``, and the turns to insert.

    Returns ``conv_id, turn, fault, old_role, edit, role, text``, in order
    within each conversation.  Edits are K (keep), R (another ``role``), D
    (delete) and I (inserted: empty text, no ``turn``).  Roles are told by
    their first letter.  ``fault`` is the first that applies: ``blank`` (only
    white space), ``duplicate`` (role and text as in an earlier turn),
    ``truncated`` (does not end in ``.``, ``!`` or ``?``).  Blank and duplicate
    turns must go; keeping a truncated one costs extra.

    Null roles and texts are empty.  Turns without a number come first, and
    those with one number are in order of role and text.  Turns without a
    ``conv_id`` are one conversation.
    """
    kind = turns.schema["conv_id"].dataType.simpleString()
    rows = turns.select("conv_id", F.col("turn").cast("long"), *[F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")])
    end = F.rtrim("text", F.lit(BLANKS))
    earlier = F.row_number().over(Window.partitionBy("conv_id", "role", "text").orderBy("turn"))
    # The window needs no shuffle of its own: equal texts of a conversation are already together.
    rows = (rows.repartition("conv_id").withColumn("copy", earlier)
            .withColumn("fault", F.when(end == "", "blank").when(F.col("copy") > 1, "duplicate")
                        .when(~F.substring(end, -1, 1).isin(".", "!", "?"), "truncated"))
            .withColumn("initial", F.substring("role", 1, 1)))
    order = ["conv_id", "turn", "role", "text", "copy"]
    planned = rows.sortWithinPartitions(*[F.desc(c) for c in order]).mapInArrow(
        _plan, f"conv_id {kind}, turn long, role string, text string, copy int, fault string, initial string, best short")
    return planned.sortWithinPartitions(*order).mapInArrow(_edit, f"conv_id {kind}, {TURNS}")


class _Report:
    """The figures of one conversation, added up turn by turn."""

    def __init__(self, conv_id) -> None:
        self.conv_id, self.audit, self.text = conv_id, bytearray(), hashlib.sha256()
        self.faults = {"blank": 0, "duplicate": 0, "truncated": 0}
        self.illegal = self.cost = self.distinct = 0
        self.first = self.last = self.role = None
        self.between = ""

    def add(self, turn, fault, old_role, edit, role, text) -> None:
        self.cost += {"K": KEEP, "R": REROLE, "D": DELETE, "I": INSERT}[edit]
        self.cost += UNFINISHED if fault == "truncated" and edit != "D" else 0
        if edit != "D":
            self.text.update(f"{self.between}{role}:{text}".encode())
            self.between = "\n"
        self.audit += edit.encode()
        if edit == "I":
            return
        if fault:
            self.faults[fault] += 1
        if self.role is not None:
            self.illegal += self.role[:1] + old_role[:1] not in ("su", "ua", "au")
        self.role = old_role
        if turn is not None:
            self.first = turn if self.first is None else self.first
            self.distinct += turn != self.last
            self.last = turn

    def row(self) -> tuple:
        gaps = self.last - self.first + 1 - self.distinct if self.distinct else 0
        return (self.conv_id, gaps, *self.faults.values(), self.illegal, self.cost, self.audit.decode(), self.text.hexdigest())


def repair_reports(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row for each conversation of ``turns``: what was wrong and how :func:`edit_turns` mends it.

    Returns ``conv_id``, ``gaps`` (turn numbers missing between the first and
    the last), ``blank``, ``duplicate``, ``truncated``, ``illegal``
    (neighbouring roles that may not follow each other), ``cost``, ``audit``
    (the edits in order) and ``repaired_sha256`` (of the lines ``role:text``
    that remain).  Ids in ``conversations(conv_id)`` that have no turns get a
    row of zeros.
    """
    names = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]

    def reports(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        report, schema = None, None
        for batch in batches:
            done, schema = [], batch.schema
            for own, *turn in zip(*(column.to_pylist() for column in batch.columns)):
                if report is None or own != report.conv_id:
                    done += [report.row()] if report else []
                    report = _Report(own)
                report.add(*turn)
            yield written(done, schema)
        if report:
            yield written([report.row()], schema)

    def written(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
        columns = list(zip(*rows)) or [()] * (len(names) + 3)
        types = [schema.field("conv_id").type, *[pa.int64()] * len(names), pa.string(), pa.string()]
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)],
                                          names=["conv_id", *names, "audit", "repaired_sha256"])

    kind = turns.schema["conv_id"].dataType.simpleString()
    found = edit_turns(turns).mapInArrow(
        reports, f"conv_id {kind}, {', '.join(f'{n} long' for n in names)}, audit string, repaired_sha256 string")
    if conversations is None:
        return found
    ids = conversations.select(F.col("conv_id").alias("_id")).distinct()
    return ids.join(found, F.col("_id").eqNullSafe(F.col("conv_id")), "left").select(
        F.col("_id").alias("conv_id"), *[F.coalesce(n, F.lit(0).cast("long")).alias(n) for n in names],
        F.coalesce("audit", F.lit("")).alias("audit"),
        F.coalesce("repaired_sha256", F.sha2(F.lit(""), 256)).alias("repaired_sha256"))
