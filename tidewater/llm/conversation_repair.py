"""Repair conversations with the cheapest edits, one sorted pass over each, whatever its length.

A sound conversation is empty, or has at most one system turn followed by
turns of user and assistant in pairs.  Rows come from the last turn to the
first.  After each row, four costs say how cheaply the rest can be completed
from each point that a sound conversation can be at; they are all that the pass
carries on, across Arrow batches too.
"""

from __future__ import annotations

import hashlib
import io
import pickle
import tempfile
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import groupby
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Points of a sound conversation: nothing yet, or after a turn of system, user, assistant.
_NOTHING, _SYSTEM, _USER, _ASSISTANT = range(4)
#: The point after the next user or assistant turn, whichever is due.
_NEXT = (_USER, _USER, _ASSISTANT, _USER)
_ROLES = {_USER: "user", _ASSISTANT: "assistant"}
#: What completes a conversation after its last row: nothing, or an answer, or a question and an answer.
_AT_END = (0, 4, 2, 0)
#: Edits in the order that decides between equally cheap repairs, and what they cost.
EDITS = ("delete", "insert", "keep", "rerole")
_COSTS = (3, 2, 0, 2)
_WHITE = " \t\n\r\v\f"
_STEP = "conv_id long, turn long, edit string, fault string, found_role string, role string, text string"
_REPORT = ("conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, "
           "repaired_sha256 string")


class Step(NamedTuple):
    """One edit: a row as it was found and as it is after the repair; an inserted turn was not found."""

    conv_id: int | None
    turn: int | None
    edit: str
    fault: str | None
    found_role: str | None
    role: str | None
    text: str | None


def _kept(point: int, initial: str) -> int | None:
    """The point after a turn kept as it is, or None where it would not be sound."""
    if initial == "s" and point == _NOTHING:
        return _SYSTEM
    return _NEXT[point] if initial == ("a" if point == _USER else "u") else None


@lru_cache(maxsize=100_000)
def _choices(initial: str, fault: str | None, ahead: tuple[int, ...]) -> tuple[int, tuple[int, ...]]:
    """The best edit at a row from each point, packed into a byte, and the costs from there on.

    ``ahead`` has the costs after this row.  The costs returned are relative to
    the least of them, so that few combinations ever occur.
    """
    extra = int(fault == "truncated")
    options = []
    for point in range(4):
        ways = {0: ahead[point] + _COSTS[0]}
        if fault not in ("blank", "duplicate"):
            kept = _kept(point, initial)
            if kept is not None:
                ways[2] = ahead[kept] + _COSTS[2] + extra
            ways[3] = ahead[_NEXT[point]] + _COSTS[3] + extra
        options.append(ways)
    costs = [min(ways.values()) for ways in options]
    for _ in range(2):  # no cheapest repair inserts more than two turns in one place
        costs = [min(cost, costs[_NEXT[point]] + _COSTS[1]) for point, cost in enumerate(costs)]
    packed = 0
    for point, ways in enumerate(options):
        ways[1] = costs[_NEXT[point]] + _COSTS[1]
        packed |= min(edit for edit, cost in ways.items() if cost == costs[point]) << 2 * point
    return packed, tuple(cost - min(costs) for cost in costs)


class _Backlog:
    """Rows of one conversation with a byte of choices each, read back in reverse; long ones go through a local file."""

    def __init__(self, most_bytes: int):
        self.most_bytes, self.rows, self.size, self.file, self.places = most_bytes, [], 0, None, []

    def add(self, row: tuple) -> None:
        self.rows.append(row)
        self.size += 200 + len(row[-1])
        if self.size > self.most_bytes:
            self.file = self.file or tempfile.TemporaryFile()
            self.places.append(self.file.tell())
            pickle.dump(self.rows, self.file)
            self.rows, self.size = [], 0

    def backwards(self) -> Iterator[tuple]:
        yield from reversed(self.rows)
        for place in reversed(self.places):
            self.file.seek(place)
            yield from reversed(pickle.load(self.file))
        if self.file:
            self.file.close()


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    """Rows with their first fault: blank, said before, or cut off.

    Copies within one turn follow each other; all but the last to come, which is
    the first of the conversation, are repeats.
    """
    held = None
    for batch in batches:
        for row in zip(*(column.to_pylist() for column in batch.columns)):
            if held:
                yield _judged(held, held[:4] == row[:4])
            held = row
    if held:
        yield _judged(held, False)


def _judged(row: tuple, copied: bool) -> tuple:
    conv_id, turn, role, text, said = row
    end = text.rstrip(_WHITE)[-1:]
    fault = "blank" if not end else "duplicate" if said or copied else None if end in ".!?" else "truncated"
    return conv_id, turn, role, fault, text


def repair_steps(batches: Iterable[pa.RecordBatch], most_bytes: int) -> Iterator[Step]:
    """The edits of each conversation from first to last, for rows sorted from last to first."""
    for conv_id, rows in groupby(_rows(batches), key=lambda row: row[0]):
        backlog, ahead = _Backlog(most_bytes), _AT_END
        for _, turn, role, fault, text in rows:
            packed, ahead = _choices(role[:1], fault, ahead)
            backlog.add((packed, turn, role, fault, text))
        point = _NOTHING
        for packed, turn, role, fault, text in backlog.backwards():
            while (edit := packed >> 2 * point & 3) == 1:
                point = _NEXT[point]
                yield Step(conv_id, None, "insert", None, None, _ROLES[point], "")
            if edit == 0:
                yield Step(conv_id, turn, "delete", fault, role, None, text)
                continue
            point = _kept(point, role[:1]) if edit == 2 else _NEXT[point]
            yield Step(conv_id, turn, EDITS[edit], fault, role, role if edit == 2 else _ROLES[point], text)
        while _AT_END[point]:
            point = _NEXT[point]
            yield Step(conv_id, None, "insert", None, None, _ROLES[point], "")


def _report(conv_id: int | None, steps: Iterable[Step]) -> tuple:
    faults = {"blank": 0, "duplicate": 0, "truncated": 0}
    illegal = cost = distinct = 0
    first = last = before = None
    audit, digest, joint = io.StringIO(), hashlib.sha256(), b""
    for step in steps:
        audit.write(step.edit[0].upper())
        cost += _COSTS[EDITS.index(step.edit)] + (step.fault == "truncated" and step.edit != "delete")
        if step.edit != "insert":
            if step.fault:
                faults[step.fault] += 1
            illegal += before is not None and before + step.found_role[:1] not in ("su", "ua", "au")
            before = step.found_role[:1]
            if step.turn is not None and step.turn != last:
                first, last, distinct = step.turn if first is None else first, step.turn, distinct + 1
        if step.edit != "delete":
            digest.update(joint + f"{step.role}:{step.text}".encode("utf-8", "surrogatepass"))
            joint = b"\n"
    gaps = last - first + 1 - distinct if distinct else 0
    return conv_id, gaps, *faults.values(), illegal, cost, audit.getvalue(), digest.hexdigest()


def _tables(rows: Iterable[tuple], schema: str, most_bytes: int) -> Iterator[pa.RecordBatch]:
    fields = [field.split() for field in schema.split(", ")]
    kinds = pa.schema([(name, pa.int64() if kind == "long" else pa.string()) for name, kind in fields])

    def table(waiting: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(column, field.type) for column, field in zip(zip(*waiting), kinds)], schema=kinds)

    waiting, size = [], 0
    for row in rows:
        waiting.append(row)
        size += 200 + len(row[-1] or "") + len(row[-2] or "")
        if size > most_bytes:
            yield table(waiting)
            waiting, size = [], 0
    if waiting:
        yield table(waiting)


def _sorted_turns(conversations: DataFrame) -> DataFrame:
    """Every conversation in one partition, from its last turn to its first, with ``said``: role and text stand in an earlier turn.

    What was said before is found by grouping over all partitions, so the pass
    over a conversation need not remember its texts.
    """
    text = F.coalesce("text", F.lit(""))
    rows = conversations.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), text.alias("text"),
                                F.struct(F.xxhash64(text), F.xxhash64(F.lit(1), text)).alias("_hash"),
                                F.struct(F.col("turn").isNotNull().alias("timed"), "turn").alias("_place"))
    said = (rows.groupBy(F.col("conv_id").alias("_conv"), F.col("role").alias("_role"), F.col("_hash").alias("_said"))
            .agg(F.min("_place").alias("_first"), F.max("_place").alias("_last")).where("_first < _last").drop("_last"))
    matched = F.col("conv_id").eqNullSafe(F.col("_conv")) & (F.col("role") == F.col("_role")) & (F.col("_hash") == F.col("_said"))
    return (rows.join(said, matched, "left")
            .select("conv_id", "turn", "role", "text", F.coalesce(F.col("_place") > F.col("_first"), F.lit(False)).alias("said"))
            .repartition("conv_id")
            .sortWithinPartitions("conv_id", F.desc_nulls_last("turn"), F.desc("role"), F.desc("text")))


def repair_conversations(conversations: DataFrame, most_bytes: int = 16 << 20) -> DataFrame:
    """The edits that repair each conversation of ``conv_id, turn, role, text`` at the least cost.

    Roles count by their first letter.  Keeping a turn is free, giving it the
    role of user or assistant costs 2, deleting it 3, and inserting an empty
    turn 2; a kept turn that does not end in ``.``, ``!`` or ``?`` costs 1 more.
    Blank turns, and turns whose role and text came before, must go.  Of equally
    cheap repairs, the one whose edits come first in the alphabet is taken.

    Returns one row per edit, those of a conversation together and in order:
    ``conv_id, turn, edit, fault, found_role, role, text``, where ``role`` is the
    repaired one (null for a deleted turn).  Turns without a number come
    first; turns of equal number go by role and text; null roles and texts count as
    empty; rows without ``conv_id`` are one conversation; other columns are ignored.
    """
    return _sorted_turns(conversations).mapInArrow(
        lambda batches: _tables(repair_steps(batches, most_bytes), _STEP, most_bytes), _STEP)


def repair_reports(conversations: DataFrame, most_bytes: int = 16 << 20) -> DataFrame:
    """What ``repair_conversations`` finds and does, summed up in one row per conversation.

    Returns ``conv_id``, the turn numbers missing in between (``gaps``), turns by
    first fault (``blank, duplicate, truncated``), neighbours in an ``illegal``
    order, the repair's ``cost``, the initials of its edits (``audit``) and a hash
    of the repaired conversation.
    """
    def reports(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        steps = groupby(repair_steps(batches, most_bytes), key=lambda step: step.conv_id)
        return _tables((_report(conv_id, group) for conv_id, group in steps), _REPORT, most_bytes)

    return _sorted_turns(conversations).mapInArrow(reports, _REPORT)
