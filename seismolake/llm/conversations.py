"""Repair conversations so that their roles take turns, with the cheapest edits.

A repaired conversation may open with a system message; then user and assistant take turns
until the assistant has the last word. It may also be empty. Every message is kept (free), given
the role that is due (1) or deleted (2), and empty messages may be inserted anywhere (5). Blank
messages and repeats of an earlier one must go; one that breaks off, not ending in '.', '!' or
'?', costs 5 more unless deleted. Of equally cheap repairs the one whose initials (K, R, D, I)
come first counts.

The edits come from a dynamic program over four states: nothing written yet, and the last role
written. It runs backwards and stores the costs only after every n-th of n * n messages; the walk
forward computes each block's costs again. Texts stay out of it: the sort places one byte-sized
description of each message before the messages themselves, which are then repaired as they pass
by. So a task holds one byte a message of one conversation, whatever the lengths of its texts.

Odd input: a null role or text counts as one blank; rows without a turn come first; rows of one
turn are ordered by role, then by their first 64 characters and a digest; rows without a
conversation form one of their own. Extra columns are ignored, and no rows give no rows.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterable, Iterator
from functools import cache
from math import isqrt
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Blank, tab, line feed, vertical tab, form feed and carriage return.
WHITE = " \t\n\x0b\x0c\r"

REROLE, DELETE, INSERT, BROKEN_OFF = 1, 2, 5, 5

# States: nothing written, or the last role written was system, user or assistant.
START, SYSTEM, USER, ASSISTANT = range(4)
#: The state after the role that is due, user or assistant, has been written.
DUE = (USER, USER, ASSISTANT, USER)
#: Costs of ending in each state, by inserting what is missing.
END = (0, 2 * INSERT, INSERT, 0)

#: Adjacent role initials that are in order.
LEGAL = {"su", "ua", "au"}

FINE, TRUNCATED, BLANK, DUPLICATE = range(4)

REPORT = "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, repaired_sha256 string"
MESSAGES = "conv_id long, place long, edit string, role string, text string"


class Message(NamedTuple):
    """What the repair depends on: the state after the role that the message has, 0 for other
    roles, and its fault."""

    role: int
    fault: int


def _edits(message: Message, after: tuple[int, ...], state: int) -> list[tuple[int, str, int]]:
    """(cost, initial, next state) of each way to pass ``message``, insertions aside."""
    found = [(DELETE + after[state], "D", state)]
    if message.fault in (FINE, TRUNCATED):
        extra = BROKEN_OFF if message.fault == TRUNCATED else 0
        if message.role == DUE[state] or (message.role == SYSTEM and state == START):
            found.append((extra + after[message.role], "K", message.role))
        found.append((REROLE + extra + after[DUE[state]], "R", DUE[state]))
    return found


@cache
def _before(message: Message, after: tuple[int, ...]) -> tuple[int, ...]:
    """Costs of each state before ``message`` from those after it, less the smallest of them:
    only differences matter, so few vectors ever occur."""
    plain = [min(_edits(message, after, s))[0] for s in range(4)]
    costs = [min(plain[s], INSERT + plain[DUE[s]], 2 * INSERT + plain[DUE[DUE[s]]]) for s in range(4)]
    return tuple(c - min(costs) for c in costs)


@cache
def _choice(message: Message, after: tuple[int, ...], state: int) -> tuple[str, int]:
    """The first initial among the cheapest edits, and the state it leads to."""
    plain = [min(_edits(message, after, s))[0] for s in range(4)]
    insert = INSERT + min(plain[DUE[state]], INSERT + plain[DUE[DUE[state]]])
    return min([*_edits(message, after, state), (insert, "I", DUE[state])])[1:]


def cheapest_edits(messages: bytes, described: Callable[[int], Message] = lambda b: Message(b >> 2, b & 3)) -> Iterator[tuple[str, int]]:
    """(initial, state after it) of each edit, in order."""
    step = isqrt(len(messages)) + 1
    costs, checkpoints = END, {}
    for i in range(len(messages) - 1, -1, -1):
        if (i + 1) % step == 0 or i == len(messages) - 1:
            checkpoints[i // step] = costs
        costs = _before(described(messages[i]), costs)
    state = START
    for block in range(len(checkpoints)):
        part = [described(b) for b in messages[block * step : (block + 1) * step]]
        after = [checkpoints[block]]
        for message in reversed(part[1:]):
            after.append(_before(message, after[-1]))
        for message in part:
            edit = "I"
            while edit == "I":
                edit, state = _choice(message, after[-1], state)
                yield edit, state
            after.pop()
    while END[state]:
        state = DUE[state]
        yield "I", state


def _passing(rows: DataFrame) -> DataFrame:
    """The messages of each conversation twice in a row and in order: without and with texts."""
    text, role = (F.coalesce(c, F.lit(" ")) for c in ("text", "role"))
    rows = rows.select("conv_id", F.col("turn").cast("long").alias("turn"), role.alias("role"), text.alias("text"))
    rows = rows.withColumn("start", F.left("text", F.lit(64))).withColumn("digest", F.md5("text"))
    # A repeat may be far from its model, so it's found among equal messages.
    equal = Window.partitionBy("conv_id", "role", "digest").orderBy(F.asc_nulls_first("turn"))
    last = F.right(F.rtrim("text", F.lit(WHITE)), F.lit(1))
    fault = F.when(last == "", BLANK).when(F.row_number().over(equal) > 1, DUPLICATE).when(last.isin(*".!?"), FINE).otherwise(TRUNCATED)
    rows = rows.withColumn("fault", fault)
    parts = F.array(*[F.struct(F.lit(part).alias("part"), body.alias("body")) for part, body in ((0, F.lit(None).cast("string")), (1, F.col("text")))])
    order = ["conv_id", "part", F.asc_nulls_first("turn"), "role", "start", "digest", "fault"]
    both = rows.select("conv_id", "turn", "role", "start", "digest", "fault", F.inline(parts))
    return both.repartition("conv_id").sortWithinPartitions(*order).select("conv_id", "part", "turn", "role", "fault", "body")


class _Repair:
    """One conversation on its way through a task."""

    def __init__(self, conv_id: int | None):
        self.conv_id = conv_id
        self.messages = bytearray()
        self.faults = [0, 0, 0, 0]
        self.illegal = self.turns = self.cost = self.place = 0
        self.first = self.turn = self.initial = None
        self.edits: Iterator[tuple[str, int]] | None = None

    def describe(self, turn: int | None, role: str, fault: int) -> None:
        if turn is not None and turn != self.turn:
            self.first = turn if self.first is None else self.first
            self.turn, self.turns = turn, self.turns + 1
        initial = role[:1]
        self.illegal += self.initial is not None and self.initial + initial not in LEGAL
        self.initial = initial
        self.faults[fault] += 1
        self.messages.append({"s": SYSTEM, "u": USER, "a": ASSISTANT}.get(initial, 0) << 2 | fault)

    def written(self, edit: str, state: int, role: str, text: str) -> tuple[str, int, str, str]:
        """(edit, place, role, text) of the message that ``edit`` leaves; a deleted one has place -1."""
        if edit == "D":
            return edit, -1, role, text
        self.place += 1
        due = "user" if state == USER else "assistant"
        return edit, self.place - 1, role if edit == "K" else due, "" if edit == "I" else text

    def repair(self, role: str, fault: int, text: str) -> Iterator[tuple[str, int, str, str]]:
        if self.edits is None:
            self.edits = cheapest_edits(bytes(self.messages))
        edit = "I"
        while edit == "I":
            edit, state = next(self.edits)
            self.cost += {"K": 0, "R": REROLE, "D": DELETE, "I": INSERT}[edit]
            yield self.written(edit, state, role, text)
        self.cost += BROKEN_OFF if fault == TRUNCATED and edit != "D" else 0

    def finish(self) -> Iterator[tuple[str, int, str, str]]:
        for edit, state in self.edits or ():
            self.cost += INSERT
            yield self.written(edit, state, "", "")

    @property
    def gaps(self) -> int:
        return 0 if self.first is None else self.turn - self.first + 1 - self.turns


def _repaired(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[_Repair, tuple | None]]:
    """Every edit with its conversation, and None when a conversation is complete."""
    now: _Repair | None = None
    for batch in batches:
        for conv_id, part, turn, role, fault, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            if now is None or now.conv_id != conv_id:
                if now is not None:
                    yield from ((now, edit) for edit in now.finish())
                    yield now, None
                now = _Repair(conv_id)
            if part == 0:
                now.describe(turn, role, fault)
            else:
                yield from ((now, edit) for edit in now.repair(role, fault, text))
    if now is not None:
        yield from ((now, edit) for edit in now.finish())
        yield now, None


#: Rows and characters that are gathered before they leave a task.
BATCH_ROWS, BATCH_CHARS = 4096, 4_000_000


def _batches(rows: Iterable[tuple], names: list[str], types: list[pa.DataType]) -> Iterator[pa.RecordBatch]:
    held, chars = [], 0
    for row in rows:
        held.append(row)
        chars += sum(len(v) for v in row if isinstance(v, str))
        if len(held) == BATCH_ROWS or chars > BATCH_CHARS:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held), types, strict=True)], names)
            held, chars = [], 0
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held), types, strict=True)], names)


def repair_conversations(rows: DataFrame) -> DataFrame:
    """The messages of all repaired conversations (conv_id, place from 0, edit, role, text), from
    ``rows`` (conv_id, turn, role, text). Deleted messages aren't among them."""

    def messages(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = ((c.conv_id, place, edit, role, text) for c, e in _repaired(batches) if e for edit, place, role, text in [e] if edit != "D")
        return _batches(found, ["conv_id", "place", "edit", "role", "text"], [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.string()])

    return _passing(rows).mapInArrow(messages, MESSAGES)


def repair_report(rows: DataFrame) -> DataFrame:
    """Per conversation what is wrong with it and how it's repaired: missing turns, blank,
    repeated and broken-off messages, neighbours out of turn, the cost and initials of the edits,
    and the SHA-256 of the repaired lines 'role:text'."""

    def reports(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [c.split()[0] for c in REPORT.split(", ")]
        return _batches(_reports(batches), names, [pa.int64()] * 7 + [pa.string()] * 2)

    return _passing(rows).mapInArrow(reports, REPORT)


def _reports(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    digest, audit = hashlib.sha256(), bytearray()
    for c, edit in _repaired(batches):
        if edit:
            initial, place, role, text = edit
            audit += initial.encode()
            if initial != "D":
                digest.update(("\n" * (place > 0) + f"{role}:{text}").encode())
        else:
            yield (c.conv_id, c.gaps, c.faults[BLANK], c.faults[DUPLICATE], c.faults[TRUNCATED], c.illegal, c.cost, audit.decode(), digest.hexdigest())
            digest, audit = hashlib.sha256(), bytearray()
