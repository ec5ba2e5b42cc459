"""Conversation repair against a search through all edits."""

from __future__ import annotations

import hashlib
import random
from functools import cache

from seismolake.llm.conversations import BLANK, DUPLICATE, FINE, TRUNCATED, cheapest_edits, repair_conversations, repair_report

ROWS = "conv_id long, turn int, role string, text string, edit string"
DUE = {"": "u", "s": "u", "u": "a", "a": "u"}


def plain_edits(rows: list[tuple[str, int]]) -> tuple[int, str]:
    """(cost, initials) of the best repair of (initial of the role, fault) rows, by trying all."""

    @cache
    def best(i: int, last: str, inserted: int) -> tuple[int, str]:
        ways = []
        if inserted < 2:
            cost, rest = best(i, DUE[last], inserted + 1)
            ways.append((cost + 5, "I" + rest))
        if i == len(rows):
            return min([*ways, *([(0, "")] if last in ("", "a") else [])], default=(10**6, ""))
        role, fault = rows[i]
        cost, rest = best(i + 1, last, 0)
        ways.append((cost + 2, "D" + rest))
        if fault in (FINE, TRUNCATED):
            extra = 5 * (fault == TRUNCATED)
            if role == DUE[last] or (role, last) == ("s", ""):
                cost, rest = best(i + 1, role, 0)
                ways.append((cost + extra, "K" + rest))
            cost, rest = best(i + 1, DUE[last], 0)
            ways.append((cost + extra + 1, "R" + rest))
        return min(ways)

    return best(0, "", 0)


def test_edits_are_the_first_of_the_cheapest():
    rng = random.Random(2)
    for _ in range(3000):
        rows = [(rng.choice("suat"), rng.choice([FINE, FINE, FINE, TRUNCATED, BLANK, DUPLICATE])) for _ in range(rng.randint(0, 12))]
        packed = bytes({"s": 1, "u": 2, "a": 3}.get(role, 0) << 2 | fault for role, fault in rows)
        assert "".join(edit for edit, _ in cheapest_edits(packed)) == plain_edits(rows)[1], rows


# Made-up chats for the test, with the faults that real ones have.
CHATS = [
    (1, 0, "system", "Be kind."), (1, 1, "user", "Hello?"), (1, 2, "assistant", "Hi!"),
    (2, 0, "user", "Why?"), (2, 1, "user", "Why?"), (2, 4, "assistant", "So it is. \n"),
    (3, 5, "assistant", "It breaks off"), (3, None, None, None), (3, 2, "tool", "Found it."),
    (4, 1, "user", "  "), (None, 1, "user", "Who?"), (None, 2, "assistant", "Me."),
]


def test_report(spark):
    found = {r.conv_id: r for r in repair_report(spark.createDataFrame([(*row, "x") for row in CHATS], ROWS)).collect()}
    digest = lambda *lines: hashlib.sha256("\n".join(lines).encode()).hexdigest()
    assert {i: tuple(r)[1:] for i, r in found.items()} == {
        1: (0, 0, 0, 0, 0, 0, "KKK", digest("system:Be kind.", "user:Hello?", "assistant:Hi!")),
        2: (2, 0, 1, 0, 1, 2, "KDK", digest("user:Why?", "assistant:So it is. \n")),
        3: (2, 1, 0, 1, 2, 6, "DDD", digest("")),
        4: (0, 1, 0, 0, 0, 2, "D", digest("")),
        None: (0, 0, 0, 0, 0, 0, "KK", digest("user:Who?", "assistant:Me.")),
    }


def test_messages(spark):
    rows = spark.createDataFrame([(7, 0, "user", "What now?", "x"), (7, 1, "tool", "See.", "x"), (8, 0, "assistant", "Yes.", "x"), (8, 1, "assistant", "No.", "x"),
                                  (8, 2, "assistant", "Yes!", "x")], ROWS)
    found = sorted(tuple(r) for r in repair_conversations(rows).collect())
    assert found == [(7, 0, "K", "user", "What now?"), (7, 1, "R", "assistant", "See."), (8, 0, "R", "user", "No."), (8, 1, "K", "assistant", "Yes!")]
    assert repair_conversations(rows.where("false")).isEmpty() and repair_report(rows.where("false")).isEmpty()
