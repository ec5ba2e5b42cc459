"""Small made-up corpora for the tests, with the odd rows that real tables hold."""

from __future__ import annotations

import random
import re

WORD = re.compile(r"[^ \t\n\x0b\x0c\r]+")
DOCS = "doc_id long, text string, lang string"


def lower(text: str | None) -> str:
    """A-Z in lower case, other letters as they are."""
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")


def words(rng: random.Random, n: int) -> list[str]:
    return ["".join(rng.choices("abcdefgh", k=rng.randint(1, 6))) for _ in range(n)]


def documents() -> list[tuple]:
    """Distinct texts, exact and near copies, shared passages, and null, empty, blank, one-word,
    repeating and very long texts."""
    rng = random.Random(3)
    shared = words(rng, 60)
    rows: list[tuple] = []
    for i in range(12):
        own = words(rng, 30 + 20 * i)
        rows.append((i, " ".join(own), "en"))
        near = own.copy()
        near[len(own) // 2] = "changed"
        rows.append((100 + i, "  ".join(near), None))
        rows.append((200 + i, " ".join([*own[:10], *shared, *own[10:]]), "en"))
    odd = [None, "", "   \n", "one", "One", "one two", " ".join(["again"] * 90), " ".join(words(rng, 20_000)), "É ß it's 12.5!\n\tend"]
    rows += [(300 + i, text, "de") for i, text in enumerate(odd)]
    return [*rows, (400, rows[0][1], "en"), (401, rows[0][1].upper(), "en")]


def components(nodes: list, links: list[tuple]) -> dict:
    """The smallest node reachable from each, by plain search."""
    near: dict = {n: set() for n in nodes}
    for a, b in links:
        near[a].add(b)
        near[b].add(a)
    found: dict = {}
    for start in sorted(nodes):
        queue = [start]
        while queue:
            node = queue.pop()
            if node not in found:
                found[node] = start
                queue += near[node]
    return found
