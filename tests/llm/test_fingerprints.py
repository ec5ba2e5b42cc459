"""Fingerprints estimate the share of common runs of five words."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from seismolake.llm.fingerprints import digits, fingerprint, likeness

from .rows import words


def runs(text: list[str]) -> set[tuple]:
    return {tuple(text[i : i + 5]) for i in range(max(1, len(text) - 4))}


def test_likeness_follows_the_texts(spark):
    rng = random.Random(9)
    rows = []
    for n in (5, 8, 30, 300, 3000):
        for share in (0.0, 0.5, 0.9, 1.0):
            for _ in range(12):
                a = [f"{w}{rng.randrange(10**6)}" for w in words(rng, n)]
                b = a[: int(n * share)] + [w + "x" for w in a[int(n * share) :]]
                rows.append((n, share, " ".join(a), "\n " + "  ".join(b).upper(), len(runs(a) & runs(b)) / len(runs(a) | runs(b))))
    pairs = spark.createDataFrame(rows, "n int, share double, a string, b string, expected double").repartition(8)
    prints = pairs.select("n", "share", "expected", fingerprint(F.col("a")).alias("a"), fingerprint(F.col("b")).alias("b"))
    off = likeness(F.col("a"), F.col("b")) - F.col("expected")
    for r in prints.groupBy("n", "share").agg(F.avg(off).alias("bias"), F.max(F.abs(off)).alias("most")).collect():
        assert abs(r.bias) < 0.06 and r.most < 0.25, r
        assert r.most == 0 or r.share < 1


@pytest.mark.parametrize("texts", [["", None, " \n\t "], ["one"], ["Some  words", "some words "], ["x y z " * 20_000]])
def test_equal_texts_have_equal_fingerprints(spark, texts):
    rows = spark.createDataFrame([(t,) for t in [*texts, texts[0]]], "text string").select(digits(fingerprint(F.col("text"))).alias("digits"))
    found = {r.digits for r in rows.collect()}
    assert len(found) == 1 and len(found.pop()) == 256
