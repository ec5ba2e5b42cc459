"""Fingerprints of whole texts, to tell how alike two texts are without comparing the texts.

One-permutation MinHash: every run of five words is hashed once, and the top bits of the hash
choose one of 256 bins, which keeps its least hash. A bin that stays empty borrows the value of a
random one that isn't; which it tries first is the same for all texts, so two texts of a likeness
of, say, 0.7 still agree in each bin with a chance of 0.7 (optimal densification). Of each value
only the low four bits are stored, 128 bytes a text. Different values agree in these by chance
once in 16 times, which ``likeness`` allows for.

Everything is column functions over one row, without Python. Case doesn't count. A text of fewer
than five words is one run, texts without any word are alike, and null counts as empty. Equal
texts have equal fingerprints, and texts of any length are read whole.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

WIDTH = 5
BIN_BITS, LOW_BITS = 8, 4
BINS = 1 << BIN_BITS

#: Hashes have 63 bits: those of the bin, then these of the value.
VALUE_BITS = 63 - BIN_BITS
#: The value of a bin without a hash.
EMPTY = (1 << VALUE_BITS) - 1

#: Random bins that an empty bin tries first. Only in texts of few words they may all be empty.
TRIES = 8

#: Values that one 64-bit word of a fingerprint holds, and the lowest bit of each.
PER_WORD = 64 // LOW_BITS
LOWEST = sum(1 << (LOW_BITS * i) for i in range(PER_WORD))

WHITE = " \t\n\x0b\x0c\r"


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, where ``value`` is computed once however often it's used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _hashes(text: Column) -> Column:
    """A hash of 63 bits of every run of five words."""
    words = F.split(F.btrim(F.lower(F.coalesce(text, F.lit(""))), F.lit(WHITE)), f"[{WHITE}]+")
    # From each word on; the last runs lack words and are cut off, but for the first one.
    runs = _let(F.transform(words, lambda w: F.xxhash64(w)), lambda h: F.transform(
        h, lambda first, i: F.shiftrightunsigned(F.xxhash64(first, *[F.get(h, i + n) for n in range(1, WIDTH)]), 1)))
    return _let(runs, lambda r: F.slice(r, F.lit(1), F.greatest(F.size(r) - (WIDTH - 1), F.lit(1))))


def _least(hashes: Column) -> Column:
    """The least hash of every bin, null without one. Each bin gets a largest hash besides its
    own, so that in the sorted hashes every bin has a first one."""
    bin_of = lambda h: F.shiftright(h, VALUE_BITS)
    ends = F.lit([(b << VALUE_BITS) + EMPTY for b in range(BINS)])
    firsts = _let(F.sort_array(F.concat(hashes, ends)), lambda h: F.filter(
        h, lambda x, i: (i == 0) | (bin_of(x) != bin_of(F.get(h, i - 1)))))
    return F.transform(firsts, lambda h: F.nullif(h.bitwiseAND(F.lit(EMPTY)), F.lit(EMPTY)))


def _filled(values: Column) -> Column:
    """Low bits of every bin's value, or of the one that an empty bin borrows. They depend on the
    bin too, so that a value in many bins doesn't agree with another by chance in all of them."""
    held = F.filter(F.transform(values, lambda v, b: F.struct(b.alias("bin"), v.alias("value"))), lambda x: x["value"].isNotNull())

    def low_bits(v: Column, b: Column, held: Column) -> Column:
        tries = [F.get(values, F.xxhash64(b, F.lit(turn)).bitwiseAND(F.lit(BINS - 1)).cast("int")) for turn in range(TRIES)]
        # At last, the bin that comes first in the random order of b.
        first = F.array_min(F.transform(held, lambda x: F.struct(F.xxhash64(b, x["bin"]).alias("order"), x["value"].alias("value"))))
        return F.xxhash64(F.coalesce(v, *tries, first["value"]), b).bitwiseAND(F.lit((1 << LOW_BITS) - 1))

    return _let(held, lambda h: F.transform(values, lambda v, b: low_bits(v, b, h)))


def fingerprint(text: Column) -> Column:
    """The fingerprint of a text: 16 words of 64 bits."""
    def packed(values: Column) -> Column:
        word = lambda at: F.aggregate(F.slice(values, at, PER_WORD), F.lit(0).cast("long"),
                                      lambda bits, v: F.shiftleft(bits, LOW_BITS).bitwiseOR(v))
        return F.transform(F.sequence(F.lit(1), F.lit(BINS), F.lit(PER_WORD)), word)

    return _let(_let(_least(_hashes(text)), _filled), packed)


def digits(fingerprint: Column) -> Column:
    """A fingerprint as text of 256 hexadecimal digits."""
    return F.lower(F.array_join(F.transform(fingerprint, lambda w: F.lpad(F.hex(w), 16, "0")), ""))


def likeness(a: Column, b: Column) -> Column:
    """Estimated Jaccard similarity, from 0 to 1, of the runs of words behind two fingerprints."""
    def differing(x: Column, y: Column) -> Column:
        bits = x.bitwiseXOR(y)
        for shift in (1, 2):  # the lowest bit of each value gathers the others
            bits = bits.bitwiseOR(F.shiftrightunsigned(bits, shift))
        return F.bit_count(bits.bitwiseAND(F.lit(LOWEST)))

    apart = F.aggregate(F.zip_with(a, b, differing), F.lit(0), lambda total, n: total + n)
    by_chance = 2.0**-LOW_BITS
    return F.greatest(F.lit(0.0), 1 - apart / BINS / (1 - by_chance))
