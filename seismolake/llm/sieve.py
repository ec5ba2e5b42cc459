"""A bitmap of 64-bit keys of bounded size, to drop most rows before a shuffle.

Keys that were put in always pass. Others pass by chance, the more the fuller the bitmap is,
so a sieve saves work and never decides a result.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .textarrays import frees_memory

#: Bits of the largest sieve: 128 MB for each task's process.
MOST_BITS = 30


class Sieve:
    def __init__(self, bits: int, shared: Broadcast):
        self.bits, self.shared = bits, shared

    def passes(self, keys: np.ndarray) -> np.ndarray:
        """For 64-bit keys, whether each may have been put in."""
        slot = keys.view(np.uint64) >> np.uint64(64 - self.bits)
        return (self.shared.value[slot >> np.uint64(3)] >> (slot & np.uint64(7)).astype(np.uint8)) & 1 == 1


def build_sieve(keys: DataFrame) -> Sieve:
    """A sieve of the evenly spread longs in the single column ``key`` of a stored table,
    with 16 bits for each row up to 2**MOST_BITS bits."""
    spark = keys.sparkSession
    bits = min(MOST_BITS, max(15, (16 * keys.count()).bit_length()))
    slot = F.shiftrightunsigned("key", 64 - bits) + 1
    blocks = (
        keys.groupBy(F.bitmap_bucket_number(slot).alias("block"))
        .agg(F.bitmap_construct_agg(F.bitmap_bit_position(slot)).alias("bitmap"))
        .toLocalIterator()
    )
    table = np.zeros((1 << (bits - 15), 4096), np.uint8)
    for row in blocks:
        table[row["block"] - 1] = np.frombuffer(row["bitmap"], np.uint8)
    return Sieve(bits, spark.sparkContext.broadcast(table.ravel()))


def without_ids(docs: DataFrame, removed: DataFrame) -> DataFrame:
    """``docs`` without the rows whose id is in the stored table ``removed``, whose single column
    has the name of the id. Only rows that a sieve of the removed ids lets through are
    shuffled. A null id stays."""
    (name,) = removed.columns
    key = F.xxhash64(name)
    sieve = build_sieve(removed.select(key.alias("key")))
    keyed = docs.withColumn("removal_key", key)

    def part(passing: bool) -> DataFrame:
        @frees_memory
        def keep(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield batch.filter(pa.array(sieve.passes(batch.column("removal_key").to_numpy(False)) == passing))

        return keyed.mapInArrow(keep, keyed.schema).drop("removal_key")

    return part(False).unionAll(part(True).join(removed, name, "left_anti").select(docs.columns))
