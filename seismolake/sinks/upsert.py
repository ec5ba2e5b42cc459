"""Keyed upsert into a partitioned table: keep the greatest version of every key.

Only partitions that hold an incoming key, or receive one, are rebuilt: the stored rows of
those partitions and the batch are reduced to one row per key by a grouped max over the
version order, staged, and swapped in with one dynamic partition overwrite. Replaying a
batch picks the same rows again, so the upsert is idempotent.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from .tables import conform, create_table, describe_table, empty_partitions, read_table, \
    replace_partitions


def best_per_key(df: DataFrame, key: str, order: list[str]) -> DataFrame:
    """One row per ``key``: the row with the greatest ``order`` tuple (ties: greatest row)."""
    others = [c for c in df.columns if c not in order and c != key]
    best = F.max(F.struct(*[F.col(c) for c in order], *[F.col(c) for c in others])).alias("b")
    return df.groupBy(key).agg(best).select(key, *[F.col(f"b.{c}").alias(c) for c in order + others])


def upsert_latest(spark: SparkSession, batch: DataFrame, path: str, key: str, order: list[str],
                  partition_cols: list[str], schema: StructType, staging: str) -> None:
    if describe_table(spark, path) is None:
        create_table(spark, path, schema, partition_cols)
    incoming = best_per_key(conform(batch, schema), key, order)
    stored = read_table(spark, path)
    ids = incoming.select(F.col(key).alias("_incoming"))
    moved = stored.join(ids, F.col(key).eqNullSafe(F.col("_incoming")), "left_semi").select(*partition_cols)
    affected = moved.unionByName(incoming.select(*partition_cols)).distinct()
    candidates = stored.join(affected, partition_cols, "left_semi")
    merged = best_per_key(candidates.unionByName(incoming), key, order)
    merged.select(*schema.fieldNames()).write.parquet(staging)
    staged = spark.read.schema(schema).parquet(staging)
    emptied = (moved.distinct().join(staged.select(*partition_cols).distinct(), partition_cols,
                                     "left_anti").collect())
    replace_partitions(spark, staged, path, partition_cols)
    empty_partitions(spark, describe_table(spark, path).rows, emptied, schema, partition_cols)
