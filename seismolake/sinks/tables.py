"""Create, read, overwrite and append to lake tables, and replace their partitions.

A table is a folder of Parquet files, partitioned by directory, plus a ``_table`` record
holding its declared schema and partition columns (names starting with '_' are invisible to
Spark's file listing). Reads always use the declared schema, so partition values stay text
('03', never 3) and columns a file lacks read as null. There is no transaction log: writes
are single Spark jobs whose commit replaces files, and partition replacement is idempotent.
"""

from __future__ import annotations

import json
import uuid
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from ..functions.timekeys import KEYS
from .fs import path_exists

META = "_table"


@dataclass(frozen=True)
class TableInfo:
    path: str
    schema: StructType
    partition_cols: tuple[str, ...]
    rows: str  # folder of the current rows
    version: int


def _write_meta(spark: SparkSession, path: str, schema: StructType, partition_cols,
                rows: str | None = None) -> None:
    """Add a record that supersedes the earlier ones; a failed write leaves those in force."""
    before = describe_table(spark, path)
    record = json.dumps({"version": before.version + 1 if before else 0,
                         "schema": schema.jsonValue(), "partition_cols": list(partition_cols),
                         "rows": rows or (before.rows if before else path)})
    (spark.createDataFrame([(record,)], "value string").coalesce(1)
     .write.mode("append").text(f"{path}/{META}"))


def describe_table(spark: SparkSession, path: str) -> TableInfo | None:
    """The declared schema and partitioning of the table at ``path``; None when there is none."""
    if not path_exists(spark, f"{path}/{META}"):
        return None
    records = [json.loads(r["value"]) for r in spark.read.text(f"{path}/{META}").collect()]
    if not records:
        return None
    record = max(records, key=lambda r: r["version"])
    return TableInfo(path, StructType.fromJson(record["schema"]), tuple(record["partition_cols"]),
                     record["rows"], record["version"])


def table_exists(spark: SparkSession, path: str) -> bool:
    return path_exists(spark, f"{path}/{META}")


def _ordered(schema: StructType, partition_cols) -> StructType:
    data = [f for f in schema.fields if f.name not in partition_cols]
    parts = [schema[c] for c in partition_cols]
    return StructType(data + parts)


def create_table(spark: SparkSession, path: str, schema: StructType,
                 partition_cols=KEYS) -> bool:
    """Create an empty table with this schema and partitioning; no-op (False) if one exists."""
    if table_exists(spark, path):
        return False
    _write_meta(spark, path, _ordered(schema, partition_cols), partition_cols)
    return True


def read_table(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    """Scan a table with its declared schema; a missing table reads as zero rows."""
    info = describe_table(spark, path)
    if info is None:
        if schema is None:
            return spark.createDataFrame([], StructType([]))
        return spark.createDataFrame([], schema)
    df = spark.read.schema(info.schema).parquet(info.rows)
    return df.select(*columns_of(schema or info.schema))


def columns_of(schema: StructType) -> list[Column]:
    """The columns of a schema, whatever characters their names hold."""
    return [named(n) for n in schema.fieldNames()]


def named(column: str) -> Column:
    return F.col("`" + column.replace("`", "``") + "`")


def conform(batch: DataFrame, schema: StructType) -> DataFrame:
    """Cast batch columns to the table's types and order; table columns it lacks become null."""
    have = set(batch.columns)
    return batch.select(*[
        (named(f.name) if f.name in have else F.lit(None)).cast(f.dataType).alias(f.name)
        for f in schema.fields])


def merged_schema(table: StructType, batch: StructType, partition_cols) -> StructType:
    """Table columns in their order and types, then new batch columns, partition columns last."""
    names = set(table.fieldNames())
    extra = [StructField(f.name, f.dataType, True, f.metadata) for f in batch.fields if f.name not in names]
    return _ordered(StructType(table.fields + extra), partition_cols)


def _balanced(df: DataFrame, partition_cols) -> DataFrame:
    # REBALANCE lets AQE split a hot partition into several files and merge small ones.
    return df.hint("rebalance", *partition_cols) if partition_cols else df


@contextmanager
def _write_parallelism(spark: SparkSession):
    """Keep every shuffle partition of a rebalanced write as its own writer task.

    Without this, AQE merges small shuffle partitions into one task, which then creates
    every partition's file in turn; skewed partitions are still split by the rebalance.
    """
    key = "spark.sql.adaptive.coalescePartitions.minPartitionSize"
    before = spark.conf.get(key, None)
    spark.conf.set(key, "1")
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, before)


def _write(df: DataFrame, path: str, mode: str, partition_cols, dynamic: bool) -> None:
    w = df.write.mode(mode).option("partitionOverwriteMode", "dynamic" if dynamic else "static")
    if partition_cols:
        w = w.partitionBy(*partition_cols)
    with _write_parallelism(df.sparkSession):
        w.parquet(path)


def overwrite_table(spark: SparkSession, batch: DataFrame, path: str, partition_cols=()) -> None:
    """Replace all rows and the schema at once.

    The rows go to a new folder below the table; one record then names it with the new schema.
    Until that record is written, readers see the old table, whatever fails.
    """
    schema = _ordered(batch.schema, partition_cols)
    rows = f"{path}/_rows-{uuid.uuid4().hex[:12]}"
    _write(_balanced(batch.select(*columns_of(schema)), partition_cols), rows, "errorifexists",
           partition_cols, dynamic=False)
    _write_meta(spark, path, schema, partition_cols, rows)


def append_table(spark: SparkSession, batch: DataFrame, path: str, partition_cols=KEYS) -> None:
    """Append without de-duplication, creating the table when missing and merging new columns.

    Batch columns are cast to the stored types first, since Parquet cannot reconcile, say, a
    long column in one file with a double in another.
    """
    info = describe_table(spark, path)
    if info is None:
        create_table(spark, path, batch.schema, partition_cols)
        info = describe_table(spark, path)
    schema = merged_schema(info.schema, batch.schema, info.partition_cols)
    if schema != info.schema:
        _write_meta(spark, path, schema, info.partition_cols)
    _write(_balanced(conform(batch, schema), info.partition_cols), info.rows, "append",
           info.partition_cols, dynamic=False)


def replace_partitions(spark: SparkSession, batch: DataFrame, path: str,
                       partition_cols=KEYS) -> None:
    """Replace exactly the partitions present in ``batch``; all other partitions keep their files.

    Spark's dynamic partition overwrite stages the new files and swaps only the partitions the
    job produced, so replaying the same batch leaves the table unchanged.
    """
    info = describe_table(spark, path)
    if info is None:
        create_table(spark, path, batch.schema, partition_cols)
        info = describe_table(spark, path)
    schema = merged_schema(info.schema, batch.schema, info.partition_cols)
    if schema != info.schema:
        _write_meta(spark, path, schema, info.partition_cols)
    _write(_balanced(conform(batch, schema), info.partition_cols), info.rows, "overwrite",
           info.partition_cols, dynamic=True)


def summarise_tables(spark: SparkSession, tables: dict[str, str]) -> DataFrame:
    """Per stored table (name: path) its rows, partition columns and partitions that hold rows.
    A table that was never written has no row."""
    out = spark.createDataFrame(
        [], "table_name string, rows bigint, partition_columns array<string>, partitions bigint")
    for name, path in tables.items():
        info = describe_table(spark, path)
        if info is None:
            continue
        columns = list(info.partition_cols)
        held = read_table(spark, path).groupBy(*columns).agg(F.count(F.lit(1)).alias("n"))
        partitions = F.count(F.lit(1)) if columns else F.lit(None)
        out = out.unionByName(held.agg(
            F.lit(name).alias("table_name"), F.coalesce(F.sum("n"), F.lit(0)).alias("rows"),
            F.lit(columns).cast("array<string>").alias("partition_columns"),
            partitions.cast("bigint").alias("partitions")))
    return out


def match_partitions(stored: DataFrame, batch: DataFrame, keys=KEYS) -> DataFrame:
    """Every stored row with ``replaced``: whether a batch load would replace its partition."""
    touched = batch.select(*keys).distinct().withColumn("replaced", F.lit(True))
    return stored.join(touched, list(keys), "left").withColumn(
        "replaced", F.coalesce("replaced", F.lit(False)))


def empty_partitions(spark: SparkSession, path: str, partitions, schema: StructType,
                     partition_cols) -> None:
    """Overwrite each listed partition (rows of key values) with a file holding no rows.

    Dynamic overwrite leaves a partition the job produced no rows for untouched, so a
    partition whose rows were all deleted or moved is rewritten empty explicitly.
    """
    data_schema = StructType([f for f in schema.fields if f.name not in partition_cols])
    for row in partitions:
        sub = "/".join(f"{c}={row[c]}" for c in partition_cols)
        spark.createDataFrame([], data_schema).write.mode("overwrite").parquet(f"{path}/{sub}")
