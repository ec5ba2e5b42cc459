"""Prepare the documents table for language-model training, in four stages.

Every stage takes (spark, docs, root) and returns the documents it keeps, with their columns;
the last returns training sequences. Between stages the documents are stored as Parquet.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from seismolake.llm import ngram_join, packing, queries, repeats, toxicity
from seismolake.llm.shipping import ship_package
from seismolake.llm.sieve import without_ids
from seismolake.operators.components import stored


def _apart(docs: DataFrame, *more: Column) -> DataFrame:
    """The id and text of each document, with all its columns but the text put away in one, so that
    none clashes with a column that a stage makes."""
    return docs.select("doc_id", "text", F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != "text"]).alias("document"), *more)


def _together(rows: DataFrame, docs: DataFrame) -> DataFrame:
    """The columns of ``docs`` again."""
    return rows.select(*[F.col("text") if c == "text" else F.col("document")[c].alias(c) for c in docs.columns])


def drop_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that the toxicity model, trained on the labelled ones, doesn't reject."""
    ship_package(spark)
    model = queries.toxicity_model(spark, docs, root)
    return _together(toxicity.score(_apart(docs), model).where(F.col("toxicity") < toxicity.TOXIC), docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document, that of the smallest id, of each group of near-duplicates: sets of
    five-word shingles with a similarity of 0.8 or more. Ids may repeat or be null, so rows are
    told apart by numbers of their own, which are stored because another scan may number anew."""
    ship_package(spark)
    rows = stored(_apart(docs, F.monotonically_increasing_id().alias("row_number")), "numbered-documents")
    groups = ngram_join.similar_groups(rows.select(F.col("row_number").alias("doc_id"), "text"), width=5, percent=80)
    groups = groups.select(F.col("doc_id").alias("row_number"), "component_id").join(rows.select("row_number", "doc_id"), "row_number")
    groups = stored(groups, "near-duplicates")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row_number"))
    kept = groups.groupBy("component_id").agg(first["row_number"].alias("row_number"))
    removed = stored(groups.join(kept, "row_number", "left_anti").select("row_number"), "removed-documents")
    return _together(without_ids(rows, removed), docs)


def cut_repeats(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents without passages of 50 words that stand more than once; a document of which
    nothing is left goes."""
    ship_package(spark)
    left = repeats.remove_repeats(_apart(docs), width=50).where("n_removed < n_words or n_words = 0")
    if "n_chars" in docs.columns:
        n_chars = F.when(F.col("n_removed") > 0, F.length("text")).otherwise(F.col("document.n_chars"))
        left = left.withColumn("document", F.col("document").withField("n_chars", n_chars.cast(docs.schema["n_chars"].dataType)))
    return _together(left, docs)


def pack(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Pieces of the documents in training sequences of 4096 tokens."""
    ship_package(spark)
    return packing.pack_documents(docs, queries.vocabulary("word_bpe_49k.json"))


STAGES = [("toxicity", drop_toxic), ("near duplicates", drop_near_duplicates), ("repeated passages", cut_repeats), ("packing", pack)]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over the documents below ``root``, each stored before the next reads it."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, root), name.replace(" ", "-"))
    return docs
