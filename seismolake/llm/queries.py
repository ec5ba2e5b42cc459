"""Ready jobs over the corpus tables: each takes (spark, root), where ``root`` holds the tables
``documents``, ``labels``, ``benchmark`` and ``embeddings``, and returns its result.

Vocabulary files are looked up in the folder that the environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import fresh_dir
from .shipping import ship_package
from . import bpe_roundtrip, context_tree, licenses, ngram_join, packing, repeats, term_scan, token_cache, toxicity, vector_links, vector_search

#: Words end at any of these.
_WHITE = r"[ \t\n\x0B\f\r]+"


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    ship_package(spark)
    return spark.read.parquet(f"{root}/{name}.parquet")


def vocabulary(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _part(parts: int):
    """A stable part number of each document, for held-out evaluation."""
    return F.crc32(F.col("doc_id").cast("string")) % parts


def near_duplicate_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Vectors of one label with a cosine of 0.93 or more, as groups with one row kept."""
    return vector_links.link_vectors(_table(spark, root, "embeddings"))


def token_counts(spark: SparkSession, root: str) -> DataFrame:
    """Tokens of every document, and which exceed a context of 512; counts are cached."""
    return token_cache.token_counts(_table(spark, root, "documents"), vocabulary("byte_bpe_50k.json"), fresh_dir(spark, "token-cache"))


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """All documents packed into training sequences of 4096 tokens."""
    return packing.pack_documents(_table(spark, root, "documents"), vocabulary("word_bpe_49k.json"))


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The five best inner products, over components in steps of 1/256, for each vector whose
    id is divisible by 50, among all others."""
    vectors = _table(spark, root, "embeddings").where(vector_search.usable(F.col("embedding")))
    steps = vectors.select("vec_id", F.transform("embedding", lambda x: F.floor(x.cast("double") * 256)).alias("vector"))
    return vector_search.top_k(steps, steps.where("vec_id % 50 = 0"), k=5)


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document; a quarter of the documents is held out of training."""
    docs = _table(spark, root, "documents").select("doc_id", "text")
    model = toxicity_model(spark, docs, root)
    return toxicity.score(docs, model).select(
        "doc_id", (_part(4) == 2).alias("held_out"), F.col("toxicity").alias("score"), (F.col("toxicity") >= toxicity.TOXIC).cast("int").alias("predicted")
    )


def toxicity_model(spark: SparkSession, docs: DataFrame, root: str) -> toxicity.ToxicityModel:
    """The toxicity model of the labelled documents that are not held out."""
    labels = _table(spark, root, "labels").where(_part(4) != 2).select("doc_id", F.col("toxic").alias("label"))
    return toxicity.train(labels, texts=docs)


def language_model_scores(spark: SparkSession, root: str) -> DataFrame:
    """Log-probability of every document; a seventh of them is held out of training."""
    docs = _table(spark, root, "documents").select("doc_id", "text")
    scores = context_tree.score_texts(docs, _part(7) != 2)
    return scores.withColumn("held_out", _part(7) == 2).select(
        "doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score", "bits_per_byte"
    )


def document_licenses(spark: SparkSession, root: str) -> DataFrame:
    """Licenses that each document states."""
    return licenses.find_licenses(_table(spark, root, "documents"))


def similar_documents(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents whose sets of three-word shingles have a similarity of 0.9 or more."""
    return ngram_join.similar_groups(_table(spark, root, "documents"), width=3, percent=90)


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """Words that each document loses when passages of 35 words that repeat are removed."""
    left = repeats.remove_repeats(_table(spark, root, "documents").select("doc_id", "text"), width=35)
    text = F.regexp_replace(F.coalesce("text", F.lit("")), _WHITE, " ")
    return left.select("doc_id", "n_words", "n_removed", F.sha2(F.trim(text), 256).alias("kept_sha256"))


def encoded_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document encoded and decoded again, as counts and digests."""
    return bpe_roundtrip.code_digests(_table(spark, root, "documents"), vocabulary("word_bpe_49k.json"))


def benchmark_neighbours(spark: SparkSession, root: str) -> DataFrame:
    """The ten documents that share the most telling terms with each benchmark item."""
    return term_scan.rank_documents(_table(spark, root, "documents"), _table(spark, root, "benchmark"), k=10)
