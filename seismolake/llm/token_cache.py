"""Token counts through a cache keyed by content digest and tokenizer version.

The cache is a Parquet table (digest, version, n_tokens). A run looks up the digest of every
text, encodes each distinct text that the cache lacks once, appends those counts and joins
them back, so a corpus that changes a little costs only its new texts.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .bpe import pair_encoder
from .textarrays import text_chunks

CACHE_SCHEMA = "digest binary, version string, n_tokens long"


def tokenizer_version(vocabulary: str) -> str:
    """Digest of the vocabulary file: another file never reuses counts."""
    with open(vocabulary, "rb") as file:
        return hashlib.file_digest(file, "sha256").hexdigest()


def token_counts(docs: DataFrame, vocabulary: str, cache: str, limit: int = 512) -> DataFrame:
    """Per row of ``docs`` its doc_id, n_bytes (UTF-8), n_tokens and over_limit (more tokens
    than ``limit``), using and extending the cache folder.

    A null text counts as empty. Repeated rows and copies are encoded once and each keep
    their row; a null doc_id is kept. Other columns of ``docs`` are ignored.
    """
    spark, version = docs.sparkSession, tokenizer_version(vocabulary)
    text = F.coalesce("text", F.lit(""))
    texts = docs.select("doc_id", text.alias("text"), F.unhex(F.sha2(text, 256)).alias("digest"))

    # One row stands for each distinct text; the ids travel first, then only texts once.
    chosen = texts.groupBy("digest").agg(F.min("doc_id").alias("chosen"))
    known = _read(spark, cache)
    if known is not None:
        chosen = chosen.join(known.where(F.col("version") == version), "digest", "left_anti")
    chosen = chosen.withColumnRenamed("digest", "chosen_digest").hint("shuffle_hash")
    misses = texts.join(chosen, texts["doc_id"].eqNullSafe(chosen["chosen"]) & (texts["digest"] == chosen["chosen_digest"]), "left_semi")

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = pair_encoder(vocabulary)
        for chunk in text_chunks(batches):
            _, at = encoder.encode(chunk.column("text"))
            yield pa.RecordBatch.from_arrays([chunk.column("digest"), pa.array(np.diff(at), pa.int64())], ["digest", "n_tokens"])

    counted = misses.select("digest", "text").mapInArrow(count, "digest binary, n_tokens long")
    counted.select("digest", F.lit(version).alias("version"), "n_tokens").write.mode("append").parquet(cache)

    counts = spark.read.schema(CACHE_SCHEMA).parquet(cache).where(F.col("version") == version)
    # Two runs at once, or repeated ids, may have stored a text twice with the same count.
    counts = counts.groupBy("digest").agg(F.max("n_tokens").alias("n_tokens"))
    return (
        texts.select("doc_id", "digest", F.octet_length("text").cast("long").alias("n_bytes"))
        .join(counts, "digest")
        .select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"))
    )


def _read(spark, cache: str) -> DataFrame | None:
    try:
        return spark.read.schema(CACHE_SCHEMA).parquet(cache)
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            return None
        raise
