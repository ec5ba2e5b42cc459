"""Encode every text with a byte-pair vocabulary and decode it again.

A null text counts as empty; texts of any length are encoded whole. Columns other than
``doc_id`` and ``text`` are ignored, and repeated rows give repeated results.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from .bpe import pair_encoder
from .textarrays import text_chunks


def encode_texts(docs: DataFrame, vocabulary: str) -> DataFrame:
    """Per document its token ids and the text they decode to (doc_id, ids, decoded)."""
    return docs.select("doc_id", "text").mapInArrow(
        lambda batches: (
            pa.RecordBatch.from_arrays([doc_id, pa.array(ids, pa.list_(pa.int32())), pa.array([d.decode() for d in decoded])], ["doc_id", "ids", "decoded"])
            for doc_id, ids, decoded in _coded(batches, vocabulary)
        ),
        "doc_id long, ids array<int>, decoded string",
    )


def code_digests(docs: DataFrame, vocabulary: str) -> DataFrame:
    """Per document the number of tokens and the SHA-256 of its ids (little-endian 32-bit
    integers) and of the decoded text, made where the text is so that neither travels."""

    def digests(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for doc_id, ids, decoded in _coded(batches, vocabulary):
            yield pa.RecordBatch.from_arrays(
                [
                    doc_id,
                    pa.array([len(i) for i in ids], pa.int64()),
                    pa.array([hashlib.sha256(i.astype("<u4").tobytes()).hexdigest() for i in ids], pa.string()),
                    pa.array([hashlib.sha256(d).hexdigest() for d in decoded], pa.string()),
                ],
                ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"],
            )

    return docs.select("doc_id", "text").mapInArrow(digests, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")


def _coded(batches: Iterable[pa.RecordBatch], vocabulary: str) -> Iterator[tuple]:
    encoder = pair_encoder(vocabulary)
    for chunk in text_chunks(batches):
        flat, at = encoder.encode(chunk.column("text"))
        ids = [flat[a:b] for a, b in zip(at[:-1], at[1:], strict=True)]
        yield chunk.column("doc_id"), ids, [encoder.decode(i) for i in ids]
