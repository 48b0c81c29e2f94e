"""Build training sequences by power-of-two decomposition.

Each document's tokens are split into maximum-length sequences, plus one sequence for each set bit
in the length of the remainder. Sequences are bucketed by length, so batches drawn from one bucket
need no padding and attention never crosses document boundaries.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kpiloom.llm.arrays import to_binary_array, lengths_to_offsets, split_batches
from kpiloom.llm.documents import text_or_empty
from kpiloom.llm.tokenizing import TEXT_BYTES_AT_ONCE, SharedTokenizer
from kpiloom.llm.workspace import limit_arrow_batch_size

PIECE_SCHEMA = (
    "doc_id long, doc_tokens long, start long, length long, bucket int, ids binary"
)
TOKENS_PER_BATCH = 2**21


def pack_sequences(
    docs: DataFrame, tokenizer_path: str, eos_token_id: int, max_length: int = 2048
) -> DataFrame:
    """Tokenize each document, append ``eos_token_id`` and split it into one row per sequence.

    ``ids`` holds the tokens as little-endian unsigned 32-bit integers, ``length`` is
    ``2 ** bucket``, ``start`` is the sequence's token offset in its document, and ``doc_tokens`` is
    the document's token count. ``sequence_id`` is unique and increases in input order, so a
    pre-shuffled data mix keeps its order. No shuffle is performed.

    Null or empty text produces one sequence containing only ``eos_token_id``. Every row is packed,
    including those with null or duplicate ids. Other columns are ignored.

    A task holds several copies of a text's token ids, which takes under 300 MB for a 10 MB line
    without spaces. Such lines and very long words are encoded in chunks; see ``TokenSplicer``.
    """
    if max_length < 1 or max_length.bit_count() != 1:
        raise ValueError("max_length must be a power of two")
    limit_arrow_batch_size(docs.sparkSession)
    tokenizer = SharedTokenizer(docs.sparkSession, tokenizer_path)

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = tokenizer.encoder()
        for batch in split_batches(batches, TEXT_BYTES_AT_ONCE):
            token_ids, doc_offsets = encoder.encode(batch["text"])
            doc_lengths = np.diff(doc_offsets) + 1
            doc_indices, buckets = _decompose_into_buckets(doc_lengths, max_length)
            seq_offsets = lengths_to_offsets(1 << buckets)
            sequences = pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(doc_indices),
                    "doc_tokens": doc_lengths[doc_indices],
                    "start": seq_offsets[:-1]
                    - lengths_to_offsets(doc_lengths)[doc_indices],
                    "length": np.diff(seq_offsets),
                    "bucket": buckets.astype(np.int32),
                    "ids": to_binary_array(
                        np.insert(token_ids, doc_offsets[1:], eos_token_id), seq_offsets
                    ).cast("binary"),
                }
            )
            yield from pa.table(sequences).to_batches(
                max(TOKENS_PER_BATCH // max_length, 1)
            )

    texts = docs.select(
        F.col("doc_id").cast("long"), F.make_valid_utf8(text_or_empty()).alias("text")
    )
    return texts.mapInArrow(pack_partition, PIECE_SCHEMA).withColumn(
        "sequence_id", F.monotonically_increasing_id()
    )


def write_buckets(sequences: DataFrame, path: str) -> None:
    """Write sequences to a new path as Parquet, partitioned by bucket and in sequence order."""
    sorted_df = sequences.sortWithinPartitions("bucket", "sequence_id")
    sorted_df.write.parquet(path, partitionBy="bucket")


def _decompose_into_buckets(
    doc_lengths: np.ndarray, max_length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the document index and bucket of each sequence, longest first within a document."""
    buckets = np.arange(max_length.bit_length())[::-1]
    seq_counts = doc_lengths[:, None] >> buckets
    seq_counts[:, 1:] &= 1
    doc_indices = np.repeat(np.arange(len(doc_lengths)), seq_counts.sum(axis=1))
    return doc_indices, np.repeat(
        np.tile(buckets, len(doc_lengths)), seq_counts.ravel()
    )
