"""Exact per-document token counts, with long texts tokenized in overlapping chunks."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from kpiloom.llm.arrays import split_batches
from kpiloom.llm.documents import text_or_empty
from kpiloom.llm.splicing import CHUNK_CHARS, OVERLAP_CHARS, TokenSplicer
from kpiloom.llm.tokenizing import TEXT_BYTES_AT_ONCE, SharedTokenizer
from kpiloom.llm.workspace import limit_arrow_batch_size

TOKEN_COUNT_SCHEMA = (
    "doc_id long, n_bytes long, n_tokens long, n_splices long, n_widenings long"
)


def count_tokens(
    docs: DataFrame,
    tokenizer_path: str,
    chunk_chars: int = CHUNK_CHARS,
    overlap_chars: int = OVERLAP_CHARS,
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes``, ``n_tokens``, ``n_splices`` and ``n_widenings`` per row.

    The count matches tokenizing the whole text without adding special tokens, regardless of chunk
    size. Null and empty texts have zero bytes and tokens. Ids are passed through, including nulls
    and duplicates, and other columns are ignored. No shuffle is required.

    Memory use depends on the chunk size, even for one huge word: a 5 MB word takes 35 MB. The
    exception is a span where ``TokenSplicer`` finds no safe splice point, such as a run of
    combining marks, which takes 250 times its size.
    """
    if not 0 < overlap_chars <= chunk_chars:
        raise ValueError("overlap_chars must be between 1 and chunk_chars")
    limit_arrow_batch_size(docs.sparkSession)
    shared_tokenizer = SharedTokenizer(docs.sparkSession, tokenizer_path)

    def count_partition_tokens(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        encoder = shared_tokenizer.encoder()
        for batch in split_batches(batches, TEXT_BYTES_AT_ONCE):
            texts = batch["text"]
            is_single_chunk = (
                pc.utf8_length(texts).to_numpy() <= chunk_chars + overlap_chars
            )
            counts = np.zeros((3, len(batch)), np.int64)
            counts[0, is_single_chunk] = encoder.count(texts.filter(is_single_chunk))
            for row in np.flatnonzero(~is_single_chunk):
                text = texts[row].as_py()
                counts[:, row] = count_tokens_spliced(
                    encoder.tokenizer, text, chunk_chars, overlap_chars
                )
            byte_lengths = pc.binary_length(texts).cast(pa.int64())
            column_names = ["doc_id", "n_bytes", "n_tokens", "n_splices", "n_widenings"]
            yield pa.record_batch(
                [batch["doc_id"], byte_lengths, *counts], column_names
            )

    texts_df = docs.select(
        F.col("doc_id").cast("long"), F.make_valid_utf8(text_or_empty()).alias("text")
    )
    return texts_df.mapInArrow(count_partition_tokens, TOKEN_COUNT_SCHEMA)


def count_tokens_spliced(
    tokenizer: Tokenizer, text: str, chunk_chars: int, overlap_chars: int
) -> tuple[int, int, int]:
    """Tokenize a text in chunks and return the number of tokens, splices and overlap widenings."""
    splicer = TokenSplicer(tokenizer, text, chunk_chars, overlap_chars)
    return sum(map(len, splicer)), splicer.splices, splicer.widenings
