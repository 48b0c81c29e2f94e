"""Language identification using prediction by partial matching (PPM).

Each language has a tree of byte contexts. A byte is encoded in the longest context in which it was
observed, plus the escape cost of every longer context (escape method C, with exclusion). The
statistics are frozen after training, so a text's code length does not depend on any other text. The
predicted language is the one with the shortest code length.
"""

import logging
from collections.abc import Iterator
from dataclasses import astuple, dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kpiloom.functions.literals import lookup_literal
from kpiloom.llm.arrays import slice_by_bytes, to_utf8_buffer
from kpiloom.llm.workspace import limit_arrow_batch_size

logger = logging.getLogger(__name__)

UNDETERMINED = "und"
LETTER = r"\pL"
PREDICTION = "struct<lang: string, score: double, bits_per_byte: double>"

# An n-gram is a byte and its context, packed into one integer. Texts are left-padded with a byte
# that never occurs in UTF-8, so that their first bytes also have a full context.
START = 0xFF
LONGEST_ORDER = 6
BYTES_AT_ONCE = 2**21
# Code lengths are summed as integer multiples of this unit, so totals do not depend on batching.
BIT_FRACTION = 2.0**-24


@dataclass(frozen=True)
class _ContextLevel:
    """All contexts of one length in a language's context tree, stored as sorted arrays."""

    grams: np.ndarray
    gram_bits: np.ndarray
    contexts: np.ndarray
    escape_bits: np.ndarray


@dataclass(frozen=True)
class LanguageModel:
    """A PPM model with one context tree per language, stored as levels from the root down."""

    order: int
    trees: dict[str, list[_ContextLevel]]

    def code_lengths(self, texts: pa.Array) -> np.ndarray:
        """Return the code length in bits of each text (rows) under each language (columns)."""
        totals = np.zeros((len(texts), len(self.trees)), np.int64)
        for first_row, text_starts, ngrams in _iter_ngram_windows(texts, self.order):
            encoded = pc.dictionary_encode(ngrams)
            unique_ngrams = encoded.dictionary.to_numpy()
            indices = encoded.indices.to_numpy().astype(np.intp)
            for lang_idx, tree in enumerate(self.trees.values()):
                costs = np.rint(
                    _ngram_code_lengths(tree, unique_ngrams) / BIT_FRACTION
                ).astype(np.int64)
                text_costs = np.add.reduceat(costs[indices], text_starts)
                totals[first_row : first_row + len(text_starts), lang_idx] += text_costs
        return totals * BIT_FRACTION


def train_language_model(
    labelled_docs: DataFrame, order: int = 3, sample_documents: int = 2000
) -> LanguageModel:
    """Train a model with contexts of up to ``order`` bytes on the ``text`` and ``lang`` columns.

    About ``sample_documents`` full texts per language are sampled by a hash of id and text. The
    model is not pruned and uses roughly 25 bytes per distinct n-gram. Rows without a label or text
    contribute no n-grams, and duplicate rows are counted each time.
    """
    if not 0 <= order <= LONGEST_ORDER:
        raise ValueError(f"order must be between 0 and {LONGEST_ORDER}")
    limit_arrow_batch_size(labelled_docs.sparkSession)
    labelled_docs = labelled_docs.filter("lang IS NOT NULL")
    doc_counts = labelled_docs.groupBy("lang").count().collect()
    sample_rates = {lang: sample_documents / count for lang, count in doc_counts}
    uniform_hash = F.pmod(F.xxhash64("doc_id", "text"), 2**40) / 2**40
    sample = labelled_docs.filter(
        uniform_hash < lookup_literal(sample_rates, "double", "lang")
    ).select("lang", "text")

    ngram_counts = (
        sample.mapInArrow(
            lambda batches: _count_ngrams(batches, order),
            "lang string, gram long, n long",
        )
        .groupBy("lang", "gram")
        .agg(F.sum("n").alias("n"))
        .toArrow()
    )
    trees = {}
    for lang in sorted(ngram_counts["lang"].unique().to_pylist()):
        lang_counts = ngram_counts.filter(pc.equal(ngram_counts["lang"], lang))
        trees[lang] = _build_context_tree(
            lang_counts["gram"].to_numpy(), lang_counts["n"].to_numpy(), order
        )
    return LanguageModel(order, trees)


def predict_language(model: LanguageModel, text: Column | str = "text") -> Column:
    """Return a struct of the predicted ``lang``, its posterior ``score`` and ``bits_per_byte``.

    Texts of any length are scored in full, without a shuffle. Ties are broken by language name.
    A text that is null or has no letters gets ``und`` with score 0 and null ``bits_per_byte``, as
    does every text if the model is empty.
    """
    # Broadcast plain tuples so that workers can deserialize them without this package.
    tree_tuples = {
        lang: [astuple(level) for level in tree] for lang, tree in model.trees.items()
    }
    broadcast_trees = SparkSession.active().sparkContext.broadcast(tree_tuples)
    order = model.order

    def predict(texts: pa.Array) -> pa.Array:
        trees = {
            lang: [_ContextLevel(*level) for level in tree]
            for lang, tree in broadcast_trees.value.items()
        }
        model = LanguageModel(order, trees)
        languages = np.array(list(model.trees) or [UNDETERMINED], object)
        bits = model.code_lengths(texts) if model.trees else np.zeros((len(texts), 1))
        has_letter = pc.match_substring_regex(texts, LETTER).fill_null(False)
        is_classifiable = has_letter.to_numpy(zero_copy_only=False) & bool(model.trees)
        min_bits = bits.min(axis=1)
        posterior = 1 / np.exp2(min_bits[:, None] - bits).sum(axis=1)
        byte_lengths = pc.binary_length(texts).fill_null(0).to_numpy()
        fields = {
            "lang": pa.array(
                np.where(is_classifiable, languages[bits.argmin(axis=1)], UNDETERMINED),
                pa.utf8(),
            ),
            "score": pa.array(np.where(is_classifiable, posterior, 0.0)),
            "bits_per_byte": pa.array(
                min_bits / np.maximum(byte_lengths, 1), mask=~is_classifiable
            ),
        }
        return pa.StructArray.from_arrays(list(fields.values()), list(fields))

    return F.arrow_udf(predict, PREDICTION)(text)


def filter_by_language_confidence(
    docs: DataFrame,
    model: LanguageModel,
    min_score: float = 0.65,
    max_bits_per_byte: float = 8.0,
) -> DataFrame:
    """Keep the rows, unchanged, whose text is confidently in one of the model's languages.

    Undetermined and ambiguous texts are dropped. So are texts that even the best-matching language
    cannot compress, since their language is unknown to the model. An empty model cannot reject any
    language, so in that case only texts without letters are dropped and a warning is logged.
    """
    if not model.trees:
        logger.warning(
            "No document had both a label and a text, so no language is rejected"
        )
        return docs.filter(F.col("text").rlike(LETTER))
    prediction = predict_language(model)
    return docs.filter(
        (prediction["score"] >= min_score)
        & (prediction["bits_per_byte"] <= max_bits_per_byte)
    )


def _iter_ngram_windows(
    texts: pa.Array, order: int
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield bounded n-gram windows as (first text's row index, text start offsets, n-grams)."""
    padding = pa.scalar(bytes([START]) * 8, pa.large_binary())
    separator = pa.scalar(b"", pa.large_binary())
    for row_slice in slice_by_bytes(texts, BYTES_AT_ONCE // 2):
        text_bytes = texts[row_slice].cast(pa.large_binary()).fill_null(b"")
        data, offsets = to_utf8_buffer(
            pc.binary_join_element_wise(padding, text_bytes, separator)
        )
        sliding_int64 = np.ndarray(len(data) - 7, ">i8", data, strides=(1,))
        for start in range(0, len(sliding_int64), BYTES_AT_ONCE):
            ngrams = _last_bytes(
                sliding_int64[start : start + BYTES_AT_ONCE], order + 1
            )
            first_row = np.searchsorted(offsets, start, "right") - 1
            stop_row = np.searchsorted(offsets, start + len(ngrams))
            yield row_slice.start + first_row, np.maximum(
                offsets[first_row:stop_row] - start, 0
            ), ngrams


def _count_ngrams(
    batches: Iterator[pa.RecordBatch], order: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for lang in batch["lang"].unique():
            texts = batch["text"].filter(pc.equal(batch["lang"], lang))
            for _, _, ngrams in _iter_ngram_windows(texts, order):
                unique_ngrams, counts = pc.value_counts(
                    ngrams[_last_bytes(ngrams, 1) != START]
                ).flatten()
                yield pa.record_batch(
                    {
                        "lang": pa.repeat(lang, len(unique_ngrams)),
                        "gram": unique_ngrams,
                        "n": counts,
                    }
                )


def _build_context_tree(
    max_order_ngrams: np.ndarray, ngram_counts: np.ndarray, order: int
) -> list[_ContextLevel]:
    """Convert n-gram counts into code lengths for each context length.

    A context's escape count is the number of distinct bytes observed after it. After an escape,
    those bytes are excluded from the shorter context. Their probability mass there is known in
    advance, so the saving is included in the escape cost.
    """
    levels = []
    for context_length in range(order + 1):
        ngrams, ngram_idx = np.unique(
            _last_bytes(max_order_ngrams, context_length + 1), return_inverse=True
        )
        counts = np.bincount(ngram_idx, ngram_counts)
        contexts, context_idx, escape_counts = np.unique(
            ngrams >> 8, return_inverse=True, return_counts=True
        )
        totals = np.bincount(context_idx, counts) + escape_counts
        if levels:
            lower_order_idx = np.searchsorted(
                levels[-1].grams, _last_bytes(ngrams, context_length)
            )
            excluded_mass = np.bincount(
                context_idx, np.exp2(-levels[-1].gram_bits[lower_order_idx])
            )
        else:
            excluded_mass = escape_counts / 256
        escape_bits = np.log2(totals / escape_counts * (1 - excluded_mass))
        levels.append(
            _ContextLevel(
                ngrams, np.log2(totals[context_idx] / counts), contexts, escape_bits
            )
        )
    return levels


def _ngram_code_lengths(tree: list[_ContextLevel], ngrams: np.ndarray) -> np.ndarray:
    """Return the code length of each n-gram's last byte, given the preceding bytes."""
    bits = np.zeros(len(ngrams))
    pending = np.flatnonzero(_last_bytes(ngrams, 1) != START)
    for context_length, level in reversed(list(enumerate(tree))):
        suffixes = _last_bytes(ngrams[pending], context_length + 1)
        indices, ngram_found = _search_sorted_keys(level.grams, suffixes)
        bits[pending[ngram_found]] += level.gram_bits[indices[ngram_found]]
        pending = pending[~ngram_found]
        indices, context_found = _search_sorted_keys(
            level.contexts, suffixes[~ngram_found] >> 8
        )
        bits[pending[context_found]] += level.escape_bits[indices[context_found]]
    bits[pending] += 8
    return bits


def _search_sorted_keys(
    keys: np.ndarray, queries: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    indices = np.minimum(np.searchsorted(keys, queries), len(keys) - 1)
    return indices, keys[indices] == queries


def _last_bytes(ngrams: np.ndarray, count: int) -> np.ndarray:
    return ngrams & (256**count - 1)
