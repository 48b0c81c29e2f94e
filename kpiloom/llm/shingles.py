"""Word n-gram shingle sets, and signatures that any two similar sets are guaranteed to share."""

from collections.abc import Iterator
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from kpiloom.llm.arrays import lengths_to_offsets, run_start_mask, splitmix64

# Sets are split into more partitions than signatures needed, so the smallest can be dropped.
SPARE_PARTITION_RATIO = Fraction(1, 3)


def shingle_sets(texts: pa.Array, words_per_shingle: int) -> Iterator[np.ndarray]:
    """Yield each text's distinct shingles as sorted 64-bit hashes, after ASCII lowercasing.

    A text shorter than ``words_per_shingle`` produces a single shingle of all its words, and a text
    with no words produces none.
    """
    word_lists = pc.ascii_split_whitespace(pc.ascii_lower(texts.fill_null("")))
    words = word_lists.flatten().cast(pa.large_binary())
    is_word = pc.binary_length(words).to_numpy() > 0
    offsets = lengths_to_offsets(is_word)[word_lists.offsets.to_numpy()].tolist()
    words = words.dictionary_encode()
    hashes = np.fromiter(
        map(xxh3_64_intdigest, words.dictionary.to_numpy(False)), np.uint64
    )
    hashes = hashes[words.indices.to_numpy()[is_word]]
    shingles = _rolling_hash(hashes, words_per_shingle)
    for start, stop in pairwise(offsets):
        if stop - start < words_per_shingle:
            yield _rolling_hash(hashes[start:stop], stop - start)
        else:
            doc_shingles = np.sort(shingles[start : stop - words_per_shingle + 1])
            yield doc_shingles[run_start_mask(doc_shingles)]


def signatures(shingles: np.ndarray, threshold: Fraction) -> np.ndarray:
    """Return partition hashes such that sets meeting the Jaccard ``threshold`` share at least one.

    Sets are range-partitioned at fixed hash boundaries, determined by the next power of two above
    the larger set's size. If two sets differ in ``d`` shingles, at most ``d`` partitions differ, so
    their ``d + 1`` largest partitions include a match. Each partition holds several shingles from
    across the text, so common phrases and shared boilerplate rarely cause false positives.
    """
    size, (numerator, denominator) = len(shingles), threshold.as_integer_ratio()
    prefix_sums = np.zeros(size + 1, np.uint64)
    np.cumsum(shingles, out=prefix_sums[1:])
    signature_arrays = [prefix_sums[:0]]
    for scale in range(
        max(size, 1).bit_length(), (size * denominator // numerator).bit_length() + 1
    ):
        max_diff = (
            2 ** (scale + 1) * (denominator - numerator) // (denominator + numerator)
        )
        num_partitions = (
            max_diff
            + 1
            + max_diff
            * SPARE_PARTITION_RATIO.numerator
            // SPARE_PARTITION_RATIO.denominator
        )
        partition_ids = np.arange(num_partitions + 1, dtype=np.uint64)
        offsets = shingles.searchsorted(
            partition_ids * np.uint64((2**64 - 1) // num_partitions)
        )
        offsets[-1] = size
        hashes = (
            prefix_sums[offsets[1:]]
            - prefix_sums[offsets[:-1]]
            + partition_ids[:-1]
            + np.uint64(scale << 32)
        )
        largest_first = np.lexsort((hashes, offsets[:-1] - offsets[1:]))
        signature_arrays.append(
            hashes[
                largest_first[
                    : min(max_diff, size * (denominator - numerator) // numerator) + 1
                ]
            ]
        )
    return np.concatenate(signature_arrays).view(np.int64)


def _rolling_hash(hashes: np.ndarray, window_size: int) -> np.ndarray:
    window_hashes = hashes
    for offset in range(1, window_size):
        window_hashes = splitmix64(window_hashes[:-1]) + hashes[offset:]
    return window_hashes
