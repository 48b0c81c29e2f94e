"""Batch tokenization with a ``tokenizers`` vocabulary file and a per-word token cache."""

import json
import os
from array import array
from collections.abc import Callable
from itertools import chain
from operator import itemgetter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from kpiloom.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    slice_by_bytes,
    to_utf8_buffer,
)
from kpiloom.llm.documents import WHITESPACE
from kpiloom.llm.splicing import CHUNK_CHARS, TokenSplicer

TEXT_BYTES_AT_ONCE = 2**22
NEW_BYTES_PER_CALL = 2**13
REMEMBERED_BYTES = 2**25

# A word ends before whitespace, or before one of these punctuation marks if it follows a letter.
CLOSING_MARKS = b".,;:!?"
# Pipeline steps known to give the same result whether applied to a whole text or word by word.
WORDWISE_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
]
WORDWISE_SPLIT = {
    "type": "Split",
    "pattern": {"Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"},
    "behavior": "Removed",
    "invert": True,
}


def resolve_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in ``directory``, defaulting to ``$TOKENIZER_DIR``."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


class SharedTokenizer:
    """Broadcast a vocabulary file to the executors and build one encoder per Python worker."""

    def __init__(self, spark: SparkSession, path: str):
        tokenizer_json = Path(path).read_text("utf-8")
        encoder_args = tokenizer_json, tokenizes_per_word(json.loads(tokenizer_json))
        self._broadcast = spark.sparkContext.broadcast({"arguments": encoder_args})

    def encoder(self) -> "BatchEncoder":
        """Return this worker's encoder, creating it on first use.

        Workers keep their copy of a broadcast value, so the word cache is reused across tasks.
        """
        worker_state = self._broadcast.value
        if "encoder" not in worker_state:
            worker_state["encoder"] = BatchEncoder(*worker_state["arguments"])
        return worker_state["encoder"]


def tokenizes_per_word(config: dict) -> bool:
    """Return whether encoding word by word is known to give the same ids as the whole text."""
    normalizers = _get_pipeline_steps(config["normalizer"], "normalizers")
    pre_tokenizers = _get_pipeline_steps(config["pre_tokenizer"], "pretokenizers")
    if (
        not pre_tokenizers
        or pre_tokenizers[-1]["type"] != "ByteLevel"
        or pre_tokenizers[-1]["add_prefix_space"]
    ):
        return False
    if pre_tokenizers[-1].get("use_regex", True):
        is_supported = len(pre_tokenizers) == 1 and not normalizers
    else:
        is_supported = pre_tokenizers[:-1] == [WORDWISE_SPLIT]
    return (
        is_supported
        and all(step in WORDWISE_NORMALIZERS for step in normalizers)
        and not config["model"].get("dropout")
        and not any(_may_span_words(token) for token in config["added_tokens"])
    )


class BatchEncoder:
    """Encode batches of text to token ids without adding special tokens, truncating or padding.

    When it is known to be safe, texts are split into words and only uncached words are passed to
    the tokenizer. The cache is cleared when it is full. Long spans with no word boundary, as in
    scripts written without spaces, are tokenized in chunks and spliced.
    """

    def __init__(self, tokenizer_json: str, split_words: bool):
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self._wordwise = split_words
        self._ends_before, self._ends_after = _build_word_boundary_tables()
        self._forget()

    def count(self, texts: pa.Array) -> np.ndarray:
        """Return the number of tokens in each text, or zero for a null."""
        cache_indices, word_offsets = self._look_up(texts)
        return np.diff(lengths_to_offsets(self._lengths[cache_indices])[word_offsets])

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids, and each text's start offset followed by the total."""
        cache_indices, word_offsets = self._look_up(texts)
        data, offsets = to_utf8_buffer(
            to_binary_array(self._ids, lengths_to_offsets(self._lengths)).take(
                cache_indices
            )
        )
        return data.view(self._ids.dtype), offsets[word_offsets] // self._ids.itemsize

    def _look_up(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Cache new words, then return each word's cache index and each text's offset in words."""
        if self._words.nbytes + self._ids.nbytes > REMEMBERED_BYTES:
            self._forget()
        data, offsets = to_utf8_buffer(texts)
        boundaries = self._cuts(data, offsets)
        words = to_binary_array(data, boundaries).dictionary_encode()
        # Hashing the batch's words and probing with the cache is cheaper than the reverse.
        dict_indices = (
            pc.index_in(self._words, words.dictionary).fill_null(-1).to_numpy()
        )
        cache_indices = np.full(len(words.dictionary), -1)
        cache_indices[dict_indices[dict_indices >= 0]] = np.flatnonzero(
            dict_indices >= 0
        )
        is_miss = cache_indices < 0
        is_joinable = self._is_inner(words.dictionary)
        for mask, encode_fn in (
            (is_joinable, self._encode_joined),
            (~is_joinable, self._encode_apart),
        ):
            misses = np.flatnonzero(is_miss & mask)
            cache_indices[misses] = len(self._words) + np.arange(len(misses))
            self._learn(words.dictionary.take(misses), encode_fn)
        return cache_indices[words.indices.to_numpy()], np.searchsorted(
            boundaries, offsets
        )

    def _cuts(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        is_boundary = np.zeros(len(data) + 1, bool)
        if self._wordwise:
            required_levels = np.frombuffer(
                data[2:].tobytes().translate(self._ends_before), np.uint8
            )
            positions = np.flatnonzero(required_levels != 0)
            is_boundary[positions + 2] = (
                self._ends_after[data[positions], data[positions + 1]]
                >= required_levels[positions]
            )
        is_boundary[offsets] = True
        return np.flatnonzero(is_boundary)

    def _is_inner(self, words: pa.Array) -> np.ndarray:
        """Return a mask of the words that still tokenize independently when concatenated.

        These are the short words that start with whitespace and do not end with it.
        """
        data, offsets = to_utf8_buffer(words)
        is_joinable = (
            (np.diff(offsets) > 1) & (np.diff(offsets) <= CHUNK_CHARS) & self._wordwise
        )
        starts = offsets[:-1][is_joinable]
        stops = offsets[1:][is_joinable]
        no_trailing_space = self._ends_after[data[stops - 2], data[stops - 1]] > 0
        is_joinable[is_joinable] = (
            np.isin(data[starts], list(WHITESPACE)) & no_trailing_space
        )
        return is_joinable

    def _learn(self, words: pa.Array, encode_fn: Callable[[list[str]], tuple]) -> None:
        ids, lengths = [self._ids], [self._lengths]
        for word_slice in slice_by_bytes(words, NEW_BYTES_PER_CALL):
            texts = (
                words[word_slice]
                .cast(pa.large_utf8())
                .to_numpy(zero_copy_only=False)
                .tolist()
            )
            new_ids, new_lengths = encode_fn(texts)
            ids.append(np.asarray(new_ids, "<u4"))
            lengths.append(new_lengths)
        # Use the system allocator: Arrow's default pool would retain the memory of every old copy.
        self._words = pa.concat_arrays([self._words, words], pa.system_memory_pool())
        self._ids, self._lengths = np.concatenate(ids), np.concatenate(lengths)

    def _encode_joined(self, words: list[str]) -> tuple[list[int], np.ndarray]:
        encoding = self.tokenizer.encode("".join(words), add_special_tokens=False)
        starts = np.fromiter(map(itemgetter(0), encoding.offsets), np.int64)
        return encoding.ids, np.diff(
            starts.searchsorted(lengths_to_offsets(list(map(len, words))))
        )

    def _encode_apart(self, words: list[str]) -> tuple[array, np.ndarray]:
        ids, offsets = array("I"), [0]
        for word in words:
            if len(word) <= CHUNK_CHARS:
                ids.extend(self.tokenizer.encode(word, add_special_tokens=False).ids)
            else:
                ids.extend(chain.from_iterable(TokenSplicer(self.tokenizer, word)))
            offsets.append(len(ids))
        return ids, np.diff(offsets)

    def _forget(self) -> None:
        self._words = pa.array([], pa.large_binary())
        self._ids, self._lengths = np.zeros(0, "<u4"), np.zeros(0, np.int64)


def _build_word_boundary_tables() -> tuple[bytes, np.ndarray]:
    """Build lookup tables of the level each delimiter requires and the level of each byte pair.

    A word ends before a delimiter if the two preceding bytes reach its required level. Whitespace
    requires level 1, anything but Unicode whitespace. Closing punctuation requires 2, a letter.
    """
    required_levels = bytes(
        1 if b in WHITESPACE else 2 if b in CLOSING_MARKS else 0 for b in range(256)
    )
    pair_levels = np.ones((256, 256), np.uint8)
    for character in map(chr, range(ord("\N{IDEOGRAPHIC SPACE}") + 1)):
        *lead, last = character.encode()[-2:]
        if character.isspace():
            pair_levels[lead or slice(None), last] = 0
        elif character.isalpha() and ord(character) < 256:
            pair_levels[lead or slice(None), last] = 2
    return required_levels, pair_levels


def _get_pipeline_steps(step: dict | None, sequence_key: str) -> list[dict]:
    return step.get(sequence_key, [step]) if step else []


def _may_span_words(added_token: dict) -> bool:
    is_context_sensitive = any(
        added_token[option] for option in ("single_word", "lstrip", "rstrip")
    )
    content = added_token["content"].encode()
    return is_context_sensitive or any(
        byte in WHITESPACE + CLOSING_MARKS for byte in content
    )
