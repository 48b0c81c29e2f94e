"""Tokenize long texts in overlapping chunks using overlap resynchronisation.

A tokenizer needs up to 250 times a text's size in memory, so long texts are encoded in chunks.
Tokens near a chunk boundary may be wrong. However, the pre-tokenizer scans from left to right, so
adjacent chunks agree from any offset where both start a pre-token, and their token ids are spliced
there. If the overlap contains no such offset, it is widened.

A pre-token can be longer than any overlap. Byte-pair encoding (BPE) then allows a splice inside it,
at a token that both chunks have at the same offset: a token sequence is the encoding of its text if
and only if every adjacent pair is the encoding of its own text, and each pair is known to be valid
because it occurs in one of the chunks.
"""

from bisect import bisect_left
from collections.abc import Iterator
from itertools import pairwise
from unicodedata import category

from tokenizers import Tokenizer
from tokenizers.models import BPE

CHUNK_CHARS, OVERLAP_CHARS = 16_384, 128
# No pre-tokenizer rule looks further ahead than the longest contraction, such as "'ll".
LOOKAHEAD = 3


class TokenSplicer:
    """Iterate over a text's token ids chunk by chunk, counting ``splices`` and ``widenings``."""

    def __init__(
        self,
        tokenizer: Tokenizer,
        text: str,
        chunk_chars: int = CHUNK_CHARS,
        overlap_chars: int = OVERLAP_CHARS,
    ):
        self._tokenizer, self._text = tokenizer, text
        self._chunk_chars = chunk_chars
        self._overlap_chars = overlap_chars
        self.splices = self.widenings = 0

    def __iter__(self) -> Iterator[list[int]]:
        tokenizer, text = self._tokenizer, self._text
        added_tokens = tokenizer.get_added_tokens_decoder().values()
        margin = max([LOOKAHEAD, *(len(token.content) for token in added_tokens)])
        left = _TokenizedChunk(
            tokenizer, text, 0, self._chunk_chars + self._overlap_chars
        )
        overlap_start = self._chunk_chars
        emitted_until = 0
        while left.stop < len(text):
            inner_tokens = (
                left.inner_tokens(overlap_start, left.stop - margin)
                if self.widenings
                else set()
            )
            # Start on a token boundary so the chunks stay aligned even in a run of one character.
            start = min(inner_tokens)[0] if inner_tokens else overlap_start
            right = _TokenizedChunk(
                tokenizer, text, start, left.stop + self._chunk_chars
            )
            safe_range = start + margin, left.stop - margin
            inner_tokens = inner_tokens and inner_tokens & right.inner_tokens(
                *safe_range
            )
            if common_spans := inner_tokens or left.pre_tokens(
                *safe_range
            ) & right.pre_tokens(*safe_range):
                splice_offset = min(common_spans)[0]
                yield left.ids[
                    left.tokens_before(emitted_until) : left.tokens_before(
                        splice_offset
                    )
                ]
                left = right
                overlap_start = right.stop - self._overlap_chars
                emitted_until = splice_offset
                self.splices += 1
            else:
                left = _TokenizedChunk(
                    tokenizer,
                    text,
                    left.start,
                    overlap_start + 2 * (left.stop - overlap_start),
                )
                self.widenings += 1
        yield left.ids[left.tokens_before(emitted_until) :]


class _TokenizedChunk:
    """The tokens of ``text[start:stop]``, addressed by their character offsets in the full text."""

    def __init__(self, tokenizer: Tokenizer, text: str, start: int, stop: int):
        self.start = start
        self.stop = stop
        self._text = text
        self._model = tokenizer.model
        self._encoding = tokenizer.encode(text[start:stop], add_special_tokens=False)
        self.ids = self._encoding.ids

    def tokens_before(self, offset: int) -> int:
        return bisect_left(range(len(self.ids)), offset, key=self._offset)

    def pre_tokens(self, start: int, stop: int) -> set[tuple]:
        """Return ``(start, end, *ids)`` for each pre-token that lies entirely within the range."""
        token_to_word = self._encoding.token_to_word
        boundaries = [
            i
            for i in range(max(self.tokens_before(start), 1), self.tokens_before(stop))
            if token_to_word(i) != token_to_word(i - 1)
            and self._offset(i) > self._offset(i - 1)
        ]
        return self._between(boundaries)

    def inner_tokens(self, start: int, stop: int) -> set[tuple]:
        """Return ``(start, end, *ids)`` for the tokens in the range, split on character boundaries.

        The result is empty unless a single BPE-encoded pre-token spans the range.
        """
        model, encoding = self._model, self._encoding
        first = max(self.tokens_before(start), 1)
        last = self.tokens_before(stop) - 1
        if (
            not isinstance(model, BPE)
            or model.dropout
            or model.continuing_subword_prefix
        ):
            return set()
        if first >= last or encoding.token_to_word(first - 1) != encoding.token_to_word(
            last
        ):
            return set()
        boundaries = [
            i
            for i in range(first, last + 1)
            if encoding.token_to_chars(i - 1)[1] == encoding.token_to_chars(i)[0]
            # Unicode normalisation may reorder a whole run of combining marks.
            and not category(self._text[self._offset(i)]).startswith("M")
        ]
        return self._between(boundaries)

    def _between(self, boundaries: list[int]) -> set[tuple]:
        return {
            (self._offset(a), self._offset(b), *self.ids[a:b])
            for a, b in pairwise(boundaries)
        }

    def _offset(self, token_index: int) -> int:
        return self.start + self._encoding.token_to_chars(token_index)[0]
