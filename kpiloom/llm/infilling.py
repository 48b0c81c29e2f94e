"""Fill-in-the-middle (FIM) examples: split a text into three parts and move the middle to the end.

Valid split points are stored in a compressed ``BoundarySet``, from which two are selected by rank.
All random draws are derived from a hash of the seed and document id, so reruns and task retries
produce the same example. See Bavarian et al., "Efficient Training of Language Models to Fill in the
Middle" (2022).
"""

import struct
from collections.abc import Iterator
from dataclasses import astuple, dataclass
from itertools import permutations, product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kpiloom.llm.arrays import split_batches
from kpiloom.llm.boundaries import CONTAINER_SPAN, BoundarySet
from kpiloom.llm.documents import WHITESPACE, text_or_empty
from kpiloom.llm.workspace import limit_arrow_batch_size

PLAIN = "plain"
PREFIX_FIRST = "psm"
SUFFIX_FIRST = "spm"
# Predicates for the code points that end a unit. The end of the text is always a boundary.
UNIT_END_PREDICATES = {
    "line": lambda code_points: code_points == ord("\n"),
    "word": lambda code_points: np.isin(code_points, list(WHITESPACE)),
    "character": lambda code_points: np.ones(len(code_points), bool),
}
EXAMPLE_SCHEMA = "doc_id long, units long, form string, prefix_chars long, middle_chars long, text string"
EXAMPLE = pa.schema(
    {
        "units": pa.int64(),
        "form": pa.utf8(),
        "prefix_chars": pa.int64(),
        "middle_chars": pa.int64(),
        "text": pa.utf8(),
    }
)
TEXT_BYTES_PER_BATCH = 2**20


@dataclass(frozen=True)
class Sentinels:
    """Sentinel tokens that precede the prefix, suffix and middle.

    Tokens must not contain or overlap one another, so adjacent text cannot form a spurious token.
    """

    prefix: str = "<P>"
    suffix: str = "<S>"
    middle: str = "<M>"

    def __post_init__(self):
        tokens = astuple(self)
        is_nested = any(token in other for token, other in permutations(tokens, 2))
        suffixes = [token[start:] for token in tokens for start in range(1, len(token))]
        if is_nested or any(
            token.startswith(suffix) for token, suffix in product(tokens, suffixes)
        ):
            raise ValueError("Sentinels must not contain or overlap one another")


def fill_in_middle(
    docs: DataFrame,
    unit: str = "line",
    percent: int = 100,
    suffix_first_percent: int = 50,
    seed: int = 0,
    sentinels: Sentinels = Sentinels(),
) -> DataFrame:
    """Generate one fill-in-the-middle example per input row.

    Returns ``doc_id``, ``units``, ``form``, ``prefix_chars``, ``middle_chars`` and ``text``.

    About ``percent`` percent of the texts are split at two of their ``units + 1`` line, word or
    character boundaries, so any part may be empty. The ``psm`` form is prefix, suffix, middle, each
    preceded by its sentinel; ``spm`` puts the suffix first. Lengths are measured in code points.

    Texts that are not sampled, are empty or contain a sentinel stay ``plain``, with null lengths.
    A null text is treated as empty, and a null id is hashed as an empty string. Duplicate rows
    produce identical examples. Other columns are ignored. No shuffle is required, and long texts
    are scanned one ``BoundarySet`` container at a time.
    """
    if unit not in UNIT_END_PREDICATES:
        raise ValueError(f"unit must be one of {', '.join(UNIT_END_PREDICATES)}")
    limit_arrow_batch_size(docs.sparkSession)
    tokens = astuple(sentinels)

    def build_example(text: str, digest: str) -> dict:
        draw_a, draw_b, sample_draw, form_draw = struct.unpack_from(
            ">4I", bytes.fromhex(digest)
        )
        boundaries = find_unit_boundaries(text, unit)
        plain_example = {"units": len(boundaries) - 1, "form": PLAIN, "text": text}
        if (
            not text
            or sample_draw % 100 >= percent
            or any(token in text for token in tokens)
        ):
            return plain_example
        start, end = sorted(
            boundaries.select(draw % len(boundaries)) for draw in (draw_a, draw_b)
        )
        form = SUFFIX_FIRST if form_draw % 100 < suffix_first_percent else PREFIX_FIRST
        prefix = [sentinels.prefix, text[:start]]
        suffix = [sentinels.suffix, text[end:]]
        context = suffix + prefix if form == SUFFIX_FIRST else prefix + suffix
        return plain_example | {
            "form": form,
            "prefix_chars": start,
            "middle_chars": end - start,
            "text": "".join([*context, sentinels.middle, text[start:end]]),
        }

    def transform_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, TEXT_BYTES_PER_BATCH):
            examples = list(
                map(build_example, batch["text"].to_pylist(), batch["lot"].to_pylist())
            )
            yield pa.RecordBatch.from_pylist(examples, EXAMPLE).add_column(
                0, "doc_id", batch["doc_id"]
            )

    digest = F.sha2(
        F.concat_ws("", F.lit(f"{seed}:"), F.col("doc_id").cast("string")), 256
    )
    text = F.make_valid_utf8(text_or_empty())
    hashed_df = docs.select(
        F.col("doc_id").cast("long"), text.alias("text"), digest.alias("lot")
    )
    return hashed_df.mapInArrow(transform_batches, EXAMPLE_SCHEMA)


def restore_original_text(
    text_col: str = "text", form_col: str = "form", sentinels: Sentinels = Sentinels()
) -> Column:
    """Reconstruct an example's original text using only its text and form columns."""

    def extract_part(sentinel: str) -> Column:
        part = F.substring_index(text_col, sentinel, -1)
        for other in (token for token in astuple(sentinels) if token != sentinel):
            part = F.substring_index(part, other, 1)
        return part

    restored = F.concat(
        extract_part(sentinels.prefix),
        extract_part(sentinels.middle),
        extract_part(sentinels.suffix),
    )
    return F.when(F.col(form_col) == PLAIN, F.col(text_col)).otherwise(restored)


def find_unit_boundaries(text: str, unit: str) -> BoundarySet:
    """Return the code point offsets at which a unit of the text begins or ends."""
    return BoundarySet(_boundary_masks(text, unit))


def _boundary_masks(text: str, unit: str) -> Iterator[np.ndarray]:
    for start in range(0, len(text) + 1, CONTAINER_SPAN):
        # Test the code point before each offset; a prepended line feed makes offset 0 a boundary.
        preceding = ("" if start else "\n") + text[
            max(start - 1, 0) : start + CONTAINER_SPAN - 1
        ]
        mask = UNIT_END_PREDICATES[unit](
            np.frombuffer(preceding.encode("utf-32-le"), "<u4")
        )
        mask[len(text) - start :] = True
        yield mask
