"""Small test corpora and reference helpers for computing expected operator output."""

import random
import re
from collections.abc import Iterable, Sequence
from fractions import Fraction

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kpiloom.sources.tables import table_path
from tests.support import create_df

# Column names the operators use internally, plus one that requires quoting.
CONFLICTING_COLUMNS = """
    key row digest kept keeper size number line words parts staying removed n_lines shard place
    block target score found n_shingles start length spans cell host path template rule a.b
    slot position form cuts lot fault occurrence last
""".split()
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "\n\n",
    "12 34",
    "x",
    "é\u00a0É 漢字 🙂",
    "a\x00b\x0bc\x0cd",
]
# Fragments that trigger tokenizer edge cases in lookahead, normalization and splitting.
EDGE_CASE_FRAGMENTS = [
    *"    \n\t\r\x0b\x0c\x1c\x85\xa0\u2003\u2028\u3000\u200babl1.,;:!?'<|=\x00İΣßéª×漢🙂",
    *"\u0301\u0323\u0344\u0338\u0958\u037e\u1100\u1161\u11a8",
    *["The", "23", "'s", "'ll", "<|endoftext|>", "<|startoftext|>"],
]


def documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Create a DataFrame from ``(doc_id, text)`` rows with optional ``lang`` and ``source``."""
    padded_rows = ((*row, None, None)[:4] for row in rows)
    return create_df(
        spark, "doc_id long, text string, lang string, source string", padded_rows
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: F.lit("theirs") for name in CONFLICTING_COLUMNS})


def generate_text(
    rng: random.Random, num_words: int, alphabet: str = "abcdefgh"
) -> str:
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 6))) for _ in range(num_words)
    )


def apply_random_edits(rng: random.Random, text: str, num_edits: int) -> str:
    """Return ``text`` with random word substitutions, insertions and deletions."""
    words = text.split(" ")
    for _ in range(num_edits):
        index = rng.randrange(len(words) + 1)
        words[index : index + rng.randint(0, 1)] = generate_text(
            rng, rng.randint(0, 1)
        ).split()
    return " ".join(words)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def is_similar(left: set, right: set, threshold: float) -> bool:
    overlap = len(left & right)
    return overlap > 0 and overlap >= Fraction(str(threshold)) * (
        len(left) + len(right) - overlap
    )


def stored(data_dir: str, *columns: str, table: str = "documents") -> list[tuple]:
    rows = pq.read_table(table_path(data_dir, table), columns=list(columns)).to_pylist()
    return [tuple(row.values()) for row in rows]
