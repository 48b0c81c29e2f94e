"""Shared helpers for document tables, which have ``doc_id``, ``text`` and any other columns."""

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kpiloom.functions.literals import identifier

# Word delimiters: space, tab, line feed, vertical tab, form feed and carriage return.
WHITESPACE = b" \t\n\x0b\x0c\r"
DOCUMENT_KEY_TYPE = "struct<unnamed: boolean, id: long, version: long>"


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by the empty string."""
    return F.coalesce("text", F.lit(""))


def document_key() -> Column:
    """Build a composite key that identifies a document even if its id is null or duplicated.

    Keys sort by id with nulls last. Rows with the same id and text get the same key and are
    treated as one document.
    """
    return F.struct(
        F.isnull("doc_id").alias("unnamed"),
        F.coalesce(F.col("doc_id").cast("long"), F.lit(0)).alias("id"),
        F.xxhash64("text").alias("version"),
    ).cast(DOCUMENT_KEY_TYPE)


def doc_id_from_key(key_col: str) -> Column:
    """Extract the ``doc_id`` from a column built by ``document_key``."""
    return F.when(~F.col(key_col)["unnamed"], F.col(key_col)["id"])


def row_as_struct(docs: DataFrame) -> Column:
    """Pack all columns into a struct to avoid name collisions with an operator's own columns."""
    return F.struct(*(F.col(identifier(name)) for name in docs.columns))


def parse_similarity_threshold(threshold: float) -> Fraction:
    """Validate a similarity threshold and convert it to a fraction.

    Exact arithmetic keeps floating-point error from dropping pairs that are right on the threshold.
    """
    if not 0.1 <= threshold <= 1:
        raise ValueError("A similarity threshold must be between 0.1 and 1")
    return Fraction(threshold).limit_denominator(10_000)
