"""Column expressions for formatting and normalising text."""

from pyspark.sql import Column
from pyspark.sql import functions as F

NULL_PLACEHOLDER = "None"


def fill_null_text(text: Column | str) -> Column:
    """Replace null with the string 'None'."""
    return F.coalesce(text, F.lit(NULL_PLACEHOLDER))


def format_template(template: str, *values: Column | str) -> Column:
    """Fill each ``%s`` in a template with a string column, rendering nulls as 'None'."""
    return F.format_string(template, *(fill_null_text(value) for value in values))


def fill_placeholders(sentence: Column, **values: Column | str) -> Column:
    """Replace every ``{name}`` in a sentence with the column passed under that keyword."""
    for name, value in values.items():
        sentence = F.replace(sentence, F.lit(f"{{{name}}}"), value)
    return sentence


def collect_in_order(text: Column | str, order_by: str) -> Column:
    """Collect a group's non-null strings into an ordered array. Use only on bounded groups."""
    pairs = F.collect_list(
        F.named_struct(F.lit("order"), order_by, F.lit("text"), text)
    )
    return F.array_compact(F.sort_array(pairs)["text"])


def normalize_text(text: Column | str) -> Column:
    """Trim surrounding spaces and convert to lowercase, preserving accents."""
    return F.lower(F.trim(text))


def is_blank(text: Column) -> Column:
    """Check whether text is null, empty or only Unicode whitespace."""
    return text.isNull() | ~text.rlike(r"\P{IsWhite_Space}")


def words(text: Column | str) -> Column:
    """Lowercase the text and extract its ``[a-z]+`` tokens in order."""
    return F.regexp_extract_all(F.lower(text), F.lit("[a-z]+"), 0)
