"""Parsing and validation of manually entered Yes/No columns."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from kpiloom.functions.literals import identifier


def is_yes(column: str) -> Column:
    """Return true for exactly 'Yes' and false for anything else, including null and 'yes'."""
    return F.expr(f"{identifier(column)} <=> 'Yes'")


def yes_flag(column: str) -> Column:
    """Return ``is_yes`` as 1 or 0, so that averaging it gives a rate."""
    return F.call_function("int", is_yes(column))


def any_invalid_yes_no(columns: Iterable[str]) -> Column:
    """Check whether any of the columns holds a value other than exactly 'Yes' or 'No'."""
    all_valid_sql = " AND ".join(
        f"{identifier(column)} IN ('Yes', 'No')" for column in columns
    )
    return F.expr(f"({all_valid_sql}) IS NOT TRUE")
