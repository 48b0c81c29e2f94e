"""Helpers for safely embedding identifiers and model values in expressions."""

import json
from collections.abc import Iterable, Mapping
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def identifier(name: str) -> str:
    """Quote a column name for use in a SQL expression."""
    return "`" + name.replace("`", "``") + "`"


def quote_sql_string(text: str) -> str:
    """Escape and quote text as a SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def constant(value: Any, data_type: str) -> Column:
    """Build a single typed literal column from nested lists and dicts."""
    return F.from_json(F.lit(json.dumps(value, default=str)), data_type)


def create_literal_df(
    spark: SparkSession, rows: Iterable[Mapping], row_schema: str
) -> DataFrame:
    """Create a small DataFrame of literals. Unlike ``createDataFrame``, needs no Python worker."""
    values = constant(list(rows), f"array<{row_schema}>")
    return spark.range(1, numPartitions=1).select(F.inline(values))


def lookup_literal(
    mapping: Mapping[str, Any], value_type: str, key: Column | str
) -> Column:
    """Look up a string column in a literal map, returning null for missing keys."""
    return F.try_element_at(constant(mapping, f"map<string, {value_type}>"), key)
