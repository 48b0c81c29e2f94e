"""Aggregate pushdown for database views, so that only aggregated rows cross the network.

Spark pushes aggregations down through a JDBC catalog. String grouping keys need special handling
because a database's collation may ignore case or trailing spaces. Each is paired in the GROUP BY
with a discriminator expression that keeps such values distinct. If no discriminator is known for
the database, the required columns are read and aggregated in Spark.
"""

from __future__ import annotations

import logging
from collections.abc import Iterable, Sequence
from dataclasses import dataclass, replace
from functools import cached_property
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DecimalType,
    IntegralType,
    StringType,
    StructField,
    StructType,
)

from kpiloom.functions.literals import identifier
from kpiloom.model.formulas import ROWS, Formula, Total, totals_of
from kpiloom.operators.kpis import merging, aggregate_totals
from kpiloom.sources.database import Database

logger = logging.getLogger(__name__)

# Some databases sum in the column's own type, so widen to this precision first to avoid overflow.
SUM_PRECISION = 31


class TextGroupingKey(NamedTuple):
    """SQL templates for a string grouping key: its ``value`` and a discriminator (``spelling``)."""

    spelling: str
    value: str = "{}"
    # A query that returns a row if the database's collation makes the discriminator unreliable.
    defeated_if: str | None = None


# Keyed by JDBC subprotocol.
TEXT_GROUPING_KEYS = {
    "derby": TextGroupingKey(
        spelling="LENGTH({})",
        value="CAST({} AS VARCHAR(32672))",
        defeated_if="SELECT IBMREQD FROM SYSIBM.SYSDUMMY1 WHERE 'a' = 'A'",
    ),
    "mariadb": TextGroupingKey("HEX({})"),
    "mysql": TextGroupingKey("HEX({})"),
    "postgresql": TextGroupingKey("CONVERT_TO({}, 'UTF8')"),
}


class DerivedColumn(NamedTuple):
    name: str
    value: Column
    source: str | None


@dataclass(frozen=True)
class DatabaseView:
    """A database table or view with lowercase column names, usable as a ``View`` in aggregations."""

    database: Database
    name: str
    table: DataFrame
    split_on: str | None = None
    derived: tuple[DerivedColumn, ...] = ()

    @classmethod
    def open(
        cls, database: Database, name: str, split_on: str | None = None
    ) -> DatabaseView:
        return cls(database, name, database.catalog_table(name), split_on)

    @cached_property
    def schema(self) -> StructType:
        return self._with_derived(self.table.toDF(*self._stored)).schema

    @property
    def columns(self) -> list[str]:
        return self.schema.names

    def deriving(self, name: str, value: Column, source: str | None) -> DatabaseView:
        """Add a derived column that Spark computes after the database groups by ``source``."""
        return replace(
            self, derived=(*self.derived, DerivedColumn(name, value, source))
        )

    def totals(self, formulas: Iterable[Formula], by: Sequence[str]) -> DataFrame:
        """Compute the aggregates that the formulas require for each group, in a single query."""
        totals = totals_of(formulas)
        derived_names = {column.name for column in self.derived}
        derived_totals = [total for total in totals if total.column in derived_names]
        pushed_totals = totals_of(
            [ROWS, *(total for total in totals if total not in derived_totals)]
        )
        source_columns = map(
            self._origin, [*by, *(total.column for total in derived_totals)]
        )
        partial_df = self._with_derived(
            self._cells([*dict.fromkeys(filter(None, source_columns))], pushed_totals)
        )
        partial_df = partial_df.withColumns(
            {total.name: _aggregate_grouping_key(total) for total in derived_totals}
        )
        return partial_df.groupBy(*by).agg(*merging(totals))

    @cached_property
    def _stored(self) -> dict[str, StructField]:
        return {field.name.lower(): field for field in self.table.schema}

    def _origin(self, name: str) -> str | None:
        for column in reversed(self.derived):
            if column.name == name:
                name = column.source
        return name and name.lower()

    def _with_derived(self, df: DataFrame) -> DataFrame:
        for name, value, source in self.derived:
            if source is None or source in df.columns:
                df = df.withColumn(name, value)
        return df

    def _cells(self, keys: list[str], totals: list[Total]) -> DataFrame:
        """Compute partial aggregates grouped by the given source columns."""
        if not any(isinstance(self._stored[key].dataType, StringType) for key in keys):
            partial_df = self._pushed_by_spark(keys, totals)
        elif text_key := self._text_key():
            partial_df = self.database.query(self._statement(keys, totals, text_key))
        else:
            logger.warning(
                "Reading rows of %s: its database cannot group text exactly", self.name
            )
            df = self.database.read(self.name, self.split_on).toDF(*self._stored)
            return aggregate_totals(df, totals, keys)
        bigint_casts = {
            total.name: F.col(total.name).cast("bigint")
            for total in totals
            if total.function == "count"
            or isinstance(self._field(total).dataType, IntegralType)
        }
        return partial_df.toDF(*keys, *(total.name for total in totals)).withColumns(
            bigint_casts
        )

    def _pushed_by_spark(self, keys: list[str], totals: list[Total]) -> DataFrame:
        operands = (
            total.column and identifier(self._field(total).name) for total in totals
        )
        grouped = self.table.groupBy(
            *(identifier(self._stored[key].name) for key in keys)
        )
        return grouped.agg(*map(F.expr, map(self._aggregate, totals, operands)))

    def _statement(
        self, keys: list[str], totals: list[Total], text_key: TextGroupingKey
    ) -> str:
        key_exprs = {}
        discriminators = {}
        operands = {}
        aggregates = []
        for i, field in enumerate(self._stored[key] for key in keys):
            key_exprs[f"k{i}"] = column = self.database.quote(field.name)
            if isinstance(field.dataType, StringType):
                key_exprs[f"k{i}"] = text_key.value.format(column)
                discriminators[f"s{i}"] = text_key.spelling.format(column)
        for i, total in enumerate(totals):
            if total.column:
                operands[f"v{i}"] = self.database.quote(self._field(total).name)
            aggregates.append(f"{self._aggregate(total, f'v{i}')} AS t{i}")
        projections = (
            f"{expr} AS {alias}"
            for alias, expr in (key_exprs | discriminators | operands).items()
        )
        return (
            f"SELECT {', '.join([*key_exprs, *aggregates])} "
            f"FROM (SELECT {', '.join(projections)} FROM {self.name}) spelt "
            f"GROUP BY {', '.join(key_exprs | discriminators)}"
        )

    def _aggregate(self, total: Total, operand: str | None) -> str:
        """Build a SQL aggregate expression that Spark and the database interpret identically."""
        if not total.column:
            return "COUNT(*)"
        data_type = self._field(total).dataType
        is_narrow_decimal = (
            isinstance(data_type, DecimalType) and data_type.precision < SUM_PRECISION
        )
        if total.function == "sum" and (
            is_narrow_decimal or isinstance(data_type, IntegralType)
        ):
            operand = f"CAST({operand} AS DECIMAL({SUM_PRECISION}, {getattr(data_type, 'scale', 0)}))"
        return f"{total.function.upper()}({operand})"

    def _field(self, total: Total) -> StructField:
        return self._stored[total.column.lower()]

    def _text_key(self) -> TextGroupingKey | None:
        text_key = TEXT_GROUPING_KEYS.get(self.database.url.split(":")[1])
        if (
            text_key
            and text_key.defeated_if
            and self.database.query(text_key.defeated_if).collect()
        ):
            return None
        return text_key


def _aggregate_grouping_key(total: Total) -> Column:
    """Return the partial aggregate of a column that is constant within each group."""
    value = F.col(total.column)
    row_count = F.col(ROWS.name)
    if total.function == "count":
        return F.when(value.isNotNull(), row_count).otherwise(0)
    return value * row_count if total.function == "sum" else value
