"""A persisted KPI table that is updated incrementally, without rereading earlier loads."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kpiloom.model.formulas import ROWS, Total, totals_of
from kpiloom.operators.kpis import Formulas, kpi_columns, merging, aggregate_totals
from kpiloom.storage.tables import SnapshotTable


class KpiSummary:
    """Summary table with one row per group: its KPIs, their underlying totals and ``last_load``.

    Each load id is applied at most once. ``derived`` adds columns computed from the KPIs.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        formulas: Formulas,
        group_by: Sequence[str],
        derived: Mapping[str, Column] | None = None,
    ):
        self.table = SnapshotTable(spark, path)
        self._formulas = formulas
        self._by = list(group_by)
        self._derived = dict(derived or {})
        # Track a count for each sum to distinguish a true zero from a sum with no remaining values.
        self._counts = {
            total: Total("count", total.column)
            for total in totals_of(formulas.values())
            if total.function == "sum"
        }
        self.totals = totals_of([ROWS, *formulas.values(), *self._counts.values()])

    def read(self) -> DataFrame:
        """Return the stored KPIs without their underlying totals."""
        return self.table.read().select(
            *self._by, *self._formulas, *self._derived, "last_load"
        )

    def add_rows(self, df: DataFrame, load_id: int) -> None:
        """Aggregate a load and merge it into the summary."""
        self.add_totals(self.totals_of(df), load_id)

    def totals_of(self, df: DataFrame) -> DataFrame:
        return aggregate_totals(df, self.totals, self._by)

    def add_changes(
        self, changes_df: DataFrame, sign_column: str, load_id: int
    ) -> None:
        """Add rows where ``sign_column`` is 1 and retract previously added rows where it is -1."""
        if any(total.function in ("min", "max") for total in self.totals):
            raise ValueError("Rows cannot be withdrawn from a minimum or a maximum")
        deltas_df = aggregate_totals(
            changes_df, self.totals, [*self._by, sign_column]
        ).withColumns(
            {
                total.name: F.col(total.name) * F.col(sign_column)
                for total in self.totals
            }
        )
        self.add_totals(deltas_df, load_id)

    def add_totals(
        self,
        totals_df: DataFrame,
        load_id: int,
        display_id: int | None = None,
        overwrite: bool = False,
    ) -> None:
        """Merge partial aggregates of ``self.totals``. A group may have multiple input rows.

        ``display_id`` replaces the load id in ``last_load``; ``overwrite`` discards stored totals.
        """
        if self.table.has_applied(load_id):
            return
        columns = [*self._by, *(total.name for total in self.totals), "last_load"]
        partials_df = totals_df.withColumn(
            "last_load", F.lit(display_id or load_id)
        ).select(*columns)
        if self.table.exists() and not overwrite:
            partials_df = self.table.read().select(*columns).unionByName(partials_df)
        merged_df = (
            partials_df.groupBy(*self._by)
            .agg(*merging(self.totals), F.expr("max(last_load) AS last_load"))
            .filter(f"{ROWS.name} > 0")
            .withColumns(
                {
                    total.name: F.when(F.col(count.name) > 0, F.col(total.name))
                    for total, count in self._counts.items()
                }
            )
        )
        summary_df = merged_df.select("*", *kpi_columns(merged_df, self._formulas))
        self.table.replace(summary_df.withColumns(self._derived), load_id=load_id)
