"""Alerts for sites whose running breach rate changes status."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from kpiloom.functions.flags import yes_flag
from kpiloom.functions.numbers import ratio
from kpiloom.functions.status import kpi_status
from kpiloom.model import BREACH_RATE
from kpiloom.operators.running import with_running_sums
from kpiloom.storage.folders import checkpoint
from kpiloom.storage.id_ranges import IdRangeTable
from kpiloom.storage.tables import append_batch_idempotently, read_appended_batches
from kpiloom.streaming.writers import each_batch

# A site has no status until it has this many incidents.
MIN_INCIDENTS = 20
COUNT_COLUMNS = ("incidents", "breaches")


class SiteAlerts:
    """An append-only table of status changes, backed by a state table of per-site counts.

    Rows with the same load time are evaluated together. The next batch may contain more rows for
    the latest load time, so it stays pending until a later one arrives or ``flush`` is called. The
    state table has one row per site for finalized counts and another for pending (``held``) counts.
    Each batch is aggregated once, and reads and rewrites only the site ID ranges that it touches.

    A late row, from a load time already finalized for its site, replays only that site from a log
    of the aggregated batches. Only the differences are appended: new and ``retracted`` alerts.

    Running counts are summed in blocks instead of per site, so a hot site is spread across tasks.
    """

    def __init__(self, spark: SparkSession, output_dir: str):
        self._spark = spark
        self._output_dir = output_dir
        self._counts = IdRangeTable(spark, f"{output_dir}/counts", "site_id")

    def writer(self, incidents_df: DataFrame) -> DataStreamWriter:
        """Return a stream writer that emits alerts for incoming incident rows."""
        events_df = incidents_df.filter("site_id IS NOT NULL").select(
            "site_id",
            "loaded_at",
            F.lit(1).alias("incidents"),
            yes_flag("sla_breach").alias("breaches"),
        )
        return each_batch(events_df, self._add_batch, self._output_dir)

    def flush(self) -> None:
        """Finalize the latest load time and emit its pending alerts."""
        if self._counts.exists() and not (pending_df := self._held()).isEmpty():
            self._advance(
                pending_df.withColumn("waits", F.lit(False)),
                f"flush-{self._counts.version}",
            )

    def read(self) -> DataFrame:
        """Return the alerts that have not been retracted."""
        changelog_df = read_appended_batches(self._spark, f"{self._output_dir}/alerts")
        raised_df = changelog_df.filter("NOT retracted")
        retracted_df = changelog_df.filter("retracted")
        return raised_df.drop("retracted").exceptAll(retracted_df.drop("retracted"))

    def _held(self) -> DataFrame:
        return self._counts.read().filter("held").drop("held")

    def _add_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        if self._counts.has_applied(batch_id):
            return
        log_path = f"{self._output_dir}/arrivals"
        append_batch_idempotently(
            _aggregate_by_site_and_load(batch_df).sortWithinPartitions("site_id"),
            log_path,
            batch_id,
        )
        counts_df = self._spark.read.parquet(f"{log_path}/batch={batch_id}")
        late_sites_df = None
        if self._counts.exists():
            late_sites_df = self._late_sites(counts_df)
            counts_df = checkpoint(
                _aggregate_by_site_and_load(counts_df.unionByName(self._held()))
            )
        latest_load_time = counts_df.selectExpr("string(max(loaded_at))").first()[0]
        is_latest = F.col("loaded_at") == F.lit(latest_load_time).cast("timestamp_ntz")
        counts_df = counts_df.withColumn("waits", is_latest)
        if late_sites_df:
            in_site_range = F.col("site_id").between(
                *late_sites_df.agg(F.min("site_id"), F.max("site_id")).first()
            )
            history_df = (
                read_appended_batches(self._spark, log_path)
                .filter(in_site_range)
                .join(late_sites_df, "site_id", "semi")
            )
            replayed_df = _aggregate_by_site_and_load(history_df).withColumn(
                "waits", F.lit(False)
            )
            counts_df = checkpoint(
                counts_df.join(late_sites_df, "site_id", "anti").unionByName(
                    replayed_df
                )
            )
        self._advance(counts_df, batch_id, batch_id, late_sites_df)

    def _late_sites(self, counts_df: DataFrame) -> DataFrame | None:
        """Return the sites with rows for an already finalized load time, or None if none exist."""
        earliest_df = counts_df.groupBy("site_id").agg(
            F.min("loaded_at").alias("earliest")
        )
        finalized_df = (
            self._counts.rows_near(counts_df)
            .filter("NOT held")
            .join(earliest_df, "site_id")
        )
        late_sites_df = checkpoint(
            finalized_df.filter("earliest <= loaded_at").select("site_id")
        )
        return None if late_sites_df.isEmpty() else late_sites_df

    def _advance(
        self,
        counts_df: DataFrame,
        batch_name: int | str,
        load_id: int | None = None,
        late_sites_df: DataFrame | None = None,
    ) -> None:
        """Emit alerts from counts per site and load time, and update the state table.

        Rows flagged ``waits`` stay pending; the rest are finalized. For sites in
        ``late_sites_df``, ``counts_df`` holds their full history.
        """
        sites_df = counts_df.select("site_id").distinct()
        counts_df = counts_df.withColumn("held", F.lit(True))
        finalized_df = self._counts.rows_near(counts_df).filter("NOT held")
        finalized_df = (
            finalized_df.join(late_sites_df, "site_id", "anti")
            if late_sites_df
            else finalized_df
        )
        finalized_df = finalized_df.withColumn("waits", F.lit(False))
        history_df = counts_df.unionByName(
            finalized_df.join(sites_df, "site_id", "semi")
        )
        running_df = with_running_sums(
            history_df, ["site_id"], ["held", "loaded_at"], COUNT_COLUMNS
        )
        alerts_df = _detect_status_changes(running_df.filter("held AND NOT waits"))
        changelog_df = alerts_df.withColumn("retracted", F.lit(False))
        if late_sites_df:
            existing_df = self.read().join(late_sites_df, "site_id", "semi")
            grouped = changelog_df.union(
                existing_df.withColumn("retracted", F.lit(True))
            ).groupBy(alerts_df.columns)
            occurrences_df = grouped.agg(
                F.bool_or("retracted").alias("retracted"), F.count("*").alias("n")
            )
            changelog_df = occurrences_df.filter("n = 1").drop("n")
        append_batch_idempotently(
            changelog_df, f"{self._output_dir}/alerts", batch_name
        )
        state_df = (
            finalized_df.unionByName(counts_df)
            .groupBy("site_id", F.col("waits").alias("held"))
            .agg(F.max("loaded_at").alias("loaded_at"), *_sum_count_columns())
        )
        self._counts.replace_near(counts_df, state_df, load_id)


def _aggregate_by_site_and_load(df: DataFrame) -> DataFrame:
    return df.groupBy("site_id", "loaded_at").agg(*_sum_count_columns())


def _sum_count_columns() -> list[Column]:
    return [F.sum(name).alias(name) for name in COUNT_COLUMNS]


def _status(incidents: Column, breaches: Column) -> Column:
    return F.when(
        incidents >= MIN_INCIDENTS, kpi_status(BREACH_RATE, ratio(breaches, incidents))
    )


def _detect_status_changes(running_df: DataFrame) -> DataFrame:
    """Return an alert for each site and load time at which the status changes.

    The input must have both the counts for each load time and the site's running counts.
    """
    incidents = F.col("running_incidents")
    breaches = F.col("running_breaches")
    previous_status = _status(
        incidents - F.col("incidents"), breaches - F.col("breaches")
    )
    statuses_df = running_df.select(
        "site_id",
        "loaded_at",
        incidents.alias("incidents"),
        ratio(breaches, incidents).alias("sla_breach_rate"),
        previous_status.alias("previous_status"),
        _status(incidents, breaches).alias("status"),
    )
    return statuses_df.filter(
        "loaded_at IS NOT NULL AND status IS DISTINCT FROM previous_status"
    )
