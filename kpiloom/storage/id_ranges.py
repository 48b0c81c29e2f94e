"""A table partitioned by ID range, so that a load reads and rewrites only the affected ranges."""

from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kpiloom.operators.joins import row_size_bytes
from kpiloom.storage.tables import SnapshotTable

# By default, the first load is split into 2**6 ID ranges, or more if needed to keep each to about
# 2**22 rows. A range spans at least 2**16 IDs, and range numbers wrap around, which bounds the
# number of directories.
FIRST_LOAD_RANGE_BITS = 6
RANGE_ROW_BITS = 22
MIN_RANGE_BITS = 16
MAX_BUCKETS = 2**16
# Number of hash slots used to count IDs, chosen so that a typical slot has half the rows of the
# smallest hot key, regardless of load size.
ID_SLOTS = 2**11


@dataclass(frozen=True)
class LoadProfile:
    """Load statistics: in-memory ``size``, stored ``buckets`` to read, and rows per hash slot."""

    size: int
    buckets: list[int]
    slot: Column
    slot_rows: dict[int, int]

    def may_hold(self, min_fraction: float) -> Column:
        """Return a predicate matching every ID with at least ``min_fraction`` of the rows.

        It matches whole hash slots, so false positives are possible.
        """
        min_rows = min_fraction * sum(self.slot_rows.values())
        return self.slot.isin(
            [slot for slot, count in self.slot_rows.items() if count >= min_rows]
        )


class IdRangeTable(SnapshotTable):
    """A snapshot table with one bucket per range of an integer ID.

    IDs issued together share a bucket, so inserts and recent corrections touch few buckets. Each
    range spans ``2**range_bits`` IDs and is fixed by the first load. Set ``range_bits`` explicitly
    if that load is tiny compared with the table's eventual size.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        id_column: str,
        range_bits: int | None = None,
    ):
        super().__init__(spark, path)
        self.id_column = id_column
        self._range_bits = self.properties.get("range_bits", range_bits)

    def profile(self, load_df: DataFrame) -> LoadProfile:
        """Collect the statistics a merge needs in one scan. A first load sets the range size."""
        id_col = F.col(self.id_column).cast("bigint")
        bucket = F.lit(None) if self._range_bits is None else self._bucket(load_df)
        slot = F.pmod(F.xxhash64(id_col), ID_SLOTS)
        group_stats = (
            load_df.select(id_col, row_size_bytes(load_df), bucket, slot)
            .toDF("id", "size", "bucket", "slot")
            .groupingSets([["bucket"], ["slot"]], "bucket", "slot")
            .agg(
                F.expr("count(*) AS rows"),
                F.expr("sum(size) AS size"),
                F.expr("min(id) AS lowest"),
                F.expr("max(id) AS highest"),
                F.expr("count(id) AS ids"),
            )
            .collect()
        )
        bucket_stats = [row for row in group_stats if row.slot is None]
        if self._range_bits is None:
            # Until the range size is set there is a single bucket, or none if the load is empty.
            inferred_bits = (
                _compute_range_bits(row.lowest, row.highest, row.ids)
                for row in bucket_stats
            )
            self._range_bits = next(inferred_bits, MIN_RANGE_BITS)
        return LoadProfile(
            size=sum(row.size for row in bucket_stats),
            buckets=[row.bucket for row in bucket_stats if row.bucket is not None],
            slot=slot,
            slot_rows={
                row.slot: row.rows for row in group_stats if row.slot is not None
            },
        )

    def rows_near(
        self, load_df: DataFrame, buckets: Collection[int] | None = None
    ) -> DataFrame:
        """Read the stored rows of every range that contains an ID from ``load_df``.

        Pass ``buckets`` from the load's ``profile`` to avoid scanning it to find those ranges.
        """
        if not self.exists():
            return self._spark.read.schema(load_df.schema).parquet()
        if buckets is None:
            buckets = [
                bucket
                for (bucket,) in load_df.select(self._bucket(load_df))
                .distinct()
                .collect()
            ]
        return self.read(buckets)

    def replace_near(
        self, load_df: DataFrame, df: DataFrame, load_id: int | None = None
    ) -> None:
        """Overwrite the rows returned by ``rows_near(load_df)`` with ``df``."""
        bucket = self._bucket(load_df)
        self.replace_buckets(df, bucket, load_id, range_bits=self._range_bits)

    def deal(self, load_df: DataFrame, df: DataFrame, num_partitions: int) -> DataFrame:
        """Add a ``bucket`` column to ``df`` and range-partition it evenly by bucket and ID.

        Neither grouping the result by bucket and ID nor ``replace_dealt`` needs another shuffle.
        """
        bucketed_df = df.withColumn("bucket", self._bucket(load_df))
        return bucketed_df.repartitionByRange(num_partitions, "bucket", self.id_column)

    def replace_dealt(
        self, partitioned_df: DataFrame, load_id: int | None = None
    ) -> None:
        """Overwrite buckets like ``replace_near``, for rows still partitioned by ``deal``."""
        self._write_buckets(
            partitioned_df,
            partitioned_df.drop("bucket"),
            load_id,
            range_bits=self._range_bits,
        )

    def _bucket(self, load_df: DataFrame) -> Column:
        id_col = F.col(self.id_column).cast("bigint")
        if self._range_bits is None:
            min_id, max_id, row_count = load_df.agg(
                F.min(id_col), F.max(id_col), F.count(id_col)
            ).first()
            self._range_bits = _compute_range_bits(min_id, max_id, row_count)
        return F.pmod(F.shiftright(id_col, self._range_bits), MAX_BUCKETS)


def _compute_range_bits(min_id: int | None, max_id: int | None, row_count: int) -> int:
    id_span = 0 if min_id is None else max_id - min_id
    range_count_bits = max(
        FIRST_LOAD_RANGE_BITS, row_count.bit_length() - RANGE_ROW_BITS
    )
    return max(MIN_RANGE_BITS, id_span.bit_length() - range_count_bits)
