"""Fact table storage bucketed by join key, so that later joins do not shuffle the fact table."""

from __future__ import annotations

import json
import math
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from kpiloom.functions.literals import identifier, quote_sql_string
from kpiloom.operators.joins import (
    SaltingSpec,
    estimate_size_bytes,
    measure_size_bytes,
    row_salt_hash,
)
from kpiloom.storage.folders import StoragePath, ScratchDirectory

MANIFEST_FILE = "_buckets.json"
BYTES_PER_BUCKET = 2**30
# Rows are many times larger in memory than on disk, so cap how much of a bucket one task sorts.
BYTES_PER_SORT = 2**27
# Spark's limit on the number of buckets.
MAX_BUCKETS = 100_000


@dataclass(frozen=True)
class BucketedTable:
    """A directory of Parquet files, hash-bucketed by a join key and its salt.

    Hot keys are salted on write, so no single key dominates a bucket. The other side of the join
    is not stored: it is salted to match and shuffled into the same buckets on each join, so it can
    change freely. Other readers can treat the directory as plain Parquet.
    """

    folder: StoragePath
    buckets: int
    salting: SaltingSpec

    @classmethod
    def find(cls, spark: SparkSession, path: str) -> BucketedTable | None:
        """Return the bucketed table at ``path``, or None if there is no bucket manifest."""
        table_dir = StoragePath(spark, path)
        if not (table_dir / MANIFEST_FILE).exists():
            return None
        manifest = json.loads((table_dir / MANIFEST_FILE).read_text())
        return cls(table_dir, manifest["buckets"], SaltingSpec(**manifest["salting"]))

    @classmethod
    def create(
        cls, df: DataFrame, path: str, join_key: str, num_buckets: int | None = None
    ) -> BucketedTable:
        """Create an empty table at a new path, deriving bucket count and hot keys from ``df``."""
        spark = df.sparkSession
        table_dir = StoragePath(spark, path)
        if table_dir.names():
            raise FileExistsError(f"{path} already holds a table")
        buckets_by_size = min(
            math.ceil(estimate_size_bytes(df) / BYTES_PER_BUCKET), MAX_BUCKETS
        )
        num_buckets = num_buckets or max(
            buckets_by_size, spark.sparkContext.defaultParallelism
        )
        table = cls(table_dir, num_buckets, SaltingSpec.fit(df, join_key, num_buckets))
        staging_file = table_dir / f"_draft-{uuid.uuid4().hex}"
        staging_file.create_text(
            json.dumps({"buckets": num_buckets, "salting": asdict(table.salting)})
        )
        staging_file.move_to(table_dir / MANIFEST_FILE)
        return table

    def append(self, df: DataFrame, batch_id: int, spread: str, order: str) -> None:
        """Append a batch idempotently, sorting each output file by ``order``.

        Each bucket gets one file, or several if it is too large for one task to sort. ``spread``
        is a high-cardinality column used to distribute rows across those files and salt hot keys.
        """
        batch_dir = self.folder / f"batch={batch_id}"
        if batch_dir.exists():
            return
        files_per_bucket = max(
            math.ceil(measure_size_bytes(df) / (self.buckets * BYTES_PER_SORT)), 1
        )
        hashed_df = df.withColumn("_spread", row_salt_hash(df, spread))
        bucket_id = F.pmod(F.hash(*self._keys), self.buckets)
        partition_id = bucket_id * files_per_bucket + F.pmod(
            F.xxhash64("_spread"), files_per_bucket
        ).cast("int")
        partitioned_df = (
            self.salting.add_to(hashed_df, F.col("_spread"))
            .repartitionById(self.buckets * files_per_bucket, partition_id)
            .drop("_spread")
        )
        staging_dir = ScratchDirectory(self.folder, "_draft")
        staging_dir.make_folder()
        with self._in_catalog(
            staging_dir.path, partitioned_df.schema, order
        ) as table_name:
            partitioned_df.write.insertInto(table_name)
        staging_dir.move_to(batch_dir)

    def read(self, schema: StructType) -> DataFrame:
        """Read the ``schema`` columns, plus the salt ``lookup_join`` uses to detect bucketing."""
        salted_schema = StructType(list(schema)).add(self.salting.column, "integer")
        with self._in_catalog(self.folder.path, salted_schema) as table_name:
            return self.salting.mark(self.folder.spark.table(table_name))

    @property
    def _keys(self) -> tuple[str, str]:
        return self.salting.key, self.salting.column

    @contextmanager
    def _in_catalog(
        self, path: str, schema: StructType, order: str = ""
    ) -> Iterator[str]:
        """Temporarily register ``path`` as an external table and yield the table name.

        Spark only reads bucketing metadata from its catalog. Dropping the table keeps its files.
        """
        spark = self.folder.spark
        table_name = f"spark_catalog.default.buckets_{uuid.uuid4().hex}"
        sort_clause = f"SORTED BY ({identifier(order)})" if order else ""
        spark.sql(
            f"""CREATE TABLE {table_name} ({schema.toNullable().toDDL()})
            USING parquet OPTIONS (recursiveFileLookup true)
            CLUSTERED BY ({', '.join(map(identifier, self._keys))}) {sort_clause}
            INTO {self.buckets} BUCKETS LOCATION {quote_sql_string(StoragePath(spark, path).qualified())}"""
        )
        try:
            yield table_name
        finally:
            spark.sql(f"DROP TABLE {table_name}")
