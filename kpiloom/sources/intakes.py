"""Incremental file ingestion that processes each file of a table exactly once across runs."""

import logging
from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kpiloom.sources.footers import FILE_VERSION_COLUMNS
from kpiloom.sources.schemas import SCHEMAS
from kpiloom.sources.tables import (
    build_missing_column_guards,
    table_path,
    with_declared_columns,
)
from kpiloom.storage.folders import StoragePath
from kpiloom.storage.tables import append_batch_idempotently

logger = logging.getLogger(__name__)

LEDGER_SCHEMA = "path string, length bigint, modificationTime timestamp, since int"


@dataclass(frozen=True)
class FileBatch:
    """Files discovered together. Batches ``since`` through ``number`` cover the full table."""

    number: int
    since: int
    rows: DataFrame

    @property
    def starts_over(self) -> bool:
        """Whether this batch is a full reload that replaces earlier batches."""
        return 0 < self.number == self.since


def discover_file_batches(
    spark: SparkSession, data_dir: str, table: str, state_dir: str
) -> Iterator[FileBatch]:
    """Yield the last batch recorded in ``state_dir``, then a batch of any new files.

    The last batch is replayed because it may not have been fully processed. Finish processing each
    batch before requesting the next. If a previously ingested file was modified or deleted, yield
    only a new batch that reloads the full table.
    """
    path = table_path(data_dir, table)
    ledger = StoragePath(spark, f"{state_dir}/_intakes")
    current_files_df = (
        spark.read.format("binaryFile").load(path).select(*FILE_VERSION_COLUMNS)
    )
    batch_id = len(ledger.names())
    base_batch_id = 0
    new_files_df = current_files_df
    column_guards = build_missing_column_guards(spark, data_dir, table)

    def read_files(files_df: DataFrame) -> DataFrame:
        reader = spark.read.schema(SCHEMAS[table])
        if not StoragePath(spark, path).is_file():
            reader = reader.option("basePath", path)
        df = reader.parquet(
            *(file.path for file in files_df.select("path").toLocalIterator())
        )
        return with_declared_columns(df, table, column_guards)

    def read_ledger(*batch_ids: int) -> DataFrame:
        return spark.read.schema(LEDGER_SCHEMA).parquet(
            *(f"{ledger.path}/batch={n}" for n in batch_ids)
        )

    if batch_id:
        base_batch_id = (
            read_ledger(batch_id - 1)
            .agg(F.nvl(F.max("since"), F.lit(batch_id - 1)))
            .first()[0]
        )
        known_files_df = read_ledger(*range(base_batch_id, batch_id)).select(
            *FILE_VERSION_COLUMNS
        )
        is_append_only = known_files_df.subtract(current_files_df).isEmpty()
        new_files_df = current_files_df.subtract(known_files_df)
        if is_append_only:
            yield FileBatch(
                batch_id - 1, base_batch_id, read_files(read_ledger(batch_id - 1))
            )
            if new_files_df.isEmpty():
                return
        else:
            logger.warning(
                "Taking in all of %s again, as its history has changed", table
            )
            base_batch_id = batch_id
            new_files_df = current_files_df
    append_batch_idempotently(
        new_files_df.withColumn("since", F.lit(base_batch_id)).hint("rebalance"),
        ledger.path,
        batch_id,
    )
    yield FileBatch(batch_id, base_batch_id, read_files(read_ledger(batch_id)))
