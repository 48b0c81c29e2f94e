"""Replay a stored table through a streaming job for backfills and incremental loads."""

import math
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from kpiloom.sources.footers import list_files
from kpiloom.sources.intakes import discover_file_batches
from kpiloom.sources.tables import (
    UNLIMITED_FILE_AGE,
    BYTES_PER_BATCH,
    stream_table,
    table_path,
)
from kpiloom.storage.folders import StoragePath, ScratchDirectory

StreamJob = Callable[[DataFrame], DataStreamWriter]

STAGING_DIR = "_replay"
MIN_BATCHES = 3
ROWS_PER_BATCH = 200_000_000
ROWS_PER_FILE = 4_000_000
# monotonically_increasing_id() starts each partition at a multiple of this value.
ROWS_PER_TASK = 2**33


def replay(
    spark: SparkSession,
    data_dir: str,
    table: str,
    columns: Sequence[str],
    output_dir: str,
    job: StreamJob,
) -> None:
    """Run ``job`` over the unprocessed rows of an input table, in no particular order.

    Rerunning with the same ``output_dir`` resumes the replay and then ingests newly arrived data.
    A directory is streamed in place, regardless of its file count. A single-file table would form
    one micro-batch and can only grow by being rewritten, so its new rows are staged through a
    ``ReplaySource``. The replay keeps using that source even if the file later becomes a directory.
    """
    source_path = StoragePath(spark, table_path(data_dir, table))
    if (
        source_path.is_file()
        or not source_path.names()
        or StoragePath(spark, f"{output_dir}/{STAGING_DIR}").exists()
    ):
        source = ReplaySource(spark, output_dir)
        for file_batch in discover_file_batches(spark, data_dir, table, output_dir):
            df = file_batch.rows.select(*columns)
            new_df = source.undelivered(df) if file_batch.starts_over else df
            source.deliver(file_batch.number, new_df, job)
    else:
        total_bytes = (
            list_files(spark, source_path.path).agg(F.sum("length")).first()[0] or 0
        )
        batch_bytes = min(total_bytes // MIN_BATCHES + 1, BYTES_PER_BATCH)
        _run_available_now(
            job(
                stream_table(
                    spark, data_dir, table, bytes_per_batch=batch_bytes
                ).select(*columns)
            )
        )


class ReplaySource:
    """A streaming source for rows that must first be split into batches or ordered.

    Rows are staged as bounded ``delivery`` partitions. These are moved into the source directory
    one at a time, so each becomes one micro-batch.
    """

    def __init__(self, spark: SparkSession, output_dir: str):
        self._root = StoragePath(spark, f"{output_dir}/{STAGING_DIR}")
        self._inbox = self._root / "inbox"
        self._inbox.make_folder()

    def undelivered(self, df: DataFrame) -> DataFrame:
        reader = df.sparkSession.read.schema(df.schema)
        return df.exceptAll(reader.parquet(self._inbox.path, recursiveFileLookup=True))

    def deliver(
        self,
        file_batch_id: int,
        df: DataFrame,
        job: StreamJob,
        order_col: str | None = None,
    ) -> None:
        """Run ``job`` over a file batch's remaining rows, in ``order_col`` order if given."""
        pending_dir = self._root / f"pending-{file_batch_id}"
        if not pending_dir.exists():
            temp_dir = ScratchDirectory(self._root, "draft")
            _with_delivery_number(df, order_col).write.parquet(
                temp_dir.path, partitionBy="delivery"
            )
            if not temp_dir.names():
                # Emit one micro-batch even for empty input, so the job creates its output tables.
                df.write.parquet((temp_dir / "delivery=0").path)
            temp_dir.move_to(pending_dir)

        reader = df.sparkSession.readStream.schema(df.schema)
        reader = reader.options(recursiveFileLookup=True, maxFileAge=UNLIMITED_FILE_AGE)
        writer = job(reader.parquet(self._inbox.path))
        pending_partitions = sorted(
            pending_dir.names(), key=lambda name: int(name.partition("=")[2])
        )
        for name in pending_partitions:
            (pending_dir / name).move_to(self._inbox / f"{file_batch_id}-{name}")
            _run_available_now(writer)
        if not pending_partitions:
            _run_available_now(writer)


def _with_delivery_number(df: DataFrame, order_col: str | None) -> DataFrame:
    """Add the ``delivery`` partition column, assigning rows in large chunks to avoid small files."""
    row_count = df.count()
    num_batches = max(MIN_BATCHES, math.ceil(row_count / ROWS_PER_BATCH))
    if order_col is None:
        chunk_size = max(1, min(row_count // num_batches, ROWS_PER_FILE))
        row_offset = F.monotonically_increasing_id() % ROWS_PER_TASK
        chunk_index = F.spark_partition_id() + F.floor(row_offset / chunk_size)
        return df.withColumn("delivery", chunk_index % num_batches)
    files_per_batch = math.ceil((row_count + 1) / num_batches / ROWS_PER_FILE)
    partitioned_df = df.repartitionByRange(
        num_batches * files_per_batch, order_col, F.xxhash64(*df.columns)
    )
    return partitioned_df.withColumn(
        "delivery", F.floor(F.spark_partition_id() / files_per_batch)
    )


def _run_available_now(writer: DataStreamWriter) -> None:
    writer.trigger(availableNow=True).start().awaitTermination()
