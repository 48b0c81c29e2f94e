"""Shared ``foreachBatch`` writer for streaming jobs that commit their own output."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter


def each_batch(
    stream: DataFrame, apply: Callable[[DataFrame, int], None], output_dir: str
) -> DataStreamWriter:
    """Return a writer that calls ``apply`` per micro-batch and checkpoints under ``output_dir``.

    After a restart, the last micro-batch may be reprocessed with the same batch ID and rows.
    """
    writer = stream.writeStream.foreachBatch(apply)
    return writer.option("checkpointLocation", f"{output_dir}/_progress")
