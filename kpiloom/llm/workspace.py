"""Intermediate tables in shared storage that truncate lineage and survive executor loss."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from kpiloom.operators.joins import lookup_join, plan_join
from kpiloom.storage.folders import StoragePath, ScratchDirectory, get_shared_dir

STEP_SETTINGS = {
    # Shuffle files are never read again once a step is materialized, so delete them immediately.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Split skewed join partitions even when the next operator would reuse the join's partitioning.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}
BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 2**22
# Pass these to ``build_session``. Operators only apply the ones that the session leaves unset.
SESSION_SETTINGS = {**STEP_SETTINGS, BATCH_BYTES_SETTING: str(BATCH_BYTES)}
# For tables of high-cardinality hashes, where Parquet would build dictionaries only to drop them.
HASH_WRITE_OPTIONS = {"parquet.enable.dictionary": "false"}


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap Arrow batches sent to Python at a few megabytes, unless the session sets its own limit.

    Spark's default suits short rows. With documents it costs each task hundreds of megabytes of
    off-heap memory. DataFrames are evaluated lazily, so the limit must stay set on the session.
    """
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, BATCH_BYTES)


class Workspace:
    """A scratch directory for a single operator call, deleted when the application exits.

    ``options`` are passed to Spark's Parquet writer unchanged.
    """

    def __init__(
        self, spark: SparkSession, job: str, options: Mapping[str, str] | None = None
    ):
        limit_arrow_batch_size(spark)
        self.spark = spark
        self._options = options or {}
        self._folder = ScratchDirectory(
            StoragePath(spark, f"{get_shared_dir(spark)}/kpiloom/llm"), job
        )
        self._folder.remove_at_exit()

    def save(self, df: DataFrame, name: str) -> DataFrame:
        """Materialize ``df`` as Parquet and read it back. ``name`` must not already be in use."""
        path = (self._folder / name).path
        with _temporary_conf_defaults(self.spark, STEP_SETTINGS):
            df.write.options(**self._options).parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def attach(
        self,
        df: DataFrame,
        lookup_df: DataFrame,
        name: str,
        key: str,
        spread: str,
        how: str = "inner",
    ) -> DataFrame:
        """Materialize ``lookup_df`` as ``name`` and join it to ``df``, which may be heavily skewed.

        A materialized table's size is cheap to estimate, and Spark can split any skew left after
        salting; neither is true of an aggregate that feeds a join directly. See ``lookup_join``.
        """
        saved_df = self.save(lookup_df, name)
        plan = plan_join(df, saved_df, [key])
        saved_df = saved_df if plan.broadcast else saved_df.hint("shuffle_hash")
        return lookup_join(df, saved_df, [key], how, spread=spread, plan=plan)

    def discard(self, *names: str) -> None:
        """Delete intermediate tables that will not be read again."""
        for name in names:
            self._folder.remove(name)

    def finish(self, df: DataFrame) -> DataFrame:
        """Materialize the final result and delete all intermediate tables."""
        intermediate_names = self._folder.names()
        result = self.save(df, "result")
        self.discard(*intermediate_names)
        return result


@contextmanager
def _temporary_conf_defaults(
    spark: SparkSession, settings: dict[str, str]
) -> Iterator[None]:
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
