"""Tables with atomic commits, so that an interrupted job never exposes a partial write."""

import dataclasses
import json
import logging
import uuid
from collections.abc import Collection
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from kpiloom.storage.folders import StoragePath, ScratchDirectory

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class Commit:
    """Metadata describing one version of a table."""

    number: int = 0
    schema: dict | None = None
    format: str = "parquet"
    # Data directories relative to the table root, keyed by bucket; an unbucketed table has one.
    folders: dict[str, str] = field(default_factory=dict)
    # Applied load IDs as [first, last] intervals, so a long-running stream needs only one entry.
    loads: list[list[int]] = field(default_factory=list)
    properties: dict[str, int] = field(default_factory=dict)


class SnapshotTable:
    """A table updated by writing a new snapshot directory, then a commit file that points to it.

    Readers follow the latest commit file, so they see either the old rows or the new ones, never a
    mix. The load ID is recorded in the same file, so each load is applied exactly once. When two
    writers race, the later plain overwrite wins, but a load or a bucket update fails because it
    was computed from stale data.

    Snapshots written by this instance are deleted once two commits have superseded them. Snapshots
    from earlier runs remain until the directories listed by ``superseded`` are expired separately.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._root = StoragePath(spark, path)
        self._log = self._root / "_commits"
        self._written: list[ScratchDirectory] = []
        self._in_use: set[str] = set()
        self._commit = self._newest_commit()

    @property
    def properties(self) -> dict[str, int]:
        return self._commit.properties

    @property
    def version(self) -> int:
        """The number of commits so far."""
        return self._commit.number

    def exists(self) -> bool:
        return self.version > 0

    def has_applied(self, load_id: int) -> bool:
        return any(first <= load_id <= last for first, last in self._commit.loads)

    def read(self, buckets: Collection[int] | None = None) -> DataFrame:
        """Read the committed rows, optionally restricted to the given buckets."""
        if not self.exists():
            raise FileNotFoundError(f"Nothing has been stored in {self._root.path}")
        selected_buckets = (
            self._commit.folders
            if buckets is None
            else {f"bucket={n}" for n in buckets}
        )
        paths = [
            (self._root / folder).path
            for bucket, folder in self._commit.folders.items()
            if bucket in selected_buckets
        ]
        schema = StructType.fromJson(self._commit.schema)
        return self._spark.read.load(paths, self._commit.format, schema).to(schema)

    def register(self, view_name: str) -> DataFrame:
        """Register the committed rows as a temp view, giving SQL users a stable name."""
        self.read().createOrReplaceTempView(view_name)
        return self._spark.table(view_name)

    def superseded(self) -> list[str]:
        """List previously committed directories that still exist but are no longer referenced.

        Age is not a safe criterion, since an unmodified bucket stays in use however old it is.
        Directories that a running job is still writing are never listed.
        """
        commits = (
            self._commit_named(name) for name in self._log.names()[: self.version]
        )
        committed_dirs = {
            folder for commit in commits for folder in commit.folders.values()
        }
        unused_dirs = (
            self._root / name
            for name in sorted(committed_dirs - {*self._commit.folders.values()})
        )
        return [folder.path for folder in unused_dirs if folder.exists()]

    def replace(
        self,
        rows: DataFrame,
        partition_by: str | None = None,
        load_id: int | None = None,
        file_format: str = "parquet",
    ) -> DataFrame:
        """Overwrite the table with ``rows`` and return the committed data read from storage."""
        snapshot = ScratchDirectory(self._root, "snapshot")
        rows.write.save(snapshot.path, file_format, partitionBy=partition_by)
        commit_fields = {"folders": {"all": snapshot.name}, "format": file_format}
        while True:
            try:
                self._publish(snapshot, rows, load_id, **commit_fields)
                return self.read()
            except FileExistsError:
                if load_id is not None:
                    raise
                self._commit = self._newest_commit()

    def replace_buckets(
        self,
        rows: DataFrame,
        bucket: Column,
        load_id: int | None = None,
        emptied: Collection[int] = (),
        **properties: int,
    ) -> None:
        """Overwrite the buckets present in ``rows``; keep the rest unless listed in ``emptied``.

        Rebalancing makes each bucket's file count depend on its size, not on the number of tasks.
        """
        rebalanced_df = rows.withColumn("bucket", bucket).hint("rebalance", "bucket")
        self._write_buckets(rebalanced_df, rows, load_id, emptied, **properties)

    def _write_buckets(
        self,
        partitioned_df: DataFrame,
        rows: DataFrame,
        load_id: int | None,
        emptied: Collection[int] = (),
        **properties: int,
    ) -> None:
        """Write and commit ``partitioned_df``: ``rows`` plus ``bucket``, already repartitioned."""
        snapshot = ScratchDirectory(self._root, "snapshot")
        partitioned_df.write.parquet(snapshot.path, partitionBy="bucket")
        rewritten_dirs = {name: f"{snapshot.name}/{name}" for name in snapshot.names()}
        dropped_buckets = {f"bucket={bucket_id}" for bucket_id in emptied}
        retained_dirs = {
            name: folder
            for name, folder in self._commit.folders.items()
            if name not in dropped_buckets
        }
        self._publish(
            snapshot,
            rows,
            load_id,
            folders=retained_dirs | rewritten_dirs,
            properties=properties,
        )

    def _newest_commit(self) -> Commit:
        commit_files = self._log.names()
        return self._commit_named(commit_files[-1]) if commit_files else Commit()

    def _commit_named(self, file_name: str) -> Commit:
        return Commit(**json.loads((self._log / file_name).read_text()))

    def _publish(
        self,
        snapshot: ScratchDirectory,
        rows: DataFrame,
        load_id: int | None,
        **changes,
    ) -> None:
        previous = self._commit
        commit = dataclasses.replace(
            previous,
            number=previous.number + 1,
            schema=rows.schema.toNullable().jsonValue(),
            loads=(
                previous.loads
                if load_id is None
                else _merge_load_id(previous.loads, load_id)
            ),
            **changes,
        )
        staging_file = self._log / f"_draft-{uuid.uuid4().hex}"
        staging_file.create_text(json.dumps(dataclasses.asdict(commit)))
        staging_file.move_to(self._log / f"{commit.number:012d}.json")
        self._commit = commit
        logger.info("Committed %s as version %d", snapshot.path, commit.number)
        self._written.append(snapshot)
        self._remove_superseded({*previous.folders.values(), *commit.folders.values()})

    def _remove_superseded(self, live_dirs: set[str]) -> None:
        """Delete unreferenced snapshots and bucket directories written by this instance."""
        released_dirs = [folder.partition("/") for folder in self._in_use - live_dirs]
        live_snapshots = {folder.partition("/")[0] for folder in live_dirs}
        for snapshot in self._written:
            if snapshot.name not in live_snapshots:
                snapshot.remove()
                continue
            for snapshot_name, _, bucket in released_dirs:
                if snapshot_name == snapshot.name:
                    snapshot.remove(bucket)
        self._written = [
            snapshot for snapshot in self._written if snapshot.name in live_snapshots
        ]
        self._in_use = live_dirs


def _merge_load_id(intervals: list[list[int]], load_id: int) -> list[list[int]]:
    merged: list[list[int]] = []
    for first, last in sorted([*intervals, [load_id, load_id]]):
        if merged and first <= merged[-1][1] + 1:
            merged[-1][1] = max(merged[-1][1], last)
        else:
            merged.append([first, last])
    return merged


def append_batch_idempotently(rows: DataFrame, path: str, batch_id: int | str) -> None:
    """Append a batch to a plain Parquet table, skipping it if it was already written.

    The batch is staged in a directory that Spark ignores, then published with a single rename.
    """
    table_dir = StoragePath(rows.sparkSession, path)
    batch_dir = table_dir / f"batch={batch_id}"
    if not batch_dir.exists():
        staging_dir = ScratchDirectory(table_dir, "_draft")
        rows.write.parquet(staging_dir.path)
        staging_dir.move_to(batch_dir)
        logger.info("Appended %s", batch_dir.path)


def read_appended_batches(spark: SparkSession, path: str) -> DataFrame:
    """Read all batches of a table written by ``append_batch_idempotently``."""
    return spark.read.parquet(path).drop("batch")
