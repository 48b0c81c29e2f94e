"""Directory utilities and reliable checkpointing on storage shared by all executors."""

from __future__ import annotations

import hashlib
import re
import tempfile
import uuid
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

SHARED_DIR_SETTING = "spark.checkpoint.dir"


def is_single_process(spark: SparkSession) -> bool:
    """Return whether the session is in local mode, with all tasks running in the driver JVM."""
    return re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master) is not None


def get_shared_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may leave it unset."""
    shared_dir = (
        spark.conf.get(SHARED_DIR_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if shared_dir:
        return shared_dir.rstrip("/")
    if not is_single_process(spark):
        raise RuntimeError(
            f"Set {SHARED_DIR_SETTING} to a folder that all executors can reach"
        )
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="kpiloom-"))
    return spark.sparkContext.getCheckpointDir()


def get_job_dir(spark: SparkSession, job_name: str, data_dir: str) -> str:
    """Return a job's default output directory, which is stable across runs on the same input."""
    source_hash = hashlib.sha256(str(data_dir).encode()).hexdigest()[:12]
    return f"{get_shared_dir(spark)}/kpiloom/{job_name}/{source_hash}"


def create_unique_job_dir(spark: SparkSession, job_name: str) -> str:
    """Return a unique directory path for a job that must start with no prior state."""
    return f"{get_shared_dir(spark)}/kpiloom/{job_name}/run-{uuid.uuid4().hex}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared directory so that it survives executor loss."""
    sc = df.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(get_shared_dir(df.sparkSession))
    return df.checkpoint()


@dataclass(frozen=True)
class StoragePath:
    """A file or directory on any Hadoop file system configured for the session."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> StoragePath:
        return StoragePath(self.spark, f"{self.path}/{name}")

    def exists(self) -> bool:
        return self._file_system.exists(self._hadoop_path)

    def is_file(self) -> bool:
        return self._file_system.isFile(self._hadoop_path)

    def size(self) -> int:
        return self._file_system.getFileStatus(self._hadoop_path).getLen()

    def qualified(self) -> str:
        """Return the fully qualified path, including the file system scheme."""
        return self._file_system.makeQualified(self._hadoop_path).toString()

    def depth(self) -> int:
        """Return the number of components in the absolute path."""
        return self._file_system.makeQualified(self._hadoop_path).depth()

    def names(self) -> list[str]:
        """List sorted entry names, excluding those Spark hides; empty if the path is missing."""
        if not self.exists():
            return []
        entries = self._file_system.listStatus(self._hadoop_path)
        names = (entry.getPath().getName() for entry in entries)
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def make_folder(self) -> None:
        self._file_system.mkdirs(self._hadoop_path)

    def read_text(self) -> str:
        stream = self._file_system.open(self._hadoop_path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, text: str) -> None:
        """Write a new text file, failing if it already exists."""
        stream = self._file_system.create(self._hadoop_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def move_to(self, target: StoragePath) -> None:
        """Rename this path to ``target``, failing if the target already exists."""
        if target.exists() or not self._file_system.rename(
            self._hadoop_path, target._hadoop_path
        ):
            error_type = FileExistsError if target.exists() else OSError
            raise error_type(f"Could not move {self.path} to {target.path}")

    @cached_property
    def _hadoop_path(self):
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _file_system(self):
        return self._hadoop_path.getFileSystem(self.spark._jsc.hadoopConfiguration())


class ScratchDirectory(StoragePath):
    """A uniquely named directory owned by this run. No other kind of path is ever deleted."""

    def __init__(self, parent: StoragePath, prefix: str):
        super().__init__(parent.spark, f"{parent.path}/{prefix}-{uuid.uuid4().hex}")

    @property
    def name(self) -> str:
        return self.path.rpartition("/")[2]

    def remove(self, entry: str | None = None) -> None:
        """Recursively delete the directory, or only ``entry`` within it."""
        target = self / entry if entry else self
        self._file_system.delete(target._hadoop_path, True)

    def remove_at_exit(self) -> None:
        """Create the directory and mark it for deletion when the application exits."""
        self.make_folder()
        self._file_system.deleteOnExit(self._hadoop_path)
