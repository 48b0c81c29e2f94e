"""Inspect the physical schema of every file in a Parquet table, reading only the footers.

Spark infers a table's schema from one file, or accepts a supplied schema without validation, and
reads columns missing from a file as null. Here, executors read every footer and hash its schema
into a signature. Files with the same signature form a ``FileSchemaGroup``, and only one sample
file from each of these few groups is inspected further.
"""

import json
import logging
import re
from collections import Counter
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import closing
from dataclasses import dataclass
from hashlib import sha256
from typing import NamedTuple
from urllib.parse import quote, unquote

import pyarrow as pa
import pyarrow.parquet as pq
from py4j.protocol import Py4JJavaError
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from kpiloom.storage.folders import StoragePath

logger = logging.getLogger(__name__)

FILE_VERSION_COLUMNS = ("path", "length", "modificationTime")
# Up to this many files, reading footers on the driver is faster than launching a Spark job.
MAX_DRIVER_FILES = 32
FOOTER_SCHEMA = "path string, signature string, rows long"
# A Parquet file ends with its footer, a 4-byte footer length and a 4-byte magic number.
TRAILER_BYTES = 8
UNREADABLE_SIGNATURE = "unreadable"
AMBIGUOUS_TYPE = "stored twice"


@dataclass(frozen=True)
class FileSchemaGroup:
    """A group of files that share a schema. The schema is empty for non-Parquet files."""

    schema: StructType
    example: str
    files: int

    @property
    def types(self) -> dict[str, str]:
        """Data types keyed by lowercase column name."""
        defaults = dict.fromkeys(
            (name.lower() for name in self.schema.names), AMBIGUOUS_TYPE
        )
        return defaults | {
            name: field.dataType.simpleString() for name, field in self.fields.items()
        }

    @property
    def fields(self) -> dict[str, StructField]:
        """Readable fields keyed by lowercase name, excluding names that differ only in case."""
        name_counts = Counter(name.lower() for name in self.schema.names)
        return {
            field.name.lower(): field
            for field in self.schema
            if name_counts[field.name.lower()] == 1
        }


class _Footer(NamedTuple):
    schema: StructType
    rows: int


def list_files(spark: SparkSession, path: str) -> DataFrame:
    """Return ``FILE_VERSION_COLUMNS`` for every non-hidden, non-empty file at or under a path."""
    return spark.read.load(path, "binaryFile", recursiveFileLookup=True).select(
        *FILE_VERSION_COLUMNS
    )


def escape_glob_path(path: str) -> str:
    """Escape glob characters so that Spark treats the path as a literal."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def read_schema_groups(spark: SparkSession, path: str) -> list[FileSchemaGroup]:
    """Return a table's files grouped by schema."""
    if StoragePath(spark, path).is_file():
        return [FileSchemaGroup(_read_footer(spark, path).schema, path, 1)]
    files_df = list_files(spark, path)
    if len(files_df._jdf.inputFiles()) > MAX_DRIVER_FILES:
        return list(group_files_by_schema(read_footers(files_df)).values())
    by_schema: dict[str, list[FileSchemaGroup]] = {}
    for file_path in sorted(map(unquote, files_df.inputFiles())):
        if StoragePath(spark, file_path).size():
            group = FileSchemaGroup(_read_footer(spark, file_path).schema, file_path, 1)
            by_schema.setdefault(group.schema.json(), []).append(group)
    return [
        FileSchemaGroup(groups[0].schema, groups[0].example, len(groups))
        for groups in by_schema.values()
    ]


def group_files_by_schema(footers_df: DataFrame) -> dict[str, FileSchemaGroup]:
    """Build schema groups from the output of ``read_footers``, keyed by signature."""
    spark, groups = footers_df.sparkSession, {}
    samples_df = footers_df.groupBy("signature").agg(F.min("path"), F.count("*"))
    for signature, sample_path, file_count in sorted(
        samples_df.collect(), key=lambda row: row[1]
    ):
        schema = (
            StructType()
            if signature == UNREADABLE_SIGNATURE
            else _read_footer(spark, sample_path).schema
        )
        groups[signature] = FileSchemaGroup(schema, sample_path, file_count)
    return groups


def read_footers(files_df: DataFrame) -> DataFrame:
    """Return the ``path``, schema ``signature`` and row count (``rows``) of each listed file.

    Executors fetch only the footer bytes. If Arrow cannot access the file system, the driver reads
    the footers instead, which is much slower for large numbers of files.
    """
    spark = files_df.sparkSession
    first_file = files_df.select("path").first()

    def open_file(path: str) -> pa.NativeFile:
        filesystem, fs_path = FileSystem.from_uri(
            quote(re.sub("^s3a:", "s3:", path), safe=":/@")
        )
        return filesystem.open_input_file(fs_path)

    def read_footer_bytes(path: str) -> bytes:
        with open_file(path) as file:
            trailer = file.read_at(TRAILER_BYTES, max(file.size() - TRAILER_BYTES, 0))
            size = min(
                int.from_bytes(trailer[:4], "little") + TRAILER_BYTES, file.size()
            )
            return (
                file.read_at(size, file.size() - size)
                if trailer.endswith(b"PAR1")
                else trailer
            )

    def summarise_footers(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for path in (path for batch in batches for path in batch["path"].to_pylist()):
            footer_bytes = read_footer_bytes(path)
            try:
                footer = pq.read_metadata(pa.BufferReader(footer_bytes))
            except (pa.ArrowException, OSError):
                signature, row_count = UNREADABLE_SIGNATURE, 0
            else:
                # Skip the first line of the schema string, which holds the object's memory address.
                schema_text = str(footer.schema).partition("\n")[2]
                signature, row_count = (
                    sha256(schema_text.encode()).hexdigest(),
                    footer.num_rows,
                )
            yield pa.record_batch(
                {"path": [path], "signature": [signature], "rows": [row_count]}
            )

    try:
        if first_file:
            open_file(first_file.path).close()
    except (pa.ArrowException, OSError) as error:
        logger.warning("Reading footers without the executors: %s", error)
        return _read_footers_on_driver(files_df)
    return files_df.select("path").mapInArrow(summarise_footers, FOOTER_SCHEMA)


def _read_footers_on_driver(files_df: DataFrame) -> DataFrame:
    spark = files_df.sparkSession

    def summarise_footer(path: str) -> tuple[str, str, int]:
        try:
            schema, row_count = _read_footer(spark, path)
        except Py4JJavaError as error:
            if "is not a Parquet file" not in str(error):
                raise
            return path, UNREADABLE_SIGNATURE, 0
        return path, sha256(schema.json().encode()).hexdigest(), row_count

    with ThreadPoolExecutor(MAX_DRIVER_FILES) as pool:
        paths = (file.path for file in files_df.select("path").toLocalIterator())
        return spark.createDataFrame(
            list(pool.map(summarise_footer, paths)), FOOTER_SCHEMA
        )


def _read_footer(spark: SparkSession, file_path: str) -> _Footer:
    """Read a file's row count and the schema Spark would infer, without launching a Spark job."""
    path_cls, input_file_cls, reader_cls, converter_cls = (
        getattr(spark._jvm, f"org.apache.{class_name}")
        for class_name in (
            "hadoop.fs.Path",
            "parquet.hadoop.util.HadoopInputFile",
            "parquet.hadoop.ParquetFileReader",
            "spark.sql.execution.datasources.parquet.ParquetToSparkSchemaConverter",
        )
    )
    input_file = input_file_cls.fromPath(
        path_cls(file_path), spark._jsc.hadoopConfiguration()
    )
    with closing(reader_cls.open(input_file)) as reader:
        schema_json = (
            converter_cls(spark._jconf)
            .convert(reader.getFileMetaData().getSchema())
            .json()
        )
        row_count = reader.getRecordCount()
    return _Footer(StructType.fromJson(json.loads(schema_json)).toNullable(), row_count)
