"""Read input tables from a directory of Parquet tables or from a JDBC database."""

import logging
from collections.abc import Iterator
from functools import cache
from typing import NamedTuple

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from kpiloom.sources.database import Database, is_database_url
from kpiloom.sources.footers import (
    FileSchemaGroup,
    escape_glob_path,
    read_schema_groups,
)
from kpiloom.sources.schemas import SCHEMAS
from kpiloom.storage.folders import StoragePath

logger = logging.getLogger(__name__)

# With the default maxFileAge, a file stream skips new files with a week-old modification time.
UNLIMITED_FILE_AGE = "36500d"
BYTES_PER_BATCH = 2**39


class SchemaError(ValueError):
    """Raised when a table does not match its declared schema."""


class SchemaMismatch(NamedTuple):
    """A declared column that is missing or has a different type in a group of files."""

    column: str
    declared: str
    stored: str | None
    kind: FileSchemaGroup

    def __str__(self) -> str:
        other_files = f" and {self.kind.files - 1} more" if self.kind.files > 1 else ""
        actual = f"{self.stored or 'missing'} in {self.kind.example}{other_files}"
        return f"{self.column} should be {self.declared} but is {actual}"


@cache
def declared_schema(table: str) -> StructType:
    return StructType.fromDDL(SCHEMAS[table])


def table_path(data_dir: str, table: str) -> str:
    """Return a table's path under ``data_dir``, which may be a single file or a directory."""
    return f"{data_dir}/{table}.parquet"


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read an input table with its declared schema; see ``build_missing_column_guards``."""
    if is_database_url(data_dir):
        return Database(spark, data_dir).read(table).to(declared_schema(table))
    df = spark.read.schema(SCHEMAS[table]).parquet(table_path(data_dir, table))
    return with_declared_columns(
        df, table, build_missing_column_guards(spark, data_dir, table)
    )


def read_as_stored(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read the declared columns that have the same type in every file, using that stored type.

    Other columns are dropped and logged, so each KPI can check whether its inputs are available
    and none is computed from only a subset of the files.
    """
    path = table_path(data_dir, table)
    schema_groups = read_schema_groups(spark, path)
    usable_fields = {field.name: field for field in declared_schema(table)}
    for mismatch in _find_schema_mismatches(table, schema_groups):
        is_consistent = all(
            group.types.get(mismatch.column) == mismatch.stored
            for group in schema_groups
        )
        if is_consistent and (
            stored_field := mismatch.kind.fields.get(mismatch.column)
        ):
            usable_fields[mismatch.column] = StructField(
                mismatch.column, stored_field.dataType
            )
        elif usable_fields.pop(mismatch.column, None):
            logger.warning("Leaving a column of %s out: %s", table, mismatch)
    return spark.read.schema(StructType(list(usable_fields.values()))).parquet(path)


def stream_table(
    spark: SparkSession,
    data_dir: str,
    table: str,
    files_per_batch: int | None = None,
    bytes_per_batch: int = BYTES_PER_BATCH,
) -> DataFrame:
    """Stream an input table, limiting micro-batches by file count if given, otherwise by bytes.

    Only files that already exist are checked by ``build_missing_column_guards``.
    """
    path = table_path(data_dir, table)
    column_guards = build_missing_column_guards(spark, data_dir, table)
    if StoragePath(spark, path).is_file():
        # The file stream source accepts a directory or a glob, but not a single file path.
        path = table_path(data_dir, f"{{{table}}}")
    reader = spark.readStream.schema(SCHEMAS[table]).option(
        "maxFileAge", UNLIMITED_FILE_AGE
    )
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    else:
        reader = reader.option("maxBytesPerTrigger", bytes_per_batch)
    return with_declared_columns(reader.parquet(path), table, column_guards)


def check_schema(spark: SparkSession, data_dir: str, table: str) -> None:
    """Raise ``SchemaError`` if a declared column is missing or has a different type in any file."""
    if mismatches := list(
        _find_schema_mismatches(
            table, read_schema_groups(spark, table_path(data_dir, table))
        )
    ):
        raise SchemaError(
            f"Table {table} does not match its schema: {'; '.join(map(str, mismatches))}"
        )


def build_missing_column_guards(
    spark: SparkSession, data_dir: str, table: str
) -> dict[str, Column]:
    """Map each declared column missing from any file to an expression that raises, naming the file.

    Spark would otherwise read nulls, so a missing breach flag would look like no breaches. Jobs
    that do not use the column are unaffected. If any column is missing, columns with incompatible
    types get the same guard, so the reported error does not depend on which task fails first.
    """
    mismatches = list(
        _find_schema_mismatches(
            table, read_schema_groups(spark, table_path(data_dir, table))
        )
    )
    if all(mismatch.stored for mismatch in mismatches):
        return {}
    mismatches = [
        mismatch
        for mismatch in mismatches
        if mismatch.stored is None or _is_incompatible_type(spark, mismatch)
    ]
    error_expr = F.raise_error(f"In table {table}, {'; '.join(map(str, mismatches))}")
    return {
        mismatch.column: error_expr.cast(mismatch.declared) for mismatch in mismatches
    }


def with_declared_columns(
    df: DataFrame, table: str, column_guards: dict[str, Column]
) -> DataFrame:
    """Drop undeclared partition columns and apply guards from ``build_missing_column_guards``."""
    declared_columns = declared_schema(table).names
    df = df if df.columns == declared_columns else df.select(declared_columns)
    return df.withColumns(column_guards) if column_guards else df


def _find_schema_mismatches(
    table: str, schema_groups: list[FileSchemaGroup]
) -> Iterator[SchemaMismatch]:
    for group in schema_groups:
        stored_types = group.types
        relative_path = group.example.partition(f"/{table}.parquet")[2].lower()
        for field in declared_schema(table):
            declared_type = field.dataType.simpleString()
            stored_type = stored_types.get(field.name)
            if stored_type != declared_type and f"/{field.name}=" not in relative_path:
                yield SchemaMismatch(field.name, declared_type, stored_type, group)


def _is_incompatible_type(spark: SparkSession, mismatch: SchemaMismatch) -> bool:
    """Return whether Spark rejects the stored type instead of widening it to the declared type."""
    reader = spark.read.schema(f"{mismatch.column} {mismatch.declared}")
    try:
        reader.parquet(escape_glob_path(mismatch.kind.example)).first()
    except (Py4JJavaError, PySparkException) as error:
        return "PARQUET_COLUMN_DATA_TYPE_MISMATCH" in str(error)
    return False
