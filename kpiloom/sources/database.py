"""Read and write relational database tables over JDBC."""

import math
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass, field
from urllib.parse import urlparse

from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, DecimalType, IntegralType, StructField

from kpiloom.functions.literals import identifier
from kpiloom.storage.folders import (
    StoragePath,
    ScratchDirectory,
    is_single_process,
    get_shared_dir,
)

URL_SETTING = "spark.kpiloom.database.url"

READ_OPTIONS = {"preferTimestampNTZ": "true", "fetchsize": "10000"}
# Types with the same comparison semantics in Spark and the database, regardless of collation
# and time zone.
PUSHDOWN_SAFE_TYPES = (IntegralType, DecimalType, DateType)
CATALOG_CLASS = "org.apache.spark.sql.execution.datasources.v2.jdbc.JDBCTableCatalog"

# Derby reports a clean shutdown of a single database as an exception with this SQLSTATE.
DERBY_SHUTDOWN_SQLSTATE = "08006"


def is_database_url(location: str) -> bool:
    """Return whether the location is a JDBC URL rather than a directory path."""
    return str(location).startswith("jdbc:")


@dataclass(frozen=True)
class Database:
    """A JDBC database. ``options`` are passed unchanged to Spark's JDBC data source."""

    spark: SparkSession
    url: str = field(repr=False)
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    max_connections: int = 64
    rows_per_connection: int = 25_000

    def read(self, table: str, split_on: str | None = None) -> DataFrame:
        """Read a table or view, range-partitioned on ``split_on`` or its first integer column.

        The first and last partitions are unbounded and the first includes nulls, so every row is
        read exactly once. Predicates on integers, decimals and dates are pushed down. All others
        are evaluated in Spark, where string comparison is exact.
        """
        df = self._load_ranges(table, split_on)
        return df.select(*map(_block_unsafe_pushdown, df.schema))

    def catalog_table(self, table: str) -> DataFrame:
        """Load a table or view through a JDBC catalog, which supports aggregate pushdown.

        The name is case-folded to match the database, as it would be in a SQL statement. Spark
        caches loaded catalogs, so the configs, which may contain a password, are unset immediately.
        """
        catalog = f"database_{uuid.uuid4().hex}"
        options = {**READ_OPTIONS, **self.options, "url": self.url}
        configs = {
            f"spark.sql.catalog.{catalog}.{key}": value
            for key, value in options.items()
        }
        configs[f"spark.sql.catalog.{catalog}"] = CATALOG_CLASS
        for key, value in configs.items():
            self.spark.conf.set(key, value)
        try:
            for candidate in dict.fromkeys([table, table.upper(), table.lower()]):
                qualified_name = ".".join(
                    [catalog, *map(identifier, candidate.split("."))]
                )
                if self.spark.catalog.tableExists(qualified_name):
                    return self.spark.table(qualified_name)
        finally:
            for key in configs:
                self.spark.conf.unset(key)
        raise LookupError(f"The database has no table or view {table}")

    def query(self, statement: str) -> DataFrame:
        """Run a query in the database's SQL dialect over a single connection."""
        return self._load(query=statement, pushDownPredicate="false")

    def quote(self, column: str) -> str:
        """Quote a column name for the database's SQL dialect."""
        dialect = getattr(
            self.spark._jvm, "org.apache.spark.sql.jdbc.JdbcDialects"
        ).get(self.url)
        return dialect.quoteIdentifier(column)

    def write(self, rows: DataFrame, table: str) -> None:
        """Write a DataFrame to a new table, failing if the table already exists."""
        options = {
            "batchsize": "5000",
            "numPartitions": str(self.max_connections),
            **self.options,
        }
        rows.write.jdbc(self.url, table, properties=options)

    def _load_ranges(self, table: str, split_on: str | None) -> DataFrame:
        unpartitioned_df = self._load(dbtable=table)
        integer_columns = (
            f.name
            for f in unpartitioned_df.schema
            if isinstance(f.dataType, IntegralType)
        )
        split_on = split_on or next(integer_columns, None)
        if split_on is None:
            return unpartitioned_df
        key = self.quote(split_on)
        bounds_sql = (
            f"SELECT MIN({key}) AS lowest, MAX({key}) AS highest, COUNT({key}) AS n"
        )
        lower_bound, upper_bound, row_count = self.query(
            f"{bounds_sql} FROM {table}"
        ).first()
        num_partitions = min(
            math.ceil(row_count / self.rows_per_connection), self.max_connections
        )
        if num_partitions < 2:
            return unpartitioned_df
        return self._load(
            dbtable=table,
            partitionColumn=split_on,
            lowerBound=lower_bound,
            upperBound=upper_bound,
            numPartitions=num_partitions,
        )

    def _load(self, **options: str | int) -> DataFrame:
        merged_options = {**READ_OPTIONS, **self.options, **options}
        return (
            self.spark.read.format("jdbc")
            .options(url=self.url, **merged_options)
            .load()
        )


class EmbeddedDatabase(Database):
    """A database created and owned by this process, which may run DDL against it."""

    def execute(self, *statements: str) -> None:
        connection = self.spark._jvm.java.sql.DriverManager.getConnection(self.url)
        try:
            for statement in statements:
                connection.createStatement().execute(statement)
        finally:
            connection.close()


def _block_unsafe_pushdown(stored: StructField) -> Column:
    """Return the column, wrapped in a no-op that blocks predicate pushdown for unsafe types."""
    column = F.col(identifier(stored.name))
    if isinstance(stored.dataType, PUSHDOWN_SAFE_TYPES):
        return column
    return F.coalesce(column, column).alias(stored.name)


@contextmanager
def embedded_database(spark: SparkSession) -> Iterator[EmbeddedDatabase]:
    """Create a temporary in-process Derby database for running jobs without a database server.

    Other processes cannot open it, so it requires a local session. It is deleted when the context
    exits, so checkpoint or write any DataFrames read from it before then.
    """
    parent_dir = StoragePath(
        spark, f"{get_shared_dir(spark)}/kpiloom/embedded_databases"
    )
    parent_uri = urlparse(parent_dir.path)
    if not is_single_process(spark) or parent_uri.scheme not in ("", "file"):
        raise RuntimeError(
            f"An embedded database needs a local session; set {URL_SETTING}"
        )
    parent_dir.make_folder()
    database_dir = ScratchDirectory(parent_dir, "database")
    java = spark._jvm.java
    java.lang.System.getProperties().putIfAbsent(
        "derby.stream.error.file", f"{parent_uri.path}/log"
    )
    url = f"jdbc:derby:{parent_uri.path}/{database_dir.name}"
    java.sql.DriverManager.getConnection(f"{url};create=true").close()
    try:
        yield EmbeddedDatabase(spark, url)
    finally:
        try:
            java.sql.DriverManager.getConnection(f"{url};shutdown=true")
        except Py4JJavaError as error:
            if error.java_exception.getSQLState() != DERBY_SHUTDOWN_SQLSTATE:
                raise
        database_dir.remove()
