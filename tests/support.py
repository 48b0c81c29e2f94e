"""Helpers for building test input tables and comparing results."""

import math
import shutil
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import date, datetime, timedelta
from decimal import Decimal
from functools import cache
from pathlib import Path
from unittest.mock import patch
from urllib.parse import unquote, urlparse

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from kpiloom.plans.shared_sql import INCIDENTS
from kpiloom.session import build_session
from kpiloom.sources.schemas import SCHEMAS
from kpiloom.sources.tables import table_path
from kpiloom.storage.documents import read_document_manifest
from kpiloom.storage.folders import StoragePath

FIRST_DAY = date(2023, 1, 1)


def build_local_session() -> SparkSession:
    settings = {
        "spark.master": "local[*]",
        "spark.driver.memory": "4g",
        # Test inputs are too small to benefit from the optimising JIT or a large young generation.
        "spark.driver.extraJavaOptions": (
            "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m "
            "-XX:+UseParallelGC -XX:ParallelGCThreads=4 -Xms768m -Xmn192m"
        ),
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("kpiloom-tests", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@cache
def arrow_schema(ddl: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(ddl))


def create_arrow_table(ddl: str, rows: Iterable[Mapping]) -> pa.Table:
    """Build an Arrow table. Omitted columns are null, and decimals may be plain numbers."""
    schema = arrow_schema(ddl)
    decimal_columns = {
        column.name for column in schema if pa.types.is_decimal(column.type)
    }
    typed_rows = [
        {
            name: (
                Decimal(str(value))
                if name in decimal_columns and value is not None
                else value
            )
            for name, value in row.items()
        }
        for row in rows
    ]
    return pa.Table.from_pylist(typed_rows, schema)


def create_df(spark: SparkSession, ddl: str, rows: Iterable[Sequence]) -> DataFrame:
    column_names = arrow_schema(ddl).names
    table = create_arrow_table(
        ddl, (dict(zip(column_names, row, strict=True)) for row in rows)
    )
    return spark.createDataFrame(table, ddl)


def to_date_id(day: date) -> int:
    """Return an opaque surrogate key that deliberately decreases as the date increases."""
    return 90_000 - 7 * (day - FIRST_DAY).days


def build_date_dimension(days: int = 800) -> list[dict]:
    return [
        {
            "date_id": to_date_id(day),
            "date": day,
            "year": day.year,
            "quarter": (day.month + 2) // 3,
            "month_number": day.month,
            "month_name": f"{day:%B}",
            "month_short": f"{day:%b}",
            "year_month": f"{day:%Y-%m}",
        }
        for day in (FIRST_DAY + timedelta(offset) for offset in range(days))
    ]


def incident(incident_id: int, day: date = FIRST_DAY, **columns) -> dict:
    """Build a fact row that joins to the default dimensions of ``write_tables``."""
    keys = {
        "incident_id": incident_id,
        "date_id": to_date_id(day),
        "site_id": 1,
        "vendortech_id": 1,
    }
    return {**keys, "loaded_at": datetime(day.year, day.month, day.day, 12), **columns}


def write_tables(folder: Path, **tables: Iterable[Mapping]) -> str:
    """Write all input tables, using default dimensions or empty tables for those not given."""
    folder.mkdir(parents=True, exist_ok=True)
    defaults = {
        "dim_date": build_date_dimension(),
        "dim_site": [
            {"site_id": 1, "zone": "North", "state_ut": "Alder", "city": "Ash"}
        ],
        "dim_vendortechnology": [
            {"vendortech_id": 1, "vendor": "Acme", "technology": "4G"}
        ],
    }
    for name, ddl in SCHEMAS.items():
        rows = (defaults | tables).get(name, [])
        pq.write_table(create_arrow_table(ddl, rows), table_path(folder, name))
    return str(folder)


def simulate_incremental_arrival(
    data_dir: str, target_dir: Path, table: str, sort_column: str | None = None
) -> Iterator[str]:
    """Copy a dataset, writing ``table`` as four files and yielding the directory after each one."""
    shutil.copytree(
        data_dir, target_dir, ignore=shutil.ignore_patterns(f"{table}.parquet")
    )
    rows = pq.read_table(table_path(data_dir, table))
    rows, batch_size = rows.sort_by(sort_column) if sort_column else rows, len(
        rows
    ) // 4 + 1
    Path(table_path(target_dir, table)).mkdir()
    for part in range(4):
        file_path = f"{table_path(target_dir, table)}/part {part}.parquet"
        pq.write_table(rows.slice(part * batch_size, batch_size), file_path)
        yield str(target_dir)


def run_sql(data_dir: str, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        for table in Path(data_dir).glob("*.parquet"):
            if table.stem in sql:
                files = table / "*.parquet" if table.is_dir() else table
                connection.read_parquet(str(files)).create_view(table.stem)
        return connection.sql(sql).to_arrow_table()


@cache
def joined_incidents(data_dir: str) -> list[dict]:
    return run_sql(data_dir, f"SELECT * FROM {INCIDENTS}").to_pylist()


def grouped(rows: Iterable, *keys: str) -> dict[tuple, list]:
    groups: dict[tuple, list] = {}
    for row in rows:
        groups.setdefault(tuple(row[key] for key in keys), []).append(row)
    return groups


def tuples(table: DataFrame | pa.Table) -> list[tuple]:
    """Return all rows as tuples, sorted by non-float values first and then by rounded floats."""
    table = table.toArrow() if isinstance(table, DataFrame) else table
    return sorted(zip(*(column.to_pylist() for column in table.columns)), key=_order)


def assert_rows(actual: DataFrame, expected: Iterable[Sequence]) -> None:
    """Assert that the rows match, ignoring row order and floating-point rounding."""
    _assert_close(tuples(actual), sorted(map(tuple, expected), key=_order))


def assert_matches_duckdb(actual_df: DataFrame, data_dir: str, sql: str) -> None:
    """Assert that column names, types and rows match the result of the DuckDB query."""
    actual = actual_df.toArrow()
    expected = run_sql(data_dir, sql)
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    _assert_close(tuples(actual), tuples(expected))


def documents(folder: str | Path, spark: SparkSession) -> dict[str, str]:
    """Return the text of each currently published document in a folder, keyed by name."""
    manifest = read_document_manifest(spark, str(folder)).collect()
    texts = {
        name: Path(unquote(urlparse(uri).path)).read_text("utf-8")
        for name, uri in manifest
    }
    assert len(texts) == len(manifest)
    return {name: text.removesuffix("\n") for name, text in texts.items()}


class SimulatedCrash(Exception):
    """Raised to simulate a process crash."""


@contextmanager
def stop_before_rename(target_ending: str) -> Iterator[None]:
    """Simulate a crash after a job writes its output but before the rename that commits it."""
    original_move_to = StoragePath.move_to

    def failing_move_to(source: StoragePath, target: StoragePath) -> None:
        if target.path.endswith(target_ending):
            raise SimulatedCrash(target.path)
        original_move_to(source, target)

    with patch.object(StoragePath, "move_to", failing_move_to):
        yield


def _order(row: tuple) -> tuple:
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    return (
        non_floats,
        [f"{value + 0.0:.6e}" for value in row if isinstance(value, float)],
        repr(row),
    )


def _assert_close(actual: list[tuple], expected: list[tuple]) -> None:
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for row, expected_row in zip(actual, expected):
        matches = len(row) == len(expected_row) and all(
            map(_is_close, row, expected_row)
        )
        assert matches, f"{row} instead of {expected_row}"


def _is_close(value, wanted) -> bool:
    if isinstance(value, float) and isinstance(wanted, float):
        return math.isclose(value, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return value == wanted
