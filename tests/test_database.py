"""Test JDBC reads against a database embedded in the test process."""

from functools import partial
from unittest.mock import patch

import pytest
from pyspark.sql import functions as F

from kpiloom.model import parse_model
from kpiloom.plans import briefs, briefs_sql
from kpiloom.sources.database import Database, embedded_database
from kpiloom.sources.tables import read_table
from kpiloom.sources.views import read_model_view
from tests.support import assert_matches_duckdb


@pytest.fixture(scope="module")
def database(spark, awkward_dir):
    with embedded_database(spark) as database:
        for table in ("fact_incident", "dim_site"):
            database.write(read_table(spark, awkward_dir, table), table)
        database.write(read_table(spark, awkward_dir, "sales_flat"), "vw_sales_flat")
        yield database


def test_round_trip_preserves_types_nulls_and_padding(spark, database, awkward_dir):
    incidents_df = read_table(spark, database.url, "fact_incident")
    assert_matches_duckdb(incidents_df, awkward_dir, "FROM fact_incident")
    predicate = "severity = 'S2'"
    assert_matches_duckdb(
        incidents_df.filter(predicate),
        awkward_dir,
        f"FROM fact_incident WHERE {predicate}",
    )


def test_pushes_down_only_exact_numeric_and_date_filters(spark, database):
    columns = [
        "id",
        "date_add(DATE '2024-01-01', int(id)) AS opened",
        "id * 0.5 AS fee",
    ]
    database.write(
        spark.range(9).selectExpr(*columns, "if(id = 4, 'a', 'a ') AS team"), "tickets"
    )
    predicate = "id < 7 AND opened > DATE '2024-01-02' AND fee >= 1.5 AND team = 'a'"
    filtered_df = database.read("tickets").filter(predicate)
    scan = filtered_df._jdf.queryExecution().sparkPlan().collectLeaves().head()
    pushed_filters = scan.metadata().apply("PushedFilters")
    assert {name for name in filtered_df.columns if f"({name}," in pushed_filters} == {
        "id",
        "opened",
        "fee",
    }
    assert [row.id for row in filtered_df.collect()] == [4]


def test_partitioned_read_returns_each_row_once_including_null_keys(
    spark, database, awkward_dir
):
    parallel_db = Database(
        spark, database.url, rows_per_connection=100, max_connections=5
    )
    incidents_df = parallel_db.read("fact_incident", split_on="site_id")
    assert incidents_df.rdd.getNumPartitions() == 5
    assert_matches_duckdb(incidents_df, awkward_dir, "FROM fact_incident")


def test_brief_reads_from_database_view(spark, database, awkward_dir):
    brief_df = briefs.retail_executive_brief(spark, database.url)
    assert_matches_duckdb(brief_df, awkward_dir, briefs_sql.RETAIL_EXECUTIVE_BRIEF)


def test_view_is_partitioned_by_model_split_column(spark, database):
    model = parse_model(
        {"extends": "retail", "database": {"split_column": "time_for_shipping"}}
    )
    with patch(
        "kpiloom.sources.views.Database", partial(Database, rows_per_connection=100)
    ):
        view_df = read_model_view(spark, database.url, model)
    key_partitions = (
        view_df.select("time_for_shipping", F.spark_partition_id()).distinct().collect()
    )
    assert len(dict(key_partitions)) == len(key_partitions)
    assert len(set(dict(key_partitions).values())) > 1
