"""Tests for stored tables: contents, crash recovery, idempotency and out-of-order loads."""

from collections import Counter
from dataclasses import replace
from datetime import date, datetime
from pathlib import Path
from unittest.mock import patch

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from kpiloom.model import TELECOM
from kpiloom.operators.summaries import KpiSummary
from kpiloom.operators.versions import upsert
from kpiloom.plans import loads, loads_sql
from kpiloom.plans.briefs import run_brief
from kpiloom.plans.views_sql import FLAT_INCIDENTS
from kpiloom.sources.tables import SchemaError, read_table
from kpiloom.storage.folders import create_unique_job_dir, get_job_dir
from kpiloom.storage.id_ranges import IdRangeTable
from kpiloom.storage.tables import (
    SnapshotTable,
    append_batch_idempotently,
    read_appended_batches,
)
from tests.support import (
    SimulatedCrash,
    assert_matches_duckdb,
    assert_rows,
    create_df,
    simulate_incremental_arrival,
    incident,
    stop_before_rename,
    write_tables,
)

VERSIONS_SCHEMA = "incident_id bigint, loaded_at timestamp_ntz, note string"


def get_input_dirs(df) -> set[str]:
    return {Path(file).parent.name for file in df.inputFiles()}


def test_job_dirs_are_under_configured_checkpoint_dir(spark, configure, tmp_path):
    configure({"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"})
    configure({"spark.checkpoint.dir": str(tmp_path)})
    assert get_job_dir(spark, "job", "a") == get_job_dir(spark, "job", "a")
    job_dirs = {get_job_dir(spark, "job", data_dir) for data_dir in "ab"}
    job_dirs |= {create_unique_job_dir(spark, "job") for _ in range(2)}
    assert len(job_dirs) == 4
    assert all(job_dir.startswith(str(tmp_path)) for job_dir in job_dirs)


def test_cleanup_removes_only_superseded_snapshots_from_same_run(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("not ours")
    SnapshotTable(spark, str(tmp_path)).replace(spark.range(1))
    existing_paths = set(tmp_path.iterdir())
    table = SnapshotTable(spark, str(tmp_path))
    for load_id in (5, 3, 1, 2):
        table.replace(spark.range(load_id), load_id=load_id)
    assert existing_paths < set(tmp_path.iterdir())
    assert len(list(tmp_path.glob("snapshot-*"))) == 3
    reopened = SnapshotTable(spark, str(tmp_path))
    assert reopened.read().count() == 2
    assert [load_id for load_id in range(7) if reopened.has_applied(load_id)] == [
        1,
        2,
        3,
        5,
    ]


def test_stale_writer_can_overwrite_table_but_cannot_apply_load(spark, tmp_path):
    writer = SnapshotTable(spark, str(tmp_path))
    stale_writer = SnapshotTable(spark, str(tmp_path))
    writer.replace(spark.range(1), load_id=1)
    with pytest.raises(FileExistsError):
        stale_writer.replace(spark.range(2), load_id=1)
    assert SnapshotTable(spark, str(tmp_path)).read().count() == 1
    stale_writer.replace(spark.range(3))
    assert SnapshotTable(spark, str(tmp_path)).read().count() == 3


def test_batch_append_is_idempotent_after_crash(spark, tmp_path):
    with stop_before_rename("batch=0"), pytest.raises(SimulatedCrash):
        append_batch_idempotently(spark.range(2), str(tmp_path), 0)
    for batch_id in (0, 1, 0):
        append_batch_idempotently(spark.range(2), str(tmp_path), batch_id)
    assert_rows(read_appended_batches(spark, str(tmp_path)), [(0,), (0,), (1,), (1,)])


def test_publish_overwrites_flat_incidents_partitioned_by_month(
    spark, sample_dir, awkward_dir, tmp_path
):
    for data_dir in (sample_dir, awkward_dir):
        loads.publish_flat_incidents(spark, data_dir, str(tmp_path))
    published_df = spark.table("published_incidents")
    assert len(SnapshotTable(spark, f"{tmp_path}/incidents").superseded()) == 1
    assert_matches_duckdb(published_df, awkward_dir, FLAT_INCIDENTS)
    assert "year_month=2024-11" in get_input_dirs(published_df)
    unmatched_sql = """FROM fact_incident EXCEPT ALL
        FROM fact_incident SEMI JOIN dim_date USING (date_id) SEMI JOIN dim_site USING (site_id)
        SEMI JOIN dim_vendortechnology USING (vendortech_id)"""
    quarantined_df = SnapshotTable(spark, f"{tmp_path}/quarantine").read()
    assert_matches_duckdb(quarantined_df.drop("outcome"), awkward_dir, unmatched_sql)


def test_brief_can_read_published_table_instead_of_star_schema(
    spark, awkward_dir, tmp_path
):
    loads.publish_flat_incidents(spark, awkward_dir, str(tmp_path))
    SnapshotTable(spark, f"{tmp_path}/incidents").read().createOrReplaceTempView(
        "published"
    )
    findings_df = run_brief(spark, str(tmp_path), replace(TELECOM, view="published"))
    assert findings_df.collect() == run_brief(spark, awkward_dir, TELECOM).collect()


def test_sales_load_parses_dates_and_quarantines_invalid_strings(
    spark, awkward_dir, tmp_path
):
    for _ in range(2):
        result_df = loads.load_retail_typed(spark, awkward_dir, str(tmp_path))
    assert_matches_duckdb(result_df, awkward_dir, loads_sql.LOAD_RETAIL_TYPED)
    loaded_df = SnapshotTable(spark, f"{tmp_path}/sales").read()
    assert loaded_df.agg(F.max("order_date")).first()[0] == date(2024, 11, 20)
    assert "month_start=2024-11-01" in get_input_dirs(loaded_df)
    quarantined_df = SnapshotTable(spark, f"{tmp_path}/quarantine").read()
    outcomes = dict(quarantined_df.select("order_date", "outcome").collect())
    assert (outcomes["31-02-2023"], outcomes["05-11-2024 "]) == (
        "impossible date",
        "wrong format",
    )


def test_load_rejects_schema_mismatch(spark, tmp_path):
    spark.range(1).toDF("order_id").write.parquet(f"{tmp_path}/sales_flat.parquet")
    with pytest.raises(
        SchemaError, match="order_id should be string but is bigint.*is missing"
    ):
        loads.load_retail_typed(spark, str(tmp_path), f"{tmp_path}/out")
    assert not (tmp_path / "out").exists()


@pytest.mark.parametrize("name", ["upsert_incident_versions", "refresh_daily_kpis"])
def test_crashed_load_preserves_last_commit_and_completes_on_restart(
    spark, awkward_dir, tmp_path, name
):
    job = getattr(loads, name)
    sql = getattr(loads_sql, name.upper())
    with stop_before_rename("2.json"), pytest.raises(SimulatedCrash):
        job(spark, awkward_dir, str(tmp_path))
    after_crash_df = SnapshotTable(spark, str(tmp_path)).read()
    for _ in range(2):
        result_df = job(spark, awkward_dir, str(tmp_path))
        assert_matches_duckdb(result_df, awkward_dir, sql)
    first_load_sql = sql.replace(
        "fact_incident", "(FROM fact_incident WHERE loaded_at < '2024-07-01')"
    )
    assert_matches_duckdb(
        after_crash_df.select(*result_df.columns), awkward_dir, first_load_sql
    )


@pytest.mark.parametrize("name", ["upsert_incident_versions", "refresh_daily_kpis"])
def test_files_arriving_after_last_load_are_processed_exactly_once(
    spark, awkward_dir, tmp_path, name
):
    job = getattr(loads, name)
    sql = getattr(loads_sql, name.upper())
    for data_dir in simulate_incremental_arrival(
        awkward_dir, tmp_path / "in", "fact_incident"
    ):
        assert_matches_duckdb(job(spark, data_dir, f"{tmp_path}/out"), data_dir, sql)
    assert_matches_duckdb(job(spark, data_dir, f"{tmp_path}/out"), data_dir, sql)


def test_summary_is_rebuilt_when_loaded_file_is_rewritten(spark, tmp_path):
    for num_rows in (5, 8, 2):
        data_dir = write_tables(
            tmp_path / "in", fact_incident=map(incident, range(num_rows))
        )
        summary_df = loads.refresh_daily_kpis(spark, data_dir, f"{tmp_path}/out")
        assert_rows(summary_df.select("incident_count", "last_load"), [(num_rows, 1)])


def test_files_per_bucket_do_not_grow_with_shuffle_partitions(
    spark, configure, tmp_path
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    configure({"spark.sql.shuffle.partitions": "32"})
    versions = IdRangeTable(spark, str(tmp_path), "incident_id", range_bits=10)
    upsert(
        versions, spark.range(4096).selectExpr("id AS incident_id", "1 AS loaded_at")
    )
    assert len(versions.read().inputFiles()) == 4


def test_upsert_shuffles_and_sorts_once_with_bounded_task_size(
    spark, tmp_path, monkeypatch
):
    original_parquet = DataFrameWriter.parquet
    plans = []

    def capture_plan_and_write(writer, path, **options):
        plans.append(writer._df._jdf.queryExecution().executedPlan().toString())
        original_parquet(writer, path, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    monkeypatch.setattr(
        "kpiloom.operators.versions.BYTES_PER_MERGE", 2**17, raising=False
    )
    versions = IdRangeTable(spark, str(tmp_path), "incident_id")
    for step in (1, 2):
        df = spark.range(0, 40_000, step).selectExpr(
            "id AS incident_id", f"{step} AS loaded_at"
        )
        upsert(versions, df)
    assert [(plan.count("Exchange "), plan.count("Sort ")) for plan in plans] == [
        (1, 1)
    ] * 2
    rows_per_file_df = versions.read().groupBy(F.input_file_name()).count()
    assert rows_per_file_df.agg(F.max("count")).first()[0] < 10_000
    assert_rows(versions.read(), [(key, 2 - key % 2) for key in range(40_000)])


def test_upsert_deduplicates_skewed_key_before_repartitioning(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("kpiloom.operators.versions.BYTES_PER_MERGE", 2**17)
    skewed_df = spark.range(40_000).selectExpr(
        "least(id, 2) AS incident_id", "id AS loaded_at"
    )
    versions = IdRangeTable(spark, str(tmp_path), "incident_id")
    with patch.object(versions, "deal", wraps=versions.deal) as repartition_spy:
        upsert(versions, skewed_df)
    assert repartition_spy.call_args.args[1].count() == 3
    assert_rows(versions.read(), [(0, 0), (1, 1), (2, 39_999)])


@pytest.mark.parametrize(("bytes_per_merge", "reads"), [(2**27, 2), (2**17, 3)])
def test_upsert_scans_input_once_to_plan_merge(
    spark, tmp_path, monkeypatch, bytes_per_merge, reads
):
    """The shuffle adds one scan, and a multi-task merge adds another to find the ID ranges."""
    monkeypatch.setattr("kpiloom.operators.versions.BYTES_PER_MERGE", bytes_per_merge)
    versions = IdRangeTable(spark, str(tmp_path), "incident_id")
    rows_read = []
    for step in (1, 2):
        counter = spark.sparkContext.accumulator(0)
        rdd = spark.sparkContext.parallelize([(key, step) for key in range(20_000)], 4)
        counted_rdd = rdd.map(lambda row, counter=counter: counter.add(1) or row)
        upsert(
            versions,
            spark.createDataFrame(counted_rdd, "incident_id bigint, loaded_at int"),
        )
        rows_read.append(counter.value)
    assert rows_read == [reads * 20_000] * 2
    assert_rows(versions.read(), [(key, 2) for key in range(20_000)])


@pytest.mark.parametrize(
    ("first_ids", "range_bits"),
    [([], 16), ([None], 16), ([None, -(2**40), 5, 5, 2**40], 36)],
)
def test_upsert_handles_empty_loads_and_null_or_duplicate_ids(
    spark, tmp_path, first_ids, range_bits
):
    monday = datetime(2024, 1, 1)
    tuesday = datetime(2024, 1, 2)
    versions = IdRangeTable(spark, str(tmp_path), "incident_id")
    upsert(
        versions,
        create_df(spark, VERSIONS_SCHEMA, [(key, monday, "old") for key in first_ids]),
    )
    assert versions.properties == {"range_bits": range_bits}
    updates = [(None, tuesday, None), (5, tuesday, None), (6, None, "undated")]
    for rows in ([], [*updates, *updates, (5, None, "undated")]):
        upsert(versions, create_df(spark, VERSIONS_SCHEMA, rows))
    unchanged = [(key, monday, "old") for key in first_ids if key not in (None, 5)]
    assert_rows(versions.read(), unchanged + updates)


def test_superseded_lists_only_unreferenced_dirs(spark, tmp_path):
    for num_ids in (2, 1):
        SnapshotTable(spark, str(tmp_path)).replace_buckets(
            spark.range(num_ids), F.col("id")
        )
    table = SnapshotTable(spark, str(tmp_path))
    (superseded_dir,) = table.superseded()
    assert superseded_dir.endswith("bucket=0")
    assert not any(superseded_dir in file for file in table.read().inputFiles())
    assert_rows(table.read(), [(0,), (1,)])


def test_upsert_is_order_independent_and_idempotent(spark, sample_dir, tmp_path):
    facts_df = read_table(spark, sample_dir, "fact_incident")
    loads_by_id = dict(loads.split_into_loads(facts_df, loads.LOAD_CUTOFFS))
    versions = IdRangeTable(spark, str(tmp_path), "incident_id")
    for load_id in (3, 1, 2, 3):
        upsert(versions, loads_by_id[load_id])
    assert_matches_duckdb(
        versions.read(), sample_dir, loads_sql.UPSERT_INCIDENT_VERSIONS
    )


def test_upsert_rewrites_only_affected_id_ranges(spark, tmp_path):
    monday = datetime(2024, 1, 1)
    tuesday = datetime(2024, 1, 2)
    high_id = 2**30
    versions = IdRangeTable(spark, str(tmp_path), "incident_id")
    upsert(
        versions,
        create_df(
            spark, VERSIONS_SCHEMA, [(1, monday, "old"), (high_id, monday, "old")]
        ),
    )
    files_before = set(versions.read().inputFiles())
    for _ in range(3):
        upsert(versions, create_df(spark, VERSIONS_SCHEMA, [(high_id, tuesday, None)]))
    assert_rows(versions.read(), [(1, monday, "old"), (high_id, tuesday, None)])
    assert len(files_before) == 2
    assert len(files_before & set(versions.read().inputFiles())) == 1
    snapshot_counts = Counter(
        bucket.name for bucket in tmp_path.glob("snapshot-*/bucket=*")
    )
    assert sorted(snapshot_counts.values()) == [
        1,
        2,
    ], "only the last two states of a range are kept"


def test_retractions_reset_sums_to_null_and_remove_empty_groups(spark, tmp_path):
    formulas = TELECOM.only("incident_count", "dispatch_cost").formulas
    summary = KpiSummary(spark, str(tmp_path), formulas, ["zone"])
    schema = "zone string, dispatch_cost decimal(12,2), sign int"
    rows = [
        ("gone", 1, 1),
        ("unknown", 5, 1),
        ("unknown", None, 1),
        (None, 5, 1),
        (None, 0, 1),
    ]
    summary.add_changes(create_df(spark, schema, rows), "sign", 1)
    retractions_df = create_df(
        spark, schema, [("gone", 1, -1), ("unknown", 5, -1), (None, 5, -1)]
    )
    for _ in range(2):
        summary.add_changes(retractions_df, "sign", 2)
    assert_rows(summary.read(), [("unknown", 1, None, 2), (None, 1, 0.0, 2)])
