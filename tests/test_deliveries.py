"""Test that each delivered file is validated against its own physical schema."""

import json
from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import SparkRuntimeException

from kpiloom.model import TELECOM
from kpiloom.plans.breakdowns import site_kpi_status
from kpiloom.plans.domains import build_base_findings
from kpiloom.plans.loads import ingest_deliveries
from kpiloom.plans.views import incident_locations
from kpiloom.sources.admissions import DeliveryIngestor
from kpiloom.sources.footers import (
    MAX_DRIVER_FILES,
    group_files_by_schema,
    list_files,
    read_footers,
)
from kpiloom.sources.schemas import SCHEMAS
from kpiloom.sources.tables import (
    SchemaError,
    check_schema,
    declared_schema,
    read_table,
)
from tests.support import (
    SimulatedCrash,
    create_arrow_table,
    assert_rows,
    simulate_incremental_arrival,
    incident,
    stop_before_rename,
)


def incidents(*breach_flags: str | None, cost: float | None = 10) -> pa.Table:
    rows = (
        incident(n, sla_breach=flag, dispatch_cost=cost)
        for n, flag in enumerate(breach_flags)
    )
    return create_arrow_table(SCHEMAS["fact_incident"], rows)


def cast_column_to_string(table: pa.Table, column: str) -> pa.Table:
    return table.drop(column).append_column(column, table[column].cast("string"))


def deliver(folder: Path, files: dict[str, pa.Table]) -> str:
    for name, table in files.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        pq.write_table(table, folder / name)
    return str(folder)


@pytest.mark.parametrize("sound_files", [2, MAX_DRIVER_FILES + 1])
def test_file_missing_breach_column_is_reported_and_breach_rate_not_computed(
    spark, empty_dir, tmp_path, caplog, sound_files
):
    data_dir = next(
        simulate_incremental_arrival(empty_dir, tmp_path / "in", "fact_incident")
    )
    files = {f"{index}.parquet": incidents("Yes") for index in range(sound_files)}
    files["z 1.parquet"] = cast_column_to_string(
        incidents("Yes").drop("sla_breach"), "dispatch_cost"
    )
    deliver(tmp_path / "in/fact_incident.parquet", files)

    model = TELECOM.only("incident_count", "sla_breach_rate", "dispatch_cost")
    assert_rows(
        build_base_findings(spark, data_dir, model).select("value", "error"),
        [
            (sound_files + 1.0, None),
            (None, "Column 'sla_breach_flag' is missing."),
            (None, "Column 'dispatch_cost' is missing."),
        ],
    )
    error_pattern = "sla_breach should be string but is missing in .*/z 1.parquet"
    assert "/z 1.parquet" in caplog.text
    with pytest.raises(SchemaError, match=error_pattern):
        check_schema(spark, data_dir, "fact_incident")
    with pytest.raises(SparkRuntimeException, match=error_pattern):
        site_kpi_status(spark, data_dir).collect()
    assert incident_locations(spark, data_dir).count() == sound_files + 1


def test_type_mismatch_does_not_mask_missing_column(spark, tmp_path):
    invalid_table = cast_column_to_string(
        incidents("Yes").drop("sla_breach"), "dispatch_cost"
    )
    invalid_table = invalid_table.drop("incident_id").append_column(
        "incident_id", pa.array([7], pa.int32())
    )
    deliver(tmp_path / "fact_incident.parquet", {"z [1].parquet": invalid_table})
    incidents_df = read_table(spark, str(tmp_path), "fact_incident")

    for columns in (["sla_breach", "dispatch_cost"], ["dispatch_cost", "sla_breach"]):
        with pytest.raises(SparkRuntimeException) as exc_info:
            incidents_df.select(columns).collect()
        exc_info.match(
            r"sla_breach should be string but is missing in \S*/z \[1\].parquet"
        )
        exc_info.match(r"dispatch_cost should be decimal\(12,2\) but is string")
    assert_rows(incidents_df.select("incident_id"), [(7,)])


def test_partition_column_is_not_reported_as_missing(spark, tmp_path):
    deliver(
        tmp_path / "fact_incident.parquet",
        {"severity=S1/a": incidents("No").drop("severity")},
    )
    check_schema(spark, str(tmp_path), "fact_incident")
    incidents_df = read_table(spark, str(tmp_path), "fact_incident")
    assert (incidents_df.schema, incidents_df.first().severity) == (
        declared_schema("fact_incident"),
        "S1",
    )


def test_footers_match_on_local_and_hadoop_only_file_systems(spark, tmp_path):
    folder = deliver(
        tmp_path, {"a [1]": incidents("No", "No"), "b": incidents().drop("severity")}
    )
    spark._jsc.hadoopConfiguration().set(
        "fs.viewfs.mounttable.footers.link./in", f"file:{folder}"
    )
    # Deliberately corrupt Parquet file, created for this test.
    Path(folder, "c").write_bytes(b"PAR1 and then nothing")
    for path in (folder, "viewfs://footers/in"):
        footers_df = read_footers(list_files(spark, path))
        schema_groups = group_files_by_schema(footers_df)
        actual = [
            (len(schema_groups[signature].types), row_count)
            for _, signature, row_count in footers_df.collect()
        ]
        assert sorted(actual) == [(0, 0), (22, 0), (23, 2)]


def test_ingests_valid_deliveries_and_quarantines_invalid_ones_in_full(spark, tmp_path):
    valid_table = incidents("Yes", "yes", None)
    loaded_at = datetime(2024, 1, 2, 3, 4, 5, 678_901)
    reordered = valid_table.select(valid_table.column_names[::-1])
    timestamped = create_arrow_table(
        SCHEMAS["fact_incident"], [incident(9, loaded_at=loaded_at)]
    )
    landing_dir = deliver(
        tmp_path / "in box",
        {
            "month=a+b/1": valid_table,
            "month=a+b/late/[2]": reordered.rename_columns(
                [n.upper() for n in reordered.column_names]
            ),
            "noted": incidents("No", cost=None).append_column("Remark", [["resent"]]),
            "short/1": valid_table,
            "short/2": timestamped.drop(["sla_breach", "escalation"]),
            "short/3": cast_column_to_string(valid_table, "resolution_minutes").drop(
                "sla_breach"
            ),
            "torn/1": valid_table,
        },
    )
    # Deliberately corrupt Parquet file, created for this test.
    Path(landing_dir, "torn/2").write_bytes(b"PAR1 and then nothing")
    all_columns = ",".join(sorted(valid_table.column_names))
    assert_rows(
        ingest_deliveries(spark, landing_dir, f"{tmp_path}/out"),
        [
            ("a+b", None, None, None, True, 6, 2 / 6, 60.0),
            ("noted", None, None, "remark", True, 1, 0.0, None),
            (
                "short",
                "escalation,sla_breach",
                "resolution_minutes",
                None,
                False,
                7,
                None,
                None,
            ),
            ("torn", all_columns, None, None, False, 3, None, None),
        ],
    )
    ingestor = DeliveryIngestor(
        spark, f"{tmp_path}/out", declared_schema("fact_incident")
    )
    assert ingestor.admitted().drop("delivery").schema == declared_schema(
        "fact_incident"
    )
    violations_df = (
        ingestor.faults()
        .filter("delivery = 'short'")
        .selectExpr("right(path, 1)", "missing")
    )
    assert_rows(
        violations_df, [("2", ["escalation", "sla_breach"]), ("3", ["sla_breach"])]
    )
    assert_rows(
        ingestor.quarantined().groupBy("delivery").count(), [("short", 7), ("torn", 3)]
    )
    record = json.loads(
        ingestor.quarantined().filter("path LIKE '%/in box/short/2'").first().record
    )
    assert (len(record), record["loaded_at"]) == (21, loaded_at.isoformat())


def test_reruns_are_idempotent_and_reprocess_changed_deliveries(spark, tmp_path):
    def ingest_and_count(files: dict[str, pa.Table]) -> tuple[dict, dict]:
        ingestor = DeliveryIngestor(
            spark, f"{tmp_path}/out", declared_schema("fact_incident")
        )
        ingestor.take_in(deliver(tmp_path / "in", files))
        output_dfs = ingestor.admitted(), ingestor.quarantined()
        return tuple(
            dict(df.groupBy("delivery").count().collect()) for df in output_dfs
        )

    valid_table = incidents("No", "No")
    invalid_table = incidents("No").drop("sla_breach")
    with stop_before_rename("ledger/_commits/000000000001.json"), pytest.raises(
        SimulatedCrash
    ):
        ingest_and_count({"a/1": valid_table, "b/1": invalid_table, "c/1": valid_table})
    assert ingest_and_count({}) == ({"a": 2, "c": 2}, {"b": 1})
    output_files = set(tmp_path.glob("out/**/*"))
    assert ingest_and_count({}) == ({"a": 2, "c": 2}, {"b": 1})
    assert set(tmp_path.glob("out/**/*")) == output_files
    assert ingest_and_count({"a/2": invalid_table, "b/1": valid_table}) == (
        {"b": 2, "c": 2},
        {"a": 3},
    )
