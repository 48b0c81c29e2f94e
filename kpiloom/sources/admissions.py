"""Incremental ingestion that accepts a delivery only if all its files pass schema validation."""

import logging
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from kpiloom.functions.literals import identifier, create_literal_df, lookup_literal
from kpiloom.sources.footers import (
    FILE_VERSION_COLUMNS,
    FileSchemaGroup,
    group_files_by_schema,
    list_files,
    escape_glob_path,
    read_footers,
)
from kpiloom.storage.folders import StoragePath, checkpoint
from kpiloom.storage.tables import SnapshotTable

logger = logging.getLogger(__name__)

SCHEMA_DIFF_FIELDS = ("missing", "retyped", "extra")
SCHEMA_DIFF_TYPE = (
    "struct<missing array<string>, retyped array<string>, extra array<string>>"
)
QUARANTINE_TYPE = "struct<delivery string, path string, record string>"
# Preserve nulls and microsecond precision so that quarantined rows are serialized losslessly.
LOSSLESS_JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


class DeliveryIngestor:
    """Load valid deliveries into a table, quarantine the rest, and track their files in a ledger.

    A delivery is a top-level entry of the inbox directory: a folder of Parquet files, or a single
    file. It is identified by its name, or by the part after ``=`` if there is one. It is admitted
    if no file has a missing column or a type mismatch against the expected schema. Column case,
    order, nullability and extra columns are ignored.

    Only deliveries with new or changed files are read. Each one replaces its previous version in
    both the admitted and quarantine tables, so rows are not duplicated and a corrected delivery is
    removed from quarantine. The ledger is committed last, so an interrupted run is safe to retry.
    The inbox is never modified, and a delivery that is deleted from it stays admitted.
    """

    def __init__(
        self, spark: SparkSession, output_dir: str, expected_schema: StructType
    ):
        self._spark = spark
        self._declared = expected_schema
        self._admitted, self._quarantine, self._ledger = (
            SnapshotTable(spark, f"{output_dir}/{name}")
            for name in ("admitted", "quarantine", "ledger")
        )

    def take_in(self, inbox_dir: str) -> None:
        """Validate and ingest the deliveries that are new or changed since the last call."""
        inbox_depth = StoragePath(self._spark, inbox_dir).depth()
        listing_df = list_files(self._spark, inbox_dir).withColumn(
            "delivery", _extract_delivery_name("path", inbox_depth)
        )
        pending_df = self._unsettled(listing_df)
        if self._ledger.exists() and pending_df.isEmpty():
            return
        files_df = checkpoint(pending_df.join(read_footers(pending_df), "path"))
        schema_groups = group_files_by_schema(files_df)
        schema_diffs = {
            signature: self._differences(group)
            for signature, group in schema_groups.items()
        }
        validated_df = files_df.withColumn(
            "found", lookup_literal(schema_diffs, SCHEMA_DIFF_TYPE, "signature")
        )
        validated_df = validated_df.select(*files_df.columns, "found.*")

        results = (
            _summarize_validation(validated_df)
            .select("delivery", "admitted", _bucket())
            .collect()
        )
        rejected_deliveries = [
            delivery for delivery, admitted, _ in results if not admitted
        ]
        if rejected_deliveries:
            logger.warning("Quarantining %s", ", ".join(sorted(rejected_deliveries)))
        is_rejected = F.col("delivery").isin(rejected_deliveries)
        affected_buckets = [row[2] for row in results]
        admitted_df = self._read(
            validated_df.filter(~is_rejected), self._declared, inbox_depth
        )
        admitted_df = admitted_df.select("record.*", "delivery")
        self._admitted.replace_buckets(admitted_df, _bucket(), emptied=affected_buckets)
        quarantined_df = self._as_json(
            validated_df.filter(is_rejected), schema_groups, inbox_depth
        )
        self._quarantine.replace_buckets(
            quarantined_df, _bucket(), emptied=affected_buckets
        )
        if self._ledger.exists():
            validated_df = validated_df.unionByName(
                self._ledger.read().join(files_df, "delivery", "anti")
            )
        self._ledger.replace(validated_df)

    def admitted(self) -> DataFrame:
        """Return the admitted rows in the expected schema, plus a ``delivery`` column."""
        return self._admitted.read()

    def quarantined(self) -> DataFrame:
        """Return all rows of rejected deliveries, with the file path and full ``record`` as JSON."""
        return self._quarantine.read()

    def faults(self) -> DataFrame:
        """Return the files that failed validation, with their ``missing`` and ``retyped`` columns."""
        invalid_files_df = self._ledger.read().filter(
            "size(missing) + size(retyped) > 0"
        )
        return invalid_files_df.select("delivery", "path", "missing", "retyped")

    def verdicts(self) -> DataFrame:
        """Return each delivery's ``SCHEMA_DIFF_FIELDS``, ``admitted`` flag and ``row_count``."""
        return _summarize_validation(self._ledger.read())

    def _unsettled(self, listing_df: DataFrame) -> DataFrame:
        """Return all files of the deliveries that are new or differ from the ledger."""
        if not self._ledger.exists():
            return listing_df
        processed_df = self._ledger.read().select(listing_df.columns)
        version_counts_df = (
            listing_df.union(processed_df)
            .groupBy("delivery", *FILE_VERSION_COLUMNS)
            .count()
        )
        return listing_df.join(
            version_counts_df.filter("count = 1").select("delivery"), "delivery", "semi"
        )

    def _differences(self, schema_group: FileSchemaGroup) -> dict[str, list[str]]:
        expected_types = {
            field.name: field.dataType.simpleString() for field in self._declared
        }
        actual_types = schema_group.types
        return {
            "missing": sorted(expected_types.keys() - actual_types),
            "retyped": sorted(
                name
                for name, _ in actual_types.items() - expected_types.items()
                if name in expected_types
            ),
            "extra": sorted(actual_types.keys() - expected_types),
        }

    def _read(
        self, files_df: DataFrame, schema: StructType, inbox_depth: int
    ) -> DataFrame:
        """Read only the listed files, ignoring any added to their folders since validation."""
        paths = [
            escape_glob_path(file.path) for file in files_df.select("path").collect()
        ]
        df = self._spark.read.schema(schema).parquet(*paths)
        file_uri = df.metadataColumn("_metadata")["file_path"]
        path = F.url_decode(F.replace(file_uri, F.lit("+"), F.lit("%2B")))
        record = F.struct(*map(identifier, schema.names)).alias("record")
        return df.select(
            _extract_delivery_name(path, inbox_depth).alias("delivery"),
            path.alias("path"),
            record,
        )

    def _as_json(
        self,
        files_df: DataFrame,
        schema_groups: dict[str, FileSchemaGroup],
        inbox_depth: int,
    ) -> DataFrame:
        """Read the files and serialize each row as JSON.

        Files with different schemas cannot be read together, so each group uses its own schema.
        """
        dfs = [create_literal_df(self._spark, [], QUARANTINE_TYPE)]
        for signature, group in schema_groups.items():
            if group.fields:
                group_files_df = files_df.filter(F.col("signature") == signature)
                records_df = self._read(
                    group_files_df, StructType(list(group.fields.values())), inbox_depth
                )
                dfs.append(
                    records_df.withColumn(
                        "record", F.to_json("record", LOSSLESS_JSON_OPTIONS)
                    )
                )
        return reduce(DataFrame.unionByName, dfs)


def _extract_delivery_name(path: Column | str, inbox_depth: int) -> Column:
    """Extract the delivery name from the path segment directly below the inbox directory."""
    segment = F.regexp_extract(
        path, f"^[^/]*(?://[^/]*)?+(?:/[^/]+){{{inbox_depth}}}/([^/]+)", 1
    )
    return F.regexp_replace(segment, "^[^=]*=", "")


def _bucket() -> Column:
    return F.xxhash64("delivery")


def _summarize_validation(files_df: DataFrame) -> DataFrame:
    diff_cols = (
        F.sort_array(F.array_distinct(F.flatten(F.collect_set(name)))).alias(name)
        for name in SCHEMA_DIFF_FIELDS
    )
    is_valid = F.expr("bool_and(size(missing) + size(retyped) = 0) AS admitted")
    return files_df.groupBy("delivery").agg(
        *diff_cols, is_valid, F.sum("rows").alias("row_count")
    )
