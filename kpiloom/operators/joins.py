"""Skew-resistant joins, using broadcasting or hot key salting."""

from __future__ import annotations

import json
import logging
from collections.abc import Collection, Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, MapType, StringType, StructType

from kpiloom.functions.literals import identifier
from kpiloom.operators.frequent import find_frequent_items

logger = logging.getLogger(__name__)

# Tables that do not grow with the data are broadcast up to this size, even if the session's
# broadcast threshold is lower.
FIXED_SIZE_LIMIT = 10 * 2**20
BYTES_PER_FIELD = 8
# Spark estimates size from compressed files, so measuring is skipped only when the estimate is
# below the threshold by this factor.
ESTIMATE_MARGIN = 100

# A key is hot when it alone would fill half a shuffle partition. Below this fraction, detection
# costs more than it saves, and adaptive query execution handles the remaining skew.
MIN_HOT_KEY_FRACTION = 0.001
SALTS_PER_PARTITION = 4
# Hot keys appear in any uniform sample, so only about this many bytes of key data are counted.
HOT_KEY_SAMPLE_BYTES = 4 * 2**20
MIN_SAMPLE_FRACTION = 0.001


@dataclass(frozen=True)
class JoinPlan:
    """A join strategy: whether to broadcast and, if not, the hashes of the hot keys to salt."""

    broadcast: bool
    hot_keys: tuple[int, ...] = ()


@dataclass(frozen=True)
class SaltingSpec:
    """The salting applied to a join key at write time. ``hot_keys`` holds the hot key hashes."""

    key: str
    hot_keys: list[int]
    salts: int

    @classmethod
    def fit(cls, df: DataFrame, key: str, num_partitions: int) -> SaltingSpec:
        return cls(
            key,
            _find_hot_key_hashes(df, [key], num_partitions),
            num_partitions * SALTS_PER_PARTITION,
        )

    @classmethod
    def of(cls, df: DataFrame, keys: Sequence[str]) -> SaltingSpec | None:
        """Read the spec from column metadata, or return None unless ``keys`` is one salted key."""
        if len(keys) > 1 or _salt_column(keys[0]) not in df.columns:
            return None
        return cls(**json.loads(df.schema[_salt_column(keys[0])].metadata["salting"]))

    @property
    def column(self) -> str:
        return _salt_column(self.key)

    def add_to(self, df: DataFrame, spread: Column) -> DataFrame:
        return df.withColumn(
            self.column, _salt([self.key], self.hot_keys, self.salts, spread)
        )

    def mark(self, df: DataFrame) -> DataFrame:
        """Store this spec in the salt column's metadata, which survives filters and joins."""
        return df.withMetadata(self.column, {"salting": json.dumps(asdict(self))})


@dataclass(frozen=True)
class Star:
    """A fact table's dimension tables, indexed by join key.

    ``spread`` is a high-cardinality fact column, and ``fixed_size`` lists the keys whose dimensions
    do not grow with the fact table; see ``lookup_join``. Each dimension's size and hot keys are
    computed on its first join, and the plan is cached for later loads and batches.
    """

    dimensions: Mapping[str, DataFrame]
    spread: str
    fixed_size: Collection[str] = ()
    plans: dict[str, JoinPlan] = field(default_factory=dict, compare=False, repr=False)

    def __getitem__(self, key: str) -> DataFrame:
        return self.dimensions[key]

    def only(self, key: str) -> Star:
        return replace(self, dimensions={key: self[key]})

    def replacing(self, **dimensions: DataFrame) -> Star:
        plans = {key: plan for key, plan in self.plans.items() if key not in dimensions}
        return replace(self, dimensions={**self.dimensions, **dimensions}, plans=plans)

    def plan(self, key: str, fact_df: DataFrame) -> JoinPlan:
        if key not in self.plans:
            self.plans[key] = plan_join(
                fact_df, self[key], [key], key in self.fixed_size
            )
        return self.plans[key]

    def join(
        self,
        fact_df: DataFrame,
        how: str = "inner",
        key_source: DataFrame | None = None,
    ) -> DataFrame:
        """Inner- or left-join the fact table to each dimension in turn.

        ``key_source`` is a cheaper DataFrame with the same join keys, used to detect hot keys.
        For facts read from files, the salt also includes the row index, which distributes large
        numbers of duplicate rows across partitions.
        """
        joined_df = fact_df.withColumn("_spread", row_salt_hash(fact_df, self.spread))
        for key, dim_df in self.dimensions.items():
            plan = self.plan(key, key_source or fact_df)
            joined_df = lookup_join(
                joined_df, dim_df, [key], how, spread="_spread", plan=plan
            )
        return joined_df.drop("_spread", *map(_salt_column, self.dimensions))


def plan_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], fixed_size: bool = False
) -> JoinPlan:
    """Plan a broadcast join if ``lookup_df`` passes ``fits_broadcast``; otherwise find hot keys."""
    if fits_broadcast(lookup_df, fixed_size):
        return JoinPlan(broadcast=True)
    if stored_spec := SaltingSpec.of(df, keys):
        return JoinPlan(broadcast=False, hot_keys=tuple(stored_spec.hot_keys))
    num_partitions = df.sparkSession._jconf.numShufflePartitions()
    hot_keys = [] if df.isStreaming else _find_hot_key_hashes(df, keys, num_partitions)
    logger.info(
        "Joining on %s by shuffle, with %d hot keys salted",
        ", ".join(keys),
        len(hot_keys),
    )
    return JoinPlan(broadcast=False, hot_keys=tuple(hot_keys))


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    spread: str,
    null_safe: bool = False,
    fixed_size: bool = False,
    plan: JoinPlan | None = None,
) -> DataFrame:
    """Inner- or left-join a large DataFrame to a smaller lookup table, handling key skew.

    Unless ``plan_join`` broadcasts the lookup table, both sides are shuffled: rows with a hot key
    are salted, and the matching lookup rows are replicated once per salt. The salt hashes only the
    ``spread`` column, so downstream filters are still pushed down to both scans.

    If ``df`` was stored bucketed by the join key, its stored salt is reused and it is not shuffled.
    """
    join_fn = join_groups if null_safe else _join_on_keys
    plan = plan or plan_join(df, lookup_df, keys, fixed_size)
    stored_spec = None if plan.broadcast else SaltingSpec.of(df, keys)
    if not plan.hot_keys and not stored_spec:
        return join_fn(
            df, F.broadcast(lookup_df) if plan.broadcast else lookup_df, keys, how
        )

    def replicate_hot_keys(
        salt_col: str, hot_keys: Sequence[int], num_salts: int
    ) -> DataFrame:
        key_hash = F.xxhash64(
            *(lookup_df[key].try_cast(df.schema[key].dataType) for key in keys)
        )
        max_salt = F.when(key_hash.isin([*hot_keys]), num_salts - 1).otherwise(0)
        return lookup_df.withColumn(salt_col, F.explode(F.sequence(F.lit(0), max_salt)))

    if stored_spec:
        replicated_df = replicate_hot_keys(
            stored_spec.column, stored_spec.hot_keys, stored_spec.salts
        ).hint("shuffle_hash")
        return join_fn(df, replicated_df, [*keys, stored_spec.column], how)
    num_salts = df.sparkSession._jconf.numShufflePartitions() * SALTS_PER_PARTITION
    salted_df = df.withColumn("_salt", _salt(keys, plan.hot_keys, num_salts, spread))
    replicated_df = replicate_hot_keys("_salt", plan.hot_keys, num_salts)
    return join_fn(salted_df, replicated_df, [*keys, "_salt"], how).drop("_salt")


def fits_broadcast(df: DataFrame, fixed_size: bool = False) -> bool:
    """Whether a table, in memory, is within the session's ``spark.sql.autoBroadcastJoinThreshold``.

    Spark's estimate is too low for compressed files, missing for database tables and far too high
    for aggregates, so all but the tiniest tables are measured.
    """
    threshold = df.sparkSession._jconf.autoBroadcastJoinThreshold()
    if fixed_size:
        threshold = max(threshold, FIXED_SIZE_LIMIT)
    if threshold < 0:
        return False
    if estimate_size_bytes(df) * ESTIMATE_MARGIN <= threshold:
        return True
    return measure_size_bytes(df) <= threshold


def join_groups(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Inner- or left-join on grouping keys using null-safe equality."""
    right_aliases = {key: f"_right_{key}" for key in keys}
    join_condition = " AND ".join(
        f"{identifier(a)} <=> {identifier(b)}" for a, b in right_aliases.items()
    )
    joined_df = left.join(
        right.withColumnsRenamed(right_aliases), F.expr(join_condition), how
    )
    return joined_df.drop(*right_aliases.values())


def row_salt_hash(df: DataFrame, column: str) -> Column:
    """Return a hash of a high-cardinality column and the file row index, for salting."""
    return F.hash(column, _row_index(df))


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate, which is the on-disk size for stored data."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def measure_size_bytes(df: DataFrame) -> int:
    """Scan the DataFrame and return its approximate in-memory size."""
    return df.selectExpr(f"sum({_row_size_expr(df.schema)})").first()[0] or 0


def row_size_bytes(df: DataFrame) -> Column:
    """Return the per-row size behind ``measure_size_bytes``, for jobs already scanning the data."""
    return F.expr(_row_size_expr(df.schema))


def _salt_column(key: str) -> str:
    return f"_{key}_salt"


def _salt(
    keys: Sequence[str], hot_keys: Sequence[int], num_salts: int, spread: Column | str
) -> Column:
    return F.when(
        F.xxhash64(*keys).isin([*hot_keys]), F.pmod(F.hash(spread), num_salts)
    ).otherwise(0)


def _join_on_keys(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    return left.join(right, list(keys), how)


def _row_index(df: DataFrame) -> Column:
    """Return the Parquet row index, or 0 if ``df`` is not read directly from Parquet files."""
    metadata_cols = df._jdf.queryExecution().analyzed().metadataOutput()
    if (
        metadata_cols.size() == 1
        and "row_index" in metadata_cols.head().dataType().catalogString()
    ):
        return df.metadataColumn("_metadata")["row_index"]
    return F.lit(0)


def _find_hot_key_hashes(
    df: DataFrame, keys: Sequence[str], num_partitions: int
) -> list[int]:
    """Return the hashes of at most ``2 / MIN_HOT_KEY_FRACTION`` hot keys.

    They affect only how a join is partitioned, never its result.
    """
    keys_df = df.select(*keys)
    size_bytes = estimate_size_bytes(keys_df)
    if size_bytes > HOT_KEY_SAMPLE_BYTES:
        keys_df = keys_df.sample(
            max(HOT_KEY_SAMPLE_BYTES / size_bytes, MIN_SAMPLE_FRACTION), seed=0
        )
    min_fraction = max(MIN_HOT_KEY_FRACTION, 0.5 / num_partitions)
    return [
        row["item"]
        for row in find_frequent_items(
            keys_df, F.xxhash64(*keys), min_fraction
        ).collect()
    ]


def _row_size_expr(schema: StructType, prefix: str = "") -> str:
    """Build a SQL expression for a row's approximate in-memory size."""
    size_exprs = [str(BYTES_PER_FIELD * len(schema))]
    for field in schema:
        name = prefix + identifier(field.name)
        if isinstance(field.dataType, StructType):
            size_exprs.append(_row_size_expr(field.dataType, f"{name}."))
        elif isinstance(field.dataType, StringType | BinaryType):
            size_exprs.append(f"coalesce(octet_length({name}), 0)")
        elif isinstance(field.dataType, ArrayType | MapType):
            size_exprs.append(f"coalesce(octet_length(to_json({name})), 0)")
    return " + ".join(size_exprs)
