"""Partition a corpus into shards of equal byte size using a fixed set of virtual slots.

Each record is hashed to one of a few thousand slots, and a persisted slot map assigns each slot to
a shard. Only per-slot byte totals are collected for planning. When the corpus or the shard count
changes, a new version of the map is published and only the reassigned slots need to move.

Identical texts hash to the same slot, and therefore the same shard. A hot slot that would skew its
shard is salted (listed in ``scattered``): its rows are rehashed with their ids across all slots.
"""

import json
import uuid
from collections.abc import Sequence
from dataclasses import asdict, dataclass, replace
from heapq import heapify, heapreplace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kpiloom.functions.literals import constant
from kpiloom.llm.documents import row_as_struct, text_or_empty
from kpiloom.llm.workspace import Workspace
from kpiloom.operators.running import with_running_sums
from kpiloom.storage.folders import StoragePath

# Bytes counted per record in addition to its text.
RECORD_OVERHEAD_BYTES = 16
# A slot is salted once it exceeds this fraction of the mean shard size.
HOT_SLOT_SHARE = 0.5


@dataclass(frozen=True)
class SlotMap:
    """One version of the slot-to-shard assignment, along with the slots that are salted."""

    version: int
    shards: int
    owners: list[int]
    scattered: list[int]

    def slot(self, digest: Column) -> Column:
        """Return a row's slot from its text digest, salted with ``doc_id`` for hot slots."""
        base_slot, salted_slot = (
            F.pmod(hashed, len(self.owners)).cast("int")
            for hashed in (digest, F.xxhash64(digest, F.col("doc_id").cast("long")))
        )
        return F.when(base_slot.isin(self.scattered), salted_slot).otherwise(base_slot)

    def shard(self, slot: Column) -> Column:
        return constant(self.owners, "array<int>")[slot]


class SlotMapStore:
    """A directory of slot maps, one JSON file per version. The first version fixes ``slots``."""

    def __init__(self, spark: SparkSession, path: str, slots: int = 4096):
        self._folder = StoragePath(spark, path)
        self._slots = slots

    def load(self, version: int | None = None) -> SlotMap:
        """Load a version (the latest by default). An empty store returns a map with no shards."""
        version = len(self._folder.names()) if version is None else version
        if not version:
            return SlotMap(0, 0, [0] * self._slots, [])
        return SlotMap(**json.loads(self._file(version).read_text()))

    def rebalance(
        self, records: DataFrame, shards: int, tolerance: float = 0.02
    ) -> SlotMap:
        """Rebalance the latest map for the output of ``measure_records`` and publish any change.

        Slots are not moved while shard sizes differ by at most ``tolerance`` times their mean.
        If two callers publish concurrently, the later one raises ``FileExistsError``.
        """
        current = self.load()
        if not 0 < shards <= len(current.owners):
            raise ValueError(
                f"shards must be between 1 and the {len(current.owners)} slots"
            )
        slot_sizes = _sum_bytes_per_slot(records, replace(current, scattered=[]))
        hot_threshold = HOT_SLOT_SHARE * sum(slot_sizes) / shards
        hot_slots = {
            slot for slot, size in enumerate(slot_sizes) if size > hot_threshold
        }
        updated = replace(
            current, shards=shards, scattered=sorted(hot_slots.union(current.scattered))
        )
        if updated.scattered:
            slot_sizes = _sum_bytes_per_slot(records, updated)
        num_retained_shards = min(shards, current.shards)
        owners = [
            owner if owner < num_retained_shards else None for owner in current.owners
        ]
        updated = replace(
            updated, owners=balance_slots(slot_sizes, owners, shards, tolerance)
        )
        return current if updated == current else self._publish(updated)

    def _publish(self, slot_map: SlotMap) -> SlotMap:
        published = replace(slot_map, version=slot_map.version + 1)
        temp_path = self._folder / f"_draft-{uuid.uuid4().hex}"
        temp_path.create_text(json.dumps(asdict(published)))
        temp_path.move_to(self._file(published.version))
        return published

    def _file(self, version: int) -> StoragePath:
        return self._folder / f"{version:08d}.json"


def measure_records(docs: DataFrame) -> DataFrame:
    """Materialise each row's ``doc_id``, byte ``size``, text ``digest`` and CRC-32 ``checksum``.

    Null text is treated as empty. Rows with null or duplicate ids are kept, and rows with the same
    id and text are always colocated. Other columns are ignored.
    """
    records = docs.select(
        "doc_id",
        (F.octet_length(text_or_empty()).cast("long") + RECORD_OVERHEAD_BYTES).alias(
            "size"
        ),
        _text_digest().alias("digest"),
        F.crc32(text_or_empty()).alias("checksum"),
    )
    return Workspace(docs.sparkSession, "sharding").save(records, "records")


def build_shard_manifest(records: DataFrame, slot_map: SlotMap) -> DataFrame:
    """Add each record's ``virtual_slot``, ``shard`` and zero-based ``position`` in that shard.

    Each shard is ordered by slot, then by id with nulls first. Positions are computed in blocks
    rather than in a single task. Texts are never split, so one that exceeds the target shard size
    produces an oversized shard.
    """
    assigned_df = records.withColumns(
        {"virtual_slot": slot_map.slot(F.col("digest")), "rows": F.lit(1)}
    )
    assigned_df = assigned_df.withColumn("shard", slot_map.shard(F.col("virtual_slot")))
    assigned_df = assigned_df.withColumn("copy", F.monotonically_increasing_id())
    order_cols = ["virtual_slot", "doc_id", "digest", "copy"]
    return with_running_sums(assigned_df, ["shard"], order_cols, ["rows"]).selectExpr(
        *records.columns, "virtual_slot", "shard", "running_rows - 1 AS position"
    )


def write_shards(docs: DataFrame, slot_map: SlotMap, path: str) -> None:
    """Write all columns to a new path as Parquet, partitioned by ``shard`` and in manifest order.

    An existing ``shard`` column is replaced.
    """
    slot = slot_map.slot(_text_digest())
    sort_key = F.struct(
        slot_map.shard(slot).alias("shard"), slot, "doc_id", _text_digest()
    )
    (
        docs.select(sort_key.alias("place"), row_as_struct(docs).alias("row"))
        .withColumn("shard", F.col("place.shard"))
        .orderBy("shard", "place")
        .select(F.col("row").dropFields("shard").alias("row"), "shard")
        .select("row.*", "shard")
        .write.parquet(path, partitionBy="shard")
    )


def find_moved_rows(docs: DataFrame, old_map: SlotMap, new_map: SlotMap) -> DataFrame:
    """Filter to the rows whose shard differs between the two slot maps."""
    old_shard, new_shard = (
        slot_map.shard(slot_map.slot(_text_digest())) for slot_map in (old_map, new_map)
    )
    return docs.filter(old_shard != new_shard)


def balance_slots(
    slot_sizes: Sequence[int],
    owners: Sequence[int | None],
    shards: int,
    tolerance: float,
) -> list[int]:
    """Greedily place unassigned slots, largest first, on the smallest shards, then rebalance."""
    shard_slots: list[list[int]] = [[] for _ in range(shards)]
    unassigned = []
    for slot, owner in enumerate(owners):
        (unassigned if owner is None else shard_slots[owner]).append(slot)
    shard_sizes = [sum(slot_sizes[slot] for slot in slots) for slots in shard_slots]

    non_empty_slots = sorted(
        (slot for slot in unassigned if slot_sizes[slot]),
        key=lambda slot: -slot_sizes[slot],
    )
    _assign_slots(non_empty_slots, slot_sizes, shard_slots, shard_sizes)
    max_imbalance = tolerance * sum(slot_sizes) / shards
    while _move_one_slot(slot_sizes, shard_slots, shard_sizes, max_imbalance):
        pass
    # Empty slots will fill as the corpus grows, so assign them to the shards with the fewest slots.
    empty_slots = [slot for slot in unassigned if not slot_sizes[slot]]
    _assign_slots(
        empty_slots,
        [1] * len(slot_sizes),
        shard_slots,
        [len(slots) for slots in shard_slots],
    )
    slot_to_shard = {
        slot: shard for shard, slots in enumerate(shard_slots) for slot in slots
    }
    return [slot_to_shard[slot] for slot in range(len(slot_sizes))]


def _assign_slots(
    slots: list[int],
    slot_sizes: Sequence[int],
    shard_slots: list[list[int]],
    shard_sizes: list[int],
) -> None:
    heap = [(size, shard) for shard, size in enumerate(shard_sizes)]
    heapify(heap)
    for slot in slots:
        _, shard = heap[0]
        shard_slots[shard].append(slot)
        shard_sizes[shard] += slot_sizes[slot]
        heapreplace(heap, (shard_sizes[shard], shard))


def _move_one_slot(
    slot_sizes: Sequence[int],
    shard_slots: list[list[int]],
    shard_sizes: list[int],
    max_imbalance: float,
) -> bool:
    """Move a slot to the smallest shard from the largest one that can reduce their imbalance."""
    target, *sources = sorted(range(len(shard_sizes)), key=shard_sizes.__getitem__)
    mean_size = sum(shard_sizes) / len(shard_sizes)
    for source in reversed(sources):
        imbalance = shard_sizes[source] - shard_sizes[target]
        if imbalance <= max_imbalance:
            break
        if candidates := [
            slot for slot in shard_slots[source] if 0 < slot_sizes[slot] < imbalance
        ]:
            ideal_size = min(
                shard_sizes[source] - mean_size, mean_size - shard_sizes[target]
            )
            slot = min(candidates, key=lambda slot: abs(slot_sizes[slot] - ideal_size))
            shard_slots[source].remove(slot)
            shard_slots[target].append(slot)
            shard_sizes[source] -= slot_sizes[slot]
            shard_sizes[target] += slot_sizes[slot]
            return True
    return False


def _sum_bytes_per_slot(records: DataFrame, slot_map: SlotMap) -> list[int]:
    """Sum record sizes per slot. Uses map-side aggregation and collects at most a row per slot."""
    bytes_by_slot = dict(
        records.groupBy(slot_map.slot(F.col("digest"))).agg(F.sum("size")).collect()
    )
    return [bytes_by_slot.get(slot, 0) for slot in range(len(slot_map.owners))]


def _text_digest() -> Column:
    return F.xxhash64(text_or_empty())
