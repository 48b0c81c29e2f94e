"""Tests for virtual-slot sharding: shard balance, record positions and slot map updates."""

import random
import re
import zlib
from collections import Counter

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from kpiloom.llm import jobs
from kpiloom.llm.sharding import (
    SlotMapStore,
    balance_slots,
    measure_records,
    find_moved_rows,
    build_shard_manifest,
    write_shards,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    stored,
    with_conflicting_columns,
)
from tests.support import assert_rows, grouped


def check_and_get_shard_sizes(
    manifest: list, position_col: str = "position"
) -> list[int]:
    """Assert that record positions are contiguous in each shard, and return the shard sizes in bytes."""
    shards = grouped(manifest, "shard").values()
    assert all(
        sorted(row[position_col] for row in rows) == [*range(len(rows))]
        for rows in shards
    )
    return [sum(row.size for row in rows) for rows in shards]


def compute_sizes_and_checksums(rows) -> list[tuple]:
    encoded = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    return [(doc_id, len(text) + 16, zlib.crc32(text)) for doc_id, text in encoded]


def test_sample_documents_are_balanced_across_forty_shards(spark, sample_dir):
    report_df = jobs.shard_placements(spark, sample_dir)
    assert not re.search(
        "Python|Arrow|Pandas", report_df._jdf.queryExecution().toString()
    )
    expected = [
        (*row, "bytes", None)
        for row in compute_sizes_and_checksums(stored(sample_dir, "doc_id", "text"))
    ]
    assert_rows(
        report_df.select("doc_id", "size", "text_crc32", "law", "grown_shard"), expected
    )
    rows = report_df.collect()
    sizes = check_and_get_shard_sizes(rows, "slot")
    assert {row.shard for row in rows} == set(range(40))
    assert max(sizes) <= max(1.02 * sum(sizes) / 40, *(row.size for row in rows))
    assert len(grouped(rows, "virtual_slot")) == len(
        grouped(rows, "virtual_slot", "shard")
    )


def test_duplicates_are_colocated_unless_they_cause_skew(spark, tmp_path, as_if_large):
    rng = random.Random(0)
    texts = [generate_text(rng, 20) for _ in range(2000)] * 2 + [
        generate_text(rng, 20)
    ] * 2000
    records_df = measure_records(documents(spark, enumerate(texts)))
    slot_map = SlotMapStore(spark, str(tmp_path)).rebalance(records_df, 12)
    manifest = sorted(build_shard_manifest(records_df, slot_map).collect())
    sizes = check_and_get_shard_sizes(manifest)
    assert max(sizes) - min(sizes) <= 0.02 * sum(sizes) / 12
    assert len(slot_map.scattered) == 1
    assert len({row.shard for row in manifest[4000:]}) == 12
    assert (
        sum(a.shard != b.shard for a, b in zip(manifest[:2000], manifest[2000:])) <= 2
    )


def test_rebalance_saves_new_version_and_minimises_data_movement(spark, tmp_path):
    rng = random.Random(1)
    docs_df = documents(
        spark, [(n, generate_text(rng, rng.randint(1, 40))) for n in range(6000)]
    )
    records_df = measure_records(docs_df)
    store = SlotMapStore(spark, str(tmp_path), slots=1024)
    old_map = store.rebalance(records_df, 10)
    assert store.rebalance(measure_records(docs_df.repartition(3)), 10) == old_map

    new_map = SlotMapStore(spark, str(tmp_path)).rebalance(records_df, 11)
    assert (old_map.version, new_map.version, len(new_map.owners)) == (1, 2, 1024)
    assert (store.load(1), store.load()) == (old_map, new_map)
    manifest = build_shard_manifest(records_df, new_map).collect()
    sizes = check_and_get_shard_sizes(manifest)
    assert max(sizes) - min(sizes) <= 0.02 * sum(sizes) / 11
    new_shard_ids = [(row.doc_id,) for row in manifest if row.shard == 10]
    assert_rows(
        find_moved_rows(docs_df, old_map, new_map).select("doc_id"), new_shard_ids
    )


def test_written_shards_match_manifest_for_edge_case_rows(spark, tmp_path):
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, "long " * 900_000]),
        *[(None, "twice")] * 2,
        (0, "same id"),
    ]
    rows += [(n, str(n)) for n in range(100, 200)]
    docs_df = with_conflicting_columns(documents(spark, rows))
    records_df = measure_records(docs_df)
    slot_map = SlotMapStore(spark, f"{tmp_path}/maps", slots=16).rebalance(
        records_df, 3
    )
    manifest_df = build_shard_manifest(records_df, slot_map)
    assert_rows(
        manifest_df.select("doc_id", "size", "checksum"),
        compute_sizes_and_checksums(rows),
    )

    write_shards(docs_df, slot_map, f"{tmp_path}/shards")
    written = []
    for shard in range(3):
        files = sorted(tmp_path.glob(f"shards/shard={shard}/*.parquet"))
        shard_rows = [
            row for file in files for row in pq.ParquetFile(file).read().to_pylist()
        ]
        assert all(row["slot"] == row["a.b"] == "theirs" for row in shard_rows)
        written += [
            (row["doc_id"], shard, position) for position, row in enumerate(shard_rows)
        ]
    assert_rows(manifest_df.select("doc_id", "shard", "position"), written)


def test_slots_are_assigned_evenly_for_empty_corpus(spark, tmp_path):
    records_df = measure_records(documents(spark, []))
    store = SlotMapStore(spark, str(tmp_path), slots=12)
    slot_map = store.rebalance(records_df, 4)
    assert Counter(slot_map.owners) == dict.fromkeys(range(4), 3)
    assert build_shard_manifest(records_df, slot_map).isEmpty()
    with pytest.raises(ValueError, match="12 slots"):
        store.rebalance(records_df, 13)


@settings(deadline=None)
@given(
    st.lists(st.tuples(st.integers(0, 99), st.none() | st.integers(0, 3)), min_size=1)
)
def test_balance_slots_is_locally_optimal_and_idempotent(slots):
    loads, owners = zip(*slots)
    balanced = balance_slots(loads, owners, shards=5, tolerance=0)
    totals = [
        sum(n for n, owner in zip(loads, balanced) if owner == shard)
        for shard in range(5)
    ]
    assert all(
        not 0 < n < totals[owner] - min(totals) for n, owner in zip(loads, balanced)
    )
    assert balance_slots(loads, balanced, shards=5, tolerance=0) == balanced
