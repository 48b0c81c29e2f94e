"""Tests for hashed slot arrays and Bloom filters: completeness, size limits and no false negatives."""

from pyspark.sql import functions as F

from kpiloom.llm import slots
from kpiloom.llm.slots import bloom_might_contain, build_slot_array, slot_bits
from tests.support import create_df


def test_slot_array_includes_empty_slots(spark):
    hashes_df = create_df(spark, "hash long", [(0,), (5,), (-1,)])
    entries = build_slot_array(hashes_df, 2, F.count("hash")).first()["entries"]
    assert [divmod(entry, 2**32) for entry in entries] == [
        (0, 2),
        (1, 0),
        (2, 0),
        (3, 1),
    ]


def test_slot_array_is_capped_at_32_megabytes():
    assert 8 * 2 ** slot_bits(10**15) == 32 * 2**20


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    filtered_df = spark.range(100_000).filter(
        bloom_might_contain("id", spark.range(0, 100_000, 100))
    )
    matched_ids = {row.id for row in filtered_df.collect()}
    assert matched_ids >= set(range(0, 100_000, 100))
    assert len(matched_ids) < 3000


def test_largest_bloom_filter_serialises_to_about_four_megabytes(spark):
    filtered_df = spark.range(1000).filter(
        bloom_might_contain("id", spark.range(100), keys_per_slot=1e-9)
    )
    assert {row.id for row in filtered_df.collect()} >= set(range(100))
    subquery_plan = (
        filtered_df._jdf.queryExecution().optimizedPlan().subqueriesAll().head()
    )
    subquery_jdf = spark._jvm.org.apache.spark.sql.classic.Dataset.ofRows(
        spark._jsparkSession, subquery_plan
    )
    assert (
        subquery_jdf.queryExecution()
        .executedPlan()
        .executeCollect()[0]
        .getSizeInBytes()
        < 4.2 * 2**20
    )


def test_saturated_bloom_filter_has_no_false_negatives(spark, monkeypatch):
    monkeypatch.setattr(slots, "MAX_BITS", 2)
    assert (
        spark.range(5000).filter(bloom_might_contain("id", spark.range(5000))).count()
        == 5000
    )


def test_empty_bloom_filter_matches_nothing_and_skips_subquery(spark):
    filtered_df = spark.range(100).filter(bloom_might_contain("id", spark.range(0)))
    assert filtered_df.isEmpty()
    assert (
        "subquery" not in filtered_df._jdf.queryExecution().optimizedPlan().toString()
    )


def test_multiple_bits_per_key_at_low_load_factor_give_very_few_false_positives(spark):
    might_contain = bloom_might_contain(
        "id", spark.range(1000), keys_per_slot=0.25, bits_per_key=3
    )
    filtered_df = spark.range(100_000).filter(might_contain)
    assert filtered_df.filter("id < 1000").count() == 1000
    assert filtered_df.count() < 1100
