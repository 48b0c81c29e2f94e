"""Hash-indexed slot arrays sent to every task, built and read using only Spark expressions.

Regardless of the number of keys, an array takes at most 32 MB in the task that builds it, and 4 MB
once the slot indices are dropped. Only that compact form should reach the driver, which holds
several copies for each stage that reads it. Hash collisions are not resolved, so an array may be
used to order rows or to prefilter them before an exact join, but never to determine a result.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MIN_BITS, MAX_BITS = 12, 22
VALUE_BITS = 32
# Bloom filter slots take four bytes each, so a filter gets a quarter as many as a byte array.
MAX_FILTER_BITS = 20


def slot_bits(slots: int) -> int:
    """Return the number of hash bits used to address ``slots``, clamped to the allowed range."""
    return min(max(slots.bit_length(), MIN_BITS), MAX_BITS)


def hash_to_slot(hash_col: Column, bits: int) -> Column:
    """Return the top ``bits`` bits of a 64-bit hash as the slot index."""
    return F.shiftrightunsigned(hash_col, 64 - bits)


def build_slot_array(hashes: DataFrame, bits: int, value: Column) -> DataFrame:
    """Aggregate ``hash`` rows by slot into a single row with a sorted ``entries`` array.

    Each entry packs the slot index into the high bits and the aggregate into the low 32 bits.
    """
    all_slots = hashes.sparkSession.range(2**bits).toDF("slot")
    entry = F.shiftleft("slot", VALUE_BITS) + F.zeroifnull("value")
    return (
        hashes.withColumn("slot", hash_to_slot(F.col("hash"), bits))
        .unionByName(all_slots, allowMissingColumns=True)
        .groupBy("slot")
        .agg(value.alias("value"))
        .agg(F.sort_array(F.collect_list(entry)).alias("entries"))
    )


def low_bits(value: Column, width: int) -> Column:
    """Return the low 8 or 32 bits of a long, cast to the signed integer type of that width."""
    sign_extended = F.shiftright(F.shiftleft(value, 64 - width), 64 - width)
    return sign_extended.cast({8: "tinyint", 32: "int"}[width])


def bloom_might_contain(
    value: Column | str,
    keys: DataFrame,
    keys_per_slot: float = 4,
    bits_per_key: int = 1,
) -> Column:
    """Test ``value`` against a Bloom filter of ``keys``, allowing false positives.

    ``keys`` should be materialised, and its first column must have the same type as ``value``.
    """

    def single_bit_mask(hash_col: Column, hash_index: int) -> Column:
        bit_position = (
            F.shiftright(hash_col, 8 * hash_index)
            .bitwiseAND(VALUE_BITS - 1)
            .cast("int")
        )
        return F.call_function("shiftleft", F.lit(1), bit_position)

    def key_mask(hash_col: Column) -> Column:
        return reduce(
            lambda a, b: a.bitwiseOR(b),
            (single_bit_mask(hash_col, n) for n in range(bits_per_key)),
        )

    num_keys = keys.count()
    if not num_keys:
        # Spark short-circuits a join with an empty side, which would orphan the subquery's tasks.
        return F.lit(False)
    bits = min(slot_bits(int(num_keys / keys_per_slot)), MAX_FILTER_BITS)
    hashes = keys.select(F.xxhash64(keys[0]).alias("hash"))
    unsigned_mask = (
        F.bit_or(key_mask(F.col("hash"))).cast("long").bitwiseAND(2**VALUE_BITS - 1)
    )
    slot_values = F.transform("entries", lambda entry: low_bits(entry, VALUE_BITS))
    bloom_filter = (
        build_slot_array(hashes, bits, unsigned_mask).select(slot_values).scalar()
    )
    value_hash = F.xxhash64(value)
    return (
        F.bitwise_not(bloom_filter[hash_to_slot(value_hash, bits)]).bitwiseAND(
            key_mask(value_hash)
        )
        == 0
    )
