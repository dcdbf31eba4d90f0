"""Bloom filtering to drop non-matching rows before a join shuffles them."""

from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Each block is eight longs. This many keys per block gives a false positive rate of about 3%.
KEYS_PER_BLOCK = 64

# Caps the broadcast size, at about 100 bytes per block. More keys only add false positives.
MAX_BLOCKS = 500_000

# Types for which equal values always have equal hashes.
_HASHABLE = {"string", "int", "bigint", "date", "timestamp"}


def bloom_prefilter(
    rows: DataFrame, keys_df: DataFrame, count: int | None = None
) -> DataFrame:
    """Return all rows with a null-safe match in ``keys_df``, plus some false positives.

    The keys may be too large to broadcast, so a blocked Bloom filter is broadcast instead.
    ``keys_df`` is scanned twice, or once if its ``count`` is given. ``rows`` is not shuffled.
    """
    dtypes = dict(rows.dtypes)
    key_cols = [
        name
        for name, dtype in keys_df.dtypes
        if dtype in _HASHABLE and dtype == dtypes.get(name)
    ]
    if not key_cols:
        return rows
    count = keys_df.count() if count is None else count
    num_blocks = min(ceil((count + 1) / KEYS_PER_BLOCK), MAX_BLOCKS)
    key_hash = F.xxhash64(*key_cols).alias("_sieve_hash")
    word_cols = [f"_sieve_{i}" for i in range(8)]
    block_id = F.pmod("_sieve_hash", F.lit(num_blocks | 1))
    bit_offsets = (
        f"int(shiftright(_sieve_hash, {6 * i}) & 63)" for i in range(len(word_cols))
    )
    bit_masks = [F.expr(f"shiftleft(1L, {offset})") for offset in bit_offsets]

    hashes_df = (
        keys_df.select(key_hash).withColumn("_sieve", block_id).repartition("_sieve")
    )
    bloom_df = (
        hashes_df.groupBy("_sieve")
        .agg(*map(F.bit_or, bit_masks))
        .toDF("_sieve", *word_cols)
    )
    bit_checks = [
        F.col(word).bitwiseAND(mask) != 0 for word, mask in zip(word_cols, bit_masks)
    ]
    join_conditions = [block_id == F.col("_sieve"), *bit_checks]
    filtered_df = rows.select("*", key_hash).join(
        F.broadcast(bloom_df), join_conditions, "left_semi"
    )
    return filtered_df.drop("_sieve_hash")
