"""Bloom filter pre-filtering that keeps non-matching documents out of a join's shuffle."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    pmod,
    xxhash64,
    zeroifnull,
)

# Maximum number of 64-bit words in the bitmap. It is independent of the input size, so the bitmap
# is safe to broadcast.
BITMAP_WORDS = 2**21


def split_by_bloom_filter(
    rows: DataFrame, keys_df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into possible matches and definite non-matches of ``keys_df`` on ``doc_id``.

    Ids are hashed into a fixed-size bitmap. The first DataFrame contains every matching row, plus
    false positives at a rate equal to the bitmap's fill ratio: 7% with ten million ids, and nearly
    100% with a billion. It must therefore be followed by an exact join, so the bitmap size affects
    only the cost of that join, not its result.
    """
    word_index = pmod(xxhash64(col("doc_id").cast("bigint")), lit(BITMAP_WORDS))
    bit_index = pmod(F.hash(col("doc_id").cast("bigint")), lit(64))
    bit_mask = call_function("shiftleft", lit(1).cast("bigint"), bit_index)
    bitmap = keys_df.groupBy(word_index.alias("_word")).agg(
        bit_or(bit_mask).alias("_bits")
    )
    joined_df = rows.withColumn("_word", word_index).join(
        broadcast(bitmap), "_word", "left"
    )
    may_match = col("doc_id").isNotNull() & (
        zeroifnull("_bits").bitwiseAND(bit_mask) != 0
    )
    return joined_df.filter(may_match).select(*rows.columns), joined_df.filter(
        ~may_match
    ).select(*rows.columns)
