"""Salted joins for skewed data, where one key holds a large share of the rows.

Adaptive query execution splits a skewed join only when both sides come straight from a shuffle. It
cannot when one side is an aggregate on the join key or is cached, which is common here. Those joins
are salted: a hot key's rows are spread over many tasks, and its lookup rows are replicated to each.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    explode,
    grouping,
    lit,
    pmod,
    sequence,
    when,
)

from linklex.sizing import estimate_size_bytes, get_shuffle_partitions

# Keys and tables below these thresholds are too small to cause straggler tasks.
HOT_KEY_ROWS = 100_000
SMALL_TABLE_BYTES = 4 * 2**20

# Hot keys are detected from a sample, which only affects partitioning, never the join result.
PROBE_FRACTION = 0.01

SALT_COLUMN = "_salt"

# Salts are hash-partitioned, so use extra salts to keep each small enough that collisions are harmless.
_SALT_MULTIPLIER = 4


class SaltingPlan:
    """The number of salts for each value of the ``key`` column, estimated from ``rows``.

    ``partitions`` is the target partition count and defaults to the session's shuffle partitions.
    """

    def __init__(self, rows: DataFrame, key: str, partitions: int | None = None):
        partitions = partitions or get_shuffle_partitions(rows.sparkSession)
        hot_keys = _hot_keys_by_salt_count(rows, key, partitions)
        self.has_hot_values = bool(hot_keys)
        self._width = lit(1)
        for salt_count, values in hot_keys.items():
            self._width = when(col(key).isin(values), salt_count).otherwise(self._width)
        self.join_columns = [key, SALT_COLUMN] if hot_keys else [key]

    def is_hot(self) -> Column:
        """Return whether a row has a hot key, i.e. one with more than one salt."""
        return self._width > 1

    def deal(self, rows: DataFrame) -> DataFrame:
        """Salt each row by a hash of its content, so that task retries are deterministic."""
        if not self.has_hot_values:
            return rows
        return rows.withColumn(SALT_COLUMN, pmod(F.hash(*rows.columns), self._width))

    def copy(self, lookup: DataFrame) -> DataFrame:
        """Replicate the lookup rows of each hot key once per salt."""
        if not self.has_hot_values:
            return lookup
        return lookup.withColumn(
            SALT_COLUMN, explode(sequence(lit(0), self._width - 1))
        )

    def join(self, rows: DataFrame, lookup: DataFrame, how: str = "inner") -> DataFrame:
        """Salt ``rows``, replicate ``lookup``, and join the two."""
        return (
            self.deal(rows)
            .join(self.copy(lookup), self.join_columns, how)
            .drop(SALT_COLUMN)
        )


def salted_join(
    rows: DataFrame, lookup: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Join ``rows``, which may be skewed on ``key``, with a ``lookup`` that has few rows per key.

    ``how`` is ``inner`` or one of the left joins. ``rows`` is read twice, so it should be a scan
    or a materialized table. Duplicate rows get the same salt, so pre-aggregate them into counts.
    """
    return salted_multi_join(rows, {key: lookup}, how)


def salted_multi_join(
    rows: DataFrame, lookups: Mapping[str, DataFrame], how: str = "inner"
) -> DataFrame:
    """Like ``salted_join``, with one lookup table for each of several join keys."""
    joined = rows
    for key, lookup in lookups.items():
        joined = SaltingPlan(rows, key).join(joined, lookup, how)
    return joined


def _hot_keys_by_salt_count(
    rows: DataFrame, key: str, partitions: int
) -> dict[int, list]:
    """Return the hot values of ``key``, grouped by salt count (rounded up to a power of two).

    A value is hot if its rows exceed half of an average shuffle partition. There are therefore
    fewer than two hot values, and fewer than sixteen of their salts, per partition.
    """
    if estimate_size_bytes(rows) < SMALL_TABLE_BYTES:
        return {}
    half_partitions = 2 * partitions
    # The rollup adds the grand total, which sorts first.
    top_counts = (
        rows.select(key)
        .sample(PROBE_FRACTION, seed=0)
        .rollup(key)
        .agg(count(key).alias("_rows"), grouping(key).alias("_is_total"))
        .orderBy(desc("_is_total"), desc("_rows"))
        .take(half_partitions)
    )
    hot_keys = defaultdict(list)
    for row in top_counts[1:]:
        threshold = max(
            top_counts[0]["_rows"] / half_partitions, HOT_KEY_ROWS * PROBE_FRACTION
        )
        if row["_rows"] > threshold:
            min_salts = _SALT_MULTIPLIER * row["_rows"] / threshold
            hot_keys[2 ** math.ceil(math.log2(min_salts))].append(row[key])
    return hot_keys
