"""Count each language's frequent terms by source, in two passes over the texts.

The first pass computes the exact vocabulary, which is broadcast as a perfect hash table. The second
pass accumulates counts in a dense array with one slot per term. This avoids shuffling rare terms by
source, and frequent terms are shuffled as integer ids. If the vocabulary is too large to broadcast,
only the most frequent terms are hashed and the rest are counted with a join.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import groupby, pairwise
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    coalesce,
    col,
    concat_ws,
    count,
    floor,
    inline,
    lit,
    log2,
    monotonically_increasing_id,
    octet_length,
    posexplode,
)

from linklex.llm import perfect_hash
from linklex.llm.perfect_hash import PerfectHash
from linklex.llm.terms import LETTERS, count_terms, split_terms
from linklex.llm.workers import Batches, to_list_array, map_batches, text_slices
from linklex.scratch import materialize

# Separator for the composite (term, lang) key. It never occurs inside a term.
_SEPARATOR = " "

_PARTIAL_COUNTS_SCHEMA = "lang string, source string, slot array<bigint>, key array<string>, count array<bigint>"


class TermCounts(NamedTuple):
    """Materialized ``vocabulary`` (``slot, lang, term, occurrences``) and ``counts``
    (``lang, source, slot, count``) DataFrames. Zero counts are omitted."""

    vocabulary: DataFrame
    counts: DataFrame


def count_frequent_terms(
    texts_df: DataFrame, min_documents: int, broadcast_bytes: int
) -> TermCounts:
    """Count the terms that occur in at least ``min_documents`` documents of a language.

    ``texts_df`` has columns ``lang, source, text``, where ``lang`` and ``source`` must be non-null.
    The broadcast hash table is limited to ``broadcast_bytes``.
    """
    frequent_terms_df = materialize(
        count_terms(texts_df.select(col("lang").alias("scope"), "text"), LETTERS)
        .filter(col("documents") >= min_documents)
        .withColumnRenamed("scope", "lang")
        .withColumn("key", concat_ws(_SEPARATOR, "term", "lang"))
        .withColumn("tier", floor(4 * log2("documents")))
        .withColumn("spare_slot", -1 - monotonically_increasing_id())
    )
    min_tier, n_hashed_terms, has_overflow = _plan_broadcast_vocabulary(
        frequent_terms_df, broadcast_bytes
    )
    shard_count = 1 + n_hashed_terms // perfect_hash.KEYS_PER_SHARD
    hashed_terms_df = frequent_terms_df.filter(col("tier") >= min_tier)
    shards_df = materialize(perfect_hash.build_shards(hashed_terms_df, shard_count))
    hash_table = PerfectHash(shards_df.toArrow(), shard_count)

    partial_counts_df = _count_terms_per_partition(
        texts_df, hash_table, keep_misses=has_overflow
    )
    if has_overflow:
        partial_counts_df = materialize(partial_counts_df)
    exploded_df = partial_counts_df.select(
        "lang", "source", inline(arrays_zip("slot", "key", "count"))
    )
    if has_overflow:
        overflow_df = frequent_terms_df.filter(col("tier") < min_tier).select(
            "key", "spare_slot"
        )
        overflow_counts_df = exploded_df.drop("slot").join(
            overflow_df.toDF("key", "slot"), "key"
        )
        exploded_df = exploded_df.dropna(subset="slot").unionByName(overflow_counts_df)
    counts_df = exploded_df.groupBy("lang", "source", "slot").agg(
        F.sum("count").alias("count")
    )

    shard_keys_df = shards_df.select("shard", posexplode("keys").alias("place", "key"))
    slot = lit(hash_table.first_slots.tolist())[col("shard")] + col("place")
    vocabulary_df = frequent_terms_df.join(
        shard_keys_df.select("key", slot.alias("slot")), "key", "left"
    ).select(
        coalesce("slot", "spare_slot").alias("slot"), "lang", "term", "occurrences"
    )
    return TermCounts(materialize(vocabulary_df), materialize(counts_df))


def _plan_broadcast_vocabulary(
    terms_df: DataFrame, broadcast_bytes: int
) -> tuple[int, int, bool]:
    """Return the lowest frequency tier to hash, the hashed term count and an overflow flag."""
    size_bytes = F.sum(octet_length("key") + perfect_hash.OVERHEAD_BYTES)
    n_hashed_terms = 0
    for tier, n_terms, tier_bytes in sorted(
        terms_df.groupBy("tier").agg(count("*"), size_bytes).collect()
    )[::-1]:
        if (broadcast_bytes := broadcast_bytes - tier_bytes) < 0:
            return tier + 1, n_hashed_terms, True
        n_hashed_terms += n_terms
    return 0, n_hashed_terms, False


def _count_terms_per_partition(
    texts_df: DataFrame, hash_table: PerfectHash, keep_misses: bool
) -> DataFrame:
    """Return partial term counts for each partition and ``(lang, source)`` group.

    Hashed terms are counted by ``slot``. If ``keep_misses`` is set, the rest are counted by ``key``.
    """
    broadcast_table = texts_df.sparkSession.sparkContext.broadcast(hash_table)

    def count_group(
        group: tuple[str, str], chunks: Iterable[pa.Array], slot_counts: np.ndarray
    ) -> Batches:
        updated_slots = []
        for chunk in chunks:
            terms = split_terms(chunk, LETTERS)
            keys = pc.binary_join_element_wise(terms.vocabulary, group[0], _SEPARATOR)
            slots = broadcast_table.value.find(keys)
            counts = np.bincount(terms.ids, minlength=len(keys))
            is_miss, hit_slots = slots < 0, slots[slots >= 0]
            updated_slots.append(hit_slots[slot_counts[hit_slots] == 0])
            slot_counts[hit_slots] += counts[~is_miss]
            if keep_misses:
                yield _build_counts_batch(
                    group, counts[is_miss], keys=keys.filter(is_miss)
                )
        slots = np.concatenate(updated_slots)
        yield _build_counts_batch(group, slot_counts[slots], slots=slots)
        slot_counts[slots] = 0

    def count_partition(batches: Batches) -> Batches:
        # Rows are sorted by group, so a single buffer can be reused for all groups.
        slot_counts = np.zeros(len(broadcast_table.value), np.int64)
        for group, group_slices in groupby(_iter_group_slices(batches), itemgetter(0)):
            yield from count_group(group, map(itemgetter(1), group_slices), slot_counts)

    return map_batches(
        texts_df.sortWithinPartitions("lang", "source"),
        count_partition,
        _PARTIAL_COUNTS_SCHEMA,
    )


def _iter_group_slices(batches: Batches) -> Iterator[tuple[tuple[str, str], pa.Array]]:
    """Yield ``((lang, source), texts)`` slices that never cross a group boundary."""
    for batch in batches:
        langs, sources = batch["lang"], batch["source"]
        is_boundary = pc.or_(
            *(pc.not_equal(column[1:], column[:-1]) for column in (langs, sources))
        )
        for start, end in pairwise(
            [0, *(np.flatnonzero(is_boundary) + 1).tolist(), len(batch)]
        ):
            texts = batch["text"][start:end]
            for row_slice in text_slices(texts):
                yield (langs[start].as_py(), sources[start].as_py()), texts[row_slice]


def _build_counts_batch(
    group: tuple[str, str], counts: np.ndarray, slots=(), keys=()
) -> pa.RecordBatch:
    return pa.record_batch(
        {
            "lang": [group[0]],
            "source": [group[1]],
            "slot": to_list_array(pa.array(slots, pa.int64()), [len(slots)]),
            "key": to_list_array(pa.array(keys, pa.string()), [len(keys)]),
            "count": to_list_array(counts, [len(counts)]),
        }
    )
