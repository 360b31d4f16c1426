"""Find items that co-occur in at least two lists, without a full self-join of each list.

The input is distinct ``list, item`` rows: the words of each title, or the targets of each source.
Results are exact; no list is truncated or dropped.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    array_size,
    ceil,
    col,
    collect_list,
    count,
    dense_rank,
    desc,
    explode,
    greatest,
    inline,
    least,
    lit,
    md5,
    pmod,
    sequence,
    size,
    sort_array,
    struct,
    to_json,
    zeroifnull,
)

from linklex.operators.parcels import apply_in_buckets, estimate_bucket_count
from linklex.operators.ranking import top_per_group
from linklex.operators.skew import salted_join, salted_multi_join
from linklex.operators.tiles import compare_in_tiles, intersection_sizes
from linklex.scratch import materialize
from linklex.sizing import choose_partition_count

# Target number of items per task when a list's self-join is split into tiles.
TILE_ITEMS = 256

# Lists longer than this are "large" and are never self-joined. Instead, each item gets a signature:
# the array of large lists that contain it, stored in the ``giants`` column.
GIANT_LIST_ITEMS = 5_000

# Approximate number of rows and columns in the matrices used to compare signatures.
MATRIX_SIDE = 2_048

# Approximate size of one candidate pair or membership row in a bucket.
_PROBE_BYTES = 32


def find_cooccurring_pairs(memberships: DataFrame) -> DataFrame:
    """Return pairs ``item_a < item_b`` with at least two lists in common, counted in ``shared``.

    Uses prefix filtering (Chaudhuri, Ganti and Kaushik, ICDE 2006). Two items with two lists in
    common share one that is the longest list of neither. Each item's longest list is therefore held
    out of the self-join, and one lookup per candidate corrects the count. The longest list overall
    yields no pairs, and every other list only pairs items that also appear in a longer list.

    Each candidate is shuffled once, to the bucket of the membership it looks up, and counted there.
    ``memberships`` is read several times, so it should be materialized.
    """
    entries = _prefix_filter_entries(memberships)
    # Of the two held-out lists, only the shorter can contain both items.
    longest_a = col("longest_a")
    longest_b = col("longest_b")
    candidates = (
        _join_within_lists(entries, entries)
        .filter(
            (longest_a < longest_b)
            | ((longest_a == longest_b) & (col("item_a") < col("item_b")))
        )
        .select(
            "longest_a.list", col("item_b").alias("item"), col("item_a").alias("asker")
        )
    )
    probes = candidates.unionByName(
        memberships.select("list", "item"), allowMissingColumns=True
    )
    max_probes = (
        entries.agg(F.sum("length")).first()[0] or 0
    ) // 2 + memberships.count()
    item_type = memberships.schema["item"].dataType.simpleString()
    pairs = apply_in_buckets(
        probes.withColumn("shared", lit(1)),
        struct("list", "item"),
        estimate_bucket_count(memberships.sparkSession, max_probes * _PROBE_BYTES),
        _resolve_probes,
        f"item {item_type}, asker {item_type}, shared BIGINT",
        combine=_sum_probe_counts,
    )
    ordered_pair = least("item", "asker").alias("item_a"), greatest(
        "item", "asker"
    ).alias("item_b")
    return pairs.select(*ordered_pair, "shared")


def top_partners(memberships: DataFrame, n: int) -> DataFrame:
    """Return each item's top ``n`` partners, ordered by ``shared`` and then partner, descending.

    The output is ``item, partner, shared, place``. With a large list, nearly every pair that also
    co-occurs elsewhere qualifies, although few can reach the top ``n``. In that case, partners are
    found by three strategies, according to the number of small lists they share. A strategy may
    undercount a pair that belongs to another, so the maximum count is the correct one.
    """
    memberships = materialize(memberships)
    large_lists = materialize(
        _list_lengths(memberships).filter(col("length") > GIANT_LIST_ITEMS)
    )
    if not large_lists.isEmpty():
        signatures = _collect_large_lists(salted_join(memberships, large_lists, "list"))
        small_memberships = materialize(
            salted_join(memberships, large_lists, "list", "left_anti")
        )
        partners = (
            _partners_via_multiple_small_lists(small_memberships, signatures)
            .unionByName(_partners_via_one_small_list(small_memberships, signatures, n))
            .unionByName(_partners_via_large_lists_only(signatures, n))
            .groupBy("item", "partner")
            .agg(F.max("shared").alias("shared"))
        )
    else:
        partners = _symmetrize_pairs(find_cooccurring_pairs(memberships))
    return top_per_group(partners, ["item"], ["shared", "partner"], n)


def _list_lengths(memberships: DataFrame) -> DataFrame:
    return memberships.groupBy("list").agg(count("*").alias("length"))


def _prefix_filter_entries(memberships: DataFrame) -> DataFrame:
    """Return memberships with their list's ``length``, excluding each item's ``longest`` list."""
    lengths = _list_lengths(memberships).filter(col("length") >= 2)
    entries = materialize(salted_join(memberships, lengths, "list"))
    longest = entries.groupBy("item").agg(
        F.max(struct("length", "list")).alias("longest")
    )
    with_longest = salted_join(entries, longest, "item")
    return materialize(with_longest.filter(col("list") != col("longest.list")))


def _join_within_lists(left: DataFrame, right: DataFrame) -> DataFrame:
    """Join entries on ``list``, splitting long lists across tasks by ``length`` to avoid skew.

    The other columns get the suffix ``_a`` on the left and ``_b`` on the right.
    """
    num_partitions = choose_partition_count(left)
    num_tiles = least(ceil(col("length") / TILE_ITEMS), lit(num_partitions))

    def assign_tiles(entries: DataFrame, tile: Column, suffix: str) -> DataFrame:
        value_cols = [
            name for name in entries.columns if name not in ("list", "length")
        ]
        suffixed_cols = [col(name).alias(name + suffix) for name in value_cols]
        return entries.select("list", tile.alias("tile"), *suffixed_cols)

    replicated_left = assign_tiles(left, explode(sequence(lit(0), num_tiles - 1)), "_a")
    salted_right = assign_tiles(right, pmod(F.hash("item"), num_tiles), "_b")
    return replicated_left.repartition(num_partitions, "list", "tile").join(
        salted_right, ["list", "tile"]
    )


def _sum_probe_counts(probes: pa.Table) -> pa.Table:
    grouped = probes.group_by(
        probes.drop_columns("shared").column_names, use_threads=False
    )
    return grouped.aggregate([("shared", "sum")]).rename_columns(
        {"shared_sum": "shared"}
    )


def _resolve_probes(probes: pa.Table) -> pa.Table:
    """Return pairs sharing at least two lists, including the held-out one.

    Rows with a null ``asker`` are memberships; the rest are candidate pairs.
    """
    is_pair = pc.field("asker").is_valid()
    join_keys = ["list", "item"]
    memberships = (
        probes.filter(~is_pair).drop_columns("asker").rename_columns({"shared": "held"})
    )
    pairs = _sum_probe_counts(probes.filter(is_pair)).join(
        memberships, join_keys, use_threads=False
    )
    shared = pc.add(pairs["shared"], pairs["held"].fill_null(0))
    pair_counts = pairs.select(["item", "asker"]).append_column("shared", shared)
    return pair_counts.filter(pc.field("shared") >= 2).combine_chunks()


def _symmetrize_pairs(pairs: DataFrame) -> DataFrame:
    forward = struct(col("item_a").alias("item"), col("item_b").alias("partner"))
    backward = struct(col("item_b").alias("item"), col("item_a").alias("partner"))
    return pairs.select(inline(array(forward, backward)), "shared")


def _collect_large_lists(large_memberships: DataFrame) -> DataFrame:
    """Return ``item, giants`` signatures: the large lists containing each item, shortest first."""
    signature = sort_array(collect_list(struct("length", "list")))["list"]
    return materialize(large_memberships.groupBy("item").agg(signature.alias("giants")))


def _count_shared_large_lists() -> Column:
    return zeroifnull(array_size(array_intersect("giants_a", "giants_b")))


def _partners_via_multiple_small_lists(
    small_memberships: DataFrame, signatures: DataFrame
) -> DataFrame:
    """Return all partners sharing at least two small lists, with large lists added to the count."""
    lookups = {
        f"item_{side}": signatures.toDF(f"item_{side}", f"giants_{side}")
        for side in "ab"
    }
    pairs = salted_multi_join(
        materialize(find_cooccurring_pairs(small_memberships)), lookups, "left"
    )
    return _symmetrize_pairs(
        pairs.withColumn("shared", col("shared") + _count_shared_large_lists())
    )


def _partners_via_one_small_list(
    small_memberships: DataFrame, signatures: DataFrame, n: int
) -> DataFrame:
    """Return the top partners by one small list plus large lists, pruned to ``n`` before the shuffle.

    Items in a list that have the same signature are interchangeable here, so only the ``n + 1``
    largest (one may be the item itself) can reach the top ``n``.
    """
    with_signatures = materialize(salted_join(small_memberships, signatures, "item"))
    entries = materialize(
        salted_join(with_signatures, _list_lengths(with_signatures), "list")
    )
    top_items = top_per_group(entries, ["list", "giants"], ["item"], n + 1)
    candidates = (
        _join_within_lists(entries, top_items)
        .select("item_a", "item_b", 1 + _count_shared_large_lists())
        .toDF("item", "partner", "shared")
        .filter((col("item") != col("partner")) & (col("shared") >= 2))
    )
    return _top_distinct_candidates(candidates, "item", n)


def _partners_via_large_lists_only(signatures: DataFrame, n: int) -> DataFrame:
    """Return the top partners by large lists alone, searching once per distinct signature.

    Searching the shortest large list gives a lower bound on the count needed to reach the top
    ``n``. A partner sharing that many of ``g`` large lists must be in one of the shortest
    ``g - count + 1``, so the second pass searches only those.
    """
    signatures = signatures.filter(size("giants") >= 2)
    top_items = materialize(top_per_group(signatures, ["giants"], ["item"], n + 1))
    representatives = top_items.filter(col("place") == 1).select(
        col("item").alias("kind"), "giants"
    )
    members = top_items.select("item", "giants", explode("giants").alias("list"))
    item_type = signatures.schema["item"].dataType.simpleString()

    def search_lists(seekers: DataFrame, lists: Column) -> DataFrame:
        seekers = seekers.select(
            "kind", "giants", "least", explode(lists).alias("list")
        )
        row_loads = (lit(1 / MATRIX_SIDE),) * 2
        score_tile = partial(_top_partners_in_tile, n + 1)
        schema = f"kind {item_type}, partner {item_type}, shared BIGINT"
        return compare_in_tiles(
            seekers, members, ["list"], row_loads, score_tile, schema
        )

    first_pass = search_lists(
        representatives.withColumn("least", lit(2)), F.slice("giants", 1, 1)
    )
    first_pass = materialize(
        top_per_group(first_pass, ["kind"], ["shared", "partner"], n + 1)
    )
    lower_bounds = first_pass.filter(col("place") == n + 1).select(
        "kind", col("shared").alias("least")
    )
    with_bounds = materialize(
        representatives.join(lower_bounds, "kind", "left").fillna({"least": 2})
    )
    second_pass = search_lists(
        with_bounds, F.slice("giants", 2, (size("giants") - col("least")).cast("int"))
    )
    top_candidates = _top_distinct_candidates(
        first_pass.drop("place").unionByName(second_pass), "kind", n + 1
    )
    join_key = md5(to_json("giants")).alias("key")
    return (
        salted_join(
            signatures.select("item", join_key),
            representatives.select("kind", join_key).join(top_candidates, "kind"),
            "key",
        )
        .filter(col("item") != col("partner"))
        .select("item", "partner", "shared")
    )


def _top_distinct_candidates(
    candidates: DataFrame, group_col: str, n: int
) -> DataFrame:
    """Return the top ``n`` candidates per ``group_col``, removing duplicate rows."""
    rank_window = Window.partitionBy(group_col).orderBy(desc("shared"), desc("partner"))
    ranked = candidates.withColumn("place", dense_rank().over(rank_window))
    return ranked.filter(col("place") <= n).drop("place").distinct()


def _top_partners_in_tile(n: int, seekers: pa.Table, members: pa.Table) -> pa.Table:
    """Return the top ``n`` members per ``seekers`` row that share ``least`` or more large lists."""
    members, num_members = members.sort_by("item"), len(members)
    sort_keys = intersection_sizes(
        seekers["giants"], members["giants"]
    ) * num_members + np.arange(num_members)
    shared, member_indices = np.divmod(
        np.partition(sort_keys, max(num_members - n, 0), axis=1)[:, -n:], num_members
    )
    meets_threshold = shared >= seekers["least"].to_numpy()[:, None]
    return pa.table(
        {
            "kind": seekers["kind"].take(np.nonzero(meets_threshold)[0]),
            "partner": members["item"].take(member_indices[meets_threshold]),
            "shared": shared[meets_threshold],
        }
    )
