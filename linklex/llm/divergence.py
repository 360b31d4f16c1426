"""Per-language audit of the divergence in term distributions between the sources of a corpus.

Term shares (relative frequencies) are integers in parts per billion. The metric is the triangular
discrimination, (p - q)^2 / (p + q), rounded down. All arithmetic is on integers, so results do not
depend on summation order.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    collect_list,
    desc,
    explode,
    floor,
    lit,
    pmod,
    row_number,
    sequence,
    struct,
    try_multiply,
    when,
    xxhash64,
)

from linklex.llm.recount import count_frequent_terms
from linklex.llm.workers import sanitize_utf8
from linklex.operators.tiles import compare_in_tiles
from linklex.scratch import materialize

SHARE_UNITS = 1_000_000_000
SMOOTHING = 2

# Approximate size of a comparison tile: the number of sources on each side and the number of terms.
TILE_SOURCES = 32
TILE_TERMS = 2**14

_GROUP_COLUMNS = ["lang", "source"]


def audit_sources(
    docs_df: DataFrame,
    min_documents: int = 10,
    top_terms: int = 10,
    broadcast_bytes: int = 2**26,
) -> DataFrame:
    """Compare each ``(lang, source)`` group of ``text`` rows with the others in its language.

    A language's vocabulary is the V terms that occur in at least ``min_documents`` of its rows. In
    a group or language with N occurrences of those terms, a term's smoothed share is
    1 + 10^9 * (count + 2) // (N + 2V). The result has the columns ``lang, source, part, item,
    value, rank``, where ``part`` is one of:

    - ``pair``: the divergence from another source in the language, over the whole vocabulary.
    - ``term``: one of the group's ``top_terms`` most overrepresented terms relative to its
      language. Only terms that occur in the group qualify.

    Ranks start at 1 and follow descending value, with ties broken by item in ascending byte order.
    At most ``broadcast_bytes`` of the vocabulary are broadcast; this does not affect the result.

    A null text, language or source is treated as an empty string. Texts are read in full, and rows
    are not deduplicated. A group with no terms is still compared, and all divergences are 0 in a
    language with an empty vocabulary. Other columns are ignored, and empty input returns no rows.
    """
    cleaned_cols = (
        coalesce(sanitize_utf8(name), lit("")).alias(name)
        for name in [*_GROUP_COLUMNS, "text"]
    )
    texts_df = docs_df.select(*cleaned_cols)
    vocabulary_df, counts_df = count_frequent_terms(
        texts_df, min_documents, broadcast_bytes
    )
    lang_stats_df = materialize(
        vocabulary_df.groupBy("lang").agg(
            F.count("*").alias("terms"), F.sum("occurrences").alias("lang_total")
        )
    )
    totals_df = counts_df.groupBy(_GROUP_COLUMNS).agg(F.sum("count").alias("total"))
    groups_df = (
        texts_df.select(_GROUP_COLUMNS)
        .distinct()
        .join(totals_df, _GROUP_COLUMNS, "left")
    )
    groups_df = materialize(groups_df.join(lang_stats_df, "lang", "left").fillna(0))
    shares_df = counts_df.join(groups_df, _GROUP_COLUMNS).withColumn(
        "share", _smoothed_share(col("count"), "total")
    )

    pairs_df = _rank_within_group(_pairwise_divergences(shares_df, groups_df), "pair")
    terms_df = _rank_within_group(_overused_terms(shares_df, vocabulary_df), "term")
    return pairs_df.union(terms_df.filter(col("rank") <= top_terms))


def _smoothed_share(count: Column, total_col: str) -> Column:
    """Compute the smoothed share of a count, falling back to decimals on 64-bit overflow."""
    numerator = count + SMOOTHING
    denominator = col(total_col) + SMOOTHING * col("terms")
    products = (
        try_multiply(numerator.cast(dtype), lit(SHARE_UNITS))
        for dtype in ("long", "dec(20)")
    )
    return 1 + coalesce(
        *(call_function("div", product, denominator) for product in products)
    )


def _rank_within_group(df: DataFrame, part: str) -> DataFrame:
    rank = row_number().over(
        Window.partitionBy(_GROUP_COLUMNS).orderBy(desc("value"), "item")
    )
    return df.select(
        *_GROUP_COLUMNS, lit(part).alias("part"), "item", "value", rank.alias("rank")
    )


def _overused_terms(shares_df: DataFrame, vocabulary_df: DataFrame) -> DataFrame:
    group_share = col("share")
    lang_share = col("usual")
    divergence = call_function(
        "div",
        (group_share - lang_share) * (group_share - lang_share),
        group_share + lang_share,
    )
    return (
        # Use a sort-merge join rather than a broadcast: the vocabulary grows with the corpus and
        # is far larger in memory than on disk.
        shares_df.join(vocabulary_df.drop("lang").hint("merge"), "slot")
        .withColumn("usual", _smoothed_share(col("occurrences"), "lang_total"))
        .filter(group_share > lang_share)
        .select(*_GROUP_COLUMNS, col("term").alias("item"), divergence.alias("value"))
    )


def _pairwise_divergences(shares_df: DataFrame, groups_df: DataFrame) -> DataFrame:
    """Compute each group's divergence from every other source (``item``) in its language.

    Terms are hashed into blocks, and the per-block divergences are summed.
    """
    n_blocks = 1 + floor(col("terms") / TILE_TERMS)
    block = pmod(xxhash64("slot"), n_blocks).alias("block")
    entry = struct("slot", "share")
    block_shares_df = shares_df.groupBy(*_GROUP_COLUMNS, block).agg(
        collect_list(entry).alias("held")
    )
    absent_share = when(col("terms") > 0, _smoothed_share(lit(0), "total")).otherwise(1)
    all_blocks = explode(sequence(lit(0), n_blocks - 1)).alias("block")
    profiles_df = materialize(
        groups_df.select(
            *_GROUP_COLUMNS, "terms", absent_share.alias("absent_share"), all_blocks
        ).join(block_shares_df.hint("merge"), [*_GROUP_COLUMNS, "block"], "left")
    )
    row_weight = lit(1 / TILE_SOURCES)
    schema = "lang string, source string, item string, value bigint"
    partials_df = compare_in_tiles(
        profiles_df,
        profiles_df,
        ["lang", "block"],
        (row_weight, row_weight),
        _compute_block_divergence,
        schema,
    )
    cross_source_df = partials_df.filter(col("source") != col("item"))
    return cross_source_df.groupBy(*_GROUP_COLUMNS, "item").agg(
        F.sum("value").alias("value")
    )


def _compute_block_divergence(left: pa.Table, right: pa.Table) -> pa.Table:
    """Compute one block's contribution to the divergence of each left and right source pair.

    Block 0 adds a baseline that treats every vocabulary term as absent from both sources. Each
    block then corrects it for the terms present in its tile, so the cost scales with the number of
    nonzero counts.
    """
    combined = pa.concat_tables(
        [left, right.select(left.column_names).cast(left.schema)]
    )
    sparse_shares = combined["held"].combine_chunks()
    absent_shares = combined["absent_share"].to_numpy()
    slots, columns = np.unique(
        sparse_shares.flatten().field("slot").to_numpy(), return_inverse=True
    )
    shares = np.repeat(absent_shares[:, None], len(slots), axis=1)
    shares[pc.list_parent_indices(sparse_shares).to_numpy(), columns] = (
        sparse_shares.flatten().field("share")
    )

    n_baseline_terms = left["terms"][0].as_py() if left["block"][0].as_py() == 0 else 0
    right_rows = slice(len(left), None)
    divergences = [
        _triangular_discrimination(shares[row], shares[right_rows]).sum(axis=1)
        + (n_baseline_terms - len(slots))
        * _triangular_discrimination(absent_shares[row], absent_shares[right_rows])
        for row in range(len(left))
    ]
    left_indices, right_indices = np.divmod(
        np.arange(len(left) * len(right)), len(right)
    )
    pairs = (
        left.select(_GROUP_COLUMNS)
        .take(left_indices)
        .append_column("item", right["source"].take(right_indices))
    )
    return pairs.append_column("value", pa.array(np.concatenate(divergences)))


def _triangular_discrimination(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) ** 2 // (p + q)
