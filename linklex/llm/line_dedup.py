"""Remove blocks of text that already appear in an earlier document.

Blocks of whole lines are found by pairwise alignment. The same full texts are also searched at the
word level for passages that were pasted into a line or wrapped differently. Both kinds of match are
removed from the later document in one pass, so removing one cannot mask part of the other.
"""

from __future__ import annotations

from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    ceil,
    col,
    collect_set,
    count,
    explode,
    flatten,
    greatest,
    inline,
    least,
    lit,
    octet_length,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from linklex.functions.evaluation import prevent_filter_pushdown
from linklex.llm import passages
from linklex.llm.line_blocks import (
    DOCUMENT,
    find_repeated_blocks,
    find_shared_parts,
    text_version_hash,
    with_text_versions,
)
from linklex.llm.sieve import split_by_bloom_filter
from linklex.llm.workers import Batches, map_batches
from linklex.operators.skew import salted_join
from linklex.scratch import materialize

# Shingle size, in words, for near-duplicate detection.
_COPY_SHINGLE_WORDS = 5

# A document's near-duplicate candidates are compared with it in chunks of about this size.
_COPY_CHUNK_BYTES = 2**18


def remove_repeated_blocks(
    docs: DataFrame,
    drop_emptied: bool = False,
    passage_words: int | None = 50,
    copy_percent: int | None = None,
    **limits: int,
) -> DataFrame:
    """Remove the blocks found by ``find_repeated_blocks`` from ``text``, preserving other columns.

    Any other run of at least ``passage_words`` words that appears in an earlier document is also
    removed, ignoring whitespace differences. Pass ``None`` to match whole lines only.

    For a near-duplicate, this would leave fragments around its edits. If ``copy_percent`` is set,
    each document is compared with the earlier document it has the most matches with. Its entire
    text is removed if each has at least that percentage of its five-word shingles in the other.

    A block is kept in the document with the smallest id. With ``drop_emptied``, rows left with only
    whitespace after a removal are dropped. Texts are never truncated. Rows with a null id or a null
    or empty text pass through unchanged. Rows with the same id are not compared with each other, so
    duplicate rows get identical results. An empty input returns no rows.
    """
    if passage_words is not None and passage_words < 1:
        raise ValueError("passage_words must be positive or None")
    matches = find_repeated_blocks(docs, **limits).select(
        *DOCUMENT,
        "earlier_id",
        array("first_line", "last_line").alias("lines"),
        lit(None).cast("array<bigint>").alias("windows"),
    )
    if passage_words is not None:
        matches = matches.unionByName(
            _find_repeated_windows(docs, passage_words), allowMissingColumns=True
        )
    if copy_percent is not None:
        matches = materialize(matches)
        near_duplicates = _find_near_copies(
            with_text_versions(docs), matches, copy_percent
        )
        matches = matches.unionByName(near_duplicates, allowMissingColumns=True)
    candidates, unmatched = _split_and_join_matches(
        docs, matches.drop("earlier_id"), "left"
    )
    text = col("row.text")
    has_match = col("lines").isNotNull()
    deduped_text = passages.remove_repeated_ranges(
        "row.text", "lines", "windows", passage_words
    )
    new_text = when(has_match, deduped_text).otherwise(text)
    candidates = candidates.withColumn(
        "row", prevent_filter_pushdown(col("row").withField("text", new_text))
    )
    if drop_emptied:
        candidates = candidates.filter(~has_match | text.rlike(r"\S"))
    return candidates.select("row.*").union(unmatched.select("row.*"))


def _split_and_join_matches(
    docs: DataFrame, matches: DataFrame, how: str
) -> tuple[DataFrame, DataFrame]:
    """Split ``docs`` into candidate rows, joined with their aggregated ``matches``, and the rest.

    Input columns are nested in the ``row`` struct to avoid name collisions with helper columns.
    """
    range_arrays = (
        flatten(collect_set(name)).alias(name)
        for name in matches.drop(*DOCUMENT).columns
    )
    matches_by_doc = materialize(matches.groupBy(DOCUMENT).agg(*range_arrays))
    candidates, unmatched = split_by_bloom_filter(
        docs.select("doc_id", struct("*").alias("row")), matches_by_doc
    )
    candidates = candidates.withColumn("version", text_version_hash(col("row.text")))
    # Force a sort-merge join: the arrays compress too well for on-disk size to justify a broadcast.
    return candidates.join(matches_by_doc.hint("merge"), DOCUMENT, how), unmatched


def _find_repeated_windows(docs: DataFrame, width: int) -> DataFrame:
    """Find ranges of ``width``-word ``windows`` that also occur in a document with a smaller id.

    Identical windows share an anchor. If all ranges for an anchor have the same content, the later
    ones match in full. Otherwise, each window in those ranges is looked up by its own hash.
    """
    window_ranges = materialize(
        with_text_versions(docs).select(
            *DOCUMENT, inline(passages.hashed_window_ranges("text", width))
        )
    )
    is_identical = (F.min("content") == F.max("content")).alias("is_alike")
    earlier_id = col("first_holder").alias("earlier_id")
    is_repeat = col("first_holder") < col("doc_id")
    shared = materialize(
        find_shared_parts(window_ranges, is_identical)
        .filter(is_repeat | ~col("is_alike"))
        .select(
            *DOCUMENT, "is_alike", earlier_id, array("first", "last").alias("windows")
        )
    )
    identical, differing = (
        shared.filter(c).drop("is_alike") for c in ("is_alike", "NOT is_alike")
    )
    texts = _split_and_join_matches(
        docs.select("doc_id", "text"), differing.drop("earlier_id"), "inner"
    )[0]
    window_hashes = inline(passages.hashed_windows("row.text", "windows", width))
    windows = materialize(
        texts.select(col("doc_id").cast("bigint"), "version", window_hashes)
    )
    repeated = find_shared_parts(windows).filter(is_repeat)
    return identical.union(
        repeated.select(*DOCUMENT, earlier_id, array("place", "place"))
    )


def _find_near_copies(texts: DataFrame, matches: DataFrame, percent: int) -> DataFrame:
    """Return the full ``lines`` range of each document that is a near-duplicate of its best match.

    Only documents of similar size are paired, so a long text is not shuffled to every document
    that quotes it.
    """
    sizes = materialize(
        texts.groupBy(DOCUMENT).agg(F.max(octet_length("text")).alias("size"))
    )
    match_counts = (
        matches.groupBy(*DOCUMENT, "earlier_id").count().join(sizes, DOCUMENT)
    )
    earlier_sizes = sizes.toDF("earlier_id", "earlier_version", "earlier_size")
    best_match_id = F.min(struct(-col("count"), "earlier_id"))["earlier_id"].alias(
        "earlier_id"
    )
    is_exact_duplicate = bool_or(col("version") == col("earlier_version")).alias(
        "is_same"
    )
    pairs = materialize(
        salted_join(materialize(match_counts), earlier_sizes, "earlier_id")
        .filter(2 * least("size", "earlier_size") >= greatest("size", "earlier_size"))
        .groupBy(*DOCUMENT, "size")
        .agg(best_match_id, is_exact_duplicate)
        # Exact duplicates are already emptied by regular block and passage removal.
        .filter(~col("is_same"))
    )
    num_salts = least(ceil(F.sum("size") / _COPY_CHUNK_BYTES), count("*")).alias(
        "portions"
    )
    salt_counts = materialize(pairs.groupBy("earlier_id").agg(num_salts))
    salt = pmod(xxhash64(*DOCUMENT), "portions").alias("portion")
    salted_pairs = salted_join(pairs, salt_counts, "earlier_id").select(
        *DOCUMENT, "earlier_id", salt
    )
    later = split_by_bloom_filter(texts, pairs)[0].join(
        materialize(salted_pairs), DOCUMENT
    )

    salt_counts = salt_counts.withColumnRenamed("earlier_id", "doc_id")
    earlier = (
        split_by_bloom_filter(texts, salt_counts)[0]
        .join(salt_counts, "doc_id")
        .distinct()
    )
    all_salts = explode(sequence(lit(0), col("portions") - 1))
    earlier = earlier.select("doc_id", all_salts, "text")
    earlier = earlier.toDF("earlier_id", "portion", "earlier_text").hint("merge")
    text_pairs = later.join(earlier, ["earlier_id", "portion"])
    schema = "doc_id bigint, version bigint, lines array<bigint>"
    return map_batches(
        text_pairs, partial(_verify_near_copies, percent=percent), schema
    )


def _verify_near_copies(batches: Batches, percent: int) -> Batches:
    def build_shingles(text: bytes) -> set[tuple[bytes, ...]]:
        words = text.lower().split()
        return set(zip(*(words[n:] for n in range(_COPY_SHINGLE_WORDS)))) or {
            tuple(words)
        }

    def is_near_duplicate(text: bytes, earlier_text: bytes) -> bool:
        shingles = build_shingles(text)
        earlier_shingles = build_shingles(earlier_text)
        return 100 * len(shingles & earlier_shingles) >= percent * max(
            len(shingles), len(earlier_shingles)
        )

    for batch in batches:
        columns = (
            batch[name].cast(pa.binary()).fill_null(b"")
            for name in ("text", "earlier_text")
        )
        texts, earlier_texts = (column.to_pylist() for column in columns)
        line_ranges = pa.array(
            [[0, text.count(b"\n")] for text in texts], pa.list_(pa.int64())
        )
        removals = batch.select(DOCUMENT).append_column("lines", line_ranges)
        yield removals.filter(
            pa.array(map(is_near_duplicate, texts, earlier_texts), pa.bool_())
        )
