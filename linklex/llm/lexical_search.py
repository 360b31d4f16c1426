"""Exact BM25 top-k search using bit-sliced Bloom signatures.

1. Store the signatures of all documents, along with exact corpus term statistics.
2. For each query, compute an upper bound on every document's score as a weighted sum of bitmaps.
3. Score the documents with the highest upper bounds from their text. This gives a threshold that
   the k-th best result is guaranteed to reach.
4. Rescore every document whose upper bound reaches the threshold, with no cap on candidates.

No posting lists are built, so frequent terms do not become hot keys. All scores are integers.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    collect_set,
    desc,
    explode,
    floor,
    lit,
    log,
    octet_length,
    row_number,
    struct,
)

from linklex.llm.sieve import split_by_bloom_filter
from linklex.llm.signatures import (
    SignatureBlock,
    hash_term_levels,
    read_blocks,
    build_signature_blocks,
)
from linklex.llm.terms import (
    LETTERS_AND_DIGITS,
    Postings,
    count_terms,
    split_terms,
    term_array,
)
from linklex.llm.words import hash_strings
from linklex.llm.workers import Batches, map_batches, text_slices, sanitize_utf8
from linklex.operators.ranking import validate_top_n, sum_preceding
from linklex.scratch import materialize

# Number of seed documents scored per top-k slot to establish the score threshold.
SEEDS_PER_PLACE = 3

# Number of query terms processed at a time, which limits matrix sizes for very long queries.
_TERMS_PER_STEP = 256

# Per-term memory overhead in a task: the term's offset, weight and signature entries.
_TERM_OVERHEAD_BYTES = 48

_HITS = "query bigint, doc_id bigint, score bigint"


@dataclass(frozen=True)
class BM25Scorer:
    """BM25 with k1 = 0.8 and b = 0.75. ``documents`` and ``terms`` are corpus-wide totals."""

    documents: int
    terms: int

    def length_factors(self, lengths: np.ndarray) -> np.ndarray:
        """Return each document's length normalization factor, scaled by 100."""
        scaled = [
            75 * length * self.documents // self.terms for length in lengths.tolist()
        ]
        return 25 + np.array(scaled, np.int64)

    @staticmethod
    def saturation(counts: np.ndarray, length_factors: np.ndarray) -> np.ndarray:
        """Return the term frequency saturation, scaled by 1e6. Non-decreasing in ``counts``."""
        return 1_000_000_000 * counts // (1000 * counts + 8 * length_factors)


class SignatureIndex:
    """A signature index over ``doc_id, text`` rows, materialized once and reused across searches.

    Texts are not truncated. Rows with a null id or a null or empty text are excluded. Duplicate
    rows all count towards the statistics, but each id is ranked once, by its highest-scoring row.
    Other columns are ignored.
    """

    def __init__(self, docs: DataFrame):
        texts = docs.select(
            col("doc_id").cast("bigint"), sanitize_utf8("text").alias("text")
        )
        self._texts = texts.filter(col("doc_id").isNotNull())
        self._blocks = materialize(
            build_signature_blocks(self._texts, LETTERS_AND_DIGITS)
        )
        lengths = self._blocks.select(explode("lengths").alias("length"))
        self._scoring = BM25Scorer(*lengths.agg(F.count("*"), F.sum("length")).first())

    def search(
        self, queries: DataFrame, k: int = 10, broadcast_bytes: int = 2**23
    ) -> DataFrame:
        """Return the top ``k`` documents per query as ``item_id, rank, doc_id, score``.

        ``queries`` has columns ``item_id, text``. Only positive scores are returned, and ties go
        to the smaller id. Repeated query terms count once per occurrence. Duplicate rows are
        dropped, and different texts with the same id (including null) are merged into one item.
        An item with no indexed terms yields no rows, as does an empty table on either side.

        Items are broadcast in batches of at most ``broadcast_bytes`` plus one item. The batch size
        does not affect the result.
        """
        validate_top_n(k)
        items = self._weighted_items(queries, broadcast_bytes)
        template = items.select(
            "item_id", *(lit(0).cast(t) for t in ("int", "long", "long"))
        )
        results = [template.limit(0).toDF("item_id", "rank", "doc_id", "score")]
        for (batch_id,) in items.select("batch").distinct().collect() if k else []:
            batch_items = items.filter(col("batch") == batch_id)
            top_hits = self._search_batch(
                _QueryBatch(batch_items.drop("item_id").toArrow(), self._scoring), k
            )
            results.append(
                top_hits.join(batch_items, "query").select(results[0].columns)
            )
        return reduce(DataFrame.union, results)

    def _weighted_items(self, queries: DataFrame, broadcast_bytes: int) -> DataFrame:
        """Return each ``item_id`` with its weighted ``terms``, a ``query`` id and a ``batch``."""
        terms = explode(term_array(sanitize_utf8("text"), LETTERS_AND_DIGITS)).alias(
            "term"
        )
        query_terms = (
            queries.select("item_id", "text").distinct().select("item_id", terms)
        )
        query_terms = materialize(query_terms.groupBy("item_id", "term").count())
        corpus = self._texts.select(lit("").alias("scope"), "text")
        term_stats = count_terms(corpus, LETTERS_AND_DIGITS).join(
            query_terms, "term", "left_semi"
        )
        idf = log((2 * self._scoring.documents + 2) / (2 * col("documents") + 1))
        size = F.sum(octet_length("term") + _TERM_OVERHEAD_BYTES).alias("size")
        items = (
            query_terms.join(materialize(term_stats), "term")
            .withColumn("weight", col("count") * floor(1000 * idf))
            .filter(col("weight") > 0)
            .groupBy("item_id")
            .agg(collect_list(struct("term", "weight")).alias("terms"), size)
        )
        # An item's cumulative byte offset serves as its unique id and determines its batch.
        with_offsets = sum_preceding(items, "query", col("size"), ["item_id"])
        return materialize(
            with_offsets.withColumn("batch", floor(col("query") / broadcast_bytes))
        )

    def _search_batch(self, queries: _QueryBatch, k: int) -> DataFrame:
        queries_bc = self._blocks.sparkSession.sparkContext.broadcast(queries)
        seeds = _top_upper_bounds(self._blocks, queries_bc, SEEDS_PER_PLACE * k)
        kth_hits = _top_k_hits(_rescore(self._texts, seeds, queries_bc), k).filter(
            col("rank") == k
        )
        thresholds = dict(kth_hits.select("query", "score").collect())
        candidates = _bounds_above_threshold(self._blocks, queries_bc, thresholds)
        top_hits = materialize(
            _top_k_hits(_rescore(self._texts, candidates, queries_bc), k)
        )
        queries_bc.unpersist()
        return top_hits


class _QueryBatch:
    """A batch of weighted queries that is broadcast to executors."""

    def __init__(self, items: pa.Table, scorer: BM25Scorer):
        term_lists = items["terms"].combine_chunks()
        offsets = term_lists.offsets.to_pylist()
        self._extents = dict(zip(items["query"].to_pylist(), pairwise(offsets)))
        self._terms = term_lists.values.field("term")
        self._weights = term_lists.values.field("weight").to_numpy()
        self._entries = hash_term_levels(hash_strings(self._terms))
        self._scoring = scorer

    def bounds(self, block: SignatureBlock) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each query id with the score upper bound of every document in ``block``."""
        factors = self._scoring.length_factors(block.lengths)
        gains = np.diff(
            self._scoring.saturation(block.ceilings(), factors), axis=0, prepend=0
        )
        # float64 represents these integers exactly and is faster to multiply.
        weights = self._weights.astype(np.float64)
        for query in self._extents:
            sums = sum(
                np.tensordot(weights[chunk], block.may_hold(self._entries[chunk]), 1)
                for chunk in self._steps(query)
            )
            yield query, (sums.astype(np.int64) * gains).sum(axis=0)

    def scores(self, docs: pa.RecordBatch) -> Batches:
        """Yield the exact score of each ``doc_id, text`` row for each of its ``queries``."""
        terms = split_terms(docs["text"], LETTERS_AND_DIGITS)
        postings = Postings.of(terms)
        oov_id = len(terms.vocabulary)
        posting_keys = np.append(
            postings.owners * (oov_id + 1) + postings.ids, np.iinfo(np.int64).max
        )
        counts = np.append(postings.counts, 0)
        term_ids = (
            pc.index_in(self._terms, terms.vocabulary).fill_null(oov_id).to_numpy()
        )
        factors = self._scoring.length_factors(terms.counts)

        pairs = {
            "query": docs["queries"].flatten(),
            "row": pc.list_parent_indices(docs["queries"]),
        }
        by_query = (
            pa.table(pairs)
            .group_by("query", use_threads=False)
            .aggregate([("row", "list")])
        )
        for query, row_list in zip(by_query["query"].to_pylist(), by_query["row_list"]):
            rows, scores = row_list.values.to_numpy(), 0
            for chunk in self._steps(query):
                lookup_keys = rows[:, None] * (oov_id + 1) + term_ids[chunk]
                positions = np.searchsorted(posting_keys, lookup_keys)
                term_freqs = np.where(
                    posting_keys[positions] == lookup_keys, counts[positions], 0
                )
                scores += (
                    self._scoring.saturation(term_freqs, factors[rows, None])
                    @ self._weights[chunk]
                )
            yield _build_hits_batch(query, docs["doc_id"].to_numpy()[rows], scores)

    def _steps(self, query: int) -> Iterator[slice]:
        start, end = self._extents[query]
        return (
            slice(*chunk)
            for chunk in pairwise([*range(start, end, _TERMS_PER_STEP), end])
        )


def _top_upper_bounds(blocks: DataFrame, queries: Broadcast, count: int) -> DataFrame:
    """Return the ``count`` documents with the highest upper bounds for each query."""

    def scan_partition(batches: Batches) -> Batches:
        top_by_query = {}
        empty = np.zeros((2, 0), np.int64)
        for block in read_blocks(batches):
            for query, bounds in queries.value.bounds(block):
                candidates = np.hstack(
                    [top_by_query.get(query, empty), [block.doc_ids, bounds]]
                )
                kth = min(count, candidates.shape[1]) - 1
                top_by_query[query] = candidates[
                    :, np.argpartition(-candidates[1], kth)[:count]
                ]
        yield from _concat_hits(
            [_build_hits_batch(query, *top) for query, top in top_by_query.items()]
        )

    return _top_k_hits(map_batches(blocks, scan_partition, _HITS), count)


def _bounds_above_threshold(
    blocks: DataFrame, queries: Broadcast, thresholds: dict[int, int]
) -> DataFrame:
    """Return upper bounds at or above their query's threshold, or above 0 if it has none."""

    def scan_partition(batches: Batches) -> Batches:
        for block in read_blocks(batches):
            for query, bounds in queries.value.bounds(block):
                if (is_candidate := bounds >= thresholds.get(query, 1)).any():
                    yield _build_hits_batch(
                        query, block.doc_ids[is_candidate], bounds[is_candidate]
                    )

    return map_batches(blocks, scan_partition, _HITS)


def _rescore(texts: DataFrame, candidates: DataFrame, queries: Broadcast) -> DataFrame:
    """Compute exact scores for ``query, doc_id`` pairs, reading each text only once."""

    def score_partition(batches: Batches) -> Batches:
        for batch in batches:
            for rows in text_slices(batch["text"]):
                yield from _concat_hits(list(queries.value.scores(batch[rows])))

    doc_queries = materialize(
        candidates.groupBy("doc_id").agg(collect_set("query").alias("queries"))
    )
    return map_batches(
        split_by_bloom_filter(texts, doc_queries)[0].join(
            doc_queries.hint("merge"), "doc_id"
        ),
        score_partition,
        _HITS,
    )


def _top_k_hits(hits: DataFrame, count: int) -> DataFrame:
    """Return the top ``count`` ids with a positive score for each query, with their ``rank``."""
    rank_window = Window.partitionBy("query").orderBy(desc("score"), "doc_id")
    return (
        hits.filter(col("score") > 0)
        .groupBy("query", "doc_id")
        .agg(F.max("score").alias("score"))
        .withColumn("rank", row_number().over(rank_window))
        .filter(col("rank") <= count)
    )


def _build_hits_batch(
    query: int, doc_ids: np.ndarray, scores: np.ndarray
) -> pa.RecordBatch:
    queries = np.full(len(scores), query)
    return pa.record_batch({"query": queries, "doc_id": doc_ids, "score": scores})


def _concat_hits(hits: list[pa.RecordBatch]) -> list[pa.RecordBatch]:
    return [pa.concat_batches(hits)] if hits else []
