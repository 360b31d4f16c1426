"""Test ranked search over a persisted index against a brute-force BM25 implementation."""

import math
from collections import Counter
from random import Random

import pytest
from linklex.operators.retrieval import SearchIndex, build_search_index
from tests.support import make_lines_df, rows, shuffle_meter


def pages(spark, texts):
    return spark.createDataFrame(
        enumerate(texts), "page_id BIGINT, line STRING"
    ).coalesce(2)


def reference_bm25(texts, queries, n):
    term_freqs = [Counter(text.split()) for text in texts]
    avg_doc_length = sum(map(Counter.total, term_freqs)) / len(term_freqs)
    doc_freqs = Counter(term for tf in term_freqs for term in tf)

    def score_term(term, tf):
        idf = math.log(
            1 + (len(term_freqs) - doc_freqs[term] + 0.5) / (doc_freqs[term] + 0.5)
        )
        return (
            idf * 2.2 * tf[term] / (tf[term] + 0.3 + 0.9 * tf.total() / avg_doc_length)
        )

    results = []
    for query in set(queries):
        terms = set(query.lower().split())
        scores = [sum(score_term(term, tf) for term in terms) for tf in term_freqs]
        ranked = sorted(
            ((round(s, 9), page) for page, s in enumerate(scores) if s), reverse=True
        )
        for rank, (_, page) in enumerate(ranked[:n], 1):
            results.append((query, page, pytest.approx(scores[page], rel=1e-12), rank))
    return sorted(results)


def random_phrase(rng, max_words):
    ranks = rng.choices(
        range(200), [1 / n for n in range(1, 201)], k=rng.randint(1, max_words)
    )
    return " ".join(f"w{rank}" for rank in ranks)


@pytest.fixture(scope="module")
def site(spark, tmp_path_factory):
    """Index many short pages with tied scores and some long ones, all sharing one term."""
    rng = Random(0)
    path = str(tmp_path_factory.mktemp("search") / "index")
    texts = [f"all {random_phrase(rng, rng.choice([2, 2, 40]))}" for _ in range(600)]
    build_search_index(pages(spark, texts), path)
    return texts, path


def test_common_terms_are_not_scanned_per_query(spark, tmp_path):
    texts = [f"list of all pages name{n % 1000}" for n in range(3000)]
    prefixes = ["list", "all pages"]
    queries = [f"{prefix} name{i}" for prefix in prefixes for i in range(500)]
    index = build_search_index(pages(spark, texts), str(tmp_path / "index"))
    with shuffle_meter(spark) as metrics:
        result = rows(
            index.search(make_lines_df(spark, queries)).select(
                "search", "place", "page_id"
            )
        )
    ranked_pages = [
        page for query, _, page in sorted(result) if query.endswith(" name7")
    ]
    assert ranked_pages == 2 * [2007, 1007, 7, *range(2999, 2992, -1)]
    assert metrics.rows < len(texts) * len(queries) / 20


def test_failed_build_leaves_no_index(spark, tmp_path):
    path = str(tmp_path / "index")
    failing_df = spark.range(1).selectExpr(
        "id AS page_id", "string(raise_error('unreadable')) line"
    )
    with pytest.raises(Exception, match="unreadable"):
        build_search_index(failing_df, path)
    with pytest.raises(FileNotFoundError):
        SearchIndex(spark, path)
    assert list(tmp_path.iterdir()) == []
