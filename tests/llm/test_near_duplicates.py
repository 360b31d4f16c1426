"""Tests for SuperMinHash signatures and near-duplicate grouping against brute force."""

import re
from itertools import combinations
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from linklex.llm import queries, superminhash
from linklex.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    find_near_duplicates,
)
from tests.llm.support import (
    documents,
    reference_component_ids,
    prose,
    replace_random_words,
)
from tests.support import row_multiset, rows

FRAGMENTS = ["a", "A", "b", "É", "é", " ", "\n", "\x0b", "\x1c", " ", "\0"]
TEXTS = st.lists(st.sampled_from(FRAGMENTS), max_size=16).map("".join)


def reference_shingles(text, width):
    words = re.findall(
        r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    )
    return {
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, bool(words)))
    }


def brute_force_near_duplicates(texts, similarity):
    shingle_sets = [
        reference_shingles(text, similarity.shingle_words) for text in texts
    ]
    edges = [
        (i, j)
        for (i, left), (j, right) in combinations(enumerate(shingle_sets), 2)
        if left and 100 * len(left & right) >= similarity.percent * len(left | right)
    ]
    component_ids = reference_component_ids(range(len(texts)), edges)
    return [
        (i, len(shingles), component_ids[i], component_ids[i] == i)
        for i, shingles in enumerate(shingle_sets)
    ]


def make_random_sets(seed, *sizes):
    random = np.random.default_rng(seed)
    return [random.integers(0, 2**64, size, np.uint64) for size in sizes]


@settings(deadline=None)
@given(TEXTS, TEXTS, st.integers(1, 4))
def test_shingle_hashing_preserves_set_sizes_and_overlap(left_text, right_text, width):
    left, right = map(
        set, superminhash.hash_shingles(pa.array([left_text, right_text]), width)
    )
    expected = reference_shingles(left_text, width), reference_shingles(
        right_text, width
    )
    assert [len(left), len(right), len(left & right)] == [
        *map(len, expected),
        len(expected[0] & expected[1]),
    ]


def test_early_termination_matches_full_permutation_signature():
    sets = make_random_sets(0, 1, 2, 9, 150)
    for members, signature in zip(sets, superminhash.compute_signatures(sets, 16)):
        expected = [2**64] * 16
        for element in members:
            slots = list(range(16))
            for step in range(16):
                [swap_idx], [fraction] = superminhash.draw(
                    np.array([element]), step, 16
                )
                slots[step], slots[swap_idx] = slots[swap_idx], slots[step]
                expected[slots[step]] = min(
                    expected[slots[step]], step * 2**32 + int(fraction)
                )
        assert signature.tolist() == expected


def test_jaccard_estimates_are_unbiased_with_lower_variance_than_minhash():
    sets = [
        subset
        for members in make_random_sets(1, *[40] * 1500)
        for subset in (members[:30], members[10:])
    ]
    signatures = superminhash.compute_signatures(sets, 128)
    estimates = (signatures[::2] == signatures[1::2]).mean(axis=1)
    assert estimates.mean() == pytest.approx(0.5, abs=0.005)
    assert estimates.var() < 0.65 * 0.5 * 0.5 / 128


def make_mixed_corpus():
    """Build near-threshold clusters, a chain of successive edits, templates and unrelated texts."""
    random = Random(0)
    texts = [
        replace_random_words(prose(n % 8, 90), random.randrange(5), n)
        for n in range(90)
    ]
    for step in range(25):
        texts.append(
            replace_random_words(texts[-1] if step else prose(20, 90), 1, 100 + step)
        )
    texts += [f"{prose(21, 60)} {prose(200 + n // 2, 12)} {n}" for n in range(40)]
    texts += [prose(300 + n, n) for n in range(20)] + [
        "One two",
        "one  TWO",
        "one",
        "",
        None,
        " ",
    ]
    random.shuffle(texts)
    return texts


@pytest.mark.parametrize(
    "similarity", [SimilarityConfig(), SimilarityConfig(shingle_words=3, percent=85)]
)
def test_groups_match_brute_force(spark, similarity):
    texts = make_mixed_corpus()
    groups = find_near_duplicates(documents(spark, texts), similarity)
    assert sorted(rows(groups)) == brute_force_near_duplicates(texts, similarity)


def test_keeps_one_row_per_group_and_preserves_columns(spark):
    long_text = prose(5, 300_000)
    retained = [
        (1, None),
        (2, ""),
        (3, ""),
        (None, prose(1)),
        (4, prose(1)),
        (6, "a"),
        (7, long_text),
    ]
    dropped = [
        (4, prose(1)),
        (5, prose(1) + " more"),
        (6, "b"),
        (8, long_text + " more"),
        (9, "b"),
    ]
    extra_cols = {
        name: lit(name) for name in ("row", "kept", "component_id", "place", "version")
    }
    result = drop_near_duplicates(
        documents(spark, dropped + retained).withColumns(extra_cols)
    )
    assert row_multiset(result) == row_multiset(
        documents(spark, retained).withColumns(extra_cols)
    )


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicates(documents(spark, [])).isEmpty()


def test_builtin_query_uses_85_percent_threshold_on_three_word_shingles(
    spark, tmp_path
):
    sizes = {"a": (102, 87), "b": (102, 86)}
    texts = [
        " ".join(f"{prefix}{n}" for n in range(size))
        for prefix in sizes
        for size in sizes[prefix]
    ]
    documents(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    actual = sorted(rows(queries.near_duplicate_groups(spark, str(tmp_path))))
    assert actual == [
        (0, 100, 0, True),
        (1, 85, 0, False),
        (2, 100, 2, True),
        (3, 84, 3, True),
    ]
