"""Test spelling corrections against a brute-force edit distance search. Typos are intentional."""

from random import Random

import pytest

from linklex.operators import spelling
from linklex.plans import common_sql
from linklex.plans.words import spelling_corrections
from tests.support import rows, shuffle_meter, fetch_sql_rows


def is_within_edit_distance(left, right, max_edits):
    if max_edits == 0 or abs(len(left) - len(right)) > max_edits:
        return left == right
    prefix_len = next(
        (pos for pos, (a, b) in enumerate(zip(left, right)) if a != b), None
    )
    if prefix_len is None:
        return True
    offsets = (1, 1), (1, 0), (0, 1)
    return any(
        is_within_edit_distance(
            left[prefix_len + i :], right[prefix_len + j :], max_edits - 1
        )
        for i, j in offsets
    )


def brute_force_corrections(counts):
    corrections = []
    frequent_words = [(cnt, word) for word, cnt in counts.items() if cnt >= 10]
    for word, cnt in counts.items():
        for distance in (1, 2):
            candidates = [
                c
                for c in frequent_words
                if c[0] >= 10 * cnt and is_within_edit_distance(word, c[1], distance)
            ]
            if candidates:
                corrections.append((word, cnt, *max(candidates)[::-1], distance))
                break
    return sorted(corrections)


def collect_corrections(spark, counts):
    counts_df = spark.createDataFrame(
        counts.items(), "word STRING, cnt BIGINT"
    ).coalesce(2)
    return sorted(rows(spelling.spelling_corrections(counts_df)))


def misspell(rng, word, alphabet):
    for _ in range(rng.randint(1, 3)):
        pos = rng.choice([0, len(word), rng.randint(0, len(word)), len(word) // 3])
        word = word[:pos] + rng.choice(["", *alphabet]) + word[pos + rng.randrange(2) :]
    return word


def test_prefers_smallest_distance_then_highest_count_then_largest_word(spark):
    counts = {
        "form": 900,
        "farm": 30,
        "firm": 30,
        "frm": 1,
        "fzrms": 3,
        "harm": 3,
        "warm": 4,
    }
    counts |= {"bat": 20, "bet": 20, "bit": 2, "x": 1, "🌿": 10}
    assert collect_corrections(spark, counts) == [
        ("bit", 2, "bet", 20, 1),
        ("farm", 30, "form", 900, 1),
        ("firm", 30, "form", 900, 1),
        ("frm", 1, "form", 900, 1),
        ("fzrms", 3, "form", 900, 2),
        ("harm", 3, "farm", 30, 1),
        ("warm", 4, "form", 900, 2),
        ("x", 1, "🌿", 10, 1),
    ]


def test_returns_no_corrections_below_frequency_threshold(spark):
    assert collect_corrections(spark, {"cat": 9, "cot": 1}) == []


def test_corrects_very_long_words(spark):
    word = "".join(Random(0).choices("abcü", k=6000))
    variants = [
        "x" + word + "x",
        word[1:3000] + word[3001:],
        "xxx" + word[3:],
        word[:-1],
    ]
    counts = {word: 10, **dict.fromkeys(variants, 1)}
    actual = collect_corrections(spark, counts)
    assert actual == brute_force_corrections(counts) and len(actual) == 3


def test_shuffle_is_bounded_for_long_words_with_shared_prefix_and_suffix(spark):
    rng = Random(0)
    words = [f"{'é' * 700}{n:03}{'ab' * 200}" for n in range(300)]
    counts = {misspell(rng, word, "ab1"): 1 for word in words[:60]}
    counts |= {word: 10 + n % 7 for n, word in enumerate(words)}
    with shuffle_meter(spark) as shuffle_metrics:
        actual = collect_corrections(spark, counts)
    assert actual == brute_force_corrections(
        counts
    ) and shuffle_metrics.rows < 100 * len(counts)


def test_candidate_generation_avoids_cross_join_of_similar_words(spark):
    letters = [chr(0x4E00 + n) for n in range(70)]
    words = [first + second for first in letters for second in letters]
    counts = {word: 10 + n if n % 2 else 1 for n, word in enumerate(words)}
    counts_df = spark.createDataFrame(
        counts.items(), "word STRING, cnt BIGINT"
    ).coalesce(2)
    input_dfs = (
        counts_df.selectExpr(
            f"struct(cnt, word) AS {role}", "0L AS bucket", "word AS rest"
        )
        for role in ("suspect", "correction")
    )
    with shuffle_meter(spark) as shuffle_metrics:
        pair_count = sum(
            pairs_df.count()
            for pairs_df in spelling._generate_candidate_pairs(*input_dfs)
        )
    assert pair_count <= 6 * len(words) and shuffle_metrics.rows <= 20 * len(words)


def test_matches_brute_force_on_sample_site(spark, small_site):
    counts = dict(
        fetch_sql_rows(
            small_site, f"WITH {common_sql.PROSE_WORDS_CTES} FROM prose_counts"
        )
    )
    assert sorted(
        rows(spelling_corrections(spark, small_site))
    ) == brute_force_corrections(counts)
