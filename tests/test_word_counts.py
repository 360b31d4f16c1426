"""Test word counts, top-N lists and their statistics on a corpus small enough to verify by hand."""

import pytest

from linklex.operators import word_counts
from linklex.operators.ranking import sorted_counts
from linklex.operators.vocabulary import fit_zipf
from tests.support import PROSE, TITLES, make_lines_df, rows, title_rules

ASCENDING_COUNTS = [
    ("film", 1),
    ("whale", 1),
    ("white", 1),
    ("zebra", 2),
    ("blue", 3),
    ("fox", 3),
]
ASCENDING_COUNTS += [("red", 4)]


def test_capitalized_stop_word_has_no_effect(spark):
    counts_df = word_counts.title_count(
        make_lines_df(spark, TITLES), title_rules(spark)
    )
    expected = [
        (word, cnt, pos) for pos, (word, cnt) in enumerate(sorted(ASCENDING_COUNTS))
    ]
    assert sorted(rows(sorted_counts(counts_df, "word"))) == expected


def test_whitespace_only_token_counts_as_empty_string(spark):
    titles_df = make_lines_df(spark, ["\t_x", None])
    assert dict(rows(word_counts.title_count(titles_df, title_rules(spark)))) == {
        "": 1,
        "x": 1,
    }
    assert rows(word_counts.title_count(titles_df, title_rules(spark, ["", None]))) == [
        ("x", 1)
    ]


@pytest.mark.parametrize("n", [0, 2, 5, 10])
def test_top_titles_sorts_ascending_and_breaks_ties_by_largest_word(spark, n):
    expected = ASCENDING_COUNTS[max(0, len(ASCENDING_COUNTS) - n) :]
    top_df = word_counts.top_titles(
        make_lines_df(spark, TITLES).repartition(5), title_rules(spark), n
    )
    assert rows(top_df) == [
        (word, cnt, pos) for pos, (word, cnt) in enumerate(expected)
    ]


@pytest.mark.parametrize(
    ("n", "values"),
    [(5, [2, 13, 1, 4, 3]), (10, [2, 15, 1, 4, 3]), (1, [4, 4, 4, 4, 0]), (0, [])],
)
def test_statistics_use_integer_mean_and_report_range_as_var(spark, n, values):
    statistics_df = word_counts.top_title_statistics(
        make_lines_df(spark, TITLES), title_rules(spark), n
    )
    assert rows(statistics_df) == list(
        zip(["Mean", "Sum", "Min", "Max", "Var"], values)
    )


def test_top_words_rejects_negative_limit(spark):
    with pytest.raises(ValueError, match="negative"):
        word_counts.top_words(make_lines_df(spark, PROSE), -1)


def test_top_words_preserves_case_and_apostrophes(spark):
    top_words = [
        word for word, _, _ in rows(word_counts.top_words(make_lines_df(spark, PROSE)))
    ]
    assert top_words == ["Cat", "cat's", "e", "hat", "home", "mail", "cat"]


def test_ties_use_byte_order_for_non_bmp_characters(spark):
    assert rows(word_counts.top_words(make_lines_df(spark, ["ｚ 🌿 z"]), 1)) == [
        ("🌿", 1, 0)
    ]


def test_multiline_value_has_same_counts_as_separate_lines(spark):
    multiline_counts_df = word_counts.word_count(
        make_lines_df(spark, ["\r\n".join(PROSE)])
    )
    assert sorted(rows(multiline_counts_df)) == sorted(
        rows(word_counts.word_count(make_lines_df(spark, PROSE)))
    )


def test_zipf_fit_recovers_exact_power_law_and_returns_null_for_equal_counts(spark):
    def fit_counts(counts):
        records = [(f"w{index}", cnt) for index, cnt in enumerate(counts)]
        return tuple(
            fit_zipf(spark.createDataFrame(records, "word STRING, cnt BIGINT")).first()
        )

    assert fit_counts([60, 30, 20, 15, 12, 10]) == pytest.approx(
        (6, -1.0, 4.0943446, 1.0)
    )
    assert fit_counts([3, 3]) == (2, None, None, None)
    assert fit_counts([3]) == (1, None, None, None)
