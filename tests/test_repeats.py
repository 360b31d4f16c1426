"""Test repeated phrase detection against a naive suffix-sorting reference implementation."""

from itertools import pairwise
from os.path import commonprefix
from random import Random

import pytest

from linklex.operators.repeats import repeated_phrases
from linklex.plans import common_sql
from linklex.plans import words as word_queries
from tests.support import read_output_lines, rows, shuffle_meter, fetch_sql_rows


def reference_repeated_phrases(prose):
    suffixes = [
        (words[pos:], words[pos - 1] if pos else None, page)
        for page, words in prose
        for pos in range(len(words))
    ]
    suffixes.sort(key=lambda suffix: suffix[0])
    common_prefixes = {
        tuple(commonprefix([left[0], right[0]])) for left, right in pairwise(suffixes)
    }
    result = []
    for phrase in (list(phrase) for phrase in common_prefixes if len(phrase) >= 3):
        _, preceding_words, pages = zip(
            *(s for s in suffixes if s[0][: len(phrase)] == phrase)
        )
        if None in preceding_words or len(set(preceding_words)) > 1:
            result.append(
                (" ".join(phrase), len(phrase), len(pages), len(set(pages) - {None}))
            )
    return sorted(result)


def collect_repeated_phrases(spark, prose):
    prose_df = spark.createDataFrame(prose, "page_id BIGINT, line STRING").coalesce(2)
    return sorted(rows(repeated_phrases(prose_df)))


def test_reports_only_maximal_repeats(spark):
    prose = [
        (1, "a b c d"),
        (1, "A b, \x0c c d"),
        (None, "b c d"),
        (2, None),
        *[(3, "x y")] * 2,
    ]
    assert collect_repeated_phrases(spark, prose) == [
        ("a b c d", 4, 2, 1),
        ("b c d", 3, 3, 1),
    ]


def test_shuffled_rows_are_linear_in_repeat_length(spark):
    passage = " ".join(f"w{n}" for n in range(5000))
    with shuffle_meter(spark) as metrics:
        result = collect_repeated_phrases(
            spark, [(1, f"so {passage} then"), (2, passage)]
        )
    assert result == [(passage, 5000, 2, 2)]
    assert metrics.rows < 10 * 5000


def test_short_repeats_shuffle_few_bytes_per_word(spark):
    rng = Random(1)
    vocabulary = [f"w{i}" for i in range(30)]
    prose = [(page, " ".join(rng.choices(vocabulary, k=20))) for page in range(5000)]
    with shuffle_meter(spark) as metrics:
        result = collect_repeated_phrases(spark, prose)
    assert len(result) > 20_000
    for phrase, _, _, page_count in result[::500]:
        assert page_count == sum(f" {phrase} " in f" {line} " for _, line in prose)
    assert metrics.bytes < 40 * 20 * 5000


def test_sample_site_result_and_count_file_match_reference(spark, small_site, tmp_path):
    words_sql = f"[{common_sql.normalize_sql('run')} FOR run IN {common_sql.split_prose_sql('line')}]"
    token_rows = fetch_sql_rows(
        small_site, f"SELECT page_id, {words_sql} FROM prose_lines WHERE line NOT NULL"
    )
    expected = reference_repeated_phrases(
        [(page, list(filter(None, tokens))) for page, tokens in token_rows]
    )
    assert (
        sorted(rows(word_queries.repeated_phrases(spark, small_site, str(tmp_path))))
        == expected
    )
    output_lines = read_output_lines(tmp_path / "repeated_phrases")
    assert output_lines == [f"{phrase}\t{cnt}" for phrase, _, cnt, _ in expected]
