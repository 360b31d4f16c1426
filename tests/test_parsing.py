"""Test parsing of tokens, integers, dump lines, league files and count lines."""

import re
from collections import Counter
from itertools import groupby

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException
from pyspark.sql.functions import col

from linklex.functions.text import normalize, split_tokens, split_trimmed_tokens
from linklex.sources.counts import counts_scan
from linklex.sources.leagues import league_scan
from linklex.sources.link_dump import (
    format_adjacency,
    parse_adjacency,
    parse_named_adjacency,
)
from linklex.sources.text import delimiter_scan, stopword_scan, text_scan
from tests.support import row_multiset, make_lines_df, rows, write_text_file

PADDING = "".join(map(chr, range(0x21)))
TEXT_ALPHABET = "aB ΣİÉ\t\n\r\x00\x0c\x7f\x85\xa0.^]-\\&[🌿"

few_examples = settings(max_examples=12, deadline=None, database=None, derandomize=True)


def reference_split(text, delimiters):
    groups = groupby(text, lambda char: char in delimiters + "\r\n")
    return ["".join(chars) for is_delimiter, chars in groups if not is_delimiter]


def plain_ids(line):
    source, *rest = (field.strip(PADDING) for field in line.split(":"))
    return rest and [
        source,
        *(token.strip(PADDING) for token in reference_split(rest[0], " ")),
    ]


@few_examples
@given(
    st.lists(st.text(TEXT_ALPHABET), min_size=40), st.text(TEXT_ALPHABET, max_size=6)
)
def test_text_functions_match_reference(spark, texts, delimiters):
    line = col("line")
    result_df = make_lines_df(spark, texts).select(
        line,
        split_tokens(line, delimiters),
        split_trimmed_tokens(line, delimiters),
        normalize(line),
    )
    for text, tokens, trimmed, normalized in rows(result_df):
        assert tokens == reference_split(text, delimiters)
        assert trimmed == [token.strip(PADDING) for token in tokens]
        assert normalized == text.strip(PADDING).lower()


@few_examples
@given(st.lists(st.text("0017  ::+-\t.\x7fXΣ", max_size=9), min_size=100))
def test_adjacency_parsers_match_reference(spark, texts):
    id_lists = [ids for ids in map(plain_ids, texts) if ids]
    integer_id_lists = [
        ids for ids in id_lists if all(re.fullmatch(r"[+-]?[0-9]+", id_) for id_ in ids)
    ]

    def parse_with(parser):
        return Counter(
            (src, *dsts)
            for src, dsts in rows(parser(make_lines_df(spark, texts), "drop"))
        )

    assert parse_with(parse_adjacency) == Counter(
        tuple(map(int, ids)) for ids in integer_id_lists
    )
    assert parse_with(parse_named_adjacency) == Counter(
        tuple(map(str.lower, ids)) for ids in id_lists
    )


def test_parses_well_formed_edge_case_lines(spark):
    dump = ["1: 2:3", "007: +5 -3", "", " \t", None, "5:", "5 : 1", "2147483648: 1"]
    assert rows(parse_adjacency(make_lines_df(spark, dump))) == [
        (1, [2]),
        (7, [5, -3]),
        (5, []),
        (5, [1]),
        (2147483648, [1]),
    ]


@pytest.mark.parametrize("line", ["5", "x: 1", "1: 1.5", "1: 2\t3", f"1: {2**63}"])
def test_malformed_line_raises_or_is_dropped(spark, line):
    lines_df = make_lines_df(spark, ["8: 9", line])
    with pytest.raises(PySparkException, match="malformed link line"):
        parse_adjacency(lines_df).filter("src = 8").collect()
    assert rows(parse_adjacency(lines_df, "drop")) == [(8, [9])]


def test_named_line_is_malformed_only_without_colon(spark):
    assert rows(parse_named_adjacency(make_lines_df(spark, ["007: 7 X", ""]))) == [
        ("007", ["7", "x"])
    ]
    with pytest.raises(PySparkException, match="malformed link line: no colon"):
        parse_named_adjacency(make_lines_df(spark, ["no colon"])).collect()


def test_long_line_round_trips_through_parse_and_format(spark):
    line = "1: " + " ".join(map(str, range(200_000)))
    assert rows(
        format_adjacency(parse_adjacency(make_lines_df(spark, [line, "2:"])))
    ) == [(line,), ("2:",)]


def test_text_scan_reads_file_directory_or_glob(spark, tmp_path):
    txt_path = write_text_file(tmp_path / "a.txt", ["one", "", "two"])
    log_path = write_text_file(tmp_path / "b.log", ["three"])
    assert rows(text_scan(spark, txt_path)) == [("one",), ("",), ("two",)]
    assert text_scan(spark, str(tmp_path)).count() == 4
    assert text_scan(spark, [txt_path, log_path]).count() == 4
    assert rows(text_scan(spark, f"{tmp_path}/*.log")) == [("three",)]


def test_stopword_and_delimiter_files_are_read_verbatim(spark, tmp_path):
    path = write_text_file(tmp_path / "side.txt", ["Fox", " of", "🌿]"])
    assert rows(stopword_scan(spark, path)) == [("Fox",), (" of",), ("🌿]",)]
    assert delimiter_scan(spark, path) == " F]fox🌿"


def test_league_scan_supports_token_and_line_layouts(spark, tmp_path):
    path = write_text_file(tmp_path / "league.txt", ["1 002\t  x", " Two Words", ""])
    assert rows(league_scan(spark, path, "tokens")) == [(1,), (2,)]
    assert rows(league_scan(spark, path, "lines")) == [
        ("1 002\t  x",),
        ("two words",),
        ("",),
    ]


def test_counts_scan_splits_on_last_tab(spark, tmp_path):
    path = write_text_file(
        tmp_path / "counts.txt", ["p\tq\t4", " 07\t2", "12", "x\t1.5"]
    )
    assert row_multiset(counts_scan(spark, path, "word")) == Counter(
        [("p\tq", 4), (" 07", 2)]
    )
    assert rows(counts_scan(spark, path, "page")) == [(7, 2)]


def test_invalid_options_raise_value_error(spark, tmp_path):
    path = write_text_file(tmp_path / "any.txt", [])
    with pytest.raises(ValueError, match="on_error"):
        parse_adjacency(make_lines_df(spark, []), "ignore")
    with pytest.raises(ValueError, match="layout"):
        league_scan(spark, path, "csv")
    with pytest.raises(ValueError, match="key_kind"):
        counts_scan(spark, path, "float")
