"""Tests for alignment-based line deduplication."""

from itertools import combinations, pairwise
from random import Random

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from linklex.llm import line_blocks, patience
from linklex.llm.line_blocks import find_repeated_blocks
from linklex.llm.line_dedup import remove_repeated_blocks
from linklex.llm.patience import (
    longest_increasing_subsequence,
    align_with_moves,
    patience_matches,
)
from tests.llm.support import documents, prose
from tests.support import row_multiset, rows

SEQUENCES = st.lists(st.integers(0, 7), max_size=14)


def line(seed):
    return prose(seed, 15)


def text(*lines):
    return "\n".join(line(item) if isinstance(item, int) else item for item in lines)


def make_passage(seed, n_words):
    return prose(seed, n_words, 12).replace("\n", " ")


@given(st.permutations(range(8)))
def test_patience_sorting_finds_longest_increasing_subsequence(positions):
    lis = [pos for _, pos in longest_increasing_subsequence(list(enumerate(positions)))]
    assert lis == sorted(lis)
    assert all(
        list(longer) != sorted(longer)
        for longer in combinations(positions, len(lis) + 1)
    )


@given(SEQUENCES, SEQUENCES)
def test_matches_are_ordered_and_moves_cover_remaining_shared_lines(later, earlier):
    matches = patience_matches(later, earlier)
    assert all(
        i < next_i and j < next_j for (i, j), (next_i, next_j) in pairwise(matches)
    )
    alignment = align_with_moves(later, earlier)
    assert all(later[i] == earlier[j] for i, j in matches + alignment)
    assert [i for i, _ in alignment] == [
        i for i, item in enumerate(later) if item in earlier
    ]


def test_unique_lines_anchor_alignment_of_repeated_lines():
    assert patience_matches("x}a}y", "}b}a}c}") == [(1, 2), (2, 3), (3, 4)]


def test_common_blocks_contain_only_aligned_lines(monkeypatch):
    later, earlier = (
        [
            line_blocks._SeedPosition(pos, pos, pos, pos, line)
            for pos, line in enumerate(lines)
        ]
        for lines in ("cdeab", "abcde")
    )
    assert line_blocks._find_common_blocks(later, earlier) == [
        [0, 2, 2, 4],
        [3, 4, 0, 1],
    ]
    monkeypatch.setattr(patience, "patience_matches", lambda later, earlier: [])
    assert line_blocks._find_common_blocks(later, earlier) == []


def test_rarest_line_in_block_selects_source_document(spark):
    docs = documents(spark, [text(1), text(2, 1), text(3, 1, 4), text(3, 1, 4, 5, 1)])
    blocks = find_repeated_blocks(docs).filter("doc_id = 3")
    line_ranges = blocks.select("earlier_id", "first_line", "last_line")
    assert sorted(rows(line_ranges)) == [(0, 4, 4), (2, 0, 2)]


def test_long_source_document_is_not_replicated_for_each_match(spark, monkeypatch):
    monkeypatch.setattr(line_blocks, "map_batches", lambda to_align, *_: to_align)
    docs = documents(
        spark, [text(*range(500)), *(text(n, 1000 + n) for n in range(500))]
    )
    assert [len(payload) for (payload,) in rows(find_repeated_blocks(docs))] == [
        13
    ] * 500


def test_repeated_blocks_match_known_examples(spark):
    short_lines = [f"x{n} = f({n})" for n in range(9)]
    cases = [
        (text(1, "Yes.", 2, 3, *short_lines), None),
        (text(10, 1, "Yes.", 2, 11), text(10, 11)),
        (text(12, "Yes.", 13), None),
        (text(3, 14, f"  {line(1)}\r", "", "Yes.", 15, 1), text(14, 15)),
        (text(16, *short_lines, 17, *short_lines[:2]), text(16, 17, *short_lines[:2])),
        (text(10, 18, 13), text(18)),
        (text(19, 19), None),
    ]
    docs = documents(spark, [before for before, _ in cases])
    expected = {doc_id: after or before for doc_id, (before, after) in enumerate(cases)}
    assert dict(remove_repeated_blocks(docs).collect()) == expected
    blocks = find_repeated_blocks(docs).filter(col("doc_id").isin(1, 5))
    line_ranges = blocks.select("doc_id", "earlier_id", "first_line", "last_line")
    assert sorted(row_multiset(line_ranges).elements()) == [
        (1, 0, 1, 3),
        (5, 1, 0, 0),
        (5, 2, 2, 2),
    ]


def test_removes_only_long_lines_seen_in_earlier_documents(spark):
    random = Random(0)
    corpus = [
        [line(random.randrange(500)) for _ in range(random.randrange(12))]
        for _ in range(150)
    ]
    expected, seen = {}, set()
    for doc_id, lines in enumerate(corpus):
        expected[doc_id] = text(*(item for item in lines if item not in seen))
        seen.update(lines)
    docs = documents(spark, [text(*lines) for lines in corpus])
    assert dict(remove_repeated_blocks(docs).collect()) == expected


def test_removes_inline_passages_of_at_least_fifty_words(spark):
    words = make_passage(1, 200).split(" ")
    texts = [" ".join(words)]
    expected = [" ".join(words)]
    for n, (start, length) in enumerate(
        [(0, 50), (5, 49), (7, 50), (31, 140), (150, 50)]
    ):
        excerpt = " ".join(words[start : start + length])
        texts.append(f"{line(10 + n)}\nSee😀{n} {excerpt} end{n}.\n{line(20 + n)}")
        expected.append(
            texts[-1].replace(f"{excerpt} ", "") if length >= 50 else texts[-1]
        )
    docs = documents(spark, texts)
    assert dict(remove_repeated_blocks(docs).collect()) == dict(enumerate(expected))
    assert row_multiset(
        remove_repeated_blocks(docs, passage_words=None)
    ) == row_multiset(docs)


def test_removes_passages_regardless_of_sentence_and_line_boundaries(spark):
    words = [f"w{n}" for n in range(3000)]
    short_lines = "\n".join(" ".join(words[n : n + 4]) for n in range(100, 152, 4))
    cases = [
        (" ".join(words), None),
        (f"a {' '.join(words[7:57])} b", "a b"),
        (f"c {short_lines} d", "c d"),
        ("e " + " \t".join(words[200:2900]) + "\nf", "e \nf"),
        ("g " + "and " * 500 + "h", None),
        ("i " + "and " * 70 + "j", "i j"),
        ("k " + "and " * 49 + "l", None),
    ]
    docs = documents(spark, [before for before, _ in cases])
    expected = {doc_id: after or before for doc_id, (before, after) in enumerate(cases)}
    assert dict(remove_repeated_blocks(docs).collect()) == expected


@pytest.mark.parametrize("width", [9, 50])
def test_removes_only_ngrams_seen_in_earlier_documents(spark, width):
    random = Random(width)
    sources = [[f"s{source}ä{n}" for n in range(5 * width)] for source in range(6)]
    corpus = list(sources)
    for doc_id in range(len(sources), 120):
        words = [f"d{doc_id}"]
        for part, source in enumerate(random.choices(sources, k=random.randrange(4))):
            start = random.randrange(3 * width)
            words += source[start : start + random.randint(width - 3, 2 * width)]
            words.append(f"d{doc_id}p{part}")
        corpus.append(words)
    expected, seen = {}, set()
    for doc_id, words in enumerate(corpus):
        ngrams = [
            tuple(words[pos : pos + width]) for pos in range(len(words) - width + 1)
        ]
        removed = {
            pos + n
            for pos, ngram in enumerate(ngrams)
            if ngram in seen
            for n in range(width)
        }
        expected[doc_id] = " ".join(
            word for pos, word in enumerate(words) if pos not in removed
        )
        seen.update(ngrams)
    docs = documents(spark, [" ".join(words) for words in corpus])
    assert dict(remove_repeated_blocks(docs, passage_words=width).collect()) == expected


def test_handles_edge_case_rows_and_column_name_collisions(spark):
    long_text = prose(7, 300_000)
    unchanged = [
        (1, None),
        (2, ""),
        (3, " \n"),
        (None, text(1)),
        (4, text(1)),
        (4, text(1)),
    ]
    unchanged += [(4, text(1, 2)), (7, long_text)]
    changed = [
        (5, text(1, 3)),
        (5, text(1, 3)),
        (5, text(4, 2)),
        (6, text(1)),
        (8, f"A\n{long_text}"),
    ]
    extra_cols = {
        name: lit(name) for name in ("row", "version", "cut", "hash", "lines")
    }
    result = remove_repeated_blocks(
        documents(spark, unchanged + changed).withColumns(extra_cols)
    )
    deduplicated = [(5, text(3)), (5, text(3)), (5, text(4)), (6, ""), (8, "A")]
    assert row_multiset(result) == row_multiset(
        documents(spark, unchanged + deduplicated).withColumns(extra_cols)
    )
    assert remove_repeated_blocks(documents(spark, [])).isEmpty()


def test_removes_entire_passage_containing_a_repeated_line(spark):
    head = make_passage(1, 20)
    middle = line(2)
    tail = make_passage(3, 20)
    cases = [
        (f"a {head}\n{middle}\n{tail} b\n{line(4)}", None),
        (f"c {head}\n{middle}\n{tail} d", "c d"),
        (f"{line(4)}\né {head} {middle} {tail} f\n{middle}", "é f"),
    ]
    docs = documents(spark, [before for before, _ in cases])
    expected = {doc_id: after or before for doc_id, (before, after) in enumerate(cases)}
    assert dict(remove_repeated_blocks(docs).collect()) == expected


def test_partial_matches_do_not_prevent_passage_deduplication(spark):
    words = [f"w{n}" for n in range(52)]
    excerpts = [f"a{n} {' '.join(words[n : n + 49])} b{n}" for n in range(4)]
    excerpts += [
        f"{make_passage(n, 30)} {' '.join(words[n : n + 25])} c{n}" for n in range(28)
    ]
    copies = [f"p{n} {' '.join(words)} q{n}" for n in range(3)]
    docs = documents(spark, [" ".join(excerpts), *copies])
    expected = [" ".join(excerpts), copies[0], "p1 q1", "p2 q2"]
    assert dict(remove_repeated_blocks(docs).collect()) == dict(enumerate(expected))


def test_removes_repeated_lines_regardless_of_document_frequency(spark):
    occurrences = [(size, n) for size in (16, 17, 60) for n in range(size)]
    docs = documents(spark, [text(100 * size + n, size) for size, n in occurrences])
    expected = [
        text(100 * size + n) if n else text(100 * size, size) for size, n in occurrences
    ]
    result = remove_repeated_blocks(docs, passage_words=None)
    assert dict(result.collect()) == dict(enumerate(expected))


def test_removes_short_lines_only_in_blocks_seen_in_earlier_documents(spark):
    random = Random(0)
    choices = [
        letter * size
        for letter, size in zip("abcdefgh", (4, 9, 12, 15, 18, 21, 25, 49))
    ]
    corpus = [
        *([item] for item in choices),
        *(random.choices(choices, k=16) for _ in range(15)),
    ]
    expected, seen = {}, set()
    for doc_id, lines in enumerate(corpus):
        blocks = [
            (i, tuple(lines[i:j])) for i, j in combinations(range(len(lines) + 1), 2)
        ]
        removed = {
            pos + n for pos, block in blocks if block in seen for n in range(len(block))
        }
        expected[doc_id] = text(
            *(item for pos, item in enumerate(lines) if pos not in removed)
        )
        seen.update(block for _, block in blocks if sum(map(len, block)) >= 50)
    docs = documents(spark, [text(*lines) for lines in corpus])
    assert dict(remove_repeated_blocks(docs, passage_words=None).collect()) == expected
