"""Tests for PII detection and redaction. All names, addresses and numbers are synthetic."""

import re
from itertools import product
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from linklex.llm import personal_data, queries, skip_chain
from linklex.llm.mention_graph import build_mention_graph
from linklex.llm.planted_mentions import inject_synthetic_mentions
from linklex.llm.spans import Span
from tests.llm.support import documents, get_physical_plan, prose
from tests.support import rows


@pytest.fixture(scope="module")
def tagger(spark):
    return personal_data.train_tagger(
        documents(spark, [prose(seed) for seed in range(60)])
    )


def detect_personal_data(tagger, text):
    [spans] = personal_data.scan(pa.array([text]), tagger)
    return [(kind, text[start:end]) for kind, start, end in spans]


def plain_pattern_spans(text):
    def extract_digits(match):
        return [int(digit) for digit in re.findall("[0-9]", match)]

    def luhn_checksum(digits):
        return (
            sum(2 * d - 9 * (d > 4) if i % 2 else d for i, d in enumerate(digits[::-1]))
            % 10
        )

    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (r"[0-9]+(\.[0-9]+){3}", lambda m: max(map(int, m.split("."))) <= 255),
        "card": (
            r"[0-9]([ -]?[0-9])+",
            lambda m: 14 <= len(extract_digits(m)) <= 19
            and not luhn_checksum(extract_digits(m)),
        ),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda m: 10 <= len(extract_digits(m)) <= 15,
        ),
    }
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in rules.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


FRAGMENTS = [
    "a",
    "b.c",
    "@",
    "_",
    ".",
    "-",
    " ",
    "+",
    "+1",
    "0",
    "1.2",
    "256",
    "007",
    "4242424242424242",
]
FRAGMENTS += ["(555)", "0000000", "é", "😀", "٣", "x@y.z"]


@settings(max_examples=1500, deadline=None)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join))
def test_pattern_spans_match_reference_regexes(text):
    assert list(personal_data.find_pattern_spans(text)) == plain_pattern_spans(text)


def exact_marginals(unary, factors):
    marginals = np.zeros(unary.shape)
    for labels in map(np.array, product(range(unary.shape[1]), repeat=len(unary))):
        assignment = np.arange(len(unary)), labels
        pairwise_score = sum(
            table[labels[edges[0]], labels[edges[1]]].sum() for edges, table in factors
        )
        marginals[assignment] += np.exp(unary[assignment].sum() + pairwise_score)
    return marginals / marginals.sum(axis=1, keepdims=True)


@pytest.mark.parametrize(
    ("skips", "tolerance"), [([[1], [3]], 1e-9), ([[0, 2], [3, 4]], 0.02)]
)
def test_belief_propagation_is_exact_on_trees_and_approximate_on_loopy_graphs(
    skips, tolerance
):
    random = np.random.default_rng(0)
    unary = random.normal(size=(5, 3))
    edge_sets = np.array([[0, 1, 3], [1, 2, 4]]), np.array(skips)
    factors = [(edges, random.normal(0, 0.7, (3, 3))) for edges in edge_sets]
    marginals, pair_counts = skip_chain.run_belief_propagation(unary, factors)
    assert marginals == pytest.approx(exact_marginals(unary, factors), abs=tolerance)
    assert pair_counts[0].sum() == pytest.approx(3)


def test_skip_edges_link_similar_words_within_a_document_without_all_pairs():
    mentions = build_mention_graph(["Zoë met ZOE and Zoe and Bob", "Zoe"])
    assert mentions.owners.tolist() == [0, 0, 0, 0, 1]
    assert mentions.graph.skips.T.tolist() == [[0, 1], [1, 2]]


def test_labels_propagate_to_distant_mentions_only_within_a_document(tagger):
    later_text = f"{prose(100, 600)}\nSolvang said no. Then SÓLVANG left."
    assert detect_personal_data(
        tagger, f"We met Dr. Ingrid Solvang.\n{later_text}"
    ) == [
        ("name", "Ingrid Solvang"),
        ("name", "Solvang"),
        ("name", "SÓLVANG"),
    ]
    assert (
        personal_data.scan(pa.array(["Dr. Ingrid Solvang", later_text]), tagger)[1]
        == []
    )
    assert tagger.skip[0, 1] < -1


@pytest.mark.parametrize("name", ["Solvang", "王明", "كمال"])
def test_labels_propagate_to_uncapitalized_mentions(tagger, name):
    later_text = f"{prose(100)}\nThen {name.lower()} left."
    assert detect_personal_data(tagger, f"We met Dr. {name}.\n{later_text}") == [
        ("name", name),
        ("name", name.lower()),
    ]
    assert personal_data.scan(pa.array([f"Dr. {name}", later_text]), tagger)[1] == []


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        ("Phone: (415) 555-0134.", [("telephone", "(415) 555-0134")]),
        ("Phone: +1 (415) 555-0134.", [("phone", "+1 (415) 555-0134")]),
        ("😀 It went to 12 Kelp Street today", [("address", "12 Kelp Street")]),
        ("SSN 000-12-3456, so 000-12-3456", [("account", "000-12-3456")] * 2),
        ("Yesterday Maria Oyelaran came.", [("name", "Maria Oyelaran")]),
        ("Licensed under the Apache License, Version 2.0, on 2024-01-15.", []),
    ],
)
def test_detects_context_dependent_mentions(tagger, text, expected):
    assert detect_personal_data(tagger, text) == expected


def test_detects_held_out_mentions_without_flagging_clean_texts(tagger):
    passages = [prose(seed) for seed in range(1000, 1200)]
    random = Random(99)
    texts, injected_spans = zip(
        *(inject_synthetic_mentions(passage, random) for passage in passages)
    )
    expected, predicted = (
        {(row, span) for row, spans in enumerate(spans_by_text) for span in spans}
        for spans_by_text in (
            injected_spans,
            personal_data.scan(pa.array(texts), tagger),
        )
    )
    assert len(expected & predicted) >= 0.95 * max(len(expected), len(predicted))
    assert not any(personal_data.scan(pa.array(passages), tagger))


@pytest.mark.parametrize("every", [100, 10, 1])
def test_unlabelled_mentions_in_training_corpus_are_not_learned_as_negatives(
    spark, tmp_path, every
):
    greeting = "Dear Dr. Okafor, thanks. Contact Mr. Singh or Mrs. Rossi today, phone: 415-555-0134."
    texts = [f"{greeting}\n" * (n % every == 0) + prose(n, 60) for n in range(500)]
    documents(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    report = queries.personal_data_report(spark, str(tmp_path)).select(
        "doc_id", "spans"
    )
    spans = "name:9:15,name:37:42,name:51:56,telephone:71:83"
    assert dict(report.collect()) == {n: spans * (n % every == 0) for n in range(500)}


def test_training_sample_keeps_full_texts_within_size_budget(spark):
    texts = documents(spark, ["a" * 5000, "b" * 20_000, None]).select("text")
    assert personal_data._sample_texts(texts, 3, 12_000) == ["a" * 5000, "a" * 5000, ""]


def test_tagger_learns_new_contexts_from_annotated_texts(spark):
    annotated = [
        (f"the badge {n}", [Span("account", 10, 15)]) for n in range(10_000, 10_040)
    ]
    custom_tagger = personal_data.train_tagger(documents(spark, []), annotated)
    assert detect_personal_data(custom_tagger, "with badge 77123") == [
        ("account", "77123")
    ]


def test_handles_edge_case_rows_and_column_name_collision(spark, tagger):
    long_text = "1" * 300_000 + "a" * 2_700_000 + " a@b.test"
    records = [
        (1, None),
        (2, ""),
        (None, "1.2.3.4"),
        (3, "1.2.3.4"),
        (3, "1.2.3.4"),
        (4, long_text),
    ]
    docs = documents(spark, records).withColumn("personal_data", lit("stale"))
    scanned = personal_data.find_personal_data(docs, tagger).drop("text")
    assert rows(scanned) == [
        *((doc_id, []) for doc_id in (1, 2)),
        *((doc_id, [("ip", 0, 7)]) for doc_id in (None, 3, 3)),
        (4, [("email", 3_000_001, 3_000_009)]),
    ]
    assert "Exchange" not in get_physical_plan(scanned)
    assert personal_data.find_personal_data(documents(spark, []), tagger).isEmpty()


def test_redaction(spark, tagger):
    docs = documents(spark, ["Dear Tomasz, write to t@x.test now", None])
    redacted = personal_data.redact_personal_data(docs, tagger)
    assert rows(redacted) == [(0, "Dear [NAME], write to [EMAIL] now"), (1, None)]
