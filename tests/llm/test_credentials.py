"""Tests for secret scanning. All keys, passwords, users and hosts here are fake."""

import hashlib
import re

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from linklex.llm import credentials
from linklex.llm.spans import audit_columns
from tests.llm.support import documents, get_physical_plan, prose
from tests.support import rows

ACCESS_ID = "AKIA" + "MADEUPFORTEST000"
RANDOM_KEY = "mAdeUp9xQ2+ForTheTest/7bKz4LwP0vRn5"
HEX = "0123456789abcdef01234567"


def detect_credentials(text, reach=credentials.DEFAULT_MAX_DISTANCE):
    [findings] = credentials.scan(pa.array([text]), reach)
    return [(finding.kind, text[finding.start : finding.end]) for finding in findings]


def plain_strong_spans(text):
    assign_regex = r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
    by_kind = {
        "assign": [
            m for m in re.finditer(assign_regex, text, re.I | re.A) if len(m[2]) >= 6
        ],
        "access": [m for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20],
        "hex": [m for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24],
    }
    spans = [
        (kind, *match.span()) for kind, matches in by_kind.items() for match in matches
    ]
    return sorted(spans, key=lambda span: span[1])


FRAGMENTS = [
    "token",
    "TOKEN",
    "toKen",
    "api_key",
    "passwd",
    "AKIA",
    "AB12CD34",
    "user",
    "pwd",
]
FRAGMENTS += ["abcdef012345", "=", ":", " ", '"', "'", "\n", "x", "é", "😀", "://", "@"]


@settings(max_examples=400, deadline=None)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join))
def test_strong_spans_match_reference_regexes(text):
    [findings] = credentials.scan(pa.array([text]))
    strong_spans = [
        finding[:3] for finding in findings if finding.kind in credentials.STRONG_KINDS
    ]
    assert strong_spans == plain_strong_spans(text)


@pytest.mark.parametrize(
    "text",
    [
        "pwd=hunter2",
        "user=alice host=db.example.test",
        RANDOM_KEY,
        f"see https://example.test/ and {RANDOM_KEY}",
        "The key: patience. More at https://example.test/tips",
        "user=alice pwd=${FROM_ENVIRONMENT}",
        "user=alice\n\npwd=hunter2",
        "[one]\nuser=alice\n[two]\npwd=hunter2",
        "user=alice " + "far " * 100 + "pwd=hunter2",
        prose(1, 500),
    ],
)
def test_weak_matches_without_supporting_match_in_scope_are_not_reported(text):
    assert detect_credentials(text) == []


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        (
            "DB_USER=alice\nDB_PASS=hunter2",
            [("login", "alice"), ("passphrase", "hunter2")],
        ),
        ("Server=db.test;Pwd=a!b?", [("host", "db.test"), ("passphrase", "a!b?")]),
        (
            "https://a.test pwd=hunter2",
            [("urlhost", "a.test"), ("passphrase", "hunter2")],
        ),
        (
            "redis://a.test pwd=hunter",
            [("urlhost", "a.test"), ("passphrase", "hunter")],
        ),
        (f"{ACCESS_ID} {RANDOM_KEY}", [("access", ACCESS_ID), ("key", RANDOM_KEY)]),
        (f"client_id: app7 then {HEX}", [("login", "app7"), ("hex", HEX)]),
        (
            "😀 postgres://bob:s3cr3t@db.test:5432/x",
            [("urluser", "bob"), ("urlpass", "s3cr3t"), ("urlhost", "db.test:5432")],
        ),
    ],
)
def test_complementary_parts_are_reported_together(text, expected):
    assert detect_credentials(text) == expected


PARTS = [
    "user=ann",
    "pwd=hunter2",
    "pwd=plain",
    "host=db.test",
    "https://web.test",
    HEX,
    ACCESS_ID,
]


@settings(max_examples=500, deadline=None)
@given(st.lists(st.sampled_from([*PARTS, RANDOM_KEY, "\n\n", "far " * 6]), max_size=12))
def test_linking_matches_brute_force_pairwise_comparison(parts):
    text = " ".join(parts)
    patterns = credentials.CREDENTIAL_PATTERNS

    def confirms(other, part):
        gap = text[min(part.end, other.end) : max(part.start, other.start)]
        is_prose = {text[span.start : span.end] for span in (part, other)} == {
            "plain",
            "web.test",
        }
        is_near = len(gap) < 30 and "\n\n" not in gap
        return (
            patterns[other.kind].role in patterns[part.kind].needs
            and is_near
            and not is_prose
        )

    candidates = credentials._find_candidates(text, list(patterns))
    for _ in parts:
        candidates = [
            p
            for p in candidates
            if not patterns[p.kind].needs or any(confirms(o, p) for o in candidates)
        ]
    [findings] = credentials.scan(pa.array([text]), reach=30)
    assert {finding[:3] for finding in findings} == set(candidates)


def test_each_scope_gets_separate_credential_id():
    [findings] = credentials.scan(pa.array(["user=ann pwd=abcd\n\nuser=bob pwd=efgh"]))
    assert [finding.credential for finding in findings] == [0, 0, 1, 1]
    assert [finding.role for finding in findings] == ["identifier", "secret"] * 2


def test_handles_edge_case_rows_and_column_name_collision(spark):
    long_text = "a" * 3_000_000 + " token=abcdef"
    data = [(1, None), (2, ""), (None, HEX), (3, HEX), (3, HEX), (4, long_text)]
    docs = documents(spark, data).withColumn("secrets", lit("stale"))
    scanned = credentials.find_secrets(docs)
    report = scanned.select(
        "doc_id", *audit_columns(col("secrets"), credentials.STRONG_KINDS)
    )

    def expected_row(doc_id, counts, spans):
        return doc_id, *counts, hashlib.sha256(spans.encode()).hexdigest(), spans

    assert rows(report) == [
        *(expected_row(doc_id, (0, 0, 0), "") for doc_id in (1, 2)),
        *(expected_row(doc_id, (0, 0, 1), "hex:0:24") for doc_id in (None, 3, 3)),
        expected_row(4, (1, 0, 1), "hex:0:3000000,assign:3000001:3000013"),
    ]
    assert get_physical_plan(report).count("EvalPython") == 1
    assert "Exchange" not in get_physical_plan(report)
    assert credentials.find_secrets(documents(spark, [])).isEmpty()


def test_redacted_text_has_no_findings(spark):
    texts = [f'é token = "{HEX}" stays', "user=ann pwd=abcd", "clean", "", None]
    redacted = credentials.redact_secrets(documents(spark, texts))
    expected = ['é [ASSIGN]" stays', "user=[LOGIN] pwd=[PASSPHRASE]", "clean", "", None]
    rescanned = credentials.find_secrets(redacted).select("text", "secrets")
    assert rows(rescanned) == [(text, []) for text in expected]


def test_scan_tolerates_invalid_utf8(spark):
    # The leading byte is intentionally invalid UTF-8.
    docs = spark.range(1).select(lit(b"\xff token=abcdef").cast("string").alias("text"))
    assert credentials.find_secrets(docs).select("secrets.start").first()[0] == [2]
