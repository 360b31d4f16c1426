"""Secret scanning that groups related matches into credentials.

A credential has up to three parts: an identifier, a secret and an endpoint. Strong patterns are
distinctive enough to report on their own. Weak patterns, such as ``pwd=hunter2``, a username or a
host, are too common to report unless a complementary part appears nearby in the same scope.
Scopes never span documents, so the interval join needs no shuffle.
"""

from __future__ import annotations

import math
import re
from bisect import bisect_right
from collections import Counter, defaultdict
from collections.abc import Callable
from functools import partial
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from linklex.llm.spans import IntervalIndex, Span, sort_spans, redact_spans
from linklex.llm.workers import map_texts

# Maximum distance, in characters, between related parts of a credential.
DEFAULT_MAX_DISTANCE = 200

IDENTIFIER = "identifier"
SECRET = "secret"
ENDPOINT = "endpoint"

_MIN_KEY_ENTROPY_BITS = 3.5

# A scope ends at a blank line, a section header like [staging], a horizontal rule or a code fence.
_SCOPE_BREAK = re.compile(r"\n(?=[ \t\r]*\n|\[[^\[\]\n]+\][ \t\r]*\n|---|```)")

# Web links and plain words after a colon are common in prose, so two such matches cannot confirm
# each other.
_PLAIN_WORD = re.compile(r"[^\W\d_][^\W\d_A-Z]*(?:-[^\W\d_]+)*[.!?:)]*")
_WEB_SCHEMES = ("http://", "https://")


class CredentialPattern(NamedTuple):
    """Detection rule for one kind of credential part.

    The reported span is the ``part`` group if there is one, otherwise the whole match. A pattern
    with a non-empty ``needs`` is weak: it requires a nearby match with one of those roles.
    """

    role: str
    pattern: str
    needs: tuple[str, ...] = ()
    accepts: Callable[[re.Match], bool] = bool


class Finding(NamedTuple):
    """A reported match. Related findings share a ``credential`` id within their document."""

    kind: str
    start: int
    end: int
    role: str
    credential: int


def _assignment_regex(key_regex: str, value_regex: str) -> str:
    return rf"""(?i)(?:\b|_)(?:{key_regex})["']? *[:=] *["']?(?P<part>{value_regex})"""


def _has_high_entropy(match: re.Match) -> bool:
    key = match[0]
    if not all(
        any(map(predicate, key))
        for predicate in (str.islower, str.isupper, str.isdigit)
    ):
        return False
    probabilities = [count / len(key) for count in Counter(key).values()]
    return -sum(p * math.log2(p) for p in probabilities) >= _MIN_KEY_ENTROPY_BITS


# Patterns must be valid in both RE2 and Python's re. Order matters: a weak match is dropped if it
# overlaps a match of an earlier pattern.
CREDENTIAL_PATTERNS = {
    "assign": CredentialPattern(
        SECRET,
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        accepts=lambda match: len(match[2]) >= 6,
    ),
    "access": CredentialPattern(IDENTIFIER, r"AKIA[A-Z0-9]{16,}"),
    "hex": CredentialPattern(SECRET, r"[0-9a-f]{24,}"),
    "login": CredentialPattern(
        IDENTIFIER,
        _assignment_regex(
            "user(?:_?name)?|login|uid|account(?:_?name)?|(?:user|client|app|key|account)_?s?id",
            r"[A-Za-z0-9@._-]{2,}",
        ),
        needs=(SECRET,),
    ),
    "passphrase": CredentialPattern(
        SECRET,
        _assignment_regex(
            "pass(?:word|wd|phrase)?|pwd?|pin|auth|secret|(?:account|access|secret|private)?key",
            r"""[^\s"',;$<{\[][^\s"',;]{3,}""",
        ),
        needs=(IDENTIFIER, ENDPOINT),
    ),
    "urluser": CredentialPattern(
        IDENTIFIER, r"://(?P<part>[^\s:/@]+):[^\s/@]+@", needs=(SECRET,)
    ),
    "urlpass": CredentialPattern(
        SECRET, r"://[^\s:/@]*:(?P<part>[^\s/@]+)@", needs=(IDENTIFIER, ENDPOINT)
    ),
    "urlhost": CredentialPattern(
        ENDPOINT,
        r"://(?:[^\s/@]+@)?(?P<part>[A-Za-z0-9.-]+(?::[0-9]+)?)",
        needs=(SECRET,),
    ),
    "host": CredentialPattern(
        ENDPOINT,
        _assignment_regex(
            "host(?:_?name)?|server|endpoint",
            r"(?:[a-z]+://)?[A-Za-z0-9.-]{3,}(?::[0-9]+)?",
        ),
        needs=(SECRET,),
    ),
    "key": CredentialPattern(
        SECRET, r"[A-Za-z0-9+/_-]{20,}={0,2}", (IDENTIFIER,), _has_high_entropy
    ),
}
STRONG_KINDS = tuple(
    kind for kind, rule in CREDENTIAL_PATTERNS.items() if not rule.needs
)

_FINDINGS_SCHEMA = (
    "array<struct<kind: string, start: int, end: int, role: string, credential: int>>"
)
_FINDING_TYPE = pa.struct(
    zip(Finding._fields, ["string", "int32", "int32", "string", "int32"])
)


def find_secrets(
    docs_df: DataFrame, text_col: str = "text", reach: int = DEFAULT_MAX_DISTANCE
) -> DataFrame:
    """Add a ``secrets`` column of sorted ``kind, start, end, role, credential`` findings.

    Strong matches are always reported, even if they overlap. Each row is scanned in full and
    independently, so duplicate rows get identical results and other columns may be null. A null or
    empty text produces an empty array, and empty input returns no rows. An existing ``secrets``
    column is replaced.
    """

    def scan_batch(texts: pa.Array) -> pa.Array:
        return pa.array(scan(texts, reach), pa.list_(_FINDING_TYPE))

    return docs_df.withColumn(
        "secrets", map_texts(text_col, scan_batch, _FINDINGS_SCHEMA)
    )


def redact_secrets(
    docs_df: DataFrame, text_col: str = "text", reach: int = DEFAULT_MAX_DISTANCE
) -> DataFrame:
    """Replace ``find_secrets`` matches with placeholders, keeping all rows and other columns."""
    return docs_df.withColumn(
        text_col, redact_spans(text_col, partial(scan, reach=reach))
    )


def scan(texts: pa.Array, reach: int = DEFAULT_MAX_DISTANCE) -> list[list[Finding]]:
    """Return the findings for each text, prefiltering with RE2 so Python scans only a few rows."""
    kinds_by_row = defaultdict(list)
    combined_regex = "|".join(
        f"(?:{rule.pattern})" for rule in CREDENTIAL_PATTERNS.values()
    )
    matched_rows = pc.indices_nonzero(
        pc.match_substring_regex(texts, combined_regex.replace("?P<part>", ""))
    )
    matched_texts = texts.take(matched_rows)
    for kind, rule in CREDENTIAL_PATTERNS.items():
        for row in matched_rows.filter(
            pc.match_substring_regex(matched_texts, rule.pattern)
        ).to_pylist():
            kinds_by_row[row].append(kind)

    findings = [[] for _ in range(len(texts))]
    for row, kinds in kinds_by_row.items():
        text = texts[row].as_py()
        if candidates := _find_candidates(text, kinds):
            findings[row] = _group_into_credentials(text, candidates, reach)
    return findings


def _find_candidates(text: str, kinds: list[str]) -> list[Span]:
    candidates = []
    for kind in kinds:
        rule = CREDENTIAL_PATTERNS[kind]
        earlier_matches = IntervalIndex(candidates)
        for match in filter(rule.accepts, re.finditer(rule.pattern, text, re.ASCII)):
            start, end = match.span(match.re.groupindex.get("part", 0))
            if not (rule.needs and earlier_matches.overlap(start, end)):
                candidates.append(Span(kind, start, end))
    return candidates


def _group_into_credentials(
    text: str, candidates: list[Span], reach: int
) -> list[Finding]:
    """Keep strong candidates and confirmed weak ones, and assign their credential ids."""
    scope_boundaries = [
        0,
        *(match.end() for match in _SCOPE_BREAK.finditer(text)),
        len(text),
    ]

    def context_window(span: Span) -> tuple[int, int]:
        scope_index = bisect_right(scope_boundaries, span.start)
        scope_start = scope_boundaries[scope_index - 1]
        scope_end = scope_boundaries[scope_index]
        return max(scope_start, span.start - reach), min(scope_end, span.end + reach)

    def filter_confirmed(spans: list[Span]) -> list[Span]:
        suspicious_spans = [span for span in spans if not _is_benign(text, span)]
        role_indexes = {
            False: _index_spans_by_role(spans),
            True: _index_spans_by_role(suspicious_spans),
        }
        return [
            span
            for span in spans
            if span.kind in STRONG_KINDS
            or any(
                role_indexes[_is_benign(text, span)][role].overlap(
                    *context_window(span)
                )
                for role in CREDENTIAL_PATTERNS[span.kind].needs
            )
        ]

    # The second pass removes spans whose only confirming match was dropped in the first.
    findings, credential_id, window_end = [], -1, 0
    for span in sort_spans(
        filter_confirmed(filter_confirmed(candidates)), list(CREDENTIAL_PATTERNS)
    ):
        credential_id += span.start >= window_end
        window_end = max(window_end, context_window(span)[1])
        findings.append(
            Finding(*span, CREDENTIAL_PATTERNS[span.kind].role, credential_id)
        )
    return findings


def _index_spans_by_role(spans: list[Span]) -> dict[str, IntervalIndex]:
    return {
        role: IntervalIndex(
            span for span in spans if CREDENTIAL_PATTERNS[span.kind].role == role
        )
        for role in (IDENTIFIER, SECRET, ENDPOINT)
    }


def _is_benign(text: str, span: Span) -> bool:
    """Return whether a span is a plain-word passphrase or an HTTP(S) host without user info."""
    if span.kind == "urlhost":
        return text.endswith(_WEB_SCHEMES, 0, span.start)
    return span.kind == "passphrase" and bool(
        _PLAIN_WORD.fullmatch(text, span.start, span.end)
    )
