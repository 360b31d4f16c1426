"""PII detection using validated regex patterns and a skip-chain conditional random field (CRF).

Email addresses, IP addresses, card numbers and international phone numbers are matched by format.
Names, street addresses, local phone numbers and account numbers require context: the CRF tags them
when they follow a cue word and propagates the label to their other mentions in the same document.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import cycle, islice
from random import Random
from string import ascii_letters, digits

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import length

from linklex.llm import skip_chain
from linklex.llm.mention_graph import Mentions, build_mention_graph
from linklex.llm.planted_mentions import Example, inject_synthetic_mentions
from linklex.llm.sampling import bounded_sample
from linklex.llm.skip_chain import SkipChainModel
from linklex.llm.spans import IntervalIndex, Span, sort_spans, redact_spans
from linklex.llm.workers import map_texts, sanitize_utf8

PATTERN_KINDS = ("email", "ip", "card", "phone")
TAGGED_KINDS = ("name", "address", "telephone", "account")

# Minimum CRF probability of a non-background label required to tag a token.
DEFAULT_CONFIDENCE = 0.6

_EMAIL_LOCAL_CHARS = ascii_letters + digits + "._%+-"
_AT_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# The lookbehind prevents the search from restarting at every digit of a long number.
_IP = re.compile(r"[0-9](?<![0-9]{2})[0-9]*(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_AREA_CODE = re.compile(r"\([0-9]+\)")

_SPANS_SCHEMA = "array<struct<kind: string, start: int, end: int>>"
_SPAN_TYPE = pa.struct(zip(Span._fields, ["string", "int32", "int32"]))


def find_personal_data(
    docs: DataFrame,
    tagger: SkipChainModel,
    text_col: str = "text",
    confidence: float = DEFAULT_CONFIDENCE,
) -> DataFrame:
    """Add a ``personal_data`` column with each row's sorted ``kind, start, end`` spans.

    Pattern spans are always reported, even if they overlap. Tagged spans never overlap pattern
    spans. Each row is scanned in full and independently, so duplicate rows get identical results
    and other columns may be null. Null or empty text yields an empty list, and empty input yields
    no rows. An existing ``personal_data`` column is overwritten.
    """

    def detect_spans(texts: pa.Array) -> pa.Array:
        return pa.array(scan(texts, tagger, confidence), pa.list_(_SPAN_TYPE))

    return docs.withColumn(
        "personal_data", map_texts(text_col, detect_spans, _SPANS_SCHEMA)
    )


def redact_personal_data(
    docs: DataFrame,
    tagger: SkipChainModel,
    text_col: str = "text",
    confidence: float = DEFAULT_CONFIDENCE,
) -> DataFrame:
    """Replace ``find_personal_data`` spans with placeholders, keeping all rows and columns."""
    return docs.withColumn(
        text_col,
        redact_spans(text_col, partial(scan, tagger=tagger, confidence=confidence)),
    )


def train_tagger(
    docs: DataFrame,
    annotated_examples: Sequence[Example] = (),
    text_col: str = "text",
    sample_size: int = 400,
    sample_chars: int = 4_000_000,
    seed: int = 0,
) -> SkipChainModel:
    """Train the CRF on synthetic mentions injected into a sample of full documents.

    The sample has at most ``sample_size`` distinct texts and ``sample_chars`` characters in total.
    Original tokens are labelled as background, unless their document hints that they may be real
    PII, in which case they are excluded from the likelihood.

    ``annotated_examples`` with spans of ``TAGGED_KINDS`` are added to the training set. Null texts
    are skipped. With empty input, the synthetic sentences are used without any corpus text.
    """
    passages = _sample_texts(
        docs.select(sanitize_utf8(text_col).alias("text")), sample_size, sample_chars
    )
    rng = Random(seed)
    examples = [
        *(inject_synthetic_mentions(passage, rng) for passage in passages),
        *annotated_examples,
    ]

    mentions = build_mention_graph([passage for passage, _ in examples])
    labels = np.zeros(len(mentions.owners), np.int64)
    for doc_idx, (_, spans) in enumerate(examples):
        doc_slice = slice(*np.searchsorted(mentions.owners, [doc_idx, doc_idx + 1]))
        for kind, start, end in spans:
            in_span = (mentions.starts[doc_slice] >= start) & (
                mentions.ends[doc_slice] <= end
            )
            labels[doc_slice][in_span] = TAGGED_KINDS.index(kind) + 1
    original_mentions = build_mention_graph(passages)
    is_labelled = ~np.isin(
        mentions.uses, original_mentions.uses[original_mentions.is_hinted]
    )
    graph = mentions.graph.restricted(is_labelled)
    return skip_chain.fit(graph, labels[is_labelled], len(TAGGED_KINDS) + 1)


def scan(
    texts: pa.Array, tagger: SkipChainModel, confidence: float = DEFAULT_CONFIDENCE
) -> list[list[Span]]:
    """Return the sorted pattern spans and CRF-tagged spans for each text."""
    strings = texts.to_pylist()
    spans_by_row = [[] for _ in strings]
    for row in pc.indices_nonzero(
        pc.match_substring_regex(texts, "[0-9@]")
    ).to_pylist():
        spans_by_row[row] = list(find_pattern_spans(strings[row]))
    pattern_intervals = {
        row: IntervalIndex(spans) for row, spans in enumerate(spans_by_row) if spans
    }
    for row, span in _extract_tagged_spans(
        build_mention_graph(strings), tagger, confidence
    ):
        if span.start and _AREA_CODE.match(strings[row], span.start - 1, span.end):
            span = span._replace(start=span.start - 1)
        if row not in pattern_intervals or not pattern_intervals[row].overlap(
            span.start, span.end
        ):
            spans_by_row[row].append(span)
    return [sort_spans(spans, PATTERN_KINDS + TAGGED_KINDS) for spans in spans_by_row]


def find_pattern_spans(text: str) -> Iterator[Span]:
    """Yield the leftmost matches that pass validation for each of ``PATTERN_KINDS``.

    Runs in linear time.
    """
    # Scan backwards from the @ to avoid trying every character as the start of a local part.
    min_start = 0
    for domain in _AT_DOMAIN.finditer(text):
        start = min_start + len(
            text[min_start : domain.start()].rstrip(_EMAIL_LOCAL_CHARS)
        )
        min_start = domain.start()
        if start < domain.start():
            min_start = domain.end()
            yield Span("email", start, domain.end())
    for match in _IP.finditer(text):
        octets = (octet.lstrip("0") or "0" for octet in match[0].split("."))
        if all(len(octet) <= 3 and int(octet) <= 255 for octet in octets):
            yield Span("ip", *match.span())
    for match in _CARD.finditer(text):
        if 14 <= len(card_digits := _extract_digits(match[0])) <= 19 and _passes_luhn(
            card_digits
        ):
            yield Span("card", *match.span())
    for match in _PHONE.finditer(text):
        if 10 <= len(_extract_digits(match[0])) <= 15:
            yield Span("phone", *match.span())


def _sample_texts(texts_df: DataFrame, sample_size: int, char_budget: int) -> list[str]:
    """Return ``sample_size`` passages, repeating texts if the corpus is small.

    Texts that exceed the remaining ``char_budget`` are replaced with empty strings.
    """
    sample_df = bounded_sample(
        texts_df.filter(length("text") <= char_budget), sample_size, texts_df.count()
    )
    passages = []
    for (text,) in islice(cycle(sample_df.collect() or [("",)]), sample_size):
        passages.append(text if len(text) <= char_budget else "")
        char_budget -= len(passages[-1])
    return passages


def _extract_digits(text: str) -> list[int]:
    return [int(character) for character in text if character in digits]


def _passes_luhn(card_digits: list[int]) -> bool:
    doubled = (sum(divmod(2 * digit, 10)) for digit in card_digits[-2::-2])
    return (sum(card_digits[::-2]) + sum(doubled)) % 10 == 0


def _extract_tagged_spans(
    mentions: Mentions, tagger: SkipChainModel, confidence: float
) -> Iterator[tuple[int, Span]]:
    """Yield ``(text index, span)`` for each run of chained tokens with the same PII label."""
    probs = tagger.marginals(mentions.graph)
    labels = np.where(1 - probs[:, 0] >= confidence, probs[:, 1:].argmax(axis=1) + 1, 0)
    prev_tokens, next_tokens = mentions.graph.chain
    is_continuation = np.zeros(len(labels) + 1, bool)
    is_continuation[next_tokens] = labels[prev_tokens] == labels[next_tokens]
    first_tokens = np.flatnonzero((labels > 0) & ~is_continuation[:-1])
    last_tokens = np.flatnonzero((labels > 0) & ~is_continuation[1:])
    for first, last in zip(first_tokens, last_tokens):
        start = int(mentions.starts[first])
        end = int(mentions.ends[last])
        yield int(mentions.owners[first]), Span(
            TAGGED_KINDS[labels[first] - 1], start, end
        )
