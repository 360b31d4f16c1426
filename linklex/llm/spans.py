"""Labelled text spans. Offsets are zero-based code point positions, and ends are exclusive."""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Callable, Iterable, Sequence
from itertools import accumulate
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, coalesce, concat_ws, sha2, size, transform

from linklex.llm.workers import map_texts


class Span(NamedTuple):
    """The kind and offsets of a match in a text."""

    kind: str
    start: int
    end: int


class IntervalIndex:
    """The build side of an interval join. Checks in O(log n) whether a range overlaps any span."""

    def __init__(self, spans: Iterable[Span]):
        intervals = sorted((span.start, span.end) for span in spans)
        self._starts = [start for start, _ in intervals]
        self._furthest_ends = list(accumulate((end for _, end in intervals), max))

    def overlap(self, start: int, end: int) -> bool:
        """Return whether any span overlaps ``[start, end)``."""
        n_candidates = bisect_left(self._starts, end)
        return n_candidates > 0 and self._furthest_ends[n_candidates - 1] > start


def sort_spans(spans: Iterable[Span], kinds: Sequence[str]) -> list[Span]:
    """Sort spans by start offset, breaking ties by the order of ``kinds``."""
    return sorted(spans, key=lambda span: (span.start, kinds.index(span.kind)))


def redact_spans(
    text: str, find_spans: Callable[[pa.Array], Sequence[Sequence[Span]]]
) -> Column:
    """Return column ``text`` with each span from ``find_spans`` replaced by ``[KIND]``.

    Nulls are preserved. Overlapping spans are merged into one placeholder, named after the first.
    Only modified texts are sent back from the Python worker.
    """

    def redact_batch(texts: pa.Array) -> pa.Array:
        texts_with_spans = zip(texts, find_spans(texts))
        return pa.array(
            [
                _mask_spans(t.as_py(), spans) if spans else None
                for t, spans in texts_with_spans
            ],
            "string",
        )

    return coalesce(map_texts(text, redact_batch, "string"), text)


def _mask_spans(text: str, spans: Sequence[Span]) -> str:
    parts, cursor = [], 0
    for span in spans:
        if span.start >= cursor:
            parts += [text[cursor : span.start], f"[{span.kind.upper()}]"]
        cursor = max(cursor, span.end)
    return "".join(parts) + text[cursor:]


def audit_columns(spans: Column, base_kinds: Sequence[str]) -> list[Column]:
    """Return flat audit columns that are comparable across runs and contain no matched text.

    The columns are an ``n_<kind>`` count for each base kind, a ``base_sha256`` checksum of the
    serialised spans of those kinds, and ``spans``, all spans serialised as ``kind:start:end,...``.
    """

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter(spans, lambda span: span["kind"].isin(*kinds))

    def serialize_spans(selected_spans: Column) -> Column:
        entries = transform(
            selected_spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(entries, ",")

    return [
        *(
            size(filter_by_kind(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        sha2(serialize_spans(filter_by_kind(*base_kinds)), 256).alias("base_sha256"),
        serialize_spans(spans).alias("spans"),
    ]
