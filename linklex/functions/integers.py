"""Parsing of 64-bit integers from text: an optional sign and ASCII digits, optionally padded."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import array_contains, array_remove, lit, replace, split

from linklex.functions.text import trim


def parse_integer(text: Column) -> Column:
    """Parse ``text`` as an integer, or return null. ``007`` and ``+7`` give 7, ``1.5`` null."""
    return _invalidate_delete_character(text).try_cast("bigint")


def parse_integers(text: Column) -> Column:
    """Parse space-separated integers into an array, with a null for each invalid token."""
    tokens = split(_invalidate_delete_character(trim(text)), " ")
    return array_remove(tokens, "").try_cast("array<bigint>")


def all_parsed(integers: Column) -> Column:
    """Return whether an array from ``parse_integers`` is non-null and contains no nulls."""
    # Searching for an absent value returns null exactly when the array contains a null. Unlike
    # ``forall``, this supports whole-stage code generation.
    return array_contains(array_remove(integers, 0), 0).isNotNull()


def _invalidate_delete_character(text: Column) -> Column:
    """Replace U+007F so the cast rejects it; Spark would otherwise trim it as whitespace."""
    return replace(text, lit("\x7f"), lit("?"))
