"""Column expressions for tokenizing and normalizing text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    lit,
    lower,
    regexp_extract_all,
    substring,
    transform,
    when,
)

# Word delimiters for free text, and the stop words excluded from counts.
PROSE_DELIMITERS = " \t,;.?!-:@[](){}_*/"
STOP_WORDS = ("the", "a", "an", "and", "of", "to", "in", "am", "is", "are", "at", "not")

# Line breaks are always delimiters, so a multi-line value tokenizes like the same text in a file.
_LINE_BREAKS = "\r\n"
# Padding is the space and every control character below it, U+0000 to U+0020.
_TRIM_CHARS = "".join(map(chr, range(0x21)))


def trim(text: Column) -> Column:
    """Strip leading and trailing padding, including tabs but not non-breaking spaces."""
    # Few values are padded, and two comparisons are much cheaper than searching the padding set.
    is_padded = (text < "!") | (substring(text, -1, 1) < "!")
    return when(is_padded, btrim(text, lit(_TRIM_CHARS))).otherwise(text)


def normalize(text: Column) -> Column:
    """Trim and lowercase ``text``, the canonical form for comparing words and page names."""
    return lower(trim(text))


def is_blank(text: Column) -> Column:
    """Return whether ``text`` is null or empty after trimming."""
    return text.isNull() | (trim(text) == "")


def is_content_word(word: Column) -> Column:
    """Return whether a normalized word is neither empty nor a stop word."""
    return ~word.isin("", *STOP_WORDS)


def split_tokens(text: Column, delimiters: str) -> Column:
    """Split ``text`` on the delimiter characters into an array of non-empty tokens."""
    return regexp_extract_all(text, lit(f"[^{_escape_delimiters(delimiters)}]+"), 0)


def split_trimmed_tokens(text: Column, delimiters: str) -> Column:
    """Like ``split_tokens``, but trim tokens in the same pass. Blank tokens become ``''``."""
    delims = _escape_delimiters(delimiters)
    padding = f"[\\x00-\\x20&&[^{delims}]]"
    token = f"(?:[^{delims}]*[^{delims}\\x00-\\x20])?"
    return regexp_extract_all(
        text, lit(f"(?=[^{delims}]){padding}*+({token}){padding}*+"), 1
    )


def tokenize_words(text: Column, delimiters: str) -> Column:
    """Split ``text`` into trimmed, lowercased tokens, preserving their order."""
    return transform(split_trimmed_tokens(text, delimiters), lambda token: lower(token))


def _escape_delimiters(delimiters: str) -> str:
    """Escape by code point, so ``]``, ``^`` and ``-`` stay literal in a regex character class."""
    return "".join(
        f"\\x{{{ord(char):x}}}" for char in sorted(set(delimiters + _LINE_BREAKS))
    )
