"""Tokenize lines of text into one row per token or word.

A *token* is a run of characters between delimiters, verbatim. A *word* is a token trimmed and
lower-cased. Titles use site-specific delimiters and stop words, while free text uses built-in ones.
Every function keeps the other columns of its input, so results can be grouped by page or source.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_distinct, col, explode, lit, posexplode

from linklex.functions.evaluation import prevent_filter_pushdown
from linklex.functions.text import (
    STOP_WORDS,
    PROSE_DELIMITERS,
    is_content_word,
    normalize,
    split_tokens,
    tokenize_words,
)


@dataclass(frozen=True)
class TitleRules:
    """Tokenization rules for titles.

    Each character of ``delimiters`` separates tokens. The entries in ``stop_words.word`` are
    compared verbatim with normalized words, so a capitalized or padded entry never matches.
    """

    delimiters: str
    stop_words: DataFrame


def tokenize(
    lines: DataFrame, delimiters: str = PROSE_DELIMITERS, column: str = "line"
) -> DataFrame:
    """Explode ``column`` into one row per ``token``, with its zero-based position ``pos``."""
    tokens = posexplode(split_tokens(col(column), delimiters)).alias("pos", "token")
    return (
        lines.select("*", tokens)
        .drop(column)
        .withColumn("pos", col("pos").cast("bigint"))
    )


def normalize_tokens(tokens: DataFrame) -> DataFrame:
    """Add each token's normalized ``word``, which is empty if the token is all padding."""
    return tokens.withColumn("word", normalize(col("token")))


def remove_common_words(tokens: DataFrame) -> DataFrame:
    """Drop the tokens that normalize to a built-in stop word, leaving the others unchanged."""
    is_stop_word = prevent_filter_pushdown(normalize(col("token")).isin(*STOP_WORDS))
    return (
        tokens.withColumn("is_common", is_stop_word)
        .filter(~col("is_common"))
        .drop("is_common")
    )


def stopword_anti_join(words: DataFrame, stop_words: DataFrame) -> DataFrame:
    """Drop the rows whose ``word`` is on the stop list, which Spark broadcasts if it is small."""
    return words.join(stop_words, "word", "left_anti").select(*words.columns)


def title_tokens(
    titles: DataFrame, rules: TitleRules, column: str = "line"
) -> DataFrame:
    """Return every token with its ``word`` and an ``is_stop`` flag for words on the stop list."""
    stop_flags = rules.stop_words.select("word", lit(True).alias("is_stop")).distinct()
    words = normalize_tokens(tokenize(titles, rules.delimiters, column))
    is_stop = col("is_stop").isNotNull().alias("is_stop")
    return words.join(stop_flags, "word", "left").select(*words.columns, is_stop)


def title_words(
    titles: DataFrame, rules: TitleRules, column: str = "line"
) -> DataFrame:
    """Return one row per occurrence of a ``word`` that is not on the stop list."""
    words = normalize_tokens(tokenize(titles, rules.delimiters, column))
    return stopword_anti_join(words.drop("token"), rules.stop_words)


def distinct_title_words(
    titles: DataFrame, rules: TitleRules, column: str = "line"
) -> DataFrame:
    """Like ``title_words``, but deduplicate the words within each title, without a shuffle."""
    distinct_words = array_distinct(tokenize_words(col(column), rules.delimiters))
    words = titles.withColumn("word", explode(distinct_words)).drop(column)
    return stopword_anti_join(words, rules.stop_words)


def prose_tokens(lines: DataFrame, column: str = "line") -> DataFrame:
    """Return one row per occurrence of a case-sensitive ``token``, except built-in stop words."""
    return remove_common_words(tokenize(lines, column=column))


def prose_words(lines: DataFrame, column: str = "line") -> DataFrame:
    """Return one row per occurrence of a non-empty ``word``, except built-in stop words."""
    word = prevent_filter_pushdown(normalize(col("token")))
    words = tokenize(lines, column=column).withColumn("word", word)
    return words.drop("token").filter(is_content_word(col("word")))
