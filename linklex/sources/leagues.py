"""Read league files. A league is a selected set of pages; duplicate entries have no effect."""

from __future__ import annotations

from typing import Literal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode

from linklex.functions.integers import parse_integer
from linklex.functions.text import normalize, split_trimmed_tokens
from linklex.sources.text import Paths, text_scan

LeagueLayout = Literal["tokens", "lines"]


def league_scan(
    spark: SparkSession, paths: Paths, layout: LeagueLayout = "tokens"
) -> DataFrame:
    """Load a league into the ``page`` column, one row per entry.

    The ``tokens`` layout has any number of space-separated integer ids per line. The ``lines``
    layout has one name per line.
    """
    parsers = {"tokens": parse_league, "lines": parse_named_league}
    if layout not in parsers:
        raise ValueError(f"layout must be 'tokens' or 'lines', not {layout!r}")
    return parsers[layout](text_scan(spark, paths))


def parse_league_tokens(lines: DataFrame) -> DataFrame:
    """Return one row per non-empty, trimmed ``token``, with its ``page`` id or null if invalid."""
    return (
        lines.withColumn("token", explode(split_trimmed_tokens(col("line"), " ")))
        .filter(col("token") != "")
        .withColumn("page", parse_integer(col("token")))
        .drop("line")
    )


def parse_league(lines: DataFrame) -> DataFrame:
    """Parse the integer ids in ``lines``, ignoring other tokens and preserving other columns."""
    return parse_league_tokens(lines).filter(col("page").isNotNull()).drop("token")


def parse_named_league(lines: DataFrame) -> DataFrame:
    """Parse each line as one trimmed, lowercased name, even if it is empty or contains spaces."""
    return lines.filter(col("line").isNotNull()).select(
        normalize(col("line")).alias("page")
    )
