"""Parse and format link dumps: text lines of the form ``source: target target ...``.

Lines are split on colons. The first field is the source, the second contains any number of
space-separated targets, and later fields are ignored. Parsing produces an *adjacency* table with
one row per line: ``src`` and the ordered array ``dsts``, including duplicates and self-links.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import Literal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    concat,
    concat_ws,
    explode,
    inline,
    lit,
    raise_error,
    size,
    struct,
    substring_index,
    when,
)

from linklex.functions.evaluation import prevent_filter_pushdown
from linklex.functions.integers import all_parsed, parse_integer, parse_integers
from linklex.functions.text import is_blank, normalize, split_trimmed_tokens
from linklex.sources.text import Paths, text_scan

OnError = Literal["fail", "drop"]
_FieldParser = Callable[[Column], Column]

WELL_FORMED_STATUSES = ("ok", "extra_fields")
MALFORMED_STATUSES = ("no_colon", "bad_source", "bad_target")


def adjacency_scan(
    spark: SparkSession, paths: Paths, on_error: OnError = "fail"
) -> DataFrame:
    """Load a dump with integer ids from text files."""
    return parse_adjacency(text_scan(spark, paths), on_error)


def adjacency_scan_named(
    spark: SparkSession, paths: Paths, on_error: OnError = "fail"
) -> DataFrame:
    """Load a dump that uses names as ids from text files."""
    return parse_named_adjacency(text_scan(spark, paths), on_error)


def parse_adjacency(lines: DataFrame, on_error: OnError = "fail") -> DataFrame:
    """Parse lines with integer ids.

    Blank lines are skipped. A line without a colon, or with an id that is not a 64-bit integer,
    fails the job, or is dropped entirely if ``on_error`` is ``"drop"``.
    """
    is_well_formed = col("src").isNotNull() & all_parsed(col("dsts"))
    return _handle_malformed_lines(_with_integer_ids(lines), is_well_formed, on_error)


def parse_named_adjacency(lines: DataFrame, on_error: OnError = "fail") -> DataFrame:
    """Parse lines that use names as ids, trimming and lowercasing each name.

    Any string is a valid name, so ``007`` differs from ``7``, and a line is malformed only if it
    has no colon.
    """
    parsed_df = _with_ids(
        lines, normalize, lambda targets: split_trimmed_tokens(normalize(targets), " ")
    )
    return _handle_malformed_lines(parsed_df, col("dsts").isNotNull(), on_error)


def force_full_parse(adjacency: DataFrame) -> None:
    """Parse every line, so malformed input fails the job even if its result needs no rows."""
    adjacency.write.format("noop").mode("overwrite").save()


def classify_lines(lines: DataFrame) -> DataFrame:
    """Add a parse ``status`` and a ``links`` count to each line of a dump with integer ids.

    The status is the first match among ``blank``, ``no_colon``, ``bad_source``,
    ``bad_target``, ``extra_fields`` and ``ok``. Only the last two produce links.
    """
    status = (
        when(is_blank(col("line")), "blank")
        .when(col("dsts").isNull(), "no_colon")
        .when(col("src").isNull(), "bad_source")
        .when(~all_parsed(col("dsts")), "bad_target")
        .when(substring_index("line", ":", 2) != col("line"), "extra_fields")
        .otherwise("ok")
    )
    link_count = when(
        col("status").isin(*WELL_FORMED_STATUSES), size("dsts")
    ).otherwise(0)
    return (
        _with_integer_ids(lines)
        .withColumn("status", status)
        .select(*lines.columns, "status", link_count.alias("links"))
    )


def format_adjacency(adjacency: DataFrame) -> DataFrame:
    """Format an adjacency table as dump lines."""
    targets = col("dsts").cast("array<string>")
    source = concat(col("src").cast("string"), lit(":"))
    return adjacency.select(concat_ws(" ", source, targets).alias("line"))


def _with_ids(
    lines: DataFrame, parse_source: _FieldParser, parse_targets: _FieldParser
) -> DataFrame:
    """Add ``src`` and ``dsts``; ``dsts`` is null for a line without a colon.

    The source is parsed first, so a join on it can drop a line before its targets are parsed.
    """
    second_field = substring_index(substring_index("line", ":", 2), ":", -1)
    return (
        lines.withColumn("src", parse_source(substring_index("line", ":", 1)))
        .withColumn("targets", when(col("line").contains(":"), second_field))
        .select(
            *lines.columns,
            "src",
            prevent_filter_pushdown(parse_targets(col("targets"))).alias("dsts"),
        )
    )


def _with_integer_ids(lines: DataFrame) -> DataFrame:
    return _with_ids(lines, parse_integer, parse_integers)


def _handle_malformed_lines(
    parsed_df: DataFrame, is_well_formed: Column, on_error: OnError
) -> DataFrame:
    if on_error == "drop":
        # Use a generator: Spark pushes a join on ``src`` below it, but not below a filter.
        return parsed_df.select(
            "src", explode(when(is_well_formed, array("dsts"))).alias("dsts")
        )
    if on_error == "fail":
        # Both columns derive from the validation, so no downstream filter can hide a bad line.
        parse_error = raise_error(concat(lit("malformed link line: "), col("line")))
        valid_record = when(is_well_formed, array(struct("src", "dsts")))
        return parsed_df.select(
            inline(valid_record.when(~is_blank(col("line")), parse_error))
        )
    raise ValueError(f"on_error must be 'fail' or 'drop', not {on_error!r}")
