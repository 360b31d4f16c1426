"""Read and write count files: ``key<TAB>count`` lines keyed by word or page id."""

from __future__ import annotations

from typing import Literal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    left,
    length,
    lit,
    posexplode,
    regexp_replace,
    split,
    substring_index,
    url_decode,
    url_encode,
    when,
)

from linklex import files
from linklex.functions.integers import parse_integer
from linklex.sources.sinks import BYTE_ORDER_MARK, write_partitioned_lines
from linklex.sources.text import Paths, text_scan

KeyKind = Literal["word", "page"]

RUN_COLUMNS = ("run_name", "key_kind")


def counts_scan(spark: SparkSession, paths: Paths, key_kind: KeyKind) -> DataFrame:
    """Load a count file as ``word, cnt`` or ``page, cnt``, skipping malformed lines."""
    return _parse_valid_counts(text_scan(spark, paths), key_kind).select(
        key_kind, "cnt"
    )


def top_counts_scan(spark: SparkSession, path: str, key_kind: KeyKind) -> DataFrame:
    """Load a top-N report from a single small file, with each row's line number in ``pos``."""
    report = spark.read.text(path, wholetext=True)
    # Unlike the line reader, the wholetext reader does not strip a leading byte order mark.
    content = regexp_replace("value", f"^{BYTE_ORDER_MARK}", "")
    lines = report.select(posexplode(split(content, "\n")).alias("pos", "line"))
    return _parse_valid_counts(lines, key_kind).select(
        key_kind, "cnt", col("pos").cast("bigint")
    )


def parse_counts(lines: DataFrame) -> DataFrame:
    """Add ``word``, ``page``, ``cnt`` and ``readable`` to rows of ``line`` and ``key_kind``.

    Lines are split at the last tab, so words may contain tabs. Words are kept verbatim.
    ``readable`` is false if the line has no tab, or if its count or page key is not an integer.
    """
    line = col("line")
    count_text = substring_index(line, "\t", -1)
    key = when(line.contains("\t"), left(line, length(line) - length(count_text) - 1))
    has_key = col("word").isNotNull() | col("page").isNotNull()
    return lines.withColumns(
        {
            "word": when(col("key_kind") == "word", key),
            "page": when(col("key_kind") == "page", parse_integer(key)),
            "cnt": parse_integer(count_text),
        }
    ).withColumn("readable", has_key & col("cnt").isNotNull())


def archive_sink(lines: DataFrame, path: str, order: str | None = None) -> None:
    """Write the lines of multiple runs, partitioned as ``run_name=.../key_kind=...``.

    With ``order``, each run becomes one file sorted by that column; use it for small runs only.
    """
    encoded_df = lines.withColumns({name: url_encode(name) for name in RUN_COLUMNS})
    write_partitioned_lines(encoded_df, path, RUN_COLUMNS, order)


def archive_scan(spark: SparkSession, path: str) -> DataFrame:
    """Read every run in an archive as ``run_name, key_kind, line``.

    Each run's ``key_kind`` comes from its partition directory.
    """
    schema = "run_name STRING, key_kind STRING, line STRING"
    if not any(name.startswith("run_name=") for name in files.list_names(spark, path)):
        return spark.createDataFrame([], schema)
    archive_df = spark.read.schema(schema).text(path)
    # Spark reads an empty partition value back as null.
    decoded_columns = [
        coalesce(url_decode(name), lit("")).alias(name) for name in RUN_COLUMNS
    ]
    return archive_df.select(*decoded_columns, "line")


def _parse_valid_counts(lines: DataFrame, key_kind: KeyKind) -> DataFrame:
    if key_kind not in ("word", "page"):
        raise ValueError(f"key_kind must be 'word' or 'page', not {key_kind!r}")
    return parse_counts(lines.withColumn("key_kind", lit(key_kind))).filter("readable")
