"""Read plain text files: corpora, stop word lists and delimiter files."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    explode,
    lit,
    regexp_extract,
    regexp_extract_all,
    unhex,
    when,
)

from linklex import files
from linklex.scratch import create_scratch_dir

Paths = str | Sequence[str]

# File names that Spark skips or cannot open, even when the file is requested explicitly.
_UNREADABLE_NAME_PATTERN = re.compile(r"\..*|_[^=]*|.*\._COPYING_|.*:.*", re.DOTALL)

# Such files are read from a copy, named with this prefix plus the hex-encoded original name.
_COPY_MARKER = "copy~of~"
_COPY_NAME_BYTES = 110


def to_path_list(paths: Paths) -> list[str]:
    """Convert a path or a sequence of paths to a list."""
    return [paths] if isinstance(paths, str) else list(paths)


def text_scan(spark: SparkSession, paths: Paths) -> DataFrame:
    """Read files, directories or globs into the ``line`` column, one row per line.

    Directories are read recursively, skipping names that start with ``_`` or ``.`` (markers and
    in-progress files). An explicitly requested file is read regardless of its name. A path is
    treated as a glob only if the literal path does not exist.
    """
    return _read_lines(spark, paths).select(col("value").alias("line"))


def text_scan_by_file(spark: SparkSession, paths: Paths) -> DataFrame:
    """Read lines like ``text_scan``, adding each line's source ``file_name``."""
    scanned_name = col("_metadata.file_name")
    original_name = unhex(
        regexp_extract(scanned_name, f"^{_COPY_MARKER}([0-9a-f]+)", 1)
    ).cast("string")
    file_name = (
        when(original_name != "", original_name)
        .otherwise(scanned_name)
        .alias("file_name")
    )
    return _read_lines(spark, paths).select(file_name, col("value").alias("line"))


def stopword_scan(spark: SparkSession, paths: Paths) -> DataFrame:
    """Read stop words verbatim, one per line, into the ``word`` column."""
    return text_scan(spark, paths).toDF("word")


def delimiter_scan(spark: SparkSession, paths: Paths) -> str:
    """Read a file in which every character is a delimiter."""
    return collect_delimiters(text_scan(spark, paths))


def collect_delimiters(lines: DataFrame) -> str:
    """Collect the distinct characters in ``lines``. Unicode bounds the size of the result."""
    characters = lines.select(explode(regexp_extract_all("line", lit("(?s)."), 0)))
    return "".join(sorted(char for (char,) in characters.distinct().collect()))


def _read_lines(spark: SparkSession, paths: Paths) -> DataFrame:
    readable_paths = [
        resolved
        for path in to_path_list(paths)
        for resolved in _resolve_readable_paths(spark, path)
    ]
    return spark.read.text(readable_paths, recursiveFileLookup=True)


def _resolve_readable_paths(spark: SparkSession, path: str) -> list[str]:
    """Return globs that make Spark read each file matched by ``path`` exactly once."""
    if files.exists(spark, path):
        return [_resolve_readable_path(spark, path)]
    if path.rpartition("/")[2].startswith((".", "_")) or path.endswith("._COPYING_"):
        matches = files.glob_paths(spark, path)
        return [_resolve_readable_path(spark, match) for match in matches] or [path]
    return [path]


def _resolve_readable_path(spark: SparkSession, path: str) -> str:
    name = path.rpartition("/")[2]
    if _UNREADABLE_NAME_PATTERN.fullmatch(name) and files.is_file(spark, path):
        # Preserve the extension, which Spark uses to infer the compression codec.
        extension = "".join(re.findall(r"\.[a-z0-9]{1,8}$", name[1:]))
        hex_name = name.encode()[:_COPY_NAME_BYTES].hex()
        copy_path = f"{create_scratch_dir(spark, 'input').path}/{_COPY_MARKER}{hex_name}{extension}"
        files.copy_file(spark, path, copy_path)
        return copy_path
    return files.escape_glob(path)
