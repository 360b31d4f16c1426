"""URL canonicalization, so that equivalent URLs compare equal."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_contains,
    array_distinct,
    array_join,
    array_remove,
    coalesce,
    col,
    greatest,
    length,
    lit,
    lower,
    octet_length,
    regexp_extract,
    regexp_replace,
    replace,
    size,
    sort_array,
    split,
    try_reflect,
    url_decode,
    when,
)

# An optional scheme and user, the host (group 1), an optional port, the path (2) and the query (3).
_URL_PATTERN = (
    r"^\s*(?:(?:[A-Za-z][A-Za-z0-9+.-]*:)?//)?(?:[^/?#]*@)?"
    r"(\[[^\]/]*\]|[^/?#:\s]*)[^/?#]*([^?#\s]*)(?:\?([^#\s]*))?"
)

# Percent signs to leave undecoded: those that do not start a valid escape, and those that encode
# # % & / = or ?, since decoding these would change the URL's structure.
_LITERAL_PERCENT = r"(?i)%(?![0-9a-f]{2})|%(?=23|25|26|2f|3d|3f)"


def with_url_parts(df: DataFrame, url_col: str) -> DataFrame:
    """Add columns for the host ``labels``, path ``segments`` and sorted query ``parameters``.

    Percent-escapes are decoded. Hosts are lowercased, stripped of wildcards and converted to
    Punycode. Empty and dot segments are resolved. Scheme, user, port and fragment are ignored.
    """

    def split_component(group: int, separator: str) -> Column:
        component = _percent_decode(regexp_extract(url_col, _URL_PATTERN, group))
        return array_remove(split(component, separator), "")

    host = col("labels")
    punycode = try_reflect(lit("java.net.IDN"), lit("toASCII"), host)
    ascii_host = coalesce(when(octet_length(host) > length(host), punycode), host)
    return (
        df.withColumn(
            "labels",
            lower(array_join(array_remove(split_component(1, r"\."), "*"), ".")),
        )
        .withColumn("labels", array_remove(split(ascii_host, r"\."), ""))
        .withColumn("segments", array_remove(split_component(2, "/"), "."))
        .withColumn("segments", _resolve_parent_segments(col("segments")))
        .withColumn("parameters", sort_array(array_distinct(split_component(3, "&"))))
    )


def _percent_decode(text: Column) -> Column:
    """Decode percent-escapes, or return the text unchanged if they are not valid UTF-8."""
    escaped = replace(
        regexp_replace(text, _LITERAL_PERCENT, "%25"), lit("+"), lit("%2B")
    )
    decoded = url_decode(escaped)
    return when(text.contains("%") & ~decoded.contains("\ufffd"), decoded).otherwise(
        text
    )


def _resolve_parent_segments(segments: Column) -> Column:
    """Remove each ``..`` segment along with the segment before it."""

    def apply_segment(path: Column, segment: Column) -> Column:
        parent = F.slice(path, 1, greatest(size(path) - 1, lit(0)))
        return when(segment == "..", parent).otherwise(array_append(path, segment))

    resolved = aggregate(segments, array().cast("array<string>"), apply_segment)
    return when(array_contains(segments, ".."), resolved).otherwise(segments)
