"""Flag captures using the blocklist entries that were in effect at fetch time.

A blocklist is a change log of ``pattern, action, dated_at`` with an optional ``expires_at``. A
pattern is a host, which also matches its subdomains, followed by any number of whole path segments.
The action is ``block``, ``allow`` or ``remove``. A pattern with a query matches only its exact path
with exactly those parameters, in any order; a single-parameter pattern also allows other parameters.

The lookup is an as-of join. A range join would pair every capture of a high-traffic host with that
host's entire history. Instead, captures and intervals are sorted into one timeline per pattern and
split into equal-sized chunks, and each capture takes the latest interval that started before it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_position,
    array_union,
    bool_or,
    col,
    concat,
    concat_ws,
    desc,
    element_at,
    explode,
    least,
    length,
    lit,
    lower,
    sequence,
    size,
    split,
    struct,
    substring_index,
    transform,
    trim,
    when,
    zeroifnull,
)

from linklex.llm.addresses import with_url_parts
from linklex.operators.skew import salted_join
from linklex.operators.split_window import MAX, MIN, SplitWindow
from linklex.scratch import materialize

# In ascending priority, used to break ties between entries with the same pattern and timestamp.
ACTIONS = ["remove", "allow", "block"]


def build_validity_intervals(entries: DataFrame) -> DataFrame:
    """Return ``pattern, action, valid_from, valid_to`` for each ``block`` or ``allow`` entry.

    An entry is valid from its date (inclusive) until its expiry or the pattern's next entry
    (exclusive). ``valid_to`` is null if there is neither. Entries without a host, a date or a known
    action are ignored. Duplicate entries are collapsed, keeping the latest expiry.
    """
    expiry = col("expires_at") if "expires_at" in entries.columns else lit(None)
    path_segments = array_append("segments", _query_segment(col("parameters")))
    parsed = with_url_parts(entries, "pattern").select(
        _pattern_key(col("labels"), path_segments).alias("pattern"),
        col("dated_at").cast("timestamp").alias("valid_from"),
        array_position(lit(ACTIONS), lower(trim("action"))).alias("priority"),
        expiry.cast("timestamp").alias("expires_at"),
    )
    parsed = parsed.filter(
        col("pattern").rlike("^[^/]")
        & col("valid_from").isNotNull()
        & (col("priority") > 0)
    )
    top_entry = F.max(struct("priority", col("expires_at").isNull(), "expires_at"))
    changes = parsed.groupBy("pattern", "valid_from").agg(top_entry.alias("entry"))

    newest_first = SplitWindow([desc("valid_from")], ["pattern"])
    changes = newest_first.split(
        changes.select("*", "entry.priority", "entry.expires_at").drop("entry")
    )
    intervals = newest_first.fold_preceding(
        changes, MIN, replaced_at=col("valid_from")
    ).select(
        "pattern",
        element_at(lit(ACTIONS), col("priority").cast("int")).alias("action"),
        "valid_from",
        least("expires_at", "replaced_at").alias("valid_to"),
    )
    return intervals.filter(
        (col("action") != "remove") & _is_before("valid_from", "valid_to")
    )


def flag_blocked_captures(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """Add ``blocked`` and the matched entry's ``listed_as, listed_since`` to ``url, fetched_at`` rows.

    Among the active entries, the longest host takes precedence, then the longest path and query.
    URLs and patterns of any length are normalized with ``with_url_parts`` before comparison.

    A capture that matches no entry is not blocked and has nulls in the other two columns. This
    includes captures with a null timestamp or a null or hostless URL. All rows are returned,
    including duplicates. Existing columns with these three names are overwritten, and an empty
    blocklist blocks nothing.
    """
    intervals = materialize(build_validity_intervals(entries))
    # Pack the input columns into a struct to avoid name collisions with the helper columns.
    rows = captures.select(
        col("url").cast("string"),
        col("fetched_at").cast("timestamp"),
        struct("*").alias("row"),
    )
    lookups = _match_url_patterns(rows.select("url", "fetched_at").dropna(), intervals)

    interval = struct("valid_from", "valid_to", "action").alias("interval")
    start_events = intervals.select(
        "pattern", col("valid_from").alias("fetched_at"), interval
    )
    # Interval rows have a null URL, so they sort before captures with the same timestamp.
    timeline = SplitWindow(["fetched_at", "url"], ["pattern"])
    events = timeline.split(
        materialize(lookups.unionByName(start_events, allowMissingColumns=True))
    )
    active_matches = timeline.fold_preceding(
        events, MAX, latest=col("interval")
    ).filter(
        col("url").isNotNull()
        & col("latest").isNotNull()
        & _is_before("fetched_at", "latest.valid_to")
    )

    host_length = length(substring_index("pattern", "/", 1))
    most_specific = F.max(struct(host_length, length("pattern"), "pattern", "latest"))
    best_matches = active_matches.groupBy("url", "fetched_at").agg(
        most_specific.alias("entry")
    )
    best_matches = materialize(
        best_matches.select("url", "fetched_at", "entry.pattern", "entry.latest")
    )
    flagged_row = (
        col("row")
        .withField("blocked", col("latest.action").eqNullSafe("block"))
        .withField("listed_as", col("pattern"))
        .withField("listed_since", col("latest.valid_from"))
    )
    rows = rows.join(best_matches, ["url", "fetched_at"], "left")
    return rows.withColumn("row", flagged_row).select("row.*")


def _match_url_patterns(captures: DataFrame, intervals: DataFrame) -> DataFrame:
    """Pair each distinct capture with every blocklist ``pattern`` that matches its URL."""
    # Cap key depth at that of the deepest pattern, so a very long URL yields only a few join keys.
    pattern_parts = split(substring_index("pattern", "/", 1), r"\."), split(
        "pattern", "/"
    )
    depths = (zeroifnull(F.max(size(parts))) for parts in pattern_parts)
    max_labels, max_depth, has_queries = intervals.agg(
        *depths, bool_or(col("pattern").contains("/?"))
    ).first()
    labels = col("labels")
    segments = col("segments")
    parameters = col("parameters")
    single_queries = transform(
        parameters, lambda parameter: _query_segment(array(parameter))
    )
    no_query = array(lit(None).cast("string"))
    queries = array_union(
        array_append(single_queries, _query_segment(parameters)), no_query
    )
    include_queries = lit(bool(has_queries)) & (col("m") == size(segments))

    def explode_lengths(parts: Column, start: int, limit: int) -> Column:
        return explode(sequence(lit(start), least(size(parts), lit(max(limit, start)))))

    candidate_keys = (
        with_url_parts(captures, "url")
        .filter(size(labels) > 0)
        .withColumn("n", explode_lengths(labels, 1, max_labels))
        .withColumn("m", explode_lengths(segments, 0, max_depth - 1))
        .withColumn(
            "query", explode(when(include_queries, queries).otherwise(no_query))
        )
        .withColumn("steps", array_append(F.slice(segments, 1, "m"), col("query")))
        .withColumn(
            "pattern", _pattern_key(F.slice(labels, -col("n"), "n"), col("steps"))
        )
        .select("pattern", "fetched_at", "url")
    )
    patterns = materialize(intervals.select("pattern").distinct())
    return salted_join(candidate_keys, patterns, "pattern", "left_semi").distinct()


def _query_segment(parameters: Column) -> Column:
    """Format query parameters as a trailing path segment, or null if there are none."""
    return when(size(parameters) > 0, concat(lit("?"), array_join(parameters, "&")))


def _pattern_key(labels: Column, segments: Column) -> Column:
    return concat_ws("/", array_join(labels, "."), segments)


def _is_before(time_col: str, end_col: str) -> Column:
    return col(end_col).isNull() | (col(time_col) < col(end_col))
