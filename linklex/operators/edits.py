"""Transformations of the link edit feed, which has late, out-of-order and duplicate events.

An edit is *valid* if it has a source, a target and a timestamp, and its kind is ``add`` or
``remove``. Edits are applied in order of ``edited_at`` and then ``edit_id``, never in arrival
order. Except for ``is_valid``, ``filter_valid_edits`` and ``invalid_edits``, functions that
take edits expect the output of ``filter_valid_edits``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    date_add,
    desc,
    expr,
    lit,
    struct,
    when,
    zeroifnull,
)

from linklex.functions.times import (
    HOUR,
    MINUTE,
    elapsed_micros,
    period_index,
    period_start,
    week_start,
)
from linklex.operators.ranking import DEFAULT_TOP_N, number_rows, top_per_group
from linklex.operators.split_window import MAX, MIN, SUM, SplitWindow
from linklex.scratch import materialize

LINK_KEY = ["src", "dst"]
EDIT_ORDER = ["edited_at", "edit_id"]

VALID_EDIT_SCHEMA = (
    "src BIGINT, dst BIGINT, edited_at TIMESTAMP, edit_id BIGINT, is_add BOOLEAN"
)
LINK_STATE_SCHEMA = (
    "src BIGINT, dst BIGINT, present BOOLEAN, edit_id BIGINT, edited_at TIMESTAMP"
)

# Maximum inactivity gap within a session, and maximum delay for a removal to count as a revert.
SESSION_GAP = 30 * MINUTE
REVERT_WINDOW = HOUR


def is_valid() -> Column:
    """Return a non-null boolean column indicating whether a raw feed row is a valid edit."""
    has_required_fields = (
        col("src").isNotNull() & col("dst").isNotNull() & col("edited_at").isNotNull()
    )
    return (
        has_required_fields
        & col("edit_kind").isNotNull()
        & col("edit_kind").isin("add", "remove")
    )


def filter_valid_edits(feed: DataFrame) -> DataFrame:
    """Return valid rows as ``src, dst, edited_at, edit_id, is_add``, including duplicates."""
    is_add = (col("edit_kind") == "add").alias("is_add")
    return feed.filter(is_valid()).select(*LINK_KEY, *EDIT_ORDER, is_add)


def invalid_edits(feed: DataFrame) -> DataFrame:
    """Return the rows rejected by ``filter_valid_edits``, unchanged."""
    return feed.filter(~is_valid())


def deduplicate_edits(edits: DataFrame) -> DataFrame:
    """Keep one row for each ``edit_id``."""
    return edits.dropDuplicates(["edit_id"])


def get_latest_link_states(edits: DataFrame) -> DataFrame:
    """Return the latest state of each edited link: ``src, dst, present, edit_id, edited_at``."""
    return (
        edits.groupBy(*LINK_KEY)
        .agg(F.max(struct(*EDIT_ORDER, "is_add")).alias("last"))
        .select(
            *LINK_KEY,
            col("last.is_add").alias("present"),
            "last.edit_id",
            "last.edited_at",
        )
    )


def filter_newer_states(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return the ``incoming`` link states newer than the stored ones, adding ``was_present``."""
    previous_states = stored.select(
        *LINK_KEY,
        struct(*EDIT_ORDER).alias("stored_edit"),
        col("present").alias("was_present"),
    )
    never_edited = col("stored_edit.edit_id").isNull()
    return (
        incoming.join(previous_states, LINK_KEY, "left")
        .filter(never_edited | (struct(*EDIT_ORDER) > col("stored_edit")))
        .drop("stored_edit")
        .fillna({"was_present": False})
    )


def compute_count_changes(counts: DataFrame, states: DataFrame) -> DataFrame:
    """Compute count changes from ``filter_newer_states`` rows: ``page, old_cnt, new_cnt, outcome``."""
    delta = col("present").cast("int") - col("was_present").cast("int")
    old_count = col("old_cnt")
    new_count = col("new_cnt")
    outcome = (
        when(new_count == 0, "orphaned")
        .when(old_count == 0, "first_linked")
        .when(new_count > old_count, "up")
        .otherwise("down")
    )
    return (
        states.groupBy(col("dst").alias("page"))
        .agg(F.sum(delta).alias("gain"))
        .filter(col("gain") != 0)
        .join(counts, "page", "left")
        .withColumn("old_cnt", zeroifnull("cnt"))
        .withColumn("new_cnt", old_count + col("gain"))
        .select("page", "old_cnt", "new_cnt", outcome.alias("outcome"))
    )


def build_link_history(links: DataFrame, edits: DataFrame) -> DataFrame:
    """Build each link's validity periods (SCD Type 2): ``src, dst, period_no, valid_from, valid_to``.

    ``links`` come from the dump; their first period has a null ``valid_from``. An open period has a
    null ``valid_to``. Adding an existing link or removing a missing one is a no-op.
    """
    edited_links = edits.select(*LINK_KEY, lit(True).alias("is_add")).distinct()
    dump_links = materialize(
        links.select(*LINK_KEY).distinct().join(edited_links, LINK_KEY, "left")
    )
    # Treat a dump link as an add with a null timestamp, which sorts before every edit.
    events = deduplicate_edits(edits).unionByName(
        dump_links.filter("is_add"), allowMissingColumns=True
    )
    unedited_links = dump_links.filter(col("is_add").isNull()).select(
        *LINK_KEY, lit(1).alias("period_no")
    )
    return _build_validity_periods(events).unionByName(
        unedited_links, allowMissingColumns=True
    )


def links_as_of(history: DataFrame, timestamp: Column) -> DataFrame:
    """Return the ``src, dst`` pairs in a link history that existed at ``timestamp``."""
    has_started = col("valid_from").isNull() | (col("valid_from") <= timestamp)
    not_ended = col("valid_to").isNull() | (col("valid_to") > timestamp)
    return history.filter(has_started & not_ended).select(*LINK_KEY)


def weekly_rank_moves(edits: DataFrame, n: int = DEFAULT_TOP_N) -> DataFrame:
    """Return each UTC week's top ``n`` pages by net links gained, with their ``previous_place``."""
    week = week_start(col("edited_at")).alias("week_start")
    gains = materialize(
        deduplicate_edits(edits)
        .groupBy(week, col("dst").alias("page"))
        .agg(F.sum(when(col("is_add"), 1).otherwise(-1)).alias("gain"))
    )
    weekly_ranks = number_rows(
        gains, "ahead", [desc("gain"), desc("page")], ["week_start"]
    )
    previous_ranks = weekly_ranks.select(
        date_add("week_start", 7).alias("week_start"),
        "page",
        (col("ahead") + 1).alias("previous_place"),
    )
    top_pages = top_per_group(gains, ["week_start"], ["gain", "page"], n)
    return top_pages.join(previous_ranks, ["week_start", "page"], "left")


def hourly_counts(edits: DataFrame) -> DataFrame:
    """Count deduplicated edits by UTC hour and target: ``hour_start, page, adds, removes``."""
    hour_start = period_start(period_index(col("edited_at"), HOUR), HOUR).alias(
        "hour_start"
    )
    return edits.groupBy(hour_start, col("dst").alias("page")).agg(
        *_add_remove_counts()
    )


def aggregate_edit_bursts(edits: DataFrame) -> DataFrame:
    """Aggregate deduplicated edits into ``src, started_at, ended_at, adds, removes`` per half hour.

    A source's edits in the same half hour always belong to one session. This bounds the rows per
    source by the time range, regardless of how many edits it has.
    """
    half_hour = period_index(col("edited_at"), SESSION_GAP).alias("half_hour")
    time_bounds = [
        F.min("edited_at").alias("started_at"),
        F.max("edited_at").alias("ended_at"),
    ]
    return (
        edits.groupBy("src", half_hour)
        .agg(*time_bounds, *_add_remove_counts())
        .drop("half_hour")
    )


def merge_sessions(bursts: DataFrame) -> DataFrame:
    """Merge each source's bursts or sessions that are at most 30 minutes apart."""
    source_window = Window.partitionBy("src").orderBy("started_at")
    previous_end = F.max("ended_at").over(
        source_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        bursts.withColumn(
            "paused", elapsed_micros(previous_end, col("started_at")) > SESSION_GAP
        )
        .withColumn("session", count_if("paused").over(source_window))
        .groupBy("src", "session")
        .agg(
            F.min("started_at").alias("started_at"),
            F.max("ended_at").alias("ended_at"),
            F.sum("adds").alias("adds"),
            F.sum("removes").alias("removes"),
        )
        .drop("session")
    )


def find_link_reverts(edits: DataFrame) -> DataFrame:
    """Match each add in deduplicated edits to the link's next remove, if within an hour.

    Returns ``add_id, remove_id, src, dst, added_at, removed_at``. A single reverse-order pass finds
    the next remove, avoiding a cross product of adds and removes for heavily edited links.
    """
    descending_window = SplitWindow([desc(name) for name in EDIT_ORDER], LINK_KEY)
    removal = when(~col("is_add"), struct(*EDIT_ORDER))
    with_next_removal = descending_window.fold_preceding(
        descending_window.split(edits), MIN, removal=removal
    )
    within_revert_window = (
        elapsed_micros(col("edited_at"), col("removal.edited_at")) <= REVERT_WINDOW
    )
    return with_next_removal.filter(col("is_add") & within_revert_window).select(
        col("edit_id").alias("add_id"),
        col("removal.edit_id").alias("remove_id"),
        *LINK_KEY,
        col("edited_at").alias("added_at"),
        col("removal.edited_at").alias("removed_at"),
    )


def _add_remove_counts() -> list[Column]:
    return [count_if("is_add").alias("adds"), count_if(~col("is_add")).alias("removes")]


def _build_validity_periods(events: DataFrame) -> DataFrame:
    """Pair each link's state changes, which alternate between add and remove, into periods."""
    link_window = SplitWindow(EDIT_ORDER, LINK_KEY)
    event = struct(*EDIT_ORDER, "is_add")
    was_present = coalesce("previous.is_add", lit(False))
    state_changes = materialize(
        link_window.fold_preceding(link_window.split(events), MAX, previous=event)
        .filter(col("is_add") != was_present)
        .drop("previous")
    )
    return (
        link_window.fold_preceding(state_changes, SUM, earlier_flips=lit(1))
        .groupBy(*LINK_KEY, expr("earlier_flips div 2 + 1").alias("period_no"))
        .agg(
            F.max(when(col("is_add"), col("edited_at"))).alias("valid_from"),
            F.max(when(~col("is_add"), col("edited_at"))).alias("valid_to"),
        )
    )
