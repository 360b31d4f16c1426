"""Burst detection for title words (Kleinberg, KDD 2002).

Each week, a word is either in the baseline state and occurs at its overall rate, or in the burst
state and occurs at twice that rate. The cost of a state sequence is its negative log-likelihood
plus ln(weeks) per burst. The Viterbi algorithm finds the minimum-cost sequence. With two states, it
only needs to track the ``lead``: the cost advantage of the best sequence ending in the burst state
over the best one ending in the baseline state.

A burst never starts or ends in a week without the word. Only weeks with the word are therefore
processed, and a burst spans either all or none of the gap before each one.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    broadcast,
    col,
    collect_list,
    count,
    get,
    greatest,
    inline,
    least,
    lit,
    log1p,
    sequence,
    size,
    sort_array,
    struct,
    when,
)

from linklex.functions.times import week_start
from linklex.operators.ranking import sum_preceding
from linklex.operators.tokens import TitleRules, distinct_title_words
from linklex.scratch import materialize

BURST_FACTOR = 2

# Costs within this tolerance are tied, to absorb floating-point error. Ties favor the baseline state.
_TIE_TOLERANCE = 1e-10


def title_word_bursts(titles: DataFrame, rules: TitleRules) -> DataFrame:
    """Return one row per burst: ``word, first_week, last_week, page_count, weight``.

    Weeks start on Monday in UTC, and only weeks in which a page was created are counted. A word
    counts once per title. ``weight`` is the cost saved by the burst state over those weeks. Pages
    with a null ``created_at`` are ignored, and a word in at least half of all titles cannot burst.
    """
    dated_titles = titles.dropna(subset="created_at")
    pages = dated_titles.select(week_start(col("created_at")).alias("week"), "line")
    weeks = pages.groupBy("week").agg(count("*").alias("pages"))
    weeks = materialize(sum_preceding(weeks, "earlier_pages", col("pages"), ["week"]))
    week_count, page_count = weeks.agg(count("*"), F.sum("pages")).first()

    # The broadcast table and each word's collected series are bounded by the number of weeks.
    series = sort_array(collect_list(struct("week", "hits", "pages", "earlier_pages")))
    base_rate = col("hits") / lit(page_count)
    word_series = (
        distinct_title_words(pages, rules)
        .groupBy("word", "week")
        .agg(count("*").alias("hits"))
        .join(broadcast(weeks), "week")
        .groupBy("word")
        .agg(series.alias("series"), F.sum("hits").alias("hits"))
        .filter(BURST_FACTOR * col("hits") < lit(page_count))
        .withColumn("miss_cost", log1p(-base_rate) - log1p(-BURST_FACTOR * base_rate))
    )
    bursts = word_series.select(
        "*", inline(_find_min_cost_bursts(math.log(max(week_count, 1))))
    )
    first, last = (col("series")[col(bound)] for bound in ("first", "last"))
    weekly_hits = F.slice(
        "series.hits", col("first") + 1, col("last") - col("first") + 1
    )
    hits = aggregate(weekly_hits, lit(0).cast("bigint"), lambda acc, x: acc + x)
    return bursts.select(
        "word",
        first["week"].alias("first_week"),
        last["week"].alias("last_week"),
        hits.alias("page_count"),
        _burst_cost_saving(
            hits, _cumulative_pages(last) - first["earlier_pages"]
        ).alias("weight"),
    )


def _find_min_cost_bursts(burst_cost: float) -> Column:
    """Return the ``first`` and ``last`` index in ``series`` of each burst.

    A week with a positive lead is in a burst, which extends back to the last gap that was too costly
    to span. The backtracking path is thus known during the forward pass, so one pass is enough.
    """

    def make_state(lead: Column, first: Column, bursts: Column) -> Column:
        return struct(lead.alias("lead"), first.alias("first"), bursts.alias("bursts"))

    def viterbi_step(state: Column, index: Column) -> Column:
        week = get("series", index)
        previous_week = get("series", index - 1)
        gap_pages = week["earlier_pages"] - _cumulative_pages(previous_week)
        lead_after_gap = least(state["lead"], lit(0.0)) + _burst_cost_saving(
            lit(0), gap_pages
        )
        first = when(
            lead_after_gap > _TIE_TOLERANCE - burst_cost, state["first"]
        ).otherwise(index)
        lead = greatest(lead_after_gap, lit(-burst_cost)) + _burst_cost_saving(
            week["hits"], week["pages"]
        )
        closed_bursts = F.filter(state["bursts"], lambda burst: burst["first"] < first)
        updated_bursts = array_append(
            closed_bursts, struct(first.alias("first"), index.alias("last"))
        )
        return make_state(
            lead,
            first,
            when(lead > _TIE_TOLERANCE, updated_bursts).otherwise(state["bursts"]),
        )

    initial_state = make_state(
        lit(0.0), lit(0), array().cast("array<struct<first: int, last: int>>")
    )
    return aggregate(sequence(lit(0), size("series") - 1), initial_state, viterbi_step)[
        "bursts"
    ]


def _burst_cost_saving(hits: Column, pages: Column) -> Column:
    """Return the cost saved by the burst state when ``hits`` out of ``pages`` contain the word."""
    return hits * math.log(BURST_FACTOR) - (pages - hits) * col("miss_cost")


def _cumulative_pages(week: Column) -> Column:
    return week["earlier_pages"] + week["pages"]
