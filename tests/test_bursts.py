"""Test title word burst detection against a brute-force search of all weekly state sequences."""

import math
from datetime import timedelta
from itertools import groupby, product
from random import Random

import pytest

from linklex.operators.bursts import title_word_bursts
from tests.awkward_site import MONDAY
from tests.support import rows, title_rules


def brute_force_bursts(weeks):
    """Return the bursts in each word's minimum-cost state sequence.

    ``weeks`` maps each week number, in order, to that week's titles as lists of words.
    """
    bursts = []
    num_pages = sum(map(len, weeks.values()))
    for word in {
        word for titles in weeks.values() for title in titles for word in title
    }:
        hits = {
            week: sum(word in title for title in titles)
            for week, titles in weeks.items()
        }
        if (base_rate := sum(hits.values()) / num_pages) >= 0.5:
            continue

        def emission_cost(week, factor):
            misses = len(weeks[week]) - hits[week]
            return -hits[week] * math.log(factor * base_rate) - misses * math.log(
                1 - factor * base_rate
            )

        def find_burst_runs(factors):
            runs = groupby(weeks, dict(zip(weeks, factors)).get)
            return [list(run) for factor, run in runs if factor == 2]

        def sequence_cost(factors):
            total = sum(map(emission_cost, weeks, factors)) + len(
                find_burst_runs(factors)
            ) * math.log(len(weeks))
            return round(total, 9), sum(factors)

        for run in find_burst_runs(
            min(product((1, 2), repeat=len(weeks)), key=sequence_cost)
        ):
            first_week, last_week = (
                (MONDAY + timedelta(weeks=run[i])).date() for i in (0, -1)
            )
            weight = pytest.approx(
                sum(emission_cost(week, 1) - emission_cost(week, 2) for week in run)
            )
            bursts.append(
                (word, first_week, last_week, sum(map(hits.get, run)), weight)
            )
    return sorted(bursts)


def collect_bursts(spark, weeks):
    rng = Random(0)
    week_bounds = [MONDAY, MONDAY + timedelta(weeks=1, seconds=-1)]
    records = [
        ("_".join(title) or None, rng.choice(week_bounds) + timedelta(weeks=week))
        for week, titles in weeks.items()
        for title in titles
    ]
    titles_df = spark.createDataFrame(
        [*records, ("w0_w1", None)], "line STRING, created_at TIMESTAMP"
    )
    return sorted(rows(title_word_bursts(titles_df, title_rules(spark))))


def test_omits_burst_whose_weight_equals_transition_cost(spark):
    weeks = {0: [["tie"]] * 2, 1: [[]] * 20, 2: [["wins"]] * 3, 3: [[]] * 20}
    actual = collect_bursts(spark, weeks)
    assert actual == brute_force_bursts(weeks) and [word for word, *_ in actual] == [
        "wins"
    ]
