"""Helpers that prevent Spark from evaluating an expensive expression twice."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import array, explode


def prevent_filter_pushdown(value: Column) -> Column:
    """Wrap ``value`` so later filters on it are not pushed down. Use at most once per ``select``.

    Spark pushes a filter below a projection by inlining the projected expression, which is then
    evaluated in both the filter and the projection. Filters on a generator's output are never
    pushed down.
    """
    return explode(array(value))
