"""Registry of the predefined queries by name, used by the CLI."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from linklex.plans import (
    edits,
    estimates,
    file_jobs,
    graph,
    leagues,
    links,
    loading,
    models,
    search,
    streams,
    words,
)

_MODULES = (
    file_jobs,
    loading,
    words,
    search,
    links,
    leagues,
    edits,
    streams,
    graph,
    estimates,
    models,
)

# Every public function defined in these modules is registered as a query.
QUERIES: dict[str, Callable[..., DataFrame]] = {
    name: member
    for module in _MODULES
    for name, member in vars(module).items()
    if inspect.isfunction(member)
    and inspect.getmodule(member) is module
    and name[0] != "_"
}
