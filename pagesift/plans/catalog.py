"""Registry of all named queries, used by the CLI and tests."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from pagesift.plans import (
    crawl,
    directory,
    estimates,
    ranking,
    requests,
    saved,
    scans,
    search,
    standing,
    steps,
    streams,
    words,
)

Query = Callable[..., DataFrame]

_MODULES = (
    directory,
    search,
    standing,
    requests,
    words,
    saved,
    crawl,
    streams,
    estimates,
    ranking,
    scans,
    steps,
)

QUERIES: dict[str, Query] = {
    name: function
    for module in _MODULES
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
    and function.__annotations__["return"] is DataFrame
}


def get_equivalent_sql(name: str) -> str | None:
    """Return the DuckDB SQL equivalent to the named query with its default arguments, if there is one."""
    return getattr(inspect.getmodule(QUERIES[name]), f"{name.upper()}_SQL", None)
