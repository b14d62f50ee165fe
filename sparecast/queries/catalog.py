"""Registry of predefined queries, keyed by name."""

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame

from sparecast.queries import (
    backtests,
    boosted,
    forecasts,
    history,
    launches,
    multivariate,
    panels,
    parts,
)

QUERY_MODULES = (
    forecasts,
    backtests,
    history,
    parts,
    boosted,
    launches,
    panels,
    multivariate,
)


def discover_queries(module: ModuleType) -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in a query module, keyed by name."""
    return {
        name: query
        for name, query in vars(module).items()
        if inspect.isfunction(query)
        and query.__module__ == module.__name__
        and not name.startswith("_")
    }


QUERIES = {
    name: query
    for module in QUERY_MODULES
    for name, query in discover_queries(module).items()
}
