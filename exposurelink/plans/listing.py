"""Registry of all predefined queries, keyed by name."""

import inspect
from importlib import import_module
from importlib.util import find_spec

from exposurelink.plans import (
    exposures,
    learning,
    news,
    register,
    replies,
    resolution,
    search,
    streams,
    uploads,
)

QUERIES = {
    name: query
    for module in (
        uploads,
        news,
        replies,
        exposures,
        register,
        search,
        resolution,
        learning,
        streams,
    )
    for name, query in vars(module).items()
    if inspect.isfunction(query)
    and query.__module__ == module.__name__
    and not name.startswith("_")
}


def equivalent_sql(name: str) -> str | None:
    """Return the query's DuckDB SQL equivalent, or None if its result is approximate or comes from a trained model."""
    module_name = f"{QUERIES[name].__module__}_sql"
    return (
        getattr(import_module(module_name), name.upper(), None)
        if find_spec(module_name)
        else None
    )
