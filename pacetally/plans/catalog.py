"""Registry of the named queries and their reference SQL."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from pacetally.plans import (
    engagement,
    estimates,
    game_logs,
    ingest,
    live_monitoring,
    live_scores,
    maintenance,
    members,
    merges,
    networks,
    predictions,
    scores,
    transport,
    words,
)

Query = Callable[[SparkSession, str], DataFrame]

_QUERY_MODULES = (
    ingest,
    members,
    words,
    game_logs,
    scores,
    engagement,
    networks,
    live_scores,
    live_monitoring,
    merges,
    maintenance,
    estimates,
    predictions,
    transport,
)


def get_queries() -> dict[str, Query]:
    """Return all public functions defined in the query modules, keyed by name."""
    return {
        name: member
        for module in _QUERY_MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


def get_reference_sql(query: Query) -> str | None:
    """Return the DuckDB SQL equivalent of ``query``, or ``None`` if it has no reference SQL."""
    return getattr(inspect.getmodule(query), f"{query.__name__.upper()}_SQL", None)
