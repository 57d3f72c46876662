"""Registry of queries by name, for the CLI and other tools that select a query at runtime."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from tallyhouse.operators.consolidation import queries as consolidation
from tallyhouse.operators.controls import queries as controls
from tallyhouse.operators.estimates import queries as estimates
from tallyhouse.operators.history import queries as history
from tallyhouse.operators.models import queries as models
from tallyhouse.operators.reports import queries as reports
from tallyhouse.sources import queries as sources
from tallyhouse.streaming import queries as streaming
from tallyhouse.warehouse import queries as warehouse

QUERIES: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in (
        sources,
        warehouse,
        reports,
        history,
        controls,
        consolidation,
        estimates,
        models,
        streaming,
    )
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}
