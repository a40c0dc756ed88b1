"""Registry of named queries: the public functions of each package's `queries` module."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from duewatch.analytics import queries as analytics
from duewatch.audits import queries as audits
from duewatch.models import queries as models
from duewatch.plans import queries as plans
from duewatch.reconciliation import queries as reconciliation
from duewatch.sources import queries as sources

NAMED_QUERIES: dict[str, Callable[..., DataFrame]] = {
    name: query
    for module in (plans, reconciliation, sources, audits, analytics, models)
    for name, query in inspect.getmembers(module, inspect.isfunction)
    if query.__module__ == module.__name__ and not name.startswith("_")
}
