"""Registry of all entry points that take a SparkSession and a data directory, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from bidhouse.audits import queries as audits
from bidhouse.incremental import queries as incremental
from bidhouse.models import queries as models
from bidhouse.plans import queries as plans
from bidhouse.reports import queries as reports
from bidhouse.streaming import queries as streaming

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in (plans, audits, incremental, reports, streaming, models)
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}
