"""Predefined queries over a warehouse directory, each a function of ``(spark, data_dir)``.

Plans that write data take an ``output`` directory, which defaults to a new path under the session's
shared directory. Each ``*_sql`` module holds DuckDB reference queries for the matching plan module,
and the tests compare their results with the Spark results.
"""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from feedgauge.plans import (
    alerts,
    daily,
    deliveries,
    engagement,
    estimates,
    logs,
    network,
    nodes,
    predictions,
    reports,
)


def all_plans() -> dict[str, Callable[..., DataFrame]]:
    """Return all plan functions, keyed by name."""
    return {
        name: function
        for module in (
            reports,
            daily,
            alerts,
            deliveries,
            nodes,
            engagement,
            logs,
            estimates,
            network,
            predictions,
        )
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
