"""Registry of the predefined queries."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from waybill.queries import (
    applications,
    audits,
    operations,
    sending,
    sessions,
    streams,
    verification,
    wire,
)

Query = Callable[[SparkSession, str], DataFrame]


def all_queries() -> dict[str, Query]:
    """Return every public function defined in the query modules, keyed by name."""
    return {
        name: function
        for module in (
            applications,
            streams,
            sending,
            wire,
            sessions,
            verification,
            audits,
            operations,
        )
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
