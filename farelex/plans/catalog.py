"""Registry of predefined queries, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from farelex.plans import (
    learning,
    pricing,
    text_steps,
    text_tables,
    trip_patterns,
    trip_quality,
    trip_steps,
    trip_tables,
    vendor_reports,
    words,
)

Query = Callable[[SparkSession, str], DataFrame]

_MODULES = (
    vendor_reports,
    pricing,
    trip_tables,
    trip_quality,
    trip_patterns,
    words,
    text_tables,
    learning,
    trip_steps,
    text_steps,
)

QUERIES: dict[str, Query] = {
    name: function
    for module in _MODULES
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}
