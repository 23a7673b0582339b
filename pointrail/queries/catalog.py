"""Registry of built-in queries by name, used by the CLI."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from pointrail.queries import activity, gestures, ingest, live, models, movement

QUERIES: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in (activity, movement, gestures, ingest, live, models)
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}
