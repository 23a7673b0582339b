"""Deterministic train/test split and reporting of test metrics."""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from pointrail.sources.tables import Table

_log = logging.getLogger(__name__)

# One in this many ids is held out for testing.
HOLDOUT_EVERY = 5


def is_held_out(id_column: str) -> Column:
    """Return whether a row is in the test set. Only its id is used, so the split is stable."""
    return col(id_column) % HOLDOUT_EVERY == 0


def publish_report(table: Table, metrics: DataFrame) -> None:
    """Overwrite the report table with a model's single row of test metrics and log it."""
    table.replace(metrics)
    if _log.isEnabledFor(logging.INFO):
        _log.info("%s: %s", table.folder.path, table.read().first().asDict())
