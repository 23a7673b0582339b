"""Two-decimal formatting that does not depend on locale or on binary rounding errors."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import floor, lit

from pointrail.functions.times import floor_divide


def format_two_decimals(value: Column) -> Column:
    """Format a double to exactly two decimal places, rounding ties towards positive infinity."""
    return _format_hundredths(floor(value * 100 + 0.5))


def format_ratio(total: Column, count: Column) -> Column:
    """Format ``total / count`` to two decimal places, using integer arithmetic so ties round up."""
    return _format_hundredths(
        floor_divide(total.cast("decimal(30,0)") * 200 + count, count * 2)
    )


def _format_hundredths(hundredths: Column) -> Column:
    return (hundredths.cast("decimal(20,0)") * lit("0.01").cast("decimal(2,2)")).cast(
        "string"
    )
