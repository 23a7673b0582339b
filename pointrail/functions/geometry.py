"""Plane geometry on pixel coordinates."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import atan2, col, floor, greatest, least, lit, sqrt, when


def difference(end_col: str, start_col: str) -> Column:
    """Return ``end_col - start_col`` as a long, since coordinates may span the full 32-bit range."""
    return col(end_col).cast("long") - col(start_col)


def length(dx: Column, dy: Column) -> Column:
    """Return the Euclidean length of a vector."""
    dx, dy = dx.cast("double"), dy.cast("double")
    return sqrt(dx * dx + dy * dy)


def signed_turn_angle(dx0: Column, dy0: Column, dx1: Column, dy1: Column) -> Column:
    """Return the angle in radians from one step to the next; null if either is null or zero-length."""
    dx0, dy0 = dx0.cast("double"), dy0.cast("double")
    both_nonzero = ((dx0 != 0) | (dy0 != 0)) & ((dx1 != 0) | (dy1 != 0))
    return when(both_nonzero, atan2(dx0 * dy1 - dy0 * dx1, dx0 * dx1 + dy0 * dy1))


def cell_index(coordinate_col: str, size: int | Column) -> Column:
    """Return the index of the half-open grid cell containing a coordinate; -1 maps to cell -1."""
    return floor(col(coordinate_col) / size)


def cell_columns(size: int) -> list[Column]:
    """Return the grid cell indices ``bin_x`` and ``bin_y`` for the columns ``x`` and ``y``."""
    return [cell_index("x", size).alias("bin_x"), cell_index("y", size).alias("bin_y")]


def clamp(value: Column, low: float, high: float) -> Column:
    """Clamp a non-null ``value`` to ``[low, high]``."""
    return least(greatest(value, lit(low)), lit(high))
