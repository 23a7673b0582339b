"""Path simplification for rendering and storage (Douglas and Peucker, 1973).

A span is the part of a path between two retained points. Its farthest point is retained if its
distance exceeds the tolerance, which splits the span into two independent spans. A session that
fits in one task is simplified entirely within that task.

Longer sessions are partitioned into blocks. The farthest point of a span that crosses blocks is
always one of a few candidates on a block's outline, so those spans are resolved first, using only
the candidates and recursing if needed. All remaining spans then lie within a single block. When
nearly all points are candidates, as in a repeated loop, a span is processed from both ends, one
block per pass. The result is exact, and no task holds much more than one block.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, explode, lit, when

from pointrail.defaults import SESSION_GAP_MS
from pointrail.functions.outlines import (
    find_farthest_points,
    convex_hull_indices,
    is_farthest_candidate,
    previous_occurrence_indices,
)
from pointrail.functions.times import floor_divide
from pointrail.operators.points import SOURCE_KEYS, TIME_ORDER
from pointrail.operators.runs import merge_spans, time_spans, with_sessions
from pointrail.plans.joins import join_dimension, union_all
from pointrail.plans.slicing import Slicing
from pointrail.plans.tasks import repartition_for_cpu
from pointrail.plans.workspace import stored

# ``span`` identifies the parts of a session that are processed independently. Splitting stops
# between two points of the same ``block``, and points flagged ``is_pinned`` are always retained.
_SPAN_KEYS = ["source_id", "session_no", "span"]
_COLUMNS = [*_SPAN_KEYS, "point_no", "block", "is_pinned", "id", "x", "y"]
_REMAINDER_COLUMNS = ["from_no", "split_no", "to_no"]

_stored = partial(stored, name="simplify")


def simplify_sessions(
    points: DataFrame,
    tolerance: float = 2,
    gap_ms: int = SESSION_GAP_MS,
    max_task_points: int = 100_000,
) -> DataFrame:
    """Return the points that approximate each session's path to within ``tolerance`` pixels."""

    def init_spans(df: DataFrame) -> DataFrame:
        span_columns = {
            "span": lit(0).cast("long"),
            "block": df.point_no,
            "is_pinned": lit(False),
        }
        return df.withColumns(span_columns).select(_COLUMNS)

    def has_long_session() -> bool:
        sessions = merge_spans(_stored(time_spans(points, gap_ms)), gap_ms)
        return not sessions.where(col("n_points") > max_task_points).isEmpty()

    slicing = Slicing.plan(points, SOURCE_KEYS, TIME_ORDER, before=1)
    df = with_sessions(points, gap_ms, slicing)
    if slicing.largest_group > max_task_points and has_long_session():
        df = _stored(init_spans(slicing.numbered(df, "point_no")))
        simplified = _thin_any_length(df, tolerance, max_task_points)
    else:
        simplified = _simplify_spans(
            init_spans(df.withColumn("point_no", slicing.ordinal())), tolerance
        )
    return simplified.select("id", "source_id", "session_no", "x", "y")


def _thin_any_length(
    df: DataFrame, tolerance: float, max_points: int, block_size: int = 1
) -> DataFrame:
    """Recursively simplify sessions of any length, given in blocks of up to ``block_size`` rows."""
    sizes = df.groupBy(*_SPAN_KEYS).agg(count("*").alias("size"))
    long_spans = _stored(sizes.where(col("size") > max_points))
    if long_spans.isEmpty():
        return _simplify_spans(df, tolerance)
    if block_size > max_points // 2:
        # There are so many candidate points that larger blocks would not fit in a task.
        return _split_until_short(df, tolerance, max_points).dropDuplicates(["id"])

    with_sizes = join_dimension(df, long_spans, _SPAN_KEYS)
    short_span_rows = with_sizes.where(col("size").isNull()).select(_COLUMNS)
    blocks = (
        with_sizes.where(col("size").isNotNull())
        .withColumn("span", floor_divide(col("block"), max_points // block_size))
        .select(_COLUMNS)
    )
    span_to_block = {"block": col("span"), "span": lit(0).cast("long")}
    candidates = _stored(
        _map_spans(blocks, _filter_exposed_rows).withColumns(span_to_block)
    )
    max_candidates = (
        candidates.groupBy(*_SPAN_KEYS, "block").count().agg(F.max("count")).first()[0]
    )
    vertices = _stored(
        _thin_any_length(candidates, tolerance, max_points, max_candidates)
    )
    vertex_bounds = vertices.groupBy(
        "source_id", "session_no", col("block").alias("span")
    ).agg(F.min("point_no").alias("from_no"), F.max("point_no").alias("to_no"))
    between_vertices = (
        blocks.join(vertex_bounds, _SPAN_KEYS)
        .where(col("point_no").between(col("from_no"), col("to_no")))
        .join(vertices.select("id", lit(True).alias("is_corner")), "id", "left")
        .withColumn("is_pinned", col("is_corner").isNotNull())
    )
    return _simplify_spans(
        short_span_rows.union(between_vertices.select(_COLUMNS)), tolerance
    )


def _split_until_short(df: DataFrame, tolerance: float, max_points: int) -> DataFrame:
    """Simplify spans in which most points are candidates; span endpoints may be duplicated.

    In each pass, one task receives the points near both ends of a long span plus the convex hulls
    of its interior. It keeps splitting until a split falls in the interior, so each pass shortens
    the span by at least half of ``max_points``, regardless of how many splits that takes.
    """
    results = []
    point_no = col("point_no")
    split_no = col("split_no")
    resolved_schema = df.withColumns(
        dict.fromkeys(_REMAINDER_COLUMNS, lit(None).cast("long"))
    ).schema
    while True:
        bounds = df.groupBy(*_SPAN_KEYS).agg(
            (F.min(point_no) + max_points // 2).alias("inner_from"),
            (F.max(point_no) - max_points // 2).alias("inner_to"),
            count("*").alias("size"),
        )
        bounds = _stored(bounds.where(col("size") > max_points))
        if bounds.isEmpty():
            return union_all([*results, _simplify_spans(df, tolerance)])
        is_inner = point_no.between(col("inner_from"), col("inner_to"))
        flagged = join_dimension(df, bounds, _SPAN_KEYS).select(
            *_COLUMNS, is_inner.alias("is_inner")
        )
        long_span_rows = flagged.where(col("is_inner").isNotNull())
        hulls = long_span_rows.where("is_inner").mapInPandas(
            _compute_hulls, flagged.schema
        )
        resolved = _stored(
            repartition_for_cpu(
                long_span_rows.where(~col("is_inner")).union(hulls), *_SPAN_KEYS
            )
            .groupBy(*_SPAN_KEYS)
            .applyInPandas(
                lambda frame: _simplify_span_ends(frame, tolerance), resolved_schema
            )
        )
        short_span_rows = flagged.where(col("is_inner").isNull()).select(_COLUMNS)
        results += [
            _simplify_spans(short_span_rows, tolerance),
            resolved.select(_COLUMNS),
        ]

        # The split point belongs to both halves of the remaining span.
        remainders = (
            resolved.where(split_no.isNotNull())
            .select(*_SPAN_KEYS, *_REMAINDER_COLUMNS)
            .distinct()
        )
        subspan_ids = array(
            when(point_no.between(col("from_no"), split_no), col("from_no")),
            when(point_no.between(split_no, col("to_no")), split_no),
        )
        subspan_rows = join_dimension(
            long_span_rows, remainders, _SPAN_KEYS, "inner"
        ).withColumn("span", explode(subspan_ids))
        df = _stored(subspan_rows.where(col("span").isNotNull()).select(_COLUMNS))


def _compute_hulls(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for frame in frames:
        frame = frame.sort_values([*_SPAN_KEYS, "point_no"])
        xy = frame[["x", "y"]].to_numpy("int64").T
        starts = np.flatnonzero(_span_starts(frame))
        spans = zip(starts, np.split(xy, starts[1:], axis=1))
        yield frame.iloc[
            np.concatenate([start + convex_hull_indices(span) for start, span in spans])
        ]


def _simplify_span_ends(frame: pd.DataFrame, tolerance: float) -> pd.DataFrame:
    """Simplify both ends of a span, adding the remainder's bounds and split point to each row."""
    frame = frame.sort_values("point_no", ignore_index=True)
    xy = frame[["x", "y"]].to_numpy("int64").T
    block = frame["block"].to_numpy()
    is_inner = frame.pop("is_inner").to_numpy()
    is_pinned = frame["is_pinned"].to_numpy(copy=True)
    prev_occurrence = previous_occurrence_indices(xy)
    first, last, split_no = 0, len(frame) - 1, None
    while split_no is None and block[first] != block[last]:
        candidates = (
            first + 1 + np.flatnonzero(prev_occurrence[first + 1 : last] <= first)
        )
        chord = np.repeat(xy[:, [last]] - xy[:, [first]], len(candidates), axis=1)
        offset = xy[:, candidates] - xy[:, [first]]
        span = np.zeros(len(candidates), int)
        splits = candidates[find_farthest_points(offset, chord, span, tolerance)]
        if not len(splits):
            break
        (farthest,) = splits
        is_pinned[farthest] = True
        if is_inner[farthest]:
            split_no = frame.at[farthest, "point_no"]
        elif is_inner[:farthest].any():
            last = farthest
        else:
            first = farthest
    outer_rows = frame.assign(is_pinned=is_pinned).drop(range(first + 1, last))
    remainder = frame.at[first, "point_no"], split_no, frame.at[last, "point_no"]
    return _simplify_batch(outer_rows, tolerance).assign(
        **dict(zip(_REMAINDER_COLUMNS, remainder))
    )


def _simplify_spans(df: DataFrame, tolerance: float) -> DataFrame:
    return _map_spans(df, partial(_simplify_batch, tolerance=tolerance))


def _map_spans(
    df: DataFrame, filter_fn: Callable[[pd.DataFrame], pd.DataFrame]
) -> DataFrame:
    """Apply ``filter_fn`` to sorted batches, realigned so that no span crosses a batch boundary."""

    def process_partition(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        pending = None
        for frame in frames:
            frame = pd.concat([pending, frame], ignore_index=True)
            last_start = np.flatnonzero(_span_starts(frame))[-1]
            if last_start:
                yield filter_fn(frame.iloc[:last_start])
            pending = frame.iloc[last_start:]
        if pending is not None:
            yield filter_fn(pending)

    sorted_df = repartition_for_cpu(df, *_SPAN_KEYS).sortWithinPartitions(
        *_SPAN_KEYS, "point_no"
    )
    return sorted_df.mapInPandas(process_partition, df.schema)


def _span_starts(frame: pd.DataFrame) -> np.ndarray:
    keys = frame[_SPAN_KEYS].to_numpy()
    return np.concatenate(([True], (keys[1:] != keys[:-1]).any(axis=1)))


def _filter_exposed_rows(frame: pd.DataFrame) -> pd.DataFrame:
    xy = frame[["x", "y"]].to_numpy("int64").T
    starts = np.flatnonzero(_span_starts(frame))
    return frame[
        np.concatenate(
            [is_farthest_candidate(span) for span in np.split(xy, starts[1:], axis=1)]
        )
    ]


def _simplify_batch(frame: pd.DataFrame, tolerance: float) -> pd.DataFrame:
    """Simplify all spans in a batch together, one recursion level at a time.

    Ties go to the earliest point, so only the first occurrence of each pixel in a span is a
    candidate. After a split, the next occurrences of the left half's pixels become candidates in
    the right half.
    """
    xy, block = frame[["x", "y"]].to_numpy("int64").T, frame["block"].to_numpy()
    xy, is_span_start = np.ascontiguousarray(xy), _span_starts(frame)
    keep_mask = (
        is_span_start
        | np.append(is_span_start[1:], True)
        | frame["is_pinned"].to_numpy()
    )
    span_start = np.maximum.accumulate(keep_mask * np.arange(len(keep_mask)))
    candidates = np.flatnonzero(
        ~keep_mask & (previous_occurrence_indices(xy) <= span_start)
    )
    next_occurrence = (
        len(keep_mask) - 1 - previous_occurrence_indices(xy[:, ::-1])[::-1]
    )
    while len(candidates):
        keep_indices = np.flatnonzero(keep_mask)
        span = np.searchsorted(keep_indices, candidates)
        first, last = keep_indices[span - 1], keep_indices[span]
        point, start, end = (
            xy.take(index, axis=1) for index in (candidates, first, last)
        )
        farthest = find_farthest_points(point - start, end - start, span, tolerance)
        farthest = farthest[block[first[farthest]] != block[last[farthest]]]
        splits = candidates[farthest]
        keep_mask[splits] = True

        left_sizes = splits - first[farthest]
        split, span_end = np.repeat([splits, last[farthest]], left_sizes, axis=1)
        lookback = np.arange(len(split)) - np.repeat(
            left_sizes.cumsum() - left_sizes, left_sizes
        )
        next_indices = next_occurrence[split - lookback]
        remaining = candidates[np.isin(span, span[farthest]) & ~keep_mask[candidates]]
        candidates = np.sort(
            np.append(
                remaining,
                next_indices[(split < next_indices) & (next_indices < span_end)],
            )
        )
    return frame[keep_mask]
