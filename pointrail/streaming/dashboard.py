"""Serving tables for the live dashboard: per-refresh panels, the all-time heatmap and hot zones."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    explode,
    floor,
    format_string,
    get,
    inline,
    least,
    lit,
    max_by,
    sequence,
    size,
    sort_array,
    struct,
    timestamp_millis,
    transform,
    unix_millis,
    when,
    zeroifnull,
    zip_with,
)
from pyspark.sql.streaming import StreamingQuery

from pointrail.defaults import CELL_SIZE, DASHBOARD_POINTS, REFRESH_MS
from pointrail.functions.geometry import length
from pointrail.functions.times import MINUTE_MS, SECOND_MS, format_duration, floor_to
from pointrail.operators.dashboard import summary_lines
from pointrail.operators.decoding import filter_valid_messages, decode_positions
from pointrail.operators.heatmaps import CELL_KEYS, top_k_cells, cell_counts
from pointrail.plans.joins import join_dimension
from pointrail.plans.slicing import Slicing
from pointrail.streaming.job import (
    TOPIC_ORDER,
    PointJob,
    StreamJob,
    upsert_aggregates,
    filter_by_time_ranges,
    require_order,
    read_previous_state,
)

_REFRESH_KEYS = ["source_id", "refresh_ms"]


class DashboardFeed(PointJob):
    """Computes the trajectory, heatmap and summary for each source and refresh interval.

    Refresh intervals are based on broker timestamps, so the panels do not depend on micro-batch
    boundaries. Each refresh shows at most its last ``max_points`` points. An idle source retains
    its most recent panels.

    The ``refreshes`` table stores all three panels in one row per refresh. The ``panels`` table
    stores the latest such row per source, so the dashboard is served without scanning history.
    """

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        refresh_ms: int = REFRESH_MS,
        max_points: int = DASHBOARD_POINTS,
        cell_size: int = CELL_SIZE,
    ):
        super().__init__(spark, output)
        self.refresh_ms = refresh_ms
        self.max_points = max_points
        self.cell_size = cell_size
        schema = (
            "source_id bigint, refresh_ms bigint, n_received bigint, xs array<int>, ys array<int>, "
            "cells array<struct<bin_x: bigint, bin_y: bigint, n_points: bigint>>, "
            "n_points bigint, sum_x bigint, sum_y bigint, distance double, last_seq bigint"
        )
        self.refreshes = self.table("refreshes", schema, *_REFRESH_KEYS)
        self.panels = self.table("panels", schema, "source_id")

    def follow(
        self, stream: DataFrame, checkpoint: str | None = None
    ) -> StreamingQuery:
        """Start the query with one trigger per refresh interval. Batch durations are logged."""
        return self.start(stream, checkpoint, format_duration(self.refresh_ms))

    def process(self, points: DataFrame, tag: str) -> None:
        require_order(points, self.panels, tag)
        refresh_start = floor_to(unix_millis("received_at"), self.refresh_ms)
        trajectories = self._continue_refreshes(
            points.withColumn("refresh_ms", refresh_start), tag
        )
        self.refreshes.write(
            self._with_cells(trajectories).withColumns(self._summary()), tag
        )

        updates = self.refreshes.written_by(tag)
        latest_row = max_by(
            struct(*updates.columns), struct("refresh_ms", "n_received")
        )
        candidates = updates.unionByName(
            read_previous_state(self.panels, updates, tag, ["source_id"])
        )
        self.panels.write(
            candidates.groupBy("source_id")
            .agg(latest_row.alias("row"))
            .select("row.*"),
            tag,
        )

    def trajectories(self) -> DataFrame:
        """Return the displayed points and the received point count for each refresh."""
        return self.refreshes.read().select(*_REFRESH_KEYS, "n_received", "xs", "ys")

    def heatmaps(self) -> DataFrame:
        """Return the non-empty cells for each refresh."""
        return _cell_rows(self.refreshes.read())

    def result(self) -> DataFrame:
        """Return the summary for each refresh. ``is_current`` flags the latest per source."""
        current = self.panels.read().select(
            "source_id", col("refresh_ms").alias("current_ms")
        )
        return join_dimension(self.refreshes.read(), current, ["source_id"]).select(
            "source_id",
            _refresh_start(),
            "n_points",
            (col("n_received") - col("n_points")).alias("n_dropped"),
            *(
                (col(f"sum_{axis}") / col("n_points")).alias(f"avg_{axis}")
                for axis in "xy"
            ),
            "distance",
            size("cells").cast("long").alias("n_cells"),
            (col("refresh_ms") == col("current_ms")).alias("is_current"),
        )

    def current_heatmaps(self) -> DataFrame:
        """Return the non-empty cells for each source's latest refresh."""
        return _cell_rows(self.panels.read())

    def current_panels(self) -> DataFrame:
        """Return each source's current trajectory, heatmap and summary, formatted as text."""
        vertices = zip_with("xs", "ys", lambda x, y: concat_ws(",", x, y))
        cells = transform(
            "cells",
            lambda cell: format_string(
                "%d,%d:%d", cell.bin_x, cell.bin_y, cell.n_points
            ),
        )
        return self.panels.read().select(
            "source_id",
            _refresh_start(),
            array_join(vertices, " ").alias("polyline"),
            array_join(cells, " ").alias("heatmap"),
            *summary_lines(),
        )

    def _newest_points(self, points: DataFrame) -> DataFrame:
        """Count the batch's points per refresh and collect the last ``max_points`` into arrays."""
        desc_sort_cols = {f"minus_{name}": -col(name) for name in TOPIC_ORDER}
        points = points.withColumns(desc_sort_cols)
        is_displayed = col("age") <= self.max_points
        path = collect_list(when(is_displayed, struct("age", "x", "y")))
        return (
            Slicing.plan(points, _REFRESH_KEYS, list(desc_sort_cols))
            .numbered(points, "age")
            .groupBy(*_REFRESH_KEYS)
            .agg(
                F.count("*").alias("n_received"),
                F.max("seq").alias("last_seq"),
                sort_array(path, asc=False).alias("path"),
            )
            .withColumns({f"{axis}s": col(f"path.{axis}") for axis in "xy"})
        )

    def _continue_refreshes(self, points: DataFrame, tag: str) -> DataFrame:
        """Append the batch's trajectories to those from earlier batches for the same refresh."""
        updates = self._newest_points(points)
        if not self.refreshes.has_commits(before=tag):
            return updates
        previous_state = read_previous_state(
            self.refreshes, points, tag, _REFRESH_KEYS, "refresh_ms"
        ).select(*_REFRESH_KEYS, struct("n_received", "xs", "ys").alias("begun"))

        def merge_coords(axis: str) -> Column:
            coords = coalesce(concat(f"begun.{axis}", axis), axis)
            return F.slice(
                coords, -least(size(coords), lit(self.max_points)), self.max_points
            )

        n_received = col("n_received") + zeroifnull("begun.n_received")
        return updates.join(previous_state, _REFRESH_KEYS, "left").withColumns(
            {
                "n_received": n_received,
                "xs": merge_coords("xs"),
                "ys": merge_coords("ys"),
            }
        )

    def _summary(self) -> dict[str, Column]:
        def sum_array(values: Column | str, data_type: str) -> Column:
            return aggregate(
                values, lit(0).cast(data_type), lambda acc, value: acc + value
            )

        def compute_step_distance(x: Column, index: Column) -> Column:
            dx = x.cast("long") - get("xs", index - 1)
            dy = get("ys", index).cast("long") - get("ys", index - 1)
            return coalesce(length(dx, dy), lit(0.0))

        return {
            "n_points": size("xs"),
            "sum_x": sum_array("xs", "long"),
            "sum_y": sum_array("ys", "long"),
            "distance": sum_array(transform("xs", compute_step_distance), "double"),
        }

    def _with_cells(self, trajectories: DataFrame) -> DataFrame:
        """Add a ``cells`` array of point counts by run-length encoding the points' sorted cells."""

        def to_cell(x: Column, y: Column) -> Column:
            return struct(
                *(floor(v / self.cell_size).alias(n) for v, n in zip((x, y), CELL_KEYS))
            )

        def is_run_end(position: Column) -> Column:
            return ~get("bins", position - 1).eqNullSafe(get("bins", position))

        def to_cell_count(run_end: Column, run_index: Column) -> Column:
            count = run_end - zeroifnull(get("run_ends", run_index - 1))
            return get("bins", run_end - 1).withField("n_points", count)

        return (
            trajectories.withColumn("bins", sort_array(zip_with("xs", "ys", to_cell)))
            .withColumn(
                "run_ends", F.filter(sequence(lit(1), size("bins")), is_run_end)
            )
            .withColumn("cells", transform("run_ends", to_cell_count))
        )


class LiveHeatmap(StreamJob):
    """Maintains the all-time heatmap from a one-time archive backfill plus streamed points.

    The live counts use a standard streaming aggregation with one state row per cell.
    """

    output_mode = "update"

    def __init__(self, spark: SparkSession, output: str, cell_size: int = CELL_SIZE):
        super().__init__(spark, output)
        self.cell_size = cell_size
        schema = "bin_x bigint, bin_y bigint, n_archived bigint, n_live bigint"
        self.cells = self.table("cells", schema, *CELL_KEYS)

    def load_archive(self, points: DataFrame) -> LiveHeatmap:
        """Backfill the heatmap from archived points, unless its table already has commits."""
        if not self.cells.has_commits():
            counts = cell_counts(points, cell_size=self.cell_size).toDF(
                *CELL_KEYS, "n_archived"
            )
            self.cells.write(counts.withColumn("n_live", lit(0)))
        return self

    def prepare(self, stream: DataFrame) -> DataFrame:
        points = filter_valid_messages(decode_positions(stream))
        return cell_counts(points, cell_size=self.cell_size).toDF(*CELL_KEYS, "n_live")

    def commit(self, batch: DataFrame, tag: str) -> None:
        archived_counts = read_previous_state(
            self.cells, batch, tag, list(CELL_KEYS)
        ).drop("n_live")
        self.cells.write(
            batch.join(archived_counts, list(CELL_KEYS), "left").fillna(
                {"n_archived": 0}
            ),
            tag,
        )

    def result(self) -> DataFrame:
        """Return the archived, live and total point counts per cell."""
        return self.cells.read().withColumn(
            "n_points", col("n_archived") + col("n_live")
        )


class HotZones(PointJob):
    """Ranks the top ``k`` cells by point count in each sliding window, across all sources.

    Points are counted once, in panes of ``slide_ms``, and each window sums its panes.
    Late-arriving points update the affected rankings.
    """

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        window_ms: int = MINUTE_MS,
        slide_ms: int = 10 * SECOND_MS,
        k: int = 3,
        cell_size: int = CELL_SIZE,
    ):
        if window_ms % slide_ms:
            raise ValueError("window_ms must be a multiple of slide_ms")
        super().__init__(spark, output)
        self.window_ms = window_ms
        self.slide_ms = slide_ms
        self.k = k
        self.cell_size = cell_size
        counts_schema = "start_ms bigint, bin_x bigint, bin_y bigint, n_points bigint"
        self.panes = self.history("panes", counts_schema, "start_ms")
        self.rankings = self.table(
            "rankings", f"{counts_schema}, zone_rank int", "start_ms"
        )

    def process(self, points: DataFrame, tag: str) -> None:
        pane_points = points.withColumn(
            "start_ms", floor_to(col("ts_ms"), self.slide_ms)
        )
        self.panes.append(cell_counts(pane_points, ["start_ms"], self.cell_size), tag)
        affected_windows = self._in_windows(
            pane_points.select("start_ms").distinct()
        ).distinct()
        nearby_panes = filter_by_time_ranges(
            self.panes, "start_ms", pane_points, self.window_ms
        )
        partial_counts = self._in_windows(nearby_panes).join(
            affected_windows, "start_ms", "left_semi"
        )
        cells = partial_counts.groupBy("start_ms", *CELL_KEYS).agg(
            F.sum("n_points").alias("n_points")
        )
        self.rankings.write(top_k_cells(cells, ["start_ms"], self.k), tag)

    def result(self) -> DataFrame:
        """Return the current ranking for each window."""
        window_start = timestamp_millis("start_ms").alias("window_start")
        return self.rankings.read().select(
            window_start, "zone_rank", *CELL_KEYS, "n_points"
        )

    def _in_windows(self, panes: DataFrame) -> DataFrame:
        """Explode pane rows to one per containing window, with ``start_ms`` as the window start."""
        pane_start = col("start_ms")
        window_starts = sequence(
            pane_start - self.window_ms + self.slide_ms, pane_start, lit(self.slide_ms)
        )
        return panes.withColumn("start_ms", explode(window_starts))


def _refresh_start() -> Column:
    return timestamp_millis("refresh_ms").alias("refresh_start")


def _cell_rows(refreshes: DataFrame) -> DataFrame:
    cells = refreshes.select(*_REFRESH_KEYS, inline("cells"))
    return cells.select("source_id", *CELL_KEYS, _refresh_start(), "n_points")
