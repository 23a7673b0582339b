"""Activity regions of arbitrary shape, computed as connected components of dense heatmap cells."""

from __future__ import annotations

import itertools

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, explode, sequence, struct

from pointrail.functions.times import floor_divide
from pointrail.operators.heatmaps import CELL_KEYS, cell_counts
from pointrail.plans.components import connected_components
from pointrail.plans.joins import join_dimension
from pointrail.plans.tasks import repartition_for_cpu
from pointrail.plans.workspace import scratch, stored

TILE_CELLS = 32

_REGION_KEYS = ["region_x", "region_y"]


def activity_regions(
    points: DataFrame,
    cell_size: int = 20,
    density_factor: int = 2,
    tile_cells: int = TILE_CELLS,
) -> DataFrame:
    """Return one row per dense cell, with its region and that region's totals.

    A cell is dense if its point count is at least ``density_factor`` times the mean count of
    non-empty cells.
    """
    cells = cell_counts(points, cell_size=cell_size)
    global_totals = cells.agg(
        struct(F.sum("n_points").alias("points"), count("*").alias("cells"))
    )
    dense_cells = (
        cells.withColumn("overall", global_totals.scalar())
        .where(
            col("n_points").cast("decimal(19,0)") * col("overall.cells")
            >= density_factor * col("overall.points")
        )
        .drop("overall")
    )
    labelled = label_connected_cells(dense_cells, tile_cells)
    region_totals = labelled.groupBy(*_REGION_KEYS).agg(
        count("*").alias("region_cells"), F.sum("n_points").alias("region_points")
    )
    return join_dimension(labelled, region_totals, _REGION_KEYS).select(
        *CELL_KEYS, "n_points", *region_totals.columns
    )


def label_connected_cells(cells: DataFrame, tile_cells: int = TILE_CELLS) -> DataFrame:
    """Label each cell with the minimum cell of its 8-connected component.

    Square tiles are labelled independently. Adjacent tiles overlap by one row or column of cells,
    and the labels assigned to these shared cells are then merged across tiles.
    """
    tiled = cells
    for axis in "xy":
        bin_index = col(f"bin_{axis}")
        tiles = sequence(
            floor_divide(bin_index - 1, tile_cells), floor_divide(bin_index, tile_cells)
        )
        tiled = tiled.withColumn(f"tile_{axis}", explode(tiles))
    schema = cells.withColumns(
        {"region_x": col("bin_x"), "region_y": col("bin_y")}
    ).schema
    tiles = repartition_for_cpu(tiled, "tile_x", "tile_y").groupBy("tile_x", "tile_y")
    with scratch(cells.sparkSession, "regions") as store:
        local_labels = store(tiles.applyInPandas(_label_tile, schema))
        local_labels = local_labels.select(
            *cells.columns, struct(*_REGION_KEYS).alias("node")
        )
        edges = local_labels.select(
            "node", F.min("node").over(Window.partitionBy(*CELL_KEYS))
        )
        labelled = local_labels.join(connected_components(edges, store), "node", "left")
        merged = labelled.select(
            *cells.columns, coalesce("component", "node").alias("label")
        )
        return stored(merged.select(*cells.columns, "label.*").distinct(), "regions")


def _label_tile(tile: pd.DataFrame) -> pd.DataFrame:
    """Flood-fill one tile, seeding each fill with the minimum unlabelled cell."""
    cells = list(zip(tile["bin_x"].tolist(), tile["bin_y"].tolist()))
    unvisited, region_by_cell = set(cells), {}
    for seed in sorted(cells):
        frontier = [seed]
        while frontier:
            x, y = current = frontier.pop()
            if current in unvisited:
                unvisited.remove(current)
                region_by_cell[current] = seed
                frontier.extend(itertools.product((x - 1, x, x + 1), (y - 1, y, y + 1)))
    tile[_REGION_KEYS] = [region_by_cell[cell] for cell in cells]
    return tile.drop(columns=["tile_x", "tile_y"])
