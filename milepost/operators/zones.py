"""Risk zones: connected components of grid cells with repeated risky events.

Components are computed hierarchically. Adjacent cells are merged within small tiles, and only each
tile's boundary cells are passed to the next iteration, which uses larger tiles. The size of the
global grid bounds the work per task and the number of iterations, regardless of a zone's extent.
"""

from collections.abc import Callable

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from milepost.core.frames import with_known
from milepost.core.joins import join_lookup
from milepost.core.scratch import checkpoint_df
from milepost.functions.pings import has_position
from milepost.operators.summaries import risky_events

CELLS_PER_DEGREE = 50
FIRST_TILE_SIDE = 128
TILE_GROWTH = 16


class _Grid:
    """Grid with row-major cell IDs from the south-west. A zone's ID is its minimum cell ID."""

    def __init__(self, cells_per_degree: int):
        self.cells_per_degree = cells_per_degree
        self.south = -90 * cells_per_degree
        self.west = -180 * cells_per_degree
        self.width = 360 * cells_per_degree + 1

    def cell_of_ping(self) -> Column:
        row = F.floor(F.col("latitude") * self.cells_per_degree) - self.south
        column = F.floor(F.col("longitude") * self.cells_per_degree) - self.west
        return row * self.width + column

    def row(self, cell_col: str) -> Column:
        return F.floor(F.col(cell_col) / self.width)

    def column(self, cell_col: str) -> Column:
        return F.col(cell_col) % self.width


def risk_zones(
    pings: DataFrame,
    min_events: int = 2,
    cells_per_degree: int = CELLS_PER_DEGREE,
    first_tile_side: int = FIRST_TILE_SIDE,
) -> DataFrame:
    """Return one row per zone of adjacent cells, each with at least ``min_events`` risky events."""
    grid = _Grid(cells_per_degree)
    cell_driver_stats = checkpoint_df(
        risky_events(pings)
        .where(has_position())
        .groupBy(grid.cell_of_ping().alias("cell"), "driverid")
        .agg(
            F.count("*").alias("events"),
            F.sum("latitude").alias("latitudes"),
            F.sum("longitude").alias("longitudes"),
        )
    )
    total_events = F.sum("events")
    cells = cell_driver_stats.groupBy("cell").agg(total_events.alias("cell_events"))
    cell_zones = _with_zones(
        cells.where(F.col("cell_events") >= min_events), grid, first_tile_side
    )
    return (
        join_lookup(
            cell_driver_stats,
            cell_zones,
            "cell",
            weight="cell_events",
            spread_by="driverid",
        )
        .transform(with_known, "zone")
        .groupBy(
            (grid.row("zone") + grid.south).cast("int").alias("cell_y"),
            (grid.column("zone") + grid.west).cast("int").alias("cell_x"),
        )
        .agg(
            F.countDistinct("cell").alias("cells"),
            total_events.alias("risky_events"),
            F.countDistinct("driverid").alias("drivers"),
            (F.sum("latitudes") / total_events).alias("center_latitude"),
            (F.sum("longitudes") / total_events).alias("center_longitude"),
        )
    )


def _with_zones(cells: DataFrame, grid: _Grid, tile_side: int) -> DataFrame:
    """Add a ``zone`` column holding the minimum cell ID in each cell's connected component."""
    y, x = F.col("y"), F.col("x")
    cell_zones = cells.withColumn("zone", F.col("cell"))
    active_cells = cell_zones.select(
        grid.row("cell").alias("y"), grid.column("cell").alias("x"), "zone"
    )
    while True:
        tiles = active_cells.groupBy(
            F.floor(y / tile_side).alias("row"), F.floor(x / tile_side).alias("column")
        )
        merged = tiles.applyInPandas(
            _make_tile_merger(), "y long, x long, zone long, merged long"
        )
        merged = checkpoint_df(merged)
        zone_mapping = (
            merged.where(F.col("zone") != F.col("merged"))
            .select("zone", "merged")
            .distinct()
        )
        cell_zones = cell_zones.join(zone_mapping, "zone", "left")
        cell_zones = cell_zones.select(
            *cells.columns, F.coalesce("merged", "zone").alias("zone")
        )
        if tile_side >= grid.width:
            return cell_zones
        is_boundary = (y % tile_side).isin(0, tile_side - 1) | (x % tile_side).isin(
            0, tile_side - 1
        )
        active_cells = merged.where(is_boundary).select(
            y, x, F.col("merged").alias("zone")
        )
        tile_side *= TILE_GROWTH


def _make_tile_merger() -> Callable[[pd.DataFrame], pd.DataFrame]:
    """Return a function that merges adjacent cells within a tile using union-find.

    The function is nested so that executors do not need this package installed.
    """

    def merge_adjacent_cells(tile: pd.DataFrame) -> pd.DataFrame:
        zone_by_cell = dict(zip(zip(tile.y, tile.x), tile.zone))
        parent = {zone: zone for zone in zone_by_cell.values()}

        def find_root(zone: int) -> int:
            while parent[zone] != zone:
                parent[zone] = parent[parent[zone]]
                zone = parent[zone]
            return zone

        for (y, x), zone in zone_by_cell.items():
            for neighbour in ((y, x + 1), (y + 1, x - 1), (y + 1, x), (y + 1, x + 1)):
                if neighbour in zone_by_cell:
                    roots = find_root(zone), find_root(zone_by_cell[neighbour])
                    parent[max(roots)] = min(roots)
        return tile.assign(merged=tile.zone.map(find_root))

    return merge_adjacent_cells
