"""Spatial distance join that uses a grid index to avoid a cross join."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, explode, floor

from spindrift.functions.geo import to_ecef_km, great_circle_km

_CELL_COLUMNS = ["_x", "_y", "_z"]


def join_within_radius(
    left: DataFrame, right: DataFrame, radius_km: float
) -> DataFrame:
    """Join each `left` row to the `right` rows within `radius_km`, adding `distance_km`.

    Both inputs must have `latitude` and `longitude` and share no other column name. The result
    keeps the coordinates from `left`.

    Space is divided into cubic cells one search diameter wide. The sphere around each `right` point
    spans eight cells, so an equi-join on the cell finds every pair once, anywhere on the globe.
    """
    # Add a tolerance so that rounding does not drop pairs at exactly the radius.
    cell_size_km = 2 * radius_km + 1e-6
    grid_coords = [
        coord / cell_size_km for coord in to_ecef_km(col("latitude"), col("longitude"))
    ]

    left_cells_df = left.withColumns(
        {name: floor(coord) for name, coord in zip(_CELL_COLUMNS, grid_coords)}
    )
    for name, coord in zip(_CELL_COLUMNS, grid_coords):
        lower_cell = floor(coord - 0.5)
        right = right.withColumn(name, explode(array(lower_cell, lower_cell + 1)))
    right = right.withColumnsRenamed(
        {"latitude": "_latitude", "longitude": "_longitude"}
    )

    distance = great_circle_km(
        *map(col, ("latitude", "longitude", "_latitude", "_longitude"))
    )
    return (
        left_cells_df.join(right, _CELL_COLUMNS)
        .withColumn("distance_km", distance)
        .filter(col("distance_km") <= radius_km)
        .drop(*_CELL_COLUMNS, "_latitude", "_longitude")
    )
