"""Spatial binning of a section into square bins (sized in micrometres) and tiles of bins."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr, when

from sectionqc.functions.values import all_finite

BINS_PER_TILE_EDGE = 4


def has_position() -> Column:
    """Check whether a transcript's x and y coordinates are both finite."""
    return all_finite("x_um", "y_um")


def grid_cell_columns(
    prefix: str, edge_um: float, where: Column | None = None
) -> list[Column]:
    """Return a transcript's grid cell indices as ``<prefix>_x`` and ``<prefix>_y``.

    If ``where`` is given, both are null for rows that do not satisfy it.
    """
    columns = []
    for axis in "xy":
        index = expr(f"floor({axis}_um / {float(edge_um)!r}D)")
        columns.append(
            (index if where is None else when(where, index)).alias(f"{prefix}_{axis}")
        )
    return columns


def coarse_grid_columns(prefix: str, bins_per_edge: int) -> list[Column]:
    """Floor-divide bin indices into the coarser grid indices ``<prefix>_x`` and ``<prefix>_y``."""
    return [
        expr(
            f"(bin_{axis} - pmod(bin_{axis}, {bins_per_edge})) div {bins_per_edge}"
            f" AS {prefix}_{axis}"
        )
        for axis in "xy"
    ]


def explode_neighbour_offsets() -> Column:
    """Explode each row into the nine ``step_x``, ``step_y`` offsets of a 3x3 neighbourhood."""
    offsets = ", ".join(f"struct({dx}, {dy})" for dx in (-1, 0, 1) for dy in (-1, 0, 1))
    return expr(f"inline(array({offsets})) AS (step_x, step_y)")
