"""Classify and aggregate the population density grid (people per hectare)."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from censario.functions.categories import bin_number, level_at
from censario.functions.geometry import bounding_box_aggregates, is_complete_envelope
from censario.functions.numbers import is_finite, ratio
from censario.functions.sql import unpivot_records, exprs, literals
from censario.operators.components import connected_components

# Density class breaks, in people per hectare, and their labels.
CLASS_BREAKS = (0, 1, 5, 10, 25, 50, 100, 150, float("inf"))
CLASS_LABELS = ("<1", "1-5", "5-10", "10-25", "25-50", "50-100", "100-150", ">150")

HECTARES_PER_SQUARE_DEGREE = 1_236_433
CELLS_PER_DEGREE = 300
BUILT_UP_DENSITY = 25
OVERVIEW_TILES_PER_DEGREE = (50, 10, 2)
SHEET_PERCENTILES = (10, 25, 50, 75, 90, 99)


def density_class(density: str) -> str:
    """Return a SQL expression for the density class number, which is null for a null, NaN or negative density."""
    return bin_number(density, CLASS_BREAKS)


def classify_density(
    grid: DataFrame,
    breaks: Sequence[float] = CLASS_BREAKS,
    labels: Sequence[str] = CLASS_LABELS,
) -> DataFrame:
    """Add the density ``class_no`` and ``label`` to each cell."""
    if len(labels) != len(breaks) - 1:
        raise ValueError(
            f"{len(breaks)} breaks need {len(breaks) - 1} labels, not {len(labels)}"
        )
    classified = grid.selectExpr("*", f"{bin_number('density', breaks)} AS class_no")
    return classified.selectExpr("*", f"{level_at('class_no', labels)} AS label")


def filter_valid_cells(grid: DataFrame) -> DataFrame:
    """Keep cells with a complete bounding box and a finite, non-negative density.

    Adds each cell's centre (``x``, ``y``), ``hectares`` and ``people``.
    """
    area_expr = f"(bbox.xmax - bbox.xmin) * (bbox.ymax - bbox.ymin) * cos(radians(y)) * {HECTARES_PER_SQUARE_DEGREE}"
    return (
        grid.filter(
            f"{is_complete_envelope('bbox')} AND density >= 0 AND {is_finite('density')}"
        )
        .selectExpr(
            "*", "(bbox.xmin + bbox.xmax) / 2 AS x", "(bbox.ymin + bbox.ymax) / 2 AS y"
        )
        .selectExpr("*", f"{area_expr} AS hectares")
        .selectExpr("*", "density * hectares AS people")
    )


def build_overviews(
    grid: DataFrame, tiles_per_degree: Sequence[int] = OVERVIEW_TILES_PER_DEGREE
) -> DataFrame:
    """Aggregate the grid into tiles at several resolutions and assign each tile a density class.

    Density is computed over the area of the cells present, not the whole tile.
    """
    return (
        filter_valid_cells(grid)
        .selectExpr(
            "*", f"explode(array({literals(tiles_per_degree)})) AS tiles_per_degree"
        )
        .groupBy(
            *exprs(
                "tiles_per_degree",
                *(f"floor({axis} * tiles_per_degree) AS tile_{axis}" for axis in "xy"),
            )
        )
        .agg(
            *exprs(
                "count(*) AS n_cells",
                "sum(people) AS people",
                "sum(hectares) AS hectares",
            )
        )
        .selectExpr("* EXCEPT (hectares)", f"{ratio('people', 'hectares')} AS density")
        # Round so that floating-point error cannot push a tile exactly on a class break into the class below.
        .selectExpr("*", f"{density_class('round(density, 6)')} AS class_no")
    )


def sheet_quantiles(
    grid: DataFrame, percentiles: Sequence[int] = SHEET_PERCENTILES
) -> DataFrame:
    """Approximate density percentiles per one-degree map sheet using mergeable sketches (rank error within 0.05%)."""
    quantiles_expr = f"percentile_approx(density, array({literals(pct / 100 for pct in percentiles)}), 2000) AS quantiles"
    unpivot_expr = unpivot_records(
        {"pct": pct, "n_cells": "n_cells", "density": f"quantiles[{index}]"}
        for index, pct in enumerate(percentiles)
    )
    return (
        filter_valid_cells(grid)
        .groupBy(*exprs("int(floor(x)) AS sheet_x", "int(floor(y)) AS sheet_y"))
        .agg(*exprs("count(*) AS n_cells", quantiles_expr))
        .selectExpr("sheet_x", "sheet_y", unpivot_expr)
    )


def find_built_up_areas(
    grid: DataFrame, min_density: float = BUILT_UP_DENSITY
) -> DataFrame:
    """Return one row per built-up area: a connected component of dense cells that share a side or a corner.

    Two cells are adjacent if and only if they share a grid vertex. Connecting each cell's own four
    corners is therefore enough, and avoids a self-join to find neighbours.
    """
    x_stride = 2**32
    corner_id_expr = (
        f"floor(x * {CELLS_PER_DEGREE}) * {x_stride} + floor(y * {CELLS_PER_DEGREE})"
    )
    dense_cells = (
        filter_valid_cells(grid)
        .filter(f"density >= {min_density}")
        .selectExpr("*", f"{corner_id_expr} AS node")
    )
    other_corners_expr = (
        f"explode(array(node + 1, node + {x_stride}, node + {x_stride + 1})) AS target"
    )
    components = connected_components(
        dense_cells.selectExpr("node")
        .distinct()
        .selectExpr("node AS source", other_corners_expr)
    )
    return (
        dense_cells.join(components, "node")
        .groupBy("component")
        .agg(
            *exprs(
                "min(fid) AS first_fid",
                "count(*) AS n_cells",
                "sum(people) AS people",
                *bounding_box_aggregates("bbox"),
            )
        )
        .drop("component")
    )
