"""Accessibility metrics: distances from population to schools and trunk roads, and from roads to trunk roads."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from censario.functions.categories import bin_number, level_at
from censario.functions.geometry import line_length_m
from censario.functions.numbers import ratio
from censario.functions.sql import exprs, literal
from censario.maps.density import density_class, filter_valid_cells
from censario.maps.layers import IS_TRUNK
from censario.operators.nearest import find_nearest_site
from censario.operators.shortest_paths import distance_to_sources
from censario.operators.spatial_joins import distance_to_lines
from censario.sources.folders import checkpoint
from censario.sources.wkb import explode_paths

# Lower bounds of the distance bands around trunk roads, in metres. The last band is open-ended.
CORRIDOR_BREAKS_M = (0, 500, 1000, 2000, 5000)
WALKING_DISTANCE_M = 2000.0


def nearest_schools(grid: DataFrame, school_locations: DataFrame) -> DataFrame:
    """Find the nearest school to the centre of each populated cell by straight-line distance."""
    cells = (
        filter_valid_cells(grid).filter("density > 0").selectExpr("fid AS id", "x", "y")
    )
    schools = school_locations.selectExpr("co_entidade AS id", "lon AS x", "lat AS y")
    return find_nearest_site(cells, schools).selectExpr(
        "id AS fid", "site AS co_entidade", "distance_m"
    )


def school_access(
    cells: DataFrame, school_distances: DataFrame, walking_m: float = WALKING_DISTANCE_M
) -> DataFrame:
    """Compute population, mean distance to school and population beyond walking distance per municipality.

    ``cells`` is the output of :func:`~censario.maps.overlay.assign_cells_to_municipalities`, and
    ``school_distances`` is the output of :func:`nearest_schools`.
    """
    return (
        cells.join(school_distances, "fid")
        .groupBy("munic_co")
        .agg(
            *exprs(
                "sum(people) AS people",
                f"{ratio('sum(people * distance_m)', 'sum(people)')} AS mean_distance_m",
                f"sum(if(distance_m <= {literal(walking_m)}, 0, people)) AS people_too_far",
            )
        )
    )


def corridor_population(
    grid: DataFrame, roads: DataFrame, breaks_m: Sequence[int] = CORRIDOR_BREAKS_M
) -> DataFrame:
    """Aggregate cell count, area and population by distance band from the nearest trunk road and by density class."""
    sum_exprs = ("sum(hectares) AS hectares", "sum(people) AS people")
    centroids = checkpoint(
        filter_valid_cells(grid)
        .groupBy(*exprs("x", "y", f"{density_class('density')} AS class_no"))
        .agg(*exprs("count(*) AS n_cells", *sum_exprs))
    )
    trunk_distances = distance_to_lines(
        centroids, roads.filter(IS_TRUNK), reach_m=breaks_m[-1]
    )
    band_expr = f"coalesce({level_at(bin_number('distance_m', breaks_m), breaks_m)}, {breaks_m[-1]})"
    return (
        centroids.join(trunk_distances, ["x", "y"], "left")
        .groupBy(*exprs(f"{band_expr} AS from_m", "class_no"))
        .agg(*exprs("sum(n_cells) AS n_cells", *sum_exprs))
    )


def road_distances(roads: DataFrame) -> DataFrame:
    """Compute each road's length and the shortest-path distance from either endpoint to a trunk road.

    Roads connect only at their endpoints.
    """
    edges = explode_paths(roads.selectExpr("fid", "highway", "wkb")).selectExpr(
        "fid AS id",
        f"({IS_TRUNK}) IS TRUE AS is_source",
        f"{line_length_m('xs', 'ys')} AS length",
        "xs[0] AS x1",
        "ys[0] AS y1",
        "element_at(xs, -1) AS x2",
        "element_at(ys, -1) AS y2",
    )
    distances = distance_to_sources(checkpoint(edges))
    return distances.selectExpr(
        "id AS fid", "length AS length_m", "distance AS distance_m"
    )
