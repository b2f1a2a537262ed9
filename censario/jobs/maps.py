"""Jobs that stage map layers."""

import logging
from collections.abc import Mapping
from functools import partial, reduce

from pyspark.sql import DataFrame

from censario.ages.estimates import estimate_urban_rural_counts
from censario.functions.sql import literal
from censario.maps import gridded_estimates
from censario.maps.layers import (
    summarise_coordinate_systems,
    map_features,
    region_extents,
)
from censario.maps.overlay import (
    assign_cells_to_municipalities,
    allocate_totals_to_cells,
)
from censario.maps.reprojection import reproject, find_unsupported_features
from censario.population.calendar import CALENDAR
from censario.population.series import select_municipal_rows
from censario.sources.folders import checkpoint
from censario.sources.staging import StagingArea, run_concurrently

log = logging.getLogger(__name__)


def stage_density_map(
    grid: DataFrame,
    roads: DataFrame,
    boundaries: DataFrame,
    territory: DataFrame,
    staged: StagingArea,
) -> DataFrame:
    """Stage each region's extent and map features, and a report on the layers' coordinate systems."""
    layers = {"cell": grid, "road": roads, "boundary": boundaries}
    crs_summary, extents = run_concurrently(
        staged.spark,
        [
            partial(staged.stage, "map_systems", summarise_coordinate_systems(layers)),
            partial(staged.stage, "map_extents", region_extents(boundaries, territory)),
        ],
    )
    has_mixed_srids, tile_levels = crs_summary.selectExpr(
        "any(NOT shared)", "array_distinct(flatten(collect_set(tile_levels)))"
    ).first()
    if has_mixed_srids:
        log.warning(
            "the map layers do not share one srid and need reprojecting; see %s",
            staged.path("map_systems"),
        )
    features = map_features(grid, roads, boundaries, territory, extents, tile_levels)
    return staged.stage_by("map_features", features, "layer", layers.keys())


def stage_population_grid(
    grid: DataFrame,
    boundaries: DataFrame,
    territory: DataFrame,
    census_latest: DataFrame,
    staged: StagingArea,
) -> DataFrame:
    """Stage the latest census totals allocated to grid cells, with geometry, and the municipalities with no cells."""
    totals = (
        select_municipal_rows(census_latest)
        .selectExpr("munic_co", f"total{CALENDAR.latest_year} AS total")
        .dropna()
    )
    allocations = allocate_totals_to_cells(
        checkpoint(assign_cells_to_municipalities(grid, boundaries, territory)), totals
    )
    cells = staged.stage(
        "population_grid",
        allocations.join(grid.selectExpr("fid", "wkb", "srid", "bbox"), "fid"),
    )
    allocated_municipalities = cells.selectExpr("munic_co").distinct()
    staged.write(
        "unplaced_municipalities",
        totals.join(allocated_municipalities, "munic_co", "left_anti"),
    )
    return cells


def stage_gridded_estimates(
    age_counts: DataFrame,
    panel: DataFrame,
    grid: DataFrame,
    cells: DataFrame,
    staged: StagingArea,
) -> DataFrame:
    """Allocate one census's ``age_counts`` and ``panel`` to the municipal ``cells`` of ``grid``; return the map layer.

    Stages ``grid_estimates`` by cell, sex and age band, the map layer with geometry, and ``unplaced_municipalities``.
    """
    inputs = [
        gridded_estimates.build_municipal_profiles(
            estimate_urban_rural_counts(age_counts, panel)
        ),
        cells.filter("people > 0"),
    ]
    profiles, populated_cells = run_concurrently(
        staged.spark, [partial(checkpoint, df) for df in inputs]
    )
    cell_shares = checkpoint(
        gridded_estimates.compute_cell_shares(populated_cells, profiles)
    )
    published_totals = panel.filter("ut_level = 'MU'").selectExpr(
        "ut_co AS munic_co", "total", "urb", "rur"
    )
    geometries = grid.select("fid", "wkb", "srid", "bbox")
    staged.write_all(
        {
            "grid_estimates": gridded_estimates.estimate_cell_bands(
                cell_shares, profiles
            ),
            "grid_estimate_layer": gridded_estimates.estimate_cell_totals(
                cell_shares, profiles
            ).join(geometries, "fid"),
            "unplaced_municipalities": gridded_estimates.find_unallocated_population(
                published_totals, profiles, cell_shares
            ),
        }
    )
    return staged.read("grid_estimate_layer")


def stage_reprojected_layers(
    layers: Mapping[str, DataFrame], staged: StagingArea
) -> DataFrame:
    """Stage each layer reprojected to the map's CRS, and record the features whose CRS is unsupported.

    Return the features of all layers. Those with an unsupported CRS have a null geometry and a ``problem`` message.
    """

    def select_layer_features(name: str, df: DataFrame) -> DataFrame:
        return df.selectExpr(
            f"{literal(name)} AS layer", "fid", "srid", "wkb", "bbox.*"
        )

    unsupported_features = reduce(
        DataFrame.union,
        (
            select_layer_features(name, find_unsupported_features(df))
            for name, df in layers.items()
        ),
    )
    staged.write_all(
        {
            "unsupported_features": unsupported_features,
            **{name: reproject(df) for name, df in layers.items()},
        }
    )
    problem_expr = "concat_ws(' ', 'unknown coordinate system', srid) AS problem"
    rejected_features = staged.read("unsupported_features").selectExpr(
        "layer", "fid", problem_expr
    )
    if not rejected_features.isEmpty():
        log.warning(
            "some features are in unknown coordinate systems; see %s",
            staged.path("unsupported_features"),
        )
    reprojected_features = reduce(
        DataFrame.union,
        (select_layer_features(name, staged.read(name)) for name in layers),
    )
    return reprojected_features.unionByName(rejected_features, allowMissingColumns=True)
