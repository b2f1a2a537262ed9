"""Geospatial plans for the density grid, roads and boundaries."""

from pyspark.sql import DataFrame, SparkSession

from censario.ages.structure import tally_ages
from censario.jobs.maps import (
    stage_density_map,
    stage_gridded_estimates,
    stage_population_grid,
    stage_reprojected_layers,
)
from censario.maps import access, density, layers, neighbours, overlay
from censario.population.calendar import CALENDAR
from censario.population.growth import period_rate_expr
from censario.population.panel import counts_to_panel, build_unit_counts
from censario.schools import catchments, summaries
from censario.schools.geocoding import geocode_schools
from censario.sources.folders import checkpoint
from censario.sources.staging import StagingArea
from censario.sources.tables import read_census, read_table, read_tables

MAP_TABLES = ("density_grid", "roads", "boundaries")


def _load_geocoded_schools(spark: SparkSession, data_dir: str) -> DataFrame:
    schools, gazetteer = read_tables(spark, data_dir, "schools", "gazetteer")
    return geocode_schools(schools, gazetteer, keep=["co_municipio"]).filter(
        "place_id IS NOT NULL"
    )


def density_map_layers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stage each region's map layers: classified density cells, municipal boundaries and trunk roads."""
    return stage_density_map(
        *read_tables(spark, data_dir, *MAP_TABLES, "territory"),
        StagingArea(spark, output_dir),
    )


def reproject_layers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Reproject the three layers from each feature's source CRS to the map CRS and stage them."""
    source_layers = {name: read_table(spark, data_dir, name) for name in MAP_TABLES}
    return stage_reprojected_layers(source_layers, StagingArea(spark, output_dir))


def layer_extent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bounding box of each region's municipal boundaries."""
    return layers.region_extents(
        *read_tables(spark, data_dir, "boundaries", "territory")
    )


def features_in_extent(
    spark: SparkSession, data_dir: str, margin: float = layers.VIEW_MARGIN
) -> DataFrame:
    """Return the roads whose bounding boxes intersect each region's padded extent."""
    extents = checkpoint(
        layer_extent(spark, data_dir).drop("n_features", "n_municipalities")
    )
    visible_roads = layers.features_in_view(
        read_table(spark, data_dir, "roads"), extents, margin
    )
    return visible_roads.selectExpr("meso_co", "fid", "highway", "wholly_inside")


def density_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each grid cell by population density, in people per hectare."""
    return density.classify_density(
        read_table(spark, data_dir, "density_grid")
    ).selectExpr("fid", "class_no", "label")


def density_overviews(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stage the grid downsampled to classified tiles at three resolutions, for state and national maps."""
    tiles = density.build_overviews(read_table(spark, data_dir, "density_grid"))
    return StagingArea(spark, output_dir).stage(
        "density_overviews", tiles, ["tiles_per_degree"]
    )


def approx_density_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate density percentiles per one-degree map sheet, to check how well the class breaks fit."""
    return density.sheet_quantiles(read_table(spark, data_dir, "density_grid"))


def conurbations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find contiguous built-up areas in the grid, ignoring municipal boundaries."""
    return density.find_built_up_areas(read_table(spark, data_dir, "density_grid"))


def grid_population_by_municipality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate area, total population and population in high-density cells by municipality."""
    cells = overlay.assign_cells_to_municipalities(
        *read_tables(spark, data_dir, "density_grid", "boundaries", "territory")
    )
    return overlay.population_by_municipality(cells)


def spread_population_to_grid(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Allocate each municipality's latest published population to its grid cells and stage the result."""
    tables = read_tables(
        spark, data_dir, "density_grid", "boundaries", "territory", "census_latest"
    )
    return stage_population_grid(*tables, StagingArea(spark, output_dir)).selectExpr(
        "fid", "munic_co", "pop"
    )


def estimates_to_grid(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stage gridded population estimates for the latest census by age, sex and urban/rural status."""
    age_counts, grid, boundaries = read_tables(
        spark, data_dir, "age_counts", "density_grid", "boundaries"
    )
    territory, *census_tables = read_census(spark, data_dir)
    latest_year_filter = f"ano = {CALENDAR.latest_year}"
    panel = counts_to_panel(build_unit_counts(territory, *census_tables)).filter(
        latest_year_filter
    )
    age_totals = tally_ages(age_counts.filter(latest_year_filter))
    cells = overlay.assign_cells_to_municipalities(grid, boundaries, territory)
    layer = stage_gridded_estimates(
        age_totals, panel, grid, cells, StagingArea(spark, output_dir)
    )
    return layer.drop("wkb", "srid", "bbox")


def geocode_boundary_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each geocoded school is in its reported municipality, and report where it falls if not."""
    geocoded = checkpoint(
        _load_geocoded_schools(spark, data_dir).selectExpr(
            "co_entidade", "co_municipio", "lat", "lon"
        )
    )
    return overlay.validate_school_locations(
        geocoded, read_table(spark, data_dir, "boundaries")
    )


def nearest_school(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the nearest active school for each populated grid cell, ignoring municipal boundaries."""
    return access.nearest_schools(
        read_table(spark, data_dir, "density_grid"),
        _load_geocoded_schools(spark, data_dir),
    )


def school_access(
    spark: SparkSession, data_dir: str, walking_m: float = access.WALKING_DISTANCE_M
) -> DataFrame:
    """Summarise distance to the nearest school and population beyond walking distance, by municipality."""
    cells = overlay.assign_cells_to_municipalities(
        *read_tables(spark, data_dir, "density_grid", "boundaries", "territory")
    )
    return access.school_access(cells, nearest_school(spark, data_dir), walking_m)


def school_catchment_demand(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compare the youth population nearest to each school site with its enrolment, and stage unassigned demand."""
    grid, boundaries, territory = read_tables(
        spark, data_dir, "density_grid", "boundaries", "territory"
    )
    schools, gazetteer, age_counts = read_tables(
        spark, data_dir, "schools", "gazetteer", "age_counts"
    )
    geocoded = checkpoint(
        geocode_schools(
            schools, gazetteer, keep=["co_municipio", summaries.PUPIL_COUNT_EXPR]
        )
    )
    youth_counts = summaries.compute_school_coverage(
        schools, tally_ages(age_counts), territory
    ).select("munic_co", "young_people")
    youth_counts = checkpoint(youth_counts)
    cells = checkpoint(
        overlay.assign_cells_to_municipalities(grid, boundaries, territory)
    )
    StagingArea(spark, output_dir).write(
        "unplaced_demand", catchments.unplaced_demand(geocoded, youth_counts, cells)
    )
    nearest = access.nearest_schools(grid, geocoded.filter("lat IS NOT NULL"))
    return catchments.compute_catchment_demand(geocoded, youth_counts, cells, nearest)


def growth_hot_spots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each municipality's latest growth rate with its neighbours' to find clusters of growth and decline."""
    counts = build_unit_counts(*read_census(spark, data_dir)).filter("ut_level = 'MU'")
    rates = counts.selectExpr(
        "ut_co AS munic_co", f"{period_rate_expr(CALENDAR.periods[-1])} AS rate"
    ).dropna()
    return neighbours.find_hot_spots(rates, read_table(spark, data_dir, "boundaries"))


def trunk_corridor_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate population along trunk roads by distance and density class."""
    return access.corridor_population(
        *read_tables(spark, data_dir, "density_grid", "roads")
    )


def road_distance_to_trunk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the shortest-path distance over the road network from each road to a trunk road."""
    return access.road_distances(read_table(spark, data_dir, "roads"))
