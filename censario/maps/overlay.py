"""Spatial overlay of grid cells and schools on municipal boundaries."""

from pyspark.sql import DataFrame

from censario.functions.numbers import sum_or_zero
from censario.functions.sql import exprs
from censario.maps.density import CLASS_BREAKS, filter_valid_cells
from censario.maps.layers import with_municipality_code
from censario.operators.joins import join_aggregated_lookup
from censario.operators.spatial_joins import join_points_to_polygons
from censario.population.territory import filter_listed_municipalities

HIGH_DENSITY_THRESHOLD = CLASS_BREAKS[-2]


def assign_cells_to_municipalities(
    grid: DataFrame, boundaries: DataFrame, territory: DataFrame
) -> DataFrame:
    """Assign each valid cell to the listed municipality containing its centre, breaking ties by smallest code."""
    cell_columns = ("fid", "density", "hectares", "people")
    polygons = filter_listed_municipalities(
        with_municipality_code(boundaries), territory
    ).selectExpr("munic_co", "wkb")
    matches = join_points_to_polygons(
        filter_valid_cells(grid).selectExpr(*cell_columns, "x", "y"), polygons
    )
    return matches.groupBy(*cell_columns).agg(*exprs("min(munic_co) AS munic_co"))


def population_by_municipality(cells: DataFrame) -> DataFrame:
    """Sum area, population and high-density population per municipality from :func:`assign_cells_to_municipalities`."""
    high_density_sum = sum_or_zero(
        "people", where=f"density >= {HIGH_DENSITY_THRESHOLD}"
    )
    return cells.groupBy("munic_co").agg(
        *exprs(
            "count(*) AS n_cells",
            "sum(hectares) AS hectares",
            "sum(people) AS people",
            f"{high_density_sum} AS crowded_people",
        )
    )


def allocate_totals_to_cells(cells: DataFrame, totals: DataFrame) -> DataFrame:
    """Allocate each municipality's ``total`` to its cells in proportion to population, or equally if all are empty."""
    combined = cells.selectExpr("munic_co", "people").unionByName(
        totals, allowMissingColumns=True
    )
    aggregates = [
        "sum(people) AS all_people",
        "count(people) AS n_cells",
        "min(total) AS total",
    ]
    cells_with_totals = join_aggregated_lookup(
        cells, combined, ["munic_co"], aggregates, spread_by="fid"
    ).filter("total IS NOT NULL")
    allocation_expr = "if(all_people = 0, total / n_cells, total * people / all_people)"
    return cells_with_totals.selectExpr("fid", "munic_co", f"{allocation_expr} AS pop")


def validate_school_locations(schools: DataFrame, boundaries: DataFrame) -> DataFrame:
    """Classify each school as ``inside`` its reported municipality, ``elsewhere`` or ``outside`` all municipalities."""
    school_keys = ["co_entidade", "co_municipio"]
    polygons = (
        with_municipality_code(boundaries)
        .filter("munic_co IS NOT NULL")
        .selectExpr("munic_co", "wkb")
    )
    matches = join_points_to_polygons(
        schools.selectExpr(*school_keys, "lon AS x", "lat AS y"), polygons
    )
    verdict_expr = """CASE
        WHEN found_co = co_municipio THEN 'inside'
        WHEN found_co IS NOT NULL THEN 'elsewhere'
        ELSE 'outside'
    END"""
    return (
        matches.unionByName(schools.selectExpr(*school_keys), allowMissingColumns=True)
        .groupBy(*school_keys)
        .agg(
            *exprs(
                "if(any(munic_co = co_municipio), co_municipio, min(munic_co)) AS found_co"
            )
        )
        .selectExpr(*school_keys, f"{verdict_expr} AS verdict", "found_co")
    )
