"""Compare the school-age population of each school site's catchment area with its enrolment."""

from pyspark.sql import DataFrame

from censario.functions.numbers import sum_or_zero
from censario.functions.sql import exprs
from censario.operators.joins import join_aggregated_lookup


def compute_catchment_demand(
    schools: DataFrame,
    school_age_pop: DataFrame,
    cells: DataFrame,
    nearest_sites: DataFrame,
) -> DataFrame:
    """Aggregate pupils, grid cells and school-age population per site (all ``schools`` at the same coordinates).

    A municipality's ``young_people`` are allocated to its ``cells`` in proportion to population. ``nearest_sites``
    maps each inhabited cell to the first school of its nearest site.
    """
    populations = cells.select("munic_co", "people").unionByName(
        school_age_pop, allowMissingColumns=True
    )
    share_expr = (
        "try_divide(greatest(min(young_people), 0), sum(people)) AS young_share"
    )
    cell_shares = join_aggregated_lookup(
        cells, populations, ["munic_co"], [share_expr], spread_by="fid"
    )
    assigned_cells = nearest_sites.filter("co_entidade IS NOT NULL").join(
        cell_shares, "fid", "left"
    )
    sites = (
        schools.filter("lat IS NOT NULL")
        .groupBy("lat", "lon")
        .agg(
            *exprs(
                "min(co_entidade) AS co_entidade",
                "count(*) AS n_schools",
                "sum(pupils) AS pupils",
            )
        )
    )
    agg_exprs = (
        "sum(n_schools) AS n_schools",
        "sum(pupils) AS pupils",
        "count(fid) AS n_cells",
    )
    return (
        sites.unionByName(assigned_cells, allowMissingColumns=True)
        .groupBy("co_entidade")
        .agg(
            *exprs(*agg_exprs, f"{sum_or_zero('people * young_share')} AS young_people")
        )
        .selectExpr(
            "*", "if(young_people > 0, pupils / young_people, NULL) AS enrolment_ratio"
        )
    )


def unplaced_demand(
    schools: DataFrame, school_age_pop: DataFrame, cells: DataFrame
) -> DataFrame:
    """Sum, per municipality, the school-age population with no inhabited cell and the pupils of ungeocoded schools."""
    inhabited = cells.filter("people > 0").select("munic_co").distinct()
    ungeocoded_pupils = schools.filter("lat IS NULL").selectExpr(
        "co_municipio AS munic_co", "pupils"
    )
    return (
        school_age_pop.filter("young_people > 0")
        .join(inhabited, "munic_co", "left_anti")
        .unionByName(ungeocoded_pupils, allowMissingColumns=True)
        .groupBy("munic_co")
        .agg(
            *exprs(
                *(
                    f"{sum_or_zero(column)} AS {column}"
                    for column in ("young_people", "pupils")
                )
            )
        )
    )
