"""Allocate each municipality's population to its grid cells by age, sex and urban/rural status.

A cell's share of every age and sex group equals its share of the municipality's gridded population. The census
reports the urban population but not its location, so it is allocated to cells in descending order of density.
"""

from pyspark.sql import DataFrame

from censario.ages.bands import BANDS, MEN, WOMEN, band_of_age
from censario.functions.numbers import sum_or_zero
from censario.functions.sql import exprs, literal, literals
from censario.operators.joins import join_salted, join_aggregated_lookup
from censario.operators.ordering import with_running_totals
from censario.sources.folders import checkpoint

_WORKING = band_of_age(15) - 1
_OLD = band_of_age(65) - 1
# SQL predicate for each population group shown in the map layer.
POPULATION_GROUPS = {
    "pop": "true",
    "men": f"sex = {literal(MEN)}",
    "women": f"sex = {literal(WOMEN)}",
    "young": f"band IN ({literals(BANDS[:_WORKING])})",
    "working": f"band IN ({literals(BANDS[_WORKING:_OLD])})",
    "old": f"band IN ({literals(BANDS[_OLD:])})",
}
_HAS_VALID_POPULATION = "least(urban, rural) >= 0 AND greatest(urban, rural) > 0"


def build_municipal_profiles(estimates: DataFrame) -> DataFrame:
    """Aggregate one census's estimates to one row per municipality, with ``urban`` and ``rural`` totals.

    ``bands`` holds the population by sex and age band, and ``groups`` the totals for ``POPULATION_GROUPS``.
    """
    group_sums = ", ".join(
        f"{sum_or_zero('everyone', where=predicate)} AS {name}"
        for name, predicate in POPULATION_GROUPS.items()
    )
    aggregates = [
        "sum(urb_pop) AS urban",
        "sum(rur_pop) AS rural",
        f"struct({group_sums}) AS groups",
    ]
    return (
        estimates.selectExpr("*", "urb_pop + rur_pop AS everyone")
        .groupBy("munic_co")
        .agg(*exprs(*aggregates, "collect_list(struct(sex, band, everyone)) AS bands"))
    )


def compute_cell_shares(cells: DataFrame, profiles: DataFrame) -> DataFrame:
    """Compute each inhabited cell's ``weight`` within its municipality and the ``urban_share`` of its population.

    Cells are aggregated by density before sorting, so that cells of equal density get the same urban share.
    """
    keys = ["munic_co", "density"]
    density_levels = checkpoint(
        cells.groupBy(*keys).agg(*exprs("sum(people) AS alike"))
    )
    density_levels = with_running_totals(
        density_levels,
        ["munic_co"],
        ["-density"],
        "alike",
        before_name="denser",
        total_name="gridded",
    )
    urban_fractions = profiles.filter(_HAS_VALID_POPULATION).selectExpr(
        "munic_co", "urban / (urban + rural) AS urban"
    )
    share_expr = "if(urban = 1, 1, least(greatest((urban * gridded - denser) / alike, 0), 1)) AS urban_share"
    density_levels = join_salted(
        density_levels, urban_fractions, ["munic_co"], "inner", "density"
    ).selectExpr(*keys, "gridded", share_expr)
    return (
        join_aggregated_lookup(
            cells,
            density_levels,
            keys,
            ["min(gridded) AS gridded", "min(urban_share) AS urban_share"],
            spread_by="fid",
        )
        .filter("gridded IS NOT NULL")
        .selectExpr("fid", "munic_co", "people / gridded AS weight", "urban_share")
    )


def estimate_cell_totals(shares: DataFrame, profiles: DataFrame) -> DataFrame:
    """Estimate the ``POPULATION_GROUPS`` totals for each row from :func:`compute_cell_shares`."""
    cells = join_salted(
        shares, profiles.select("munic_co", "groups"), ["munic_co"], "inner", "fid"
    )
    return cells.selectExpr(
        "fid",
        "munic_co",
        "urban_share",
        *(f"weight * groups.{name} AS {name}" for name in POPULATION_GROUPS),
    )


def estimate_cell_bands(shares: DataFrame, profiles: DataFrame) -> DataFrame:
    """Estimate urban and rural population by cell, sex and age band, exploding rows only after the last shuffle."""
    population_exprs = (
        "weight * everyone * urban_share AS urb_pop",
        "weight * everyone * (1 - urban_share) AS rur_pop",
    )
    return (
        join_salted(
            shares, profiles.select("munic_co", "bands"), ["munic_co"], "inner", "fid"
        )
        .selectExpr(*shares.columns, "inline(bands)")
        .selectExpr("fid", "munic_co", "sex", "band", *population_exprs)
    )


def find_unallocated_population(
    published: DataFrame, profiles: DataFrame, shares: DataFrame
) -> DataFrame:
    """Return the unallocated ``published`` counts (``munic_co``, ``total``, ``urb``, ``rur``) with a ``reason``."""
    reason_expr = """CASE
        WHEN least(urb, rur) < 0 THEN 'negative count'
        WHEN (greatest(urb, rur) > 0) IS NOT TRUE THEN 'no urban or rural count'
        WHEN has_ages IS NULL THEN 'no age counts'
        ELSE 'no inhabited cell'
    END"""
    return (
        published.filter("total != 0 OR urb != 0 OR rur != 0")
        .join(shares.select("munic_co").distinct(), "munic_co", "left_anti")
        .join(profiles.selectExpr("munic_co", "true AS has_ages"), "munic_co", "left")
        .selectExpr("munic_co", "total", "urb", "rur", f"{reason_expr} AS reason")
    )
