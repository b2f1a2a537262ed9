"""Net migration and population projections from birth cohorts in two censuses ten years apart."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from censario.ages.bands import BAND_NUMBERS, BAND_YEARS, SEXES, WOMEN, band_of_age
from censario.functions.numbers import ratio
from censario.functions.sql import unpivot_records, exprs, listed, literal, literals

STEP_YEARS = 10
CHILDBEARING_AGES = (15, 49)

_NUM_BANDS = len(BAND_NUMBERS)
# The youngest bands hold those born since the last step; all other cohorts shift up by this many bands.
_NUM_NEWBORN_BANDS = STEP_YEARS // BAND_YEARS


def _column(sex: str, year: int) -> str:
    return f"{sex.lower()}{year}"


def _sum_bands(counts: str, first_band: int, last_band: int) -> str:
    return (
        "("
        + " + ".join(
            f"{counts}[{band - 1}]" for band in range(first_band, last_band + 1)
        )
        + ")"
    )


def _newborn_counts(counts: str) -> str:
    return f"slice({counts}, 1, {_NUM_NEWBORN_BANDS})"


def _survivor_counts(counts: str) -> str:
    """Select the band counts of cohorts that were already born one step earlier."""
    return (
        f"slice({counts}, {_NUM_NEWBORN_BANDS + 1}, {_NUM_BANDS - _NUM_NEWBORN_BANDS})"
    )


def _source_cohort_counts(counts: str) -> str:
    """Return the size of the cohort that ages into each survivor band in the next step."""
    first_merged_band = _NUM_BANDS - _NUM_NEWBORN_BANDS
    return f"concat(slice({counts}, 1, {first_merged_band - 1}), array({_sum_bands(counts, first_merged_band, _NUM_BANDS)}))"


def _childbearing_age_women(year: int) -> str:
    return _sum_bands(_column(WOMEN, year), *map(band_of_age, CHILDBEARING_AGES))


def _build_regional_pyramids(structure: DataFrame, years: Sequence[int]) -> DataFrame:
    """Return one row per region present in all ``years``, with an array of 17 band counts per sex and year."""
    array_exprs = [
        f"transform(sequence(1, {_NUM_BANDS}), band -> coalesce(cells[concat({year}, {literal(sex)}, band)], 0))"
        f" AS {_column(sex, year)}"
        for year in set(years)
        for sex in SEXES
    ]
    # The filter bounds collect_list to 34 cells per region and year.
    cells_expr = "map_from_entries(collect_list(struct(concat(ano, sex, band_no), pop))) AS cells"
    return (
        structure.filter(
            f"ano IN ({literals(years)}) AND sex IN ({literals(SEXES)}) AND band_no IS NOT NULL"
        )
        .groupBy("meso_co")
        .agg(*exprs(cells_expr, "size(collect_set(ano)) AS censuses"))
        .filter(f"censuses = {len(set(years))}")
        .selectExpr("meso_co", *array_exprs)
    )


def estimate_net_migration(structure: DataFrame, start_year: int = 2000) -> DataFrame:
    """Estimate net migration per region, sex and cohort over the ten years from ``start_year``.

    Uses the census survival method: apply each cohort's all-region survival ratio and treat the residual as migration.
    """
    end_year = start_year + STEP_YEARS
    start_col = f"pop_{start_year}"
    end_col = f"pop_{end_year}"
    unpivot_expr = unpivot_records(
        {
            "sex": literal(sex),
            "earlier": _source_cohort_counts(_column(sex, start_year)),
            "later": _survivor_counts(_column(sex, end_year)),
        }
        for sex in SEXES
    )
    cohorts = (
        _build_regional_pyramids(structure, [start_year, end_year])
        .selectExpr("meso_co", unpivot_expr)
        .selectExpr(
            "meso_co", "sex", "later", f"posexplode(earlier) AS (place, {start_col})"
        )
        .selectExpr(
            "meso_co",
            "sex",
            f"place + {_NUM_NEWBORN_BANDS + 1} AS band_no",
            start_col,
            f"later[place] AS {end_col}",
        )
    )
    survival_ratios = cohorts.groupBy("sex", "band_no").agg(
        *exprs(f"{ratio(f'sum({end_col})', f'sum({start_col})')} AS survival")
    )
    # Small enough to broadcast: one ratio per sex and cohort, 30 rows in total.
    return cohorts.join(broadcast(survival_ratios), ["sex", "band_no"]).selectExpr(
        *cohorts.columns,
        f"{start_col} * survival AS expected",
        f"{end_col} - {start_col} * survival AS net_migrants",
    )


def project_population(
    structure: DataFrame,
    observed_from: int = 2000,
    launch_year: int = 2022,
    steps: int = 3,
) -> DataFrame:
    """Project each region's population by sex and band in ten-year steps (Hamilton and Perry, 1962).

    Starts at ``launch_year``. Cohort change ratios are held at their values for the ten years from
    ``observed_from``, and child-woman ratios at their launch-year values.
    """
    observed_to = observed_from + STEP_YEARS
    ratio_exprs = []
    for sex in SEXES:
        end_counts = _survivor_counts(_column(sex, observed_to))
        start_counts = _source_cohort_counts(_column(sex, observed_from))
        ratio_exprs.append(
            f"zip_with({end_counts}, {start_counts}, (a, b) -> coalesce({ratio('a', 'b')}, 0)) AS {sex}_change"
        )
        child_woman_ratio = (
            f"coalesce({ratio('children', _childbearing_age_women(launch_year))}, 0)"
        )
        ratio_exprs.append(
            f"transform({_newborn_counts(_column(sex, launch_year))}, children -> {child_woman_ratio}) AS {sex}_per_mother"
        )
    regions = _build_regional_pyramids(
        structure, [observed_from, observed_to, launch_year]
    ).selectExpr("*", *ratio_exprs)

    years = [launch_year + STEP_YEARS * step for step in range(1, steps + 1)]
    for year in years:
        regions = _advance(regions, year)
    unpivot_expr = unpivot_records(
        {"ano": year, "sex": literal(sex), "bands": _column(sex, year)}
        for year in years
        for sex in SEXES
    )
    return (
        regions.selectExpr("meso_co", unpivot_expr)
        .selectExpr("meso_co", "ano", "sex", "posexplode(bands) AS (place, pop)")
        .selectExpr("meso_co", "ano", "sex", "place + 1 AS band_no", "pop")
    )


def _advance(regions: DataFrame, year: int) -> DataFrame:
    """Add the projected arrays for ``year``: age the cohorts, then derive children from the child-woman ratios."""
    zeros = f"array({listed(['0D'] * _NUM_NEWBORN_BANDS)})"
    aged_cols, projected_cols = {}, {}
    for sex in SEXES:
        column = _column(sex, year)
        source_counts = _source_cohort_counts(_column(sex, year - STEP_YEARS))
        aged_cols[column] = expr(
            f"concat({zeros}, zip_with({sex}_change, {source_counts}, (a, b) -> a * b))"
        )
        child_counts = f"transform({sex}_per_mother, share -> share * {_childbearing_age_women(year)})"
        projected_cols[column] = expr(
            f"concat({child_counts}, {_survivor_counts(column)})"
        )
    return regions.withColumns(aged_cols).withColumns(projected_cols)
