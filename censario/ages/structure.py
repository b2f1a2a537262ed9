"""Aggregate raw district counts into the age-sex structure of municipalities and regions.

Most jobs start from *tallies*: one row per municipality, census and sex, with a column per standard band
(``band1`` to ``band17``), one for all ``other`` labels and one for ``unknown_age``; a column is null if it
has no source rows. Pre-aggregating to this wide format shuffles a twentieth of the rows that a row per band
would, and avoids skew from municipalities with many districts.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from censario.ages import bands
from censario.ages.bands import (
    ALL_AGES,
    BAND_NUMBERS,
    BANDS,
    MEN,
    OPEN_AGE,
    SEXES,
    UNKNOWN_AGE,
)
from censario.functions.categories import level_at
from censario.functions.numbers import ratio
from censario.functions.sql import unpivot_records, exprs, listed, literal, literals
from censario.population.calendar import CALENDAR, Calendar
from censario.population.territory import with_region

TALLY_KEY = ("munic_co", "ano", "sex")
BAND_COLUMNS = tuple(f"band{number}" for number in BAND_NUMBERS)
TALLY_COLUMNS = (*BAND_COLUMNS, "unknown_age", "other")
STRUCTURE_KEY = ("meso_co", "ano", "sex")
_KNOWN_AGE_COLUMNS = (*BAND_COLUMNS, "other")


def _classify_age_counts(age_counts: DataFrame, age_group_expr: str) -> DataFrame:
    """Drop total rows and select the tally key, ``age_group_expr`` and a numeric ``pop``, parsed if it is a string."""
    pop_is_string = dict(age_counts.dtypes)["pop"] == "string"
    count_expr = bands.printed_count("pop") if pop_is_string else "coalesce(pop, 0)"
    return age_counts.filter(f"grid != {literal(ALL_AGES)}").selectExpr(
        *TALLY_KEY, age_group_expr, f"{count_expr} AS pop"
    )


def _add_unknown_age_share(count: str, unknown_total: str, known_total: str) -> str:
    return f"{count} + coalesce({ratio(f'double({unknown_total}) * {count}', known_total)}, 0)"


def label_sums(age_counts: DataFrame) -> DataFrame:
    """Sum parsed counts over districts. The result can be passed as ``age_counts`` to any function in this module."""
    return (
        _classify_age_counts(age_counts, "grid")
        .groupBy(*TALLY_KEY, "grid")
        .agg(*exprs("sum(pop) AS pop"))
    )


def top_code_counts(age_counts: DataFrame, open_age: int = OPEN_AGE) -> DataFrame:
    """Sum counts by municipality, census, sex and top-coded band. Unknown ages and non-standard labels stay separate."""
    banded_counts = _classify_age_counts(
        age_counts, f"{bands.top_coded('grid', open_age)} AS band"
    )
    return banded_counts.groupBy(*TALLY_KEY, "band").agg(*exprs("sum(pop) AS pop"))


def redistribute_unknown_ages(counts: DataFrame) -> DataFrame:
    """Redistribute unknown-age counts proportionally across the other bands of each municipality, census and sex.

    ``counts`` comes from :func:`top_code_counts`, so each window partition has one row per label. A group
    with no known ages has no distribution to apply, so its unknown-age count is dropped.
    """
    is_unknown = f"band = {literal(UNKNOWN_AGE)}"
    window = f"OVER (PARTITION BY {listed(TALLY_KEY)})"
    return (
        counts.selectExpr(
            "*",
            f"sum(if({is_unknown}, pop, 0)) {window} AS unknown_age",
            f"sum(if({is_unknown}, 0, pop)) {window} AS known",
        )
        .filter(f"NOT {is_unknown}")
        .selectExpr(
            *TALLY_KEY,
            "band",
            f"{_add_unknown_age_share('pop', 'unknown_age', 'known')} AS pop",
        )
    )


def assign_band_numbers(age_counts: DataFrame) -> DataFrame:
    """Parse raw counts and add ``band_no``, the 1-based position in ``TALLY_COLUMNS`` (null for ``other``)."""
    return _classify_age_counts(age_counts, f"{bands.band_number('grid')} AS band_no")


def tally_ages(age_counts: DataFrame) -> DataFrame:
    """Pivot raw counts into tallies: one row per municipality, census and sex, with a column per band."""
    numbered_cols = enumerate(TALLY_COLUMNS[:-1], start=1)
    sum_exprs = [
        f"sum(pop) FILTER (WHERE band_no = {band_no}) AS {column}"
        for band_no, column in numbered_cols
    ]
    other_expr = "sum(pop) FILTER (WHERE band_no IS NULL) AS other"
    return (
        assign_band_numbers(age_counts)
        .groupBy(*TALLY_KEY)
        .agg(*exprs(*sum_exprs, other_expr))
    )


def band_count_aggregates() -> list[str]:
    """Build sum expressions for the 17 standard band columns. Null or negative sums become 0."""
    return [f"greatest(sum({column}), 0)" for column in BAND_COLUMNS]


def build_municipal_pyramids(tallies: DataFrame, years: Sequence[int]) -> DataFrame:
    """Return one row per municipality, with ``counts<year>`` arrays ordered by sex (men first), then ascending age.

    Missing or negative counts become 0.
    """
    band_counts = (
        f"array({listed(f'greatest({column}, 0)' for column in BAND_COLUMNS)})"
    )
    zeros = f"array_repeat(0L, {len(BANDS)})"

    def build_pyramid_expr(year: int) -> str:
        counts_by_sex = (
            f"coalesce(halves[{literal(f'{year}{sex}')}], {zeros})" for sex in SEXES
        )
        return f"concat({listed(counts_by_sex)}) AS counts{year}"

    # The filter bounds collect_list to two rows per municipality and year.
    return (
        tallies.filter(f"ano IN ({literals(years)}) AND sex IN ({literals(SEXES)})")
        .selectExpr("munic_co", f"struct(concat(ano, sex), {band_counts}) AS entry")
        .groupBy("munic_co")
        .agg(*exprs("map_from_entries(collect_list(entry)) AS halves"))
        .selectExpr("munic_co", *map(build_pyramid_expr, years))
    )


def build_regional_structure(
    tallies: DataFrame, territory: DataFrame, calendar: Calendar = CALENDAR
) -> DataFrame:
    """Sum population by region, census, sex and ordered band. Non-standard labels are grouped under a null band.

    For earlier censuses, unknown ages are first redistributed within each municipality; for the latest
    they are treated as a non-standard label.
    """
    return _aggregate_by_region(
        with_region(tallies, territory), calendar, lambda count: f"sum({count})"
    )


def build_incremental_structure(
    changes: DataFrame, calendar: Calendar = CALENDAR
) -> DataFrame:
    """Aggregate tallies with ``meso_co`` like :func:`build_regional_structure`, subtracting ``retracted`` rows.

    Sums use decimals, so retractions cancel exactly and the result is independent of the order of changes.
    """

    def signed_sum(count: str) -> str:
        return f"double(sum(CAST(if(retracted, -1, 1) * ({count}) AS decimal(38, 12))))"

    return _aggregate_by_region(changes, calendar, signed_sum)


def _aggregate_by_region(
    tallies: DataFrame, calendar: Calendar, sum_fn: Callable[[str], str]
) -> DataFrame:
    is_historical = f"ano < {calendar.latest_year}"
    prepared = tallies.selectExpr(
        "* EXCEPT (other, unknown_age)",
        f"if({is_historical}, other, coalesce(other + unknown_age, other, unknown_age)) AS other",
        f"if({is_historical}, unknown_age, 0) AS unknown_age",
        " + ".join(f"coalesce({column}, 0)" for column in _KNOWN_AGE_COLUMNS)
        + " AS known",
    )
    sum_exprs = [
        f"{sum_fn(_add_unknown_age_share(name, 'unknown_age', 'known'))} AS {name}"
        for name in _KNOWN_AGE_COLUMNS
    ]
    band_numbers = [*BAND_NUMBERS, "int(NULL)"]
    unpivot_expr = unpivot_records(
        {"band_no": band_no, "pop": column}
        for band_no, column in zip(band_numbers, _KNOWN_AGE_COLUMNS, strict=True)
    )
    return (
        prepared.groupBy(*STRUCTURE_KEY)
        .agg(*exprs(*sum_exprs))
        .selectExpr(*STRUCTURE_KEY, unpivot_expr)
        .filter("pop IS NOT NULL")
        .selectExpr(
            *STRUCTURE_KEY, f"{level_at('band_no', BANDS)} AS band", "band_no", "pop"
        )
    )


def pyramid_shares(structure: DataFrame) -> DataFrame:
    """Compute each cell's share of its region's population that year, negated for men so they plot on the left."""
    share = ratio(
        f"if(sex = {literal(MEN)}, 0 - pop, pop)",
        "sum(pop) OVER (PARTITION BY meso_co, ano)",
    )
    return structure.selectExpr(
        "meso_co", "ano", "sex", "band", "band_no", f"{share} AS share"
    )


def bands_by_sex(age_counts: DataFrame, territory: DataFrame) -> DataFrame:
    """Pivot counts by sex per municipality in ``territory``, census and band, using each label's lower bound.

    Labels without a leading number, including unknown ages, are grouped under a null band.
    """
    return (
        _classify_age_counts(age_counts, f"{bands.lower_bound('grid')} AS age_from")
        .filter(f"sex IN ({literals(SEXES)})")
        .groupBy("munic_co", "ano", "age_from")
        .agg(
            *exprs(
                *(
                    f"sum(if(sex = {literal(sex)}, pop, NULL)) AS {sex.lower()}"
                    for sex in SEXES
                )
            )
        )
        .join(territory.selectExpr("munic_co", "munic_no"), "munic_co")
        .selectExpr(
            "munic_co",
            "ano",
            "age_from",
            "munic_no",
            f"{bands.padded_label('age_from')} AS band",
            "homens",
            "mulheres",
        )
    )
