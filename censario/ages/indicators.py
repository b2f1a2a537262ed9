"""Summary measures of an age structure."""

from itertools import accumulate

from pyspark.sql import DataFrame

from censario.ages.bands import BAND_YEARS, MEN, OPEN_AGE, WOMEN, band_of_age
from censario.ages.structure import BAND_COLUMNS, band_count_aggregates
from censario.functions.numbers import percent, sum_or_zero
from censario.functions.sql import exprs, listed, literal

WORKING_AGES = (15, 64)
QUARTILES = {"age_q1": 0.25, "age_median": 0.5, "age_q3": 0.75}


def compute_dependency_ratios(structure: DataFrame) -> DataFrame:
    """Compute the dependency ratio, ageing index and sex ratio (men to women), each per 100, by region and census."""
    first_working_band, last_working_band = map(band_of_age, WORKING_AGES)
    group_conditions = {
        "young": f"band_no < {first_working_band}",
        "working": f"band_no BETWEEN {first_working_band} AND {last_working_band}",
        "old": f"band_no > {last_working_band}",
        "men": f"sex = {literal(MEN)}",
        "women": f"sex = {literal(WOMEN)}",
    }
    return (
        structure.filter("band_no IS NOT NULL")
        .groupBy("meso_co", "ano")
        .agg(
            *exprs(
                *(
                    f"{sum_or_zero('pop', condition)} AS {name}"
                    for name, condition in group_conditions.items()
                )
            )
        )
        .selectExpr(
            "* EXCEPT (men, women)",
            f"{percent('young + old', 'working')} AS dependency_ratio",
            f"{percent('old', 'young')} AS ageing_index",
            f"{percent('men', 'women')} AS sex_ratio",
        )
    )


def compute_age_quartiles(tallies: DataFrame) -> DataFrame:
    """Compute age quartiles per municipality and census, interpolating linearly within each band.

    The distribution within the open-ended band is unknown, so quartiles are capped at ``OPEN_AGE``.
    """
    count_exprs = [
        f"{count} AS {column}"
        for count, column in zip(band_count_aggregates(), BAND_COLUMNS, strict=True)
    ]
    cumulative_exprs = accumulate(
        BAND_COLUMNS, lambda acc, column: f"{acc} + {column}", initial="0L"
    )
    cumulative_counts = (
        tallies.groupBy("munic_co", "ano")
        .agg(*exprs(*count_exprs))
        .selectExpr(
            "munic_co",
            "ano",
            f"{' + '.join(BAND_COLUMNS)} AS people",
            f"array({listed(cumulative_exprs)}) AS younger",
        )
        .filter("people > 0")
    )
    index_exprs, quartile_exprs = [], []
    for name, quantile in QUARTILES.items():
        target_rank = f"{literal(quantile)} * people"
        band_index = f"{name}_step"
        index_exprs.append(
            f"size(filter(younger, below -> below < {target_rank})) - 1 AS {band_index}"
        )
        offset = f"{BAND_YEARS} * ({target_rank} - younger[{band_index}]) / (younger[{band_index} + 1] - younger[{band_index}])"
        quartile_exprs.append(
            f"least({BAND_YEARS} * {band_index} + {offset}, {OPEN_AGE}) AS {name}"
        )
    return cumulative_counts.selectExpr("*", *index_exprs).selectExpr(
        "munic_co", "ano", "people", *quartile_exprs
    )
