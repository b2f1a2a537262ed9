"""Aggregate school data by municipality."""

from pyspark.sql import DataFrame

from censario.ages.bands import band_of_age
from censario.ages.structure import BAND_COLUMNS
from censario.functions.numbers import percent, ratio
from censario.functions.sql import exprs, listed
from censario.population.calendar import CALENDAR
from censario.schools.register import (
    ACCESSIBLE_ROOMS,
    AIR_CONDITIONED_ROOMS,
    DEVICE_COUNT_EXPR,
    REGISTER_YEAR,
    ROOMS,
    select_active_records,
)

MAX_SCHOOL_AGE = 19
REGULAR_ENROLMENT_COLUMNS = ("qt_mat_inf", "qt_mat_fund", "qt_mat_med")
PUPIL_COUNT_EXPR = (
    " + ".join(f"coalesce({column}, 0L)" for column in REGULAR_ENROLMENT_COLUMNS)
    + " AS pupils"
)


def _paired_sum_exprs(numerator: str, denominator: str) -> tuple[str, str]:
    """Return sum expressions for both columns, restricted to rows where neither is null."""
    return (
        f"sum({numerator}) FILTER (WHERE {denominator} IS NOT NULL)",
        f"sum({denominator}) FILTER (WHERE {numerator} IS NOT NULL)",
    )


def summarise_facilities(schools: DataFrame) -> DataFrame:
    """Aggregate room and device metrics per municipality, year and owner, using ratios of sums, not means of ratios."""
    group_keys = ("co_municipio", "nu_ano_censo", "tp_dependencia")
    return (
        select_active_records(
            schools,
            [
                *group_keys,
                ROOMS,
                AIR_CONDITIONED_ROOMS,
                ACCESSIBLE_ROOMS,
                "qt_mat_bas",
                DEVICE_COUNT_EXPR,
            ],
        )
        .groupBy(*group_keys)
        .agg(
            *exprs(
                "count(*) AS n_schools",
                f"{percent(*_paired_sum_exprs(AIR_CONDITIONED_ROOMS, ROOMS))} AS pct_air_conditioned",
                f"{percent(*_paired_sum_exprs(ACCESSIBLE_ROOMS, ROOMS))} AS pct_accessible",
                "count_if(qt_comp_tablet = 0) AS n_without_devices",
                f"{ratio(*_paired_sum_exprs('qt_mat_bas', 'qt_comp_tablet'))} AS pupils_per_device",
            )
        )
    )


def compute_school_coverage(
    schools: DataFrame,
    age_band_counts: DataFrame,
    territory: DataFrame,
    school_year: int = REGISTER_YEAR,
    census_year: int = CALENDAR.latest_year,
) -> DataFrame:
    """Compare school and pupil counts with the school-age population for every municipality in ``territory``."""
    school_age_pop = (
        age_band_counts.filter(f"ano = {census_year}")
        .selectExpr(
            "munic_co",
            f"explode(array({listed(BAND_COLUMNS[: band_of_age(MAX_SCHOOL_AGE)])})) AS pop",
        )
        .groupBy("munic_co")
        .agg(*exprs("sum(pop) AS young_people"))
    )
    enrolment = (
        select_active_records(
            schools, ["co_municipio AS munic_co", PUPIL_COUNT_EXPR], school_year
        )
        .groupBy("munic_co")
        .agg(*exprs("count(*) AS n_schools", "sum(pupils) AS pupils"))
    )
    return (
        territory.join(school_age_pop, "munic_co", "left")
        .join(enrolment, "munic_co", "left")
        .selectExpr(
            "munic_co",
            "young_people",
            "coalesce(n_schools, 0) AS n_schools",
            "coalesce(pupils, 0) AS pupils",
        )
        .selectExpr(
            "*",
            "if(young_people > 0, pupils / young_people, NULL) AS enrolment_ratio",
            "if(young_people > 0, 1000 * n_schools / young_people, NULL) AS schools_per_1000",
        )
    )
