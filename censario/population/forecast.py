"""Predict each municipality's latest growth rate from data available at the previous census."""

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame

from censario.functions.numbers import ratio
from censario.functions.sql import listed
from censario.operators.regression import fit_linear
from censario.population.calendar import CALENDAR, Calendar, get_count_columns
from censario.population.growth import period_rate_expr

# Municipalities whose code is divisible by this value form the holdout set.
HOLDOUT_MODULUS = 5
# Historical rates outside this range indicate a municipal split or a bad count rather than a lasting trend.
PLAUSIBLE_RATE_RANGE = (-0.03, 0.06)


def build_growth_dataset(counts: DataFrame, calendar: Calendar = CALENDAR) -> DataFrame:
    """Build the modelling dataset from municipalities with a non-null latest growth rate.

    Each row has the ``actual_rate`` label, the ``held_out`` flag and historical counts only.
    """
    return (
        counts.filter("ut_level = 'MU'")
        .selectExpr(
            "ut_co AS munic_co",
            f"ut_co % {HOLDOUT_MODULUS} = 0 AS held_out",
            f"{period_rate_expr(calendar.periods[-1])} AS actual_rate",
            *get_count_columns(calendar.history_years),
        )
        .filter("actual_rate IS NOT NULL")
    )


def fit_growth_model(
    dataset: DataFrame, calendar: Calendar = CALENDAR
) -> PipelineModel:
    """Regress the latest rate on historical rates, population size and urban share, excluding the holdout set."""
    (low, high), base_year = PLAUSIBLE_RATE_RANGE, calendar.history_years[-1]
    rate_exprs = {
        period.column: f"if({period_rate_expr(period)} BETWEEN {low} AND {high}, {period_rate_expr(period)}, NULL)"
        for period in calendar.periods[:-1]
    }
    urban_share = ratio(f"urb{base_year}", f"total{base_year}")
    features = {
        **rate_exprs,
        "fastest": f"array_max(array({listed(rate_exprs.values())}))",
        "size": f"ln(total{base_year})",
        "urban": f"if({urban_share} BETWEEN 0 AND 1, {urban_share}, NULL)",
    }
    return fit_linear(
        dataset.filter("NOT held_out"), features, "actual_rate", to_result="score"
    )
