"""Intercensal growth rates and population change."""

from collections.abc import Sequence
from datetime import date
from itertools import combinations

from pyspark.sql import DataFrame

from censario.functions.numbers import growth_rate, ratio, sum_or_zero
from censario.functions.sql import unpivot_records, exprs, listed, literal, record
from censario.operators.joins import with_group_aggregates
from censario.population.calendar import (
    CALENDAR,
    SITUATIONS,
    Calendar,
    Period,
    years_between,
)
from censario.population.panel import UNIT_COLUMNS
from censario.population.territory import with_region


def period_rate_expr(period: Period) -> str:
    """Return SQL for a period's growth rate from its ``total<year>`` columns; null if either count is missing."""
    return growth_rate(
        f"total{period.ano_from}", f"total{period.ano_to}", literal(period.span_years)
    )


def compute_unit_rates(counts: DataFrame, calendar: Calendar = CALENDAR) -> DataFrame:
    """Compute continuous annual growth rates, with one row per unit and one column per period."""
    return counts.selectExpr(
        *UNIT_COLUMNS,
        *(
            f"{period_rate_expr(period)} AS {period.column}"
            for period in calendar.periods
        ),
    )


def intercensal_growth(counts: DataFrame, calendar: Calendar = CALENDAR) -> DataFrame:
    """Return one row per unit and period, with the period length and growth rate."""
    unpivot_expr = unpivot_records(
        {
            "ano_from": period.ano_from,
            "ano_to": period.ano_to,
            "ut": "ut",
            "span_years": literal(period.span_years),
            "rate": period_rate_expr(period),
        }
        for period in calendar.periods
    )
    return counts.selectExpr("ut_level", "ut_co", unpivot_expr)


def pivot_growth_rates(growth: DataFrame, calendar: Calendar = CALENDAR) -> DataFrame:
    """Pivot stored :func:`intercensal_growth` rows to the wide schema of :func:`compute_unit_rates`."""
    rate_exprs = [
        f"max(if(ano_from = {period.ano_from}, rate, NULL)) AS {period.column}"
        for period in calendar.periods
    ]
    return growth.groupBy(*UNIT_COLUMNS).agg(*exprs(*rate_exprs))


def compute_absolute_change(
    counts: DataFrame, calendar: Calendar = CALENDAR
) -> DataFrame:
    """Compute each unit's signed change in total, urban and rural population for every pair of censuses."""
    unpivot_expr = unpivot_records(
        {
            "ano_from": start_year,
            "ano_to": end_year,
            **{
                f"{sit}_change": f"{sit}{end_year} - {sit}{start_year}"
                for sit in SITUATIONS
            },
        }
        for start_year, end_year in combinations(calendar.years, 2)
    )
    return counts.selectExpr("ut_level", "ut_co", unpivot_expr)


def interpolate_annual_population(
    counts: DataFrame, calendar: Calendar = CALENDAR
) -> DataFrame:
    """Interpolate each unit's mid-year (1 July) population between censuses using the period's growth rate."""
    unpivot_expr = unpivot_records(
        {
            "base": f"total{period.ano_from}",
            "rate": period_rate_expr(period),
            "mid_years": _mid_year_dates_expr(period),
        }
        for period in calendar.periods
    )
    return (
        counts.selectExpr("ut_level", "ut_co", unpivot_expr)
        .filter("rate IS NOT NULL")
        .selectExpr("*", "inline(mid_years)")
        .selectExpr(
            "ut_level",
            "ut_co",
            "ano",
            "ano_from",
            "elapsed_years",
            "base * exp(rate * elapsed_years) AS pop",
        )
    )


def _mid_year_dates_expr(period: Period) -> str:
    """Return a SQL array with one struct per 1 July in the period, including the years elapsed since its start."""
    mid_year_dates = (
        date(year, 7, 1) for year in range(period.ano_from, period.ano_to + 1)
    )
    records = (
        {
            "ano": day.year,
            "ano_from": period.ano_from,
            "elapsed_years": literal(years_between(period.start, day)),
        }
        for day in mid_year_dates
        if period.start < day <= period.end
    )
    return f"array({listed(map(record, records))})"


def _aggregate_growth(
    totals: DataFrame, group_key: str, sum_exprs: Sequence[str], calendar: Calendar
) -> DataFrame:
    unpivot_expr = unpivot_records(
        {
            "ano_from": period.ano_from,
            "ano_to": period.ano_to,
            "pop_from": f"total{period.ano_from}",
            "pop_to": f"total{period.ano_to}",
            "rate": period_rate_expr(period),
        }
        for period in calendar.periods
    )
    return (
        totals.groupBy(group_key)
        .agg(*exprs(*sum_exprs))
        .selectExpr(group_key, unpivot_expr)
    )


def compute_comparable_area_growth(
    series: DataFrame, areas: DataFrame, calendar: Calendar = CALENDAR
) -> DataFrame:
    """Compute totals and growth per comparable area. A total is null if no member has a count for that census."""
    totals = areas.join(series.filter("sit = 'total'"), "munic_co", "left")
    sum_exprs = [
        f"sum(pop) FILTER (WHERE ano = {year}) AS total{year}"
        for year in calendar.years
    ]
    return _aggregate_growth(totals, "area_co", sum_exprs, calendar)


def compute_comparable_area_shares(
    series: DataFrame, areas: DataFrame, territory: DataFrame
) -> DataFrame:
    """Compute each comparable area's share of its region by census, with one row per region the area spans.

    A municipality is grouped with those split from it, so boundary changes do not reduce its share.
    """
    totals = (
        with_region(
            series.filter("sit = 'total' AND pop IS NOT NULL").join(areas, "munic_co"),
            territory,
        )
        .groupBy("meso_co", "area_co", "ano")
        .agg(*exprs("sum(pop) AS pop"))
    )
    with_region_pop = with_group_aggregates(
        totals, ["meso_co", "ano"], ["sum(pop) AS region_pop"], spread_by="area_co"
    )
    return with_region_pop.selectExpr(
        *totals.columns, f"{ratio('pop', 'region_pop')} AS share"
    )


def regional_growth(
    series: DataFrame, territory: DataFrame, calendar: Calendar = CALENDAR
) -> DataFrame:
    """Compute totals and growth for every region in ``territory``, treating null counts and missing rows as 0."""
    totals = territory.selectExpr("munic_co", "meso_co").join(
        series.filter("sit = 'total'"), "munic_co", "left"
    )
    sum_exprs = [
        f"{sum_or_zero('pop', where=f'ano = {year}')} AS total{year}"
        for year in calendar.years
    ]
    return _aggregate_growth(totals, "meso_co", sum_exprs, calendar)


def select_municipal_units(units: DataFrame, territory: DataFrame) -> DataFrame:
    """Filter unit counts or rates to municipalities, keyed by ``munic_co``, and add their region code."""
    municipalities = units.filter("ut_level = 'MU'").selectExpr(
        "ut_co AS munic_co", "* EXCEPT (ut_level, ut_co)"
    )
    return with_region(municipalities, territory)
