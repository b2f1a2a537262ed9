"""Data quality checks for missing or inconsistent published counts."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from censario.ages.bands import ALL_AGES, printed_count
from censario.functions.numbers import sum_or_zero
from censario.functions.sql import unpivot_records, exprs, literal
from censario.population.calendar import CALENDAR, SITUATIONS, Calendar


def _build_published_panel(
    history: DataFrame, latest: DataFrame, calendar: Calendar
) -> DataFrame:
    """Unpivot published counts at every level to one row per unit and census."""

    def unpivot_years(census: DataFrame, years: Sequence[int]) -> DataFrame:
        unpivot_expr = unpivot_records(
            {"ano": year, **{sit: f"{sit}{year}" for sit in SITUATIONS}}
            for year in years
        )
        return census.selectExpr("ut_co", "ut_level", unpivot_expr)

    return unpivot_years(history, calendar.history_years).unionByName(
        unpivot_years(latest, [calendar.latest_year])
    )


def audit_counts(
    history: DataFrame, latest: DataFrame, calendar: Calendar = CALENDAR
) -> DataFrame:
    """Return the first failed check (``issue``) for each unit and census that fails validation.

    Rows with all counts null are not flagged, since the unit did not exist yet.
    """
    issue_expr = """CASE
        WHEN coalesce(total, urb, rur) IS NULL THEN NULL
        WHEN least(total, urb, rur) < 0 THEN 'negative'
        WHEN total IS NULL THEN 'no_total'
        WHEN total = 0 THEN 'zero_total'
        WHEN coalesce(urb, rur) IS NULL THEN 'no_parts'
        WHEN total - coalesce(urb, 0) != coalesce(rur, 0) THEN 'parts_differ'
    END"""
    published = _build_published_panel(history, latest, calendar)
    return published.selectExpr(
        "ut_co", "ano", "ut_level", f"{issue_expr} AS issue", *SITUATIONS
    ).filter("issue IS NOT NULL")


def reconcile_age_totals(
    age_counts: DataFrame,
    history: DataFrame,
    latest: DataFrame,
    calendar: Calendar = CALENDAR,
) -> DataFrame:
    """Reconcile age band sums with the age table's own totals and the published census totals.

    Returns one row per municipality and census, with the reconciliation status in ``verdict``.
    """
    population_expr = f"copies * {printed_count('pop')}"
    is_total = f"grid = {literal(ALL_AGES)}"
    age_totals = (
        age_counts.groupBy(*age_counts.columns)
        .agg(*exprs("count(*) AS copies"))
        .selectExpr("munic_co", "ano", "grid", "copies", f"{population_expr} AS people")
        .groupBy("munic_co", "ano")
        .agg(
            *exprs(
                f"{sum_or_zero('people', where=f'NOT {is_total}')} AS band_sum",
                f"sum(people) FILTER (WHERE {is_total}) AS printed_total",
                "sum(copies - 1) AS n_repeats",
            )
        )
    )
    census_totals = (
        _build_published_panel(history, latest, calendar)
        .filter("ut_level = 'MU'")
        .selectExpr("ut_co AS munic_co", "ano", "total AS census_total")
    )
    status_expr = """CASE
        WHEN n_repeats > 0 THEN 'repeats'
        WHEN printed_total != band_sum THEN 'printed_differs'
        WHEN census_total != band_sum THEN 'census_differs'
        WHEN coalesce(printed_total, census_total) IS NULL THEN 'unchecked'
        ELSE 'ok'
    END"""
    return age_totals.join(census_totals, ["munic_co", "ano"], "left").selectExpr(
        "munic_co",
        "ano",
        "band_sum",
        "printed_total",
        "census_total",
        "n_repeats",
        f"{status_expr} AS verdict",
    )
