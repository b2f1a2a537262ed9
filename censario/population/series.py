"""Municipal population series in long format: one row per municipality, census and situation."""

from pyspark.sql import DataFrame

from censario.functions.categories import position_in, recode
from censario.functions.sql import unpivot_records, exprs, literal
from censario.population.calendar import CALENDAR, SITUATIONS, Calendar
from censario.population.territory import (
    filter_listed_municipalities,
    state_code_expr,
    with_region,
)

SERIES_KEY = ("munic_co", "ano", "sit")
SERIES_COLUMNS = (*SERIES_KEY, f"{state_code_expr('munic_co')} AS uf_co", "pop")

# Row labels for the situation table, in display order.
SITUATION_LABELS = {"urb": "Urbana", "rur": "Rural", "total": "Total"}


def select_municipal_rows(census: DataFrame) -> DataFrame:
    """Select a published table's municipality rows, keyed by ``munic_co``. Filters on level, never on name."""
    return census.filter("ut_level = 'MU'").selectExpr(
        "ut_co AS munic_co", "* EXCEPT (ut_co, ut_level, ut_no)"
    )


def _unpivot_counts(
    census: DataFrame, territory: DataFrame, measures: list[tuple[int, str]]
) -> DataFrame:
    unpivot_expr = unpivot_records(
        {"ano": year, "sit": literal(sit), "pop": f"{sit}{year}"}
        for year, sit in measures
    )
    return (
        filter_listed_municipalities(select_municipal_rows(census), territory)
        .selectExpr("munic_co", unpivot_expr)
        .selectExpr(*SERIES_COLUMNS)
    )


def build_historical_series(
    territory: DataFrame, history: DataFrame, calendar: Calendar = CALENDAR
) -> DataFrame:
    """Unpivot historical total, urban and rural counts for municipalities in ``territory``, preserving nulls."""
    return _unpivot_counts(
        history,
        territory,
        [(year, sit) for year in calendar.history_years for sit in SITUATIONS],
    )


def build_latest_series(
    territory: DataFrame, latest: DataFrame, calendar: Calendar = CALENDAR
) -> DataFrame:
    """Build the series for the latest census, with total counts only."""
    return _unpivot_counts(latest, territory, [(calendar.latest_year, "total")])


def build_long_series(
    territory: DataFrame,
    history: DataFrame,
    latest: DataFrame,
    calendar: Calendar = CALENDAR,
) -> DataFrame:
    """Union the historical and latest counts into one series."""
    return build_historical_series(territory, history, calendar).unionByName(
        build_latest_series(territory, latest, calendar)
    )


def situation_crosstab(
    series: DataFrame, territory: DataFrame, calendar: Calendar = CALENDAR
) -> DataFrame:
    """Pivot each region's urban, rural and total population to one column per census.

    Null counts are treated as 0, while a year with no rows stays null. The total comes from the published
    totals, which may differ from urban plus rural.
    """
    sum_exprs = [
        f"sum(coalesce(pop, 0)) FILTER (WHERE ano = {year}) AS y{year}"
        for year in calendar.years
    ]
    return (
        with_region(series, territory)
        .groupBy("meso_co", "sit")
        .agg(*exprs(*sum_exprs))
        .selectExpr(
            "meso_co",
            f"{position_in('sit', SITUATION_LABELS)} AS row_no",
            f"{recode('sit', SITUATION_LABELS)} AS sit",
            "* EXCEPT (meso_co, sit)",
        )
    )
