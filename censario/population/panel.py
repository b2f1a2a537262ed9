"""Population counts at every territorial level, aggregated from municipalities or taken as published.

Transformations use wide-format *unit counts*: one row per unit (``ut_level``, ``ut_co``, name ``ut``) and one
column per situation and census. This makes cross-census comparisons projections that need no shuffle.
The *panel* is the same data in the long format used for storage, with one row per unit and census.
"""

from pyspark.sql import DataFrame

from censario.functions.numbers import sum_or_zero
from censario.functions.sql import unpivot_records, exprs, literal
from censario.population.calendar import (
    CALENDAR,
    SITUATIONS,
    Calendar,
    get_count_columns,
)
from censario.population.series import select_municipal_rows
from censario.population.territory import LEVELS, state_code_expr

UNIT_COLUMNS = ("ut_level", "ut_co", "ut")


def _sums(columns: list[str]) -> list[str]:
    return [f"{sum_or_zero(column)} AS {column}" for column in columns]


def _join_municipal_counts(
    territory: DataFrame, history: DataFrame, latest: DataFrame
) -> DataFrame:
    """Left-join the historical and latest counts to ``territory``, with a match flag for each source."""
    history_counts = select_municipal_rows(history).selectExpr(
        "*", "true AS in_history"
    )
    latest_counts = select_municipal_rows(latest).selectExpr("*", "true AS in_latest")
    return territory.join(history_counts, "munic_co", "left").join(
        latest_counts, "munic_co", "left"
    )


def _join_states_to_municipal_sums(history: DataFrame, calendar: Calendar) -> DataFrame:
    """Add ``summed_<count>`` columns to state rows, summing all municipalities, even those not in the hierarchy."""
    sum_exprs = [
        f"sum({column}) AS summed_{column}"
        for column in get_count_columns(calendar.history_years)
    ]
    state_sums = (
        select_municipal_rows(history)
        .groupBy(*exprs(f"{state_code_expr('munic_co')} AS ut_co"))
        .agg(*exprs(*sum_exprs))
    )
    return history.filter("ut_level = 'UF'").join(state_sums, "ut_co", "left")


def build_unit_counts(
    territory: DataFrame,
    history: DataFrame,
    latest: DataFrame,
    calendar: Calendar = CALENDAR,
) -> DataFrame:
    """Build counts for the municipalities (MU), regions (ME), states (UF) and country (BR) in both sources.

    Regions are always summed. States are summed for the historical censuses, where some published figures
    are wrong, and taken as published for the latest. Municipalities and the country use published counts.
    """
    history_columns = get_count_columns(calendar.history_years)
    latest_columns = get_count_columns([calendar.latest_year])
    municipal_counts = _join_municipal_counts(territory, history, latest)
    municipalities = municipal_counts.filter("in_history AND in_latest").selectExpr(
        "'MU' AS ut_level",
        "munic_co AS ut_co",
        "munic_no AS ut",
        *history_columns,
        *latest_columns,
    )
    regions = (
        municipal_counts.groupBy("meso_co")
        .agg(
            *exprs(
                "min(meso_no) AS ut",
                "any(in_history) AND any(in_latest) AS covered",
                *_sums(history_columns + latest_columns),
            )
        )
        .filter("covered")
        .selectExpr(
            "'ME' AS ut_level", "meso_co AS ut_co", "* EXCEPT (meso_co, covered)"
        )
    )
    states = _join_states_to_municipal_sums(history, calendar).selectExpr(
        "'UF' AS ut_level",
        "ut_co",
        "ut_no AS ut",
        *(f"coalesce(summed_{name}, 0) AS {name}" for name in history_columns),
    )
    country = history.filter("ut_level = 'BR'").selectExpr(
        "'BR' AS ut_level", "ut_co", "ut_no AS ut", *history_columns
    )
    published = latest.filter("ut_level IN ('UF', 'BR')").selectExpr(
        "ut_level", "ut_co", *latest_columns
    )
    parents = states.unionByName(country).join(published, ["ut_level", "ut_co"])
    return municipalities.unionByName(regions).unionByName(parents)


def counts_to_panel(counts: DataFrame, calendar: Calendar = CALENDAR) -> DataFrame:
    """Unpivot unit counts to one row per unit and census."""
    unpivot_expr = unpivot_records(
        {"ano": year, **{sit: f"{sit}{year}" for sit in SITUATIONS}}
        for year in calendar.years
    )
    return counts.selectExpr(*UNIT_COLUMNS, unpivot_expr).selectExpr(
        "ut_level", "ut_co", "ano", "ut", *SITUATIONS
    )


def panel_to_counts(panel: DataFrame, calendar: Calendar = CALENDAR) -> DataFrame:
    """Pivot the panel to wide unit counts; the inverse of :func:`counts_to_panel`."""
    pivot_exprs = [
        f"max(if(ano = {year}, {sit}, NULL)) AS {sit}{year}"
        for year in calendar.years
        for sit in SITUATIONS
    ]
    return panel.groupBy(*UNIT_COLUMNS).agg(*exprs(*pivot_exprs))


def roll_up(
    territory: DataFrame,
    history: DataFrame,
    latest: DataFrame,
    calendar: Calendar = CALENDAR,
) -> DataFrame:
    """Roll up the counts of municipalities in ``territory`` to all five levels in a single aggregation."""
    columns = [f"{sit}{year}" for sit in SITUATIONS for year in calendar.years]
    unpivot_expr = unpivot_records(
        {"area_level": literal(level), "area_co": code}
        for level, (code, _) in LEVELS.items()
    )
    return (
        _join_municipal_counts(territory, history, latest)
        .selectExpr(unpivot_expr, *columns)
        .groupBy("area_level", "area_co")
        .agg(*exprs("count(*) AS n_municipalities", *_sums(columns)))
    )


def reconcile_state_totals(
    history: DataFrame, calendar: Calendar = CALENDAR
) -> DataFrame:
    """Return each state's ``published`` historical counts, municipal sums (``pop``) and their difference (``gap``)."""
    unpivot_expr = unpivot_records(
        {
            "ano": year,
            "sit": literal(sit),
            "published": f"{sit}{year}",
            "pop": f"coalesce(summed_{sit}{year}, 0)",
        }
        for year in calendar.history_years
        for sit in SITUATIONS
    )
    states = _join_states_to_municipal_sums(history, calendar)
    return states.selectExpr("ut_co AS uf_co", unpivot_expr).selectExpr(
        "*", "published - pop AS gap"
    )
