"""Corrections and withdrawals of published counts."""

from pyspark.sql import DataFrame

from censario.functions.sql import exprs, literals
from censario.population.calendar import CALENDAR, SITUATIONS, Calendar
from censario.population.series import SERIES_KEY
from censario.population.territory import with_listed_flag

# Select the latest revision by issued_at, breaking ties by the highest revision_id.
_LATEST_REVISION_AGG = "max(struct(issued_at, revision_id, pop, withdrawn)) AS standing"
_LATEST_REVISION_FIELDS = (
    "standing.revision_id",
    "standing.pop",
    "standing.withdrawn",
    "standing.issued_at",
)


def with_rejection_reason(
    revisions: DataFrame, territory: DataFrame, calendar: Calendar = CALENDAR
) -> DataFrame:
    """Add a rejection ``reason``, which is null for revisions with a valid municipality, year and situation."""
    reason_expr = f"""CASE
        WHEN listed IS NULL THEN 'unknown_code'
        WHEN ano NOT IN ({literals(calendar.years)}) THEN 'bad_year'
        WHEN sit NOT IN ({literals(SITUATIONS)}) THEN 'bad_situation'
    END"""
    return with_listed_flag(revisions, territory).selectExpr(
        *revisions.columns, f"{reason_expr} AS reason"
    )


def standing_revisions(revisions: DataFrame) -> DataFrame:
    """Return the latest revision and the revision count (``n_revisions``) for each series key.

    Uses a plain aggregation, so it supports both batch and streaming DataFrames.
    """
    grouped = revisions.groupBy(*SERIES_KEY).agg(
        *exprs(_LATEST_REVISION_AGG, "count(*) AS n_revisions")
    )
    return grouped.selectExpr(*SERIES_KEY, *_LATEST_REVISION_FIELDS, "n_revisions")


def growth_movements(before: DataFrame, after: DataFrame) -> DataFrame:
    """Diff two versions of the regional growth table, returning old and new rates where the totals changed."""
    old_growth = before.selectExpr(
        "meso_co",
        "ano_from",
        "pop_from AS old_from",
        "pop_to AS old_to",
        "rate AS old_rate",
    )
    return (
        after.join(old_growth, ["meso_co", "ano_from"])
        .filter("pop_from != old_from OR pop_to != old_to")
        .selectExpr(
            "meso_co",
            "ano_from",
            "ano_to",
            "pop_from AS new_pop_from",
            "pop_to AS new_pop_to",
            "old_rate",
            "rate AS new_rate",
        )
    )
