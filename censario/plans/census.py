"""Queries over published census counts: time series, panel, growth and revisions."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from censario.functions.numbers import sum_or_zero
from censario.functions.sql import exprs
from censario.jobs.census import (
    append_census,
    create_census_staging_area,
    compute_bucket_count,
)
from censario.jobs.models import save_model
from censario.jobs.revisions import RevisedSeries
from censario.operators.regression import evaluate_holdout
from censario.population import forecast, growth, panel, series, territory
from censario.population.calendar import CALENDAR, CENSUS_DATES, Calendar
from censario.sources.folders import checkpoint
from censario.sources.staging import StagingArea
from censario.sources.tables import read_census, read_table


def staged_hierarchy(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, buckets: int = 0
) -> DataFrame:
    """Validate the hierarchy, stage it bucketed by municipality, and return the staged table."""
    hierarchy = read_table(spark, data_dir, "territory")
    return create_census_staging_area(
        spark, output_dir, buckets or compute_bucket_count(hierarchy)
    ).stage("territory", hierarchy)


def territory_subset(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    level: str = "meso",
    name_prefix: str = "Litoral",
) -> DataFrame:
    """Stage the municipalities in units whose name starts with ``name_prefix`` (the coastal regions by default)."""
    hierarchy = read_table(spark, data_dir, "territory")
    area = territory.select_study_area(
        hierarchy, level, lambda _, name: name.startswith(name_prefix)
    )
    return StagingArea(spark, output_dir).stage("territory_subset", area)


def census_long_series(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stage a long-format municipal series built from the wide historical census table and the latest totals."""
    return StagingArea(spark, output_dir).stage(
        "census_long_series", series.build_long_series(*read_census(spark, data_dir))
    )


def append_latest_census(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stage the historical series, append the latest census as an incremental load, and aggregate by state."""
    hierarchy, history, latest = read_census(spark, data_dir)
    table = StagingArea(spark, output_dir).table("census_long_series")
    table.replace(
        series.build_historical_series(hierarchy, history), partition_by=["ano"]
    )
    new_rows = series.build_latest_series(hierarchy, latest)
    append_census(table, new_rows, CALENDAR.latest_year)
    # The append is idempotent: a retry finds the census already loaded and adds no rows.
    append_census(table, new_rows, CALENDAR.latest_year)
    totals = exprs(
        "count(*) AS n_rows",
        "count_if(pop IS NULL) AS n_null",
        f"{sum_or_zero('pop')} AS pop",
    )
    return table.read().groupBy("uf_co", "ano", "sit").agg(*totals)


def region_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up municipal counts to all five levels of the hierarchy."""
    return panel.roll_up(*read_census(spark, data_dir))


def rebuild_parent_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each state's published historical counts with the sums of its municipalities."""
    return panel.reconcile_state_totals(read_table(spark, data_dir, "census_history"))


def territorial_panel(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stage population counts for municipalities, regions, states and the country at every census."""
    panel_df = panel.counts_to_panel(
        panel.build_unit_counts(*read_census(spark, data_dir))
    )
    return StagingArea(spark, output_dir).stage("territorial_panel", panel_df)


def intercensal_growth(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    census_dates: Sequence[str] = CENSUS_DATES,
) -> DataFrame:
    """Stage each unit's continuous annual growth between consecutive censuses. ``census_dates`` are day-month-year."""
    calendar = Calendar.from_text(census_dates)
    rates = growth.intercensal_growth(
        panel.build_unit_counts(*read_census(spark, data_dir), calendar), calendar
    )
    return StagingArea(spark, output_dir).stage("intercensal_growth", rates)


def situation_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate each region's urban, rural and total population by census."""
    hierarchy, history, latest = read_census(spark, data_dir)
    return series.situation_crosstab(
        series.build_long_series(hierarchy, history, latest), hierarchy
    )


def absolute_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each unit's population change between every pair of censuses."""
    return growth.compute_absolute_change(
        panel.build_unit_counts(*read_census(spark, data_dir))
    )


def annual_population_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interpolate each unit's mid-year population between censuses, used as the denominator of annual indicators."""
    return growth.interpolate_annual_population(
        panel.build_unit_counts(*read_census(spark, data_dir))
    )


def comparable_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group municipalities with those they were split from to form areas with stable boundaries."""
    return territory.build_comparable_areas(read_table(spark, data_dir, "territory"))


def comparable_area_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute growth per comparable area, so municipal splits do not appear as population loss."""
    hierarchy, history, latest = read_census(spark, data_dir)
    counts = series.build_long_series(hierarchy, history, latest)
    return growth.compute_comparable_area_growth(
        counts, territory.build_comparable_areas(hierarchy)
    )


def comparable_area_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each municipality's share of its region's population by census, including those split from it."""
    hierarchy, history, latest = read_census(spark, data_dir)
    counts = series.build_long_series(hierarchy, history, latest)
    return growth.compute_comparable_area_shares(
        counts, territory.build_comparable_areas(hierarchy), hierarchy
    )


def _build_revised_series(
    spark: SparkSession, data_dir: str, output_dir: str | None
) -> RevisedSeries:
    hierarchy, history, latest = read_census(spark, data_dir)
    revised = RevisedSeries(StagingArea(spark, output_dir), hierarchy)
    revised.start_from(series.build_long_series(hierarchy, history, latest))
    return revised


def merge_count_revisions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge corrections and withdrawals into the stored municipal series, and return it."""
    revised = _build_revised_series(spark, data_dir, output_dir)
    revised.merge(read_table(spark, data_dir, "count_revisions"))
    return revised.series.read()


def refresh_revised_growth(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Refresh stored growth rates for regions affected by revisions, and return the periods that changed."""
    revisions = read_table(spark, data_dir, "count_revisions")
    return _build_revised_series(spark, data_dir, output_dir).merge_and_refresh(
        revisions
    )


def predict_municipal_growth(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train a model to predict the latest municipal growth from earlier censuses; save it with its holdout error."""
    dataset = checkpoint(
        forecast.build_growth_dataset(
            panel.build_unit_counts(*read_census(spark, data_dir))
        )
    )
    model = forecast.fit_growth_model(dataset)
    predictions = model.transform(dataset)
    holdout_error = evaluate_holdout(
        predictions, "actual_rate", is_training="NOT held_out", is_test="held_out"
    )
    save_model(StagingArea(spark, output_dir), "growth_model", model, holdout_error)
    return predictions.selectExpr(
        "munic_co", "held_out", "actual_rate", "predicted AS predicted_rate"
    )
