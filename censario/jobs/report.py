"""Report job: builds each region's tables, chart data and headline figures using only the staged census tables."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession

from censario.ages.structure import pyramid_shares
from censario.functions.formatting import number_text
from censario.functions.sql import unpivot_records, literal
from censario.population.calendar import CALENDAR, Calendar
from censario.population.growth import pivot_growth_rates
from censario.population.panel import panel_to_counts
from censario.population.report import RegionalReport
from censario.sources.bucketed import BucketedArea
from censario.sources.folders import checkpoint
from censario.sources.staging import MissingTableError, StagingArea, run_concurrently

INPUT_TABLES = (
    "territory",
    "territorial_panel",
    "intercensal_growth",
    "age_sex_structure",
    "situation_crosstab",
)


def run_report(
    spark: SparkSession,
    staged_dir: str,
    output_dir: str | None = None,
    calendar: Calendar = CALENDAR,
    named: DataFrame | None = None,
) -> DataFrame:
    """Write the report data, then read back and return the cells of its six display tables.

    If ``named`` lists municipalities (``munic_co``), a seventh table tracks each one's share of its region.
    """
    staged = BucketedArea(spark, staged_dir)
    output_area = StagingArea(spark, output_dir)
    if missing := [name for name in INPUT_TABLES if not staged.table(name).exists()]:
        raise MissingTableError(
            f"{staged_dir} lacks the staged tables {', '.join(missing)}; run the census job first"
        )
    territory, panel, growth, age_structure, crosstab = map(staged.read, INPUT_TABLES)
    wide_dfs = [panel_to_counts(panel, calendar), pivot_growth_rates(growth, calendar)]
    report = RegionalReport(
        territory,
        *run_concurrently(spark, [partial(checkpoint, df) for df in wide_dfs]),
        calendar,
    )

    def build_report_cells() -> DataFrame:
        count_exprs = (
            f"{number_text(f'y{year}')} AS y{year}" for year in calendar.years
        )
        tables = [
            _unpivot_display_table(
                "situation_crosstab",
                crosstab.selectExpr("meso_co", "row_no", "sit", *count_exprs),
                "sit",
            ),
            _unpivot_display_table(
                "growth_comparison", report.growth_comparison(), "period"
            ),
            _unpivot_display_table("population_table", report.population_table(), "ut"),
            _unpivot_display_table(
                "participation_table", report.participation_table(), "ut"
            ),
            _unpivot_display_table(
                "urbanization_rate", report.urbanization_table(), "ut"
            ),
            _unpivot_display_table("growth_table", report.growth_table(), "ut"),
        ]
        if named is not None:
            tables.append(
                _unpivot_display_table("named_share", report.named_shares(named), "ut")
            )
        return reduce(DataFrame.union, tables)

    builders = {
        "report_cells": build_report_cells,
        "age_pyramid": partial(pyramid_shares, age_structure),
        "growth_series": report.growth_series,
        "growth_ranking": report.growth_ranking,
        "headline_figures": report.headline_figures,
        "share_of_parent": report.leading_shares,
    }
    if named is not None:
        builders["named_share_series"] = partial(report.named_share_series, named)

    def write_output(name: str) -> None:
        output_area.write(name, builders[name]())

    run_concurrently(spark, [partial(write_output, name) for name in builders])
    return output_area.read("report_cells")


def _unpivot_display_table(
    table_name: str, df: DataFrame, label_column: str
) -> DataFrame:
    """Unpivot a display table into one row per value cell."""
    value_columns = [
        column
        for column in df.columns
        if column not in ("meso_co", "row_no", label_column)
    ]
    unpivot_expr = unpivot_records(
        {"col_name": literal(column), "row_label": label_column, "cell": column}
        for column in value_columns
    )
    return df.selectExpr(
        "meso_co", f"{literal(table_name)} AS report_table", "row_no", unpivot_expr
    )
