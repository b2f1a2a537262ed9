"""Plans for the census ETL job and the regional population reports."""

from pyspark.sql import DataFrame, SparkSession

from censario.jobs.census import CensusEtl
from censario.jobs.maps import stage_density_map
from censario.jobs.report import INPUT_TABLES, run_report
from censario.population.panel import build_unit_counts
from censario.population.report import RegionalReport
from censario.population.territory import select_study_area
from censario.sources.folders import checkpoint
from censario.sources.tables import read_census, read_table, read_tables


def _build_report(spark: SparkSession, data_dir: str) -> RegionalReport:
    territory, history, latest = read_census(spark, data_dir)
    return RegionalReport.from_counts(
        territory, checkpoint(build_unit_counts(territory, history, latest))
    )


def census_etl(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    resume: bool = False,
    buckets: int = 0,
) -> DataFrame:
    """Run the full census ETL job and return control totals for its seven staged tables."""
    job = CensusEtl(spark, data_dir, output_dir, buckets=buckets)
    job.run(resume=resume)
    return job.summary().drop("run_no")


def population_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stage the census tables, write all report data from them, and return the cells of the display tables."""
    job = CensusEtl(spark, data_dir, output_dir)
    job.run(outputs=["census_long_series", *INPUT_TABLES])
    return run_report(spark, job.staged.folder, job.staged.path("report"))


def study_area_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    level: str = "meso",
    name_prefix: str = "Litoral",
    named: tuple[int, ...] = (),
) -> DataFrame:
    """Run the census, report and map jobs for the regions of a study area, and return the report's cells.

    The report also tracks the municipality codes in ``named``, defaulting to those from which others were split.
    """
    territory = read_table(spark, data_dir, "territory")
    area = select_study_area(
        territory, level, lambda _, name: name.startswith(name_prefix)
    )
    job = CensusEtl(spark, data_dir, output_dir, area=area)
    job.run()
    layers = read_tables(spark, data_dir, "density_grid", "roads", "boundaries")
    stage_density_map(*layers, job.staged.read("territory"), job.staged)
    tracked_codes = territory.selectExpr("origin1_co AS munic_co")
    if named:
        tracked_codes = territory.filter(
            territory["munic_co"].isin(list(map(int, named)))
        ).select("munic_co")
    return run_report(
        spark, job.staged.folder, job.staged.path("report"), named=tracked_codes
    )


def population_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each region's formatted population table, with municipal, regional, state and national rows."""
    return _build_report(spark, data_dir).population_table()


def participation_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each municipality's formatted percentage of its region's population by census, with a total row."""
    return _build_report(spark, data_dir).participation_table()


def urbanization_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each region's formatted table of urban population shares by census."""
    return _build_report(spark, data_dir).urbanization_table()


def growth_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each region's formatted table of annual growth rates by period."""
    return _build_report(spark, data_dir).growth_table()


def growth_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each region's formatted growth rates alongside the state and national rates."""
    return _build_report(spark, data_dir).growth_comparison()


def growth_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the data series for each region's chart of national, state and regional growth."""
    return _build_report(spark, data_dir).growth_series()


def growth_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each region's municipalities by mean growth rate, including their per-period rates."""
    return _build_report(spark, data_dir).growth_ranking()


def share_of_parent(
    spark: SparkSession, data_dir: str, members: tuple[int, ...] = ()
) -> DataFrame:
    """Return the individual and combined shares of each region's two largest municipalities, or of ``members``."""
    return _build_report(spark, data_dir).leading_shares(list(map(int, members)))


def headline_figures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the formatted counts, changes and rates quoted in each region's report text."""
    return _build_report(spark, data_dir).headline_figures()
