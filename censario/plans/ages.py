"""Queries for population by age and sex."""

import logging

from pyspark.sql import DataFrame, SparkSession

from censario.ages import cohorts, estimates, indicators, profiles, structure
from censario.population.calendar import CALENDAR
from censario.population.panel import counts_to_panel, build_unit_counts
from censario.sources.folders import checkpoint
from censario.sources.staging import StagingArea
from censario.sources.tables import read_census, read_table, read_tables

_log = logging.getLogger(__name__)
_MAX_UNEXPLAINED_SHARE = 0.25


def _load_age_tallies(spark: SparkSession, data_dir: str) -> DataFrame:
    return structure.tally_ages(read_table(spark, data_dir, "age_counts"))


def _load_regional_structure(spark: SparkSession, data_dir: str) -> DataFrame:
    return structure.build_regional_structure(
        _load_age_tallies(spark, data_dir), read_table(spark, data_dir, "territory")
    )


def top_code_ages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum raw counts by municipality, census, sex and age band, top-coding ages at 80."""
    return structure.top_code_counts(read_table(spark, data_dir, "age_counts"))


def redistribute_unknown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the historical counts with unknown ages redistributed across the known age bands."""
    return structure.redistribute_unknown_ages(
        top_code_ages(spark, data_dir).filter(f"ano < {CALENDAR.latest_year}")
    )


def age_sex_structure(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stage each region's population by census, sex and ordered five-year age band."""
    return StagingArea(spark, output_dir).stage(
        "age_sex_structure", _load_regional_structure(spark, data_dir)
    )


def age_pyramid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute signed population shares for plotting each region's age pyramid at every census."""
    return structure.pyramid_shares(_load_regional_structure(spark, data_dir))


def age_bands_by_sex(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot each municipality's counts by sex, with zero-padded age band labels."""
    return structure.bands_by_sex(
        *read_tables(spark, data_dir, "age_counts", "territory")
    )


def dependency_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each region's dependency ratio, ageing index and sex ratio at every census."""
    return indicators.compute_dependency_ratios(
        _load_regional_structure(spark, data_dir)
    )


def median_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each municipality's median and quartile ages at every census."""
    return indicators.compute_age_quartiles(_load_age_tallies(spark, data_dir))


def cohort_net_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each region's net migration from 2000 to 2010 by sex and cohort."""
    return cohorts.estimate_net_migration(_load_regional_structure(spark, data_dir))


def cohort_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project each region's population by sex and age band to 2032, 2042 and 2052."""
    return cohorts.project_population(_load_regional_structure(spark, data_dir))


def age_sex_situation_estimates(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stage urban and rural population estimates by municipality, census, age and sex, partitioned by year."""
    panel = counts_to_panel(build_unit_counts(*read_census(spark, data_dir)))
    estimates_df = estimates.estimate_urban_rural_counts(
        _load_age_tallies(spark, data_dir), panel
    )
    return StagingArea(spark, output_dir).stage(
        "age_sex_situation_estimates", estimates_df, ["ano"]
    )


def rake_age_estimates(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rake the previous census's municipal age distributions to the latest totals; stage the result and residual."""
    latest, territory = read_tables(spark, data_dir, "census_latest", "territory")
    inputs = checkpoint(
        estimates.build_raking_inputs(
            _load_age_tallies(spark, data_dir), latest, territory
        )
    )
    targets = estimates.compute_regional_targets(inputs)
    staging = StagingArea(spark, output_dir)
    raked = staging.stage(
        "raked_age_estimates", estimates.rake_estimates(inputs, targets)
    )
    staging.write("raking_gap", estimates.raking_gap(raked, inputs, targets))
    return raked


def similar_pyramids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each municipality's five nearest neighbours by age pyramid in the latest census."""
    return profiles.find_similar_pyramids(
        _load_age_tallies(spark, data_dir), CALENDAR.latest_year
    )


def cluster_age_profiles(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Group municipalities into five clusters by latest age profile, and stage the centroids and fit metric."""
    assignments, centroids = profiles.age_types(
        _load_age_tallies(spark, data_dir), CALENDAR.latest_year
    )
    staging = StagingArea(spark, output_dir)
    staging.write_all(
        {
            "age_type_profiles": centroids,
            "age_type_fit": profiles.unexplained_share(assignments, centroids),
        }
    )
    if (
        unexplained := staging.read("age_type_fit").first()[0] or 0
    ) > _MAX_UNEXPLAINED_SHARE:
        _log.warning(
            "five types describe these age profiles poorly: %.1f%% of the variation is left",
            100 * unexplained,
        )
    return assignments
