"""Plans for ingesting raw source files.

Files are read from ``landing_dir``, which contains one directory per layout. If it is not set, they are first
restored from the ``raw_files`` archive table to a new directory in the shared scratch space. The two jobs for
national files take the source path itself as ``data_dir``.
"""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession

from censario.jobs import delivered_census, deliveries, national
from censario.jobs.delivered_maps import stage_delivered_map
from censario.jobs.report import run_report
from censario.jobs.schools import export_register, stage_register_from_returns
from censario.quality.keys import diff_editions
from censario.schools.register import concat_integer_columns
from censario.sources import age_extracts, geopackages, school_returns, workbooks
from censario.sources.landing import Landing
from censario.sources.staging import StagingArea
from censario.sources.tables import read_table


def _resolve_landing(
    spark: SparkSession,
    data_dir: str,
    landing_dir: str | None,
    layouts: Collection[str],
) -> Landing:
    if landing_dir:
        return Landing.at(spark, landing_dir)
    return Landing.unpacked(read_table(spark, data_dir, "raw_files"), layouts)


def _files(
    spark: SparkSession,
    data_dir: str,
    landing_dir: str | None,
    layouts: Collection[str],
) -> DataFrame:
    return _resolve_landing(spark, data_dir, landing_dir, layouts).files(layouts)


def scan_marker_line(
    spark: SparkSession, data_dir: str, landing_dir: str | None = None
) -> DataFrame:
    """Report where the data ends in each age extract, to detect empty files and missing or duplicate source notes."""
    return deliveries.report_data_boundaries(
        _resolve_landing(spark, data_dir, landing_dir, age_extracts.LAYOUTS)
    )


def extract_data_lines(
    spark: SparkSession, data_dir: str, landing_dir: str | None = None
) -> DataFrame:
    """Return the raw lines between the preamble and the source note of each age extract."""
    extracts_df = age_extracts.read_extracts(
        _files(spark, data_dir, landing_dir, age_extracts.LAYOUTS)
    )
    return extracts_df.selectExpr("file_path", "line_no", "raw_line")


def extract_rows(
    spark: SparkSession, data_dir: str, landing_dir: str | None = None
) -> DataFrame:
    """Parse the age extract files into typed rows without staging them."""
    extracts_df = age_extracts.read_extracts(
        _files(spark, data_dir, landing_dir, age_extracts.LAYOUTS)
    )
    return extracts_df.selectExpr(*age_extracts.COLUMNS)


def ingest_age_extracts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    landing_dir: str | None = None,
) -> DataFrame:
    """Stage the data lines of all age extracts as one typed table, excluding preambles and source notes."""
    landing = _resolve_landing(spark, data_dir, landing_dir, age_extracts.LAYOUTS)
    return deliveries.stage_age_extracts(landing, StagingArea(spark, output_dir))


def quarantine_extract_lines(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    landing_dir: str | None = None,
) -> DataFrame:
    """Validate the age extract data lines and return the invalid ones with their location and rejection reason."""
    landing = _resolve_landing(spark, data_dir, landing_dir, age_extracts.LAYOUTS)
    territory = read_table(spark, data_dir, "territory")
    return deliveries.validate_age_extracts(
        landing, territory, StagingArea(spark, output_dir)
    )


def age_files_to_structure(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    landing_dir: str | None = None,
) -> DataFrame:
    """Stage the regional age and sex structure directly from the raw extracts."""
    landing = _resolve_landing(
        spark, data_dir, landing_dir, deliveries.STRUCTURE_LAYOUTS
    )
    territory = read_table(spark, data_dir, "territory")
    return deliveries.stage_age_structure(
        landing, territory, StagingArea(spark, output_dir)
    )


def school_return_rows(
    spark: SparkSession, data_dir: str, landing_dir: str | None = None
) -> DataFrame:
    """Parse the school census files into typed rows without staging them."""
    return school_returns.read_returns(
        _files(spark, data_dir, landing_dir, [school_returns.LAYOUT])
    )


def ingest_school_microdata(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    landing_dir: str | None = None,
) -> DataFrame:
    """Stage the Latin-1 school census files, whose columns vary by file, as one typed table."""
    landing = _resolve_landing(spark, data_dir, landing_dir, [school_returns.LAYOUT])
    return deliveries.stage_school_returns(landing, StagingArea(spark, output_dir))


def infer_microdata_schema(
    spark: SparkSession, data_dir: str, landing_dir: str | None = None
) -> DataFrame:
    """Infer a merged schema for the school census files, flagging optional columns and those not purely numeric."""
    return school_returns.infer_schema(
        _files(spark, data_dir, landing_dir, [school_returns.LAYOUT])
    )


def school_files_to_register(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    landing_dir: str | None = None,
) -> DataFrame:
    """Export a cleaned register of active schools from the school census files, then read back the export."""
    landing = _resolve_landing(spark, data_dir, landing_dir, [school_returns.LAYOUT])
    return deliveries.export_register_from_returns(
        landing, StagingArea(spark, output_dir)
    )


def ingest_sheet_range(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    landing_dir: str | None = None,
) -> DataFrame:
    """Stage fixed cell ranges from the four census workbook layouts as one long-format table."""
    landing = _resolve_landing(spark, data_dir, landing_dir, workbooks.CENSUS_LAYOUTS)
    return deliveries.stage_census_sheets(landing, StagingArea(spark, output_dir))


def workbooks_to_series(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    landing_dir: str | None = None,
) -> DataFrame:
    """Stage the long-format municipal series directly from the source workbooks."""
    landing = _resolve_landing(spark, data_dir, landing_dir, deliveries.SERIES_LAYOUTS)
    territory = read_table(spark, data_dir, "territory")
    return deliveries.stage_workbook_series(
        landing, territory, StagingArea(spark, output_dir)
    )


def hierarchy_edition_changes(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    landing_dir: str | None = None,
) -> DataFrame:
    """Stage an older edition of the hierarchy from workbooks and diff it against the current edition."""
    landing = _resolve_landing(
        spark, data_dir, landing_dir, workbooks.HIERARCHY_LAYOUTS
    )
    old_edition = deliveries.stage_workbook_hierarchy(
        landing, StagingArea(spark, output_dir)
    )
    return diff_editions(old_edition, read_table(spark, data_dir, "territory"))


def ingest_geo_layer(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    landing_dir: str | None = None,
) -> DataFrame:
    """Stage the three map layers of all GeoPackages, with attributes, geometry and bounding box."""
    landing = _resolve_landing(spark, data_dir, landing_dir, [geopackages.LAYOUT])
    return deliveries.stage_map_layers(landing, StagingArea(spark, output_dir))


def age_files_to_bands(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    landing_dir: str | None = None,
) -> DataFrame:
    """Stage population counts by sex and age band directly from the raw municipal extracts."""
    landing = _resolve_landing(spark, data_dir, landing_dir, deliveries.BAND_LAYOUTS)
    return deliveries.stage_age_bands(
        landing,
        read_table(spark, data_dir, "territory"),
        StagingArea(spark, output_dir),
    )


def workbooks_to_panel(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    landing_dir: str | None = None,
) -> DataFrame:
    """Stage the territorial panel and growth rates from workbooks; join each census to its preceding period's rate."""
    staging = StagingArea(spark, output_dir)
    landing = _resolve_landing(
        spark, data_dir, landing_dir, delivered_census.WORKBOOK_LAYOUTS
    )
    delivered_census.CensusDeliveryEtl(landing, staging).run(
        outputs=["territorial_panel", "intercensal_growth"]
    )
    rates = staging.read("intercensal_growth").selectExpr(
        "ut_level", "ut_co", "ano_to AS ano", "rate"
    )
    return staging.read("territorial_panel").join(
        rates, ["ut_level", "ut_co", "ano"], "left"
    )


def deliveries_to_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    landing_dir: str | None = None,
) -> DataFrame:
    """Run the census and report jobs from raw files only, and return the cells of the display tables."""
    staging = StagingArea(spark, output_dir)
    delivered_census.CensusDeliveryEtl(
        _resolve_landing(spark, data_dir, landing_dir, delivered_census.LAYOUTS),
        staging,
    ).run()
    return run_report(spark, staging.folder, staging.path("report"))


def geopackages_to_map(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    landing_dir: str | None = None,
) -> DataFrame:
    """Stage the map layers and each region's density map from overlapping and redelivered GeoPackages."""
    landing = _resolve_landing(spark, data_dir, landing_dir, [geopackages.LAYOUT])
    return stage_delivered_map(
        landing,
        read_table(spark, data_dir, "territory"),
        StagingArea(spark, output_dir),
    )


def school_files_to_geocoded_export(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    landing_dir: str | None = None,
    dictionary_workbook: str | None = None,
) -> DataFrame:
    """Export the full geocoded register and its data dictionary from the raw files, then read back the register."""
    staging = StagingArea(spark, output_dir)
    if dictionary_workbook:
        data_dictionary = workbooks.read_dictionary(spark, dictionary_workbook)
    else:
        data_dictionary = read_table(spark, data_dir, "school_dictionary")
    landing = _resolve_landing(spark, data_dir, landing_dir, [school_returns.LAYOUT])
    stage_register_from_returns(
        landing, read_table(spark, data_dir, "gazetteer"), data_dictionary, staging
    )
    return concat_integer_columns(export_register(staging, state="no_uf"))


def national_microdata_to_schools(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stage the schools table from the national census files at ``data_dir`` and count its records."""
    return national.count_records(
        national.stage_national_schools(data_dir, StagingArea(spark, output_dir))
    )


def national_geopackage_to_layers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stage the three map tables from the single national GeoPackage at ``data_dir`` and return their features."""
    return national.stage_national_layers(data_dir, StagingArea(spark, output_dir))
