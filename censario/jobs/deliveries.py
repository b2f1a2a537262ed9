"""Ingest files from a landing folder into staged tables. Bad files and rows are quarantined without failing the job."""

from collections.abc import Mapping, Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame

from censario.ages.structure import bands_by_sex, build_regional_structure, tally_ages
from censario.functions.sql import exprs, literal, literals
from censario.operators.joins import join_null_safe
from censario.operators.ordering import last_per_key
from censario.population.series import SERIES_COLUMNS, select_municipal_rows
from censario.population.territory import filter_listed_municipalities
from censario.schools.register import CLEAN_ADDRESS_EXPR, INDICATOR_EXPRS, IS_ACTIVE
from censario.sources import age_extracts, geopackages, school_returns, workbooks
from censario.sources.folders import checkpoint
from censario.sources.landing import Landing
from censario.sources.staging import StagingArea

STRUCTURE_LAYOUTS = ("age_history", "age_latest")
BAND_LAYOUTS = ("age_municipal",)
SERIES_LAYOUTS = {
    name: workbooks.CENSUS_LAYOUTS[name] for name in ("sheet_history", "sheet_totals")
}

# Sort order for deduplication: of the files that contain the same key, the one that sorts last is the latest.
DELIVERY_ORDER = ("delivered_at", "file_path")
SHEET_ORDER = (*DELIVERY_ORDER, "sheet_row")


class LineCountMismatchError(RuntimeError):
    """Raised when a file's accepted and rejected line counts do not add up to its data line count."""


def get_latest_files(file_keys: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the ``file_path`` of the latest delivery containing each key."""
    return last_per_key(
        file_keys.selectExpr(*keys, *DELIVERY_ORDER), keys, DELIVERY_ORDER
    ).drop("delivered_at")


def report_data_boundaries(landing: Landing) -> DataFrame:
    """Report where the data ends in each logged age extract. Zero-byte files get counts of 0."""
    file_summaries = age_extracts.summarise_file_structure(
        landing.files(age_extracts.LAYOUTS)
    )
    return (
        landing.delivered(age_extracts.LAYOUTS)
        .join(file_summaries, "file_path", "left")
        .selectExpr(*file_summaries.columns)
        .fillna(0, ["n_lines", "n_markers", "n_data_lines"])
    )


def stage_age_extracts(landing: Landing, staged: StagingArea) -> DataFrame:
    """Stage all data lines from the age extracts as a single typed table."""
    rows = age_extracts.read_extracts(landing.files(age_extracts.LAYOUTS))
    return staged.stage("age_extracts", rows.selectExpr(*age_extracts.COLUMNS))


def validate_age_extracts(
    landing: Landing, territory: DataFrame, staged: StagingArea
) -> DataFrame:
    """Stage accepted rows and rejected lines separately, reconcile the line counts, and return the rejected lines."""
    files = landing.files(age_extracts.LAYOUTS)
    rows = checkpoint(
        age_extracts.with_rejection_reason(age_extracts.read_extracts(files), territory)
    )
    outputs = {
        "accepted_rows": rows.filter("reason IS NULL").selectExpr(
            *age_extracts.COLUMNS
        ),
        "rejected_lines": rows.filter("reason IS NOT NULL").selectExpr(
            "file_path", "line_no", "reason", "raw_line"
        ),
    }
    staged.write_all(outputs)
    accepted, rejected = map(staged.read, outputs)
    reconcile_line_counts(
        age_extracts.summarise_file_structure(files), accepted, rejected
    )
    return rejected


def reconcile_line_counts(file_summaries: DataFrame, *outputs: DataFrame) -> None:
    """Raise :class:`LineCountMismatchError` if a file's row count in ``outputs`` differs from its data line count."""
    signed_counts = [
        file_summaries.selectExpr("file_path", "n_data_lines AS n"),
        *(df.selectExpr("file_path", "-1") for df in outputs),
    ]
    count_diffs = (
        reduce(DataFrame.union, signed_counts)
        .groupBy("file_path")
        .agg(*exprs("sum(n) AS unaccounted"))
    )
    if mismatch := count_diffs.filter("unaccounted != 0").first():
        raise LineCountMismatchError(
            f"{mismatch.unaccounted} data lines of {mismatch.file_path} are unaccounted for"
        )


def read_keyed_age_rows(
    landing: Landing, layouts: Sequence[str], staged: StagingArea
) -> DataFrame:
    """Read and checkpoint the age extracts with the given layouts, quarantining rows with a null key column."""
    rows = checkpoint(
        age_extracts.read_extracts(landing.files(layouts)).selectExpr(
            "layout", *age_extracts.COLUMNS
        )
    )
    keys_not_null = " AND ".join(
        f"{column} IS NOT NULL" for column in ("munic_co", "ano", "grid", "sex")
    )
    staged.write(
        "rows_without_key", rows.filter(f"NOT ({keys_not_null})").drop("layout")
    )
    return rows.filter(keys_not_null)


def get_latest_age_rows(
    age_rows: DataFrame, landing: Landing, layouts: Sequence[str]
) -> DataFrame:
    """Return the rows from the latest file for each municipality and census year, among the given layouts.

    ``age_rows`` is the output of :func:`read_keyed_age_rows`.
    """
    layout_rows = age_rows.filter(f"layout IN ({literals(layouts)})")
    dedup_keys = ["munic_co", "ano"]
    latest_files = get_latest_files(
        landing.with_delivery_time(
            layout_rows.selectExpr(*dedup_keys, "file_path").distinct()
        ),
        dedup_keys,
    )
    return join_null_safe(
        layout_rows, latest_files, [*dedup_keys, "file_path"], "left_semi"
    )


def stage_age_structure(
    landing: Landing, territory: DataFrame, staged: StagingArea
) -> DataFrame:
    """Stage the regional age-sex structure, using the latest file for each municipality and census year."""
    latest_rows = get_latest_age_rows(
        read_keyed_age_rows(landing, STRUCTURE_LAYOUTS, staged),
        landing,
        STRUCTURE_LAYOUTS,
    )
    return staged.stage(
        "age_sex_structure",
        build_regional_structure(tally_ages(latest_rows), territory),
        ["ano"],
    )


def stage_age_bands(
    landing: Landing, territory: DataFrame, staged: StagingArea
) -> DataFrame:
    """Stage counts by age band and sex, using the latest municipal extract for each municipality and census year."""
    latest_rows = get_latest_age_rows(
        read_keyed_age_rows(landing, BAND_LAYOUTS, staged), landing, BAND_LAYOUTS
    )
    return staged.stage("age_bands_by_sex", bands_by_sex(latest_rows, territory))


def stage_school_returns(landing: Landing, staged: StagingArea) -> DataFrame:
    """Stage all school return records as a single typed table."""
    return staged.stage(
        "school_returns",
        school_returns.read_returns(landing.files([school_returns.LAYOUT])),
    )


def load_active_schools(
    landing: Landing,
    schema: Mapping[str, str],
    columns: Sequence[str],
    staged: StagingArea,
) -> DataFrame:
    """Load the schools marked active in their latest return, with ``columns``, a cleaned address and the indicators."""
    rows = checkpoint(
        school_returns.read_returns(landing.files([school_returns.LAYOUT]), schema)
    )
    staged.write("rows_without_school_code", rows.filter("co_entidade IS NULL"))
    order_by = (*DELIVERY_ORDER, "line_no")
    cleaned_rows = landing.with_delivery_time(
        rows.filter("co_entidade IS NOT NULL")
    ).selectExpr(
        *columns,
        CLEAN_ADDRESS_EXPR,
        *INDICATOR_EXPRS,
        f"{IS_ACTIVE} AS active",
        *order_by,
    )
    return (
        last_per_key(cleaned_rows, ["co_entidade"], order_by)
        .filter("active")
        .drop("active", *order_by)
    )


def export_register_from_returns(landing: Landing, staged: StagingArea) -> DataFrame:
    """Export the main columns from :func:`load_active_schools` as CSV, partitioned by state."""
    columns = (
        "co_entidade",
        "nu_ano_censo",
        "no_entidade",
        "no_uf",
        "no_mesorregiao",
        "no_municipio",
        "co_cep",
    )
    register = load_active_schools(landing, school_returns.SCHEMA, columns, staged)
    return staged.export_by("school_register_csv", register, "state", "no_uf")


def read_workbooks(
    landing: Landing, layouts: Mapping[str, workbooks.SheetLayout], staged: StagingArea
) -> DataFrame:
    """Read and checkpoint the sheet rows for the given layouts, recording unreadable files in a separate table."""
    sheets = checkpoint(workbooks.read_sheets(landing.files(layouts), layouts))
    unreadable_files = sheets.filter("problem IS NOT NULL").selectExpr(
        "file_path", "problem"
    )
    staged.write(
        "unreadable_workbooks", unreadable_files.union(landing.without_bytes(layouts))
    )
    return sheets


def stage_census_sheets(landing: Landing, staged: StagingArea) -> DataFrame:
    """Stage all counts from the census workbooks as a single long-format table."""
    rows = workbooks.parse_census_rows(
        read_workbooks(landing, workbooks.CENSUS_LAYOUTS, staged)
    )
    columns = (
        "file_path",
        "sheet_row",
        "ano",
        "sit",
        "ut_level",
        "ut_co",
        "ut_no",
        "pop",
    )
    return staged.stage(
        "census_sheets",
        rows.selectExpr("*", "inline_outer(counts)").selectExpr(*columns),
    )


def build_workbook_series(
    sheets: DataFrame, landing: Landing, territory: DataFrame
) -> DataFrame:
    """Build the long-format series for the municipalities in ``territory``.

    Uses the latest sheet row per layout and municipality; missing values are never filled from older files.
    """
    rows = select_municipal_rows(workbooks.parse_census_rows(sheets, SERIES_LAYOUTS))
    latest_rows = last_per_key(
        landing.with_delivery_time(rows), ["layout", "munic_co"], SHEET_ORDER
    )
    return (
        filter_listed_municipalities(latest_rows, territory)
        .selectExpr("munic_co", "inline(counts)")
        .selectExpr(*SERIES_COLUMNS)
    )


def build_workbook_hierarchy(sheets: DataFrame, landing: Landing) -> DataFrame:
    """Build the hierarchy from the delivered workbooks, using the latest sheet row for each municipality."""
    rows = workbooks.parse_hierarchy_rows(
        sheets.filter(f"layout IN ({literals(workbooks.HIERARCHY_LAYOUTS)})")
    )
    return last_per_key(
        landing.with_delivery_time(rows), ["munic_co"], SHEET_ORDER
    ).drop(*SHEET_ORDER)


def stage_workbook_series(
    landing: Landing, territory: DataFrame, staged: StagingArea
) -> DataFrame:
    """Stage the output of :func:`build_workbook_series`."""
    series = build_workbook_series(
        read_workbooks(landing, SERIES_LAYOUTS, staged), landing, territory
    )
    return staged.stage("census_long_series", series, ["ano"])


def stage_workbook_hierarchy(landing: Landing, staged: StagingArea) -> DataFrame:
    """Stage the output of :func:`build_workbook_hierarchy`."""
    sheets = read_workbooks(landing, workbooks.HIERARCHY_LAYOUTS, staged)
    return staged.stage(
        "delivered_hierarchy", build_workbook_hierarchy(sheets, landing)
    )


def stage_map_layers(landing: Landing, staged: StagingArea) -> DataFrame:
    """Stage one table per map layer plus a table of file problems, and return the union of the layers."""
    features = geopackages.read_layers(landing.files([geopackages.LAYOUT]))
    problems = features.filter("problem IS NOT NULL").selectExpr(
        "file_path", "layer", "problem"
    )
    empty_files = landing.without_bytes([geopackages.LAYOUT])
    outputs = {
        "geopackage_problems": problems.unionByName(
            empty_files, allowMissingColumns=True
        )
    }
    for layer, attribute in geopackages.LAYERS.items():
        other_attributes = [
            column for column in geopackages.LAYERS.values() if column != attribute
        ]
        outputs[layer] = features.filter(
            f"layer = {literal(layer)} AND problem IS NULL"
        ).drop("layout", "problem", *other_attributes)
    staged.write_all(outputs)
    all_layers = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True),
        map(staged.read, geopackages.LAYERS),
    )
    return all_layers.selectExpr(*geopackages.FEATURE_COLUMNS)
