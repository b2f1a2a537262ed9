"""Plans for building, geocoding and summarising the school register."""

from pyspark.sql import DataFrame, SparkSession

from censario.ages.structure import tally_ages
from censario.functions.sql import exprs, literal
from censario.jobs.models import save_model
from censario.jobs.schools import (
    REGISTER_DICTIONARY,
    ActiveSchoolRegister,
    export_register,
    stage_partial_matches,
    stage_register,
)
from censario.operators.regression import evaluate_holdout
from censario.schools import (
    dictionary,
    free_form,
    geocoding,
    imputation,
    partial_matches,
    register,
    summaries,
)
from censario.sources.folders import checkpoint
from censario.sources.staging import StagingArea
from censario.sources.tables import read_table, read_tables


def _load_geocoded_and_places(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    schools, gazetteer = read_tables(spark, data_dir, "schools", "gazetteer")
    return geocoding.geocode_schools(schools, gazetteer), geocoding.select_valid_places(
        gazetteer
    )


def _load_schools(spark: SparkSession, data_dir: str, region: str | None) -> DataFrame:
    schools = read_table(spark, data_dir, "schools")
    return (
        schools
        if region is None
        else schools.filter(f"no_mesorregiao = {literal(region)}")
    )


def _stage_register(
    spark: SparkSession, data_dir: str, output_dir: str | None, region: str | None
) -> StagingArea:
    staging = StagingArea(spark, output_dir)
    gazetteer, data_dictionary = read_tables(
        spark, data_dir, "gazetteer", "school_dictionary"
    )
    stage_register(
        _load_schools(spark, data_dir, region), gazetteer, data_dictionary, staging
    )
    return staging


def dictionary_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the register's columns from all school records, looking them up by ordinal in the data dictionary."""
    schools, data_dictionary = read_tables(
        spark, data_dir, "schools", "school_dictionary"
    )
    return schools.selectExpr(
        *dictionary.get_variables_by_ordinal(data_dictionary, schools.columns)
    )


def school_register(
    spark: SparkSession,
    data_dir: str,
    year: int = register.REGISTER_YEAR,
    region: str | None = None,
) -> DataFrame:
    """Return the schools active in ``year`` with register variables and indicators, optionally filtered by region."""
    return register.school_register(
        _load_schools(spark, data_dir, region), dictionary.REGISTER_VARIABLES, year
    )


def register_with_dictionary(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    region: str | None = None,
) -> DataFrame:
    """Export the geocoded register as CSV by state, with its data dictionary, then read back the register."""
    return export_register(_stage_register(spark, data_dir, output_dir, region))


def school_register_export(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    region: str | None = None,
) -> DataFrame:
    """Run the full school job and return its export with the integer counts and codes concatenated into one column."""
    return register.concat_integer_columns(
        register_with_dictionary(spark, data_dir, output_dir, region)
    )


def extend_dictionary(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stage the register with column descriptions and return its data dictionary."""
    return _stage_register(spark, data_dir, output_dir, region=None).read(
        REGISTER_DICTIONARY
    )


def dictionary_category_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and label each categorical variable's values, flagging those not allowed by the data dictionary."""
    return dictionary.count_categories(
        *read_tables(spark, data_dir, "schools", "school_dictionary")
    )


def upsert_school_register(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally update the stored register of active schools, one census year at a time, and return it."""
    active_register = ActiveSchoolRegister(StagingArea(spark, output_dir))
    active_register.catch_up(read_table(spark, data_dir, "schools"))
    return active_register.table.read()


def school_status_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stage the effective-dated history of each school's status, name and address."""
    history = register.build_status_history(read_table(spark, data_dir, "schools"))
    return StagingArea(spark, output_dir).stage("school_status_history", history)


def school_facility_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute air-conditioned and accessible room shares and pupil device indicators per active school and year."""
    return register.compute_facility_indicators(read_table(spark, data_dir, "schools"))


def school_facility_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate rooms and devices by municipality, year and school ownership type."""
    return summaries.summarise_facilities(read_table(spark, data_dir, "schools"))


def school_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each municipality's school count and enrolment relative to its youth population."""
    schools, age_counts, territory = read_tables(
        spark, data_dir, "schools", "age_counts", "territory"
    )
    return summaries.compute_school_coverage(schools, tally_ages(age_counts), territory)


def geocode_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each active school's normalised address, with coordinates for exact gazetteer matches."""
    geocoded = geocoding.geocode_schools(
        *read_tables(spark, data_dir, "schools", "gazetteer")
    )
    return geocoded.selectExpr("co_entidade", "endereco", "place_id", "lat", "lon")


def geocode_requests(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stage the distinct school addresses to geocode, with consecutive IDs."""
    requests = geocoding.build_lookup_requests(read_table(spark, data_dir, "schools"))
    return StagingArea(spark, output_dir).stage("geocode_requests", requests)


def approx_distinct_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct addresses to geocode, per state and year and overall."""
    return geocoding.estimate_distinct_addresses(read_table(spark, data_dir, "schools"))


def geocode_fallback(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stage schools geocoded by address with postcode or city fallback, plus counts per state and match level."""
    staging = StagingArea(spark, output_dir)
    geocoded = staging.stage(
        "placed_schools",
        geocoding.geocode_with_fallback(*_load_geocoded_and_places(spark, data_dir)),
    )
    staging.write(
        "match_levels",
        geocoded.groupBy("no_uf", "match_level").agg(*exprs("count(*) AS n_schools")),
    )
    return geocoded.drop("no_uf")


def geocode_fuzzy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fuzzy match school addresses to gazetteer entries that differ only by a typo."""
    return geocoding.fuzzy_match_streets(*_load_geocoded_and_places(spark, data_dir))


def geocode_free_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """Geocode schools with no exact match, allowing for abbreviations, word order and unlisted house numbers."""
    return free_form.resolve_free_form(*_load_geocoded_and_places(spark, data_dir))


def geocode_partial(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    min_score: float = partial_matches.MatchThresholds.min_score,
    min_margin: float = partial_matches.MatchThresholds.min_margin,
) -> DataFrame:
    """Stage the streets of partially matched addresses, along with an evaluation of match accuracy."""
    schools, gazetteer = read_tables(spark, data_dir, "schools", "gazetteer")
    geocoded = checkpoint(
        geocoding.geocode_schools(schools, gazetteer, keep=["ds_endereco"])
    )
    places = geocoding.select_valid_places(gazetteer)
    thresholds = partial_matches.MatchThresholds(min_score, min_margin)
    return stage_partial_matches(
        geocoded, places, thresholds, StagingArea(spark, output_dir)
    )


def impute_device_counts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train a model to impute refused and missing desktop counts, and save it with its holdout metrics."""
    dataset = checkpoint(
        imputation.build_device_dataset(read_table(spark, data_dir, "schools"))
    )
    model = imputation.fit_device_model(dataset)
    predictions = model.transform(dataset)
    metrics = evaluate_holdout(
        predictions,
        "reported",
        is_training="usage_kind = 'train'",
        is_test="usage_kind = 'test'",
    )
    save_model(StagingArea(spark, output_dir), "device_model", model, metrics)
    return predictions.selectExpr("co_entidade", "reported", "usage_kind", "predicted")
