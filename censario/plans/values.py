"""Queries that apply one cleaning, encoding or formatting rule to a full source table to validate it in isolation."""

from pyspark.sql import DataFrame, SparkSession

from censario.ages import bands
from censario.ages.structure import band_count_aggregates, tally_ages
from censario.functions.categories import (
    bin_number,
    either,
    level_at,
    position_in,
    recode,
)
from censario.functions.dates import day_month_year, year_fraction
from censario.functions.formatting import number_text, fill_missing_text, format_percent
from censario.functions.numbers import percent, ratio, nullify_tokens, whole_number
from censario.functions.sql import exprs, listed
from censario.functions.text import replace_first, strip_space, zero_pad
from censario.maps.layers import with_municipality_code
from censario.population.calendar import CALENDAR, CENSUS_DATES, get_count_columns
from censario.population.series import SITUATION_LABELS
from censario.population.territory import state_code_expr
from censario.schools import register
from censario.schools.register import select_active_records
from censario.sources.tables import read_table

_TOTAL, _URBAN, _RURAL = get_count_columns([CALENDAR.latest_year])

LEVEL_NAMES = {"BR": "País", "UF": "Estado", "MU": "Município"}
# Standard municipal population size classes.
SIZE_BREAKS = (0, 5_000, 20_000, 100_000, 500_000, float("inf"))
SIZE_LABELS = ("<5 mil", "5-20 mil", "20-100 mil", "100-500 mil", ">500 mil")


def _evaluate_per_value(
    spark: SparkSession, data_dir: str, table: str, column: str, *results: str
) -> DataFrame:
    """Return each distinct value of a column with its row count and the evaluated ``results`` expressions."""
    value_counts_df = (
        read_table(spark, data_dir, table)
        .groupBy(column)
        .agg(*exprs("count(*) AS n_rows"))
    )
    return value_counts_df.selectExpr(column, "n_rows", *results)


def _evaluate_per_unit(spark: SparkSession, data_dir: str, *results: str) -> DataFrame:
    return read_table(spark, data_dir, "census_latest").selectExpr("ut_co", *results)


def short_age_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each raw age label to its short form."""
    return _evaluate_per_value(
        spark, data_dir, "age_counts", "grid", f"{bands.shorten_label('grid')} AS band"
    )


def age_label_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each raw age label to its position in the standard bands, or null if it matches none."""
    position_expr = position_in(bands.top_coded("grid"), bands.BANDS)
    return _evaluate_per_value(
        spark, data_dir, "age_counts", "grid", f"{position_expr} AS band_no"
    )


def age_label_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the lower bound of each raw age label from its first two characters."""
    return _evaluate_per_value(
        spark,
        data_dir,
        "age_counts",
        "grid",
        f"{bands.lower_bound('grid')} AS age_from",
    )


def printed_count_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each raw count as an integer where possible and flag missing-value tokens."""
    result_exprs = (
        f"{nullify_tokens('pop')} IS NULL AS is_missing",
        f"{whole_number('pop')} AS people",
    )
    return _evaluate_per_value(spark, data_dir, "age_counts", "pop", *result_exprs)


def complete_age_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all 17 labelled age bands per municipality and census, filling empty bands with 0."""
    grouped_counts = tally_ages(read_table(spark, data_dir, "age_counts")).groupBy(
        "munic_co", "ano"
    )
    return (
        grouped_counts.agg(
            *exprs(f"array({listed(band_count_aggregates())}) AS counts")
        )
        .selectExpr("munic_co", "ano", "posexplode(counts) AS (place, pop)")
        .selectExpr(
            "munic_co", "ano", f"{level_at('place + 1', bands.BANDS)} AS band", "pop"
        )
    )


def trimmed_unit_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trim spaces, tabs and non-breaking spaces from published unit names."""
    return _evaluate_per_unit(spark, data_dir, f"{strip_space('ut_no')} AS ut_no")


def unit_level_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each published unit's level code to its name, or null for an unknown level."""
    return _evaluate_per_unit(
        spark, data_dir, f"{recode('ut_level', LEVEL_NAMES)} AS level_name"
    )


def prevailing_situation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each unit as mostly urban or mostly rural, or null if either count is missing."""
    return _evaluate_per_unit(
        spark, data_dir, either(f"{_URBAN} >= {_RURAL}", "'urb'", "'rur'") + " AS sit"
    )


def urban_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each unit's urban minus rural population and its urban share (capped at 1, null for a zero total)."""
    share_expr = ratio(_URBAN, _TOTAL)
    return _evaluate_per_unit(
        spark,
        data_dir,
        f"{_URBAN} - {_RURAL} AS surplus",
        f"if({share_expr} > 1, 1, {share_expr}) AS urban_share",
    )


def log_population(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the natural logarithm of each unit's population, or null if the population is not positive."""
    return _evaluate_per_unit(spark, data_dir, f"ln({_TOTAL}) AS log_total")


def size_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bin each unit into a population size class."""
    return _evaluate_per_unit(
        spark,
        data_dir,
        f"{level_at(bin_number(_TOTAL, SIZE_BREAKS), SIZE_LABELS)} AS size_class",
    )


def printed_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each unit's latest total for reports."""
    return _evaluate_per_unit(spark, data_dir, f"{number_text(_TOTAL)} AS total")


def printed_rural_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each unit's latest rural share for reports."""
    return _evaluate_per_unit(
        spark, data_dir, f"{format_percent(percent(_RURAL, _TOTAL), 2)} AS rural_share"
    )


def states_from_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the state code from each municipality code and check it against the territory hierarchy."""
    state_expr = state_code_expr("munic_co")
    territory_df = read_table(spark, data_dir, "territory")
    return territory_df.selectExpr(
        "munic_co", f"{state_expr} AS uf_co", f"{state_expr} = uf_co AS agrees"
    )


def padded_short_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zero-pad each municipality's short code to five digits."""
    return read_table(spark, data_dir, "territory").selectExpr(
        "munic_co", f"{zero_pad('munic_co5', 5)} AS short_code"
    )


def boundary_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each boundary's municipality code as a number, or null if it is not numeric."""
    return with_municipality_code(read_table(spark, data_dir, "boundaries")).selectExpr(
        "fid", "muni_code7", "munic_co"
    )


def revision_kinds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each revision event with its type and the situation (urban, rural or total) it applies to."""
    kind_expr = "CASE WHEN withdrawn THEN 'withdrawal' WHEN pop IS NULL THEN 'blanking' WHEN pop >= 0 THEN 'correction' END"
    return read_table(spark, data_dir, "count_revisions").selectExpr(
        "revision_id",
        f"{kind_expr} AS kind",
        f"{recode('sit', SITUATION_LABELS)} AS situation",
    )


def age_census_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each year in the age counts to its census date, parsed from the calendar's day-month-year string."""
    date_text_expr = recode("ano", dict(zip(CALENDAR.years, CENSUS_DATES, strict=True)))
    return _evaluate_per_value(
        spark,
        data_dir,
        "age_counts",
        "ano",
        f"{day_month_year(date_text_expr)} AS census_date",
    )


def revision_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fractional calendar years between each revision's census date and issue date."""
    census_date_expr = recode(
        "ano", {census_date.year: census_date for census_date in CALENDAR.dates}
    )
    return (
        read_table(spark, data_dir, "count_revisions")
        .selectExpr(
            "revision_id",
            f"{census_date_expr} AS census_date",
            "date(issued_at) AS issued",
        )
        .selectExpr(
            "revision_id", f"{year_fraction('census_date', 'issued')} AS delay_years"
        )
    )


def numbered_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag gazetteer entries that end in a house number, as opposed to street-level entries."""
    return read_table(spark, data_dir, "gazetteer").selectExpr(
        "place_id", r"street RLIKE r'[0-9]\z' AS has_number"
    )


def postal_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each gazetteer address as a single line, skipping null components."""
    label_expr = "concat_ws(' - ', street, city, state_name, postalcode) AS label"
    return read_table(spark, data_dir, "gazetteer").selectExpr("place_id", label_expr)


def printed_postcodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each gazetteer postcode for display, using ``...`` for missing values."""
    gazetteer_df = read_table(spark, data_dir, "gazetteer")
    return gazetteer_df.selectExpr(
        "place_id", f"{fill_missing_text('postalcode')} AS postcode"
    )


def spelt_out_avenues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expand the first ``AV.`` in each school street name to ``AVENIDA``."""
    street_expr = replace_first("ds_endereco", r"AV\.", "AVENIDA")
    return _evaluate_per_value(
        spark, data_dir, "schools", "ds_endereco", f"{street_expr} AS street"
    )


def cleaned_house_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each house number before and after removing the "no number" placeholders."""
    return _evaluate_per_value(
        spark,
        data_dir,
        "schools",
        "nu_endereco",
        f"{register.remove_address_noise('nu_endereco')} AS cleaned",
    )


def cleaned_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned address for each active school and year."""
    return select_active_records(
        read_table(spark, data_dir, "schools"), [register.CLEAN_ADDRESS_EXPR]
    )


def room_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute air-conditioned and accessible rooms as percentages of rooms in use, per active school and year."""
    return select_active_records(
        read_table(spark, data_dir, "schools"), register.ROOM_SHARE_EXPRS
    )


def device_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum student desktops, laptops and tablets per active school and year, treating sentinel values as 0."""
    return select_active_records(
        read_table(spark, data_dir, "schools"), [register.DEVICE_COUNT_EXPR]
    )
