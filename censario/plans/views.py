"""Small analytical views over the source tables: projections, filters, joins, aggregations, rankings and pivots."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, desc, expr

from censario.ages.bands import ALL_AGES, UNKNOWN_AGE, printed_count
from censario.ages.structure import TALLY_KEY, top_code_counts
from censario.functions.categories import not_among, position_in
from censario.functions.columns import find_matching_columns, renamed, span
from censario.functions.numbers import percent, ratio, sum_or_zero
from censario.functions.sql import unpivot_records, exprs, literal, quoted
from censario.operators.joins import join_null_safe, join_salted, with_group_aggregates
from censario.operators.ordering import first_per_key, number_rows
from censario.population.calendar import CALENDAR, SITUATIONS, get_count_columns
from censario.population.growth import period_rate_expr
from censario.population.series import build_long_series, select_municipal_rows
from censario.population.territory import state_code_expr, with_region
from censario.schools.geocoding import (
    ADDRESS_KEY,
    get_school_addresses,
    select_valid_places,
)
from censario.schools.register import RECORD_KEY
from censario.sources.tables import read_census, read_table, read_tables

_HISTORY = get_count_columns(CALENDAR.history_years)
_LATEST = get_count_columns([CALENDAR.latest_year])
_TOTAL, _URBAN, _RURAL = _LATEST
_PREVIOUS_TOTAL = f"total{CALENDAR.history_years[-1]}"

# Road classes that only provide access to adjacent properties.
LOCAL_ROADS = ("residential", "service", "track")


def _read_latest_municipalities(spark: SparkSession, data_dir: str) -> DataFrame:
    return select_municipal_rows(read_table(spark, data_dir, "census_latest"))


def municipality_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each municipality's name and code with its region and state names."""
    return read_table(spark, data_dir, "territory").selectExpr(
        "uf_no", "meso_no", "munic_no", "munic_co"
    )


def urban_and_rural_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the historical urban count columns followed by the rural ones, excluding totals."""
    history_df = read_table(spark, data_dir, "census_history")
    return history_df.selectExpr(
        *find_matching_columns(history_df.columns, "_co$", "^urb", "^rur")
    )


def recent_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select each unit's count columns for the last two historical censuses, most recent first."""
    history_df = read_table(spark, data_dir, "census_history")
    return history_df.selectExpr(
        *span(history_df.columns, 1, 2),
        *span(history_df.columns, _HISTORY[-1], _HISTORY[-6]),
    )


def place_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return valid gazetteer entries with columns renamed to match the school register."""
    return select_valid_places(read_table(spark, data_dir, "gazetteer"))


def published_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute growth rates from the historical counts as published, with period columns such as ``1970-1980``."""
    rates_df = read_table(spark, data_dir, "census_history").selectExpr(
        "ut_co",
        "ut_level",
        *(
            f"{period_rate_expr(period)} AS {period.column}"
            for period in CALENDAR.periods[:-1]
        ),
    )
    return rates_df.toDF(*renamed(rates_df.columns, r"^p(\d{4})_(\d{4})$", r"\1-\2"))


def unallocated_population(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the population in each unit's latest total that is classified as neither urban nor rural."""
    return (
        read_table(spark, data_dir, "census_latest")
        .selectExpr(
            "*",
            f"{CALENDAR.latest_year} AS ano",
            f"{_TOTAL} - {_URBAN} - {_RURAL} AS unallocated",
        )
        .selectExpr(
            "ut_co",
            "ano",
            "unallocated",
            f"{percent('unallocated', _TOTAL)} AS unallocated_pct",
        )
    )


def history_in_thousands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scale all historical population counts to thousands."""
    history_df = read_table(spark, data_dir, "census_history")
    return history_df.selectExpr(
        "ut_co", *(f"{column} / 1000 AS {column}" for column in _HISTORY)
    )


def mostly_rural_municipalities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return municipalities whose population is mostly or entirely rural."""
    is_mostly_rural = f"{_TOTAL} != 0 AND ({_RURAL} > {_URBAN} OR {_RURAL} = {_TOTAL})"
    return _read_latest_municipalities(spark, data_dir).filter(is_mostly_rural)


def non_local_roads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter out local roads, keeping roads with a null class."""
    return (
        read_table(spark, data_dir, "roads")
        .filter(not_among("highway", LOCAL_ROADS))
        .selectExpr("fid", "highway")
    )


def complete_histories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return units with no null values in the census history."""
    return read_table(spark, data_dir, "census_history").dropna()


def listed_latest_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest counts and region for municipalities in the territory table."""
    return with_region(
        _read_latest_municipalities(spark, data_dir),
        read_table(spark, data_dir, "territory"),
    )


def latest_counts_with_hierarchy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join the latest totals to the territory table to add each municipality's region and official name."""
    latest_df, territory_df = read_tables(spark, data_dir, "census_latest", "territory")
    joined_df = latest_df.join(
        territory_df, expr("ut_co = munic_co AND ut_level = 'MU'"), "left"
    )
    return joined_df.selectExpr("ut_co", "ut_level", "munic_no", "meso_no", _TOTAL)


def address_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of gazetteer matches and their coordinate range for each school with a matching address."""
    schools_df, gazetteer_df = read_tables(spark, data_dir, "schools", "gazetteer")
    agg_exprs = exprs(
        "count(*) AS n_places",
        "max(lat) - min(lat) AS lat_spread",
        "max(lon) - min(lon) AS lon_spread",
    )
    address_stats_df = (
        select_valid_places(gazetteer_df).groupBy(*ADDRESS_KEY).agg(*agg_exprs)
    )
    return join_null_safe(
        get_school_addresses(schools_df), address_stats_df, ADDRESS_KEY
    ).drop(*ADDRESS_KEY)


def bands_with_unknown_age_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each known age band to its group's unknown-age count, which is null if none was reported."""
    counts_df = top_code_counts(read_table(spark, data_dir, "age_counts"))
    is_unknown = f"band = {literal(UNKNOWN_AGE)}"
    unknown_age_df = counts_df.filter(is_unknown).selectExpr(
        *TALLY_KEY, "pop AS unknown_age"
    )
    return join_null_safe(
        counts_df.filter(f"NOT {is_unknown}"), unknown_age_df, TALLY_KEY, "left"
    )


def all_censuses_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inner join the historical and latest published counts into one wide row per unit."""
    history_df, latest_df = read_tables(
        spark, data_dir, "census_history", "census_latest"
    )
    return history_df.join(latest_df.drop("ut_no"), ["ut_co", "ut_level"])


def listed_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revision events for municipalities in the territory table."""
    revisions_df, territory_df = read_tables(
        spark, data_dir, "count_revisions", "territory"
    )
    events_df = revisions_df.selectExpr("revision_id", "munic_co", "ano", "sit", "pop")
    return join_salted(
        events_df,
        territory_df.selectExpr("munic_co"),
        ["munic_co"],
        "left_semi",
        spread_by="revision_id",
    )


def share_of_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each unit's share of the latest published national total."""
    latest_df = read_table(spark, data_dir, "census_latest")
    national_total = (
        latest_df.filter("ut_level = 'BR'")
        .selectExpr(f"min_by({_TOTAL}, ut_co)")
        .scalar()
    )
    return latest_df.withColumn("country", national_total).selectExpr(
        "ut_co", f"{ratio(_TOTAL, 'country')} AS share"
    )


def district_populations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum population by reporting district, census and sex."""
    return (
        read_table(spark, data_dir, "age_counts")
        .filter(f"grid != {literal(ALL_AGES)}")
        .groupBy("munic_co", "district_co", "ano", "sex")
        .agg(*exprs(f"sum({printed_count('pop')}) AS pop"))
    )


def state_histories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum all historical municipal counts by state, derived from the municipality code."""
    municipalities_df = select_municipal_rows(
        read_table(spark, data_dir, "census_history")
    )
    sum_exprs = (
        f"{sum_or_zero(column)} AS {column}"
        for column in find_matching_columns(municipalities_df.columns, r"\d{4}$")
    )
    return municipalities_df.groupBy(
        *exprs(f"{state_code_expr('munic_co')} AS uf_co")
    ).agg(*exprs(*sum_exprs))


def municipal_grand_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the latest counts across all municipalities into a single row."""
    return _read_latest_municipalities(spark, data_dir).selectExpr(
        *(f"{sum_or_zero(column)} AS {column}" for column in _LATEST)
    )


def first_school_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the earliest census record for each school."""
    records_df = read_table(spark, data_dir, "schools").selectExpr(
        *RECORD_KEY, "no_entidade", "co_municipio", "co_cep"
    )
    return first_per_key(records_df, ["co_entidade"], ["nu_ano_censo"])


def municipalities_with_region_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest municipal and regional totals for municipalities in the territory table."""
    counts_df = listed_latest_counts(spark, data_dir).selectExpr(
        "munic_co", "meso_co", _TOTAL
    )
    return with_group_aggregates(
        counts_df,
        ["meso_co"],
        [f"{sum_or_zero(_TOTAL)} AS region_total"],
        spread_by="munic_co",
    )


def national_percentages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each municipality's percentage of the national total, urban and rural populations."""
    national_totals = (
        municipal_grand_total(spark, data_dir).selectExpr("struct(*)").scalar()
    )
    share_exprs = (
        f"{percent(column, f'sums.{column}')} AS {column}" for column in _LATEST
    )
    return (
        _read_latest_municipalities(spark, data_dir)
        .withColumn("sums", national_totals)
        .selectExpr("munic_co", *share_exprs)
    )


def school_sequence_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a sequential number to each distinct school across all years, ordered by school code."""
    codes_df = (
        read_table(spark, data_dir, "schools").selectExpr("co_entidade").distinct()
    )
    return number_rows(codes_df, [], ["co_entidade"], "school_no").selectExpr(
        "school_no", "co_entidade"
    )


def municipalities_by_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number municipalities in ascending order of state and latest total, with null totals last."""
    totals_df = _read_latest_municipalities(spark, data_dir).selectExpr(
        "munic_co", f"{state_code_expr('munic_co')} AS uf_co", _TOTAL
    )
    return number_rows(totals_df, [], ["uf_co", _TOTAL, "munic_co"], "position")


def units_in_report_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number published units in national report order: municipalities, then states, then the country."""
    units_df = read_table(spark, data_dir, "census_latest").selectExpr(
        "ut_co", "ut_level"
    )
    return number_rows(
        units_df, [], [position_in("ut_level", ("MU", "UF", "BR")), "ut_co"], "position"
    )


def regions_by_mean_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank regions by mean municipal population in ascending order."""
    means_df = (
        listed_latest_counts(spark, data_dir)
        .groupBy("meso_co")
        .agg(*exprs(f"avg({_TOTAL}) AS mean_size"))
    )
    return number_rows(means_df, [], ["mean_size", "meso_co"], "position")


def last_two_censuses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the published totals of the last two censuses."""
    history_df, latest_df = read_tables(
        spark, data_dir, "census_history", "census_latest"
    )
    previous_df = history_df.selectExpr(
        "ut_co", f"{CALENDAR.history_years[-1]} AS ano", f"{_PREVIOUS_TOTAL} AS total"
    )
    return previous_df.unionByName(
        latest_df.selectExpr(
            "ut_co", f"{_TOTAL} AS total", f"{CALENDAR.latest_year} AS ano"
        )
    )


def municipalities_with_total_row(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append a grand total row with a null code to the latest municipal counts."""
    total_df = municipal_grand_total(spark, data_dir)
    return _read_latest_municipalities(spark, data_dir).unionByName(
        total_df, allowMissingColumns=True
    )


def unpivoted_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot the historical counts to one row per unit and source column, keeping nulls."""
    return read_table(spark, data_dir, "census_history").unpivot(
        "ut_co", _HISTORY, "measure", "pop"
    )


def history_by_year_and_situation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot the historical counts and split each source column name into situation and year."""
    split_expr = r"split(measure, r'(?<=\D)(?=\d)', 2)"
    return unpivoted_history(spark, data_dir).selectExpr(
        "ut_co", f"{split_expr}[0] AS sit", f"int({split_expr}[1]) AS ano", "pop"
    )


def series_pivoted_by_situation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot the municipal series to one column per situation, with null for missing situations."""
    series_df = build_long_series(*read_census(spark, data_dir))
    pivot_exprs = (
        f"max(if(sit = {literal(situation)}, pop, NULL)) AS {situation}"
        for situation in SITUATIONS
    )
    return series_df.groupBy("munic_co", "ano").agg(*exprs(*pivot_exprs))


def growth_by_unit(
    spark: SparkSession, data_dir: str, units: tuple[int, ...] = ()
) -> DataFrame:
    """Pivot published growth to a row per period and a column per unit code, defaulting to the three largest units."""
    if not units:
        parent_units_df = read_table(spark, data_dir, "census_history").filter(
            "ut_level IN ('BR', 'UF')"
        )
        units = [
            row.ut_co
            for row in parent_units_df.orderBy(desc(_PREVIOUS_TOTAL), "ut_co")
            .select("ut_co")
            .take(3)
        ]
    unit_codes = list(map(int, units))
    rates_df = published_growth(spark, data_dir).filter(col("ut_co").isin(unit_codes))
    unpivoted_df = rates_df.unpivot(
        "ut_co",
        [quoted(column) for column in find_matching_columns(rates_df.columns, "-")],
        "period",
        "rate",
    )
    return unpivoted_df.groupBy("period").pivot("ut_co", unit_codes).agg(F.max("rate"))


def dated_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each revision event to the date of the census it corrects."""
    census_dates_df = spark.sql(
        f"SELECT {unpivot_records({'ano': d.year, 'census_date': literal(d)} for d in CALENDAR.dates)}"
    )
    revisions_df = read_table(spark, data_dir, "count_revisions").selectExpr(
        "revision_id", "ano"
    )
    # The lookup has only one row per census, so it is safe to broadcast.
    return revisions_df.join(broadcast(census_dates_df), "ano", "left")
