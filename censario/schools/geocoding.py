"""Geocode schools by joining their addresses to a gazetteer."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame

from censario.functions.numbers import is_finite
from censario.functions.sql import unpivot_records, exprs, listed, literal
from censario.functions.text import fold
from censario.operators.edit_distance import join_on_edit_distance
from censario.operators.joins import join_null_safe, join_aggregated_lookup
from censario.operators.ordering import (
    first_per_key,
    compute_exact_medians,
    number_rows,
)
from censario.schools.register import (
    CLEAN_ADDRESS_EXPR,
    IS_ACTIVE,
    REGISTER_YEAR,
    select_active_records,
)
from censario.sources.folders import checkpoint

COUNTRY = "Brazil"
ADDRESS_KEY = ("endereco", "no_municipio", "no_uf", "co_cep")
ADDRESS_COLUMNS = (CLEAN_ADDRESS_EXPR, *ADDRESS_KEY[1:])
# Join key combining city and state, normalised to ignore spelling variations.
TOWN_KEY_EXPR = f"concat({fold('no_municipio')}, '/', {fold('no_uf')}) AS town"

_RAW_ADDRESS_COLUMNS = (
    "no_uf",
    "no_municipio",
    "ds_endereco",
    "nu_endereco",
    "ds_complemento",
    "no_bairro",
    "co_cep",
)
_FIRST_PLACE_AGGS = (
    "min(place_id) AS place_id",
    "min_by(lat, place_id) AS lat",
    "min_by(lon, place_id) AS lon",
)


def select_valid_places(gazetteer: DataFrame, country: str = COUNTRY) -> DataFrame:
    """Select the country's gazetteer rows with finite coordinates and rename the columns to match the register."""
    valid_places = gazetteer.filter(
        f"country = {literal(country)} AND {is_finite('lat')} AND {is_finite('lon')}"
    )
    column_mapping = zip(
        ("street", "city", "state_name", "postalcode"), ADDRESS_KEY, strict=True
    )
    return valid_places.selectExpr(
        "place_id",
        *(f"{source} AS {target}" for source, target in column_mapping),
        "lat",
        "lon",
    )


def get_school_addresses(
    schools: DataFrame, year: int = REGISTER_YEAR, keep: Sequence[str] = ()
) -> DataFrame:
    """Return a year's active schools with their cleaned address and the extra columns in ``keep``."""
    return select_active_records(schools, [*ADDRESS_COLUMNS, *keep], year).drop(
        "nu_ano_censo"
    )


def geocode(schools: DataFrame, places: DataFrame) -> DataFrame:
    """Add ``place_id``, ``lat`` and ``lon`` from the first valid place that exactly matches the school's address.

    The join is null-safe on the address columns. Unmatched schools are kept, with nulls in the added columns.
    """
    return join_aggregated_lookup(
        schools, places, ADDRESS_KEY, _FIRST_PLACE_AGGS, spread_by="co_entidade"
    )


def geocode_schools(
    schools: DataFrame,
    gazetteer: DataFrame,
    year: int = REGISTER_YEAR,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Geocode the output of :func:`get_school_addresses` by exact address match."""
    return geocode(
        get_school_addresses(schools, year, keep), select_valid_places(gazetteer)
    )


def build_lookup_requests(
    schools: DataFrame, year: int = REGISTER_YEAR, country: str = COUNTRY
) -> DataFrame:
    """Build one request per distinct raw address, numbered from 1 in order of each address's lowest school code."""
    addresses = (
        select_active_records(schools, ["no_entidade", *_RAW_ADDRESS_COLUMNS], year)
        .groupBy(*_RAW_ADDRESS_COLUMNS)
        .agg(
            *exprs(
                "min(struct(co_entidade, no_entidade)) AS school",
                "count(*) AS n_schools",
            )
        )
        .selectExpr(
            "school.*",
            CLEAN_ADDRESS_EXPR,
            "no_municipio",
            "no_uf",
            f"{literal(country)} AS country",
            "co_cep",
            "n_schools",
        )
    )
    return number_rows(addresses, [], ["co_entidade"], "request_id").selectExpr(
        "request_id", *addresses.columns
    )


def estimate_distinct_addresses(schools: DataFrame) -> DataFrame:
    """Count rows and estimate distinct addresses per state and year. A state or year of 0 marks a subtotal.

    A theta sketch keeps the 16,384 smallest hashes: it is exact up to that many addresses, within about
    1% beyond that, and independent of row order. Subtotals merge sketches to avoid rescanning the input.
    """
    sketches = (
        schools.filter(f"{IS_ACTIVE} AND ds_endereco IS NOT NULL")
        .selectExpr("co_uf", "nu_ano_censo", *ADDRESS_COLUMNS)
        .groupBy("co_uf", "nu_ano_censo")
        .agg(
            *exprs(
                "count(*) AS n_rows",
                f"theta_sketch_agg(xxhash64({listed(ADDRESS_KEY)}), 14) AS sketch",
            )
        )
    )
    subtotals = unpivot_records(
        {"co_uf": uf, "nu_ano_censo": year}
        for uf in ("co_uf", "0L")
        for year in ("nu_ano_censo", "0")
    )
    return (
        sketches.selectExpr(subtotals, "n_rows", "sketch")
        .groupBy("co_uf", "nu_ano_censo")
        .agg(
            *exprs(
                "sum(n_rows) AS n_rows",
                "theta_sketch_estimate(theta_union_agg(sketch, 14)) AS n_addresses",
            )
        )
    )


def geocode_with_fallback(geocoded: DataFrame, places: DataFrame) -> DataFrame:
    """Assign each row of :func:`geocode` the most precise coordinates available and record the ``match_level``.

    The levels, in order, are ``exact`` (address), ``folded`` (normalised address), ``postcode`` (its median
    coordinates), ``city`` (its median coordinates) and ``none``.
    """
    street_expr = f"{fold('endereco')} AS street"
    normalised_places = checkpoint(
        places.selectExpr(
            TOWN_KEY_EXPR, street_expr, "co_cep", "place_id", "lat", "lon"
        )
    ).filter("town IS NOT NULL")
    streets = (
        normalised_places.filter("street != ''")
        .groupBy("town", "street")
        .agg(*exprs(*_FIRST_PLACE_AGGS))
    )
    postcodes = compute_exact_medians(
        normalised_places.filter("co_cep IS NOT NULL"),
        ["town", "co_cep"],
        ["lat", "lon"],
        "place_id",
    )
    fallback_levels = {
        "folded": (["town", "street"], streets),
        "postcode": (["town", "co_cep"], postcodes),
        "city": (
            ["town"],
            compute_exact_medians(
                normalised_places, ["town"], ["lat", "lon"], "place_id"
            ),
        ),
    }
    matched_dfs = []
    df = geocoded.selectExpr(
        "co_entidade",
        "no_uf",
        "co_cep",
        TOWN_KEY_EXPR,
        street_expr,
        "'exact' AS match_level",
        "lat",
        "lon",
    )
    for level, (join_keys, lookup) in fallback_levels.items():
        # Join only the schools still unmatched, with salting because town and postcode keys can be heavily skewed.
        df = checkpoint(df)
        matched_dfs.append(df.filter("lat IS NOT NULL"))
        unmatched = df.filter("lat IS NULL").selectExpr(
            "* EXCEPT (match_level, lat, lon)", f"'{level}' AS match_level"
        )
        df = join_aggregated_lookup(
            unmatched,
            lookup,
            join_keys,
            ["min(lat) AS lat", "min(lon) AS lon"],
            spread_by="co_entidade",
        )
    return reduce(DataFrame.unionByName, matched_dfs, df).selectExpr(
        "co_entidade",
        "no_uf",
        "if(lat IS NULL, 'none', match_level) AS match_level",
        "lat",
        "lon",
    )


def fuzzy_match_streets(geocoded: DataFrame, places: DataFrame) -> DataFrame:
    """For each unmatched row of :func:`geocode`, find the most similar street in its city within two edits, if any.

    Digits must match exactly, since a different house number is a different address rather than a typo.
    """
    join_keys = ["no_municipio", "no_uf", "digits"]
    match_exprs = (
        "no_municipio",
        "no_uf",
        "regexp_replace(endereco, '[^0-9]+', '') AS digits",
        "upper(endereco) AS text",
    )
    unmatched = checkpoint(
        geocoded.filter("place_id IS NULL").selectExpr("co_entidade", *match_exprs)
    )
    candidates = join_on_edit_distance(
        unmatched, places.selectExpr(*match_exprs, "place_id AS id"), join_keys
    )
    best_matches = first_per_key(
        candidates, [*join_keys, "text"], ["edit_distance", "id"]
    )
    matched_places = best_matches.join(
        places.selectExpr("place_id AS id", "endereco AS street", "lat", "lon"), "id"
    )
    return join_null_safe(unmatched, matched_places, [*join_keys, "text"]).selectExpr(
        "co_entidade", "id AS place_id", "street", "edit_distance", "lat", "lon"
    )
