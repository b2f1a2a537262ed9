"""Geocode free-form addresses with abbreviations, reordered words, kilometre markers or unlisted house numbers.

An address is normalised to a *street* (the sorted tokens of its name) and a *position* along it. Streets are
matched by an equi-join within the town, and a position between two known ones is interpolated.
"""

from pyspark.sql import DataFrame

from censario.functions.sql import unpivot_records, exprs, listed, literal, literals
from censario.functions.text import upper_without_accents
from censario.operators.joins import join_aggregated_lookup
from censario.operators.ordering import first_per_key
from censario.schools.geocoding import TOWN_KEY_EXPR
from censario.sources.folders import checkpoint

# Common abbreviations in Brazilian street names.
ABBREVIATIONS = {
    "AL": "ALAMEDA",
    "AV": "AVENIDA",
    "AVN": "AVENIDA",
    "BL": "BLOCO",
    "CEL": "CORONEL",
    "CJ": "CONJUNTO",
    "DR": "DOUTOR",
    "EST": "ESTRADA",
    "ESTR": "ESTRADA",
    "FAZ": "FAZENDA",
    "GOV": "GOVERNADOR",
    "LGO": "LARGO",
    "LT": "LOTE",
    "PC": "PRACA",
    "PCA": "PRACA",
    "PRES": "PRESIDENTE",
    "PROF": "PROFESSOR",
    "QD": "QUADRA",
    "ROD": "RODOVIA",
    "SIT": "SITIO",
    "STA": "SANTA",
    "STO": "SANTO",
    "TRAV": "TRAVESSA",
    "TV": "TRAVESSA",
}
STOP_WORDS = ("DA", "DAS", "DE", "DO", "DOS")
STREET_TYPES = (
    "ALAMEDA",
    "AVENIDA",
    "BECO",
    "ESTRADA",
    "LARGO",
    "PRACA",
    "RODOVIA",
    "RUA",
    "TRAVESSA",
    "VIA",
    "VILA",
)
# Labels that form a single token with the number or letter that follows them.
ADDRESS_PART_LABELS = (
    "BLOCO",
    "CASA",
    "CHACARA",
    "CONJUNTO",
    "ETAPA",
    "GLEBA",
    "LOTE",
    "QUADRA",
    "SETOR",
)

_KILOMETRE_PATTERN = r"\bKM\.? *([0-9]{1,4}(?:[.,][0-9]+)?)\b"
_NO_NUMBER_PATTERN = r"\b(?:S ?/ ?NO?|SN|SEM NUMERO)\b"
# A house number follows a comma or a number prefix, or starts the address and is followed by a comma.
_HOUSE_NUMBER_PATTERN = (
    r"(?:(?:,|\b(?:N|NO|NUM|NUMERO)\b\.?) *|^ *(?=[0-9]+ *,))([0-9]{1,6})[A-Z]?\b"
)

# R means "street" only at the start or alone between commas. Anywhere else it is a name or an initial.
_STREET_ABBREVIATION_PATTERN = r"^[^A-Z]*R\b(?=.*[A-Z0-9])|(?<=,) *R\.? *(?=,|$)"
_LABELLED_PART_PATTERN = rf"\b({'|'.join(ADDRESS_PART_LABELS)}) ([0-9]+|[A-Z])\b"
# E means "and" only between two words of a name.
_CONJUNCTION_PATTERN = (
    rf"(?<!\b(?:{'|'.join(STREET_TYPES)})) E (?!(?:{'|'.join(STREET_TYPES)})\b)"
)
_TRAILING_NUMBER_PATTERN = r"^(\S+ .*[A-Z]) ([0-9]{1,6})(?: [A-Z])?$"

_COORDINATE_COLUMNS = ("lat", "lon")
_ROUTE_KEY = ("town", "street", "scale")


def parse_addresses(df: DataFrame) -> DataFrame:
    """Add ``town``, ``street``, ``scale`` (``number`` or ``kilometre``) and ``position`` (null if missing).

    A bare trailing number may be part of the street name or a house number. Such an address produces a second row,
    with ``reading`` 2, that treats it as the house number.
    """
    tokens_expr = f"regexp_extract_all(regexp_replace(name, {literal(_STREET_ABBREVIATION_PATTERN)}, ' RUA '), '[A-Z]+|[0-9]+', 0)"
    expanded_expr = f"coalesce(map({literals(item for pair in ABBREVIATIONS.items() for item in pair)})[word], word)"
    name_expr = f"array_join(transform({tokens_expr}, word -> {expanded_expr}), ' ')"
    name_expr = f"regexp_replace(regexp_replace({name_expr}, {literal(_LABELLED_PART_PATTERN)}, '$1=$2'), {literal(_CONJUNCTION_PATTERN)}, ' ')"
    name_and_number = [
        f"nullif(regexp_extract(name, {literal(_TRAILING_NUMBER_PATTERN)}, {group}), '')"
        for group in (1, 2)
    ]
    candidates_expr = unpivot_records(
        [
            {"reading": 1, "wording": "name", "position": "stated"},
            {
                "reading": 2,
                "wording": name_and_number[0],
                "position": f"if(stated IS NULL, double({name_and_number[1]}), NULL)",
            },
        ]
    )
    street_expr = (
        f"filter(split(wording, ' '), word -> word NOT IN ({literals(STOP_WORDS)}))"
    )
    kilometre_expr = f"nullif(replace(regexp_extract(plain, {literal(_KILOMETRE_PATTERN)}, 1), ',', '.'), '')"
    return (
        df.selectExpr(
            "*", f"translate({upper_without_accents('endereco')}, 'º°ª', '') AS plain"
        )
        .selectExpr(
            "*",
            f"round(double({kilometre_expr}), 2) AS kilometre",
            f"regexp_replace(plain, {literal(f'{_KILOMETRE_PATTERN}|{_NO_NUMBER_PATTERN}')}, ' ') AS rest",
        )
        .selectExpr(
            "*",
            f"double(nullif(regexp_extract(rest, {literal(_HOUSE_NUMBER_PATTERN)}, 1), '')) AS house",
            f"regexp_replace(rest, {literal(_HOUSE_NUMBER_PATTERN)}, ' ') AS name",
        )
        .selectExpr(
            *df.columns,
            "kilometre",
            "coalesce(kilometre, house) AS stated",
            f"{name_expr} AS name",
        )
        .selectExpr("*", candidates_expr)
        .filter("reading = 1 OR position IS NOT NULL")
        .selectExpr(
            *df.columns,
            "reading",
            TOWN_KEY_EXPR,
            f"array_join(sort_array({street_expr}), ' ') AS street",
            "if(kilometre IS NULL, 'number', 'kilometre') AS scale",
            "position",
        )
    )


def resolve_free_form(geocoded: DataFrame, places: DataFrame) -> DataFrame:
    """Return one row per unmatched school, with its coordinates and the geocoding ``method`` used.

    ``address``: the street and position match exactly. ``interpolated``: known positions lie on both sides.
    ``nearest``: they lie on one side only, and the closest is used. ``street``: the street's centroid is used.
    ``none``: the town has no such street, and the coordinates are null.
    """
    unmatched = parse_addresses(geocoded.filter("place_id IS NULL"))
    requests = checkpoint(
        unmatched.selectExpr(
            "co_entidade", "endereco", "reading", *_ROUTE_KEY, "position"
        )
    )
    # Exclude (0, 0), which marks a failed measurement and would distort the interpolation.
    parsed_places = parse_addresses(places.filter("lat != 0 OR lon != 0")).filter(
        "reading = 1"
    )
    reference_points = checkpoint(
        parsed_places.groupBy(*_ROUTE_KEY, "position").agg(
            *exprs(
                *(f"min_by({axis}, place_id) AS {axis}" for axis in _COORDINATE_COLUMNS)
            )
        )
    ).filter("town IS NOT NULL AND street != ''")
    centroid_expr = "if(count(lat) > 0, struct('street' AS method, avg(lat) AS lat, avg(lon) AS lon), NULL) AS centre"
    joined = join_aggregated_lookup(
        requests,
        _interpolate_along_routes(requests, reference_points),
        [*_ROUTE_KEY, "position"],
        ["min(along) AS along"],
        "co_entidade",
    )
    joined = join_aggregated_lookup(
        checkpoint(joined),
        reference_points,
        ["town", "street"],
        [centroid_expr],
        "co_entidade",
    )
    candidates = joined.selectExpr(
        "co_entidade", "endereco", "reading", "coalesce(along, centre) AS best"
    )
    return first_per_key(
        candidates, ["co_entidade"], ["best IS NULL", "reading"]
    ).selectExpr(
        "co_entidade",
        "endereco",
        "coalesce(best.method, 'none') AS method",
        "best.lat",
        "best.lon",
    )


def _interpolate_along_routes(
    requests: DataFrame, reference_points: DataFrame
) -> DataFrame:
    """Estimate the coordinates (``along``) of every position on a street that has reference points."""
    positions = (
        reference_points.unionByName(
            requests.selectExpr(*_ROUTE_KEY, "position"), allowMissingColumns=True
        )
        .filter("position IS NOT NULL")
        .groupBy(*_ROUTE_KEY, "position")
        .agg(*exprs(*(f"max({axis}) AS {axis}" for axis in _COORDINATE_COLUMNS)))
        .selectExpr("*", "if(lat IS NULL, NULL, struct(position, lat, lon)) AS point")
    )
    # Positions are deduplicated and have at most six digits, so a window partition has at most a million rows.
    previous_expr, next_expr = (
        f"last(point, true) OVER (PARTITION BY {listed(_ROUTE_KEY)} ORDER BY position {direction} ROWS UNBOUNDED PRECEDING)"
        for direction in ("ASC", "DESC")
    )
    fraction_expr = "(position - below.position) / (above.position - below.position)"
    interpolated_coords = listed(
        f"below.{axis} + {fraction_expr} * (above.{axis} - below.{axis}) AS {axis}"
        for axis in _COORDINATE_COLUMNS
    )
    nearest_coords = listed(
        f"coalesce(below, above).{axis} AS {axis}" for axis in _COORDINATE_COLUMNS
    )
    location_expr = f"""CASE
        WHEN point IS NOT NULL THEN struct('address' AS method, lat, lon)
        WHEN below IS NOT NULL AND above IS NOT NULL THEN struct('interpolated' AS method, {interpolated_coords})
        WHEN coalesce(below, above) IS NOT NULL THEN struct('nearest' AS method, {nearest_coords})
    END"""
    return positions.selectExpr(
        "*", f"{previous_expr} AS below", f"{next_expr} AS above"
    ).selectExpr(*_ROUTE_KEY, "position", f"{location_expr} AS along")
