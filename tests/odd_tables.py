"""Small source tables of edge-case rows. All names, addresses and malformed values are synthetic."""

import random
from datetime import datetime, timedelta

from censario.population.calendar import CALENDAR, get_count_columns
from censario.schools.dictionary import REGISTER_ORDINALS, REGISTER_VARIABLES
from censario.sources.tables import SCHEMAS
from tests.support import bbox, line_wkb, multipolygon_wkb, polygon_wkb, square

LISTED_CODES = [
    state * 100_000 + number
    for state in (7, 33, 120)
    for number in (1, 2, 3, 40, 500, 6000, 99_998, 99_999)
]
CODES = [*LISTED_CODES, 3_300_007, 4_400_001, 55]
NAMES = ["Vila Nova", "Água Boa", "agua boa", "Zé D'Areia", "Órion", "𝒜ldeia", "Ｆim"]

_COUNTS = [None, None, 0, 0, -3, 1, 2, 16, 247, 2000, 19_999, 20_000, 1_234_567]
_AGE_LABELS = [f"{age} a {age + 4} anos" for age in range(0, 100, 5)] + [
    *(
        "100 anos ou mais",
        "80 anos ou mais",
        "70 anos ou mais",
        "Total",
        "total",
        "Idade ignorada",
        "Idade ignorada",
    ),
    *(
        " 5 a 9 anos",
        "5\u00a0a 9 anos",
        "10 A 14 ANOS",
        "0-4",
        "Menos de 1 ano",
        "",
        "-5",
        "7",
    ),
]
_RAW_COUNT_STRINGS = [
    None,
    "",
    "-",
    "...",
    "X",
    "NA",
    "1.2O4",
    " 7",
    "7\n",
    "+7",
    "1e3",
    "1234567890123",
    "007",
    "0",
    "-5",
]
_STREETS = [
    "RUA A",
    "Rua  Á",
    "RUA B",
    "RUA 1º DE MAIO",
    "AV. SNOB",
    "PRAÇA DA SÉ",
    "PRACA DA SE",
    "---",
    "",
    None,
]
_HOUSE_NUMBERS = [None, "", "S/N", "S/Nº", "s/n", "10", "Nº 10", "1"]
_CITIES = [
    ("Água Boa", "Norte"),
    ("AGUA BOA", "Norte"),
    ("Vila Nova", "Sul"),
    ("Vila", "Nova Sul"),
]
_POSTCODES = [None, "", "01000000", "28000000"]
_DENSITIES = [
    None,
    float("nan"),
    float("inf"),
    -1.0,
    0.0,
    0.0,
    1.0,
    4.99,
    25.0,
    25.0,
    30.5,
    99.0,
    150.0,
    400.0,
]


def _random_timestamp(rng):
    return datetime(2024, 1, 7, 23, 59, 59) + timedelta(
        days=rng.choice([0, 1, 7, 60]), seconds=rng.choice([0, 1])
    )


def _with_duplicates(rng, rows):
    rows = rows + rng.choices(rows, k=len(rows) // 10)
    rng.shuffle(rows)
    return rows


def _generate_territory(rng):
    """Yield territory rows with cyclic origins and regions that span states, have multiple names and reuse state codes."""
    for code in LISTED_CODES:
        row = {
            column: rng.choice(NAMES)
            for column, dtype in SCHEMAS["territory"].items()
            if dtype == "string"
        }
        yield row | {
            "munic_co": code,
            "munic_co5": code % 100_000,
            "uf_co": code // 100_000,
            **{
                level: rng.choice([7, 33, 701])
                for level in ("inter_co", "imed_co", "micro_co")
            },
            "meso_co": rng.choice([7, 7, 7, 33, 33, 701, 702, code]),
            "meso_no": rng.choice(["Litoral Sul", "litoral", " Litoral", "Serra"]),
            "origin1_co": rng.choice([None, None, code, rng.choice(CODES)]),
            "origin2_co": rng.choice([None, None, None, rng.choice(CODES)]),
        }


def _generate_census(rng, years):
    units = [(1, "BR"), (2, "BR"), (7, "UF"), (33, "UF"), (98, "UF")]
    units += [
        (code, rng.choice(["MU"] * 15 + ["mu", "UF"]))
        for code in CODES
        if rng.random() < 0.9
    ]
    for code, level in units:
        counts = {column: rng.choice(_COUNTS) for column in get_count_columns(years)}
        yield {
            "ut_co": code,
            "ut_level": level,
            "ut_no": f"\u00a0 {rng.choice(NAMES)}\t",
            **counts,
        }


def _age_counts(rng):
    name_variants = [
        None,
        *NAMES,
        *(name.upper() for name in NAMES),
        " Vila Nova\u2003",
        "A\u0301gua Boa",
        "ORION",
    ]
    for code in CODES[1:]:
        for year in rng.sample([1960, *CALENDAR.years, 2030], 7):
            for sex in rng.choice(
                [["Homens", "Mulheres"]] * 5 + [["Homens"], ["Mulheres", "homens"]]
            ):
                for label in rng.choice(
                    [rng.sample(_AGE_LABELS, 14)] * 4 + [["Idade ignorada"], ["Total"]]
                ):
                    yield {
                        "munic_co": code,
                        "munic_no": rng.choice(name_variants),
                        "district_co": rng.choice([1, 2]),
                        "grid": label,
                        "ano": year,
                        "sex": sex,
                        "pop": rng.choice(
                            [rng.choice(_RAW_COUNT_STRINGS), str(rng.randrange(500))]
                        ),
                        "extracted_at": _random_timestamp(rng),
                    }


def _generate_revisions(rng):
    for revision_id in rng.sample(range(1, 1000), 400):
        yield {
            "revision_id": revision_id,
            "munic_co": rng.choice(CODES[::2]),
            "ano": rng.choice([1970, 2010, 2022, 2021]),
            "sit": rng.choice(["total", "total", "urb", "rur", "Total"]),
            "pop": rng.choice(_COUNTS),
            "withdrawn": rng.random() < 0.2,
            "issued_at": _random_timestamp(rng),
        }


def _generate_schools(rng):
    for school_id in rng.sample(range(1, 10**12), 150):
        for year in rng.sample([2017, 2018, 2019, 2020, 2021], 4):
            city, state = rng.choice([*_CITIES, ("Longe", "Sul")])
            row = {
                column: rng.choice(
                    [None, 0, 1, 1, 2, 9, -1, 88888, 2**31 - 1]
                    if dtype == "int"
                    else NAMES
                )
                for column, dtype in SCHEMAS["schools"].items()
            }
            yield row | {
                "co_entidade": school_id,
                "nu_ano_censo": year,
                "tp_situacao_funcionamento": rng.choice([1, 1, 1, 1, 1, 2, 4, None]),
                "no_entidade": rng.choice(["ESCOLA A"] * 5 + ["ESCOLA B"]),
                **{
                    column: rng.choice([7, 33])
                    for column in ("co_uf", "co_mesorregiao", "co_microrregiao")
                },
                "co_municipio": rng.choice(CODES[3:]),
                "no_municipio": city,
                "no_uf": state,
                "ds_endereco": rng.choice(
                    [_STREETS[school_id % len(_STREETS)]] * 3 + [rng.choice(_STREETS)]
                ),
                "nu_endereco": _HOUSE_NUMBERS[school_id // 10 % len(_HOUSE_NUMBERS)],
                "ds_complemento": rng.choice([None, "", ' "A"; B,\r\n\\C ', "NA"]),
                "no_bairro": rng.choice([None, ""]),
                "co_cep": _POSTCODES[school_id // 100 % len(_POSTCODES)],
            }


def _generate_data_dictionary(rng):
    categories = [
        None,
        "0 - Não\n1 - Sim",
        " 1 - Um - só \r\n01 - Outro\r\n2 - \r\nEm branco",
        "9- x\n-1 - y",
        "",
    ]
    entries = list(zip(REGISTER_ORDINALS, REGISTER_VARIABLES, strict=True))
    entries += [(None, None), (900, "In_Agua"), (901, "absent")]
    for sheet_row, (ordinal, name) in zip(
        rng.sample(range(1000), len(entries)), entries, strict=True
    ):
        yield {
            "sheet_row": sheet_row,
            "var_no": ordinal,
            "var_name": name and name.swapcase(),
            "descricao": rng.choice([None, f"Quesito {ordinal}"]),
            "tipo": rng.choice([None, "Num"]),
            "categorias": rng.choice(categories),
        }


def _generate_gazetteer(rng):
    for place_id in rng.sample(range(1, 10_000), 260):
        street, (city, state) = rng.choice(_STREETS), rng.choice(
            [*_CITIES, (None, "Sul")]
        )
        yield {
            "place_id": place_id,
            "street": street
            and street.replace("º", "")
            + rng.choice(["", "", ", ", ", 10", ", 1", "XY", "ÃÃÃ"]),
            "city": city,
            "state_name": state,
            "country": rng.choice(["Brazil"] * 8 + [None, "Brasil"]),
            "postalcode": rng.choice(_POSTCODES[:3]),
            "lat": rng.choice(
                [rng.randrange(-40, 40) / 1024] * 8 + [None, float("nan")]
            ),
            "lon": rng.choice(
                [rng.randrange(-40, 40) / 1024] * 8 + [179.5, float("inf")]
            ),
        }


def _generate_feature(rng, fid, wkb, points):
    """Build a feature row whose geometry and bounding box may each be null independently."""
    xs, ys = zip(*points, strict=True)
    bounds = bbox(min(xs), min(ys), max(xs), max(ys))
    bounds = rng.choice([bounds] * 12 + [None, bounds | {"ymax": None}])
    return {
        "fid": fid,
        "srid": 4674,
        "wkb": rng.choice([wkb] * 12 + [None]),
        "bbox": bounds,
    }


def _generate_grid(rng):
    """Yield grid cells, many of them duplicated, around (0, 0) to cover positive and negative tile indices."""
    for fid in range(1, 700):
        ring = square(
            rng.randrange(-12, 12) / 300, rng.randrange(-12, 12) / 300, 1 / 300
        )
        yield _generate_feature(rng, fid, polygon_wkb(ring), ring) | {
            "density": rng.choice(_DENSITIES)
        }


def _generate_roads(rng):
    for fid in range(1, 160):
        x = rng.randrange(-9, 3) / 64
        y = rng.randrange(-9, 3) / 64
        end = rng.choice(
            [(x + 1 / 64, y), (x, y + 1 / 64), (-x, y), (x, y), (x + 40, y + 9)]
        )
        points = [(x, y), *[(x + 1 / 200, y)] * rng.randrange(3), end]
        highway = rng.choice(
            ["primary", "residential", "Trunk", "trunk_link", None] * 5 + ["trunk"]
        )
        yield _generate_feature(rng, fid, line_wkb(points), points) | {
            "highway": highway
        }


def _generate_boundaries(rng):
    """Yield overlapping boundaries, including polygons with holes and multipolygons with distant parts."""
    for fid in range(1, 45):
        x = rng.randrange(-6, 5) / 128
        y = rng.randrange(-6, 5) / 128
        ring = square(x, y, 1 / 64)
        hole = square(x + 1 / 256, y + 1 / 256, 1 / 128)
        distant_ring = square(x + 20, y, 1)
        wkb, points = rng.choice(
            [
                (polygon_wkb(ring), ring),
                (polygon_wkb(ring[:3]), ring),
                (polygon_wkb(ring, hole), ring),
            ]
            * 3
            + [
                (
                    multipolygon_wkb(
                        polygon_wkb(ring, hole), polygon_wkb(distant_ring)
                    ),
                    ring + distant_ring,
                )
            ]
        )
        code = rng.choice(CODES)
        raw_code = rng.choice(
            [f"{code}"] * 8 + [f" {code} ", f"\t{code}", f"{code}.0", "LAGOA", "", None]
        )
        yield _generate_feature(rng, fid, wkb, points) | {"muni_code7": raw_code}


def make_edge_case_tables(seed):
    """Generate rows for every source table except the file archive."""
    rng = random.Random(seed)
    return {
        "territory": list(_generate_territory(rng)),
        "census_history": list(_generate_census(rng, CALENDAR.history_years)),
        "census_latest": list(_generate_census(rng, [CALENDAR.latest_year])),
        "age_counts": _with_duplicates(rng, list(_age_counts(rng))),
        "count_revisions": _with_duplicates(rng, list(_generate_revisions(rng))),
        "schools": _with_duplicates(rng, list(_generate_schools(rng))),
        "school_dictionary": list(_generate_data_dictionary(rng)),
        "gazetteer": list(_generate_gazetteer(rng)),
        "density_grid": list(_generate_grid(rng)),
        "roads": list(_generate_roads(rng)),
        "boundaries": list(_generate_boundaries(rng)),
    }
