"""Tests for free-form geocoding. All addresses and coordinates are synthetic."""

import random

from censario.plans import schools
from censario.schools.free_form import resolve_free_form
from tests import brute_force
from tests.support import assert_rows, make_df, collect_sorted_rows

KNOWN_ADDRESSES = [
    ("AVENIDA DOUTOR JOÃO DA SILVA, 100", -20.0, -40.0),
    ("Av. Dr. Joao Silva, 200", -21.0, -42.0),
    ("AVENIDA DOUTOR JOÃO DA SILVA, 150", 0.0, 0.0),
    ("RODOVIA BR 101, KM 10", -10.0, -30.0),
    ("RODOVIA BR 101, KM 20", -11.0, -30.0),
    ("RODOVIA BR 101, 15", -50.0, -60.0),
    ("RUA 1 DE MAIO, ", -5.0, -6.0),
    ("RUA R, 10", -1.0, -1.0),
    ("RUA E, 10", -2.0, -2.0),
    ("QUADRA 2 LOTE 1", -3.0, -3.0),
    ("RUA DAS FLORES, 120", -4.0, -4.0),
    ("RUA SOL E MAR, 3", -7.0, -7.0),
]
ADDRESS_CASES = [
    ("av dr joão silva, Nº 100", "address", -20.0, -40.0),
    ("JOÃO DA SILVA, DOUTOR, AVENIDA, 200B", "address", -21.0, -42.0),
    ("100, AVENIDA DOUTOR JOAO DA SILVA", "address", -20.0, -40.0),
    ("AVENIDA DOUTOR JOAO DA SILVA, 125", "interpolated", -20.25, -40.5),
    ("AVENIDA DOUTOR JOAO DA SILVA, 900", "nearest", -21.0, -42.0),
    ("AVENIDA DOUTOR JOAO DA SILVA, s/n", "street", -20.5, -41.0),
    ("ROD. BR-101 km 12,5", "interpolated", -10.25, -30.0),
    ("R. 1º DE MAIO, 7", "street", -5.0, -6.0),
    ("RUA 2 DE MAIO, 7", "none", None, None),
    ("RUA DOUTOR JOAO DA SILVA, 100", "none", None, None),
    ("rua e, 10", "address", -2.0, -2.0),
    ("R. R, 10", "address", -1.0, -1.0),
    ("QUADRA 1 LOTE 2", "none", None, None),
    ("LT. 1 QD. 2", "street", -3.0, -3.0),
    ("RUA DAS FLORES 120", "address", -4.0, -4.0),
    ("RUA MAR SOL, 3", "address", -7.0, -7.0),
    ("RUA FLORES FLORES, 120", "none", None, None),
    ("", "none", None, None),
    (None, "none", None, None),
]


def _resolve(spark, addresses, known_addresses):
    municipality_ddl = "no_municipio string, no_uf string"
    school_rows = [
        (i, address, "SÃO TOMÉ", "Norte", None) for i, address in enumerate(addresses)
    ]
    gazetteer_rows = [
        (i, *place, "Sao Tome", "NORTE") for i, place in enumerate(known_addresses)
    ]
    gazetteer_rows.append((-1, "RUA 2 DE MAIO, 7", 1.0, 1.0, "Outra", "Norte"))
    return resolve_free_form(
        make_df(
            spark,
            f"co_entidade bigint, endereco string, {municipality_ddl}, place_id bigint",
            school_rows,
        ),
        make_df(
            spark,
            f"place_id bigint, endereco string, lat double, lon double, {municipality_ddl}",
            gazetteer_rows,
        ),
    )


def test_resolves_address_format_variants(spark):
    result_df = _resolve(
        spark, [address for address, *_ in ADDRESS_CASES], KNOWN_ADDRESSES
    )
    assert_rows(result_df, [(i, *row) for i, row in enumerate(ADDRESS_CASES)])


def test_held_out_addresses_are_geocoded_within_15_metres(spark):
    rng = random.Random(5)
    houses = [
        (
            street,
            number,
            -20 - street / 100 + rng.gauss(0, 2e-5),
            -40 + number / 100_000,
        )
        for street in range(30)
        for number in (0, 1000, *rng.sample(range(1, 1000), 18))
    ]
    held_out = [house for i, house in enumerate(houses) if i % 20 >= 15]
    known_addresses = [
        (f"TRAVESSA {s} DO SOL, {n}", lat, lon)
        for s, n, lat, lon in houses
        if (s, n, lat, lon) not in held_out
    ]
    geocoded_rows = collect_sorted_rows(
        _resolve(
            spark,
            [f"Tv. Sol {street}, nº {number}" for street, number, *_ in held_out],
            known_addresses,
        )
    )
    pairs = zip(geocoded_rows, held_out, strict=True)
    errors = [
        brute_force.haversine_distance(row[4], row[3], lon, lat)
        for row, (*_, lat, lon) in pairs
    ]
    assert max(errors) < 15


def test_returns_one_row_per_school_without_exact_match(spark, any_dir):
    unmatched_df = (
        schools.geocode_addresses(spark, any_dir)
        .filter("place_id IS NULL")
        .select("co_entidade", "endereco")
    )
    geocoded_rows = collect_sorted_rows(schools.geocode_free_form(spark, any_dir))
    assert [row[:2] for row in geocoded_rows] == collect_sorted_rows(unmatched_df)
    assert all(
        (method == "none") == (lat is None) for _, _, method, lat, _ in geocoded_rows
    )
    assert any(method != "none" for _, _, method, _, _ in geocoded_rows)
