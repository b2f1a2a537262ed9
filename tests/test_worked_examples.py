"""Tests for domain rules on small inputs with hand-computed expected results. Names are fictional."""

import math

import pytest

from censario.ages import cohorts, indicators, structure
from censario.ages.bands import BAND_NUMBERS, SEXES
from censario.maps.layers import features_in_view
from censario.population.calendar import Calendar
from censario.population.growth import interpolate_annual_population, intercensal_growth
from censario.population.panel import reconcile_state_totals
from censario.schools.geocoding import geocode_schools
from censario.schools.register import (
    AIR_CONDITIONED_ROOMS,
    DEVICES,
    ROOMS,
    compute_facility_indicators,
)
from tests.support import assert_rows, bbox, make_df, collect_sorted_rows, source

AGE_STRUCTURE_SCHEMA = (
    "meso_co bigint, ano int, sex string, band string, band_no int, pop double"
)
ACTIVE_SCHOOL = {"nu_ano_censo": 2021, "tp_situacao_funcionamento": 1}


def _age_counts(spark, *municipalities):
    rows = [
        {"munic_co": code, "ano": 2010, "sex": "Homens", "grid": label, "pop": str(pop)}
        for code, counts in enumerate(municipalities, start=1)
        for label, pop in counts.items()
    ]
    return source(spark, "age_counts", rows)


def test_state_total_includes_municipalities_with_same_name_as_state(spark):
    units = [
        (33, "UF", 999),
        (3300001, "MU", 10),
        (3300002, "MU", 20),
        (3400001, "MU", 5),
    ]
    rows = [
        {"ut_co": code, "ut_level": level, "ut_no": "Rio", "total1970": total}
        for code, level, total in units
    ]
    reconciled_df = reconcile_state_totals(
        source(spark, "census_history", rows)
    ).filter("ano = 1970 AND sit != 'rur'")
    assert_rows(
        reconciled_df,
        [(33, 1970, "total", 999, 30, 969), (33, 1970, "urb", None, 0, None)],
    )


def test_growth_and_interpolation_do_not_span_missing_census(spark):
    calendar = Calendar.from_text(["1-7-2000", "1-7-2002", "1-7-2004"])
    schema = "ut_level string, ut_co bigint, ut string, total2000 bigint, total2002 bigint, total2004 bigint"
    counts_df = make_df(
        spark, schema, [("MU", 1, "A", 100, None, 400), ("MU", 2, "B", 100, 400, 0)]
    )
    rates_df = intercensal_growth(counts_df, calendar).select(
        "ut_co", "ano_from", "rate"
    )
    assert_rows(
        rates_df,
        [(1, 2000, None), (1, 2002, None), (2, 2000, math.log(2)), (2, 2002, None)],
    )
    assert_rows(
        interpolate_annual_population(counts_df, calendar).select(
            "ut_co", "ano", "pop"
        ),
        [(2, 2001, 200), (2, 2002, 400)],
    )


def test_unknown_ages_are_redistributed_proportionally(spark):
    counts_df = _age_counts(
        spark,
        {
            "5 a 9 anos": 30,
            "80 a 84 anos": 9,
            "100 anos ou mais": 1,
            "Idade ignorada": 2,
            "Total": 42,
        },
        {"5 a 9 anos": 0, "Idade ignorada": 4},
        {"5 a 9 anos": 30},
    )
    redistributed_df = structure.redistribute_unknown_ages(
        structure.top_code_counts(counts_df)
    ).select("munic_co", "band", "pop")
    assert_rows(
        redistributed_df,
        [(1, "5-9", 31.5), (1, "80+", 10.5), (2, "5-9", 0), (3, "5-9", 30)],
    )


def test_pyramid_shares_are_negative_for_men(spark):
    age_structure_df = make_df(
        spark,
        AGE_STRUCTURE_SCHEMA,
        [(1, 2010, "Homens", "0-4", 1, 40), (1, 2010, "Mulheres", None, None, 60)],
    )
    assert_rows(
        structure.pyramid_shares(age_structure_df).select("sex", "share"),
        [("Homens", -0.4), ("Mulheres", 0.6)],
    )


def test_age_quartiles_within_band_at_boundary_and_in_open_ended_band(spark):
    counts_df = _age_counts(
        spark, {"0 a 4 anos": 50, "20 a 24 anos": -5, "85 a 89 anos": 50}
    )
    assert_rows(
        indicators.compute_age_quartiles(structure.tally_ages(counts_df)),
        [(1, 2010, 100, 2.5, 5, 80)],
    )


def test_stationary_population_has_constant_projection_and_zero_net_migration(spark):
    rows = [
        (region, year, sex, None, band, region * (100 - band))
        for region in (1, 2)
        for year in (2000, 2010, 2022)
        for sex in SEXES
        for band in BAND_NUMBERS
    ]
    projected = collect_sorted_rows(
        cohorts.project_population(make_df(spark, AGE_STRUCTURE_SCHEMA, rows))
    )
    assert len(projected) == 2 * 3 * 34
    assert [pop for *_, pop in projected] == pytest.approx(
        [row[0] * (100 - row[3]) for row in projected]
    )
    assert_rows(
        cohorts.estimate_net_migration(
            make_df(spark, AGE_STRUCTURE_SCHEMA, rows)
        ).select("net_migrants"),
        [(0,)] * 60,
    )


def test_device_total_treats_sentinel_as_zero_and_propagates_nulls(spark):
    columns = ("co_entidade", AIR_CONDITIONED_ROOMS, ROOMS, *DEVICES)
    records = [
        ACTIVE_SCHOOL | dict(zip(columns, row, strict=True))
        for row in [(1, 3, 4, 88888, 2, 3), (2, 0, 0, None, 2, 3)]
    ]
    result_df = compute_facility_indicators(source(spark, "schools", records * 2))
    assert_rows(result_df, [(1, 2021, 75, None, 5), (2, 2021, None, None, None)])


def test_geocoding_returns_exactly_one_row_per_school(spark):
    school = ACTIVE_SCHOOL | {
        "no_municipio": "Vila",
        "no_uf": "Sul",
        "ds_endereco": "RUA A",
        "nu_endereco": "S/N",
    }
    place = {
        "street": "RUA A, ",
        "city": "Vila",
        "state_name": "Sul",
        "country": "Brazil",
        "lon": 0.5,
    }
    records = [
        school | {"co_entidade": 1},
        school | {"co_entidade": 2},
        school | {"co_entidade": 3, "co_cep": "1"},
    ]
    places = [
        place | {"place_id": place_id, "lat": lat}
        for place_id, lat in [(7, None), (8, -8.0), (9, -9.0)]
    ]
    result_df = geocode_schools(
        source(spark, "schools", records), source(spark, "gazetteer", places)
    )
    assert_rows(
        result_df.select("co_entidade", "place_id", "lat"),
        [(1, 8, -8), (2, 8, -8), (3, None, None)],
    )


def test_features_in_view_includes_features_touching_extent_boundary(spark):
    boxes = [bbox(1, 1, 2, 2), bbox(0, 0, 1, 1), bbox(1.001, 0, 2, 1), None]
    roads_df = source(
        spark, "roads", [{"fid": fid, "bbox": box} for fid, box in enumerate(boxes)]
    )
    extent_df = make_df(
        spark,
        "meso_co bigint, xmin double, ymin double, xmax double, ymax double",
        [(1, 0, 0, 1, 1)],
    )
    assert_rows(
        features_in_view(roads_df, extent_df).select("fid", "wholly_inside"),
        [(0, False), (1, True)],
    )
