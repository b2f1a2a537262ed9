"""Tests for indicators and audits on synthetic inputs with hand-computed expected results."""

from censario.ages import cohorts, estimates, indicators, structure
from censario.ages.bands import BAND_NUMBERS, MEN, SEXES, WOMEN
from censario.maps.density import build_overviews
from censario.plans.schools import geocode_fallback
from censario.population.calendar import Calendar
from censario.population.growth import compute_absolute_change
from censario.quality.counts import audit_counts, reconcile_age_totals
from censario.quality.keys import unmatched_codes
from censario.schools.geocoding import build_lookup_requests
from censario.schools.register import (
    ACCESSIBLE_ROOMS,
    AIR_CONDITIONED_ROOMS,
    DEVICES,
    ROOMS,
    build_status_history,
)
from censario.schools.summaries import compute_school_coverage, summarise_facilities
from tests.support import assert_rows, bbox, make_df, source, write_sources

AGE_STRUCTURE_SCHEMA = "meso_co bigint, ano int, sex string, band_no int, pop double"
SCHOOL_DEFAULTS = {
    "nu_ano_censo": 2021,
    "tp_situacao_funcionamento": 1,
    "co_municipio": 1,
    "tp_dependencia": 3,
}


def _age_counts(spark, rows):
    records = [
        {"munic_co": code, "ano": 2022, "sex": MEN, "grid": label, "pop": str(pop)}
        for code, label, pop in rows
    ]
    return source(spark, "age_counts", records)


def _make_census_dfs(spark, latest_rows):
    columns = ("ut_co", "total2022", "urb2022", "rur2022")
    records = [
        dict(zip(columns, row, strict=True), ut_level="MU") for row in latest_rows
    ]
    return source(spark, "census_history", []), source(spark, "census_latest", records)


def _make_growing_and_shrinking_regions(spark):
    pyramids = {
        (1, 2000): [100] * 17,
        (1, 2010): [120] * 17,
        (1, 2022): [140] * 2 + [200] * 15,
        (2, 2000): [100] * 17,
        (2, 2010): [60] * 17,
    }
    rows = [
        (*key, sex, band, pyramids[key][band - 1])
        for key in pyramids
        for sex in SEXES
        for band in BAND_NUMBERS
    ]
    return make_df(spark, AGE_STRUCTURE_SCHEMA, rows)


def test_net_migration_is_observed_population_minus_expected_survivors(spark):
    result_df = cohorts.estimate_net_migration(
        _make_growing_and_shrinking_regions(spark)
    )
    # The overall survival ratio is 180/200, or 180/600 for the three bands that age into the open-ended band.
    expected = [
        (region, sex, band, 300 if band == 17 else 100, observed, 90, migrants)
        for region, observed, migrants in [(1, 120, 30), (2, 60, -30)]
        for sex in SEXES
        for band in range(3, 18)
    ]
    assert_rows(result_df, expected)


def test_projection_applies_cohort_change_and_child_woman_ratios(spark):
    result_df = cohorts.project_population(
        _make_growing_and_shrinking_regions(spark), steps=2
    )
    # Cohorts grow by 20%, and each of the two youngest bands equals 10% of the women aged 15 to 49.
    pyramids = {
        2032: [160.8] * 2 + [168] * 2 + [240] * 13,
        2042: [174.816] * 2 + [192.96] * 2 + [201.6] * 2 + [288] * 11,
    }
    rows = [
        (year, band, pop)
        for year, pops in pyramids.items()
        for band, pop in enumerate(pops, start=1)
    ]
    assert_rows(
        result_df,
        [(1, year, sex, band, pop) for year, band, pop in rows for sex in SEXES],
    )


def test_dependency_ratios_use_working_age_15_to_64(spark):
    rows = [
        (MEN, 3, 30),
        (WOMEN, 4, 45),
        (MEN, 13, 55),
        (WOMEN, 14, 5),
        (MEN, None, 999),
    ]
    result_df = indicators.compute_dependency_ratios(
        make_df(spark, AGE_STRUCTURE_SCHEMA, [(1, 2010, *row) for row in rows])
    )
    assert_rows(result_df, [(1, 2010, 30, 100, 5, 35, 100 / 6, 170)])


def test_absolute_change_is_signed_and_covers_all_census_pairs(spark):
    calendar = Calendar.from_text(["1-7-2000", "1-7-2002", "1-7-2004"])
    counts_schema = ", ".join(
        f"{sit}{year} bigint"
        for year in calendar.years
        for sit in ("total", "urb", "rur")
    )
    unit_df = make_df(
        spark,
        f"ut_level string, ut_co bigint, {counts_schema}",
        [("MU", 1, 50, 10, 40, 70, None, 30, 65, 60, 5)],
    )
    result_df = compute_absolute_change(unit_df, calendar).select(
        "ano_from", "ano_to", "total_change", "urb_change", "rur_change"
    )
    assert_rows(
        result_df,
        [
            (2000, 2002, 20, None, -10),
            (2000, 2004, 15, 50, -35),
            (2002, 2004, -5, None, -25),
        ],
    )


def test_facility_ratios_exclude_schools_missing_numerator_or_denominator(spark):
    columns = (
        "co_entidade",
        ROOMS,
        AIR_CONDITIONED_ROOMS,
        ACCESSIBLE_ROOMS,
        "qt_mat_bas",
        *DEVICES,
    )
    rows = [
        (1, 10, 5, None, 100, 1, 2, 2),
        (2, 30, 3, 12, 50, 0, 0, 0),
        (3, None, 4, 1, 70, None, 1, 1),
    ]
    records = [SCHOOL_DEFAULTS | dict(zip(columns, row, strict=True)) for row in rows]
    closed_school = records[0] | {"co_entidade": 4, "tp_situacao_funcionamento": 2}
    assert_rows(
        summarise_facilities(source(spark, "schools", [*records, closed_school])),
        [(1, 2021, 3, 3, 20, 40, 1, 30)],
    )


def test_school_coverage_divides_enrollment_by_population_under_20(spark):
    age_counts_df = _age_counts(
        spark,
        [(1, "0 a 4 anos", 100), (1, "15 a 19 anos", 300), (1, "20 a 24 anos", 500)],
    )
    records = [
        {"co_entidade": 1, "qt_mat_inf": 20, "qt_mat_fund": 100},
        {"co_entidade": 2, "qt_mat_med": 80},
    ]
    result_df = compute_school_coverage(
        source(spark, "schools", [SCHOOL_DEFAULTS | record for record in records]),
        structure.tally_ages(age_counts_df),
        source(spark, "territory", [{"munic_co": 1}, {"munic_co": 2}]),
    )
    assert_rows(result_df, [(1, 400, 2, 200, 0.5, 5), (2, None, 0, 0, None, None)])


def test_audit_reports_first_issue_per_record(spark):
    invalid_rows = [
        (1, 5, 9, -4),
        (2, None, 3, 2),
        (3, 0, 1, 0),
        (4, 5, None, None),
        (5, 5, 3, 3),
    ]
    valid_rows = [(6, 5, 3, 2), (7, 5, 5, None), (8, None, None, None)]
    result_df = audit_counts(
        *_make_census_dfs(spark, invalid_rows + valid_rows)
    ).select("ut_co", "issue")
    assert_rows(
        result_df,
        [
            (1, "negative"),
            (2, "no_total"),
            (3, "zero_total"),
            (4, "no_parts"),
            (5, "parts_differ"),
        ],
    )


def test_age_band_sums_are_reconciled_with_extract_and_census_totals(spark):
    bands = [
        (code, label, pop)
        for code in range(1, 6)
        for label, pop in [("0 a 4 anos", 4), ("5 a 9 anos", 6)]
    ]
    age_counts_df = _age_counts(
        spark,
        [
            *bands,
            (1, "Total", 10),
            (2, "Total", 11),
            (3, "Total", 10),
            (4, "0 a 4 anos", 4),
        ],
    )
    result_df = reconcile_age_totals(
        age_counts_df, *_make_census_dfs(spark, [(1, 10, 10, 0), (3, 12, 12, 0)])
    ).drop("ano")
    expected = [
        (1, 10, 10, 10, 0, "ok"),
        (2, 10, 11, None, 0, "printed_differs"),
        (3, 10, 10, 12, 0, "census_differs"),
        (4, 14, None, None, 1, "repeats"),
        (5, 10, None, None, 0, "unchecked"),
    ]
    assert_rows(result_df, expected)


def test_unmatched_codes_are_classified_as_unknown_absent_or_unreadable(spark):
    def make_codes_df(*values):
        return make_df(spark, "munic_co bigint", [(value,) for value in values])

    result_df = unmatched_codes(
        make_codes_df(1, 2),
        {"ages": make_codes_df(1, 9, 9, None), "schools": make_codes_df(1, 2, 2)},
    )
    assert_rows(
        result_df,
        [
            ("ages", 2, "absent", 0),
            ("ages", 9, "unknown", 2),
            ("ages", None, "unreadable", 1),
        ],
    )


def test_overview_tile_density_is_area_weighted(spark):
    # At the equator, the first cell covers 123.6433 hectares and the second covers three times that area.
    cells = [
        (12, bbox(0, -0.005, 0.01, 0.005)),
        (60, bbox(0.1, -0.005, 0.13, 0.005)),
        (-1, bbox(0, 0, 0.01, 0.01)),
    ]
    grid_df = source(
        spark,
        "density_grid",
        [{"density": density, "bbox": box} for density, box in cells],
    )
    result_df = build_overviews(grid_df, [10, 2]).select(
        "tiles_per_degree", "tile_x", "n_cells", "people", "density", "class_no"
    )
    assert_rows(
        result_df,
        [
            (10, 0, 1, 1483.7196, 12, 4),
            (10, 1, 1, 22255.794, 60, 6),
            (2, 0, 2, 23739.5136, 48, 5),
        ],
    )


def test_status_history_adds_version_on_reopening_but_not_on_year_gap(spark):
    yearly_statuses = [(2015, 1), (2017, 1), (2018, 2), (2018, 2), (2019, 2), (2021, 1)]
    records = [
        {"co_entidade": 1, "nu_ano_censo": year, "tp_situacao_funcionamento": status}
        for year, status in yearly_statuses
    ]
    result_df = build_status_history(source(spark, "schools", records))
    versions_df = result_df.select(
        "version_no", "valid_from", "valid_to", "tp_situacao_funcionamento"
    )
    assert_rows(
        versions_df, [(1, 2015, 2018, 1), (2, 2018, 2021, 2), (3, 2021, None, 1)]
    )


def test_lookup_requests_are_deduplicated_by_address(spark):
    streets = [
        (30, "RUA A"),
        (10, "RUA B"),
        (20, "RUA A"),
        (20, "RUA A"),
        (40, None),
        (50, ""),
    ]
    schools_df = source(
        spark,
        "schools",
        [
            SCHOOL_DEFAULTS | {"co_entidade": code, "ds_endereco": street}
            for code, street in streets
        ],
    )
    result_df = build_lookup_requests(schools_df).select(
        "request_id", "co_entidade", "n_schools"
    )
    assert_rows(result_df, [(1, 10, 1), (2, 20, 2), (3, 40, 1), (4, 50, 1)])


def test_geocode_fallback_uses_most_precise_match_level(spark, tmp_path):
    school_columns = ("co_entidade", "no_municipio", "ds_endereco", "co_cep")
    school_rows = [
        (1, "Vila", "SÉ", "1"),
        (2, "VILA", "se", None),
        (3, "Vila", "X", "1"),
        (4, "Vila", "X", "9"),
    ]
    schools = [
        SCHOOL_DEFAULTS | dict(zip(school_columns, row, strict=True), no_uf="Sul")
        for row in [*school_rows, (5, "Longe", "SÉ", "1")]
    ]
    place_defaults = {"city": "Vila", "state_name": "Sul", "country": "Brazil"}
    place_rows = [
        (1, "SÉ", "1", 1.0, 9.0),
        (2, "B", "1", 2.0, 3.0),
        (3, "C", "2", 8.0, 4.0),
    ]
    place_columns = ("place_id", "street", "postalcode", "lat", "lon")
    places = [
        place_defaults | dict(zip(place_columns, row, strict=True))
        for row in place_rows
    ]
    result_df = geocode_fallback(
        spark, write_sources(tmp_path, schools=schools, gazetteer=places)
    )
    expected_matches = [
        (1, "exact", 1, 9),
        (2, "folded", 1, 9),
        (3, "postcode", 1.5, 6),
        (4, "city", 2, 4),
    ]
    assert_rows(result_df, [*expected_matches, (5, "none", None, None)])


def test_urban_and_rural_estimates_use_same_age_distribution(spark):
    first_band, second_band, *_ = structure.BAND_COLUMNS
    counts = [(MEN, 10, 30), (WOMEN, 60, -5), ("Total", 70, 25)]
    band_counts_df = make_df(
        spark,
        ", ".join(
            [
                "munic_co bigint, ano int, sex string",
                *(f"{band} bigint" for band in structure.BAND_COLUMNS),
            ]
        ),
        [
            {"munic_co": n, "ano": 2010, "sex": sex, first_band: a, second_band: b}
            for n in (1, 2, 3)
            for sex, a, b in counts
        ],
    )
    census_rows = [
        ("MU", 1, 2010, 200, 50),
        ("MU", 2, 2010, None, 10),
        ("MU", 3, 2010, None, None),
    ]
    census_rows += [("MU", 1, 2000, 7, 7), ("UF", 1, 2010, 9, 9)]
    panel_df = make_df(
        spark,
        "ut_level string, ut_co bigint, ano int, urb bigint, rur bigint",
        census_rows,
    )
    # The positive counts for men and women yield shares of 10%, 30% and 60%.
    assert_rows(
        estimates.estimate_urban_rural_counts(band_counts_df, panel_df).select(
            "munic_co", "sex", "urb_pop", "rur_pop"
        ),
        [
            (1, MEN, 20, 5),
            (1, MEN, 60, 15),
            (1, WOMEN, 120, 30),
            (2, MEN, 0, 1),
            (2, MEN, 0, 3),
            (2, WOMEN, 0, 6),
        ],
    )
