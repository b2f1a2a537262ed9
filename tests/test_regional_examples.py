"""Tests on small synthetic regions with hand-computed expected results."""

import math
from datetime import datetime

import numpy as np
import pytest

from censario.jobs.census import CensusEtl
from censario.operators import clustering
from censario.operators.raking import RakingError, rake
from censario.plans import census, maps, report, schools, views
from censario.population.calendar import CALENDAR
from tests.support import (
    assert_rows,
    bbox,
    make_df,
    polygon_wkb,
    read_source,
    collect_sorted_rows,
    square,
    write_sources,
)

# Code, name, region, origin, and (total, urban) population for 2010 and 2022. Beta first appears in 2010.
TOWNS = [
    (700001, "Alfa", 71, None, (300, 150), (600, 450)),
    (700002, "Beta", 71, 700001, (100, 10), (100, 25)),
    (700003, "Gama", 71, 700002, (400, 0), (100, 0)),
    (700004, "Delta", 72, None, (200, 200), (800, 800)),
]


def _make_census_row(code, level, name, historical, latest):
    counts = {
        year: historical
        for year in CALENDAR.history_years
        if code != 700002 or year == 2010
    } | {2022: latest}
    row = {"ut_co": code, "ut_level": level, "ut_no": name}
    for year, (total, urban) in counts.items():
        row |= {f"total{year}": total, f"urb{year}": urban, f"rur{year}": total - urban}
    return row


def _shape(fid, x, y, side):
    return {
        "fid": fid,
        "wkb": polygon_wkb(square(x, y, side)),
        "srid": 4674,
        "bbox": bbox(x, y, x + side, y + side),
    }


def _make_school_row(code, street, enrollment):
    row = {
        "co_entidade": code,
        "nu_ano_censo": 2021,
        "tp_situacao_funcionamento": 1,
        "co_municipio": 700001,
    }
    return row | {
        "no_municipio": "Alfa",
        "no_uf": "Sul",
        "ds_endereco": street,
        "qt_mat_fund": enrollment,
    }


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    units = [
        _make_census_row(code, "MU", name, *counts)
        for code, name, _, _, *counts in TOWNS
    ]
    units += [
        _make_census_row(7, "UF", "Sul", (1, 1), (1600, 1275)),
        _make_census_row(1, "BR", "Brasil", (5000, 2500), (5000, 4000)),
    ]
    place = {"city": "Alfa", "state_name": "Sul", "country": "Brazil", "lat": 0.0}
    return write_sources(
        tmp_path_factory.mktemp("towns"),
        territory=[
            {
                "munic_co": code,
                "munic_no": name,
                "meso_co": region,
                "origin1_co": origin,
                "uf_co": 7,
            }
            | {"meso_no": "Litoral" if region == 71 else "Serra"}
            for code, name, region, origin, *_ in TOWNS
        ],
        census_history=units,
        census_latest=units,
        boundaries=[
            _shape(n, x, -0.5, 1) | {"muni_code7": f"70000{n}"}
            for n, x in enumerate([0, 1, 2, 9], 1)
        ],
        density_grid=[
            _shape(fid, x, -0.125, 0.25) | {"density": density}
            for fid, (x, density) in enumerate(
                [(0.125, 3.0), (0.625, 1.0), (1.5, 5.0), (2.5, 0.0), (5.0, 1.0)]
            )
        ],
        age_counts=[
            {
                "munic_co": code,
                "ano": 2022,
                "sex": "Homens",
                "grid": "5 a 9 anos",
                "pop": pop,
            }
            for code, pop in [(700001, "80"), (700002, "30"), (700003, "9")]
        ],
        schools=[
            _make_school_row(1, "OESTE", 10),
            _make_school_row(2, "OESTE", 20),
            _make_school_row(3, "LESTE", 100),
            _make_school_row(4, "?", 7),
        ],
        gazetteer=[
            place | {"place_id": 1, "street": "OESTE", "lon": 0.0},
            place | {"place_id": 2, "street": "LESTE", "lon": 1.0},
        ],
        count_revisions=[
            {
                "revision_id": 1,
                "munic_co": 700004,
                "ano": 2022,
                "sit": "total",
                "pop": 400,
            }
            | {"withdrawn": False, "issued_at": datetime(2024, 1, 1)}
        ],
    )


def test_study_area_report_matches_full_report_and_adds_named_shares(
    spark, folder, staged
):
    result_df = report.study_area_report(spark, folder, staged.folder)
    full_report_df = report.population_report(spark, folder)
    assert_rows(
        result_df.filter("report_table != 'named_share'"),
        full_report_df.filter("meso_co = 71"),
    )
    shares = [
        row[4:]
        for row in collect_sorted_rows(
            result_df.filter("report_table = 'named_share' AND col_name >= 'y2000'")
        )
    ]
    expected = {
        "Alfa": "42,86% 37,50% 75,00%",
        "Beta": "... 12,50% 12,50%",
        "Total": "... 50,00% 87,50%",
    }
    assert shares == [
        (label, cell) for label, cells in expected.items() for cell in cells.split()
    ]
    series_df = (
        staged.read("report/named_share_series")
        .filter("ano = 2010")
        .select("munic_co", "pop", "share")
    )
    assert_rows(
        series_df, [(700001, 300, 0.375), (700002, 100, 0.125), (None, 400, 0.5)]
    )
    assert_rows(
        staged.read("map_features"),
        maps.density_map_layers(spark, folder).filter("meso_co = 71"),
    )


def test_shares_and_growth_for_selected_units(spark, folder):
    shares_df = report.share_of_parent(spark, folder, members=(700002, 700003)).filter(
        "ano = 2010"
    )
    assert_rows(shares_df, [(71, 2010, 700002, 700003, 0.125, 0.5, 0.625)])
    rates_df = views.growth_by_unit(spark, folder, units=(700002, 1))
    assert rates_df.columns == ["period", "700002", "1"] and collect_sorted_rows(
        rates_df
    )[-1] == ("2000-2010", None, 0.0)


def test_share_of_parent_sums_all_members_and_propagates_nulls(spark, folder, tmp_path):
    three_members_df = report.share_of_parent(
        spark, folder, members=(700001, 700002, 700003)
    ).filter("ano >= 2000")
    shares = [
        (2000, 3 / 7, None, None),
        (2010, 0.375, 0.125, 1.0),
        (2022, 0.75, 0.125, 1.0),
    ]
    assert_rows(
        three_members_df, [(71, year, 700001, 700002, *rest) for year, *rest in shares]
    )

    tables = {
        name: read_source(folder, name)
        for name in ("territory", "census_history", "census_latest")
    }
    tables["census_latest"][2]["total2022"] = None
    two_members_df = report.share_of_parent(
        spark, write_sources(tmp_path, **tables), members=(700001, 700003)
    )
    shares = [(2010, 0.375, 0.5, 0.875), (2022, 6 / 7, None, None)]
    assert_rows(
        two_members_df.filter("ano >= 2010"),
        [(71, year, 700001, 700003, *rest) for year, *rest in shares],
    )


def test_urban_population_is_allocated_to_densest_cells_first(spark, folder, staged):
    cells = [(0, 700001, 1.0, 450.0), (1, 700001, 0.0, 150.0), (2, 700002, 0.25, 100.0)]
    expected = [(*cell, cell[-1], 0.0, cell[-1], 0.0, 0.0) for cell in cells]
    assert_rows(maps.estimates_to_grid(spark, folder, staged.folder), expected)
    bands_df = staged.read("grid_estimates").select("fid", "band", "urb_pop", "rur_pop")
    assert_rows(
        bands_df,
        [(0, "5-9", 450.0, 0.0), (1, "5-9", 0.0, 150.0), (2, "5-9", 25.0, 75.0)],
    )
    unallocated_df = staged.read("unplaced_municipalities").select(
        "munic_co", "total", "reason"
    )
    assert collect_sorted_rows(unallocated_df) == [
        (700003, 100, "no inhabited cell"),
        (700004, 800, "no age counts"),
    ]


def test_parent_urbanization_rates_are_ratios_of_sums(spark, folder):
    rows = collect_sorted_rows(
        report.urbanization_rate(spark, folder).filter("meso_co = 71")
    )
    assert [row[-2] for row in rows] == [
        "50,0%",
        "10,0%",
        "0,0%",
        "20,0%",
        "36,0%",
        "50,0%",
    ]
    assert [row[-1] for row in rows] == [
        "75,0%",
        "25,0%",
        "0,0%",
        "59,4%",
        "79,7%",
        "80,0%",
    ]


def test_urban_rural_crosstab_by_census_year(spark, folder):
    crosstab_df = (
        census.situation_crosstab(spark, folder)
        .filter("meso_co = 71")
        .select("sit", "y2000", "y2010", "y2022")
    )
    assert_rows(
        crosstab_df,
        [
            ("Urbana", 150, 160, None),
            ("Rural", 550, 640, None),
            ("Total", 700, 800, 800),
        ],
    )


def test_region_rollup_and_ranking_by_mean_growth(spark, folder):
    rollup_df = census.region_rollup(spark, folder).filter("area_co IS NOT NULL")
    expected = [(7, 4, 900, 1275), (71, 3, 700, 475), (72, 1, 200, 800)]
    assert_rows(
        rollup_df.select("area_co", "n_municipalities", "total2000", "urb2022"),
        expected,
    )
    ranks_df = (
        report.growth_ranking(spark, folder)
        .filter("meso_co = 71")
        .select("ut", "mean_rate", "rank_no")
        .distinct()
    )
    assert_rows(
        ranks_df,
        [
            ("Gama", -math.log(4) / 60, 1),
            ("Beta", 0.0, 2),
            ("Alfa", math.log(2) / 60, 3),
        ],
    )


def test_growth_series_includes_region_state_and_country(spark, folder):
    series_df = report.growth_series(spark, folder).filter(
        "meso_co = 72 AND period = '2010-2022'"
    )
    expected = [
        (1, "Brasil", 0),
        (2, "Sul", math.log(1600 / 1000) / 12),
        (3, "Serra", math.log(800 / 200) / 12),
    ]
    assert_rows(series_df.select("unit_no", "ut", "rate"), expected)


def test_comparable_area_growth_merges_split_municipalities(spark, folder):
    result_df = census.comparable_area_growth(spark, folder).filter("ano_from = 2010")
    assert_rows(
        result_df,
        [
            (700001, 2010, 2022, 800, 800, 0),
            (700004, 2010, 2022, 200, 800, math.log(4) / 12),
        ],
    )


def test_comparable_area_shares_attribute_split_municipalities_to_origin(
    spark, folder, tmp_path
):
    tables = {
        name: read_source(folder, name)
        for name in ("territory", "census_history", "census_latest")
    }
    tables["territory"][2]["origin1_co"] = None
    result_df = census.comparable_area_shares(
        spark, write_sources(tmp_path, **tables)
    ).filter("meso_co = 71")
    alfa = [
        (700001, 2000, 300, 3 / 7),
        (700001, 2010, 400, 0.5),
        (700001, 2022, 700, 0.875),
    ]
    gama = [
        (700003, 2000, 400, 4 / 7),
        (700003, 2010, 400, 0.5),
        (700003, 2022, 100, 0.125),
    ]
    assert_rows(result_df.filter("ano >= 2000").drop("meso_co"), alfa + gama)


def test_incorrect_state_total_is_recomputed_from_municipalities(spark, folder):
    result_df = census.rebuild_parent_total(spark, folder).filter("ano IN (1970, 2010)")
    expected_1970 = [
        (1970, "total", 1, 900, -899),
        (1970, "urb", 1, 350, -349),
        (1970, "rur", 0, 550, -550),
    ]
    expected_2010 = [
        (2010, "total", 1, 1000, -999),
        (2010, "urb", 1, 360, -359),
        (2010, "rur", 0, 640, -640),
    ]
    assert_rows(result_df, [(7, *row) for row in expected_1970 + expected_2010])


def test_conurbations_connect_diagonally_but_not_across_low_density_cells(
    spark, tmp_path
):
    cells = [
        (5, 0, 0, 25.0),
        (3, 1, 1, 30.0),
        (4, 1, 1, 45.0),
        (1, 2, 1, 24.9),
        (2, 3, 1, 100.0),
    ]
    grid = [
        _shape(fid, x / 300, y / 300, 1 / 300) | {"density": density}
        for fid, x, y, density in cells
    ]
    population = 100 * 1236433 / 300**2
    expected = [
        (3, 3, population, 0, 0, 2 / 300, 2 / 300),
        (2, 1, population, 3 / 300, 1 / 300, 4 / 300, 2 / 300),
    ]
    assert_rows(
        maps.conurbations(spark, write_sources(tmp_path, density_grid=grid)),
        expected,
        tolerance=1e-7,
    )


def test_category_counts_use_first_label_and_flag_unknown_codes(spark, tmp_path):
    dictionary_rows = [
        {
            "sheet_row": 1,
            "var_name": "TP_LOCALIZACAO",
            "categorias": " 1 - Urbana\r\nnota\n2 - A - B\n1 - Outra",
        }
    ]
    records = [
        _make_school_row(n, "A", 0) | {"tp_localizacao": code}
        for n, code in enumerate([1, 1, 2, 9, None])
    ]
    folder = write_sources(
        tmp_path, schools=records + records[:1], school_dictionary=dictionary_rows
    )
    counts = [
        (1, "Urbana", 2, True),
        (2, "A - B", 1, True),
        (9, None, 1, False),
        (None, None, 1, True),
    ]
    assert_rows(
        schools.dictionary_category_counts(spark, folder),
        [("tp_localizacao", 2021, *row) for row in counts],
    )


def test_school_register_export_end_to_end(spark, folder, tmp_path):
    rooms = {
        "qt_salas_utilizadas": 8,
        "qt_salas_utiliza_climatizadas": 2,
        "qt_salas_utilizadas_acessiveis": 8,
    }
    devices = {
        "qt_desktop_aluno": 3,
        "qt_comp_portatil_aluno": 88888,
        "qt_tablet_aluno": 4,
    }
    school = (
        _make_school_row(1, "LESTESN", 10)
        | rooms
        | devices
        | {"co_uf": 7, "ds_complemento": ' "a";\nb ', "no_bairro": ""}
    )
    closed_school = _make_school_row(2, "OESTE", 0) | {"tp_situacao_funcionamento": 3}
    source_dir = write_sources(
        tmp_path,
        schools=[school, school, closed_school],
        gazetteer=read_source(folder, "gazetteer"),
    )
    (row,) = schools.school_register_export(spark, source_dir).collect()
    assert row[6:-1] == (
        "LESTESN",
        None,
        ' "a";\nb ',
        "",
        None,
        25.0,
        100.0,
        7,
        "LESTE",
        0.0,
        1.0,
    )
    assert row.other_values == "2021;;7" + ";" * 22 + "8;;;10" + ";" * 21


def test_hot_spots_compare_growth_with_neighbours(spark, folder):
    doubling_rate = math.log(2) / 12
    expected = [
        (700001, doubling_rate, 1, 0.0, "high-low"),
        (700002, 0.0, 2, -doubling_rate / 2, "low-low"),
        (700003, -2 * doubling_rate, 1, 0.0, "low-low"),
        (700004, 2 * doubling_rate, 0, None, None),
    ]
    assert_rows(maps.growth_hot_spots(spark, folder), expected)


def test_school_age_population_is_assigned_to_nearest_site(spark, folder, staged):
    result_df = maps.school_catchment_demand(spark, folder, staged.folder)
    assert_rows(result_df, [(1, 2, 30, 1, 60.0, 0.5), (3, 1, 100, 3, 50.0, 2.0)])
    assert_rows(staged.read("unplaced_demand"), [(700001, 0, 7), (700003, 9, 0)])


def test_revised_growth_refresh_reports_same_changes_on_retry(spark, folder, staged):
    first, retry = (
        collect_sorted_rows(census.refresh_revised_growth(spark, folder, staged.folder))
        for _ in range(2)
    )
    assert first == retry and [row[0] for row in first] == [72]


def test_resume_rejects_different_source(spark, folder, odd_dir, staged):
    CensusEtl(spark, folder, staged.folder).run(outputs=["territory"])
    with pytest.raises(ValueError, match="two editions"):
        CensusEtl(spark, odd_dir, staged.folder).run(resume=True)


def test_k_means_reseeds_empty_cluster_and_raises_on_non_convergence(
    spark, monkeypatch
):
    points_df = make_df(
        spark, "vector array<double>", [([x],) for x in (0.0, 1.0, 10.0, 11.0, 30.0)]
    )
    monkeypatch.setattr(
        clustering, "_best_seeds", lambda *_: np.array([[0.0], [9.0], [500.0]])
    )
    assert sorted(clustering.k_means(points_df, 3)[1].ravel()) == [0.5, 10.5, 30.0]
    monkeypatch.setattr(clustering, "MAX_STEPS", 1)
    with pytest.raises(clustering.ClusteringError):
        clustering.k_means(points_df, 3)


@pytest.mark.parametrize("max_task_rows", [1, 10])
def test_rake_rejects_inconsistent_margins_at_any_task_size(spark, max_task_rows):
    df = make_df(
        spark,
        "id bigint, k bigint, total double, seed array<double>",
        [(n, 1, 5.0, [1.0]) for n in range(2)],
    )
    targets_df = make_df(spark, "k bigint, targets array<double>", [(1, [11.0])])
    with pytest.raises(
        RakingError if max_task_rows == 1 else Exception, match="do not add up"
    ):
        rake(df, targets_df, "id", "k", 1, max_task_rows).collect()
