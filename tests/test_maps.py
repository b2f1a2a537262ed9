"""Test the map queries that need full geometries against brute-force reference implementations."""

import math
import struct
from bisect import bisect_right
from collections import defaultdict, namedtuple
from itertools import pairwise, product

import numpy as np
import pytest

from censario.jobs.maps import stage_density_map, stage_reprojected_layers
from censario.maps.reprojection import to_map_degrees
from censario.operators.spatial_joins import join_points_to_polygons
from censario.plans import maps
from censario.plans.ages_sql import AGE_SEX_SITUATION_ESTIMATES
from censario.plans.schools_sql import GEOCODED_RECORDS
from censario.sources.tables import read_tables
from censario.sources.wkb import read_paths
from tests import brute_force
from tests.support import (
    assert_rows,
    make_df,
    line_wkb,
    multipolygon_wkb,
    polygon_wkb,
    read_source,
    collect_sorted_rows,
    run_sql,
    source,
    square,
)

Cell = namedtuple("Cell", "fid density x y hectares people")


def _read_valid_cells(folder):
    cells = []
    for row in read_source(folder, "density_grid"):
        bbox, density = row["bbox"], row["density"]
        if (
            bbox
            and None not in bbox.values()
            and density is not None
            and 0 <= density < math.inf
        ):
            x = (bbox["xmin"] + bbox["xmax"]) / 2
            y = (bbox["ymin"] + bbox["ymax"]) / 2
            hectares = (
                (bbox["xmax"] - bbox["xmin"])
                * (bbox["ymax"] - bbox["ymin"])
                * math.cos(math.radians(y))
                * 1236433
            )
            cells.append(Cell(row["fid"], density, x, y, hectares, density * hectares))
    return cells


def _cells_by_municipality(folder):
    cells = _read_valid_cells(folder)
    known_codes = {row["munic_co"] for row in read_source(folder, "territory")}
    containing_codes = brute_force.holders(
        read_source(folder, "boundaries"), [(cell.x, cell.y) for cell in cells]
    )
    cells_by_code = defaultdict(list)
    for cell, codes in zip(cells, containing_codes, strict=True):
        if codes & known_codes:
            cells_by_code[min(codes & known_codes)].append(cell)
    return cells_by_code


def _sums(cells):
    return (
        len(cells),
        sum(cell.hectares for cell in cells),
        sum(cell.people for cell in cells),
    )


def _read_geocoded_schools(folder):
    geocoded_sql = (
        f"FROM ({GEOCODED_RECORDS}) WHERE nu_ano_censo = 2021 AND place_id IS NOT NULL"
    )
    return collect_sorted_rows(
        run_sql(folder, f"SELECT co_entidade, lon, lat, co_municipio {geocoded_sql}")
    )


def test_point_in_polygon_join_handles_edges_vertices_and_holes(spark):
    concave_ring = [(0, 0), (4, 0), (4, 4), (2, 2), (0, 4)]
    geometries = [
        polygon_wkb(concave_ring),
        polygon_wkb(square(0, 0, 4)[::-1], square(1, 1, 2)),
        multipolygon_wkb(
            polygon_wkb(square(0, 0, 1)), polygon_wkb([(3, 1), (4, 2), (3, 3), (2, 2)])
        ),
    ]
    points = list(product(np.arange(-0.5, 5, 0.5).tolist(), repeat=2))
    result_df = join_points_to_polygons(
        make_df(spark, "x double, y double", points),
        make_df(spark, "n int, wkb binary", [*enumerate(geometries), (9, None)]),
    )
    expected = [
        (*point, n)
        for point, (n, wkb) in product(points, enumerate(geometries))
        if any(
            brute_force.contains_point(rings, *point)
            for rings in brute_force.parse_polygons(wkb)
        )
    ]
    assert_rows(result_df, expected)


def test_grid_population(spark, any_dir):
    expected = [
        (code, *_sums(cells), sum(cell.people for cell in cells if cell.density >= 150))
        for code, cells in _cells_by_municipality(any_dir).items()
    ]
    assert_rows(maps.grid_population_by_municipality(spark, any_dir), expected)


def test_census_totals_are_allocated_to_cells_or_reported_as_unmatched(
    spark, any_dir, staged
):
    latest = read_source(any_dir, "census_latest")
    totals = {
        row["ut_co"]: row["total2022"] for row in latest if row["ut_level"] == "MU"
    }
    totals = {code: total for code, total in totals.items() if total is not None}
    cells_by_code = _cells_by_municipality(any_dir)
    expected = []
    for code in totals.keys() & cells_by_code.keys():
        n_cells, _, grid_population = _sums(cells_by_code[code])
        for cell in cells_by_code[code]:
            expected.append(
                (
                    cell.fid,
                    code,
                    totals[code]
                    * (
                        cell.people / grid_population
                        if grid_population
                        else 1 / n_cells
                    ),
                )
            )
    assert_rows(maps.spread_population_to_grid(spark, any_dir, staged.folder), expected)
    assert_rows(
        staged.read("unplaced_municipalities"),
        [row for row in totals.items() if row[0] not in cells_by_code],
    )
    assert "wkb" in staged.read("population_grid").columns


def test_boundary_check(spark, any_dir):
    schools = _read_geocoded_schools(any_dir)
    expected = []
    containing_codes = brute_force.holders(
        read_source(any_dir, "boundaries"), [school[1:3] for school in schools]
    )
    for (school_id, _, _, declared_code), codes in zip(
        schools, containing_codes, strict=True
    ):
        check_result = (
            ("inside", declared_code)
            if declared_code in codes
            else ("elsewhere", min(codes)) if codes else ("outside", None)
        )
        expected.append((school_id, declared_code, *check_result))
    assert_rows(maps.geocode_boundary_check(spark, any_dir), expected)


def test_nearest_school(spark, any_dir):
    sites = [school[:3] for school in _read_geocoded_schools(any_dir)]
    expected = [
        (c.fid, *brute_force.nearest(c.x, c.y, sites))
        for c in _read_valid_cells(any_dir)
        if c.density > 0
    ]
    assert_rows(maps.nearest_school(spark, any_dir), expected, tolerance=1e-8)


def test_school_access(spark, odd_dir):
    sites = [school[:3] for school in _read_geocoded_schools(odd_dir)]
    expected = []
    for code, cells in _cells_by_municipality(odd_dir).items():
        populations, distances_m = np.array(
            [
                (cell.people, brute_force.nearest(cell.x, cell.y, sites)[1])
                for cell in cells
            ]
        ).T
        if populations.any():
            expected.append(
                (
                    code,
                    populations.sum(),
                    np.average(distances_m, weights=populations),
                    populations[distances_m > 900].sum(),
                )
            )
    assert_rows(maps.school_access(spark, odd_dir, walking_m=900), expected)


def test_trunk_corridors(spark, any_dir):
    lines = [
        row["wkb"]
        for row in read_source(any_dir, "roads")
        if row["highway"] == "trunk" and row["wkb"]
    ]
    segments = np.array(
        [pair for wkb in lines for pair in pairwise(brute_force.parse_line_points(wkb))]
    )
    groups = defaultdict(list)
    for cell in _read_valid_cells(any_dir):
        projected = (
            (segments - (cell.x, cell.y)) * (math.cos(math.radians(cell.y)), 1) * 111195
        )
        start = projected[:, 0]
        direction = projected[:, 1] - projected[:, 0]
        fraction = np.clip(
            -(start * direction).sum(axis=1)
            / np.maximum((direction**2).sum(axis=1), 1e-30),
            0,
            1,
        )
        distance = np.linalg.norm(start + fraction[:, None] * direction, axis=1).min()
        distance_band = max(
            lower_bound
            for lower_bound in (0, 500, 1000, 2000, 5000)
            if lower_bound <= distance
        )
        groups[
            distance_band, bisect_right([0, 1, 5, 10, 25, 50, 100, 150], cell.density)
        ].append(cell)
    assert_rows(
        maps.trunk_corridor_density(spark, any_dir),
        [(*key, *_sums(cells)) for key, cells in groups.items()],
    )


def test_road_distances(spark, any_dir):
    edges = []
    for road in read_source(any_dir, "roads"):
        if road["wkb"]:
            points = brute_force.parse_line_points(road["wkb"])
            length = float(
                sum(brute_force.haversine_distance(*a, *b) for a, b in pairwise(points))
            )
            edges.append(
                (road["fid"], length, road["highway"] == "trunk", points[0], points[-1])
            )
    assert_rows(
        maps.road_distance_to_trunk(spark, any_dir),
        brute_force.distances_to_sources(edges),
    )


@pytest.mark.parametrize("size", ["odd", "sf0.1"])
def test_density_quantiles_are_within_rank_error_bound(spark, data_root, odd_dir, size):
    folder = odd_dir if size == "odd" else f"{data_root}/{size}"
    densities_by_tile = defaultdict(list)
    for cell in _read_valid_cells(folder):
        densities_by_tile[math.floor(cell.x), math.floor(cell.y)].append(cell.density)
    rows = collect_sorted_rows(maps.approx_density_quantiles(spark, folder))
    assert len(rows) == 6 * len(densities_by_tile)
    for x, y, pct, n_cells, density in rows:
        values = np.array(densities_by_tile[x, y])
        assert n_cells == len(values)
        assert density in values
        assert (values < density).mean() <= (pct + 0.5) / 100
        assert (values <= density).mean() >= (pct - 0.5) / 100


def test_map_job_reports_mixed_coordinate_systems(spark, odd_dir, staged, caplog):
    grid, roads, boundaries, territory = read_tables(
        spark, odd_dir, *maps.MAP_TABLES, "territory"
    )
    stage_density_map(
        grid,
        roads.selectExpr("* EXCEPT (srid)", "4326 AS srid"),
        boundaries,
        territory,
        staged,
    )
    crs_df = staged.read("map_systems").select("srid", "layers", "shared")
    assert collect_sorted_rows(crs_df) == [
        (4326, ["road"], False),
        (4674, ["boundary", "cell"], False),
    ]
    assert "do not share one srid" in caplog.text
    assert staged.read("map_extents").count() > 0


def test_reads_big_endian_wkb_with_z_coordinates():
    points = struct.pack(">BIddd", 0, 1001, 1, 2, 9) + struct.pack(
        "<BIddd", 1, 1001, 3, 4, 9
    )
    wkb = struct.pack(">BII", 0, 1004, 2) + points
    assert [path.tolist() for path in read_paths(wkb)] == [[[1, 2]], [[3, 4]]]


@pytest.mark.parametrize(
    ("srid", "point", "degrees"),
    [
        (3857, (-11_169_055.58, 2_800_000), (-100.333_333_3, 24.381_786_9)),
        (31983, (500_000, 10_000_000), (-45, 0)),
        # Reference values: the western edge of a UTM zone at the equator, and the meridian arc to 45 degrees.
        (32631, (166_021.443, 0), (0, 0)),
        (32723, (500_000, 10_000_000 - 0.9996 * 4_984_944.378), (-45, -45)),
        (5880, (5_000_000 + 1_113_194.908, 10_000_000), (-44, 0)),
        (5880, (5_000_000, 10_000_000 - 4_984_944.378), (-54, -45)),
    ],
)
def test_reprojection_matches_reference_points(srid, point, degrees):
    assert np.ravel(to_map_degrees(srid, *np.array([point], float).T)) == pytest.approx(
        degrees, abs=1e-7
    )


def test_inverse_polyconic_far_from_central_meridian():
    lon = np.radians([-73.5, -35.0, -60.0])
    lat = np.radians([-33.0, -7.5, 5.0])
    e2 = 0.00669438002290
    lat_samples = np.linspace(0, lat, 100_001)
    meridian_arc = (
        6378137
        * (1 - e2)
        * np.trapezoid((1 - e2 * np.sin(lat_samples) ** 2) ** -1.5, lat_samples, axis=0)
    )
    radius = 6378137 / np.sqrt(1 - e2 * np.sin(lat) ** 2) / np.tan(lat)
    angle = (lon - np.radians(-54)) * np.sin(lat)
    actual = to_map_degrees(
        5880,
        5e6 + radius * np.sin(angle),
        1e7 + meridian_arc + radius * (1 - np.cos(angle)),
    )
    assert np.array(actual) == pytest.approx(np.degrees([lon, lat]), abs=1e-8)


def test_datum_shift_matches_local_east_north_offset():
    lon, lat = np.radians([-47.9, -15.8])
    east = np.dot((-67.35, 3.88), (-np.sin(lon), np.cos(lon)))
    north = np.dot(
        (-67.35, 3.88, -38.22),
        (-np.sin(lat) * np.cos(lon), -np.sin(lat) * np.sin(lon), np.cos(lat)),
    )
    x, y = np.ravel(to_map_degrees(4618, np.array([-47.9]), np.array([-15.8])))
    assert ((x + 47.9) * 111_320 * np.cos(lat), (y + 15.8) * 110_660) == pytest.approx(
        (east, north), abs=0.5
    )


def test_reprojection_quarantines_unknown_srids(spark, staged):
    line = line_wkb([(500_000, 10_000_000), (166_021.443, 10_000_000)])
    rows = [
        {"fid": 1, "srid": 31983, "wkb": line},
        {"fid": 2, "srid": 31983},
        {"fid": 3, "srid": 1, "wkb": line},
    ]
    reprojected_df = stage_reprojected_layers(
        {"roads": source(spark, "roads", rows)}, staged
    )
    expected = [
        ("roads", 1, 4674, -48.0, 0.0, -45.0, 0.0),
        ("roads", 2, 4674, None, None, None, None),
    ]
    unknown_srid_row = ("roads", 3, *[None] * 5, "unknown coordinate system 1")
    assert_rows(
        reprojected_df.drop("wkb"),
        [*((*row, None) for row in expected), unknown_srid_row],
        tolerance=1e-8,
    )
    assert collect_sorted_rows(
        staged.read("unsupported_features").select("fid", "srid")
    ) == [(3, 1)]


def test_layers_already_in_target_crs_are_unchanged(spark, odd_dir):
    expected = [
        (name, row["fid"], row["wkb"])
        for name in maps.MAP_TABLES
        for row in read_source(odd_dir, name)
    ]
    assert_rows(
        maps.reproject_layers(spark, odd_dir).select("layer", "fid", "wkb"), expected
    )


def test_estimates_to_grid(spark, any_dir, staged, many_tasks):
    estimates = defaultdict(list)
    for row in run_sql(
        any_dir, f"FROM ({AGE_SEX_SITUATION_ESTIMATES}) WHERE ano = 2022"
    ).to_pylist():
        estimates[row["munic_co"]].append(
            (row["sex"], row["band"], row["urb_pop"], row["rur_pop"])
        )
    expected, expected_totals = [], []
    for code, cells in _cells_by_municipality(any_dir).items():
        cells = [cell for cell in cells if cell.people > 0]
        urban, rural = (sum(row[index] for row in estimates[code]) for index in (2, 3))
        if not cells or min(urban, rural) < 0 or max(urban, rural) == 0:
            continue
        expected_totals += [(code, *row) for row in estimates[code]]
        group_totals = np.zeros(6)
        grid_population = sum(cell.people for cell in cells)
        for sex, band, *populations in estimates[code]:
            age = int(band.rstrip("+").split("-")[0])
            group_mask = [
                True,
                sex == "Homens",
                sex == "Mulheres",
                age < 15,
                15 <= age < 65,
                age >= 65,
            ]
            group_totals += sum(populations) * np.array(group_mask)
        for cell in cells:
            denser_share = (
                sum(other.people for other in cells if other.density > cell.density)
                / grid_population
            )
            tied_share = (
                sum(other.people for other in cells if other.density == cell.density)
                / grid_population
            )
            urban_share = min(
                max((urban / (urban + rural) - denser_share) / tied_share, 0.0), 1.0
            )
            expected.append(
                (
                    cell.fid,
                    code,
                    urban_share,
                    *group_totals * cell.people / grid_population,
                )
            )
    assert_rows(
        maps.estimates_to_grid(spark, any_dir, staged.folder), expected, tolerance=1e-7
    )
    totals_df = (
        staged.read("grid_estimates")
        .groupBy("munic_co", "sex", "band")
        .sum("urb_pop", "rur_pop")
    )
    assert_rows(totals_df, expected_totals, tolerance=1e-7)
