"""Test shuffle-based spatial joins on skewed data, where one tile holds a third of all features."""

import numpy as np
import pyarrow as pa
import pytest

from censario.functions.geometry import SIDES, make_envelope
from censario.operators import quadtree, spatial_joins
from censario.operators.quadtree import CellLimits
from censario.plans import maps, maps_sql
from tests.support import assert_matches_sql, assert_rows, collect_sorted_rows

TILE = spatial_joins.SQUARE_TILES["x"]
CITY_CENTRE = np.array([-41.0, -21.0])
LIMITS = CellLimits(rows=200, pairs=2_500)
_PARTITION_KEY = (
    "_left_level",
    "_right_level",
    "_depth",
    "_tile_x",
    "_tile_y",
    "_left_piece",
    "_right_piece",
)


@pytest.fixture
def shuffled(monkeypatch, many_tasks):
    """Force a shuffle join and capture both join inputs just before the shuffle."""
    monkeypatch.setattr(spatial_joins, "MAX_BROADCAST_COPIES", 0)
    monkeypatch.setattr(spatial_joins, "CELL_LIMITS", LIMITS)
    join_inputs, original_route = [], quadtree._route
    monkeypatch.setattr(
        quadtree,
        "_route",
        lambda *args: join_inputs.append(original_route(*args)) or join_inputs[-1],
    )
    return join_inputs


def make_random_boxes(seed, n, spread, size):
    """Generate boxes with lower-left corners within ``spread`` of the city centre, snapped to cell edges so many only touch."""
    rng = np.random.default_rng(seed)
    step = TILE / 1024
    corners = CITY_CENTRE + rng.random((n, 2)) * spread // step * step
    return np.hstack([corners, corners + rng.random((n, 2)) * size // step * step])


def join(spark, left, right, **ids):
    def make_layer(boxes, id_col, envelope_col):
        table = pa.table(
            {
                id_col: ids.get(id_col, np.arange(len(boxes))),
                **dict(zip(SIDES, boxes.T, strict=True)),
            }
        )
        return (
            spark.createDataFrame(table)
            .selectExpr(id_col, f"{make_envelope()} AS {envelope_col}")
            .repartition(4)
        )

    return spatial_joins.join_boxes(
        make_layer(left, "a", "p"), make_layer(right, "b", "q"), "p", "q"
    ).select("a", "b")


def find_intersecting_pairs(left, right):
    axis_overlaps = (left[:, None, :2] <= right[:, 2:]) & (
        right[:, :2] <= left[:, None, 2:]
    )
    return np.argwhere(axis_overlaps.all(axis=2)).tolist()


def loads(join_inputs):
    """Return the maximum rows and pairs per join key, the total pairs, and the largest row share among 32 partitions."""
    left, right = (
        df.selectExpr(*_PARTITION_KEY, f"{side} AS side")
        for side, df in enumerate(join_inputs)
    )
    key_counts = (
        left.union(right)
        .groupBy(*_PARTITION_KEY)
        .pivot("side", [0, 1])
        .count()
        .fillna(0)
    )
    partition_ids, n_left, n_right = np.array(
        key_counts.selectExpr(
            f"pmod(hash({', '.join(_PARTITION_KEY)}), 32)", "`0`", "`1`"
        ).collect()
    ).T
    n_rows = n_left + n_right
    n_pairs = n_left * n_right
    return (
        n_rows.max(),
        n_pairs.max(),
        n_pairs.sum(),
        np.bincount(partition_ids, n_rows).max() / n_rows.sum(),
    )


@pytest.mark.parametrize("max_cells", [10**6, 0], ids=["small tree", "large tree"])
def test_skewed_tile_is_split_until_within_limits(
    spark, shuffled, monkeypatch, max_cells
):
    monkeypatch.setattr(quadtree, "MAX_BROADCAST_CELLS", max_cells)
    hotspot_boxes = make_random_boxes(1, 2_000, TILE / 8, TILE / 100)
    tile_boxes = make_random_boxes(2, 2_000, TILE, TILE / 50)
    left = np.vstack(
        [hotspot_boxes, tile_boxes, make_random_boxes(3, 8_000, 2, TILE / 4)]
    )
    right = np.vstack(
        [
            make_random_boxes(4, 400, TILE / 4, TILE / 40),
            make_random_boxes(5, 800, 2, TILE),
            make_random_boxes(6, 2, 0, 0.3),
        ]
    )
    assert_rows(join(spark, left, right), find_intersecting_pairs(left, right))
    max_rows, max_pairs, total_pairs, max_partition_share = loads(shuffled)
    assert max_rows <= LIMITS.rows and max_pairs <= LIMITS.pairs
    assert total_pairs < 4_000 * 400 / 20 and max_partition_share < 0.08


def test_unsplittable_cells_are_salted(spark, shuffled):
    identical = np.tile(make_random_boxes(1, 1, TILE, 0), (3_000, 1))
    covering = np.tile([*CITY_CENTRE, *CITY_CENTRE + 0.99 * TILE], (120, 1))
    left = np.vstack([identical, make_random_boxes(2, 300, TILE, 0)])
    right = np.vstack([identical[:3], make_random_boxes(3, 900, TILE, 0)])
    for left_boxes, right_boxes in [(left, right), (right, covering)]:
        shuffled.clear()
        assert_rows(
            join(spark, left_boxes, right_boxes),
            find_intersecting_pairs(left_boxes, right_boxes),
        )
        max_rows, max_pairs, *_ = loads(shuffled)
        assert max_rows <= LIMITS.rows and max_pairs <= 1.5 * LIMITS.pairs


def test_duplicate_rows_are_distributed_across_partitions_as_counts(
    spark, shuffled, settings
):
    settings({"spark.sql.shuffle.partitions": "16"})
    duplicate_box = make_random_boxes(1, 1, TILE, 0)
    left = np.vstack(
        [make_random_boxes(2, 500, 2, TILE), np.tile(duplicate_box, (3_001, 1))]
    )
    right = np.vstack(
        [make_random_boxes(3, 500, 2, TILE), np.tile(duplicate_box, (77, 1))]
    )
    left_ids, right_ids = (
        np.minimum(np.arange(len(boxes)), 500) for boxes in (left, right)
    )
    result = (
        join(spark, left, right, a=left_ids, b=right_ids)
        .selectExpr("*", "spark_partition_id() AS task")
        .toArrow()
    )
    assert_rows(
        result.select(["a", "b"]),
        [(left_ids[i], right_ids[j]) for i, j in find_intersecting_pairs(left, right)],
    )
    assert np.bincount(result["task"].to_numpy()).max() < result.num_rows / 6
    n_shuffled, max_copies = (
        shuffled[0]
        .filter("a = 500")
        .selectExpr("count(*)", "max(_left_copies)")
        .first()
    )
    assert n_shuffled < 3_001 / 10 and max_copies <= LIMITS.rows / 2


def test_small_side_is_not_broadcast_above_per_tile_limit(spark, shuffled, monkeypatch):
    monkeypatch.setattr(spatial_joins, "MAX_BROADCAST_COPIES", 10**6)
    monkeypatch.setattr(spatial_joins, "MAX_BROADCAST_PER_TILE", 100)
    for spread, n_shuffled_inputs in [(2, 0), (TILE, 2)]:
        left = make_random_boxes(1, 300, spread, TILE / 20)
        right = make_random_boxes(2, 101, spread, TILE / 20)
        assert_rows(join(spark, left, right), find_intersecting_pairs(left, right))
        assert len(shuffled) == n_shuffled_inputs


def test_skewed_tile_without_candidates_is_pruned_before_shuffle(spark, shuffled):
    assert join(
        spark,
        make_random_boxes(1, 1_000, TILE / 2, 0),
        make_random_boxes(2, 5, TILE, 0) + 1,
    ).isEmpty()
    assert shuffled[0].isEmpty()


@pytest.mark.parametrize(
    "query",
    [maps.features_in_extent, maps.density_map_layers],
    ids=lambda query: query.__name__,
)
def test_map_queries_match_reference_sql_with_split_tiles(
    spark, data_dir, shuffled, monkeypatch, query
):
    monkeypatch.setattr(spatial_joins, "CELL_LIMITS", CellLimits(rows=12, pairs=36))
    assert_matches_sql(
        query(spark, data_dir), data_dir, getattr(maps_sql, query.__name__.upper())
    )
    assert not shuffled[0].filter("_depth > 0 OR _left_piece > 0").isEmpty()


def test_cell_to_polygon_assignment_is_unchanged_with_split_tiles(
    spark, data_root, request
):
    input_dir = f"{data_root}/sf0.001"
    expected = collect_sorted_rows(
        maps.grid_population_by_municipality(spark, input_dir)
    )
    request.getfixturevalue("shuffled")
    assert_rows(maps.grid_population_by_municipality(spark, input_dir), expected)
