"""Test the distributed operators against plain Python, with thresholds lowered to exercise every large-data code path."""

import random
import statistics
from collections import defaultdict
from itertools import pairwise, product
from unittest.mock import patch

import numpy as np
import pytest

from censario.operators import components, shortest_paths, similarity
from censario.operators.clustering import k_means
from censario.operators.components import connected_components
from censario.operators.edit_distance import join_on_edit_distance
from censario.operators.joins import join_null_safe, with_group_aggregates
from censario.operators.nearest import find_nearest_site
from censario.operators.ordering import (
    first_per_key,
    compute_exact_medians,
    number_rows,
)
from censario.operators.raking import rake
from censario.operators.shortest_paths import distance_to_sources
from censario.operators.spatial_joins import join_boxes
from tests import brute_force
from tests.support import assert_rows, bbox, make_df, collect_sorted_rows

pytestmark = pytest.mark.usefixtures("many_tasks")

BOX_TYPE = "struct<xmin:double,ymin:double,xmax:double,ymax:double>"
EDGE_SCHEMA = "id bigint, length double, is_source boolean, x1 double, y1 double, x2 double, y2 double"
POINT_SCHEMA = "id bigint, x double, y double"
VECTOR_SCHEMA = "id bigint, vector array<double>"


@pytest.fixture
def draw():
    return random.Random(7)


@pytest.fixture
def uneven_rows(draw):
    """Return skewed rows, half of them on one hot key, with null keys, null values and tied values."""
    keys = ["hot"] * 5 + [None, "a", "b", "c", "z"]
    values = [None, 1.0, 1.0, 1.0, 2.5, -4.0]
    return [
        (n, draw.choice(keys), draw.choice([*values, draw.random()]))
        for n in range(400)
    ]


def _collect_groups(rows):
    groups = defaultdict(list)
    for row in rows:
        groups[row[1]].append(row)
    return groups


def test_null_safe_join_matches_null_keys(spark):
    left = make_df(spark, "k string, a int", [(None, 1), ("", 2), ("x", 3)])
    right = make_df(spark, "k string, b int", [(None, 10), ("x", 30), ("x", 31)])
    assert_rows(
        join_null_safe(left, right, ["k"], "left"),
        [(None, 1, 10), ("", 2, None), ("x", 3, 30), ("x", 3, 31)],
    )


def test_group_aggregates_are_added_to_each_row(spark, uneven_rows):
    result = with_group_aggregates(
        make_df(spark, "n int, k string, v double", uneven_rows),
        ["k"],
        ["count(v) AS c"],
        "n",
    )
    groups = _collect_groups(uneven_rows)
    assert_rows(
        result,
        [
            (*row, sum(other[2] is not None for other in groups[row[1]]))
            for row in uneven_rows
        ],
    )


def test_first_per_key_keeps_entire_row(spark):
    df = make_df(
        spark, "k int, n int, v string", [(1, 2, "b"), (1, 1, None), (None, 5, "c")]
    )
    assert_rows(first_per_key(df, ["k"], ["n"]), [(1, 1, None), (None, 5, "c")])


@pytest.mark.parametrize("at_most", [None, 400])
def test_row_numbers_are_consecutive_across_slices(spark, uneven_rows, at_most):
    df = make_df(spark, "n int, k string, v double", uneven_rows)
    expected = [
        (*row, row_number, len(group))
        for group in _collect_groups(uneven_rows).values()
        for row_number, row in enumerate(
            sorted(group, key=lambda row: (row[2] is None, row[2], row[0])), start=1
        )
    ]
    assert_rows(
        number_rows(df, ["k"], ["v", "n"], "number", size_name="size", at_most=at_most),
        expected,
    )


def test_row_numbers_without_partition_keys(spark):
    numbered = number_rows(spark.range(500), [], ["-id"], "number")
    assert collect_sorted_rows(numbered) == [(n, 500 - n) for n in range(500)]


@pytest.mark.parametrize(
    "limit", [1000, 100, 1], ids=["no group too large", "one", "all"]
)
def test_exact_medians(spark, uneven_rows, monkeypatch, limit):
    monkeypatch.setattr("censario.operators.ordering.MAX_WINDOW_ROWS", limit)
    result = compute_exact_medians(
        make_df(spark, "n int, k string, v double", uneven_rows), ["k"], ["v"], "n"
    )
    groups = _collect_groups(row for row in uneven_rows if row[2] is not None)
    assert_rows(
        result,
        [
            (key, statistics.median(row[2] for row in group))
            for key, group in groups.items()
        ],
    )


@pytest.mark.parametrize("chunk", [10_000, 100])
def test_connected_components_with_chain_hub_and_cycles(spark, draw, settings, chunk):
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": str(chunk)})
    chain = draw.sample(range(-(10**15), 10**15), 1500)
    edges = [*zip(chain, chain[1:]), *((0, n) for n in range(1, 700)), (5000, 5000)]
    edges += [
        (draw.randrange(1000, 1400), draw.randrange(1000, 1400)) for _ in range(250)
    ] * 2
    groups = _collect_groups(
        collect_sorted_rows(
            connected_components(
                make_df(spark, "source bigint, target bigint", edges), chunk
            )
        )
    )
    assert {
        frozenset(node for node, _ in group) for group in groups.values()
    } == brute_force.find_connected_components(edges)


def test_edit_distance_join_matches_brute_force(spark, draw):
    def apply_random_edits(text):
        for _ in range(draw.randrange(4)):
            pos = draw.randrange(len(text) + 1)
            text = (
                text[:pos]
                + draw.choice(["", "A", "Ç", "𝒜"])
                + text[pos + draw.randrange(2) :]
            )
        return text

    sizes = {"hamlet": 3, "town": 40, "city": 260}
    right = [
        (
            key,
            draw.choice(["", "RUA "])
            + "".join(draw.choices("ABÇ", k=draw.randrange(11))),
        )
        for key, size in sizes.items()
        for _ in range(size)
    ]
    left = [(key, apply_random_edits(text)) for key, text in right]
    reference_rows = [(*row, n) for n, row in enumerate([*right, ("city", None)])]
    query_df = make_df(spark, "k string, text string", [*left, ("city", None)])
    result = join_on_edit_distance(
        query_df,
        make_df(spark, "k string, text string, id bigint", reference_rows),
        ["k"],
    )
    pairs = {
        (key, a, right.index((key, b)), brute_force.edit_distance(a, b))
        for (key, a), (right_key, b) in product(left, right)
        if key == right_key
    }
    assert_rows(result, [pair for pair in pairs if pair[3] <= 2])


@pytest.mark.parametrize("max_copies", [10**6, 0], ids=["broadcast", "shuffle"])
def test_box_join_returns_each_pair_once_for_mixed_box_sizes(
    spark, draw, monkeypatch, max_copies
):
    monkeypatch.setattr(
        "censario.operators.spatial_joins.MAX_BROADCAST_COPIES", max_copies
    )

    def generate_boxes():
        for n in range(120):
            x, y = (draw.randrange(-40, 40) / 32 for _ in "xy")
            width, height = (draw.choice([0, 1 / 32, 0.1, 0.5, 3, 100]) for _ in "xy")
            yield n, bbox(x, y, x + width, y + height)
        yield 999, bbox(float("-inf"), 0.0, float("inf"), 0.0)

    left = list(generate_boxes())
    right = list(generate_boxes())
    result = join_boxes(
        make_df(spark, f"a int, p {BOX_TYPE}", left),
        make_df(spark, f"b int, q {BOX_TYPE}", right),
        "p",
        "q",
    )
    expected = [
        (a, b)
        for (a, p), (b, q) in product(left, right)
        if all(
            p[f"{axis}min"] <= q[f"{axis}max"] and q[f"{axis}min"] <= p[f"{axis}max"]
            for axis in "xy"
        )
    ]
    assert_rows(result.select("a", "b"), expected)


@pytest.mark.parametrize(
    "limits",
    [{}, {"max_broadcast": 32, "sites_per_block": 64}],
    ids=["broadcast", "blocks"],
)
def test_nearest_site(spark, draw, monkeypatch, limits):
    monkeypatch.setattr("censario.operators.nearest._MAX_BLOCK_POINTS", 50)
    clustered = [(draw.gauss(-43, 0.001), draw.gauss(-22, 0.001)) for _ in range(300)]
    scattered = [(draw.uniform(-180, 180), draw.uniform(-90, 90)) for _ in range(300)]
    site_coords = [
        *clustered[:200],
        *clustered[:20],
        *scattered[:60],
        (179.9, 0.0),
        (10.5, 5.0),
        (9.5, 5.0),
    ]
    sites = [
        (n, *coords)
        for n, coords in zip(
            draw.sample(range(1000), len(site_coords)), site_coords, strict=True
        )
    ]
    points = [
        (n, *coords)
        for n, coords in enumerate(
            [*clustered[150:], *scattered[50:], (-179.9, 0.0), (10.0, 5.0)]
        )
    ]
    result = find_nearest_site(
        make_df(spark, POINT_SCHEMA, points),
        make_df(spark, POINT_SCHEMA, sites),
        **limits,
    )
    assert_rows(
        result,
        [(n, *brute_force.nearest(x, y, sites)) for n, x, y in points],
        tolerance=1e-7,
    )


def test_nearest_site_with_one_site_or_none(spark):
    points = make_df(spark, POINT_SCHEMA, [(1, 0.0, 0.0)])
    assert_rows(
        find_nearest_site(points, make_df(spark, POINT_SCHEMA, [(7, 0.0, 0.0)])),
        [(1, 7, 0.0)],
    )
    assert_rows(
        find_nearest_site(points, make_df(spark, POINT_SCHEMA, [])), [(1, None, None)]
    )


def test_hubs_spanning_many_partitions_merge_in_two_passes(spark, settings):
    settings({"spark.sql.shuffle.partitions": "32"})
    edges = spark.range(100, 3100).selectExpr(
        "if(id % 3 = 0, 0, id % 100) AS source", "id AS target"
    )
    with patch.object(components, "_shrink", wraps=components._shrink) as shrink_spy:
        component_by_node = dict(collect_sorted_rows(connected_components(edges)))
    assert shrink_spy.call_count == 2
    assert len(set(component_by_node.values())) == 100
    assert all(
        component_by_node[hub] == component_by_node[spoke]
        for hub, spoke in collect_sorted_rows(edges)
    )


def test_shortest_path_through_every_block_converges_in_one_pass(spark):
    path = [(x if y % 2 else 19 - x, y) for y in range(20) for x in range(20)]
    edges = make_df(
        spark,
        EDGE_SCHEMA,
        [
            (n, 1.0, n == 0, *start, *end)
            for n, (start, end) in enumerate(pairwise(path))
        ],
    )
    with patch.object(
        shortest_paths, "_in_blocks", wraps=shortest_paths._in_blocks
    ) as in_blocks_spy:
        result = distance_to_sources(edges, 512)
    assert in_blocks_spy.call_count == 1
    assert_rows(result, [(n, 1, max(n - 1, 0)) for n in range(399)])


def test_shortest_paths_across_blocks_match_brute_force(spark, draw):
    lattice = product(range(14), range(14), (0, 1))
    endpoints = [
        ((x, y), (x + dx, y + 1 - dx)) for x, y, dx in lattice if draw.random() < 0.6
    ]
    endpoints += [*endpoints[:9], ((3, 3), (3, 3)), ((50, 50), (51, 50))]
    edges = [
        (n, draw.choice([0.0, 1.0, draw.uniform(0, 9)]), n in (20, 21), a, b)
        for n, (a, b) in enumerate(endpoints)
    ]
    result = distance_to_sources(
        make_df(
            spark, EDGE_SCHEMA, [(*edge[:3], *edge[3], *edge[4]) for edge in edges]
        ),
        32,
    )
    assert_rows(result, brute_force.distances_to_sources(edges))


@pytest.mark.parametrize("max_task_rows", [100, 10], ids=["in tasks", "across tasks"])
def test_raking_matches_both_margins_and_preserves_odds_ratios(spark, max_task_rows):
    rng = np.random.default_rng(1)
    seeds = rng.uniform(1, 50, (34, 4))
    totals = rng.uniform(10, 1000, 34)
    groups = np.array([0] * 30 + [1] * 3 + [2])
    rows = list(
        zip(range(34), groups.tolist(), totals.tolist(), seeds.tolist(), strict=True)
    )
    targets = [
        (group, (np.array([0.5, 0.3, 0.2, 0]) * totals[groups == group].sum()).tolist())
        for group in (0, 1)
    ]
    result = rake(
        make_df(spark, "n bigint, g bigint, total double, seed array<double>", rows),
        make_df(spark, "g bigint, targets array<double>", targets),
        row_id="n",
        group="g",
        width=4,
        max_task_rows=max_task_rows,
    )
    fitted = np.array([row[2] for row in collect_sorted_rows(result)])
    assert fitted.sum(axis=1) == pytest.approx(totals[:33], rel=1e-8)
    for group, group_targets in targets:
        members = np.flatnonzero(groups == group)
        assert fitted[members].sum(axis=0) == pytest.approx(group_targets, rel=1e-8)
        assert np.linalg.matrix_rank(fitted[members] / seeds[members], tol=1e-9) == 1


@pytest.mark.parametrize("recall", [0.98, 1])
def test_approx_neighbours_recall_with_duplicate_vectors(spark, monkeypatch, recall):
    monkeypatch.setattr(similarity, "ROWS_PER_PIVOT", 40)
    monkeypatch.setattr(similarity, "MAX_BLOCK_SITES", 30)
    monkeypatch.setattr(similarity, "MAX_BLOCK_QUERIES", 400)
    vectors = np.random.default_rng(2).normal(size=(900, 8))
    vectors[600:] = vectors[0]
    result = similarity.find_approx_neighbours(
        make_df(spark, VECTOR_SCHEMA, list(enumerate(vectors.tolist()))), 5, recall
    )
    rows = collect_sorted_rows(result.select("id", "rank_no", "peer", "distance"))
    assert brute_force.neighbour_recall(dict(enumerate(vectors)), rows, 5) >= (
        1 if recall == 1 else 0.95
    )


@pytest.mark.parametrize(("size", "copies"), [(2_000, 0), (8_000, 0), (3_000, 1_000)])
def test_inverted_list_sizes_stay_bounded_beyond_pivot_broadcast_limit(
    spark, monkeypatch, size, copies
):
    monkeypatch.setattr(similarity, "ROWS_PER_PIVOT", 32)
    monkeypatch.setattr(similarity, "MAX_PIVOTS", 12)
    calls, original_search = [], similarity._search
    monkeypatch.setattr(
        similarity,
        "_search",
        lambda *args, **kwargs: calls.append(args) or original_search(*args, **kwargs),
    )
    vectors = np.random.default_rng(4).normal(size=(size, 4))
    # Add skew: a third of the vectors are tightly clustered or identical.
    vectors[: size // 3] *= 0.01
    vectors[:copies] = vectors[0]
    result = similarity.find_approx_neighbours(
        make_df(spark, VECTOR_SCHEMA, list(enumerate(vectors.tolist()))), 5
    )
    rows = collect_sorted_rows(result.select("id", "rank_no", "peer", "distance"))
    assert brute_force.neighbour_recall(dict(enumerate(vectors)), rows, 5) >= 0.95
    sites, queries, _ = calls[-1]
    list_sizes = sites.groupBy("block").count()
    assert list_sizes.selectExpr("max(count)").first()[0] <= 4 * 32
    # Regardless of input size, comparisons per point average at most 20 times the target list size.
    assert (
        queries.join(list_sizes, "block").selectExpr("sum(count)").first()[0]
        <= 20 * 32 * size
    )


@pytest.mark.parametrize("size", [0, 1, 3])
def test_approx_neighbours_with_fewer_than_k_candidates(spark, size):
    result = similarity.find_approx_neighbours(
        make_df(spark, VECTOR_SCHEMA, [(n, [1.0, 2.0]) for n in range(size)]), 5
    )
    assert collect_sorted_rows(result.select("id", "peer")) == [
        (a, b) for a in range(size) for b in range(size) if a != b
    ]


def test_k_means_recovers_clusters_regardless_of_partitioning(spark):
    centres = np.array([[0, 0], [10, 0], [0, 10]])
    vectors = centres[np.arange(900) % 3] + np.random.default_rng(3).normal(
        size=(900, 2)
    )
    points = make_df(spark, VECTOR_SCHEMA, list(enumerate(vectors.tolist())))
    baseline, repartitioned = (
        collect_sorted_rows(k_means(df, 3)[0].select("id", "cluster_no"))
        for df in (points, points.repartition(5))
    )
    assert baseline == repartitioned
    assert (
        len({(n % 3, cluster) for n, cluster in baseline})
        == len({cluster for _, cluster in baseline})
        == 3
    )


@pytest.mark.parametrize("distinct", [0, 2, 6])
def test_k_means_with_few_distinct_vectors(spark, distinct):
    points = make_df(
        spark, VECTOR_SCHEMA, [(n, [float(n // 4), 0.5]) for n in range(4 * distinct)]
    )
    assignments, centroids = k_means(points, 5)
    assert {row.cluster_no for row in assignments.collect()} == set(
        range(1, min(distinct, 5) + 1)
    )
    assert len(centroids) == min(distinct, 5)
