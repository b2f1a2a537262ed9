"""Spatial joins implemented as equi-joins on map tiles. Coordinates are in degrees."""

from collections.abc import Collection, Mapping

from pyspark.sql import DataFrame, Row

from censario.functions.geometry import (
    METRES_PER_DEGREE,
    SIDES,
    make_envelope,
    envelopes_intersect,
    z_order,
)
from censario.functions.sql import exprs, listed, literal, literals
from censario.operators.quadtree import CELLS_PER_TILE, CellLimits, join_on_quadtree
from censario.sources.folders import checkpoint
from censario.sources.wkb import explode_paths, explode_segments

# Tile width and height at the finest level. Each level up is ``_SPAN`` times as large. A box is assigned to the
# finest level at which it is at most ``_SPAN`` tiles across, so no box is replicated more than 17 x 17 times.
SQUARE_TILES = {"x": 1 / 32, "y": 1 / 32}
_FLAT_TILES = {"x": 1 / 32, "y": 1 / 256}
_SPAN = 16
_LEVELS = 5

# A broadcast join compares each row with every broadcast box in the same tile. If the broadcast side exceeds the limit
# on replicated rows or boxes per tile, both sides are shuffled instead and dense tiles are split to ``CELL_LIMITS``.
MAX_BROADCAST_COPIES = 500_000
MAX_BROADCAST_PER_TILE = 4_000
CELL_LIMITS = CellLimits()

Tile = Mapping[str, float]


def join_boxes(
    left: DataFrame,
    right: DataFrame,
    left_box: str,
    right_box: str,
    tile: Tile = SQUARE_TILES,
    left_levels: Collection[int] | None = None,
) -> DataFrame:
    """Join rows whose envelopes overlap or touch, returning each pair once. The inputs must not share column names.

    Each pair is joined at the tile level of its larger box, so one very large feature does not coarsen the whole grid.
    ``right`` should be the side with fewer, narrower rows. Passing ``left_levels`` avoids a scan of ``left``; it must
    contain each :func:`tile_level_expr` value of the left boxes exactly once.
    """
    if left_levels is None:
        left_levels = left.selectExpr(
            f"collect_set({tile_level_expr(left_box, tile)})"
        ).first()[0]
    return _join_on_tiles(left, right, left_box, right_box, left_levels, tile)


def join_points_to_boxes(
    points: DataFrame, boxes: DataFrame, envelope: str, tile: Tile = SQUARE_TILES
) -> DataFrame:
    """Join each point (``x``, ``y``) to every row whose envelope contains it. Only ``boxes`` is scanned up front."""
    return _join_on_tiles(
        points, boxes, make_envelope("x", "y", "x", "y"), envelope, [0], tile
    )


def tile_level_expr(envelope: str, tile: Tile = SQUARE_TILES) -> str:
    """Return a SQL expression that assigns an envelope to one of five tile levels based on its size."""
    extents = listed(
        f"({envelope}.{axis}max - {envelope}.{axis}min) / {literal(size)}"
        for axis, size in tile.items()
    )
    cases = (
        f"WHEN greatest({extents}) <= {_SPAN ** (level + 1)} THEN {level}"
        for level in range(_LEVELS - 1)
    )
    return f"CASE {' '.join(cases)} ELSE {_LEVELS - 1} END"


def _tile_index_expr(degrees: str, base_size: float, level: str) -> str:
    sizes = literals(base_size * _SPAN**step for step in range(_LEVELS))
    # Clamp the coordinate so an infinite bound cannot generate an unbounded tile range.
    return f"floor(least(greatest({degrees}, -1024), 1024) / array({sizes})[{level}])"


def _covered_tiles_expr(envelope: str, axis: str, tile: Tile, level: str) -> str:
    """Return a SQL expression for the tile indices an envelope covers along one axis."""
    return f"sequence({listed(_tile_index_expr(f'{envelope}.{axis}{end}', tile[axis], level) for end in ('min', 'max'))})"


def _collect_tile_stats(rows: DataFrame, envelope: str, tile: Tile) -> Row:
    """Collect the ``levels`` in use, replicated row count (``copies``) and max boxes starting in a tile (``most``)."""
    copies = " * ".join(
        f"size({_covered_tiles_expr(envelope, axis, tile, '_level')})" for axis in tile
    )
    corner_tile = (
        _tile_index_expr(f"{envelope}.{axis}min", size, "_level")
        for axis, size in tile.items()
    )
    totals = (
        "collect_set(_level) AS levels",
        "coalesce(sum(copies), 0) AS copies",
        "coalesce(max(boxes), 0) AS most",
    )
    return (
        rows.selectExpr("*", f"{tile_level_expr(envelope, tile)} AS _level")
        .groupBy(*exprs("_level", *corner_tile))
        .agg(*exprs(f"sum({copies}) AS copies", "count(*) AS boxes"))
        .selectExpr(*totals)
        .first()
    )


def _join_on_tiles(
    left: DataFrame,
    right: DataFrame,
    left_box: str,
    right_box: str,
    left_levels: Collection[int],
    tile: Tile,
) -> DataFrame:
    level = "greatest(_left_level, _right_level)"

    def explode_tiles(
        rows: DataFrame,
        envelope: str,
        level_col: str,
        other_level_col: str,
        other_levels: Collection[int],
    ) -> DataFrame:
        levels = f"explode(array({literals(other_levels or [0])})) AS {other_level_col}"
        rows = rows.selectExpr(
            "*", f"{tile_level_expr(envelope, tile)} AS {level_col}", levels
        )
        for axis in tile:
            rows = rows.selectExpr(
                "*",
                f"explode({_covered_tiles_expr(envelope, axis, tile, level)}) AS _tile_{axis}",
            )
        return rows

    def with_cell_span(rows: DataFrame, envelope: str, output_col: str) -> DataFrame:
        bounds = (
            _tile_index_expr(
                f"{envelope}.{side}", tile[side[0]] / CELLS_PER_TILE, level
            )
            for side in SIDES
        )
        return rows.selectExpr("*", f"{make_envelope(*bounds)} AS {output_col}")

    # Spark's size estimates ignore the replication, so choose between a broadcast and a shuffle from actual counts.
    stats = _collect_tile_stats(right, right_box, tile)
    left = explode_tiles(left, left_box, "_left_level", "_right_level", stats.levels)
    right = explode_tiles(right, right_box, "_right_level", "_left_level", left_levels)
    if (
        stats.copies * max(len(left_levels), 1) > MAX_BROADCAST_COPIES
        or stats.most > MAX_BROADCAST_PER_TILE
    ):
        sides = with_cell_span(left, left_box, "_left_span"), with_cell_span(
            right, right_box, "_right_span"
        )
        return join_on_quadtree(
            *sides, ["_left_level", "_right_level"], CELL_LIMITS
        ).filter(envelopes_intersect(left_box, right_box))
    join_keys = ["_left_level", "_right_level", "_tile_x", "_tile_y"]
    pairs = left.join(right.hint("broadcast"), join_keys)
    # Deduplicate pairs that share several tiles: keep only the tile containing the intersection's lower-left corner.
    dedup_filters = [
        f"_tile_{axis} = {_tile_index_expr(f'greatest({left_box}.{axis}min, {right_box}.{axis}min)', size, level)}"
        for axis, size in tile.items()
    ]
    return pairs.filter(
        " AND ".join([envelopes_intersect(left_box, right_box), *dedup_filters])
    ).drop(*join_keys)


def join_points_to_polygons(points: DataFrame, polygons: DataFrame) -> DataFrame:
    """Join each point (``x``, ``y``) to every ``wkb`` polygon containing it, including boundaries and excluding holes.

    ``points`` must have a unique key, and duplicate polygon rows are dropped. Uses ray casting: a point is inside if
    an eastward ray crosses an odd number of edges. Points are joined only to edges at their latitude, using wide, short
    tiles, so a polygon with many points or thousands of vertices is spread across tasks.
    """
    attributes = [name for name in polygons.columns if name != "wkb"]
    shapes = polygons.distinct().selectExpr(
        "*", "monotonically_increasing_id() AS shape"
    )
    rings = explode_paths(shapes).selectExpr("*", "array_min(xs) AS west")
    # A ray starting west of a ring crosses it an even number of times, so those points can be skipped.
    search_box = make_envelope(
        "west", "least(y1, y2)", "greatest(x1, x2)", "greatest(y1, y2)"
    )
    endpoints = ("if(y1 <= y2, x1, x2) AS x_low", "if(y1 <= y2, x2, x1) AS x_high")
    edges = explode_segments(checkpoint(rings)).selectExpr(
        *attributes, "shape", "part", f"{search_box} AS shadow", *endpoints
    )
    cross_product = "(x_high - x_low) * (y - shadow.ymin) - (shadow.ymax - shadow.ymin) * (x - x_low)"
    crossings = f"count_if({cross_product} > 0 AND y < shadow.ymax)"
    on_edge = f"any({cross_product} = 0 AND x >= least(x_low, x_high))"
    return (
        join_points_to_boxes(points, edges, "shadow", _FLAT_TILES)
        .groupBy(*points.columns, *attributes, "shape", "part")
        .agg(*exprs(f"{on_edge} OR {crossings} % 2 = 1 AS inside"))
        .filter("inside")
        .drop("shape", "part", "inside")
    )


def distance_to_lines(points: DataFrame, lines: DataFrame, reach_m: float) -> DataFrame:
    """Compute ``distance_m`` from each distinct point (``x``, ``y``) to the nearest ``wkb`` line, if under ``reach_m``.

    Distances use a local planar projection that is true to scale at the point.
    """
    dy = literal(reach_m / METRES_PER_DEGREE)
    dx = f"{dy} / cos(radians(least(greatest(abs(y1), abs(y2)) + {dy}, 90)))"
    west = f"least(x1, x2) - {dx}"
    east = f"greatest(x1, x2) + {dx}"
    search_box = make_envelope(
        west, f"least(y1, y2) - {dy}", east, f"greatest(y1, y2) + {dy}"
    )
    segments = explode_segments(explode_paths(lines.selectExpr("wkb").distinct())).drop(
        "part"
    )
    query_points = points.selectExpr("x", "y", "cos(radians(y)) AS scale")
    segment_fraction = "least(greatest(coalesce(try_divide(px * sx + py * sy, sx * sx + sy * sy), 0), 0), 1)"
    return (
        join_points_to_boxes(
            query_points,
            checkpoint(segments.selectExpr("*", f"{search_box} AS reach")),
            "reach",
        )
        .selectExpr(
            "x",
            "y",
            "(x - x1) * scale AS px",
            "y - y1 AS py",
            "(x2 - x1) * scale AS sx",
            "y2 - y1 AS sy",
        )
        .selectExpr("*", f"{segment_fraction} AS along")
        .selectExpr("x", "y", "px - along * sx AS east", "py - along * sy AS north")
        .groupBy("x", "y")
        .agg(
            *exprs(
                f"{METRES_PER_DEGREE} * sqrt(min(east * east + north * north)) AS distance_m"
            )
        )
        .filter(f"distance_m < {literal(reach_m)}")
    )


def add_spatial_order(rows: DataFrame, x: str, y: str, row_id: str) -> DataFrame:
    """Add a ``serial`` column that increases along a Z-order curve, and checkpoint the result.

    When ``n`` is a power of two, ``serial DIV n`` identifies spatially compact blocks of at most ``n`` rows,
    regardless of spatial skew.
    """
    partitioned = rows.selectExpr("*", f"{z_order(x, y)} AS _z").repartitionByRange(
        "_z", row_id
    )
    numbered = partitioned.sortWithinPartitions("_z", row_id).selectExpr(
        "*", "monotonically_increasing_id() AS serial"
    )
    return checkpoint(numbered.drop("_z"))
