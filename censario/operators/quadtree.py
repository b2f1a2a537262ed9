"""A skew-resistant shuffle join on map tiles that bounds the work per task, regardless of feature density.

Bounding boxes from both sides are counted per tile. Skewed tiles are split recursively, two quadtree levels at a
time. Splitting stops when it no longer separates the boxes, because they cover the cell or overlap each other.
Most such pairs really do intersect, so each side of that cell is hash-sharded instead, and every shard is joined
to every shard of the other side. Duplicate rows are collapsed into counts, which are distributed across the shards
and expanded back into rows only after the join.

The tree is built from envelopes alone. Rows are then routed to its leaves through lookups and shuffled once, or twice
if their cell is sharded.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial
from math import isqrt

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from censario.functions.sql import exprs, listed, quoted
from censario.operators.joins import join_salted
from censario.sources.folders import checkpoint

# Number of finest-level cells along each axis of a tile.
CELLS_PER_TILE = 4096
MAX_BROADCAST_CELLS = 500_000

_DEPTH = CELLS_PER_TILE.bit_length() - 1
_STEP = 2
_CELL = ("_depth", "_tile_x", "_tile_y")
_SIDES = ("left", "right")
# Joins the rows at one depth to the split plan for their cell.
_Lookup = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class CellLimits:
    """Skew thresholds per cell: the maximum ``rows`` across both sides and the maximum ``pairs`` to compare."""

    rows: int = 100_000
    pairs: int = 16_000_000


def join_on_quadtree(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    limits: CellLimits = CellLimits(),
) -> DataFrame:
    """Return candidate row pairs with equal ``keys``, each at most once, including all pairs whose spans overlap.

    Each side must have one row per tile (``_tile_x``, ``_tile_y``) that a box covers, with the box's envelope in
    finest-level cells as ``_left_span`` or ``_right_span``. Duplicate input rows each produce their own pairs.
    """
    sides = {
        side: rows.selectExpr("*", "0 AS _depth")
        for side, rows in zip(_SIDES, (left, right), strict=True)
    }
    cell = [*keys, *_CELL]
    levels, sharded_sides = _build_quadtree(sides, cell, limits)
    join_keys = [*cell, "_left_piece", "_right_piece"]
    left_routed, right_routed = (
        _route(sides[own], own, other, levels, own in sharded_sides)
        for own, other in (_SIDES, _SIDES[::-1])
    )
    # Deduplicate by reference point: keep a pair only in the cell containing the lower-left corner of its overlap.
    dedup_conditions = (
        f"_tile_{axis} = {_ancestor_cell_expr(f'greatest(_left_span.{axis}min, _right_span.{axis}min)')}"
        for axis in "xy"
    )
    pairs = (
        left_routed.join(right_routed, join_keys)
        .filter(" AND ".join(dedup_conditions))
        .drop(*join_keys, "_left_span", "_right_span")
    )
    for side in sorted(sharded_sides):
        pairs = _replicate_rows(pairs, f"_{side}_copies").drop(f"_{side}_copies")
    return pairs


def _build_quadtree(
    sides: dict[str, DataFrame], cell: list[str], limits: CellLimits
) -> tuple[list[_Lookup], set[str]]:
    """Return a split-plan lookup for each depth with skewed cells, and the sides that are sharded in any cell."""
    left_boxes, right_boxes = (
        rows.selectExpr(
            *cell,
            f"_{side}_span AS span",
            *(f"{int(side == name)}L AS n_{name}" for name in _SIDES),
        )
        for side, rows in sides.items()
    )
    boxes = left_boxes.union(right_boxes)
    levels = []
    sharded_sides = set()
    while True:
        skewed_cells = checkpoint(_find_skewed_cells(boxes, cell, limits))
        stats = skewed_cells.selectExpr(
            "count(*) AS cells", *(f"any(_dealt.n_{s} > 1) AS {s}" for s in _SIDES)
        ).first()
        if not stats.cells:
            return levels, sharded_sides
        sharded_sides.update(side for side in _SIDES if stats[side])
        levels.append(
            partial(
                _join_split_plan,
                crowded=skewed_cells,
                cell=cell,
                few=stats.cells <= MAX_BROADCAST_CELLS,
            )
        )
        child_boxes = _descend_to_children(levels[-1](boxes).filter("_split"), "span")
        boxes = checkpoint(
            child_boxes.groupBy(*cell, "span").agg(
                *exprs(*(f"sum(n_{s}) AS n_{s}" for s in _SIDES))
            )
        )


def _find_skewed_cells(
    boxes: DataFrame, cell: list[str], limits: CellLimits
) -> DataFrame:
    """Return the skewed cells with a ``_split`` flag and, for unsplit cells, each side's shard count in ``_dealt``."""
    child_count = " * ".join(
        f"size({_child_indices_expr('span', axis, str(_STEP))})" for axis in "xy"
    )
    count_exprs = [f"sum(n_{side}) AS n_{side}" for side in _SIDES]
    growth_exprs = [
        f"try_divide(sum(n_{side} * {child_count}), sum(n_{side})) AS {side}_growth"
        for side in _SIDES
    ]
    split_halves_pairs = f"left_growth * right_growth <= {4**_STEP / 2}"

    def shard_count_expr(own: str, other: str) -> str:
        pairs_per_row = f"least(greatest(n_{other}, 1), {isqrt(limits.pairs)})"
        return f"int(ceil(n_{own} / least({limits.rows / 2}, {limits.pairs} / {pairs_per_row}))) AS n_{own}"

    return (
        boxes.groupBy(*cell)
        .agg(*exprs(*count_exprs, *growth_exprs))
        .filter(
            f"n_left + n_right > {limits.rows} OR double(n_left) * n_right > {limits.pairs}"
        )
        .selectExpr(
            "*", f"_depth < {_DEPTH} AND ({split_halves_pairs}) IS TRUE AS _split"
        )
        .selectExpr(
            *cell,
            "_split",
            f"if(_split, NULL, struct({shard_count_expr(*_SIDES)}, {shard_count_expr(*_SIDES[::-1])})) AS _dealt",
        )
    )


def _join_split_plan(
    rows: DataFrame, crowded: DataFrame, cell: list[str], few: bool
) -> DataFrame:
    return (
        rows.join(broadcast(crowded), cell, "left")
        if few
        else join_salted(rows, crowded, cell, "left", "*")
    )


def _route(
    rows: DataFrame, own: str, other: str, levels: Sequence[_Lookup], is_dealt: bool
) -> DataFrame:
    """Replicate each row to every leaf cell it covers, once per shard of the other side in that cell."""
    columns = list(map(quoted, rows.columns))
    rows = rows.selectExpr("*", "struct(1 AS n_left, 1 AS n_right) AS _pieces")
    for with_split_plan in levels:
        rows = _descend_to_children(with_split_plan(rows), f"_{own}_span").selectExpr(
            *columns, "coalesce(_dealt, _pieces) AS _pieces"
        )
    rows = rows.filter(f"_pieces.n_{other} > 0")
    sharded = (
        _assign_shards(rows, columns, own)
        if is_dealt
        else rows.selectExpr("*", f"0 AS _{own}_piece")
    )
    sharded = sharded.selectExpr(
        "* EXCEPT (_pieces)", f"_pieces.n_{other} AS _{other}_piece"
    )
    # Force a sort-merge join: Spark's size estimates ignore the replication and could trigger a broadcast.
    return _replicate_rows(sharded, f"_{other}_piece").hint("merge")


def _replicate_rows(rows: DataFrame, count_col: str) -> DataFrame:
    """Repeat each row ``count_col`` times, replacing that column with a 0-based replica index."""
    other_cols = f"* EXCEPT ({count_col})"
    # The count column must come first. If it follows a struct that Spark prunes, another column is dropped with it.
    return rows.selectExpr(count_col, other_cols).selectExpr(
        other_cols, f"explode(sequence(0, {count_col} - 1)) AS {count_col}"
    )


def _assign_shards(rows: DataFrame, columns: list[str], side: str) -> DataFrame:
    """Add each row's shard index and the number of duplicates it represents in that shard.

    Duplicate rows have the same hash, so they are distributed round-robin starting from their hash shard. The
    assignment does not depend on row order, so it is deterministic across task retries.
    """
    shard_count = f"_pieces.n_{side}"
    shard_col = f"_{side}_piece"
    copies_col = f"_{side}_copies"
    sharded = (
        rows.filter(f"{shard_count} > 1")
        .groupBy(*columns, "_pieces")
        .agg(*exprs("count(*) AS _equal"))
        .selectExpr(
            "*", f"explode(sequence(0L, least(_equal, {shard_count}) - 1)) AS _turn"
        )
        .selectExpr(
            *columns,
            "_pieces",
            f"int(pmod(hash({listed(columns)}) + _turn, {shard_count})) AS {shard_col}",
            f"int((_equal - _turn - 1) DIV {shard_count} + 1) AS {copies_col}",
        )
    )
    return (
        rows.filter(f"{shard_count} <= 1")
        .selectExpr("*", f"0 AS {shard_col}", f"1 AS {copies_col}")
        .unionByName(sharded)
    )


def _descend_to_children(rows: DataFrame, span_col: str) -> DataFrame:
    """Explode rows in split cells into the child cells they cover, leaving other rows unchanged."""
    step = f"if(_split, {_STEP}, 0)"
    for axis in "xy":
        rows = rows.selectExpr(
            f"* EXCEPT (_tile_{axis})",
            f"explode({_child_indices_expr(span_col, axis, step)}) AS _tile_{axis}",
        )
    return rows.selectExpr("* EXCEPT (_depth)", f"_depth + {step} AS _depth")


def _child_indices_expr(span_col: str, axis: str, step: str) -> str:
    first = f"shiftleft(_tile_{axis}, {step})"
    last = f"shiftleft(_tile_{axis} + 1, {step}) - 1"
    bounds = (
        _ancestor_cell_expr(f"{span_col}.{axis}{bound}", f"_depth + {step}")
        for bound in ("min", "max")
    )
    return f"sequence({listed(f'least(greatest({bound}, {first}), {last})' for bound in bounds)})"


def _ancestor_cell_expr(finest_cell: str, depth: str = "_depth") -> str:
    return f"shiftright({finest_cell}, {_DEPTH} - ({depth}))"
