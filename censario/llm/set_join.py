"""Exact, size-aware Jaccard similarity self-join.

Candidates come from prefix filtering: with tokens sorted rarest first, two similar sets share a token in their
prefixes, and two tokens if the prefixes are extended by one. Small sets are indexed by every pair of those tokens,
which keeps posting lists short even when individual tokens are common. Large sets would generate too many pairs, so
they are indexed by single tokens. A cost model chooses the size boundary between the two (Deng, Tao and Li, 2018,
"Overlap set similarity joins with theoretical guarantees").

Posting lists are never exploded into row pairs. Each list has a leader, and a set is compared once with each of its
leaders, which resolves a cluster of near-duplicates in linear time. The other members are compared in tiles of
bounded size, and a set that resembles its leader is shuffled as their symmetric difference. In any similar pair, the
smaller set's overlap upper bound must meet the threshold even against a set of its own size; members that fail this
positional filter are never compared with each other.
"""

from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from censario.functions.sql import exprs, listed
from censario.llm.batches import take_with_fallback, concat_ranges
from censario.llm.frames import stored
from censario.operators.joins import join_aggregated_lookup, with_group_aggregates

# Approximate number of tokens in each of a tile's two blocks.
TILE_TOKENS = 250_000
# Approximate number of posting list entries a task can scan in the time it takes to shuffle and join one signature.
ENTRIES_PER_SIGNATURE = 500

_SIZE_CLASSES_PER_DOUBLING = 4
# Fixed overhead per set in a tile, measured in tokens.
_SET_TOKENS = 24
# Bit flags that make up a member's kind. Two members are compared if the OR of their kinds has both bits set.
_OPEN, _FAR_REACHING = 1, 2
_KINDS = range(4)


def find_similar_sets(
    sets: DataFrame,
    threshold: Fraction,
    *,
    spanning: bool = False,
    boundary: int | None = None,
    tile_tokens: int = TILE_TOKENS,
) -> DataFrame:
    """Return edges (``source``, ``target``, ``jaccard``) between sets whose similarity is at least ``threshold``.

    ``sets`` (``set_id``, ``tokens``) should already be materialized. The result may contain duplicate edges. With
    ``spanning``, edges between sets that are already connected may be omitted. Sets with at least ``boundary`` tokens
    are treated as large; this affects performance but never the result.
    """
    ordered = stored(_order_tokens_by_rarity(sets, threshold), "ordered-sets")
    boundary = choose_size_boundary(ordered) if boundary is None else boundary
    members = _assign_leaders(
        _build_signatures(ordered, threshold, boundary), threshold
    )
    members = stored(_compare_to_leader(members, ordered, threshold), "list-members")
    leader_edges = members.filter("linked").selectExpr(
        "leader AS source", "set_id AS target", "jaccard"
    )
    kind_expr = f"if(linked AND {spanning}, 0, {_OPEN}) + if(far_reaching, {_FAR_REACHING}, 0) AS kind"
    tiles = _tiles(members.selectExpr("*", kind_expr), ordered, tile_tokens)
    scan = partial(_scan_tile, threshold=threshold, spanning=spanning)
    return leader_edges.unionByName(
        tiles.groupBy("leader", "low", "high").applyInArrow(
            lambda tile: scan(tile), "source bigint, target bigint, jaccard double"
        )
    )


def choose_size_boundary(ordered: DataFrame) -> int:
    """Choose the size below which sets are small, minimizing the total cost of pair signatures and list scans."""
    saving_expr = (
        f"sum(prefix + listed / {ENTRIES_PER_SIGNATURE} - prefix * (prefix + 1) / 2)"
    )
    size_classes = ordered.groupBy(
        *exprs(f"floor({_SIZE_CLASSES_PER_DOUBLING} * log2(size))")
    )
    rows = sorted(
        size_classes.agg(
            *exprs("max(size) + 1 AS above", f"{saving_expr} AS saving")
        ).collect()
    )
    return [0, *(row.above for row in rows)][
        np.argmax(np.cumsum([0, *(row.saving for row in rows)]))
    ]


def min_overlap(size: str, threshold: Fraction) -> str:
    """Return a SQL expression for the minimum overlap between a set of this size and any similar set."""
    return f"(({threshold.numerator} * {size} + {threshold.denominator - 1}) DIV {threshold.denominator})"


def _meets_threshold(overlap: str, size_sum: str, threshold: Fraction) -> str:
    return f"{threshold.numerator + threshold.denominator}L * {overlap} >= {threshold.numerator} * ({size_sum})"


def _order_tokens_by_rarity(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Sort each set's shared ``tokens`` rarest first, dropping sets with too few to meet the threshold.

    Also returns the original ``size``, the ``prefix`` length, and the summed document frequency of the prefix tokens
    as ``listed``.
    """
    tokens = sets.selectExpr(
        "set_id", "bigint(size(tokens)) AS size", "explode(tokens) AS token"
    )
    return (
        with_group_aggregates(
            tokens, ["token"], ["count(*) AS holders"], spread_by="set_id"
        )
        .filter("holders > 1")
        .groupBy("set_id", "size")
        .agg(*exprs("sort_array(collect_list(struct(holders, token))) AS shared"))
        .selectExpr(
            "*", f"size(shared) - {min_overlap('size', threshold)} + 1 AS prefix"
        )
        .filter("prefix > 0")
        .selectExpr(
            "set_id",
            "size",
            "shared.token AS tokens",
            "prefix",
            "aggregate(slice(shared.holders, 1, int(prefix)), 0L, (total, holders) -> total + holders) AS listed",
        )
    )


def _build_signatures(
    ordered: DataFrame, threshold: Fraction, boundary: int
) -> DataFrame:
    """Build each set's posting list entries. ``reach`` bounds its overlap with any set first matched in that list."""
    sets = ordered.selectExpr("*", "1 - size(tokens) / size AS oddness")
    pair_signatures = (
        sets.filter(f"size < {boundary}")
        .selectExpr("*", "posexplode(slice(tokens, 1, int(prefix) + 1)) AS (at, token)")
        .selectExpr("*", "explode(slice(tokens, 1, at)) AS earlier")
        .selectExpr(
            "set_id",
            "size",
            "oddness",
            "xxhash64(earlier, token) AS list",
            "size(tokens) - at + 1 AS reach",
        )
    )
    # Include small sets big enough to match a large set, and sets that can match on one token, which forms no pair.
    token_signatures = (
        sets.filter(
            f"size >= {min_overlap(str(boundary), threshold)} OR {min_overlap('size', threshold)} = 1"
        )
        .selectExpr("*", "posexplode(slice(tokens, 1, int(prefix))) AS (at, token)")
        .selectExpr(
            "set_id", "size", "oddness", "token AS list", "size(tokens) - at AS reach"
        )
    )
    return pair_signatures.unionByName(token_signatures)


def _assign_leaders(signatures: DataFrame, threshold: Fraction) -> DataFrame:
    """Pair each ``set_id`` with the ``leader`` of each of its posting lists.

    The leader is the member with the lowest fraction of exclusive tokens.
    """
    agg_exprs = [
        "min_by(set_id, struct(oddness, size, set_id)) AS leader",
        "min(size) AS smallest",
    ]
    return (
        with_group_aggregates(signatures, ["list"], agg_exprs, spread_by="set_id")
        .filter(
            f"set_id != leader AND {_meets_threshold('reach', 'size + smallest', threshold)}"
        )
        .groupBy("leader", "set_id")
        .agg(
            *exprs(
                f"any({_meets_threshold('reach', '2 * size', threshold)}) AS far_reaching"
            )
        )
    )


def _compare_to_leader(
    members: DataFrame, ordered: DataFrame, threshold: Fraction
) -> DataFrame:
    """Flag members similar to their leader as ``linked``; add the symmetric ``difference`` if cheaper to shuffle."""
    leaders = ordered.selectExpr("set_id AS leader", "struct(size, tokens) AS head")
    difference_expr = (
        "concat(array_except(tokens, head.tokens), array_except(head.tokens, tokens))"
    )
    return (
        join_aggregated_lookup(
            members,
            leaders,
            ["leader"],
            ["any_value(head, true) AS head"],
            spread_by="set_id",
        )
        .join(ordered, "set_id")
        .selectExpr("*", "size(array_intersect(tokens, head.tokens)) AS overlap")
        .selectExpr(
            "*",
            f"if(2 * overlap > size(head.tokens), {difference_expr}, NULL) AS difference",
        )
        .selectExpr(
            *(
                "leader",
                "set_id",
                "far_reaching",
                "size",
                "size(tokens) AS shared",
                "difference",
            ),
            f"{_SET_TOKENS} + size(coalesce(difference, tokens)) AS weight",
            "overlap / (size + head.size - overlap) AS jaccard",
            f"{_meets_threshold('overlap', 'size + head.size', threshold)} AS linked",
        )
    )


def _tiles(members: DataFrame, ordered: DataFrame, tile_tokens: int) -> DataFrame:
    """Hash-partition the members of each kind into blocks, and replicate them to one tile per block pair to compare.

    Every tile also gets a row for its leader, with a null ``block``.
    """
    block_counts = listed(
        f"int(ceil(sum(if(kind = {kind}, weight, 0)) / {tile_tokens}))"
        for kind in _KINDS
    )
    agg_exprs = ["count(*) AS members", f"array({block_counts}) AS blocks"]
    partner_counts = f"transform(blocks, (n, other) -> if((kind | other) = {_OPEN | _FAR_REACHING}, n, 0))"
    to_block_ids = f"(n, other) -> transform(array_repeat(other, n), (first, step) -> first + {len(_KINDS)} * step)"
    block_members = stored(
        with_group_aggregates(members, ["leader"], agg_exprs, spread_by="set_id")
        .selectExpr(
            "*", f"flatten(transform({partner_counts}, {to_block_ids})) AS partners"
        )
        .filter("members > 1 AND size(partners) > 0")
        .selectExpr(
            "*",
            f"kind + {len(_KINDS)} * int(pmod(xxhash64(set_id), blocks[kind])) AS block",
        )
        .select(
            "leader", "set_id", "size", "shared", "difference", "block", "partners"
        ),
        "tile-members",
    )

    def replicate_to_tiles(df: DataFrame) -> DataFrame:
        df = df.selectExpr("* EXCEPT (partners)", "explode(partners) AS other")
        return df.selectExpr(
            "* EXCEPT (other)",
            "least(block, other) AS low",
            "greatest(block, other) AS high",
        )

    full_sets = block_members.filter("difference IS NULL").join(
        ordered.select("set_id", "tokens"), "set_id"
    )
    encoded_members = full_sets.unionByName(
        block_members.filter("difference IS NOT NULL"), allowMissingColumns=True
    )
    tile_keys = (
        replicate_to_tiles(
            block_members.select("leader", "block", "partners").distinct()
        )
        .drop("block")
        .distinct()
    )
    leaders = tile_keys.join(ordered.selectExpr("set_id AS leader", "tokens"), "leader")
    return replicate_to_tiles(encoded_members).unionByName(
        leaders, allowMissingColumns=True
    )


def _unify_member_encoding(
    members: pa.Table, leader_tokens: np.ndarray
) -> pa.ListArray:
    """Convert all members to the majority encoding: full token sets or symmetric differences from the leader."""
    encodings = (members[name].combine_chunks() for name in ("tokens", "difference"))
    majority, minority = sorted(encodings, key=lambda encoding: encoding.null_count)
    if not majority.null_count:
        return majority
    converted = [
        np.setxor1d(member.values.to_numpy(), leader_tokens, assume_unique=True)
        for member in minority.drop_null()
    ]
    indices = np.where(
        np.asarray(majority.is_valid(), bool), np.arange(len(majority)), -1
    )
    return take_with_fallback(indices, majority, pa.array(converted, majority.type))


def _scan_tile(tile: pa.Table, threshold: Fraction, spanning: bool) -> pa.Table:
    """Find similar pairs by building an inverted index on the high block and probing it with each low-block set.

    Two sets have the same symmetric difference as their differences from the leader do, so their overlap can be
    computed from either encoding.
    """
    is_member = tile["block"].is_valid()
    leader_tokens, tile = tile["tokens"].filter(pc.invert(is_member))[
        0
    ].values.to_numpy(), tile.filter(is_member)
    ids, sizes, block, low, high = (
        tile[name].to_numpy() for name in ("set_id", "size", "block", "low", "high")
    )
    sets = _unify_member_encoding(tile, leader_tokens)
    size_deltas = tile["shared"].to_numpy() - pc.list_value_length(sets).to_numpy()
    build_rows = np.flatnonzero(block == high)
    tokens = sets.take(build_rows).flatten().to_numpy()
    order = np.argsort(tokens)
    tokens = tokens[order]
    postings = np.repeat(build_rows, pc.list_value_length(sets).to_numpy()[build_rows])[
        order
    ]
    components = np.arange(len(ids))
    edges = [(ids[:0], ids[:0], np.empty(0))]
    for row in np.flatnonzero(block == low):
        probe_tokens = sets[row].values.to_numpy()
        starts = np.searchsorted(tokens, probe_tokens)
        matched_rows = postings[
            concat_ranges(
                starts, np.searchsorted(tokens, probe_tokens, "right") - starts
            )
        ]
        overlaps = (
            np.bincount(matched_rows, minlength=len(ids))
            + (size_deltas + size_deltas[row]) // 2
        )
        union_sizes = sizes + sizes[row] - overlaps
        similar = np.flatnonzero(
            overlaps * threshold.denominator >= union_sizes * threshold.numerator
        )
        similar = similar[
            similar > row if low[0] == high[0] else block[similar] == high[0]
        ]
        if spanning:
            matched_components, first_indices = np.unique(
                components[similar], return_index=True
            )
            similar = similar[first_indices[matched_components != components[row]]]
            components[np.isin(components, matched_components)] = components[row]
        edges.append(
            (
                np.full(len(similar), ids[row]),
                ids[similar],
                overlaps[similar] / union_sizes[similar],
            )
        )
    return pa.table(
        list(map(np.concatenate, zip(*edges, strict=True))),
        names=["source", "target", "jaccard"],
    )
