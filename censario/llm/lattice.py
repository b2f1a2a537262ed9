"""Subword segmentation using a vocabulary join and a Viterbi fold in Spark SQL.

Costs are relative to the character-level segmentation, so only multi-character pieces become lattice edges. For a
unigram model, a path's cost is the score it loses against that baseline. For a BPE model, the cost is the sorted list
of merges that build its pieces, each encoded by rank and then position. BPE always applies the best remaining merge,
so its result is the path with the lexicographically smallest list, which Viterbi finds just like a minimum sum.

The fold copies its paths at every step, so long words are processed in segments. After each segment, the prefix
shared by all active paths is finalised and only the suffixes are carried forward.
"""

from collections.abc import Iterable, Iterator
from functools import partial, reduce
from itertools import pairwise
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from censario.functions.sql import exprs, listed, record
from censario.llm.batches import (
    columns_except,
    take_with_fallback,
    lengths_to_offsets,
    concat_ranges,
)
from censario.llm.frames import stored
from censario.llm.piece_model import SPACE_MARK, PieceModel

# Limits the input per task so that its grouped edges fit in memory.
CHARS_PER_TASK = 300_000
# Longer words are split into segments. Each pass over the table processes up to SEGMENTS_PER_PASS per word.
MAX_UNCUT_CHARS = 255
SEGMENT_CHARS = 64
SEGMENTS_PER_PASS = 256

# A path is encoded as one array: its cost, this sentinel, then each edge as the sentinel plus its packed stop, length
# and id. Paths therefore compare by cost first, and a merge list sorts after any longer list that extends it.
_EDGES = 1 << 62
_PLACES, _LENGTHS, _IDS = 1 << 31, 1 << 9, 1 << 22
_SCORE_UNIT = 2.0**-30
# Nearly all edges have these lengths, so their step arrays are built directly instead of sliced from a full-size one.
_USUAL_PIECE_CHARS = (2, 3, 4)


def segment_words(words: DataFrame, model: PieceModel) -> DataFrame:
    """Add the token ``ids`` of the best segmentation to each row. ``word`` values must be distinct and non-empty.

    If the input is partitioned by word, edges are grouped within each partition without a shuffle. The broadcast
    piece table is the size of the model's vocabulary.
    """
    lattice = _Lattice(
        words.sparkSession.createDataFrame(_build_piece_table(model)), model
    )
    viterbi_expr = lattice.fold("edges", f"array_repeat({lattice.empty_path}, 2)")
    paths = lattice.edges(
        words.filter(f"length(word) <= {MAX_UNCUT_CHARS}"), first_stop=2, origin="0"
    )
    paths = paths.selectExpr(*words.columns, f"element_at({viterbi_expr}, -1) AS path")
    if not (long_words := words.filter(f"length(word) > {MAX_UNCUT_CHARS}")).isEmpty():
        paths = paths.unionByName(_find_long_word_paths(long_words, lattice))
    decode_paths = partial(
        _paths_to_token_ids,
        single_ids=_get_single_char_ids(model),
        byte_ids=model.byte_ids,
        unknown_id=model.unknown_id,
    )
    return paths.mapInArrow(decode_paths, f"{words.schema.toDDL()}, ids array<int>")


class _Lattice:
    def __init__(self, pieces: DataFrame, model: PieceModel):
        self.pieces = pieces
        self.is_unigram = model.is_unigram
        self.longest = max(2, *map(len, model.pieces))
        self.empty_path = "array(0L)" if model.is_unigram else f"array({_EDGES})"

    def edges(self, words: DataFrame, first_stop: int, origin: str) -> DataFrame:
        """Add each word's sorted ``edges`` that end at or after ``first_stop``, with steps offset by ``origin``."""
        packed_edge = f"{_EDGES} + (bigint({origin} + stop) * {_LENGTHS} + stop - start) * {_IDS} + id"
        if self.is_unigram:
            step = f"array(cost[0], {packed_edge})"
        else:
            # Unrolled because a lambda would disable whole-stage code generation.
            entries = [
                packed_edge,
                *(
                    f"get(cost, {i}) + 2L * ({origin} + start)"
                    for i in range(self.longest - 1)
                ),
            ]
            short_cases = " ".join(
                f"WHEN {length} THEN array({listed(entries[:length])})"
                for length in _USUAL_PIECE_CHARS
            )
            step = f"CASE stop - start {short_cases} ELSE slice(array({listed(entries)}), 1, stop - start) END"
        return (
            words.selectExpr(
                "*",
                f"explode(sequence({first_stop}, greatest(length(word), {first_stop}))) AS stop",
            )
            .selectExpr(
                "*",
                f"explode(sequence(greatest(stop - {self.longest}, 0), stop - 2)) AS start",
            )
            .selectExpr("*", "substr(word, start + 1, stop - start) AS piece")
            .join(broadcast(self.pieces), "piece", "left")
            # Keep a row for every position, with an empty step if needed, so that the fold can index by position.
            .filter("id IS NOT NULL OR stop = start + 2")
            .selectExpr(
                *words.columns,
                "stop",
                "start",
                f"if(id IS NULL, array(), {step}) AS step",
            )
            .groupBy(*words.columns)
            .agg(*exprs("sort_array(collect_list(struct(stop, start, step))) AS edges"))
        )

    def fold(self, edges: str, initial_paths: str) -> str:
        """Build the Viterbi fold, seeded with ``initial_paths``. ``best[n]`` is the best path to position ``n``."""
        prefix = "best[edge.start]"
        if self.is_unigram:
            total_cost = f"{prefix}[0] + coalesce(get(edge.step, 0), 0)"
            prefix_edges = f"slice({prefix}, 2, size({prefix}))"
            candidate = (
                f"concat(array({total_cost}), {prefix_edges}, slice(edge.step, 2, 1))"
            )
        else:
            # Lambdas run in interpreted mode, where concat is several times slower than flatten.
            candidate = f"sort_array(flatten(array({prefix}, edge.step)))"
        previous_paths = "if(size(best) = edge.stop, best, slice(best, 1, edge.stop))"
        best_path = f"least(element_at(best, -1), {candidate})"
        return f"aggregate({edges}, {initial_paths}, (best, edge) -> array_append({previous_paths}, {best_path}))"


def _find_long_word_paths(words: DataFrame, lattice: _Lattice) -> DataFrame:
    """Add the edges of the best ``path`` to each long word, in time linear in the word length.

    Each segment is prefixed with the end of the previous one, because pieces can span the boundary. The first
    segment is padded with markers that match no piece.
    """
    segment_size = max(SEGMENT_CHARS, lattice.longest)
    overlap = lattice.longest - 1
    indexed_words = stored(
        words.selectExpr("*", "monotonically_increasing_id() AS word_no"), "long-words"
    )
    prefix = f"right(coalesce(get(chunks, n - 1), repeat('{SPACE_MARK}', {overlap})), {overlap})"
    segments = indexed_words.selectExpr(
        "word_no", f"regexp_extract_all(word, '(?s).{{1,{segment_size}}}', 0) AS chunks"
    ).selectExpr(
        "word_no",
        f"posexplode(transform(chunks, (chunk, n) -> {prefix} || chunk)) AS (segment, word)",
    )
    segments = stored(
        segments.selectExpr("*", f"segment DIV {SEGMENTS_PER_PASS} AS turn"), "segments"
    )
    origin = f"segment * {segment_size} - {overlap}"
    part_struct = record(
        {"oldest": f"{origin} + length(word) - {overlap}", "edges": "edges"}
    )
    state = indexed_words.selectExpr(
        "word_no", f"array_repeat({lattice.empty_path}, {overlap + 1}) AS live"
    )
    pass_results = []
    for pass_index, count in sorted(segments.groupBy("turn").count().collect()):
        pass_segments = segments.filter(f"turn = {pass_index}").repartition(
            ceil(count * segment_size / CHARS_PER_TASK), "word_no"
        )
        parts = lattice.edges(pass_segments, overlap + 1, origin).groupBy("word_no")
        parts = parts.agg(*exprs(f"sort_array(collect_list({part_struct})) AS parts"))
        next_state = parts.join(state.hint("merge"), "word_no").selectExpr(
            "word_no", f"{_fold_segments(lattice)} AS state"
        )
        state = stored(next_state, "open-paths").select("word_no", "state.*")
        pass_results.append(
            state.selectExpr(
                "word_no",
                "settled",
                "element_at(live, -1) AS rest",
                f"{pass_index} AS turn",
            )
        )
    path_expr = "concat(flatten(collect_list(settled)), max_by(rest, turn)) AS path"
    paths = (
        reduce(DataFrame.union, pass_results).groupBy("word_no").agg(*exprs(path_expr))
    )
    return indexed_words.join(paths.hint("merge"), "word_no").drop("word_no")


def _fold_segments(lattice: _Lattice) -> str:
    """Build the SQL that folds a word's ``parts`` into its ``live`` paths, which end where a piece can still start.

    Paths that share a boundary are identical up to that position, so the edges before it move to ``settled``.
    """

    def unpack_stop(edge: str) -> str:
        return f"(({edge} - {_EDGES}) DIV {_LENGTHS * _IDS})"

    def unpack_start(edge: str) -> str:
        return f"({unpack_stop(edge)} - {edge} DIV {_IDS} % {_LENGTHS})"

    def bind(name: str, value: str, body: str) -> str:
        return f"transform(array({value}), {name} -> {body})[0]"

    active_edges = f"filter(array_distinct(flatten(paths)), entry -> entry > {_EDGES})"
    is_spanned = f"exists(used, other -> {unpack_start('other')} < place AND place < {unpack_stop('other')})"
    boundaries = f"array_append(transform(used, one -> {unpack_start('one')}), bigint(part.oldest))"
    cutoff = f"array_max(filter({boundaries}, place -> place <= part.oldest AND NOT {is_spanned}))"
    keep_cost_entry = (
        "true"
        if lattice.is_unigram
        else f"entry = {_EDGES} OR (entry + 1) DIV 2 % {_PLACES} >= cut"
    )
    suffix = f"filter(path, entry -> if(entry > {_EDGES}, {unpack_stop('entry')} > cut, {keep_cost_entry}))"
    finalised_edges = (
        f"concat(state.settled, filter(used, one -> {unpack_stop('one')} <= cut))"
    )
    next_state = record(
        {"live": f"transform(paths, path -> {suffix})", "settled": finalised_edges}
    )
    paths = f"slice({lattice.fold('part.edges', 'state.live')}, -{lattice.longest}, {lattice.longest})"
    step = bind(
        "paths", paths, bind("used", active_edges, bind("cut", cutoff, next_state))
    )
    initial_state = record(
        {"live": "live", "settled": "CAST(array() AS array<bigint>)"}
    )
    return f"aggregate(parts, {initial_state}, (state, part) -> {step})"


def _get_single_char_ids(model: PieceModel) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted code points of single-character pieces and their token ids."""
    return tuple(
        np.array(
            sorted(
                (ord(piece), id_)
                for piece, (id_, _) in model.pieces.items()
                if len(piece) == 1
            )
        ).T
    )


def _paths_to_token_ids(
    batches: Iterable[pa.RecordBatch],
    single_ids: tuple[np.ndarray, np.ndarray],
    byte_ids: tuple,
    unknown_id: int,
) -> Iterator[pa.RecordBatch]:
    """Decode paths to token ids, filling gaps with character ids. An unknown character must be its own word."""
    for batch in batches:
        words = batch["word"].to_pylist()
        offsets = lengths_to_offsets(np.fromiter(map(len, words), np.int64))
        code_points = np.frombuffer("".join(words).encode("utf-32-le"), "<i4")
        vocab_code_points, ids = (
            column.take(np.searchsorted(single_ids[0], code_points), mode="clip")
            for column in single_ids
        )
        entries = batch["path"].flatten().to_numpy()
        edges = entries[entries > _EDGES]
        rows = pc.list_parent_indices(batch["path"]).to_numpy()[entries > _EDGES]
        stop = offsets[rows] + (edges - _EDGES) // (_LENGTHS * _IDS)
        start = stop - edges // _IDS % _LENGTHS
        ids[start], is_token_start = edges % _IDS, np.ones(len(ids), bool)
        is_token_start[concat_ranges(start + 1, stop - start - 1)] = False
        token_ids = pa.ListArray.from_arrays(
            lengths_to_offsets(is_token_start)[offsets].astype(np.int32),
            ids[is_token_start].astype(np.int32),
        )
        indices = np.where(
            (vocab_code_points == code_points)[offsets[:-1]], np.arange(len(words)), -1
        )
        unknown_words = (words[row].encode() for row in np.flatnonzero(indices < 0))
        fallback_ids = pa.array(
            [
                [byte_ids[byte] for byte in word] if byte_ids else [unknown_id]
                for word in unknown_words
            ]
        )
        yield pa.record_batch(
            columns_except(batch, "path")
            | {"ids": take_with_fallback(indices, token_ids, fallback_ids)}
        )


def _build_piece_table(model: PieceModel) -> pa.Table:
    """Return ``piece``, ``id`` and ``cost`` for multi-character pieces, excluding unreachable BPE pieces."""
    scores = {piece: score for piece, (_, score) in model.pieces.items()}
    multi_char_pieces = [piece for piece in scores if len(piece) > 1]
    if model.is_unigram:
        costs = {
            piece: [round((sum(map(scores.get, piece)) - scores[piece]) / _SCORE_UNIT)]
            for piece in multi_char_pieces
        }
    else:
        ranks = {
            score: rank
            for rank, score in enumerate(sorted(set(scores.values()), reverse=True))
        }
        piece_ranks = {
            piece: ranks[scores[piece]] * _PLACES for piece in multi_char_pieces
        }
        merges = {
            piece: _compute_merge_ranks(piece, piece_ranks)
            for piece in multi_char_pieces
        }
        costs = {
            piece: steps
            for piece, steps in merges.items()
            if len(steps) == len(piece) - 1
        }
    schema = pa.schema(
        {"piece": pa.string(), "id": pa.int32(), "cost": pa.list_(pa.int64())}
    )
    return pa.table(
        [
            list(costs),
            [model.pieces[piece][0] for piece in costs],
            list(costs.values()),
        ],
        schema=schema,
    )


def _compute_merge_ranks(piece: str, piece_ranks: dict[str, int]) -> list[int]:
    """Return the encoded ranks of the BPE merges applied within a piece.

    Ranks are even unless a merge depends on a lower-priority one. Such a merge runs immediately after its dependency,
    ahead of any competing merge with the dependency's rank, so it gets the odd rank just below.
    """
    boundaries = list(range(len(piece) + 1))
    merge_ranks = []
    while candidates := [
        (2 * (piece_ranks[piece[start:stop]] + start), middle)
        for (start, middle), (_, stop) in pairwise(pairwise(boundaries))
        if piece[start:stop] in piece_ranks
    ]:
        rank, middle = min(candidates)
        merge_ranks.append(max(rank, max(merge_ranks, default=0) - 1))
        boundaries.remove(middle)
    return merge_ranks
