"""Find all word pairs at edit distance 1 using neighbourhood generation over a reduced alphabet.

Characters are hashed to a small set of symbols. Words at edit distance 1 map to reduced words at distance 1 or less,
and a reduced word has few enough neighbours to enumerate and join to the reduced vocabulary (Boytsov, 2011, "Indexing
methods for approximate dictionary searching"). Candidate matches are then verified against the original words.

In a dense vocabulary, many words map to the same reduced word. Two such oversized (``crowded``) classes are never
compared directly: their words move to another pass, which splits them by doubling the alphabet size. One side of each
comparison therefore has at most ``max_class`` words, and no pair is missed.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from censario.functions.sql import exprs
from censario.llm.batches import split_bytes, lengths_to_offsets, slice_batches
from censario.llm.frames import stored
from censario.operators.joins import with_group_aggregates

_BASE = 0x9E3779B97F4A7C15
_INVERSE_BASE = pow(_BASE, -1, 2**64)
# Task memory used per character and alphabet symbol during neighbourhood generation.
_NEIGHBOUR_BYTES = 32


@dataclass(frozen=True)
class ReductionConfig:
    """Alphabet reduction settings. These affect performance only, never results.

    ``symbols`` is the alphabet size of the first pass, ``max_class`` is the most words a class can hold before it is
    oversized, and ``words_per_block`` is the block size used to distribute an oversized class across tasks.
    """

    symbols: int = 4
    max_class: int = 16
    words_per_block: int = 1024

    def __post_init__(self) -> None:
        if (
            min(self.symbols, self.max_class) < 1
            or self.words_per_block < self.max_class
        ):
            raise ValueError(
                "a reduction needs a symbol, and blocks that hold a class of one word or more"
            )


def find_single_edit_pairs(
    vocabulary: DataFrame, reduction: ReductionConfig = ReductionConfig()
) -> DataFrame:
    """Return the unique row pairs whose ``word`` differs by one code point insertion, deletion or substitution.

    Words must be distinct and non-null. Both rows are returned in full, as the structs ``one`` and ``other``.
    """
    entries = vocabulary.selectExpr("struct(*) AS entry")
    pair_dfs = []
    while not pair_dfs or not entries.isEmpty():
        blocks = stored(_build_blocks(entries, reduction), "reduced-words")
        pair_dfs.append(
            stored(
                _verified(_match_blocks(blocks, reduction.symbols), blocks),
                "near-words",
            )
        )
        entries = blocks.filter("crowded").selectExpr("explode(entries) AS entry")
        reduction = replace(reduction, symbols=2 * reduction.symbols)
    return reduce(DataFrame.union, pair_dfs)


def _build_blocks(entries: DataFrame, reduction: ReductionConfig) -> DataFrame:
    """Group ``entries`` by reduced word, splitting large groups into several blocks of one row each."""
    words = entries.selectExpr("entry", "entry.word")
    schema = words.selectExpr(
        "entry", "binary(NULL) AS reduced", "bigint(NULL) AS code"
    ).schema
    reduced = words.mapInArrow(
        partial(_reduce_words, symbols=reduction.symbols), schema
    )
    salt_expr = (
        f"pmod(xxhash64(entry.word), ceil(size / {reduction.words_per_block})) AS part"
    )
    # Neighbourhood generation fans these rows out, so fix the partition count to prevent coalescing.
    n_partitions = int(entries.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (
        with_group_aggregates(
            reduced, ["code"], ["count(*) AS size"], spread_by="entry.word"
        )
        .selectExpr(
            "entry",
            "reduced",
            "code",
            f"size > {reduction.max_class} AS crowded",
            salt_expr,
        )
        .repartition(n_partitions, "code", "part")
        .groupBy("reduced", "code", "crowded", "part")
        .agg(*exprs("collect_list(entry) AS entries"))
        .selectExpr(
            "monotonically_increasing_id() AS block", "code", "crowded", "entries"
        )
    )


def _match_blocks(blocks: DataFrame, symbols: int) -> DataFrame:
    """Return the (``source``, ``target``) block pairs whose reduced words are within edit distance 1.

    Pairs where both blocks are oversized are skipped. Self-matches are included because a substitution can involve two
    characters that hash to the same symbol.
    """
    sources = blocks.filter("NOT crowded").selectExpr(
        "block", "entries[0].word AS word"
    )
    neighbours = sources.mapInArrow(
        partial(_generate_neighbours, symbols=symbols), "source bigint, code bigint"
    )
    # Force a sort-merge join: Spark's size estimates miss the fan-out, so it could broadcast the neighbours.
    targets = blocks.selectExpr("block AS target", "code", "crowded").hint("merge")
    return (
        neighbours.join(targets, "code")
        .filter("crowded OR source <= target")
        .select("source", "target")
    )


def _verified(matches: DataFrame, blocks: DataFrame) -> DataFrame:
    return (
        matches.join(
            blocks.selectExpr("block AS source", "entries AS ones").hint("merge"),
            "source",
        )
        .join(
            blocks.selectExpr("block AS target", "entries AS others").hint("merge"),
            "target",
        )
        .selectExpr("source = target AS within", "others", "explode(ones) AS one")
        .selectExpr("within", "one", "explode(others) AS other")
        .filter(
            "(NOT within OR one.word < other.word) AND levenshtein(one.word, other.word, 1) = 1"
        )
        .select("one", "other")
    )


class _ReducedWords:
    """Words encoded as zero-terminated sequences of 1-based ``symbols``, with their polynomial hashes in ``codes``.

    Neighbour hashes are derived from the sums before and after the edit, so the cost is linear in word length.
    """

    def __init__(self, words: pa.Array, n_symbols: int):
        code_points = np.frombuffer(
            "".join(f"{word} " for word in words.to_pylist()).encode("utf-32-le"),
            np.uint32,
        )
        char_hashes = (code_points * np.uint32(_BASE >> 32)).astype(np.uint64)
        lengths = pc.utf8_length(words).to_numpy() + 1
        self.offsets = lengths_to_offsets(lengths)
        self.symbols = (
            char_hashes * np.uint64(n_symbols) >> np.uint64(32)
        ) + np.uint64(1)
        self.symbols[self.offsets[1:] - 1] = 0
        self.rows = np.repeat(np.arange(len(words)), lengths)
        self._alphabet = np.arange(1, n_symbols + 1, dtype=np.uint64)
        positions = np.arange(len(code_points)) - self.offsets[self.rows]
        self._powers = np.cumprod(np.full(lengths.max(), _BASE, np.uint64))[positions]
        self._sums = np.concatenate(
            [np.zeros(1, np.uint64), np.cumsum(self.symbols * self._powers)]
        )
        self.codes = np.diff(self._sums[self.offsets])

    def neighbours(self) -> np.ndarray:
        """Return the hashes produced by every deletion, substitution and insertion at each position."""
        prefix_hash = self._sums[:-1] - self._sums[self.offsets[self.rows]]
        inclusive_suffix_hash = self.codes[self.rows] - prefix_hash
        suffix_hash = inclusive_suffix_hash - self.symbols * self._powers
        symbol_terms = self._powers[:, None] * self._alphabet
        deletions = prefix_hash + suffix_hash * np.uint64(_INVERSE_BASE)
        substitutions = (prefix_hash + suffix_hash)[:, None] + symbol_terms
        insertions = (prefix_hash + inclusive_suffix_hash * np.uint64(_BASE))[
            :, None
        ] + symbol_terms
        return np.column_stack([deletions, substitutions, insertions])


def _reduce_words(
    batches: Iterable[pa.RecordBatch], symbols: int
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches, "word"):
        words = _ReducedWords(batch["word"], symbols)
        compact_symbols = words.symbols.astype(np.min_scalar_type(symbols))
        reduced = split_bytes(compact_symbols, words.offsets * compact_symbols.itemsize)
        yield pa.record_batch(
            {
                "entry": batch["entry"],
                "reduced": reduced,
                "code": words.codes.view(np.int64),
            }
        )


def _generate_neighbours(
    batches: Iterable[pa.RecordBatch], symbols: int
) -> Iterator[pa.RecordBatch]:
    def with_size_estimate(batch: pa.RecordBatch) -> pa.RecordBatch:
        word_lengths = pc.utf8_length(batch["word"]).cast(pa.int64())
        return batch.append_column(
            "size", pc.multiply(word_lengths, symbols * _NEIGHBOUR_BYTES)
        )

    for batch in slice_batches(map(with_size_estimate, batches), "size"):
        words = _ReducedWords(batch["word"], symbols)
        hashes = words.neighbours()
        sources = np.repeat(batch["block"].to_numpy()[words.rows], hashes.shape[1])
        neighbours = pa.table(
            {"source": sources, "code": hashes.ravel().view(np.int64)}
        )
        yield from neighbours.group_by(
            neighbours.column_names, use_threads=False
        ).aggregate([]).to_batches()
