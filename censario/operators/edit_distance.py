"""Fuzzy join on strings within an edit distance of two, without a cross join.

Each string is split into segments. Two edits affect at most two segments, so for some pair of deleted segments the
remainder appears unchanged in the other string, at a known offset. Joining on a hash of that remainder therefore
has no false negatives. Larger groups use more segments, so candidates must share more of the string. This stops
a common prefix such as "RUA " from generating every possible pair in a large city.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from censario.functions.sql import exprs, literals
from censario.operators.joins import join_null_safe
from censario.sources.folders import checkpoint

MAX_EDITS = 2
_MAX_SEGMENTS = 24


def join_on_edit_distance(
    queries: DataFrame, reference: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Match each distinct query ``text`` to all reference texts within two edits, adding ``id`` and ``edit_distance``.

    Both inputs need a ``text`` column and the join ``keys``, which must match exactly. Rows with a null in any of
    these never match. Reference texts are deduplicated per key, keeping the smallest ``id``.
    """
    queries = checkpoint(queries.selectExpr(*keys, "text").dropna().distinct())
    segment_count_expr = (
        f"least(greatest(int(log2(count(*))) - 1, 2), {_MAX_SEGMENTS}) AS pieces"
    )
    segment_counts = queries.groupBy(*keys).agg(*exprs(segment_count_expr))
    reference = (
        join_null_safe(reference, segment_counts, keys)
        .groupBy(*keys, "text", "pieces")
        .agg(*exprs("min(id) AS id"))
    )
    probes = _deletion_signatures(
        join_null_safe(queries, segment_counts, keys), (-1, 0, 1)
    )
    index = _deletion_signatures(reference, (0,)).withColumnRenamed(
        "text", "known_text"
    )
    distance_expr = f"levenshtein(text, known_text, {MAX_EDITS}) AS edit_distance"
    candidates = probes.join(index, [*keys, "signature"]).selectExpr(
        *keys, "text", "id", distance_expr
    )
    return candidates.filter("edit_distance >= 0").distinct()


def _deletion_signatures(texts: DataFrame, length_deltas: Sequence[int]) -> DataFrame:
    """Hash each text without segments ``i`` and ``j``, assuming edits changed their lengths by ``length_deltas``."""

    def offset(segment: str) -> str:
        return f"int(original * ({segment}) DIV pieces)"

    prefix = f"left(text, {offset('i')})"
    middle = f"substr(text, {offset('i + 1')} + i_grew + 1, {offset('j')} - {offset('i + 1')})"
    suffix = f"substr(text, {offset('j + 1')} + i_grew + j_grew + 1)"
    return (
        texts.selectExpr("*", "explode(sequence(0, pieces - 2)) AS i")
        .selectExpr("*", "explode(sequence(i + 1, pieces - 1)) AS j")
        .selectExpr("*", f"explode(array({literals(length_deltas)})) AS i_grew")
        .selectExpr("*", f"explode(array({literals(length_deltas)})) AS j_grew")
        .selectExpr("*", "bigint(length(text)) - i_grew - j_grew AS original")
        .selectExpr(
            *texts.columns,
            f"xxhash64(original, i, j, {prefix}, {middle}, {suffix}) AS signature",
        )
        .drop("pieces")
        # Force a sort-merge join: Spark's size estimate ignores exploded rows, so it could broadcast either side.
        .hint("merge")
    )
