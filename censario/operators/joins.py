"""Joins on nullable or skewed keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from censario.functions.sql import exprs, quoted

# Each salt takes one bit of a bigint bitmask.
NUM_SALTS = 64
REPLICATION_FACTOR = 16


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform an inner or left join with null-safe equality. The join keys appear once in the result.

    Both sides are reshuffled even if one was just grouped by the same keys. Adaptive query execution (AQE) only
    splits skewed partitions in that plan shape, so this is also the join to use for looking up group aggregates.
    """
    aliases = {key: f"_right_{key}" for key in keys}
    condition = " AND ".join(
        f"{quoted(key)} <=> {quoted(alias)}" for key, alias in aliases.items()
    )
    return left.join(right.withColumnsRenamed(aliases), expr(condition), how).drop(
        *aliases.values()
    )


def join_salted(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str, spread_by: str
) -> DataFrame:
    """Perform a salted inner or left join in one scan of ``df``, replicating the much smaller ``lookup`` per salt."""
    replicated = lookup.selectExpr(
        "*", f"explode(sequence(0, {REPLICATION_FACTOR - 1})) AS _salt"
    )
    salted = df.selectExpr(
        "*", f"pmod(hash({spread_by}), {REPLICATION_FACTOR}) AS _salt"
    )
    return salted.join(replicated, [*keys, "_salt"], how).drop("_salt")


def with_group_aggregates(
    df: DataFrame, keys: Sequence[str], aggregates: Sequence[str], spread_by: str
) -> DataFrame:
    """Add each group's ``aggregates`` to all of its rows.

    A window would send a whole group to one task. Instead, groups are pre-aggregated and joined back across
    up to ``NUM_SALTS`` salt buckets derived from the expression ``spread_by``, which adaptive query execution
    may split further.
    """
    salted = _add_salt(df, spread_by)
    return _join_salted_aggregates(salted, salted, keys, aggregates)


def join_aggregated_lookup(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    aggregates: Sequence[str],
    spread_by: str,
) -> DataFrame:
    """Aggregate ``lookup`` by ``keys`` and left join the results to ``df`` with null-safe equality.

    No rows are dropped or duplicated, and skew on either side is handled as in :func:`with_group_aggregates`.
    The ``aggregates`` must ignore nulls, as ``min`` and ``sum`` do, because the keys of ``df`` are unioned with
    ``lookup`` before aggregating. That shuffles ``lookup`` once and prunes unrequested keys before the join.
    """
    salted = _add_salt(df, spread_by)
    requested_keys = salted.selectExpr(*keys, "_salt")
    return _join_salted_aggregates(
        salted,
        lookup.unionByName(requested_keys, allowMissingColumns=True),
        keys,
        aggregates,
    )


def _add_salt(df: DataFrame, spread_by: str) -> DataFrame:
    return df.selectExpr("*", f"pmod(hash({spread_by}), {NUM_SALTS}) AS _salt")


def _join_salted_aggregates(
    salted: DataFrame, source: DataFrame, keys: Sequence[str], aggregates: Sequence[str]
) -> DataFrame:
    """Aggregate ``source``, replicate each result for only the salts in use, and join the results to ``salted``."""
    replicated = (
        source.groupBy(*keys)
        .agg(*exprs(*aggregates, "bit_or(shiftleft(1L, _salt)) AS _salts"))
        .filter("_salts IS NOT NULL")
        .selectExpr("*", f"explode(sequence(0, {NUM_SALTS - 1})) AS _salt")
        .filter("bit_get(_salts, _salt) = 1")
    )
    return join_null_safe(salted, replicated, [*keys, "_salt"], "left").drop(
        "_salt", "_salts"
    )
