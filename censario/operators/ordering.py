"""Deduplication, row numbering, running totals and medians for groups of any size."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from censario.functions.sql import unpivot_records, exprs, listed, literal, quoted
from censario.operators.joins import join_null_safe
from censario.sources.folders import checkpoint

# Maximum number of rows per group that a single task may sort.
MAX_WINDOW_ROWS = 50_000
_MAX_BROADCAST_GROUPS = 100_000
_PRECEDING_ROWS_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the first row per key by ``order_by``. Uses an aggregate so groups are reduced before the shuffle."""
    return _select_row_per_key(df, keys, order_by, "min_by")


def last_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the last row per key by ``order_by``."""
    return _select_row_per_key(df, keys, order_by, "max_by")


def _select_row_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], agg_func: str
) -> DataFrame:
    value_cols = listed(quoted(name) for name in df.columns if name not in keys)
    deduped = df.groupBy(*keys).agg(
        *exprs(f"{agg_func}(struct({value_cols}), struct({listed(order_by)})) AS _row")
    )
    return deduped.selectExpr(
        *(
            quoted(name) if name in keys else f"_row.{quoted(name)}"
            for name in df.columns
        )
    )


def max_group_size(df: DataFrame, keys: Sequence[str]) -> int:
    """Return the row count of the largest group."""
    return df.groupBy(*keys).count().selectExpr("coalesce(max(count), 0)").first()[0]


def split_large_groups(
    df: DataFrame, keys: Sequence[str], max_rows: int
) -> tuple[DataFrame, DataFrame | None]:
    """Split ``df`` into groups of at most ``max_rows`` rows and larger groups (``None`` if there are none)."""
    large_keys = checkpoint(
        df.groupBy(*keys).count().filter(f"count > {max_rows}").drop("count")
    )
    if large_keys.isEmpty():
        return df, None
    if large_keys.count() <= _MAX_BROADCAST_GROUPS:
        large_keys = broadcast(large_keys)
    return join_null_safe(df, large_keys, keys, "left_anti"), join_null_safe(
        df, large_keys, keys, "left_semi"
    )


def number_rows(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    name: str,
    *,
    size_name: str | None = None,
    at_most: int | None = None,
) -> DataFrame:
    """Add a 1-based row number per group, ordered by the ``order_by`` expressions ascending with nulls last.

    If ``keys`` is empty, the whole table is one group. ``size_name`` adds a column with the group size.
    ``at_most`` is a measured upper bound on that size (see :func:`max_group_size`); if a single task can sort
    that many rows, a plain window is used. Otherwise the table is range-partitioned and each partition is
    numbered separately and then offset, so no task has to hold an entire group.
    """
    sort_order = listed(f"{term} NULLS LAST" for term in order_by)
    if keys and at_most is not None and at_most <= MAX_WINDOW_ROWS:
        window_df = df
        partition_keys = keys
        offset = "0L"
        group_size = "NULL"
    else:
        window_df = _with_slice_offsets(df, keys, order_by)
        partition_keys = ["_slice", *keys]
        offset = "coalesce(_before, 0)"
        group_size = "_whole"
    partition_by = f"PARTITION BY {listed(partition_keys)}"
    window_exprs = [
        f"{offset} + row_number() OVER ({partition_by} ORDER BY {sort_order}) AS {name}"
    ]
    if size_name:
        window_exprs.append(
            f"coalesce({group_size}, count(*) OVER ({partition_by})) AS {size_name}"
        )
    return window_df.selectExpr(*map(quoted, df.columns), *window_exprs)


def with_running_totals(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    value: str,
    *,
    before_name: str,
    total_name: str,
) -> DataFrame:
    """Add the running total of ``value`` within each group, excluding the current row, and the group total.

    As in :func:`number_rows`, the table is range-partitioned so no task has to hold an entire group.
    """
    sort_order = listed(f"{term} NULLS LAST" for term in order_by)
    partition_by = f"PARTITION BY {listed(['_slice', *keys])}"
    preceding_sum = f"sum({value}) OVER ({partition_by} ORDER BY {sort_order} {_PRECEDING_ROWS_FRAME})"
    return _with_slice_offsets(df, keys, order_by, value).selectExpr(
        *map(quoted, df.columns),
        f"coalesce(_before, 0) + coalesce({preceding_sum}, 0) AS {before_name}",
        f"coalesce(_whole, sum({value}) OVER ({partition_by})) AS {total_name}",
    )


def _with_slice_offsets(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], value: str = "1"
) -> DataFrame:
    """Range-partition ``df`` and add the partition ID as ``_slice``. For groups that span several partitions, also
    add the sum of ``value`` over preceding partitions (``_before``) and over the entire group (``_whole``).
    """
    sort_cols = [expr(term).asc_nulls_last() for term in (*keys, *order_by)]
    # Range bounds are sampled, so checkpoint to ensure both branches of the plan see the same partitions.
    partitioned = checkpoint(
        df.repartitionByRange(*sort_cols).selectExpr(
            "*", "spark_partition_id() AS _slice"
        )
    )
    partition_by = f"PARTITION BY {listed(keys)}" if keys else ""
    partial_sums = partitioned.groupBy("_slice", *keys).agg(
        *exprs(f"sum({value}) AS _sum")
    )
    offsets = partial_sums.selectExpr(
        "_slice",
        *keys,
        f"sum(_sum) OVER ({partition_by} ORDER BY _slice {_PRECEDING_ROWS_FRAME}) AS _before",
        f"sum(_sum) OVER ({partition_by}) AS _whole",
        f"count(*) OVER ({partition_by}) AS _slices",
    ).filter("_slices > 1")
    # Safe to broadcast: only a partition's first and last groups can span others, so each adds at most two rows.
    return join_null_safe(partitioned, broadcast(offsets), ["_slice", *keys], "left")


def compute_exact_medians(
    df: DataFrame, keys: Sequence[str], value_cols: Sequence[str], row_id: str
) -> DataFrame:
    """Compute the exact median of each column in ``value_cols`` per group.

    Spark's built-in median collects a group's values in one task, so it is used only for small groups. Larger
    groups are ranked across tasks, with ``row_id`` as the tiebreaker.
    """
    small_df, large_df = split_large_groups(df, keys, MAX_WINDOW_ROWS)
    small_medians = small_df.groupBy(*keys).agg(
        *exprs(*(f"median({name}) AS {name}" for name in value_cols))
    )
    if large_df is None:
        return small_medians
    unpivoted = large_df.selectExpr(
        *keys,
        row_id,
        unpivot_records(
            {"_column": literal(name), "_value": name} for name in value_cols
        ),
    )
    ranked = number_rows(
        unpivoted.filter("_value IS NOT NULL"),
        [*keys, "_column"],
        ["_value", row_id],
        "_rank",
        size_name="_size",
    )
    median_exprs = (
        f"avg(_value) FILTER (WHERE _column = {literal(name)}) AS {name}"
        for name in value_cols
    )
    large_medians = (
        ranked.filter("_rank IN ((_size + 1) DIV 2, _size DIV 2 + 1)")
        .groupBy(*keys)
        .agg(*exprs(*median_exprs))
    )
    return small_medians.unionByName(large_medians)
