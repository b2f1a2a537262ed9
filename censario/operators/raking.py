"""Iterative proportional fitting of many tables at once (Deming and Stephan, 1940)."""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from censario.functions.sql import exprs, listed
from censario.operators.ordering import split_large_groups
from censario.operators.vectors import from_matrix, to_matrix, vector_sum
from censario.sources.folders import checkpoint
from censario.sources.staging import StagingArea

TOLERANCE = 1e-9
MAX_TASK_ROWS = 50_000
# Positive seeds always converge if both margins have the same sum, so one high iteration limit suits all group sizes.
MAX_STEPS = 1_000_000


class RakingError(ArithmeticError):
    """Raised when a table cannot be fitted to its margins."""


def rake(
    rows: DataFrame,
    targets: DataFrame,
    row_id: str,
    group: str,
    width: int,
    max_task_rows: int = MAX_TASK_ROWS,
) -> DataFrame:
    """Scale each group's positive seeds by row and column factors until they match both margins.

    ``rows`` has a ``seed`` vector of ``width`` doubles and the ``total`` it must sum to; ``targets`` has one
    ``targets`` vector of column totals per group. Returns the ``row_id``, ``group`` and ``fitted`` columns.
    Groups without targets are dropped. Groups of up to ``max_task_rows`` rows are fitted in a single task;
    larger groups stay distributed, with one aggregation per iteration.
    """
    small_df, large_df = split_large_groups(
        rows.selectExpr(row_id, group, "total", "seed"), [group], max_task_rows
    )
    fitted = _rake_per_group(small_df, targets, row_id, group)
    return (
        fitted
        if large_df is None
        else fitted.unionByName(
            _rake_distributed(large_df, targets, row_id, group, width)
        )
    )


def _rake_per_group(
    rows: DataFrame, targets: DataFrame, row_id: str, group: str
) -> DataFrame:
    schema = rows.selectExpr(
        row_id, group, "CAST(NULL AS array<double>) AS fitted"
    ).schema
    margins = targets.selectExpr(f"{group} AS _group", "targets").groupBy("_group")
    return rows.groupBy(group).cogroup(margins).applyInArrow(_fit_table, schema)


def _fit_table(rows: pa.Table, margins: pa.Table) -> pa.Table:
    keys = rows.select([0, 1])
    if not rows.num_rows or not margins.num_rows:
        return keys.slice(0, 0).append_column(
            "fitted", pa.array([], pa.list_(pa.float64()))
        )
    seed = to_matrix(rows["seed"])
    row_totals = rows["total"].to_numpy()
    targets = to_matrix(margins["targets"])[0]
    if abs(row_totals.sum() - targets.sum()) > TOLERANCE * targets.sum():
        raise RakingError(
            f"the totals of group {keys[1][0]} do not add up to its targets"
        )
    col_factors = targets / seed.sum(axis=0)
    for _ in range(MAX_STEPS):
        row_factors = row_totals / (seed @ col_factors)
        col_sums = row_factors @ seed
        if np.all(np.abs(col_sums * col_factors - targets) <= TOLERANCE * targets):
            return keys.append_column(
                "fitted", from_matrix(seed * row_factors[:, None] * col_factors)
            )
        col_factors = targets / col_sums
    raise RakingError(
        f"group {keys[1][0]} is still off its targets after {MAX_STEPS} steps"
    )


def _rake_distributed(
    rows: DataFrame, targets: DataFrame, row_id: str, group: str, width: int
) -> DataFrame:
    rows = checkpoint(rows)
    # Stage the factors as a table so Spark has accurate size statistics when deciding whether to broadcast them.
    stage_factors = partial(StagingArea(rows.sparkSession).stage, "column_factors")
    margins = targets.join(rows.groupBy(group).agg(*exprs("sum(total) AS _sum")), group)
    col_factors = stage_factors(
        margins.selectExpr("*", f"array_repeat(1D, {width}) AS factors")
    )
    if not col_factors.filter(
        f"abs(_sum - aggregate(targets, 0D, (a, b) -> a + b)) > {TOLERANCE} * _sum"
    ).isEmpty():
        raise RakingError("the totals of a large group do not add up to its targets")
    scaled_exprs = [f"seed[{i}] * factors[{i}]" for i in range(width)]
    for _ in range(MAX_STEPS):
        fitted = (
            rows.join(col_factors.selectExpr(group, "factors"), group)
            .selectExpr("*", f"total / ({' + '.join(scaled_exprs)}) AS weight")
            .selectExpr(
                row_id,
                group,
                f"array({listed(f'{cell} * weight' for cell in scaled_exprs)}) AS fitted",
            )
        )
        col_factors = stage_factors(
            fitted.groupBy(group)
            .agg(*exprs(f"{vector_sum('fitted', width)} AS reached"))
            .join(col_factors.selectExpr(group, "targets", "factors"), group)
            .selectExpr(
                "*",
                "zip_with(targets, reached, (a, b) -> coalesce(try_divide(a, b), 1)) AS shortfall",
            )
            .selectExpr(
                group,
                "targets",
                "zip_with(factors, shortfall, (a, b) -> a * b) AS factors",
                "shortfall",
            )
        )
        if col_factors.filter(
            f"exists(shortfall, share -> abs(share - 1) > {TOLERANCE})"
        ).isEmpty():
            return fitted
    raise RakingError(f"a large group is still off its targets after {MAX_STEPS} steps")
