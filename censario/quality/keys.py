"""Validate municipality codes and names against the territorial hierarchy."""

from collections.abc import Mapping
from functools import reduce

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from censario.functions.sql import unpivot_records, exprs, literal
from censario.functions.text import strip_space


def unmatched_codes(
    territory: DataFrame, sources: Mapping[str, DataFrame]
) -> DataFrame:
    """Report ``munic_co`` mismatches for each named source, using a single pre-aggregated shuffle.

    A code is ``unknown`` (not in the hierarchy), ``absent`` (in the hierarchy only) or ``unreadable`` (null).
    """
    tables = [territory, *sources.values()]
    codes = reduce(
        DataFrame.union,
        (df.selectExpr("munic_co", f"{n} AS origin") for n, df in enumerate(tables)),
    )
    per_source = unpivot_records(
        {"table_name": literal(name), "n_rows": f"rows{n}"}
        for n, name in enumerate(sources, start=1)
    )
    issue_expr = "CASE WHEN listed THEN 'absent' WHEN munic_co IS NULL THEN 'unreadable' ELSE 'unknown' END"
    return (
        codes.groupBy("munic_co")
        .agg(
            *exprs(*(f"count_if(origin = {n}) AS rows{n}" for n in range(len(tables))))
        )
        .selectExpr("munic_co", "rows0 > 0 AS listed", per_source)
        .filter("listed = (n_rows = 0)")
        .selectExpr("table_name", "munic_co", f"{issue_expr} AS issue", "n_rows")
    )


def _normalize_nfd(names: pa.Array) -> pa.Array:
    return pc.utf8_normalize(names, "NFD")


def find_name_mismatches(df: DataFrame, territory: DataFrame) -> DataFrame:
    """Find ``munic_no`` spellings that differ from the hierarchy, classified by the least normalisation needed to match.

    Spark has no built-in Unicode normalisation, so a UDF applies it to the distinct mismatched spellings only.
    """
    normalize_udf = arrow_udf(_normalize_nfd, "string")
    difference_expr = r"""CASE
        WHEN found_name IS NULL THEN 'missing'
        WHEN found_stripped = listed_stripped THEN 'spacing'
        WHEN found = listed THEN 'encoding'
        WHEN upper(found) = upper(listed) THEN 'case'
        WHEN regexp_replace(upper(found), r'\p{M}', '') = regexp_replace(upper(listed), r'\p{M}', '') THEN 'accents'
        ELSE 'other'
    END"""
    return (
        df.groupBy(*exprs("munic_co", "munic_no AS found_name"))
        .agg(*exprs("count(*) AS n_rows"))
        .join(territory.selectExpr("munic_co", "munic_no AS listed_name"), "munic_co")
        .filter("NOT found_name <=> listed_name")
        .selectExpr(
            "*",
            *(
                f"{strip_space(f'{side}_name')} AS {side}_stripped"
                for side in ("found", "listed")
            ),
        )
        .withColumns(
            {side: normalize_udf(f"{side}_stripped") for side in ("found", "listed")}
        )
        .selectExpr(
            "munic_co",
            "found_name",
            "listed_name",
            f"{difference_expr} AS difference",
            "n_rows",
        )
    )


def diff_editions(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return the municipalities added, dropped, renamed or moved between two editions of the hierarchy."""

    def prefix_columns(edition: DataFrame, prefix: str) -> DataFrame:
        return edition.selectExpr(
            "munic_co",
            f"munic_no AS {prefix}_name",
            f"meso_co AS {prefix}_meso_co",
            f"true AS in_{prefix}",
        )

    is_renamed = "NOT old_name <=> new_name"
    is_moved = "NOT old_meso_co <=> new_meso_co"
    change_kind_expr = f"""CASE
        WHEN in_old IS NULL THEN 'added'
        WHEN in_new IS NULL THEN 'dropped'
        WHEN {is_renamed} AND {is_moved} THEN 'renamed_moved'
        WHEN {is_renamed} THEN 'renamed'
        WHEN {is_moved} THEN 'moved'
    END"""
    return (
        prefix_columns(old, "old")
        .join(prefix_columns(new, "new"), "munic_co", "full")
        .selectExpr(
            "munic_co",
            f"{change_kind_expr} AS change_kind",
            "old_name",
            "new_name",
            "old_meso_co",
            "new_meso_co",
        )
        .filter("change_kind IS NOT NULL")
    )
