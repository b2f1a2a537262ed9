"""The territorial hierarchy: municipalities, their parent regions and their split history."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from censario.functions.sql import exprs
from censario.operators.components import connected_components
from censario.operators.joins import join_null_safe, join_salted, with_group_aggregates

# Code and name columns for each level above the municipality. In reports, "region" means mesoregion.
LEVELS = {
    "uf": ("uf_co", "uf_no"),
    "inter": ("inter_co", "inter_no"),
    "imed": ("imed_co", "imed_nm"),
    "meso": ("meso_co", "meso_no"),
    "micro": ("micro_co", "micro_no"),
}
HIERARCHY_COLUMNS = (
    "munic_co",
    *(column for pair in LEVELS.values() for column in pair),
    "munic_co5",
    "munic_no",
)


def state_code_expr(municipality_code: str) -> str:
    """Return SQL that extracts the state code by dropping the last five digits of a municipality code."""
    return f"({municipality_code} DIV 100000)"


def select_study_area(
    territory: DataFrame, level: str, predicate: Callable[[Column, Column], Column]
) -> DataFrame:
    """Select municipalities whose parent unit at ``level`` satisfies ``predicate(code, name)``."""
    if level not in LEVELS:
        raise ValueError(f"level must be one of {', '.join(LEVELS)}, not {level!r}")
    code_column, name_column = LEVELS[level]
    return territory.filter(predicate(col(code_column), col(name_column))).selectExpr(
        *HIERARCHY_COLUMNS
    )


def filter_listed_municipalities(df: DataFrame, territory: DataFrame) -> DataFrame:
    """Keep rows whose ``munic_co`` exists in ``territory``."""
    return df.join(territory.selectExpr("munic_co"), "munic_co", "left_semi")


def with_listed_flag(df: DataFrame, territory: DataFrame) -> DataFrame:
    """Add a ``listed`` flag that is true if ``munic_co`` exists in ``territory`` and null otherwise.

    Intended for raw data: the salted join mitigates skew by spreading a municipality's rows across tasks.
    """
    return join_salted(
        df,
        territory.selectExpr("munic_co", "true AS listed"),
        ["munic_co"],
        "left",
        spread_by="*",
    )


def with_region(df: DataFrame, territory: DataFrame) -> DataFrame:
    """Add ``meso_co`` from ``territory``, dropping unmatched rows. The join key is the code, never the name."""
    return df.join(territory.selectExpr("munic_co", "meso_co"), "munic_co")


def expand_to_regions(territory: DataFrame, df: DataFrame) -> DataFrame:
    """Return all municipalities in the regions (``meso_co``) present in ``df``."""
    return join_null_safe(
        territory, df.selectExpr("meso_co").distinct(), ["meso_co"], "left_semi"
    )


def get_region_states(territory: DataFrame) -> DataFrame:
    """Return each region's state (``uf_co``), using the lowest code if the region spans several states."""
    return territory.groupBy("meso_co").agg(*exprs("min(uf_co) AS uf_co"))


def build_comparable_areas(territory: DataFrame) -> DataFrame:
    """Assign each municipality to an area with stable boundaries: its connected component in the graph of splits."""
    origins = territory.selectExpr(
        "munic_co AS offspring", "explode(array(origin1_co, origin2_co)) AS munic_co"
    )
    edges = filter_listed_municipalities(origins, territory).selectExpr(
        "offspring AS source", "munic_co AS target"
    )
    components = connected_components(edges).withColumnRenamed("node", "munic_co")
    members = (
        territory.selectExpr("munic_co")
        .join(components, "munic_co", "left")
        .selectExpr("munic_co", "coalesce(component, munic_co) AS component")
    )
    agg_exprs = ["min(munic_co) AS area_co", "count(*) AS area_size"]
    return with_group_aggregates(
        members, ["component"], agg_exprs, spread_by="munic_co"
    ).drop("component")
