"""Municipal estimates by age and sex, calibrated to published totals."""

from pyspark.sql import DataFrame

from censario.ages.bands import BANDS, SEXES
from censario.ages.structure import BAND_COLUMNS, build_municipal_pyramids
from censario.functions.numbers import ratio
from censario.functions.sql import unpivot_records, exprs, literal, literals
from censario.operators.raking import rake
from censario.operators.vectors import vector_sum
from censario.population.calendar import CALENDAR, Calendar
from censario.population.series import select_municipal_rows
from censario.population.territory import with_region

_CELLS = [(sex, band) for sex in SEXES for band in BANDS]


def _explode_cells(vector: str, value_col: str) -> str:
    return unpivot_records(
        {"sex": literal(sex), "band": literal(band), value_col: f"{vector}[{index}]"}
        for index, (sex, band) in enumerate(_CELLS)
    )


def estimate_urban_rural_counts(tallies: DataFrame, panel: DataFrame) -> DataFrame:
    """Allocate each municipality's published urban and rural totals by its age-sex distribution in that census."""
    positive_sum = " + ".join(f"greatest({column}, 0)" for column in BAND_COLUMNS)
    published_totals = panel.filter(
        "ut_level = 'MU' AND coalesce(urb, rur) IS NOT NULL"
    ).selectExpr(
        "ut_co AS munic_co", "ano", "coalesce(urb, 0) AS urb", "coalesce(rur, 0) AS rur"
    )
    unpivot_expr = unpivot_records(
        {"band": literal(band), "pop": column}
        for band, column in zip(BANDS, BAND_COLUMNS, strict=True)
    )
    return (
        tallies.filter(f"sex IN ({literals(SEXES)})")
        .selectExpr(
            "*", f"sum({positive_sum}) OVER (PARTITION BY munic_co, ano) AS people"
        )
        .join(published_totals, ["munic_co", "ano"])
        .selectExpr("munic_co", "ano", "sex", "people", "urb", "rur", unpivot_expr)
        .filter("pop > 0")
        .selectExpr(
            "munic_co",
            "ano",
            "sex",
            "band",
            "pop / people * urb AS urb_pop",
            "pop / people * rur AS rur_pop",
        )
    )


def build_raking_inputs(
    tallies: DataFrame,
    latest_census: DataFrame,
    territory: DataFrame,
    calendar: Calendar = CALENDAR,
) -> DataFrame:
    """Return the latest ``total``, the ``seed`` vector and the latest raw ``counts`` per inhabited municipality.

    The seed is the previous census with add-one smoothing, so that empty cells can be scaled up.
    """
    previous_year, latest_year = calendar.years[-2:]
    zeros = f"array_repeat(0L, {len(_CELLS)})"
    return (
        with_region(
            select_municipal_rows(latest_census).filter(f"total{latest_year} > 0"),
            territory,
        )
        .join(
            build_municipal_pyramids(tallies, [previous_year, latest_year]),
            "munic_co",
            "left",
        )
        .selectExpr(
            "munic_co",
            "meso_co",
            f"double(total{latest_year}) AS total",
            f"transform(coalesce(counts{previous_year}, {zeros}), people -> people + 1D) AS seed",
            f"coalesce(counts{latest_year}, {zeros}) AS counts",
        )
    )


def compute_regional_targets(inputs: DataFrame) -> DataFrame:
    """Scale each region's latest age-sex counts to the sum of its municipal totals."""
    return (
        inputs.groupBy("meso_co")
        .agg(
            *exprs(
                "sum(total) AS total", f"{vector_sum('counts', len(_CELLS))} AS counts"
            )
        )
        .selectExpr(
            "*", "aggregate(counts, 0L, (so_far, people) -> so_far + people) AS counted"
        )
        .filter("counted > 0")
        .selectExpr(
            "meso_co",
            "transform(counts, people -> people * total / counted) AS targets",
        )
    )


def rake_estimates(inputs: DataFrame, targets: DataFrame) -> DataFrame:
    """Rake the seeds to match both the municipal totals and the regional cell targets."""
    fitted = rake(
        inputs, targets, row_id="munic_co", group="meso_co", width=len(_CELLS)
    )
    cells = fitted.selectExpr("munic_co", "meso_co", _explode_cells("fitted", "pop"))
    return cells.selectExpr("munic_co", "sex", "band", "meso_co", "pop")


def raking_gap(
    estimates: DataFrame, inputs: DataFrame, targets: DataFrame
) -> DataFrame:
    """Return the maximum relative error (``largest_gap``) of the estimates for each ``margin`` type."""
    municipal_label = "'municipal total'"
    regional_label = "'regional cell'"
    cell_key = "concat_ws(' ', sex, band)"
    margins = [
        {"margin": municipal_label, "code": "munic_co", "cell": "''"},
        {"margin": regional_label, "code": "meso_co", "cell": cell_key},
    ]
    actuals = estimates.selectExpr(unpivot_records(margins), "pop", "0D AS target")
    municipal_targets = inputs.selectExpr(
        municipal_label, "munic_co", "''", "NULL", "total"
    )
    regional_targets = targets.selectExpr(
        "meso_co", _explode_cells("targets", "target")
    ).selectExpr(regional_label, "meso_co", cell_key, "NULL", "target")
    return (
        actuals.union(municipal_targets)
        .union(regional_targets)
        .groupBy("margin", "code", "cell")
        .agg(
            *exprs(
                f"coalesce({ratio('abs(sum(pop) - sum(target))', 'sum(target)')}, sum(pop)) AS gap"
            )
        )
        .groupBy("margin")
        .agg(*exprs("max(gap) AS largest_gap"))
    )
