"""Impute missing or refused desktop counts."""

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame

from censario.operators.regression import fit_linear
from censario.schools.register import (
    DEVICES,
    REFUSED_SENTINEL,
    REGISTER_YEAR,
    ROOMS,
    select_active_records,
)

# Schools whose code is divisible by this value are held out of the training set.
HOLDOUT_MODULUS = 5

_TARGET, *_OTHER_DEVICES = DEVICES
_SIZE_FEATURES = (ROOMS, "qt_mat_bas", *_OTHER_DEVICES)
_FACILITY_FEATURES = ("in_informatica", "in_laboratorio", "in_internet")
_OWNER_CODES = (1, 2, 4)


def _valid_count_expr(column: str) -> str:
    return f"if({column} >= 0 AND {column} != {REFUSED_SENTINEL}, {column}, NULL)"


def build_device_dataset(schools: DataFrame, year: int = REGISTER_YEAR) -> DataFrame:
    """Return a year's active schools with their ``reported`` desktop count and ``usage_kind`` (train, test or impute)."""
    input_columns = [
        *_SIZE_FEATURES,
        *_FACILITY_FEATURES,
        "tp_dependencia",
        f"{_valid_count_expr(_TARGET)} AS reported",
    ]
    split_expr = f"""CASE
        WHEN reported IS NULL THEN 'impute'
        WHEN co_entidade % {HOLDOUT_MODULUS} = 0 THEN 'test'
        ELSE 'train'
    END"""
    return select_active_records(schools, input_columns, year).selectExpr(
        "*", f"{split_expr} AS usage_kind"
    )


def fit_device_model(dataset: DataFrame) -> PipelineModel:
    """Regress desktop count on size, other devices, facilities and owner, in log space as the effects are multiplicative."""
    features = {
        **{size: f"log1p({_valid_count_expr(size)})" for size in _SIZE_FEATURES},
        **{facility: f"{facility} = 1" for facility in _FACILITY_FEATURES},
        **{f"owner{owner}": f"tp_dependencia = {owner}" for owner in _OWNER_CODES},
    }
    prediction_expr = f"least(greatest(expm1(score), 0), {REFUSED_SENTINEL - 1})"
    return fit_linear(
        dataset.filter("usage_kind = 'train'"),
        features,
        "log1p(reported)",
        to_result=prediction_expr,
    )
