"""Single-pass MLlib linear regression on SQL feature expressions, with holdout evaluation."""

from collections.abc import Mapping

from pyspark.ml import PipelineModel
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame

from censario.functions.sql import exprs, listed, literal

# A small ridge penalty, relative to the label's standard deviation, guards against collinear and constant features.
RIDGE_PENALTY = 0.01


def fit_linear(
    train_df: DataFrame, features: Mapping[str, str], label: str, to_result: str
) -> PipelineModel:
    """Fit a linear model that adds a ``predicted`` column to any table with the columns used by ``features``.

    ``features`` and ``label`` are SQL expressions; ``to_result`` converts the linear ``score`` back to the
    target unit. Null features are imputed with 0 and flagged by a missing-value indicator, so the model can
    learn from missingness. Feature preparation is part of the pipeline, so a saved model can score raw rows.
    """
    labelled = train_df.selectExpr("*", f"double({label}) AS label")
    mean, stddev = labelled.agg(
        *exprs("avg(label)", "if(min(label) < max(label), stddev_pop(label), 0)")
    ).first()
    output_stage = SQLTransformer(
        statement=f"SELECT *, {to_result} AS predicted FROM __THIS__"
    )
    if not stddev:
        constant_stage = SQLTransformer(
            statement=f"SELECT *, {literal(mean or 0.0)} AS score FROM __THIS__"
        )
        return PipelineModel([constant_stage, output_stage])

    feature_exprs = {
        f"_{name}": f"coalesce(double({expr}), 0)" for name, expr in features.items()
    }
    feature_exprs |= {
        f"_{name}_missing": f"double(({expr}) IS NULL)"
        for name, expr in features.items()
    }
    select_list = listed(f"{expr} AS {name}" for name, expr in feature_exprs.items())
    feature_stages = [
        SQLTransformer(statement=f"SELECT *, {select_list} FROM __THIS__"),
        VectorAssembler(inputCols=list(feature_exprs), outputCol="features"),
    ]
    regression = LinearRegression(
        solver="normal", regParam=RIDGE_PENALTY * stddev, predictionCol="score"
    )
    return PipelineModel(
        [
            *feature_stages,
            regression.fit(PipelineModel(feature_stages).transform(labelled)),
            output_stage,
        ]
    )


def evaluate_holdout(
    predictions: DataFrame, actual: str, is_training: str, is_test: str
) -> DataFrame:
    """Return one row with the test-set mean absolute error of the model and of a training-median baseline."""
    train_median = (
        predictions.filter(is_training)
        .selectExpr(f"percentile_approx({actual}, 0.5)")
        .scalar()
    )
    return (
        predictions.filter(is_test)
        .withColumn("baseline", train_median)
        .agg(
            *exprs(
                "count(*) AS n_test",
                f"avg(abs(predicted - {actual})) AS model_error",
                f"avg(abs(baseline - {actual})) AS baseline_error",
            )
        )
    )
