"""Persist fitted models together with their holdout error metrics."""

import uuid

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame

from censario.sources.staging import MissingTableError, StagingArea


def save_model(
    staged: StagingArea, name: str, model: PipelineModel, error_metrics: DataFrame
) -> None:
    """Save the model to a new version folder, then stage ``<name>_error``, which marks that version as current."""
    version_path = f"{name}/{uuid.uuid4().hex}"
    model.save(staged.path(version_path))
    staged.table(f"{name}_error").replace(error_metrics, notes={"model": version_path})


def load_model(staged: StagingArea, name: str) -> PipelineModel:
    """Load the latest model saved under ``name``."""
    version_path = staged.table(f"{name}_error").notes().get("model")
    if version_path is None:
        raise MissingTableError(f"there is no saved model {name} in {staged.folder}")
    return PipelineModel.load(staged.path(version_path))
