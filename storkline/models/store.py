"""Model persistence. Retraining adds a new version, which becomes current once its holdout metrics are committed.

<path>/model-<id>/    a saved model version
<path>/quality/       the current model's metrics table, whose commit notes record the model directory
"""

from uuid import uuid4

from pyspark.ml import Model
from pyspark.sql import DataFrame, SparkSession

from storkline.storage.table import Table


def metrics_table(spark: SparkSession, path: str) -> Table:
    """Return the table of holdout metrics for the current model."""
    return Table(spark, f"{path}/quality")


def save_model(model: Model | None, metrics: DataFrame, path: str) -> None:
    """Save `model` and its metrics as the current version. Pass None if there was no training data."""
    model_dir = None
    if model is not None:
        model_dir = f"model-{uuid4().hex[:12]}"
        model.save(f"{path}/{model_dir}")
    metrics_table(metrics.sparkSession, path).publish(
        metrics, notes={"model": model_dir}
    )


def load_model(
    spark: SparkSession, model_class: type[Model], path: str
) -> Model | None:
    """Load the current model, or return None if there was no training data. Raises if no training run has finished."""
    model_dir = metrics_table(spark, path).commits.marker()["notes"]["model"]
    return model_class.load(f"{path}/{model_dir}") if model_dir else None
