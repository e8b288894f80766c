"""Impute the father's age from the mother's age and both parents' education levels."""

import logging
from datetime import date

from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storkline.models.features import (
    HOLDOUT_START_DATE,
    linear_spline_basis,
    education_rank,
    with_features,
)
from storkline.models.store import load_model, save_model
from storkline.register import PLAUSIBLE_RANGES, plausible_or_null
from storkline.storage.scratch import stage

logger = logging.getLogger(__name__)

# Fallback estimate when there is no training data.
DEFAULT_AGE = 30.0


def _select_inputs(births: DataFrame) -> DataFrame:
    return births.select(
        "row_id",
        "ingest_date",
        plausible_or_null("edad_padre").alias("known_age"),
        "edad_madre",
        education_rank("nivel_educativo_madre").alias("mother_rank"),
        education_rank("nivel_educativo_padre").alias("father_rank"),
    )


def _build_features(inputs: DataFrame) -> DataFrame:
    age_basis = linear_spline_basis(F.col("edad_madre"), centre=26, knots=(20, 35))
    return with_features(
        inputs,
        age_basis
        + linear_spline_basis(F.col("mother_rank"), 4)
        + linear_spline_basis(F.col("father_rank"), 4),
    )


def _predict_ages(inputs: DataFrame, model: LinearRegressionModel | None) -> DataFrame:
    min_age, max_age = (F.lit(float(age)) for age in PLAUSIBLE_RANGES["edad_padre"])
    predictions = (
        model.transform(_build_features(inputs))
        if model
        else inputs.withColumn("prediction", F.lit(DEFAULT_AGE))
    )
    return predictions.select(
        *inputs.columns,
        F.least(F.greatest("prediction", min_age), max_age).alias("estimate")
    )


def _fill_missing_ages(estimates: DataFrame) -> DataFrame:
    return estimates.withColumn(
        "filled_age", F.coalesce("known_age", F.floor(F.col("estimate") + 0.5))
    )


def train_and_impute(
    births: DataFrame, model_path: str, holdout_start: date = HOLDOUT_START_DATE
) -> DataFrame:
    """Train on known ages ingested before `holdout_start`, then predict for every birth and impute missing ages.

    The model and its holdout metrics are saved under `model_path`.
    """
    inputs = stage(
        _select_inputs(births).withColumn(
            "held_out", F.col("ingest_date") >= holdout_start
        )
    )
    labelled = inputs.dropna(subset="known_age")
    training = labelled.filter("NOT held_out")
    training_mean = training.agg(F.avg("known_age")).first()[0]
    model = None
    if training_mean is None:
        logger.warning(
            "no known ages before %s: every estimate is %s", holdout_start, DEFAULT_AGE
        )
    else:
        # Light regularization keeps the normal equations solvable when a feature is constant.
        model = LinearRegression(
            labelCol="known_age", solver="normal", regParam=1e-3
        ).fit(_build_features(training))

    metrics = _predict_ages(labelled.filter("held_out"), model).agg(
        F.count("*").alias("births"),
        F.sqrt(F.avg((F.col("known_age") - F.col("estimate")) ** 2)).alias("rmse"),
        F.sqrt(F.avg((F.col("known_age") - F.lit(training_mean)) ** 2)).alias(
            "rmse_of_training_mean"
        ),
    )
    save_model(model, metrics, model_path)
    return _fill_missing_ages(_predict_ages(inputs, model)).select(
        "row_id", "held_out", "known_age", "estimate", "filled_age"
    )


def impute(births: DataFrame, model_path: str) -> DataFrame:
    """Impute missing ages in new birth records using a saved model."""
    estimates = _predict_ages(
        _select_inputs(births),
        load_model(births.sparkSession, LinearRegressionModel, model_path),
    )
    return _fill_missing_ages(estimates).select(
        "row_id", "known_age", "estimate", "filled_age"
    )
