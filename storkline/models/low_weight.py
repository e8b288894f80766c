"""Predict the risk of low birth weight from features available before the baby is weighed."""

import logging
from datetime import date

from pyspark.ml.regression import (
    GeneralizedLinearRegression,
    GeneralizedLinearRegressionModel,
)
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storkline.models.features import (
    HOLDOUT_START_DATE,
    linear_spline_basis,
    with_features,
)
from storkline.models.store import load_model, save_model
from storkline.register import LOW_WEIGHT_THRESHOLD_GRAMS, plausible_or_null
from storkline.storage.scratch import stage

logger = logging.getLogger(__name__)

# Fallback risk when there is no training data.
DEFAULT_RISK = 0.1
_PREDICTORS = ("weeks", "visits", "edad_madre")


def _select_inputs(births: DataFrame) -> DataFrame:
    return births.select(
        "row_id",
        "hospital_id",
        "ingest_date",
        (plausible_or_null("peso_gramos") < LOW_WEIGHT_THRESHOLD_GRAMS).alias(
            "low_weight"
        ),
        F.floor(plausible_or_null("semanas_gestacion")).alias("weeks"),
        F.floor(plausible_or_null("consultas_prenatales")).alias("visits"),
        "edad_madre",
    )


def _build_features(inputs: DataFrame) -> DataFrame:
    weeks = linear_spline_basis(F.col("weeks"), centre=38, knots=(34, 37))
    visits = linear_spline_basis(F.col("visits"), centre=6, knots=(4,))
    return with_features(
        inputs,
        weeks
        + visits
        + linear_spline_basis(F.col("edad_madre"), centre=26, knots=(20, 35)),
    )


def _predict_risk(
    inputs: DataFrame, model: GeneralizedLinearRegressionModel | None
) -> DataFrame:
    if model is None:
        return inputs.withColumn("risk", F.lit(DEFAULT_RISK))
    return model.transform(_build_features(inputs)).select(*inputs.columns, "risk")


def _compute_metrics(scored_groups: DataFrame) -> DataFrame:
    """Compute the birth count, ROC AUC (ties count as half), mean predicted risk and observed low-weight rate."""
    positives = F.col("low")
    negatives = F.col("births") - F.col("low")
    risk_window = Window.partitionBy("held_out").orderBy("risk")
    negatives_below = (
        F.sum(negatives).over(risk_window)
        - F.sum(negatives).over(risk_window.rangeBetween(0, 0)) / 2
    )
    return scored_groups.withColumn("others_below", negatives_below).agg(
        F.sum("births").alias("births"),
        F.try_divide(
            F.sum(positives * F.col("others_below")),
            F.sum(positives).cast("double") * F.sum(negatives),
        ).alias("auc"),
        (F.sum(F.col("risk") * F.col("births")) / F.sum("births")).alias("mean_risk"),
        (F.sum(positives) / F.sum("births")).alias("low_weight_share"),
    )


def train_and_score(
    births: DataFrame, model_path: str, holdout_start: date = HOLDOUT_START_DATE
) -> DataFrame:
    """Fit a logistic regression on births ingested before `holdout_start` and score the holdout set.

    Only births with a plausible weight are used. Births with identical predictors are aggregated into one
    weighted row, which bounds the size of the training table without losing information. The model and its
    holdout metrics are saved under `model_path`.
    """
    labelled = _select_inputs(births).dropna(subset="low_weight")
    inputs = stage(
        labelled.withColumn("held_out", F.col("ingest_date") >= holdout_start)
    )
    outcome_counts = F.count("*").alias("births"), F.count_if("low_weight").alias("low")
    grouped = stage(inputs.groupBy("held_out", *_PREDICTORS).agg(*outcome_counts))
    training = grouped.filter("NOT held_out").withColumn(
        "label", F.col("low") / F.col("births")
    )
    model = None
    if training.isEmpty():
        logger.warning(
            "no weighed births before %s: every risk is %s", holdout_start, DEFAULT_RISK
        )
    else:
        estimator = GeneralizedLinearRegression(
            family="binomial", weightCol="births", predictionCol="risk"
        )
        model = estimator.setRegParam(1e-4).setTol(1e-4).fit(_build_features(training))

    save_model(
        model,
        _compute_metrics(_predict_risk(grouped.filter("held_out"), model)),
        model_path,
    )
    return _predict_risk(inputs.filter("held_out"), model).select(
        "row_id", "hospital_id", "low_weight", "risk"
    )


def score(births: DataFrame, model_path: str) -> DataFrame:
    """Score new births with a saved model. `low_weight` is null if the weight is missing or implausible."""
    scored = _predict_risk(
        _select_inputs(births),
        load_model(births.sparkSession, GeneralizedLinearRegressionModel, model_path),
    )
    return scored.select("row_id", "hospital_id", "low_weight", "risk")


def compare_hospitals(scored: DataFrame, z_threshold: float = 3.0) -> DataFrame:
    """Compare each hospital's observed low-weight births with its risk-adjusted expected count.

    `stands_out` flags outliers whose absolute z-score exceeds `z_threshold`.
    """
    risk = F.col("risk")
    observed = F.count_if("low_weight")
    expected = F.sum(risk)
    z_score = F.try_divide(observed - expected, F.sqrt(F.sum(risk * (1 - risk))))
    return (
        scored.dropna(subset="low_weight")
        .groupBy("hospital_id")
        .agg(
            F.count("*").alias("births"),
            observed.alias("observed"),
            expected.alias("expected"),
            F.try_divide(observed, expected).alias("ratio"),
            z_score.alias("z_score"),
            (F.abs(z_score) > z_threshold).alias("stands_out"),
        )
    )
