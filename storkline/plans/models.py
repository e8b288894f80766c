"""Queries that fit statistical and machine learning models to the register."""

from pyspark.sql import DataFrame, SparkSession

from storkline.gold.births import read_births
from storkline.models import (
    anomalies,
    clusters,
    education,
    father_age,
    forecast,
    low_weight,
    nowcast,
    regression,
)
from storkline.models.linkage import link_births
from storkline.models.match_weights import link_probable_births
from storkline.sources.tables import read_table
from storkline.storage.scratch import scratch_folder


def birth_record_linkage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link each row to a birth across corrections and reissued certificates."""
    return link_births(read_table(spark, data_dir, "birth_rows"))


def probabilistic_record_linkage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link each row to a birth, using learned match weights where IDs are missing."""
    return link_probable_births(read_table(spark, data_dir, "birth_rows"))


def education_not_stated_allocation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute each hospital's full parental education distribution, allocating unstated levels across stated ones."""
    return education.impute_education_distribution(read_births(spark, data_dir))


def father_age_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the father's reported or imputed age for each birth."""
    return father_age.train_and_impute(
        read_births(spark, data_dir), scratch_folder(spark)
    )


def low_weight_risk_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a low birth weight risk model on earlier births and score later ones."""
    return low_weight.train_and_score(
        read_births(spark, data_dir), scratch_folder(spark)
    )


def hospital_low_weight_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each hospital's observed low-weight births with the number expected from the risk model."""
    return low_weight.compare_hospitals(low_weight_risk_model(spark, data_dir))


def birth_weight_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress birth weight on gestational weeks, prenatal visits and maternal age for each hospital."""
    return regression.regress_weight_by_hospital(read_births(spark, data_dir))


def municipality_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign municipalities to five clusters by maternal age, teenage motherhood and prenatal care."""
    municipalities = read_table(spark, data_dir, "municipalities")
    return clusters.assign_clusters(
        clusters.build_municipality_features(
            read_births(spark, data_dir), municipalities
        )
    )


def births_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a six-month forecast of monthly births per department, alongside the actuals."""
    return forecast.forecast_births(
        read_births(spark, data_dir), read_table(spark, data_dir, "municipalities")
    )


def late_births_nowcast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nowcast monthly births, adjusting for those that hospitals have not yet reported."""
    return nowcast.nowcast_births(read_table(spark, data_dir, "birth_rows"))


def extract_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each extract for anomalies against the same hospital's other extracts and report what deviates."""
    extracts = read_table(spark, data_dir, "extracts")
    rows = read_table(spark, data_dir, "birth_rows")
    return anomalies.score_extracts(extracts, rows)
