"""Cluster municipalities by maternal age, teenage motherhood and prenatal care."""

from pyspark.ml.clustering import KMeans
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storkline.models.features import with_features
from storkline.operators.places import RESIDENCE_COLUMN, with_residence
from storkline.register import TEEN_AGE_THRESHOLD, plausible_or_null
from storkline.storage.scratch import stage

CLUSTER_FEATURES = ("mean_age", "teen_share", "mean_visits")
# A standard deviation this small is floating-point error, so the feature is treated as constant.
_CONSTANT_FEATURE_TOLERANCE = 1e-12


def build_municipality_features(
    births: DataFrame, municipalities: DataFrame, min_births: int = 20
) -> DataFrame:
    """Compute CLUSTER_FEATURES for municipalities that have at least `min_births` births with known age and visits."""
    age = F.col("edad_madre")
    visits = plausible_or_null("consultas_prenatales")
    sums = dict(
        zip(
            CLUSTER_FEATURES,
            (F.sum(age), F.count_if(age < TEEN_AGE_THRESHOLD), F.sum(visits)),
        )
    )
    residence_totals = (
        births.filter(age.isNotNull() & visits.isNotNull())
        .groupBy(RESIDENCE_COLUMN)
        .agg(
            F.count("*").alias("births"),
            *[total.alias(name) for name, total in sums.items()]
        )
    )
    return (
        with_residence(residence_totals, municipalities)
        .dropna(subset="municipality_id")
        .groupBy("municipality_id")
        .agg(
            F.sum("births").alias("births"),
            *[(F.sum(name) / F.sum("births")).alias(name) for name in CLUSTER_FEATURES]
        )
        .filter(F.col("births") >= min_births)
    )


def assign_clusters(
    features: DataFrame, num_clusters: int = 5, num_runs: int = 3
) -> DataFrame:
    """Add `cluster_no` using k-means on the standardised CLUSTER_FEATURES, keeping the run with the lowest cost."""
    features = stage(features.orderBy("municipality_id"))
    aggregations = [
        F.count_distinct(*CLUSTER_FEATURES),
        *[F.struct(F.avg(name), F.stddev_pop(name)) for name in CLUSTER_FEATURES],
    ]
    num_distinct_points, *moments = features.agg(*aggregations).first()
    scaled_features = [
        (F.col(name) - mean) / stddev
        for name, (mean, stddev) in zip(CLUSTER_FEATURES, moments)
        if stddev and stddev > _CONSTANT_FEATURE_TOLERANCE
    ]
    if not scaled_features:
        return features.withColumn("cluster_no", F.lit(0))
    points = with_features(features, scaled_features)
    k_means = KMeans(
        k=min(num_clusters, num_distinct_points),
        solver="row",
        predictionCol="cluster_no",
    )
    models = [k_means.fit(points, {k_means.seed: seed}) for seed in range(num_runs)]
    return (
        min(models, key=lambda model: model.summary.trainingCost)
        .transform(points)
        .drop("features")
    )
