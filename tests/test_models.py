"""Model tests: exact results are checked against brute-force references, the rest by holdout accuracy."""

import math
from collections import Counter, defaultdict
from datetime import date
from itertools import product
from statistics import fmean

import numpy as np
import pytest
from pyspark.sql import functions as F

from storkline.models import father_age, low_weight
from storkline.models.forecast import forecast_births
from storkline.models.nowcast import nowcast_births
from storkline.models.regression import regress_weight_by_hospital
from storkline.models.store import metrics_table
from storkline.operators.versions import current_births
from storkline.register import EDUCATION_LEVELS
from storkline.sources.tables import read_table
from storkline.storage.scratch import stage
from tests import by_hand
from tests.by_hand import label, within
from tests.support import (
    assert_rows_equal,
    birth,
    make_dataframe,
    parametrize_queries,
    read_table_rows,
)

HOLDOUT_DATE = date(2024, 1, 1)


@pytest.fixture(scope="module")
def births(spark, sample_dir):
    return stage(current_births(read_table(spark, sample_dir, "birth_rows")))


@parametrize_queries("education_not_stated_allocation")
def test_missing_education_allocation_matches_reference(result, data_dir):
    pairs = list(product(EDUCATION_LEVELS, repeat=2))
    observed_counts = defaultdict(Counter)
    for row in by_hand.current_births(data_dir):
        levels = label(row["nivel_educativo_madre"]), label(
            row["nivel_educativo_padre"]
        )
        observed_counts[row["hospital_id"]][
            tuple(level if level in EDUCATION_LEVELS else None for level in levels)
        ] += 1
    compatible_pairs = {
        (mother, father): [
            pair
            for pair in pairs
            if mother in (None, pair[0]) and father in (None, pair[1])
        ]
        for mother, father in product([None, *EDUCATION_LEVELS], repeat=2)
    }

    expected = []
    for hospital, counts in observed_counts.items():
        estimate = dict.fromkeys(pairs, 1.0)
        for _ in range(20):
            next_estimate = dict.fromkeys(pairs, 0.0)
            for observed_pair, count in counts.items():
                total = sum(estimate[pair] for pair in compatible_pairs[observed_pair])
                for pair in compatible_pairs[observed_pair]:
                    next_estimate[pair] += count * estimate[pair] / total
            estimate = next_estimate
        expected += [(hospital, *pair, counts[pair], estimate[pair]) for pair in pairs]
    assert_rows_equal(result.rows, expected)


@parametrize_queries("birth_weight_regression")
def test_per_hospital_regression_matches_numpy_least_squares(result, data_dir):
    samples = defaultdict(list)
    for row in by_hand.current_births(data_dir):
        weeks = row["semanas_gestacion"]
        visits = row["consultas_prenatales"]
        age = row["edad_madre"]
        if (
            within(row["peso_gramos"], 300, 7000)
            and within(weeks, 20, 45)
            and within(visits, 0, 30)
            and age
        ):
            samples[row["hospital_id"]].append(
                (1, weeks, visits, age, row["peso_gramos"])
            )

    expected = []
    for hospital, sample in samples.items():
        if len(sample) >= 30:
            features = np.array(sample)[:, :4]
            weights = np.array(sample)[:, 4]
            coefs = np.linalg.lstsq(features, weights, rcond=None)[0]
            expected.append(
                (
                    hospital,
                    len(sample),
                    *coefs.tolist(),
                    math.sqrt(np.mean((features @ coefs - weights) ** 2)),
                )
            )
    assert_rows_equal(result.rows, expected)


def test_rank_deficient_regression_returns_nulls(spark):
    weeks = 30 + F.col("id") % 7
    hospital = F.col("id") % 3
    visits = (
        F.when(hospital == 0, 0.1)
        .when(hospital == 1, weeks - 25)
        .otherwise(F.col("id") % 5)
    )
    df = spark.range(120).select(
        hospital.alias("hospital_id"),
        weeks.cast("double").alias("semanas_gestacion"),
        visits.alias("consultas_prenatales"),
        (20 + F.col("id") % 11).alias("edad_madre"),
        (100.0 * weeks + 10 * visits - 500).alias("peso_gramos"),
    )
    constant, collinear, exact = (
        regress_weight_by_hospital(df).orderBy("hospital_id").collect()
    )
    assert constant[2:] == collinear[2:] == (None,) * 5
    assert exact[2:] == pytest.approx((-500, 100, 10, 0, 0), abs=1e-4)


@parametrize_queries("father_age_imputation")
def test_father_age_imputation_fills_nulls_and_beats_mean_on_holdout(result, data_dir):
    expected = []
    for row in by_hand.current_births(data_dir):
        known_age = row["edad_padre"] if within(row["edad_padre"], 10, 90) else None
        expected.append((row["row_id"], row["ingest_date"] >= HOLDOUT_DATE, known_age))
    assert_rows_equal([row[:3] for row in result.rows], expected)
    for row in result.rows:
        assert 10 <= row.estimate <= 90 and row.filled_age == (
            row.known_age or math.floor(row.estimate + 0.5)
        )

    train_mean = fmean(
        row.known_age for row in result.rows if row.known_age and not row.held_out
    )
    holdout_rows = [row for row in result.rows if row.known_age and row.held_out]
    if len(holdout_rows) >= 1000:
        mse = fmean((row.known_age - row.estimate) ** 2 for row in holdout_rows)
        assert (
            math.sqrt(
                mse / fmean((row.known_age - train_mean) ** 2 for row in holdout_rows)
            )
            <= 0.75
        )


def test_saved_age_model_ignores_holdout_labels_and_reproduces_estimates(
    spark, births, tmp_path
):
    corrupted_df = births.withColumn(
        "edad_padre",
        F.when(F.col("ingest_date") < HOLDOUT_DATE, F.col("edad_padre")).otherwise(90),
    )
    initial_df = father_age.train_and_impute(corrupted_df, str(tmp_path))
    imputed_df = father_age.impute(births, str(tmp_path))
    assert_rows_equal(
        imputed_df.select("row_id", "estimate"),
        initial_df.select("row_id", "estimate").collect(),
    )
    assert metrics_table(spark, str(tmp_path)).read().first().rmse > 55


def test_retraining_overwrites_saved_model(spark, births, tmp_path):
    def train_and_predict(train_df):
        father_age.train_and_impute(train_df, str(tmp_path))
        return {
            row.estimate for row in father_age.impute(births, str(tmp_path)).collect()
        }

    assert train_and_predict(births.limit(0)) == {father_age.DEFAULT_AGE}
    assert train_and_predict(births.withColumn("edad_padre", F.lit(44))) == {44.0}


def _area_under_curve(rows):
    positives, negatives = (
        np.array([row.risk for row in rows if row.low_weight == target])
        for target in (True, False)
    )
    return (
        np.mean(positives[:, None] > negatives)
        + np.mean(positives[:, None] == negatives) / 2
    )


@parametrize_queries("low_weight_risk_model")
def test_risk_model_meets_auc_and_calibration_thresholds_on_holdout(result, data_dir):
    expected = [
        (row["row_id"], row["hospital_id"], row["peso_gramos"] < 2500)
        for row in by_hand.current_births(data_dir)
        if within(row["peso_gramos"], 300, 7000) and row["ingest_date"] >= HOLDOUT_DATE
    ]
    assert_rows_equal([row[:3] for row in result.rows], expected)
    assert all(0 <= row.risk <= 1 for row in result.rows)
    if len(result.rows) >= 2000:
        assert _area_under_curve(result.rows) >= 0.8
        assert abs(fmean(row.risk - row.low_weight for row in result.rows)) <= 0.02


def test_saved_risk_model_reproduces_scores_without_labels_and_reports_auc(
    spark, births, tmp_path
):
    scored_rows = low_weight.train_and_score(births, str(tmp_path)).collect()
    unlabeled_df = births.withColumn("peso_gramos", F.lit(None).cast("double"))
    risks = dict(
        low_weight.score(unlabeled_df, str(tmp_path)).select("row_id", "risk").collect()
    )
    assert [risks[row.row_id] for row in scored_rows] == pytest.approx(
        [row.risk for row in scored_rows]
    )
    assert metrics_table(spark, str(tmp_path)).read().first().auc == pytest.approx(
        _area_under_curve(scored_rows)
    )


@parametrize_queries("municipality_clusters")
def test_within_cluster_variance_is_low(result, data_dir):
    samples = defaultdict(list)
    for row in by_hand.current_births(data_dir):
        if (
            row["residence"]
            and row["edad_madre"]
            and within(row["consultas_prenatales"], 0, 30)
        ):
            features = (
                row["edad_madre"],
                row["edad_madre"] < 20,
                row["consultas_prenatales"],
            )
            samples[row["residence"]["municipality_id"]].append(features)
    expected = [
        (key, len(rows), *map(fmean, zip(*rows)))
        for key, rows in samples.items()
        if len(rows) >= 20
    ]
    assert_rows_equal([row[:5] for row in result.rows], expected)

    clusters, points = np.array([row.cluster_no for row in result.rows]), np.array(
        [row[2:5] for row in result.rows]
    )
    assert set(clusters) <= set(range(5))
    if len(points) >= 50:
        points = (points - points.mean(axis=0)) / points.std(axis=0)
        inertia = sum(
            points[clusters == cluster].var(axis=0).sum() * sum(clusters == cluster)
            for cluster in range(5)
        )
        assert len(set(clusters)) == 5 and inertia <= 0.35 * (points**2).sum()


@parametrize_queries("births_forecast")
def test_forecast_beats_seasonal_naive_baseline(result, data_dir):
    counts = Counter()
    for row in by_hand.current_births(data_dir):
        if row["residence"] and (
            birth_date := by_hand.birth_date(row["fecha_nacimiento"])
        ):
            counts[
                row["residence"]["department"], birth_date.year, birth_date.month
            ] += 1
    departments = {
        municipality["department"]
        for municipality in read_table_rows(data_dir, "municipalities")
    }
    expected = [
        (
            department,
            date(2024, month, 1),
            counts[department, 2024, month],
            counts[department, 2023, month],
        )
        for department, month in product(departments, range(1, 7))
    ]
    assert_rows_equal([row[:4] for row in result.rows], expected)
    assert all(0 <= row.forecast < math.inf for row in result.rows)
    if sum(row.actual_births for row in result.rows) >= 1000:
        abs_error = sum(abs(row.forecast - row.actual_births) for row in result.rows)
        assert abs_error <= 0.95 * sum(
            abs(row.year_before - row.actual_births) for row in result.rows
        )


def test_forecast_has_no_leakage_from_predicted_months(spark, sample_dir, births):
    municipalities_df = read_table(spark, sample_dir, "municipalities")
    history_df = births.filter(~F.col("fecha_nacimiento").contains("2024"))
    expected_df, actual_df = (
        forecast_births(df, municipalities_df).drop("actual_births")
        for df in (births, history_df)
    )
    assert_rows_equal(actual_df, expected_df.collect())


def test_hospital_comparison_is_risk_adjusted(spark):
    births = [(1, i < 50, 0.5) for i in range(100)] + [
        (2, i < 22, 0.1) for i in range(100)
    ]
    scored_df = spark.createDataFrame(
        [*births, (2, None, 0.9)], ["hospital_id", "low_weight", "risk"]
    )
    expected = [(1, 100, 50, 50.0, 1.0, 0.0, False), (2, 100, 22, 10.0, 2.2, 4.0, True)]
    assert_rows_equal(low_weight.compare_hospitals(scored_df), expected)


def test_nowcast_recovers_totals_under_constant_delay_distribution(spark):
    reports = [
        (month, month + delay)
        for month in range(1, 7)
        for delay in (0, 1, 1, 1, 3)
        if month + delay <= 6
    ]
    rows = [
        birth(
            row_id,
            fecha_nacimiento=f"2024-{birth_month:02d}-01",
            ingest_date=date(2024, report_month, 5),
        )
        for row_id, (birth_month, report_month) in enumerate(reports)
    ]
    for row in rows[1:3]:
        row["numero_certificado"] = None
    duplicate = birth(
        100,
        numero_certificado=0,
        fecha_nacimiento="2024-01-01",
        ingest_date=date(2024, 6, 5),
    )
    invalid_rows = [
        birth(101 + i, fecha_nacimiento=text)
        for i, text in enumerate(["2020-01-01", "2030-01-01", None])
    ]
    estimates_df = nowcast_births(
        make_dataframe(spark, "birth_rows", [*rows, duplicate, *invalid_rows])
    )
    reported = [5, 5, 5, 4, 4, 1]
    assert_rows_equal(
        estimates_df,
        [
            (date(2024, month, 1), count, count / 5, 5.0)
            for month, count in enumerate(reported, 1)
        ],
    )


def test_nowcast_is_closer_to_final_counts_than_reported_counts(spark, sample_dir):
    raw_df = read_table(spark, sample_dir, "birth_rows")
    final_counts = dict(
        nowcast_births(raw_df).select("month_start", "reported_births").collect()
    )
    early_estimates = nowcast_births(
        raw_df.filter(F.col("ingest_date") < HOLDOUT_DATE)
    ).collect()
    abs_error = sum(
        abs(row.estimated_births - final_counts[row.month_start])
        for row in early_estimates
    )
    assert abs_error < 0.6 * sum(
        final_counts[row.month_start] - row.reported_births for row in early_estimates
    )
