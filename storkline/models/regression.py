"""Per-hospital ordinary least squares, fitted from a single aggregation of means and covariances."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from storkline.register import plausible_or_null

# Maps each predictor to the output column of its coefficient.
SLOPES = {
    "semanas_gestacion": "per_week",
    "consultas_prenatales": "per_visit",
    "edad_madre": "per_year_of_age",
}
_VARIABLES = (*SLOPES, "peso_gramos")
_RESULT_COLUMNS = ("intercept", *SLOPES.values(), "rmse")
# Predictors are treated as collinear when the determinant of their correlation matrix is at most this value.
_SINGULARITY_TOLERANCE = 1e-12


def _solve_normal_equations(means: pa.Array, covariances: pa.Array) -> pa.Array:
    """Solve the normal equations for a batch of groups. The last variable is the response."""
    num_variables = len(_VARIABLES)
    mean = means.flatten().to_numpy().reshape(-1, num_variables)
    covariance = (
        covariances.flatten().to_numpy().reshape(-1, num_variables, num_variables)
    )
    cov_xx = covariance[:, :-1, :-1]
    cov_xy = covariance[:, :-1, -1]
    variances = np.diagonal(cov_xx, axis1=1, axis2=2)
    is_singular = np.linalg.det(cov_xx) <= _SINGULARITY_TOLERANCE * variances.prod(
        axis=1
    )
    is_singular |= (variances <= (_SINGULARITY_TOLERANCE * mean[:, :-1]) ** 2).any(
        axis=1
    )

    invertible_cov_xx = np.where(
        is_singular[:, None, None], np.eye(num_variables - 1), cov_xx
    )
    slopes = np.linalg.solve(invertible_cov_xx, cov_xy[:, :, None])[:, :, 0]
    intercept = mean[:, -1] - (slopes * mean[:, :-1]).sum(axis=1)
    rmse = np.sqrt(np.maximum(covariance[:, -1, -1] - (slopes * cov_xy).sum(axis=1), 0))
    result_arrays = [
        pa.array(values, mask=is_singular) for values in (intercept, *slopes.T, rmse)
    ]
    return pa.StructArray.from_arrays(result_arrays, _RESULT_COLUMNS)


def regress_weight_by_hospital(births: DataFrame, min_births: int = 30) -> DataFrame:
    """Regress birth weight on gestational weeks, prenatal visits and maternal age for each hospital.

    Only births with plausible values are used. The coefficients and RMSE are null if there is no unique solution.
    """
    plausible_columns = {
        name: plausible_or_null(name) for name in _VARIABLES if name != "edad_madre"
    }
    solve_udf = F.arrow_udf(
        _solve_normal_equations,
        StructType([StructField(name, DoubleType()) for name in _RESULT_COLUMNS]),
    )
    covariances = [
        F.covar_pop(*sorted((left, right)))
        for left in _VARIABLES
        for right in _VARIABLES
    ]
    return (
        births.withColumns(plausible_columns)
        .dropna(subset=_VARIABLES)
        .groupBy("hospital_id")
        .agg(
            F.count("*").alias("births"),
            F.array(*map(F.avg, _VARIABLES)).alias("means"),
            F.array(*covariances).alias("covariances"),
        )
        .filter(F.col("births") >= min_births)
        .withColumn("fit", solve_udf("means", "covariances"))
        .select("hospital_id", "births", "fit.*")
    )
