"""Impute the joint distribution of parents' education levels where one or both are missing."""

from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from storkline.gold.parents import education_pairs
from storkline.register import EDUCATION_LEVELS

_NUM_LEVELS = len(EDUCATION_LEVELS)
_MATRIX_SIZE = _NUM_LEVELS + 1


def _allocate_proportionally(
    births: np.ndarray, estimate: np.ndarray, axis: int | tuple[int, ...]
) -> np.ndarray:
    marginal = estimate.sum(axis=axis, keepdims=True)
    return births * np.divide(
        estimate, marginal, out=np.zeros_like(estimate), where=marginal > 0
    )


def _expectation_maximisation(tables: pa.Array, iterations: int) -> pa.Array:
    """Estimate complete contingency tables from tables whose first row and column count missing levels."""
    counts = tables.flatten().to_numpy().reshape(-1, _MATRIX_SIZE, _MATRIX_SIZE)
    estimate = np.ones((len(counts), _NUM_LEVELS, _NUM_LEVELS))
    for _ in range(iterations):
        estimate = (
            counts[:, 1:, 1:]
            + _allocate_proportionally(counts[:, 1:, :1], estimate, axis=2)
            + _allocate_proportionally(counts[:, :1, 1:], estimate, axis=1)
            + _allocate_proportionally(counts[:, :1, :1], estimate, axis=(1, 2))
        )
    return pa.array(list(estimate.reshape(-1, _NUM_LEVELS**2)), pa.list_(pa.float64()))


def impute_education_distribution(births: DataFrame, iterations: int = 20) -> DataFrame:
    """Return observed and estimated birth counts per hospital and pair of education levels.

    Each EM iteration allocates a birth across the pairs consistent with its known levels, in proportion to the
    previous estimate. Spark first aggregates each hospital to 81 counts, and all iterations run on those.
    """

    def level_index(column: str) -> Column:
        return F.coalesce(
            F.array_position(F.lit(list(EDUCATION_LEVELS)), F.col(column)), F.lit(0)
        ).cast("int")

    def impute_tables(tables: pa.Array) -> pa.Array:
        return _expectation_maximisation(tables, iterations)

    cell_indices = F.sequence(F.lit(0), F.lit(_MATRIX_SIZE**2 - 1))
    dense_counts = F.transform(
        cell_indices,
        lambda cell_index: F.coalesce(F.try_element_at("counts", cell_index), F.lit(0)),
    )
    mother_levels, father_levels = (
        F.lit(list(levels)) for levels in zip(*product(EDUCATION_LEVELS, repeat=2))
    )
    estimates = F.arrays_zip(
        mother_levels,
        father_levels,
        F.arrow_udf(impute_tables, ArrayType(DoubleType()))("table"),
    )
    cell_index = level_index("mother_level") * _MATRIX_SIZE + level_index(
        "father_level"
    )
    return (
        education_pairs(births, "hospital_id")
        .groupBy("hospital_id", cell_index.alias("cell"))
        .agg(F.sum("births").alias("births"))
        .groupBy("hospital_id")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("cell", "births"))).alias(
                "counts"
            )
        )
        .withColumn("table", dense_counts)
        .select(
            "hospital_id",
            "table",
            F.inline(estimates).alias(
                "mother_level", "father_level", "estimated_births"
            ),
        )
        .withColumn("stated_births", F.get("table", cell_index))
        .select(
            "hospital_id",
            "mother_level",
            "father_level",
            "stated_births",
            "estimated_births",
        )
    )
