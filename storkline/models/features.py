"""Feature engineering helpers. Model features are never null, so every birth can be scored."""

from collections.abc import Iterable
from datetime import date

from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storkline.functions.names import normalize_label
from storkline.register import EDUCATION_LEVELS

HOLDOUT_START_DATE = date(2024, 1, 1)


def indicator(condition: Column) -> Column:
    """Return 1 where the condition is true, and 0 where it is false or null."""
    return F.when(condition, 1.0).otherwise(0.0)


def linear_spline_basis(
    value: Column, centre: float, knots: Iterable[float] = ()
) -> list[Column]:
    """Return a null indicator and a piecewise linear basis for `value`, with one hinge term per knot."""
    filled = F.coalesce(value.cast("double"), F.lit(centre))
    return [
        indicator(value.isNull()),
        filled - centre,
        *[F.greatest(filled - knot, F.lit(0.0)) for knot in knots],
    ]


def education_rank(column: str) -> Column:
    """Return the 1-based position of the normalized level in EDUCATION_LEVELS, or null if it is not listed."""
    return F.nullif(
        F.array_position(F.lit(list(EDUCATION_LEVELS)), normalize_label(F.col(column))),
        F.lit(0),
    )


def with_features(df: DataFrame, inputs: list[Column]) -> DataFrame:
    """Assemble `inputs` into the vector column `features`."""
    input_columns = {f"_input_{index}": value for index, value in enumerate(inputs)}
    assembler = VectorAssembler(inputCols=list(input_columns), outputCol="features")
    return assembler.transform(df.withColumns(input_columns)).drop(*input_columns)
