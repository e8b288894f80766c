"""Match free-text places of residence to the official list of municipalities."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storkline.functions.names import normalize_label, raw_label
from storkline.operators.fuzzy import fuzzy_join
from storkline.operators.skew import join_summary
from storkline.storage.scratch import stage

RESIDENCE_COLUMN = "municipio_residencia"
_MUNICIPALITY_COLUMNS = ("municipality_id", "municipality_name", "department")


def _municipalities_by_label(municipalities: DataFrame) -> DataFrame:
    """Return the lowest-id municipality for each normalised name, with the number sharing that name (`namesakes`)."""
    return (
        municipalities.groupBy(
            raw_label(F.col("municipality_name")).alias("place_label")
        )
        .agg(
            F.count("*").alias("namesakes"),
            F.min(F.struct(*_MUNICIPALITY_COLUMNS)).alias("first"),
        )
        .select("place_label", "namesakes", "first.*")
    )


def with_residence(df: DataFrame, municipalities: DataFrame) -> DataFrame:
    """Add the municipality id, name and department for each cleaned residence, or nulls if there is no unique match.

    If only totals are needed, aggregate by place before calling this function.
    """
    unambiguous = (
        _municipalities_by_label(municipalities)
        .filter("namesakes = 1")
        .drop("namesakes")
    )
    # Keep the join key non-nullable. Otherwise the optimizer pushes a null filter, and the label normalisation
    # with it, below the upstream aggregation.
    labelled = df.withColumn(
        "place_label", F.coalesce(normalize_label(F.col(RESIDENCE_COLUMN)), F.lit(""))
    )
    return labelled.join(unambiguous, "place_label", "left").drop("place_label")


def hospital_departments(hospitals: DataFrame, municipalities: DataFrame) -> DataFrame:
    """Return the `department` of every hospital with a known municipality."""
    return hospitals.join(municipalities, "municipality_id").select(
        "hospital_id", "department"
    )


def _nearest_municipalities(
    labels: DataFrame, municipalities: DataFrame, max_distance: int
) -> DataFrame:
    """Return the minimum edit `distance` and number of tied `candidates` for each label matched within `max_distance`."""
    lookup = _municipalities_by_label(municipalities).withColumnRenamed(
        "place_label", "name"
    )
    return (
        fuzzy_join(labels.toDF("text"), lookup.select("name"), max_distance)
        .join(lookup, "name")
        .groupBy("text", "distance")
        .agg(
            F.sum("namesakes").cast("int").alias("candidates"),
            F.min("municipality_id").alias("candidate"),
        )
        .groupBy(F.col("text").alias("place_label"))
        .agg(F.min(F.struct("distance", "candidates", "candidate")).alias("nearest"))
        .select("place_label", "nearest.*")
    )


def match_places(
    raw: DataFrame, municipalities: DataFrame, max_distance: int = 2
) -> DataFrame:
    """Match each row's residence to the nearest municipality by edit distance.

    `status` is 'exact', 'near', 'ambiguous', 'unmatched' or 'missing'. Each distinct spelling is normalised and
    matched once, and the result is joined back to the rows.
    """
    spellings = stage(
        raw.select(RESIDENCE_COLUMN)
        .distinct()
        .withColumn("place_label", raw_label(F.col(RESIDENCE_COLUMN)))
    )
    nearest = _nearest_municipalities(
        spellings.select("place_label").distinct(), municipalities, max_distance
    )
    match_results = spellings.join(nearest, "place_label", "left")
    num_candidates = F.col("candidates")
    status = (
        F.when(F.col("place_label").isNull(), "missing")
        .when(num_candidates.isNull(), "unmatched")
        .when(num_candidates > 1, "ambiguous")
        .when(F.col("distance") == 0, "exact")
        .otherwise("near")
    )
    return join_summary(
        raw.select("row_id", RESIDENCE_COLUMN), match_results, RESIDENCE_COLUMN
    ).select(
        "row_id",
        "place_label",
        status.alias("status"),
        F.when(num_candidates == 1, F.col("candidate")).alias("municipality_id"),
        "distance",
        F.coalesce(num_candidates, F.lit(0)).alias("candidates"),
    )
