"""Build a calendar of the ingest dates in a table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def ingest_calendar(df: DataFrame) -> DataFrame:
    """Return the distinct ingest dates with a 1-based, chronological `date_no`.

    There is at most one value per day, so it is safe to collect them into a single array.
    """
    sorted_dates = (
        df.select("ingest_date")
        .distinct()
        .agg(F.sort_array(F.collect_list("ingest_date")).alias("days"))
    )
    indexed_dates = sorted_dates.select(
        F.posexplode("days").alias("position", "ingest_date")
    )
    return indexed_dates.select("ingest_date", (F.col("position") + 1).alias("date_no"))
