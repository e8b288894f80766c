"""Queries that track certificate versions and corrections."""

from pyspark.sql import DataFrame, SparkSession

from storkline.jobs.certificates import extend_history, upsert_certificates, versions
from storkline.quality.corrections import find_corrections, count_resent_rows
from storkline.sources.tables import read_table
from storkline.storage.scratch import scratch_folder


def births_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert all ingest dates into a table of each certificate's latest version and return the table."""
    return upsert_certificates(
        read_table(spark, data_dir, "birth_rows"), scratch_folder(spark)
    ).read()


def certificate_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return each certificate's version history with validity date ranges (SCD Type 2)."""
    return versions(
        extend_history(read_table(spark, data_dir, "birth_rows"), scratch_folder(spark))
    )


def correction_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cell-level changes that hospitals made when resending a certificate."""
    return find_corrections(read_table(spark, data_dir, "birth_rows"))


def extract_resends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of extracts where one resends or corrects certificates from the other."""
    return count_resent_rows(read_table(spark, data_dir, "birth_rows"))
