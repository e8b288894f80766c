"""Queries that publish the birth register to a data warehouse."""

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from storkline.gold.births import read_births
from storkline.jobs.silver_rows import backfill
from storkline.operators.conform import filter_in_range
from storkline.register import REGISTER_COLUMNS
from storkline.sources.tables import read_table, table_path
from storkline.storage.scratch import scratch_folder
from storkline.storage.table import Table
from storkline.warehouse.export import export_rows
from storkline.warehouse.load import load_catalog_table
from storkline.warehouse.star import PROFILE_COLUMNS, publish_star, read_star


def warehouse_star_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish births as a star schema and return the fact table joined to its dimensions."""
    star_path = scratch_folder(spark)
    publish_star(
        read_births(spark, data_dir),
        read_table(spark, data_dir, "hospitals"),
        read_table(spark, data_dir, "municipalities"),
        star_path,
    )
    location_columns = ["hospital_name", "municipality_name", "department"]
    return read_star(spark, star_path).select(
        "row_id",
        *location_columns,
        "birth_date",
        "edad_madre",
        "edad_padre",
        "profile_key",
        *PROFILE_COLUMNS,
    )


def warehouse_stage_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the cleaned rows that pass the range rules to CSV, then read the files back."""
    valid_df = filter_in_range(read_table(spark, data_dir, "birth_rows"))
    export_df = valid_df.select(
        "row_id", "ingest_date", *REGISTER_COLUMNS, "peso_gramos", "observaciones"
    )
    return export_rows(export_df, scratch_folder(spark)).read()


def warehouse_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish silver, load it into a scratch catalog table, and return published and loaded row counts per date."""
    silver_path = scratch_folder(spark)
    table_name = f"births_{uuid4().hex}"
    backfill(spark, table_path(data_dir, "birth_rows"), silver_path)
    try:
        return load_catalog_table(
            Table.open(spark, silver_path), table_name, location=scratch_folder(spark)
        )
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")
