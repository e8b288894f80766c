"""Batch and streaming readers for the register's Parquet tables, with explicit schemas."""

import re

from pyspark.sql import DataFrame, SparkSession

from storkline.errors import MissingInput
from storkline.storage.commits import COMMIT_ID
from storkline.storage.filesystem import Location
from storkline.storage.table import Table

SCHEMAS = {
    "birth_rows": """
        row_id bigint, extract_id bigint, hospital_id bigint, ingest_date date, received_at timestamp_ntz,
        numero_certificado bigint, id_madre bigint, ano string, periodo_de_reporte string, sexo string,
        fecha_nacimiento string, edad_madre string, municipio_residencia string, edad_padre string,
        nivel_educativo_madre string, nivel_educativo_padre string, profesion_certificador string,
        tipo_parto string, peso_gramos double, talla_cm double, semanas_gestacion double,
        consultas_prenatales double, observaciones string, unnamed_18 string""",
    "extracts": """
        extract_id bigint, hospital_id bigint, ingest_date date, received_at timestamp_ntz,
        declared_rows bigint, headers array<string>""",
    "workbooks": "source_path string, modified_at timestamp_ntz, content binary",
    "csv_exports": """
        file_id bigint, dataset_id bigint, ingest_date date, received_at timestamp_ntz, content string""",
    "run_requests": """
        request_id bigint, dataset_id bigint, requested_at timestamp_ntz, ingest_date_text string,
        source_path string""",
    "zone_entries": """
        dataset_id bigint, layer string, folder string, entry_name string, size_bytes bigint,
        modified_at timestamp_ntz""",
    "quality_rules": "rule_id bigint, kind string, column_name string, low double, high double",
    "hospitals": "hospital_id bigint, hospital_name string, municipality_id bigint, care_level int",
    "municipalities": """
        municipality_id bigint, municipality_name string, department string, population bigint""",
}


def table_path(data_dir: str, table_name: str) -> str:
    """Return the path of a table, which may be a single Parquet file or a directory."""
    return f"{data_dir}/{table_name}.parquet"


def escape_glob(path: str) -> str:
    """Escape glob characters so that Spark treats the path literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a register table with its declared schema."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        table_path(data_dir, table_name)
    )


def stream_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    max_files_per_batch: int | None = None,
) -> DataFrame:
    """Read a table as a stream of its existing files, followed by new files as they arrive."""
    path = table_path(data_dir, name)
    if Location(spark, path).is_file():
        # The streaming file source requires a directory or a glob, so match a single file with a glob.
        path = f"{escape_glob(data_dir)}/{{{name}}}.parquet"
    # Copied files keep their modification times; by default, files over a week older than the newest are ignored.
    reader = spark.readStream.schema(SCHEMAS[name]).option("maxFileAge", "36500d")
    if max_files_per_batch:
        reader = reader.option("maxFilesPerTrigger", max_files_per_batch)
    return reader.parquet(path)


def read_rows(spark: SparkSession, path: str) -> DataFrame:
    """Read the committed table or plain Parquet table at `path` using its stored schema."""
    if not Location(spark, path).exists():
        raise MissingInput(f"no input at {path}")
    if any(name.startswith(f"{COMMIT_ID}=") for name in Location(spark, path).names()):
        return Table.open(spark, path).read()
    return spark.read.option("mergeSchema", True).parquet(path)


def read_csv_rows(
    spark: SparkSession, path: str, multi_line: bool = False
) -> DataFrame:
    """Read a CSV extract of any size from one or more files with the same header row. All columns are strings.

    Columns are named after the raw headers. Spark would otherwise mask duplicate headers by adding numeric suffixes.
    """
    if not Location(spark, path).exists():
        raise MissingInput(f"no input at {path}")
    options = {"escape": '"', "multiLine": multi_line, "mode": "FAILFAST"}
    headers = spark.read.csv(path, **options).first() or ()
    return spark.read.csv(path, header=True, **options).toDF(
        *[header or "" for header in headers]
    )
